"""End-to-end streaming job that updates scores, applies toggles and dispatches on every cycle."""

from collections.abc import Iterable
from datetime import datetime, time, timedelta
from functools import reduce
from itertools import takewhile

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from lanewright.functions.times import DAY, as_utc, timestamp_literal
from lanewright.operators.loads import (
    UPDATE_ORDER,
    is_delivered,
    is_in_queue,
    get_latest_updates,
)
from lanewright.operators.ordering import latest_per_key, filter_newer_records
from lanewright.operators.reuse import checkpoint_eagerly, select_keys, filter_by_keys
from lanewright.operators.roster import is_qualified
from lanewright.operators.tracking import POSITION_FIELDS
from lanewright.plans.dispatch import (
    apply_pending_plans,
    get_queued_loads,
    run_dispatch_cycle,
)
from lanewright.plans.loads import update_journal
from lanewright.plans.refresh import (
    merge_positions,
    outcome_table,
    publish_scores,
    rescore_loads,
    seed_scores,
)
from lanewright.plans.roster import merge_toggles
from lanewright.plans.scorecard import (
    DAILY_RUN_TIME,
    enqueue_digest,
    refresh_office_status,
)
from lanewright.policy import CYCLE_INTERVAL, STANDARD, Policy
from lanewright.session import concurrently
from lanewright.sources.store import Store
from lanewright.streaming.feeds import (
    MicroBatch,
    Clock,
    start_job,
    wall_clock,
    with_heartbeat,
)

# Label suffix for post-cycle score commits; the cycle's own label is used for its timestamps.
SCORED_SUFFIX = "-scored"


def start_live_dispatch(
    store: Store,
    updates: DataFrame,
    callins: DataFrame,
    toggles: DataFrame,
    policy: Policy = STANDARD,
    interval: timedelta | None = CYCLE_INTERVAL,
    clock: Clock = wall_clock,
    daily_run: time | None = DAILY_RUN_TIME,
) -> StreamingQuery:
    """Assign pending loads to the reps who are qualified and in the office at each cycle.

    Each batch merges its load updates, call-ins and toggles, rescores the reps affected by them or
    by elapsed time, and then runs a dispatch cycle. A single query reads all three feeds, so each
    cycle sees a consistent snapshot of them and the roster has a single writer. The call-in feed
    must start with the call-ins of the stored loads. Nothing else may write to the store while the
    stream runs.

    Args:
        daily_run: The first cycle after this time of day also resets each rep's office status from
            their work days and enqueues the digest. Toggles sent at or before that time have no
            effect, even if they arrive late.
    """
    store = Store(store.inputs, store.folder, sole_writer=True)
    seed_scores(store, store.inputs.callins.filter("false"), clock(0), policy)
    feeds = {"update": updates, "toggle": toggles}

    def process_batch(batch: MicroBatch) -> None:
        events_by_type = {
            event_type: batch.rows.filter(col(event_type).isNotNull()).select(
                f"{event_type}.*"
            )
            for event_type in feeds
        }
        events_by_type["callin"] = batch.rows.filter("callin").select(*POSITION_FIELDS)
        now, label = clock(batch.number), batch.label
        day_start = daily_run and _most_recent_time_of_day(daily_run, now)

        def apply_batch_toggles() -> None:
            if day_start:
                refresh_office_status(store, day_start)
                events_by_type["toggle"] = events_by_type["toggle"].filter(
                    col("ts") > timestamp_literal(day_start)
                )
            merge_toggles(store, events_by_type["toggle"], f"{label}-toggles")

        def update_scores() -> None:
            changed_loads = _get_unscored_loads(store)
            rescore_loads(
                store,
                changed_loads,
                now,
                label,
                policy,
                new_callins=events_by_type["callin"],
            )
            publish_scores(store)
            if day_start:
                enqueue_digest(
                    store, store.roster.read().filter(is_qualified()), day_start
                )

        apply_pending_plans(store, policy)
        concurrently(
            store.spark,
            lambda: _upsert_load_updates(
                store, events_by_type["update"], label, policy
            ),
            lambda: merge_positions(store, events_by_type["callin"], label),
            apply_batch_toggles,
        )
        queued_loads = get_queued_loads(store, policy)
        _, queue = concurrently(
            store.spark, update_scores, lambda: checkpoint_eagerly(queued_loads)
        )
        run_dispatch_cycle(store, now, policy, queue=queue)
        assigned_loads = _get_unscored_loads(store)
        if not assigned_loads.filter(is_delivered(policy)).isEmpty():
            rescore_loads(
                store,
                assigned_loads,
                now,
                store.loads.labels()[-1] + SCORED_SUFFIX,
                policy,
            )
            publish_scores(store)

    # Call-ins dominate each batch, so keep them flat: the cache does not compress structs.
    callin_events = callins.select(*POSITION_FIELDS, lit(True).alias("callin"))
    update_events, toggle_events = (
        feed.select(struct("*").alias(event_type)) for event_type, feed in feeds.items()
    )
    events = _union_all([update_events, callin_events, toggle_events])
    return start_job(store, "live", with_heartbeat(events), process_batch, interval)


def _union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def _most_recent_time_of_day(time_of_day: time, now: datetime) -> datetime:
    today = as_utc(datetime.combine(now.date(), time_of_day))
    return today + (as_utc(now) - today) // DAY * DAY


def _get_unscored_loads(store: Store) -> DataFrame:
    """Return the loads written by updates or dispatch cycles since the last scored commit."""
    scored_labels = {
        label.removesuffix(SCORED_SUFFIX) for label in outcome_table(store).labels()
    }
    unscored_labels = takewhile(
        lambda label: label not in scored_labels, reversed(store.loads.labels())
    )
    commit_dfs = [store.loads.written(label) for label in unscored_labels]
    if len(commit_dfs) < 2:
        return commit_dfs[0] if commit_dfs else store.inputs.movements.filter("false")
    with_recency = (
        df.withColumn("_recency", lit(-age)) for age, df in enumerate(commit_dfs)
    )
    return latest_per_key(_union_all(with_recency), ["id"], ["_recency"]).drop(
        "_recency"
    )


def _upsert_load_updates(
    store: Store, updates: DataFrame, label: str, policy: Policy
) -> None:
    """Upsert newer versions of loads, reading only the stored rows with matching ids.

    The upstream source may be unaware of assignments made here. If it reported a load as queued
    before and still does, the load keeps its current assignee.
    """
    journal = update_journal(store)
    ids = select_keys(updates, "id")

    def get_assignees(loads: DataFrame, alias: str) -> DataFrame:
        assignees = filter_by_keys(loads, ids).select(
            "id", col("dispatcher_user_id").alias(alias)
        )
        return assignees.distinct()

    versions = get_latest_updates(updates)
    source_assignees = get_assignees(store.inputs.movements, "_shown")
    if journal.labels():
        journaled = filter_by_keys(journal.read(), ids)
        versions = filter_newer_records(versions, journaled, journal.key, UPDATE_ORDER)
        journal_assignees = journaled.select(
            "id", col("dispatcher_user_id").alias("_shown")
        )
        source_assignees = source_assignees.join(
            journal_assignees, "id", "left_anti"
        ).unionByName(journal_assignees)
    is_still_queued = is_in_queue(policy) & (col("_shown") == policy.queue_user)
    assignee = coalesce(when(is_still_queued, col("_holder")), "dispatcher_user_id")
    reconciled = (
        versions.join(source_assignees, "id", "left")
        .join(get_assignees(store.loads.read(), "_holder"), "id", "left")
        .withColumn("dispatcher_user_id", assignee)
    )
    # Write the loads first: after a restart, versions already in the journal are treated as stale.
    store.loads.upsert(reconciled.drop("_shown", "_holder", *UPDATE_ORDER), label)
    journal.upsert(versions, label)
