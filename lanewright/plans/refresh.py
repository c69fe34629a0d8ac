"""Incremental score refresh that matches a full recompute while processing only changed loads.

State is stored in three tables: the last position of each load, the outcome of each delivery that
may still count, and the scores. A refresh upserts only the changed rows of each table.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, lit, struct, when

from lanewright.functions.times import timestamp_literal, seconds_between
from lanewright.operators.loads import (
    UPDATE_ORDER,
    validate_loads,
    deliveries,
    is_delivered,
    get_latest_updates,
)
from lanewright.operators.ordering import filter_newer_records
from lanewright.operators.reuse import (
    CountedFrame,
    select_keys,
    prepare_lookup_table,
    filter_by_keys,
    sized,
)
from lanewright.operators.roster import to_roster_rows
from lanewright.operators.scoring import COUNTERS, get_latest_per_rep, score_reps
from lanewright.operators.tracking import (
    POSITION_SCHEMA,
    to_positions,
    is_tracked,
    get_last_positions,
    latest_position_aggs,
    with_tracking,
)
from lanewright.plans.journal import iter_pending_commits
from lanewright.policy import STANDARD, Policy
from lanewright.sources.commits import KeyedTable
from lanewright.sources.store import Store

SEED_LABEL = "first-count"

# A load that is no longer a delivery keeps a tombstone row with a null arrival, so a late-arriving
# older update cannot restore it. The previous dispatcher is stored so they can be rescored.
OUTCOME_COLUMNS = (
    "movement_id",
    "user_id",
    "previous_user_id",
    "arrival",
    "on_time",
    "tracked",
    *UPDATE_ORDER,
)


def position_table(store: Store) -> KeyedTable:
    """Return the table holding the last position of each load with call-ins."""
    return store.keyed("scored_positions", ["movement_id"], schema=POSITION_SCHEMA)


def outcome_table(store: Store) -> KeyedTable:
    """Return the table holding ``OUTCOME_COLUMNS`` for each recent or updated load."""
    return store.keyed("scored_outcomes", ["movement_id"])


def score_table(store: Store) -> KeyedTable:
    """Return the table of per-rep scores produced by ``score_reps``."""
    return store.keyed("scores", ["user_id"])


def seed_scores(
    store: Store, callins: DataFrame, run_at: datetime, policy: Policy = STANDARD
) -> DataFrame:
    """Initialize the state tables with a one-time full computation and return the initial scores.

    Outcomes beyond a rep's load cap are stored too, since they count if newer ones are retracted.
    """
    positions = position_table(store)
    outcomes = outcome_table(store)
    scores = score_table(store)
    if not scores.has(SEED_LABEL):
        positions.replace(get_last_positions(callins), SEED_LABEL)
        recent = deliveries(store.loads.read(), policy, after=policy.cutoff(run_at))
        null_update_cols = {
            "previous_user_id": lit(None).cast("string"),
            "updated_at": lit(None).cast("timestamp"),
            "update_id": lit(None).cast("bigint"),
        }
        initial_outcomes = with_tracking(recent, positions.read()).withColumns(
            null_update_cols
        )
        outcomes.replace(initial_outcomes.select(*OUTCOME_COLUMNS), SEED_LABEL)
        rep_ids = store.roster.read().select("user_id")
        counted_loads = get_latest_per_rep(outcomes.read(), policy)
        scores.replace(score_reps(rep_ids, counted_loads, policy), SEED_LABEL)
    return scores.written(SEED_LABEL)


def refresh_scores(
    store: Store,
    updates: DataFrame,
    run_at: datetime,
    label: str,
    policy: Policy = STANDARD,
    *,
    new_callins: DataFrame | None = None,
) -> DataFrame:
    """Incrementally update seeded scores as of ``run_at`` and return the rescored rows.

    Rejected updates and updates older than the stored version are ignored. Run times must be
    non-decreasing, and the policy must match the one used to seed the scores.
    """
    update_outcomes = _to_outcomes(updates, policy, "status_code", *UPDATE_ORDER)
    latest = get_latest_updates(update_outcomes).withColumnRenamed("id", "movement_id")
    stored = _read_stored_outcomes(store, updates)
    stored_cols = "previous_user_id", "tracked"
    changed = filter_newer_records(
        latest, stored, ["movement_id"], UPDATE_ORDER, *stored_cols
    )
    return _apply_changes(store, changed, run_at, label, policy, new_callins)


def rescore_loads(
    store: Store,
    loads: DataFrame,
    run_at: datetime,
    label: str,
    policy: Policy = STANDARD,
    *,
    new_callins: DataFrame | None = None,
) -> DataFrame:
    """Like ``refresh_scores``, but from the current stored state of ``loads``, one row per load.

    A load triggers no rescoring if its scoring fields are unchanged or neither version counts.
    """
    is_recent = col("arrival") > timestamp_literal(policy.cutoff(run_at))
    score_inputs = when(is_recent, struct("user_id", "arrival", "on_time"))
    current = _to_outcomes(loads, policy).withColumnRenamed("id", "movement_id")
    stored = _read_stored_outcomes(store, loads).select(
        "movement_id",
        "previous_user_id",
        "tracked",
        *UPDATE_ORDER,
        score_inputs.alias("_counted_as"),
    )
    is_changed = ~score_inputs.eqNullSafe(col("_counted_as"))
    changed = (
        current.join(stored, "movement_id", "left")
        .filter(is_changed)
        .drop("_counted_as")
    )
    return _apply_changes(store, changed, run_at, label, policy, new_callins)


def _read_stored_outcomes(store: Store, loads: DataFrame) -> DataFrame:
    """Read the stored outcomes of ``loads``, copying ``user_id`` to ``previous_user_id``."""
    load_ids = select_keys(loads, col("id").alias("movement_id"))
    stored = filter_by_keys(outcome_table(store).read(), load_ids)
    return stored.withColumn("previous_user_id", col("user_id"))


def _apply_changes(
    store: Store,
    changed: DataFrame,
    run_at: datetime,
    label: str,
    policy: Policy,
    new_callins: DataFrame | None,
) -> DataFrame:
    """Upsert the new positions, then the changed outcomes, then the affected reps' scores."""
    positions = position_table(store)
    outcomes = outcome_table(store)
    scores = score_table(store)
    if new_callins is not None:
        merge_positions(store, new_callins, label)
    changes, row_count = sized(changed)
    # Without new call-ins, the stored tracked flag is still valid and can be reused.
    has_flag = col("tracked").isNotNull() & lit(new_callins is None)
    upserts = changes.filter(has_flag).select(*OUTCOME_COLUMNS)
    unresolved = changes.filter(~has_flag)
    load_ids = CountedFrame(unresolved.select("movement_id"), row_count)
    if not unresolved.isEmpty():
        resolved = with_tracking(unresolved, filter_by_keys(positions.read(), load_ids))
        upserts = upserts.unionByName(resolved.select(*OUTCOME_COLUMNS))
    if new_callins is not None:
        flag_changes = _get_tracking_changes(outcomes.read(), positions.written(label))
        upserts = upserts.unionByName(
            flag_changes.join(
                prepare_lookup_table(load_ids), "movement_id", "left_anti"
            )
        )
    outcomes.upsert(upserts, label)
    for pending_label, outcome_changes in iter_pending_commits(outcomes, scores):
        scores.upsert(
            _rescore_affected_reps(store, outcome_changes, run_at, policy),
            pending_label,
        )
    return scores.written(label)


def publish_scores(store: Store) -> None:
    """Upsert unpublished scores into the roster, leaving its other columns unchanged."""
    for label, scores in iter_pending_commits(score_table(store), store.roster):
        roster = store.roster.read()
        rescored = roster.drop(*COUNTERS, "movements", "qualified").join(
            scores, "user_id"
        )
        store.roster.upsert(to_roster_rows(rescored, roster), label)


def _to_outcomes(loads: DataFrame, policy: Policy, *extra_cols: str) -> DataFrame:
    """Project load versions to the columns needed for scoring, plus ``extra_cols``."""
    is_valid_delivery = is_delivered(policy) & col("reason").isNull()
    return validate_loads(loads, policy).select(
        "id",
        *extra_cols,
        col("dispatcher_user_id").alias("user_id"),
        when(is_valid_delivery, col("arrival")).alias("arrival"),
        (seconds_between("appointment", "arrival") <= policy.grace_seconds).alias(
            "on_time"
        ),
    )


def merge_positions(store: Store, callins: DataFrame, label: str) -> None:
    """Merge ``callins`` into the stored positions of their loads. Idempotent per label."""
    positions = position_table(store)
    if not positions.has(label):
        load_ids = CountedFrame(
            callins.select("movement_id").distinct(), callins.count()
        )
        stored = filter_by_keys(positions.read(), load_ids)
        combined = stored.unionByName(to_positions(callins).select(*stored.columns))
        positions.upsert(
            combined.groupBy("movement_id").agg(*latest_position_aggs()), label
        )


def _get_tracking_changes(outcomes: DataFrame, new_positions: DataFrame) -> DataFrame:
    """Return outcomes whose ``tracked`` flag is changed by ``new_positions``, with the new flag."""
    flags = select_keys(new_positions, "movement_id", is_tracked().alias("_tracked"))
    return (
        outcomes.join(prepare_lookup_table(flags), "movement_id")
        .filter("tracked != _tracked")
        .withColumns({"tracked": col("_tracked"), "previous_user_id": col("user_id")})
        .drop("_tracked")
    )


def _rescore_affected_reps(
    store: Store, changes: DataFrame, run_at: datetime, policy: Policy
) -> DataFrame:
    """Rescore reps who are or were assigned a changed load, have an expired load, or are new."""
    cutoff = timestamp_literal(policy.cutoff(run_at))
    affected_reps = changes.select(
        explode(array("user_id", "previous_user_id")).alias("user_id")
    )
    up_to_date = (
        score_table(store)
        .read()
        .filter(col("oldest_arrival").isNull() | (col("oldest_arrival") > cutoff))
        .join(affected_reps.distinct(), "user_id", "left_anti")
    )
    stale_reps = sized(
        store.roster.read().select("user_id").join(up_to_date, "user_id", "left_anti")
    )
    recent = filter_by_keys(
        outcome_table(store).read().filter(col("arrival") > cutoff), stale_reps
    )
    return score_reps(stale_reps.rows, get_latest_per_rep(recent, policy), policy)
