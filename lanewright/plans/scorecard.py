"""Daily scorecard jobs, run from tables or raw responses, and the history backfill."""

from datetime import UTC, date, datetime, time

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from lanewright.functions.times import DAY, utc_date
from lanewright.operators.fetched import (
    validate_searched_loads,
    get_counted_search_loads,
    get_search_rejects,
    searches,
)
from lanewright.operators.loads import (
    SCORED_FIELDS,
    evaluate_punctuality,
    filter_recent_or_invalid,
    get_load_rejects,
)
from lanewright.operators.messages import digest, get_template
from lanewright.operators.reuse import cached
from lanewright.operators.rolling import scorecard_history
from lanewright.operators.roster import to_roster_rows, is_qualified, with_office_status
from lanewright.operators.scoring import get_latest_per_rep, outcomes, score_reps
from lanewright.operators.tracking import get_last_positions, with_tracking
from lanewright.policy import STANDARD, Policy
from lanewright.session import concurrently
from lanewright.sources.commits import DatePartitionedTable, run_label
from lanewright.sources.responses import (
    parse_callin_items,
    validate_endpoint_responses,
    get_latest_valid_responses,
    get_rejected_responses,
)
from lanewright.sources.store import Store

DAILY_RUN_TIME = time(12, tzinfo=UTC)

_RESPONSES_JOB_NAME = "scorecard-from-responses"

HISTORY_SCHEMA = (
    "user_id string, run_date date, load_counter bigint, track_counter bigint, "
    "ontime_counter bigint, qualified boolean"
)

OUTCOME_SCHEMA = (
    "movement_id string, dispatcher_user_id string, appointment timestamp, arrival timestamp, "
    "delay_seconds bigint, on_time boolean, latitude double, longitude double, tracked boolean, "
    "arrival_date date"
)


def run_daily_scorecard(
    store: Store,
    run_at: datetime,
    policy: Policy = STANDARD,
    *,
    refresh_office: bool = True,
    list_everyone: bool = False,
) -> DataFrame:
    """Score every rep, save the roster, then enqueue the digest. Returns the saved roster.

    Delivered loads that fail validation are written to the rejects table. The job is idempotent:
    a rerun with the same run time performs only the incomplete steps.

    Args:
        refresh_office: Also set every rep's office status from the run's weekday.
        list_everyone: Include all reps in the digest, not only qualified ones.
    """
    label = run_label("scorecard", run_at)
    roster = store.roster.read()
    loads = store.loads.read().select(*SCORED_FIELDS)
    with cached(
        filter_recent_or_invalid(loads, policy.cutoff(run_at), policy)
    ) as validated:
        delivered = evaluate_punctuality(validated, policy).dropDuplicates(
            ["movement_id"]
        )
        load_outcomes = with_tracking(
            delivered, get_last_positions(store.inputs.callins)
        )
        scored = score_reps(roster, get_latest_per_rep(load_outcomes, policy), policy)
        if refresh_office:
            scored = with_office_status(scored, run_at)
        concurrently(
            store.spark,
            lambda: store.roster.replace(to_roster_rows(scored, roster), label),
            lambda: store.rejects.upsert(get_load_rejects(validated), label),
        )
    saved_roster = store.roster.written(label)
    enqueue_digest(
        store,
        saved_roster if list_everyone else saved_roster.filter(is_qualified()),
        run_at,
    )
    return saved_roster


def enqueue_digest(store: Store, reps: DataFrame, run_at: datetime) -> DataFrame:
    """Append the digest listing ``reps`` to the outbox, once per run time, and return it."""
    label = run_label("digest", run_at)
    if not store.outbox.has(label):
        template = get_template(store.inputs.mail_templates, "digest")
        store.outbox.append(digest(reps, template, run_at), label)
    return store.outbox.written(label)


def run_scorecard_from_responses(
    store: Store, payloads: DataFrame, run_at: datetime, policy: Policy = STANDARD
) -> DataFrame:
    """Score the reps who have a valid search response and return their saved roster rows.

    If all of a rep's searches failed, their stored row is left unchanged. A load whose call-ins
    could not be fetched counts as untracked.
    """
    label = run_label(_RESPONSES_JOB_NAME, run_at)
    if store.roster.has(label) and store.rejects.has(label):
        return read_response_scores(store, run_at)
    roster = store.roster.read()
    with (
        cached(validate_endpoint_responses(payloads, "search", "callins")) as responses,
        cached(
            validate_searched_loads(searches(responses), run_at, policy)
        ) as search_loads,
    ):
        # Materialize both caches so the concurrent writes below don't each parse the bodies.
        search_loads.count()
        positions = get_last_positions(
            parse_callin_items(get_latest_valid_responses(responses, "callins"))
        )
        counted_loads = with_tracking(
            get_counted_search_loads(search_loads, policy), positions
        )
        matched_reps = roster.join(searches(responses), "user_id", "left_semi")
        scored = to_roster_rows(score_reps(matched_reps, counted_loads, policy), roster)
        rejects = get_rejected_responses(responses).unionByName(
            get_search_rejects(search_loads)
        )
        concurrently(
            store.spark,
            lambda: store.roster.upsert(scored, label),
            lambda: store.rejects.upsert(rejects, label),
        )
    return read_response_scores(store, run_at)


def read_response_scores(store: Store, run_at: datetime) -> DataFrame:
    """Read the roster rows saved by ``run_scorecard_from_responses`` for ``run_at``."""
    return store.roster.written(run_label(_RESPONSES_JOB_NAME, run_at))


def run_daily_from_responses(
    store: Store,
    payloads: DataFrame,
    run_at: datetime,
    policy: Policy = STANDARD,
    *,
    refresh_office: bool = True,
    list_everyone: bool = False,
) -> DataFrame:
    """Like ``run_daily_scorecard``, but from raw responses. Returns the saved roster.

    By default, the digest lists only reps who qualify in this run. Reps who could not be scored
    keep their stored qualification status but are not listed.
    """
    scored = run_scorecard_from_responses(store, payloads, run_at, policy)
    if refresh_office:
        refresh_office_status(store, run_at)
    saved_roster = store.roster.read()
    enqueue_digest(
        store, saved_roster if list_everyone else scored.filter(is_qualified()), run_at
    )
    return saved_roster


def refresh_office_status(store: Store, run_at: datetime) -> None:
    """Set every rep's office status from the run's weekday. Idempotent per run time."""
    updated_roster = with_office_status(store.roster.read(), run_at)
    store.roster.replace(updated_roster, run_label("office", run_at))


def history_table(store: Store) -> DatePartitionedTable:
    """Return the table of historical daily scores, partitioned by run date."""
    return store.dated("scorecard_history", "run_date", HISTORY_SCHEMA)


def run_backfill(
    store: Store,
    start_date: date,
    end_date: date,
    policy: Policy = STANDARD,
    *,
    only_missing: bool = False,
    dates_per_pass: int = 31,
) -> DataFrame:
    """Backfill daily scorecards from ``start_date`` through ``end_date`` and return the history.

    Partitions outside the range are left unchanged.

    Args:
        only_missing: Skip existing partitions in the range, to resume an interrupted backfill.
        dates_per_pass: Number of dates computed per scan of the loads. An interruption loses at
            most one batch.
    """
    if end_date < start_date:
        raise ValueError("the last run date lies before the first")
    history = history_table(store)
    skip_dates = set(history.dates()) if only_missing else set()
    pending_dates = sorted(
        {start_date + days * DAY for days in range((end_date - start_date).days + 1)}
        - skip_dates
    )
    for offset in range(0, len(pending_dates), dates_per_pass):
        batch_dates = pending_dates[offset : offset + dates_per_pass]
        start, end = (
            datetime.combine(day, DAILY_RUN_TIME)
            for day in (batch_dates[0], batch_dates[-1])
        )
        scores = scorecard_history(
            store.roster.read(),
            store.loads.read(),
            store.inputs.callins,
            start,
            end,
            policy,
        )
        history.replace_dates(
            scores.filter(col("run_date").isin(*map(str, batch_dates)))
        )
    return history.read()


def write_load_outcomes(
    store: Store, run_at: datetime, policy: Policy = STANDARD
) -> DataFrame:
    """Write and return a fact table with one row per delivery, partitioned by arrival date."""
    facts = outcomes(store.loads.read(), store.inputs.callins, policy).select(
        "movement_id",
        col("user_id").alias("dispatcher_user_id"),
        "appointment",
        "arrival",
        "delay_seconds",
        "on_time",
        "latitude",
        "longitude",
        "tracked",
        utc_date("arrival").alias("arrival_date"),
    )
    table = store.keyed(
        "load_outcomes",
        ["movement_id"],
        schema=OUTCOME_SCHEMA,
        partition_by=["arrival_date"],
    )
    table.replace(
        facts.hint("rebalance", "arrival_date"), run_label("outcomes", run_at)
    )
    return table.read()
