"""Update scorecards incrementally from a stream of loads or load updates."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from lanewright.functions.times import TimeGrid, build_daily_run_grid
from lanewright.operators.loads import validate_loads, evaluate_punctuality
from lanewright.operators.rolling import (
    get_daily_candidates,
    last_run_in_window,
    compute_rolling_scores,
)
from lanewright.operators.scoring import COUNTERS, filter_to_roster
from lanewright.operators.tracking import get_last_positions, with_tracking
from lanewright.plans.refresh import (
    SEED_LABEL,
    position_table,
    refresh_scores,
    seed_scores,
)
from lanewright.policy import STANDARD, Policy
from lanewright.sources.commits import KeyedTable
from lanewright.sources.store import Store
from lanewright.streaming.feeds import MicroBatch, start_job

CANDIDATE_SCHEMA = (
    "user_id string, movement_id string, arrival timestamp, tracked boolean, on_time boolean, "
    "first_run bigint"
)

WINDOW_SCHEMA = (
    "user_id string, window_end timestamp, load_counter bigint, track_counter bigint, "
    "ontime_counter bigint, qualified boolean"
)


def window_table(store: Store) -> KeyedTable:
    """Return the table of each rep's scores for every window containing one of their deliveries."""
    return store.keyed(
        "scorecard_windows", ["user_id", "window_end"], schema=WINDOW_SCHEMA
    )


def start_rolling_scorecard(
    store: Store,
    loads: DataFrame,
    run_at: datetime,
    policy: Policy = STANDARD,
    interval: timedelta | None = None,
) -> StreamingQuery:
    """Maintain the scorecard for every rolling window that ends at the time of day of ``run_at``.

    The state holds each rep's latest deliveries per day, capped at the scorecard size. Adding a
    load is idempotent, so there is no need to track seen ids for deduplication.
    """
    run_grid = build_daily_run_grid(run_at)
    positions = position_table(store)
    candidates = store.keyed(
        "window_loads", ["user_id", "first_run"], schema=CANDIDATE_SCHEMA
    )
    positions.replace(get_last_positions(store.inputs.callins), SEED_LABEL)

    def process_batch(batch: MicroBatch) -> None:
        deliveries = batch.rows.withColumn("first_run", run_grid.ceil("arrival"))
        batch_keys = deliveries.select(*candidates.key).distinct()
        existing = batch.narrow(candidates.read(), "user_id").join(
            batch_keys, candidates.key, "left_semi"
        )
        batch_positions = batch.narrow(positions.read(), "movement_id")
        enriched = with_tracking(
            deliveries.dropDuplicates(["movement_id"]), batch_positions
        )
        merged = existing.unionByName(enriched.select(*existing.columns)).distinct()
        updated_candidates = filter_to_roster(
            get_daily_candidates(merged, run_grid, policy), store.roster.read()
        )
        candidates.upsert(updated_candidates, batch.label)
        changed_loads = candidates.written(batch.label)
        window_scores = _score_changed_windows(
            candidates.read(), changed_loads, run_grid, policy
        )
        window_table(store).upsert(window_scores, batch.label)

    delivered = evaluate_punctuality(validate_loads(loads, policy), policy)
    return start_job(store, "rolling-scorecard", delivered, process_batch, interval)


def _score_changed_windows(
    candidates: DataFrame, changed_loads: DataFrame, run_grid: TimeGrid, policy: Policy
) -> DataFrame:
    """Recompute scores for the range of windows that each rep's ``changed_loads`` can affect."""
    affected_ranges = changed_loads.groupBy("user_id").agg(
        F.min("first_run").alias("from_run"),
        F.max(last_run_in_window(run_grid, policy)).alias("to_run"),
    )
    return (
        compute_rolling_scores(
            filter_to_roster(candidates, affected_ranges), run_grid, policy
        )
        .join(affected_ranges, "user_id")
        .filter("run BETWEEN from_run AND to_run")
        .select(
            "user_id",
            run_grid.time(col("run")).alias("window_end"),
            *COUNTERS,
            "qualified"
        )
    )


def start_corrected_scorecard(
    store: Store,
    updates: DataFrame,
    run_at: datetime,
    policy: Policy = STANDARD,
    interval: timedelta | None = None,
) -> StreamingQuery:
    """Keep one run's scores up to date as loads are delivered, corrected, voided or reassigned."""
    seed_scores(store, store.inputs.callins, run_at, policy)

    def process_batch(batch: MicroBatch) -> None:
        refresh_scores(store, batch.rows, run_at, batch.label, policy)

    return start_job(store, "corrected-scorecard", updates, process_batch, interval)
