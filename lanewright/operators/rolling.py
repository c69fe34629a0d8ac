"""Rolling scorecards for many daily runs, computed in a single pass over the deliveries.

Each run counts arrivals up to its run time. Runs are identified by their index in the grid
returned by ``build_daily_run_grid``.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    from_utc_timestamp,
    lag,
    least,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_element_at,
    zeroifnull,
)

from lanewright.functions.times import (
    TimeGrid,
    build_daily_run_grid,
    day_index_to_date,
    timestamp_literal,
)
from lanewright.operators.scoring import (
    COUNTERS,
    count_outcomes,
    get_latest_per_rep,
    newest_first,
    outcomes,
    qualifies,
)
from lanewright.policy import STANDARD, Policy


def get_daily_candidates(
    delivered_df: DataFrame, run_grid: TimeGrid, policy: Policy = STANDARD
) -> DataFrame:
    """Return the outcomes that count in at least one run, with the ``first_run`` including each.

    A load can never count if its rep has ``policy.max_loads`` newer loads on the same run day.
    """
    projected_df = delivered_df.select(
        "user_id", "movement_id", "arrival", "tracked", "on_time"
    )
    daily_df = projected_df.withColumn("first_run", run_grid.ceil("arrival"))
    return get_latest_per_rep(daily_df, policy, "first_run").drop("recency_rank")


def last_run_in_window(run_grid: TimeGrid, policy: Policy = STANDARD) -> Column:
    """Return the last run whose cutoff is before a load's ``arrival``."""
    local_arrival = from_utc_timestamp("arrival", policy.cutoff_zone)
    return run_grid.ceil(local_arrival) + (policy.lookback_days - 1)


def compute_rolling_scores(
    candidates: DataFrame, run_grid: TimeGrid, policy: Policy = STANDARD
) -> DataFrame:
    """Compute counters and ``qualified`` for each ``user_id`` and ``run`` with a counted load.

    A load counts from its first run until it leaves the lookback window or is displaced by
    ``policy.max_loads`` newer loads. Loads with the same run range are pre-aggregated before the
    ranges are exploded. This takes a single shuffle of the ``get_daily_candidates`` output by rep.
    """
    recency_window = Window.partitionBy("user_id").orderBy(*newest_first())
    displaced_at = lag("first_run", policy.max_loads).over(recency_window)
    last_run = least(last_run_in_window(run_grid, policy), displaced_at - 1)
    run_ranges = (
        candidates.withColumn("last_run", last_run)
        .filter("first_run <= last_run")
        .groupBy("user_id", "first_run", "last_run")
        .agg(*count_outcomes())
    )
    return (
        run_ranges.withColumn("run", explode(sequence("first_run", "last_run")))
        .groupBy("user_id", "run")
        .agg(*(F.sum(name).alias(name) for name in COUNTERS))
        .withColumn("qualified", qualifies(policy))
    )


def scorecard_history(
    reps: DataFrame,
    loads: DataFrame,
    callins: DataFrame,
    first_run_at: datetime,
    last_run_at: datetime,
    policy: Policy = STANDARD,
) -> DataFrame:
    """Return one row per rep and ``run_date``, including reps with no loads.

    Every run uses the same time of day as ``first_run_at``.
    """
    run_grid = build_daily_run_grid(first_run_at)
    first_run = run_grid.number(first_run_at)
    last_run = run_grid.number(last_run_at)
    if last_run < first_run:
        raise ValueError("the last run lies before the first")
    outcomes_in_range = outcomes(
        loads, callins, policy, after=policy.cutoff(first_run_at)
    ).filter(col("arrival") <= timestamp_literal(last_run_at))
    scores = compute_rolling_scores(
        get_daily_candidates(outcomes_in_range, run_grid, policy), run_grid, policy
    )
    counters_by_run = map_from_entries(collect_list(struct("run", struct(*COUNTERS))))
    scores_by_rep = (
        scores.filter(col("run").between(first_run, last_run))
        .groupBy("user_id")
        .agg(counters_by_run.alias("by_run"))
    )
    counters = try_element_at("by_run", "run")
    return (
        reps.select("user_id")
        .join(scores_by_rep, "user_id", "left")
        .withColumn("run", explode(sequence(lit(first_run), lit(last_run))))
        .select(
            "user_id",
            day_index_to_date(col("run")).alias("run_date"),
            *(zeroifnull(counters[name]).alias(name) for name in COUNTERS),
        )
        .withColumn("qualified", qualifies(policy))
    )
