"""Reports on position tracking quality, beyond the scorecard's pass/fail check.

Call-ins can be heavily skewed by a single stuck device, so these reports avoid sorting all of a
load's call-ins in a single task.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bit_count,
    bit_or,
    bool_or,
    col,
    collect_set,
    count,
    count_if,
    element_at,
    expr,
    greatest,
    inline,
    lag,
    lit,
    max_by,
    min_by,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from lanewright.functions.geo import haversine_km
from lanewright.functions.numbers import floor_div
from lanewright.functions.times import (
    HOURLY_GRID,
    MICROSECOND,
    TimeGrid,
    build_daily_run_grid,
    micros_between,
)
from lanewright.operators.loads import deliveries
from lanewright.operators.scoring import get_latest_per_rep, filter_to_roster
from lanewright.operators.tracking import (
    MAX_TRACKING_GAP,
    to_positions,
    fixes,
    is_tracked,
    get_last_positions,
    latest_position_aggs,
    with_tracking,
)
from lanewright.policy import STANDARD, Policy

# A load's call-ins are processed in chunks of this many sequence numbers.
CALLINS_PER_CHUNK = 8192


def count_untracked_causes(
    reps: DataFrame,
    loads: DataFrame,
    callins: DataFrame,
    run_at: datetime,
    policy: Policy = STANDARD,
) -> DataFrame:
    """Count the scored loads that failed the tracking check, by rep and cause."""
    positions = get_last_positions(callins, bool_or(is_tracked()).alias("once_tracked"))
    outcomes = with_tracking(
        deliveries(loads, policy, after=policy.cutoff(run_at)), positions
    )
    cause = (
        when(col("last_seq").isNull(), "no_callins")
        .when(col("longitude_seq").isNull(), "no_pair")
        .when(col("once_tracked"), "erased")
        .otherwise("only_zeros")
    )
    untracked = get_latest_per_rep(outcomes.withColumn("cause", cause), policy).filter(
        "NOT tracked"
    )
    cause_counts = untracked.groupBy("user_id", "cause").agg(
        count("*").alias("loads"),
        min_by("movement_id", "recency_rank").alias("latest_movement_id"),
    )
    return filter_to_roster(cause_counts, reps)


def _block() -> Column:
    """Return the index of the call-in's block of 64 sequence numbers."""
    return floor_div(col("callin_seq"), 64)


def _count_distinct_callins_in_block() -> Column:
    """Count the distinct call-ins in a ``_block`` using a bitmap of their sequence numbers."""
    return bit_count(bit_or(expr("shiftleft(1L, int(pmod(callin_seq, 64)))")))


def compute_tracking_gaps(
    callins: DataFrame, max_gap: timedelta = MAX_TRACKING_GAP
) -> DataFrame:
    """Compute each load's fix count, time span, longest gap and number of gaps over ``max_gap``.

    Fixes are pre-aggregated by timestamp, in case the device clock is also stuck. Gaps are then
    measured in two stages: within each hourly bucket of a load, then between its buckets.
    """
    max_gap_micros = max_gap // MICROSECOND
    hour_window = Window.partitionBy("movement_id", "hour").orderBy("called_at")
    hourly_stats = (
        fixes(callins)
        .groupBy("movement_id", "called_at", _block())
        .agg(_count_distinct_callins_in_block().alias("fixes"))
        .withColumn("hour", HOURLY_GRID.floor("called_at"))
        .withColumn(
            "gap", micros_between(lag("called_at").over(hour_window), "called_at")
        )
        .groupBy("movement_id", "hour")
        .agg(
            F.sum("fixes").alias("fixes"),
            F.min("called_at").alias("first_at"),
            F.max("called_at").alias("last_at"),
            when(F.sum("fixes") > 1, zeroifnull(F.max("gap"))).alias("longest"),
            count_if(col("gap") > max_gap_micros).alias("silences"),
        )
    )
    load_window = Window.partitionBy("movement_id").orderBy("hour")
    return (
        hourly_stats.withColumn(
            "gap", micros_between(lag("last_at").over(load_window), "first_at")
        )
        .groupBy("movement_id")
        .agg(
            F.sum("fixes").alias("fixes"),
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            floor_div(F.max(greatest("gap", "longest")), 1_000_000).alias(
                "longest_gap_seconds"
            ),
            (F.sum("silences") + count_if(col("gap") > max_gap_micros)).alias(
                "long_gaps"
            ),
        )
    )


def build_legs(callins: DataFrame, piece_size: int = CALLINS_PER_CHUNK) -> DataFrame:
    """Pair each fix (``end``) with the previous fix in the load's sequence (``start``).

    Fixes are collected into chunks by sequence number, which also deduplicates them before the
    shuffle. Only each chunk's first and last fix are shuffled again, to link adjacent chunks.
    """
    fix = struct("callin_seq", "latitude", "longitude", "called_at")
    chunks = (
        fixes(callins)
        .groupBy("movement_id", floor_div(col("callin_seq"), piece_size).alias("piece"))
        .agg(sort_array(collect_set(fix)).alias("route"))
    )
    route = col("route")
    fix_pairs = arrays_zip(
        route.alias("start"), F.slice(route, 2, piece_size).alias("end")
    )
    load_window = Window.partitionBy("movement_id").orderBy("piece")
    prev_chunk_end = lag(element_at(route, -1)).over(load_window)
    inner_legs = chunks.select("movement_id", inline(fix_pairs))
    boundary_legs = chunks.select(
        "movement_id", prev_chunk_end.alias("start"), route[0].alias("end")
    )
    return inner_legs.unionByName(boundary_legs).dropna(subset=["start", "end"])


def find_position_jumps(
    callins: DataFrame, max_speed_kmh: float = 130, tolerance_km: float = 20
) -> DataFrame:
    """Return the fixes that are further from the previous fix than a truck could have driven."""
    elapsed_seconds = floor_div(
        F.abs(micros_between("start.called_at", "end.called_at")), 1_000_000
    )
    legs = build_legs(callins).select(
        "movement_id",
        "end.callin_seq",
        col("start.callin_seq").alias("previous_seq"),
        haversine_km(col("start"), col("end")).alias("distance_km"),
        elapsed_seconds.alias("elapsed_seconds"),
    )
    max_distance_km = tolerance_km + max_speed_kmh * col("elapsed_seconds") / 3600
    return legs.filter(col("distance_km") > max_distance_km)


def _get_positions_by_run(callins: DataFrame, run_grid: TimeGrid) -> DataFrame:
    """Return the latest position and call-in count per load and first run to see the call-ins."""
    return (
        to_positions(callins)
        .groupBy("movement_id", run_grid.ceil("received_at").alias("seen_in"), _block())
        .agg(*latest_position_aggs(), _count_distinct_callins_in_block().alias("calls"))
        .groupBy("movement_id", "seen_in")
        .agg(*latest_position_aggs(), F.sum("calls").alias("calls"))
    )


def find_tracking_restatements(
    loads: DataFrame, callins: DataFrame, run_at: datetime, policy: Policy = STANDARD
) -> DataFrame:
    """Return the deliveries whose tracking status changed after the first daily run to score them.

    Call-ins are pre-aggregated to one row per load and run before the join with deliveries.
    """
    run_grid = build_daily_run_grid(run_at)
    seen_by_first_run = col("seen_in") <= col("scored_in")
    position_aggs = (
        max_by(axis, when(condition, col(f"{axis}_seq"))).alias(f"{axis}_{suffix}")
        for suffix, condition in (("then", seen_by_first_run), ("now", lit(True)))
        for axis in ("latitude", "longitude")
    )
    return (
        deliveries(loads, policy)
        .withColumn("scored_in", run_grid.ceil("arrival"))
        .join(_get_positions_by_run(callins, run_grid), "movement_id")
        .groupBy("movement_id", "user_id", "scored_in")
        .agg(
            *position_aggs,
            F.sum(when(~seen_by_first_run, col("calls"))).alias("late_callins"),
        )
        .select(
            "movement_id",
            col("user_id").alias("dispatcher_user_id"),
            run_grid.time(col("scored_in")).alias("first_run"),
            is_tracked("latitude_then", "longitude_then").alias("tracked_then"),
            is_tracked("latitude_now", "longitude_now").alias("tracked_now"),
            "late_callins",
        )
        .filter("tracked_then != tracked_now")
    )
