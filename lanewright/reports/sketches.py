"""Approximate reports built on mergeable sketches, whose size is bounded regardless of input."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    unix_date,
    xxhash64,
)

from lanewright.functions.times import (
    DAY,
    build_daily_run_grid,
    day_index_to_date,
    timestamp_literal,
    seconds_between,
    utc_date,
)
from lanewright.operators.loads import deliveries
from lanewright.operators.tracking import fixes
from lanewright.policy import STANDARD, Policy

# Size parameter (k) of the KLL quantile sketch. The rank error is below 0.05%.
QUANTILE_SKETCH_SIZE = 8192

# Log2 of the HyperLogLog bucket count. The standard error is about 0.6%.
DISTINCT_SKETCH_BITS = 15

# Number of loads tracked by the frequent-items sketch. The count error is at most 0.1% of rows.
MAX_FREQUENT_ITEMS = 3000

# Number of intermediate groups that per-task sketches are merged into before the final merge.
MERGE_PARTITIONS = 32


def _channel() -> Column:
    return coalesce("channel", lit("unknown")).alias("channel")


def _quantiles(sketch_col: str, percentiles: Sequence[int]) -> list[Column]:
    return [
        kll_sketch_get_quantile_bigint(sketch_col, lit(percentile / 100)).alias(
            f"p{percentile}_seconds"
        )
        for percentile in percentiles
    ]


def _explode_to_windows(
    daily_sketches: DataFrame,
    first_run_at: datetime,
    last_run_at: datetime,
    lookback_days: int,
) -> DataFrame:
    """Explode each row into one row per ``run_date`` whose lookback window includes its ``day``."""
    run_grid = build_daily_run_grid(first_run_at)
    run_index = explode(
        sequence(unix_date("day"), unix_date("day") + (lookback_days - 1))
    )
    return (
        daily_sketches.withColumn("run", run_index)
        .filter(
            col("run").between(
                run_grid.number(first_run_at), run_grid.number(last_run_at)
            )
        )
        .withColumn("run_date", day_index_to_date(col("run")))
    )


def estimate_rolling_delay_quantiles(
    loads: DataFrame,
    first_run_at: datetime,
    last_run_at: datetime,
    policy: Policy = STANDARD,
) -> DataFrame:
    """Estimate the p50, p90 and p99 delivery delay over each daily run's lookback window.

    Each delivery is added to one daily sketch, and the daily sketches are merged per window.
    """
    day = day_index_to_date(build_daily_run_grid(first_run_at).ceil("arrival")).alias(
        "day"
    )
    recent_deliveries = deliveries(
        loads, policy, after=first_run_at - policy.lookback_days * DAY
    )
    daily_sketches = (
        recent_deliveries.filter(col("arrival") <= timestamp_literal(last_run_at))
        .groupBy(day)
        .agg(
            count("*").alias("loads"),
            kll_sketch_agg_bigint("delay_seconds", QUANTILE_SKETCH_SIZE).alias(
                "delays"
            ),
        )
    )
    return (
        _explode_to_windows(
            daily_sketches, first_run_at, last_run_at, policy.lookback_days
        )
        .groupBy("run_date")
        .agg(
            F.sum("loads").alias("loads"),
            kll_merge_agg_bigint("delays").alias("delays"),
        )
        .select("run_date", "loads", *_quantiles("delays", (50, 90, 99)))
    )


def estimate_callin_lag(callins: DataFrame) -> DataFrame:
    """Estimate call-in ingestion lag per channel, including duplicate rows."""
    lag = col("lag")
    partial_aggs = (
        callins.filter("called_at IS NOT NULL")
        .select(
            _channel(),
            seconds_between("called_at", "received_at").alias("lag"),
            pmod(spark_partition_id(), lit(MERGE_PARTITIONS)).alias("part"),
        )
        .groupBy("channel", "part")
        .agg(
            count("*").alias("row_count"),
            count_if(lag > DAY.total_seconds()).alias("over_one_day"),
            F.max(lag).alias("max_seconds"),
            kll_sketch_agg_bigint(lag, QUANTILE_SKETCH_SIZE).alias("lags"),
        )
    )
    channel_stats = partial_aggs.groupBy("channel").agg(
        F.sum("row_count").alias("row_count"),
        F.sum("over_one_day").alias("over_one_day"),
        F.max("max_seconds").alias("max_seconds"),
        kll_merge_agg_bigint("lags").alias("lags"),
    )
    return channel_stats.select("*", *_quantiles("lags", (50, 95, 99))).drop("lags")


def daily_reporters(callins: DataFrame, run_at: datetime) -> DataFrame:
    """Build a HyperLogLog sketch of loads with a position fix, per channel and ``day``.

    Each day ends at the daily run time.
    """
    day = day_index_to_date(build_daily_run_grid(run_at).ceil("called_at")).alias("day")
    load_sketch = hll_sketch_agg(xxhash64("movement_id"), DISTINCT_SKETCH_BITS)
    return fixes(callins).groupBy(day, _channel()).agg(load_sketch.alias("reporters"))


def estimate_rolling_distinct_loads(
    daily_sketches: DataFrame,
    first_run_at: datetime,
    last_run_at: datetime,
    policy: Policy = STANDARD,
) -> DataFrame:
    """Estimate distinct loads per channel and lookback window from ``daily_reporters`` sketches."""
    return (
        _explode_to_windows(
            daily_sketches, first_run_at, last_run_at, policy.lookback_days
        )
        .groupBy("run_date", "channel")
        .agg(hll_sketch_estimate(hll_union_agg("reporters")).alias("reporting_loads"))
    )


def find_heavy_hitter_loads(callins: DataFrame, min_share: float = 0.015) -> DataFrame:
    """Find loads estimated to account for at least ``min_share`` of the call-ins received on a date.

    A frequent-items sketch finds them in one pass, without shuffling a count for every load.
    """
    k = int(1 / min_share) + 1
    top_k = expr(f"approx_top_k(movement_id, {k}, {max(MAX_FREQUENT_ITEMS, 40 * k)})")
    daily_stats = callins.groupBy(utc_date("received_at").alias("received_date")).agg(
        count("*").alias("day_rows"), top_k.alias("frequent")
    )
    return (
        daily_stats.select(
            "*", inline("frequent").alias("movement_id", "estimated_rows")
        )
        .filter(col("estimated_rows") >= min_share * col("day_rows"))
        .select("received_date", "movement_id", "day_rows", "estimated_rows")
    )
