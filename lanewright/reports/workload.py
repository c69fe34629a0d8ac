"""Reports on load ownership history and peak concurrent loads per rep."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when, zeroifnull

from lanewright.functions.stops import get_arrival_time, final_stop
from lanewright.functions.times import HOURLY_GRID, timestamp_literal
from lanewright.operators.rejects import is_accepted
from lanewright.operators.reuse import evaluated_once
from lanewright.operators.running import (
    max_before,
    min_after,
    sum_before,
    with_running_aggregates,
)
from lanewright.policy import STANDARD, Policy


def build_ownership_history(reassignments: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each load's dispatcher, one row per accepted reassignment.

    ``chain_broken`` flags a reassignment whose ``from_user_id`` is not the previous owner.
    """
    order_cols = ["changed_at", "change_id"]
    changes = with_running_aggregates(
        reassignments.filter(is_accepted()).drop("status_code").distinct(),
        "movement_id",
        order_cols,
        earlier=sum_before(lit(1)),
        previous=max_before(struct(*order_cols, "to_user_id")),
        valid_to=min_after(col("changed_at")),
    )
    owner_mismatch = col("from_user_id") != col("previous.to_user_id")
    return changes.select(
        "change_id",
        "movement_id",
        col("to_user_id").alias("user_id"),
        (col("earlier") + 1).alias("version_no"),
        col("changed_at").alias("valid_from"),
        "valid_to",
        coalesce(owner_mismatch, lit(False)).alias("chain_broken"),
    )


def peak_loads(
    reps: DataFrame, loads: DataFrame, run_at: datetime, policy: Policy = STANDARD
) -> DataFrame:
    """Compute each rep's peak open load count, when it first occurred and the count at ``run_at``.

    A load is open from booking until arrival. Peaks are first computed per rep and hourly bucket,
    then offset by the number of loads already open at the start of the bucket.
    """
    status = col("status")
    booked_loads = loads.filter(
        col("booked_at").isNotNull() & ~status.eqNullSafe(policy.void_status)
    )
    is_still_open = col("arrival").isNull() & ~status.eqNullSafe(
        policy.delivered_status
    )
    deltas = (
        evaluated_once(booked_loads, arrival=get_arrival_time(final_stop(col("stops"))))
        .filter((col("arrival") > col("booked_at")) | is_still_open)
        .select(
            "id", col("dispatcher_user_id").alias("user_id"), "booked_at", "arrival"
        )
        .distinct()
        .selectExpr("user_id", "stack(2, booked_at, 1, arrival, -1) AS (at, change)")
        .filter("at IS NOT NULL")
        .groupBy("user_id", "at")
        .agg(F.sum("change").alias("change"))
    )
    hour_window = Window.partitionBy("user_id", "hour").orderBy("at")
    # Negate the level so that min() picks the highest one, breaking ties by earliest time.
    peak_sort_key = struct((-col("level")).alias("depth"), "at")
    delta_as_of_run = when(col("at") <= timestamp_literal(run_at), col("change"))
    hourly_stats = (
        deltas.withColumn("hour", HOURLY_GRID.floor("at"))
        .withColumn("level", F.sum("change").over(hour_window))
        .groupBy("user_id", "hour")
        .agg(
            F.sum("change").alias("net"),
            F.sum(delta_as_of_run).alias("open_now"),
            F.min(peak_sort_key).alias("peak"),
        )
    )
    opening_count = F.sum("net").over(
        Window.partitionBy("user_id").orderBy("hour")
    ) - col("net")
    peaks = (
        hourly_stats.withColumns(
            {"level": opening_count - col("peak.depth"), "at": col("peak.at")}
        )
        .groupBy("user_id")
        .agg(F.min(peak_sort_key).alias("peak"), F.sum("open_now").alias("open_now"))
    )
    return reps.join(peaks, "user_id", "left").select(
        "user_id",
        zeroifnull(-col("peak.depth")).alias("peak_loads"),
        col("peak.at").alias("peak_at"),
        zeroifnull("open_now").alias("open_now"),
    )
