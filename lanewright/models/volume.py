"""Forecast the number of loads dispatched from the queue."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    least,
    lit,
    pmod,
    when,
    zeroifnull,
)

from lanewright.functions.times import HOUR, TimeGrid, timestamp_literal
from lanewright.operators.logs import dispatches
from lanewright.operators.reuse import checkpoint_eagerly
from lanewright.policy import STANDARD, Policy

HOURS_PER_WEEK = 168


def forecast_hourly_volume(
    reassignments: DataFrame,
    week_start: datetime,
    policy: Policy = STANDARD,
    half_life_weeks: float = 4,
) -> DataFrame:
    """Return the ``forecast`` and the ``dispatches`` logged so far for each hour of a week.

    The forecast is the exponentially weighted mean of the same hour in earlier weeks. From the
    first logged dispatch onward, hours without dispatches count as zero.
    """
    hour_grid = TimeGrid(week_start, HOUR)
    hour = col("hour")
    hourly_counts = checkpoint_eagerly(
        dispatches(reassignments, policy)
        .filter(
            col("changed_at") < timestamp_literal(week_start + HOURS_PER_WEEK * HOUR)
        )
        .groupBy(hour_grid.floor("changed_at").alias("hour"))
        .agg(count_distinct("change_id").alias("count"))
    )
    first_hour = hourly_counts.agg(least(F.min(hour), lit(0))).first()[0]
    calendar = reassignments.sparkSession.range(first_hour, HOURS_PER_WEEK).toDF("hour")
    count = zeroifnull("count")
    weight = when(hour < 0, F.pow(2, hour / (half_life_weeks * HOURS_PER_WEEK)))
    return (
        calendar.join(hourly_counts, "hour", "left")
        .groupBy(hour_grid.time(pmod(hour, lit(HOURS_PER_WEEK))).alias("hour_start"))
        .agg(
            F.sum(when(hour >= 0, count)).alias("dispatches"),
            zeroifnull(F.sum(weight * count) / F.sum(weight)).alias("forecast"),
        )
    )
