"""Office presence reports derived from the toggle log."""

from datetime import date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    coalesce,
    col,
    collect_set,
    greatest,
    lag,
    lit,
    max_by,
    sequence,
    size,
    struct,
    when,
    zeroifnull,
)

from lanewright.functions.times import (
    HOUR,
    TimeGrid,
    timestamp_literal,
    seconds_between,
    utc_date,
    weekday_name,
)
from lanewright.operators.logs import dispatches
from lanewright.operators.rejects import get_valid_records
from lanewright.operators.roster import (
    TOGGLE_ORDER,
    validate_toggles,
    is_present,
    is_qualified,
)
from lanewright.operators.running import max_before, min_after, with_running_aggregates
from lanewright.policy import STANDARD, Policy


def compute_presence_intervals(toggles: DataFrame) -> DataFrame:
    """Return each user's in-office intervals; the last one may be open-ended.

    Users start out of the office. Toggles with the same timestamp are deduplicated to the one
    with the highest ``event_id``.
    """
    present = col("present")
    states = (
        get_valid_records(validate_toggles(toggles))
        .groupBy("user_id", "ts")
        .agg(max_by(is_present("toggle"), "event_id").alias("present"))
    )
    states_with_bounds = with_running_aggregates(
        states,
        "user_id",
        ["ts"],
        last_in=max_before(when(present, col("ts"))),
        last_out=max_before(when(~present, col("ts"))),
        ended_at=min_after(when(~present, col("ts"))),
    )
    return states_with_bounds.filter(
        "present AND (last_in IS NULL OR last_out > last_in)"
    ).select(
        "user_id",
        col("ts").alias("started_at"),
        "ended_at",
        seconds_between("ts", "ended_at").alias("duration_seconds"),
    )


def compute_hourly_coverage(
    reps: DataFrame,
    toggles: DataFrame,
    reassignments: DataFrame,
    start: datetime,
    end: datetime,
    policy: Policy = STANDARD,
) -> DataFrame:
    """Return the opening headcount and dispatch count for each hour from ``start`` to ``end``.

    Toggles are reduced to one state per rep and hour, then the state changes are summed per hour.
    """
    hours = TimeGrid(start, HOUR)
    states = (
        toggles.filter(col("ts") <= timestamp_literal(end))
        .groupBy("user_id", greatest(hours.ceil("ts"), lit(0)).alias("hour"))
        .agg(
            max_by(is_present("toggle").cast("int"), struct(*TOGGLE_ORDER)).alias(
                "present"
            )
        )
        .join(reps.select("user_id", "qualified"), "user_id")
    )
    was_present = lag("present", 1, 0).over(
        Window.partitionBy("user_id").orderBy("hour")
    )
    presence_deltas = states.withColumn("change", col("present") - was_present).select(
        "hour",
        col("change").alias("present_reps"),
        when(is_qualified(), col("change")).alias("qualified_present"),
    )
    dispatch_events = (
        dispatches(reassignments, policy)
        .select(
            "change_id",
            hours.floor("changed_at").alias("hour"),
            lit(1).alias("dispatches"),
        )
        .distinct()
    )
    hour_spine = reps.sparkSession.range(hours.number(end) + 1).toDF("hour")
    headcount_cols = ("present_reps", "qualified_present")
    hourly = (
        hour_spine.unionByName(presence_deltas, allowMissingColumns=True)
        .unionByName(dispatch_events, allowMissingColumns=True)
        .filter(col("hour").between(0, hours.number(end)))
        .groupBy("hour")
        .agg(
            *(
                zeroifnull(F.sum(name)).alias(name)
                for name in (*headcount_cols, "dispatches")
            )
        )
    )
    # An unpartitioned window is safe here: there is one row per hour, regardless of log size.
    running_window = Window.orderBy("hour").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return hourly.select(
        hours.time(col("hour")).alias("hour_start"),
        *(F.sum(name).over(running_window).alias(name) for name in headcount_cols),
        "dispatches",
    )


def compute_schedule_adherence(
    reps: DataFrame, toggles: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Compare each rep's scheduled days with the days they toggled in, over an inclusive range."""
    attendance = (
        toggles.filter(is_present("toggle"))
        .select("user_id", utc_date("ts").alias("day"))
        .filter(col("day").between(str(start_date), str(end_date)))
        .groupBy("user_id")
        .agg(collect_set("day").alias("attended"))
    )
    date_range = sequence(
        *(lit(str(day)).cast("date") for day in (start_date, end_date))
    )
    scheduled = F.filter(
        date_range, lambda day: array_contains("work_days", weekday_name(day))
    )
    date_arrays = {
        "scheduled_days": col("scheduled"),
        "attended_days": col("attended"),
        "missed_days": array_except("scheduled", "attended"),
        "extra_days": array_except("attended", "scheduled"),
    }
    return (
        reps.join(attendance, "user_id", "left")
        .withColumns(
            {"scheduled": scheduled, "attended": coalesce("attended", array())}
        )
        .select(
            "user_id",
            *(
                size(dates).cast("bigint").alias(name)
                for name, dates in date_arrays.items()
            ),
        )
    )
