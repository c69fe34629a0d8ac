"""Validate loads, compute delivery times and delays, and identify pending loads."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, posexplode, when

from lanewright.functions.stops import (
    appointment_of,
    get_arrival_time,
    final_stop,
    may_arrive_after,
)
from lanewright.functions.times import timestamp_literal, seconds_between
from lanewright.operators.ordering import latest_per_key
from lanewright.operators.rejects import is_accepted, get_valid_records, build_rejects
from lanewright.operators.reuse import evaluated_once
from lanewright.policy import STANDARD, Policy

# Ordering columns for last-write-wins resolution of updates to the same load.
UPDATE_ORDER = ("updated_at", "update_id")

# Load fields required for scoring.
SCORED_FIELDS = ("id", "dispatcher_user_id", "status", "stops")


def with_final_stop(loads: DataFrame) -> DataFrame:
    """Add ``final_stop`` and its ``appointment`` and ``arrival``; each may be null."""
    stop = col("final_stop")
    loads_with_stop = loads.withColumn("final_stop", final_stop(col("stops")))
    return evaluated_once(
        loads_with_stop,
        appointment=appointment_of(stop),
        arrival=get_arrival_time(stop),
    )


def explode_stops(loads: DataFrame) -> DataFrame:
    """Return one row per stop of each load, with its fields and 1-based position as ``stop_no``."""
    stop_arrays = loads.select(col("id").alias("movement_id"), "stops").distinct()
    stops = stop_arrays.select(
        "movement_id", posexplode("stops").alias("index", "stop")
    )
    return stops.select("movement_id", (col("index") + 1).alias("stop_no"), "stop.*")


def is_delivered(policy: Policy = STANDARD) -> Column:
    """Return whether a load has the delivered status."""
    return col("status") == policy.delivered_status


def is_in_queue(policy: Policy = STANDARD) -> Column:
    """Return whether a load is assigned to the queue user rather than a rep."""
    return col("dispatcher_user_id") == policy.queue_user


def is_pending(policy: Policy = STANDARD) -> Column:
    """Return whether a load is queued with any non-null status except void, including delivered."""
    return is_in_queue(policy) & (col("status") != policy.void_status)


def validate_loads(loads: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Apply ``with_final_stop`` and add a reject ``reason`` for invalid delivered loads."""
    reject_reason = (
        when(col("final_stop").isNull(), "no_final_stop")
        .when(col("appointment").isNull(), "bad_appointment")
        .when(col("arrival").isNull(), "bad_arrival")
    )
    return with_final_stop(loads).withColumn(
        "reason", when(is_delivered(policy), reject_reason)
    )


def filter_recent_or_invalid(
    loads: DataFrame, cutoff: datetime, policy: Policy = STANDARD
) -> DataFrame:
    """Return the validated loads that a run either scores or rejects, pruned for caching.

    Both outputs can then share one scan of the loads. Only invalid loads keep their stops.
    """
    is_invalid = col("reason").isNotNull()
    return (
        validate_loads(loads.filter(is_delivered(policy)), policy)
        .filter(is_invalid | (col("arrival") > timestamp_literal(cutoff)))
        .withColumn("stops", when(is_invalid, col("stops")))
        .drop("final_stop")
    )


def drop_derived_columns(validated_loads: DataFrame) -> DataFrame:
    """Drop the columns added by ``with_final_stop``."""
    return validated_loads.drop("final_stop", "appointment", "arrival")


def get_load_rejects(validated_loads: DataFrame) -> DataFrame:
    """Return reject records for the loads that failed validation."""
    return build_rejects(drop_derived_columns(validated_loads), "movements", col("id"))


def evaluate_punctuality(
    validated_loads: DataFrame, policy: Policy = STANDARD, *extra_cols: Column | str
) -> DataFrame:
    """Return the valid delivered loads with their delay, without deduplicating.

    A load is on time up to and including the end of the grace period.
    """
    delay = seconds_between("appointment", "arrival")
    return get_valid_records(validated_loads.filter(is_delivered(policy))).select(
        col("id").alias("movement_id"),
        col("dispatcher_user_id").alias("user_id"),
        "appointment",
        "arrival",
        delay.alias("delay_seconds"),
        (delay <= policy.grace_seconds).alias("on_time"),
        *extra_cols,
    )


def deliveries(
    loads: DataFrame,
    policy: Policy = STANDARD,
    *extra_cols: Column | str,
    after: datetime | None = None,
) -> DataFrame:
    """Return one row per delivered load whose final stop has a parseable appointment and arrival.

    Stops are reduced to the required values before the deduplication shuffle.

    Args:
        extra_cols: Additional columns to select, computed from the load and its ``final_stop``.
        after: Keep only arrivals strictly after this timestamp.
    """
    if after is None:
        validated_loads = validate_loads(loads, policy)
    else:
        candidates = loads.filter(may_arrive_after(col("stops"), after))
        validated_loads = validate_loads(candidates, policy).filter(
            col("arrival") > timestamp_literal(after)
        )
    return evaluate_punctuality(validated_loads, policy, *extra_cols).dropDuplicates(
        ["movement_id"]
    )


def get_pending_ids(loads: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Return the distinct ``movement_id`` values of pending loads."""
    return (
        loads.filter(is_pending(policy))
        .select(col("id").alias("movement_id"))
        .distinct()
    )


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest accepted update per load, with all load and ``UPDATE_ORDER`` columns."""
    return latest_per_key(
        updates.filter(is_accepted()).drop("status_code"), ["id"], UPDATE_ORDER
    )


def get_update_rejects(updates: DataFrame) -> DataFrame:
    """Return reject records for the updates that the load service did not accept."""
    failed_updates = updates.filter(~is_accepted()).withColumn(
        "reason", lit("http_status")
    )
    return build_rejects(failed_updates, "movement_updates", col("update_id"))
