"""Derive load positions from call-ins.

All aggregations here support partial aggregation, so a device that floods the feed is reduced to
one row per task before the shuffle.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, when, zeroifnull

# A load with no position fix for longer than this is considered to have stopped reporting.
MAX_TRACKING_GAP = timedelta(hours=4)

# The call-in fields used to compute a load's position.
POSITION_FIELDS = ("movement_id", "callin_seq", "latitude", "longitude")

POSITION_SCHEMA = (
    "movement_id string, last_seq bigint, latitude double, latitude_seq bigint, "
    "longitude double, longitude_seq bigint"
)


def fixes(callins: DataFrame) -> DataFrame:
    """Return the call-ins with a timestamp and in-range, non-zero coordinates."""
    return callins.filter(
        "called_at IS NOT NULL AND latitude BETWEEN -90 AND 90 AND latitude != 0 "
        "AND longitude BETWEEN -180 AND 180 AND longitude != 0"
    )


def to_positions(callins: DataFrame) -> DataFrame:
    """Tag each usable coordinate with the sequence number of its call-in.

    Any non-null latitude is usable; a longitude is usable only if the call-in has a latitude too.
    """
    callin_seq = col("callin_seq")
    has_latitude = col("latitude").isNotNull()
    return callins.withColumns(
        {
            "last_seq": callin_seq,
            "latitude_seq": when(has_latitude, callin_seq),
            "longitude_seq": when(
                has_latitude & col("longitude").isNotNull(), callin_seq
            ),
        }
    )


def latest_position_aggs() -> list[Column]:
    """Return aggregates that merge positions from individual call-ins or previous results.

    Row order and duplicates do not affect the result. A later zero overwrites an earlier
    coordinate.
    """
    return [
        F.max("last_seq").alias("last_seq"),
        max_by("latitude", "latitude_seq").alias("latitude"),
        F.max("latitude_seq").alias("latitude_seq"),
        max_by("longitude", "longitude_seq").alias("longitude"),
        F.max("longitude_seq").alias("longitude_seq"),
    ]


def get_last_positions(callins: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return one row per load with call-ins, with ``POSITION_SCHEMA`` plus any ``extra_aggs``."""
    return (
        to_positions(callins)
        .groupBy("movement_id")
        .agg(*latest_position_aggs(), *extra_aggs)
    )


def is_tracked(
    latitude_col: str = "latitude", longitude_col: str = "longitude"
) -> Column:
    """Return whether both coordinates are non-null and non-zero."""
    return (zeroifnull(latitude_col) != 0) & (zeroifnull(longitude_col) != 0)


def with_tracking(loads: DataFrame, positions: DataFrame) -> DataFrame:
    """Add each load's last position and ``tracked`` flag; loads without call-ins are untracked."""
    return loads.join(positions, "movement_id", "left").withColumn(
        "tracked", is_tracked()
    )
