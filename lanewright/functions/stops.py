"""Helpers for selecting stops from a load's stop array and parsing their timestamps."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_max,
    array_position,
    array_size,
    coalesce,
    get,
    lit,
    reverse,
    zeroifnull,
)

from lanewright.functions.times import (
    MAX_UTC_OFFSET,
    as_utc,
    parse_compact_time,
    seconds_between,
)


def get_stop_by_sequence(stops: Column, sequence: Column) -> Column:
    """Return the last array element with the given ``movement_sequence``, or null.

    Avoids higher-order functions, which would disable whole-stage codegen for the scan.
    """
    position_from_end = array_position(reverse(stops["movement_sequence"]), sequence)
    return get(stops, (array_size(stops) - position_from_end).cast("int"))


def get_first_stop(stops: Column) -> Column:
    """Return the stop with sequence 1."""
    return get_stop_by_sequence(stops, lit(1))


def final_stop(stops: Column) -> Column:
    """Return the stop whose sequence equals the stop count, regardless of its array position."""
    return get_stop_by_sequence(stops, array_size(stops))


def stop_count(stops: Column | str) -> Column:
    """Return the number of stops, or 0 if the array is null."""
    return zeroifnull(array_size(stops))


def appointment_of(stop: Column) -> Column:
    """Return the end of a stop's scheduled window, or its start if the end is null.

    An end that is present but unparseable yields null rather than falling back to the start.
    """
    return parse_compact_time(
        coalesce(stop["sched_arrive_late"], stop["sched_arrive_early"])
    )


def get_arrival_time(stop: Column) -> Column:
    """Return a stop's actual arrival time, or null if it is missing or unparseable."""
    return parse_compact_time(stop["actual_arrival"])


def may_arrive_after(stops: Column, cutoff: datetime) -> Column:
    """Return false if a string comparison rules out any arrival after ``cutoff``, at any offset.

    Timestamp parsing is the most expensive part of reading loads; this prefilter skips it for old
    loads.
    """
    earliest_local_time = as_utc(cutoff) - MAX_UTC_OFFSET
    return array_max(
        stops["actual_arrival"]
    ) >= f"{earliest_local_time:%Y%m%d%H%M%S}".zfill(14)


def get_delay_seconds(stop: Column) -> Column:
    """Return the seconds from a stop's appointment to its arrival, negative if early."""
    return seconds_between(appointment_of(stop), get_arrival_time(stop))
