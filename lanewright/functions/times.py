"""Timestamp parsing, formatting and bucketing. Dates, hours and weeks are in UTC."""

from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    coalesce,
    concat,
    date_format,
    date_from_unix_date,
    expr,
    lit,
    regexp_substr,
    replace,
    timestamp_add,
    timestamp_micros,
    trunc,
    try_to_timestamp,
    unix_micros,
)

from lanewright.functions.numbers import ceil_div, floor_div

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
MICROSECOND = timedelta(microseconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

# The load service formats timestamps as 20240130080000-0600 and uses the offset -0000 for UTC.
COMPACT_FORMAT = "yyyyMMddHHmmss"
COMPACT_UTC_OFFSET = "-0000"
COMPACT_PATTERN = r"^(?!0000)\d{14}(?:Z|[+-]\d\d:?\d\d)\z"
MAX_UTC_OFFSET = 18 * HOUR

# The roster formats UTC timestamps as 2024-01-30T08:00:00, with fractional seconds if nonzero.
ISO_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
ISO_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,6})?\z"


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def timestamp_literal(dt: datetime) -> Column:
    """Build a timestamp literal that does not depend on the system time zone."""
    return lit(as_utc(dt))


def parse_compact_time(text: Column | str) -> Column:
    """Parse a compact timestamp; return null if it is malformed, out of range or has no offset."""
    matched_text = regexp_substr(text, lit(COMPACT_PATTERN))
    return try_to_timestamp(matched_text, lit(f"{COMPACT_FORMAT}[XX][XXX]"))


def format_compact_time(time: Column | str) -> Column:
    """Format a timestamp in the compact format, in UTC."""
    return concat(
        date_format(_to_utc_ntz(time), COMPACT_FORMAT), lit(COMPACT_UTC_OFFSET)
    )


def parse_iso_time(text: Column | str) -> Column:
    """Parse a roster ISO timestamp; return null if it is empty, malformed or out of range."""
    return concat(regexp_substr(text, lit(ISO_PATTERN)), lit("Z")).try_cast("timestamp")


def format_iso_time(time: Column | str) -> Column:
    """Format a timestamp in the roster's ISO format."""
    return replace(date_format(_to_utc_ntz(time), ISO_FORMAT), lit(".000000"))


def _to_utc_ntz(time: Column | str) -> Column:
    epoch_ntz = expr("timestamp_ntz'1970-01-01'")
    return timestamp_add("MICROSECOND", unix_micros(time), epoch_ntz)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in microseconds."""
    return unix_micros(end) - unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in whole seconds, rounded down."""
    return floor_div(micros_between(start, end), 1_000_000)


@dataclass(frozen=True)
class TimeGrid:
    """Evenly spaced timestamps (ticks), with index 0 at ``origin`` and negative indices before."""

    origin: datetime
    step: timedelta

    def floor(self, time: Column | str) -> Column:
        """Return the index of the last tick at or before ``time``."""
        return floor_div(
            unix_micros(time) - self._origin_micros, self.step // MICROSECOND
        )

    def ceil(self, time: Column | str) -> Column:
        """Return the index of the first tick at or after ``time``."""
        return ceil_div(
            unix_micros(time) - self._origin_micros, self.step // MICROSECOND
        )

    def time(self, index: Column) -> Column:
        """Return the timestamp of the tick at ``index``."""
        elapsed_micros = index.cast("bigint") * (self.step // MICROSECOND)
        return timestamp_micros(elapsed_micros + self._origin_micros)

    def number(self, dt: datetime) -> int:
        """Return the index of the last tick at or before the Python datetime ``dt``."""
        return (as_utc(dt) - as_utc(self.origin)) // self.step

    @property
    def _origin_micros(self) -> int:
        return (as_utc(self.origin) - EPOCH) // MICROSECOND


HOURLY_GRID = TimeGrid(EPOCH, HOUR)
DAILY_GRID = TimeGrid(EPOCH, DAY)


def build_daily_run_grid(run_at: datetime) -> TimeGrid:
    """Build a daily grid at ``run_at``'s time of day, with the same indices as ``DAILY_GRID``."""
    return TimeGrid(EPOCH + (as_utc(run_at) - EPOCH) % DAY, DAY)


def day_index_to_date(day_index: Column) -> Column:
    """Convert a tick index from ``DAILY_GRID`` or ``build_daily_run_grid`` to a date."""
    return date_from_unix_date(day_index.cast("int"))


def utc_date(time: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return day_index_to_date(DAILY_GRID.floor(time))


def week_start(time: Column | str) -> Column:
    """Return the Monday of a timestamp's week."""
    return trunc(utc_date(time), "week")


def weekday_name(date: Column | str) -> Column:
    """Return the full English name of a date's weekday."""
    return date_format(date, "EEEE")


def weekdays_in_list(names: Column | str) -> Column:
    """Return the distinct full weekday names in an array (exact matches only), Monday first."""
    return coalesce(array_intersect(lit(list(WEEKDAYS)), names), array())


def weekdays_in_text(text: Column) -> Column:
    """Return the full weekday names that occur as substrings of ``text``, Monday first."""
    return F.filter(lit(list(WEEKDAYS)), lambda name: text.contains(name))
