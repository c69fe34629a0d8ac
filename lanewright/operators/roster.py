"""Roster flags, type conversions, reporting and update requests.

The stored roster keeps ``qualified`` and ``last_used`` as strings, exactly as exported, so that
a job that updates one field leaves the others unchanged. Unless noted otherwise, every function
here expects the roster in this stored format.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_contains, coalesce, col, from_json, lit, when

from lanewright.functions.documents import (
    STRICT_JSON_OPTIONS,
    is_json_object,
    variant_to_string,
)
from lanewright.functions.numbers import truncated_percent
from lanewright.functions.times import (
    WEEKDAYS,
    as_utc,
    format_iso_time,
    parse_iso_time,
    weekdays_in_text,
)
from lanewright.operators.ordering import latest_per_key
from lanewright.operators.rejects import get_valid_records, build_rejects
from lanewright.operators.reuse import evaluated_once
from lanewright.operators.scoring import COUNTERS
from lanewright.policy import STANDARD, Policy
from lanewright.sources.schemas import ROSTER_ITEM_SCHEMA
from lanewright.sources.tables import quoted

# Only exact matches count as "in the office" and "qualified"; any other value is treated as false.
IN_OFFICE = "yes"
OUT_OF_OFFICE = "no"
QUALIFIED = "true"

# Roster fields that are always excluded from the report.
PRIVATE_FIELDS = ("email", "manager_email", "work_days", "movements")

# Ordering columns for deduplicating a rep's requests; the highest value wins.
TOGGLE_ORDER = ("ts", "event_id")
PUT_ORDER = ("put_at", "put_id")


def is_qualified() -> Column:
    """Return the stored ``qualified`` flag as a non-null boolean."""
    return col("qualified").eqNullSafe(QUALIFIED)


def is_present(status_col: str = "in_office") -> Column:
    """Return whether an office status or toggle marks the rep as in the office; never null."""
    return col(status_col).eqNullSafe(IN_OFFICE)


def is_eligible() -> Column:
    """Return whether a rep can be assigned loads from the queue."""
    return is_qualified() & is_present()


def typed_roster(reps: DataFrame) -> DataFrame:
    """Convert ``qualified`` to a boolean and ``last_used`` to a timestamp (null if never used)."""
    return reps.withColumns(
        {"qualified": is_qualified(), "last_used": parse_iso_time("last_used")}
    )


def to_stored_roster(typed_df: DataFrame) -> DataFrame:
    """Convert the output of ``typed_roster`` back to the stored format."""
    return typed_df.withColumns(
        {
            "qualified": col("qualified").cast("string"),
            "last_used": format_iso_time("last_used"),
        }
    )


def to_roster_rows(scored_df: DataFrame, roster: DataFrame) -> DataFrame:
    """Convert newly scored reps to the columns and stored format of ``roster``."""
    qualified_str = col("qualified").cast("string")
    return scored_df.withColumn("qualified", qualified_str).select(
        *map(quoted, roster.columns)
    )


def works_on(weekday: str) -> Column:
    """Return whether ``work_days`` contains an exact match for ``weekday``."""
    return coalesce(array_contains("work_days", weekday), lit(False))


def with_office_status(reps: DataFrame, run_at: datetime) -> DataFrame:
    """Set ``in_office`` by whether the run's weekday is a work day, overriding earlier toggles."""
    weekday = WEEKDAYS[as_utc(run_at).weekday()]
    return reps.withColumn(
        "in_office", when(works_on(weekday), IN_OFFICE).otherwise(OUT_OF_OFFICE)
    )


def with_rates(reps: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Add integer percentages and ``check_passed``, based on the counters, not the stored flag."""
    rates_df = reps.withColumns(
        {
            "tracking": truncated_percent("track_counter", "load_counter"),
            "ontime": truncated_percent("ontime_counter", "load_counter"),
        }
    )
    meets_tracking = col("tracking") >= policy.min_tracked_pct
    meets_ontime = col("ontime") >= policy.min_ontime_pct
    return rates_df.withColumn(
        "check_passed", coalesce(meets_tracking & meets_ontime, lit(False))
    )


def drop_private_fields(reps: DataFrame) -> DataFrame:
    """Drop ``PRIVATE_FIELDS`` from the roster; all other columns pass through."""
    return reps.drop(*PRIVATE_FIELDS)


def build_roster_report(reps: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Return each rep with percentages and a pass flag, minus private fields. Needs no shuffle."""
    return with_rates(drop_private_fields(typed_roster(reps)), policy)


def _is_null_or_empty(user_id: Column) -> Column:
    return user_id.isNull() | (user_id == "")


def validate_toggles(toggles: DataFrame) -> DataFrame:
    """Add a rejection ``reason`` to invalid toggles. The toggle value itself is not validated."""
    return toggles.withColumn(
        "reason", when(_is_null_or_empty(col("user_id")), "missing_key")
    )


def get_rejected_toggles(toggles: DataFrame) -> DataFrame:
    """Return reject records for toggles with a missing ``user_id``."""
    return build_rejects(validate_toggles(toggles), "toggles", col("event_id"))


def get_latest_toggles(toggles: DataFrame) -> DataFrame:
    """Return the latest valid toggle for each ``user_id``."""
    return latest_per_key(
        get_valid_records(validate_toggles(toggles)), ["user_id"], TOGGLE_ORDER
    )


def build_toggled_rows(reps: DataFrame, latest_toggles: DataFrame) -> DataFrame:
    """Return each toggled rep's row with its new ``in_office``; unknown ids get nulls elsewhere."""
    joined_df = latest_toggles.select("user_id", col("toggle").alias("_toggle")).join(
        reps, "user_id", "left"
    )
    return joined_df.withColumn("in_office", col("_toggle")).drop("_toggle")


def validate_puts(puts: DataFrame) -> DataFrame:
    """Add a rejection ``reason`` to invalid roster writes."""
    item = col("item")
    user_id = variant_to_string(
        from_json(item, "user_id variant", STRICT_JSON_OPTIONS)["user_id"]
    )
    reason = when(~is_json_object(item), "bad_json").when(
        _is_null_or_empty(user_id), "missing_key"
    )
    return evaluated_once(puts, reason=reason)


def get_rejected_puts(puts: DataFrame) -> DataFrame:
    """Return reject records for roster writes that are not JSON objects or lack a ``user_id``."""
    return build_rejects(validate_puts(puts), "roster_puts", col("put_id"))


def get_latest_puts(puts: DataFrame) -> DataFrame:
    """Return the latest ``parse_puts`` row for each ``user_id``."""
    return latest_per_key(parse_puts(puts), ["user_id"], PUT_ORDER)


def parse_puts(puts: DataFrame) -> DataFrame:
    """Parse each valid write into a full roster row followed by the ``PUT_ORDER`` columns.

    Missing fields are null. If ``days`` is a single string, its weekday names are extracted.
    """
    fields = col("fields")
    days_text = variant_to_string(fields["days"])
    work_days = when(days_text.isNotNull(), weekdays_in_text(days_text)).otherwise(
        fields["days"].try_cast("array<string>")
    )
    parsed_df = evaluated_once(
        get_valid_records(validate_puts(puts)),
        fields=from_json("item", ROSTER_ITEM_SCHEMA, STRICT_JSON_OPTIONS),
    )
    return parsed_df.select(
        *(
            variant_to_string(fields[name]).alias(name)
            for name in ("user_id", "email", "manager_email")
        ),
        work_days.alias("work_days"),
        variant_to_string(fields["inOffice"]).alias("in_office"),
        variant_to_string(fields["qualified"]).alias("qualified"),
        *(fields[name].try_cast("bigint").alias(name) for name in COUNTERS),
        fields["movements"].try_cast("array<string>").alias("movements"),
        variant_to_string(fields["last_used"]).alias("last_used"),
        *PUT_ORDER,
    )
