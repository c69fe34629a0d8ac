"""Roster reports: work days, data quality checks, unknown user IDs and listed loads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    btrim,
    col,
    count,
    count_if,
    explode,
    ifnull,
    lit,
    lower,
    posexplode,
    size,
    when,
)

from lanewright.functions.stops import get_arrival_time, final_stop
from lanewright.functions.times import WEEKDAYS, parse_iso_time, weekdays_in_list
from lanewright.operators.reuse import prepare_lookup_table, sized
from lanewright.operators.roster import (
    IN_OFFICE,
    OUT_OF_OFFICE,
    is_qualified,
    with_rates,
)
from lanewright.operators.scoring import COUNTERS
from lanewright.policy import STANDARD, Policy


def explode_work_days(reps: DataFrame) -> DataFrame:
    """Return one row per rep and scheduled weekday."""
    work_days = reps.withColumn("weekday_name", explode(weekdays_in_list("work_days")))
    weekday_no = array_position(lit(list(WEEKDAYS)), col("weekday_name")).cast("int")
    return work_days.select(
        "weekday_name",
        "user_id",
        weekday_no.alias("weekday_no"),
        is_qualified().alias("qualified"),
    )


def find_roster_issues(reps: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Return one row per rep and failed data quality check.

    The checks cover issues that would break notices, exclude a rep or distort reports.
    """
    duplicate_emails = (
        reps.filter("email != ''").groupBy("email").count().filter("count > 1")
    )
    load_count, tracked_count, on_time_count = map(col, COUNTERS)
    never_used = ifnull("last_used", lit("")) == ""
    counts_in_range = tracked_count.between(0, load_count) & on_time_count.between(
        0, load_count
    )
    # Maps each finding to the condition a valid row must meet. A null result counts as a failure.
    checks = {
        "no_email": col("email") != "",
        "no_manager_email": col("manager_email") != "",
        "shared_email": col("count").isNull(),
        "no_work_days": size(weekdays_in_list("work_days")) > 0,
        "odd_in_office": col("in_office").isin(IN_OFFICE, OUT_OF_OFFICE),
        "bad_last_used": never_used | parse_iso_time("last_used").isNotNull(),
        "bad_counters": counts_in_range & (load_count <= policy.max_loads),
        "flag_mismatch": is_qualified() == col("check_passed"),
    }
    findings = array(
        *(when(is_valid, None).otherwise(name) for name, is_valid in checks.items())
    )
    return (
        with_rates(reps, policy)
        .join(prepare_lookup_table(sized(duplicate_emails)), "email", "left")
        .select("user_id", explode(findings).alias("finding"))
        .filter("finding IS NOT NULL")
    )


def find_unknown_user_ids(
    reps: DataFrame, loads: DataFrame, toggles: DataFrame, policy: Policy = STANDARD
) -> DataFrame:
    """Find user IDs in loads and toggles that are not on the roster, with a suggested match.

    Loads with these IDs are not credited to any rep, and their toggles create stub roster rows.
    A match is suggested only if exactly one rep has the same ID after trimming and lowercasing.
    """
    load_refs = loads.select("dispatcher_user_id", lit("loads"), "id")
    toggle_refs = toggles.select(
        "user_id", lit("toggles"), col("event_id").cast("string")
    )
    user_refs = (
        load_refs.union(toggle_refs).toDF("user_id", "kind", "record").distinct()
    )
    normalized_id = lower(btrim("user_id", lit(" \t\r\n"))).alias("plain")
    match_candidates = reps.groupBy(normalized_id).agg(
        count("*").alias("reps"), F.min("user_id").alias("meant")
    )
    return (
        user_refs.filter(~col("user_id").isin("", policy.queue_user))
        .groupBy("user_id")
        .agg(
            *(
                count_if(col("kind") == source).alias(source)
                for source in ("loads", "toggles")
            )
        )
        .join(reps, "user_id", "left_anti")
        .select("*", normalized_id)
        .join(match_candidates.filter("reps = 1"), "plain", "left")
        .select("user_id", "loads", "toggles", col("meant").alias("likely_user_id"))
    )


def listed_loads(reps: DataFrame, loads: DataFrame) -> DataFrame:
    """Explode each rep's stored load list and join each entry to the load's current state."""
    entries = reps.select(
        "user_id", posexplode("movements").alias("index", "movement_id")
    )
    # Deduplicate on all columns, not the ID, so the join has its own shuffle and can split skewed keys.
    current_loads = loads.select(
        col("id").alias("movement_id"),
        lit(True).alias("found"),
        "status",
        "dispatcher_user_id",
        get_arrival_time(final_stop(col("stops"))).alias("arrival"),
    ).distinct()
    return entries.join(current_loads, "movement_id", "left").select(
        "user_id",
        (col("index") + 1).alias("list_no"),
        "movement_id",
        col("found").isNotNull().alias("found"),
        "status",
        "dispatcher_user_id",
        "arrival",
        col("dispatcher_user_id").eqNullSafe(col("user_id")).alias("still_owned"),
    )
