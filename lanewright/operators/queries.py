"""Diagnostic queries for each scoring and dispatch step, as functions of ``(spark, data_dir)``.

The jobs expose only their final output. These queries show the row-level result of each rule,
which helps explain why a load was not counted or a rep received no loads. None modifies state.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, coalesce, col, explode_outer, lit

from lanewright.defaults import RUN_AT
from lanewright.functions import times
from lanewright.functions.stops import stop_count
from lanewright.functions.text import escape_html, fill_template
from lanewright.operators import assignment, loads, messages, roster, scoring, tracking
from lanewright.operators.reuse import checkpoint_eagerly
from lanewright.operators.scoring import COUNTERS
from lanewright.policy import STANDARD
from lanewright.sources.tables import Tables


def _get_counted_loads(tables: Tables) -> DataFrame:
    return scoring.get_counted_loads(tables.movements, tables.callins, RUN_AT)


def _get_rep_scores(tables: Tables) -> DataFrame:
    return scoring.score_reps(tables.reps, _get_counted_loads(tables))


def _get_final_stops(tables: Tables) -> DataFrame:
    return loads.with_final_stop(tables.movements).withColumnRenamed(
        "id", "movement_id"
    )


def _assign_pending_loads(tables: Tables) -> DataFrame:
    return assignment.assign(
        loads.get_pending_ids(tables.movements), tables.reps, RUN_AT
    )


def _get_assignments(tables: Tables) -> DataFrame:
    return (
        _assign_pending_loads(tables)
        .filter("user_id IS NOT NULL")
        .withColumn("run_at", times.timestamp_literal(RUN_AT))
    )


def _select_message_columns(outbox: DataFrame, *extra_cols: str) -> DataFrame:
    address_cols = (
        array_join(name, ",").alias(name) for name in ("to_addresses", "cc_addresses")
    )
    return outbox.select("message_id", *extra_cols, *address_cols, "subject", "body")


def parse_stop_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each stop's scheduled and actual arrival times; unparseable values become null."""
    time_cols = ("sched_arrive_early", "sched_arrive_late", "actual_arrival")
    parsed_cols = (times.parse_compact_time(name).alias(name) for name in time_cols)
    stops = loads.explode_stops(Tables(spark, data_dir).movements)
    return stops.select("movement_id", "stop_no", *parsed_cols)


def format_compact_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each load's booking time in the load service's format."""
    bookings = Tables(spark, data_dir).movements.select("id", "booked_at").distinct()
    return bookings.withColumn("booked_compact", times.format_compact_time("booked_at"))


def parse_last_used(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rep's ``last_used`` as stored, as a timestamp and as it would be written back."""
    last_used_at = times.parse_iso_time("last_used")
    return Tables(spark, data_dir).reps.select(
        "user_id",
        "last_used",
        last_used_at.alias("last_used_at"),
        times.format_iso_time(last_used_at).alias("written_back"),
    )


def weekday_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekday each toggle was sent on, in the format of the roster's work days."""
    weekday = times.weekday_name(times.utc_date("ts")).alias("weekday_name")
    return Tables(spark, data_dir).toggles.select("event_id", weekday).distinct()


def final_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final stop used to score each load, or nulls if it has none."""
    return (
        _get_final_stops(Tables(spark, data_dir))
        .select("movement_id", "final_stop.*")
        .distinct()
    )


def appointment_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each load's appointment and whether its final stop has a window end time."""
    has_window = col("final_stop.sched_arrive_late").isNotNull().alias("has_window")
    final_stops = _get_final_stops(Tables(spark, data_dir))
    return final_stops.select("movement_id", "appointment", has_window).distinct()


def delivered_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loads with a delivered status."""
    delivered_df = Tables(spark, data_dir).movements.filter(loads.is_delivered())
    return delivered_df.select("id", "dispatcher_user_id", "carrier_id").distinct()


def recent_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deliveries that arrived after the cutoff."""
    recent_df = loads.deliveries(
        Tables(spark, data_dir).movements, after=STANDARD.cutoff(RUN_AT)
    )
    return recent_df.select("movement_id", "user_id", "arrival")


def lookback_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each delivery is recent under the UTC cutoff and the US Central cutoff."""
    cutoffs = {
        "recent_utc": STANDARD.cutoff(RUN_AT),
        "recent_central": replace(STANDARD, cutoff_zone="America/Chicago").cutoff(
            RUN_AT
        ),
    }
    flags = (
        (col("arrival") > times.timestamp_literal(cutoff)).alias(name)
        for name, cutoff in cutoffs.items()
    )
    delivered_df = loads.deliveries(Tables(spark, data_dir).movements)
    return delivered_df.select("movement_id", "arrival", *flags)


def on_time_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivery's delay and whether it is within the grace period."""
    delivered_df = loads.deliveries(Tables(spark, data_dir).movements)
    return delivered_df.select("movement_id", "delay_seconds", "on_time")


def last_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last coordinates of each load with call-ins, and their call-in sequence numbers."""
    return tracking.get_last_positions(Tables(spark, data_dir).callins)


def tracked_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each load passes the tracking check, regardless of status."""
    tables = Tables(spark, data_dir)
    load_ids = tables.movements.select(col("id").alias("movement_id")).distinct()
    flagged_df = tracking.with_tracking(
        load_ids, tracking.get_last_positions(tables.callins)
    )
    return flagged_df.select("movement_id", "tracked")


def load_callins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each counted load with its last position, or nulls if it has no call-ins."""
    counted_loads = _get_counted_loads(Tables(spark, data_dir))
    return counted_loads.select("movement_id", "last_seq", "latitude", "longitude")


def latest_loads_per_rep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dispatcher's latest deliveries of any age, up to the scorecard limit."""
    latest_df = scoring.get_latest_per_rep(
        loads.deliveries(Tables(spark, data_dir).movements)
    )
    return latest_df.select("user_id", "recency_rank", "movement_id", "arrival")


def rep_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per rep and counted load; a rep without loads gets one row with a null id."""
    scores = _get_rep_scores(Tables(spark, data_dir))
    return scores.select("user_id", explode_outer("movements").alias("movement_id"))


def load_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of counted loads per rep."""
    return _get_rep_scores(Tables(spark, data_dir)).select("user_id", "load_counter")


def ontime_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of on-time counted loads per rep."""
    return _get_rep_scores(Tables(spark, data_dir)).select("user_id", "ontime_counter")


def tracked_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of tracked counted loads per rep."""
    return _get_rep_scores(Tables(spark, data_dir)).select("user_id", "track_counter")


def movement_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids of each rep's counted loads, newest first."""
    joined_ids = array_join("movements", ",").alias("movement_ids")
    return _get_rep_scores(Tables(spark, data_dir)).select("user_id", joined_ids)


def rep_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each rep qualifies today, with the underlying counters."""
    return _get_rep_scores(Tables(spark, data_dir)).select(
        "user_id", *COUNTERS, "qualified"
    )


def qualify_reps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each rep qualifies based on their stored counters."""
    qualifies_col = coalesce(scoring.qualifies(), lit(False)).alias("qualifies")
    return Tables(spark, data_dir).reps.select("user_id", *COUNTERS, qualifies_col)


def refresh_office_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rep's stored office status and the status derived from today's weekday."""
    reps = Tables(spark, data_dir).reps.withColumn("stored", col("in_office"))
    return roster.with_office_status(reps, RUN_AT).select(
        "user_id", "stored", "in_office"
    )


def rate_percentages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rep's stored counters as integer percentages."""
    return roster.with_rates(Tables(spark, data_dir).reps).select(
        "user_id", "tracking", "ontime"
    )


def report_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rep's pass flag from the report alongside their stored ``qualified`` flag."""
    report = roster.build_roster_report(Tables(spark, data_dir).reps)
    return report.select("user_id", "qualified", "check_passed")


def redact_reps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the roster without contact details, work days and load ids."""
    return roster.drop_private_fields(Tables(spark, data_dir).reps)


def eligible_reps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reps who are qualified and in the office."""
    eligible_df = Tables(spark, data_dir).reps.filter(roster.is_eligible())
    return eligible_df.select("user_id", "email", "manager_email")


def lru_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the eligible reps in assignment order, least recently used first."""
    return assignment.rank_rotation(
        Tables(spark, data_dir).reps.filter(roster.is_eligible())
    ).rows


def pending_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loads pending assignment."""
    pending_df = Tables(spark, data_dir).movements.filter(loads.is_pending())
    return pending_df.select("id", "status", "booked_at").distinct()


def queue_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the pending loads in assignment order."""
    return assignment.rank_queue(
        loads.get_pending_ids(Tables(spark, data_dir).movements)
    ).rows


def assign_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the next cycle and return the rep each pending load would be assigned to."""
    return _assign_pending_loads(Tables(spark, data_dir)).select(
        "movement_id", "load_rank", "user_id"
    )


def lookup_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current state of every load referenced in the reassignment log."""
    tables = Tables(spark, data_dir)
    referenced_ids = tables.reassignments.select(
        col("movement_id").alias("id")
    ).distinct()
    current_df = tables.movements.select(
        "id",
        "dispatcher_user_id",
        "status",
        "carrier_id",
        stop_count("stops").alias("stop_count"),
    )
    return current_df.dropDuplicates(["id"]).join(referenced_ids, "id")


def reassign_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loads that the next cycle would write back, with their new dispatchers."""
    tables = Tables(spark, data_dir)
    reassigned_df = assignment.build_reassigned_loads(
        tables.movements, _get_assignments(tables)
    )
    return reassigned_df.withColumn("stop_count", stop_count("stops")).drop("stops")


def stamp_last_used(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``last_used`` values that the next cycle would set for its assigned reps."""
    tables = Tables(spark, data_dir)
    return assignment.update_reps_last_used(
        tables.reps, _get_assignments(tables)
    ).select("user_id", "last_used")


def render_template(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the notice body for each pending load."""
    tables = Tables(spark, data_dir)
    template = messages.get_template(tables.mail_templates, "notice")
    body = fill_template(
        template.body, messages.LOAD_ID_TOKEN, escape_html(col("movement_id"))
    )
    return loads.get_pending_ids(tables.movements).withColumn("body", body)


def assignment_outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages that the next cycle would send."""
    tables = Tables(spark, data_dir)
    template = messages.get_template(tables.mail_templates, "notice")
    return _select_message_columns(
        messages.notices(_get_assignments(tables), tables.reps, template), "movement_id"
    )


def digest_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the HTML list of reps whose stored ``qualified`` flag is true."""
    return messages.rep_list(Tables(spark, data_dir).reps.filter(roster.is_qualified()))


def digest_outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the digest that the daily job would send."""
    tables = Tables(spark, data_dir)
    qualified_reps = checkpoint_eagerly(
        _get_rep_scores(tables).filter("qualified").select("user_id")
    )
    template = messages.get_template(tables.mail_templates, "digest")
    return _select_message_columns(
        messages.digest(qualified_reps, template, RUN_AT), "rep_count"
    )
