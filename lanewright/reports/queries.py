"""Report entry points that take ``(spark, data_dir)`` and apply the standard policy."""

from pyspark.sql import DataFrame, SparkSession

from lanewright.defaults import FIRST_RUN_AT, LOGS_START, RUN_AT
from lanewright.operators.rolling import scorecard_history
from lanewright.operators.roster import with_office_status
from lanewright.operators.scoring import get_counted_loads, outcomes, score_reps
from lanewright.policy import STANDARD
from lanewright.reports import (
    feeds,
    office,
    punctuality,
    qualification,
    queue,
    roster,
    sketches,
    teams,
    tracking,
    workload,
)
from lanewright.sources.commits import run_label
from lanewright.sources.store import Store
from lanewright.sources.tables import Tables


def _get_counted_loads(tables: Tables, *extra_cols: str) -> DataFrame:
    return get_counted_loads(
        tables.movements, tables.callins, RUN_AT, STANDARD, *extra_cols
    )


def _build_history(tables: Tables) -> DataFrame:
    return scorecard_history(
        tables.reps, tables.movements, tables.callins, FIRST_RUN_AT, RUN_AT
    )


def qualification_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reps who gain or lose qualification in the current run, with the cause."""
    tables = Tables(spark, data_dir)
    return qualification.find_qualification_changes(
        tables.reps, _get_counted_loads(tables)
    )


def qualification_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rep's qualified and unqualified streaks during the month."""
    return qualification.compute_streaks(_build_history(Tables(spark, data_dir)))


def qualification_shortfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many more tracked, on-time deliveries each unqualified rep needs."""
    tables = Tables(spark, data_dir)
    return qualification.compute_shortfall(tables.reps, _get_counted_loads(tables))


def qualification_lapses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the date each qualified rep would lose qualification with no new deliveries."""
    tables = Tables(spark, data_dir)
    return qualification.compute_lapse_dates(
        tables.reps, _get_counted_loads(tables), RUN_AT
    )


def qualification_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each rep's probability of qualifying on a bootstrap resample of their loads."""
    tables = Tables(spark, data_dir)
    return qualification.compute_pass_probabilities(
        tables.reps, _get_counted_loads(tables)
    )


def policy_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count qualified reps under alternative lookback windows, grace periods and thresholds."""
    tables = Tables(spark, data_dir)
    grid = qualification.PolicyGrid()
    return qualification.sweep_policies(
        tables.reps, tables.movements, tables.callins, RUN_AT, grid
    )


def cutoff_zone_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare scores with the cutoff interpreted as UTC and as US Central time."""
    tables = Tables(spark, data_dir)
    return qualification.compute_central_cutoff_impact(
        tables.reps, _get_counted_loads(tables), RUN_AT
    )


def scorecard_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of each rep's counted loads for manual review."""
    tables = Tables(spark, data_dir)
    return qualification.sample_loads_for_audit(tables.reps, tables.movements, RUN_AT)


def team_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the current scorecard by manager, with a grand total."""
    tables = Tables(spark, data_dir)
    return teams.compute_team_totals(
        with_office_status(score_reps(tables.reps, _get_counted_loads(tables)), RUN_AT)
    )


def manager_chain_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the current scorecard through every level of the reporting hierarchy."""
    tables = Tables(spark, data_dir)
    return teams.compute_hierarchy_totals(
        tables.reps, score_reps(tables.reps, _get_counted_loads(tables))
    )


def weekly_rep_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank reps within each week by on-time and tracking performance."""
    tables = Tables(spark, data_dir)
    return teams.compute_weekly_ranks(
        tables.reps, outcomes(tables.movements, tables.callins)
    )


def handover_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of reps linked by load handovers."""
    tables = Tables(spark, data_dir)
    return teams.find_handover_components(tables.reps, tables.reassignments)


def carrier_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score carriers against the rep thresholds and count the qualifications lost due to each."""
    tables = Tables(spark, data_dir)
    return punctuality.compute_carrier_scores(
        tables.reps, _get_counted_loads(tables, "carrier_id")
    )


def lane_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute delay statistics per origin and destination."""
    return punctuality.compute_lane_delays(Tables(spark, data_dir).movements)


def delay_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the stop from which each late delivery stayed behind schedule."""
    return punctuality.find_delay_origins(Tables(spark, data_dir).movements)


def queue_load_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare tracking and on-time outcomes of queue-dispatched loads with all other loads."""
    tables = Tables(spark, data_dir)
    return punctuality.count_outcomes_by_route(
        outcomes(tables.movements, tables.callins), tables.reassignments
    )


def overdue_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return open loads past their grace period, with last known position and contact details."""
    tables = Tables(spark, data_dir)
    return punctuality.find_overdue_loads(
        tables.reps, tables.movements, tables.callins, RUN_AT
    )


def untracked_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each rep's counted loads that failed the tracking check by cause."""
    tables = Tables(spark, data_dir)
    return tracking.count_untracked_causes(
        tables.reps, tables.movements, tables.callins, RUN_AT
    )


def tracking_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the gaps between position reports for each load."""
    return tracking.compute_tracking_gaps(Tables(spark, data_dir).callins)


def position_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find position reports that imply an impossible travel speed."""
    return tracking.find_position_jumps(Tables(spark, data_dir).callins)


def late_callin_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find deliveries whose tracking status changed because of late-arriving call-ins."""
    tables = Tables(spark, data_dir)
    return tracking.find_tracking_restatements(tables.movements, tables.callins, RUN_AT)


def office_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intervals during which each user was in the office."""
    return office.compute_presence_intervals(Tables(spark, data_dir).toggles)


def office_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the number of reps in the office with the number of loads dispatched per hour."""
    tables = Tables(spark, data_dir)
    return office.compute_hourly_coverage(
        tables.reps, tables.toggles, tables.reassignments, LOGS_START, RUN_AT
    )


def schedule_adherence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each rep's scheduled work days with the days they toggled in."""
    tables = Tables(spark, data_dir)
    return office.compute_schedule_adherence(
        tables.reps, tables.toggles, LOGS_START.date(), RUN_AT.date()
    )


def assignment_fairness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how evenly the rotation distributed loads each week."""
    tables = Tables(spark, data_dir)
    return queue.compute_weekly_fairness(tables.reps, tables.reassignments)


def assignment_eligibility_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the assignee of each past dispatch was in the office and qualified."""
    tables = Tables(spark, data_dir)
    return queue.audit_dispatch_eligibility(
        tables.reassignments, tables.toggles, _build_history(tables), RUN_AT
    )


def queue_wait_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily statistics on how long loads waited to be dispatched."""
    tables = Tables(spark, data_dir)
    return queue.compute_daily_wait_times(tables.movements, tables.reassignments)


def backlog_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the queue depth and oldest booking time after each cycle."""
    tables = Tables(spark, data_dir)
    return queue.build_queue_timeline(
        tables.movements, tables.reassignments, LOGS_START, RUN_AT
    )


def notice_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find loads whose notices were missing, duplicated or sent after a rejected write."""
    tables = Tables(spark, data_dir)
    return queue.find_notice_mismatches(tables.reassignments, tables.mail_log)


def load_ownership_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each load's ownership history to a table and return its contents."""
    store = Store.fresh(spark, data_dir)
    table = store.keyed("ownership_history", ["movement_id"])
    versions = workload.build_ownership_history(store.inputs.reassignments)
    table.replace(versions, run_label("ownership", RUN_AT))
    return table.read()


def rep_peak_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each rep's peak number of concurrently open loads."""
    tables = Tables(spark, data_dir)
    return workload.peak_loads(tables.reps, tables.movements, RUN_AT)


def reps_for_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reps scheduled on each weekday, with their qualification status."""
    return roster.explode_work_days(Tables(spark, data_dir).reps)


def roster_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find roster data quality issues that would break notices, exclude a rep or distort reports."""
    return roster.find_roster_issues(Tables(spark, data_dir).reps)


def unknown_user_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find user IDs in loads and toggles that are not on the roster, with a suggested match."""
    tables = Tables(spark, data_dir)
    return roster.find_unknown_user_ids(tables.reps, tables.movements, tables.toggles)


def lookup_listed_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current state of the loads on each rep's stored scorecard."""
    tables = Tables(spark, data_dir)
    return roster.listed_loads(tables.reps, tables.movements)


def refetch_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the requests to retry before scores computed from raw responses are reliable."""
    tables = Tables(spark, data_dir)
    return feeds.find_missing_responses(tables.reps, tables.payloads, RUN_AT)


def payload_table_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find loads whose latest raw response differs from the load table."""
    tables = Tables(spark, data_dir)
    return feeds.find_load_mismatches(tables.movements, tables.payloads)


def payload_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and value types observed in load service payloads."""
    return feeds.profile_payload_fields(Tables(spark, data_dir).payloads)


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate arrival delay quantiles over each daily run's lookback window."""
    return sketches.estimate_rolling_delay_quantiles(
        Tables(spark, data_dir).movements, FIRST_RUN_AT, RUN_AT
    )


def approx_callin_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate call-in ingestion lag per channel."""
    return sketches.estimate_callin_lag(Tables(spark, data_dir).callins)


def approx_reporting_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert daily sketches, then estimate distinct reporting loads per channel and window."""
    store = Store.fresh(spark, data_dir)
    sketch_table = store.keyed("daily_reporters", ["day", "channel"])
    daily_sketches = sketches.daily_reporters(store.inputs.callins, RUN_AT)
    sketch_table.upsert(daily_sketches, run_label("reporters", RUN_AT))
    return sketches.estimate_rolling_distinct_loads(
        sketch_table.read(), FIRST_RUN_AT, RUN_AT
    )


def approx_flooding_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter loads in the call-in feed, which indicate a stuck tracking device."""
    return sketches.find_heavy_hitter_loads(Tables(spark, data_dir).callins)
