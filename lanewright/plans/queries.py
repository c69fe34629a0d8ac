"""Batch jobs exposed as query functions with the signature ``(spark, data_dir)``.

Each query runs its job on the tables in ``data_dir`` with a fresh store, and reads its result back
from the job's output.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    concat_ws,
    get,
    lit,
    struct,
    when,
    zeroifnull,
)

from lanewright.defaults import FIRST_RUN_AT, RUN_AT
from lanewright.functions.stops import get_arrival_time, final_stop, stop_count
from lanewright.functions.times import (
    DAY,
    HOUR,
    TimeGrid,
    format_iso_time,
    weekdays_in_list,
)
from lanewright.operators.loads import get_pending_ids, with_final_stop
from lanewright.operators.ordering import number_rows
from lanewright.operators.reuse import checkpoint_eagerly
from lanewright.operators.roster import is_qualified, build_roster_report
from lanewright.operators.scoring import COUNTERS, scorecard
from lanewright.plans import archive, dispatch, history, ingest, loads, refresh, roster
from lanewright.plans.business_day import run_business_day
from lanewright.plans.catch_up import plan_catch_up
from lanewright.plans.quarantine import run_quarantine
from lanewright.plans.scorecard import (
    enqueue_digest,
    run_backfill,
    run_daily_from_responses,
    run_daily_scorecard,
    run_scorecard_from_responses,
    read_response_scores,
    write_load_outcomes,
)
from lanewright.policy import CYCLE_INTERVAL, STANDARD
from lanewright.sources.commits import run_label
from lanewright.sources.store import Store


def daily_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rep's daily counters, qualification, counted loads and office status."""
    return run_daily_scorecard(Store.fresh(spark, data_dir), RUN_AT).select(
        "user_id",
        *COUNTERS,
        is_qualified().alias("qualified"),
        array_join("movements", ",").alias("movement_ids"),
        "in_office",
    )


def daily_scorecard_from_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rep's scores from the raw responses; null if all of the rep's searches failed."""
    store = Store.fresh(spark, data_dir)
    saved_scores = run_scorecard_from_responses(store, store.inputs.payloads, RUN_AT)
    scores = saved_scores.select(
        "user_id", *COUNTERS, is_qualified().alias("qualified")
    )
    all_reps = store.inputs.reps.select("user_id").join(scores, "user_id", "left")
    is_scored = col("qualified").isNotNull().alias("scored")
    return all_reps.select("user_id", is_scored, *COUNTERS, "qualified")


def daily_run_from_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the roster after the daily run on raw responses, with each rep's digest position."""
    store = Store.fresh(spark, data_dir)
    updated_roster = run_daily_from_responses(store, store.inputs.payloads, RUN_AT)
    scores = read_response_scores(store, RUN_AT)
    qualified_reps = scores.filter(is_qualified()).select("user_id")
    return (
        updated_roster.join(
            scores.select("user_id", lit(True).alias("scored")), "user_id", "left"
        )
        .join(
            number_rows(qualified_reps, ["user_id"], "digest_place").rows,
            "user_id",
            "left",
        )
        .select(
            "user_id",
            col("scored").isNotNull().alias("scored"),
            *COUNTERS,
            is_qualified().alias("qualified"),
            concat_ws(",", "movements").alias("movement_ids"),
            "in_office",
            "digest_place",
        )
    )


def scorecard_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rep's scores for every daily run of the month."""
    return run_backfill(
        Store.fresh(spark, data_dir), FIRST_RUN_AT.date(), RUN_AT.date()
    )


def scorecard_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh the stored scores for the next day and flag those that changed."""
    store = Store.fresh(spark, data_dir)
    next_run_at = RUN_AT + DAY
    previous_scores = refresh.seed_scores(store, store.inputs.callins, RUN_AT).select(
        "user_id",
        col("qualified").alias("previous_qualified"),
        struct(*COUNTERS).alias("previous"),
    )
    label = run_label("refresh", next_run_at)
    refresh.refresh_scores(store, store.inputs.movement_updates, next_run_at, label)
    has_changed = (struct(*COUNTERS) != col("previous")).alias("changed")
    joined = refresh.score_table(store).read().join(previous_scores, "user_id")
    return joined.select(
        "user_id", *COUNTERS, "qualified", "previous_qualified", has_changed
    )


def load_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivery's appointment, arrival, punctuality, last position and tracking."""
    return write_load_outcomes(Store.fresh(spark, data_dir), RUN_AT).drop(
        "arrival_date"
    )


def qualified_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the morning digest message listing the reps who qualify today."""
    store = Store.fresh(spark, data_dir)
    inputs = store.inputs
    scores = scorecard(inputs.reps, inputs.movements, inputs.callins, RUN_AT)
    qualified_reps = checkpoint_eagerly(scores.filter("qualified").select("user_id"))
    return enqueue_digest(store, qualified_reps, RUN_AT).select(
        "kind",
        "message_id",
        array_join("to_addresses", ",").alias("recipients"),
        "subject",
        "body",
        "rep_count",
        "created_at",
    )


def dispatch_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one cycle and return every pending load with its assigned rep, or null if unassigned."""
    plan = dispatch.run_dispatch_cycle(Store.fresh(spark, data_dir), RUN_AT)
    return plan.select("movement_id", "load_rank", "user_id", "assigned_at")


def dispatch_cycle_from_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one cycle that assigns loads in the order they first appeared in the queue polls."""
    store = Store.fresh(spark, data_dir)
    plan = dispatch.run_dispatch_from_responses(store, store.inputs.payloads, RUN_AT)
    return plan.select("movement_id", "response_id", "load_rank", "user_id")


def assign_round_robin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drain the queue in one job, assigning loads to reps round-robin."""
    plan = dispatch.run_dispatch_cycle(Store.fresh(spark, data_dir), RUN_AT, drain=True)
    return plan.select("movement_id", "load_rank", "user_id", "round_no", "assigned_at")


def assignment_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages that one cycle writes to the outbox."""
    store = Store.fresh(spark, data_dir)
    dispatch.run_dispatch_cycle(store, RUN_AT)
    return store.outbox.read().select(
        "movement_id",
        "user_id",
        "message_id",
        get("to_addresses", 0).alias("to_address"),
        get("cc_addresses", 0).alias("cc_address"),
        "subject",
        "body",
        "created_at",
    )


def dispatch_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate failure recovery: run three cycles, interrupting and restarting the second.

    Returns every initially pending load with its assignment and notice count.
    """
    first_run_at, second_run_at, third_run_at = (
        RUN_AT + cycle * CYCLE_INTERVAL for cycle in range(3)
    )
    interrupted_store = Store.fresh(spark, data_dir)
    pending_ids = dispatch.run_dispatch_cycle(interrupted_store, first_run_at).select(
        "movement_id"
    )
    dispatch.plan_cycle(
        interrupted_store,
        get_pending_ids(interrupted_store.loads.read()),
        second_run_at,
    )
    dispatch.write_reassigned_loads(interrupted_store)

    store = Store(interrupted_store.inputs, interrupted_store.folder)
    dispatch.run_dispatch_cycle(store, second_run_at)
    dispatch.run_dispatch_cycle(store, third_run_at)

    assignments = dispatch.get_assignments(dispatch.plan_table(store).read())
    notice_counts = store.outbox.read().groupBy("movement_id").count()
    cycle_no = (TimeGrid(first_run_at, CYCLE_INTERVAL).floor("run_at") + 1).cast("int")
    return (
        pending_ids.join(assignments, "movement_id", "left")
        .join(notice_counts, "movement_id", "left")
        .select(
            "movement_id",
            cycle_no.alias("cycle_no"),
            "user_id",
            "assigned_at",
            zeroifnull("count").alias("notices"),
        )
    )


def dispatch_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the hour before the daily run and return each pending load with its cycle and rep."""
    plan = plan_catch_up(
        Store.fresh(spark, data_dir), RUN_AT - HOUR + CYCLE_INTERVAL, RUN_AT
    )
    return plan.select("movement_id", col("run_at").alias("cycle_at"), "user_id")


def business_day_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report after scoring, two hours of toggles and a cycle, with each rep's load."""
    store = Store.fresh(spark, data_dir)
    report = run_business_day(store, RUN_AT, RUN_AT + 2 * HOUR)
    assignments = dispatch.get_assignments(dispatch.plan_table(store).read())
    return report.select(
        "user_id",
        "in_office",
        "qualified",
        "tracking",
        "ontime",
        "check_passed",
        "last_used",
    ).join(assignments.select("user_id", "movement_id"), "user_id", "left")


def rep_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every rep with whole-number percentages and a pass flag, excluding contact details."""
    return build_roster_report(Store.fresh(spark, data_dir).roster.read()).select(
        "user_id",
        "in_office",
        *COUNTERS,
        "qualified",
        "last_used",
        "tracking",
        "ontime",
        "check_passed",
    )


def import_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the roster export as a typed table, also formatting ``last_used`` as ISO text."""
    store = Store.fresh(spark, data_dir)
    export = store.inputs.read_whole("reps")
    return roster.import_typed_roster(
        store, export, run_label("import", RUN_AT)
    ).select(
        "user_id",
        "email",
        "manager_email",
        "in_office",
        "load_counter",
        array_join("work_days", ",").alias("weekdays"),
        "qualified",
        zeroifnull(array_size("movements")).alias("listed_loads"),
        "last_used",
        format_iso_time("last_used").alias("last_used_text"),
    )


def apply_toggles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the roster after merging all toggles, with the latest toggle applied to each row."""
    store = Store.fresh(spark, data_dir)
    roster.merge_toggles(store, store.inputs.toggles, run_label("toggles", RUN_AT))
    latest_toggles = roster.toggle_journal(store).read().select("user_id", "event_id")
    return (
        store.roster.read()
        .join(
            _with_is_new(latest_toggles, store.inputs.reps, "user_id"),
            "user_id",
            "left",
        )
        .select(
            "user_id",
            "in_office",
            "event_id",
            _outcome_column("updated"),
            "email",
            "qualified",
        )
    )


def upsert_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the roster after upserting all full-row puts, with the latest put for each row."""
    store = Store.fresh(spark, data_dir)
    roster.merge_puts(store, store.inputs.roster_puts, run_label("puts", RUN_AT))
    latest_puts = roster.put_journal(store).read().select("user_id", "put_id")
    return (
        store.roster.read()
        .join(latest_puts, "user_id", "left")
        .select(
            "user_id",
            "put_id",
            "email",
            "manager_email",
            "in_office",
            is_qualified().alias("qualified"),
            array_join(weekdays_in_list("work_days"), ",").alias("weekdays"),
        )
    )


def roster_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of every roster row, noting toggles reverted by a full-row put."""
    return history.write_roster_history(
        Store.fresh(spark, data_dir), run_label("history", RUN_AT)
    )


def load_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how each accepted update changed its load and that load's contribution to scores."""
    return history.write_load_changes(
        Store.fresh(spark, data_dir), run_label("changes", RUN_AT)
    )


def archive_expired_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's live row count and its archived row counts by arrival date."""
    store = Store.fresh(spark, data_dir)
    archive.archive_expired(store, STANDARD.cutoff(RUN_AT))
    return archive.compute_tier_sizes(store)


def merge_movement_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loads after merging all accepted updates, with the latest update for each."""
    store = Store.fresh(spark, data_dir)
    updates = store.inputs.read_whole("movement_updates")
    loads.merge_load_updates(store, updates, run_label("updates", RUN_AT))
    latest_updates = loads.update_journal(store).read().select("id", "update_id")
    merged = store.loads.read().select(
        "id",
        "dispatcher_user_id",
        "status",
        "carrier_id",
        stop_count("stops").alias("stop_count"),
        get_arrival_time(final_stop(col("stops"))).alias("arrival"),
    )
    joined = merged.join(
        _with_is_new(latest_updates, store.inputs.movements, "id"), "id", "left"
    )
    return joined.select(
        "id", "update_id", _outcome_column("replaced"), *merged.columns[1:]
    )


def _with_is_new(updates: DataFrame, existing: DataFrame, join_key: str) -> DataFrame:
    existing_keys = existing.select(join_key, lit(False).alias("is_new")).distinct()
    return updates.join(existing_keys, join_key, "left").fillna({"is_new": True})


def _outcome_column(matched_outcome: str) -> Column:
    is_new = col("is_new")
    outcome = (
        when(is_new, "inserted").when(~is_new, matched_outcome).otherwise("untouched")
    )
    return outcome.alias("outcome")


def patch_load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw document of each reassigned load, with only its dispatcher replaced."""
    store = Store.fresh(spark, data_dir)
    inputs = store.inputs
    folder = store.path("patched_documents")
    return loads.write_patched_documents(inputs.reassignments, inputs.payloads, folder)


def export_stop_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export every stop's times in UTC, using the load service's format."""
    store = Store.fresh(spark, data_dir)
    return loads.write_stop_times(store.inputs.movements, store.path("stop_times"))


def ingest_search_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loads from each rep's latest valid search response."""
    store = Store.fresh(spark, data_dir)
    search_results = ingest.ingest_searches(
        store, store.inputs.payloads, run_label("searches", RUN_AT)
    )
    return with_final_stop(search_results).select(
        "user_id",
        col("id").alias("movement_id"),
        "response_id",
        "item_no",
        "status",
        stop_count("stops").alias("stop_count"),
        "appointment",
        "arrival",
    )


def ingest_callin_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the call-ins from each load's latest valid response, with numeric coordinates."""
    store = Store.fresh(spark, data_dir)
    callins = ingest.ingest_callins(
        store, store.inputs.payloads, run_label("callins", RUN_AT)
    )
    return callins.drop("response_id")


def ingest_queue_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every load found in a queue poll, numbered in first-seen order."""
    store = Store.fresh(spark, data_dir)
    return ingest.ingest_queue(store, store.inputs.payloads, run_label("queue", RUN_AT))


def quarantine_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every invalid record in the raw inputs, with its rejection reason."""
    store = Store.fresh(spark, data_dir)
    return run_quarantine(store, run_label("quarantine", RUN_AT)).drop("record")
