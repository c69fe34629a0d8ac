"""The streaming jobs exposed as built-in queries that take ``(spark, data_dir)``.

Each query replays entire tables through its job in several batches, restarting the job between
batches, and returns the job's final stored output.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, when, zeroifnull

from lanewright.defaults import RUN_AT
from lanewright.functions.times import DAY
from lanewright.operators.roster import is_eligible
from lanewright.operators.scoring import COUNTERS
from lanewright.plans.dispatch import (
    get_assignments,
    get_backlog,
    plan_table,
    stream_plan_table,
)
from lanewright.plans.refresh import score_table
from lanewright.plans.roster import toggle_journal
from lanewright.policy import CYCLE_INTERVAL
from lanewright.sources.store import Store
from lanewright.streaming import (
    dispatch,
    ingest,
    live,
    notices,
    roster,
    scorecard,
    tracking,
)
from lanewright.streaming.feeds import (
    REPLAY_BATCHES,
    replay_in_order,
    replay_shuffled,
    make_fixed_step_clock,
)


def stream_toggles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the toggles and return each rep's availability."""
    store = Store.fresh(spark, data_dir)
    replay_shuffled(store.inputs, ["toggles"], partial(roster.start_toggles, store))
    return (
        store.roster.read()
        .join(toggle_journal(store).read(), "user_id", "left")
        .select(
            "user_id",
            "in_office",
            col("ts").alias("toggled_at"),
            "event_id",
            is_eligible().alias("eligible"),
        )
    )


def stream_last_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the call-ins and return each load's last position."""
    store = Store.fresh(spark, data_dir)
    replay_shuffled(store.inputs, ["callins"], partial(tracking.start_positions, store))
    return (
        tracking.live_position_table(store).read().drop("latitude_seq", "longitude_seq")
    )


def stream_tracking_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the call-ins and return each load's continuous tracking sessions."""
    store = Store.fresh(spark, data_dir)
    replay_shuffled(store.inputs, ["callins"], partial(tracking.start_sessions, store))
    return tracking.session_table(store).read()


def stream_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the loads and return each rep's scores for every daily window."""
    store = Store.fresh(spark, data_dir)
    start_query = partial(scorecard.start_rolling_scorecard, store, run_at=RUN_AT)
    replay_shuffled(store.inputs, ["movements"], start_query)
    return scorecard.window_table(store).read()


def stream_corrected_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the load updates and return today's scores."""
    store = Store.fresh(spark, data_dir)
    start_query = partial(scorecard.start_corrected_scorecard, store, run_at=RUN_AT)
    replay_shuffled(store.inputs, ["movement_updates"], start_query)
    return score_table(store).read().select("user_id", *COUNTERS, "qualified")


def stream_payload_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the raw responses and return health metrics per endpoint and five-minute window."""
    store = Store.fresh(spark, data_dir)
    replay_shuffled(store.inputs, ["payloads"], partial(ingest.start_ingest, store))
    return ingest.feed_health(store)


def stream_unnotified_dispatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the reassignments and mail log, and return dispatches not notified within a cycle."""
    store = Store.fresh(spark, data_dir)
    start_query = partial(notices.start_notice_watch, store)
    replay_shuffled(store.inputs, ["reassignments", "mail_log"], start_query)
    return notices.get_unnotified_dispatches(store)


def stream_dispatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dispatch the replayed loads and return each eligible rep's rank, load and notice counts."""
    clock = make_fixed_step_clock(RUN_AT, CYCLE_INTERVAL)
    store = Store.fresh(spark, data_dir)
    start_query = partial(dispatch.start_dispatch, store, interval=None, clock=clock)
    replay_shuffled(store.inputs, ["movements"], start_query)
    dispatch.drain_backlog(store, clock(REPLAY_BATCHES))

    result = dispatch.get_rotation_after(store).withColumnRenamed(
        "rep_rank", "next_rank"
    )
    assignments = get_assignments(stream_plan_table(store).read())
    for name, df in (("loads", assignments), ("notices", store.outbox.read())):
        counts = df.groupBy("user_id").agg(count("*").alias(name))
        result = result.join(counts, "user_id", "left")
    return result.fillna(0)


def stream_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the loads in booking order and return each pending load's assigned rep and cycle.

    The cycles start ten minutes before the daily run and continue until the queue is empty.
    """
    clock = make_fixed_step_clock(RUN_AT - 2 * CYCLE_INTERVAL, CYCLE_INTERVAL)
    store = Store.fresh(spark, data_dir)
    start_query = partial(dispatch.start_dispatch, store, interval=None, clock=clock)
    replay_in_order(store.inputs, ["movements"], start_query, cuts=[clock(0), clock(1)])
    dispatch.drain_backlog(store, clock(3))
    assignments = get_assignments(stream_plan_table(store).read())
    return assignments.select("movement_id", col("run_at").alias("cycle_at"), "user_id")


def stream_live_dispatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every load that the live job assigned or left pending in the day after the daily run.

    The feeds are replayed in arrival order. The job runs the day's first two cycles, is down until
    the day's last cycle, and then processes all remaining rows in the next day's first cycle.
    """
    cycle_times = [
        RUN_AT,
        RUN_AT + CYCLE_INTERVAL,
        RUN_AT + DAY - CYCLE_INTERVAL,
        RUN_AT + DAY,
    ]
    store = Store.fresh(spark, data_dir)
    start_query = partial(
        live.start_live_dispatch, store, interval=None, clock=cycle_times.__getitem__
    )
    feeds = ["movement_updates", "callins", "toggles"]
    replay_in_order(store.inputs, feeds, start_query, cuts=cycle_times[:-1])

    plans = plan_table(store)
    backlog = get_backlog(plans.written(plans.labels()[-1]))
    planned_loads = get_assignments(plans.read()).unionByName(backlog)
    notice_counts = store.outbox.read().groupBy("movement_id").count()
    return planned_loads.join(notice_counts, "movement_id", "left").select(
        "movement_id",
        when(col("user_id").isNotNull(), col("run_at")).alias("cycle_at"),
        "user_id",
        "assigned_at",
        zeroifnull("count").alias("notices"),
    )
