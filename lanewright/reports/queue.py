"""Historical queue reports: fairness, eligibility, wait times, backlog and notice reconciliation."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_distinct,
    count_if,
    desc,
    greatest,
    least,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from lanewright.functions.times import (
    TimeGrid,
    build_daily_run_grid,
    day_index_to_date,
    timestamp_literal,
    seconds_between,
    utc_date,
    week_start,
)
from lanewright.operators.loads import is_pending
from lanewright.operators.logs import (
    dispatches,
    get_first_dispatches,
    is_from_queue,
    get_sent_notices,
)
from lanewright.operators.quantiles import (
    compute_cumulative_counts,
    nearest_rank_percentile,
)
from lanewright.operators.rejects import is_accepted
from lanewright.operators.reuse import sized
from lanewright.operators.roster import is_present, is_qualified
from lanewright.operators.running import max_before, with_running_aggregates
from lanewright.operators.skew import lookup_join
from lanewright.policy import CYCLE_INTERVAL, STANDARD, Policy


def compute_weekly_fairness(
    reps: DataFrame, reassignments: DataFrame, policy: Policy = STANDARD
) -> DataFrame:
    """Measure how evenly each week's dispatches were distributed across qualified reps.

    The Gini coefficient is defined over all pairs of reps, but is computed here from a histogram
    of dispatch counts: each count is weighted by the number of reps below it minus those above it.
    """
    qualified_reps = reps.filter(is_qualified()).select(
        "user_id", lit(True).alias("in_pool")
    )
    pool_size = lit(qualified_reps.count()).cast("bigint")
    weekly_counts = (
        dispatches(reassignments, policy)
        .groupBy(week_start("changed_at").alias("week_start"), "user_id")
        .agg(count_distinct("change_id").alias("share"))
        .join(qualified_reps, "user_id", "left")
    )
    reps_above = col("total") - col("up_to")
    reps_below = pool_size - reps_above - col("rows")
    dispatch_count = col("share") * col("rows")
    in_pool = col("in_pool").isNotNull()

    def zero_if_not_in_pool(value: Column) -> Column:
        return when(in_pool, value).otherwise(0)

    pairwise_diff_sum = F.sum(
        zero_if_not_in_pool(dispatch_count.cast("double") * (reps_below - reps_above))
    )
    return (
        compute_cumulative_counts(weekly_counts, ["week_start", "in_pool"], "share")
        .groupBy("week_start")
        .agg(
            pool_size.alias("pool_size"),
            F.sum(zero_if_not_in_pool(dispatch_count)).alias("pool_dispatches"),
            F.sum(dispatch_count - zero_if_not_in_pool(dispatch_count)).alias(
                "other_dispatches"
            ),
            (pool_size - F.sum(zero_if_not_in_pool(col("rows")))).alias(
                "unserved_reps"
            ),
            F.max(zero_if_not_in_pool(col("share"))).alias("max_share"),
            try_divide(
                try_divide(pairwise_diff_sum, pool_size),
                F.sum(zero_if_not_in_pool(dispatch_count)),
            ).alias("gini"),
        )
    )


def audit_dispatch_eligibility(
    reassignments: DataFrame,
    toggles: DataFrame,
    history: DataFrame,
    last_run_at: datetime,
    policy: Policy = STANDARD,
) -> DataFrame:
    """Return each dispatch with the assignee's office state and qualification status at that time.

    The office state comes from an as-of join. Dispatches and toggles are unioned into one timeline
    per rep and the latest toggle is forward-filled, which avoids a range join.

    Args:
        history: A scorecard history with a run on every day up to ``last_run_at``.
    """
    toggle_events = toggles.filter("user_id IS NOT NULL").select(
        "user_id", "ts", "event_id", is_present("toggle").alias("present")
    )
    dispatch_events = dispatches(reassignments, policy).withColumnRenamed(
        "changed_at", "ts"
    )
    timeline = dispatch_events.unionByName(
        toggle_events, allowMissingColumns=True
    ).distinct()
    toggle_struct = when(
        col("event_id").isNotNull(), struct("ts", "event_id", "present")
    )
    # Toggles have a null change_id, so they sort before dispatches with the same timestamp.
    order_cols = ["ts", "change_id", "event_id"]
    run_grid = build_daily_run_grid(last_run_at)
    run_index = least(run_grid.floor("ts"), lit(run_grid.number(last_run_at)))
    present = col("toggle.present")
    qualified = col("qualified")
    enriched_dispatches = (
        with_running_aggregates(
            timeline, "user_id", order_cols, toggle=max_before(toggle_struct)
        )
        .filter("change_id IS NOT NULL")
        .withColumn("run_date", day_index_to_date(run_index))
    )
    daily_status = sized(history.select("user_id", "run_date", "qualified"))
    return lookup_join(
        enriched_dispatches, daily_status, ["user_id", "run_date"], ["change_id"]
    ).select(
        "change_id",
        "movement_id",
        "user_id",
        "toggle.event_id",
        when(present, "in")
        .when(~present, "out")
        .otherwise("unknown")
        .alias("office_state"),
        qualified.alias("qualified_then"),
        coalesce(~present | ~qualified, lit(False)).alias("breach"),
    )


def compute_daily_wait_times(
    loads: DataFrame,
    reassignments: DataFrame,
    policy: Policy = STANDARD,
    interval: timedelta = CYCLE_INTERVAL,
) -> DataFrame:
    """Compute statistics on the wait from booking to first dispatch, per dispatch date."""
    bookings = loads.groupBy(col("id").alias("movement_id")).agg(
        F.min("booked_at").alias("booked")
    )
    wait_times = (
        bookings.join(get_first_dispatches(reassignments, policy), "movement_id")
        .select(
            utc_date("dispatched_at").alias("dispatch_date"),
            seconds_between("booked", "dispatched_at").alias("wait"),
        )
        .filter("wait >= 0")
    )
    within_cycle_count = when(
        col("wait") <= interval.total_seconds(), col("rows")
    ).otherwise(0)
    return (
        compute_cumulative_counts(wait_times, ["dispatch_date"], "wait")
        .groupBy("dispatch_date")
        .agg(
            F.sum("rows").alias("loads"),
            F.sum(within_cycle_count).alias("within_one_cycle"),
            nearest_rank_percentile("wait", 50).alias("median_wait_seconds"),
            nearest_rank_percentile("wait", 95).alias("p95_wait_seconds"),
            F.max("wait").alias("max_wait_seconds"),
        )
    )


def build_queue_timeline(
    loads: DataFrame,
    reassignments: DataFrame,
    start: datetime,
    end: datetime,
    policy: Policy = STANDARD,
    interval: timedelta = CYCLE_INTERVAL,
) -> DataFrame:
    """Return the queue depth and oldest booking time at every tick from ``start`` to ``end``.

    Each load emits only an enqueue (+1) and a dequeue (-1) event, and the depth is their running
    sum. While the queue is non-empty, its oldest booking is the earliest among later dequeues.
    """
    tick_grid = TimeGrid(start, interval)
    num_ticks = tick_grid.number(end) + 1
    bookings = (
        loads.filter(col("booked_at") <= timestamp_literal(end))
        .groupBy(col("id").alias("movement_id"))
        .agg(
            F.min("booked_at").alias("booked"),
            bool_or(is_pending(policy)).alias("pending"),
        )
    )
    queue_events = (
        bookings.join(
            get_first_dispatches(reassignments, policy), "movement_id", "left"
        )
        .filter("dispatched_at IS NOT NULL OR pending")
        .withColumn("joins", greatest(tick_grid.ceil("booked"), lit(0)))
        .withColumn("leaves", least(tick_grid.ceil("dispatched_at"), lit(num_ticks)))
        .filter("joins < leaves")
        .selectExpr(
            "stack(2, joins, 1, NULL, leaves, -1, booked) AS (number, change, leaver)"
        )
    )
    tick_deltas = (
        loads.sparkSession.range(num_ticks)
        .toDF("number")
        .unionByName(queue_events, allowMissingColumns=True)
        .groupBy("number")
        .agg(
            zeroifnull(F.sum("change")).alias("change"), F.min("leaver").alias("leaver")
        )
    )
    # Unpartitioned windows are safe here: there is one row per tick, regardless of load volume.
    cumulative_window = Window.orderBy("number").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    later_ticks_window = Window.orderBy(desc("number")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        tick_deltas.withColumn("waiting_loads", F.sum("change").over(cumulative_window))
        .withColumn("oldest", F.min("leaver").over(later_ticks_window))
        .filter(col("number") < num_ticks)
        .select(
            tick_grid.time(col("number")).alias("tick"),
            "waiting_loads",
            when(col("waiting_loads") > 0, col("oldest")).alias("oldest_booked_at"),
        )
    )


def find_notice_mismatches(
    reassignments: DataFrame, mail_log: DataFrame, policy: Policy = STANDARD
) -> DataFrame:
    """Return loads whose notice count differs from their dispatch count, with the likely cause."""
    attempts = reassignments.filter(is_from_queue(policy)).select(
        "movement_id",
        when(is_accepted(), "dispatches").otherwise("refused"),
        "change_id",
    )
    notices = get_sent_notices(mail_log).select(
        "movement_id", lit("notices"), "mail_id"
    )
    events = attempts.union(notices).toDF("movement_id", "kind", "log_id").distinct()
    event_types = ("dispatches", "refused", "notices")
    excess_notices = col("notices") - col("dispatches")
    finding = (
        when(excess_notices < 0, "missing")
        .when(excess_notices <= col("refused"), "sent_for_refused")
        .otherwise("surplus")
    )
    return (
        events.groupBy("movement_id")
        .agg(
            *(
                count_if(col("kind") == event_type).alias(event_type)
                for event_type in event_types
            )
        )
        .filter(excess_notices != 0)
        .withColumn("finding", finding)
    )
