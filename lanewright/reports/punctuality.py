"""Punctuality reports by carrier, lane, stop and dispatch route, plus currently overdue loads."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    bool_or,
    col,
    count,
    count_if,
    inline,
    lit,
    sequence,
    size,
    struct,
    transform,
    when,
    zeroifnull,
)

from lanewright.functions.stops import (
    get_delay_seconds,
    get_first_stop,
    get_stop_by_sequence,
)
from lanewright.functions.times import timestamp_literal, seconds_between, week_start
from lanewright.operators.loads import (
    validate_loads,
    deliveries,
    evaluate_punctuality,
    with_final_stop,
)
from lanewright.operators.logs import is_from_queue
from lanewright.operators.quantiles import (
    compute_cumulative_counts,
    nearest_rank_percentile,
)
from lanewright.operators.rejects import is_accepted
from lanewright.operators.reuse import evaluated_once, select_keys
from lanewright.operators.scoring import count_outcomes, filter_to_roster, qualifies
from lanewright.operators.skew import lookup_join
from lanewright.operators.tracking import get_last_positions
from lanewright.policy import STANDARD, Policy

LOAD_COUNTS = ("loads", "tracked_loads", "ontime_loads")


def compute_carrier_scores(
    reps: DataFrame, counted_loads: DataFrame, policy: Policy = STANDARD
) -> DataFrame:
    """Score each carrier against the rep thresholds and count reps who qualify only without it.

    ``counted_loads`` must include ``carrier_id``. A rep's qualification without a carrier is
    computed by subtracting the (rep, carrier) counts from the rep's totals.
    """
    pair_counts = counted_loads.groupBy("user_id", "carrier_id").agg(
        *count_outcomes(LOAD_COUNTS)
    )
    rep_window = Window.partitionBy("user_id")
    rep_totals = {f"all_{name}": F.sum(name).over(rep_window) for name in LOAD_COUNTS}
    other_totals = {
        f"other_{name}": col(f"all_{name}") - col(name) for name in LOAD_COUNTS
    }
    disqualifies_rep = ~qualifies(policy, list(rep_totals)) & qualifies(
        policy, list(other_totals)
    )
    return (
        filter_to_roster(
            pair_counts.withColumns(rep_totals).withColumns(other_totals), reps
        )
        .filter("carrier_id IS NOT NULL")
        .groupBy("carrier_id")
        .agg(
            *(F.sum(name).alias(name) for name in LOAD_COUNTS),
            count("*").alias("rep_count"),
            count_if(disqualifies_rep).alias("reps_held_back"),
        )
        .select(
            "carrier_id",
            *LOAD_COUNTS,
            "rep_count",
            qualifies(policy, LOAD_COUNTS).alias("meets_standard"),
            "reps_held_back",
        )
    )


def compute_lane_delays(loads: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Return total and late delivery counts and exact delay quantiles by origin and destination."""
    lane_keys = ["origin_id", "destination_id"]
    delivered = deliveries(
        loads,
        policy,
        get_first_stop(col("stops"))["location_id"].alias("origin_id"),
        col("final_stop.location_id").alias("destination_id"),
    )
    late_count = when(
        col("delay_seconds") > policy.grace_seconds, col("rows")
    ).otherwise(0)
    return (
        compute_cumulative_counts(
            delivered.dropna(subset=lane_keys), lane_keys, "delay_seconds"
        )
        .groupBy(*lane_keys)
        .agg(
            F.sum("rows").alias("loads"),
            F.sum(late_count).alias("late_loads"),
            nearest_rank_percentile("delay_seconds", 50).alias("median_delay_seconds"),
            nearest_rank_percentile("delay_seconds", 90).alias("p90_delay_seconds"),
        )
    )


def find_delay_origins(loads: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """For each late delivery, return the first late stop with no on-time stop after it.

    Stops without a parseable appointment and arrival are skipped.
    """
    stops = col("stops")
    sorted_stops = transform(
        sequence(lit(1), size(stops)), lambda n: get_stop_by_sequence(stops, n)
    )
    stop_delays = transform(
        sorted_stops,
        lambda stop: struct(
            stop["movement_sequence"].alias("origin_sequence"),
            stop["location_id"].alias("location_id"),
            get_delay_seconds(stop).alias("origin_delay_seconds"),
        ),
    )
    on_time_stops = F.filter(
        "timed", lambda stop: stop["origin_delay_seconds"] <= policy.grace_seconds
    )
    last_on_time = zeroifnull(array_max(on_time_stops["origin_sequence"]))
    trailing_late_stops = F.filter(
        "timed",
        lambda stop: (stop["origin_sequence"] > col("last_on_time"))
        & stop["origin_delay_seconds"].isNotNull(),
    )
    return (
        evaluate_punctuality(validate_loads(loads, policy), policy, "stops")
        .filter("NOT on_time")
        .transform(evaluated_once, timed=stop_delays)
        .transform(evaluated_once, last_on_time=last_on_time)
        .select(
            "movement_id",
            inline(F.slice(trailing_late_stops, 1, 1)),
            col("delay_seconds").alias("final_delay_seconds"),
        )
        .distinct()
    )


def count_outcomes_by_route(
    outcomes: DataFrame, reassignments: DataFrame, policy: Policy = STANDARD
) -> DataFrame:
    """Count weekly delivery outcomes by route: dispatched from the queue or assigned directly."""
    reassignment_flags = (
        reassignments.filter(is_accepted())
        .groupBy("movement_id")
        .agg(
            bool_or(is_from_queue(policy)).alias("dispatched"),
            bool_or(~is_from_queue(policy)).alias("handed_over"),
        )
    )
    route = when(col("dispatched"), "queue").otherwise("direct")
    return (
        outcomes.join(reassignment_flags, "movement_id", "left")
        .groupBy(week_start("arrival").alias("week_start"), route.alias("route"))
        .agg(*count_outcomes(LOAD_COUNTS), count_if("handed_over").alias("handed_over"))
    )


def find_overdue_loads(
    reps: DataFrame,
    loads: DataFrame,
    callins: DataFrame,
    run_at: datetime,
    policy: Policy = STANDARD,
) -> DataFrame:
    """Return open loads past their grace period, with their last position and manager's email."""
    status = col("status")
    is_open = status.isNull() | ~status.isin(
        policy.delivered_status, policy.void_status
    )
    overdue = (
        with_final_stop(loads.filter(is_open))
        .filter("arrival IS NULL")
        .select(
            col("id").alias("movement_id"),
            "dispatcher_user_id",
            seconds_between("appointment", timestamp_literal(run_at)).alias(
                "overdue_seconds"
            ),
        )
        .filter(col("overdue_seconds") > policy.grace_seconds)
        .dropDuplicates(["movement_id"])
    )
    positions = get_last_positions(callins, F.max("called_at").alias("last_called_at"))
    managers = select_keys(
        reps, col("user_id").alias("dispatcher_user_id"), "manager_email"
    )
    with_positions = overdue.join(positions, "movement_id", "left")
    return lookup_join(
        with_positions, managers, ["dispatcher_user_id"], ["movement_id"]
    ).select(
        "movement_id",
        "dispatcher_user_id",
        "manager_email",
        "overdue_seconds",
        "latitude",
        "longitude",
        "last_called_at",
    )
