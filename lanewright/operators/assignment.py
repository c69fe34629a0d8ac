"""Assign pending loads to reps and build the resulting load and roster updates."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, lit, pmod, when

from lanewright.functions.numbers import ceil_div
from lanewright.functions.times import (
    MICROSECOND,
    TimeGrid,
    format_iso_time,
    parse_iso_time,
)
from lanewright.operators.ordering import number_rows
from lanewright.operators.reuse import CountedFrame, prepare_lookup_table
from lanewright.operators.roster import is_eligible
from lanewright.session import concurrently


def rank_queue(
    pending_loads: DataFrame, order: Sequence[Column | str] = ("movement_id",)
) -> CountedFrame:
    """Rank pending loads in assignment order as ``load_rank``."""
    return number_rows(pending_loads, order, "load_rank")


def rank_rotation(reps: DataFrame) -> CountedFrame:
    """Rank reps as ``rep_rank``: never used first, then least recently used, ties broken by id."""
    last_used_times = reps.select(
        "user_id", parse_iso_time("last_used").alias("last_used")
    )
    return number_rows(
        last_used_times, [asc_nulls_first("last_used"), "user_id"], "rep_rank"
    )


def match_loads_to_reps(
    queue: DataFrame, rotation: CountedFrame, run_at: datetime, *, drain: bool = False
) -> DataFrame:
    """Assign the i-th load of a ranked queue to the i-th rep.

    Adds ``user_id``, ``round_no`` and ``assigned_at``, all null for a load that stays in the
    backlog. Assignment timestamps are one microsecond apart, which preserves the order of the
    assigned reps when they move to the back of the rotation.

    Args:
        drain: Assign round-robin until the queue is empty, instead of making a single pass.
    """
    load_rank = col("load_rank")
    num_reps = max(rotation.size, 1)
    rep_rank = pmod(load_rank - 1, lit(num_reps)) + 1 if drain else load_rank
    reps = prepare_lookup_table(rotation).select("rep_rank", "user_id")
    is_assigned = col("user_id").isNotNull()
    return (
        queue.withColumn("rep_rank", rep_rank)
        .join(reps, "rep_rank", "left")
        .withColumn("round_no", when(is_assigned, ceil_div(load_rank, num_reps)))
        .withColumn(
            "assigned_at",
            when(is_assigned, TimeGrid(run_at, MICROSECOND).time(load_rank)),
        )
        .drop("rep_rank")
    )


def assign(
    pending_loads: DataFrame,
    reps: DataFrame,
    run_at: datetime,
    *,
    order: Sequence[Column | str] = ("movement_id",),
    drain: bool = False,
) -> DataFrame:
    """Rank ``pending_loads`` and the eligible ``reps``, then apply ``match_loads_to_reps``."""
    queue, rotation = concurrently(
        reps.sparkSession,
        lambda: rank_queue(pending_loads, order),
        lambda: rank_rotation(reps.filter(is_eligible())),
    )
    return match_loads_to_reps(queue.rows, rotation, run_at, drain=drain)


def build_reassigned_loads(loads: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return one full row per assigned load, with only its dispatcher updated."""
    assignees = assignments.select(
        col("movement_id").alias("id"), col("user_id").alias("_to")
    )
    return (
        loads.join(assignees, "id")
        .withColumn("dispatcher_user_id", col("_to"))
        .drop("_to")
        .dropDuplicates(["id"])
    )


def update_reps_last_used(reps: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return the roster row of each assigned rep, with only ``last_used`` updated."""
    last_assigned_times = assignments.groupBy("user_id").agg(
        F.max("assigned_at").alias("_stamp")
    )
    assigned_reps = reps.join(last_assigned_times, "user_id")
    return assigned_reps.withColumn("last_used", format_iso_time("_stamp")).drop(
        "_stamp"
    )
