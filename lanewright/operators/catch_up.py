"""Replay missed dispatch cycles, accounting for new loads and changes in rep presence.

The number of loads served in a cycle depends only on counts. The specific loads and reps can
therefore be selected independently and joined on ``cycle`` and ``ticket``, their position within
that cycle. Loads are ranked once. Only the rotation, which depends on the previous cycle, is
re-ranked in each cycle.
"""

from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    greatest,
    lit,
    max_by,
    sequence,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from lanewright.functions.numbers import floor_div
from lanewright.functions.times import TimeGrid, parse_iso_time
from lanewright.operators.loads import is_pending
from lanewright.operators.ordering import number_rows
from lanewright.operators.reuse import checkpoint_eagerly
from lanewright.operators.roster import TOGGLE_ORDER, is_present, is_qualified
from lanewright.policy import STANDARD, Policy
from lanewright.session import concurrently

# The queue is split into this many equal segments (column ``stretch``), subject to a minimum size.
MAX_QUEUE_SEGMENTS = 2048
SHORTEST_STRETCH = 50_000

# Nulls sort first: reps not yet served in this replay come first, starting with those never used.
_ROTATION_ORDER = ("served_in", "place", "user_id")


class CatchUpResult(NamedTuple):
    """Every pending load with its rep and cycle, if assigned, and the final rotation."""

    paired: DataFrame
    rotation: DataFrame


def replay_cycles(
    reps: DataFrame,
    loads: DataFrame,
    toggles: DataFrame,
    cycles: TimeGrid,
    count: int,
    policy: Policy = STANDARD,
) -> CatchUpResult:
    """Replay the first ``count`` dispatch cycles in ``cycles``.

    A load is pending from its booking time onward. A rep's presence comes from their latest toggle,
    falling back to their stored status. Absent reps keep their position in the rotation.
    """
    first_cycle = greatest(cycles.ceil("booked_at"), lit(0)).alias("first_cycle")
    pending_loads = loads.where(is_pending(policy)).select(
        col("id").alias("movement_id"), first_cycle
    )
    ranked_loads, rotation = concurrently(
        reps.sparkSession,
        lambda: number_rows(pending_loads.distinct(), ["movement_id"], "rank"),
        lambda: checkpoint_eagerly(
            _with_presence_changes(reps, toggles, cycles, count)
        ),
    )
    segment_size = max(-(-ranked_loads.size // MAX_QUEUE_SEGMENTS), SHORTEST_STRETCH)
    queue = ranked_loads.rows.withColumn(
        "stretch", floor_div(col("rank") - 1, segment_size)
    )
    served_counts = _count_served_loads(
        queue,
        ranked_loads.size // segment_size + 1,
        _count_present_reps(rotation, count),
    )
    rep_tickets, rotation = _assign_rep_tickets(
        rotation, served_counts.sum(axis=0).tolist()
    )
    run_at = cycles.time(col("cycle"))
    load_tickets = checkpoint_eagerly(_assign_load_tickets(queue, served_counts))
    assigned = load_tickets.join(rep_tickets, ["cycle", "ticket"]).select(
        "movement_id",
        "user_id",
        run_at.alias("run_at"),
        col("ticket").alias("load_rank"),
        lit(1).alias("round_no"),
        timestamp_micros(unix_micros(run_at) + col("ticket")).alias("assigned_at"),
    )
    backlog = load_tickets.where("ticket = 0").select("movement_id")
    return CatchUpResult(
        assigned.unionByName(backlog, allowMissingColumns=True),
        number_rows(rotation, _ROTATION_ORDER, "rep_rank").rows.select(
            "user_id", "rep_rank"
        ),
    )


def _build_presence_change(cycle: Column, present: Column) -> Column:
    return struct(cycle.cast("bigint").alias("cycle"), present.alias("present"))


def _is_present_in(cycle: Column | int) -> Column:
    return array_max(F.filter("changes", lambda change: change["cycle"] <= cycle))[
        "present"
    ]


def _with_presence_changes(
    reps: DataFrame, toggles: DataFrame, cycles: TimeGrid, count: int
) -> DataFrame:
    """Return the qualified reps with their presence changes, at most one per cycle."""
    presence_changes = (
        toggles.withColumn("cycle", greatest(cycles.ceil("ts"), lit(0)))
        .where(col("cycle") < count)
        .groupBy("user_id", "cycle")
        .agg(max_by(is_present("toggle"), struct(*TOGGLE_ORDER)).alias("present"))
        .groupBy("user_id")
        .agg(
            collect_list(_build_presence_change(col("cycle"), col("present"))).alias(
                "toggled"
            )
        )
    )
    initial_presence = _build_presence_change(lit(-1), is_present())
    return (
        reps.where(is_qualified())
        .join(presence_changes, "user_id", "left")
        .select(
            "user_id",
            concat(array(initial_presence), coalesce("toggled", array())).alias(
                "changes"
            ),
            lit(None).cast("int").alias("served_in"),
            unix_micros(parse_iso_time("last_used")).alias("place"),
        )
    )


def _count_present_reps(rotation: DataFrame, count: int) -> list[int]:
    rep_cycles = rotation.withColumn("cycle", explode(sequence(lit(0), lit(count - 1))))
    counts_by_cycle = dict(
        rep_cycles.where(_is_present_in(col("cycle")))
        .groupBy("cycle")
        .count()
        .collect()
    )
    return [counts_by_cycle.get(cycle, 0) for cycle in range(count)]


def _count_served_loads(
    queue: DataFrame, num_segments: int, present_counts: list[int]
) -> np.ndarray:
    """Count the loads served per segment and cycle, taking booked loads in queue order."""
    booked_counts = np.zeros((num_segments, len(present_counts)), np.int64)
    eligible_loads = queue.where(col("first_cycle") < len(present_counts))
    counts_table = eligible_loads.groupBy("stretch", "first_cycle").count().toArrow()
    segment_ids, first_cycles, load_counts = (
        column.to_numpy() for column in counts_table.columns
    )
    booked_counts[segment_ids, first_cycles] = load_counts
    served_counts = np.zeros_like(booked_counts)
    pending_counts = np.zeros(num_segments, np.int64)
    for cycle, capacity in enumerate(present_counts):
        pending_counts += booked_counts[:, cycle]
        served_counts[:, cycle] = np.diff(
            np.minimum(np.cumsum(pending_counts), capacity), prepend=0
        )
        pending_counts -= served_counts[:, cycle]
    return served_counts


def _assign_load_tickets(queue: DataFrame, served_counts: np.ndarray) -> DataFrame:
    """Return each load's ``cycle`` and ``ticket``; the ticket is 0 if the load is never served."""

    def assign_segment_tickets(segment: pd.DataFrame) -> pd.DataFrame:
        segment, segment_id = segment.sort_values("rank"), segment["stretch"].iloc[0]
        cycles, tickets = np.zeros((2, len(segment)), np.int64)
        for cycle, quota in enumerate(served_counts[segment_id]):
            is_ready = (segment["first_cycle"].to_numpy() <= cycle) & (tickets == 0)
            served_indices = np.flatnonzero(is_ready)[:quota]
            cycles[served_indices] = cycle
            tickets[served_indices] = served_counts[
                :segment_id, cycle
            ].sum() + np.arange(1, quota + 1)
        return segment[["movement_id"]].assign(cycle=cycles, ticket=tickets)

    schema = "movement_id string, cycle bigint, ticket bigint"
    return queue.groupBy("stretch").applyInPandas(assign_segment_tickets, schema)


def _assign_rep_tickets(
    rotation: DataFrame, served_counts: list[int]
) -> tuple[DataFrame, DataFrame]:
    """Return the rep for each ``cycle`` and ``ticket``, and the rotation after the last cycle."""
    ticket = col("ticket")
    ticket_exprs = ("user_id", "served_in AS cycle", "place AS ticket")
    ticket_dfs = [rotation.where("false").selectExpr(*ticket_exprs)]
    for cycle, num_loads in enumerate(served_counts):
        if num_loads:
            flagged_reps = rotation.withColumn("absent", ~_is_present_in(cycle))
            updated_reps = number_rows(
                flagged_reps, ["absent", *_ROTATION_ORDER], "ticket"
            ).rows.withColumns(
                {
                    "served_in": when(ticket <= num_loads, cycle).otherwise(
                        col("served_in")
                    ),
                    "place": when(ticket <= num_loads, ticket).otherwise(col("place")),
                }
            )
            ticket_dfs.append(
                updated_reps.where(ticket <= num_loads).selectExpr(*ticket_exprs)
            )
            rotation = updated_reps.drop("absent", "ticket")
    return reduce(DataFrame.unionByName, ticket_dfs), rotation
