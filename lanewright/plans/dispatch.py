"""Dispatch cycle: assign each pending load to an eligible rep and notify that rep.

A cycle has three steps. It persists its plan, which holds the assignments and the backlog; it
writes the reassigned loads; and only then does it update the assigned reps' ``last_used`` and
enqueue their notices. The last two steps read the persisted plan, so an interrupted cycle resumes
with its original run time and assignments, and always completes before another one is planned.
"""

from collections.abc import Iterator, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.types import StructType

from lanewright.functions.times import timestamp_literal
from lanewright.operators.assignment import (
    assign,
    build_reassigned_loads,
    update_reps_last_used,
)
from lanewright.operators.loads import is_in_queue, get_pending_ids
from lanewright.operators.messages import notices, get_template
from lanewright.operators.reuse import cached
from lanewright.plans.journal import iter_pending_commits
from lanewright.policy import STANDARD, Policy
from lanewright.session import concurrently
from lanewright.sources.commits import AppendOnlyTable, Table, run_label
from lanewright.sources.responses import (
    validate_endpoint_responses,
    get_polled_loads,
    get_rejected_responses,
)
from lanewright.sources.store import Store
from lanewright.sources.tables import conform_to_schema

# One row per pending load in a cycle. ``response_id`` identifies the poll that returned it, if any.
PLAN_SCHEMA = (
    "movement_id string, load_rank bigint, user_id string, round_no bigint, "
    "assigned_at timestamp, run_at timestamp, response_id bigint, outcome string"
)


def plan_table(store: Store) -> AppendOnlyTable:
    """Return the table of dispatch plans, each partitioned into assignments and backlog."""
    return store.log("dispatch_plans", schema=PLAN_SCHEMA, partition_by=["outcome"])


def stream_plan_table(store: Store) -> AppendOnlyTable:
    """Return the plan table of the streaming job that serves a fixed pool.

    Any job that applies pending plans covers both this table and ``plan_table``.
    """
    return store.log("stream_plans", schema=PLAN_SCHEMA, partition_by=["outcome"])


def _iter_pending_plans(store: Store, target: Table) -> Iterator[tuple[str, DataFrame]]:
    for plans in (plan_table(store), stream_plan_table(store)):
        yield from iter_pending_commits(plans, target)


def to_plan(paired_loads: DataFrame) -> DataFrame:
    """Conform loads and their reps to ``PLAN_SCHEMA``, marking loads without a rep as backlog."""
    outcome = when(col("user_id").isNull(), "backlog").otherwise("assigned")
    columns = StructType.fromDDL(PLAN_SCHEMA).names
    return conform_to_schema(
        paired_loads.withColumn("outcome", outcome), PLAN_SCHEMA
    ).select(*columns)


def get_assignments(plans: DataFrame) -> DataFrame:
    """Return the loads that were assigned to a rep."""
    return plans.filter("outcome = 'assigned'")


def get_backlog(plans: DataFrame) -> DataFrame:
    """Return the loads that were left unassigned."""
    return plans.filter("outcome = 'backlog'")


def get_queued_loads(store: Store, policy: Policy = STANDARD) -> DataFrame:
    """Return the stored loads that are not assigned to a rep, with all columns."""
    return store.loads.read().filter(is_in_queue(policy))


def run_dispatch_cycle(
    store: Store,
    run_at: datetime,
    policy: Policy = STANDARD,
    *,
    drain: bool = False,
    queue: DataFrame | None = None,
) -> DataFrame:
    """Run one cycle over the stored loads, ordered by id, and return its plan.

    Args:
        drain: Assign round-robin until the queue is empty, instead of at most one load per rep.
        queue: The result of ``get_queued_loads``, if it was read after all earlier cycles completed.
    """
    apply_pending_plans(store, policy)
    if queue is None:
        queue = get_queued_loads(store, policy)
    plan = plan_cycle(store, get_pending_ids(queue, policy), run_at, drain=drain)
    write_reassigned_loads(store, policy, queue)
    apply_pending_plans(store, policy)
    return plan


def run_dispatch_from_responses(
    store: Store, payloads: DataFrame, run_at: datetime, policy: Policy = STANDARD
) -> DataFrame:
    """Run one cycle, ordering loads as first seen in the raw queue polls, and return its plan.

    A poll may be stale, so a load is assigned only if it is still pending in the loads table.
    """
    apply_pending_plans(store, policy)
    with cached(validate_endpoint_responses(payloads, "queue")) as polls:
        pending_loads = (
            get_polled_loads(polls)
            .select("movement_id", "first_place", "first_place.response_id")
            .join(get_pending_ids(store.loads.read(), policy), "movement_id")
        )
        plan, _ = concurrently(
            store.spark,
            lambda: plan_cycle(store, pending_loads, run_at, order=["first_place"]),
            lambda: store.rejects.upsert(
                get_rejected_responses(polls), run_label("dispatch", run_at)
            ),
        )
    apply_pending_plans(store, policy)
    return plan


def plan_cycle(
    store: Store,
    pending_loads: DataFrame,
    run_at: datetime,
    *,
    order: Sequence[str] = ("movement_id",),
    drain: bool = False,
) -> DataFrame:
    """Return the plan for ``run_at``, creating it from ``pending_loads`` if none exists yet."""
    plans = plan_table(store)
    label = run_label("dispatch", run_at)
    if not plans.has(label):
        paired_loads = assign(
            pending_loads, store.roster.read(), run_at, order=order, drain=drain
        )
        plans.append(
            to_plan(paired_loads.withColumn("run_at", timestamp_literal(run_at))), label
        )
    return plans.written(label)


def write_reassigned_loads(
    store: Store, policy: Policy = STANDARD, queue: DataFrame | None = None
) -> None:
    """Upsert the assigned loads of every pending plan with their new dispatchers.

    Only queued loads are read in full, unless ``queue`` already provides them, and only assigned
    loads are written.
    """
    for label, plan in _iter_pending_plans(store, store.loads):
        loads = get_queued_loads(store, policy) if queue is None else queue
        store.loads.upsert(build_reassigned_loads(loads, get_assignments(plan)), label)


def mark_reps_assigned(store: Store) -> None:
    """Update ``last_used`` for each pending plan's reps, moving them to the end of the rotation."""
    for label, plan in _iter_pending_plans(store, store.roster):
        store.roster.upsert(
            update_reps_last_used(store.roster.read(), get_assignments(plan)), label
        )


def enqueue_notices(store: Store) -> None:
    """Append one notice to the outbox for each assignment in every pending plan."""
    for label, plan in _iter_pending_plans(store, store.outbox):
        template = get_template(store.inputs.mail_templates, "notice")
        store.outbox.append(
            notices(get_assignments(plan), store.roster.read(), template), label
        )


def apply_pending_plans(store: Store, policy: Policy = STANDARD) -> None:
    """Apply the outstanding writes of all stored plans: loads first, then roster and outbox."""
    write_reassigned_loads(store, policy)
    concurrently(
        store.spark, lambda: mark_reps_assigned(store), lambda: enqueue_notices(store)
    )
