"""Dispatch a stream of loads to a fixed pool of reps.

The rotation is a global ordering of all reps, so it does not fit Spark's per-key state. However,
assigned reps move to the back in order, so the rotation only changes by a cyclic shift. It is
stored once, and each cycle records the cumulative number of assigned loads as the offset. A cycle
has the same effects as a batch cycle, and the stored loads determine which are still pending.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from lanewright.functions.times import TimeGrid, timestamp_literal
from lanewright.operators.assignment import (
    match_loads_to_reps,
    rank_queue,
    rank_rotation,
)
from lanewright.operators.loads import is_pending, get_pending_ids
from lanewright.operators.reuse import CountedFrame
from lanewright.operators.roster import is_eligible
from lanewright.plans.dispatch import (
    to_plan,
    get_backlog,
    apply_pending_plans,
    stream_plan_table,
)
from lanewright.plans.journal import iter_pending_commits
from lanewright.policy import CYCLE_INTERVAL, STANDARD, Policy
from lanewright.session import concurrently
from lanewright.sources.commits import KeyedTable, AppendOnlyTable, run_label
from lanewright.sources.store import Store
from lanewright.streaming.feeds import (
    MicroBatch,
    Clock,
    start_job,
    wall_clock,
    with_heartbeat,
)

START_LABEL = "start"

CYCLE_SCHEMA = "run_at timestamp, plan string, last_rank bigint, served bigint"


def pool_table(store: Store) -> KeyedTable:
    """Return the table of each rep's ``start_rank`` in the rotation when the stream started."""
    return store.keyed("stream_pool", ["user_id"])


def cycle_table(store: Store) -> AppendOnlyTable:
    """Return the table of dispatch state after each cycle.

    ``served`` is the cumulative number of assigned loads, which is also the rotation offset. The
    backlog consists of the loads ranked after ``last_rank`` in the cycle's ``plan``.
    """
    return store.log("stream_cycles", schema=CYCLE_SCHEMA)


def get_rotation_after(store: Store, run_at: datetime | None = None) -> DataFrame:
    """Return each rep's ``start_rank`` and ``rep_rank`` as of ``run_at`` (default: latest)."""
    pool = pool_table(store).read()
    cycle = _get_last_cycle(store, run_at)
    shifted_index = col("start_rank") - 1 - (cycle.served if cycle else 0)
    return pool.withColumn(
        "rep_rank", pmod(shifted_index, lit(max(pool.count(), 1))) + 1
    )


def get_backlog_after(store: Store, run_at: datetime | None = None) -> DataFrame:
    """Return the backlog's ``movement_id`` and ``load_rank`` as of ``run_at`` (default: latest)."""
    plans = stream_plan_table(store)
    cycle = _get_last_cycle(store, run_at)
    if cycle is None:
        return plans.read().filter("false").select("movement_id", "load_rank")
    rank = (col("load_rank") - cycle.last_rank).alias("load_rank")
    plan = plans.written(cycle.plan)
    return (
        (plan if run_at else get_backlog(plan))
        .select("movement_id", rank)
        .filter("load_rank > 0")
    )


def _get_last_cycle(store: Store, run_at: datetime | None) -> Row | None:
    cycles = cycle_table(store)
    if not (labels := cycles.labels()):
        return None
    if run_at is None:
        return cycles.written(labels[-1]).orderBy(desc("served")).first()
    cycles_as_of = cycles.read().filter(col("run_at") <= timestamp_literal(run_at))
    return cycles_as_of.orderBy(desc("run_at"), desc("served")).first()


def start_dispatch(
    store: Store,
    loads: DataFrame,
    policy: Policy = STANDARD,
    interval: timedelta | None = CYCLE_INTERVAL,
    clock: Clock = wall_clock,
) -> StreamingQuery:
    """Run a dispatch cycle on every trigger, even with no new loads, assigning the backlog first.

    The pool is fixed to the reps who are eligible when the job first starts. Loads missing from
    the store are inserted. Loads that are not pending in the store are skipped, even if their rows
    are redelivered.
    """
    pool = pool_table(store)
    if not pool.has(START_LABEL):
        apply_pending_plans(store, policy)
        ranked = rank_rotation(store.roster.read().filter(is_eligible())).rows
        pool.replace(
            ranked.select("user_id", col("rep_rank").alias("start_rank")), START_LABEL
        )

    def process_batch(batch: MicroBatch) -> None:
        stored = store.loads.read()
        new_loads = batch.rows.join(
            batch.narrow(stored.select("id"), "id"), "id", "left_anti"
        )
        if not new_loads.isEmpty():
            full_rows = stored.filter("false").unionByName(
                new_loads, allowMissingColumns=True
            )
            store.loads.upsert(
                full_rows.dropDuplicates(["id"]), f"{batch.label}-arrivals"
            )
        incoming_ids = batch.rows.select(col("id").alias("movement_id"))
        _run_cycles(
            store,
            batch.label,
            TimeGrid(clock(batch.number), CYCLE_INTERVAL),
            incoming_ids,
            policy,
        )

    pending_loads = with_heartbeat(loads.filter(is_pending(policy)))
    return start_job(store, "stream-dispatch", pending_loads, process_batch, interval)


def drain_backlog(
    store: Store,
    first_cycle_at: datetime,
    interval: timedelta = CYCLE_INTERVAL,
    policy: Policy = STANDARD,
) -> None:
    """Run the cycles needed to empty the backlog after the stream has stopped.

    The inputs do not change between these cycles, so they are computed in a single pass. Each
    cycle is still recorded separately.
    """
    _run_cycles(
        store,
        run_label("drain", first_cycle_at),
        TimeGrid(first_cycle_at, interval),
        None,
        policy,
    )


def _run_cycles(
    store: Store,
    label: str,
    cycle_grid: TimeGrid,
    incoming_ids: DataFrame | None,
    policy: Policy,
) -> None:
    """Run one cycle with ``incoming_ids``, or drain the queue if it is ``None``."""
    plans = stream_plan_table(store)
    _publish_plans(store, cycle_grid.origin, policy)
    if plans.has(label):
        return
    candidates = get_backlog_after(store)
    if incoming_ids is not None:
        candidates = candidates.unionByName(incoming_ids, allowMissingColumns=True)
    pending_loads = (
        candidates.groupBy("movement_id")
        .agg(F.min("load_rank").alias("waited_as"))
        .join(get_pending_ids(store.loads.read(), policy), "movement_id")
    )
    queue = rank_queue(pending_loads, [asc_nulls_last("waited_as"), "movement_id"])
    reps = get_rotation_after(store)
    matched = match_loads_to_reps(
        queue.rows,
        CountedFrame(reps, reps.count()),
        cycle_grid.origin,
        drain=incoming_ids is None,
    )
    scheduled = matched.withColumn(
        "run_at", cycle_grid.time(zeroifnull(col("round_no") - 1))
    )
    assigned_at = timestamp_micros(unix_micros("run_at") + col("load_rank"))
    plan = scheduled.withColumn(
        "assigned_at", when(col("user_id").isNotNull(), assigned_at)
    )
    plans.append(to_plan(plan), label)
    _publish_plans(store, cycle_grid.origin, policy)


def _publish_plans(store: Store, now: datetime, policy: Policy) -> None:
    """Write each plan's missing cycle records, loads, assignment timestamps and notices."""

    def record_cycles() -> None:
        for label, plan in iter_pending_commits(
            stream_plan_table(store), cycle_table(store)
        ):
            cycle_table(store).append(_build_cycle_rows(store, plan, label, now), label)

    concurrently(store.spark, record_cycles, lambda: apply_pending_plans(store, policy))


def _build_cycle_rows(
    store: Store, plan: DataFrame, label: str, now: datetime
) -> DataFrame:
    """Build one ``cycle_table`` row per run time in the plan, or one at ``now`` if it is empty."""
    previous_cycle = _get_last_cycle(store, None)
    if plan.isEmpty():
        placeholder = store.spark.range(1).select(
            timestamp_literal(now).alias("run_at")
        )
        plan = plan.unionByName(placeholder, allowMissingColumns=True)
    last_rank = zeroifnull(F.max(when(col("user_id").isNotNull(), col("load_rank"))))
    return plan.groupBy("run_at").agg(
        lit(label).alias("plan"),
        last_rank.alias("last_rank"),
        (last_rank + (previous_cycle.served if previous_cycle else 0)).alias("served"),
    )
