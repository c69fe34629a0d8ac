"""Catch-up job that replays dispatch cycles missed during an outage."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from lanewright.functions.times import TimeGrid
from lanewright.operators.catch_up import replay_cycles
from lanewright.plans.dispatch import to_plan, apply_pending_plans, plan_table
from lanewright.policy import CYCLE_INTERVAL, STANDARD, Policy
from lanewright.sources.commits import KeyedTable, run_label
from lanewright.sources.store import Store


def caught_up_rotation(store: Store) -> KeyedTable:
    """Return the table holding the rotation order of all qualified reps after the last catch-up."""
    return store.keyed("caught_up_rotation", ["user_id"])


def plan_catch_up(
    store: Store,
    first_cycle_at: datetime,
    last_cycle_at: datetime,
    policy: Policy = STANDARD,
    interval: timedelta = CYCLE_INTERVAL,
) -> DataFrame:
    """Replay the missed cycles in order, then write and return the result as a single plan.

    The plan holds the assignments of all cycles and the remaining backlog. Like any other plan, it
    is applied to the loads, roster and outbox by ``apply_pending_plans`` or the next cycle.
    """
    cycle_grid = TimeGrid(first_cycle_at, interval)
    num_cycles = cycle_grid.number(last_cycle_at) + 1
    if num_cycles < 1:
        raise ValueError("the last cycle lies before the first")
    plans = plan_table(store)
    label = run_label("catch-up", last_cycle_at)
    if not plans.has(label):
        apply_pending_plans(store, policy)
        reps = store.roster.read()
        loads = store.loads.read()
        result = replay_cycles(
            reps, loads, store.inputs.toggles, cycle_grid, num_cycles, policy
        )
        caught_up_rotation(store).replace(result.rotation, label)
        plans.append(to_plan(result.paired), label)
    return plans.written(label)
