"""Tests for dispatch cycles: round-robin order, side effects and crash recovery at each write."""

from itertools import count
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import lit

from lanewright import Store
from lanewright.operators import catch_up, messages, reuse
from lanewright.operators.assignment import assign, rank_rotation
from lanewright.operators.loads import get_pending_ids
from lanewright.operators.messages import digest, get_template
from lanewright.plans.business_day import run_business_day
from lanewright.plans.catch_up import caught_up_rotation, plan_catch_up
from lanewright.plans.dispatch import (
    get_backlog,
    apply_pending_plans,
    run_dispatch_cycle,
    run_dispatch_from_responses,
)
from lanewright.plans.loads import merge_load_updates
from tests.builders import (
    HOUR,
    MINUTE,
    NOON,
    callin,
    make_delivery,
    rep,
    response,
    toggle,
    update,
    waiting,
)
from tests.helpers import (
    sort_rows,
    collect_dict,
    parametrize_result,
    collect_rows,
    fetch_sql_rows,
)
from tests.restarts import reopen_store, stop_before_writing


@pytest.fixture
def desk(store_of):
    """Return a store with three eligible reps (rotation order b, c, a) and five pending loads."""
    queue = [waiting(load_id, remarks=f"about {load_id}") for load_id in "54321"]
    return store_of(
        reps=[
            rep("a", last_used="2024-01-31T10:00:00"),
            rep("b", last_used="", email=None),
            rep("c", last_used="2024-01-31T09:00:00"),
            rep("away", in_office="YES"),
            rep("weak", qualified="True"),
        ],
        movements=[
            *queue,
            *queue,
            waiting("0", status="V"),
            waiting("00", status=None),
        ],
    )


def holders(store):
    return collect_dict(
        store.loads.read().filter("id >= '1'").distinct(), "id", "dispatcher_user_id"
    )


def test_cycle_assigns_one_load_per_rep_and_preserves_other_columns(desk):
    for store in (desk, reopen_store(desk)):
        plan = run_dispatch_cycle(store, NOON)
    assert collect_rows(get_backlog(plan), "movement_id") == [("4",), ("5",)]
    assert holders(desk) == {
        "1": "b",
        "2": "c",
        "3": "a",
        "4": "unassigned",
        "5": "unassigned",
    }
    for stored_df, input_df, updated_col in (
        (desk.loads.read(), desk.inputs.movements, "dispatcher_user_id"),
        (desk.roster.read(), desk.inputs.reps, "last_used"),
    ):
        assert collect_rows(stored_df.drop(updated_col).distinct()) == collect_rows(
            input_df.drop(updated_col).distinct()
        )
    assert (
        collect_dict(desk.roster.read(), "user_id", "last_used")["a"]
        == "2024-01-31T12:00:00.000003"
    )
    assert collect_rows(
        desk.outbox.read(), "subject", "to_addresses", "cc_addresses"
    ) == [
        ("New load 1", [], ["lead@example.com"]),
        ("New load 2", ["c@example.com"], ["lead@example.com"]),
        ("New load 3", ["a@example.com"], ["lead@example.com"]),
    ]


@pytest.mark.parametrize("table", ["loads", "roster", "outbox"])
def test_next_cycle_completes_interrupted_cycle_first(desk, table):
    with stop_before_writing(desk, table):
        run_dispatch_cycle(desk, NOON)
    if table == "loads":
        assert desk.roster.labels() == desk.outbox.labels() == []
    run_dispatch_cycle(reopen_store(desk), NOON + 5 * MINUTE)
    assert holders(desk) == dict(zip("12345", "bcabc", strict=True))
    created_at_by_load = collect_dict(desk.outbox.read(), "movement_id", "created_at")
    assert list(created_at_by_load.values()) == [NOON] * 3 + [NOON + 5 * MINUTE] * 2


def test_drain_matches_repeated_cycles(desk):
    run_dispatch_cycle(desk, NOON, drain=True)
    assert holders(desk) == dict(zip("12345", "bcabc", strict=True))
    rotation_df = rank_rotation(desk.roster.read().filter("length(user_id) = 1")).rows
    assert collect_dict(rotation_df, "user_id", "rep_rank") == {"a": 1, "b": 2, "c": 3}


def test_assignments_are_unchanged_without_broadcast(desk, many_tasks, monkeypatch):
    monkeypatch.setattr(reuse, "BROADCAST_ROWS", 0)
    assignments_df = assign(
        get_pending_ids(desk.inputs.movements), desk.inputs.reps, NOON, drain=True
    )
    assert collect_dict(assignments_df, "movement_id", "user_id") == dict(
        zip("12345", "bcabc", strict=True)
    )


@pytest.mark.parametrize("drain", [False, True])
def test_all_loads_stay_in_backlog_without_eligible_reps(desk, drain):
    ineligible_reps_df = desk.inputs.reps.filter("length(user_id) > 1")
    assignments_df = assign(
        get_pending_ids(desk.inputs.movements), ineligible_reps_df, NOON, drain=drain
    )
    assert (
        collect_rows(assignments_df, "user_id", "round_no", "assigned_at")
        == [(None, None, None)] * 5
    )


def test_last_used_update_preserves_concurrent_toggle(desk):
    with stop_before_writing(desk, "loads"):
        run_dispatch_cycle(desk, NOON)
    out_of_office_df = (
        desk.roster.read().filter("user_id = 'b'").withColumn("in_office", lit("no"))
    )
    desk.roster.upsert(out_of_office_df, "left")
    apply_pending_plans(desk)
    row = desk.roster.read().filter("user_id = 'b'").first()
    assert (row.in_office, row.last_used) == ("no", "2024-01-31T12:00:00.000001")


def test_merge_completes_interrupted_cycle_first(desk, tables_of):
    with stop_before_writing(desk, "loads"):
        run_dispatch_cycle(desk, NOON)
    void_updates = [update(1, NOON + MINUTE, waiting("1", status="V"))]
    merge_load_updates(
        desk, tables_of(movement_updates=void_updates).movement_updates, "merge"
    )
    apply_pending_plans(desk)
    assert desk.loads.labels()[-1] == "merge"
    assert [holders(desk)[load_id] for load_id in "12"] == ["unassigned", "c"]


def test_dispatch_uses_poll_order_and_pending_status_from_load_table(store_of):
    store = store_of(
        reps=[rep("a"), rep("b"), rep("c")],
        movements=[waiting("1"), waiting("2"), waiting("3"), make_delivery("4", "c")],
        payloads=[
            response(
                2, "queue", "unassigned", [{"id": "4"}, {}, {"id": "1"}, {"id": "2"}]
            ),
            response(1, "queue", "unassigned", {"id": "2"}),
            response(3, "queue", "unassigned", {"id": "3"}, status_code=503),
        ],
    )
    run_dispatch_from_responses(store, store.inputs.payloads, NOON)
    assert holders(store) == {"2": "a", "1": "b", "3": "unassigned", "4": "c"}
    assert collect_dict(store.outbox.read(), "movement_id", "user_id") == {
        "2": "a",
        "1": "b",
    }
    assert collect_rows(store.rejects.read(), "record_key") == [("2:2",), ("3",)]


def test_large_digest_is_single_sorted_message(spark, desk, many_tasks):
    template = get_template(desk.inputs.mail_templates, "digest")
    special_ids = ["\U0001f69a", "ｚ", "<", "="]
    reps_df = spark.range(1_000_001).selectExpr("string(id) AS user_id")
    reps_df = reps_df.union(spark.createDataFrame(zip(special_ids), "user_id string"))
    (message,) = digest(reps_df, template, NOON).collect()
    user_ids = sorted([*map(str, range(1_000_001)), *special_ids])
    expected_html = "".join(
        f"<div>{user_id.replace('<', '&lt;')}</div>" for user_id in user_ids
    )
    assert message.rep_count == len(user_ids)
    assert hash(message.body) == hash(f"<p>{expected_html}</p>" + "{{ other }}")


def test_digest_over_size_limit_raises(desk, monkeypatch):
    monkeypatch.setattr(messages, "LONGEST_LIST", 20)
    with pytest.raises(Exception, match="does not fit"):
        messages.rep_list(desk.inputs.reps).collect()


def test_business_day_resumes_after_interruption(store_of):
    store = store_of(
        reps=[rep("ann", qualified="false", in_office="no"), rep("bo")],
        movements=[
            make_delivery("1", "ann"),
            make_delivery("2", "bo"),
            waiting("3"),
            waiting("4"),
        ],
        callins=[callin("1"), callin("2")],
        toggles=[toggle(1, NOON, "ann", "no"), toggle(2, NOON + 2 * HOUR, "bo", "no")],
    )
    for table in ("last_toggles", "loads", "report"):
        with stop_before_writing(store, table):
            run_business_day(reopen_store(store), NOON, NOON + 2 * HOUR)
    report_df = run_business_day(reopen_store(store), NOON, NOON + 2 * HOUR)
    assert collect_dict(report_df, "user_id", "in_office") == {"ann": "yes", "bo": "no"}
    outbox_rows = collect_rows(store.outbox.read(), "kind", "movement_id", "user_id")
    assert outbox_rows == [("digest", None, None), ("notice", "3", "ann")]


def compute_expected_catch_up(data_dir):
    """Simulate the twelve cycles ending at noon; return load outcomes and the final rotation."""
    reps_sql = "SELECT user_id, in_office FROM roster WHERE qualified ORDER BY last_used NULLS FIRST, 1"
    initial_status = dict(fetch_sql_rows(data_dir, "roster", reps_sql))
    toggles = fetch_sql_rows(
        data_dir,
        "requests",
        "SELECT ts, user_id, toggle FROM requests ORDER BY 1, event_id",
    )
    queue = dict(
        fetch_sql_rows(
            data_dir, "queue", "SELECT movement_id, booked_at FROM queue ORDER BY 1"
        )
    )
    rotation, assignments = list(initial_status), []
    for run_at in (
        NOON - cycles_ago * 5 * MINUTE for cycles_ago in reversed(range(12))
    ):
        status = initial_status | {
            user_id: value
            for toggled_at, user_id, value in toggles
            if toggled_at <= run_at
        }
        ready_loads = [
            load_id
            for load_id, booked_at in queue.items()
            if booked_at is None or booked_at <= run_at
        ]
        available_reps = [user_id for user_id in rotation if status[user_id] == "yes"]
        for load_id, user_id in zip(ready_loads, available_reps, strict=False):
            assignments.append((load_id, run_at, user_id))
            del queue[load_id]
            rotation.append(rotation.pop(rotation.index(user_id)))
    return (
        sort_rows(assignments + [(load_id, None, None) for load_id in queue]),
        rotation,
    )


@parametrize_result("dispatch_catch_up", "sample")
def test_catch_up_matches_reference_implementation(result, data_dir):
    assert result.rows == compute_expected_catch_up(data_dir)[0]


def test_catch_up_respects_bookings_and_toggles_and_ranks_loads_once(
    spark, awkward_dir, many_tasks, monkeypatch
):
    number_rows_spy = Mock(wraps=catch_up.number_rows)
    monkeypatch.setattr(catch_up, "number_rows", number_rows_spy)
    monkeypatch.setattr(catch_up, "SHORTEST_STRETCH", 3)
    store = Store.fresh(spark, awkward_dir)
    plan = plan_catch_up(store, NOON - 55 * MINUTE, NOON)
    assert (
        sum(
            "movement_id" in call.args[0].columns
            for call in number_rows_spy.call_args_list
        )
        == 1
    )
    expected_rows, expected_rotation = compute_expected_catch_up(awkward_dir)
    assert len({run_at for _, run_at, _ in expected_rows}) > 4
    assert collect_rows(plan, "movement_id", "run_at", "user_id") == expected_rows
    ranks = collect_dict(caught_up_rotation(store).read(), "user_id", "rep_rank")
    assert ranks == dict(zip(expected_rotation, count(1)))
