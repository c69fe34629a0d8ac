"""Tests for streaming jobs, run batch by batch with late data, duplicates and mid-batch failures."""

import time
from itertools import count
from pathlib import Path
from unittest.mock import Mock

import pytest

from lanewright.operators import reuse
from lanewright.operators.loads import get_pending_ids
from lanewright.operators.scoring import COUNTERS
from lanewright.operators.scoring import scorecard as recount
from lanewright.plans.dispatch import run_dispatch_cycle
from lanewright.plans.refresh import score_table
from lanewright.sources import commits
from lanewright.streaming import (
    dispatch,
    ingest,
    live,
    notices,
    roster,
    scorecard,
    tracking,
)
from lanewright.streaming.feeds import read_feed, make_fixed_step_clock
from tests.builders import (
    DAY,
    HOUR,
    MICROSECOND,
    MINUTE,
    NOON,
    SECOND,
    callin,
    make_delivery,
    notice,
    make_reassignment,
    rep,
    response,
    toggle,
    update,
    waiting,
    write_rows,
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
def land(spark, tmp_path):
    """Return a helper that writes rows to a new source file and returns the table's stream."""
    file_ids = count()

    def append_to_feed(table, *rows):
        (tmp_path / table).mkdir(exist_ok=True)
        if rows:
            write_rows(
                tmp_path / table / f"{next(file_ids)}.parquet", table, list(rows)
            )
        return read_feed(spark, table, str(tmp_path / table))

    return append_to_feed


def test_out_of_order_toggle_does_not_overwrite_newer_status(store_of, land):
    store = store_of(reps=[rep("ann")])

    def run_stream(*rows):
        roster.start_toggles(
            reopen_store(store), land("toggles", *rows)
        ).awaitTermination()

    with stop_before_writing(store, "roster"):
        run_stream(toggle(2, NOON, "ann", "no"), toggle(3, NOON, None, "no"))
    run_stream(toggle(1, NOON, "ann", "yes"), toggle(3, NOON, None, "no"))
    assert collect_rows(store.roster.read(), "in_office", "email") == [
        ("no", "ann@example.com")
    ]
    assert collect_rows(store.rejects.read(), "record_key") == [("3",)]


def test_late_callin_fills_nulls_without_overwriting_newer_values(store_of, land):
    store = store_of()

    def run_stream(*rows):
        tracking.start_positions(
            reopen_store(store), land("callins", *rows)
        ).awaitTermination()

    run_stream(callin("1", 5, 35.0, None))
    with stop_before_writing(store, "positions"):
        run_stream(callin("1", 2, 32.0, -92.0))
    run_stream(callin("1", 1, 31.0, -91.0))
    positions_df = tracking.live_position_table(store).read()
    assert collect_rows(
        positions_df, "last_seq", "latitude", "longitude", "tracked"
    ) == [(5, 35, -92, True)]
    assert list(Path(store.folder).rglob("*.changelog")), "the state is not in RocksDB"


def test_late_position_fix_merges_two_sessions(store_of, land):
    store = store_of()

    def run_stream(*rows):
        tracking.start_sessions(
            reopen_store(store), land("callins", *rows)
        ).awaitTermination()
        return collect_rows(
            tracking.session_table(store).read(), "started_at", "last_at", "fixes"
        )

    start = NOON
    end = NOON + 8 * HOUR
    after_gap = NOON + 12 * HOUR + MICROSECOND
    first_batch = [
        callin("1", sequence, at=ts)
        for sequence, ts in enumerate([start, end, after_gap])
    ]
    assert len(run_stream(*first_batch)) == 3
    with stop_before_writing(store, "tracking_sessions"):
        run_stream(callin("1", 9, at=NOON + 4 * HOUR), *first_batch)
    with stop_before_writing(store, "seen_fixes"):
        run_stream()
    assert run_stream(*first_batch) == [(start, end, 3), (after_gap, after_gap, 1)]
    assert collect_rows(tracking.seen_fix_table(store).read()) == [
        ("1", 0, 0b1000000111)
    ]


@pytest.mark.parametrize("broadcast", [True, False])
def test_seen_fixes_are_scanned_once_per_batch(
    store_of, land, monkeypatch, capsys, broadcast
):
    monkeypatch.setattr(reuse, "BROADCAST_ROWS", 10 if broadcast else 0)
    store = store_of()
    plans = {}
    original_upsert = commits.KeyedTable.upsert

    def capture_plan_and_upsert(table, df, label):
        df.explain()
        plans[Path(table.path).name] = capsys.readouterr().out
        original_upsert(table, df, label)

    monkeypatch.setattr(commits.KeyedTable, "upsert", capture_plan_and_upsert)
    for sequence in range(3):
        tracking.start_sessions(
            store, land("callins", callin("1", sequence))
        ).awaitTermination()
    assert "seen:bigint" not in plans["seen_fixes"]
    plan_above_scan, _ = plans["tracking_sessions"].split("seen:bigint")
    # For a small batch, a semi join filters the stored rows to the batch's keys before the shuffle.
    assert ("LeftSemi" in plan_above_scan.rpartition("Exchange")[2]) == broadcast
    assert plans["tracking_sessions"].count("LeftSemi") == 1 + broadcast
    assert collect_rows(tracking.session_table(store).read(), "fixes") == [(3,)]


@pytest.mark.parametrize("broadcast", [True, False])
def test_sessions_ignore_duplicate_and_incomplete_callins(
    store_of, land, monkeypatch, broadcast
):
    monkeypatch.setattr(reuse, "BROADCAST_ROWS", 100 if broadcast else 0)
    monkeypatch.setattr(commits, "COMPACT_AFTER", 2)
    store = store_of()
    first_batch = [callin("1", sequence, at=NOON) for sequence in (-1, 0, 0, 63, 64)]
    second_batch = [callin("1", 1, at=NOON + HOUR)]
    incomplete = [
        callin("1", None),
        callin("1", 1, at=None),
        callin("2", latitude=None),
    ]
    for rows in (
        [*first_batch, *incomplete, callin(None, at=NOON)],
        incomplete[1:],
        second_batch,
        [*first_batch, *second_batch, *incomplete, callin("1", 0, at=NOON + DAY)],
    ):
        tracking.start_sessions(
            reopen_store(store), land("callins", *rows)
        ).awaitTermination()
    assert collect_rows(tracking.session_table(store).read()) == [
        ("1", NOON, NOON + HOUR, 5),
        (None, NOON, NOON, 1),
    ]


def test_duplicate_load_is_counted_once_in_each_of_fourteen_windows(store_of, land):
    store = store_of(reps=[rep("ann")], callins=[callin("1")])

    def run_stream(*rows):
        feed = land("movements", *rows)
        scorecard.start_rolling_scorecard(
            reopen_store(store), feed, NOON
        ).awaitTermination()

    with stop_before_writing(store, "scorecard_windows"):
        run_stream(make_delivery("1", "ann", NOON), make_delivery("9", "stranger"))
    run_stream(
        make_delivery("1", "ann", NOON), make_delivery("2", "ann", NOON + SECOND)
    )
    counts = collect_dict(
        scorecard.window_table(store).read(), "window_end", "load_counter"
    )
    assert counts == {
        NOON + days * DAY: 1 if days in (0, 14) else 2 for days in range(15)
    }


def test_out_of_order_update_does_not_restore_voided_load(store_of, land):
    store = store_of(
        reps=[rep("ann"), rep("bo")], movements=[make_delivery("1", "ann")]
    )

    def run_stream(*rows):
        feed = land("movement_updates", *rows)
        scorecard.start_corrected_scorecard(
            reopen_store(store), feed, NOON
        ).awaitTermination()

    run_stream(update(3, NOON, make_delivery("1", "ann", status="V")))
    with stop_before_writing(store, "scores"):
        run_stream(
            update(2, NOON, make_delivery("1", "ann")),
            update(4, NOON, make_delivery("2", "bo")),
        )
    run_stream()
    assert collect_dict(score_table(store).read(), "user_id", "movements") == {
        "ann": [],
        "bo": ["2"],
    }


def test_ingest_restart_does_not_duplicate_output(store_of, land):
    store = store_of()

    def run_stream(*rows):
        ingest.start_ingest(
            reopen_store(store), land("payloads", *rows)
        ).awaitTermination()

    with stop_before_writing(store, "decoded_callins"):
        run_stream(
            response(1, "queue", "unassigned", [waiting("1"), {}]),
            response(2, "callins", "1", [{}, {"latitude": "3"}]),
            response(3, "queue", "unassigned", None, status_code=None),
        )
    run_stream(response(4, "queue", "unassigned", "null"))
    assert collect_rows(
        store.log("decoded_loads").read(), "response_id", "item_no"
    ) == [(1, 1)]
    assert collect_rows(
        store.log("decoded_callins").read(), "callin_seq", "latitude"
    ) == [(1, None), (2, 3)]
    assert collect_rows(store.rejects.read(), "record_key") == [("1:2",), ("3",)]
    assert collect_rows(ingest.feed_health(store)) == [
        ("callins", NOON, 1, 0, 0, 0, 2),
        ("queue", NOON, 3, 1, 0, 1, 2),
    ]


def test_notice_matches_dispatch_regardless_of_arrival_order(store_of, land):
    store, event_time = store_of(), NOON + 4 * MINUTE

    def run_stream(reassignments=(), emails=()):
        feeds = land("reassignments", *reassignments), land("mail_log", *emails)
        notices.start_notice_watch(reopen_store(store), *feeds).awaitTermination()
        return [
            load_id
            for (load_id,) in collect_rows(
                notices.get_unnotified_dispatches(store), "movement_id"
            )
        ]

    first_batch = [
        make_reassignment(1, event_time, "after"),
        make_reassignment(2, event_time, "slow"),
    ]
    assert run_stream(first_batch, [notice(1, event_time, "before")]) == [
        "after",
        "slow",
    ]
    late_notices = [
        notice(2, event_time + 5 * MINUTE - MICROSECOND, "after"),
        notice(3, event_time + 5 * MINUTE, "slow"),
    ]
    with stop_before_writing(store, "unnotified_dispatches"):
        run_stream(
            [make_reassignment(3, event_time, "before"), *first_batch], late_notices
        )
    assert run_stream() == ["slow"]


def test_dispatch_restart_assigns_backlog_first_without_duplicates(store_of, land):
    store = store_of(reps=[rep("a"), rep("b")])

    def run_stream(*load_ids):
        feed = land("movements", *map(waiting, load_ids))
        dispatch.start_dispatch(
            reopen_store(store), feed, interval=None
        ).awaitTermination()

    with stop_before_writing(store, "outbox"):
        run_stream("7", "8", "9")
    run_stream("7", "1", "2")
    assert collect_dict(store.outbox.read(), "movement_id", "user_id") == dict(
        zip("7891", "abab", strict=True)
    )
    dispatch.drain_backlog(store, NOON)
    assert collect_dict(store.outbox.read(), "movement_id", "user_id")["2"] == "a"
    assert collect_dict(dispatch.get_rotation_after(store), "user_id", "rep_rank") == {
        "b": 1,
        "a": 2,
    }


def test_streaming_and_batch_dispatch_cycles_share_state(store_of, land):
    store = store_of(reps=[rep("a"), rep("b")], movements=list(map(waiting, "1234")))
    run_dispatch_cycle(store, NOON)
    feed = land("movements", *map(waiting, "1234567"))
    clock = make_fixed_step_clock(NOON + HOUR, HOUR)
    with stop_before_writing(store, "outbox"):
        dispatch.start_dispatch(
            store, feed, interval=None, clock=clock
        ).awaitTermination()
    dispatch.drain_backlog(store, clock(1), HOUR)
    assert get_pending_ids(store.loads.read()).isEmpty()
    assert collect_dict(store.roster.read(), "user_id", "last_used") == {
        "a": "2024-01-31T15:00:00.000003",
        "b": "2024-01-31T14:00:00.000002",
    }
    run_dispatch_cycle(reopen_store(store), clock(3))
    expected_assignments = dict(zip("1234567", "abababa", strict=True))
    assert (
        collect_dict(store.loads.read(), "id", "dispatcher_user_id")
        == expected_assignments
    )
    assert (
        collect_dict(store.outbox.read(), "movement_id", "user_id")
        == expected_assignments
    )
    for cycle, (expected_backlog, first_rep) in enumerate(
        [("567", "a"), ("7", "a"), ("", "b")]
    ):
        backlog_rows = collect_rows(dispatch.get_backlog_after(store, clock(cycle)))
        assert backlog_rows == list(zip(expected_backlog, count(1)))
        rotation_df = dispatch.get_rotation_after(store, clock(cycle))
        assert collect_dict(rotation_df, "rep_rank", "user_id")[1] == first_rep


def test_backlog_drains_without_new_input(store_of, land):
    store = store_of(reps=[rep("a")])
    query = dispatch.start_dispatch(
        store, land("movements", *map(waiting, "123")), interval=SECOND
    )
    try:
        deadline = time.monotonic() + 240
        while len(store.outbox.labels()) < 3 and time.monotonic() < deadline:
            query.awaitTermination(1)
    finally:
        query.stop()
    assert collect_rows(store.outbox.read(), "movement_id") == [("1",), ("2",), ("3",)]


def test_live_dispatch_initializes_each_day_once_and_recovers_from_failure(
    store_of, land
):
    store = store_of(
        reps=[
            rep("ann", in_office="no", qualified="false"),
            rep("bo", work_days=["Monday"]),
        ],
        movements=[
            make_delivery("1", "ann"),
            make_delivery("2", "bo"),
            waiting("3"),
            waiting("4"),
        ],
    )

    def run_stream(callins=(), toggles=()):
        feeds = (
            land("movement_updates"),
            land("callins", *callins),
            land("toggles", *toggles),
        )
        options = {
            "interval": None,
            "clock": make_fixed_step_clock(NOON + MINUTE, 5 * MINUTE),
        }
        live.start_live_dispatch(
            reopen_store(store), *feeds, **options
        ).awaitTermination()

    with stop_before_writing(store, "dispatch_plans"):
        run_stream([callin("1"), callin("2")], [toggle(0, NOON - 2 * DAY, "bo", "yes")])
    run_stream(toggles=[toggle(1, NOON + 2 * MINUTE, "ann", "no")])
    assert collect_dict(store.roster.read(), "user_id", "in_office") == {
        "ann": "no",
        "bo": "no",
    }
    outbox_rows = collect_rows(
        store.outbox.read(), "kind", "rep_count", "movement_id", "user_id"
    )
    assert outbox_rows == [("digest", 2, None, None), ("notice", None, "3", "ann")]


def test_live_dispatch_scores_own_assignments_without_rescanning_history(
    store_of, land, monkeypatch
):
    untracked_load = make_delivery("2", "unassigned")
    store = store_of(
        reps=[rep("ann")],
        movements=[make_delivery("1", "ann"), untracked_load, waiting("3")],
    )
    # Compact after every upsert so that each table is at its minimum size in steady state.
    monkeypatch.setitem(commits.KeyedTable.__init__.__kwdefaults__, "compact_after", 1)
    find_spy = Mock(wraps=commits.find)
    scan_spy = Mock(wraps=commits.Table._scan)
    monkeypatch.setattr(commits, "find", find_spy)
    monkeypatch.setattr(commits.Table, "_scan", lambda *args: scan_spy(*args))
    callin_feed = land("callins", callin("1"))
    folder_scan_counts = []
    for cycle in range(4):
        find_spy.reset_mock()
        scan_spy.reset_mock()
        feeds = (
            land("movement_updates", update(cycle, NOON, untracked_load)),
            callin_feed,
            land("toggles"),
        )
        options = {"interval": None, "clock": make_fixed_step_clock(NOON, 5 * MINUTE)}
        live.start_live_dispatch(store, *feeds, **options).awaitTermination()
        listed_paths = [call.args[1] for call in find_spy.call_args_list]
        assert len(listed_paths) == len(set(listed_paths))
        folder_scan_counts.append(
            sum(len(call.args[1]) for call in scan_spy.call_args_list)
        )
        callins_df = store_of(callins=[callin("1")]).inputs.callins
        expected_df = recount(store.inputs.reps, store.loads.read(), callins_df, NOON)
        columns = "user_id", *COUNTERS, "qualified"
        assert collect_rows(score_table(store).read(), *columns) == collect_rows(
            expected_df, *columns
        )
    assert collect_rows(
        store.outbox.read().filter("kind = 'notice'"), "movement_id"
    ) == [("2",)]
    assert folder_scan_counts[3] == folder_scan_counts[2]


def compute_expected_live_desk(data_dir):
    """Simulate four dispatch cycles over a day, each recomputing from all data received so far."""
    load_versions = fetch_sql_rows(
        data_dir,
        "instants",
        """
        SELECT updated_at AT TIME ZONE 'UTC', id, dispatcher_user_id, status, d.instant, a.instant
        FROM (
            SELECT *, list_filter(stops, lambda s: s.movement_sequence = len(stops))[-1] AS s
            FROM (FROM movements UNION ALL BY NAME FROM movement_updates
                WHERE status_code // 100 = 2)
        )
        LEFT JOIN instants d ON d.text = coalesce(s.sched_arrive_late, s.sched_arrive_early)
        LEFT JOIN instants a ON a.text = s.actual_arrival
        ORDER BY updated_at NULLS FIRST, update_id
        """,
    )
    callins = "SELECT received_at, movement_id, latitude, longitude FROM calls ORDER BY callin_seq"
    callins = fetch_sql_rows(data_dir, "calls", callins)
    toggles = "SELECT ts, user_id, toggle FROM requests ORDER BY ts, event_id"
    toggles = fetch_sql_rows(data_dir, "requests", toggles)
    work_days = dict(
        fetch_sql_rows(data_dir, "roster", "SELECT user_id, work_days FROM roster")
    )
    last_used = dict(
        fetch_sql_rows(data_dir, "roster", "SELECT user_id, last_used FROM roster")
    )
    assignments, applied_versions, loads = [], {}, {}
    for now in (NOON, NOON + 5 * MINUTE, NOON + DAY - 5 * MINUTE, NOON + DAY):
        as_of, day_start = (now, NOON) if now < NOON + DAY else (now.max, now)
        latest_versions = {
            row[1]: row for row in load_versions if row[0] is None or row[0] <= as_of
        }
        for load_id, row in latest_versions.items():
            previous, applied_versions[load_id] = applied_versions.get(load_id), row
            if previous is not row:
                still_unassigned = previous and previous[2] == row[2] == "unassigned"
                loads[load_id] = [
                    loads[load_id][0] if still_unassigned else row[2],
                    *row[3:],
                ]
        weekday = f"{day_start:%A}"
        office_status = {
            user: "yes" for user, days in work_days.items() if weekday in (days or ())
        }
        todays_toggles = [
            (user, value) for ts, user, value in toggles if day_start < ts <= as_of
        ]
        office_status.update(todays_toggles)
        positions = [
            position
            for ts, *position in callins
            if ts <= as_of and position[1] is not None
        ]
        latitudes = {load_id: latitude for load_id, latitude, _ in positions}
        longitudes = {
            load_id: longitude
            for load_id, _, longitude in positions
            if longitude is not None
        }
        eligible_reps = []
        for user in office_status:
            counted_loads = sorted(
                (now - arrival, load_id, arrival <= due + HOUR)
                for load_id, (dispatcher, status, due, arrival) in loads.items()
                if (dispatcher, status) == (user, "D")
                and due
                and arrival
                and arrival > now - 14 * DAY
            )[:300]
            num_tracked = sum(
                bool(latitudes.get(load_id) and longitudes.get(load_id))
                for _, load_id, _ in counted_loads
            )
            num_on_time = sum(is_on_time for *_, is_on_time in counted_loads)
            meets_thresholds = 10 * num_tracked >= 8 * len(
                counted_loads
            ) and 10 * num_on_time >= 9 * len(counted_loads)
            if counted_loads and meets_thresholds and office_status[user] == "yes":
                eligible_reps.append((last_used.get(user) or now.min, user))
        queue = sorted(
            load_id
            for load_id, (dispatcher, status, *_) in loads.items()
            if dispatcher == "unassigned" and status not in (None, "V")
        )
        for rank, (load_id, (_, user)) in enumerate(
            zip(queue, sorted(eligible_reps), strict=False), 1
        ):
            last_used[user] = now + rank * MICROSECOND
            loads[load_id][0] = user
            assignments.append((load_id, now, user, last_used[user]))
    result_rows = assignments + [
        (load_id, None, None, None) for load_id in queue[len(eligible_reps) :]
    ]
    return sort_rows(
        (*row, sum(load_id == row[0] for load_id, *_ in assignments))
        for row in result_rows
    )


@parametrize_result("stream_live_dispatch", "sample", "awkward")
def test_live_dispatch_matches_full_recompute_at_every_cycle(result, data_dir):
    expected = compute_expected_live_desk(data_dir)
    assert len({cycle for _, cycle, *_ in expected}) > 2
    assert result.rows == expected
