"""Tests for scoring rule boundary conditions and the jobs that persist scores."""

import json

import pytest

from lanewright import Policy, Tables
from lanewright.operators.loads import deliveries
from lanewright.operators.rolling import scorecard_history
from lanewright.operators.scoring import COUNTERS, get_counted_loads, scorecard
from lanewright.operators.tracking import is_tracked, get_last_positions
from lanewright.plans.refresh import (
    outcome_table,
    refresh_scores,
    rescore_loads,
    score_table,
    seed_scores,
)
from lanewright.plans.scorecard import (
    history_table,
    run_backfill,
    run_daily_scorecard,
    run_scorecard_from_responses,
    write_load_outcomes,
)
from lanewright.reports.qualification import compute_shortfall
from lanewright.session import concurrently
from tests.builders import (
    CUTOFF,
    DAY,
    HOUR,
    MINUTE,
    NOON,
    SECOND,
    callin,
    make_delivery,
    rep,
    response,
    stop,
    update,
)
from tests.helpers import collect_dict, collect_rows
from tests.restarts import reopen_store, stop_before_writing


def compute_scorecard(tables: Tables):
    return scorecard(tables.reps, tables.movements, tables.callins, NOON)


def test_lookback_window_excludes_cutoff_and_has_no_upper_bound(tables_of):
    arrivals = {"at": CUTOFF, "after": CUTOFF + SECOND, "future": NOON + DAY}
    loads = [make_delivery(name, "ann", arrival) for name, arrival in arrivals.items()]
    scores_df = compute_scorecard(tables_of(reps=[rep("ann")], movements=loads * 2))
    assert scores_df.first().movements == ["future", "after"]


def test_grace_period_is_inclusive(tables_of):
    delays = {"early": -DAY, "limit": HOUR, "late": HOUR + SECOND}
    tables = tables_of(
        movements=[
            make_delivery(name, "ann", delay=delay) for name, delay in delays.items()
        ]
    )
    on_time_by_load = collect_dict(
        deliveries(tables.movements), "movement_id", "on_time"
    )
    assert on_time_by_load == {"early": True, "limit": True, "late": False}


def test_last_position_uses_latitude_only_but_not_longitude_only_callins(tables_of):
    cases = {
        "erased": ([(32.0, -96.0), (0.0, 0.0)], False),
        "then nothing": ([(32.0, -96.0), (None, None)], True),
        "then zero latitude": ([(32.0, -96.0), (0.0, None)], False),
        "then zero longitude": ([(32.0, -96.0), (None, 0.0)], True),
        "never together": ([(32.0, None), (None, -96.0)], False),
        "mended": ([(0.0, -96.0), (32.0, None)], True),
    }
    rows = [
        callin(name, sequence, *position)
        for name, (positions, _) in cases.items()
        for sequence, position in enumerate(positions, 1)
    ]
    result_df = get_last_positions(tables_of(callins=rows[::-1]).callins).withColumn(
        "is", is_tracked()
    )
    assert collect_dict(result_df, "movement_id", "is") == {
        name: case[1] for name, case in cases.items()
    }


def test_qualification_thresholds_are_inclusive(tables_of):
    miss_counts = {"exactly": (2, 1), "untracked": (3, 0), "late": (0, 2)}
    loads = [make_delivery("old", "stale", CUTOFF)]
    callins = []
    for name, (num_untracked, num_late) in miss_counts.items():
        loads += [
            make_delivery(f"{name}{n}", name, delay=(n < num_late) * DAY)
            for n in range(10)
        ]
        callins += [callin(f"{name}{n}") for n in range(num_untracked, 10)]
    reps = [rep(name) for name in (*miss_counts, "stale", "idle")]
    scores_df = compute_scorecard(
        tables_of(reps=reps, movements=loads, callins=callins)
    )
    assert collect_rows(scores_df, "user_id", *COUNTERS, "qualified") == [
        ("exactly", 10, 8, 9, True),
        ("idle", 0, 0, 0, False),
        ("late", 10, 10, 8, False),
        ("stale", 0, 0, 0, False),
        ("untracked", 10, 7, 10, False),
    ]


def test_load_cap_breaks_ties_by_dropping_highest_id(tables_of):
    ids = [f"{n:03d}" for n in range(301)]
    tables = tables_of(
        reps=[rep("ann")],
        movements=[make_delivery(load_id, "ann") for load_id in ids[::-1]],
    )
    assert compute_scorecard(tables).first().movements == ids[:300]


def test_shortfall_accounts_for_misses_evicted_by_load_cap(tables_of):
    policy = Policy(max_loads=10, min_tracked_pct=0)
    loads = [
        make_delivery(str(n), "ann", NOON - n * HOUR, (n in (0, 7)) * DAY)
        for n in range(10)
    ]
    tables = tables_of(reps=[rep("ann"), rep("idle")], movements=loads)
    result_df = compute_shortfall(
        tables.reps,
        get_counted_loads(tables.movements, tables.callins, NOON, policy),
        policy,
    )
    assert collect_dict(result_df, "user_id", "loads_needed") == {"ann": 3, "idle": 1}


def test_history_matches_full_recompute_with_custom_policy(spark, awkward_dir):
    tables = Tables(spark, awkward_dir)
    policy = Policy(
        lookback_days=3, grace_minutes=0, max_loads=4, cutoff_zone="America/Chicago"
    )
    start = NOON - 2 * DAY
    history_df = scorecard_history(
        tables.reps, tables.movements, tables.callins, start, NOON, policy
    )
    future_df = deliveries(tables.movements).filter(
        "arrival > timestamp'2024-01-30 12:00:00Z'"
    )
    as_of_df = tables.movements.join(
        future_df.selectExpr("movement_id AS id"), "id", "left_anti"
    )
    expected_df = scorecard(tables.reps, as_of_df, tables.callins, NOON - DAY, policy)
    columns = ("user_id", *COUNTERS, "qualified")
    assert collect_rows(
        history_df.filter("run_date = '2024-01-30'"), *columns
    ) == collect_rows(expected_df, *columns)


@pytest.fixture
def desk(store_of):
    # The invalid stops are synthetic test data.
    invalid_loads = [
        make_delivery("no stop", "bo", stops=[stop(2)]),
        make_delivery("no time", "bo", stops=[stop(1, late="junk")]),
        make_delivery("not there", "bo", stops=[stop(1, late="20200101000000Z")]),
    ]
    return store_of(
        reps=[
            rep("a<n>n", in_office="no", qualified="false", last_used="n/a"),
            rep("bo", work_days=None),
        ],
        movements=[make_delivery("1", "a<n>n"), *invalid_loads, *invalid_loads],
        callins=[callin("1")],
    )


def test_daily_job_writes_scores_rejects_and_single_digest(desk):
    for store in (desk, reopen_store(desk)):
        run_daily_scorecard(store, NOON)
    columns = ("user_id", "in_office", "qualified", "movements", "last_used", "email")
    assert collect_rows(desk.roster.read(), *columns) == [
        ("a<n>n", "yes", "true", ["1"], "n/a", "a<n>n@example.com"),
        ("bo", "no", "false", [], None, "bo@example.com"),
    ]
    assert collect_dict(desk.rejects.read(), "record_key", "reason") == {
        "no stop": "no_final_stop",
        "no time": "bad_appointment",
        "not there": "bad_arrival",
    }
    record = json.loads(
        collect_dict(desk.rejects.read(), "record_key", "record")["no time"]
    )
    assert record["stops"] == [stop(1, late="junk")]
    assert collect_rows(desk.outbox.read(), "to_addresses", "body") == [
        (
            ["desk@example.com", "floor@example.com"],
            "<p><div>a&lt;n&gt;n</div></p>{{ other }}",
        )
    ]


def test_digest_is_not_queued_until_roster_is_committed(desk):
    with stop_before_writing(desk, "roster"):
        run_daily_scorecard(desk, NOON)
    assert desk.outbox.read().count() == 0
    run_daily_scorecard(
        reopen_store(desk), NOON, refresh_office=False, list_everyone=True
    )
    assert collect_rows(desk.outbox.read(), "rep_count") == [(2,)]
    assert collect_dict(desk.roster.read(), "user_id", "in_office") == {
        "a<n>n": "no",
        "bo": "yes",
    }


def test_outcomes_are_partitioned_by_arrival_date(desk):
    files = write_load_outcomes(desk, NOON).inputFiles()
    assert files and all("/arrival_date=2024-01-30/" in path for path in files)


def test_rep_row_is_unchanged_when_all_searches_fail(store_of):
    loads = [
        make_delivery("1", "someone else"),
        {"status": "D"},
        make_delivery("2", "ann", stops=[]),
    ]
    store = store_of(
        reps=[rep("ann"), rep("bo", load_counter=7)],
        payloads=[
            response(1, "search", "ann", loads),
            response(2, "search", "ann", [], status_code=500, at=NOON + HOUR),
            response(3, "search", "bo", "[{"),
            response(4, "callins", "1", {"latitude": "32", "longitude": -96}),
        ],
    )
    run_scorecard_from_responses(store, store.inputs.payloads, NOON)
    assert collect_rows(store.roster.read(), "user_id", *COUNTERS) == [
        ("ann", 1, 1, 1),
        ("bo", 7, None, None),
    ]
    assert collect_dict(store.rejects.read(), "record_key", "reason") == {
        "1:2": "missing_key",
        "1:3": "no_final_stop",
        "2": "http_status",
        "3": "bad_json",
    }


def test_responses_are_scanned_once_before_writes_and_not_on_rerun(
    store_of, monkeypatch
):
    store = store_of(
        reps=[rep("ann")],
        payloads=[
            response(1, "search", "ann", [make_delivery("1", "ann")]),
            response(2, "callins", "1", {"latitude": 32, "longitude": -96}),
        ],
    )
    rows_read = store.spark.sparkContext.accumulator(0)
    counts_before_writes = []

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    def spy_concurrently(spark, *writes):
        counts_before_writes.append(rows_read.value)
        concurrently(spark, *writes)

    monkeypatch.setattr("lanewright.operators.reuse.FEW_FILES", 0)
    monkeypatch.setattr("lanewright.plans.scorecard.concurrently", spy_concurrently)
    payloads_df = store.inputs.payloads.mapInArrow(
        count_rows, store.inputs.payloads.schema
    )
    for _ in range(2):
        saved_df = run_scorecard_from_responses(reopen_store(store), payloads_df, NOON)
        assert collect_rows(saved_df, "user_id", *COUNTERS) == [("ann", 1, 1, 1)]
        assert counts_before_writes[0] == rows_read.value == 2


@pytest.mark.parametrize("stopped_at", ["roster", "rejects"])
def test_rerun_completes_interrupted_run_with_edge_case_responses(store_of, stopped_at):
    store = store_of(
        reps=[rep("ann"), rep("bo", load_counter=7), rep("cy", load_counter=7)],
        payloads=[
            response(1, "search", "ann", [make_delivery("1", "ann")] * 2),
            response(2, "search", "bo", None),
            response(3, "search", "cy", "null"),
            response(4, "search", None, [make_delivery("2", "ann")]),
            response(5, "callins", "1", ""),
        ]
        * 2,
    )
    with stop_before_writing(store, stopped_at):
        run_scorecard_from_responses(store, store.inputs.payloads, NOON)
    run_scorecard_from_responses(reopen_store(store), store.inputs.payloads, NOON)
    assert collect_rows(store.roster.read(), "user_id", *COUNTERS) == [
        ("ann", 1, 0, 1),
        ("bo", 7, None, None),
        ("cy", 0, 0, 0),
    ]
    assert collect_dict(store.rejects.read(), "record_key", "reason") == dict.fromkeys(
        "25", "bad_json"
    )


def test_backfill_overwrites_rerun_dates_and_fills_missing_dates(store_of):
    loads = [make_delivery(str(n), "ann", NOON - 5 * DAY) for n in range(3)]
    store = store_of(reps=[rep("ann")], movements=loads)
    first, middle, last = (NOON.date() - days * DAY for days in (2, 1, 0))
    run_backfill(store, first, middle, dates_per_pass=1)
    run_backfill(store, middle, middle, Policy(max_loads=2))
    with stop_before_writing(store, "scorecard_history"):
        run_backfill(store, first, last)
    assert history_table(store).dates() == [first, middle]
    history_df = run_backfill(
        reopen_store(store), first, last, Policy(max_loads=1), only_missing=True
    )
    assert collect_dict(history_df, "run_date", "load_counter") == {
        first: 3,
        middle: 2,
        last: 1,
    }


def test_refresh_rescores_only_affected_reps(store_of):
    policy = Policy(max_loads=1)
    store = store_of(
        reps=[rep(name) for name in ("voided", "giver", "taker", "aged", "calm")],
        movements=[
            make_delivery("new", "voided"),
            make_delivery("waits", "voided", NOON - 2 * DAY),
            make_delivery("moves", "giver"),
            make_delivery("ages", "aged", CUTOFF + DAY),
            make_delivery("stays", "calm"),
        ],
        movement_updates=[
            update(1, NOON, make_delivery("new", "voided")),
            update(2, NOON + MINUTE, make_delivery("new", "voided", status="V")),
            update(3, NOON, make_delivery("moves", "taker")),
            update(4, NOON, make_delivery("stays", "taker"), status_code=None),
        ],
    )
    updates_df = store.inputs.movement_updates
    seed_scores(store, store.inputs.callins, NOON, policy)
    with stop_before_writing(store, "scores"):
        refresh_scores(
            store, updates_df.filter("update_id > 1"), NOON + DAY, "first", policy
        )
    assert refresh_scores(
        reopen_store(store), updates_df, NOON + DAY, "again", policy
    ).isEmpty()
    expected_changes = {
        "voided": ["waits"],
        "giver": [],
        "taker": ["moves"],
        "aged": [],
    }
    assert (
        collect_dict(score_table(store).written("first"), "user_id", "movements")
        == expected_changes
    )
    assert collect_dict(score_table(store).read(), "user_id", "movements") == {
        **expected_changes,
        "calm": ["stays"],
    }


def test_rescore_skips_reps_with_unchanged_outcomes(store_of, tables_of):
    names = ("calm", "found", "lost", "giver")
    store = store_of(
        reps=[rep(name) for name in (*names, "taker")],
        movements=[make_delivery(name, name) for name in names],
        callins=[callin("calm"), callin("lost")],
    )
    incoming = tables_of(
        movements=[
            make_delivery("calm", "calm"),
            make_delivery("open", "calm", status="P"),
            make_delivery("found", "found"),
            make_delivery("giver", "taker"),
        ],
        callins=[
            callin("calm", 2, 33.0),
            callin("found"),
            callin("lost", 2, 0.0),
            callin("giver"),
        ],
    )
    seed_scores(store, store.inputs.callins, NOON)
    rescored_df = rescore_loads(
        store, incoming.movements, NOON, "news", new_callins=incoming.callins
    )
    expected_counts = {"found": 1, "lost": 0, "giver": 0, "taker": 1}
    assert collect_dict(rescored_df, "user_id", "track_counter") == expected_counts
    assert collect_dict(score_table(store).read(), "user_id", "track_counter") == {
        **expected_counts,
        "calm": 1,
    }
    written_ids = collect_rows(outcome_table(store).written("news"), "movement_id")
    assert written_ids == [("found",), ("giver",), ("lost",)]
