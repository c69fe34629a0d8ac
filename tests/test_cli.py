"""End-to-end CLI tests, from argument parsing to stored results."""

import pytest

from lanewright import cli
from lanewright.catalog import discover_queries
from tests.builders import (
    HOUR,
    NOON,
    make_delivery,
    rep,
    response,
    toggle,
    waiting,
    write_rows,
)
from tests.helpers import collect_dict, collect_rows


@pytest.fixture
def desk(store_of):
    return store_of(
        reps=[rep("ann", qualified="false"), rep("bo", work_days=[])],
        payloads=[response(1, "search", "ann", [make_delivery("1", "ann")])],
        movements=[
            make_delivery("1", "ann", delay=2 * HOUR),
            waiting("2"),
            waiting("3"),
        ],
    )


@pytest.fixture
def run(spark, desk, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name, settings: spark)
    common_args = ["--data", desk.inputs.folder, "--store", desk.folder]
    return lambda *args: cli.main(
        [*args, *common_args, "--run-at", "2024-01-31T06:00-06:00"]
    )


def test_list_command_prints_every_query(capsys):
    cli.main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(discover_queries())


def test_commands_share_store_and_accept_policy_options(desk, run):
    run("score", "--grace-minutes", "120", "--min-tracked-pct", "0")
    run("cycle", "--drain")
    assert collect_rows(desk.outbox.read(), "kind", "user_id", "created_at") == [
        ("digest", None, NOON),
        *[("notice", "ann", NOON)] * 2,
    ]


@pytest.mark.parametrize(
    ("options", "in_office", "listed"),
    [([], "no", 1), (["--keep-office-status", "--list-everyone"], "yes", 2)],
)
def test_score_from_responses_runs_full_daily_job_idempotently(
    desk, run, options, in_office, listed
):
    for _ in range(2):
        run("score", "--from-responses", "--min-tracked-pct", "0", *options)
    assert collect_rows(
        desk.roster.read(), "user_id", "load_counter", "qualified", "in_office"
    ) == [("ann", 1, "true", "yes"), ("bo", None, "true", in_office)]
    assert collect_rows(desk.outbox.read(), "kind", "rep_count") == [("digest", listed)]


def test_query_command_writes_output(spark, desk, run, tmp_path):
    cli.main(
        [
            "query",
            "rep_scorecard",
            "--data",
            desk.inputs.folder,
            "--output",
            f"{tmp_path}/out",
        ]
    )
    output_df = spark.read.parquet(f"{tmp_path}/out")
    assert collect_dict(output_df, "user_id", "load_counter") == {"ann": 1, "bo": 0}


def test_stream_once_processes_available_files_and_stops(desk, run, tmp_path):
    write_rows(
        tmp_path / "toggles" / "1.parquet", "toggles", [toggle(1, NOON, "bo", "no")]
    )
    run("stream", "toggles", "--feeds", str(tmp_path), "--once")
    assert collect_dict(desk.roster.read(), "user_id", "in_office") == {
        "ann": "yes",
        "bo": "no",
    }


def test_stream_replay_populates_store_from_input_tables(desk, run):
    run("stream", "dispatch", "--replay")
    assert ("bo",) in collect_rows(desk.outbox.read(), "user_id")


@pytest.mark.parametrize(
    ("command", "table"),
    [
        ("archive --cutoff 2024-01-31T00:00", "tiered_movements"),
        ("backfill 2024-01-30 2024-01-31", "scorecard_history"),
        ("catch-up 2024-01-31T11:55", "outbox"),
        ("day 2024-01-31T14:00", "report"),
        ("decode queue", "polled_queue"),
        ("import-roster {data}/reps.parquet", "typed_roster"),
        ("load-changes", "load_changes"),
        ("merge-updates", "loads"),
        ("outcomes", "load_outcomes"),
        ("put", "roster"),
        ("quarantine", "sound_movements"),
        ("read-landed {empty}", "landed_loads"),
        ("report", "report"),
        ("rescore", "scores"),
        ("roster-history", "roster_history"),
        ("score --live-tier", "roster"),
        ("toggle", "roster"),
    ],
)
def test_command_writes_expected_table(desk, run, tmp_path, command, table):
    run(
        *(
            arg.format(data=desk.inputs.folder, empty=tmp_path)
            for arg in command.split()
        )
    )
    assert desk.log(table).labels()
