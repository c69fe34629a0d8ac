"""Tests that archiving expired loads causes no data loss, duplicates or changes to daily jobs."""

import re
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql.functions import input_file_name

from lanewright import Store
from lanewright.operators import reuse
from lanewright.operators.loads import get_pending_ids
from lanewright.operators.scoring import scorecard
from lanewright.plans.archive import ROW_KEYS, LiveTables, archive_expired, tier_table
from lanewright.sources.commits import KeyedTable
from tests.builders import (
    CUTOFF,
    DAY,
    NOON,
    callin,
    make_delivery,
    notice,
    make_reassignment,
    update,
)
from tests.helpers import collect_rows
from tests.restarts import reopen_store, stop_before_writing


def collect_as_strings(df):
    return sorted(map(str, df.collect()))


def test_restarted_archive_stores_each_row_in_one_tier_and_preserves_scores(
    spark, awkward_dir
):
    store = Store.fresh(spark, awkward_dir)
    with stop_before_writing(store, "tiered_callins"):
        archive_expired(store, CUTOFF)
    archive_expired(reopen_store(store), CUTOFF)
    input_tables = store.inputs
    live_tables = LiveTables(spark, awkward_dir, store.folder)
    for table in ROW_KEYS:
        tiered_df = (
            tier_table(reopen_store(store), table).read().drop("tier", "arrival_date")
        )
        assert collect_as_strings(tiered_df) == collect_as_strings(
            input_tables.read(table).distinct()
        )
    assert live_tables.movements.count() < input_tables.movements.distinct().count()
    for job in (
        lambda tables: scorecard(tables.reps, tables.movements, tables.callins, NOON),
        lambda tables: get_pending_ids(tables.movements),
    ):
        assert collect_as_strings(job(live_tables)) == collect_as_strings(
            job(input_tables)
        )


def test_ids_over_row_limit_are_not_broadcast_regardless_of_file_size(
    store_of, monkeypatch, capsys
):
    monkeypatch.setattr(reuse, "BROADCAST_ROWS", 2)
    loads = [make_delivery(str(i), "ann", CUTOFF - DAY) for i in range(6)]
    store = store_of(
        movements=loads,
        movement_updates=[update(i, NOON, load) for i, load in enumerate(loads[3:])],
        callins=[callin("0", sequence) for sequence in range(300)],
    )
    original_replace = KeyedTable.replace

    def explain_and_replace(table, df, label):
        df.explain()
        original_replace(table, df, label)

    monkeypatch.setattr(KeyedTable, "replace", explain_and_replace)
    archive_expired(store, CUTOFF)
    plans = capsys.readouterr().out
    assert "Broadcast" not in plans
    assert plans.count("SortMergeJoin") == 1 + len(ROW_KEYS)
    for table, archived_count in (("movements", 3), ("callins", 300)):
        assert (
            tier_table(store, table).read().filter("tier = 'archive'").count()
            == archived_count
        )


@pytest.fixture(params=[True, False])
def broadcast(request, monkeypatch):
    """Run the test with and without broadcasting the expired load IDs."""
    monkeypatch.setattr(reuse, "BROADCAST_ROWS", 100 if request.param else 0)
    return request.param


def test_deduplication_adds_no_extra_shuffle(store_of, broadcast, monkeypatch, capsys):
    store = store_of(
        movements=[make_delivery("1", "ann", CUTOFF)] * 2,
        callins=[callin("1", sequence) for sequence in range(300)] * 2,
    )
    shuffle_counts = {}
    original_replace = KeyedTable.replace

    def count_shuffles_and_replace(table, df, label):
        df.explain()
        plan = capsys.readouterr().out
        shuffle_counts[Path(table.path).name] = len(
            re.findall(r"Exchange \w+partitioning", plan)
        )
        original_replace(table, df, label)

    monkeypatch.setattr(KeyedTable, "replace", count_shuffles_and_replace)
    archive_expired(store, CUTOFF)
    for table, row_count in (("movements", 1), ("callins", 300)):
        # One shuffle repartitions by date; without a broadcast, both join sides are shuffled too.
        assert shuffle_counts[f"tiered_{table}"] == (1 if broadcast else 3)
        assert (
            collect_rows(tier_table(store, table).read(), "tier")
            == [("archive",)] * row_count
        )


def test_write_splits_skewed_load_across_tasks_and_limits_small_files(
    store_of, many_tasks
):
    store = store_of(
        movements=[
            make_delivery(str(days), "ann", CUTOFF - days * DAY) for days in range(21)
        ],
        callins=[callin(str(n % 20 + 1 if n < 1000 else 0), n) for n in range(2000)],
    )
    archive_expired(store, CUTOFF)
    rows_per_file = Counter(
        tier_table(store, "callins").read().select(input_file_name()).collect()
    )
    assert rows_per_file.total() == 2000
    assert max(rows_per_file.values()) < 500
    assert len(rows_per_file) < 21 + int(
        store.spark.conf.get("spark.sql.shuffle.partitions")
    )


def test_deduplicates_rows_with_null_or_duplicate_keys(store_of, broadcast):
    store = store_of(
        movements=[
            make_delivery("1", "ann", CUTOFF),
            make_delivery(None, "ann", CUTOFF),
            {"id": ""},
        ]
        * 2,
        callins=[
            callin("1", None),
            callin(None),
            callin("1"),
            callin("1", remark="again"),
        ]
        * 2,
        reassignments=[
            make_reassignment(7, NOON, load_id) for load_id in ("1", "unknown", None)
        ],
        mail_log=[notice(1, NOON, "1"), notice(1, NOON, "unknown"), {"mail_id": 2}] * 2,
    )
    archive_expired(store, CUTOFF)

    def collect_stored_keys(table, *extra_columns):
        return collect_rows(
            tier_table(store, table).read(), *ROW_KEYS[table], *extra_columns
        )

    assert collect_stored_keys("movements", "tier") == [
        ("", "live"),
        ("1", "archive"),
        (None, "live"),
    ]
    assert collect_stored_keys("callins", "tier") == [
        ("1", 1, "archive"),
        ("1", None, "archive"),
        (None, 1, "live"),
    ]
    assert collect_stored_keys("reassignments") == [(7,)]
    assert collect_stored_keys("mail_log") == [(1,), (2,)]
