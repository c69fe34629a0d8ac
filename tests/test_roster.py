"""Tests for the roster merge, import, export and report jobs."""

import json

import pytest
from pyspark.sql.functions import lit

from lanewright import Store, Tables
from lanewright.plans.roster import (
    export_typed_roster,
    import_typed_roster,
    merge_puts,
    merge_toggles,
    write_report,
)
from tests.builders import HOUR, NOON, rep, toggle
from tests.helpers import collect_dict, collect_rows
from tests.restarts import reopen_store, stop_before_writing


@pytest.fixture
def desk(store_of):
    return store_of(
        reps=[rep("ann", last_used="n/a"), rep("bo"), rep("cy")],
        toggles=[
            toggle(1, NOON, "ann", "yes"),
            toggle(2, NOON, "ann", "no"),
            toggle(3, NOON - HOUR, "ann", "yes"),
            toggle(4, NOON, "bo", None),
            toggle(5, NOON, "Ann", "YES"),
            *[toggle(6, NOON, "", "yes"), toggle(7, NOON, None, "yes")] * 2,
        ],
    )


def test_merge_toggles_updates_only_office_status(desk):
    for label in ("first", "again"):
        merge_toggles(desk, desk.inputs.toggles, label)
    roster_df = desk.roster.read()
    statuses = collect_dict(roster_df, "user_id", "in_office")
    assert statuses == {"ann": "no", "bo": None, "cy": "yes", "Ann": "YES"}
    original_rows = collect_rows(desk.inputs.reps.drop("in_office"))
    assert collect_rows(roster_df.drop("in_office")) == [
        ("Ann", *[None] * 9),
        *original_rows,
    ]
    assert collect_rows(desk.rejects.read(), "record_key") == [("6",), ("7",)]
    assert desk.roster.written("again").isEmpty()


def test_next_run_applies_toggles_from_interrupted_run(desk):
    with stop_before_writing(desk, "roster"):
        merge_toggles(desk, desk.inputs.toggles, "first")
    merge_toggles(
        reopen_store(desk), desk.inputs.toggles.filter("event_id = 3"), "later"
    )
    assert collect_dict(desk.roster.read(), "user_id", "in_office")["ann"] == "no"


def test_merge_puts_replaces_entire_row(store_of):
    # The truncated JSON item is synthetic test data.
    items = [
        json.dumps({"user_id": "ann", "days": "Fridays, Monday"}),
        '{"user_id": "bo"',
        "{}",
    ]
    puts = [
        {"put_id": put_id, "put_at": NOON, "item": item}
        for put_id, item in enumerate(items)
    ]
    store = store_of(reps=[rep("ann", load_counter=4), rep("bo")], roster_puts=puts)
    for label in ("first", "again"):
        merge_puts(store, store.inputs.roster_puts, label)
    replaced_row = ("ann", None, None, ["Monday", "Friday"], *[None] * 7)
    assert collect_rows(store.roster.read()) == [
        replaced_row,
        collect_rows(store.inputs.reps)[1],
    ]
    reasons = collect_dict(store.rejects.read(), "record_key", "reason")
    assert reasons == {"1": "bad_json", "2": "missing_key"}


def test_extra_columns_are_preserved_through_toggle_merge_and_report(
    spark, desk, tmp_path
):
    desk.inputs.reps.withColumn("desk.floor", lit(3)).write.parquet(
        f"{tmp_path}/reps.parquet"
    )
    store = Store(Tables(spark, str(tmp_path)), desk.folder)
    merge_toggles(store, desk.inputs.toggles, "toggles")
    report_df = write_report(store, "report")
    assert collect_dict(report_df, "user_id", "`desk.floor`") == {
        "ann": 3,
        "bo": 3,
        "cy": 3,
        "Ann": None,
    }
    assert not {"email", "manager_email", "work_days", "movements"} & set(
        report_df.columns
    )


def test_import_fills_missing_columns(spark, desk):
    schema = "user_id string, days string, inOffice string, phone string"
    export_df = spark.createDataFrame(
        [("ann", "Sunday and Monday", "yes", "unlisted")], schema
    )
    row = import_typed_roster(desk, export_df, "import").first()
    assert (row.work_days, row.in_office, row.phone) == (
        ["Monday", "Sunday"],
        "yes",
        "unlisted",
    )
    assert (row.qualified, row.last_used, row.load_counter) == (False, None, None)


@pytest.mark.parametrize("ids", [["ann", "ann"], ["ann", None]])
def test_import_raises_on_duplicate_or_null_ids(spark, desk, ids):
    with pytest.raises(ValueError, match="present and unique"):
        import_typed_roster(
            desk,
            spark.createDataFrame([(user_id,) for user_id in ids], "user_id string"),
            "x",
        )


def test_typed_roster_export_import_round_trip(spark, awkward_dir, tmp_path):
    store = Store.fresh(spark, awkward_dir)
    typed_df = import_typed_roster(store, store.inputs.reps, "first")
    export_typed_roster(store, f"{tmp_path}/export")
    reimported_df = import_typed_roster(
        store, spark.read.json(f"{tmp_path}/export"), "second"
    )
    assert collect_rows(reimported_df) == collect_rows(typed_df)
