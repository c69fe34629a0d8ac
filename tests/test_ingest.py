"""Tests for ingesting raw responses, landed files and load updates. Corrupt input is synthetic."""

import json
from pathlib import Path

import pytest
from pyspark.sql.functions import explode

from lanewright import Store
from lanewright.operators.rejects import get_valid_records
from lanewright.plans import ingest, loads
from lanewright.plans.quarantine import RECORD_KEYS, run_quarantine, valid_records_table
from lanewright.reports.feeds import profile_payload_fields
from lanewright.sources.responses import validate_responses, parse_load_items
from tests.builders import (
    HOUR,
    NOON,
    make_delivery,
    make_reassignment,
    response,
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


def test_search_results_are_stored_with_stops(store_of):
    load = make_delivery("1", "ann")
    store = store_of(
        payloads=[
            response(
                1, "search", "ann", [make_delivery("older", "ann")], at=NOON - HOUR
            ),
            response(2, "search", "ann", [{"message": "denied"}, load, waiting("1")]),
            response(3, "search", "ann", "<html>", at=NOON + HOUR),
        ]
    )
    (row,) = ingest.ingest_searches(store, store.inputs.payloads, "run").collect()
    assert (row.item_no, row.asDict(recursive=True)["stops"]) == (2, load["stops"])
    rejects = collect_dict(store.rejects.read(), "record_key", "record")
    assert json.loads(rejects.pop("2:1")) == {"message": "denied"}
    assert json.loads(rejects.pop("3"))["body"] == "<html>"
    assert not rejects


@pytest.mark.parametrize(
    "drifted",
    [
        {"booked_at": "soon"},
        {"distance_miles": {"id": "inner"}},
        {"stops": "none"},
        {"stops": [7, {"id": "inner"}]},
        {"stops": [{"movement_sequence": "first"}]},
    ],
)
def test_type_mismatch_does_not_affect_other_fields_or_items(tables_of, drifted):
    items = [{"id": "1", **drifted, "status": "D"}, waiting("2")]
    payloads_df = tables_of(
        payloads=[response(1, "queue", "unassigned", items)]
    ).payloads
    parsed_df = parse_load_items(get_valid_records(validate_responses(payloads_df)))
    assert collect_rows(parsed_df, "item_no", "id", "status") == [
        (1, "1", "D"),
        (2, "2", "A"),
    ]


def test_malformed_landed_lines_are_rejected_in_full(store_of, tmp_path):
    object_line = json.dumps(make_delivery("1", "ann"))
    array_line = json.dumps([waiting("1"), {}, waiting("2")])
    corrupt_lines = [array_line[:-1], f"{object_line} trailing", f"[{object_line}, 7]"]
    (tmp_path / "later").mkdir()
    (tmp_path / "a.json").write_text(
        "\n".join([object_line, "null", "", *corrupt_lines])
    )
    (tmp_path / "later" / "b.json").write_text("\n".join([object_line, array_line]))
    store = store_of()
    copy_counts_df = ingest.count_load_copies(
        ingest.ingest_landed_files(store, str(tmp_path), "run")
    )
    assert collect_rows(copy_counts_df.drop("latest_arrival")) == [
        ("1", 3, 2, 1),
        ("2", 1, 0, 0),
    ]
    expected = [
        ("bad_json", json.dumps({"body": line}, separators=",:"))
        for line in corrupt_lines
    ]
    rejects = collect_rows(store.rejects.read(), "reason", "record")
    assert rejects == sort_rows([*expected, ("missing_key", "{}")])


def test_whole_file_mode_reads_multiline_json(store_of, tmp_path):
    (tmp_path / "a.json").write_text(json.dumps([waiting("1"), waiting("2")], indent=2))
    landed_df = ingest.ingest_landed_files(
        store_of(), str(tmp_path), "run", whole_files=True
    )
    assert collect_rows(landed_df, "id") == [("1",), ("2",)]


def test_quarantine_routes_each_record_to_either_valid_or_rejects(spark, awkward_dir):
    store = Store.fresh(spark, awkward_dir)
    rejected_keys = collect_rows(
        run_quarantine(store, "run"), "source_table", "record_key"
    )
    valid_keys, input_keys = [], []
    for source, key_col in RECORD_KEYS.items():
        valid_keys += [
            (source, str(key))
            for (key,) in collect_rows(
                valid_records_table(store, source).read(), key_col
            )
        ]
        input_keys += {
            (source, str(key))
            for (key,) in collect_rows(store.inputs.read(source), key_col)
        }
    valid_items_df = (
        valid_records_table(store, "payloads")
        .read()
        .select("response_id", explode("items.item_no"))
    )
    valid_keys += [
        ("payloads", f"{response_id}:{item_no}")
        for response_id, item_no in valid_items_df.collect()
    ]
    all_items = fetch_sql_rows(
        awkward_dir, "items", "SELECT response_id, item_no FROM items"
    )
    input_keys += [
        ("payloads", f"{response_id}:{item_no}") for response_id, item_no in all_items
    ]
    assert sorted(valid_keys + rejected_keys) == sorted(input_keys)


def test_merge_is_atomic_and_ignores_stale_updates(store_of):
    store = store_of(
        movements=[waiting("1", remarks="old"), waiting("2", remarks="kept")] * 2,
        movement_updates=[
            update(1, NOON, waiting("1", remarks="older")),
            update(2, NOON, waiting("1")),
            update(3, NOON, waiting("2", remarks="refused"), status_code=409),
            update(4, NOON, waiting("3", remarks="new")),
        ],
    )
    updates_df = store.inputs.movement_updates
    with stop_before_writing(store, "loads"):
        loads.merge_load_updates(store, updates_df, "first")
    assert collect_rows(store.loads.read()) == collect_rows(store.inputs.movements)
    loads.merge_load_updates(
        reopen_store(store), updates_df.filter("update_id != 2"), "second"
    )
    assert store.loads.read().columns == store.inputs.movements.columns
    assert collect_dict(store.loads.read(), "id", "remarks") == {
        "1": None,
        "2": "kept",
        "3": "new",
    }
    assert collect_rows(store.rejects.read(), "source_table", "record_key") == [
        ("movement_updates", "3")
    ]


@parametrize_result("patch_load_documents", "sample", "awkward")
def test_patched_documents_differ_only_in_dispatcher(result, data_dir):
    originals = fetch_sql_rows(
        data_dir,
        "changes, items",
        """
        SELECT movement_id, change_id, response_id, item ->> 'dispatcher_user_id', to_user_id, item
        FROM changes JOIN items ON request_key = movement_id AND id = movement_id
        WHERE accepted AND endpoint = 'movement' AND item_no = 1
        QUALIFY 1 = row_number() OVER (
            PARTITION BY id ORDER BY changed_at DESC, change_id DESC,
            fetched_at DESC, response_id DESC
        )
        """,
    )
    assert originals
    for actual, expected in zip(result.rows, sort_rows(originals), strict=True):
        assert actual[:5] == expected[:5]
        assert json.loads(actual[5]) == {
            **json.loads(expected[5]),
            "dispatcher_user_id": expected[4],
        }


def test_patched_documents_are_written_as_json_lines(tables_of, tmp_path):
    tables = tables_of(
        reassignments=[make_reassignment(1, NOON, "1")],
        payloads=[response(1, "movement", "1", '{\n"id": "1"\n}')],
    )
    loads.write_patched_documents(
        tables.reassignments, tables.payloads, f"{tmp_path}/out"
    )
    output = "".join(path.read_text() for path in Path(tmp_path, "out").glob("part-*"))
    assert list(map(json.loads, output.splitlines())) == [
        {"id": "1", "dispatcher_user_id": "ann"}
    ]


def test_payload_profile_handles_unpaired_surrogates_in_keys(tables_of):
    body = '{"id":"1","\\ud83d":1,"\\ud83e":2}'
    profile_df = profile_payload_fields(
        tables_of(payloads=[response(1, "queue", "q", body)]).payloads
    )
    assert collect_rows(profile_df, "field_path", "occurrences", "responses") == [
        ("id", 1, 1),
        ("\ufffd", 2, 1),
    ]
