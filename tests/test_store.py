"""Tests for table storage under repeated writes, write failures and reopening."""

from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit, raise_error, sha2

from lanewright.sources.commits import DatePartitionedTable, KeyedTable, AppendOnlyTable
from lanewright.sources.folders import find, new_folder_path, get_shared_folder
from lanewright.sources.tables import conform_to_schema
from tests.helpers import collect_rows


@pytest.fixture
def pairs(spark):
    return lambda *rows: spark.createDataFrame(
        list(rows), "key string, value int"
    ).coalesce(1)


def inject_failure(df):
    return df.withColumn("value", raise_error("lost for the test").cast("int"))


def test_append_is_idempotent_per_label(spark, tmp_path, pairs):
    for label, value in [("one", 1), ("two", 2), ("one", 3)]:
        AppendOnlyTable(spark, str(tmp_path)).append(pairs(("a", value)), label)
    table = AppendOnlyTable(spark, str(tmp_path))
    assert table.labels() == ["one", "two"]
    assert collect_rows(table.read()) == [("a", 1), ("a", 2)]
    assert collect_rows(table.written("two")) == [("a", 2)]


def test_upsert_replaces_all_rows_with_matching_keys(spark, tmp_path, pairs):
    table = KeyedTable(
        spark, str(tmp_path), ["key"], start=lambda: pairs(("a", 0), ("b", 0))
    )
    table.upsert(pairs(("a", 1), ("a", 2), ("c", 1)), "one")
    snapshot_df = table.read()
    table.upsert(pairs(("a", 3)), "two")
    table.upsert(pairs(), "three")
    assert collect_rows(table.read()) == [("a", 3), ("b", 0), ("c", 1)]
    assert collect_rows(snapshot_df) == [("a", 1), ("a", 2), ("b", 0), ("c", 1)]


def test_failed_write_leaves_previous_version_readable(spark, tmp_path, pairs):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    table.replace(pairs(("a", 1)), "one")
    with pytest.raises(Exception, match="lost for the test"):
        table.replace(inject_failure(pairs(("b", 2))), "two")
    assert collect_rows(table.read()) == [("a", 1)]
    table.replace(pairs(("b", 2)), "two")
    assert collect_rows(table.read()) == [("b", 2)]


@pytest.mark.parametrize(("keep_base", "kind"), [(False, "whole"), (True, "folded")])
def test_compaction_preserves_rows_and_labels(spark, tmp_path, pairs, keep_base, kind):
    options = {"start": lambda: pairs(("a", 9), ("c", 9)), "keep_base": keep_base}
    table = KeyedTable(spark, str(tmp_path), ["key"], compact_after=3, **options)
    for i, key in enumerate("aba"):
        table.upsert(pairs((key, i)), f"n{i}")
    assert all(f".{kind}." in path for path in table.read().inputFiles())
    table.upsert(pairs(("b", 3)), "n3")
    assert collect_rows(table.read()) == [("a", 2), ("b", 3), ("c", 9)]
    assert table.labels() == ["n0", "n1", "n2", "n3"]
    assert collect_rows(table.written("n2")) == [("a", 2)]


def test_only_large_upsert_triggers_immediate_compaction(spark, tmp_path):
    def make_df(num_rows, version):
        keys_df = spark.range(num_rows).select(
            sha2(col("id").cast("string"), 256).alias("key")
        )
        return keys_df.withColumn("version", lit(version))

    table = KeyedTable(spark, str(tmp_path), ["key"])
    table.replace(make_df(40_000, 0), "start")
    table.upsert(make_df(30_000, 1), "large")
    assert all(".whole.large." in path for path in table.read().inputFiles())
    table.upsert(make_df(10, 2), "small")
    assert any(".changes.small." in path for path in table.read().inputFiles())
    assert collect_rows(table.read().groupBy("version").count()) == [
        (0, 10_000),
        (1, 29_990),
        (2, 10),
    ]
    assert table.written("large").count() == 30_000


def test_upserted_tables_can_be_joined_without_broadcast(
    spark, store_of, pairs, many_tasks
):
    spark.conf.set("spark.sql.unionOutputPartitioning", "true")
    store = store_of()
    left, right = (store.keyed(name, ["key"]) for name in ("left", "right"))
    for table, keys in ((left, "abcd"), (right, "abxy")):
        table.replace(pairs(*((key, 0) for key in keys)), "whole")
        for key in keys[1:3]:
            table.upsert(pairs((key, 1)), key)
    left_only_df = left.read().select("key").join(right.read(), "key", "left_anti")
    assert collect_rows(left_only_df) == [("c",), ("d",)]


def test_replace_dates_overwrites_only_matching_partitions(spark, tmp_path):
    schema = "day date, value int"
    day1 = date(2024, 1, 1)
    day2 = date(2024, 1, 2)
    table = DatePartitionedTable(spark, str(tmp_path), "day", schema)
    assert (table.dates(), table.read().collect()) == ([], [])
    table.replace_dates(
        spark.createDataFrame([(day1, 1), (day2, 1), (day2, 2)], schema)
    )
    table.replace_dates(spark.createDataFrame([(day2, 3)], schema))
    assert table.dates() == [day1, day2]
    assert collect_rows(table.read()) == [(day1, 1), (day2, 3)]


def test_append_rejects_path_traversal_in_label(spark, tmp_path, pairs):
    with pytest.raises(ValueError, match="label"):
        AppendOnlyTable(spark, str(tmp_path)).append(pairs(), "../elsewhere")


def test_find_handles_special_characters_in_root_path(spark, tmp_path):
    root = tmp_path / "a, b"
    for name in ("y/end", "x/end", "x/other"):
        (root / name).mkdir(parents=True)
    assert find(spark, str(root), "*/end") == ["x/end", "y/end"]
    assert find(spark, str(root / "missing"), "*") == []


def test_conform_to_schema_adds_missing_and_keeps_extra_columns(spark):
    df = spark.createDataFrame([("x", "7")], "`desk.floor` string, count string")
    conformed_df = conform_to_schema(df, "name string, count bigint")
    assert conformed_df.first().asDict() == {
        "name": None,
        "count": 7,
        "desk.floor": "x",
    }


def make_stub_session(master, checkpoint_dir):
    assigned_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: "".join(assigned_dirs),
        setCheckpointDir=assigned_dirs.append,
    )
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_scratch_path_uses_configured_checkpoint_dir():
    assert new_folder_path(
        make_stub_session("yarn", "hdfs:///shared/"), "step"
    ).startswith("hdfs:///shared/l")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_stub_session(master, None))


def test_local_mode_reuses_same_temp_dir():
    session = make_stub_session("local[2]", None)
    assert get_shared_folder(session) == get_shared_folder(session)
