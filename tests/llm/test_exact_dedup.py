"""Test the digest index: deduplication decisions, persistence and the join's physical plan."""

import hashlib
import re

from lanewright.llm.exact_dedup import DigestIndex, deduplicate
from lanewright.llm.queries import exact_duplicates
from lanewright.sqlfiles import load_sql
from tests.helpers import assert_same_rows, collect_rows
from tests.llm.corpora import connect_duckdb, table

DECISION_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def test_query_matches_reference_sql(spark, sample_dir):
    expected = connect_duckdb(sample_dir).sql(load_sql(exact_duplicates))
    result_df = exact_duplicates(spark, sample_dir)
    assert result_df.columns == expected.columns
    assert_same_rows(result_df.collect(), expected.fetchall())


def test_deduplicates_edge_cases_and_skewed_key(spark, tmp_path, many_tasks):
    long_text = "Long É " * 300_000
    rows = [
        (1, "AbÉ"),
        (2, "aBÉ"),
        (3, "abé"),
        (4, None),
        (5, ""),
        (None, ""),
        (None, "alone"),
    ]
    rows += [
        (6, "twice"),
        (6, "twice"),
        (7, long_text + "a"),
        (8, long_text + "b"),
        (9, "K"),
        (10, "K"),
    ]
    skewed_rows = [
        (doc_id, "HOT" if doc_id % 2 else "hot") for doc_id in range(100, 1100)
    ]
    result_df = deduplicate(
        table(spark, "documents", rows + skewed_rows), DigestIndex(spark, str(tmp_path))
    )
    assert_same_rows(
        result_df.select(*DECISION_COLUMNS).collect(),
        [
            *[(1, 2, 2, False), (2, 2, 2, True), (4, 5, 3, False), (5, 5, 3, True)],
            *[
                (None, 5, 3, False),
                (None, None, 1, True),
                (6, 6, 2, False),
                (6, 6, 2, True),
            ],
            *((unique_id, unique_id, 1, True) for unique_id in (3, 7, 8, 9, 10)),
            *((doc_id, 1099, 1000, doc_id == 1099) for doc_id, _ in skewed_rows),
        ],
    )
    assert (
        result_df.filter("doc_id = 1").first().digest
        == hashlib.sha256("abÉ".encode()).digest()
    )


def test_later_batches_are_deduplicated_against_persisted_index(spark, tmp_path):
    def ingest_batch(rows, num_buckets):
        index = DigestIndex(spark, str(tmp_path), num_buckets)
        decisions = collect_rows(
            deduplicate(table(spark, "documents", rows), index), *DECISION_COLUMNS
        )
        index_stats = (index.buckets, index.read().count())
        # Drop the catalog entry to simulate a new session that only has the index directory.
        spark.sql(f"DROP TABLE {index.name}")
        return decisions, index_stats

    assert ingest_batch([], 3) == ([], (3, 0))
    assert ingest_batch([(1, "old")], 5) == ([(1, 1, 1, True)], (3, 1))
    next_batch = [(2, "OLD"), (3, "new"), (4, "New")]
    expected = [(2, 1, 1, False), (3, 4, 2, False), (4, 4, 2, True)], (3, 2)
    assert ingest_batch(next_batch, None) == ingest_batch(next_batch, None) == expected


def test_anti_join_uses_sort_merge_without_shuffling_index(spark, tmp_path, capsys):
    index = DigestIndex(spark, str(tmp_path), 4)
    index.unseen(
        spark.range(9).selectExpr("unhex(sha2(string(id), 256)) AS digest")
    ).explain()
    plan = capsys.readouterr().out
    assert re.search("SortMergeJoin.*LeftAnti", plan)
    assert "Bucketed: true" in plan
    assert plan.count("Exchange") == 1
