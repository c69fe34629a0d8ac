"""Tests for the Jaccard similarity join, checked against a brute-force all-pairs comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from lanewright.llm import near_dedup, tiles
from lanewright.llm.near_dedup import cluster_near_duplicates
from lanewright.llm.queries import near_duplicates
from lanewright.llm.shingles import (
    SimilarityConfig,
    choose_required_matches,
    compute_shingle_sets,
)
from lanewright.sqlfiles import load_sql
from tests.helpers import assert_same_rows, sort_rows, collect_rows
from tests.llm.corpora import connect_duckdb, generate_text, table

GROUPING_COLUMNS = ("doc_id", "n_shingles", "component_id")


def get_shingles(text, width):
    words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def compute_expected_groups(rows, similarity):
    shingles = {doc_id: get_shingles(text, similarity.words) for doc_id, text in rows}
    group_ids = {doc_id: doc_id for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and 100 * overlap >= similarity.percent * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            low, high = sorted((group_ids[a], group_ids[b]))
            group_ids = {
                doc_id: low if group_id == high else group_id
                for doc_id, group_id in group_ids.items()
            }
    return sort_rows(
        (doc_id, len(shingles[doc_id]), group_ids[doc_id]) for doc_id in shingles
    )


def make_near_duplicate_docs(seed):
    """Generate edited copies above and below the similarity threshold, plus long edit chains.

    The original documents are not included.
    """
    rng, texts = random.Random(seed), []

    def apply_random_edits(words, num_edits):
        words = list(words)
        for _ in range(num_edits):
            i = rng.randrange(len(words))
            words[i : i + rng.randint(0, 1)] = generate_text(
                rng, rng.randint(0, 1), "x y z"
            ).split()
        return words

    for size, num_copies in ((8, 20), (40, 40), (130, 150), (700, 15)):
        original = generate_text(rng, size).split()
        texts += [
            apply_random_edits(original, rng.randint(1, 2 + size // 45))
            for _ in range(num_copies)
        ]
    revision = generate_text(rng, 90).split()
    for _ in range(40):
        texts.append(revision := apply_random_edits(revision, 1))
    shared_prefix = generate_text(rng, 60).split()
    texts += [
        shared_prefix + generate_text(rng, rng.randint(1, 14)).split()
        for _ in range(60)
    ]
    return list(
        zip(rng.sample(range(9000), len(texts)), map(" ".join, texts), strict=True)
    )


def test_near_duplicates_query_matches_reference_sql(spark, sample_dir):
    expected = connect_duckdb(sample_dir).sql(load_sql(near_duplicates))
    result_df = near_duplicates(spark, sample_dir)
    assert result_df.columns == expected.columns
    assert_same_rows(result_df.collect(), expected.fetchall())


@pytest.mark.parametrize(
    ("similarity", "partners"), [(SimilarityConfig(), 1), (SimilarityConfig(3, 90), 4)]
)
def test_clusters_are_exact_with_small_tiles_and_few_partners(
    spark, monkeypatch, similarity, partners
):
    monkeypatch.setattr(tiles, "BLOCK_NODES", 16)
    monkeypatch.setattr(near_dedup, "PARTNERS", partners)
    rows = make_near_duplicate_docs(similarity.words)
    expected = compute_expected_groups(rows, similarity)
    assert 30 < len({group_id for *_, group_id in expected}) < len(rows) - 100
    result_df = cluster_near_duplicates(table(spark, "documents", rows), similarity)
    assert collect_rows(result_df, *GROUPING_COLUMNS) == expected


def test_handles_edge_case_rows_and_threshold_boundary(spark):
    words = [f"w{i}" for i in range(12)]
    long_text = generate_text(random.Random(1), 150_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \t\n"),
        (4, "Two Words"),
        (5, "two\x0bwords "),
        (6, "two"),
    ]
    rows += [(7, " ".join(words)), (8, " ".join(words[:11])), (9, " ".join(words[2:]))]
    rows += [
        (10, "É"),
        (11, "é"),
        (12, long_text),
        (13, f"{long_text} end"),
        (14, "two words"),
    ]
    similarity = SimilarityConfig(words=3, percent=90)
    expected = compute_expected_groups(rows, similarity)
    assert [group_id for *_, group_id in expected] == [
        1,
        2,
        3,
        4,
        4,
        6,
        7,
        7,
        9,
        10,
        11,
        12,
        12,
        14,
    ]
    result_df = cluster_near_duplicates(
        table(spark, "documents", [*rows, rows[3], (None, "TWO")]), similarity
    )
    assert collect_rows(result_df, *GROUPING_COLUMNS) == sort_rows(
        [*expected, expected[3], (None, 1, 6)]
    )
    assert collect_rows(result_df.filter("NOT leads"), "doc_id") == [
        (5,),
        (8,),
        (13,),
        (None,),
    ]


def test_empty_table_returns_no_clusters(spark):
    assert cluster_near_duplicates(table(spark, "documents", [])).collect() == []


@pytest.mark.parametrize("width", [1, 3, 5])
def test_shingle_hashing_preserves_intersection_sizes(width):
    rng = random.Random(width)
    texts = [
        None,
        *("".join(rng.choices("aAbé \t\x1c", k=size)) for size in range(0, 120, 3)),
    ]
    hashed_sets = [
        set(hashes.tolist()) for hashes in compute_shingle_sets(pa.array(texts), width)
    ]
    raw_sets = [get_shingles(text, width) for text in texts]
    actual, expected = (
        [len(a & b) for a in sets for b in sets] for sets in (hashed_sets, raw_sets)
    )
    assert actual == expected


def test_prefix_is_extended_only_while_cheaper_than_verification():
    assert choose_required_matches(np.array([0, 0, 0, 0]), size=5, shortest=1) == 1
    assert choose_required_matches(np.full(55, 2.0), size=500, shortest=51) == 5
    assert (
        choose_required_matches(
            np.array([*[2.0] * 52, 9000, 9000]), size=500, shortest=51
        )
        == 2
    )
