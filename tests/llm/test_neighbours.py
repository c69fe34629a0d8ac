"""Tests for k-NN graph construction and search, checked against brute force."""

import numpy as np
import pytest

from lanewright.llm import neighbours
from lanewright.llm.neighbour_graph import GraphBuildConfig, run_nn_descent
from lanewright.llm.neighbours import NeighbourIndex, SearchConfig
from lanewright.llm.queries import nearest_neighbours
from tests.helpers import assert_same_rows
from tests.llm.corpora import connect_duckdb, table


def compute_expected_neighbours(vectors, query_ids, k):
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), float)
    for query_id in query_ids:
        scores = (matrix * vectors[query_id]).sum(axis=1)
        ranked_indices = [i for i in np.lexsort((ids, -scores)) if ids[i] != query_id]
        for rank, i in enumerate(ranked_indices[:k], 1):
            yield query_id, rank, int(ids[i]), float(scores[i])


def compute_recall(actual, expected):
    true_scores = {(query_id, vec_id): score for query_id, _, vec_id, score in expected}
    hits = [row for row in actual if (row.query_id, row.vec_id) in true_scores]
    assert len(actual) == len(true_scores)
    assert all(
        row.score == pytest.approx(true_scores[row.query_id, row.vec_id], 1e-12)
        for row in hits
    )
    return len(hits) / len(true_scores)


def test_nearest_neighbours_query_has_high_recall(spark, sample_dir):
    vectors = dict(
        connect_duckdb(sample_dir)
        .sql("SELECT vec_id, embedding FROM embeddings")
        .fetchall()
    )
    expected = compute_expected_neighbours(
        vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 20
    )
    assert (
        compute_recall(nearest_neighbours(spark, sample_dir).collect(), expected)
        >= 0.98
    )


def test_nn_descent_improves_graph_recall(spark):
    matrix = np.random.default_rng(1).standard_normal((1500, 8))
    vectors = dict(
        enumerate((matrix / np.linalg.norm(matrix, axis=1, keepdims=True)).tolist())
    )
    df = spark.createDataFrame(vectors.items(), "id bigint, vector array<double>")
    true_edges = {
        (query_id, vec_id)
        for query_id, _, vec_id, _ in compute_expected_neighbours(
            vectors, range(200), 8
        )
    }

    def compute_graph_recall(max_passes):
        config = GraphBuildConfig(
            neighbours=8, orderings=2, most_passes=max_passes, settled=0.02
        )
        adjacency_df = run_nn_descent(df, 8, 1500, config)
        edges = {
            (row.owner, node) for row in adjacency_df.collect() for node in row.nodes
        }
        return len(true_edges & edges) / len(true_edges)

    assert (
        compute_graph_recall(0)
        < 0.5
        < 0.9
        < compute_graph_recall(GraphBuildConfig().most_passes)
    )


def test_beam_widens_until_target_recall_is_reached(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "ENTRY_NODES", 4)
    monkeypatch.setattr(neighbours, "FEWEST_BUSY_VISITS", 5)
    rng = np.random.default_rng(2)
    matrix = rng.standard_normal((1500, 12)) * rng.uniform(0.5, 2, (1500, 1))
    matrix[::3] = matrix[0]
    vectors = dict(enumerate(matrix.tolist()))
    df = table(spark, "embeddings", vectors.items())
    index = NeighbourIndex(df, GraphBuildConfig(neighbours=6, most_passes=2))
    result_df = index.search(
        df.filter("vec_id % 20 = 0"), 3, SearchConfig(beam=12, recall=0.97)
    )
    assert (
        compute_recall(
            result_df.collect(),
            compute_expected_neighbours(vectors, range(0, 1500, 20), 3),
        )
        >= 0.97
    )


@pytest.fixture(scope="module")
def scattered(spark):
    matrix = np.random.default_rng(4).standard_normal((400, 12))
    df = table(spark, "embeddings", list(enumerate(matrix.tolist())))
    return df, NeighbourIndex(df, GraphBuildConfig(neighbours=6, most_passes=1))


def test_widened_beam_does_not_revisit_nodes(scattered, monkeypatch):
    df, index = scattered
    original_join = index._joined_in_place
    hops = []
    recalls = iter([0.0, 1.0])
    monkeypatch.setattr(
        index,
        "_joined_in_place",
        lambda visits_df: hops.append(visits_df) or original_join(visits_df),
    )
    monkeypatch.setattr(index, "recall", lambda *_: next(recalls))
    index.search(df.filter("vec_id = 0"), 3, SearchConfig(beam=12))
    visited_nodes = [row.node for visits_df in hops[1:] for row in visits_df.collect()]
    assert len(visited_nodes) == len(set(visited_nodes)) >= 24


def test_queries_at_same_node_are_joined_in_bounded_batches(scattered, spark):
    visits_df = spark.range(600).selectExpr(
        "if(id < 590, 0L, 1L) AS node", "id AS visitor"
    )
    joined_rows = scattered[1]._joined_in_place(visits_df).collect()
    assert len(joined_rows) == 4
    assert sorted(len(row.party) for row in joined_rows) == [10, 78, 256, 256]
    assert sorted(query_id for row in joined_rows for query_id in row.party) == list(
        range(600)
    )


def test_near_duplicate_vectors_fall_back_to_exact_ranking(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SCAN_BLOCK", 16)
    rng = np.random.default_rng(3)
    matrix = rng.standard_normal((1500, 64))
    matrix[::3] = matrix[0] + 0.002 * rng.standard_normal((500, 64))
    matrix[1:150:3] = matrix[1]
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    vectors = dict(enumerate(matrix.astype(np.float32).tolist()))
    df = table(spark, "embeddings", vectors.items())
    index = NeighbourIndex(df, GraphBuildConfig(most_passes=1))
    actual = index.search(
        df.filter("vec_id % 20 = 0"), 20, SearchConfig(widest_beam=128)
    ).collect()
    expected = list(compute_expected_neighbours(vectors, range(0, 1500, 20), 20))
    assert compute_recall(actual, expected) == 1
    assert sorted(row[:3] for row in actual) == [row[:3] for row in expected]


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    valid_vectors = {
        1: [1.0, 0.0],
        2: [1.0, 0.0],
        3: [1.0, 5.0],
        4: [-1e30, 1.0],
        5: [1e-30, 0.0],
    }
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = [
        *valid_vectors.items(),
        *enumerate(invalid_vectors, 10),
        (None, [1.0, 1.0]),
        (1, valid_vectors[1]),
        (6, [2.0]),
    ]
    df = table(spark, "embeddings", rows)
    index = NeighbourIndex(df)
    valid_vectors = valid_vectors | {6: [2.0, 0.0]}
    assert_same_rows(
        index.search(df, 20).collect(),
        compute_expected_neighbours(valid_vectors, valid_vectors, 20),
    )
    assert index.search(df.limit(0), 20).collect() == []


@pytest.mark.parametrize("rows", [[], [(1, [1.0])]])
def test_empty_or_single_row_index_returns_no_neighbours(spark, rows):
    df = table(spark, "embeddings", rows)
    assert NeighbourIndex(df).search(df, 20).collect() == []
