"""Tests for the distributed operators, checked against brute force across many partitions."""

import random
from collections import defaultdict
from itertools import pairwise

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    expr,
    lit,
    spark_partition_id,
    zeroifnull,
)

from lanewright.operators import graphs, hierarchy, reuse
from lanewright.operators.graphs import find_component_roots, compute_shortest_distances
from lanewright.operators.hierarchy import roll_up_totals
from lanewright.operators.ordering import number_rows, top_n_per_key
from lanewright.operators.quantiles import (
    compute_cumulative_counts,
    nearest_rank_percentile,
)
from lanewright.operators.running import (
    max_before,
    min_after,
    sum_before,
    with_running_aggregates,
)
from lanewright.operators.skew import salted_join
from lanewright.reports.tracking import compute_tracking_gaps, build_legs
from tests.builders import callin
from tests.helpers import sort_rows, collect_dict, collect_rows

pytestmark = pytest.mark.usefixtures("many_tasks")


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with about half its rows on one key, unique ``place`` and some nulls."""
    rng = random.Random(3)
    rows = [
        (
            rng.choice(["hot", f"k{rng.randrange(40)}"]),
            position,
            rng.choice([None, *range(-4, 9)]),
        )
        for position in rng.sample(range(-2000, 2000), 600)
    ]
    return spark.createDataFrame(rows, "key string, place bigint, value bigint")


def test_rows_are_numbered_across_partitions(skewed):
    numbered = number_rows(skewed, ["key", desc("place")], "number")
    expected = sorted(skewed.collect(), key=lambda row: (row.key, -row.place))
    assert numbered.size == 600
    assert collect_rows(numbered.rows, "number", "place") == [
        (row_number, row.place) for row_number, row in enumerate(expected, 1)
    ]
    partition_counts_df = numbered.rows.groupBy(spark_partition_id()).count()
    assert partition_counts_df.agg(F.max("count")).first()[0] < 150


def test_number_rows_handles_empty_input(skewed):
    numbered = number_rows(skewed.filter("place > 9000"), ["place"], "number")
    assert (numbered.size, numbered.rows.collect()) == (0, [])


@pytest.mark.parametrize("threshold", ["1000", "5"])
def test_top_n_is_identical_with_and_without_salting(skewed, configure, threshold):
    configure({"spark.sql.optimizer.windowGroupLimitThreshold": threshold})
    positions = defaultdict(list)
    for key, position in collect_rows(skewed, "key", "place"):
        positions[key].append(position)
    expected = [
        (key, *ranked)
        for key in positions
        for ranked in enumerate(positions[key][:9], 1)
    ]
    top_df = top_n_per_key(skewed, ["key"], ["place"], 9, "number")
    assert collect_rows(top_df, "key", "number", "place") == expected


@pytest.mark.parametrize("ranges", ["1", "8", "50"])
def test_running_aggregates_match_window_functions(skewed, configure, ranges):
    configure({"spark.sql.shuffle.partitions": ranges})
    value = col("value")
    window = Window.partitionBy("key").orderBy("place")
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    following = window.rowsBetween(1, Window.unboundedFollowing)
    expected_df = skewed.select(
        "*",
        zeroifnull(F.sum(value).over(preceding)),
        F.max(value).over(preceding),
        F.min(value).over(following),
    )
    aggregates = {
        "total": sum_before(value),
        "most": max_before(value),
        "least": min_after(value),
    }
    assert collect_rows(
        with_running_aggregates(skewed, "key", ["place"], **aggregates)
    ) == collect_rows(expected_df)


def test_running_aggregates_spread_hot_key_across_partitions(skewed, configure):
    configure({"spark.sql.shuffle.partitions": "50"})
    numbered_df = with_running_aggregates(
        skewed, "key", ["place"], earlier=sum_before(lit(1))
    )
    partition_counts_df = numbered_df.groupBy(spark_partition_id()).agg(
        count_if(col("earlier") >= 0)
    )
    assert max(size for _, size in partition_counts_df.collect()) < 100


def test_percentiles_use_nearest_rank_method(skewed):
    non_null_df = skewed.dropna()
    values_by_key = defaultdict(list)
    for key, value in collect_rows(non_null_df, "key", "value"):
        values_by_key[key].append(value)
    counts_df = compute_cumulative_counts(non_null_df, ["key"], "value")
    result_df = counts_df.groupBy("key").agg(
        *(nearest_rank_percentile("value", percent) for percent in (50, 90))
    )
    assert collect_rows(result_df) == [
        (key, *(values[-(-len(values) * percent // 100) - 1] for percent in (50, 90)))
        for key, values in values_by_key.items()
    ]


def test_legs_span_chunk_boundaries_and_sequence_gaps(tables_of):
    sequences = [1, 2, 3, 4, 5, 40, 41, 900]
    rows = [callin("a", sequence) for sequence in sequences * 2] + [
        callin("a", 6, 0.0),
        callin("b"),
    ]
    result_df = build_legs(tables_of(callins=rows).callins, piece_size=3)
    assert collect_rows(result_df, "start.callin_seq", "end.callin_seq") == list(
        pairwise(sequences)
    )


def test_gps_fixes_with_same_timestamp_are_counted_with_zero_gap(tables_of):
    rows = [callin("stuck", sequence) for sequence in range(-70, 130)] * 2 + [
        callin("one")
    ] * 2
    result_df = compute_tracking_gaps(tables_of(callins=rows).callins)
    assert collect_rows(result_df, "fixes", "longest_gap_seconds") == [
        (1, None),
        (200, 0),
    ]


def reachable(edges, start):
    distances, frontier = {}, [start]
    for distance in range(1, len(edges) + 1):
        frontier = {target for source, target in edges if source in frontier} - set(
            distances
        )
        distances.update(dict.fromkeys(frontier, distance))
    return distances


def test_shortest_distances_handle_chains_cycles_and_branches(spark):
    edges = [
        *pairwise("abcdefghijklmnopqrs"),
        ("s", "k"),
        ("b", "g"),
        ("x", "x"),
        ("a", "b"),
    ]
    edges_df = spark.createDataFrame(edges, "source string, target string")
    result_df = compute_shortest_distances(
        edges_df.withColumn("distance", lit(1))
    ).drop("hops")
    sources = {source for source, _ in edges}
    expected = [
        (source, *target_distance)
        for source in sources
        for target_distance in reachable(edges, source).items()
    ]
    assert collect_rows(result_df) == sort_rows(expected)


def test_finds_connected_components_split_across_tasks(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "2"})
    chain = random.Random(5).sample([f"n{i}" for i in range(60)], 60)
    star_edges = [("hub", f"leaf{i}") for i in range(30)]
    edges = [*pairwise(chain), *star_edges, ("\U0001f69a", "ｚ"), ("alone", "alone")]
    undirected_edges = edges + [edge[::-1] for edge in edges]
    roots = {
        node: min(reachable(undirected_edges, node)) for node, _ in undirected_edges
    }
    edges_df = spark.createDataFrame(edges, "source string, target string")
    actual = collect_dict(find_component_roots(edges_df, local_links=2), "node", "root")
    assert actual == {node: root for node, root in roots.items() if node != root}


def test_filter_by_keys_is_consistent_with_and_without_broadcast(skewed, monkeypatch):
    keys = reuse.select_keys(skewed.filter("key = 'hot'"), "key")
    assert reuse.filter_by_keys(skewed, keys).count() == keys.size
    monkeypatch.setattr(reuse, "BROADCAST_ROWS", keys.size - 1)
    assert reuse.filter_by_keys(skewed, keys).count() == keys.size


def test_salted_join_matches_plain_join_and_spreads_hot_key(spark):
    skewed_df = spark.range(30_000).withColumn(
        "key", expr("if(id % 3 = 0, 0, nullif(id, 1))")
    )
    lookup_df = spark.range(0, 30_000, 2).selectExpr("id AS key", "-id AS value")
    joined_df = salted_join(
        skewed_df, lookup_df.union(lookup_df), ["key"], ["id"], "left", drop_copies=True
    )
    assert collect_rows(joined_df) == collect_rows(
        skewed_df.join(lookup_df, "key", "left")
    )
    partition_counts_df = joined_df.groupBy(spark_partition_id()).agg(count("value"))
    assert max(size for _, size in partition_counts_df.collect()) < 5000


def test_rollup_counts_each_node_once_with_multiple_parents_and_cycles(spark):
    rng = random.Random(9)
    edges = [(node, rng.randrange(max(node - 5, 0), node)) for node in range(1, 60)]
    edges += [(rng.randrange(60), rng.randrange(60)) for _ in range(8)] + [
        (7, 7),
        edges[3],
    ]
    edges += [*pairwise(range(60, 70)), (69, 65), (70, 71), (71, 70), (72, 62), (72, 3)]
    descendants = defaultdict(dict)
    for node in range(74):
        for ancestor, distance in (reachable(edges, node) | {node: 0}).items():
            descendants[ancestor][node] = distance
    nodes_df = spark.range(74).selectExpr("id AS node", "id * id AS amount")
    result_df = roll_up_totals(
        nodes_df, spark.createDataFrame(edges, "node bigint, parent bigint")
    )
    assert collect_rows(result_df) == sort_rows(
        (node, sum(n * n for n in distances), max(distances.values()))
        for node, distances in descendants.items()
    )


def test_deep_chain_rollup_materializes_no_more_rows_than_nodes(
    spark, configure, monkeypatch
):
    configure({"spark.sql.shuffle.partitions": "2"})
    depth, row_counts = 20_000, []

    def materialize_and_count(df):
        materialized_df = reuse.written_out(df)
        row_counts.append(materialized_df.count())
        return materialized_df

    for module in (graphs, hierarchy):
        monkeypatch.setattr(module, "written_out", materialize_and_count)
    nodes_df = spark.range(depth).selectExpr("id AS node", "1 AS amount")
    edges_df = nodes_df.filter("node > 0").selectExpr("node", "node - 1 AS parent")
    expected = [(node, depth - node, depth - node - 1) for node in range(depth)]
    assert collect_rows(roll_up_totals(nodes_df, edges_df)) == expected
    assert max(row_counts) == depth
