"""Roll up totals over a hierarchy of any depth, including one with multiple parents or cycles.

A *junction* is a node that has multiple parents or lies on a cycle. Removing the junctions' parent
links leaves a forest, whose subtrees are summed by pointer doubling with one row per node. Only the
junctions are paired with their ancestors, each contributing the total of its own tree.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit

from lanewright.operators.graphs import compute_shortest_distances
from lanewright.operators.reuse import CountedFrame, written_out
from lanewright.operators.skew import lookup_join
from lanewright.session import concurrently


def roll_up_totals(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Sum each column of ``nodes`` over every ``node`` and its descendants, counting each once.

    Adds ``height``: the maximum shortest-path distance from any descendant to the node.

    Args:
        nodes: One row per ``node``; all other columns are amounts to sum.
        links: Edges from a ``node`` to its ``parent``, both present in ``nodes``.
    """
    amount_cols = nodes.drop("node").columns
    num_nodes = nodes.count()
    links = written_out(
        links.select("node", "parent").filter("node != parent").distinct()
    )
    junctions = links.groupBy("node").count().filter("count > 1").select("node")
    # Cycles only surface during traversal: first those with no multi-parent node, then the rest.
    while True:
        trees, junction_paths = _propagate_totals(
            CountedFrame(nodes, num_nodes), links, written_out(junctions), amount_cols
        )
        cycle_nodes = trees.filter("ahead IS NOT NULL").select("ahead")
        if cycle_nodes.isEmpty():
            ancestors = compute_shortest_distances(junction_paths).filter(
                "source != target"
            )
            tree_members = trees.selectExpr("root AS source", "node AS target")
            cycle_nodes = ancestors.join(tree_members, ["source", "target"]).select(
                "target"
            )
            if cycle_nodes.isEmpty():
                break
        junctions = junctions.union(cycle_nodes).distinct()
    totals = CountedFrame(trees.withColumnRenamed("node", "source"), num_nodes)
    junction_totals = lookup_join(ancestors, totals, ["source"], ["target"])
    contributions = junction_totals.selectExpr(
        "target AS node", *amount_cols, "height + distance AS height"
    )
    return _merge_totals(trees, contributions, amount_cols)


def _merge_totals(
    trees: DataFrame, contributions: DataFrame, amount_cols: Sequence[str]
) -> DataFrame:
    combined = trees.select(*contributions.columns).unionByName(contributions)
    sums = (F.sum(name).alias(name) for name in amount_cols)
    return combined.groupBy("node").agg(*sums, F.max("height").alias("height"))


def _propagate_totals(
    nodes: CountedFrame,
    links: DataFrame,
    junctions: DataFrame,
    amount_cols: Sequence[str],
) -> tuple[DataFrame, DataFrame]:
    """Sum the forest's subtrees and trace each junction's parent links up to the nearest roots.

    After each iteration, a node holds the sums over itself and descendants fewer than ``2 * step``
    levels down, and ``ahead`` points ``2 * step`` levels up. Only pointers into a cycle remain at
    the end.

    Returns:
        Each ``node`` with its sums, ``height``, ``root`` and ``ahead``; and each junction as
        ``source`` with every ``target`` on those paths and its ``distance``.
    """
    parents = links.join(junctions, "node", "left_anti").withColumnRenamed(
        "parent", "ahead"
    )
    initial_cols = {"height": lit(0), "root": col("node")}
    trees = written_out(
        nodes.rows.join(parents, "node", "left").withColumns(initial_cols)
    )
    junction_paths = (
        links.join(junctions, "node")
        .toDF("source", "target")
        .withColumn("distance", lit(1))
    )
    step, prev_target_count = 1, None
    while (target_count := trees.agg(count_distinct("ahead")).first()[0]) not in (
        0,
        prev_target_count,
    ):
        jump_table = CountedFrame(
            trees.selectExpr("node AS via", "ahead AS next", "root AS top"), nodes.size
        )
        pointers = lookup_join(
            trees.withColumnRenamed("ahead", "via"), jump_table, ["via"], ["node"]
        )
        contributions = trees.filter("ahead IS NOT NULL").selectExpr(
            "ahead AS node", *amount_cols, f"height + {step} AS height"
        )
        next_trees = _merge_totals(trees, contributions, amount_cols).join(
            pointers.selectExpr("node", "next AS ahead", "coalesce(top, root) AS root"),
            "node",
        )
        path_extensions = lookup_join(
            junction_paths.withColumnRenamed("target", "via"),
            jump_table,
            ["via"],
            ["source"],
        )
        next_paths = (
            path_extensions.filter("next IS NOT NULL")
            .selectExpr("source", "next AS target", f"distance + {step} AS distance")
            .unionByName(junction_paths)
            .groupBy("source", "target")
            .agg(F.min("distance").alias("distance"))
        )
        writes = (partial(written_out, df) for df in (next_trees, next_paths))
        trees, junction_paths = concurrently(links.sparkSession, *writes)
        step, prev_target_count = 2 * step, target_count
    return trees, junction_paths
