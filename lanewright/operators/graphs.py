"""Shortest paths and connected components for large graphs, in a logarithmic number of passes."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    posexplode,
    struct,
)

from lanewright.operators.reuse import written_out

# Maximum number of edges that a task holds in memory at once.
MAX_LOCAL_EDGES = 1_000_000


def compute_shortest_distances(edges: DataFrame) -> DataFrame:
    """Return the shortest ``distance`` from each ``source`` to every reachable ``target``.

    ``edges`` is a directed graph with the same three columns and positive distances. A node on a
    cycle reaches itself. Each iteration doubles the maximum hop count by extending only the paths
    with the most hops, so in a hierarchy every path is built exactly once.
    """

    def keep_shortest(paths: DataFrame) -> DataFrame:
        shortest = F.min(struct("distance", "hops")).alias("least")
        pairs = paths.groupBy("source", "target").agg(shortest)
        return written_out(pairs.select("source", "target", "least.*"))

    paths, max_hops = keep_shortest(edges.withColumn("hops", lit(1))), 1
    while not (frontier := paths.where(col("hops") == max_hops)).isEmpty():
        extended_paths = (
            frontier.selectExpr("source", "target AS via", "distance AS so_far")
            .join(paths.withColumnRenamed("source", "via"), "via")
            .selectExpr("source", "target", "so_far + distance", f"hops + {max_hops}")
        )
        paths, max_hops = keep_shortest(paths.union(extended_paths)), 2 * max_hops
    return paths


def find_component_roots(
    edges: DataFrame, local_links: int = MAX_LOCAL_EDGES
) -> DataFrame:
    """Map each ``node`` to the smallest node of its connected component as ``root``.

    ``edges`` has ids in ``source`` and ``target`` and is treated as undirected. Roots have no
    row of their own. This is the alternating star algorithm of Kiveris et al., "Connected
    Components in MapReduce and Beyond" (2014), with added edge contraction within each partition.
    The minimum neighbours are materialized before they are joined back, so that the join is
    either a broadcast of a known small size or a shuffle join whose skewed keys Spark splits.
    """
    links = edges.select(
        greatest("source", "target").alias("node"),
        least("source", "target").alias("root"),
    )
    # Contraction is local to a partition, so use as few partitions as the edge limit allows.
    num_partitions = links.count() // local_links + 1
    while True:
        distinct_links = links.where("node != root").distinct().coalesce(num_partitions)
        links = written_out(_contract_locally(distinct_links, local_links).distinct())
        if _is_star_forest(links):
            return links
        links = _small_star(written_out(_large_star(links)))


def _large_star(links: DataFrame) -> DataFrame:
    """Link every node to the minimum neighbour of each of its smaller neighbours."""
    min_neighbours = _find_min_neighbours(links).withColumnRenamed("node", "root")
    joined = links.join(min_neighbours, "root", "left")
    return joined.select("node", coalesce("smallest", "root").alias("root")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the minimum of those neighbours."""
    joined = links.join(_find_min_neighbours(links), "node")
    return joined.select(
        explode(array("node", "root")).alias("node"), col("smallest").alias("root")
    )


def _find_min_neighbours(links: DataFrame) -> DataFrame:
    return written_out(links.groupBy("node").agg(F.min("root").alias("smallest")))


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node has exactly one root and no root has a root of its own."""
    endpoints = links.select(posexplode(array("node", "root")).alias("end", "member"))
    degrees = endpoints.groupBy("member").agg(
        count_if(col("end") == 0).alias("roots"), count("*").alias("links")
    )
    return degrees.where("roots > 0 AND links > 1").isEmpty()


def _contract_locally(links: DataFrame, most: int) -> DataFrame:
    """Contract each partition's edges, about ``most`` at a time, into equivalent star graphs."""

    def build_stars(batches: list[pd.DataFrame]) -> pd.DataFrame:
        codes, node_ids = pd.factorize(pd.concat(batches).to_numpy().ravel(), sort=True)
        endpoints = codes.reshape(-1, 2)
        root = np.arange(len(node_ids))
        while (root[endpoints[:, 0]] != root[endpoints[:, 1]]).any():
            endpoint_roots = root[endpoints]
            np.minimum.at(root, endpoint_roots.max(axis=1), endpoint_roots.min(axis=1))
            while (root != root[root]).any():
                root = root[root]
        is_leaf = root != np.arange(len(node_ids))
        return pd.DataFrame(
            {"node": node_ids[is_leaf], "root": node_ids[root[is_leaf]]}
        )

    def contract_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= most:
                yield build_stars(buffer)
                buffer = []
        if buffer:
            yield build_stars(buffer)

    return links.mapInPandas(contract_partition, links.schema)
