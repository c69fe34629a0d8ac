"""Near-duplicate clustering by an exact Jaccard self-join on word shingles.

Candidates come from adaptive prefix filtering (Wang, Li and Feng, "Can We Beat the Prefix
Filtering?", 2012). If two sets meet the threshold, their minimal prefixes extended by ``m - 1``
shingles share at least ``m``. Each document picks its own ``m`` by estimated cost, and a pair must
share the smaller of its two values before the full sets are compared.

One cluster may contain a third of the corpus, so its pairs are never enumerated:

1. Identical sets are deduplicated into one node.
2. Every shared prefix shingle has a hub, the node in whose prefix it appears earliest. The nodes
   containing a hub's shingles form its neighbourhood. Comparing them with the hub links most of
   them.
3. The remaining pairs share a neighbourhood but lie in different components. They are searched in
   tiles of bounded size, and each node's top few candidates are verified.
4. A pair is still unresolved only if both nodes exceeded that candidate limit. The full sets of
   those nodes are sent to the tiles, which compare them locally and return only a spanning forest.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    struct,
)

from lanewright.llm.batches import (
    Batches,
    to_list_array,
    releasing_memory,
    chunk_text_batches,
)
from lanewright.llm.corpus import text_hash
from lanewright.llm.shingles import (
    SimilarityConfig,
    build_shingle_profiles,
    compute_shingle_sets,
)
from lanewright.llm.steps import materialize_as_table
from lanewright.llm.tiles import select_top_candidate_pairs, find_spanning_edges
from lanewright.operators.graphs import find_component_roots
from lanewright.operators.ordering import top_n_per_key
from lanewright.operators.reuse import CountedFrame, prepare_lookup_table
from lanewright.operators.skew import salted_join

# Number of candidates per node that are verified pairwise; the rest are compared in tiles.
PARTNERS = 4


def cluster_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster documents into connected components of near duplicates. The threshold is inclusive.

    Null texts and texts without words match nothing. Texts are never truncated. Duplicate rows are
    linked like any other duplicates, null ids sort last, empty input gives no rows, and columns
    other than ``doc_id`` and ``text`` are ignored.

    Returns:
        One row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its
        cluster), ``leads`` (whether it is the cluster's representative) and ``text_hash``.
    """
    texts = docs.select(struct("doc_id", text_hash()).alias("key"), "text")
    profiles = materialize_as_table(build_shingle_profiles(texts, similarity))
    sort_key = struct(col("key.doc_id").isNull().alias("unnamed"), "key")
    deduplicated = top_n_per_key(
        profiles.filter("size > 0"), ["fingerprint"], [sort_key], 1, "copy"
    )
    nodes = materialize_as_table(
        deduplicated.drop("copy").withColumn("node", monotonically_increasing_id())
    )
    roots = _find_connected_components(
        _build_neighbourhoods(nodes, similarity), nodes, texts, similarity
    )
    clustered = materialize_as_table(
        _with_component(nodes.select("node", "key", "fingerprint"), roots)
    )
    leaders = clustered.groupBy("component").agg(F.min(sort_key)["key"].alias("leader"))
    leader_lookup = salted_join(clustered, leaders, ["component"], ["node"]).select(
        "fingerprint", "leader"
    )
    doc_fingerprints = profiles.select("key", "size", "fingerprint")
    leader = coalesce("leader", "key")
    return salted_join(
        doc_fingerprints, leader_lookup, ["fingerprint"], ["key"], "left"
    ).select(
        "key.doc_id",
        col("size").alias("n_shingles"),
        leader["doc_id"].alias("component_id"),
        (leader == col("key")).alias("leads"),
        "key.text_hash",
    )


def _with_component(df: DataFrame, roots: DataFrame) -> DataFrame:
    joined = df.join(roots, "node", "left")
    return joined.withColumn("component", coalesce("root", "node")).drop("root")


def _build_neighbourhoods(nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return one row per ``hub`` and ``node``, with the node's filter columns and ``slots``.

    ``slots`` lists the positions in the hub's prefix of the shingles that the node contains. A
    shingle counts as shared only among nodes of similar size. A positional filter drops a node if
    ``room``, the number of shingles from its first shared one onwards, is too small to match even
    the ``smallest`` set that shares those shingles.
    """
    postings = nodes.select(
        "node", "size", posexplode("prefix").alias("place", "shingle")
    )
    shared_shingles = materialize_as_table(
        postings.groupBy("shingle").count().filter("count > 1")
    )
    shared_postings = salted_join(
        postings, shared_shingles, ["shingle"], ["node"], counted=shared_shingles
    )
    # Length filter: matching sets are close enough in size to fall in the same or adjacent bands.
    size_band = floor(log("size") / math.log(100.1 / similarity.percent))
    shared_postings = materialize_as_table(
        shared_postings.drop("count").withColumn("band", size_band)
    )
    shingle_window = Window.partitionBy("shingle")
    band_window = shingle_window.orderBy("band").rangeBetween(-1, 1)
    hubs = (
        shared_postings.groupBy("shingle", "band")
        .agg(
            F.min(struct("place", "node")).alias("first"),
            F.min(F.min("size")).over(band_window).alias("smallest"),
            F.sum(count("*")).over(band_window).alias("meeting"),
        )
        .filter("meeting > 1")
        .withColumn("first", F.min("first").over(shingle_window))
    )
    members = (
        salted_join(shared_postings, hubs, ["shingle", "band"], ["node"])
        .repartition("node")
        .groupBy("node", col("first.node").alias("hub"))
        .agg(
            sort_array(collect_list("first.place")).alias("slots"),
            F.min("smallest").alias("smallest"),
            F.min("place").alias("place"),
        )
        .join(nodes.select("node", "size", "matches", "bitmap"), "node")
        .withColumn(
            "room", col("size") - F.min("place").over(Window.partitionBy("node"))
        )
    )
    can_match = similarity.allows(col("room"), col("size") + col("smallest"))
    return materialize_as_table(members.filter(can_match))


def _find_connected_components(
    members: DataFrame, nodes: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the component ``root`` of every ``node`` that has an edge."""

    def merge_edges(roots: DataFrame, edges: DataFrame) -> DataFrame:
        return roots if edges.isEmpty() else find_component_roots(edges.union(roots))

    def verify_and_merge(roots: DataFrame, candidates: DataFrame) -> DataFrame:
        endpoints = least("node", "other").alias("source"), greatest(
            "node", "other"
        ).alias("target")
        pairs = materialize_as_table(
            candidates.filter("shared >= needed").select(*endpoints).distinct()
        )
        if pairs.isEmpty():
            return roots
        node_ids = pairs.select(explode(array("source", "target")).alias("node"))
        shingle_sets = _compute_node_shingles(node_ids, nodes, texts, similarity)
        return merge_edges(
            roots,
            materialize_as_table(
                _verify_candidate_pairs(pairs, shingle_sets, similarity)
            ),
        )

    roots = members.select("node", col("node").alias("root")).filter("false")
    hub_flagged = members.withColumn(
        "component", (col("node") == col("hub")).cast("bigint")
    )
    roots = verify_and_merge(
        roots, select_top_candidate_pairs(hub_flagged, similarity, PARTNERS)
    )

    clustered = materialize_as_table(_with_component(members, roots))
    candidates = materialize_as_table(
        select_top_candidate_pairs(clustered, similarity, PARTNERS)
    )
    roots = verify_and_merge(roots, candidates)

    overflow_nodes = candidates.filter(col("choice") == PARTNERS).select("node")
    if overflow_nodes.isEmpty():
        return roots
    # Shared shingles are no longer counted, so a pair only needs comparing at the first of them.
    pruned = members.withColumn("room", col("size") - col("place")).drop("slots")
    pruned = pruned.filter(
        similarity.allows(col("room"), col("size") + col("smallest"))
    )
    shingle_sets = _with_component(
        _compute_node_shingles(overflow_nodes, nodes, texts, similarity), roots
    )
    return merge_edges(
        roots,
        materialize_as_table(
            find_spanning_edges(pruned.join(shingle_sets, "node"), similarity)
        ),
    )


def _compute_node_shingles(
    node_ids: DataFrame,
    nodes: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Return each given node's ``shingles``. Recomputing a few sets is cheaper than storing all."""

    @releasing_memory
    def shingle_batches(batches: Batches) -> Batches:
        for chunk in chunk_text_batches(batches):
            shingle_sets = compute_shingle_sets(chunk["text"], similarity.words)
            shingle_lists = to_list_array(
                np.concatenate(shingle_sets), map(len, shingle_sets)
            )
            yield pa.record_batch([chunk["node"], shingle_lists], ["node", "shingles"])

    node_keys = materialize_as_table(
        nodes.select("node", "key").join(node_ids.distinct(), "node")
    )
    node_texts = texts.join(
        prepare_lookup_table(CountedFrame(node_keys, node_keys.count())), "key"
    ).select("node", "text")
    shingles_df = materialize_as_table(
        node_texts.mapInArrow(shingle_batches, "node bigint, shingles array<bigint>")
    )
    return (
        shingles_df
        if shingles_df.count() == node_keys.count()
        else materialize_as_table(shingles_df.dropDuplicates(["node"]))
    )


def _verify_candidate_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the pairs whose full shingle sets meet the similarity threshold."""
    joined = pairs
    for join_key, salt_key in (("source", "target"), ("target", "source")):
        key_counts = pairs.select(join_key, lit(1).alias("count"))
        joined = salted_join(
            joined,
            shingle_sets.toDF(join_key, f"{join_key}_set"),
            [join_key],
            [salt_key],
            counted=key_counts,
        )
    overlap = size(array_intersect("source_set", "target_set")).cast("bigint")
    total_size = size("source_set").cast("bigint") + size("target_set")
    return joined.filter(similarity.allows(overlap, total_size)).select(
        "source", "target"
    )
