"""Approximate nearest neighbours by inner product, using beam search on a neighbour graph.

All queries traverse the graph together. In each hop, the unvisited entries of a query's beam are
joined to their adjacency lists, and the beam keeps the top-scoring candidates. The adjacency lists
are a bucketed table, so a hop shuffles only the queries, and queries at the same node share one
copy of its list. Each query also keeps a reserve of runners-up as large as its beam, so the search
can resume with a doubled beam without expanding nodes again. The top candidates of the final beam
are re-ranked with exact scores.
If no beam width reaches the target recall, for example among near-duplicates that the quantized
vectors cannot distinguish, the search falls back to a brute-force scan.
"""

from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    broadcast,
    ceil,
    col,
    collect_list,
    concat,
    desc,
    exists,
    explode,
    forall,
    hypot,
    lit,
    md5,
    size,
    struct,
    unhex,
    xxhash64,
    zip_with,
)

from lanewright.llm.batches import (
    Batches,
    get_list_lengths,
    get_positions_in_runs,
    get_ragged_indices,
)
from lanewright.llm.neighbour_graph import (
    NEIGHBOUR_LIST_SCHEMA,
    MAX_BUFFER_VALUES,
    GraphBuildConfig,
    get_quantized_dtype,
    combine_candidates,
    run_nn_descent,
    init_neighbour_lists,
    count_fresh_entries,
    build_adjacency_records,
    vectors_to_matrix,
    merged,
    build_candidate_batch,
    unpack_rows,
    with_score_threshold,
)
from lanewright.llm.steps import BucketedTable, materialize_as_table
from lanewright.operators.ordering import top_n_per_key
from lanewright.operators.skew import salted_join
from lanewright.sources.folders import new_folder_path

RESULT_SCHEMA = "query_id bigint, rank int, vec_id bigint, score double"

# Every search starts from this many hash-sampled nodes, plus as many with the largest norms.
ENTRY_NODES = 256

# Number of hash-sampled queries used to measure recall against all vectors.
NUM_PROBE_QUERIES = 200

# Broadcast the adjacency list of any node that gets more than 1 / MAX_HOT_NODES of a hop's visits.
MAX_HOT_NODES = 500
FEWEST_BUSY_VISITS = 1000

# Queries at any other node are joined to its adjacency list in groups of at most this size.
QUERY_GROUP_SIZE = 256

# Maximum number of queries, and of nodes, per block in the brute-force scan.
SCAN_BLOCK = 1024


@dataclass(frozen=True)
class SearchConfig:
    """Beam search parameters.

    Attributes:
        beam: Initial number of top nodes that a query keeps and expands; raised to ``4 * k`` if
            that is larger.
        recall: Target recall. The beam is doubled and the search resumed until it is reached.
        widest_beam: Maximum beam width. Beyond it, all queries fall back to a brute-force scan.
    """

    beam: int = 128
    recall: float = 0.95
    widest_beam: int = 4096


def _select_valid_vectors(df: DataFrame) -> DataFrame:
    """Return ``id`` and ``vector`` of the valid rows, keeping the greatest vector per id."""
    vector = col("embedding").cast("array<double>")
    is_finite = forall(vector, lambda value: F.abs(value) < float("inf"))
    is_valid = (
        col("vec_id").isNotNull() & is_finite & exists(vector, lambda value: value != 0)
    )
    valid_df = (
        df.filter(is_valid)
        .select(col("vec_id").cast("bigint"), vector)
        .toDF("id", "vector")
    )
    return top_n_per_key(valid_df, ["id"], [desc("vector")], 1, "version").drop(
        "version"
    )


def _resize_vector(dimensions: int) -> Column:
    """Zero-pad or truncate ``vector`` to ``dimensions``; neither changes its scores."""
    zeros = array_repeat(lit(0.0), dimensions - size("vector"))
    return F.slice(concat("vector", zeros), 1, dimensions)


def _query_payload() -> Column:
    """Build the struct of query id, vector and score threshold that is shuffled to a node."""
    return struct("owner", "vector", "floor").alias("visitor")


def _top_k_per_row(
    nodes: np.ndarray, scores: np.ndarray, most: int
) -> tuple[np.ndarray, ...]:
    """Reduce both matrices to the top ``most`` scores per row. Ties go to the smaller node id."""
    most = min(most, scores.shape[1])
    rows, columns = np.nonzero(~(scores < np.partition(scores, -most)[:, -most, None]))
    nodes = nodes[rows, columns]
    scores = scores[rows, columns]
    order = np.lexsort((nodes, -scores, rows))[get_positions_in_runs(rows) < most]
    return nodes[order].reshape(-1, most), scores[order].reshape(-1, most)


class NeighbourIndex:
    """A graph index over ``embeddings``, which has the columns ``vec_id`` and ``embedding``.

    Rows are skipped if the id is null or the vector is null, empty, all zeros or has a null or
    non-finite component. For duplicate ids, the greatest vector is kept. Short vectors are
    zero-padded. Identical vectors share one node, so duplicates cannot fill up a neighbour list.
    Other columns are ignored. The index tables are stored in the shared folder.
    """

    def __init__(
        self, embeddings: DataFrame, build_config: GraphBuildConfig = GraphBuildConfig()
    ) -> None:
        self.spark = spark = embeddings.sparkSession
        digest = unhex(md5(col("vector").cast("string")))
        vectors_df = materialize_as_table(
            _select_valid_vectors(embeddings).withColumn("digest", digest)
        )
        self.dimensions = dimensions = vectors_df.agg(F.max(size("vector"))).first()[0]
        if dimensions is None:
            return
        self.rows = vectors_df.withColumn("vector", _resize_vector(dimensions))
        self.nodes = materialize_as_table(
            top_n_per_key(self.rows, ["digest"], ["id"], 1, "copy").drop("copy")
        )
        neighbours_df = run_nn_descent(
            self.nodes, dimensions, self.nodes.count(), build_config
        )
        folder = new_folder_path(spark, "links")
        self.links = BucketedTable(spark, folder, "node bigint, links binary", "node")
        self.links.append(
            self.links.dealt(
                build_adjacency_records(neighbours_df, dimensions, build_config)
            )
        )
        norm = aggregate("vector", lit(0.0), lambda acc, x: hypot(acc, x))
        sampled_df, top_norm_df = (
            self.nodes.orderBy(order, "id")
            .limit(ENTRY_NODES)
            .select(col("id").alias("owner"))
            for order in (xxhash64("id"), -norm)
        )
        entries_df = neighbours_df.join(
            broadcast(sampled_df.union(top_norm_df)), "owner", "left_semi"
        )
        entry_bytes = b"".join(
            row["vector"] for row in entries_df.select("vector").collect()
        )
        self.entries = np.frombuffer(entry_bytes, get_quantized_dtype(dimensions))

    def search(
        self, queries_df: DataFrame, k: int, search: SearchConfig = SearchConfig()
    ) -> DataFrame:
        """Return the approximate ``k`` nearest rows per query, excluding the query's own id.

        ``queries_df`` has the same columns and validation rules as the indexed embeddings. If there
        are fewer than ``k`` candidates, all are returned. The result is empty if there are no
        queries or no candidates.

        Returns:
            ``query_id``, a 1-based ``rank``, ``vec_id`` and the inner product as ``score``, in
            double precision. Ties go to the smaller id.
        """
        if self.dimensions is None:
            return self.spark.createDataFrame([], RESULT_SCHEMA)
        query_vectors_df = materialize_as_table(
            _select_valid_vectors(queries_df).withColumn(
                "vector", _resize_vector(self.dimensions)
            )
        )
        width = max(search.beam, 4 * k)
        beams_df = self._first_beams(query_vectors_df, width)
        while True:
            while num_visits := count_fresh_entries(beams_df, width):
                beams_df = merged(
                    beams_df,
                    self._followed(beams_df, num_visits, width),
                    width,
                    reserve=width,
                )
            candidates_df = beams_df.select(
                "owner", explode(F.slice("nodes", 1, width // 2))
            )
            results_df = materialize_as_table(
                self._ranked(
                    candidates_df.toDF("query_id", "node"), query_vectors_df, k
                )
            )
            if self.recall(queries_df, results_df, k) >= search.recall:
                return results_df
            if 2 * width > search.widest_beam:
                # Fetch k + 1 nodes, since one of them may represent only the query's own row.
                return materialize_as_table(
                    self._ranked(
                        self._scanned(query_vectors_df, k + 1), query_vectors_df, k
                    )
                )
            width *= 2

    def recall(self, queries_df: DataFrame, found: DataFrame, k: int) -> float:
        """Estimate recall@k of the results in ``found`` by brute force on a sample of queries."""
        dimensions = self.dimensions
        sampled_df = (
            _select_valid_vectors(queries_df)
            .orderBy(xxhash64("id"), "id")
            .limit(NUM_PROBE_QUERIES)
        )
        probes = sampled_df.select("id", _resize_vector(dimensions)).collect()
        probe_ids = np.array([probe[0] for probe in probes], np.int64)
        probe_matrix = np.array([probe[1] for probe in probes]).reshape(-1, dimensions)

        def compute_top_scores(batches: Batches) -> Batches:
            top_scores = np.full((len(probe_ids), k), -np.inf)
            for batch in batches:
                scores = probe_matrix @ vectors_to_matrix(batch["vector"], dimensions).T
                scores[probe_ids[:, None] == batch["id"].to_numpy()] = -np.inf
                top_scores = np.partition(np.hstack([top_scores, scores]), -k)[:, -k:]
            has_score = top_scores > -np.inf
            yield pa.record_batch(
                [probe_ids[has_score.nonzero()[0]], top_scores[has_score]],
                ["query_id", "score"],
            )

        exact_df = self.rows.drop("digest").mapInArrow(
            compute_top_scores, "query_id bigint, score double"
        )
        top_k_by_query = top_n_per_key(
            exact_df, ["query_id"], [desc("score")], k, "rank"
        ).groupBy("query_id")
        ground_truth = {
            row[0]: row[1:]
            for row in top_k_by_query.agg(F.min("score"), F.count("*")).collect()
        }
        results = found.filter(col("query_id").isin(list(ground_truth))).collect()
        hits = sum(
            score + 1e-12 * abs(score) >= ground_truth[query_id][0]
            for query_id, _, _, score in results
        )
        return (
            hits / sum(count for _, count in ground_truth.values())
            if ground_truth
            else 1.0
        )

    def _first_beams(self, query_vectors_df: DataFrame, width: int) -> DataFrame:
        """Seed each beam with the top entry nodes and the neighbours of the query's own node, if any."""
        entries = self.entries
        dimensions = self.dimensions

        def scale_by_max_abs(_: np.ndarray, matrix: np.ndarray) -> np.ndarray:
            max_abs = np.abs(matrix).max(axis=1, keepdims=True)
            return (matrix / np.where(max_abs > 0, max_abs, 1)).astype(np.float32)

        def score_entry_nodes(batches: Batches) -> Batches:
            codes = entries["code"].astype(np.float32).T
            for batch in batches:
                scores = (
                    unpack_rows(batch["vector"], np.dtype(np.float32))
                    @ codes
                    * entries["scale"]
                )
                keep_mask = (
                    scores >= np.sort(scores)[:, -min(width, len(entries)), None]
                )
                yield build_candidate_batch(
                    batch["owner"].to_numpy(), entries["node"], scores, keep_mask
                )

        beams_df = materialize_as_table(
            init_neighbour_lists(query_vectors_df, dimensions, scale_by_max_abs)
        )
        self_visits_df = with_score_threshold(beams_df, width).select(
            col("owner").alias("node"), _query_payload()
        )
        own_neighbours_df = self._scored(
            self._joined_in_place(self_visits_df), 2 * width
        )
        return merged(
            beams_df,
            beams_df.mapInArrow(score_entry_nodes, NEIGHBOUR_LIST_SCHEMA).union(
                own_neighbours_df
            ),
            width,
            reserve=width,
        )

    def _followed(self, beams_df: DataFrame, count: int, width: int) -> DataFrame:
        """Expand the ``count`` unvisited entries into candidates for the beams and their reserves."""
        frontier = F.filter(F.slice("nodes", 1, width), lambda _, i: col("fresh")[i])
        visits_df = with_score_threshold(beams_df, 2 * width).select(
            explode(frontier).alias("node"), _query_payload()
        )
        hot_threshold = max(count // MAX_HOT_NODES, FEWEST_BUSY_VISITS)
        hot_nodes_df = (
            visits_df.groupBy("node").count().filter(col("count") > hot_threshold)
        )
        hot_nodes = (
            [row["node"] for row in hot_nodes_df.collect()]
            if count > hot_threshold
            else []
        )
        is_hot = col("node").isin(hot_nodes)
        joined_df = self._joined_in_place(visits_df.filter(~is_hot))
        if hot_nodes:
            hot_links_df = broadcast(self.links.read().filter(is_hot))
            singleton_groups_df = visits_df.select(
                "node", array("visitor").alias("party")
            )
            joined_df = joined_df.unionByName(
                singleton_groups_df.join(hot_links_df, "node")
            )
        return self._scored(joined_df, 2 * width)

    def _joined_in_place(self, visits_df: DataFrame) -> DataFrame:
        """Group the queries at each ``node`` into ``party`` arrays and join them to its ``links``."""
        row_number = F.row_number().over(Window.partitionBy("node").orderBy("node"))
        query_groups_df = (
            self.links.dealt(visits_df)
            .withColumn("number", ceil(row_number / QUERY_GROUP_SIZE))
            .groupBy("node", "number")
            .agg(collect_list("visitor").alias("party"))
        )
        return query_groups_df.drop("number").join(
            self.links.read().hint("merge"), "node"
        )

    def _scored(self, query_groups_df: DataFrame, width: int) -> DataFrame:
        record_dtype = get_quantized_dtype(self.dimensions)

        def score_neighbours(batches: Batches) -> Batches:
            for batch in batches:
                links = unpack_rows(batch["links"], record_dtype)
                queries = pa.RecordBatch.from_struct_array(batch["party"].flatten())
                parent_indices = get_ragged_indices(get_list_lengths(batch["party"]))[0]
                chunk_size = MAX_BUFFER_VALUES // links[0].nbytes + 1
                for start in range(0, len(parent_indices), chunk_size):
                    chunk = queries[start : start + chunk_size]
                    link_rows = parent_indices[start : start + chunk_size]
                    query_vectors = unpack_rows(chunk["vector"], np.dtype(np.float32))[
                        :, :, None
                    ]
                    codes = links["code"][link_rows].astype(np.float32)
                    scores = (codes @ query_vectors)[:, :, 0] * links["scale"][
                        link_rows
                    ]
                    keep_mask = scores > chunk["floor"].to_numpy()[:, None]
                    yield build_candidate_batch(
                        chunk["owner"].to_numpy(),
                        links["node"][link_rows],
                        scores,
                        keep_mask,
                    )

        input_df = query_groups_df.select("party", "links")
        return input_df.mapInArrow(
            lambda batches: combine_candidates(score_neighbours(batches), width),
            NEIGHBOUR_LIST_SCHEMA,
        )

    def _scanned(self, query_vectors_df: DataFrame, most: int) -> DataFrame:
        """Find the ``most`` nearest nodes per ``query_id`` by brute force, in double precision.

        Query blocks are cross-joined with node blocks. Each task keeps only the running top
        candidates for its current query block, so the pairs are neither stored nor shuffled.
        """
        dimensions = self.dimensions
        block_size = SCAN_BLOCK
        record_dtype = np.dtype([("id", "<i8"), ("vector", "<f8", (dimensions,))])

        def pack_blocks(batches: Batches) -> Batches:
            for batch in batches:
                records = np.zeros(len(batch), record_dtype)
                records["id"] = batch["id"].to_numpy()
                records["vector"] = vectors_to_matrix(batch["vector"], dimensions)
                for start in range(0, len(records), block_size):
                    yield pa.record_batch(
                        {"block": [records[start : start + block_size].tobytes()]}
                    )

        def find_nearest_nodes(batches: Batches) -> Batches:
            pairs = (pair for batch in batches for pair in batch.to_pylist())
            for query_block, block_pairs in groupby(
                pairs, key=lambda pair: pair["queries"]
            ):
                queries = np.frombuffer(query_block, record_dtype)
                nodes = np.zeros((len(queries), 0), np.int64)
                scores = np.zeros((len(queries), 0))
                for pair in block_pairs:
                    candidates = np.frombuffer(pair["nodes"], record_dtype)
                    nodes = np.hstack(
                        [nodes, np.tile(candidates["id"], (len(queries), 1))]
                    )
                    scores = np.hstack(
                        [scores, queries["vector"] @ candidates["vector"].T]
                    )
                    nodes, scores = _top_k_per_row(nodes, scores, most)
                columns = [
                    queries["id"].repeat(nodes.shape[1]),
                    nodes.ravel(),
                    scores.ravel(),
                ]
                yield pa.record_batch(columns, ["query_id", "node", "score"])

        query_blocks_df, node_blocks_df = (
            materialize_as_table(
                df.select("id", "vector").mapInArrow(pack_blocks, "block binary")
            ).toDF(name)
            for name, df in (("queries", query_vectors_df), ("nodes", self.nodes))
        )
        block_pairs_df = query_blocks_df.crossJoin(
            node_blocks_df.hint("shuffle_replicate_nl")
        )
        scored_df = block_pairs_df.mapInArrow(
            find_nearest_nodes, "query_id bigint, node bigint, score double"
        )
        nearest_df = top_n_per_key(
            scored_df, ["query_id"], [desc("score"), "node"], most, "rank"
        )
        return materialize_as_table(nearest_df.select("query_id", "node"))

    def _ranked(
        self, candidates_df: DataFrame, query_vectors_df: DataFrame, k: int
    ) -> DataFrame:
        """Score each (``query_id``, ``node``) pair exactly, expand nodes to their rows and rank them."""
        top_ids_df = top_n_per_key(
            self.rows.select("id", "digest"), ["digest"], ["id"], k + 1, "copy"
        )
        ids_by_digest_df = top_ids_df.groupBy("digest").agg(
            collect_list("id").alias("ids")
        )
        nodes_df = self.nodes.join(ids_by_digest_df, "digest").select(
            col("id").alias("node"), "vector", "ids"
        )
        pairs_df = salted_join(candidates_df, nodes_df, ["node"], ["query_id"])
        products = zip_with("asked", "vector", lambda x, y: x * y)
        score = aggregate(products, lit(0.0), lambda acc, x: acc + x)
        scored_df = (
            pairs_df.join(query_vectors_df.toDF("query_id", "asked"), "query_id")
            .select("query_id", "ids", score.alias("score"))
            .select("query_id", explode("ids").alias("vec_id"), "score")
            .filter("vec_id != query_id")
        )
        ranked_df = top_n_per_key(
            scored_df, ["query_id"], [desc("score"), "vec_id"], k, "rank"
        )
        return ranked_df.select("query_id", "rank", "vec_id", "score")
