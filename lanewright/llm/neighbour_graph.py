"""Build an approximate k-nearest-neighbour graph by inner product, using NN-descent.

A neighbour's neighbour is likely a neighbour (Dong, Charikar and Li, "Efficient K-Nearest Neighbor
Graph Construction", 2011). Each iteration groups every node, the pivot, with its forward and
reverse neighbours. A local join compares the nodes in each group, and each node keeps its top
candidates. Vectors are shuffled as 8-bit quantised codes, and group size is capped regardless of
the pivot's in-degree.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    get,
    lit,
    posexplode,
    shiftright,
    size,
    transform,
    xxhash64,
)

from lanewright.llm.batches import (
    Batches,
    to_list_array,
    get_list_lengths,
    get_positions_in_runs,
    get_ragged_indices,
    find_run_starts,
    rebatch_by_group,
)
from lanewright.llm.steps import materialize_as_table
from lanewright.operators.ordering import top_n_per_key
from lanewright.operators.skew import salted_join

# The ranked neighbour list of an owner (a node or a query). Entries are fresh until expanded. The
# row with the owner's vector is its current list; rows with a null vector hold candidates for it.
NEIGHBOUR_LIST_SCHEMA = "owner bigint, vector binary, nodes array<bigint>, scores array<float>, fresh array<boolean>"

# Approximate number of vector components that a task processes at a time.
MAX_BUFFER_VALUES = 1 << 21


@dataclass(frozen=True)
class GraphBuildConfig:
    """Parameters for building the neighbour graph.

    Attributes:
        neighbours: The length of a node's list. It is also linked to as many reverse neighbours.
        orderings: Number of random-projection orderings whose adjacent nodes seed the lists.
        most_passes, settled: NN-descent stops after ``most_passes`` iterations, or once an
            iteration changes at most the fraction ``settled`` of all entries.
    """

    neighbours: int = 32
    orderings: int = 4
    most_passes: int = 8
    settled: float = 0.1
    seed: int = 0

    @property
    def company(self) -> int:
        """The maximum number of nodes in a pivot group."""
        return 2 * self.neighbours + 1


def get_quantized_dtype(dimensions: int) -> np.dtype:
    """Return the dtype of a node id and its vector, which is proportional to ``scale * code``."""
    return np.dtype([("node", "<i8"), ("scale", "<f4"), ("code", "i1", (dimensions,))])


def vectors_to_matrix(vectors: pa.ListArray, dimensions: int) -> np.ndarray:
    """Convert equal-length vectors to a matrix with one row per vector."""
    return vectors.flatten().to_numpy().reshape(-1, dimensions)


def pack_rows(rows: np.ndarray) -> pa.Array:
    """Serialise each row of an array as one binary value."""
    row_bytes = rows.nbytes // max(len(rows), 1)
    buffers = [None, pa.py_buffer(rows.tobytes())]
    return pa.Array.from_buffers(pa.binary(row_bytes), len(rows), buffers).cast(
        pa.binary()
    )


def unpack_rows(values: pa.Array, dtype: np.dtype) -> np.ndarray:
    """Deserialise binary values produced by ``pack_rows`` back into rows."""
    offsets = np.frombuffer(values.buffers()[1], np.int32)[values.offset :]
    data = values.buffers()[2][offsets[0] : offsets[len(values)]]
    return np.frombuffer(data, dtype).reshape(len(values), -1)


def build_candidate_batch(
    owners: np.ndarray, nodes: np.ndarray, scores: np.ndarray, mask: np.ndarray
) -> pa.RecordBatch:
    """Build ``NEIGHBOUR_LIST_SCHEMA`` rows from the entries ``mask`` selects on the last axis."""
    counts = mask.sum(axis=-1)
    non_empty = counts > 0
    entries = np.broadcast_to(nodes, mask.shape)[mask], scores[mask], mask[mask]
    return _build_list_batch(
        owners[non_empty],
        pa.nulls(non_empty.sum(), pa.binary()),
        entries,
        counts[non_empty],
    )


def _build_list_batch(
    owners: np.ndarray,
    vectors: pa.Array,
    entries: Sequence[np.ndarray],
    lengths: np.ndarray,
) -> pa.RecordBatch:
    columns = [owners, vectors, *(to_list_array(values, lengths) for values in entries)]
    return pa.record_batch(columns, ["owner", "vector", "nodes", "scores", "fresh"])


def _top_k_per_owner(batch: pa.RecordBatch, k: int) -> pa.RecordBatch:
    """Keep each owner's top ``k`` distinct entries. An entry stays fresh only if all copies are."""
    owner_ids, owners = np.unique(batch["owner"].to_numpy(), return_inverse=True)
    is_candidate = np.asarray(batch["vector"].is_null())
    rows = get_ragged_indices(get_list_lengths(batch["nodes"]))[0]
    row_order = np.lexsort((is_candidate, owners))
    vectors = batch["vector"].take(row_order[find_run_starts(owners[row_order])])
    nodes, scores = (batch[name].flatten().to_numpy() for name in ("nodes", "scores"))
    owners = owners[rows]
    fresh = np.asarray(batch["fresh"].flatten())
    entry_keys = owners << 32 | np.unique(nodes, return_inverse=True)[1]
    order = np.argsort(entry_keys << 1 | fresh)
    order = order[find_run_starts(entry_keys[order])]
    order = order[np.lexsort((-scores[order], owners[order]))]
    order = order[get_positions_in_runs(owners[order]) < k]
    lengths = np.bincount(owners[order], minlength=len(owner_ids))
    return _build_list_batch(
        owner_ids, vectors, (nodes[order], scores[order], fresh[order]), lengths
    )


def combine_candidates(candidates: Batches, k: int) -> Batches:
    """Pre-aggregate a task's candidates to the top ``k`` per owner, using a bounded buffer."""
    buffered, num_entries = [], 0
    for batch in candidates:
        buffered.append(batch)
        num_entries += len(batch["nodes"].values)
        if num_entries >= MAX_BUFFER_VALUES // 2:
            yield _top_k_per_owner(pa.concat_batches(buffered), k)
            buffered, num_entries = [], 0
    if num_entries:
        yield _top_k_per_owner(pa.concat_batches(buffered), k)


def merged(
    lists: DataFrame, candidates: DataFrame, k: int, reserve: int = 0
) -> DataFrame:
    """Merge candidates into the lists, keeping the top ``k + reserve`` distinct entries per owner.

    The first ``k`` existing entries of each list are marked as expanded. New entries are fresh.
    """

    def find_group_starts(batch: pa.RecordBatch) -> np.ndarray:
        return find_run_starts(batch["owner"].to_numpy())

    def merge_batches(batches: Batches) -> Batches:
        for batch, _ in rebatch_by_group(batches, find_group_starts, 10_000):
            yield _top_k_per_owner(batch, k + reserve)

    still_fresh = transform("fresh", lambda is_fresh, i: is_fresh & (i >= k))
    combined = (
        lists.withColumn("fresh", still_fresh)
        .unionByName(candidates)
        .repartition("owner")
    )
    return materialize_as_table(
        combined.sortWithinPartitions("owner").mapInArrow(
            merge_batches, NEIGHBOUR_LIST_SCHEMA
        )
    )


def count_fresh_entries(lists: DataFrame, k: int) -> int:
    """Count the entries not yet expanded among the first ``k`` of every list."""
    fresh = array_remove(F.slice("fresh", 1, k), False)
    return lists.agg(F.sum(size(fresh))).first()[0] or 0


def with_score_threshold(lists: DataFrame, k: int) -> DataFrame:
    """Add ``floor``, the score that a candidate must beat to enter a list's top ``k``."""
    threshold = coalesce(get("scores", k - 1), lit(-np.inf).cast("float"))
    return lists.withColumn("floor", threshold)


def explode_neighbour_lists(lists: DataFrame, k: int) -> DataFrame:
    """Return a row per entry: ``place``, ``node``, ``fresh`` and its owner's vector and floor."""
    exploded = with_score_threshold(lists, k).select(
        "*", posexplode("nodes").alias("place", "node")
    )
    return exploded.withColumn("fresh", col("fresh")[col("place")]).drop(
        "nodes", "scores"
    )


def init_neighbour_lists(
    vectors: DataFrame,
    dimensions: int,
    encode: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> DataFrame:
    """Create an empty list for each ``id``, with its vector encoded by ``encode(ids, matrix)``."""

    def build_empty_lists(batches: Batches) -> Batches:
        empty_entries = (
            np.zeros(0, np.int64),
            np.zeros(0, np.float32),
            np.zeros(0, bool),
        )
        for batch in batches:
            ids = batch["id"].to_numpy()
            packed_vectors = pack_rows(
                encode(ids, vectors_to_matrix(batch["vector"], dimensions))
            )
            yield _build_list_batch(
                ids, packed_vectors, empty_entries, np.zeros(len(ids), int)
            )

    return vectors.select("id", "vector").mapInArrow(
        build_empty_lists, NEIGHBOUR_LIST_SCHEMA
    )


def run_nn_descent(
    vectors: DataFrame, dimensions: int, num_vectors: int, config: GraphBuildConfig
) -> DataFrame:
    """Build neighbour lists for non-zero vectors, given as ``id`` and ``vector`` columns."""

    def quantize(ids: np.ndarray, matrix: np.ndarray) -> np.ndarray:
        codes = np.zeros(len(ids), get_quantized_dtype(dimensions))
        max_abs = np.abs(matrix).max(axis=1)
        codes["node"], codes["code"] = ids, np.rint(matrix / max_abs[:, None] * 127)
        # This divisor keeps every score below the largest component, which prevents overflow.
        codes["scale"] = np.minimum(max_abs, np.finfo(np.float32).max) / (
            2 * 127**2 * dimensions
        )
        return codes

    lists = materialize_as_table(init_neighbour_lists(vectors, dimensions, quantize))
    ordered = _sort_by_random_projection(lists, dimensions, config)
    initial_candidates = _run_local_join(
        ordered, dimensions, 2 * config.company, config
    )
    lists = merged(lists, initial_candidates, config.neighbours)
    for iteration in range(config.most_passes):
        groups = _build_pivot_groups(
            lists, config, xxhash64(lit(iteration), "pivot", "owner")
        )
        lists = merged(
            lists,
            _run_local_join(groups, dimensions, config.company, config),
            config.neighbours,
        )
        if (
            count_fresh_entries(lists, config.neighbours)
            <= config.settled * num_vectors * config.neighbours
        ):
            break
    return lists


def build_adjacency_records(
    lists: DataFrame, dimensions: int, config: GraphBuildConfig
) -> DataFrame:
    """Return each ``node`` with its ``links``, the packed codes of the nodes in its pivot group.

    The group is the node itself, its neighbours and the reverse neighbours that rank it highest.
    Storing the codes inline lets one join score all neighbours of a node. Short records are padded.
    """

    def build_records(batches: Batches) -> Batches:
        for batch, rows, _ in _split_pivot_groups(batches, dimensions, config.company):
            codes = unpack_rows(batch["vector"], get_quantized_dtype(dimensions))[:, 0]
            columns = [batch["pivot"].take(rows[:, 0]), pack_rows(codes[rows])]
            yield pa.record_batch(columns, ["node", "links"])

    groups = _build_pivot_groups(lists, config, col("place"))
    return groups.mapInArrow(build_records, "node bigint, links binary")


def _sort_by_random_projection(
    lists: DataFrame, dimensions: int, config: GraphBuildConfig
) -> DataFrame:
    """Return each node once per ordering, sorted by its random-hyperplane (LSH) signature."""
    hyperplanes = np.random.default_rng(config.seed).standard_normal(
        (config.orderings, dimensions, 40)
    )

    def add_signatures(batches: Batches) -> Batches:
        for batch in batches:
            codes = unpack_rows(batch["vector"], get_quantized_dtype(dimensions))[:, 0][
                "code"
            ]
            for ordering, projection in enumerate(hyperplanes):
                signatures = (codes @ projection > 0) @ (1 << np.arange(40)) + (
                    ordering << 40
                )
                yield batch.append_column("cell", pa.array(signatures))

    schema = "owner bigint, vector binary, cell bigint"
    hashed = materialize_as_table(
        lists.select("owner", "vector").mapInArrow(add_signatures, schema)
    )
    ordered = hashed.repartitionByRange("cell", "owner").sortWithinPartitions(
        "cell", "owner"
    )
    return ordered.select(
        shiftright("cell", 40).alias("pivot"),
        "vector",
        lit(-np.inf).cast("float").alias("floor"),
        lit(True).alias("fresh"),
    )


def _build_pivot_groups(
    lists: DataFrame, config: GraphBuildConfig, sort_key: Column
) -> DataFrame:
    """Group each ``pivot`` with its neighbours and reverse neighbours, in contiguous rows.

    Groups are capped in size; reverse neighbours fill the remaining space in ``sort_key`` order.
    """
    entries = explode_neighbour_lists(lists, config.neighbours)
    forward_edges = entries.selectExpr(
        "owner AS pivot", "node AS owner", "place", "fresh"
    )
    node_vectors = with_score_threshold(lists, config.neighbours).select(
        "owner", "vector", "floor"
    )
    self_edges = node_vectors.withColumns(
        {"pivot": col("owner"), "place": lit(0), "fresh": lit(True)}
    )
    forward_members = salted_join(
        forward_edges, node_vectors, ["owner"], ["pivot"]
    ).unionByName(self_edges)
    all_members = forward_members.withColumn("reverse", lit(False)).unionByName(
        entries.withColumnRenamed("node", "pivot").withColumn("reverse", lit(True))
    )
    order_by = ["reverse", sort_key, "owner"]
    top_members = top_n_per_key(
        all_members, ["pivot"], order_by, config.company, "seat"
    )
    return top_members.sortWithinPartitions("pivot").select(
        "pivot", "vector", "floor", "fresh"
    )


def _split_pivot_groups(
    batches: Batches, dimensions: int, group_size: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Split the rows into groups of up to ``group_size`` contiguous rows with the same pivot.

    Yields each batch with a padded matrix of row indices per group and a mask of the valid entries.
    """

    def find_group_starts(batch: pa.RecordBatch) -> np.ndarray:
        return np.flatnonzero(
            get_positions_in_runs(batch["pivot"].to_numpy()) % group_size == 0
        )

    batch_size = max(MAX_BUFFER_VALUES // max(dimensions, group_size), 2 * group_size)
    for batch, starts in rebatch_by_group(batches, find_group_starts, batch_size):
        is_valid = np.arange(group_size) < np.diff(starts, append=len(batch))[:, None]
        yield batch, starts[:, None] + np.arange(group_size) * is_valid, is_valid


def _run_local_join(
    groups: DataFrame, dimensions: int, group_size: int, config: GraphBuildConfig
) -> DataFrame:
    """Emit each node's top candidates from its groups, skipping pairs where neither is fresh."""

    def score_groups(batches: Batches) -> Batches:
        for batch, rows, is_valid in _split_pivot_groups(
            batches, dimensions, group_size
        ):
            codes = unpack_rows(batch["vector"], get_quantized_dtype(dimensions))[:, 0]
            nodes = codes["node"][rows]
            fresh = np.asarray(batch["fresh"])[rows]
            same_node = nodes[:, :, None] == nodes[:, None, :]
            is_valid = is_valid & (same_node.argmax(axis=2) == np.arange(group_size))
            matrix = codes["code"][rows].astype(np.float32)
            scores = (
                matrix @ matrix.transpose(0, 2, 1) * codes["scale"][rows][:, None, :]
            )
            mask = scores > batch["floor"].to_numpy()[rows][:, :, None]
            mask &= ~same_node & is_valid[:, :, None] & is_valid[:, None, :]
            mask &= fresh[:, :, None] | fresh[:, None, :]
            over_limit = mask.sum(axis=2) > config.neighbours
            masked_scores = np.where(mask[over_limit], scores[over_limit], -np.inf)
            kth_score = np.partition(masked_scores, -config.neighbours)[
                :, -config.neighbours, None
            ]
            mask[over_limit] = masked_scores >= kth_score
            yield build_candidate_batch(nodes, nodes[:, None, :], scores, mask)

    return groups.mapInArrow(score_groups, NEIGHBOUR_LIST_SCHEMA)
