"""Compare the members of each neighbourhood in bounded-size tiles, without materializing all pairs.

Each member row has ``hub``, ``node`` and ``component``, plus the columns used by the filters: the
``size`` and ``bitmap`` of its shingle set, and ``room``, an upper bound on its overlap with any other.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from lanewright.llm.batches import (
    Batches,
    to_list_array,
    slice_by_weight,
    distinct,
    get_list_lengths,
    get_positions_in_runs,
    get_ragged_indices,
    releasing_memory,
    find_run_starts,
    rebatch_by_group,
)
from lanewright.llm.shingles import SimilarityConfig
from lanewright.operators.ordering import top_n_per_key
from lanewright.operators.skew import salted_join

# A tile compares two blocks of about BLOCK_NODES nodes. A node with more than SHINGLES_PER_NODE
# shingles counts as multiple nodes.
BLOCK_NODES = 1024
SHINGLES_PER_NODE = 1024

# Approximate number of values that a task filters at a time.
MAX_BUFFER_VALUES = 1 << 19


def select_top_candidate_pairs(
    members: DataFrame, similarity: SimilarityConfig, most: int
) -> DataFrame:
    """Return the top ``most`` candidates in other components for each ``node``, ranked as ``choice``.

    Each pair has the number of ``shared`` prefix shingles and the number ``needed``. The per-tile
    and final rankings use the same ordering, so a pair in the final result was retained by every
    tile that compared it, and its count is complete.
    """

    @releasing_memory
    def find_top_pairs(batches: Batches) -> Batches:
        for batch, tile_starts in rebatch_by_group(
            batches, _find_tile_starts, 4 * BLOCK_NODES
        ):
            node = batch["node"].to_numpy()
            matches = batch["matches"].to_numpy()
            top_pairs = np.zeros((3, 0), np.int64)
            for pairs in _iter_candidate_pairs(
                batch, tile_starts, batch["component"].to_numpy(), similarity
            ):
                top_pairs = np.concatenate([top_pairs, pairs, pairs[[1, 0, 2]]], axis=1)
                top_pairs = top_pairs[
                    :,
                    np.lexsort((node[top_pairs[1]], top_pairs[0] << 32 | top_pairs[2])),
                ]
                top_pairs = top_pairs[:, get_positions_in_runs(top_pairs[0]) < most]
            left, right, distance = top_pairs
            required_matches = np.minimum(matches[left], matches[right])
            shared_counts = _count_shared_values(batch["slots"], left, right)
            columns = [
                node[left],
                node[right],
                distance,
                required_matches,
                shared_counts,
            ]
            yield pa.record_batch(
                columns, ["node", "other", "distance", "needed", "shared"]
            )

    schema = "node bigint, other bigint, distance bigint, needed int, shared bigint"
    grouped_pairs = (
        _assign_tiles(members)
        .mapInArrow(find_top_pairs, schema)
        .groupBy("node", "other", "distance", "needed")
    )
    pair_totals = grouped_pairs.agg(F.sum("shared").alias("shared"))
    return top_n_per_key(pair_totals, ["node"], ["distance", "other"], most, "choice")


def find_spanning_edges(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return enough edges to connect all components with similar members. Requires ``shingles``."""

    def build_spanning_forest(tile: pa.RecordBatch) -> pa.RecordBatch:
        component_ids, initial_labels = np.unique(
            tile["component"].to_numpy(), return_inverse=True
        )
        labels = initial_labels.copy()
        size = tile["size"].to_numpy()
        diffs = _diff_from_majority(tile["shingles"])
        for left, right, _ in _iter_candidate_pairs(
            tile, np.zeros(1, int), labels, similarity
        ):
            size_sums = size[left] + size[right]
            diff_sizes = get_list_lengths(diffs)
            distance = (
                diff_sizes[left]
                + diff_sizes[right]
                - 2 * _count_shared_values(diffs, left, right)
            )
            is_similar = similarity.allows((size_sums - distance) // 2, size_sums)
            _union_components(labels, left[is_similar], right[is_similar])
        changed = initial_labels != labels
        return pa.record_batch(
            {
                "source": component_ids[initial_labels[changed]],
                "target": component_ids[labels[changed]],
            }
        )

    @releasing_memory
    def iter_tile_edges(batches: Batches) -> Batches:
        for batch, tile_starts in rebatch_by_group(batches, _find_tile_starts, 2):
            for start, stop in pairwise([*tile_starts, len(batch)]):
                yield build_spanning_forest(batch[start:stop])

    return _assign_tiles(members).mapInArrow(
        iter_tile_edges, "source bigint, target bigint"
    )


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Partition each neighbourhood into tiles so that each cross-component pair is compared once.

    Blocks of a neighbourhood's largest component are paired only with blocks of the other nodes.
    """
    weight = F.sum(ceil(col("size") / SHINGLES_PER_NODE)).alias("weight")
    hub_weights = (
        members.groupBy("hub", "component")
        .agg(weight)
        .groupBy("hub")
        .agg(
            F.max(struct("weight", "component")).alias("largest"),
            F.sum("weight").alias("sum"),
        )
    )
    layouts = hub_weights.filter("sum > largest.weight").select(
        "hub",
        col("largest.component").alias("main"),
        ceil(expr("sum - largest.weight") / BLOCK_NODES).alias("outer"),
        ceil(col("largest.weight") / BLOCK_NODES).alias("inner"),
    )
    in_largest = col("component") == col("main")
    outer_blocks = col("outer")
    inner_blocks = col("inner")

    def hash_to_block(num_blocks: Column) -> Column:
        return pmod(xxhash64("node"), num_blocks)

    last_paired_block = (
        when(in_largest, outer_blocks).otherwise(outer_blocks + inner_blocks) - 1
    )
    return (
        salted_join(members, layouts, ["hub"], ["node"])
        .withColumn(
            "block",
            when(in_largest, outer_blocks + hash_to_block(inner_blocks)).otherwise(
                hash_to_block(outer_blocks)
            ),
        )
        .withColumn("met", explode(sequence(lit(0), last_paired_block)))
        .withColumns({"low": least("block", "met"), "high": greatest("block", "met")})
        .drop("main", "outer", "inner", "met")
        .repartition("hub", "low", "high")
        .sortWithinPartitions("hub", "low", "high", "block", "component")
    )


def _find_tile_starts(batch: pa.RecordBatch) -> np.ndarray:
    return find_run_starts(*(batch[name].to_numpy() for name in ("hub", "low", "high")))


def _iter_candidate_pairs(
    batch: pa.RecordBatch,
    tile_starts: np.ndarray,
    component: np.ndarray,
    similarity: SimilarityConfig,
) -> Iterator[np.ndarray]:
    """Yield chunks of the row pairs in these tiles that pass the filters, with their distances.

    Pairs within a ``component`` are skipped; the caller may merge components between chunks.
    """
    block, low, high, size, max_overlap = (
        batch[name].to_numpy() for name in ("block", "low", "high", "size", "room")
    )
    tile_lengths = np.diff(tile_starts, append=len(batch))
    tile_ids = get_ragged_indices(tile_lengths)[0]
    # Pair each row with the rows after its block or, in a single-block tile, after its component.
    run_starts = find_run_starts(tile_ids, np.where(low == high, component, block))
    run_lengths = np.diff(run_starts, append=len(batch))
    first_partner = np.repeat(run_starts + run_lengths, run_lengths)
    pair_counts = (tile_starts + tile_lengths)[tile_ids] - first_partner
    for chunk in slice_by_weight(pair_counts, MAX_BUFFER_VALUES):
        left, offsets = get_ragged_indices(pair_counts[chunk])
        left += chunk.start
        right = first_partner[left] + offsets
        is_eligible = similarity.allows(
            np.minimum(max_overlap[left], max_overlap[right]), size[left] + size[right]
        )
        is_eligible &= component[left] != component[right]
        left = left[is_eligible]
        right = right[is_eligible]
        distance = _compute_hamming_distances(batch["bitmap"], left, right)
        size_sums = size[left] + size[right]
        is_candidate = similarity.allows((size_sums - distance) // 2, size_sums)
        yield np.stack([left, right, distance])[:, is_candidate]


def _compute_hamming_distances(
    bitmaps: pa.ListArray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return each pair's bitmap Hamming distance, a lower bound on its symmetric difference size."""
    widths = get_list_lengths(bitmaps)
    distances = np.zeros(len(left), np.int64)
    pair_widths = np.minimum(widths[left], widths[right])
    for width in distinct(pair_widths):
        wide_rows = np.flatnonzero(widths >= width)
        fold_counts = widths[wide_rows] // width
        words = (
            bitmaps.take(wide_rows)
            .flatten()
            .to_numpy()
            .view(np.uint64)
            .reshape(-1, width)
        )
        folded = np.bitwise_xor.reduceat(words, np.cumsum(fold_counts) - fold_counts)
        folded_index = np.cumsum(widths >= width) - 1
        pair_indices = np.flatnonzero(pair_widths == width)
        for chunk in slice_by_weight(pair_widths[pair_indices], MAX_BUFFER_VALUES):
            diff_bits = (
                folded[folded_index[left[pair_indices[chunk]]]]
                ^ folded[folded_index[right[pair_indices[chunk]]]]
            )
            distances[pair_indices[chunk]] = np.bitwise_count(diff_bits).sum(axis=1)
    return distances


def _count_shared_values(
    sorted_lists: pa.ListArray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the intersection size of the sorted lists for each pair of rows."""
    lengths = get_list_lengths(sorted_lists)
    counts = np.zeros(len(left), np.int64)
    sorted_keys = (
        get_ragged_indices(lengths)[0] << 32 | sorted_lists.flatten().to_numpy()
    )
    for chunk in slice_by_weight(lengths[left], MAX_BUFFER_VALUES):
        pair_indices = get_ragged_indices(lengths[left[chunk]])[0]
        probe_keys = (
            right[chunk][pair_indices] << 32
            | sorted_lists.take(left[chunk]).flatten().to_numpy()
        )
        found = (
            sorted_keys[np.searchsorted(sorted_keys, probe_keys) % len(sorted_keys)]
            == probe_keys
        )
        counts[chunk] = np.bincount(
            pair_indices[found], minlength=chunk.stop - chunk.start
        )
    return counts


def _diff_from_majority(sets: pa.ListArray) -> pa.ListArray:
    """Encode each set as its symmetric difference from the values that most sets contain.

    The resulting lists are short and preserve the pairwise distances between the sets.
    """
    rows = get_ragged_indices(get_list_lengths(sets))[0]
    codes = sets.flatten().dictionary_encode().indices.to_numpy()
    is_majority_code = 2 * np.bincount(codes) > len(sets)
    majority_codes = np.flatnonzero(is_majority_code)
    in_majority = is_majority_code[codes]
    is_missing = np.ones((len(sets), len(majority_codes)), bool)
    is_missing[
        rows[in_majority], (np.cumsum(is_majority_code) - 1)[codes[in_majority]]
    ] = False
    missing_rows, missing_cols = is_missing.nonzero()
    diffs = np.sort(
        np.append(
            rows[~in_majority] << 32 | codes[~in_majority],
            missing_rows << 32 | majority_codes[missing_cols],
        )
    )
    return to_list_array(
        diffs & 0xFFFFFFFF, np.bincount(diffs >> 32, minlength=len(sets))
    )


def _union_components(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Relabel in place until the two rows of each pair have the same label."""
    while (labels[left] != labels[right]).any():
        parent = np.arange(len(labels))
        endpoints = np.stack([labels[left], labels[right]])
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while (parent != parent[parent]).any():
            parent = parent[parent]
        labels[:] = parent[labels]
