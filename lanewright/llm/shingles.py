"""Word shingle sets as 64-bit hashes, with prefix and bitmap filters for a similarity join."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from lanewright.llm.batches import (
    Batches,
    to_list_array,
    distinct,
    releasing_memory,
    sum_partition_arrays,
    chunk_text_batches,
)
from lanewright.llm.steps import step_settings

# Log2 of the number of counters in the sketch that estimates shingle document frequencies.
SKETCH_BITS = 21

# Expected number of other documents containing a shingle when the sketch shows none.
UNSEEN_DOC_FREQUENCY = 0.05

# Verifying a pair costs about as much as one prefix row per this many shingles in a document.
SHINGLES_PER_ROW = 8


@dataclass(frozen=True)
class SimilarityConfig:
    """Link texts whose ``words``-word shingles have at least ``percent``% Jaccard similarity.

    Attributes:
        most_matches: Maximum number of shared prefix shingles that a document may require of a
            candidate. Affects performance only, never the result.
    """

    words: int = 5
    percent: int = 80
    most_matches: int = 6

    def __post_init__(self) -> None:
        if self.words < 1 or self.most_matches < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "words and most_matches must be positive, and percent 1 to 100"
            )

    def allows(self, overlap, total_size):
        """Return whether two sets with this overlap and combined size meet the threshold."""
        return (100 + self.percent) * overlap >= self.percent * total_size


def compute_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer than ``width`` words
    yields a single shingle of all its words; a text with no words yields none.
    """
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    is_non_empty = pc.not_equal(tokens.flatten(), "")
    words = tokens.flatten().filter(is_non_empty).cast(pa.binary()).dictionary_encode()
    row_indices = pc.list_parent_indices(tokens).filter(is_non_empty).to_numpy()
    vocab_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.dictionary.to_numpy(False)), np.uint64
    )
    word_hashes = vocab_hashes[words.indices.to_numpy()]
    shingles = word_hashes.copy()
    for offset in range(1, width):
        partial_hashes = shingles[:-offset]
        extended_hashes = (partial_hashes ^ (partial_hashes >> 29)) * np.uint64(
            0xBF58476D1CE4E5B9
        ) + word_hashes[offset:]
        np.copyto(
            partial_hashes,
            extended_hashes,
            where=row_indices[:-offset] == row_indices[offset:],
        )
    lengths = np.bincount(row_indices, minlength=len(texts))
    starts = np.cumsum(lengths) - lengths
    stops = starts + np.minimum(lengths, np.maximum(lengths - width + 1, 1))
    shingles = shingles.view(np.int64)
    return [
        distinct(shingles[start:stop])
        for start, stop in zip(starts, stops, strict=True)
    ]


def _get_sketch_buckets(shingles: np.ndarray) -> np.ndarray:
    return shingles & ((1 << SKETCH_BITS) - 1)


def build_frequency_sketch(docs_df: DataFrame, width: int) -> np.ndarray:
    """Count the shingles of all documents in a fixed number of hash buckets."""

    def count_shingles(batches: Batches) -> np.ndarray:
        counts = np.zeros(1 << SKETCH_BITS)
        for chunk in chunk_text_batches(batches):
            np.add.at(
                counts,
                _get_sketch_buckets(
                    np.concatenate(compute_shingle_sets(chunk["text"], width))
                ),
                1.0,
            )
        return counts

    with step_settings(docs_df.sparkSession):
        return sum_partition_arrays(
            docs_df.select("text"), count_shingles, (1 << SKETCH_BITS,)
        ).astype(np.float32)


def choose_required_matches(
    doc_frequencies: np.ndarray, size: int, shortest: int
) -> int:
    """Choose the number of required prefix matches that minimizes the estimated join cost.

    Each match beyond the first extends the prefix by one shingle, which costs a row for that
    shingle and one for every other document containing it. In return, a candidate must collide on
    ``m`` shingles, so at most one in ``m`` collisions leads to a verification.

    Args:
        doc_frequencies: Estimated number of other documents containing each shingle of the longest
            prefix, rarest first.
        shortest: Prefix length when only one match is required.
    """
    collisions = np.cumsum(doc_frequencies + UNSEEN_DOC_FREQUENCY)[shortest - 1 :]
    matches = np.arange(1, len(collisions) + 1)
    cost = matches + collisions + (1 + size / SHINGLES_PER_ROW) * collisions / matches
    return int(cost.argmin()) + 1


def build_parity_bitmap(shingles: np.ndarray, config: SimilarityConfig) -> np.ndarray:
    """Build a bitmap in which each shingle toggles the bit it hashes to.

    The Hamming distance of two bitmaps is a lower bound on the size of the sets' symmetric
    difference. Small sets get at least two bits per shingle, and large sets four bits per shingle
    by which a similar set may differ. Widths are powers of two, so a wider bitmap can be folded
    onto a narrower one.
    """
    max_difference = len(shingles) * (100 - config.percent) // config.percent
    num_bits = (
        1 << max(min(2 * len(shingles), 1023), 4 * max_difference, 63).bit_length()
    )
    flip_counts = np.bincount(
        (shingles >> 24) & (num_bits - 1), minlength=num_bits
    ).astype(np.uint8)
    return np.packbits(flip_counts & 1).view(np.int64)


def build_shingle_profiles(docs_df: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Replace ``text`` with columns that summarize its shingle set.

    These are the set's ``size``, a ``fingerprint`` (null if empty), a ``prefix`` of its rarest
    shingles, the number of prefix ``matches`` required, and its ``bitmap``. The join is exact under
    any global shingle ordering, so sketch errors only affect performance.
    """
    sketch = build_frequency_sketch(docs_df, config.words)
    noise_floor = max(float(np.median(sketch)), 1.0)
    broadcast_sketch = docs_df.sparkSession.sparkContext.broadcast(sketch)

    def select_prefix(shingles: np.ndarray) -> tuple[np.ndarray, int]:
        if not len(shingles):
            return shingles, 0
        min_prefix_length = len(shingles) * (100 - config.percent) // 100 + 1
        counts = broadcast_sketch.value[_get_sketch_buckets(shingles)]
        # A positive float's bit pattern sorts like its value; the index breaks ties in hash order.
        sort_keys = counts.view(np.int32).astype(np.int64) << 32 | np.arange(
            len(counts)
        )
        order = (
            np.sort(sort_keys)[: min_prefix_length + config.most_matches - 1]
            & 0xFFFFFFFF
        )
        matches = choose_required_matches(
            np.maximum(counts[order] - noise_floor, 0), len(counts), min_prefix_length
        )
        return shingles[order[: min_prefix_length + matches - 1]], matches

    @releasing_memory
    def compute_profiles(batches: Batches) -> Batches:
        for chunk in chunk_text_batches(batches):
            shingle_sets = compute_shingle_sets(chunk["text"], config.words)
            prefixes, matches = zip(*map(select_prefix, shingle_sets), strict=True)
            bitmaps = [
                build_parity_bitmap(shingles, config) for shingles in shingle_sets
            ]
            fingerprints = [
                xxhash.xxh3_128_digest(shingles) if len(shingles) else None
                for shingles in shingle_sets
            ]
            columns = {
                name: chunk[name] for name in chunk.column_names if name != "text"
            } | {
                "size": pa.array(map(len, shingle_sets), pa.int64()),
                "fingerprint": pa.array(fingerprints, pa.binary()),
                "matches": pa.array(matches, pa.int32()),
                "prefix": to_list_array(np.concatenate(prefixes), map(len, prefixes)),
                "bitmap": to_list_array(np.concatenate(bitmaps), map(len, bitmaps)),
            }
            yield pa.record_batch(columns)

    return docs_df.mapInArrow(
        compute_profiles,
        f"{docs_df.drop('text').schema.toDDL()}, size bigint, fingerprint binary, matches int,"
        " prefix array<bigint>, bitmap array<bigint>",
    )
