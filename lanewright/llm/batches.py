"""Arrow and NumPy helpers for processing partitions in bounded memory."""

from collections.abc import Callable, Iterable, Iterator
from functools import wraps

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Batches = Iterator[pa.RecordBatch]

# Intermediate arrays are dozens of times larger than their text, so process texts in chunks.
CHUNK_BYTES = 1 << 20
CHUNK_ROWS = 4096

# Number of stripes a long vector is split into. Each stripe is summed by a single task.
NUM_STRIPES = 256


def release_memory() -> None:
    """Release unused memory to the OS from Arrow's pool and from the C heap, which NumPy uses."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def releasing_memory(
    task: Callable[[Iterator], Iterator],
) -> Callable[[Iterator], Iterator]:
    """Decorate a partition function to release unused memory when it finishes.

    Spark reuses Python workers across tasks in rotation. After a stage that chains two Python
    functions there are two workers per core, and each idle one would retain its peak memory.
    """

    @wraps(task)
    def wrapper(batches: Iterator) -> Iterator:
        yield from task(batches)
        release_memory()

    return wrapper


def slice_by_weight(weights: np.ndarray, most: int) -> Iterator[slice]:
    """Return consecutive slices, each weighing less than ``most`` plus its first item's weight."""
    starts = find_run_starts(np.cumsum(weights, dtype=np.int64) // most).tolist()
    return map(slice, starts, [*starts[1:], len(weights)])


def slice_by_text_size(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[slice]:
    """Return slices of whole texts with about ``size`` bytes and at most ``CHUNK_ROWS`` rows."""
    byte_lengths = pc.binary_length(texts).fill_null(0).to_numpy()
    return slice_by_weight(np.maximum(byte_lengths, size // CHUNK_ROWS), size)


def chunk_text_batches(batches: Batches, size: int = CHUNK_BYTES) -> Batches:
    """Split batches into chunks by applying ``slice_by_text_size`` to their ``text`` column."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_text_size(batch["text"], size)
    )


def rebatch_by_group(
    batches: Batches,
    find_group_starts: Callable[[pa.RecordBatch], np.ndarray],
    target_rows: int,
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch to about ``target_rows`` rows without splitting any group of adjacent rows.

    Yields each new batch with the start offsets of its groups, computed by ``find_group_starts``.
    """
    buffered = []
    num_rows = 0
    flush_threshold = target_rows
    for batch in batches:
        buffered.append(batch)
        num_rows += len(batch)
        if num_rows >= flush_threshold:
            combined = pa.concat_batches(buffered)
            starts = find_group_starts(combined)
            if len(starts) > 1:
                yield combined[: starts[-1]], starts[:-1]
            buffered = [combined[starts[-1] :]]
            num_rows = len(buffered[0])
            flush_threshold = max(target_rows, 2 * num_rows)
    if num_rows:
        combined = pa.concat_batches(buffered)
        yield combined, find_group_starts(combined)


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the indices of the first row and of each row that differs from the previous one."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for values in columns:
        changed[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(changed)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. For integers, this is much faster than ``np.unique``."""
    sorted_values = np.sort(values)
    return sorted_values[find_run_starts(sorted_values)]


def get_ragged_indices(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's list index and offset in that list, for flattened lists of ``lengths``."""
    list_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        list_indices,
        np.arange(len(list_indices)) - (np.cumsum(lengths) - lengths)[list_indices],
    )


def get_positions_in_runs(values: np.ndarray) -> np.ndarray:
    """Return each item's zero-based position within its run of consecutive equal values."""
    return get_ragged_indices(np.diff(find_run_starts(values), append=len(values)))[1]


def get_list_lengths(lists: pa.Array) -> np.ndarray:
    """Return the length of each list, or 0 for null."""
    return pc.list_value_length(lists).fill_null(0).to_numpy().astype(np.int64)


def to_list_array(
    values: np.ndarray | pa.Array, lengths: Iterable[int]
) -> pa.ListArray:
    """Split flat values into consecutive lists of the given lengths."""
    end_offsets = np.cumsum(
        lengths if isinstance(lengths, np.ndarray) else list(lengths), dtype=np.int64
    )
    return pa.ListArray.from_arrays(
        pa.array(np.append(0, end_offsets), pa.int32()), values
    )


def flat_map_rows(
    df: DataFrame, function: Callable[[dict], Iterable[dict]], schema: str
) -> DataFrame:
    """Flat-map ``function`` over the rows of a DataFrame, transferring data in Arrow batches."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def map_partition(batches: Batches) -> Batches:
        for batch in batches:
            output_rows = []
            for start in range(0, len(batch), 256):
                for row in batch[start : start + 256].to_pylist():
                    for result in function(row):
                        output_rows.append(result)
                        if len(output_rows) == 256:
                            yield pa.RecordBatch.from_pylist(output_rows, arrow_schema)
                            output_rows = []
            yield pa.RecordBatch.from_pylist(output_rows, arrow_schema)

    return df.mapInArrow(map_partition, spark_schema)


def sum_partition_arrays(
    df: DataFrame,
    aggregate_partition: Callable[[Batches], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum the arrays of a fixed ``shape`` that ``aggregate_partition`` computes per partition.

    The arrays are shuffled as compressed stripes and summed on the executors, so the driver
    collects only one array's worth of data regardless of the number of partitions.
    """
    length = int(np.prod(shape))
    stripe_width = -(-length // NUM_STRIPES)

    def compress_stripes(sums: dict[int, np.ndarray]) -> pa.RecordBatch:
        blobs = [
            pa.compress(values.tobytes(), "zstd", asbytes=True)
            for values in sums.values()
        ]
        columns = [pa.array(list(sums), pa.int32()), pa.array(blobs, pa.binary())]
        return pa.record_batch(columns, ["stripe", "sums"])

    def decompress_stripe(blob: bytes) -> np.ndarray:
        return np.frombuffer(pa.decompress(blob, 8 * stripe_width, "zstd"))

    @releasing_memory
    def compute_partial_sums(batches: Batches) -> Batches:
        stripes = np.zeros((NUM_STRIPES, stripe_width))
        stripes.ravel()[:length] = aggregate_partition(batches).ravel()
        yield compress_stripes(
            {stripe: values for stripe, values in enumerate(stripes) if values.any()}
        )

    @releasing_memory
    def merge_partial_sums(batches: Batches) -> Batches:
        sums = {}
        for batch in batches:
            for row in batch.to_pylist():
                sums[row["stripe"]] = sums.get(row["stripe"], 0) + decompress_stripe(
                    row["sums"]
                )
        yield compress_stripes(sums)

    schema = "stripe int, sums binary"
    total = np.zeros((NUM_STRIPES, stripe_width))
    sums_df = (
        df.mapInArrow(compute_partial_sums, schema)
        .repartition("stripe")
        .mapInArrow(merge_partial_sums, schema)
    )
    for stripe, blob in sums_df.collect():
        total[stripe] = decompress_stripe(blob)
    return total.ravel()[:length].reshape(shape)
