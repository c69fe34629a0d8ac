"""Caching, checkpointing and broadcast helpers for safely reusing intermediate results."""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct

from lanewright.sources.folders import new_folder_path, get_shared_folder

# Broadcast threshold: this many rows of ids and numbers take a few tens of megabytes.
BROADCAST_ROWS = 500_000

# A table with at most this many files may be read with only one task per file.
FEW_FILES = 3


def evaluated_once(frame: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that downstream filters do not re-evaluate them.

    Spark inlines a projected expression into every predicate that references it. It cannot inline
    generator output, so the columns are produced by a single-row generator.
    """
    fields = [column.alias(name) for name, column in columns.items()]
    return frame.select("*", inline(array(struct(*fields))))


def repartition_if_needed(frame: DataFrame) -> DataFrame:
    """Repartition an input with few files across all cores before expensive per-row work.

    A table with many files is already read in parallel and is returned unchanged.
    """
    if not 0 < len(frame.inputFiles()) <= FEW_FILES:
        return frame
    return frame.repartition(frame.sparkSession.sparkContext.defaultParallelism)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame within the context. Blocks lost with an executor are recomputed."""
    try:
        yield frame.persist()
    finally:
        frame.unpersist()


def checkpoint_eagerly(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared folder."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


def written_out(frame: DataFrame) -> DataFrame:
    """Materialize a DataFrame as Parquet so that Spark plans joins from its actual size.

    Use this instead of ``checkpoint_eagerly`` in loops: a checkpoint inherits size estimates,
    which are multiplied by every self-join.
    """
    spark = frame.sparkSession
    path = new_folder_path(spark, "step")
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


class CountedFrame(NamedTuple):
    """A DataFrame and its row count."""

    rows: DataFrame
    size: int


def sized(frame: DataFrame) -> CountedFrame:
    """Checkpoint a DataFrame and count its rows."""
    checkpointed_df = checkpoint_eagerly(frame)
    return CountedFrame(checkpointed_df, checkpointed_df.count())


def select_keys(frame: DataFrame, *key: Column | str) -> CountedFrame:
    """Return the key columns and row count of a stored or cached (cheap to count) DataFrame."""
    return CountedFrame(frame.select(*key), frame.count())


def prepare_lookup_table(lookup: CountedFrame) -> DataFrame:
    """Add a join hint to a narrow table with unique keys, for joining to possibly skewed data.

    A small table is broadcast. A large one is read directly from its checkpoint, so both sides of
    the join are plain shuffles whose skewed partitions adaptive query execution (AQE) can split.
    AQE cannot do that for a side that is aggregated in the same stage as the join.

    The row count determines the hint in both cases. Without a hint, Spark relies on compressed
    file size, which makes millions of similar ids look small enough to broadcast.
    """
    return lookup.rows.hint("broadcast" if lookup.size <= BROADCAST_ROWS else "merge")


def filter_by_keys(frame: DataFrame, keys: CountedFrame) -> DataFrame:
    """Return the rows matching ``keys``. A small key set is broadcast to avoid a shuffle."""
    return frame.join(prepare_lookup_table(keys), keys.rows.columns, "left_semi")
