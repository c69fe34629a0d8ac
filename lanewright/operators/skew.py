"""Joins for skewed data that do not rely on adaptive query execution to detect the skew."""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, pmod, sequence, xxhash64

from lanewright.operators import reuse
from lanewright.sources.tables import quoted

# A hot key holds more than 1 / MAX_HOT_KEYS of all rows, which caps the number of hot keys.
MAX_HOT_KEYS = 10_000

# Lower bound on the target number of rows per salt bucket.
SMALLEST_PART = 128


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "inner",
    counted: DataFrame | None = None,
    drop_copies: bool = False,
    rows_once: bool = False,
) -> DataFrame:
    """Join ``df`` to a ``lookup_df`` with one row per key, salting hot keys across many tasks.

    Rows are first counted per key. Each hot key is split into as many salt buckets as it needs,
    and its lookup row is replicated for each bucket. Only the hashes of hot keys are collected.

    Args:
        salt_cols: Columns of ``df`` that vary within a key, hashed to compute the salt.
        how: ``inner`` or ``left``.
        counted: The key columns of ``df`` and a ``count`` per key, if cheaper to obtain than by
            rescanning ``df``. Rare keys may be omitted.
        drop_copies: Deduplicate ``lookup_df`` on the join key, if it may contain duplicate rows.
        rows_once: Deduplicate the rows of ``df`` on ``key`` and ``salt_cols``, reusing the
            join's shuffle.
    """
    if counted is None:
        counted = df.select(*key, lit(1).alias("count"))
    total_rows = counted.agg(F.sum("count")).first()[0] or 0
    bucket_size = max(total_rows // MAX_HOT_KEYS + 1, SMALLEST_PART)
    key_counts = counted.groupBy(xxhash64(*key)).agg(F.sum("count").alias("count"))
    hot_hashes_by_bucket_count = defaultdict(list)
    for key_hash, count in key_counts.filter(col("count") > bucket_size).collect():
        hot_hashes_by_bucket_count[1 << (count // bucket_size).bit_length()].append(
            f"{key_hash}L"
        )
    join_keys = list(key)
    if hot_hashes_by_bucket_count:
        key_hash = f"xxhash64({', '.join(map(quoted, key))})"
        cases = (
            f"WHEN {key_hash} IN ({', '.join(hashes)}) THEN {n}"
            for n, hashes in hot_hashes_by_bucket_count.items()
        )
        num_buckets = expr(f"CASE {' '.join(cases)} ELSE 1 END")
        df = df.withColumn("_salt", pmod(F.hash(*salt_cols), num_buckets))
        lookup_df = lookup_df.withColumn(
            "_salt", explode(sequence(lit(0), num_buckets - 1))
        )
        join_keys.append("_salt")
    joined_df = df.join(
        lookup_df.dropDuplicates(join_keys) if drop_copies else lookup_df,
        join_keys,
        how,
    )
    return (
        joined_df.dropDuplicates([*join_keys, *salt_cols]) if rows_once else joined_df
    ).drop("_salt")


def lookup_join(
    df: DataFrame,
    lookup: reuse.CountedFrame,
    key: Sequence[str],
    salt_cols: Sequence[str],
) -> DataFrame:
    """Left join to ``lookup``, broadcasting it if small enough and otherwise using ``salted_join``."""
    lookup_df = reuse.prepare_lookup_table(lookup)
    if lookup.size <= reuse.BROADCAST_ROWS:
        return df.join(lookup_df, list(key), "left")
    return salted_join(df, lookup_df, key, salt_cols, "left")
