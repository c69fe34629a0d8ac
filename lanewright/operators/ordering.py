"""Row numbering and top-N or latest-record selection without a single-partition shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    lit,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    struct,
    xxhash64,
)

from lanewright.functions.documents import array_literal
from lanewright.operators.reuse import CountedFrame, checkpoint_eagerly

# Salt buckets per key, used when Spark's window group limit optimization does not apply.
NUM_SALT_BUCKETS = 256


def number_rows(
    frame: DataFrame, order: Sequence[Column | str], name: str
) -> CountedFrame:
    """Add consecutive row numbers starting at 1, sorted by ``order``, which must have no ties.

    Each range partition is sorted and numbered independently, then checkpointed so that a task
    retry cannot move a row. Only one summary row per partition is collected to compute the offsets.
    """
    partitioned = checkpoint_eagerly(
        frame.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns(
            {"_range": spark_partition_id(), "_row": monotonically_increasing_id()}
        )
    )
    partition_stats = sorted(
        partitioned.groupBy("_range").agg(count("*"), F.min("_row")).collect()
    )
    offsets = [0] * (partition_stats[-1]["_range"] + 1 if partition_stats else 1)
    total_rows = 0
    for partition_id, row_count, first_row_id in partition_stats:
        offsets[partition_id] = total_rows + 1 - first_row_id
        total_rows += row_count
    row_number = col("_row") + array_literal(offsets, "bigint")[col("_range")]
    return CountedFrame(
        partitioned.withColumn(name, row_number).drop("_range", "_row"), total_rows
    )


def top_n_per_key(
    frame: DataFrame,
    key_cols: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    name: str,
) -> DataFrame:
    """Return the first ``limit`` rows per key by ``order``, numbered from 1 in column ``name``.

    Up to the window group limit threshold, Spark applies the limit in each partition before the
    shuffle, so a hot key sends few rows to its final task. Above it, keys are salted and the limit
    is applied to each salt bucket first.
    """

    def take_top_n(df: DataFrame, *partition_cols: str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order)
        )
        return df.withColumn(name, row_number).filter(col(name) <= limit)

    if limit > int(
        frame.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        salted = frame.withColumn("_salt", pmod(xxhash64("*"), lit(NUM_SALT_BUCKETS)))
        frame = take_top_n(salted, *key_cols, "_salt").drop("_salt", name)
    return take_top_n(frame, *key_cols)


def latest_per_key(
    frame: DataFrame, key_cols: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the full row with the greatest ``order`` values."""
    return top_n_per_key(
        frame, key_cols, [desc(name) for name in order], 1, "_place"
    ).drop("_place")


def filter_newer_records(
    incoming: DataFrame,
    existing: DataFrame,
    key_cols: Sequence[str],
    order: Sequence[str],
    *keep_cols: str
) -> DataFrame:
    """Return the incoming records that have a new key or are newer by ``order`` than ``existing``.

    Args:
        keep_cols: Columns of the existing row to add to the record that supersedes it.
    """
    existing_versions = existing.select(
        *key_cols, *keep_cols, struct(*order).alias("_known")
    )
    is_newer = col("_known").isNull() | (struct(*order) > col("_known"))
    return (
        incoming.join(existing_versions, list(key_cols), "left")
        .filter(is_newer)
        .drop("_known")
    )
