"""Running aggregates per key, for keys too large for a single task.

A window partitioned by key sorts all of a key's rows in one task. This module range-partitions
the data into equal-sized partitions instead, so a hot key spans many of them regardless of time
skew. Windows run within each partition, and for keys that are split, one summary row per key and
partition carries the aggregate across partition boundaries.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    col,
    desc,
    greatest,
    least,
    spark_partition_id,
    struct,
    zeroifnull,
)

from lanewright.operators.reuse import checkpoint_eagerly


@dataclass(frozen=True, eq=False)
class RunningAggregate:
    """An aggregate over the rows with the same key that strictly precede or follow each row."""

    value: Column
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]
    ahead: bool = False


def sum_before(value: Column) -> RunningAggregate:
    """Sum the preceding rows, with 0 for the first. Summing ones gives a zero-based row number."""
    return RunningAggregate(
        value, F.sum, lambda local, carry: zeroifnull(local) + zeroifnull(carry)
    )


def max_before(value: Column) -> RunningAggregate:
    """Take the max of preceding rows; acts as ``lag`` for a struct starting with the sort key."""
    return RunningAggregate(value, F.max, greatest)


def min_after(value: Column) -> RunningAggregate:
    """Take the min of following rows; acts as ``lead`` for a value increasing in sort order."""
    return RunningAggregate(value, F.min, least, ahead=True)


def with_running_aggregates(
    df: DataFrame, key: str, order: Sequence[str], **aggregates: RunningAggregate
) -> DataFrame:
    """Add one column per running aggregate. Null values are ignored.

    Both broadcasts hold at most two rows per partition, since only a partition's first and last
    keys can span a boundary.

    Args:
        key: Non-null grouping column; the aggregates reset for each key.
        order: Columns that sort the rows within a key, ascending.
    """
    partitioned_df = df.repartitionByRange(key, *order).withColumn(
        "_range", spark_partition_id()
    )
    checkpointed_df = checkpoint_eagerly(partitioned_df)
    segment_key = [key, "_range"]
    first_keys = (
        checkpointed_df.groupBy("_range").agg(F.min(key).alias(key)).select(key)
    )
    summaries = (
        checkpointed_df.join(broadcast(first_keys), key, "left_semi")
        .groupBy(*segment_key)
        .agg(
            *(
                spec.aggregate(spec.value).alias(name)
                for name, spec in aggregates.items()
            )
        )
    )
    carry_cols = (
        spec.aggregate(name)
        .over(_exclusive_window([key], ["_range"], spec.ahead))
        .alias(name)
        for name, spec in aggregates.items()
    )
    carry_df = summaries.select(*segment_key, struct(*carry_cols).alias("_far"))
    combined_cols = {
        name: spec.combine(
            spec.aggregate(spec.value).over(
                _exclusive_window(segment_key, order, spec.ahead)
            ),
            col("_far")[name],
        )
        for name, spec in aggregates.items()
    }
    joined_df = checkpointed_df.join(broadcast(carry_df), segment_key, "left")
    return joined_df.withColumns(combined_cols).select(*df.columns, *aggregates)


def _exclusive_window(
    key: Sequence[str], order: Sequence[str], look_ahead: bool
) -> WindowSpec:
    """Build a window over all preceding rows, or all following rows if ``look_ahead`` is set.

    Looking ahead reverses the sort order, since Spark rescans a shrinking frame for every row.
    """
    direction = desc if look_ahead else asc
    window = Window.partitionBy(*key).orderBy(*map(direction, order))
    return window.rowsBetween(Window.unboundedPreceding, -1)
