"""Exact per-group quantiles of integer values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when


def compute_cumulative_counts(
    df: DataFrame, key_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Count ``rows`` per key and value, with the running count ``up_to`` and the key's ``total``.

    Rows are pre-aggregated before the shuffle by key, so a task holds at most one row per distinct
    value of a key, however many input rows the key has.
    """
    key_window = Window.partitionBy(*key_cols)
    running_window = key_window.orderBy(value_col).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    counts = df.groupBy(*key_cols, value_col).agg(count("*").alias("rows"))
    return counts.withColumns(
        {
            "up_to": F.sum("rows").over(running_window),
            "total": F.sum("rows").over(key_window),
        }
    )


def nearest_rank_percentile(value_col: str, percent: int) -> Column:
    """Aggregate the output of ``compute_cumulative_counts`` to the nearest-rank percentile."""
    return F.min(when(col("up_to") * 100 >= col("total") * percent, col(value_col)))
