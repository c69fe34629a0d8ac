"""Helpers for quarantining invalid records.

Validation adds a ``reason`` column, which is null for valid records. ``get_valid_records`` and
``build_rejects`` then split the input so that each record appears in exactly one output.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct, to_json

from lanewright.functions.documents import LOSSLESS_JSON_OPTIONS
from lanewright.sources.tables import quoted


def is_accepted() -> Column:
    """Return whether ``status_code`` is 2xx; false for a request with no response."""
    status_code = col("status_code")
    return status_code.isNotNull() & status_code.between(200, 299)


def get_valid_records(validated_df: DataFrame) -> DataFrame:
    """Return the records that passed validation."""
    return validated_df.filter("reason IS NULL").drop("reason")


def build_rejects(
    validated_df: DataFrame, source_table: str, record_key: Column
) -> DataFrame:
    """Return one row per distinct invalid record, with the raw record serialized as JSON."""
    record_cols = [quoted(name) for name in validated_df.columns if name != "reason"]
    return (
        validated_df.filter("reason IS NOT NULL")
        .select(
            lit(source_table).alias("source_table"),
            record_key.cast("string").alias("record_key"),
            "reason",
            to_json(struct(*record_cols), LOSSLESS_JSON_OPTIONS).alias("record"),
        )
        .distinct()
    )
