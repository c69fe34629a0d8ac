"""Corpus table schemas, and helpers for joining document selections back to the source rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_repeat,
    col,
    crc32,
    explode,
    lit,
    struct,
    when,
    xxhash64,
)

from lanewright.operators.ordering import top_n_per_key
from lanewright.operators.reuse import repartition_if_needed
from lanewright.sources.tables import conform_to_schema

TABLE_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<double>",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``NAME.parquet`` with its declared and extra columns, partitioned to use all cores."""
    return repartition_if_needed(
        conform_to_schema(
            spark.read.parquet(f"{folder}/{name}.parquet"), TABLE_SCHEMAS[name]
        )
    )


def is_in_fold(num_folds: int, fold: int) -> Column:
    """Return whether the CRC32 of ``doc_id`` assigns a row to ``fold``; null ids match no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def text_hash() -> Column:
    """Hash ``text`` to distinguish rows with the same or a null ``doc_id`` without keeping it.

    The column is nullable, as it will be once stored. Joining on keys that differ in nullability
    casts one of them, which triggers a shuffle.
    """
    return when(col("text").isNotNull(), xxhash64("text")).alias("text_hash")


def select_rows(
    docs: DataFrame, selection: DataFrame, copies: Column | None = None
) -> DataFrame:
    """Return the full rows of ``docs`` that match ``selection`` on ``doc_id`` and ``text_hash``.

    Rows with the same id and text are deduplicated to one document. It is returned once, or
    ``copies`` times, where ``copies`` is an aggregate over its rows in ``selection``. Columns may
    have any names.
    """
    copies_by_key = selection.groupBy(struct("doc_id", "text_hash").alias("key")).agg(
        (lit(1) if copies is None else copies).cast("int").alias("copies")
    )
    rows = docs.select(
        struct("doc_id", text_hash()).alias("key"), struct("*").alias("row")
    )
    other_columns = col("row").dropFields("text").cast("string")
    deduplicated = top_n_per_key(rows, ["key"], [other_columns], 1, "place")
    repeats = explode(array_repeat(lit(0), "copies"))
    return (
        deduplicated.join(copies_by_key, "key").select("row", repeats).select("row.*")
    )
