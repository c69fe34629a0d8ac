"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from lanewright.llm.corpus import TABLE_SCHEMAS

# Column names the operators use internally, added to test inputs to expose name collisions.
CLASHING_COLUMNS = (
    "key",
    "row",
    "size",
    "score",
    "count",
    "node",
    "place",
    "ids",
    "label",
    "_salt",
    "a.b",
)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    extra_columns = (
        lit("extra").alias(name) for name in CLASHING_COLUMNS if name not in df.columns
    )
    return df.select("*", *extra_columns)


def table(spark: SparkSession, name: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a corpus DataFrame with up to three partitions, padding short rows with nulls."""
    num_columns = len(TABLE_SCHEMAS[name].split(","))
    padded_rows = [(*row, *[None] * (num_columns - len(row))) for row in rows]
    return with_clashing_columns(
        spark.createDataFrame(padded_rows, TABLE_SCHEMAS[name]).coalesce(3)
    )


def generate_text(
    rng: random.Random, num_words: int, syllables: str = "ta ke mi so ru na be li do gu"
) -> str:
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def connect_duckdb(data_dir) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each corpus table."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection
