"""Materialize a long job's intermediate results in the shared folder to survive executor loss."""

import hashlib
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from lanewright.operators.reuse import written_out
from lanewright.sources.folders import find, make_folder

STEP_SPARK_CONF = {
    # A step's shuffle files are not needed once its table is written, so delete them immediately.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    "spark.sql.parquet.compression.codec": "zstd",
}


@contextmanager
def step_settings(spark: SparkSession) -> Iterator[None]:
    """Apply ``STEP_SPARK_CONF`` to the jobs that run inside the block."""
    original_conf = {name: spark.conf.get(name) for name in STEP_SPARK_CONF}
    changed_keys = [
        name for name, value in STEP_SPARK_CONF.items() if original_conf[name] != value
    ]
    try:
        for name in changed_keys:
            spark.conf.set(name, STEP_SPARK_CONF[name])
        yield
    finally:
        for name in changed_keys:
            spark.conf.set(name, original_conf[name])


def materialize_as_table(df: DataFrame) -> DataFrame:
    """Eagerly write ``df`` to a table and return a DataFrame that reads from it."""
    with step_settings(df.sparkSession):
        return written_out(df)


class BucketedTable:
    """A Parquet table bucketed and sorted by ``key``, so joins on that key do not shuffle it.

    The bucket count is stored in the path. A later session that opens the same folder reads it from
    there and ignores ``buckets``, which defaults to the session's number of shuffle partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        key: str,
        buckets: int | None = None,
    ) -> None:
        if existing := find(spark, folder, "buckets-*"):
            buckets = int(existing[0].removeprefix("buckets-"))
        self.spark, self.key = spark, key
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        path = f"{folder}/buckets-{self.buckets}"
        self.name = f"lanewright_{hashlib.sha256(path.encode()).hexdigest()[:32]}"
        make_folder(spark, path)
        escaped_path = path.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({schema}) USING parquet"
            f" CLUSTERED BY ({key}) SORTED BY ({key}) INTO {self.buckets} BUCKETS"
            f" LOCATION '{escaped_path}'"
        )

    def read(self) -> DataFrame:
        """Return all rows appended so far, including those written by other sessions."""
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name)

    def dealt(self, df: DataFrame) -> DataFrame:
        """Co-partition ``df`` with the table, for bucketed joins and one output file per bucket."""
        return df.repartition(self.buckets, self.key)

    def append(self, df: DataFrame) -> None:
        """Append ``df``, which must have the table's columns in the same order."""
        with step_settings(self.spark):
            df.write.insertInto(self.name)
