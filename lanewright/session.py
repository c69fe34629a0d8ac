"""Spark session configuration and concurrent execution of independent steps."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Performance and cleanup settings for large runs; results do not depend on them.
SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Optimize skewed joins even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the default INT96, this encoding lets readers prune row groups by timestamp.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A cycle repeats many small plans; cache their generated code and keep explain output short.
    "spark.sql.codegen.cache.maxEntries": "3000",
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# The streams never drop late data, so keep their state on disk in RocksDB rather than on the heap.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def build_session(
    app_name: str, conf_overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with ``SPARK_CONF``, applying ``conf_overrides`` on top."""
    conf = {**SPARK_CONF, **(conf_overrides or {})}
    return SparkSession.builder.appName(app_name).config(map=conf).getOrCreate()


def concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps in parallel threads to make use of otherwise idle cores.

    Results are returned in input order. Exceptions are raised only after all steps have finished.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
