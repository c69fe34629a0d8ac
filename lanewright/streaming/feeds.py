"""Helpers to read tables as streams, start streaming jobs and replay stored tables through them."""

from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, floor, lit, rand, when
from pyspark.sql.streaming import StreamingQuery

from lanewright.functions.times import timestamp_literal
from lanewright.operators.reuse import CountedFrame, cached, filter_by_keys
from lanewright.session import STATE_STORE_CONF, concurrently
from lanewright.sources.folders import find, make_folder, move_folder, new_folder_path
from lanewright.sources.schemas import TABLE_SCHEMAS
from lanewright.sources.store import Store
from lanewright.sources.tables import Tables

# Maps a batch ID to the run time of that batch.
Clock = Callable[[int], datetime]

# The column that records when each table's rows arrived.
ARRIVAL_TIME_COLUMNS = {
    "callins": "received_at",
    "mail_log": "sent_at",
    "movement_updates": "updated_at",
    "movements": "booked_at",
    "payloads": "fetched_at",
    "reassignments": "changed_at",
    "toggles": "ts",
}

REPLAY_BATCHES = 3


class MicroBatch(NamedTuple):
    """The rows of one micro-batch and the commit label used for its writes."""

    rows: DataFrame
    size: int
    number: int
    label: str

    def narrow(self, df: DataFrame, *key_columns: str) -> DataFrame:
        """Filter a stored table to the keys in this batch, using ``filter_by_keys``."""
        return filter_by_keys(
            df, CountedFrame(self.rows.select(*key_columns), self.size)
        )


def wall_clock(_number: int) -> datetime:
    """Return the current UTC time. This is the ``Clock`` for live jobs."""
    return datetime.now(UTC)


def make_fixed_step_clock(start_time: datetime, step: timedelta) -> Clock:
    """Return a ``Clock`` for replays that advances by ``step`` with each batch."""
    return lambda batch_id: start_time + batch_id * step


def read_feed(spark: SparkSession, table: str, folder: str) -> DataFrame:
    """Stream the Parquet files that land under ``folder``, using the table's schema."""
    return spark.readStream.schema(TABLE_SCHEMAS[table]).parquet(
        folder, recursiveFileLookup=True
    )


def with_heartbeat(stream: DataFrame) -> DataFrame:
    """Force a batch on every trigger; Spark otherwise skips it when no source has new data."""
    heartbeat = stream.sparkSession.readStream.format("rate-micro-batch").option(
        "rowsPerBatch", 1
    )
    return stream.unionByName(
        heartbeat.load().filter("false").select(), allowMissingColumns=True
    )


def start_job(
    store: Store,
    name: str,
    stream: DataFrame,
    process_batch: Callable[[MicroBatch], object],
    interval: timedelta | None,
    mode: str = "append",
) -> StreamingQuery:
    """Call ``process_batch`` on each micro-batch, resuming from the job's checkpoint in the store.

    State is kept in RocksDB unless the session configures another state store provider.

    Args:
        interval: Trigger interval. ``None`` processes all available data and then stops.
    """

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as cached_df:
            # The count also forces Spark to commit the batch's state when all writes are skipped.
            process_batch(
                MicroBatch(cached_df, cached_df.count(), batch_id, f"{name}-{batch_id}")
            )

    for conf_key, default in STATE_STORE_CONF.items():
        store.spark.conf.set(conf_key, store.spark.conf.get(conf_key, default))
    if interval is None:
        writer = stream.writeStream.trigger(availableNow=True)
    else:
        writer = stream.writeStream.trigger(
            processingTime=f"{interval.total_seconds()} seconds"
        )
    checkpoint = store.path(f"checkpoints/{name}")
    return writer.foreachBatch(on_batch).start(
        outputMode=mode, checkpointLocation=checkpoint
    )


def replay_shuffled(
    inputs: Tables,
    tables: Sequence[str],
    start_query: Callable[..., StreamingQuery],
    num_batches: int = REPLAY_BATCHES,
) -> None:
    """Replay entire stored tables through a job, assigning their rows to batches at random.

    ``start_query`` receives one stream per table and must start the job without an interval. The
    job stops after each batch and restarts from its checkpoint for the next.
    """
    _replay(
        inputs,
        {table: floor(rand(0) * num_batches) for table in tables},
        num_batches,
        start_query,
    )


def replay_in_order(
    inputs: Tables,
    tables: Sequence[str],
    start_query: Callable[..., StreamingQuery],
    cuts: Sequence[datetime],
) -> None:
    """Like ``replay_shuffled``, but with one batch per arrival-time cutoff and one for the rest.

    Rows with a null arrival time go into the first batch.
    """

    def count_cutoffs_before(time_column: str) -> Column:
        return sum(
            when(col(time_column) > timestamp_literal(cutoff), 1).otherwise(0)
            for cutoff in cuts
        )

    batch_id_exprs = {
        table: count_cutoffs_before(ARRIVAL_TIME_COLUMNS[table]) for table in tables
    }
    _replay(inputs, batch_id_exprs, len(cuts) + 1, start_query)


def _replay(
    inputs: Tables,
    batch_id_exprs: dict[str, Column],
    num_batches: int,
    start_query: Callable[..., StreamingQuery],
) -> None:
    spark = inputs.spark
    folder = new_folder_path(spark, "replay")

    def stage_table(table: str) -> None:
        df = inputs.read(table).withColumn("batch", lit(batch_id_exprs[table]))
        df.write.parquet(f"{folder}/held/{table}", partitionBy="batch")
        make_folder(spark, f"{folder}/landed/{table}")

    concurrently(spark, *(partial(stage_table, table) for table in batch_id_exprs))
    streams = [
        read_feed(spark, table, f"{folder}/landed/{table}") for table in batch_id_exprs
    ]
    for batch_id in range(num_batches):
        for partition in find(spark, f"{folder}/held", f"*/batch={batch_id}"):
            move_folder(
                spark, f"{folder}/held/{partition}", f"{folder}/landed/{partition}"
            )
        start_query(*streams).awaitTermination()
