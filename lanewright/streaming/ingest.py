"""Parse raw responses as they arrive."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import StreamingQuery

from lanewright.functions.times import EPOCH, TimeGrid
from lanewright.operators.rejects import get_valid_records
from lanewright.session import concurrently
from lanewright.sources.commits import AppendOnlyTable
from lanewright.sources.responses import (
    LOAD_ENDPOINTS,
    parse_callin_items,
    validate_responses,
    parse_load_items,
    get_rejected_responses,
)
from lanewright.sources.store import Store
from lanewright.streaming.feeds import MicroBatch, start_job

HEALTH_WINDOWS = TimeGrid(EPOCH, timedelta(minutes=5))

# Metrics aggregated per endpoint and window from the validated responses.
HEALTH_COUNTS = {
    "responses": "count(*)",
    "http_failures": "count_if(reason = 'http_status')",
    "bad_bodies": "count_if(reason = 'bad_json')",
    "empty_responses": "count_if(array_size(item_ids) = 0)",
    "item_count": "zeroifnull(sum(array_size(item_ids)))",
}


def _health_log(store: Store) -> AppendOnlyTable:
    counts_ddl = ", ".join(f"{name} bigint" for name in HEALTH_COUNTS)
    return store.log(
        "feed_health", schema=f"endpoint string, window_start timestamp, {counts_ddl}"
    )


def start_ingest(
    store: Store, payloads: DataFrame, interval: timedelta | None = None
) -> StreamingQuery:
    """Append parsed response items to ``decoded_loads`` and ``decoded_callins``.

    Failed responses and loads without an id go to the rejects table. Each batch also appends its
    partial counts for ``feed_health``, so late responses need no streaming state.
    """

    def process_batch(batch: MicroBatch) -> None:
        valid_df = get_valid_records(batch.rows)
        endpoint = col("endpoint")
        loads = parse_load_items(valid_df.filter(endpoint.isin(*LOAD_ENDPOINTS))).drop(
            "status_code"
        )
        callins = parse_callin_items(valid_df.filter(endpoint == "callins"))
        window = HEALTH_WINDOWS.time(HEALTH_WINDOWS.floor("fetched_at")).alias(
            "window_start"
        )
        health_counts = batch.rows.groupBy(endpoint, window).agg(
            *(expr(agg_expr).alias(name) for name, agg_expr in HEALTH_COUNTS.items())
        )
        concurrently(
            store.spark,
            partial(store.log("decoded_loads").append, loads, batch.label),
            partial(store.log("decoded_callins").append, callins, batch.label),
            partial(
                store.rejects.upsert, get_rejected_responses(batch.rows), batch.label
            ),
            partial(_health_log(store).append, health_counts, batch.label),
        )

    return start_job(
        store, "ingest", validate_responses(payloads), process_batch, interval
    )


def feed_health(store: Store) -> DataFrame:
    """Sum all batches' response, failure and item counts per endpoint and five-minute window."""
    by_window = _health_log(store).read().groupBy("endpoint", "window_start")
    return by_window.agg(*(F.sum(name).alias(name) for name in HEALTH_COUNTS))
