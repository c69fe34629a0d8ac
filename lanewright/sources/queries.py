"""Standalone ``(spark, data_dir)`` queries for each reader and writer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode_outer

from lanewright.defaults import RUN_AT
from lanewright.operators.loads import validate_loads, is_delivered
from lanewright.operators.rejects import get_valid_records
from lanewright.operators.roster import PUT_ORDER, get_latest_puts, typed_roster
from lanewright.operators.scoring import COUNTERS
from lanewright.sources.commits import run_label
from lanewright.sources.responses import (
    LOAD_ENDPOINTS,
    parse_callin_items,
    validate_endpoint_responses,
    parse_load_items,
    explode_items,
)
from lanewright.sources.store import Store
from lanewright.sources.tables import Tables


def scan_reps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rep's scalar columns, with the flag and last-used time parsed to typed values."""
    return typed_roster(Tables(spark, data_dir).reps).drop("work_days", "movements")


def read_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per stop of each load in a valid response, or one row if it has no stops."""
    loads = parse_load_items(
        get_valid_records(
            validate_endpoint_responses(
                Tables(spark, data_dir).payloads, *LOAD_ENDPOINTS
            )
        )
    )
    load_cols = ("response_id", "item_no", "id", "dispatcher_user_id", "status")
    stops = loads.select(*load_cols, posexplode_outer("stops").alias("index", "stop"))
    return stops.select(*load_cols, (col("index") + 1).alias("stop_no"), "stop.*")


def read_callins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the call-ins from all valid responses, numbered by position in the response."""
    return parse_callin_items(
        get_valid_records(
            validate_endpoint_responses(Tables(spark, data_dir).payloads, "callins")
        )
    )


def normalize_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten valid queue polls to one row per item, whether the body is null, object or array."""
    polls = get_valid_records(
        validate_endpoint_responses(Tables(spark, data_dir).payloads, "queue")
    )
    items = explode_items(polls, col("item_ids"))
    return items.select("response_id", "item_no", col("item").alias("movement_id"))


def upsert_reps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert only the latest roster puts into a new store and return the resulting roster."""
    store = Store.fresh(spark, data_dir)
    updates = get_latest_puts(store.inputs.roster_puts).drop(*PUT_ORDER)
    store.roster.upsert(updates, run_label("puts", RUN_AT))
    return store.roster.read().select(
        "user_id", "email", "in_office", "qualified", *COUNTERS
    )


def split_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivered load with the reason scoring rejects it, or null if it is valid."""
    validated = validate_loads(Tables(spark, data_dir).movements.filter(is_delivered()))
    return validated.select("id", "reason").distinct()
