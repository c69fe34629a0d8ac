"""Validation and parsing of raw responses from the load service.

A response is *valid* if it has a success status and its body is JSON ``null``, a single object or
an array of objects. These contain 0, 1 or n *items*, numbered from 1. Validation only does a
shallow parse of the body, so only the responses that are used incur the cost of a full parse.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    concat_ws,
    count_distinct,
    exists,
    isnull,
    lit,
    max_by,
    posexplode,
    struct,
    when,
)

from lanewright.functions.documents import (
    parse_json_items,
    item_ids,
    extract_raw_json_items,
    variant_to_number,
)
from lanewright.functions.times import parse_compact_time
from lanewright.operators.ordering import latest_per_key, top_n_per_key
from lanewright.operators.rejects import is_accepted, get_valid_records, build_rejects
from lanewright.operators.reuse import evaluated_once, repartition_if_needed
from lanewright.sources.schemas import CALLIN_ITEM_SCHEMA, LOAD_SCHEMA

# Endpoints that return loads: a rep's deliveries, a page of the queue and a single load.
LOAD_ENDPOINTS = ("search", "queue", "movement")

# Sort key that orders the responses to a request from oldest to latest.
RESPONSE_ORDER = ("fetched_at", "response_id")


def validate_responses(payloads: DataFrame) -> DataFrame:
    """Add a reject ``reason`` to invalid responses and ``item_ids`` to valid ones."""
    with_item_ids = evaluated_once(
        payloads, item_ids=when(is_accepted(), item_ids(col("body")))
    )
    reason = when(~is_accepted(), "http_status").when(
        col("item_ids").isNull(), "bad_json"
    )
    return with_item_ids.withColumn("reason", reason)


def validate_endpoint_responses(payloads: DataFrame, *endpoints: str) -> DataFrame:
    """Filter a stored response log to the given endpoints and apply ``validate_responses``."""
    return validate_responses(
        repartition_if_needed(payloads.filter(col("endpoint").isin(*endpoints)))
    )


def get_latest_valid_responses(validated: DataFrame, endpoint: str) -> DataFrame:
    """Return the latest valid response for each request, ignoring any later failures."""
    valid_responses = get_valid_records(validated.filter(col("endpoint") == endpoint))
    return latest_per_key(valid_responses, ["request_key"], RESPONSE_ORDER)


def explode_items(valid_responses: DataFrame, items: Column) -> DataFrame:
    """Explode ``items`` into ``item`` and a 1-based ``item_no``, dropping the response body."""
    exploded = valid_responses.select("*", posexplode(items).alias("item_no", "item"))
    return exploded.withColumn("item_no", col("item_no") + 1).drop("body", "item_ids")


def parse_load_items(valid_responses: DataFrame) -> DataFrame:
    """Parse items into the ``LOAD_SCHEMA`` columns, dropping items without an id."""
    items = explode_items(valid_responses, parse_json_items("body", LOAD_SCHEMA))
    return items.select("*", "item.*").drop("item").filter("id IS NOT NULL")


def parse_callin_items(valid_responses: DataFrame) -> DataFrame:
    """Parse each item as a call-in for the requested load, keeping its ``response_id``."""
    item = col("item")
    return explode_items(
        valid_responses, parse_json_items("body", CALLIN_ITEM_SCHEMA)
    ).select(
        col("request_key").alias("movement_id"),
        col("item_no").cast("bigint").alias("callin_seq"),
        variant_to_number(item["latitude"]).alias("latitude"),
        variant_to_number(item["longitude"]).alias("longitude"),
        parse_compact_time(item["called_at"]).alias("called_at"),
        item["channel"].alias("channel"),
        "response_id",
    )


def searched_loads(responses: DataFrame) -> DataFrame:
    """Parse loads from one valid response per ``user_id``, keeping the first of duplicate ids."""
    items = parse_load_items(responses)
    return top_n_per_key(items, ["user_id", "id"], ["item_no"], 1, "_copy").drop(
        "_copy"
    )


def get_polled_loads(validated: DataFrame) -> DataFrame:
    """Return one row per load that appears in a valid queue response.

    ``first_place`` sorts loads in the order the service returned them; ``status`` is the latest.
    """
    items = parse_load_items(get_valid_records(validated.filter("endpoint = 'queue'")))
    sort_key = struct(*RESPONSE_ORDER, "item_no")
    return items.groupBy(col("id").alias("movement_id")).agg(
        F.min(sort_key).alias("first_place"),
        F.max("fetched_at").alias("last_seen"),
        count_distinct("response_id").alias("sightings"),
        max_by("status", sort_key).alias("status"),
    )


def get_missing_id_rejects(
    valid_responses: DataFrame, source_table: str, body_key: Column
) -> DataFrame:
    """Build reject records for items without an id, keyed by ``body_key`` and item number."""
    with_missing_ids = valid_responses.filter(exists("item_ids", isnull))
    items = arrays_zip(
        col("item_ids").alias("id"), extract_raw_json_items(col("body")).alias("text")
    )
    return (
        explode_items(with_missing_ids.withColumn("_body_key", body_key), items)
        .filter("item.id IS NULL")
        .select(
            lit(source_table).alias("source_table"),
            concat_ws(":", "_body_key", "item_no").alias("record_key"),
            lit("missing_key").alias("reason"),
            col("item.text").alias("record"),
        )
    )


def get_rejected_responses(validated: DataFrame) -> DataFrame:
    """Build reject records for invalid responses and for loads without an id in valid ones."""
    response_rejects = build_rejects(
        validated.drop("item_ids"), "payloads", col("response_id")
    )
    load_responses = get_valid_records(
        validated.filter(col("endpoint").isin(*LOAD_ENDPOINTS))
    )
    return response_rejects.unionByName(
        get_missing_id_rejects(load_responses, "payloads", col("response_id"))
    )
