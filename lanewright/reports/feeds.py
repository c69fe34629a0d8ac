"""Data quality reports on load service responses: completeness, reconciliation and profiling."""

import json
from collections import Counter
from collections.abc import Iterator
from datetime import datetime

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    explode,
    lit,
    struct,
    when,
    zeroifnull,
)

from lanewright.operators.fetched import (
    validate_searched_loads,
    get_counted_search_loads,
    searches,
)
from lanewright.operators.loads import with_final_stop
from lanewright.operators.ordering import latest_per_key
from lanewright.operators.rejects import get_valid_records
from lanewright.operators.reuse import repartition_if_needed
from lanewright.operators.scoring import filter_to_roster
from lanewright.policy import STANDARD, Policy
from lanewright.sources.responses import (
    LOAD_ENDPOINTS,
    RESPONSE_ORDER,
    validate_responses,
    validate_endpoint_responses,
    parse_load_items,
)

# Load fields that scoring and dispatch depend on.
COMPARED_FIELDS = ("dispatcher_user_id", "status", "appointment", "arrival")

JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    float: "number",
    bool: "boolean",
    type(None): "null",
}


def find_missing_responses(
    reps: DataFrame, payloads: DataFrame, run_at: datetime, policy: Policy = STANDARD
) -> DataFrame:
    """Return the requests required by the scorecard that have no valid response."""
    join_keys = ["endpoint", "request_key"]
    search_loads = validate_searched_loads(
        searches(validate_endpoint_responses(payloads, "search")), run_at, policy
    )
    counted_loads = get_counted_search_loads(search_loads, policy)
    required_requests = (
        reps.select(lit("search"), "user_id")
        .union(
            filter_to_roster(counted_loads, reps).select(lit("callins"), "movement_id")
        )
        .toDF(*join_keys)
        .distinct()
    )
    attempt_stats = (
        validate_endpoint_responses(payloads, "search", "callins")
        .groupBy(*join_keys)
        .agg(
            bool_or(col("reason").isNull()).alias("answered"),
            F.count("*").alias("attempts"),
            F.max(struct(*RESPONSE_ORDER, "status_code")).alias("last"),
        )
    )
    return (
        required_requests.join(attempt_stats, join_keys, "left")
        .where("answered IS NOT TRUE")
        .select(
            *join_keys,
            zeroifnull("attempts").alias("attempts"),
            col("last.fetched_at").alias("last_fetched_at"),
            col("last.status_code").alias("last_status_code"),
        )
    )


def find_load_mismatches(loads: DataFrame, payloads: DataFrame) -> DataFrame:
    """Return one row per field where a load's latest fetched version differs from the load table.

    These mismatches explain why scores from responses can differ from scores from the table. A
    load that is absent from the table is reported once, as ``missing``.
    """

    def pack_compared_fields(df: DataFrame, alias: str, *extra_cols: str) -> DataFrame:
        return with_final_stop(df).select(
            "id", *extra_cols, struct(*COMPARED_FIELDS).alias(alias)
        )

    order_cols = (*RESPONSE_ORDER, "item_no")
    items = parse_load_items(
        get_valid_records(validate_endpoint_responses(payloads, *LOAD_ENDPOINTS))
    )
    fetched = latest_per_key(
        pack_compared_fields(items, "fetched", *order_cols), ["id"], order_cols
    )
    stored = pack_compared_fields(loads, "stored").dropDuplicates(["id"])
    mismatches = (
        when(~col("fetched")[field].eqNullSafe(col("stored")[field]), field)
        for field in COMPARED_FIELDS
    )
    findings = when(col("stored").isNull(), lit(["missing"])).otherwise(
        array(*mismatches)
    )
    return (
        fetched.join(stored, "id", "left")
        .select(
            col("id").alias("movement_id"),
            "response_id",
            explode(findings).alias("finding"),
        )
        .where("finding IS NOT NULL")
    )


def profile_payload_fields(payloads: DataFrame) -> DataFrame:
    """Count occurrences of each field path and JSON type in the items of valid responses.

    No built-in function traverses arbitrarily nested JSON, so the bodies are parsed in Python.
    Each Arrow batch is pre-aggregated to one row per field and type, and Spark sums the results.
    """

    def sanitize_path(path: str) -> str:
        """Replace unpaired surrogates, which JSON allows in keys, with U+FFFD."""
        if path.isascii():
            return path
        return path.encode("utf-16", "surrogatepass").decode("utf-16", "replace")

    def profile_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        decode = json.JSONDecoder(parse_int=float).decode
        for batch in batches:
            occurrence_counts, response_counts = Counter(), Counter()
            for endpoint, body in zip(batch["endpoint"], batch["body"], strict=True):
                parsed = decode(body) or []
                items = parsed if isinstance(parsed, list) else [parsed]
                fields = [field for item in items for field in item.items()]
                for path, value in fields:
                    if type(value) is dict:
                        fields += [
                            (f"{path}.{key}", child) for key, child in value.items()
                        ]
                    elif type(value) is list:
                        fields += [(f"{path}[]", child) for child in value]
                field_counts = Counter(
                    (endpoint, sanitize_path(path), JSON_TYPES[type(value)])
                    for path, value in fields
                )
                occurrence_counts.update(field_counts)
                response_counts.update(field_counts.keys())
            if occurrence_counts:
                yield pd.DataFrame(
                    (*key, count, response_counts[key])
                    for key, count in occurrence_counts.items()
                )

    bodies = get_valid_records(
        validate_responses(repartition_if_needed(payloads))
    ).select("endpoint", "body")
    batch_schema = "endpoint string, field_path string, json_type string, seen bigint, holders bigint"
    return (
        bodies.mapInPandas(profile_batches, batch_schema)
        .groupBy("endpoint", "field_path", "json_type")
        .agg(F.sum("seen").alias("occurrences"), F.sum("holders").alias("responses"))
    )
