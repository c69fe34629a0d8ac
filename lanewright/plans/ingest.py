"""Jobs that ingest raw responses and landed files into tables, quarantining invalid records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, sha2, when

from lanewright.functions.documents import item_ids
from lanewright.functions.stops import get_arrival_time, final_stop, stop_count
from lanewright.operators.fetched import searches
from lanewright.operators.loads import is_delivered
from lanewright.operators.ordering import number_rows
from lanewright.operators.rejects import get_valid_records, build_rejects
from lanewright.operators.reuse import cached, evaluated_once
from lanewright.policy import STANDARD, Policy
from lanewright.session import concurrently
from lanewright.sources.responses import (
    parse_callin_items,
    validate_endpoint_responses,
    get_missing_id_rejects,
    get_latest_valid_responses,
    parse_load_items,
    get_polled_loads,
    get_rejected_responses,
    searched_loads,
)
from lanewright.sources.store import Store


def ingest_searches(store: Store, payloads: DataFrame, label: str) -> DataFrame:
    """Write and return the loads, with their stops, from each rep's latest valid search."""
    with cached(validate_endpoint_responses(payloads, "search")) as validated:
        loads = searched_loads(searches(validated)).drop("endpoint", "status_code")
        rejects = get_rejected_responses(validated)
        return _store_with_rejects(
            store, "searched_loads", ["user_id"], loads, rejects, label
        )


def ingest_callins(store: Store, payloads: DataFrame, label: str) -> DataFrame:
    """Write and return the call-ins, in order, from each load's latest valid response."""
    with cached(validate_endpoint_responses(payloads, "callins")) as validated:
        callins = parse_callin_items(get_latest_valid_responses(validated, "callins"))
        rejects = get_rejected_responses(validated)
        return _store_with_rejects(
            store, "fetched_callins", ["movement_id"], callins, rejects, label
        )


def ingest_queue(store: Store, payloads: DataFrame, label: str) -> DataFrame:
    """Write and return every load found in a queue poll, numbered in first-seen order."""
    with cached(validate_endpoint_responses(payloads, "queue")) as validated:
        numbered = number_rows(
            get_polled_loads(validated), ["first_place"], "queue_position"
        )
        queue = numbered.rows.select(
            "movement_id",
            "queue_position",
            col("first_place.fetched_at").alias("first_seen"),
            "last_seen",
            "sightings",
            "status",
        )
        rejects = get_rejected_responses(validated)
        return _store_with_rejects(
            store, "polled_queue", ["movement_id"], queue, rejects, label
        )


def ingest_landed_files(
    store: Store, folder: str, label: str, *, whole_files: bool = False
) -> DataFrame:
    """Write and return the loads from a folder of text files, keeping duplicates.

    Each line is JSON ``null``, one load or an array of loads. Spark's JSON reader would accept the
    valid prefix of a malformed line, so lines are validated before they are parsed. A corrupt
    line is rejected with its text hash as the key, which does not depend on how files are split.

    Args:
        whole_files: Read each file as a single JSON document, which may span multiple lines.
    """
    lines = store.spark.read.text(
        folder, wholetext=whole_files, recursiveFileLookup=True
    )
    bodies = lines.toDF("body").filter("body != ''")
    with_item_ids = evaluated_once(bodies, item_ids=item_ids(col("body")))
    validated = with_item_ids.withColumn(
        "reason", when(col("item_ids").isNull(), "bad_json")
    )
    line_key = sha2("body", 256)
    rejects = build_rejects(
        validated.drop("item_ids"), "landed_files", line_key
    ).unionByName(
        get_missing_id_rejects(
            get_valid_records(validated), "landed_files", line_key
        ).distinct()
    )
    loads = parse_load_items(get_valid_records(validated)).drop("item_no")
    return _store_with_rejects(store, "landed_loads", ["id"], loads, rejects, label)


def count_load_copies(landed_loads: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Count each load's total and delivered copies, with its max stop count and latest arrival."""
    return landed_loads.groupBy(col("id").alias("movement_id")).agg(
        count("*").alias("copies"),
        count_if(is_delivered(policy)).alias("delivered_copies"),
        F.max(stop_count("stops")).alias("max_stops"),
        F.max(get_arrival_time(final_stop(col("stops")))).alias("latest_arrival"),
    )


def _store_with_rejects(
    store: Store,
    table_name: str,
    key_columns: Sequence[str],
    records: DataFrame,
    rejects: DataFrame,
    label: str,
) -> DataFrame:
    table = store.keyed(table_name, key_columns)
    concurrently(
        store.spark,
        lambda: table.replace(records, label),
        lambda: store.rejects.upsert(rejects, label),
    )
    return table.read()
