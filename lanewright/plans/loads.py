"""Jobs on the loads: merging updates, patching raw documents and exporting stop times."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, from_json, get

from lanewright.functions.documents import parse_json_items, set_json_field
from lanewright.functions.times import format_compact_time, parse_compact_time
from lanewright.operators.loads import (
    UPDATE_ORDER,
    get_latest_updates,
    get_update_rejects,
    explode_stops,
)
from lanewright.operators.ordering import latest_per_key
from lanewright.operators.rejects import is_accepted
from lanewright.operators.reuse import checkpoint_eagerly
from lanewright.plans.dispatch import apply_pending_plans
from lanewright.plans.journal import iter_pending_commits, upsert_if_newer
from lanewright.policy import STANDARD, Policy
from lanewright.session import concurrently
from lanewright.sources.commits import KeyedTable
from lanewright.sources.responses import (
    validate_endpoint_responses,
    get_latest_valid_responses,
)
from lanewright.sources.store import Store

# Maps each stop time field to its exported column name.
EXPORTED_TIME_COLUMNS = {
    "sched_arrive_early": "early_utc",
    "sched_arrive_late": "late_utc",
    "actual_arrival": "arrival_utc",
}


def update_journal(store: Store) -> KeyedTable:
    """Return the journal table holding the latest accepted update merged for each load."""
    return store.keyed("last_updates", ["id"])


def merge_load_updates(
    store: Store, updates: DataFrame, label: str, policy: Policy = STANDARD
) -> None:
    """Rewrite the loads table, deduplicated by id, with each load's latest accepted update.

    Rejected updates go to the rejects table. Readers see the previous version until the rewrite
    completes. It also compacts the small writes of all dispatch cycles since the last rewrite. Any
    interrupted cycle is completed first, because its plan was based on the pre-merge loads.
    """
    apply_pending_plans(store, policy)
    journal = update_journal(store)
    concurrently(
        store.spark,
        lambda: upsert_if_newer(
            journal, get_latest_updates(updates), UPDATE_ORDER, label
        ),
        lambda: store.rejects.upsert(get_update_rejects(updates), label),
    )
    for pending_label, latest_updates in iter_pending_commits(journal, store.loads):
        unchanged = (
            store.loads.read()
            .dropDuplicates(["id"])
            .join(latest_updates, "id", "left_anti")
        )
        merged = unchanged.unionByName(
            latest_updates.drop(*UPDATE_ORDER), allowMissingColumns=True
        )
        store.loads.replace(merged, pending_label)


def patched_documents(reassignments: DataFrame, payloads: DataFrame) -> DataFrame:
    """Return the latest raw document of each reassigned load, with only its dispatcher replaced.

    The load service expects complete documents, so fields outside the schema must be preserved.
    """
    accepted = reassignments.filter(is_accepted())
    latest_changes = latest_per_key(
        accepted, ["movement_id"], ["changed_at", "change_id"]
    )
    id_matches_request = get("item_ids", 0) == col("request_key")
    responses = get_latest_valid_responses(
        validate_endpoint_responses(payloads, "movement").filter(id_matches_request),
        "movement",
    )
    originals = responses.select(
        col("request_key").alias("movement_id"), "response_id", "body"
    )
    field = "dispatcher_user_id"
    return (
        latest_changes.join(originals, "movement_id")
        .withColumn("document", set_json_field("body", field, "to_user_id"))
        .select(
            "movement_id",
            "change_id",
            "response_id",
            parse_json_items("body", f"{field} string")[0][field].alias(
                "previous_user_id"
            ),
            from_json("document", f"{field} string")[field].alias("user_id"),
            "document",
        )
    )


def write_patched_documents(
    reassignments: DataFrame, payloads: DataFrame, folder: str
) -> DataFrame:
    """Write the ``patched_documents`` to a new folder, one per line, and return them."""
    patched = checkpoint_eagerly(patched_documents(reassignments, payloads))
    patched.select("document").write.text(folder)
    return patched


def convert_stop_times_to_utc(loads: DataFrame) -> DataFrame:
    """Return one row per stop with its times in compact UTC format and a parse failure count."""
    stops = explode_stops(loads).withColumns(
        {
            utc_col: format_compact_time(parse_compact_time(raw_col))
            for raw_col, utc_col in EXPORTED_TIME_COLUMNS.items()
        }
    )
    parse_failure_count = sum(
        (col(raw_col).isNotNull() & col(utc_col).isNull()).cast("int")
        for raw_col, utc_col in EXPORTED_TIME_COLUMNS.items()
    )
    return stops.select(
        "movement_id",
        "stop_no",
        "movement_sequence",
        *EXPORTED_TIME_COLUMNS.values(),
        parse_failure_count.alias("unreadable"),
    )


def write_stop_times(loads: DataFrame, folder: str) -> DataFrame:
    """Write the UTC stop times to a new folder as JSON Lines and read them back."""
    stop_times = convert_stop_times_to_utc(loads)
    stop_times.write.json(folder)
    return loads.sparkSession.read.schema(stop_times.schema).json(folder)
