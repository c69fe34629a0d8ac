"""Quarantine job that validates all raw inputs and separates valid records from rejects."""

from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, element_at, struct, transform

from lanewright.functions.documents import extract_raw_json_items
from lanewright.operators.loads import drop_derived_columns, validate_loads
from lanewright.operators.rejects import get_valid_records, build_rejects
from lanewright.operators.reuse import repartition_if_needed
from lanewright.operators.roster import validate_puts, validate_toggles
from lanewright.policy import STANDARD, Policy
from lanewright.session import concurrently
from lanewright.sources.commits import KeyedTable
from lanewright.sources.responses import (
    LOAD_ENDPOINTS,
    validate_responses,
    get_rejected_responses,
)
from lanewright.sources.store import Store
from lanewright.sources.tables import Tables

# Maps each validated table to its key column.
RECORD_KEYS = {
    "payloads": "response_id",
    "movements": "id",
    "toggles": "event_id",
    "roster_puts": "put_id",
}


class ValidationResult(NamedTuple):
    """Valid records keyed by source name, and the combined rejects from all sources."""

    sound: dict[str, DataFrame]
    rejects: DataFrame


def validate_inputs(inputs: Tables, policy: Policy = STANDARD) -> ValidationResult:
    """Classify every record, and every item of a valid response, as either valid or rejected."""
    responses = validate_responses(repartition_if_needed(inputs.payloads))
    valid_by_source = {"payloads": _with_valid_items(get_valid_records(responses))}
    rejects = [get_rejected_responses(responses)]
    for source, validated in {
        "movements": drop_derived_columns(validate_loads(inputs.movements, policy)),
        "toggles": validate_toggles(inputs.toggles),
        "roster_puts": validate_puts(inputs.roster_puts),
    }.items():
        valid_by_source[source] = get_valid_records(validated).dropDuplicates(
            [RECORD_KEYS[source]]
        )
        rejects.append(build_rejects(validated, source, col(RECORD_KEYS[source])))
    return ValidationResult(valid_by_source, reduce(DataFrame.unionByName, rejects))


def _with_valid_items(valid_responses: DataFrame) -> DataFrame:
    """Replace each body with its numbered raw ``items``, filtering out loads without an id."""
    numbered_items = transform(
        coalesce(extract_raw_json_items(col("body")), array()),
        lambda text, index: struct((index + 1).alias("item_no"), text.alias("text")),
    )
    requires_id = col("endpoint").isin(*LOAD_ENDPOINTS)
    valid_items = F.filter(
        numbered_items,
        lambda item: ~requires_id | element_at("item_ids", item["item_no"]).isNotNull(),
    )
    return valid_responses.withColumn("items", valid_items).drop("body", "item_ids")


def valid_records_table(store: Store, source: str) -> KeyedTable:
    """Return the table of ``source`` records that passed validation in the last quarantine run."""
    return store.keyed(f"sound_{source}", [RECORD_KEYS[source]])


def run_quarantine(store: Store, label: str, policy: Policy = STANDARD) -> DataFrame:
    """Write the valid records and rejects from ``validate_inputs``; return this run's rejects."""
    result = validate_inputs(store.inputs, policy)
    concurrently(
        store.spark,
        partial(store.rejects.upsert, result.rejects, label),
        *(
            partial(valid_records_table(store, source).replace, records, label)
            for source, records in result.sound.items()
        ),
    )
    return store.rejects.written(label)
