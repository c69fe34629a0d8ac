"""Roster jobs: import and export, toggle merges, full-row upserts and reporting."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from lanewright.functions.times import weekdays_in_list, weekdays_in_text
from lanewright.operators.reuse import select_keys, filter_by_keys
from lanewright.operators.roster import (
    PUT_ORDER,
    TOGGLE_ORDER,
    to_stored_roster,
    get_latest_puts,
    get_latest_toggles,
    get_rejected_puts,
    get_rejected_toggles,
    build_roster_report,
    build_toggled_rows,
    typed_roster,
)
from lanewright.plans.journal import iter_pending_commits, upsert_if_newer
from lanewright.policy import STANDARD, Policy
from lanewright.session import concurrently
from lanewright.sources.commits import KeyedTable
from lanewright.sources.schemas import TABLE_SCHEMAS
from lanewright.sources.store import Store
from lanewright.sources.tables import conform_to_schema

# Maps field names in a raw key-value export to roster column names.
EXPORT_FIELDS = {"days": "work_days", "inOffice": "in_office"}


def _typed_table(store: Store) -> KeyedTable:
    return store.keyed("typed_roster", ["user_id"])


def import_typed_roster(store: Store, export: DataFrame, label: str) -> DataFrame:
    """Validate a raw roster export, write it as a typed table and return the table.

    Missing optional columns are added as nulls and extra columns are preserved. Work days may be
    an array or a single string.

    Raises:
        ValueError: If a ``user_id`` is null or duplicated.
    """
    renamed = export.withColumnsRenamed(EXPORT_FIELDS)
    if dict(renamed.dtypes).get("work_days") == "string":
        renamed = renamed.withColumn("work_days", weekdays_in_text(col("work_days")))
    reps = conform_to_schema(renamed, TABLE_SCHEMAS["reps"])
    bad_key = (
        reps.groupBy("user_id").count().filter("user_id IS NULL OR count > 1").first()
    )
    if bad_key:
        raise ValueError(
            f"user_id must be present and unique: {bad_key[0]!r} has {bad_key[1]} row(s)"
        )
    table = _typed_table(store)
    table.replace(
        typed_roster(reps).withColumn("work_days", weekdays_in_list("work_days")), label
    )
    return table.read()


def export_typed_roster(store: Store, output_dir: str) -> None:
    """Write the typed roster to a new directory as JSON Lines that can be re-imported unchanged."""
    raw_names = {column: field for field, column in EXPORT_FIELDS.items()}
    to_stored_roster(_typed_table(store).read()).withColumnsRenamed(
        raw_names
    ).write.json(output_dir)


def toggle_journal(store: Store) -> KeyedTable:
    """Return the table holding the latest accepted toggle for each user."""
    return store.keyed("last_toggles", ["user_id"], schema=TABLE_SCHEMAS["toggles"])


def merge_toggles(store: Store, toggles: DataFrame, label: str) -> None:
    """Update only ``in_office`` from the latest toggle for each user.

    Unknown users are inserted. Toggles that were already applied, or are older than an applied
    one, are ignored, so a replay cannot undo the daily office status refresh.
    """
    journal = toggle_journal(store)
    concurrently(
        store.spark,
        lambda: upsert_if_newer(
            journal, get_latest_toggles(toggles), TOGGLE_ORDER, label
        ),
        lambda: store.rejects.upsert(get_rejected_toggles(toggles), label),
    )
    for pending_label, latest_toggles in iter_pending_commits(journal, store.roster):
        reps = filter_by_keys(
            store.roster.read(), select_keys(latest_toggles, "user_id")
        )
        store.roster.upsert(build_toggled_rows(reps, latest_toggles), pending_label)


def put_journal(store: Store) -> KeyedTable:
    """Return the table holding the latest accepted full-row write for each user."""
    return store.keyed("last_puts", ["user_id"])


def merge_puts(store: Store, puts: DataFrame, label: str) -> None:
    """Upsert full roster rows from a log of JSON writes, using each user's latest valid write."""
    journal = put_journal(store)
    concurrently(
        store.spark,
        lambda: upsert_if_newer(journal, get_latest_puts(puts), PUT_ORDER, label),
        lambda: store.rejects.upsert(get_rejected_puts(puts), label),
    )
    for pending_label, latest_puts in iter_pending_commits(journal, store.roster):
        unchanged = store.roster.read().join(latest_puts, "user_id", "left_anti")
        merged = unchanged.unionByName(
            latest_puts.drop(*PUT_ORDER), allowMissingColumns=True
        )
        store.roster.replace(merged, pending_label)


def write_report(store: Store, label: str, policy: Policy = STANDARD) -> DataFrame:
    """Write and return the report for the full current roster."""
    table = store.keyed("report", ["user_id"])
    table.replace(build_roster_report(store.roster.read(), policy), label)
    return table.written(label)
