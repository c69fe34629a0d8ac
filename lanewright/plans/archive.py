"""Archive expired deliveries and their related records so that the daily jobs can skip them.

The job persists the list of expired loads, then uses it to split each table into live and archive
tiers. Both tiers of a table are committed in a single write, so every row is still in exactly one
tier after an interruption.
"""

from dataclasses import dataclass
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_distinct, expr, lit, when
from pyspark.sql.types import StructType

from lanewright.functions.times import timestamp_literal, utc_date
from lanewright.operators import reuse
from lanewright.operators.loads import deliveries, is_pending
from lanewright.operators.logs import extract_notice_load_id
from lanewright.operators.rejects import is_accepted
from lanewright.operators.reuse import CountedFrame, select_keys, prepare_lookup_table
from lanewright.operators.skew import lookup_join, salted_join
from lanewright.policy import STANDARD, Policy
from lanewright.session import concurrently
from lanewright.sources.commits import KeyedTable, run_label
from lanewright.sources.schemas import TABLE_SCHEMAS
from lanewright.sources.store import Store
from lanewright.sources.tables import Tables

# The tiered tables and their deduplication keys.
ROW_KEYS = {
    "movements": ["id"],
    "callins": ["movement_id", "callin_seq"],
    "reassignments": ["change_id"],
    "mail_log": ["mail_id"],
}

# The tables whose first key column is the load id.
TABLES_KEYED_BY_LOAD = ("movements", "callins")


def _load_id_column(table_name: str) -> Column:
    return {"movements": col("id"), "mail_log": extract_notice_load_id()}.get(
        table_name, col("movement_id")
    )


def tier_table(store: Store, table_name: str) -> KeyedTable:
    """Return the tiered copy of an input table, with all of its columns.

    It is partitioned by ``tier`` and ``arrival_date``, which is set only for archived rows.
    """
    schema = f"{store.inputs.read_whole(table_name).schema.toDDL()}, tier string, arrival_date date"
    return store.keyed(
        f"tiered_{table_name}",
        ROW_KEYS[table_name],
        schema=schema,
        partition_by=["tier", "arrival_date"],
    )


def archive_expired(store: Store, cutoff: datetime, policy: Policy = STANDARD) -> None:
    """Archive the deliveries that arrived by ``cutoff``, excluding pending or updated loads."""
    inputs = store.inputs
    label = run_label("archive", cutoff)
    updated_ids = select_keys(
        inputs.movement_updates.filter(is_accepted()), expr("id AS movement_id")
    )
    expired_df = (
        deliveries(
            inputs.movements.filter(~is_pending(policy).eqNullSafe(True)), policy
        )
        .filter(col("arrival") <= timestamp_literal(cutoff))
        .select("movement_id", utc_date("arrival").alias("arrival_date"))
        .join(prepare_lookup_table(updated_ids), "movement_id", "left_anti")
    )
    expired_table = store.keyed("expired_loads", ["movement_id"])
    expired_table.replace(expired_df, label)
    arrival_dates = select_keys(
        expired_table.written(label), col("movement_id").alias("_load"), "arrival_date"
    )

    def write_tiers(table_name: str) -> None:
        key = ROW_KEYS[table_name]
        source_df = inputs.read_whole(table_name).withColumn(
            "_load", _load_id_column(table_name)
        )
        if table_name in TABLES_KEYED_BY_LOAD:
            tiered_df = _deduplicate_and_tier(
                source_df.drop("_load"), key, arrival_dates
            )
        else:
            joined_df = lookup_join(source_df, arrival_dates, ["_load"], key).drop(
                "_load"
            )
            tiered_df = _with_tier(joined_df.dropDuplicates(key)).hint(
                "rebalance", "arrival_date"
            )
        tier_table(store, table_name).replace(tiered_df, label)

    concurrently(
        store.spark, *(partial(write_tiers, table_name) for table_name in ROW_KEYS)
    )


def _deduplicate_and_tier(
    df: DataFrame, key: list[str], arrival_dates: CountedFrame
) -> DataFrame:
    """Deduplicate and tier a table in ``TABLES_KEYED_BY_LOAD``, clustering it by arrival date.

    Duplicates share a load id and date, so deduplication reuses an existing shuffle: the join's
    or, if the dates are broadcast, the range repartition's.
    """
    load_id_col = key[0]
    arrival_dates = CountedFrame(
        arrival_dates.rows.withColumnRenamed("_load", load_id_col), arrival_dates.size
    )
    if arrival_dates.size > reuse.BROADCAST_ROWS:
        joined_df = salted_join(
            df,
            prepare_lookup_table(arrival_dates),
            [load_id_col],
            key,
            "left",
            rows_once=True,
        )
        return _with_tier(joined_df).hint("rebalance", "arrival_date")
    # Unlike hashing by date, range partitioning spreads the live tier and skewed days across tasks.
    range_cols = ["tier", "arrival_date", *key]
    tiered_df = _with_tier(lookup_join(df, arrival_dates, [load_id_col], key))
    return tiered_df.repartitionByRange(*range_cols).dropDuplicates(range_cols)


def _with_tier(df: DataFrame) -> DataFrame:
    tier = when(col("arrival_date").isNull(), "live").otherwise("archive")
    return df.withColumn("tier", tier)


def compute_tier_sizes(store: Store) -> DataFrame:
    """Count the rows and distinct loads per table, tier and arrival date."""
    size_dfs = (
        tier_table(store, table_name)
        .read()
        .groupBy(lit(table_name).alias("source_table"), "tier", "arrival_date")
        .agg(
            count("*").alias("row_count"),
            count_distinct(_load_id_column(table_name)).alias("loads"),
        )
        for table_name in ROW_KEYS
    )
    return reduce(DataFrame.unionByName, size_dfs)


@dataclass(frozen=True)
class LiveTables(Tables):
    """The input tables, excluding rows archived in the store under ``archive_folder``."""

    archive_folder: str

    def read(self, name: str) -> DataFrame:
        return self.read_whole(name).select(
            *StructType.fromDDL(TABLE_SCHEMAS[name]).names
        )

    def read_whole(self, name: str) -> DataFrame:
        source_tables = Tables(self.spark, self.folder)
        if name in ROW_KEYS:
            tiered_table = tier_table(Store(source_tables, self.archive_folder), name)
            if tiered_table.labels():
                return (
                    tiered_table.read()
                    .filter("tier = 'live'")
                    .drop("tier", "arrival_date")
                )
        return source_tables.read_whole(name)
