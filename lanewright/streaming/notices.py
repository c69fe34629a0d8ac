"""Detect dispatches that are not followed by a notice."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from lanewright.functions.times import EPOCH, MICROSECOND, TimeGrid, micros_between
from lanewright.operators.logs import dispatches, get_sent_notices
from lanewright.policy import CYCLE_INTERVAL, STANDARD, Policy
from lanewright.sources.commits import KeyedTable
from lanewright.sources.store import Store
from lanewright.streaming.feeds import MicroBatch, start_job

DISPATCH_COLUMNS = ("change_id", "movement_id", "user_id", "changed_at")

FLAG_SCHEMA = "change_id bigint, movement_id string, user_id string, changed_at timestamp, cleared boolean"


def _flag_table(store: Store) -> KeyedTable:
    return store.keyed("unnotified_dispatches", ["change_id"], schema=FLAG_SCHEMA)


def get_unnotified_dispatches(store: Store) -> DataFrame:
    """Return the dispatches that have no matching notice yet."""
    return _flag_table(store).read().filter("NOT cleared").select(*DISPATCH_COLUMNS)


def start_notice_watch(
    store: Store,
    reassignments: DataFrame,
    mail_log: DataFrame,
    policy: Policy = STANDARD,
    interval: timedelta | None = None,
    within: timedelta = CYCLE_INTERVAL,
) -> StreamingQuery:
    """Flag dispatches with no notice sent ``within`` the limit, clearing the flag if one arrives.

    A stream-stream outer join would need a watermark, which drops late rows and never emits the
    final ones. Instead, new dispatches are checked against all stored notices, and open flags
    against the new notices.
    """
    flags = _flag_table(store)
    boundary_notices = store.log("notice_marks")
    buckets = TimeGrid(EPOCH, within)

    def join_notices(dispatch_df: DataFrame, notices: DataFrame, how: str) -> DataFrame:
        same_load = col("movement_id") == col("announced")
        same_bucket = buckets.floor("changed_at") == col("slot")
        within_limit = micros_between("changed_at", "sent_at").between(
            0, within // MICROSECOND - 1
        )
        renamed_notices = notices.withColumnRenamed("movement_id", "announced")
        return dispatch_df.join(
            renamed_notices, same_load & same_bucket & within_limit, how
        )

    def process_batch(batch: MicroBatch) -> None:
        boundary_notices.append(
            _get_boundary_notices(batch.rows.filter("mail_id IS NOT NULL"), buckets),
            batch.label,
        )
        new_dispatches = (
            batch.rows.filter("change_id IS NOT NULL")
            .select(*DISPATCH_COLUMNS)
            .distinct()
        )
        cleared = join_notices(
            get_unnotified_dispatches(store),
            boundary_notices.written(batch.label),
            "left_semi",
        )
        flagged = join_notices(
            new_dispatches,
            batch.narrow(boundary_notices.read(), "movement_id"),
            "left_anti",
        )
        changes = cleared.withColumn("cleared", lit(True)).unionByName(
            flagged.withColumn("cleared", lit(False))
        )
        flags.upsert(changes, batch.label)

    events = dispatches(reassignments, policy).unionByName(
        get_sent_notices(mail_log), True
    )
    return start_job(store, "notice-watch", events, process_batch, interval)


def _get_boundary_notices(notices: DataFrame, buckets: TimeGrid) -> DataFrame:
    """Return each load's first and last notice per time bucket, keyed by the bucket they can match.

    If any notice matches a dispatch, so does the last notice in the same bucket or the first in
    the next. Repeated notices for a load therefore add no work to the join.
    """
    return (
        notices.groupBy("movement_id", buckets.floor("sent_at").alias("own"))
        .agg(F.min("sent_at").alias("earliest"), F.max("sent_at").alias("latest"))
        .selectExpr(
            "movement_id", "stack(2, own, latest, own - 1, earliest) AS (slot, sent_at)"
        )
    )
