"""Maintain each load's last position and tracking sessions from the call-in feed."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bit_or, count_if, expr
from pyspark.sql.streaming import StreamingQuery

from lanewright.functions.times import EPOCH, MICROSECOND, TimeGrid, micros_between
from lanewright.operators import reuse
from lanewright.operators.tracking import (
    POSITION_SCHEMA,
    MAX_TRACKING_GAP,
    fixes,
    is_tracked,
    get_last_positions,
)
from lanewright.sources.commits import KeyedTable, MergingTable
from lanewright.sources.store import Store
from lanewright.streaming.feeds import MicroBatch, start_job

SESSION_SCHEMA = (
    "movement_id string, started_at timestamp, last_at timestamp, fixes bigint"
)
SEEN_SCHEMA = "movement_id string, block bigint, seen bigint"


def live_position_table(store: Store) -> KeyedTable:
    """Return the table holding the last position of every load in the feed."""
    return store.keyed(
        "positions", ["movement_id"], schema=f"{POSITION_SCHEMA}, tracked boolean"
    )


def session_table(store: Store) -> KeyedTable:
    """Return the session table, keyed by load so that an upsert removes superseded sessions."""
    return store.keyed("tracking_sessions", ["movement_id"], schema=SESSION_SCHEMA)


def seen_fix_table(store: Store) -> MergingTable:
    """Return the table of processed fixes: a bitmask per load and block of 64 sequence numbers."""
    merged_bitmask = bit_or("seen").alias("seen")
    return store.merging(
        "seen_fixes", ["movement_id", "block"], merged_bitmask, SEEN_SCHEMA
    )


def start_positions(
    store: Store, callins: DataFrame, interval: timedelta | None = None
) -> StreamingQuery:
    """Maintain each load's last position and ``tracked`` flag, using one state row per load."""

    def process_batch(batch: MicroBatch) -> None:
        live_position_table(store).upsert(batch.rows, batch.label)

    positions = get_last_positions(callins).withColumn("tracked", is_tracked())
    return start_job(
        store, "positions", positions, process_batch, interval, mode="update"
    )


def start_sessions(
    store: Store,
    callins: DataFrame,
    interval: timedelta | None = None,
    silence: timedelta = MAX_TRACKING_GAP,
) -> StreamingQuery:
    """Sessionize each load's position fixes, allowing gaps of at most ``silence``.

    Spark's session windows need a watermark and sort all of a load's rows in one task. Instead,
    fixes are first pre-aggregated into spans by time buckets of length ``silence``, since fixes in
    the same bucket always belong to the same session.
    """
    sessions = session_table(store)
    seen_fixes = seen_fix_table(store)

    def process_batch(batch: MicroBatch) -> None:
        seen_bitmasks = seen_fixes.unmerged()
        # The join ignores other keys anyway, so pre-filter only when that needs no shuffle.
        if batch.size <= reuse.BROADCAST_ROWS:
            seen_bitmasks = batch.narrow(seen_bitmasks, *seen_fixes.key)
        is_seen = expr(
            "new.movement_id = old.movement_id AND new.block = old.block AND (bit & seen) != 0"
        )
        spans = (
            batch.rows.alias("new")
            .filter("bit IS NOT NULL")
            .join(seen_bitmasks.alias("old"), is_seen, "left_anti")
            .groupBy(
                *seen_fixes.key,
                TimeGrid(EPOCH, silence).floor("called_at").alias("stretch"),
            )
            .agg(
                F.min("called_at").alias("started_at"),
                F.max("called_at").alias("last_at"),
                bit_count(bit_or("bit")).alias("fixes"),
            )
        )
        existing = batch.narrow(sessions.read(), "movement_id")
        merged = merge_spans(
            existing.unionByName(_merge_spans_by_group(spans, "stretch")), silence
        )
        # Write the sessions first: after a restart, fixes already marked as seen would be skipped.
        sessions.upsert(merged, batch.label)
        seen_fixes.upsert(
            batch.rows.groupBy(*seen_fixes.key).agg(bit_or("bit").alias("seen")),
            batch.label,
        )

    encoded_fixes = fixes(callins).selectExpr(
        "movement_id",
        "called_at",
        "shiftright(callin_seq, 6) AS block",
        "shiftleft(1L, int(callin_seq & 63)) AS bit",
    )
    return start_job(store, "sessions", encoded_fixes, process_batch, interval)


def merge_spans(spans: DataFrame, silence: timedelta) -> DataFrame:
    """Merge each load's spans (``SESSION_SCHEMA``) that overlap or are within ``silence``."""
    window = Window.partitionBy("movement_id").orderBy("started_at", "last_at")
    prev_max_end = F.max("last_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = micros_between(prev_max_end, "started_at") > silence // MICROSECOND
    flagged = spans.withColumn("breaks", is_new_session)
    return _merge_spans_by_group(
        flagged.withColumn("session", count_if("breaks").over(window)), "session"
    )


def _merge_spans_by_group(spans: DataFrame, group_column: str) -> DataFrame:
    """Aggregate spans into one per load and value of ``group_column``."""
    return (
        spans.groupBy("movement_id", group_column)
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("last_at").alias("last_at"),
            F.sum("fixes").alias("fixes"),
        )
        .drop(group_column)
    )
