"""Storage for shared job state and job outputs."""

from collections.abc import Sequence
from functools import cache, cached_property
from typing import Any, Self

from pyspark.sql import Column, SparkSession

from lanewright.sources.commits import (
    DatePartitionedTable,
    KeyedTable,
    AppendOnlyTable,
    MergingTable,
)
from lanewright.sources.folders import new_folder_path
from lanewright.sources.schemas import MESSAGE_SCHEMA, REJECT_SCHEMA
from lanewright.sources.tables import Tables


class Store:
    """A folder of writable tables that overlays the read-only input tables.

    The roster and loads fall back to the inputs until a job modifies them. Shared tables are
    properties; open job-specific tables with ``keyed``, ``merging``, ``log`` and ``dated``.

    Args:
        sole_writer: Set if nothing else writes to the folder while this object is in use, so that
            each table's commit listing can be cached.
    """

    def __init__(
        self, inputs: Tables, folder: str, *, sole_writer: bool = False
    ) -> None:
        self.inputs = inputs
        self.spark = inputs.spark
        self.folder = folder
        self._sole_writer = sole_writer
        self._opened: dict[str, Any] = {}
        # An upserted table is read as a union. When two parts of a plan share a shuffle, Spark 4.1
        # can plan a join that relies on the union's output partitioning, then lose it at runtime.
        self.spark.conf.set("spark.sql.unionOutputPartitioning", "false")

    @classmethod
    def fresh(cls, spark: SparkSession, data_dir: str) -> Self:
        """Create an empty store under the session's shared folder."""
        return cls(Tables(spark, data_dir), new_folder_path(spark, "store"))

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def keyed(self, name: str, key: Sequence[str], **options: Any) -> KeyedTable:
        return self._open(KeyedTable, name, key=key, **options)

    def merging(
        self, name: str, key: Sequence[str], merge_expr: Column, schema: str
    ) -> MergingTable:
        return self._open(MergingTable, name, key=key, merge=merge_expr, schema=schema)

    def log(self, name: str, **options: Any) -> AppendOnlyTable:
        return self._open(AppendOnlyTable, name, **options)

    def dated(self, name: str, partition_col: str, schema: str) -> DatePartitionedTable:
        return self._open(
            DatePartitionedTable, name, column=partition_col, schema=schema
        )

    def _open(self, kind: type, name: str, **options: Any) -> Any:
        """Open a table and cache the instance, so its schema is reused across reads."""
        if name not in self._opened:
            self._opened[name] = kind(self.spark, self.path(name), **options)
            if self._sole_writer:
                self._opened[name].remember_commits()
        return self._opened[name]

    @cached_property
    def roster(self) -> KeyedTable:
        """One row per rep, with flags and timestamps stored as strings, as in the source export."""
        read_export = cache(lambda: self.inputs.read_whole("reps"))
        return self.keyed("roster", ["user_id"], start=read_export)

    @cached_property
    def loads(self) -> KeyedTable:
        """All loads. A dispatch upserts only the changed loads; a merge rewrites the table."""
        read_export = cache(lambda: self.inputs.read_whole("movements"))
        return self.keyed("loads", ["id"], start=read_export, keep_base=True)

    @cached_property
    def rejects(self) -> KeyedTable:
        """Rejected records and their reasons, deduplicated across jobs."""
        return self.keyed(
            "rejects", ["source_table", "record_key"], schema=REJECT_SCHEMA
        )

    @cached_property
    def outbox(self) -> AppendOnlyTable:
        """Messages for a mailer to send."""
        return self.log("outbox", schema=MESSAGE_SCHEMA)
