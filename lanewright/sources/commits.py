"""Parquet tables with atomic, idempotent writes.

Every write is a regular Spark write to a new folder, a *commit*, which becomes visible to readers
only once it has a ``_SUCCESS`` marker. Each commit is labelled with the run that produced it, and
a label is written at most once. A job that fails at any point can therefore be rerun: completed
steps are skipped and partial commits are ignored. Existing data is never overwritten or deleted.

Concurrent writers to the same table are not supported.
"""

import re
import uuid
from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, rank
from pyspark.sql.types import StructType

from lanewright.functions.times import as_utc
from lanewright.sources.folders import find, get_folder_size
from lanewright.sources.tables import quoted

# Each upsert makes a keyed table more expensive to read, so compact after this many.
COMPACT_AFTER = 48

# Every read shuffles the upserts, so compact once their total size exceeds both this threshold and
# half of the last full snapshot. This limits write amplification to 3x the upserted bytes.
COMPACTION_THRESHOLD_BYTES = 1 << 20


def run_label(job: str, run_at: datetime) -> str:
    """Return a run's label, an idempotency key derived from the job name and run time."""
    return f"{job}-{as_utc(run_at):%Y%m%dT%H%M%S%f}"


class Commit(NamedTuple):
    """The components of a commit folder name. Folder names sort in write order."""

    number: str
    kind: str
    label: str
    attempt: str

    @property
    def folder(self) -> str:
        return "commit=" + ".".join(self)


class Table:
    """Base class for commit-based tables.

    A partitioned table must declare its ``schema``, because an empty commit has no data file to
    infer it from.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        *,
        schema: str | None = None,
        partition_by: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.path = path
        self._schema = StructType.fromDDL(schema) if schema else None
        self._partition_by = list(partition_by)
        self._remembered: list[Commit] | None = None

    def remember_commits(self) -> None:
        """Cache the commit listing. Only safe when this job is the table's sole writer."""
        self._remembered = self._commits()

    def labels(self) -> list[str]:
        """Return the labels of all committed writes, oldest first."""
        return list(dict.fromkeys(commit.label for commit in self._commits()))

    def has(self, label: str) -> bool:
        """Return whether a write with this label has been committed."""
        return label in self.labels()

    def written(self, label: str) -> DataFrame:
        """Read only the rows written under this label."""
        for commit in self._commits():
            if commit.label == label:
                return self._scan([commit.folder]).drop("commit")
        raise LookupError(f"{self.path} has no write labelled {label}")

    def _commits(self) -> list[Commit]:
        if self._remembered is not None:
            return self._remembered
        markers = find(self.spark, self.path, "commit=*/_SUCCESS")
        names = (
            marker.removeprefix("commit=").removesuffix("/_SUCCESS")
            for marker in markers
        )
        return [Commit(*name.split(".")) for name in names]

    def _write_once(self, df: DataFrame, kind: str, label: str) -> None:
        if not re.fullmatch(r"[A-Za-z0-9_-]+", label):
            raise ValueError(
                f"a label holds only letters, digits, '_' and '-', not {label!r}"
            )
        commits = self._commits()
        if all(commit.label != label for commit in commits):
            self._write(df, kind, label, commits)

    def _write(
        self, df: DataFrame, kind: str, label: str, earlier: list[Commit]
    ) -> None:
        version = int(earlier[-1].number) + 1 if earlier else 1
        commit = Commit(f"{version:09d}", kind, label, uuid.uuid4().hex)
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(f"{self.path}/{commit.folder}", partitionBy=self._partition_by)
        self._schema = df.schema.toNullable()
        if self._remembered is not None:
            self._remembered = [*earlier, commit]

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        """Read the given table folders, including the ``commit`` partition column."""
        paths = [f"{self.path}/{folder}" for folder in folders]
        if self._schema is None:
            if not paths:
                raise LookupError(f"nothing has been written to {self.path}")
            self._schema = self.spark.read.parquet(paths[-1]).schema
        schema = StructType(list(self._schema)).add("commit", "string")
        reader = self.spark.read.schema(schema)
        df = (
            reader.option("basePath", self.path).parquet(*paths)
            if paths
            else reader.parquet()
        )
        return df.select(*map(quoted, schema.names)) if self._partition_by else df


class AppendOnlyTable(Table):
    """A table that only supports appends."""

    def append(self, df: DataFrame, label: str) -> None:
        self._write_once(df, "rows", label)

    def read(self) -> DataFrame:
        return self._scan([commit.folder for commit in self._commits()]).drop("commit")


class KeyedTable(Table):
    """A merge-on-read table that supports upserts by key without rewriting other rows.

    Args:
        key: The columns that an upsert matches on. They must not be null.
        start: Returns the table's initial rows, used until a full snapshot is written.
        compact_after: Number of upserts that triggers compaction.
        keep_base: Compact only the upserts, for a base too large to rewrite automatically.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        *,
        start: Callable[[], DataFrame] | None = None,
        compact_after: int = COMPACT_AFTER,
        keep_base: bool = False,
        schema: str | None = None,
        partition_by: Sequence[str] = (),
    ) -> None:
        super().__init__(spark, path, schema=schema, partition_by=partition_by)
        self.key = list(key)
        self._start = start
        self._compact_after = compact_after
        self._keep_base = keep_base
        self._size = cache(
            lambda commit: get_folder_size(spark, f"{path}/{commit.folder}")
        )

    def replace(self, df: DataFrame, label: str) -> None:
        """Replace the table's contents by writing ``df`` as a full snapshot."""
        self._write_once(df, "whole", label)

    def upsert(self, df: DataFrame, label: str) -> None:
        """Replace all rows for each key in ``df``, writing only ``df`` unless compaction is due."""
        self._write_once(df, "changes", label)
        commits = self._commits()
        snapshot, upserts = _get_active_commits(commits)
        if len(upserts) < self._compact_after and not self._outgrown(snapshot, upserts):
            return
        if self._keep_base:
            self._write(self._latest(upserts), "folded", label, commits)
        else:
            self._write(self.read(), "whole", label, commits)

    def read(self) -> DataFrame:
        """Read the current version of the table. Later writes do not affect the result."""
        snapshot, upserts = _get_active_commits(self._commits())
        if not (snapshot or self._start):
            return self._latest(upserts)
        base = (
            self._scan([snapshot.folder]).drop("commit") if snapshot else self._start()
        )
        if not upserts:
            return base
        changed_keys = self._scan([commit.folder for commit in upserts]).select(
            *self.key
        )
        unchanged = base.join(changed_keys, self.key, "left_anti")
        return self._latest(upserts).unionByName(unchanged, allowMissingColumns=True)

    def _outgrown(self, whole: Commit | None, upserts: list[Commit]) -> bool:
        """Return whether the upserts are large enough to justify rewriting the full snapshot."""
        if whole is None or self._keep_base:
            return False
        return sum(map(self._size, upserts)) > max(
            COMPACTION_THRESHOLD_BYTES, self._size(whole) // 2
        )

    def _latest(self, upserts: list[Commit]) -> DataFrame:
        """Return each key's rows from the latest upsert that contains the key."""
        df = self._scan([commit.folder for commit in upserts])
        if len(upserts) > 1:
            recency_rank = rank().over(
                Window.partitionBy(*self.key).orderBy(desc("commit"))
            )
            df = df.withColumn("_age", recency_rank).filter("_age = 1")
        return df.drop("_age", "commit")


def _get_active_commits(commits: list[Commit]) -> tuple[Commit | None, list[Commit]]:
    """Return the latest full snapshot, if any, and the upserts to apply on top of it."""
    snapshot, upserts = None, []
    for commit in commits:
        if commit.kind == "whole":
            snapshot, upserts = commit, []
        elif commit.kind == "folded":
            upserts = [commit]
        else:
            upserts.append(commit)
    return snapshot, upserts


class MergingTable(KeyedTable):
    """A keyed table that aggregates upserts on read, so writers avoid a read-modify-write.

    Args:
        merge: The aggregate that combines a key's values. It must also accept its own partial
            results as input.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        merge: Column,
        schema: str,
    ) -> None:
        super().__init__(spark, path, key, schema=schema, compact_after=COMPACT_AFTER)
        self._merge = merge

    def read(self) -> DataFrame:
        return self.unmerged().groupBy(*self.key).agg(self._merge)

    def unmerged(self) -> DataFrame:
        """Read the unaggregated rows, up to ``COMPACT_AFTER`` per key, without a shuffle."""
        snapshot, upserts = _get_active_commits(self._commits())
        return self._scan(
            [commit.folder for commit in (snapshot, *upserts) if commit]
        ).drop("commit")


class DatePartitionedTable(Table):
    """A table partitioned by a date column, with dynamic partition overwrite semantics."""

    def __init__(
        self, spark: SparkSession, path: str, column: str, schema: str
    ) -> None:
        super().__init__(spark, path, schema=schema, partition_by=[column])
        self._column = column

    def replace_dates(self, df: DataFrame) -> None:
        """Atomically replace all date partitions that have rows in ``df``."""
        self._write(
            df.hint("rebalance", self._column), "dates", "dates", self._commits()
        )

    def dates(self) -> list[date]:
        """Return the partition dates in ascending order."""
        return sorted(self._newest_folders())

    def read(self) -> DataFrame:
        return self._scan(list(self._newest_folders().values())).drop("commit")

    def _newest_folders(self) -> dict[date, str]:
        committed_folders = {commit.folder for commit in self._commits()}
        return {
            date.fromisoformat(folder.rpartition("=")[2]): folder
            for folder in find(self.spark, self.path, f"commit=*/{self._column}=*")
            if folder.partition("/")[0] in committed_folders
        }
