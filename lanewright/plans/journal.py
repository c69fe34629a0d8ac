"""Write-ahead journaling for updating several tables without a transaction.

A job first commits its intended changes to one table, its *journal*. Every downstream write is then
derived from that commit and uses the same label. Any write that an interrupted run left incomplete
appears as a label present in the journal but missing from a target, and the next run replays it.
"""

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame

from lanewright.operators.ordering import filter_newer_records
from lanewright.sources.commits import KeyedTable, Table


def upsert_if_newer(
    journal: KeyedTable, entries: DataFrame, order: Sequence[str], label: str
) -> None:
    """Upsert ``entries`` (one per key), skipping any not newer than the stored row by ``order``."""
    if journal.labels():
        entries = filter_newer_records(entries, journal.read(), journal.key, order)
    journal.upsert(entries, label)


def iter_pending_commits(
    journal: Table, target: Table
) -> Iterator[tuple[str, DataFrame]]:
    """Yield the label and rows of each journal commit missing from ``target``, oldest first."""
    applied_labels = set(target.labels())
    for label in journal.labels():
        if label not in applied_labels:
            yield label, journal.written(label)
