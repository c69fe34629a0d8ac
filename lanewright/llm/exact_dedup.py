"""Exact deduplication against a persistent digest index, using only built-in Spark functions."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    octet_length,
    sha2,
    struct,
    translate,
    unhex,
    when,
)

from lanewright.llm.corpus import text_hash
from lanewright.llm.steps import BucketedTable, materialize_as_table
from lanewright.operators.skew import salted_join


def ascii_lower(text: Column) -> Column:
    """Lowercase only the ASCII letters A to Z; null becomes an empty string."""
    lowered = when(octet_length(text) == length(text), lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )
    return coalesce(lowered, lit(""))


class DigestIndex(BucketedTable):
    """Maps the SHA-256 ``digest`` of every text seen so far to the id of its retained document.

    The index is stored in ``folder`` and persists across sessions. Choose ``buckets`` for its
    eventual size, about one per five million texts. Concurrent writers are not supported.
    """

    def __init__(
        self, spark: SparkSession, folder: str, buckets: int | None = None
    ) -> None:
        super().__init__(
            spark, folder, "digest binary, keep_id bigint", "digest", buckets
        )

    def unseen(self, entries: DataFrame) -> DataFrame:
        """Return entries with a new digest. The sort-merge anti-join does not shuffle the index."""
        return self.dealt(entries).join(
            self.read().hint("merge"), "digest", "left_anti"
        )


def deduplicate(
    docs: DataFrame, index: DigestIndex, normalized: Column | None = None
) -> DataFrame:
    """Flag which rows of an input batch to keep, and append its new digests to the index.

    A text that is already indexed keeps the document recorded there. Among duplicates of a new
    text, the one with the largest ``doc_id`` is kept. Only digests are shuffled, after map-side
    aggregation. The operation is idempotent: rerunning a batch, even after an interruption, changes
    nothing and returns the same rows.

    Null text equals the empty string, and texts of any length are hashed in full. A null id sorts
    before all others. Identical rows are all counted, and at most one of them is kept. Empty input
    returns no rows. Columns other than ``doc_id`` and ``text`` are ignored.

    Args:
        normalized: The expression used to compare texts. Defaults to ``ascii_lower`` of ``text``.

    Returns:
        One row per input row: ``doc_id``, the ``keep_id`` retained for its text, the
        ``group_size`` of equal texts in this batch, ``kept``, ``digest`` and ``text_hash``.
    """
    normalized_text = ascii_lower(col("text")) if normalized is None else normalized
    row_key = struct(
        "doc_id", text_hash(), monotonically_increasing_id().alias("serial")
    )
    digest = unhex(sha2(normalized_text, 256))
    rows = materialize_as_table(
        docs.select(row_key.alias("row"), digest.alias("digest"))
    )
    groups = materialize_as_table(
        rows.groupBy("digest").agg(
            F.max("row").alias("best"), count("*").alias("group_size")
        )
    )
    index.append(
        index.unseen(groups.select("digest", col("best.doc_id").alias("keep_id")))
    )
    indexed_groups = index.dealt(groups).join(index.read().hint("merge"), "digest")
    is_kept = (col("row") == col("best")) & col("keep_id").eqNullSafe(col("row.doc_id"))
    return salted_join(rows, indexed_groups, ["digest"], ["row"]).select(
        "row.doc_id",
        "keep_id",
        "group_size",
        is_kept.alias("kept"),
        "digest",
        "row.text_hash",
    )
