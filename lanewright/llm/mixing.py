"""Mix sources by weight, interleaved so that any contiguous range tracks the target proportions.

Each source's documents are shuffled once per epoch, concatenated and split into blocks with a fixed
word count. The mix is a sequence of slots. Slot ``i`` takes the ``i``-th point of a golden-ratio
low-discrepancy sequence, the cumulative proportions map that point to a source, and a source's
``k``-th slot gets its ``k``-th block.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from lanewright.llm.corpus import select_rows, text_hash
from lanewright.llm.steps import materialize_as_table
from lanewright.operators.ordering import number_rows
from lanewright.operators.running import sum_before, with_running_aggregates
from lanewright.operators.skew import salted_join

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Bin size that turns the range join between points and source intervals into an equi-join.
CELL_SIZE = 1024

Weights = Mapping[str | None, float] | Sequence[float]


@dataclass(frozen=True)
class MixPlan:
    """A planned mix. ``row`` identifies an input row and ``source_no`` identifies a source.

    Attributes:
        sized: One row per input row, with ``doc_id``, ``size``, and its source's ``source_size``
            and ``target``.
        schedule: One row per zero-based ``slot``, with the ``source`` and ``block`` assigned to it.
        spans: The mix itself. Each row places ``words`` words of ``doc_id``, starting at
            ``first_word``, at ``offset`` in ``slot``. ``epoch`` is the pass over the document's
            source. All indices are zero-based.
    """

    sized: DataFrame
    schedule: DataFrame
    spans: DataFrame

    def usage(self) -> DataFrame:
        """Return ``sized`` with the number of words ``taken`` from each row, including repeats."""
        words_taken = self.spans.groupBy("row").agg(F.sum("words").alias("taken"))
        return self.sized.join(words_taken, "row", "left").withColumn(
            "taken", zeroifnull("taken")
        )

    def documents(self, docs: DataFrame) -> DataFrame:
        """Return the full rows of ``docs``, each repeated as often as it appears in the mix.

        The document truncated at a source's target counts if at least half of it is used.
        """
        num_copies = F.sum(F.round(col("taken") / col("size")))
        return select_rows(docs, self.usage().filter("taken > 0"), num_copies)


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 2048,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``share`` times the word count of ``docs``, split across sources by weight.

    Each target is capped at ``max_epochs`` times the source's size, and the excess is redistributed
    to the other sources by weight. Every source meets its target exactly, so its last block may be
    short. Only sizes are shuffled, in evenly sized ranges regardless of source skew, and the result
    is deterministic.

    A null ``source`` is treated as a separate source. A null or empty ``text`` has no words and is
    never selected; a long one spans several blocks. Duplicate rows and null ids are treated as
    ordinary documents. Empty input gives an empty mix, and other columns are ignored.

    Args:
        weights: A mapping from source to weight, where missing sources get 0, or a sequence of
            weights assigned round-robin to the sources in code point order, nulls last.
    """
    word_count = (
        zeroifnull(regexp_count("text", lit(WORD_PATTERN))).cast("bigint").alias("size")
    )
    source_key = struct("source").alias("origin")
    row_id = monotonically_increasing_id().alias("row")
    doc_sizes = materialize_as_table(
        docs.select(row_id, "doc_id", text_hash(), source_key, word_count)
    )
    source_sizes = materialize_as_table(
        doc_sizes.groupBy("origin").agg(F.sum("size").alias("source_size"))
    )
    numbered = number_rows(
        source_sizes, [asc_nulls_last("origin.source")], "source_no"
    ).rows
    sources = _with_targets(
        numbered.withColumn("weight", _get_source_weight(weights)), share, max_epochs
    )
    sources = sources.withColumn("quota", F.round("target").cast("bigint"))
    sized = materialize_as_table(
        salted_join(doc_sizes, sources, ["origin"], ["row"]).drop("origin", "weight")
    )
    schedule = _schedule_slots(sources, block_words)
    spans = _build_blocks(sized, block_words, seed).join(
        schedule, ["source_no", "block"]
    )
    return MixPlan(sized, schedule, spans)


def _get_source_weight(weights: Weights) -> Column:
    if (
        min(weights.values() if isinstance(weights, Mapping) else weights, default=-1)
        < 0
    ):
        raise ValueError("give at least one weight, and no negative one")
    if not isinstance(weights, Mapping):
        return lit([float(w) for w in weights])[((col("source_no") - 1) % len(weights))]
    source_col = col("origin.source")
    cases = (
        when(source_col.eqNullSafe(source), float(weight))
        for source, weight in weights.items()
    )
    return coalesce(*cases, lit(0.0))


def _with_targets(sources: DataFrame, share: float, max_epochs: int) -> DataFrame:
    """Add each source's ``target`` word count, computed by water-filling.

    The words per unit of weight are increased until the uncapped sources absorb the remainder.
    """
    weight = col("weight")
    cap = when(weight > 0, col("source_size") * float(max_epochs)).otherwise(0.0)
    level = 0.0
    while True:
        is_capped = cap <= weight * level
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, weight)),
        ).first()
        next_level = (
            (share * total_words - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return sources.withColumn("target", least(cap, weight * level))
        level = next_level


def find_golden_ratio_step(num_slots: int) -> int:
    """Return a step that is coprime to ``num_slots`` and close to ``num_slots`` / golden ratio.

    Being coprime, its multiples hit every point exactly once. Among the nearby candidates, the one
    with the smallest sum of continued-fraction terms is chosen; that sum bounds how far any range
    of slots can deviate from the target proportions.
    """

    def sum_continued_fraction_terms(step: int) -> int:
        total, dividend = 0, num_slots
        while step:
            total, dividend, step = total + dividend // step, step, dividend % step
        return total

    ideal = round(num_slots * (math.sqrt(5) - 1) / 2)
    candidates = sorted(
        range(max(ideal - 200, 1), ideal + 200), key=lambda step: abs(step - ideal)
    )
    return min(
        (step for step in candidates if math.gcd(step, num_slots) == 1),
        key=sum_continued_fraction_terms,
    )


def _schedule_slots(sources: DataFrame, block_words: int) -> DataFrame:
    """Assign each slot a source and a ``block``, the slot's rank within that source."""
    num_blocks = expr(f"(quota + {block_words} - 1) div {block_words}").alias("blocks")
    active_sources = sources.filter("quota > 0").select(
        "source_no", "origin.source", num_blocks
    )
    num_slots = active_sources.agg(F.sum("blocks")).first()[0] or 0
    intervals = with_running_aggregates(
        active_sources.withColumn("all", lit(0)),
        "all",
        ["source_no"],
        low=sum_before(col("blocks")),
    )
    cells = expr(
        f"explode(sequence(low div {CELL_SIZE}, (low + blocks - 1) div {CELL_SIZE}))"
    )
    modulus = max(num_slots, 1)
    point = (
        col("slot").cast("decimal(19)") * find_golden_ratio_step(modulus) % modulus
    ).cast("bigint")
    points = (
        sources.sparkSession.range(num_slots).toDF("slot").withColumn("point", point)
    )
    assignments = (
        points.withColumn("cell", expr(f"point div {CELL_SIZE}"))
        .join(intervals.withColumn("cell", cells), "cell")
        .filter("point >= low AND point < low + blocks")
        .select("slot", "source_no", "source")
    )
    return with_running_aggregates(
        assignments, "source_no", ["slot"], block=sum_before(lit(1))
    )


def _build_blocks(sized: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Return the document spans that make up each source's blocks, up to its quota."""
    doc_epochs = sized.filter("size > 0 AND quota > 0").withColumn(
        "epoch", expr("explode(sequence(0, (quota - 1) div greatest(source_size, 1)))")
    )
    shuffled = doc_epochs.withColumn(
        "draw", xxhash64(lit(seed), "epoch", "doc_id", "text_hash")
    )
    with_offsets = with_running_aggregates(
        shuffled.drop("text_hash", "source_size", "target"),
        "source_no",
        ["epoch", "draw", "row"],
        start=sum_before(col("size")),
    )
    spans = (
        with_offsets.filter("start < quota")
        .withColumn("stop", least(col("start") + col("size"), "quota"))
        .withColumn(
            "block",
            expr(
                f"explode(sequence(start div {block_words}, (stop - 1) div {block_words}))"
            ),
        )
    )
    block_start = col("block") * block_words
    span_start = greatest("start", block_start)
    return spans.select(
        "source_no",
        "block",
        (span_start - block_start).alias("offset"),
        "row",
        "doc_id",
        "epoch",
        (span_start - col("start")).alias("first_word"),
        (least("stop", block_start + block_words) - span_start).alias("words"),
    )
