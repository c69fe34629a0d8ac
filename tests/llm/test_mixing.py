"""Tests for source mixing: per-source targets, schedule balance and block packing."""

import random
from collections import Counter

import pytest

from lanewright.llm.mixing import find_golden_ratio_step, mix_sources
from lanewright.llm.queries import source_mix
from tests.helpers import collect_rows
from tests.llm.corpora import connect_duckdb, generate_text, table

BLOCK_SIZE = 16


def compute_expected_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    uncapped_weights = {
        source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)
    }
    targets = {}
    while True:
        scale = (sum(sizes.values()) - sum(targets.values())) / sum(
            uncapped_weights.values()
        )
        over_cap = [
            source
            for source, weight in uncapped_weights.items()
            if weight * scale > 3 * sizes[source]
        ]
        if not over_cap:
            return targets | {
                source: weight * scale for source, weight in uncapped_weights.items()
            }
        for source in over_cap:
            targets[source] = 3 * sizes[source]
            del uncapped_weights[source]


def assert_targets_are_met(usage, docs):
    """Assert that each source meets its word target. ``docs`` maps doc ID to (text, source)."""
    word_counts = {
        doc_id: len((text or "").encode().split()) for doc_id, (text, _) in docs.items()
    }
    sizes, sampled_words = Counter(), Counter()
    for row in usage:
        sizes[docs[row.doc_id][1]] += word_counts[row.doc_id]
        sampled_words[docs[row.doc_id][1]] += row.taken
    targets = compute_expected_targets(sizes)
    for row in usage:
        source = docs[row.doc_id][1]
        assert (row.size, row.source_size) == (word_counts[row.doc_id], sizes[source])
        assert row.target == pytest.approx(targets[source])
        assert abs(sampled_words[source] - row.target) <= 0.5
        assert 0 <= row.taken <= 3 * row.size


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(2)
    sources = ["hot"] * 60 + ["Tiny", "ｚ", "ｚ"] + ["\U0001f69a", None, "b"] * 8
    docs = [
        (doc_id, generate_text(rng, rng.randint(1, 60)), None, source)
        for doc_id, source in enumerate(sources)
    ]
    edge_cases = [
        (100, None, None, "mute"),
        (101, " ", None, "b"),
        (None, "a b\x0bc", None, "b"),
    ]
    return [*docs, docs[0], *edge_cases, (102, generate_text(rng, 3000), None, "hot")]


@pytest.fixture(scope="module")
def mix(spark, rows):
    return mix_sources(
        table(spark, "documents", rows), (5, 2, 1), block_words=BLOCK_SIZE
    )


def test_source_mix_query_meets_all_targets(spark, sample_dir):
    docs = (
        connect_duckdb(sample_dir)
        .sql("SELECT doc_id, text, source FROM documents")
        .fetchall()
    )
    usage = source_mix(spark, sample_dir).collect()
    assert len(usage) == len(docs)
    assert_targets_are_met(usage, {doc_id: rest for doc_id, *rest in docs})


def test_excess_from_capped_sources_is_redistributed(mix, rows):
    usage = mix.usage().collect()
    assert len(usage) == len(rows)
    assert any(0 < row.target == 3 * row.source_size for row in usage)
    assert_targets_are_met(
        usage, {doc_id: (text, source) for doc_id, text, _, source in rows}
    )


def test_every_schedule_prefix_preserves_source_proportions(mix):
    slots = collect_rows(mix.schedule, "slot", "source_no", "block")
    assert [slot for slot, *_ in slots] == list(range(len(slots)))
    totals = Counter(source for _, source, _ in slots)
    seen = Counter()
    for slot, source, block in slots:
        assert block == seen[source]
        seen[source] += 1
        assert all(
            abs(seen[s] - totals[s] * (slot + 1) / len(slots)) < 4 for s in totals
        )


def test_blocks_are_full_and_spans_are_within_document_bounds(mix):
    doc_sizes = dict(collect_rows(mix.sized, "row", "size"))
    block_sizes = Counter()
    for slot, offset, row, first_word, word_count in collect_rows(
        mix.spans, "slot", "offset", "row", "first_word", "words"
    ):
        assert offset == block_sizes[slot]
        assert 0 <= first_word < first_word + word_count <= doc_sizes[row]
        block_sizes[slot] += word_count
    assert max(block_sizes.values()) == BLOCK_SIZE
    assert sum(word_count < BLOCK_SIZE for word_count in block_sizes.values()) <= 6


def test_mix_is_independent_of_row_order_and_partitioning(spark, mix, rows, many_tasks):
    reordered_mix = mix_sources(
        table(spark, "documents", rows[::-1]), (5, 2, 1), block_words=BLOCK_SIZE
    )
    columns = "slot", "offset", "doc_id", "first_word", "words"
    assert collect_rows(reordered_mix.spans, *columns) == collect_rows(
        mix.spans, *columns
    )


def test_named_weights_upsample_whole_documents_and_exclude_unlisted_sources(spark):
    docs_df = table(
        spark, "documents", [(1, "a b", "en", None), (2, "c d e f", "en", "other")]
    )
    mixed_df = mix_sources(docs_df, {None: 1}).documents(docs_df)
    assert mixed_df.collect() == docs_df.filter("doc_id = 1").collect() * 3


@pytest.mark.parametrize("given", [[], [(1, None), (2, "")]])
def test_corpus_without_words_returns_empty_mix(spark, given):
    empty_mix = mix_sources(table(spark, "documents", given), (5, 2, 1))
    assert collect_rows(empty_mix.usage(), "size", "target", "taken") == [
        (0, 0, 0)
    ] * len(given)


@pytest.mark.parametrize("slots", [1, 2, 6, 210, 1024, 30030])
def test_golden_ratio_step_visits_every_slot(slots):
    step = find_golden_ratio_step(slots)
    assert {slot * step % slots for slot in range(slots)} == set(range(slots))
