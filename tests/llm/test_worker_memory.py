"""Tests for Python worker memory usage during and between tasks. All texts are synthetic."""

import mmap
import random
import string
import subprocess
import sys
import tracemalloc
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark import cloudpickle

from lanewright.llm import batches, language
from lanewright.llm.bpe import ByteBpe
from lanewright.llm.language import LanguageModel, LanguageTrainingConfig
from lanewright.llm.queries import TOKENIZER_FILE


def measure_in_subprocess(measure_fn) -> float:
    """Return the result of ``measure_fn``, run in a subprocess to exclude other tests' memory."""
    program = "import pickle, sys; print(pickle.load(sys.stdin.buffer)())"
    pickled = cloudpickle.dumps(measure_fn)
    return float(
        subprocess.check_output([sys.executable, "-c", program], input=pickled)
    )


def make_language_model(config: LanguageTrainingConfig) -> LanguageModel:
    weights = np.random.default_rng(1).random((3, 1 << config.bucket_bits))
    return LanguageModel(("north", "south"), config, 1 + weights[0], weights[1:])


@pytest.mark.parametrize(("count", "length"), [(1000, 2000), (1, 2_000_000)])
def test_scoring_peak_memory_is_small_multiple_of_input_size(count, length):
    text = "".join(random.Random(1).choices(string.ascii_lowercase + " ", k=length))
    model = make_language_model(LanguageTrainingConfig())
    texts = pa.array([text] * count)

    def measure_peak_memory():
        model.logits(pa.array(["loads the modules"]))
        tracemalloc.start()
        assert len(model.logits(texts)) == count
        return tracemalloc.get_traced_memory()[1]

    assert measure_in_subprocess(measure_peak_memory) < 15 * count * length


@pytest.mark.parametrize("longest_gram", [1, 3, 5])
def test_vectors_are_independent_of_window_boundaries(monkeypatch, longest_gram):
    texts = pa.array(
        ["Take, take  1234567 MISO", None, "", "a", "да некому", "404", "漢字 take"]
    )
    model = make_language_model(LanguageTrainingConfig(longest_gram=longest_gram))
    expected = model.vectors(texts)
    for window_chars in range(1, 12):
        monkeypatch.setattr(language, "WINDOW_CHARS", window_chars)
        np.testing.assert_equal(model.vectors(texts), expected)


def test_word_encoding_does_not_leak_memory_across_tasks(spark, monkeypatch):
    words_df = spark.createDataFrame([], "word string")
    with monkeypatch.context() as patch:
        grouped = words_df.groupBy("word")
        patch.setattr(words_df, "groupBy", lambda *_: grouped)
        patch.setattr(grouped, "agg", lambda *_: words_df)
        patch.setattr(words_df, "mapInArrow", lambda func, _: func)
        patch.setattr(
            spark.sparkContext, "broadcast", lambda value: SimpleNamespace(value=value)
        )
        encode_batches = ByteBpe(TOKENIZER_FILE).word_table(words_df)

    def measure_rss_growth():
        rng, rss_samples = random.Random(1), []
        for _ in range(20):
            words = [
                "".join(rng.choices(string.ascii_lowercase, k=9)) for _ in range(10_000)
            ]
            assert sum(
                map(len, encode_batches(iter([pa.record_batch({"word": words})])))
            ) == len(words)
            rss_samples.append(
                int(Path("/proc/self/statm").read_text().split()[1]) * mmap.PAGESIZE
            )
        return rss_samples[-1] - rss_samples[5]

    assert measure_in_subprocess(measure_rss_growth) < 20e6


def test_memory_is_released_after_task_completes(monkeypatch):
    events = []
    monkeypatch.setattr(batches, "release_memory", lambda: events.append("released"))
    for doubled in batches.releasing_memory(lambda items: (2 * item for item in items))(
        [1, 2]
    ):
        events.append(doubled)
    assert events == [2, 4, "released"]
