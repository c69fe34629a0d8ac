"""Test the corpus pipeline, running each stage on the output of the previous one."""

import os
import random
from collections import Counter
from hashlib import sha256
from pathlib import Path

from tokenizers import Tokenizer

import corpus_pipeline
from lanewright.llm.queries import TOKENIZER_FILE
from lanewright.llm.steps import materialize_as_table
from tests.llm.corpora import generate_text, table


def test_each_stage_returns_expected_rows_and_preserves_columns(spark):
    rng = random.Random(7)
    syllables = {"north": "ta ke mi so ru", "east": "да не ко му"}
    clean_rows = [
        (
            doc_id,
            generate_text(rng, 100, syllables[lang]),
            lang,
            "a" if doc_id < 10 else None,
            0,
        )
        for doc_id, lang in enumerate(["north", "east"] * 20)
    ]
    first_text = clean_rows[0][1]
    third_text = clean_rows[2][1]
    edge_case_rows = [
        (50, None),
        (51, ""),
        (52, "404 - 500"),
        clean_rows[5],
        (53, first_text.upper(), None, "a"),
    ]
    long_text = generate_text(rng, 100, syllables["north"]) + "-take" * 300_000
    edge_case_rows += [(54, f"{third_text} ta", "north", "a"), (None, long_text)]
    docs_df = input_df = table(spark, "documents", clean_rows + edge_case_rows)
    id_counts = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_df.dtypes
        docs_df = materialize_as_table(stage(spark, docs_df, ""))
        id_counts[name] = Counter(row.doc_id for row in docs_df.collect())

    assert id_counts["language_id"] == Counter([*range(40), 5, 53, 54, None])
    assert id_counts["exact_dedup"] == Counter([*range(1, 40), 53, 54, None])
    assert id_counts["near_dedup"] == Counter([*range(1, 40), 53, None])
    # The first source gets 5/7 of 4,100 words: just over 29 documents, upsampled from its 10.
    assert (
        sorted(id_counts["source_mix"][doc_id] for doc_id in (*range(1, 10), 53))
        == [2] + [3] * 9
    )
    assert id_counts["source_mix"].total() == 41
    assert id_counts["bpe_encoding"] == id_counts["source_mix"]
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    )
    texts = {doc_id: text for doc_id, text, *_ in clean_rows + edge_case_rows}
    assert all(
        tokenizer.decode(row.ids) == texts[row.doc_id] for row in docs_df.collect()
    )
    for row in docs_df.collect():
        assert row.decoded_sha256 == sha256(texts[row.doc_id].encode()).hexdigest()
        assert row.n_tokens == len(row.ids)


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    table(spark, "documents", []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
