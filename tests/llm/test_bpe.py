"""Compare BPE encoding via the word table with the tokenizers library run on whole texts."""

import os
import random
from hashlib import sha256
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from lanewright.llm import bpe as bpe_module
from lanewright.llm.bpe import ByteBpe
from lanewright.llm.queries import TOKENIZER_FILE, bpe_round_trip
from tests.helpers import sort_rows, collect_rows
from tests.llm.corpora import connect_duckdb, generate_text, table

# Fragments that pre-tokenizers split differently: all kinds of whitespace, contractions, combining
# marks, non-Latin digits, letters from recent Unicode versions and the special token.
TEXT_FRAGMENTS = [
    *" \t\n\r\x0b\x0c\x1c\x85 ᠎ ​ 　﻿\x00",
    *[
        "  ",
        "\n\n",
        "'s",
        "'S",
        "'ll",
        "'",
        "a",
        "Word",
        "é",
        "é",
        "ß",
        "漢字",
        "\U0001f69a",
    ],
    *[
        "7",
        "٣",
        "½",
        "...",
        "<|",
        "|>",
        "\U00011f04",
        "\U0001e4f1",
        "͸",
        "<|endoftext|>",
    ],
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)))


@pytest.fixture(scope="module")
def bpe():
    return ByteBpe(TOKENIZER_FILE)


def encode_with_reference(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_query_digests_match_reference_tokenizer(spark, sample_dir, library):
    expected = []
    for doc_id, text in (
        connect_duckdb(sample_dir).sql("SELECT doc_id, text FROM documents").fetchall()
    ):
        ids = encode_with_reference(library, text)
        hash_inputs = ",".join(map(str, ids)), library.decode(
            ids, skip_special_tokens=False
        )
        expected.append(
            (
                doc_id,
                len(ids),
                *(sha256(text.encode()).hexdigest() for text in hash_inputs),
            )
        )
    assert collect_rows(bpe_round_trip(spark, sample_dir)) == sort_rows(expected)


@pytest.mark.parametrize("frequent_words", [0, 100])
def test_edge_case_texts_match_reference_and_round_trip(
    spark, bpe, library, many_tasks, monkeypatch, frequent_words
):
    monkeypatch.setattr(bpe_module, "FOLD_ROWS", 500)
    monkeypatch.setattr(bpe_module, "BLOCK_WORDS", 700)
    rng = random.Random(frequent_words)
    texts = [None, "", generate_text(rng, 60_000), "x" * 20_000]
    texts += [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(1, 12))) for _ in range(1500)
    ]
    rows = [
        *enumerate(texts),
        (9, texts[9]),
        (9, "same id"),
        (None, "no id"),
        (None, "nor here"),
    ]
    encoded_df = bpe.encode(table(spark, "documents", rows), frequent_words)
    assert collect_rows(encoded_df) == sort_rows(
        (doc_id, encode_with_reference(library, text)) for doc_id, text in rows
    )
    assert collect_rows(bpe.decode(encoded_df)) == sort_rows(
        (doc_id, text or "") for doc_id, text in rows
    )


def test_decoding_arbitrary_ids_matches_reference(spark, bpe, library):
    rng = random.Random(3)
    id_lists = [
        rng.choices([*range(90, 256), 50256, 60000], k=i % 9) for i in range(400)
    ]
    df = spark.createDataFrame(
        [(ids,) for ids in [*id_lists, None, [None]]], "ids array<int>"
    )
    expected = [library.decode(ids, skip_special_tokens=False) for ids in id_lists] + [
        "",
        "",
    ]
    assert collect_rows(bpe.decode(df)) == sort_rows((text,) for text in expected)


@pytest.mark.parametrize("rows", [[], [(1, "")]])
def test_table_without_words_round_trips(spark, bpe, rows):
    assert collect_rows(bpe.decode(bpe.encode(table(spark, "documents", rows)))) == rows


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        ByteBpe("word_bpe_49k.json")
