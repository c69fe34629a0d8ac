"""Tests for toxicity scoring, evaluated on held-out rows. Insults in the test data are made up."""

import random

import numpy as np
import pyarrow as pa
import pytest

from lanewright.llm.queries import toxicity_scores
from lanewright.llm.toxicity import (
    FEATURE_NAMES,
    Lexicon,
    ToxicityTrainingConfig,
    extract_dense_features,
    train_toxicity_model,
)
from tests.helpers import collect_rows
from tests.llm.corpora import connect_duckdb, generate_text, table


def make_text_without_pronouns(rng, num_words):
    """Generate random text from syllables that cannot accidentally form a pronoun."""
    return generate_text(rng, num_words, "ka ke mi so ru na be li do gu")


def test_toxicity_query_has_high_recall_and_few_false_positives_on_holdout(
    spark, folders
):
    labels = dict(
        connect_duckdb(folders["large"])
        .sql("SELECT doc_id, toxic FROM labels")
        .fetchall()
    )
    predictions = toxicity_scores(spark, folders["large"]).collect()
    assert len(predictions) == 10_000
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in predictions
    )
    holdout_rows = [row for row in predictions if row.held_out and row.doc_id in labels]
    assert (
        np.mean([row.predicted for row in holdout_rows if labels[row.doc_id]]) >= 0.85
    )
    assert (
        np.mean([row.predicted for row in holdout_rows if not labels[row.doc_id]])
        <= 0.01
    )


def test_learns_word_that_is_toxic_only_near_second_person_pronoun(spark):
    rng = random.Random(4)
    docs = []
    labels = [(None, 1, 1), (5000, 1, 1), (0, 1, None), (1, 1, 7)]
    phrase_weights = {
        "": 20,
        "you": 3,
        "you grolk": 8,
        "grolk": 1,
        f"you {'ke ' * 12}grolk": 1,
    }
    for doc_id, phrase in enumerate(
        rng.choices(list(phrase_weights), phrase_weights.values(), k=900)
    ):
        docs.append(
            (
                doc_id,
                f"{make_text_without_pronouns(rng, rng.randint(1, 50))} {phrase} {make_text_without_pronouns(rng, 5)}",
            )
        )
        labels.append((doc_id, 1, int(phrase == "you grolk")))
    model = train_toxicity_model(
        table(spark, "documents", [*docs, docs[0], (None, None)]),
        table(spark, "labels", labels * 2),
        ToxicityTrainingConfig(most_rows=800, trees=4),
    )
    long_text = make_text_without_pronouns(rng, 200_000)
    toxic_texts = [
        f"{make_text_without_pronouns(rng, 30)} {suffix}"
        for suffix in ("You GROLK!", "you gr0lk")
    ]
    clean_texts = [
        f"you {make_text_without_pronouns(rng, 30)} grolk",
        long_text,
        "",
        None,
        None,
    ]
    scored_df = model.score(
        table(spark, "documents", enumerate(toxic_texts + clean_texts))
    )
    scores = [score for _, score in collect_rows(scored_df)]
    assert [score >= 0.5 for score in scores] == [True] * 2 + [False] * 5
    assert len(set(scores[-3:])) == 1
    assert model.score(table(spark, "documents", [])).collect() == []


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0), ([(1, 1, 0)], 0), ([(1, 1, 1)], 1)]
)
def test_predicts_base_rate_when_labels_are_empty_or_single_class(spark, labels, score):
    docs_df = table(spark, "documents", [(1, "one"), (2, None)])
    model = train_toxicity_model(docs_df, table(spark, "labels", labels))
    assert collect_rows(model.score(docs_df)) == [(1, score), (2, score)]


def test_extracts_expected_dense_features():
    lexicon = Lexicon(
        pa.array(["grolk", "snarf*"]), np.array([20.0, 5.0]), np.array([0.9, 0.6])
    )
    texts = pa.array(["you", "Grolk, said YOU g.r.0.l.k! snarfing", None])
    feature_matrix = extract_dense_features(texts, lexicon)
    features = dict(zip(FEATURE_NAMES, feature_matrix[1], strict=True))
    expected = {
        "word_strong_hits": 2,
        "word_density_16": 2 / 5,
        "stem_density_4": 1 / 5,
        "stem_density_8": 0,
        "hits_near_second_person": 3,
        "second_person_closeness": 1 / 2,
        "capital_rate": 4 / 31,
        "shouted_rate": 1 / 5,
        "punctuation_rate": 6 / 31,
        "exclamation_rate": 1 / 5,
        "obfuscation_rate": 1 / 5,
        "obfuscated_hits": 1,
    }
    assert {name: features[name] for name in expected} == pytest.approx(expected)
    assert not feature_matrix[2].any()
    long_text_features = extract_dense_features(
        pa.array(["ke " * 1_000_000 + "you grolk"]), lexicon
    )[0]
    assert long_text_features[FEATURE_NAMES.index("hits_near_second_person")] == 1
    assert not extract_dense_features(pa.array([None], pa.string()), lexicon).any()
