"""Evaluate language identification on held-out rows."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from lanewright.llm import language
from lanewright.llm.language import LanguageTrainingConfig, train_language_model
from lanewright.llm.queries import document_languages
from tests.llm.corpora import connect_duckdb, generate_text, table

# Synthetic languages; the first two differ in only one of their five syllables.
SYLLABLES = {
    "north": "ta ke mi so ru",
    "south": "ta ke mi so lo",
    "east": "да не ко му",
}


def make_labeled_docs(seed, num_docs, max_words):
    rng = random.Random(seed)
    labels = rng.choices(list(SYLLABLES), k=num_docs)
    return [
        (doc_id, generate_text(rng, rng.randint(1, max_words), SYLLABLES[label]), label)
        for doc_id, label in enumerate(labels)
    ]


def predict_languages(model, docs_df):
    rows = docs_df.select("doc_id", model.identify("text").alias("guess")).collect()
    return [tuple(prediction) for _, prediction in sorted(rows)]


@pytest.fixture(scope="module")
def model(spark):
    edge_case_rows = [
        (None, None, "north"),
        (None, "", "mute"),
        (None, "123", "digits"),
        (None, "take", None),
    ]
    rows = make_labeled_docs(1, 1500, 6)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(language, "ROWS_PER_SHARD", 300)
        return train_language_model(
            table(spark, "documents", rows + rows[:9] + edge_case_rows)
        )


def test_query_is_accurate_on_held_out_documents(spark, sample_dir):
    true_labels = dict(
        connect_duckdb(sample_dir).sql("SELECT doc_id, lang FROM documents").fetchall()
    )
    predictions = document_languages(spark, sample_dir).collect()
    is_correct = [
        row.lang_pred == true_labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert len(predictions) == len(true_labels)
    assert 0.2 < len(is_correct) / len(predictions) < 0.3
    assert np.mean(is_correct) > 0.98


def test_scores_are_calibrated_for_similar_languages(spark, model):
    held_out_rows = make_labeled_docs(2, 1500, 6)
    predicted_labels, scores = zip(
        *predict_languages(model, table(spark, "documents", held_out_rows)), strict=True
    )
    is_correct = np.array(predicted_labels) == [label for *_, label in held_out_rows]
    scores = np.array(scores)
    assert 0.85 < is_correct.mean() < 0.99
    assert abs(scores.mean() - is_correct.mean()) < 0.05
    assert is_correct[scores > 0.95].mean() > 0.97


def test_l1_penalty_zeroes_weights_of_observed_ngrams(spark):
    docs_df = table(spark, "documents", make_labeled_docs(3, 90, 20))
    configs = (LanguageTrainingConfig(epochs=1, l1=l1) for l1 in (0, 0.5))
    unregularized, regularized = (
        train_language_model(docs_df, config) for config in configs
    )
    assert (
        0
        < np.count_nonzero(regularized.weights)
        < np.count_nonzero(unregularized.weights) / 2
    )


def test_texts_without_letters_are_undetermined_and_long_texts_are_not_truncated(
    spark, model
):
    texts = [None, "", "12 + 3 \U0001f69a", "1 " * 700_000 + "ДА НЕКОМУ", "да некому"]
    predictions = predict_languages(model, table(spark, "documents", enumerate(texts)))
    assert model.languages == ("east", "north", "south")
    assert predictions[:3] == [("und", 0)] * 3
    assert predictions[3] == predictions[4]
    assert predictions[3][0] == "east"


def test_handles_empty_and_single_language_training_data(spark):
    docs_df = table(spark, "documents", [(1, "some words")])
    assert predict_languages(train_language_model(docs_df.limit(0)), docs_df) == [
        ("und", 0)
    ]
    assert predict_languages(
        train_language_model(docs_df.withColumn("lang", lit("en"))), docs_df
    ) == [("en", 1)]
