"""Toxicity scoring with gradient-boosted trees over dense features and isotonic calibration.

The lexicon behind the features is mined from the labelled rows, so it covers the same languages
they do. Training features are computed out of fold: each row uses a lexicon mined without its own
fold. This avoids target leakage, so the trees learn how reliable the lexicon is on unseen text.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, desc, lit, pmod, xxhash64

from lanewright.llm.batches import (
    Batches,
    to_list_array,
    distinct,
    sum_partition_arrays,
    chunk_text_batches,
    slice_by_text_size,
)
from lanewright.llm.steps import materialize_as_table
from lanewright.operators.reuse import CountedFrame, prepare_lookup_table

# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON_PRONOUNS = (
    "you your yours yourself yourselves you're u ur du dich dir dein deine euch euer eure"
    " tu toi ton ta tes vous votre vos tú te tus usted ustedes vosotros"
).split()

# Characters substituted for letters in obfuscated words.
LEETSPEAK_MAP = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
    "!": "i",
}

# A term is a word or, to cover inflections and compounds, a prefix of one of these lengths plus "*".
STEM_LENGTHS = (3, 4, 5, 6, 7)

# Log-likelihood ratio thresholds for weak, moderate and strong evidence for a term.
EVIDENCE_THRESHOLDS = (4.0, 8.0, 16.0)

# Maximum distance in words at which a term counts as near a second-person pronoun.
PROXIMITY_WINDOW = 4

NUM_FOLDS = 5
ROWS_PER_TRAINING_TASK = 25_000

# Weight of the raw score in the final score, to break ties within a flat step of the calibration.
TIE_BREAK_WEIGHT = 1e-3

FEATURE_NAMES = (
    *(
        f"{term_type}_{metric}"
        for term_type in ("word", "stem")
        for metric in (
            *(f"density_{threshold:.0f}" for threshold in EVIDENCE_THRESHOLDS),
            "strong_hits",
            "best_evidence",
            "best_precision",
        )
    ),
    "log_odds_density",
    *("second_person_rate", "hits_near_second_person", "second_person_closeness"),
    *("capital_rate", "shouted_rate", "punctuation_rate", "exclamation_rate"),
    *("obfuscation_rate", "obfuscated_hits", "log_words"),
)


@dataclass(frozen=True)
class ToxicityTrainingConfig:
    """Hyperparameters for training a toxicity model.

    Attributes:
        most_rows: Maximum number of labelled documents to train on, sampled by hash.
        most_terms: Maximum number of candidate lexicon terms, ranked by toxic document frequency.
    """

    most_rows: int = 50_000
    most_terms: int = 200_000
    trees: int = 20
    depth: int = 3
    learning_rate: float = 0.3
    seed: int = 0


class Lexicon(NamedTuple):
    """Terms that indicate toxicity, each with its ``evidence`` and smoothed ``precision``."""

    terms: pa.Array
    evidence: np.ndarray
    precision: np.ndarray


class _TokenizedTexts:
    """A tokenized batch of texts, dictionary-encoded so each distinct token is analysed once.

    For every token, in order, ``rows`` holds the index of its text and ``spellings`` its index in
    the vocabulary, ``written``.
    """

    def __init__(self, texts: pa.Array) -> None:
        token_lists = pc.utf8_split_whitespace(texts.fill_null(""))
        tokens = token_lists.flatten()
        is_nonempty = pc.not_equal(tokens, "")
        encoded = tokens.filter(is_nonempty).dictionary_encode()
        self.rows = pc.list_parent_indices(token_lists).filter(is_nonempty).to_numpy()
        self.spellings = encoded.indices.to_numpy().astype(np.int64)
        self.written = encoded.dictionary
        stripped = pc.replace_substring_regex(
            self.written, r"^[^\pL\pN@$]+|[^\pL\pN\pM]+$", ""
        )
        is_obfuscated = pc.match_substring_regex(
            stripped, r"\pL[\d@$!*#_.]+\pL|^[\d@$]\pL{3}"
        )
        deobfuscated = pc.replace_substring_regex(
            stripped.filter(is_obfuscated), "[_.]", ""
        )
        for symbol, letter in LEETSPEAK_MAP.items():
            deobfuscated = pc.replace_substring(deobfuscated, symbol, letter)
        self.plain = pc.utf8_lower(
            pc.replace_with_mask(stripped, is_obfuscated, deobfuscated)
        )
        self.disguised = is_obfuscated.to_numpy(zero_copy_only=False)

    def terms(self) -> pa.Array:
        """Return the normalized vocabulary, then its stems of each length; null where too short."""
        lengths, stems = pc.utf8_length(self.plain), []
        for length in STEM_LENGTHS:
            stem = pc.utf8_replace_slice(self.plain, length, 1 << 31, "*")
            stems.append(pc.if_else(pc.greater_equal(lengths, length), stem, None))
        return pa.concat_arrays(
            [pc.if_else(pc.greater(lengths, 0), self.plain, None), *stems]
        )

    def find(self, terms: pa.Array) -> np.ndarray:
        """Return the index in ``terms`` of each word (first row) and its stems (other rows), or -1."""
        term_indices = pc.index_in(self.terms(), terms).fill_null(-1).to_numpy()
        return term_indices.reshape(1 + len(STEM_LENGTHS), len(self.plain))

    def holders(self, terms: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (text index, term index) pairs where a text contains one of ``terms``."""
        token_keys = distinct(self.rows << 32 | self.spellings)
        term_indices = self.find(terms)[:, token_keys & 0xFFFFFFFF]
        pairs = distinct((token_keys >> 32 << 32 | term_indices)[term_indices >= 0])
        return pairs >> 32, pairs & 0xFFFFFFFF


def extract_dense_features(texts: pa.Array, lexicon: Lexicon) -> np.ndarray:
    """Return one row of ``FEATURE_NAMES`` values per full text; all zeros if it has no words."""
    tokens = _TokenizedTexts(texts)
    num_texts = len(texts)

    def sum_per_text(vocab_values: np.ndarray | pa.Array) -> np.ndarray:
        return np.bincount(
            tokens.rows, np.asarray(vocab_values, float)[tokens.spellings], num_texts
        )

    def max_per_text(rows: np.ndarray, values: np.ndarray) -> np.ndarray:
        result = np.zeros(num_texts)
        np.maximum.at(result, rows, values)
        return result

    word_counts = np.maximum(np.bincount(tokens.rows, minlength=num_texts), 1)
    term_indices = tokens.find(lexicon.terms)
    hits = np.flatnonzero((term_indices >= 0).any(axis=0)[tokens.spellings])
    hit_rows = tokens.rows[hits]
    term_indices = term_indices[:, tokens.spellings[hits]]
    evidence = np.append(lexicon.evidence, 0)[term_indices]
    precision = np.append(lexicon.precision, 0)[term_indices] * (
        evidence >= EVIDENCE_THRESHOLDS[1]
    )
    columns = []
    for term_slice in (slice(1), slice(1, None)):
        max_evidence = evidence[term_slice].max(axis=0)
        hit_counts = [
            np.bincount(hit_rows, max_evidence >= threshold, num_texts)
            for threshold in EVIDENCE_THRESHOLDS
        ]
        # Weaker terms occur by chance in any long text, so they are used only as densities.
        columns += [*(hit_counts / word_counts), hit_counts[-1]]
        columns += [
            max_per_text(hit_rows, max_evidence),
            max_per_text(hit_rows, precision[term_slice].max(axis=0)),
        ]
    max_precision = np.maximum(precision.max(axis=0), 0.5)
    columns.append(
        np.bincount(hit_rows, np.log(max_precision / (1 - max_precision)), num_texts)
        / word_counts
    )

    is_pronoun = np.asarray(pc.is_in(tokens.plain, pa.array(SECOND_PERSON_PRONOUNS)))
    distances = _compute_nearest_distances(
        tokens.rows, hits, np.flatnonzero(is_pronoun[tokens.spellings])
    )
    # A pronoun may itself be in the lexicon, but should not count as a term aimed at the reader.
    distances[distances == 0] = np.inf
    columns += [
        sum_per_text(is_pronoun) / word_counts,
        np.bincount(hit_rows, distances <= PROXIMITY_WINDOW, num_texts),
    ]
    columns.append(max_per_text(hit_rows, 1 / (1 + distances)))

    lengths = pc.utf8_length(tokens.written)
    char_counts = np.maximum(sum_per_text(lengths), 1)
    columns += [
        sum_per_text(pc.count_substring_regex(tokens.written, r"\p{Lu}")) / char_counts,
        sum_per_text(pc.and_(pc.utf8_is_upper(tokens.written), pc.greater(lengths, 1)))
        / word_counts,
        sum_per_text(pc.count_substring_regex(tokens.written, r"[\pP\pS]"))
        / char_counts,
        sum_per_text(pc.count_substring(tokens.written, "!")) / word_counts,
        sum_per_text(tokens.disguised) / word_counts,
        np.bincount(hit_rows, tokens.disguised[tokens.spellings[hits]], num_texts),
        np.log(word_counts),
    ]
    return np.column_stack(columns)


def _compute_nearest_distances(
    rows: np.ndarray, positions: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Return the distance in words from each position to the nearest target in the same text."""
    distances = np.full(len(positions), np.inf)
    next_indices = np.searchsorted(targets, positions)
    for indices in (next_indices - 1, next_indices) if len(targets) else ():
        target = targets[np.clip(indices, 0, len(targets) - 1)]
        distances = np.minimum(
            distances,
            np.where(rows[target] == rows[positions], abs(target - positions), np.inf),
        )
    return distances


def _with_features(
    df: DataFrame, lexicons: Sequence[Lexicon], lexicon_index: Column
) -> DataFrame:
    """Replace ``text`` with ``features``, computed from the lexicon at each row's ``lexicon_index``."""

    @arrow_udf("array<double>")
    def toxicity_features(texts: pa.Array, lexicon_indices: pa.Array) -> pa.Array:
        matrix = np.zeros((len(texts), len(FEATURE_NAMES)))
        for index, lexicon in enumerate(lexicons):
            row_indices = np.flatnonzero(lexicon_indices.to_numpy() == index)
            selected_texts = (
                texts if len(row_indices) == len(texts) else texts.take(row_indices)
            )
            for chunk in slice_by_text_size(selected_texts):
                matrix[row_indices[chunk]] = extract_dense_features(
                    selected_texts[chunk], lexicon
                )
        return to_list_array(matrix.ravel(), [len(FEATURE_NAMES)] * len(texts))

    features = array_to_vector(toxicity_features("text", lexicon_index))
    return df.withColumn("features", features).drop("text")


def _with_raw_score(gbt_model: GBTClassificationModel, df: DataFrame) -> DataFrame:
    scored_df = gbt_model.transform(
        df, {gbt_model.predictionCol: "", gbt_model.rawPredictionCol: ""}
    )
    return scored_df.withColumn("raw", vector_to_array("probability")[1])


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model. If either class was absent in training, it has no trees and predicts ``prior``."""

    prior: float
    lexicon: Lexicon | None = None
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``score``, the probability of toxicity, for each row of ``docs``.

        The score depends only on ``text``, which is not truncated. Null text is treated as empty.
        Duplicate rows and null ids are scored like any others, and empty input returns no rows.
        No shuffle is required.
        """
        if self.trees is None:
            return docs.select("doc_id", lit(self.prior).alias("score"))
        features_df = _with_features(
            docs.select("doc_id", "text"), [self.lexicon], lit(0)
        )
        scored_df = self.calibration.transform(_with_raw_score(self.trees, features_df))
        score = (1 - TIE_BREAK_WEIGHT) * col("calibrated") + TIE_BREAK_WEIGHT * col(
            "raw"
        )
        return scored_df.select("doc_id", score.alias("score"))


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    config: ToxicityTrainingConfig = ToxicityTrainingConfig(),
) -> ToxicityModel:
    """Train a model to predict ``labels.toxic`` from ``docs.text``, joining on ``doc_id``.

    Labels other than 0 and 1, null ids and unmatched ids are ignored. Duplicate documents or texts
    count once, and are treated as toxic if any of their labels is toxic.
    """
    sample_df = _sample_labelled_docs(docs, labels, config)
    class_counts = np.zeros((NUM_FOLDS, 2))
    for fold, label, count in sample_df.groupBy("fold", "label").count().collect():
        class_counts[fold, label] = count
    prior = float(class_counts[:, 1].sum() / max(class_counts.sum(), 1))
    if not class_counts.sum(axis=0).all():
        return ToxicityModel(prior)
    terms, term_counts = _count_terms(sample_df, config.most_terms)
    term_totals = term_counts.sum(axis=0)
    class_totals = class_counts.sum(axis=0)
    out_of_fold_lexicons = [
        _build_lexicon(
            terms, term_totals - term_counts[fold], class_totals - class_counts[fold]
        )
        for fold in range(NUM_FOLDS)
    ]
    features_df = materialize_as_table(
        _with_features(sample_df, out_of_fold_lexicons, col("fold"))
    )
    num_partitions = int(class_counts.sum()) // ROWS_PER_TRAINING_TASK + 1
    examples_df = (
        features_df.repartition(num_partitions, "draw")
        .coalesce(num_partitions)
        .sortWithinPartitions("draw")
    )
    train_df = calibration_df = examples_df
    if class_counts[0].all() and class_counts[1:].sum(axis=0).all():
        train_df = examples_df.filter("fold > 0")
        calibration_df = examples_df.filter("fold = 0")
    gbt_model = GBTClassifier(
        maxIter=config.trees,
        maxDepth=config.depth,
        stepSize=config.learning_rate,
        minInstancesPerNode=5,
        minWeightFractionPerNode=0.002,
        maxBins=64,
        checkpointInterval=-1,
        seed=config.seed,
    ).fit(train_df)
    isotonic = IsotonicRegression(featuresCol="raw", predictionCol="calibrated")
    calibration = isotonic.fit(_with_raw_score(gbt_model, calibration_df))
    return ToxicityModel(
        prior, _build_lexicon(terms, term_totals, class_totals), gbt_model, calibration
    )


def _sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, config: ToxicityTrainingConfig
) -> DataFrame:
    labels_by_doc = labels.filter(col("toxic").isin(0, 1)).groupBy("doc_id")
    doc_labels = labels_by_doc.agg(F.max("toxic").cast("int").alias("label"))
    matched_labels = doc_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    sort_keys = [xxhash64(lit(config.seed), "doc_id"), "doc_id"]
    sampled_labels = CountedFrame(
        materialize_as_table(
            matched_labels.orderBy(*sort_keys).limit(config.most_rows)
        ),
        config.most_rows,
    )
    texts_df = docs.select("doc_id", coalesce("text", lit("")).alias("text"))
    labelled_df = texts_df.join(prepare_lookup_table(sampled_labels), "doc_id")
    deduplicated_df = labelled_df.groupBy("text").agg(F.max("label").alias("label"))
    text_hash = xxhash64(lit(config.seed), "text")
    return materialize_as_table(
        deduplicated_df.withColumns(
            {"draw": text_hash, "fold": pmod(text_hash, lit(NUM_FOLDS))}
        )
    )


def _count_terms(sample_df: DataFrame, max_terms: int) -> tuple[pa.Array, np.ndarray]:
    """Return the most common terms in toxic texts and their document frequencies by fold and label."""

    def extract_term_counts(batches: Batches) -> Batches:
        for chunk in chunk_text_batches(batches):
            tokens = _TokenizedTexts(chunk["text"])
            chunk_terms = tokens.terms().drop_null().unique()
            doc_counts = np.bincount(
                tokens.holders(chunk_terms)[1], minlength=len(chunk_terms)
            )
            yield pa.record_batch([chunk_terms, doc_counts], ["term", "texts"])

    partial_counts = sample_df.filter("label = 1").mapInArrow(
        extract_term_counts, "term string, texts bigint"
    )
    term_counts = partial_counts.groupBy("term").agg(F.sum("texts").alias("texts"))
    term_counts = term_counts.filter("texts > 1 AND length(term) <= 64").orderBy(
        desc("texts"), "term"
    )
    terms = term_counts.limit(max_terms).toArrow()["term"].combine_chunks()
    broadcast_terms = sample_df.sparkSession.sparkContext.broadcast(terms)
    shape = (NUM_FOLDS, 2, len(terms))

    def count_doc_frequencies(batches: Batches) -> np.ndarray:
        counts = np.zeros(shape)
        for chunk in chunk_text_batches(batches):
            rows, term_indices = _TokenizedTexts(chunk["text"]).holders(
                broadcast_terms.value
            )
            offsets = (
                2 * chunk["fold"].to_numpy() + chunk["label"].to_numpy()
            ) * shape[2]
            np.add.at(counts.ravel(), offsets[rows] + term_indices, 1.0)
        return counts

    return terms, sum_partition_arrays(sample_df, count_doc_frequencies, shape)


def _build_lexicon(
    terms: pa.Array, term_counts: np.ndarray, class_counts: np.ndarray
) -> Lexicon:
    """Select terms by log-likelihood ratio, assuming a toxic term makes clean text 10x less likely."""
    clean_counts, toxic_counts = term_counts
    prior = (class_counts[1] + 1) / (class_counts.sum() + 2)
    evidence = toxic_counts * np.log(
        (1 - (1 - prior) / 10) / prior
    ) - clean_counts * np.log(10)
    precision = (toxic_counts + 2 * prior) / (toxic_counts + clean_counts + 2)
    selected = np.flatnonzero((evidence >= EVIDENCE_THRESHOLDS[0]) & (toxic_counts > 1))
    return Lexicon(terms.take(selected), evidence[selected], precision[selected])
