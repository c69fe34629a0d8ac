"""Language identification by sparse multinomial logistic regression on character n-grams.

Texts are encoded as TF-IDF vectors of hashed n-grams. The weights are trained with follow-the-
regularised-leader (FTRL) and L1 and L2 penalties (McMahan et al., "Ad Click Prediction", 2013),
which leaves most of them at zero. Tasks train on shards of the sample in parallel, and their states
are averaged after each epoch. Scores are calibrated by temperature scaling on held-out rows.
"""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    col,
    create_map,
    lit,
    pmod,
    rlike,
    xxhash64,
)

from lanewright.llm.batches import (
    Batches,
    to_list_array,
    releasing_memory,
    find_run_starts,
    sum_partition_arrays,
    chunk_text_batches,
    slice_by_text_size,
)
from lanewright.llm.steps import materialize_as_table, step_settings
from lanewright.operators.ordering import top_n_per_key

UNDETERMINED = "und"

# Bounds memory use: the model and each task's state grow with languages times buckets.
MAX_LANGUAGES = 256

ROWS_PER_SHARD = 2000
MINI_BATCH_SIZE = 8

# Every n-th sampled row of each language is held out for calibration.
CALIBRATE_EVERY = 5

# Counting n-grams takes about 50 bytes per character, so texts are vectorised in chunks of about
# TEXT_CHUNK_BYTES, and a chunk with a long text is read in windows of WINDOW_CHARS characters.
TEXT_CHUNK_BYTES = 1 << 17
WINDOW_CHARS = 1 << 18


@dataclass(frozen=True)
class LanguageTrainingConfig:
    """Hyperparameters for training a language identification model.

    Attributes:
        rows_per_language: Maximum number of distinct texts per language used to fit the weights,
            sampled by hash. Document frequencies are computed from all rows.
        longest_gram: Maximum n-gram length in characters; the minimum is 1.
        bucket_bits: N-grams are hashed into ``2 ** bucket_bits`` buckets. Must be at most 20.
        alpha, beta: A weight's learning rate is ``alpha / (beta + sqrt(sum of squared gradients))``.
        l1, l2: The elastic-net penalties.
    """

    rows_per_language: int = 4000
    longest_gram: int = 3
    bucket_bits: int = 17
    epochs: int = 3
    alpha: float = 1.0
    beta: float = 0.1
    l1: float = 0.02
    l2: float = 0.05


class _SparseVectors(NamedTuple):
    """A sparse matrix of ``count`` rows in coordinate (COO) format, sorted by row."""

    count: int
    rows: np.ndarray
    buckets: np.ndarray
    values: np.ndarray


def _iter_codepoint_windows(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield windows of code points, normalised to lower-case letters or spaces, with row indices."""
    padded = [f" {text or ''} " for text in texts.to_pylist()]
    joined = "".join(padded)
    offsets = np.cumsum([0, *map(len, padded)])
    for start in range(0, len(joined), WINDOW_CHARS):
        stop = start + WINDOW_CHARS
        codepoints = np.frombuffer(joined[start:stop].encode("utf-32-le"), np.uint32)
        rows = np.repeat(
            np.arange(len(padded), dtype=np.uint32), np.diff(offsets.clip(start, stop))
        )
        char_map = np.full(codepoints.max() + 1, ord(" "), np.uint32)
        for codepoint in np.flatnonzero(np.bincount(codepoints)).tolist():
            if unicodedata.category(chr(codepoint))[0] in "LM":
                char_map[codepoint] = ord(chr(codepoint).lower()[0])
        yield char_map[codepoints], rows


def _iter_ngram_keys(
    texts: pa.Array, config: LanguageTrainingConfig
) -> Iterator[np.ndarray]:
    """Yield the sorted, packed (row, bucket) keys of the n-grams that end in each window."""
    codepoints = rows = np.zeros(0, np.uint32)
    for new_codepoints, new_rows in _iter_codepoint_windows(texts):
        # Overlap the windows, since an n-gram or a run of spaces can cross a window boundary.
        overlap = min(config.longest_gram, len(codepoints))
        codepoints = np.append(codepoints[-overlap:], new_codepoints)
        rows = np.append(rows[-overlap:], new_rows << config.bucket_bits)
        keep = codepoints != ord(" ")
        keep[1:] = keep[1:] | keep[:-1] | (rows[1:] != rows[:-1])
        keep[0] = True
        codepoints, rows = codepoints[keep], rows[keep]
        keys = []
        hashes = np.zeros(len(codepoints), np.uint32)
        for offset in range(min(config.longest_gram, len(codepoints))):
            start = max(overlap - offset, 0)
            end = len(codepoints) - offset
            hashes = (
                (hashes[:end] ^ (hashes[:end] >> 15)) + codepoints[offset:]
            ) * np.uint32(0x9E3779B1)
            key = rows[start:end] | (hashes[start:] >> (32 - config.bucket_bits))
            keys.append(
                key[rows[start:end] == rows[start + offset :]] if offset else key
            )
        yield np.sort(np.concatenate(keys))


def _count_ngrams(texts: pa.Array, config: LanguageTrainingConfig) -> _SparseVectors:
    """Count each text's n-grams after lower-casing and collapsing non-letter runs to one space."""
    unique_keys = counts = np.zeros(0, np.int64)
    for window_index, keys in enumerate(_iter_ngram_keys(texts, config)):
        starts = find_run_starts(keys)
        unique_keys = np.append(unique_keys, keys[starts])
        counts = np.append(counts, np.diff(starts, append=len(keys)))
        if window_index:
            order = np.argsort(unique_keys, kind="stable")
            starts = find_run_starts(unique_keys[order])
            unique_keys = unique_keys[order[starts]]
            counts = np.add.reduceat(counts[order], starts)
    rows = unique_keys >> config.bucket_bits
    buckets = unique_keys & ((1 << config.bucket_bits) - 1)
    return _SparseVectors(len(texts), rows, buckets, counts)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _compute_logits(vectors: _SparseVectors, weights: np.ndarray) -> np.ndarray:
    num_rows, rows, buckets, values = vectors
    return np.column_stack(
        [np.bincount(rows, w[buckets] * values, num_rows) for w in weights]
    )


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """A fitted model: ``weights`` has a row per language and, like ``idf``, a column per bucket."""

    languages: tuple[str, ...]
    training: LanguageTrainingConfig
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def identify(self, text: Column | str) -> Column:
        """Return a struct of the predicted language, ``lang_pred``, and its probability, ``score``.

        Texts are never truncated. Null texts and texts without letters get ``und`` and 0, as do all
        texts if the model has no languages. Ties go to the language that sorts first.
        """

        def predict_batch(texts: pa.Array) -> pa.Array:
            label_ids = np.full(len(texts), len(self.languages))
            scores = np.zeros(len(texts))
            for text_slice in slice_by_text_size(texts) if self.languages else ():
                probs = _softmax(self.logits(texts[text_slice]) / self.temperature)
                has_alpha = [
                    any(map(str.isalpha, text or ""))
                    for text in texts[text_slice].to_pylist()
                ]
                label_ids[text_slice] = np.where(
                    has_alpha, probs.argmax(axis=1), label_ids[text_slice]
                )
                scores[text_slice] = np.where(has_alpha, probs.max(axis=1), 0)
            predictions = pa.array([*self.languages, UNDETERMINED]).take(label_ids)
            return pa.StructArray.from_arrays(
                [predictions, pa.array(scores)], ["lang_pred", "score"]
            )

        @arrow_udf("lang_pred string, score double")
        @releasing_memory
        def identify_language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return map(predict_batch, batches)

        return identify_language(text)

    def vectors(self, texts: pa.Array) -> _SparseVectors:
        """Return L2-normalised TF-IDF vectors with logarithmic term frequencies."""
        counts = _count_ngrams(texts, self.training)
        values = (1 + np.log(counts.values, dtype=np.float32)) * self.idf[
            counts.buckets
        ]
        norms = np.sqrt(np.bincount(counts.rows, values * values, counts.count))
        return counts._replace(values=values / norms[counts.rows])

    def logits(self, texts: pa.Array) -> np.ndarray:
        """Return the uncalibrated score of each text for each language."""
        chunks = (
            self.vectors(texts[s]) for s in slice_by_text_size(texts, TEXT_CHUNK_BYTES)
        )
        return np.concatenate(
            [_compute_logits(vectors, self.weights) for vectors in chunks]
        )

    def labels(self, languages: pa.Array) -> np.ndarray:
        """Return each language's class index, which is its row in ``weights``."""
        return pc.index_in(languages, pa.array(self.languages)).to_numpy()


def has_letter(text: Column | str) -> Column:
    """Return whether the text contains a letter in any script."""
    return rlike(text, lit(r"\p{L}"))


def train_language_model(
    docs: DataFrame, config: LanguageTrainingConfig = LanguageTrainingConfig()
) -> LanguageModel:
    """Train a model that predicts ``lang`` from ``text``; other columns are ignored.

    Rows with a null language or no letters are dropped. Duplicate texts all count towards document
    frequencies but are deduplicated for fitting. If there are no usable rows, the model has no
    languages.
    """
    labelled = docs.select("text", "lang").filter(
        col("lang").isNotNull() & has_letter("text")
    )
    counts_df = labelled.groupBy("lang").agg(
        F.count("*"), approx_count_distinct("text")
    )
    counts = counts_df.limit(MAX_LANGUAGES + 1).collect()
    distinct_counts = {lang: num_texts for lang, _, num_texts in counts}
    if len(distinct_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    num_buckets = 1 << config.bucket_bits

    def count_doc_freqs(batches: Batches) -> np.ndarray:
        freqs = np.zeros(num_buckets)
        for chunk in chunk_text_batches(batches, TEXT_CHUNK_BYTES):
            freqs += np.bincount(
                _count_ngrams(chunk["text"], config).buckets, minlength=num_buckets
            )
        return freqs

    with step_settings(docs.sparkSession):
        doc_freqs = sum_partition_arrays(
            labelled.select("text"), count_doc_freqs, (num_buckets,)
        )
    idf = 1 + np.log((1 + sum(num_rows for _, num_rows, _ in counts)) / (1 + doc_freqs))
    model = LanguageModel(
        tuple(sorted(distinct_counts)),
        config,
        idf,
        np.zeros((len(distinct_counts), num_buckets)),
    )
    if not distinct_counts:
        return model
    sample = materialize_as_table(
        _sample_per_language(labelled, distinct_counts, config.rows_per_language)
    )
    is_holdout = col("place") % CALIBRATE_EVERY == 0
    model = replace(model, weights=_fit_weights(model, sample.filter(~is_holdout)))
    return replace(
        model, temperature=_fit_temperature(model, sample.filter(is_holdout))
    )


def _sample_per_language(
    labelled: DataFrame, distinct_counts: dict[str, int], most: int
) -> DataFrame:
    """Sample up to ``most`` distinct texts per language, downsampling before the shuffle."""
    fractions = create_map(
        *(lit(x) for lang, n in distinct_counts.items() for x in (lang, most / n))
    )
    # The hash depends only on the text, so duplicates are kept or dropped together.
    uniform_hash = pmod(xxhash64("text"), lit(1 << 52)) / (1 << 52)
    sampled = labelled.withColumn("draw", uniform_hash).filter(
        col("draw") < fractions[col("lang")]
    )
    return top_n_per_key(sampled.distinct(), ["lang"], ["draw"], most, "place")


def _compute_ftrl_weights(
    linear: np.ndarray, grad_sq_sum: np.ndarray, config: LanguageTrainingConfig
) -> np.ndarray:
    """Return the weights that minimise the accumulated linearised loss plus the penalties."""
    thresholded = np.sign(linear) * np.maximum(np.abs(linear) - config.l1, 0)
    return -thresholded / (
        (config.beta + np.sqrt(grad_sq_sum)) / config.alpha + config.l2
    )


def _apply_ftrl_update(
    state: np.ndarray,
    batch: _SparseVectors,
    labels: np.ndarray,
    config: LanguageTrainingConfig,
) -> None:
    """Apply one FTRL step in place, updating only the buckets present in the mini-batch."""
    active_buckets, columns = np.unique(batch.buckets, return_inverse=True)
    linear, grad_sq_sum = state[:, :, active_buckets]
    weights = _compute_ftrl_weights(linear, grad_sq_sum, config)
    errors = _softmax(_compute_logits(batch._replace(buckets=columns), weights))
    errors[np.arange(batch.count), labels] -= 1
    gradient = np.stack(
        [np.bincount(columns, err[batch.rows] * batch.values) for err in errors.T]
    )
    new_grad_sq_sum = grad_sq_sum + gradient**2
    sigma = (np.sqrt(new_grad_sq_sum) - np.sqrt(grad_sq_sum)) / config.alpha
    state[:, :, active_buckets] = linear + gradient - sigma * weights, new_grad_sq_sum


def _fit_weights(model: LanguageModel, train_df: DataFrame) -> np.ndarray:
    total = train_df.count()
    shuffle_key = xxhash64("lang", "draw")
    shards = train_df.repartition(
        total // ROWS_PER_SHARD + 1, shuffle_key
    ).sortWithinPartitions(shuffle_key)
    state = np.zeros((2, *model.weights.shape), np.float32)
    for _ in range(model.training.epochs):
        state += _train_epoch(model, state, shards, total)
    return _compute_ftrl_weights(*state, model.training)


def _train_epoch(
    model: LanguageModel, state: np.ndarray, shards: DataFrame, total: int
) -> np.ndarray:
    """Return the state delta for one epoch, averaged over shards and weighted by row count."""

    def train_shard(batches: Batches) -> np.ndarray:
        local_state, num_rows = state.copy(), 0
        for chunk in chunk_text_batches(batches):
            num_rows += len(chunk)
            for start in range(0, len(chunk), MINI_BATCH_SIZE):
                batch = chunk[start : start + MINI_BATCH_SIZE]
                _apply_ftrl_update(
                    local_state,
                    model.vectors(batch["text"]),
                    model.labels(batch["lang"]),
                    model.training,
                )
        return (local_state - state) * (num_rows / max(total, 1))

    return sum_partition_arrays(shards, train_shard, state.shape)


def _fit_temperature(model: LanguageModel, holdout_df: DataFrame) -> float:
    """Return the temperature that minimises cross-entropy, or 1 if there are no rows.

    Labels are smoothed as if one extra row were misclassified. Otherwise a perfectly classified
    holdout set would drive the temperature to zero.
    """

    @releasing_memory
    def score_batches(batches: Batches) -> Batches:
        for chunk in chunk_text_batches(batches):
            logits = model.logits(chunk["text"])
            logit_lists = to_list_array(logits.ravel(), [logits.shape[1]] * len(chunk))
            yield pa.record_batch(
                [model.labels(chunk["lang"]), logit_lists], ["label", "logits"]
            )

    scored = holdout_df.mapInArrow(
        score_batches, "label int, logits array<double>"
    ).toArrow()
    if not len(scored):
        return 1.0
    logits = pc.list_flatten(scored["logits"]).to_numpy().reshape(len(scored), -1)
    smoothing = 1 / (len(scored) + 2)
    targets = np.full(logits.shape, smoothing / logits.shape[1])
    targets[np.arange(len(scored)), scored["label"].to_numpy()] += 1 - smoothing

    def cross_entropy(temperature: float) -> float:
        return -(targets * np.log(_softmax(logits / temperature) + 1e-300)).sum()

    return float(min(np.geomspace(0.05, 20, 121), key=cross_entropy))
