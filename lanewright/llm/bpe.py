"""Byte-level BPE tokenization using a lookup table of distinct words.

Spark splits the texts into words once and stores them in dictionary-encoded blocks: a block's
distinct words, plus a dictionary index for every position in its documents. Each distinct word in
the corpus is encoded once, and its token ids are joined back to the blocks. A bounded number of the
most frequent words use a broadcast join; only the rest are shuffled. Texts and blocks are never
shuffled.
"""

import json
import os
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_repeat,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    flatten,
    floor,
    get,
    length,
    lit,
    log2,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructType
from tokenizers import AddedToken, Tokenizer, models, pre_tokenizers

from lanewright.llm.batches import (
    Batches,
    to_list_array,
    slice_by_weight,
    get_list_lengths,
    release_memory,
    releasing_memory,
    rebatch_by_group,
)
from lanewright.llm.steps import BucketedTable, materialize_as_table
from lanewright.operators.skew import salted_join
from lanewright.sources.folders import new_folder_path
from lanewright.sources.tables import quoted

# Size limits for the broadcast table. A word never has more token ids than bytes.
MAX_FREQUENT_WORDS = 500_000
MAX_FREQUENT_WORD_BYTES = 24

# Approximate number of words per block. Documents are never split across blocks.
BLOCK_WORDS = 1 << 20
BLOCK_SCHEMA = "words array<string>, layout binary"

# Approximate batch size when regrouping exploded rows.
FOLD_ROWS = 100_000

# Unicode whitespace, and the pre-tokenization pattern of byte-level BPE.
_WHITESPACE_CHARS = r"\x09-\x0D\x85\p{Z}"
_WORD_PATTERN = (
    r" ?\p{L}+|'(?:s|t|re|ve|m|ll|d)| ?\p{N}+"
    rf"| ?[^{_WHITESPACE_CHARS}\p{{L}}\p{{N}}]+|[{_WHITESPACE_CHARS}]+(?![^{_WHITESPACE_CHARS}])|[{_WHITESPACE_CHARS}]+"
)
# Splits only at the start of whitespace, which is a word boundary regardless of what precedes it.
_PHRASE_PATTERN = (
    rf"[{_WHITESPACE_CHARS}]*+[^{_WHITESPACE_CHARS}]+|[{_WHITESPACE_CHARS}]+"
)


class ByteBpe:
    """Byte-level BPE encoder and decoder whose output matches the ``tokenizers`` library.

    Special tokens in the text are encoded to their ids and preserved on decoding; none are added.
    Truncation and padding settings in the tokenizer file are ignored.

    Args:
        file: The tokenizer's JSON file, read on the driver.
        folder: Base directory for a relative ``file``. Defaults to the ``TOKENIZER_DIR``
            environment variable.
    """

    def __init__(self, file: str, folder: str | None = None) -> None:
        folder = os.environ.get("TOKENIZER_DIR", "") if folder is None else folder
        spec = json.loads(Path(folder, file).read_text(encoding="utf-8"))
        _validate_tokenizer_spec(spec)
        self._source = json.dumps(spec)
        self._special = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        self._vocabulary = spec["model"]["vocab"] | self._special

    def words(self, text: Column) -> Column:
        """Split text into words that can be encoded independently; null gives an empty array.

        Spark cannot determine word boundaries in text that contains a special token or a character
        missing from this JVM's Unicode tables. Such text is split on whitespace only, and the
        tokenizer splits it further.
        """
        needs_fallback = (octet_length(text) != length(text)) & text.rlike(r"\p{Cn}")
        for token in self._special:
            needs_fallback |= text.contains(token)
        pattern = when(needs_fallback, _PHRASE_PATTERN).otherwise(_WORD_PATTERN)
        return regexp_extract_all(coalesce(text, lit("")), pattern, 0)

    def word_table(self, words: DataFrame) -> DataFrame:
        """Return each distinct ``word`` with its row count (``uses``) and token ``ids``."""
        spec_broadcast = words.sparkSession.sparkContext.broadcast(self._source)

        @releasing_memory
        def encode_words(batches: Batches) -> Batches:
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            tokenizer = None
            for batch in batches:
                tokenizer = tokenizer or _build_uncached_tokenizer(
                    json.loads(spec_broadcast.value)
                )
                batch_words = batch["word"].to_pylist()
                ids = [
                    e.ids
                    for e in tokenizer.encode_batch_fast(
                        batch_words, add_special_tokens=False
                    )
                ]
                yield batch.append_column("ids", pa.array(ids, pa.list_(pa.int32())))

        word_counts = words.groupBy("word").agg(F.count("*").alias("uses"))
        return word_counts.mapInArrow(
            encode_words, "word string, uses bigint, ids array<int>"
        )

    def piece_table(self, spark: SparkSession) -> DataFrame:
        """Return a lookup table from each vocabulary ``id`` to its raw bytes (``piece``)."""
        printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        non_printable = sorted(set(range(0x100)).difference(printable))
        char_to_byte = {chr(byte): byte for byte in printable}
        char_to_byte |= {
            chr(0x100 + offset): byte for offset, byte in enumerate(non_printable)
        }
        pieces = [
            (
                bytes(map(char_to_byte.get, token))
                if char_to_byte.keys() >= set(token)
                else token.encode()
            )
            for token in self._vocabulary
        ]
        columns = {
            "id": pa.array(self._vocabulary.values(), pa.int32()),
            "piece": pieces,
        }
        return spark.createDataFrame(pa.table(columns))

    def encode(
        self, docs: DataFrame, frequent_words: int = MAX_FREQUENT_WORDS
    ) -> DataFrame:
        """Tokenize the full ``text`` of each row, returning its ``doc_id`` and token ``ids``.

        Null or empty text yields no tokens. Rows with a null ``doc_id`` and duplicate rows are
        encoded like any others. Empty input returns no rows, and other columns are ignored.

        Args:
            frequent_words: Maximum number of words to broadcast. Affects only the query plan,
                never the result.
        """
        spark = docs.sparkSession
        doc_words = docs.select("doc_id", self.words(col("text")).alias("words"))
        folder = new_folder_path(spark, "word-blocks")
        block_id = monotonically_increasing_id()
        blocks = BucketedTable(spark, folder, f"{BLOCK_SCHEMA}, block bigint", "block")
        blocks.append(
            doc_words.mapInArrow(_pack_blocks, BLOCK_SCHEMA).withColumn(
                "block", block_id
            )
        )
        words = blocks.read().select(
            "block", posexplode("words").alias("place", "word")
        )
        word_lookup = materialize_as_table(self.word_table(words))
        frequent_lookup = broadcast(
            _select_frequent_words(word_lookup, frequent_words).select("word", "ids")
        )
        rare_words = words.join(frequent_lookup.select("word"), "word", "left_anti")
        word_counts = word_lookup.select("word", col("uses").alias("count"))
        rare_encoded = salted_join(
            rare_words, word_lookup, ["word"], ["block"], counted=word_counts
        )
        rare_ids = materialize_as_table(rare_encoded.select("block", "place", "ids"))
        sorted_entries = sort_array(collect_list(struct("place", "ids"))).alias("rare")
        rare_by_block = materialize_as_table(
            rare_ids.repartition("block").groupBy("block").agg(sorted_entries)
        )
        exploded = _explode_zipped(
            blocks.read().join(rare_by_block, "block", "left"),
            word=col("words"),
            rare=_to_dense_array(col("rare")),
            layout=array("layout"),
        )
        encoded_words = exploded.join(frequent_lookup, "word", "left").select(
            "place", "layout", coalesce("ids", "rare").alias("ids")
        )

        @releasing_memory
        def gather_ids(batches: Batches) -> Batches:
            for batch, starts in _regroup_exploded_rows(batches):
                for start in starts:
                    doc_ids, counts, word_indices = _unpack_layout(
                        batch["layout"][start].as_py()
                    )
                    indices_by_doc = to_list_array(word_indices, counts)
                    for chunk in slice_by_weight(counts + 1, FOLD_ROWS):
                        ids = batch["ids"][start:].take(indices_by_doc[chunk].flatten())
                        ends = np.append(0, np.cumsum(get_list_lengths(ids)))[
                            np.cumsum(counts[chunk])
                        ]
                        ids_by_doc = to_list_array(
                            ids.flatten(), np.diff(ends, prepend=0)
                        )
                        yield pa.record_batch(
                            [doc_ids[chunk], ids_by_doc], ["doc_id", "ids"]
                        )

        schema = StructType().add("doc_id", docs.schema["doc_id"].dataType)
        return encoded_words.mapInArrow(
            gather_ids, schema.add("ids", ArrayType(IntegerType()))
        )

    def decode(self, encoded: DataFrame) -> DataFrame:
        """Replace the ``ids`` column with the decoded ``text``, overwriting any existing ``text``.

        Null and empty arrays decode to an empty string. Null and unknown ids are skipped, and
        invalid UTF-8 becomes replacement characters. The vocabulary is broadcast, so no rows are
        shuffled.
        """
        other_columns = [
            name for name in encoded.columns if name.lower() not in ("ids", "text")
        ]
        # Join each distinct id once per document; only its first exploded row holds the other data.
        aliases = {f"other{i}": quoted(name) for i, name in enumerate(other_columns)}
        first_row_columns = {
            alias: array(name) for alias, name in {**aliases, "ids": "ids"}.items()
        }
        with_pieces = (
            _explode_zipped(encoded, id=array_distinct("ids"), **first_row_columns)
            .join(broadcast(self.piece_table(encoded.sparkSession)), "id", "left")
            .withColumn("ids", coalesce("ids", array()))
        )

        @releasing_memory
        def gather_text(batches: Batches) -> Batches:
            for batch, starts in _regroup_exploded_rows(batches):
                first_rows = batch.take(starts)
                pieces = batch["piece"].take(
                    pc.index_in(first_rows["ids"].flatten(), batch["id"])
                )
                pieces_by_doc = to_list_array(
                    pieces.fill_null(b""), get_list_lengths(first_rows["ids"])
                )
                raw_texts = pc.binary_join(
                    pieces_by_doc, pa.scalar(b"", pieces.type)
                ).to_pylist()
                texts = pa.array(
                    [text.decode(errors="replace") for text in raw_texts], pa.string()
                )
                yield pa.record_batch(
                    [*first_rows.select([*aliases]).columns, texts],
                    [*other_columns, "text"],
                )

        schema = StructType([encoded.schema[name] for name in other_columns]).add(
            "text", StringType()
        )
        return with_pieces.mapInArrow(gather_text, schema.toNullable())


def _validate_tokenizer_spec(spec: dict) -> None:
    """Raise ``ValueError`` if a word's token ids could depend on the surrounding text."""
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    model = spec["model"]
    added_tokens_supported = not any(
        token["lstrip"] or token["rstrip"] or re.search(r"\s", token["content"])
        for token in spec["added_tokens"]
    )
    if not (
        model.get("type") == "BPE"
        and not model.get("dropout")
        and not spec.get("normalizer")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and added_tokens_supported
    ):
        raise ValueError("only plain byte-level BPE can be encoded word by word")


def _build_uncached_tokenizer(spec: dict) -> Tokenizer:
    """Build a tokenizer with no word cache from a spec that passes ``_validate_tokenizer_spec``.

    Caching does not help with distinct words, and the library retains the cache after the tokenizer
    is freed, so Python worker memory would grow with every task. A tokenizer loaded from JSON
    always has a cache.
    """
    model_args = {
        name: value for name, value in spec["model"].items() if value is not None
    }
    del model_args["type"]
    pairs = (
        pair.split(" ") if isinstance(pair, str) else pair
        for pair in model_args.pop("merges")
    )
    tokenizer = Tokenizer(
        models.BPE(merges=list(map(tuple, pairs)), cache_capacity=0, **model_args)
    )
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    fields = ("content", "single_word", "normalized", "special")
    added = [
        AddedToken(**{name: token[name] for name in fields})
        for token in spec["added_tokens"]
    ]
    tokenizer.add_tokens(added)
    return tokenizer


def _select_frequent_words(word_lookup: DataFrame, most: int) -> DataFrame:
    """Return up to ``most`` short words, using the lowest frequency cutoff within that limit."""
    short_words = word_lookup.filter(octet_length("word") <= MAX_FREQUENT_WORD_BYTES)
    frequency_bin = floor(8 * log2("uses"))
    cutoff, num_words = -1, 0
    for bin_index, count in sorted(
        short_words.groupBy(frequency_bin).count().collect(), reverse=True
    ):
        num_words += count
        if num_words > most:
            cutoff = bin_index
            break
    return short_words.filter(frequency_bin > cutoff)


def _to_dense_array(entries: Column) -> Column:
    """Convert sorted sparse (``place``, ``ids``) entries to a dense array with nulls in gaps."""

    def pad_entry(entry: Column, index: Column) -> Column:
        previous = coalesce(get(entries, index - 1)["place"], lit(-1))
        gap = array_repeat(lit(None).cast("array<int>"), entry["place"] - previous - 1)
        return array_append(gap, entry["ids"])

    return flatten(transform(entries, pad_entry))


@releasing_memory
def _pack_blocks(batches: Batches) -> Batches:
    """Pack rows of ``doc_id`` and ``words`` into blocks with ``BLOCK_SCHEMA``."""
    buffer, size = [], 0
    for batch in batches:
        weights = get_list_lengths(batch["words"]) + 1
        for chunk in slice_by_weight(weights, max(BLOCK_WORDS // 8, 1)):
            buffer.append(batch[chunk])
            size += weights[chunk].sum()
            if size >= BLOCK_WORDS:
                yield _block(pa.concat_batches(buffer))
                buffer, size = [], 0
                release_memory()
    if buffer:
        yield _block(pa.concat_batches(buffer))


def _block(docs: pa.RecordBatch) -> pa.RecordBatch:
    """Build a block, indexing words by frequency and storing byte planes to improve compression."""
    words = docs["words"].flatten().dictionary_encode()
    order = np.argsort(-np.bincount(words.indices), kind="stable")
    word_indices = np.argsort(order).astype("<i4")[words.indices.to_numpy()]
    planes = word_indices.view(np.uint8).reshape(-1, 4).T.ravel()
    columns = {
        "doc_id": docs["doc_id"],
        "counts": get_list_lengths(docs["words"]),
        "planes": planes,
    }
    layout = pa.record_batch(
        {name: to_list_array(values, [len(values)]) for name, values in columns.items()}
    )
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd")
    with pa.ipc.new_stream(sink, layout.schema, options=options) as writer:
        writer.write_batch(layout)
    dictionary = to_list_array(words.dictionary.take(order), [len(order)])
    return pa.record_batch(
        {"words": dictionary, "layout": [sink.getvalue().to_pybytes()]}
    )


def _unpack_layout(layout: bytes) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return a block's document ids, their word counts, and each position's dictionary index."""
    columns = pa.ipc.open_stream(layout).read_next_batch().columns
    doc_ids, counts, planes = (column.flatten() for column in columns)
    return (
        doc_ids,
        counts.to_numpy(),
        planes.to_numpy().reshape(4, -1).T.ravel().view("<i4"),
    )


def _explode_zipped(df: DataFrame, **arrays: Column) -> DataFrame:
    """Zip the arrays and explode them to one row per index (``place``) of the longest array."""
    non_null_arrays = (
        coalesce(items, array()).alias(name) for name, items in arrays.items()
    )
    entries = posexplode_outer(arrays_zip(*arrays)).alias("place", "entry")
    return df.select(*non_null_arrays).select(entries).select("place", "entry.*")


def _regroup_exploded_rows(
    batches: Batches,
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch ``_explode_zipped`` output by source row, yielding batches and group start offsets.

    Explode and broadcast join both preserve row order, so regrouping needs no shuffle or sort.
    The positions are still validated as a safeguard.
    """

    def find_group_starts(batch: pa.RecordBatch) -> np.ndarray:
        positions = batch["place"].fill_null(0).to_numpy()
        if ((positions != 0) & (np.diff(positions, prepend=-1) != 1)).any():
            raise RuntimeError("exploded rows arrived out of order")
        return np.flatnonzero(positions == 0)

    for batch_with_starts in rebatch_by_group(batches, find_group_starts, FOLD_ROWS):
        release_memory()
        yield batch_with_starts
