"""Pipeline that turns raw documents into a deduplicated, mixed and tokenized training corpus.

Every stage is a function of ``(spark, docs, sf_dir)`` that processes all input rows and fits any
model or statistics it needs on them. All stages but the last preserve the input columns, whatever
their names. Deduplication treats rows with the same ``doc_id`` and ``text`` as one document. Any
column may be null, texts are never truncated, and every stage accepts an empty table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, sha2, size

from lanewright.llm.bpe import ByteBpe
from lanewright.llm.corpus import read_table, select_rows
from lanewright.llm.exact_dedup import DigestIndex, deduplicate
from lanewright.llm.language import has_letter, train_language_model
from lanewright.llm.mixing import mix_sources
from lanewright.llm.near_dedup import cluster_near_duplicates
from lanewright.llm.queries import SOURCE_WEIGHTS, TOKENIZER_FILE
from lanewright.llm.steps import materialize_as_table
from lanewright.sources.folders import new_folder_path

# Keep a document if its top language is at least as probable as all others combined.
MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters, or match none of the languages in ``lang``.

    If no row has a language label, every text that contains a letter is kept.
    """
    model = train_language_model(docs)
    if not model.languages:
        return docs.filter(has_letter("text"))
    return docs.filter(model.identify("text")["score"] >= MIN_LANGUAGE_SCORE)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact duplicates, ignoring ASCII case and keeping the document with the largest id."""
    decisions = deduplicate(docs, DigestIndex(spark, new_folder_path(spark, "digests")))
    return select_rows(docs, decisions.filter("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (80% overlap of five-word shingles)."""
    return select_rows(docs, cluster_near_duplicates(docs).filter("leads"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample whole documents so each source gets its target share of words."""
    return mix_sources(docs, SOURCE_WEIGHTS).documents(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every text and decode it again so the round trip can be verified.

    Returns:
        Each row's ``doc_id``, token ``ids``, token count (``n_tokens``) and the hash of the
        decoded text (``decoded_sha256``).
    """
    bpe = ByteBpe(TOKENIZER_FILE)
    # Decoding replaces ``ids``, so copy the column first.
    decoded = bpe.decode(bpe.encode(docs).withColumn("tokens", col("ids")))
    return decoded.select(
        "doc_id",
        col("tokens").alias("ids"),
        size("tokens").cast("bigint").alias("n_tokens"),
        sha2("text", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("source_mix", mix_to_weights),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_as_table(stage(spark, docs, sf_dir))
    return docs
