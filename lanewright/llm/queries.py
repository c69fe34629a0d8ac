"""Queries that run each corpus operator on its full input table, given ``(spark, data_dir)``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, length, lower, sha2, size

from lanewright.llm.bpe import ByteBpe
from lanewright.llm.chat import format_chats
from lanewright.llm.corpus import is_in_fold, read_table
from lanewright.llm.exact_dedup import DigestIndex, deduplicate
from lanewright.llm.html_text import main_text
from lanewright.llm.language import train_language_model
from lanewright.llm.mixing import mix_sources
from lanewright.llm.near_dedup import cluster_near_duplicates
from lanewright.llm.neighbours import NeighbourIndex
from lanewright.llm.shingles import SimilarityConfig
from lanewright.llm.toxicity import train_toxicity_model
from lanewright.sources.folders import new_folder_path

SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER_FILE = "byte_bpe_50k.json"


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a fifth of the labels from training."""
    docs_df = read_table(spark, data_dir, "documents")
    is_held_out = is_in_fold(5, 0)
    model = train_toxicity_model(
        docs_df, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    predicted = (col("score") >= 0.5).cast("int")
    return model.score(docs_df).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for every twentieth vector."""
    embeddings_df = read_table(spark, data_dir, "embeddings")
    return NeighbourIndex(embeddings_df).search(
        embeddings_df.filter("vec_id % 20 = 0"), 20
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words taken from each document for a corpus-sized source mix."""
    mix = mix_sources(read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS)
    return mix.usage().select("doc_id", "size", "source_size", "target", "taken")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    bpe = ByteBpe(TOKENIZER_FILE)
    encoded_df = bpe.encode(read_table(spark, data_dir, "documents")).withColumns(
        {
            "n_tokens": size("ids").cast("bigint"),
            "ids_sha256": sha2(array_join(col("ids").cast("array<string>"), ","), 256),
        }
    )
    return (
        bpe.decode(encoded_df)
        .withColumn("decoded_sha256", sha2("text", 256))
        .drop("text")
    )


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as ChatML after a minimum-cost repair of its roles."""
    return format_chats(read_table(spark, data_dir, "conversations"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained among its exact duplicates, ignoring ASCII case."""
    index = DigestIndex(spark, new_folder_path(spark, "digests"))
    return deduplicate(read_table(spark, data_dir, "documents"), index).select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        lower(F.hex("digest")).alias("text_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents, linking pairs whose three-word shingles have Jaccard similarity >= 90%."""
    docs_df = read_table(spark, data_dir, "documents")
    clusters_df = cluster_near_duplicates(
        docs_df, SimilarityConfig(words=3, percent=90)
    )
    return clusters_df.select("doc_id", "n_shingles", "component_id")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages_df = read_table(spark, data_dir, "pages")
    texts_df = pages_df.select("page_id", "url", main_text("html").alias("text"))
    return texts_df.withColumn("n_chars", length("text").cast("bigint"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs_df = read_table(spark, data_dir, "documents")
    is_held_out = is_in_fold(4, 2)
    prediction = train_language_model(docs_df.filter(~is_held_out)).identify("text")
    predictions_df = docs_df.select(
        "doc_id", is_held_out.alias("held_out"), prediction.alias("guess")
    )
    return predictions_df.select("doc_id", "held_out", "guess.*")
