"""Runnable jobs over document tables, each taking ``(spark, data_dir)``.

``data_dir`` holds ``documents``, ``labels``, ``embeddings`` and ``benchmark`` as
``<name>.parquet``. Every job applies its operator to the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.llm.decontamination import contaminated_documents
from hourcast.llm.jaccard import similar_documents
from hourcast.llm.language import fit_language, identify_language
from hourcast.llm.lines import drop_shared_lines
from hourcast.llm.mixing import cycled_weights, mix_sources
from hourcast.llm.neighbours import nearest_neighbours
from hourcast.llm.passages import repeated_passages
from hourcast.llm.sharding import shard_documents
from hourcast.llm.toxicity import fit_toxicity, score_toxicity

SHARDS = [f"shard-{k:03d}" for k in range(64)]


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def fold(key: str, folds: int):
    """Stable fold of a row: crc32 of its key as text. A NULL key is in fold 0."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % folds, F.lit(0))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a mix of 150% of all words takes of every document, at most two epochs per source."""
    docs = table(spark, data_dir, "documents")
    return mix_sources(docs, cycled_weights(docs), share=1.5, max_epochs=2.0)


def similar_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents connected by a Jaccard similarity of at least 0.75 on five-word shingles."""
    return similar_documents(table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score of every document; a fifth of the labels is held out from fitting."""
    docs, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    model = fit_toxicity(docs, labels.filter(fold("doc_id", 5) != 0))
    return score_toxicity(docs, model).select(
        "doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; a quarter of the documents is held out from fitting."""
    docs = table(spark, data_dir, "documents")
    model = fit_language(docs.filter(fold("doc_id", 4) != 2))
    return identify_language(docs, model).select(
        "doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document among 64."""
    return shard_documents(table(spark, data_dir, "documents"), SHARDS).select("doc_id", "shard")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item."""
    return contaminated_documents(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth embedding among all embeddings."""
    vectors = table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, F.col("vec_id") % 100 == 0)


def repeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every passage of 50 words or more that a document shares with another one."""
    return repeated_passages(table(spark, data_dir, "documents"))


def without_shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's lines, how many of them ten documents or more have, and a digest of the rest."""
    return drop_shared_lines(table(spark, data_dir, "documents").select("doc_id", "text")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
