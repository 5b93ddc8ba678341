"""A corpus pipeline: from raw documents to placed, mixed, clean training documents.

Each stage reads what the one before it kept and returns the columns of ``documents``; the last
adds the shard. ``run`` applies all stages, writing every result to the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hourcast.llm.decontamination import drop_contaminated
from hourcast.llm.jaccard import drop_similar
from hourcast.llm.mixing import apply_mix, cycled_weights, mix_sources
from hourcast.llm.queries import SHARDS, table
from hourcast.llm.sharding import shard_documents
from hourcast.llm.toxicity import drop_toxic, fit_toxicity
from hourcast.session import work_dir


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a model fitted on the labelled ones calls toxic."""
    return drop_toxic(docs, fit_toxicity(docs, table(spark, sf_dir, "labels")))


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group connected by a Jaccard similarity of 0.75."""
    return drop_similar(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and sample documents until the sources stand in the wanted proportion."""
    return apply_mix(docs, mix_sources(docs, cycled_weights(docs), share=1.5, max_epochs=2.0))


def placed_in_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the shard of every document."""
    return shard_documents(docs, SHARDS)


STAGES = [
    ("toxicity", without_toxic),
    ("near copies", without_near_copies),
    ("benchmark decontamination", without_benchmark),
    ("source mix", mixed_sources),
    ("sharding", placed_in_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to the documents under ``sf_dir`` and return the last one's result."""
    folder, docs = work_dir(spark, "corpus"), table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
