"""Prepare a text corpus for training: five stages, each written before the next reads it.

Toxic documents go, then all but one of equal texts, then all but one of nearly
equal texts; sources are mixed to target weights; what is left is packed into
sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinodex.llm import exact_dedup, mixing, packing, simhash, toxicity
from kinodex.session import staged


def keep_first(docs: DataFrame, classes: DataFrame) -> DataFrame:
    """``docs`` without the rows whose class ``(doc_id, keep_id)`` names another document.

    Of repeated rows with one doc_id, one stays. Documents without an id cannot be
    told apart, so all of them stay.
    """
    ids = classes.where("doc_id is not null").groupBy("doc_id").agg((F.col("doc_id") != F.min("keep_id")).alias("gone"), F.count("*").alias("times"))
    marked = staged(ids.where("gone or times > 1"), "dropped")
    kept = docs.join(marked, "doc_id", "left_anti")
    again = marked.where("not gone")
    return kept if again.isEmpty() else kept.union(docs.join(again, "doc_id", "left_semi").dropDuplicates(["doc_id"]))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score is below 0.7."""
    model = toxicity.train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(toxicity.scorer(model)("text") < 0.7)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of equal texts, the document with the smallest id."""
    return keep_first(docs, exact_dedup.exact_duplicates(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of texts with fingerprints linked at 4 bits or fewer, the document with the smallest id."""
    return keep_first(docs, simhash.near_duplicates(docs).withColumnRenamed("component_id", "keep_id"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix takes them: never, once or twice."""
    plan = mixing.mixing_plan(mixing.document_sizes(docs))
    return mixing.repeated(docs, plan)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places of all documents' pieces in sequences of at most 4096 tokens."""
    return packing.packed_pieces(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents; the result reads the last stage's table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
