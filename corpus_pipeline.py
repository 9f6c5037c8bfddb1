"""From raw documents to packed training sequences.

Each stage takes all documents that its predecessor kept, as written to
Parquet, and returns those that go on with their columns unchanged; the last
returns where each piece of text lies in the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm import exact_dedup, mixing, ngram_join, packing, quality_classifier
from sluice.operators.joins import broadcast_if_small
from sluice.session import scratch_path
from sluice.sources.tables import read_table


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts.  It learns from the whole labelled table."""
    labels = quality_classifier.training_labels(spark, sf_dir, "quality")
    model = quality_classifier.fit_quality(read_table(spark, sf_dir, "documents"), labels)
    return quality_classifier.accepted(docs, model)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each set of equal texts."""
    return exact_dedup.drop_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest id.

    Where rows with different texts share an id, all of them stay if one of them does, so no text is lost.
    """
    leader = F.max("component_id").alias("leader")
    later = ngram_join.ngram_components(docs).groupBy("doc_id").agg(leader).where("doc_id != leader").select("doc_id")
    return docs.join(broadcast_if_small(later.checkpoint()), "doc_id", "left_anti").select(*docs.columns)


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that languages reach their target shares of tokens.

    Poor text is gone by now, so the languages share its target.
    """
    labels = mixing.domain_labels(docs, quality_classifier.training_labels(spark, sf_dir, "quality"))
    return mixing.apply_mix(docs, mixing.fit_mix(docs, labels.where(F.col("label") != mixing.LOW_QUALITY)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents placed in sequences of 2048 tokens."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality classifier", keep_good_text),
    ("exact dedup", drop_exact_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("mixing sources to target weights", mix_domains),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table, each written as Parquet and read again."""
    docs = read_table(spark, sf_dir, "documents")
    folder = scratch_path(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
