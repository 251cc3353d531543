"""From raw documents to packed training sequences.

The stages, in order: drop documents without a recognisable language, drop those
of poor quality, keep one of each group of near copies, mix the sources to their
target weights, and pack the texts into sequences.  Every stage works on all
documents that the one before it kept, and its result is written before the next
one reads it.  ``run(spark, folder)`` applies them to ``<folder>/documents.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderclock.llm import fingerprints, language_id, mixing, packing, quality
from tenderclock.llm.shared import table
from tenderclock.session import written as saved


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in which a language is recognised; those without any letters go."""
    found = language_id.predict_language(F.col("text"), language_id.learn_references(docs))
    return docs.filter(found["lang_pred"] != language_id.UNKNOWN)


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose probability of good quality is at least 0.3."""
    model = quality.learn_quality(docs, table(spark, folder, "labels"))
    return docs.filter(quality.quality_score(F.col("text"), model) >= 0.3)


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document of the smallest id of each group of near copies."""
    return fingerprints.keep_one(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, reordered so that each stretch holds the sources at their target weights.

    No document is left out or repeated, so the only weights that can hold from
    the first stretch to the last are the sources' shares of all bytes.
    """
    return mixing.in_mixed_order(docs, smoothing=1.0)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences, stretch by stretch of the mix."""
    return packing.pack_documents(docs, in_order=True)


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("near copies", one_of_each_group),
    ("mixing", mixed_sources),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), f"pipeline-{name.replace(' ', '-')}")
    return docs
