"""Runnable jobs over the tables of documents, vectors and web pages.

Each takes a session and the folder that holds ``<table>.parquet`` and returns one
row per input row (or per result), computed over the whole table.  Written files
go to the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderclock.llm import (decontamination, fingerprints, language_id, mixing, near_vectors, packing, quality,
                             token_counts, token_files, vector_codes, vector_search, warc, whitening)
from tenderclock.llm.shared import id_remainder, table
from tenderclock.session import new_run_dir


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Vectors of one label with a cosine of 0.98 or more, as components with link counts."""
    return near_vectors.near_duplicates(table(spark, folder, "embeddings"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    documents = table(spark, folder, "documents")
    held_out = id_remainder("doc_id", 4) == 2
    references = language_id.learn_references(documents.filter(~held_out))
    return language_id.identify_languages(documents, references).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, learned from four fifths of the labelled ones."""
    documents = table(spark, folder, "documents")
    held_out = id_remainder("doc_id", 5) == 0
    model = quality.learn_quality(documents, table(spark, folder, "labels").filter(~held_out))
    return quality.score_quality(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted")


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's place in a stream that mixes all sources to their target weights."""
    return mixing.mix_sources(table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Each piece's training sequence of 8,192 bytes, one per source and duplicate cluster."""
    return packing.pack_documents(table(spark, folder, "documents"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprints of all documents and the components they form within three bits."""
    return fingerprints.near_duplicates(table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five highest inner products of every fiftieth vector with all others."""
    vectors = table(spark, folder, "embeddings")
    return vector_search.top_k(vectors, vectors.filter(F.col("vec_id") % 50 == 0))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, read the archives back and describe each record."""
    archives = new_run_dir(spark, "archives")
    index = warc.write_archives(table(spark, folder, "pages"), archives)
    found = warc.read_archives(spark, index, archives)

    def page(urn: str) -> F.Column:
        return F.nullif(F.substring_index(urn, ":", -1), F.lit("")).cast("long")

    return found.select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                        page("refers_to").alias("refers_to"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Word-piece counts of every document by greedy longest matching."""
    pieces = token_counts.read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return token_counts.count_tokens(table(spark, folder, "documents"), pieces)


def token_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' token ids, read the files back and describe each document."""
    files = new_run_dir(spark, "token-files")
    token_files.write_token_files(table(spark, folder, "documents"),
                                  os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), files,
                                  special_tokens=True)
    return token_files.with_checksum(token_files.read_token_files(spark, files)).withColumnRenamed("id", "doc_id")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """What every document shares with the benchmark texts, in windows of ten words."""
    found = decontamination.find_benchmark_passages(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", F.size("hits").cast("long").alias("n_hit"),
                        F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
                        (F.size("hits") > 0).alias("contaminated"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector along the sixteen leading principal components, scaled to unit variance."""
    return whitening.whiten(table(spark, folder, "embeddings")).withColumn("deviation", F.col("deviation").cast("long"))


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector as sixteen codebook entries, with its error and that of its label."""
    coded = vector_codes.with_label_error(vector_codes.encode_vectors(table(spark, folder, "embeddings")))
    return coded.select("vec_id", "code", "error", "label_error", F.col("codebooks").alias("codebooks_sha256"))
