"""The whole chain from documents to training sequences."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.conftest import data_dir


def stored(spark, folder, rows):
    """Given documents and labels, cut down by ``rows``, as tables of their own."""
    for name in ("documents", "labels"):
        rows(spark.read.parquet(f"{data_dir('odd')}/{name}.parquet"), name).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_pipeline_packs_what_each_stage_keeps(spark, tmp_path):
    """Odd rows beside copies: of each group of copies, only the smallest id is packed."""
    copy = F.col("doc_id") + 10 ** 6

    def doubled(df, name):
        return df.union(df.withColumn("doc_id", copy)) if name == "documents" else df

    folder = stored(spark, tmp_path, doubled)
    docs = {r.doc_id: r for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    pieces = corpus_pipeline.run(spark, folder).collect()
    packed = {}
    for p in pieces:
        packed[p.doc_id] = packed.get(p.doc_id, 0) + p.n_bytes
    assert len(docs) / 5 < len(packed) and max(packed) < 10 ** 6
    assert all(size == len(docs[i].text.encode()) for i, size in packed.items())
    assert all(any(c.isalpha() for c in docs[i].text) for i in packed)
    sequences = {}
    for p in pieces:
        sequences.setdefault(p.sequence, []).append((p.start, p.start + p.n_bytes))
    for held in sequences.values():
        held.sort()
        assert held[-1][1] <= 8192 and all(a[1] <= b[0] for a, b in zip(held, held[1:]))


@pytest.mark.parametrize("given", ["documents", "labels"])
def test_pipeline_without_documents_or_labels(spark, tmp_path, given):
    folder = stored(spark, tmp_path, lambda df, name: df.limit(30 if name == given else 0))
    assert (corpus_pipeline.run(spark, folder).count() > 0) == (given == "documents")
