"""Vector operators against brute force, and archives against what went into them."""

import base64
import hashlib

import numpy as np
from pyspark.sql import functions as F

from tenderclock.llm import near_vectors, vector_search, warc
from tests.conftest import data_dir
from tests.llm.test_documents import smallest_reachable

SCHEMA = "vec_id long, embedding array<float>, label int, n_links long, score long"


def odd_vectors(spark, dims=12, count=400):
    """Made-up vectors: clusters of near copies, exact copies, and every kind of unusable row."""
    draw = np.random.default_rng(4)
    centres = draw.normal(size=(12, dims))
    rows = [(i, (centres[i % 12] + draw.normal(size=dims) * 0.12).tolist(), int(i % 12 // 4), 1, 1) for i in range(count)]
    rows += [(count + i, rows[5][1], rows[5][2], 1, 1) for i in range(40)]
    bad = [None, [], [0.0] * dims, [float("nan")] * dims, [float("inf")] + [1.0] * (dims - 1), [None] + [1.0] * (dims - 1),
           [1.0, 2.0], [1e30] * dims]
    rows += [(1000 + i, v, 0, None, None) for i, v in enumerate(bad)]
    return spark.createDataFrame([*rows, (2000, rows[0][1], None, 1, 1), (None, rows[0][1], 0, 1, 1)], SCHEMA).repartition(4)


def test_near_duplicate_vectors_match_brute_force(spark):
    df = odd_vectors(spark)
    rows = [r for r in df.collect() if r.vec_id is not None]
    usable = [r for r in rows if r.embedding and r.label is not None and None not in r.embedding
              and np.isfinite(r.embedding).all() and any(r.embedding)]
    linked = []
    for i, a in enumerate(usable):
        for b in usable[:i]:
            if a.label == b.label and len(a.embedding) == len(b.embedding):
                x, y = np.array(a.embedding, float), np.array(b.embedding, float)
                if x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= 0.98:
                    linked.append((a.vec_id, b.vec_id))
    ids = [r.vec_id for r in rows]
    group, count = smallest_reachable(ids, linked), {i: 0 for i in ids}
    for pair in linked:
        for i in pair:
            count[i] += 1
    assert sum(count.values()) > 2000
    for block in (37, 2048):
        found = near_vectors.near_duplicates(df, block=block)
        rows = found.collect()
        assert len(rows) == df.count()
        for r in rows:
            if r.vec_id is not None:
                assert (r.n_links, r.component_id, r.kept) == (count[r.vec_id], group[r.vec_id], group[r.vec_id] == r.vec_id)
    assert near_vectors.near_duplicates(df.limit(0)).count() == 0


def test_needed_collisions_keep_pairs_at_the_threshold():
    needed, draw = near_vectors.needed_collisions(16, 3.5, 1e-6), np.random.default_rng(1)
    assert 8 < needed < 16
    a = draw.normal(size=(300, 64))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    side = draw.normal(size=a.shape)
    side -= (side * a).sum(axis=1, keepdims=True) * a
    b = 0.98 * a + np.sqrt(1 - 0.98 ** 2) * side / np.linalg.norm(side, axis=1, keepdims=True)
    counts = near_vectors.collisions(a, b, near_vectors.directions(64, 16), 3.5 * np.sqrt(0.04 / 64))
    assert (np.diag(counts) >= needed).all() and (counts >= needed).mean() < 0.01


def test_top_k_matches_brute_force(spark):
    large = [(3000 + 50 * i, [float(3 ** i * 10 ** 5)] * 12, 0, 1, 1) for i in range(4)]
    df = odd_vectors(spark).filter("vec_id is null or vec_id != 1007").union(spark.createDataFrame(large, SCHEMA))
    usable = [r for r in df.collect() if r.vec_id is not None and r.embedding and None not in r.embedding
              and np.isfinite(r.embedding).all()]
    whole = {r.vec_id: np.floor(256 * np.array(r.embedding, float)).astype(np.int64).astype(object) for r in usable}
    expected = []
    for q in (i for i in whole if i % 50 == 0):
        scored = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q and len(v) == len(whole[q]))
        expected += [(q, n, i, -s) for n, (s, i) in enumerate(scored[:5], 1)]
    for block in (16, 4096):
        found = vector_search.top_k(df, df.filter(F.col("vec_id") % 50 == 0), block=block, query_block=3)
        assert sorted(map(tuple, found.collect())) == sorted(expected)
    assert vector_search.top_k(df.limit(0), df).count() == 0


def test_archives_give_back_every_page(spark, tmp_path):
    """Made-up pages with repeated, null and empty payloads beside the given ones."""
    made = [(2 ** 60 + 2 * i + 1, u, h, "x") for i, (u, h) in enumerate([
        ("http://a.example/ x\r\ny", "<p>same</p>"), (None, "<p>same</p>"), ("", None), ("http://b.example", ""),
        ("http://c.example", "WARC/1.1\r\n\r\n" * 9), ("http://d.example", "é" * 3_000_000), (None, "<p>same</p>")])]
    given = spark.read.parquet(f"{data_dir('sf0.001')}/pages.parquet").withColumn("record_type", F.lit("x"))
    pages = given.union(spark.createDataFrame([*made, (None, None, "alone", "x")], given.schema)).repartition(3)
    folder = str(tmp_path / "archives")
    index = warc.write_archives(pages, folder, frame_bytes=50_000)
    found = {r.record_id: r for r in warc.read_archives(spark, index, folder).collect()}
    rows = pages.collect()
    assert len(found) == len(rows) == index.count()
    largest = {}
    for r in rows:
        largest[r.html or ""] = max(largest.get(r.html or "", -1), -1 if r.page_id is None else r.page_id)
    for r in rows:
        body, first = (r.html or "").encode(), largest[r.html or ""]
        record = found[f"urn:page:{'' if r.page_id is None else r.page_id}"]
        assert record.payload_bytes == len(body)
        assert record.payload_digest == base64.b32encode(hashlib.sha1(body).digest()).decode()
        if r.page_id is None or r.page_id == first:
            assert (record.record_type, record.refers_to, bytes(record.payload)) == ("response", None, body)
        else:
            assert (record.record_type, record.refers_to, record.payload) == ("revisit", f"urn:page:{first}", None)
    for place in index.limit(20).collect():
        headers, _ = warc.read_record(folder, *place[1:])
        assert headers["WARC-Record-ID"] == f"<{place.record_id}>"

