"""Near-duplicate documents by SimHash fingerprints and BK-trees.

Every document gets a 64-bit fingerprint of its word shingles.  Fingerprints
that differ in at most ``radius`` bits are linked, and linked documents form a
component.  Links are found with BK-trees: a node's children are keyed by their
Hamming distance to it, so a search follows only the edges within the radius of
the distance just measured.

Two fingerprints within the radius agree in at least one of ``radius + 1``
bands of bits.  So the trees are sharded by band value, and a fingerprint is
searched only in the trees of its own values.  Crowded values get several trees
of bounded size, and each of their fingerprints is sent to all of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderclock.llm.shared import merge_sets, whole_groups
from tenderclock.operators.components import components
from tenderclock.session import written as saved

BITS = 64
#: Odd factors; multiplying hashes by one of them puts them into an order of its own.
ORDERS = np.random.default_rng(11).integers(0, 1 << 63, (60, 1), np.uint64) * np.uint64(2) + np.uint64(1)


def fingerprint(text: str | None, shingle: int = 3, seed: int = 42, piece: int = 1 << 18) -> int:
    """The SimHash of a text's word shingles; 0 for a null text or one without words.

    A-Z are lower-cased, words are runs of anything but ASCII white space, and
    repeated shingles count each time.  A text of fewer words than a shingle has
    is one shingle.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    total = max(1, len(words) - shingle + 1)
    ones = np.zeros(BITS, np.int64)
    for start in range(0, total, piece):
        part = words[start:start + piece + shingle - 1]
        joined = (map(b" ".join, zip(*(part[i:] for i in range(shingle))))
                  if len(words) >= shingle else [b" ".join(words)])
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, joined, repeat(seed)), np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1,
                              bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view(np.uint64)[0])


def passage_keys(text: str | None, words: int = 5, each: int = 3, piece: int = 1 << 13) -> np.ndarray:
    """Keys of which texts that share most of their five-word passages have at least one in common.

    A key is made of ``each`` smallest hashes of the passages, each under an order of
    its own.  Texts whose passages overlap by 0.8 miss each other about once in a
    million times; texts without a common passage do not meet.  A text without words
    has no key.
    """
    parts = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not parts:
        return np.empty(0, np.int64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, parts), np.uint64, len(parts))
    total, words = max(1, len(parts) - words + 1), min(words, len(parts))
    passages = hashes[:total].copy()
    for i in range(1, words):
        passages = passages * ORDERS[0, 0] + hashes[i:i + total]
    passages ^= passages >> np.uint64(32)
    least = np.full(len(ORDERS), np.iinfo(np.uint64).max)
    for start in range(0, total, piece):
        ordered = passages[start:start + piece] * ORDERS
        least = np.minimum(least, ordered.min(axis=1))
    return np.array([xxhash.xxh64_intdigest(row.tobytes(), n) for n, row in enumerate(least.reshape(-1, each))],
                    np.uint64).view(np.int64)


def grow_trees(tree: np.ndarray, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build one BK-tree per tree number, level by level for all trees at once.

    Returns the roots by tree number, and the edges sorted by their key
    ``parent * (BITS + 1) + distance`` with the child each leads to.
    """
    _, roots, at = np.unique(tree, return_index=True, return_inverse=True)
    above = roots[at]
    waiting = np.flatnonzero(above != np.arange(len(prints)))
    keys, children = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    while len(waiting):
        apart = np.bitwise_count(prints[waiting] ^ prints[above[waiting]])
        key, first, slot = np.unique(above[waiting] * (BITS + 1) + apart,
                                     return_index=True, return_inverse=True)
        keys.append(key)
        children.append(waiting[first])
        above[waiting] = waiting[first][slot]
        waiting = np.delete(waiting, first)
    keys, children = np.concatenate(keys), np.concatenate(children)
    order = np.argsort(keys)
    return roots, keys[order], children[order]


def search_trees(keys: np.ndarray, children: np.ndarray, prints: np.ndarray, wanted: np.ndarray,
                 roots: np.ndarray, radius: int, most: int = 1 << 20
                 ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (index in ``wanted``, node) within the radius; ``roots[i]`` is where search i starts."""
    open_steps = [(np.arange(len(wanted)), roots)]
    while open_steps:
        query, node = open_steps.pop()
        if len(query) > most:
            half = len(query) // 2
            open_steps += [(query[:half], node[:half]), (query[half:], node[half:])]
            continue
        apart = np.bitwise_count(wanted[query] ^ prints[node]).astype(np.int64)
        near = apart <= radius
        if near.any():
            yield query[near], node[near]
        low = np.searchsorted(keys, node * (BITS + 1) + np.maximum(apart - radius, 0))
        count = np.searchsorted(keys, node * (BITS + 1) + np.minimum(apart + radius, BITS),
                                side="right") - low
        if total := int(count.sum()):
            edge = np.arange(total) - np.repeat(np.cumsum(count) - count, count) + np.repeat(low, count)
            open_steps.append((np.repeat(query, count), children[edge]))


def _links(radius: int):
    """Per tree: links that join each fingerprint to the smallest row it is connected to there."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_groups(batches, ["band", "tree"]):
            tree = rows.groupby(["band", "tree"], sort=False).ngroup().to_numpy()
            prints = rows["print"].to_numpy().view(np.uint64)
            home = np.flatnonzero(rows["home"].to_numpy())
            if not len(home):
                continue
            roots, keys, children = grow_trees(tree[home], prints[home])
            known = np.unique(tree[home])
            place = np.minimum(np.searchsorted(known, tree), len(known) - 1)
            asked = np.flatnonzero(known[place] == tree)
            parent = np.arange(len(rows))
            for query, node in search_trees(keys, children, prints[home], prints[asked],
                                            roots[place[asked]], radius):
                merge_sets(parent, asked[query], home[node])
            merge_sets(parent, np.zeros(1, np.int64), np.zeros(1, np.int64))
            joined = np.flatnonzero(parent != np.arange(len(rows)))
            first = rows["first_id"].to_numpy()
            yield pd.DataFrame({"a": first[joined], "b": first[parent[joined]]})
    return run


def link_fingerprints(classes: DataFrame, radius: int = 3, tree_size: int = 20_000) -> DataFrame:
    """``(print, component_id)`` for ``classes``: distinct longs ``print``, each with its smallest ``first_id``.

    ``component_id`` is the smallest ``first_id`` reachable over links of at most
    ``radius`` differing bits.
    """
    bands = radius + 1
    edges = [round(i * BITS / bands) for i in range(bands + 1)]
    values = [F.shiftrightunsigned("print", low).bitwiseAND((1 << (high - low)) - 1)
              for low, high in zip(edges, edges[1:])] if bands > 1 else [F.col("print")]
    key = F.array(*[F.xxhash64(F.lit(i), value) for i, value in enumerate(values)])
    routed = classes.select("print", "first_id", F.explode(key).alias("band"))
    crowded = routed.groupBy("band").count().filter("count > 1").select(
        "band", F.ceil(F.col("count") / tree_size).cast("int").alias("trees"))
    own = F.pmod(F.xxhash64("print", F.lit(7)), F.col("trees")).cast("int")
    planted = (routed.join(crowded, "band")
               .select("band", "print", "first_id", own.alias("own"),
                       F.explode(F.sequence(F.lit(0), F.col("trees") - 1)).alias("tree"))
               .select("band", "tree", "print", "first_id", (F.col("own") == F.col("tree")).alias("home"))
               .repartition("band", "tree").sortWithinPartitions("band", "tree", "first_id"))
    merged = components(planted.mapInPandas(_links(radius), "a long, b long"), "simhash-links")
    return classes.join(merged.withColumnRenamed("id", "first_id"), "first_id", "left").select(
        "print", F.coalesce("component_id", "first_id").alias("component_id"))


def near_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle: int = 3, radius: int = 3) -> DataFrame:
    """``(id, fingerprint, component_id)``: one row per document row.

    ``fingerprint`` is 16 lower-case hex digits and ``component_id`` the smallest
    id reachable over links of at most ``radius`` differing bits, the document
    itself included.  Null and empty texts share fingerprint 0.  Repeated rows
    are returned each time.  A row without an id keeps its fingerprint, links
    nothing and has no component.
    """
    simhash = F.pandas_udf(lambda texts: pd.Series(
        np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64)), "long")
    prints = saved(documents.select(F.col(id_col).cast("long").alias("id"),
                                    simhash(F.col(text_col).cast("string")).alias("print")), "simhash-prints")
    classes = saved(prints.filter("id is not null").groupBy("print").agg(F.min("id").alias("first_id")),
                    "simhash-classes")
    placed = saved(link_fingerprints(classes, radius), "simhash-components")
    return prints.join(placed, "print", "left").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        F.when(F.col("id").isNotNull(), F.col("component_id")).alias("component_id"))


def keep_one(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
             shingle: int = 3, radius: int = 3) -> DataFrame:
    """The documents whose id is the smallest of their component, all columns kept.

    Repeated ids leave one row.  Rows without an id are dropped.
    """
    found = near_duplicates(documents, id_col, text_col, shingle, radius)
    firsts = found.filter(F.col(id_col) == F.col("component_id")).select(id_col).distinct()
    kept = documents.join(firsts, id_col, "left_semi")
    return kept.dropDuplicates([id_col])
