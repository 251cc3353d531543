"""Near-duplicate embeddings by collision counting on sorted projections.

Two vectors of high cosine similarity lie close together on every line through
the origin.  Each vector is projected on ``lines`` random directions, and on
each line a window of fixed width is centred on it.  A pair that shares enough
windows is a candidate, and only candidates have their exact cosine computed.
The count is calibrated so that a pair exactly at the threshold is missed with a
probability below ``miss``.

The work is split into blocks of bounded size.  Vectors of a label are sorted
along one direction, and only blocks whose stretches lie within reach of each
other meet, so a label of any size spreads over many tasks.  Exact copies are
merged first and count as often as they occur.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderclock.llm.shared import merge_sets
from tenderclock.operators.components import components
from tenderclock.session import written as saved


def directions(dims: int, lines: int, seed: int = 20) -> np.ndarray:
    """``lines`` unit vectors, the same in every task."""
    drawn = np.random.default_rng([seed, dims]).standard_normal((dims, lines))
    return drawn / np.linalg.norm(drawn, axis=0)


def needed_collisions(lines: int, spread: float, miss: float) -> int:
    """The largest count that a pair at the threshold reaches with probability ``1 - miss``.

    ``spread`` is the window's half-width in standard deviations of the
    difference between the two projections.
    """
    inside = math.erf(spread / math.sqrt(2))
    below = 0.0
    for count in range(lines + 1):
        below += math.comb(lines, count) * inside ** count * (1 - inside) ** (lines - count)
        if below > miss:
            return count
    return lines


def usable(vector: str) -> F.Column:
    """The array is neither null nor empty and holds finite numbers only."""
    ok = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) > 0) & ok, F.lit(False))


def _unit(rows: pd.Series) -> np.ndarray:
    """The rows scaled to length one, in double precision whatever their magnitude."""
    x = np.stack(rows.to_numpy()).astype(np.float64)
    x /= np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Add each vector's place along the first direction of its dimension."""
    for rows in batches:
        rows["place"] = 0.0
        for dims, part in rows.groupby("dims"):
            rows.loc[part.index, "place"] = _unit(part["vector"]) @ directions(dims, 1)[:, 0]
        yield rows


def _block(size: int):
    """Cut a stream sorted by label, dimension and place into blocks of at most ``size`` vectors."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            found = []
            for (group, dims), part in rows.groupby(["label", "dims"], sort=False):
                for start in range(0, len(part), size):
                    piece = part.iloc[start:start + size]
                    found.append((piece["id"].iloc[0], group, dims, piece["place"].iloc[0],
                                  piece["place"].iloc[-1], piece["id"].to_numpy().tobytes(),
                                  piece["copies"].to_numpy().tobytes(), _unit(piece["vector"]).tobytes()))
            yield pd.DataFrame(found, columns=["block", "label", "dims", "low", "high",
                                               "ids", "copies", "vectors"])
    return run


def collisions(a: np.ndarray, b: np.ndarray, lines: np.ndarray, width: float) -> np.ndarray:
    """For each row of ``a``, in how many of its windows each row of ``b`` lies."""
    counts = np.zeros((len(a), len(b)), np.uint8)
    for centre, values in zip((a @ lines).T, (b @ lines).T):
        order = np.argsort(values)
        rank = np.empty(len(b), np.uint16)
        rank[order] = np.arange(len(b), dtype=np.uint16)
        low = np.searchsorted(values[order], centre - width)
        inside = np.searchsorted(values[order], centre + width, side="right") - low
        counts += (rank[None, :] - low.astype(np.uint16)[:, None]) < inside.astype(np.uint16)[:, None]
    return counts


def _compare(threshold: float, lines: int, spread: float, needed: int):
    """Count each vector's verified links within a pair of blocks, and join linked vectors."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for pair in rows.itertuples(index=False):
                ids = [np.frombuffer(x, np.int64) for x in (pair.ids, pair.other_ids)]
                copies = [np.frombuffer(x, np.int64) for x in (pair.copies, pair.other_copies)]
                a, b = (np.frombuffer(x).reshape(-1, pair.dims) for x in (pair.vectors, pair.other_vectors))
                width = spread * math.sqrt(2 * (1 - threshold) / pair.dims)
                left, right = np.nonzero(
                    collisions(a, b, directions(pair.dims, lines), width) >= needed)
                if pair.block == pair.other_block:
                    left, right = left[left < right], right[left < right]
                near = np.concatenate([np.einsum("ij,ij->i", a[left[i:i + 65536]], b[right[i:i + 65536]])
                                       for i in range(0, len(left), 65536)] or [np.empty(0)]) >= threshold
                left, right = left[near], right[near]
                if not len(left):
                    continue
                both = np.concatenate(ids)
                known, row = np.unique(both, return_inverse=True)
                left, right = row[left], row[right + len(a)]
                size = np.zeros(len(known), np.int64)
                size[row] = np.concatenate(copies)
                links = (np.bincount(left, size[right], len(known))
                         + np.bincount(right, size[left], len(known))).astype(np.int64)
                parent = np.arange(len(known))
                merge_sets(parent, left, right)
                merge_sets(parent, left[:1], right[:1])
                linked = np.flatnonzero(links)
                yield pd.DataFrame({"id": known[linked], "links": links[linked],
                                    "first": known[parent[linked]]})
    return run


def near_duplicates(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                    label_col: str = "label", threshold: float = 0.98, lines: int = 16,
                    spread: float = 3.5, miss: float = 1e-6, block: int = 2048) -> DataFrame:
    """``(id, n_links, component_id, kept)``: one row per vector row.

    Vectors link if their labels are equal and their cosine is at least
    ``threshold``.  ``n_links`` counts the other vectors linked directly,
    ``component_id`` is the smallest id reachable, and ``kept`` marks that one.
    Vectors that are null, empty, zero or hold null or non-finite parts link with
    nothing, nor do those without a label or an id; vectors of different length
    never link.  Rows repeated with the same id count as vectors of their own.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("string").alias("label"),
                          F.col(vector_col).cast("array<double>").alias("vector"))
    valid = (F.col("id").isNotNull() & F.col("label").isNotNull() & usable("vector")
             & F.coalesce(F.exists("vector", lambda x: x != 0), F.lit(False)))
    keyed = rows.select("id", "label", F.when(valid, F.col("vector")).alias("vector"))
    classes = saved(keyed.filter("vector is not null").groupBy("label", "vector")
                    .agg(F.min("id").alias("first_id"), F.count("*").alias("copies")), "vector-classes")

    placed = classes.select(F.col("first_id").alias("id"), "label", "copies", F.size("vector").alias("dims"),
                            "vector").mapInPandas(_place, "id long, label string, copies long, dims int, "
                                                          "vector array<double>, place double")
    blocks = saved(placed.repartitionByRange("label", "dims", "place").sortWithinPartitions(
        "label", "dims", "place").mapInPandas(_block(block), "block long, label string, dims int, low double, "
                                              "high double, ids binary, copies binary, vectors binary"), "vector-blocks")
    reach = math.sqrt(2 * (1 - threshold)) + 1e-9
    one = blocks.select("block", "label", "dims", "low", "high")
    other = one.toDF("other_block", "label", "dims", "other_low", "other_high")
    pairs = one.join(other, ["label", "dims"]).filter(
        (F.col("block") <= F.col("other_block")) & (F.col("low") <= F.col("other_high") + reach)
        & (F.col("other_low") <= F.col("high") + reach)).select("block", "other_block")
    bodies = blocks.select("block", "dims", "ids", "copies", "vectors")
    others = blocks.select(*[F.col(c).alias("other_" + c) for c in ("block", "ids", "copies", "vectors")])
    found = saved(pairs.join(bodies, "block").join(others, "other_block").mapInPandas(
        _compare(threshold, lines, spread, needed_collisions(lines, spread, miss)),
        "id long, links long, first long"), "vector-links")

    merged = components(found.select(F.col("id").alias("a"), F.col("first").alias("b")), "vector-components")
    counted = found.groupBy("id").agg(F.sum("links").alias("links"))
    result = saved(classes.withColumnRenamed("first_id", "id").join(counted, "id", "left").join(merged, "id", "left")
                   .select("label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                           F.coalesce("component_id", "id").alias("component_id")), "vector-results")
    out = keyed.join(result, ["label", "vector"], "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"))
    return out.withColumn("kept", F.col(id_col) == F.col("component_id"))
