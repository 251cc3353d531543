"""Exact top-k search by inner product over a vector-approximation file.

Every vector is stored twice: as coarse cells, one byte for each component, and
exactly.  A search scans the cells, which bound every score from both sides, and
reads exact vectors from the highest upper bound down until no unread vector can
reach the k-th best score.  Vectors and queries are kept in blocks of bounded
size, so neither side has to fit in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenderclock.llm.near_vectors import usable
from tenderclock.session import written as saved

LARGEST = 2.0 ** 61


def _blocks(size: int, scale: float):
    """Pack vectors into blocks with their cells; parts become ``floor(scale * part)``."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            found = []
            for dims, part in rows.groupby("dims"):
                for start in range(0, len(part), size):
                    piece = part.iloc[start:start + size]
                    exact = np.floor(scale * np.stack(piece["vector"].to_numpy()))
                    if np.abs(exact).max() >= LARGEST:
                        raise OverflowError("a vector holds a part that is too large for a 64-bit score")
                    exact = exact.astype(np.int64)
                    low = exact.min(axis=0)
                    step = (exact.max(axis=0) - low) / 255
                    cells = np.rint((exact - low) / np.where(step > 0, step, 1)).astype(np.uint8)
                    found.append((dims, piece["id"].to_numpy().tobytes(), exact.tobytes(),
                                  cells.tobytes(), low.astype(np.float64).tobytes(), step.tobytes()))
            yield pd.DataFrame(found, columns=["dims", "ids", "exact", "cells", "low", "step"])
    return run


def best_of_block(query: np.ndarray, near: np.ndarray, slack: float, exact: np.ndarray, ids: np.ndarray,
                  k: int, step: int = 32) -> tuple[np.ndarray, np.ndarray]:
    """The k best ``(ids, scores)`` of one query; ``near`` holds scores that are off by ``slack`` at most."""
    k = min(k, len(near))
    floor = np.partition(near, len(near) - k)[len(near) - k] - slack
    order = np.flatnonzero(near + slack >= floor)
    order = order[np.argsort(-near[order], kind="stable")]
    rows, scores = order[:0], np.empty(0, query.dtype)
    for start in range(0, len(order), step):
        if len(rows) == k and near[order[start]] + slack < scores[-1]:
            break
        read = order[start:start + step]
        rows, scores = np.append(rows, read), np.append(scores, exact[read] @ query)
        best = np.lexsort((ids[rows], -scores))[:k]
        rows, scores = rows[best], scores[best]
    return ids[rows], scores


def _search(k: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for pair in rows.itertuples(index=False):
                ids, asked = np.frombuffer(pair.ids, np.int64), np.frombuffer(pair.query_ids, np.int64)
                exact = np.frombuffer(pair.exact, np.int64).reshape(-1, pair.dims)
                queries = np.frombuffer(pair.queries, np.int64).reshape(-1, pair.dims)
                low, step = np.frombuffer(pair.low), np.frombuffer(pair.step)
                size = np.abs(queries.astype(np.float64))
                middles = np.frombuffer(pair.cells, np.uint8).reshape(-1, pair.dims) * step + low
                near = queries.astype(np.float64) @ middles.T
                slack = size @ (step / 2) * 1.001 + size @ np.abs(middles).max(axis=0) * 1e-12 + 1
                if size.sum(axis=1).max() * np.abs(exact.astype(np.float64)).max() >= LARGEST:
                    exact, queries = exact.astype(object), queries.astype(object)  # Python's integers never overflow
                found = []
                for i, query in enumerate(queries):
                    others = np.flatnonzero(ids != asked[i])
                    if len(others) == len(ids):
                        best, scores = best_of_block(query, near[i], slack[i], exact, ids, k)
                    elif len(others):
                        best, scores = best_of_block(query, near[i][others], slack[i], exact[others], ids[others], k)
                    else:
                        continue
                    found.append(pd.DataFrame({"query_id": asked[i], "id": best, "score": scores}))
                if found:
                    yield pd.concat(found, ignore_index=True)
    return run


def top_k(vectors: DataFrame, queries: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
          k: int = 5, scale: float = 256.0, block: int = 4096, query_block: int = 1024) -> DataFrame:
    """``(query_id, rank, id, score)``: the k vectors of highest inner product for each query.

    Parts are turned into ``floor(scale * part)``, so scores are whole numbers; parts or best
    scores that do not fit a 64-bit integer are an error.  A query never finds vectors of its own id, ties
    go to the smaller id, and a query with fewer than k candidates gets them all.
    Vectors that are null, empty or hold null or non-finite parts take no part,
    nor do rows without an id; vectors of another length are no candidates.
    Repeated rows are candidates each time; a repeated query is asked once.
    """
    def blocks(df: DataFrame, size: int, label: str) -> DataFrame:
        rows = df.select(F.col(id_col).cast("long").alias("id"),
                         F.col(vector_col).cast("array<double>").alias("vector"))
        return saved(rows.filter(F.col("id").isNotNull() & usable("vector"))
                     .select("id", F.size("vector").alias("dims"), "vector")
                     .mapInPandas(_blocks(size, scale), "dims int, ids binary, exact binary, cells binary, "
                                                        "low binary, step binary")
                     .withColumn("block", F.monotonically_increasing_id()), label)

    data = blocks(vectors, block, "vector-file")
    asked = blocks(queries.dropDuplicates([id_col]), query_block, "query-blocks").select(
        "dims", F.col("block").alias("query_block"), F.col("ids").alias("query_ids"), F.col("exact").alias("queries"))
    # every block of queries meets every block of vectors of its length: an exact search has to look at all of
    # them.  Only the blocks' numbers are paired by length; the blocks themselves are then joined by number.
    pairs = data.select("dims", "block").join(asked.select("dims", "query_block"), "dims").drop("dims")
    found = pairs.join(data, "block").join(asked.drop("dims"), "query_block").mapInPandas(
        _search(k), "query_id long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select(
        "query_id", "rank", F.col("id").alias(id_col), "score")
