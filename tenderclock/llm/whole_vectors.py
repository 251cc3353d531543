"""Vectors as whole numbers, and sums over all of them."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderclock.llm.near_vectors import usable
from tenderclock.session import written as saved

LARGEST = 2.0 ** 62


def stacked(rows: pd.Series) -> np.ndarray:
    """The rows of a column of packed vectors as one matrix."""
    return np.frombuffer(b"".join(rows), np.int64).reshape(len(rows), -1)


def whole_vectors(vectors: DataFrame, scale: float, offset: int = 0, id_col: str = "vec_id",
                  vector_col: str = "embedding", keep: tuple[str, ...] = ()) -> tuple[DataFrame, int]:
    """``(id, x, ...)`` with the packed whole numbers ``floor(scale * part) + offset``, and their count.

    Vectors that are null, empty or hold null or non-finite parts are left out, as
    are those of another length than most (of equally frequent lengths, the smallest counts).
    Parts too large for a 64-bit integer are an error.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), *[F.col(c) for c in keep],
                          F.col(vector_col).cast("array<double>").alias("vector")).filter(usable("vector"))
    most = rows.groupBy(F.size("vector").alias("dims")).count().orderBy(F.desc("count"), "dims").first()
    dims = most.dims if most else 0

    @F.pandas_udf("binary")
    def pack(vectors: pd.Series) -> pd.Series:
        if vectors.empty:
            return vectors
        x = np.floor(scale * np.stack(vectors.to_numpy()))
        if np.abs(x).max() >= LARGEST:
            raise OverflowError("a vector holds a part that is too large for a 64-bit integer")
        return pd.Series([row.tobytes() for row in x.astype(np.int64) + offset])

    kept = rows.filter(F.size("vector") == dims)
    return saved(kept.withColumn("x", pack("vector")).drop("vector"), "whole-vectors"), dims


def total(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all vectors, where ``part`` gives the sum over the rows of a matrix.

    Each task adds up its own rows, and the tasks' sums are added up in a tree.
    """
    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            if len(batch):
                found = part(stacked(batch["x"]))
                held = found if held is None else held + found
        if held is not None:
            yield pd.DataFrame({"held": [pickle.dumps(held)]})

    sums = vectors.select("x").mapInPandas(add, "held binary").rdd.map(lambda row: pickle.loads(row.held))
    return sums.treeReduce(np.add)
