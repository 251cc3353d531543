"""Helpers that several training-data operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F



def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def id_remainder(id_col: str, divisor: int) -> Column:
    """The remainder of the CRC-32 of an id's text: a stable split into folds."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % divisor


_MADE: dict = {}


def once(key, make: Callable):
    """What ``make`` gives, made once for ``key`` in each Python process; the latest four are kept."""
    if key not in _MADE:
        while len(_MADE) > 3:
            del _MADE[next(iter(_MADE))]
        _MADE[key] = make()
    return _MADE[key]


class WordTable(dict):
    """Remembers what ``compute`` gave for each word.

    Words repeat, so a corpus needs far fewer computations than it has words.
    At ``limit`` entries the table starts afresh; unusually long words are
    computed each time.  Neither changes a result, only the memory used.
    """

    def __init__(self, compute: Callable, limit: int = 400_000, longest: int = 48) -> None:
        super().__init__()
        self.compute, self.limit, self.longest = compute, limit, longest

    def __missing__(self, word):
        value = self.compute(word)
        if len(word) <= self.longest:
            if len(self) >= self.limit:
                self.clear()
            self[word] = value
        return value


def whole_groups(batches: Iterator[pd.DataFrame], keys: list[str],
                 rows: int = 200_000) -> Iterator[pd.DataFrame]:
    """Regroup a stream sorted by ``keys`` into frames that never cut a group.

    A frame holds about ``rows`` rows, plus the group that straddles its end.
    """
    held: list[pd.DataFrame] = []
    size = 0
    for batch in batches:
        if batch.empty:
            continue
        held.append(batch)
        size += len(batch)
        if size < rows:
            continue
        frame = pd.concat(held, ignore_index=True)
        last = (frame[keys] == frame[keys].iloc[-1]).all(axis=1).to_numpy()
        cut = len(frame) - int(np.argmin(last[::-1])) if not last.all() else 0
        if cut:
            yield frame.iloc[:cut].reset_index(drop=True)
        held = [frame.iloc[cut:]]
        size = len(frame) - cut
    if size:
        yield pd.concat(held, ignore_index=True)


def merge_sets(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the sets of ``a[i]`` and ``b[i]``; ``parent`` leads each row to its set's smallest."""
    while len(a):
        while not np.array_equal(up := parent[parent], parent):
            parent[:] = up
        a, b = parent[a], parent[b]
        apart = a != b
        a, b = a[apart], b[apart]
        parent[np.maximum(a, b)] = np.minimum(a, b)
