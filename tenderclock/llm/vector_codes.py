"""Short codes for vectors by product quantization, with Orchard's search for the nearest entry.

A vector is cut into parts, and each part is replaced by the number of the nearest
entry of its codebook.  For every entry, the others are listed by distance.  A search
walks the list of the best entry so far and jumps to another list as soon as it
finds a better one.  It ends at the first entry that lies more than twice as far from the
best one as the part itself does: no later one can be nearer.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderclock.llm.whole_vectors import stacked, total, whole_vectors
from tenderclock.session import written as saved


class Codebook:
    """Entries of whole numbers with their sorted lists of neighbours."""

    def __init__(self, entries: np.ndarray) -> None:
        self.entries = entries
        gaps = np.square(entries[:, None] - entries[None]).sum(axis=2)
        self.lists = np.argsort(gaps, axis=1, kind="stable")
        self.gaps = np.take_along_axis(gaps, self.lists, axis=1)

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each part's nearest entry (ties: the lower number) and its squared distance."""
        size = len(self.entries)
        best = np.zeros(len(parts), np.int64)
        distance = np.square(parts - self.entries[0]).sum(axis=1)
        seen = np.zeros((len(parts), size), bool)
        seen[:, 0] = True
        row, place = np.arange(len(parts)), np.zeros(len(parts), np.int64)
        while True:
            inside = place < size
            row, place = row[inside], place[inside]
            near = self.gaps[best[row], place] <= 4 * distance[row]
            row, place = row[near], place[near]
            if not len(row):
                return best, distance
            entry = self.lists[best[row], place]
            place = place + 1
            new = np.flatnonzero(~seen[row, entry])
            at, entry = row[new], entry[new]
            seen[at, entry] = True
            found = np.square(parts[at] - self.entries[entry]).sum(axis=1)
            better = (found < distance[at]) | ((found == distance[at]) & (entry < best[at]))
            best[at[better]], distance[at[better]] = entry[better], found[better]
            place[new[better]] = 0


def _cut(x: np.ndarray, parts: int) -> np.ndarray:
    """Vectors as ``(part, vector, place)``; the last parts are filled up with zeros if need be."""
    width = -(-x.shape[1] // parts)
    full = np.pad(x, ((0, 0), (0, parts * width - x.shape[1])))
    # numbers whose squares might not fit are handled as Python integers
    full = full if np.abs(full).max(initial=0) < 2 ** 30 / np.sqrt(width) else full.astype(object)
    return full.reshape(len(x), parts, width).transpose(1, 0, 2)


def encode_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                   label_col: str = "label", parts: int = 16, entries: int = 64, rounds: int = 2,
                   scale: float = 256.0) -> DataFrame:
    """``(id, label, code, error, codebooks)``: the entry numbers of each vector and their squared error.

    Vectors become whole numbers ``floor(scale * part)`` and are cut into ``parts`` equal parts.  Each part's codebook
    starts with the vectors of the ``entries`` smallest ids (all, if there are fewer).  In each round every part goes to
    its nearest entry, and each entry becomes the mean of its parts, rounded down; entries without parts
    stay.  ``codebooks`` lists all final numbers by part, entry and place, joined by commas, as a SHA-256 digest.

    Vectors that are null, empty, of another length than most or hold null or non-finite parts get no row.
    A repeated vector gets a row each time; among equal ids the smaller vector comes first.
    """
    named = vectors.select(F.col(id_col).alias("vec_id"), F.col(vector_col).alias("embedding"),
                           F.col(label_col).alias("label"))
    rows, _ = whole_vectors(named, scale, keep=("label",))
    first = rows.select("id", "x").orderBy("id", "x").limit(entries).toPandas()
    books = [Codebook(part) for part in _cut(stacked(first["x"]), parts)] if len(first) else []

    def sums(x: np.ndarray) -> np.ndarray:
        """Of each part and entry: the summed parts that are nearest to it, and their number."""
        found = []
        for book, part in zip(books, _cut(x, parts)):
            held = np.zeros((len(book.entries), part.shape[1] + 1), part.dtype)
            np.add.at(held, book.nearest(part)[0], np.hstack([part, np.ones_like(part[:, :1])]))
            found.append(held)
        return np.stack(found)

    for _ in range(rounds if books else 0):
        held = total(rows, sums)
        books = [Codebook(np.where(part[:, -1:] > 0, part[:, :-1] // np.maximum(part[:, -1:], 1), book.entries))
                 for book, part in zip(books, held)]

    @F.pandas_udf("code string, error long")
    def encode(vectors: pd.Series) -> pd.DataFrame:
        if vectors.empty:
            return pd.DataFrame({"code": [], "error": []})
        found = [book.nearest(part) for book, part in zip(books, _cut(stacked(vectors), parts))]
        codes = np.stack([entry for entry, _ in found], axis=1)
        error = np.sum([distance for _, distance in found], axis=0)
        return pd.DataFrame({"code": [bytes(c).hex() for c in codes.astype(np.uint8)], "error": [int(e) for e in error]})

    digest = hashlib.sha256(",".join(str(v) for b in books for v in b.entries.ravel()).encode()).hexdigest()
    coded = saved(rows.select("id", "label", encode("x").alias("c")).select("id", "label", "c.*"), "vector-codes")
    return coded.select(F.col("id").alias(id_col), "label", "code", "error", F.lit(digest).alias("codebooks"))


def with_label_error(coded: DataFrame) -> DataFrame:
    """Add ``label_error``: the summed error of all vectors with the same label, where nulls are one label."""
    sums = saved(coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error")), "label-errors")
    return coded.join(sums, F.col("label").eqNullSafe(F.col("of_label"))).drop("of_label")
