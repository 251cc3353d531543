"""Benchmark passages inside documents, by Wu-Manber search for many strings at once.

A benchmark text is cut into windows of ten words.  A search looks at the end of the
stretch of text where the shortest window could lie: a shift table tells how far
the search may move on without missing any window, and only where it may not move
are the windows with that very ending looked up and compared.  Most of a document
is therefore never looked at.  Windows of similar length are searched together,
so a short one does not shorten the steps of the long ones.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderclock.llm.shared import once
from tenderclock.session import written as saved

#: Capitals become small letters, and every ASCII character but letters and digits a space.
FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
SPREAD = np.uint64(0x9E3779B97F4A7C15)  # odd multiplier that spreads keys over a table


def folded(text: bytes | None) -> bytes:
    """The words of a UTF-8 text in lower case, with one space before, between and after them."""
    return b" ".join([b"", *(text or b"").translate(FOLD).split(), b""])


def windows(text: bytes | None, words: int = 10) -> list[bytes]:
    """Every run of ``words`` words, or all words of a shorter text; none if it has no words."""
    found = folded(text).split()
    last = max(len(found) - words, 0) if found else -1
    return [b" %b " % b" ".join(found[i:i + words]) for i in range(last + 1)]


class _Class:
    """Shift table and buckets for strings of similar length."""

    def __init__(self, strings: list[bytes], bits: int = 18) -> None:
        self.strings = set(strings)
        self.least = min(map(len, strings))
        self.block = min(8, self.least)
        self.mask = np.uint64((1 << 8 * self.block) - 1)
        self.drop = np.uint64(64 - bits)
        heads = np.frombuffer(b"".join(s[:self.least] + b"\n" * 8 for s in strings), np.uint8)
        heads = heads.reshape(len(strings), -1)
        self.shift = np.full(1 << bits, self.least - self.block + 1, np.int64)
        for end in range(self.block, self.least + 1):  # later ends give smaller shifts
            self.shift[self._slot(self._keys(heads, end))] = self.least - end
        buckets = np.unique(np.stack([self._keys(heads, self.least), self._keys(heads, self.block),
                                      np.array([len(s) for s in strings], np.uint64)], axis=1), axis=0)
        self.ends, self.starts, self.sizes = buckets[:, 0].copy(), buckets[:, 1], buckets[:, 2].astype(np.int64)

    def _keys(self, heads: np.ndarray, end: int) -> np.ndarray:
        """The block that ends at ``end`` of each row, as one number."""
        at = end - self.block
        return np.ascontiguousarray(heads[:, at:at + 8]).view("<u8")[:, 0] & self.mask

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (keys * SPREAD) >> self.drop

    def find(self, text: bytes, keys: np.ndarray, stretch: int = 2048) -> Iterator[tuple[int, bytes]]:
        """``(start, string)`` of all occurrences; ``keys`` holds the eight bytes from each place on.

        Many stretches of the text are searched side by side.
        """
        at = np.arange(self.least, len(text) + 1, stretch)
        stop = np.minimum(at + stretch, len(text) + 1)
        places, seen = [at[:0]], [keys[:0]]
        while len(at):
            key = keys[at - self.block] & self.mask
            step = self.shift[self._slot(key)]
            stay = step == 0
            places.append(at[stay] - self.least)
            seen.append(key[stay])
            at = at + np.maximum(step, 1)
            inside = at < stop
            at, stop = at[inside], stop[inside]
        place, key = np.concatenate(places), np.concatenate(seen)
        first, last = np.searchsorted(self.ends, key), np.searchsorted(self.ends, key, side="right")
        while len(place := place[keep := first < last]):
            key, first, last = key[keep], first[keep], last[keep]
            same = (keys[place] & self.mask) == self.starts[first]
            for start, size in zip(place[same].tolist(), self.sizes[first[same]].tolist()):
                if (string := text[start:start + size]) in self.strings:
                    yield start, string
            first = first + 1


class StringSearch:
    """Finds every occurrence of any of the given strings in a text."""

    def __init__(self, strings: list[bytes]) -> None:
        by_length: dict[int, list[bytes]] = {}
        for string in strings:
            by_length.setdefault(min(len(string).bit_length(), 6), []).append(string)
        self.classes = [_Class(part) for part in by_length.values()]

    def find(self, text: bytes) -> Iterator[tuple[int, bytes]]:
        """``(start, string)`` of every occurrence."""
        padded = text + b"\n" * 8
        keys = np.ndarray((len(text) + 1,), "<u8", padded, strides=(1,))
        for part in self.classes:
            yield from part.find(text, keys)


def overlaps(texts: list[bytes | None], search: StringSearch, items: dict[bytes, list[str]]
             ) -> tuple[list[int], list[np.ndarray], list[list[str]]]:
    """Of each text: its number of words, the places of its words inside occurrences, and the items found."""
    words = [folded(t) for t in texts]
    joined = b"\n".join(words)
    count = np.array([w.count(b" ") for w in words])
    hits, found = [np.empty(0, np.int32)] * len(texts), [[]] * len(texts)
    occurrences = list(search.find(joined))
    if occurrences:
        place = np.cumsum(np.frombuffer(joined, np.uint8) == 32)  # of each space: its number, from 1
        begin = np.cumsum(count) - count
        first = place[[start for start, _ in occurrences]] - 1
        cover = np.zeros(int(count.sum()) + 1, np.int64)
        np.add.at(cover, first, 1)
        np.add.at(cover, first + [s.count(b" ") - 1 for _, s in occurrences], -1)
        inside = np.flatnonzero(np.cumsum(cover) > 0)
        owner = np.searchsorted(begin, first, side="right") - 1
        held: dict[int, set[bytes]] = {}
        for text, (_, string) in zip(owner.tolist(), occurrences):
            held.setdefault(text, set()).add(string)
        for text, strings in held.items():
            low, high = np.searchsorted(inside, [begin[text], begin[text] + count[text]])
            hits[text] = (inside[low:high] - begin[text]).astype(np.int32)
            found[text] = sorted({i for s in strings for i in items[s]})
    return (count - 1).tolist(), hits, found


def _slices(texts: pd.Series, most: int = 8 << 20) -> Iterator[slice]:
    """Stretches of texts with about ``most`` bytes each."""
    size = np.cumsum([len(t or b"") for t in texts]) // most
    cuts = np.flatnonzero(np.diff(size)) + 1
    for start, stop in zip([0, *cuts], [*cuts, len(texts)]):
        yield slice(start, stop)


def _mark(key: str, shipped) -> Callable:
    @F.pandas_udf("n_words long, hits array<int>, items array<string>")
    def mark(texts: pd.Series) -> pd.DataFrame:
        search = once(key, lambda: StringSearch(list(shipped.value)))
        found = [overlaps(texts.iloc[part].tolist(), search, shipped.value) for part in _slices(texts)]
        return pd.DataFrame({name: [v for part in found for v in part[i]]
                             for i, name in enumerate(("n_words", "hits", "items"))})
    return mark


def find_benchmark_passages(documents: DataFrame, benchmark: DataFrame, id_col: str = "doc_id",
                            text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
                            words: int = 10, at_once: int = 32 << 20) -> DataFrame:
    """``(id, n_words, hits, items)``: what each document row shares with the benchmark.

    Words are runs of letters, digits and non-ASCII characters, and A-Z equals a-z.
    A window is ``words`` consecutive words of a benchmark text, or all words of a shorter one.
    ``hits`` lists the places, from 0, of the document's words inside any occurrence of a
    window, and ``items`` the benchmark ids (as text, sorted) whose windows occur.

    Null and empty texts have no words and share nothing.  An item that is repeated
    counts once; rows without an id still make hits, but cannot be listed.  An
    empty benchmark gives no hits.  Windows are sent to all tasks in parts of about
    ``at_once`` bytes; each further part is one more pass over the documents.
    """
    spark = documents.sparkSession

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(w, item) for text, item in zip(batch["text"], batch["item"]) for w in windows(text, words)]
            yield pd.DataFrame(rows, columns=["window", "item"])

    tests = saved(benchmark.select(F.col(item_text_col).cast("string").cast("binary").alias("text"),
                                   F.col(item_col).cast("string").alias("item"))
                  .mapInPandas(cut, "window binary, item string").distinct(), "benchmark-windows")
    size = tests.agg(F.sum(F.octet_length("window") + F.coalesce(F.octet_length("item"), F.lit(0)))).first()[0] or 0
    parts = size // at_once + 1
    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").cast("binary").alias("text"))
    for part in range(parts):
        items: dict[bytes, list[str]] = {}
        for row in tests.filter(F.pmod(F.xxhash64("window"), F.lit(parts)) == part).toLocalIterator():
            items.setdefault(bytes(row.window), []).extend([] if row.item is None else [row.item])
        found = _mark(uuid.uuid4().hex, spark.sparkContext.broadcast(items))(F.col("text"))
        if not part:
            rows = rows.withColumn("found", found)
        else:
            both = saved(rows.withColumn("more", found), "benchmark-passages")
            rows = both.select("id", "text", F.struct(
                "found.n_words", *[F.array_sort(F.array_union(f"found.{c}", f"more.{c}")).alias(c)
                                   for c in ("hits", "items")]).alias("found"))
    return rows.select(F.col("id").alias(id_col), "found.*")
