"""Word-piece token counts by linear longest matching.

The vocabulary is a trie.  Each of its nodes knows where matching goes on when
no longer piece fits (a failure link) and how many finished pieces are given up
on the way.  A word is thus counted in one pass over its bytes, without ever
going back and without building the pieces themselves.
"""

from __future__ import annotations

import base64
import hashlib
from collections import deque
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderclock.llm.shared import WordTable, once

LARGEST_VOCABULARY = 64 << 20


class PieceCounter:
    """Counts the pieces that greedy longest matching cuts a word into.

    ``starting`` are the pieces that may begin a word and ``following`` those
    that may go on; without ``following`` every piece may do both.  A word that
    the pieces cannot cover counts as one unknown token.
    """

    def __init__(self, starting: Iterable[bytes], following: Iterable[bytes] | None = None) -> None:
        self.moves: dict[int, int] = {}  # node * 256 + byte -> node
        self.rest = 0 if following is None else 1
        self.size = self.rest + 1
        ends = {self._plant(0, piece) for piece in starting if piece}
        ends |= {self._plant(1, piece) for piece in following or () if piece}
        self._link(ends)

    def _plant(self, node: int, piece: bytes) -> int:
        for byte in piece:
            key = node << 8 | byte
            if key not in self.moves:
                self.moves[key] = self.size
                self.size += 1
            node = self.moves[key]
        return node

    def _link(self, ends: set[int]) -> None:
        """Set each node's failure link (-1: none) and the number of pieces popped along it."""
        children: dict[int, list[tuple[int, int]]] = {}
        for key, node in self.moves.items():
            children.setdefault(key >> 8, []).append((key & 255, node))
        self.failure, self.popped = [-1] * self.size, [0] * self.size
        waiting = deque(range(self.rest + 1))
        while waiting:
            above = waiting.popleft()
            for byte, node in children.get(above, ()):
                waiting.append(node)
                if node in ends:
                    self.failure[node], self.popped[node] = self.rest, 1
                    continue
                at, popped = self.failure[above], self.popped[above]
                while at >= 0 and (at << 8 | byte) not in self.moves:
                    popped += self.popped[at]
                    at = self.failure[at]
                if at >= 0:
                    self.failure[node], self.popped[node] = self.moves[at << 8 | byte], popped

    def count(self, word: bytes) -> int:
        moves, failure, popped = self.moves, self.failure, self.popped
        node = pieces = 0
        for byte in word:
            while (onward := moves.get(node << 8 | byte)) is None:
                pieces += popped[node]
                node = failure[node]
                if node < 0:
                    return 1
            node = onward
        while node != self.rest and node:
            pieces += popped[node]
            node = failure[node]
            if node < 0:
                return 1
        return pieces


def read_pieces(path: str) -> list[bytes]:
    """The pieces of a rank file: one base64 piece and its rank a line.

    The file is read on the driver, and must be smaller than 64 MB.
    """
    with open(path, "rb") as file:
        body = file.read(LARGEST_VOCABULARY + 1)
    if len(body) > LARGEST_VOCABULARY:
        raise ValueError(f"{path} is too large for a vocabulary")
    return [base64.b64decode(line.split()[0]) for line in body.splitlines() if line.strip()]


def _table(pieces: list[bytes]) -> WordTable:
    counter = PieceCounter(pieces)
    return WordTable(lambda word: counter.count(b" " + word.encode("utf-8", "replace")))


def count_tokens(documents: DataFrame, pieces: list[bytes], id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``(id, n_words, n_tokens)``: one row per document row.

    Words are separated by white space and matched with one space before them, as
    the pieces of byte-level vocabularies are.  Null and empty texts have none.
    """
    key = ("pieces", hashlib.sha1(b"\n".join(pieces)).hexdigest())
    shipped = documents.sparkSession.sparkContext.broadcast(pieces)

    @F.pandas_udf("n_words long, n_tokens long")
    def count(texts: pd.Series) -> pd.DataFrame:
        table = once(key, lambda: _table(shipped.value))
        split = ((t or "").split() for t in texts)
        return pd.DataFrame([(len(s), sum(map(table.__getitem__, s))) for s in split],
                            columns=["n_words", "n_tokens"])

    found = documents.select(F.col(id_col), count(F.col(text_col).cast("string")).alias("found"))
    return found.select(id_col, "found.n_words", "found.n_tokens")
