"""Language identification by cross-parsing.

For each language a suffix automaton is built over labelled text.  A document is
cut, word by word, into the longest phrases that occur in a language's text.  A
language that explains the document needs few phrases, each of which costs about
the logarithm of the reference length, so the language with the fewest
normalised phrases per letter wins.
"""

from __future__ import annotations

import math
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenderclock.llm.shared import WordTable

UNKNOWN = "und"
FIELD = 40  # bits of each count in a word's packed value


def suffix_automaton(text: str) -> list[dict[str, int]]:
    """Transitions of the smallest automaton that accepts every substring of ``text``."""
    moves: list[dict[str, int]] = [{}]
    length, link, last = [0], [-1], 0
    for letter in text:
        new, at = len(moves), last
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        while at >= 0 and letter not in moves[at]:
            moves[at][letter] = new
            at = link[at]
        if at >= 0:
            target = moves[at][letter]
            if length[target] != length[at] + 1:
                copy = len(moves)
                moves.append(dict(moves[target]))
                length.append(length[at] + 1)
                link.append(link[target])
                while at >= 0 and moves[at].get(letter) == target:
                    moves[at][letter] = copy
                    at = link[at]
                link[target] = target = copy
            link[new] = target
        last = new
    return moves


def phrases(word: str, moves: list[dict[str, int]]) -> int:
    """How many longest matches cover ``word``; a letter never seen is a phrase of its own."""
    count = state = 0
    for letter in word:
        onward = moves[state].get(letter)
        if onward is None:
            count += 1
            onward = moves[0].get(letter, 0)
            if state == 0:
                continue
            if onward == 0:
                count += 1
        state = onward
    return count + (state != 0)


class CrossParser:
    """Scores texts against one reference text per language."""

    def __init__(self, references: tuple[tuple[str, str], ...]) -> None:
        self.languages = [language for language, _ in references]
        self.automata = [suffix_automaton(text) for _, text in references]
        self.costs = [math.log2(len(text) + 2) for _, text in references]
        self.cores = WordTable(self._core, 200_000)
        self.words = WordTable(self._word, 300_000)

    def _core(self, word: str) -> int:
        """A word's letters and, per language, its phrases, packed into one number."""
        packed = len(word)
        for i, moves in enumerate(self.automata, 1):
            packed |= phrases(f" {word} ", moves) << (FIELD * i)
        return packed

    def _word(self, word: str) -> int:
        if word.isalpha():
            return self.cores[word]
        letters = "".join(c if c.isalpha() else " " for c in word).split()
        return sum(map(self.cores.__getitem__, letters))

    def predict(self, text: str | None) -> tuple[str, float]:
        total = sum(map(self.words.__getitem__, (text or "").lower().split()))
        letters = total & ((1 << FIELD) - 1)
        if not letters or not self.languages:
            return UNKNOWN, 0.0
        rates = sorted(((total >> (FIELD * i) & ((1 << FIELD) - 1)) * cost / letters, language)
                       for i, (cost, language) in enumerate(zip(self.costs, self.languages), 1))
        if len(rates) == 1:
            return rates[0][1], 1.0
        return rates[0][1], rates[1][0] / (rates[0][0] + rates[1][0])


@lru_cache(maxsize=2)
def _parser(references: tuple[tuple[str, str], ...]) -> CrossParser:
    return CrossParser(references)


def learn_references(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
                     id_col: str = "doc_id", documents: int = 150, letters: int = 40_000,
                     longest: int = 20_000) -> tuple[tuple[str, str], ...]:
    """One reference text per language, from a bounded sample of the labelled rows.

    At most ``documents`` texts of at most ``longest`` characters are taken for
    each language, chosen by a hash of the id, and their distinct words are
    joined until ``letters`` are reached.
    """
    order = Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id")
    known = labelled.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    sample = (known.filter(F.col("lang").isNotNull() & (F.length("text") <= longest))
              .withColumn("n", F.row_number().over(order)).filter(F.col("n") <= documents))
    words: dict[str, dict[str, None]] = {}
    size: dict[str, int] = {}
    for row in sample.select("lang", "text").orderBy("lang", "n").toLocalIterator():
        own = words.setdefault(row.lang, {})
        for word in "".join(c if c.isalpha() else " " for c in row.text.lower()).split():
            if word not in own and size.get(row.lang, 0) < letters:
                own[word] = None
                size[row.lang] = size.get(row.lang, 0) + len(word) + 1
    return tuple((language, f" {' '.join(own)} ") for language, own in sorted(words.items()) if own)


def predict_language(text: Column, references: tuple[tuple[str, str], ...]) -> Column:
    """A struct ``(lang_pred, score)`` for each text."""
    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        parser = _parser(references)
        return pd.DataFrame([parser.predict(t) for t in texts], columns=["lang_pred", "score"])
    return predict(text.cast("string"))


def identify_languages(documents: DataFrame, references: tuple[tuple[str, str], ...],
                       id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, lang_pred, score)``: one row per document row.

    ``score`` compares the two best languages: 0.5 is a tie (the first name in
    alphabetical order wins), 1 certainty.  A null text, a text without a letter
    and any text where nothing was learned are ``und`` with score 0.
    """
    found = documents.select(F.col(id_col), predict_language(F.col(text_col), references).alias("found"))
    return found.select(id_col, "found.lang_pred", "found.score")
