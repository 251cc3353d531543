"""Document quality by attention-based multiple-instance learning.

A document is a bag of passages, and only the bag has a label.  Every passage is
encoded from the shapes of its words, gated attention gives each passage a
weight, and the weighted sum of the passage encodings is scored.  All weights
are learned together from the document labels.
"""

from __future__ import annotations

import zlib
from functools import lru_cache
from itertools import chain
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderclock.llm.shared import WordTable

SHAPES = 256
REPEATED = SHAPES - 1  # stands for a word equal to the one before it
LONGEST = 24  # longer runs without white space count as several words


def shape(word: str) -> int:
    """The bucket of a word's outline: its runs of capitals, small letters, digits and signs, and its length."""
    outline = []
    for c in word:
        kind = ("A" if c.isupper() else "a") if c.isalpha() else "9" if c.isdigit() else c
        if not outline or outline[-1] != kind:
            outline.append(kind)
    return zlib.crc32(f"{''.join(outline)}{min(len(word), 12) // 3}".encode("utf-8", "replace")) % REPEATED


@lru_cache(maxsize=1)
def _shapes() -> WordTable:
    return WordTable(shape)


def words_of(text: str | None) -> list[str]:
    """The words of a text; texts without spaces and other long runs are cut into pieces."""
    words = (text or "").split()
    if max(map(len, words), default=0) <= LONGEST:
        return words
    return [w[i:i + LONGEST] for w in words for i in range(0, len(w), LONGEST)]


def passages(texts: list[str | None], words: int = 120) -> tuple[np.ndarray, np.ndarray]:
    """Word-shape frequencies of every passage of every text, and where each text's passages begin.

    A passage has ``words`` words, the last one of a text fewer.  An empty text
    is one passage without words.
    """
    table = _shapes()
    split = list(map(words_of, texts))
    length = np.array([len(s) for s in split], np.int64)
    count = np.maximum(1, -(-length // words))
    begin = np.cumsum(count) - count
    flat = list(chain.from_iterable(split))
    seen = np.fromiter(map(table.__getitem__, flat), np.int64, len(flat))
    place = np.arange(len(seen)) - np.repeat(np.cumsum(length) - length, length)
    seen[1:][np.fromiter(map(eq, flat[1:], flat), bool, max(0, len(flat) - 1)) & (place[1:] > 0)] = REPEATED
    owner = np.repeat(begin, length) + place // words
    total = int(count.sum())
    found = np.bincount(owner * SHAPES + seen, minlength=total * SHAPES).reshape(total, SHAPES).astype(np.float32)
    return np.sqrt(found / (found.sum(axis=1, keepdims=True) + 20)), begin


class AttentionModel:
    """Encoder, gated attention and classifier over bags of passages."""

    def __init__(self, hidden: int = 16, seed: int = 3) -> None:
        draw = np.random.default_rng(seed)
        self.w = {"encode": draw.normal(0, 0.3, (SHAPES, hidden)), "bias": np.zeros(hidden),
                  "look": draw.normal(0, 0.3, (hidden, hidden)), "gate": draw.normal(0, 0.3, (hidden, hidden)),
                  "weigh": draw.normal(0, 0.3, hidden), "score": draw.normal(0, 0.3, hidden), "base": np.zeros(1)}

    def _forward(self, x: np.ndarray, begin: np.ndarray) -> dict[str, np.ndarray]:
        w = self.w
        bag = np.repeat(np.arange(len(begin)), np.diff(np.append(begin, len(x))))
        h = np.tanh(x @ w["encode"] + w["bias"])
        look, gate = np.tanh(h @ w["look"]), 1 / (1 + np.exp(-(h @ w["gate"])))
        raw = (look * gate) @ w["weigh"]
        a = np.exp(raw - np.maximum.reduceat(raw, begin)[bag])
        a /= np.add.reduceat(a, begin)[bag]
        z = np.add.reduceat(a[:, None] * h, begin)
        p = 1 / (1 + np.exp(-np.clip(z @ w["score"] + w["base"], -30, 30)))
        return {"bag": bag, "h": h, "look": look, "gate": gate, "a": a, "z": z, "p": p}

    def predict(self, x: np.ndarray, begin: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each bag."""
        return self._forward(x, begin)["p"]

    def fit(self, x: np.ndarray, begin: np.ndarray, labels: np.ndarray, steps: int = 250,
            rate: float = 0.02, decay: float = 1e-4) -> "AttentionModel":
        """Minimise the logistic loss of the bags with Adam."""
        first = {k: np.zeros_like(v) for k, v in self.w.items()}
        second = {k: np.zeros_like(v) for k, v in self.w.items()}
        for step in range(1, steps + 1):
            w, f = self.w, self._forward(x, begin)
            error = (f["p"] - labels) / len(labels)
            to_bag = error[:, None] * w["score"]
            from_h = to_bag[f["bag"]]
            pull = (from_h * f["h"]).sum(axis=1)
            raw = f["a"] * (pull - np.add.reduceat(f["a"] * pull, begin)[f["bag"]])
            look = raw[:, None] * w["weigh"] * f["gate"] * (1 - f["look"] ** 2)
            gate = raw[:, None] * w["weigh"] * f["look"] * f["gate"] * (1 - f["gate"])
            h = (f["a"][:, None] * from_h + look @ w["look"].T + gate @ w["gate"].T) * (1 - f["h"] ** 2)
            slope = {"encode": x.T @ h, "bias": h.sum(axis=0), "look": f["h"].T @ look, "gate": f["h"].T @ gate,
                     "weigh": (f["look"] * f["gate"]).T @ raw, "score": f["z"].T @ error,
                     "base": error.sum(keepdims=True)}
            for k, g in slope.items():
                g = g + decay * w[k]
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.999 * second[k] + 0.001 * g * g
                w[k] = w[k] - rate * (first[k] / (1 - 0.9 ** step)) / (np.sqrt(second[k] / (1 - 0.999 ** step)) + 1e-8)
        return self


def learn_quality(documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality", sample: int = 2000, longest: int = 20_000) -> AttentionModel | None:
    """Fit the model on a bounded sample of labelled documents; None without any.

    At most ``sample`` labelled rows are used, chosen by a hash of the id, and of
    these only documents of at most ``longest`` characters.
    """
    chosen = (labels.filter(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
              .select(F.col(id_col).alias("id"), F.col(label_col).alias("label"))
              .orderBy(F.xxhash64("id"), "id", "label").limit(sample).toPandas().drop_duplicates("id"))
    if chosen.empty:
        return None
    texts = (documents.filter(F.col(id_col).isin(chosen["id"].tolist()) & (F.length(text_col) <= longest))
             .select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).limit(2 * sample).toPandas())
    rows = texts.drop_duplicates("id").merge(chosen, on="id").sort_values("id")
    if rows.empty:
        return None
    return AttentionModel().fit(*passages(rows["text"].tolist()), rows["label"].to_numpy(float))


def quality_score(text: Column, model: AttentionModel | None) -> Column:
    """The probability that a text is of good quality; 0.5 if nothing was learned."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        found = [np.empty(0)]
        for start in range(0, len(texts), 500):
            part = texts.iloc[start:start + 500].tolist()
            found.append(model.predict(*passages(part)) if model else np.full(len(part), 0.5))
        return pd.Series(np.concatenate(found))
    return score(text.cast("string"))


def score_quality(documents: DataFrame, model: AttentionModel | None, id_col: str = "doc_id",
                  text_col: str = "text", threshold: float = 0.3) -> DataFrame:
    """``(id, score, predicted)``: one row per document row; ``predicted`` is 1 from ``threshold`` on.

    Null and empty texts are scored as one passage without words.
    """
    scored = documents.select(F.col(id_col), quality_score(F.col(text_col), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
