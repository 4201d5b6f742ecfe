"""Ordinal regression of text quality on graded ratings."""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import by_slices, text_of

BITS = 16
#: Rated documents that a model is fitted on, at most; chosen by a hash of their id.
TRAINING_DOCUMENTS = 2_000
#: Words whose weight a task remembers.
REMEMBERED = 500_000
#: Stands for a word that repeats the one before it.
AGAIN = "\x00again"


def word_shape(word: str) -> str:
    """Runs of capitals, small letters and digits as one sign each, other characters as they are."""
    if word.isalpha():
        if word.islower():
            return "a"
        if word.istitle():
            return "Aa" if len(word) > 1 else "A"
    if len(word) > 1 and word[:-1].isalpha() and word[-1] in ",.":
        return word_shape(word[:-1]) + word[-1]
    shape = ""
    for c in word:
        kind = "A" if c.isupper() else "a" if c.isalpha() else "0" if c.isdigit() else c
        if not shape.endswith(kind):
            shape += kind
    return shape


def bucket(kind: str, value: str) -> int:
    return zlib.crc32((kind + value).encode("utf-8", "replace")) & ((1 << BITS) - 1)


def word_features(word: str) -> tuple[int, int, int]:
    """Hashed features of a word: itself, its last letters and its shape."""
    return bucket("w", word), bucket("e", word[-2:]), bucket("s", word_shape(word))


def document_words(text: str) -> tuple[list[str], int]:
    """Words, and how many of them repeat the one before."""
    words = text.split()
    return words, sum(map(str.__eq__, words, words[1:]))


@dataclass
class CumulativeLink:
    """P(grade <= k) = sigmoid(thresholds[k] - mean weight of the text's features).

    All grades share the weights of hashed text features; the thresholds are ordered.
    """

    weights: np.ndarray
    thresholds: np.ndarray
    known: dict[str, float] = field(default_factory=dict, repr=False)
    parts: dict[str, float] = field(default_factory=dict, repr=False)

    @classmethod
    def fit(cls, texts: list[str], grades: list[int], steps: int = 100, rate: float = 1.0, penalty: float = 1e-6) -> CumulativeLink:
        """Maximum likelihood by Adam steps over all texts at once; deterministic."""
        levels = max(grades, default=0) + 1
        index, value, starts = [], [], []
        for text in texts:
            words, again = document_words(text)
            counts: Counter[int] = Counter()
            for word, n in [*Counter(words).items(), (AGAIN, again)]:
                for f in word_features(word):
                    counts[f] += n
            starts.append(len(index))
            index += counts or [0]
            value += [n / max(1, len(words)) for n in counts.values()] or [0.0]
        index, value, grade = np.array(index, np.int64), np.array(value), np.array(grades, np.int64)
        row = np.repeat(np.arange(len(texts)), np.diff([*starts, len(index)])) if texts else np.array([], np.int64)
        weights = np.zeros(1 << BITS)
        share = (np.bincount(grade, minlength=levels).cumsum()[:-1] + 0.5) / (len(grade) + 1)
        free = np.log(share / (1 - share))
        # The first threshold and the logarithms of the steps between them are free to move.
        free[1:] = np.log(np.maximum(np.diff(free), 0.05))
        state = [[np.zeros_like(x), np.zeros_like(x)] for x in (weights, free)]
        sigmoid = lambda x: 1 / (1 + np.exp(-np.clip(x, -40, 40)))
        for step in range(1, steps + 1 if levels > 1 and texts else 1):
            cuts = np.concatenate([free[:1], np.exp(free[1:])]).cumsum()
            edges = np.concatenate([[-np.inf], cuts, [np.inf]])
            latent = np.bincount(row, value * weights[index], len(texts))
            high, low = sigmoid(edges[grade + 1] - latent), sigmoid(edges[grade] - latent)
            chance = np.maximum(high - low, 1e-9)
            by_high, by_low = high * (1 - high) / chance, low * (1 - low) / chance
            d_latent = (by_high - by_low) / len(texts)
            d_cuts = np.array([(by_low[grade == k + 1].sum() - by_high[grade == k].sum()) / len(texts) for k in range(levels - 1)])
            d_free = np.concatenate([[d_cuts.sum()], [d_cuts[k:].sum() * np.exp(free[k]) for k in range(1, levels - 1)]])
            d_weights = np.bincount(index, value * d_latent[row], len(weights)) + penalty * weights
            for x, gradient, (mean, square) in zip((weights, free), (d_weights, d_free), state):
                mean += 0.1 * (gradient - mean)
                square += 0.01 * (gradient**2 - square)
                x -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        return cls(weights, np.concatenate([free[:1], np.exp(free[1:])]).cumsum())

    def part(self, kind: str, value: str) -> float:
        """Weight of a feature that many words share."""
        key = kind + value
        if key not in self.parts:
            self.parts[key] = float(self.weights[bucket(kind, value)])
        return self.parts[key]

    def latent(self, texts: list[str]) -> np.ndarray:
        if len(self.known) > REMEMBERED:
            self.known.clear()
            self.parts.clear()
        split = [document_words(text) for text in texts]
        weights = memoryview(self.weights)
        for word in {w for words, _ in split for w in words}.union([AGAIN]) - self.known.keys():
            self.known[word] = weights[bucket("w", word)] + self.part("e", word[-2:]) + self.part("s", word_shape(word))
        again = self.known[AGAIN]
        return np.array([(sum(map(self.known.__getitem__, words)) + n * again) / max(1, len(words)) for words, n in split])

    def tails(self, texts: list[str]) -> np.ndarray:
        """P(grade > k) of each text, a column for each k."""
        return 1 / (1 + np.exp(np.clip(self.thresholds[None, :] - np.array([*by_slices(self.latent, texts)]).reshape(-1, 1), -40, 40)))


def fit_grades(docs: DataFrame, ratings: DataFrame, most: int = TRAINING_DOCUMENTS) -> CumulativeLink:
    """Fit on at most ``most`` rated documents.

    ``ratings`` has ``doc_id`` and ``grade`` (0 and up); null and negative grades
    and ids are left out.  With several rows for an id, each counts.  Without any
    rating the model has no thresholds and every expected grade is 0.
    """
    chosen = (ratings.where("doc_id is not null and grade >= 0").select(F.col("doc_id").alias("rated_id"), F.col("grade").cast("int").alias("grade"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "grade").limit(most))
    rows = (docs.select("doc_id", text_of("text").alias("text")).join(F.broadcast(chosen), F.col("doc_id") == F.col("rated_id"))
            .select("doc_id", "text", "grade").toPandas().sort_values(["doc_id", "grade", "text"]))
    return CumulativeLink.fit(rows["text"].tolist(), rows["grade"].tolist())


def grade_column(model: CumulativeLink, text: Column, tail: int = 1) -> Column:
    """``struct<expected_grade, tail>``: the expected grade of a text and the
    probability that its grade is ``tail`` or more.  Null and empty texts have the
    grade of a text without features."""
    @F.pandas_udf("expected_grade double, tail double")
    def graded(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in parts:
            above = model.tails(texts.tolist())
            yield pd.DataFrame({"expected_grade": above.sum(axis=1), "tail": above[:, tail - 1] if above.shape[1] >= tail else np.zeros(len(texts))})

    return graded(text_of(text))
