"""Toxic sentences by a gapped string kernel and a support vector machine."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import by_slices, text_of

BITS = 17
#: What a subsequence counts for each character it skips; it skips one between neighbours at most.
DECAY = 0.5
#: The kernel of two words is this power of their normalised subsequence product;
#: products under ``NEAR`` count as none.
POWER, NEAR = 2, 0.4
#: From this product on, two words are too much alike for both to be landmarks.
ALIKE = 0.7
#: Labelled documents for training, at most; chosen by a hash of their id.
TRAINING_DOCUMENTS = 4_000
#: Landmarks at most, and how well a word must tell toxic from clean texts to be one:
#: the log of its odds times the square root of the toxic texts that hold it.
LANDMARKS, LEAST_STRENGTH, COVER = 300, 8.0, 4
#: Longer sentences are judged in pieces of so many words.
SENTENCE_WORDS = 24
#: Weight of all toxic sentences together in the machine's loss; the rest is that of clean ones.
TOXIC_SHARE = 0.35
#: Words that a task remembers.
REMEMBERED = 400_000

SENTENCE_END = re.compile(r"(?<=[.!?])\s+|\n+")  # words keep their signs
SPELLED_OUT = re.compile(r" \w \w \w(?: \w)*(?!\S)")
NOT_LETTERS = re.compile(r"[\W_]+")
#: Runs of more than ``LONG_WORD`` letters are read through windows of ``WINDOW`` letters, a new one every ``SHIFT``.
LONG_WORD, WINDOW, SHIFT = 40, 7, 1


def plain(text: str) -> str:
    """Lower case; letters spelled out one by one form a word."""
    return SPELLED_OUT.sub(lambda m: " " + m[0].replace(" ", ""), text.lower())


def sentences(text: str) -> Iterator[list[str]]:
    """Words of each sentence, in pieces of ``SENTENCE_WORDS``."""
    for sentence in SENTENCE_END.split(text):
        words = sentence.split()
        for i in range(0, len(words), SENTENCE_WORDS):
            yield words[i : i + SENTENCE_WORDS]


def forms(word: str) -> list[str]:
    """What a word is compared as: its letters and digits together, and the parts that other
    characters join.  Windows stand for a very long run, so that any word inside it is met."""
    parts = [part for part in NOT_LETTERS.split(word) if part]
    if len(parts) > 1:
        parts = [part for part in parts if len(part) > 2] + ["".join(parts)] * (len(word) <= 2 * LONG_WORD)
    read = [part for part in parts if len(part) <= LONG_WORD]
    for part in parts:
        if len(part) > LONG_WORD:
            read += {part[i : i + WINDOW] for i in range(0, len(part) - WINDOW + SHIFT, SHIFT)}
    return read or [""]


def altered(text: str, words: set[str]) -> str:
    """The text with a foreign letter inside each of its ``words``."""
    def alter(match: re.Match) -> str:
        word = match[0]
        half = len(word) // 2
        return word[:half] + "xqzj"[len(word) % 4] + word[half:] if word in words else word

    return re.sub(r"\S+", alter, text)


def subsequences(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed subsequences of three characters of each word, with its ends marked:
    rows, buckets and values, scaled to length 1 for each word."""
    points = np.frombuffer("".join(f"\x02{w}\x03\x00\x00\x00\x00" for w in words).encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
    row = np.repeat(np.arange(len(words)), [len(w) + 6 for w in words])
    rows, buckets, values = [], [], []
    end = len(points) - 4
    for first in (1, 2):
        for second in (1, 2):
            a, b, c = points[:end], points[first : end + first], points[first + second : end + first + second]
            whole = (a > 0) & (b > 0) & (c > 0)
            mixed = (a * np.uint64(0x9E3779B97F4A7C15) + b * np.uint64(0xC2B2AE3D27D4EB4F) + c * np.uint64(0x165667B19E3779F9))[whole]
            rows.append(row[:end][whole])
            buckets.append(((mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(64 - BITS)).astype(np.int64))
            values.append(np.full(len(mixed), DECAY ** (first + second - 2)))
    rows, buckets, values = np.concatenate(rows), np.concatenate(buckets), np.concatenate(values)
    order = np.argsort(rows, kind="stable")
    rows, buckets, values = rows[order], buckets[order], values[order]
    norm = np.sqrt(np.bincount(rows, values**2, len(words)))
    return rows, buckets, values / norm[rows]


def sharpen(products: np.ndarray) -> np.ndarray:
    return np.where(products >= NEAR, products, 0) ** POWER


def kernel_products(words: list[str], marks: np.ndarray) -> Iterator[tuple[str, np.ndarray]]:
    """Each word that is near a landmark, with its kernel products with all of them."""
    highest = marks.max(axis=1)
    found: dict[str, np.ndarray] = {}
    read = ((word, form) for word in words for form in forms(word))
    while some := list(islice(read, 5_000)):
        rows, buckets, values = subsequences([form for _, form in some])
        # No product exceeds this sum, so many words end here.
        close = np.bincount(rows, values * highest[buckets], len(some)) >= NEAR
        if not close.any():
            continue
        use = close[rows]
        rows, buckets, values = rows[use], buckets[use], values[use].astype(np.float32)
        starts = np.flatnonzero(np.diff(rows, prepend=-1))
        products = sharpen(np.add.reduceat(marks[buckets] * values[:, None], starts))
        for i in np.flatnonzero(products.any(axis=1)):
            word = some[rows[starts[i]]][0]
            found[word] = np.maximum(found[word], products[i]) if word in found else products[i]
    yield from found.items()


def telling_words(texts: list[set[str]], labels: list[int], most: int) -> list[str]:
    """Words that tell toxic from clean texts, best first.  A toxic text that holds
    ``COVER`` of them counts no more, so copies of a text don't fill the list."""
    toxic = [words for words, label in zip(texts, labels) if label]
    clean = Counter(w for words, label in zip(texts, labels) if not label for w in words)
    holders: dict[str, list[int]] = defaultdict(list)
    for i, words in enumerate(toxic):
        for word in words:
            holders[word].append(i)

    def strength(word: str, n: int) -> float:
        odds = math.log((n + 0.5) / (len(toxic) + 1)) - math.log((clean[word] + 0.5) / (len(texts) - len(toxic) + 1))
        return math.sqrt(n) * odds

    left = {w: len(of) for w, of in sorted(holders.items()) if strength(w, len(of)) >= LEAST_STRENGTH}
    covered, chosen = [0] * len(toxic), []
    while left and len(chosen) < most:
        best = max(left, key=lambda w: strength(w, left[w]))
        if strength(best, left.pop(best)) < LEAST_STRENGTH:
            break
        chosen.append(best)
        for i in holders[best]:
            covered[i] += 1
            if covered[i] == COVER:
                for word in toxic[i] & left.keys():
                    left[word] -= 1
    return chosen or [min(holders, default="")]


@dataclass
class StringKernelSVM:
    """Margin of a sentence: kernel products of its different words with the landmarks, weighed
    and summed, plus a bias.  ``marks`` has a column of subsequence values for each landmark."""

    marks: np.ndarray
    weights: np.ndarray
    bias: float
    scale: tuple[float, float]
    seen: set[str] = field(default_factory=set, repr=False)
    near: dict[str, float] = field(default_factory=dict, repr=False)

    @classmethod
    def fit(cls, texts: list[str], labels: list[int], landmarks: int = LANDMARKS, rounds: int = 3, steps: int = 200) -> StringKernelSVM:
        """Train on sentences; a toxic text is known to hold a toxic sentence, but not which.

        Landmarks are the words that tell toxic from clean texts best.  Nyström
        features are a sentence's kernel products with them, whitened by the
        landmarks' own kernel matrix.  The machine learns from all sentences of
        clean texts and, in each round, the sentence of each toxic text that it
        finds most toxic so far.  Copies of the toxic texts with a letter inserted
        into their landmark words teach it altered insults.  Deterministic.
        """
        label, positive = np.array(labels), sum(labels)
        if not 0 < positive < len(labels):
            return cls(np.zeros((1 << BITS, 1), np.float32), np.zeros(1), 0.0, (0.0, 4.0 if positive else -4.0))
        texts = [plain(text) for text in texts]
        chosen = telling_words([set(text.split()) for text in texts], labels, landmarks)
        rows, buckets, values = subsequences([NOT_LETTERS.sub("", word) for word in chosen])
        marks = np.zeros((1 << BITS, len(chosen)), np.float32)
        np.add.at(marks, (buckets, rows), values)
        # A word much like a better one adds nothing as a landmark.
        alike, apart = marks.T @ marks >= ALIKE, []
        for i in range(len(chosen)):
            if not alike[i, apart].any():
                apart.append(i)
        marks = np.ascontiguousarray(marks[:, apart])
        value, vector = np.linalg.eigh(sharpen(marks.T @ marks).astype(float))
        whiten = vector[:, value > 1e-3] / np.sqrt(value[value > 1e-3])

        changed = [altered(text, set(chosen)) for text, is_toxic in zip(texts, labels) if is_toxic]
        texts, label = texts + changed, np.append(label, np.ones(len(changed), label.dtype))

        near = {w: product @ whiten for w, product in kernel_products(sorted({w for text in texts for w in text.split()}), marks)}
        owner, features = [], []
        for i, text in enumerate(texts):
            rows = [sum(near[w] for w in set(part) if w in near) for part in sentences(text) if not near.keys().isdisjoint(part)]
            rows = rows or [np.zeros(whiten.shape[1])]
            owner += [i] * len(rows)
            features += rows
        owner, features = np.array(owner), np.array(features)
        margin = np.linalg.norm(features, axis=1)
        for _ in range(rounds):
            top = np.full(len(texts), -np.inf)
            np.maximum.at(top, owner, margin)
            use = np.flatnonzero((label[owner] == 0) | (margin == top[owner]))
            target = np.where(label[owner[use]] == 1, 1.0, -1.0)
            cost = np.where(target > 0, TOXIC_SHARE / (target > 0).sum(), (1 - TOXIC_SHARE) / max(1, (target < 0).sum()))
            weights, bias = train_svm(features[use], target, cost, steps)
            margin = features @ weights + bias
        top = np.full(len(texts), -np.inf)
        np.maximum.at(top, owner, margin)
        # With all altered copies, probabilities would be those of a corpus with twice as many toxic texts.
        counted = len(texts) - len(changed) // 2
        return cls(marks, whiten @ weights, bias, fit_sigmoid(top[:counted], label[:counted]))

    def margins(self, texts: list[str]) -> np.ndarray:
        """The highest sentence margin of each text.  A text without a word near a
        landmark has the bias as its margin."""
        if len(self.seen) > REMEMBERED:
            self.seen.clear()
            self.near.clear()
        texts = [plain(text) for text in texts]
        words = [set(text.split()) for text in texts]
        new = list(set().union(*words) - self.seen)
        self.seen.update(new)
        self.near.update((word, float(product @ self.weights)) for word, product in kernel_products(new, self.marks))
        best = np.zeros(len(texts))
        for i, text in enumerate(texts):
            if not self.near.keys().isdisjoint(words[i]):
                best[i] = max(sum(self.near.get(w, 0.0) for w in set(part)) for part in sentences(text))
        return best + self.bias

    def scores(self, texts: list[str]) -> np.ndarray:
        slope, offset = self.scale
        return 1 / (1 + np.exp(-np.clip(slope * np.array([*by_slices(self.margins, texts)]) + offset, -40, 40)))


def train_svm(features: np.ndarray, target: np.ndarray, cost: np.ndarray, steps: int, penalty: float = 1e-4) -> tuple[np.ndarray, float]:
    """Weights and bias of least squared hinge loss, by accelerated gradient steps."""
    x = np.column_stack([features, np.ones(len(features))]).astype(np.float32)
    weights = ahead = np.zeros(x.shape[1], np.float32)
    # A bound of the loss's curvature from a few power steps.
    v = np.ones(x.shape[1], np.float32)
    for _ in range(20):
        v = x.T @ (cost.astype(np.float32) * (x @ v))
        size = float(np.linalg.norm(v))
        v /= max(size, 1e-12)
    rate = 1 / (2.2 * size + penalty)
    for step in range(steps):
        short = np.maximum(0, 1 - target * (x @ ahead)) * target * cost
        new = ahead - rate * (penalty * ahead - 2 * (x.T @ short.astype(np.float32)))
        ahead = new + step / (step + 3) * (new - weights)
        weights = new
    return weights[:-1].astype(float), float(weights[-1])


def fit_sigmoid(margin: np.ndarray, label: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn margins into probabilities, by Newton steps."""
    x = np.column_stack([margin, np.ones(len(margin))])
    target = np.where(label == 1, (label.sum() + 1) / (label.sum() + 2), 1 / ((label == 0).sum() + 2))
    theta = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ theta, -30, 30)))
        hessian = x.T @ (x * (p * (1 - p))[:, None]) + 1e-3 * np.eye(2)
        theta = theta + np.clip(np.linalg.solve(hessian, x.T @ (target - p) - 1e-3 * theta), -2, 2)
    return float(theta[0]), float(theta[1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> StringKernelSVM:
    """Fit on at most ``most`` labelled documents.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1); rows with nulls are left
    out.  Without labels of both kinds every text gets the same score.
    """
    chosen = (labels.where("doc_id is not null and toxic in (0, 1)").select(F.col("doc_id").alias("labelled_id"), F.col("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("labelled_id"), "labelled_id", "toxic").limit(most))
    rows = (docs.select("doc_id", text_of("text").alias("text")).join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled_id"))
            .select("doc_id", "text", "toxic").toPandas().sort_values(["doc_id", "toxic", "text"]))
    return StringKernelSVM.fit(rows["text"].tolist(), rows["toxic"].tolist())


def toxicity_column(model: StringKernelSVM, text: Column) -> Column:
    """Probability that a text is toxic, from its most toxic sentence.  Null and empty
    texts have the score of a text without words."""
    @F.pandas_udf("double")
    def scored(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in parts:
            yield pd.Series(model.scores(texts.tolist()))

    return scored(text_of(text))
