"""Importance resampling of documents towards a target distribution of n-grams."""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import by_slices, in_order, text_of

#: Hash buckets of the two n-gram models, whose tables have at most so many rows.
BUCKETS = 10_000
#: Longest n-gram, in words.
WORDS = 3
#: Bytes that the position table covers; longer n-grams are folded in blocks of so many.
DEPTH = 128
#: Bytes of text and spans of bytes that a task works on at once.
SLICE, SPANS = 1 << 20, 1 << 16

NAMES = ["doc_id", "n_words", "n_features", "weight"]

SPACE = 0x20
#: Letters of words by byte: digits, letters in lower case and all of non-ASCII characters; else 0.
LETTERS = np.array([b + 32 if 0x41 <= b <= 0x5A else b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else 0
                    for b in range(256)], np.uint8)


def position_table(depth: int = DEPTH) -> np.ndarray:
    """What a byte adds to a CRC-32 when ``d`` bytes follow it, at ``d * 256 + byte``.

    CRC-32 is linear but for a constant per length, so the CRC of any run of bytes is
    the XOR of these entries and of the CRC of as many zero bytes."""
    table = np.empty((depth, 256), np.uint32)
    zero = zlib.crc32(b"\0")
    table[0] = [zlib.crc32(bytes([b])) ^ zero for b in range(256)]
    for d in range(1, depth):
        table[d] = (table[d - 1] >> 8) ^ table[0][table[d - 1] & 255]
    return table.ravel()


TABLE = position_table()


def span_crcs(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """CRC-32 of each span of bytes ``data[start:end]``; no span is empty.

    A span is cut into blocks of ``DEPTH`` bytes, the first one shorter.  What is known of
    a span is carried over a block like four more bytes in front of the block's end."""
    lengths = ends - starts
    blocks = -(-lengths // DEPTH)
    first_end = ends - (blocks - 1) * DEPTH
    crcs = positions_xor(data, starts, first_end)
    for block in range(1, int(blocks.max(initial=0))):
        left = np.flatnonzero(blocks > block)
        carried = crcs[left]
        crcs[left] = positions_xor(data, first_end[left] + (block - 1) * DEPTH, first_end[left] + block * DEPTH)
        for k in range(4):
            crcs[left] ^= TABLE[(DEPTH - 1 - k) * 256 + (carried >> np.uint32(8 * k) & np.uint32(255))]
    sizes, which = np.unique(lengths, return_inverse=True)
    return crcs ^ np.array([zlib.crc32(bytes(n)) for n in sizes.tolist()], np.uint32)[which]


def positions_xor(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """XOR of the position table's entries over each span of 1 to ``DEPTH`` bytes."""
    found = [np.empty(0, np.uint32)]
    for at in range(0, len(starts), SPANS):
        start, end = starts[at : at + SPANS], ends[at : at + SPANS]
        stops = np.cumsum(end - start)
        place = np.arange(stops[-1])
        byte = data[place + np.repeat(end - stops, end - start)]
        after = np.repeat(stops - 1, end - start) - place
        found.append(np.bitwise_xor.reduceat(TABLE[after * 256 + byte], stops - (end - start)))
    return np.concatenate(found)


def gram_buckets(texts: list[bytes], buckets: int, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The text and the hash bucket of every n-gram of ``texts`` (UTF-8), and each text's words."""
    joined = LETTERS[np.frombuffer(b"\n".join([*texts, b""]), np.uint8)]
    inside = joined > 0
    after = np.zeros(len(joined), bool)
    after[1:] = inside[:-1] & ~inside[1:]  # one byte after each word
    data = joined[inside | after]
    data[data == 0] = SPACE
    ends = np.flatnonzero(data == SPACE)
    starts = np.concatenate([[0], ends[:-1] + 1]) if len(ends) else ends
    text = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]) - 1, np.flatnonzero(after))
    grams = []
    for n in range(1, longest + 1):
        first = np.flatnonzero(text[: max(0, len(text) - n + 1)] == text[n - 1 :])
        grams.append((text[first], span_crcs(data, starts[first], ends[first + n - 1]) % buckets))
    return *map(np.concatenate, zip(*grams)), np.bincount(text, minlength=len(texts))


def bucket_counts(docs: DataFrame, buckets: int, longest: int) -> np.ndarray:
    """N-grams of all texts per hash bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        add = lambda texts: [np.bincount(gram_buckets(texts, buckets, longest)[1], minlength=buckets)]
        for batch in batches:
            for counts in by_slices(add, batch.column(0).to_pylist(), SLICE):
                total += counts
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(buckets)), pa.array(total)], names=["bucket", "n"])

    counts = docs.select(text_of("text").cast("binary").alias("text")).mapInArrow(count, "bucket long, n long")
    result = np.zeros(buckets, np.int64)
    for bucket, n in counts.groupBy("bucket").agg(F.sum("n")).collect():  # a row for each bucket
        result[bucket] = n
    return result


def bucket_gains(wanted: np.ndarray, raw: np.ndarray) -> np.ndarray:
    """Log-likelihood ratio of each bucket, wanted over raw texts, in whole thousandths."""
    wanted_all, raw_all = int(wanted.sum()) + len(wanted), int(raw.sum()) + len(raw)
    return np.array([math.floor(1000 * math.log((t + 1) * raw_all / ((s + 1) * wanted_all)))
                     for t, s in zip(wanted.tolist(), raw.tolist())], np.int64)


def resample(docs: DataFrame, wanted: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42,
             buckets: int = BUCKETS, longest: int = WORDS) -> DataFrame:
    """Draw ``percent`` of the documents so that their n-grams are distributed like those of ``wanted``.

    ``docs`` has ``doc_id`` and ``text``, ``wanted`` has ``text``; other columns are ignored.
    Words are runs of ASCII letters and digits, in lower case, and of all other than ASCII
    characters.  Every run of 1 to ``longest`` words counts in the bucket that its CRC-32
    falls into.  A document's ``weight`` is the sum of its n-grams' log-likelihood ratios
    (wanted over all documents, in thousandths).  Gumbel noise from a seeded hash of
    ``doc_id`` turns the highest ``score`` values into a draw without replacement with
    odds of exp(weight / 1000).

    Returns ``doc_id, n_words, n_features, weight, score, rank``, a row per document; ``rank``
    counts from 1 in falling order of score (ties: the smaller id first) and is null for
    documents not drawn, among them all with under ``least_words`` words.  Null texts are
    empty and weigh 0.  Null ids share one noise value.  Equal rows are documents of their own.
    """
    gains = bucket_gains(bucket_counts(wanted, buckets, longest), bucket_counts(docs, buckets, longest))

    def weigh(texts: list[bytes]) -> Iterator[tuple]:
        text, bucket, words = gram_buckets(texts, buckets, longest)
        weights = np.bincount(text, gains[bucket], len(texts)).astype(np.int64)
        return zip(words.tolist(), np.bincount(text, minlength=len(texts)).tolist(), weights.tolist())

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = zip(*by_slices(weigh, batch.column(1).to_pylist(), SLICE))
            yield pa.RecordBatch.from_arrays([batch.column(0), *[pa.array(c, pa.int64()) for c in columns]], names=NAMES)

    weighed = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_of("text").cast("binary").alias("text"))
               .mapInArrow(score, ", ".join(f"{name} long" for name in NAMES)))
    scored = weighed.withColumn("score", F.col("weight") + gumbel_noise(F.col("doc_id"), seed))
    ranked = in_order(scored, [(F.col("n_words") < least_words).asc(), F.col("score").desc(), F.col("doc_id").asc()], "importance-scores")
    drawn = percent * ranked.where(F.col("n_words") >= least_words).count() // 100
    return ranked.select(*NAMES, "score", F.when(F.col("position") < drawn, F.col("position") + 1).alias("rank"))


def gumbel_noise(key: Column, seed: int) -> Column:
    """Gumbel noise from a hash of the seed and the key, in whole thousandths."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + F.lit(0.5)) / F.lit(float(1 << 32))
    return F.floor(-1000 * F.log(-F.log(uniform)))
