"""Importance resampling against plain Python and zlib's CRC-32."""

from __future__ import annotations

import hashlib
import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from tidemark.llm import importance, queries


def grams(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), "" if text is None or text != text else text)
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return len(words), [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def test_crc_of_spans():
    data = np.random.default_rng(1).integers(0, 256, 5000, np.uint8)
    spans = [(0, 1), (3, 131), (3, 132), (7, 135), (7, 136), (10, 266), (10, 267), (0, 5000), (4999, 5000), (40, 44)]
    starts, ends = map(np.array, zip(*spans))
    assert importance.span_crcs(data, starts, ends).tolist() == [zlib.crc32(data[a:b].tobytes()) for a, b in spans]


def test_buckets_of_odd_texts():
    texts = ["", "One", "a b", "  A-b\n c'D 7 ", "Ünï 東京都" * 80, "x" * 900, "\0", "a_b {c} ~d"]
    text, bucket, words = importance.gram_buckets([t.encode() for t in texts], 10_000, 3)
    assert words.tolist() == [grams(t)[0] for t in texts]
    assert Counter(zip(text.tolist(), bucket.tolist())) == Counter((i, zlib.crc32(g.encode()) % 10_000) for i, t in enumerate(texts) for g in grams(t)[1])
    assert [len(x) for x in importance.gram_buckets([b"", b"-"], 10, 3)] == [0, 0, 2]


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_draw(spark, data_root, name):
    folder = os.path.join(data_root, name)
    docs, items = (pd.read_parquet(os.path.join(folder, f"{t}.parquet")) for t in ("documents", "benchmark"))
    found = [grams(t) for t in docs["text"]]
    buckets = [[zlib.crc32(g.encode()) % 10_000 for g in gs] for _, gs in found]
    raw = Counter(b for bs in buckets for b in bs)
    wanted = Counter(zlib.crc32(g.encode()) % 10_000 for t in items["text"] for g in grams(t)[1])
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * (raw.total() + 10_000) / ((raw[b] + 1) * (wanted.total() + 10_000)))) for b in range(10_000)]
    rows = []
    for doc_id, (words, _), bs in zip(docs["doc_id"], found, buckets):
        h = int(hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in bs)
        rows.append((doc_id, len(bs), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), words))
    able = sorted((-r[3], r[0]) for r in rows if r[4] >= 20)
    rank = {doc_id: i + 1 for i, (_, doc_id) in enumerate(able[: 5 * len(able) // 100])}
    got = queries.benchmark_like_draw(spark, folder).collect()
    assert Counter(tuple(r) for r in got) == Counter((*r[:4], rank.get(r[0]), r[4]) for r in rows)


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, rank int")
    assert importance.resample(empty, empty).isEmpty()
