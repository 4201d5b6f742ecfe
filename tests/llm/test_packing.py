"""Packed sequences: every id in one piece, full windows, and neighbours that share words."""

from __future__ import annotations

import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidemark.llm import packing, queries, token_store


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_every_id_is_packed_once(spark, data_root, name):
    folder = os.path.join(data_root, name)
    docs = pd.read_parquet(os.path.join(folder, "documents.parquet"))
    tokenizer = Tokenizer.from_file(token_store.tokenizer_file("byte_bpe_50k.json"))
    ids = {i: [*tokenizer.encode("" if t is None else t, add_special_tokens=False).ids, 1] for i, t in zip(docs["doc_id"], docs["text"])}
    got = queries.packed_sequences(spark, folder).toPandas()
    for doc_id, pieces in got.sort_values("start").groupby("doc_id"):
        assert pieces["start"].tolist() == [0, *pieces["length"].cumsum()[:-1]]
        assert set(pieces["doc_tokens"]) == {len(ids[doc_id])} == {pieces["length"].sum()}
        for p in pieces.itertuples():
            assert p.ids_crc32 == zlib.crc32(np.array(ids[doc_id][p.start : p.start + p.length], "<u4").tobytes())
    assert set(got["doc_id"]) == set(ids) and (got["length"] > 0).all()
    sizes = Counter()
    for _, pieces in got.sort_values("offset").groupby("sequence_id"):
        assert pieces["offset"].tolist() == [0, *pieces["length"].cumsum()[:-1]]
        sizes[int(pieces["length"].sum())] += 1
    assert set(sizes) <= {1 << k for k in range(12)}


def test_neighbours_share_words(spark):
    # Twelve made-up subjects with words of their own; each document takes a third of them.
    rows = [(i, " ".join(f"subject{'abcdefghijkl'[i % 12]}{(i // 12 * 7 + k) % 60}" for k in range(20)), -1) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start int").repartition(3)
    got = packing.pack_documents(docs, token_store.tokenizer_file("byte_bpe_50k.json"), 1, 512)
    inside = defaultdict(Counter)
    for r in got.select("sequence_id", "doc_id").collect():
        inside[r.sequence_id][r.doc_id % 12] += 1
    assert sum(max(c.values()) for c in inside.values()) >= 0.8 * sum(c.total() for c in inside.values())


def test_best_neighbours():
    docs = [np.array(x) for x in ([1, 2, 3], [4, 5], [1, 2, 9], [2, 8, 8, 8], [7])]
    shard = packing.Shard(docs, np.array([0, 2, 1, 1, 1, 1, 1, 1, 1, 0.0]), 3)
    assert shard.neighbours(np.array([1, 2])).tolist() == [0, 2, 3]
    shard.unused[[0, 2]] = False
    assert shard.neighbours(np.array([1, 2])).tolist() == [3]
    assert shard.neighbours(np.array([6])).tolist() == []


def test_odd_rows(spark):
    path = token_store.tokenizer_file("byte_bpe_50k.json")
    rows = [(1, None), (1, None), (None, ""), (2, "word " * 3000)]
    got = packing.pack_documents(spark.createDataFrame(rows, "doc_id long, text string"), path, 1)
    sums = got.groupBy("doc_id").agg(F.sum("length"), F.max("doc_tokens")).collect()
    assert {tuple(r) for r in sums} == {(1, 2, 1), (None, 1, 1), (2, 3002, 3002)}
    assert packing.pack_documents(spark.createDataFrame([], "doc_id long, text string"), path, 1).isEmpty()
    with pytest.raises(ValueError):
        packing.pack_documents(spark.createDataFrame(rows, "doc_id long, text string"), path, 1, 1000)
