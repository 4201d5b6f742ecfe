"""Merkle proofs against a tree built in plain Python."""

from __future__ import annotations

import hashlib
import os
import string
import zlib

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tidemark.llm import merkle, queries


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def tree(digests):
    """The root, and for each leaf its proof as ``(left, right)`` steps."""
    proofs, members = [[] for _ in digests], [[i] for i in range(len(digests))]
    while len(digests) > 1:
        runs = [range(at, min(at + 8, len(digests))) for at in range(0, len(digests), 8)]
        for run in runs:
            for node in run:
                for leaf in members[node]:
                    proofs[leaf].append(("".join(digests[run.start : node]), "".join(digests[node + 1 : run.stop])))
        members = [[leaf for node in run for leaf in members[node]] for run in runs]
        digests = [sha("".join(digests[run.start : run.stop])) for run in runs]
    return digests[0], proofs


def digest(row, text):
    values = [row.doc_id, row.source, row.lang, row.n_chars, text]
    return sha("".join("-" if pd.isna(v) else f"{len(str(v).encode())}:{v}" for v in values))


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_every_proof(spark, data_root, name):
    folder = os.path.join(data_root, name)
    docs = pd.read_parquet(os.path.join(folder, "documents.parquet")).astype({"n_chars": "Int64"}).sort_values("doc_id")
    langs = sorted({None if pd.isna(x) else x for x in docs["lang"]}, key=lambda x: (x is not None, (x or "").encode()))
    rows = {lang: [*docs[docs["lang"].isna() if lang is None else docs["lang"] == lang].itertuples()] for lang in langs}
    trees = {lang: tree([digest(r, r.text) for r in rows[lang]]) for lang in langs}
    root, tops = tree([trees[lang][0] for lang in langs])
    want = set()
    small = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    for lang, top in zip(langs, tops):
        for row, low in zip(rows[lang], trees[lang][1]):
            proof = low + top
            altered = zlib.crc32(str(row.doc_id).encode()) % 3 == 0 and isinstance(row.text, str)
            folded = digest(row, row.text.translate(small) if altered else row.text)
            for left, right in proof:
                folded = sha(left + folded + right)
            want.add((row.doc_id, digest(row, row.text), trees[lang][0], root, sha("".join(a + b for a, b in proof)), folded, folded == root))
    got = queries.manifest_proofs(spark, folder).collect()
    assert len(got) == len(docs) and {tuple(r) for r in got} == want


def test_odd_rows(spark):
    schema = "id long, part string, hash string, root int, tree string"
    rows = [(1, "a", "x", 5, "own"), (1, "a", "x", 5, "own"), (None, "a", "y", 5, None), (3, None, "z", None, "own")]
    got = merkle.prove_rows(spark.createDataFrame(rows, schema), "hash", "id", "part")
    assert got.columns == ["id", "part", "hash", "tree", "subroot", "root", "proof"]
    got = got.withColumn("folded", merkle.folded_root(F.col("hash"), F.col("proof"))).collect()
    assert len(got) == 4 and {r.root for r in got} == {r.folded for r in got} == {sha("z" + sha("yxx"))}
    assert merkle.prove_rows(spark.createDataFrame([], schema), "hash", "id", "part").isEmpty()
    alone = merkle.prove_rows(spark.createDataFrame(rows[:1], schema), "hash", "id", "part").first()
    assert (alone.subroot, alone.root, alone.proof) == ("x", "x", [])
