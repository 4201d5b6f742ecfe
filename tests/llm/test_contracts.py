"""Corpus jobs against plain Python on whole tables, one of them with nulls and repeated rows."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from tidemark.llm import queries, token_store

WORD = re.compile(r"[^ \t-\r]+")


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def docs(folder):
    return pd.read_parquet(os.path.join(folder, "documents.parquet"))


def texts(docs):
    return [(None if pd.isna(i) else int(i), "" if t is None else t) for i, t in zip(docs["doc_id"], docs["text"])]


def rows(df, *columns):
    return Counter(tuple(r[c] for c in columns) for r in df.select(*columns).collect())


def test_secrets(spark, folder, docs):
    rules = [("assign", re.compile(r"""(?ia:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 1, 6),
             ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 20), ("hex", re.compile(r"[0-9a-f]+"), 0, 24)]
    want = Counter()
    for doc_id, text in texts(docs):
        found = sorted((m.start(), k, kind, m.end()) for k, (kind, rule, group, least) in enumerate(rules)
                       for m in rule.finditer(text) if len(m[group]) >= least)
        listed = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in found)
        want[doc_id, hashlib.sha256(listed.encode()).hexdigest(), listed] += 1
    assert rows(queries.document_secrets(spark, folder), "doc_id", "base_sha256", "spans") == want


def test_quality_counts(spark, folder, docs):
    want = Counter()
    for doc_id, text in texts(docs):
        words = WORD.findall(text)
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        often = Counter(windows)
        repeated = len({i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)})
        lines = [line for line in text.split("\n") if WORD.search(line)]
        want[doc_id, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), repeated,
             len(words) < 50 or 100 * repeated > 50 * len(words)] += 1
    got = queries.quality_verdicts(spark, folder).cache()
    assert rows(got, "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed") == want
    assert got.where("kept is null or (kept and base_failed)").isEmpty()


def test_token_files(spark, folder, docs):
    encoder = token_store.Encoder(token_store.tokenizer_file("byte_bpe_50k.json"), 2).tokenizer
    coded = Counter()
    for doc_id, text in texts(docs):
        ids = encoder.encode(text, add_special_tokens=False).ids + [2]
        coded[doc_id, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())] += 1
    got = queries.token_files(spark, folder).toPandas().sort_values("start")
    assert Counter((None if pd.isna(i) else int(i), n, c) for i, n, c in zip(got["doc_id"], got["n_tokens"], got["ids_crc32"])) == coded
    assert got["start"].tolist() == (got["n_tokens"].cumsum() - got["n_tokens"]).tolist()
    assert got["doc_id"].dropna().is_monotonic_increasing


def test_one_document_is_read_alone(spark, tmp_path):
    rows = [(1, "It's  late – go."), (1, "again"), (2, None), (None, "nobody")]
    path = token_store.tokenizer_file("byte_bpe_50k.json")
    token_store.write_token_files(spark.createDataFrame(rows, "doc_id long, text string"), str(tmp_path / "files"), path, 2)
    ids = lambda text: [*token_store.Encoder(path, None).tokenizer.encode(text, add_special_tokens=False).ids, 2]
    read = lambda doc_id: sorted(x.tolist() for x in token_store.read_document(spark, str(tmp_path / "files"), doc_id))
    assert read(1) == sorted([ids("It's  late – go."), ids("again")]) and read(2) == [[2]] and read(3) == []


def test_pieces_are_cut_as_the_tokenizer_cuts_them():
    encoder = token_store.Encoder(token_store.tokenizer_file("byte_bpe_50k.json"), None)
    texts = [f"a{c}b {c}{c} 1{c} '{c} {c}" for c in map(chr, range(0x2500))]
    texts += ["it's 'S 'll  we've", "a \n b\n\n c ", "x\t\t y  ", "a<|endoftext|>b", "12 34a5 _a_ --", "a'sb 's '", "   ", "\r\n a", "東京", ""]
    whole = encoder.tokenizer.encode_batch(texts, add_special_tokens=False)
    assert [np.frombuffer(x, encoder.dtype).tolist() for x in encoder.encode(texts)] == [x.ids for x in whole]


def test_shards(spark, folder, docs):
    got = queries.mixture_shards(spark, folder).toPandas()
    assert Counter(got["text_crc32"]) == Counter(zlib.crc32(t.encode()) for _, t in texts(docs))
    sizes = got.groupby("shard")["slot"].agg(["count", "min", "max", "nunique"]).reindex(range(40))
    assert sizes["count"].max() - sizes["count"].min() <= 1
    assert (sizes["min"] == 0).all() and (sizes["max"] + 1 == sizes["count"]).all() and (sizes["nunique"] == sizes["count"]).all()
    most = docs["source"].value_counts(normalize=True).index[0]
    share = (got["source"] == most).groupby(got["shard"]).sum()
    assert share.max() - share.min() <= 2


def test_mixture(spark, folder, docs):
    got = queries.source_mixture(spark, folder).toPandas()
    assert Counter(got["size"]) == Counter(len(WORD.findall(t)) for _, t in texts(docs))
    assert (got["taken"] <= 2 * got["size"]).all() and (got["taken"] >= 0).all()
    of = got.groupby("source", dropna=False).agg(target=("target", "first"), taken=("taken", "sum"), size=("size", "sum"))
    assert ((of["target"] - of["taken"]).abs() <= 1).all() and (of["target"] <= 2 * of["size"] + 1e-6).all()
    assert of["target"].sum() == pytest.approx(1.5 * of["size"].sum())
    weights = [[3, 1, 2][i % 3] for i in range(len(of))]
    level = (of["target"] / weights)[of["target"] < 2 * of["size"] - 1e-6]
    assert level.max() == pytest.approx(level.min())


def test_url_verdicts(spark, folder):
    sites = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"), ("com", "/fr/", "allow"), ("com", "/de/", "block")]
    pages = pd.read_parquet(os.path.join(folder, "pages.parquet"))
    want = Counter()
    for page, url in zip(pages["page_id"], pages["url"]):
        m = re.search(r"://([^/?#]*)([^?#]*)", url or "")
        host, path = (m[1].lower(), m[2]) if m else ("", "")
        fit = [(len(h + p), h + p, v) for h, p, v in sites if (host == h or host.endswith("." + h)) and path.startswith(p)]
        want[page, host, path, max(fit)[1] if fit else None] += 1
    got = queries.url_verdicts(spark, folder)
    assert rows(got, "page_id", "host", "path", "rule") == want
    assert got.where("verdict is null or verdict not in ('allow', 'block')").isEmpty()
