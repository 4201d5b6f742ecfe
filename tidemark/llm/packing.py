"""Pack documents into training sequences next to documents that share their words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import by_slices, text_of
from tidemark.llm.token_store import Encoder, shared_encoder
from tidemark.session import materialize

#: Tokens of a sequence; a power of two.
LENGTH = 2048
#: Tokens of the documents that one shard of the index covers.
SHARD_TOKENS = 4 << 20
#: BM25: how soon repeats of a term stop to count, and how much long documents are discounted.
K1, B = 1.2, 0.75
#: Terms that a seed document asks for, its heaviest, and neighbours taken from one answer.
QUERY_TERMS, ANSWER = 16, 32
#: Terms in more than this share of all documents tell nothing and aren't indexed.
COMMON = 0.1

PIECES = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("doc_tokens", pa.int64()),
                    ("sequence_id", pa.int64()), ("offset", pa.int64()), ("ids", pa.binary())])


class Shard:
    """A BM25 inverted index over the documents of one shard, some of them used up."""

    def __init__(self, docs: list[np.ndarray], weights: np.ndarray, mean_length: float):
        self.docs, self.weights = docs, weights
        self.unused = np.ones(len(docs), bool)
        lengths = np.array([len(d) for d in docs])
        ids = np.concatenate(docs)
        known = weights[ids] > 0
        pairs = np.sort(ids[known].astype(np.uint64) * np.uint64(len(docs)) + np.repeat(np.arange(len(docs), dtype=np.uint64), lengths)[known])
        first = np.flatnonzero(np.concatenate([[True], pairs[1:] != pairs[:-1]])) if len(pairs) else np.empty(0, int)
        terms, self.holder = np.divmod(pairs[first].astype(np.int64), len(docs))
        times = np.diff(np.append(first, len(pairs)))
        self.score = weights[terms] * times * (K1 + 1) / (times + K1 * (1 - B + B * lengths[self.holder] / mean_length))
        self.starts = np.searchsorted(terms, np.arange(len(weights) + 1))

    def neighbours(self, query: np.ndarray) -> np.ndarray:
        """Unused documents that share terms with the query, the best first."""
        at = [slice(self.starts[t], self.starts[t + 1]) for t in query]
        holders = np.concatenate([np.empty(0, int), *[self.holder[s] for s in at]])
        scores = np.bincount(holders, np.concatenate([np.empty(0), *[self.score[s] for s in at]]), len(self.docs))
        found = np.flatnonzero((scores > 0) & self.unused)
        if len(found) > ANSWER:
            found = found[np.argpartition(-scores[found], ANSWER)[:ANSWER]]
        return found[np.lexsort((found, -scores[found]))]


def heaviest_terms(ids: np.ndarray, weights: np.ndarray, most: int = QUERY_TERMS) -> np.ndarray:
    """The distinct terms of a document with the most weight, times their repeats."""
    terms, times = np.unique(ids[weights[ids] > 0], return_counts=True)
    heavy = weights[terms] * times / (times + K1)
    if len(terms) > most:
        chosen = np.argpartition(-heavy, most)[:most]
        terms, heavy = terms[chosen], heavy[chosen]
    return terms[np.lexsort((terms, -heavy))]


class Packer:
    """Fills windows one after another; each piece is ``(doc_id, start, ids, doc_tokens)``."""

    def __init__(self, weights: np.ndarray, mean_length: float, length: int):
        self.weights, self.mean_length, self.length = weights, mean_length, length
        self.window: list[tuple] = []
        self.room, self.query = length, np.empty(0, int)

    def pack(self, doc_ids: list[int | None], docs: list[np.ndarray]) -> Iterator[list[tuple]]:
        """Full windows of the documents of a shard; what is left stays in the open window."""
        shard = Shard(docs, self.weights, self.mean_length)
        following = 0
        while True:
            # The open window's seed chooses; if nothing shares its terms, the next document
            # in order goes in and chooses from then on.
            chosen = shard.neighbours(self.query) if self.window and len(self.query) else ()
            if not len(chosen):
                while following < len(docs) and not shard.unused[following]:
                    following += 1
                if following == len(docs):
                    return
                chosen = [following]
                self.query = heaviest_terms(docs[following], self.weights)
            for doc in chosen:
                shard.unused[doc] = False
                full = yield from self.add(doc_ids[doc], docs[doc])
                if full:
                    break

    def add(self, doc_id: int | None, ids: np.ndarray) -> Iterator[list[tuple]]:
        """Cut a document into the open window and new ones, and tell whether one got full.
        What is left of the document then seeds the next."""
        start = 0
        while start < len(ids):
            part = ids[start : start + self.room]
            self.window.append((doc_id, start, part, len(ids)))
            start += len(part)
            self.room -= len(part)
            if not self.room:
                yield self.window
                self.window, self.room = [], self.length
                if 0 < len(ids) - start < self.length:
                    self.query = heaviest_terms(ids[start:], self.weights)
        return start > len(part) or not self.window

    def rest(self) -> Iterator[list[tuple]]:
        """The open window, cut into sequences whose lengths are powers of two."""
        left, size = self.window, self.length
        while left:
            size //= 2
            if sum(len(piece[2]) for piece in left) < size:
                continue
            room, sequence, rest = size, [], []
            for doc_id, start, ids, total in left:
                if room:
                    sequence.append((doc_id, start, ids[:room], total))
                if len(ids) > room:
                    rest.append((doc_id, start + room, ids[room:], total))
                room = max(0, room - len(ids))
            yield sequence
            left = rest


def document_terms(encoded: DataFrame, dtype: np.dtype, vocabulary: int) -> tuple[np.ndarray, float]:
    """BM25 weight of each term over all documents, 0 for common ones, and the mean length."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last two places count documents and tokens.
        total, held = np.zeros(vocabulary + 2, np.int64), np.zeros(vocabulary + 2, bool)
        for batch in batches:
            for ids in batch.column(0).to_pylist():
                terms = np.frombuffer(ids, dtype)
                held[terms] = True
                total += held
                held[terms] = False
                total[-2:] += 1, len(terms)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], names=["term", "n"])

    found = np.zeros(vocabulary + 2)
    for term, n in encoded.select("ids").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n")).collect():  # at most the vocabulary
        found[term] = n
    documents, tokens = found[-2:]
    holders = found[:-2]
    weights = np.log1p((documents - holders + 0.5) / (holders + 0.5))
    weights[(holders == 0) | (holders > max(1, COMMON * documents))] = 0
    return weights, tokens / max(documents, 1)


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int, length: int = LENGTH) -> DataFrame:
    """Pack the token ids of all documents into sequences of at most ``length`` tokens, so
    that a sequence holds documents that share rare words.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Returns a row per
    piece of a document: ``doc_id, start`` (the document's ids before it), ``length,
    doc_tokens`` (of the document, with ``end_id``), ``sequence_id, offset`` (tokens before
    it in the sequence) and ``ids`` (little-endian unsigned 32-bit).

    Documents are sorted by their two most telling terms and dealt to tasks by ranges, so
    neighbours are near and a frequent term is split over tasks.  A task indexes shards of
    about ``SHARD_TOKENS`` tokens.  The BM25 index returns unused neighbours of a window's
    first document, and these fill it greedily; the last one is cut, and its rest seeds the
    next window.  Every window is full, and the last tokens of a task go into sequences of
    1024, 512 and so on, as ``length`` is a power of two: nothing is padded.

    Null and empty texts have the end id only.  Null ids are kept, and equal rows are
    documents of their own.  Sequence ids are unique, not consecutive.  An empty table
    gives an empty result.  ``tokenizer_path`` must be readable on every executor.
    """
    if length < 1 or length & (length - 1):
        raise ValueError("length must be a power of two")
    encoder = Encoder(tokenizer_path, end_id)
    dtype, vocabulary = encoder.dtype, encoder.tokenizer.get_vocab_size()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(tokenizer_path, end_id)
        for batch in batches:
            ids = pa.array(by_slices(encoder.encode, batch.column(1).to_pylist()), pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), ids], names=["doc_id", "ids"])

    encoded = materialize(docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_of("text").alias("text"))
                          .mapInArrow(encode, "doc_id long, ids binary"), "packing-ids")
    weights, mean_length = document_terms(encoded, dtype, vocabulary)

    def add_topic(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            top = [heaviest_terms(np.frombuffer(ids, dtype), weights, 2).tolist() for ids in batch.column(1).to_pylist()]
            topics = pa.array([sum((t + 1) * (vocabulary + 1) ** (1 - i) for i, t in enumerate(terms)) for terms in top], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns, topics], names=["doc_id", "ids", "topic"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(weights, mean_length, length)
        first = TaskContext.get().partitionId() << 33

        def windows() -> Iterator[list[tuple]]:
            doc_ids: list[int | None] = []
            texts: list[np.ndarray] = []
            tokens = 0
            for batch in batches:
                for doc_id, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                    doc_ids.append(doc_id)
                    texts.append(np.frombuffer(ids, dtype))
                    tokens += len(texts[-1])
                    if tokens >= SHARD_TOKENS:
                        yield from packer.pack(doc_ids, texts)
                        doc_ids, texts, tokens = [], [], 0
            if texts:
                yield from packer.pack(doc_ids, texts)
            yield from packer.rest()

        rows: list[tuple] = []
        for number, window in enumerate(windows(), first):
            offset = 0
            for doc_id, start, ids, total in window:
                rows.append((doc_id, start, len(ids), total, number, offset, ids.astype("<u4").tobytes()))
                offset += len(ids)
            if len(rows) >= 1000:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), PIECES)], schema=PIECES)
                rows = []
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), PIECES)], schema=PIECES)

    order = ["topic", "spread", "doc_id"]
    near = encoded.mapInArrow(add_topic, "doc_id long, ids binary, topic long").withColumn("spread", F.xxhash64("doc_id", "ids"))
    return (near.repartitionByRange(*order).sortWithinPartitions(*order).select("doc_id", "ids")
            .mapInArrow(pack, "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"))
