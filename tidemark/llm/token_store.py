"""Token-id files: every document compressed by itself with a shared dictionary."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.common import by_slices, text_of

#: Texts that train the dictionary, and the dictionary's size.
DICTIONARY_DOCUMENTS, DICTIONARY_BYTES = 1_000, 64 << 10
#: Compressed bytes of a block, which one row of a file holds.
BLOCK_BYTES = 4 << 20
#: Pieces of texts whose ids a task remembers.
REMEMBERED = 1_000_000

BLOCKS = """part int, block int, first_id bigint, last_id bigint, dictionary string, tokens bigint,
    doc_ids array<bigint>, offsets array<int>, payload binary"""


#: How byte-level tokenizers cut a text, for texts of :data:`PLAIN` characters.
LATIN = "A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f"
PIECE = re.compile(rf"'(?:[stmd]|re|ve|ll)| ?[{LATIN}]+| ?[0-9]+| ?[^\s{LATIN}0-9]+|\s+(?!\S)|\s+")
#: ASCII, Latin letters and common signs.
PLAIN = rf"{LATIN}\t\n\r\x20-~\u00a1-\u00a9\u00ab-\u00b1\u00b4\u00b6-\u00b8\u00bb\u00bf\u2010-\u2027\u2030-\u205e"


def byte_letters() -> dict[int, int]:
    """The letter by which byte-level vocabularies write each byte: printable ones of
    Latin-1 stand for themselves, the others in turn for the letters from U+0100 on."""
    others = [b for b in range(256) if not (0x21 <= b <= 0x7E or 0xA1 <= b <= 0xAC or b >= 0xAE)]
    return {b: 0x100 + i for i, b in enumerate(others)}


class Encoder:
    """Ids of whole texts.  A byte-level tokenizer cuts a text into pieces and encodes each
    by itself, so the pieces of plain texts are encoded once and remembered."""

    def __init__(self, tokenizer_path: str, end_id: int | None):
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        self.dtype = np.dtype("<u2") if self.tokenizer.get_vocab_size() <= 1 << 16 else np.dtype("<u4")
        self.code = "H" if self.dtype.itemsize == 2 else "I"
        self.end = b"" if end_id is None else np.array([end_id], self.dtype).tobytes()
        cut = self.tokenizer.pre_tokenizer
        self.by_pieces = (isinstance(cut, pre_tokenizers.ByteLevel) and cut.use_regex and not cut.add_prefix_space
                          and self.tokenizer.normalizer is None)
        added = [re.escape(token.content) for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join([f"[^{PLAIN}]", *added]))
        self.of_pieces, self.letters = Tokenizer(self.tokenizer.model), byte_letters()
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """Little-endian ids of each text, with the end id."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        split = [PIECE.findall(text) if self.by_pieces and not self.special.search(text) else None for text in texts]
        new = list(set().union(*filter(None, split)) - self.known.keys())
        written = [piece.encode().decode("latin-1").translate(self.letters) for piece in new]
        self.known.update(zip(new, self.ids(self.of_pieces, written)))
        others = iter(self.ids(self.tokenizer, [text for text, pieces in zip(texts, split) if pieces is None]))
        return [(next(others) if pieces is None else b"".join(map(self.known.__getitem__, pieces))) + self.end for pieces in split]

    def ids(self, tokenizer, texts: list[str]) -> list[bytes]:
        return [array(self.code, coded.ids).tobytes() for coded in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


@lru_cache(1)
def shared_encoder(tokenizer_path: str, end_id: int | None) -> Encoder:
    """The encoder of this process, which keeps its pieces from task to task."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark fills the cores
    return Encoder(tokenizer_path, end_id)


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int | None = None) -> None:
    """Write the token ids of ``docs`` (``doc_id, text``) in ascending ``doc_id`` order.

    ``path`` gets two Parquet folders.  ``dictionary`` has one row: the zstandard
    dictionary, trained on the ids of a bounded sample of documents, its SHA-256 and
    the bytes of an id.  ``blocks`` has a row for each run of documents, with the documents'
    ids and the offsets of their frames in ``payload``, so one short document is
    read with :func:`read_document` without unpacking others.  Each frame holds a
    document's ids as little-endian integers, of 16 bits if the vocabulary fits.

    Null texts are empty; null ids come last, and equal ids are ordered by text.
    An empty table gives a dictionary and no blocks.  ``tokenizer_path`` must be
    readable on every executor.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_of("text").alias("text"))
    chosen = rows.select(F.col("doc_id").alias("chosen_id")).orderBy(F.xxhash64("chosen_id"), "chosen_id").limit(DICTIONARY_DOCUMENTS)
    sample = rows.join(F.broadcast(chosen.distinct()), F.col("doc_id") == F.col("chosen_id"), "left_semi").select("text")
    encoder = Encoder(tokenizer_path, end_id)
    dictionary = train_dictionary([*by_slices(encoder.encode, sorted(r[0] for r in sample.collect()))])
    name = hashlib.sha256(dictionary).hexdigest()
    spark.createDataFrame([(name, bytearray(dictionary), encoder.dtype.itemsize)], "name string, content binary, id_bytes int").write.parquet(f"{path}/dictionary")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(tokenizer_path, end_id)
        packer = zstandard.ZstdCompressor(level=1, dict_data=zstandard.ZstdCompressionDict(dictionary))
        part, number = TaskContext.get().partitionId(), 0
        ids: list[int | None] = []
        frames: list[bytes] = []
        tokens = size = 0

        def block() -> pa.RecordBatch:
            known = [i for i in ids if i is not None]
            offsets = np.cumsum([0, *map(len, frames)]).tolist()
            return pa.RecordBatch.from_pylist([{
                "part": part, "block": number, "first_id": min(known, default=None), "last_id": max(known, default=None),
                "dictionary": name, "tokens": tokens, "doc_ids": ids, "offsets": offsets, "payload": b"".join(frames)}],
                schema=schema)

        for batch in batches:
            for doc_id, coded in zip(batch.column(0).to_pylist(), by_slices(encoder.encode, batch.column(1).to_pylist())):
                ids.append(doc_id)
                frames.append(packer.compress(coded))
                tokens += len(coded) // encoder.dtype.itemsize
                size += len(frames[-1])
                if size >= BLOCK_BYTES:
                    yield block()
                    ids, frames, tokens, size, number = [], [], 0, 0, number + 1
        if ids:
            yield block()

    schema = pa.schema([("part", pa.int32()), ("block", pa.int32()), ("first_id", pa.int64()), ("last_id", pa.int64()),
                        ("dictionary", pa.string()), ("tokens", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                        ("offsets", pa.list_(pa.int32())), ("payload", pa.binary())])
    order = [F.col("doc_id").asc_nulls_last(), F.col("text")]
    (rows.repartitionByRange(order[0]).sortWithinPartitions(*order).mapInArrow(pack, BLOCKS)
     .write.option("compression", "uncompressed").parquet(f"{path}/blocks"))


def train_dictionary(samples: list[bytes]) -> bytes:
    """A zstandard dictionary, or the samples' own bytes if they are too few to train one."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:DICTIONARY_BYTES] or bytes(8)


def stored_dictionary(spark: SparkSession, path: str) -> tuple[str, bytes, np.dtype]:
    """The dictionary's hash and content, and the type of the ids."""
    name, content, width = spark.read.parquet(f"{path}/dictionary").select("name", "content", "id_bytes").first()
    if hashlib.sha256(content).hexdigest() != name:
        raise ValueError(f"the dictionary in {path} doesn't match its hash")
    return name, bytes(content), np.dtype(f"<u{width}")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read every document back: ``doc_id, start, n_tokens, ids_crc32``.

    ``start`` is the number of ids in all documents before it, and ``ids_crc32``
    the unsigned CRC-32 of its ids as little-endian 32-bit integers.
    """
    name, dictionary, dtype = stored_dictionary(spark, path)
    blocks = spark.read.parquet(f"{path}/blocks")

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpacker = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
        for batch in batches:
            for row in range(batch.num_rows):
                part, block, used, ids, offsets, payload = (column[row].as_py() for column in batch.columns)
                if used != name:
                    raise ValueError(f"block {block} of part {part} was packed with another dictionary")
                coded = [np.frombuffer(unpacker.decompress(payload[a:b]), dtype) for a, b in zip(offsets, offsets[1:])]
                counts = np.array([len(x) for x in coded], np.int64)
                yield pa.RecordBatch.from_arrays([
                    pa.array([part] * len(ids), pa.int32()), pa.array([block] * len(ids), pa.int32()),
                    pa.array(ids, pa.int64()), pa.array(np.cumsum(counts) - counts), pa.array(counts),
                    pa.array([zlib.crc32(x.astype("<u4").tobytes()) for x in coded], pa.int64()),
                ], names=["part", "block", "doc_id", "inside", "n_tokens", "ids_crc32"])

    rows = blocks.select("part", "block", "dictionary", "doc_ids", "offsets", "payload").mapInArrow(
        unpack, "part int, block int, doc_id bigint, inside bigint, n_tokens bigint, ids_crc32 bigint")
    # Totals of parts, then of the blocks in each part.
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    parts = (blocks.groupBy("part").agg(F.sum("tokens").alias("tokens"))
             .select("part", F.coalesce(F.sum("tokens").over(earlier.orderBy("part")), F.lit(0)).alias("part_start")))
    starts = blocks.join(parts, "part").select("part", "block", (F.col("part_start") + F.coalesce(
        F.sum("tokens").over(earlier.partitionBy("part").orderBy("block")), F.lit(0))).alias("block_start"))
    return rows.join(starts, ["part", "block"]).select(
        "doc_id", (F.col("block_start") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32")


def read_document(spark: SparkSession, path: str, doc_id: int) -> list[np.ndarray]:
    """The ids of every stored document with this id, unpacking its frames only."""
    _, dictionary, dtype = stored_dictionary(spark, path)
    unpacker = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
    blocks = spark.read.parquet(f"{path}/blocks").where((F.col("first_id") <= doc_id) & (F.col("last_id") >= doc_id))
    frames = (blocks.select(F.posexplode("doc_ids").alias("at", "id"), "offsets", "payload").where(F.col("id") == doc_id)
              .select(F.expr("substring(payload, offsets[at] + 1, offsets[at + 1] - offsets[at])").alias("frame")))
    return [np.frombuffer(unpacker.decompress(bytes(r.frame)), dtype) for r in frames.collect()]


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
