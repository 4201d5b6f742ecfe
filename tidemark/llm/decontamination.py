"""Find benchmark items inside documents by MinHash containment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import small_side, text_of, words_of
from tidemark.session import materialize

#: Words of a shingle, and the share of an item's shingles that a document must hold.
SHINGLE, CONTAINMENT = 5, 0.8


def shingles_of(words: Column) -> Column:
    """Distinct hashes of the five-word shingles of a column of words."""
    hashes = F.transform(F.sequence(F.lit(0), F.size(words) - SHINGLE),
                         lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(SHINGLE)]))
    return F.when(F.size(words) >= SHINGLE, F.array_distinct(hashes)).otherwise(F.array().cast("array<bigint>"))


def shingled(texts: DataFrame, *keep: str) -> DataFrame:
    """``keep`` and the ``shingles`` of each lower-case text.

    Unnest them with ``explode_outer``: for ``explode``, Spark adds a filter on their
    number below, where it would split the text again for every word."""
    words = texts.select(*keep, words_of(F.lower(text_of("text"))).alias("words"))
    return words.select(*keep, shingles_of(F.col("words")).alias("shingles"))


def contained_items(docs: DataFrame, items: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """Pairs of a document and an item that it holds: at least the share
    ``containment`` of the item's distinct five-word shingles is in the document.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``.
    An item's MinHash sketch is its smallest shingle hashes.  How many depends on
    the item's size: one more than may be missing, so every document that holds
    the item shares one of them.  Documents are searched for the sketches only,
    and the pairs found are verified on all shingles.

    Returns ``doc_id, text_hash, item_id, containment``, one row per document text
    and item.  Null texts are empty.  Items of fewer than five words have no
    shingle and are in no document.  Repeated rows give one pair.
    """
    listed = shingled(items.where("item_id is not null"), "item_id").where("size(shingles) > 0")
    listed = listed.withColumn("sketch", F.slice(
        F.sort_array("shingles"), F.lit(1), (F.size("shingles") - F.ceil(F.size("shingles") * containment - 1e-9) + 1).cast("int")))
    listed = materialize(listed, "item-shingles")
    sketches = materialize(listed.select("item_id", F.explode("sketch").alias("shingle")), "item-sketches")

    hashed = docs.withColumn("text_hash", F.xxhash64(text_of("text"))).select("doc_id", "text_hash", "text")
    found = (shingled(hashed, "doc_id", "text_hash").select("doc_id", "text_hash", F.explode_outer("shingles").alias("shingle"))
             .join(small_side(sketches), "shingle").select("doc_id", "text_hash", "item_id").distinct())
    found = materialize(found, "item-candidates")

    suspects = small_side(found.select(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash")).distinct())
    texts = hashed.join(suspects, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("hash")), "left_semi")
    texts = shingled(texts.dropDuplicates(["doc_id", "text_hash"]), "doc_id", "text_hash")
    whole = listed.select("item_id", F.size("shingles").alias("of"), F.explode_outer("shingles").alias("shingle"))
    shared = (texts.select("doc_id", "text_hash", F.explode_outer("shingles").alias("shingle")).join(small_side(whole), "shingle")
              .groupBy("doc_id", "text_hash", "item_id").agg((F.count(F.lit(1)) / F.first("of")).alias("containment")))
    return shared.where(F.col("containment") >= containment - 1e-9)


def without_items(docs: DataFrame, items: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """The rows of ``docs`` that hold none of the items, with their columns."""
    held = contained_items(docs, items, containment).select(F.col("doc_id").alias("held_id"), "text_hash").distinct()
    held = small_side(materialize(held, "held-items"))
    return docs.join(held, docs["doc_id"].eqNullSafe(held["held_id"]) & (F.xxhash64(text_of(docs["text"])) == held["text_hash"]), "left_anti")
