"""Jaccard join of near-equal texts on word shingles, with a MinHash LSH forest."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.common import by_slices, small_side, text_of, unused_name
from tidemark.session import materialize

SHINGLE, SIMILARITY = 5, 0.8
#: Prefix trees of the forest, the longest prefix of each, and the recall to reach.
TREES, LONGEST, RECALL = 20, 8, 0.999
#: Texts that one task compares with as many others.
BLOCK = 512
#: Shingles of a text that all hash functions see at once.
HASHED = 1024

#: A character that :meth:`str.split` leaves in a word; Java's ``\S`` has more.
IN_WORD = r"[^\x09-\x0d\x1c-\x20\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"

_MIX = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _MIX
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def prefix_length(similarity: float = SIMILARITY, trees: int = TREES, longest: int = LONGEST, recall: float = RECALL) -> int:
    """Shorten the matched prefix until pairs at ``similarity`` meet in some tree with
    the probability ``recall``; more similar pairs meet more surely."""
    length = longest
    while length > 1 and 1 - (1 - similarity**length) ** trees < recall:
        length -= 1
    return length


class Shingler:
    """Distinct 64-bit shingle hashes of texts.  Words are hashed once and remembered."""

    def __init__(self, most: int = 400_000):
        self.known: dict[str, int] = {}
        self.most = most

    def shingles(self, texts: list[str]) -> list[np.ndarray]:
        if len(self.known) > self.most:
            self.known.clear()
        split = [text.lower().split() for text in texts]
        new = list({w for words in split for w in words} - self.known.keys())
        if new:
            self.known.update(zip(new, pd.util.hash_array(np.array(new, object), categorize=False).tolist()))
        return [self.of_words(np.fromiter(map(self.known.__getitem__, words), np.uint64, len(words))) for words in split]

    @staticmethod
    def of_words(words: np.ndarray) -> np.ndarray:
        if not len(words):
            return words
        width = min(SHINGLE, len(words))
        hashes = np.zeros(len(words) - width + 1, np.uint64)
        for k in range(width):
            hashes = mix(hashes + words[k : k + len(hashes)])
        return np.unique(hashes)


def hash_factors(count: int) -> np.ndarray:
    """Two odd factors for each of ``count`` hash functions."""
    return (np.random.default_rng(7).integers(1, 2**32, (count, 2), np.uint64) | np.uint64(1)).astype(np.uint32)


def signature(shingles: np.ndarray, factors: np.ndarray, length: int) -> list[int]:
    """The hash of each tree's prefix of ``length`` minimum hashes.  All hash functions
    run together, on a few shingles at a time, so a long text takes no more memory."""
    low_factor, high_factor = factors[:, :1], factors[:, 1:]
    least = np.full(len(factors), 2**32 - 1, np.uint32)
    for at in range(0, len(shingles), HASHED):
        part = (shingles[at : at + HASHED] >> np.uint64(32)).astype(np.uint32)
        hashes = part * low_factor ^ (part >> np.uint32(15)) * high_factor
        least = np.minimum(least, hashes.min(axis=1))
    prefixes = np.zeros(len(factors) // length, np.uint64)
    for k in range(length):
        prefixes = mix(prefixes + least[k::length] + np.uint64(k + 1))
    return prefixes.view(np.int64).tolist()


def linked(left: list[np.ndarray], right: list[np.ndarray], similarity: float) -> np.ndarray:
    """Which pairs of shingle sets have at least this Jaccard similarity."""
    sizes = [np.array([len(x) for x in side]) for side in (left, right)]
    values, column = np.unique(np.concatenate([*left, *right]), return_inverse=True)
    row = np.repeat(np.arange(len(left) + len(right)), np.concatenate(sizes))
    shared = np.zeros((len(left), len(right)), np.float32)
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    for at in range(0, len(values), 4096):
        part = slice(*np.searchsorted(column, (at, at + 4096)))
        held = np.zeros((len(left) + len(right), min(4096, len(values) - at)), np.float32)
        held[row[part], column[part] - at] = 1
        shared += held[: len(left)] @ held[len(left) :].T
    return shared >= similarity * (sizes[0][:, None] + sizes[1][None, :] - shared) - 1e-3


def lowest_reached(nodes: np.ndarray, link: np.ndarray) -> np.ndarray:
    """The lowest node that each node reaches over any number of links."""
    lowest, waiting = nodes.copy(), link.any(axis=1)
    for start in np.argsort(nodes):
        reached = np.array([start]) if waiting[start] else np.array([], int)
        while len(reached):
            waiting[reached] = False
            lowest[reached] = nodes[start]
            reached = np.flatnonzero(link[reached].any(axis=0) & waiting)
    return lowest


def compare_blocks(group: pd.DataFrame, similarity: float) -> pd.DataFrame:
    """Links between the two blocks of a group, as counts for each linked text and the
    lowest text that it reaches over them, so that what they connect stays connected."""
    tree = int(group["tree"].iloc[0])
    sides = [group[group["side"] == s] for s in (0, 1)]
    within = not len(sides[1])
    left, right = sides[0], sides[0] if within else sides[1]
    if not len(left):
        return pd.DataFrame({"node": [], "texts": [], "documents": [], "lowest": []})
    sets = [[np.frombuffer(x, np.uint64) for x in side["shingles"]] for side in (left, right)]
    link = linked(*sets, similarity)
    prefixes = [np.stack(side["prefixes"].to_numpy())[:, :tree] for side in (left, right)]
    for k in range(tree):  # a pair belongs to the first tree in which it meets
        link &= prefixes[0][:, k][:, None] != prefixes[1][:, k][None, :]
    if within:
        np.fill_diagonal(link, False)
        own = left
    else:
        own = pd.concat([left, right])
        across, link = link, np.zeros((len(own), len(own)), bool)
        link[: len(left), len(left) :] = across
        link[len(left) :, : len(left)] = across.T
    nodes, some = own["node"].to_numpy(), link.any(axis=1)
    return pd.DataFrame({
        "node": nodes[some], "texts": link.sum(axis=1)[some],
        "documents": (link @ own["copies"].to_numpy())[some], "lowest": lowest_reached(nodes, link)[some]})


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Join texts whose sets of five-word shingles have a Jaccard similarity of
    ``similarity`` or more, and group what the links connect.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Returns
    ``doc_id, text_hash, component, class_id, n_links, linked_texts``, a row per
    document: ``class_id`` is the lowest id of its group, ``n_links`` the number of
    other documents it is similar to, ``linked_texts`` how many different texts
    these have, and ``component`` names the group also where ids are null (null
    without words).

    Texts with equal shingles are one node.  The minimum hashes of a node form the
    paths of ``TREES`` prefix trees; nodes that share a prefix are compared on all
    their shingles.  Large groups are compared in pairs of blocks, which return
    counts and one link per text, so no task holds a group and no list of pairs is
    made.  Texts of one to four words are one shingle.  Texts without words, null
    or empty, are similar to nothing and form a group each.
    """
    length = prefix_length(similarity)
    factors = hash_factors(TREES * length)

    def sign(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingler = Shingler()
        for part in parts:
            sets = [*by_slices(shingler.shingles, part["text"].tolist())]
            yield pd.DataFrame({
                "doc_id": part["doc_id"], "text_hash": part["text_hash"],
                "node": pd.array([int(mix(mix(s).sum(keepdims=True) + np.uint64(len(s))).view(np.int64)[0]) if len(s) else None for s in sets], "Int64"),
                "prefixes": [signature(s, factors, length) if len(s) else None for s in sets]})

    text = text_of("text")
    signed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(text).alias("text_hash"), text.alias("text")).mapInPandas(
        sign, "doc_id long, text_hash long, node long, prefixes array<long>")
    signed = materialize(signed, "signatures")
    nodes = materialize(signed.where("node is not null").groupBy("node").agg(
        F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("copies"), F.min("text_hash").alias("text_hash"),
        F.first("prefixes").alias("prefixes")), "nodes")

    # Groups with the same members in several trees are compared once, in the first.
    met = (nodes.select("node", F.posexplode("prefixes").alias("tree", "prefix")).groupBy("tree", "prefix")
           .agg(F.count(F.lit(1)).alias("members"), F.sum(F.shiftright(F.xxhash64("node"), 20)).alias("one"),
                F.sum(F.shiftright(F.xxhash64("node", F.lit(1)), 20)).alias("two")).where("members > 1"))
    groups = met.groupBy("members", "one", "two").agg(F.min(F.struct("tree", "prefix")).alias("g")).select("g.*", "members")
    met = (nodes.select("node", F.posexplode("prefixes").alias("tree", "prefix")).join(groups, ["tree", "prefix"])
           .groupBy("node").agg(F.collect_list(F.struct("tree", "prefix", "members")).alias("met")))
    members = materialize(nodes.join(met, "node"), "group-members")

    edges = materialize(_compare(docs, members, similarity), "links")
    counts = edges.groupBy("node").agg(F.sum("texts").alias("linked_texts"), F.sum("documents").alias("documents"))
    components = connect(edges.select("node", "lowest"))
    grouped = (nodes.select("node", "first_id", "copies").join(counts, "node", "left").join(components, "node", "left")
               .withColumn("component", F.coalesce("component", "node")))
    classes = grouped.groupBy("component").agg(F.min("first_id").alias("class_id"))
    grouped = grouped.join(classes, "component").select(
        "node", "component", "class_id", (F.coalesce("documents", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("linked_texts", F.lit(0)).alias("linked_texts"))
    return signed.select("doc_id", "text_hash", "node").join(grouped, "node", "left").select(
        "doc_id", "text_hash", "component", F.coalesce("class_id", "doc_id").alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("linked_texts", F.lit(0)).alias("linked_texts"))


def _compare(docs: DataFrame, members: DataFrame, similarity: float) -> DataFrame:
    """Compare the members of each group, block by block."""
    text = text_of("text")
    wanted = members.select(F.col("first_id").alias("id"), F.col("text_hash").alias("hash"), "node", "copies", "prefixes", "met")
    # Any text of a node will do, as their shingles are equal.
    hashes = small_side(wanted.select(F.col("hash").alias("wanted_hash")).distinct())
    texts = (docs.select(text.alias("text"), F.xxhash64(text).alias("text_hash"))
             .join(hashes, F.col("text_hash") == F.col("wanted_hash"), "left_semi").groupBy("text_hash").agg(F.first("text").alias("text")))

    def shingle(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingler = Shingler()
        for part in parts:
            part["shingles"] = [s.tobytes() for s in by_slices(shingler.shingles, part.pop("text").tolist())]
            yield part

    ready = (wanted.join(texts, F.col("hash") == F.col("text_hash")).select("node", "copies", "prefixes", "met", "text")
             .mapInPandas(shingle, "node long, copies long, prefixes array<long>, met array<struct<tree:int,prefix:long,members:long>>, shingles binary"))
    blocks = F.ceil(F.col("m.members") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    placed = (ready.select("node", "copies", "prefixes", "shingles", F.explode("met").alias("m")).withColumn("blocks", blocks)
              .withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("node", "copies", "prefixes", "shingles", "m.tree", "m.prefix", F.least("own", "other").alias("low"),
                      F.greatest("own", "other").alias("high"), (F.col("own") > F.col("other")).cast("int").alias("side")))
    return placed.groupBy("tree", "prefix", "low", "high").applyInPandas(
        lambda group: compare_blocks(group, similarity), "node long, texts long, documents long, lowest long")


def connect(edges: DataFrame) -> DataFrame:
    """``node, component`` of each node of ``edges`` (``node, lowest``), by passing on
    the lowest label and jumping to the label's own label, until nothing changes."""
    both = materialize(edges.union(edges.select("lowest", "node")).distinct().toDF("node", "next"), "edges")
    labels = materialize(both.groupBy("node").agg(F.least(F.min("next"), F.col("node")).alias("component")), "labels")
    while True:
        passed = (both.join(labels.withColumnRenamed("node", "next"), "next").groupBy("node").agg(F.min("component").alias("heard")))
        better = labels.join(passed, "node").select("node", F.col("component").alias("old"), F.least("component", "heard").alias("component"))
        jumped = better.join(labels.select(F.col("node").alias("at"), F.col("component").alias("further")), F.col("component") == F.col("at"), "left")
        new = materialize(jumped.select("node", "old", F.least("component", "further").alias("component")), "labels")
        labels = new.select("node", "component")
        if new.where("old <> component").isEmpty():
            return labels


def keep_one_of_each(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One row of ``docs`` from each group of near-equal texts, with its columns: the
    one with the lowest id, null last.  Rows without words all stay."""
    found = near_duplicates(docs, similarity)
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")).alias("first")
    chosen = found.where("component is not null").groupBy("component").agg(first).select(
        F.col("first.doc_id").alias("chosen_id"), F.col("first.text_hash").alias("chosen_hash"))
    chosen = materialize(chosen, "chosen")
    key, nth = unused_name(docs, "text_hash"), unused_name(docs, "nth_row")
    keyed = docs.withColumn(key, F.xxhash64(text_of("text")))
    wordless = ~text_of("text").rlike(IN_WORD)
    kept = keyed.where(~wordless).join(chosen, (keyed[key] == chosen["chosen_hash"]) & keyed["doc_id"].eqNullSafe(chosen["chosen_id"]), "left_semi")
    # A row that is there twice is a copy of itself.
    kept = kept.withColumn(nth, F.row_number().over(Window.partitionBy(key, "doc_id").orderBy(key))).where(F.col(nth) == 1)
    return kept.drop(key, nth).union(docs.where(wordless))
