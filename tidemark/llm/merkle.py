"""Merkle trees over the rows of a table, with a proof for every row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import in_order
from tidemark.session import materialize

#: Children of a node, one column each.
FANOUT = 8
SLOTS = [f"slot_{i}" for i in range(FANOUT)]

STEPS = "array<struct<left:string,right:string>>"


def row_digest(*values: Column) -> Column:
    """Hex SHA-256 of a row: each value is ``-`` if null, else its length in UTF-8 bytes,
    ``:`` and the value, so no two different rows hash the same bytes."""
    parts = [F.concat(F.octet_length(v), F.lit(":"), v) for v in (value.cast("string") for value in values)]
    return F.sha2(F.concat(*[F.coalesce(part, F.lit("-")) for part in parts]), 256)


def folded_root(digest: Column, proof: Column) -> Column:
    """The root that follows from a row's digest and its proof."""
    return F.aggregate(proof, digest, lambda below, step: F.sha2(F.concat(step["left"], below, step["right"]), 256))


def proof_digest(proof: Column) -> Column:
    """Hex SHA-256 of all digests of a proof, in order."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["left"], step["right"])), ""), 256)


def prove_rows(rows: DataFrame, digest: str, order: str, group: str) -> DataFrame:
    """Build a Merkle tree per ``group`` and one over the groups, and prove every row.

    ``rows`` holds a hex ``digest`` per row (see :func:`row_digest`).  Within a group,
    rows ascend by ``order``, and every ``FANOUT`` consecutive nodes (the last run may
    be shorter) are hashed into one until a single node is left, the group's subroot;
    a lone row is its own.  Subroots in the order of their groups, null first, give the
    root in the same way.

    Adds ``subroot``, ``root`` and ``proof``, an array with the digests to the ``left``
    and ``right`` of the row's ancestor at each level, from the row up; columns of these
    names are replaced.  Null order keys come first, ties are ordered by digest, and
    equal rows are rows of their own.  An empty table gives an empty result.

    Children are spread into one column per slot by conditional aggregates, so a node
    is the hash of its columns, and a proof step is these columns without one.  Only
    digests and the given columns are shuffled: leave long texts out.
    """
    kept = [c for c in rows.columns if c not in ("subroot", "root", "proof")]
    keyed = rows.select(
        F.coalesce(F.concat(F.lit("="), F.col(f"`{group}`").cast("string")), F.lit("")).alias("tree"),
        F.col(f"`{order}`").alias("order"), F.col(f"`{digest}`").alias("digest"), F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"))
    levels, subroots = climb(keyed)
    upper_levels, roots = climb(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("order"), "digest",
                                                F.struct("tree", F.col("digest").alias("subroot")).alias("row")))
    tops = descend(upper_levels, roots.select("tree", F.struct(F.col("digest").alias("root")).alias("ends"), F.array().cast(STEPS).alias("proof")))
    proved = descend(levels, tops.select("row.tree", F.struct("row.subroot", "ends.root").alias("ends"), "proof"))
    return proved.select("row.*", "ends.subroot", "ends.root", "proof")


def climb(leaves: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Hash ``leaves`` (``tree, order, digest, row``) level by level.

    Returns the groups of children of each level (``tree, nodes`` at this level, ``at``,
    a column per slot and their ``digest``), and the last node of each tree."""
    placed = in_order(leaves, ["tree", "order", "digest"], "merkle-leaves")
    trees = materialize(placed.groupBy("tree").agg(F.min("position").alias("first"), F.count(F.lit(1)).alias("nodes")), "merkle-trees")
    nodes = placed.join(trees, "tree").select("tree", "nodes", (F.col("position") - F.col("first")).alias("at"), "digest", "row")
    most = trees.agg(F.max("nodes")).first()[0] or 0
    levels: list[DataFrame] = []
    while most > 1 or not levels:
        slot = F.col("at") % FANOUT
        child = F.struct(*[c for c in nodes.columns if c in ("digest", "row")])
        groups = (nodes.withColumns({"slot": slot, "child": child}).groupBy("tree", "nodes", F.expr(f"at div {FANOUT}").alias("at"))
                  .agg(*[F.first(F.when(F.col("slot") == i, F.col("child")), ignorenulls=True).alias(name) for i, name in enumerate(SLOTS)]))
        # A tree that is down to one node waits for the larger ones.
        joined = F.when(F.col("nodes") > 1, F.sha2(F.concat_ws("", *[F.col(s)["digest"] for s in SLOTS]), 256))
        levels.append(materialize(groups.withColumn("digest", F.coalesce(joined, F.col(SLOTS[0])["digest"])), "merkle-level"))
        nodes = levels[-1].select("tree", F.ceil(F.col("nodes") / FANOUT).alias("nodes"), "at", "digest")
        most = -(-most // FANOUT)
    return levels, nodes.select("tree", "digest")


def descend(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """Hand the proofs of the trees' last nodes (``tree, ends, proof``) down to the
    leaves, each level adding the siblings: ``tree, ends, proof, row``."""
    reached = tops.withColumn("at", F.lit(0).cast("long"))
    for groups in reversed(levels):
        children = []
        for i, slot in enumerate(SLOTS):
            left, right = (F.concat_ws("", *[F.col(s)["digest"] for s in side]) for side in (SLOTS[:i], SLOTS[i + 1 :]))
            # A lone node has passed unchanged, so its proof gets no step.
            step = F.when(F.col("nodes") > 1, F.array(F.struct(left.alias("left"), right.alias("right")))).otherwise(F.array().cast(STEPS))
            children.append(F.when(F.col(slot).isNotNull(), F.struct(
                (F.col("at") * FANOUT + i).alias("at"), F.concat(step, F.col("proof")).alias("proof"), F.col(slot).alias("node"))))
        reached = (groups.join(reached, ["tree", "at"]).select("tree", "ends", F.explode(F.array(*children)).alias("child"))
                   .where("child is not null").select("tree", "ends", "child.at", "child.proof", "child.node"))
    return reached.select("ends", "proof", "node.row")
