"""Mix sources to target weights, by words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.common import rank_buckets, text_of, unused_name, word_count
from tidemark.session import materialize


def source_targets(sources: DataFrame, weights: tuple[float, ...], share: float, most_epochs: float) -> DataFrame:
    """Words to take from each source: ``source, source_size, target``.

    ``sources`` has one row per source (``source, source_size``).  Sources in
    code-point order, null last, get ``weights`` in turn and split ``share``
    times all words by weight.  No target exceeds ``most_epochs`` times its
    source; what is above is dealt again by weight among the others.

    The level at which this settles is found from running totals over sources
    sorted by the level at which each fills up.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    full = Window.orderBy("fills_at", F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    before, rest = full.rowsBetween(Window.unboundedPreceding, -1), full.rowsBetween(0, Window.unboundedFollowing)
    return (
        sources
        .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int")))
        .withColumn("cap", F.col("source_size") * float(most_epochs))
        .withColumn("fills_at", F.col("cap") / F.col("weight"))
        .withColumn("budget", F.least(F.lit(float(share)), F.lit(float(most_epochs))) * F.sum("source_size").over(everything))
        .withColumn("filled", F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
        .withColumn("level", (F.col("budget") - F.col("filled")) / F.sum("weight").over(rest))
        # The first source that the level doesn't fill, and all after it, share the rest by weight.
        .withColumn("level", F.max(F.when(F.col("level") <= F.col("fills_at"), F.col("level"))).over(everything))
        .withColumn("target", F.least("cap", F.coalesce(F.col("level") * F.col("weight"), F.col("cap"))))
        .select("source", "source_size", "target"))


def plan_mixture(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most_epochs: float = 2,
                 whole_documents: bool = False, seed: int = 0) -> DataFrame:
    """How many words the mixture takes of each document.

    ``docs`` has ``doc_id, text, source``; other columns are ignored.  Returns
    ``doc_id, source, text_hash, size`` (words), ``source_size, target`` (of the
    source) and ``taken`` (words taken, repeats counted).

    A source gives as many full epochs as its target holds.  For what is left,
    its documents are put in the order of seeded hash keys, and running word
    totals cut the order at the exact budget: the document on the cut gives only
    its first words.  With ``whole_documents`` it is taken whole if at least half
    of it fits, else left out.

    Running totals are kept per hash range, so a source with most of the words is
    spread over many tasks.  Null and empty texts have size 0 and give nothing.
    Equal rows are documents of their own.  Null is a source like any other.
    """
    text = text_of("text")
    sized = docs.select("doc_id", "source", F.xxhash64(text).alias("text_hash"), word_count(text).alias("size"))
    sized = materialize(sized.withColumn("key", F.xxhash64(F.lit(seed), "doc_id", "text_hash")), "mixture-sizes")

    buckets = rank_buckets(sized.count())
    sized = sized.withColumn("bucket", F.pmod(F.shiftright("key", 20), F.lit(buckets)))
    parts = sized.groupBy("source", "bucket").agg(F.sum("size").alias("words"))
    before = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("source", "bucket", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("start"))
    targets = source_targets(parts.groupBy("source").agg(F.sum("words").alias("source_size")), weights, share, most_epochs)
    budgets = (
        starts.withColumnRenamed("source", "of").join(targets, F.col("of").eqNullSafe(F.col("source")))
        .withColumn("epochs", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0))
        .withColumn("left", F.floor(F.col("target") - F.col("epochs") * F.col("source_size")))
        .select("of", F.col("bucket").alias("part"), "start", "source_size", "target", "epochs", "left"))

    within = (Window.partitionBy("source", "bucket").orderBy("key", "doc_id", "text_hash")
              .rowsBetween(Window.unboundedPreceding, 0))
    placed = (sized.withColumn("upto", F.sum("size").over(within))
              .join(budgets, F.col("source").eqNullSafe(F.col("of")) & (F.col("bucket") == F.col("part")))
              .withColumn("room", F.col("left") - F.col("start") - F.col("upto") + F.col("size")))
    if whole_documents:
        extra = F.when(F.col("room") * 2 >= F.col("size"), F.col("size")).otherwise(0)
    else:
        extra = F.greatest(F.lit(0), F.least("size", "room"))
    return placed.select("doc_id", "source", "text_hash", "size", "source_size", "target",
                         (F.col("epochs") * F.col("size") + extra).alias("taken"))


def mix_documents(docs: DataFrame, **options) -> DataFrame:
    """The mixture itself: rows of ``docs``, each whole and as often as the mixture
    takes it, with the columns of ``docs``.  ``options`` as in :func:`plan_mixture`.
    Documents without words cost nothing and come through once."""
    plan = plan_mixture(docs, whole_documents=True, **options)
    copies = F.when(F.col("size") == 0, 1).otherwise(F.expr("taken div greatest(size, 1)"))
    # Rows equal in id, source and text share one plan row, which keeps the join from multiplying them.
    plan = (plan.groupBy(row_key(F.col("text_hash")).alias("plan_key"))
            .agg(F.sum(copies).alias("plan_copies"), F.count(F.lit(1)).alias("plan_rows")).where("plan_copies > 0"))
    key, nth = unused_name(docs, "row_key"), unused_name(docs, "nth_row")
    key_of, copies_of, rows_of = (unused_name(docs, n) for n in plan.columns)
    plan = plan.toDF(key_of, copies_of, rows_of)
    rows = docs.withColumn(key, row_key(F.xxhash64(text_of("text")))).join(plan, F.col(key) == F.col(key_of))
    rows = rows.withColumn(nth, F.row_number().over(Window.partitionBy(key).orderBy(key)))
    times = F.expr(f"{copies_of} div {rows_of} + if({nth} <= {copies_of} % {rows_of}, 1, 0)")
    return (rows.withColumn(nth, F.explode(F.array_repeat(F.lit(0), times.cast("int"))))
            .select(*[F.col(f"`{c}`") for c in docs.columns]))


def row_key(text_hash: Column) -> Column:
    """One hash of a document's id, source and text hash, nulls told apart."""
    return F.xxhash64(F.col("doc_id").isNull(), "doc_id", F.col("source").isNull(), "source", text_hash)
