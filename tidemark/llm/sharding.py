"""Training shards that each match the mixture of sources."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.common import rank_buckets
from tidemark.session import materialize


def interleave_shards(docs: DataFrame, n_shards: int, source: str = "source", keys: tuple[str, ...] = ("doc_id",),
                      seed: int = 0) -> DataFrame:
    """Deal rows into ``n_shards`` shards by proportional stratified interleaving.

    Rows are shuffled within their source by a seeded hash of ``keys``, given the
    fractional rank ``(rank - 1/2) / rows of the source``, sorted by it over all
    sources, and cut into runs of equal length.  Every run holds each source in
    proportion, and row counts of shards differ by at most one.

    Ranks are computed in hash buckets with prefix totals per bucket, so a source
    with most of the rows is spread over many tasks.

    Returns ``docs`` with ``shard`` (int) and ``slot`` (long, position in the
    shard, gapless from 0); columns of these names are replaced.  Null sources
    form a source of their own, null keys are hashed like any value, and equal
    rows are dealt like different ones.  An empty table gives an empty result.
    Pass narrow rows: every column given is shuffled twice.
    """
    spread = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c not in ("shard", "slot")]).alias("row"))
    spread = spread.select(
        "row",
        F.coalesce(F.concat(F.lit("="), F.col("row")[source].cast("string")), F.lit("")).alias("stratum"),
        F.xxhash64(F.lit(seed), *[F.col("row")[k] for k in keys]).alias("key"))
    spread = materialize(spread, "shard-keys")
    total = spread.count()
    buckets = rank_buckets(total)

    spread = spread.withColumn("bucket", F.pmod(F.shiftright("key", 20), F.lit(buckets)))
    ranked = _rank(spread, ["stratum"], "bucket", ["key", *[F.col("row")[k] for k in keys]])
    sizes = spread.groupBy("stratum").agg(F.count(F.lit(1)).alias("of"))
    ranked = ranked.join(sizes, "stratum").select(
        "row", "stratum", ((F.col("rank") + 0.5) / F.col("of")).alias("fraction"))
    ranked = materialize(ranked.withColumn("bucket", F.floor(F.col("fraction") * buckets)), "shard-ranks")

    placed = _rank(ranked, [], "bucket", ["fraction", "stratum"])
    shard = F.expr(f"rank * {n_shards} div {max(total, 1)}")
    first = F.expr(f"(shard * {total} + {n_shards - 1}) div {n_shards}")
    return (placed.withColumn("shard", shard)
            .select("row.*", F.col("shard").cast("int").alias("shard"), (F.col("rank") - first).alias("slot")))


def _rank(df: DataFrame, by: list[str], bucket: str, order: list[str | Column]) -> DataFrame:
    """Add ``rank`` (from 0) within ``by`` in the order of ``bucket``, then ``order``."""
    before = Window.partitionBy(*by).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    starts = (df.groupBy(*by, bucket).agg(F.count(F.lit(1)).alias("n"))
              .select(*by, bucket, F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start")))
    within = Window.partitionBy(*by, bucket).orderBy(*order)
    return (df.withColumn("rank", F.row_number().over(within).cast("long"))
            .join(starts, [*by, bucket])
            .withColumn("rank", F.col("rank") - 1 + F.col("start")).drop("start"))
