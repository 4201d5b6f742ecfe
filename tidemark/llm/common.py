"""Column expressions and small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.session import materialize

#: ASCII white space; everything else belongs to a word.
WHITE_SPACE = " \t\n\x0b\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

#: Up to this many narrow rows (ids, hashes, counts) a join side is broadcast.
BROADCAST_ROWS = 1_000_000


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of a table folder."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_of(column: Column | str) -> Column:
    """The text, with null read as empty."""
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit(""))


def word_count(text: Column) -> Column:
    """Number of white-space separated words, as long."""
    return F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long")


def words_of(text: Column) -> Column:
    """The white-space separated words in order."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), F.lit(0))


def small_side(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a stored, narrow table for broadcast if it has at most ``rows`` rows;
    a larger one is returned as it is, for a shuffled join."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def unused_name(df: DataFrame, name: str) -> str:
    """``name`` with as many underscores in front as it takes to clash with no column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = "_" + name
    return name


def rank_buckets(rows: int) -> int:
    """Buckets for a distributed rank over ``rows`` rows: about the square root, so
    that neither one bucket nor the table of bucket totals grows out of one task."""
    return 1 << max(0, (max(rows, 1).bit_length()) // 2)


def in_order(df: DataFrame, order: list[str | Column], name: str) -> DataFrame:
    """Store ``df`` sorted by ``order``, with each row's ``position`` (long, from 0).

    Rows are dealt to tasks by ranges of ``order``, so a frequent value is split where
    a later column differs, and only a row count per task is added up in one place.
    Range limits come from a sample, which reads the rows once more: ``df`` is stored first."""
    numbered = materialize(df, name).repartitionByRange(*order).sortWithinPartitions(*order).withColumn("position", F.monotonically_increasing_id())
    stored = materialize(numbered, name).withColumn("part", F.shiftright("position", 33))  # the upper bits number the task
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (stored.groupBy("part").agg(F.count(F.lit(1)).alias("rows"))
              .select("part", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start")))
    return (stored.join(F.broadcast(starts), "part")  # a row for each task
            .withColumn("position", F.col("position").bitwiseAND((1 << 33) - 1) + F.col("start")).drop("part", "start"))


def by_slices(work: Callable[[list[str]], Iterator], texts: list[str], most: int = 1_000_000) -> Iterator:
    """The results of ``work`` over runs of texts of about ``most`` characters, so that
    only one run's words are in memory."""
    start = size = 0
    for stop, text in enumerate(texts, 1):
        size += len(text)
        if size >= most or stop == len(texts):
            yield from work(texts[start:stop])
            start, size = stop, 0
