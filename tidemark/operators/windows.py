"""Tumbling windows and per-window aggregates.

Windows are epoch-aligned and half-open, ``[start, start + size)``, and empty
windows produce no row.  A window is just two derived columns, so grouping by
``(keys, window_start)`` plans as a partial aggregate, one shuffle and a final
aggregate: a hot key is combined map-side before it is shuffled.
"""

from __future__ import annotations

from typing import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.timecols import floor_to, plus


def tumble(
    df: DataFrame,
    ts: str,
    size: int | str,
    start: str = "window_start",
    end: str | None = "window_end",
) -> DataFrame:
    """Add the start (and end) of the tumbling window holding ``ts``."""
    out = df.withColumn(start, floor_to(ts, size))
    if end:
        out = out.withColumn(end, plus(start, size))
    return out


def tumbling_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    ts: str,
    size: int | str,
    aggs: Sequence[Column],
) -> DataFrame:
    """``aggs`` per key and tumbling window of ``ts``.

    Rows with a null ``ts`` belong to no window and are left out.
    """
    windowed = tumble(df.where(F.col(ts).isNotNull()), ts, size, end=None)
    out = windowed.groupBy(*keys, "window_start").agg(*aggs)
    return out.withColumn("window_end", plus("window_start", size))


def custom_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    ts: str,
    size: int | str,
    accumulators: dict[str, Column],
    finish: Callable[[dict[str, Column]], Column],
    out: str = "result",
) -> DataFrame:
    """A user-defined mergeable window aggregate.

    ``accumulators`` names built-in aggregate expressions (for a mean: a sum
    and a count); Spark computes them partially on each task and merges the
    partial results, which is the create/add/merge part of an aggregate
    function.  ``finish`` maps the merged accumulators to the result.
    """
    aggs = [expr.alias(name) for name, expr in accumulators.items()]
    grouped = tumbling_aggregate(df, keys, ts, size, aggs)
    acc = {name: F.col(name) for name in accumulators}
    return grouped.select(*keys, "window_start", "window_end", finish(acc).alias(out))


def mean_of(col: str) -> Column:
    """Mean of the non-null values: null if none, NaN if any is NaN.

    Computed from a mergeable (sum, count) pair, so it combines map-side.
    """
    return F.sum(col) / F.count(col)


def window_apply(
    df: DataFrame,
    keys: Sequence[str],
    ts: str,
    size: int | str,
    fn: Callable[[Column], Column],
    fields: Sequence[str],
) -> DataFrame:
    """Hand all rows of each key's window to ``fn``.

    The rows of a window (the ``fields`` columns, as structs) are gathered
    into one array per key and window, and ``fn(rows)`` maps that array to a
    result column with Spark's higher-order array functions, so the function
    sees the whole window and still runs in the JVM.  This is the
    whole-window path: it buffers one key's window.  Prefer
    :func:`tumbling_aggregate` whenever mergeable aggregates express the
    result, as they combine map-side.
    """
    windowed = tumble(df.where(F.col(ts).isNotNull()), ts, size)
    rows = F.collect_list(F.struct(*[F.col(c) for c in fields]))
    grouped = windowed.groupBy(*keys, "window_start", "window_end").agg(rows.alias("_rows"))
    return grouped.select(*keys, "window_start", "window_end", fn(F.col("_rows")).alias("result"))


def window_fold(
    df: DataFrame,
    keys: Sequence[str],
    ts: str,
    size: int | str,
    value: str,
    order: Sequence[str],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    """Fold the values of each key's window pairwise in the order of ``order``.

    The fold starts with the first value, and ``combine(so_far, value)`` takes in each
    further one.  It may depend on the order, so a window's values are gathered and
    sorted; where it doesn't, :func:`tumbling_aggregate` is faster.  Adds ``readings``,
    the number of values, and ``result``.  Rows with a null ``ts`` or value are left out.
    """
    windowed = tumble(df.where(F.col(ts).isNotNull() & F.col(value).isNotNull()), ts, size)
    rows = F.sort_array(F.collect_list(F.struct(*order, F.col(value).alias("_value"))))
    grouped = windowed.groupBy(*keys, "window_start", "window_end").agg(rows.alias("_rows"))
    grouped = grouped.withColumn("_values", F.transform("_rows", lambda r: r["_value"]))
    folded = F.aggregate(F.slice("_values", F.lit(2), F.size("_values")), F.get("_values", F.lit(0)), combine)
    return grouped.select(*keys, "window_start", "window_end", F.size("_rows").cast("long").alias("readings"), folded.alias("result"))


def window_apply_pandas(
    df: DataFrame,
    keys: Sequence[str],
    ts: str,
    size: int | str,
    fn: Callable,
    schema: str,
) -> DataFrame:
    """Hand each key's window to a Python function, for logic that no column
    expression can state.

    ``fn(key, window, rows)`` receives the grouping key as a tuple, the window
    as ``(start, end)`` timestamps and the window's rows as a pandas
    DataFrame, and returns a pandas DataFrame matching ``schema``.  This is
    the slowest path (rows cross to Python grouped per window); prefer
    :func:`window_apply` or :func:`tumbling_aggregate`.
    """
    windowed = tumble(df.where(F.col(ts).isNotNull()), ts, size)

    def call(group_key, pdf):
        *k, start, end = group_key
        return fn(tuple(k), (start, end), pdf)

    return windowed.groupBy(*keys, "window_start", "window_end").applyInPandas(call, schema)


def mean_of_rows(rows: Column, value: str) -> Column:
    """Mean of ``value`` over an array of row structs: nulls are ignored (null
    when every value is null) and any NaN makes the mean NaN."""
    present = F.filter(rows, lambda r: r[value].isNotNull())
    total = F.aggregate(present, F.lit(0.0), lambda acc, r: acc + r[value])
    n = F.size(present)
    return F.when(n > 0, total / n)
