"""Distributed prefix scan: running aggregates per key in a total order.

Running aggregates ("the largest event time among rows that arrived earlier",
"the running count of this word", "the gate state as of this reading") need
every row to see all rows before it in a sort order.  A Spark window function
with ``partitionBy(key)`` puts each key into one task, so a hot key (a third
of the data) becomes one straggler task, and a global order without a key
moves everything into a single partition.  This operator avoids both:

1. **Slices**: a small sample shows which keys have more rows than a task should
   take, and where to cut them.  Without keys, all rows are range-partitioned on
   ``order``.
2. **Window functions within key and slice** give each row the state of the
   rows before it in its slice.
3. **Carry**: the totals of the slices are run up per key, and each slice takes in
   what it finds there.  There are about as many as ``SLICE_ROWS`` fits into the
   rows, and none for keys that stay whole.

Supported operations (all exact):

``max``, ``min``
    NaN counts as larger than every number; nulls are ignored; the result is
    null while no non-null value has been seen.
``sum``
    Of non-null values; null while none has been seen; NaN propagates.
``count``
    Rows (the input column is ignored).
``last``
    The latest non-null value.
``prev``
    The previous row's value, null included (``lag`` by one).
``first``
    The key's first row's value.

``inclusive=True`` includes the current row; ``False`` covers only the rows
strictly before it (``prev`` and ``first`` ignore the flag).
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tidemark.session import materialize

_OPS = ("max", "min", "sum", "count", "last", "prev", "first")
_START = Window.unboundedPreceding
#: Rows of a slice, about, and how many of them are sampled to tell where to cut.
SLICE_ROWS, CUT_ROWS = 1_000_000, 100


@dataclass(frozen=True)
class Running:
    """One running aggregate: output column ``name`` = ``op`` over ``col``."""

    name: str
    op: str
    col: str | None = None
    inclusive: bool = True

    def __post_init__(self):
        if self.op not in _OPS:
            raise ValueError(f"unknown running op {self.op!r}; expected one of {_OPS}")
        if self.op != "count" and not self.col:
            raise ValueError(f"running {self.op} needs an input column")

    @property
    def value(self) -> Column:
        return F.lit(1) if self.op == "count" else F.col(self.col)

    def within(self, ordered: WindowSpec) -> Column:
        """The aggregate over the rows of the same slice and key."""
        if self.op == "prev":
            return F.lag(self.value).over(ordered)
        if self.op == "first":
            return F.first(self.value).over(ordered.rowsBetween(_START, 0))
        over = {"max": F.max, "min": F.min, "sum": F.sum, "count": F.count, "last": lambda v: F.last(v, ignorenulls=True)}[self.op]
        return over(self.value).over(ordered.rowsBetween(_START, 0 if self.inclusive else -1))

    def total(self, at: Column) -> Column:
        """What a slice leaves to later slices of its key; ``at`` is the rows' place in the order.
        Rows of ``prev`` and ``first`` are wrapped, to tell a null value from no row."""
        return {
            "max": F.max(self.value), "min": F.min(self.value), "sum": F.sum(self.value), "count": F.count(self.value),
            "last": F.max_by(self.value, F.when(self.value.isNotNull(), at)),
            "prev": F.max_by(F.struct(self.value.alias("v")), at), "first": F.min_by(F.struct(self.value.alias("v")), at),
        }[self.op]

    def carried(self, earlier: WindowSpec) -> Column:
        """The totals of earlier slices together."""
        total = F.col(self.name)
        if self.op in ("last", "prev"):
            return F.last(total, ignorenulls=True).over(earlier)
        over = {"max": F.max, "min": F.min, "sum": F.sum, "count": F.sum, "first": lambda v: F.first(v, ignorenulls=True)}[self.op]
        return over(total).over(earlier)

    def joined(self, within: Column, carried: Column, starts_slice: Column) -> Column:
        """Both together, for a row that starts its slice or doesn't."""
        if self.op == "prev":
            return F.when(starts_slice, carried["v"]).otherwise(within)
        if self.op == "first":
            return F.when(carried.isNotNull(), carried["v"]).otherwise(within)
        if self.op in ("max", "min"):
            return (F.greatest if self.op == "max" else F.least)(within, carried)
        if self.op == "last":
            return F.coalesce(within, carried)
        return F.coalesce(within + carried, within, carried)


def keyed_scan(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    specs: Sequence[Running],
    *,
    name: str = "scan",
    copies: bool = False,
) -> DataFrame:
    """Add running aggregates ``specs`` per ``keys`` in ascending ``order``.

    ``keys + order`` should identify rows uniquely, so the order is total and
    the result deterministic.  With ``copies``, rows that are there several times
    count once.  Returns ``df``'s columns plus one column per spec.
    """
    keys, order = list(keys), list(order)
    if keys:
        rows, cut = _cut_large_keys(materialize(df, name), keys, order)
    else:
        df, copies = df.distinct() if copies else df, False
        rows, cut = materialize(df.repartitionByRange(*order).withColumn("_scan_slice", F.spark_partition_id()), name), True
    by = [*keys, "_scan_slice"] if cut else keys
    if copies:
        rows = rows.repartition(*by).distinct()  # copies meet where the windows need them

    ordered = Window.partitionBy(*by).orderBy(*order)
    if not cut:
        return rows.select("*", *[s.within(ordered).alias(s.name) for s in specs])
    key = F.struct(F.lit(0).alias("_scan_all"), *keys)
    totals = rows.where("_scan_slice is not null").groupBy(key.alias("_scan_key"), F.col("_scan_slice").alias("_scan_at")).agg(
        *[s.total(F.struct(*order)).alias(s.name) for s in specs])
    earlier = Window.partitionBy("_scan_key").orderBy("_scan_at").rowsBetween(_START, -1)
    carry = totals.select("_scan_key", "_scan_at", *[s.carried(earlier).alias(f"_scan_carried_{s.name}") for s in specs])

    scanned = rows.withColumns({"_scan_starts": F.row_number().over(ordered) == 1, **{f"_scan_within_{s.name}": s.within(ordered) for s in specs}})
    joined = scanned.join(F.broadcast(carry), (F.col("_scan_slice") == F.col("_scan_at")) & key.eqNullSafe(F.col("_scan_key")), "left")
    return joined.select(*df.columns, *[
        s.joined(F.col(f"_scan_within_{s.name}"), F.col(f"_scan_carried_{s.name}"), F.col("_scan_starts")).alias(s.name) for s in specs])


def _cut_large_keys(rows: DataFrame, keys: list[str], order: list[str]) -> tuple[DataFrame, bool]:
    """``rows`` with the slice of each row of a large key, null for other keys, and
    whether there is any such key; if not, there is no such column either."""
    key, at = F.struct(*keys), F.struct(*order)
    # Only the cuts come from a sample; every row goes to its slice.
    sampled = rows.sample(CUT_ROWS / SLICE_ROWS, 7).groupBy(key.alias("_scan_key")).agg(F.array_sort(F.collect_list(at)).alias("_scan_seen"))
    nth = F.sequence(F.lit(1), F.floor(F.size("_scan_seen") / CUT_ROWS).cast("int") - 1)
    cuts = materialize(sampled.where(F.size("_scan_seen") >= 2 * CUT_ROWS).select(
        "_scan_key", F.transform(nth, lambda i: F.get("_scan_seen", i * CUT_ROWS)).alias("_scan_cuts")), "cuts")
    if cuts.isEmpty():
        return rows, False
    place = F.when(F.col("_scan_cuts").isNotNull(), F.size(F.filter("_scan_cuts", lambda cut: cut <= at)))
    return rows.join(F.broadcast(cuts), key.eqNullSafe(F.col("_scan_key")), "left").select(*rows.columns, place.alias("_scan_slice")), True
