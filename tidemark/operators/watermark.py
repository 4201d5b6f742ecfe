"""Watermarks of a table in arrival order, and the two meanings of "late".

On a table that records both an event time and an arrival order, the
watermark a row sees is what a streaming engine would have known when the row
arrived: the largest event time among rows that arrived strictly earlier,
minus the allowed disorder.  It is global over all keys, because a stream's
watermark is assigned before the stream is keyed; the first row sees none.

* A **late row** has ``ts < watermark``.
* A row whose **window has expired** has ``window_end - 1 ms + lateness <=
  watermark``: its window had already fired when it arrived.

The running maximum is computed with the distributed prefix scan, so no step
moves the whole table into one partition.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.timecols import floor_to, micros, to_micros
from tidemark.operators.scan import Running, keyed_scan


def with_watermark(
    df: DataFrame,
    ts: str,
    order: Sequence[str],
    delay: int | str,
    out: str = "watermark",
    *,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add ``out``: the largest ``ts`` strictly earlier in ``order``, minus ``delay``.

    ``order`` must be a total order (for example ``arrival_ts`` then an id).
    With ``keys`` the maximum runs per key instead of globally.
    """
    delay_us = to_micros(delay)
    scanned = keyed_scan(df, list(keys), list(order), [Running("_wm_max", "max", ts, inclusive=False)],
                         name="watermark")
    return scanned.withColumn(out, F.timestamp_micros(F.unix_micros("_wm_max") - F.lit(delay_us))).drop("_wm_max")


def with_periodic_watermark(
    df: DataFrame,
    ts: str,
    arrival: str,
    interval: int | str,
    delay: int | str,
    out: str = "watermark",
) -> DataFrame:
    """Add ``out`` for a watermark refreshed only every ``interval`` of arrival time.

    Arrival time is cut into epoch-aligned buckets of ``interval``; a row sees
    the largest ``ts`` among rows of *earlier* buckets, minus ``delay``, or
    none when no earlier bucket has rows.  The per-bucket table (one row per
    interval of the arrival span) is joined back on the bucket; adaptive execution
    broadcasts it while it is small and splits a bucket with many rows otherwise.
    """
    delay_us = to_micros(delay)
    bucketed = df.withColumn("_bucket", floor_to(arrival, interval))
    per_bucket = bucketed.groupBy("_bucket").agg(F.max(ts).alias("_bucket_max"))
    carried = keyed_scan(per_bucket, [], ["_bucket"], [Running("_seen", "max", "_bucket_max", inclusive=False)],
                         name="periodic-watermark")
    marks = carried.select(
        "_bucket",
        F.timestamp_micros(F.unix_micros("_seen") - F.lit(delay_us)).alias(out),
    )
    return bucketed.join(marks, "_bucket", "left").drop("_bucket")


def least_watermark(*marks: Column) -> Column:
    """The combined watermark of merged inputs: the smallest of theirs, and
    none while any input has none (``least`` alone would skip nulls)."""
    if len(marks) == 1:
        return marks[0]
    any_null = None
    for m in marks:
        any_null = m.isNull() if any_null is None else (any_null | m.isNull())
    return F.when(any_null, F.lit(None)).otherwise(F.least(*marks))


def is_late(ts: str | Column, watermark: str | Column) -> Column:
    """``ts`` strictly behind the watermark; false while there is none."""
    t = F.col(ts) if isinstance(ts, str) else ts
    w = F.col(watermark) if isinstance(watermark, str) else watermark
    return F.coalesce(t < w, F.lit(False))


def window_expired(window_end: str | Column, watermark: str | Column, lateness: int | str = 0) -> Column:
    """The window ending at ``window_end`` had fired (plus ``lateness``) by
    the time the watermark reached ``watermark``; false while there is none."""
    end = F.col(window_end) if isinstance(window_end, str) else window_end
    w = F.col(watermark) if isinstance(watermark, str) else watermark
    last_us = micros(end) - F.lit(1_000) + F.lit(to_micros(lateness))
    return F.coalesce(last_us <= micros(w), F.lit(False))
