"""Temporal joins: interval joins and tumbling-window joins.

An interval join pairs rows of the same key whose times lie within a fixed
range of each other.  A plain equi-join on the key would compare every left
row of a hot key with every right row of it in one task.  Here the time axis
is cut into buckets as wide as the range: each right row belongs to one
bucket and each left row is repeated into the (at most two) buckets its range
touches, so the join key becomes ``(key, bucket)``, a hot key spreads over
many tasks, and every pair is found exactly once before the exact range test.
Spark's adaptive skew-join handling splits any bucket that is still too big.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.timecols import micros, to_micros
from tidemark.operators.windows import tumble


def _bucketed_sides(left, right, left_ts, right_ts, lower_us, upper_us):
    width = max(upper_us - lower_us, 1_000_000)
    lt = micros(left_ts)
    lo_b = F.floor((lt + F.lit(lower_us)) / F.lit(width))
    hi_b = F.floor((lt + F.lit(upper_us)) / F.lit(width))
    l2 = left.withColumn("_bucket", F.explode(F.sequence(lo_b, hi_b)))
    r2 = right.withColumn("_bucket", F.floor(micros(right_ts) / F.lit(width)))
    return l2, r2


def _range_condition(left_ts, right_ts, lower_us, upper_us):
    # Written on the timestamps themselves, so a streaming join can derive
    # from it how long each side's rows must be kept.
    lo = F.lit(dt.timedelta(microseconds=lower_us))
    hi = F.lit(dt.timedelta(microseconds=upper_us))
    return (right_ts >= left_ts + lo) & (right_ts <= left_ts + hi)


def interval_join(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    left_ts: str,
    right_ts: str,
    lower: int | str,
    upper: int | str,
) -> DataFrame:
    """Inner join with ``left_key == right_key`` and
    ``left_ts + lower <= right_ts <= left_ts + upper`` (both ends included).

    Column names of the two sides must not overlap.  Rows with a null key or
    time never match.
    """
    lower_us, upper_us = to_micros(lower), to_micros(upper)
    l2, r2 = _bucketed_sides(left, right, left_ts, right_ts, lower_us, upper_us)
    cond = (
        (l2[left_key] == r2[right_key])
        & (l2["_bucket"] == r2["_bucket"])
        & _range_condition(l2[left_ts], r2[right_ts], lower_us, upper_us)
    )
    return l2.join(r2, cond, "inner").drop(l2["_bucket"]).drop(r2["_bucket"])


def interval_semi_join(
    left: DataFrame,
    right: DataFrame,
    left_id: str,
    left_key: str,
    right_key: str,
    left_ts: str,
    right_ts: str,
    lower: int | str,
    upper: int | str,
) -> DataFrame:
    """Left rows (one per ``left_id``) that have at least one interval-join partner."""
    lower_us, upper_us = to_micros(lower), to_micros(upper)
    l2, r2 = _bucketed_sides(left, right, left_ts, right_ts, lower_us, upper_us)
    r2 = r2.select(
        F.col(right_key).alias("_rk"), F.col("_bucket").alias("_rb"), F.col(right_ts).alias("_rts")
    )
    cond = (
        (l2[left_key] == r2["_rk"])
        & (l2["_bucket"] == r2["_rb"])
        & _range_condition(l2[left_ts], r2["_rts"], lower_us, upper_us)
    )
    return l2.join(r2, cond, "left_semi").drop("_bucket").dropDuplicates([left_id])


def window_join(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    left_ts: str,
    right_ts: str,
    size: int | str,
    window_col: str = "window_start",
) -> DataFrame:
    """Every pair of same-key rows that fall in the same tumbling window.

    The join key is ``(key, window)``, so one hot key is spread over its
    windows.  ``window_col`` holds the shared window start.
    """
    l2 = tumble(left, left_ts, size, start=window_col, end=None)
    r2 = tumble(right, right_ts, size, start="_rwin", end=None)
    cond = (l2[left_key] == r2[right_key]) & (l2[window_col] == r2["_rwin"])
    return l2.join(r2, cond, "inner").drop("_rwin")

