"""Row-level routing: maps, flat maps, side outputs and two-input transforms.

All of these are narrow transformations: no shuffle, and filters written as
plain predicates reach the Parquet scan.
"""

from __future__ import annotations

from typing import Callable, Iterator, Mapping, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def side_outputs(df: DataFrame, flag: Column) -> tuple[DataFrame, DataFrame]:
    """Split into (main, side): main keeps every row, side only flagged ones.

    Both outputs are lazy views of the same input; write them from one job
    (``foreachBatch`` on streams) to read the input once.
    """
    return df, df.where(F.coalesce(flag, F.lit(False)))


def route(df: DataFrame, flag: Column) -> tuple[DataFrame, DataFrame]:
    """Split into (rows where ``flag`` is false or null, rows where it is true)."""
    f = F.coalesce(flag, F.lit(False))
    return df.where(~f), df.where(f)


def flat_map_keep(df: DataFrame, predicate: Callable[[Column], Column]) -> DataFrame:
    """Flat map emitting the row itself or nothing: ``inline(filter([row], p))``.

    The result equals ``df.where(predicate(row))``; this is the zero-or-one
    output form of a flat map, for callers that build their outputs as arrays.
    """
    row = F.struct(*[F.col(c) for c in df.columns])
    return df.select(F.inline(F.filter(F.array(row), predicate)))


def flat_map_one(df: DataFrame, column: Column, name: str) -> DataFrame:
    """Flat map emitting exactly one value per row: ``explode(array(value))``.

    Equal to a projection; the flat-map form for callers that build outputs
    as arrays.
    """
    return df.select(F.explode(F.array(column)).alias(name))


def repeat_rows(df: DataFrame, value: str, copies: Mapping[str, int], copy_col: str = "copy") -> DataFrame:
    """Emit each row ``copies[row[value]]`` times (values not listed: none).

    Copies are numbered from 1 in ``copy_col``.
    """
    n = F.lit(0)
    for v, k in reversed(list(copies.items())):
        n = F.when(F.col(value) == F.lit(v), F.lit(k)).otherwise(n)
    kept = df.where(F.col(value).isin(list(copies)))
    return kept.withColumn(copy_col, F.explode(F.sequence(F.lit(1), n)))


def map_with_setup(
    df: DataFrame,
    setup: Callable[[], object],
    fn: Callable[[object, pd.DataFrame], pd.DataFrame],
    teardown: Callable[[object], None],
    schema: str,
) -> DataFrame:
    """Map partitions through ``fn`` with a per-task resource.

    ``setup()`` runs once in each task before its first row, ``fn(resource,
    batch)`` maps each Arrow batch, and ``teardown(resource)`` runs once after
    the task's last row, also when the task has no rows or ``fn`` fails.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        resource = setup()
        try:
            for batch in batches:
                yield fn(resource, batch)
        finally:
            teardown(resource)

    return df.mapInPandas(run, schema)


def process_with_outputs(
    df: DataFrame,
    fn: Callable[[pd.DataFrame], pd.DataFrame],
    schema: str,
    tags: Sequence[str],
    tag_col: str = "output",
) -> dict[str, DataFrame]:
    """Run a per-row Python process function that may emit rows to several
    outputs, and return one DataFrame per output tag.

    ``fn`` maps a pandas batch to a pandas DataFrame matching ``schema``,
    which must include ``tag_col`` naming each emitted row's output.  The
    function runs once per batch; each returned DataFrame filters the same
    lazily computed result, so write them from one job (or cache the result)
    to run the function once.  Prefer column expressions and
    :func:`side_outputs` whenever they can state the logic.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield fn(batch)

    emitted = df.mapInPandas(run, schema)
    return {tag: emitted.where(F.col(tag_col) == tag).drop(tag_col) for tag in tags}


def co_map(left: DataFrame, left_cols: list[Column], right: DataFrame, right_cols: list[Column]) -> DataFrame:
    """Apply one projection to each input and merge the results (not a join).

    Each input row yields exactly one output row; both projections must name
    the same columns.
    """
    return left.select(*left_cols).unionByName(right.select(*right_cols))


def co_flat_map(
    left: DataFrame, left_cols: list[Column], left_copies: int,
    right: DataFrame, right_cols: list[Column], right_copies: int,
    copy_col: str = "copy",
) -> DataFrame:
    """As :func:`co_map`, emitting each left row ``left_copies`` times and each
    right row ``right_copies`` times, numbered from 1 in ``copy_col``."""
    lhs = left.select(F.explode(F.sequence(F.lit(1), F.lit(left_copies))).alias(copy_col), *left_cols)
    rhs = right.select(F.explode(F.sequence(F.lit(1), F.lit(right_copies))).alias(copy_col), *right_cols)
    return lhs.unionByName(rhs)
