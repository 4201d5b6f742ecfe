"""Bounded inputs given as literal rows, and text-line inputs.

``from_rows`` keeps the argument order in a ``seq`` column, because a
DataFrame has no order of its own and order-sensitive operators need one.
"""

from __future__ import annotations

from typing import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def from_rows(spark: SparkSession, rows: Iterable[Sequence], schema: str | T.StructType,
              seq: str = "seq") -> DataFrame:
    """A DataFrame of ``rows`` in the given schema plus their 0-based position."""
    data = [(i, *row) for i, row in enumerate(rows)]
    struct = spark.createDataFrame([], schema).schema if isinstance(schema, str) else schema
    full = T.StructType([T.StructField(seq, T.LongType(), False), *struct.fields])
    return spark.createDataFrame(data, full)


def text_lines(spark: SparkSession, path: str, *, streaming: bool = False,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of the text files under ``path`` as a ``line`` column; with
    ``streaming`` the files arriving in the folder are read as a stream."""
    if streaming:
        reader = spark.readStream
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.text(path).withColumnRenamed("value", "line")
    return spark.read.text(path).withColumnRenamed("value", "line")
