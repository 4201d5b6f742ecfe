"""Append-only outputs that stay exact under retries, without deleting anything.

Micro-batch ``n`` of a stream may run more than once (a failure after the
write, a restart).  Each attempt writes into a new folder
``<path>/batch_id=<n>/attempt=<unique>`` through Spark's commit protocol,
which makes an attempt's files visible only when the attempt completed.
Readers take, for every batch, the first committed attempt by name; since a
batch's input is fixed by the stream's offset log, every committed attempt
holds the same rows.  Nothing is ever overwritten or removed.
"""

from __future__ import annotations

import uuid
from pathlib import PurePosixPath

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_attempt(df: DataFrame, path: str, batch_id: int) -> str:
    """Write one attempt of batch ``batch_id`` under ``path``; returns its folder."""
    folder = f"{path}/batch_id={batch_id}/attempt=a{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(folder)
    return folder


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a readable Parquet table exists at ``path``."""
    try:
        spark.read.parquet(path).schema
    except AnalysisException as err:
        if err.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return False
        raise
    return True


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """All committed batches under ``path`` with their ``batch_id`` column,
    one attempt per batch (the first by name).

    Files of an attempt become visible only when its write job commits, so
    every attempt that a reader can see is complete.
    """
    df = spark.read.parquet(path)
    first = df.groupBy("batch_id").agg(F.min("attempt").alias("attempt"))
    return df.join(F.broadcast(first), ["batch_id", "attempt"], "left_semi").drop("attempt")  # a row for each batch


def read_batch(spark: SparkSession, path: str, batch_id: int, like: DataFrame) -> DataFrame:
    """The rows of one committed batch, with the columns of ``like``.
    The names of its files tell the first attempt, so no row is read to find it."""
    df = spark.read.schema(like.schema).parquet(f"{path}/batch_id={batch_id}")
    first = min((PurePosixPath(file).parent.name for file in df.inputFiles()), default="")
    return df.where(F.col("attempt") == first.removeprefix("attempt=")).drop("attempt")
