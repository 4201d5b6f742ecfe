"""Writing results: tables, the console, and several outputs of one stream.

Batch writes go to Parquet; streams go to a Parquet file sink (exactly once,
with its commit log) or, for several outputs of one micro-batch, through
``foreachBatch`` with one new folder per batch attempt (``sources.batches``),
so a replayed batch never duplicates rows and nothing is deleted.
"""

from __future__ import annotations

from typing import Callable, Mapping

from pyspark.sql import DataFrame

from tidemark.sources.batches import write_attempt


def write_table(df: DataFrame, path: str, *, partition_by: list[str] | None = None,
                mode: str = "errorifexists") -> None:
    """Write a batch result as Parquet (optionally partitioned) to a new path."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def show(df: DataFrame, rows: int = 20) -> None:
    """Print a batch result to stdout, like a console sink."""
    df.show(rows, truncate=False)


def start_console(stream: DataFrame, checkpoint: str, mode: str = "append", trigger: dict | None = None):
    """Print each micro-batch of a stream to stdout."""
    writer = stream.writeStream.format("console").outputMode(mode).option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.option("truncate", "false").start()


def start_outputs(stream: DataFrame, outputs: Mapping[str, Callable[[DataFrame], DataFrame]],
                  checkpoint: str, trigger: dict | None = None, mode: str = "append"):
    """Write several outputs derived from each micro-batch of one stream.

    ``outputs`` maps a folder to a function of the batch; every attempt of
    batch ``n`` is written to a new folder under ``<folder>/batch_id=n`` and
    read back with ``sources.batches.read_batches``.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            for path, derive in outputs.items():
                write_attempt(derive(batch), path, batch_id)
        finally:
            batch.unpersist()

    writer = stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.foreachBatch(write).start()
