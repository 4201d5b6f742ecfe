"""A keyed table of each sensor's latest reading, merged in place.

``merge_last_state`` folds a batch of readings into the table:

1. readings whose ``seq`` was merged before are dropped (an anti-join against
   the seqs recorded by earlier merges), so replaying a batch changes nothing;
2. the new readings are reduced per sensor (latest by ``(ts, seq)`` and a
   count), a mergeable aggregate that combines map-side;
3. that delta is joined with the current snapshot on ``sensor_id``: a late
   reading with an older time never replaces a newer one, counts add up.

Every merge writes its version (the new snapshot and the seqs it absorbed)
into a new folder and only then appends that folder to the list of committed
versions, by an atomic rename of a small marker file.  Readers and later
merges only look at committed versions, so a merge that fails half-way
leaves the table as it was, and nothing is ever overwritten.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_CURRENT = "_current_version"


def _local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def _versions(table_path: str) -> list[str]:
    """Committed version folders, oldest first (one line each in the marker)."""
    marker = os.path.join(_local(table_path), _CURRENT)
    if not os.path.exists(marker):
        return []
    with open(marker) as fh:
        return [line.strip() for line in fh if line.strip()]


def current_version(table_path: str) -> int:
    return len(_versions(table_path))


def _publish(table_path: str, versions: list[str]) -> None:
    root = _local(table_path)
    tmp = os.path.join(root, f".{_CURRENT}-{uuid.uuid4().hex}")
    with open(tmp, "w") as fh:
        fh.write("\n".join(versions) + "\n")
    os.replace(tmp, os.path.join(root, _CURRENT))


def read_last_state(spark: SparkSession, table_path: str) -> DataFrame | None:
    """The current snapshot, or None before the first merge."""
    versions = _versions(table_path)
    if not versions:
        return None
    return spark.read.parquet(f"{table_path}/{versions[-1]}/state")


def _merged_seqs(spark: SparkSession, table_path: str) -> DataFrame | None:
    versions = _versions(table_path)
    if not versions:
        return None
    return spark.read.schema("seq BIGINT").parquet(*[f"{table_path}/{v}/seqs" for v in versions])


def merge_last_state(spark: SparkSession, readings: DataFrame, table_path: str) -> int:
    """Merge valid, de-duplicated ``readings`` (``seq, sensor_id, ts,
    temperature``) into the keyed table at ``table_path``; returns the new
    version.  The table folder must be on a file system shared by all
    executors."""
    os.makedirs(_local(table_path), exist_ok=True)
    versions = _versions(table_path)
    batch = readings.select("seq", "sensor_id", "ts", "temperature").dropDuplicates(["seq"])
    seen = _merged_seqs(spark, table_path)
    fresh = batch if seen is None else batch.join(seen, "seq", "left_anti")
    fresh = fresh.cache()
    try:
        latest = F.max(F.struct("ts", "seq", "temperature"))
        delta = fresh.groupBy("sensor_id").agg(latest.alias("_new"), F.count(F.lit(1)).alias("_n"))
        old = read_last_state(spark, table_path)
        if old is None:
            merged = delta.select(
                "sensor_id", F.col("_new.seq").alias("last_seq"), F.col("_new.ts").alias("last_ts"),
                F.col("_new.temperature").alias("last_temperature"), F.col("_n").alias("readings"),
            )
        else:
            prev = F.struct(F.col("last_ts").alias("ts"), F.col("last_seq").alias("seq"),
                            F.col("last_temperature").alias("temperature"))
            joined = old.join(delta, "sensor_id", "full_outer")
            best = F.greatest(F.when(F.col("last_seq").isNotNull(), prev), F.col("_new"))
            merged = joined.select(
                "sensor_id", best["seq"].alias("last_seq"), best["ts"].alias("last_ts"),
                best["temperature"].alias("last_temperature"),
                (F.coalesce(F.col("readings"), F.lit(0)) + F.coalesce(F.col("_n"), F.lit(0))).alias("readings"),
            )
        folder = f"v{len(versions) + 1:08d}-{uuid.uuid4().hex}"
        merged.write.mode("errorifexists").parquet(f"{table_path}/{folder}/state")
        fresh.select("seq").write.mode("errorifexists").parquet(f"{table_path}/{folder}/seqs")
    finally:
        fresh.unpersist()
    _publish(table_path, versions + [folder])
    return len(versions) + 1
