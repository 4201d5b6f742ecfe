"""Declared schemas of the raw input tables and readers that apply them.

Every table is read with an explicit schema, never inferred, so a job's
column types are fixed by this module and not by whatever a file happens to
contain.  Parquet column pruning and filter push-down still apply: a job that
selects two columns reads two columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

# Declared schema of each raw table, as Spark DDL.
SCHEMAS: dict[str, str] = {
    "sensor_readings": (
        "seq BIGINT, sensor_id STRING, ts TIMESTAMP, temperature DOUBLE, "
        "arrival_ts TIMESTAMP"
    ),
    "switch_commands": (
        "cmd_id BIGINT, sensor_id STRING, ts TIMESTAMP, duration_ms BIGINT, "
        "arrival_ts TIMESTAMP"
    ),
    "word_lines": "line_id BIGINT, arrival_ts TIMESTAMP, line STRING",
    "key_lines": "line_id BIGINT, source STRING, arrival_ts TIMESTAMP, line STRING",
    "click_stream": (
        "event_id BIGINT, user_id STRING, event_type STRING, ts TIMESTAMP, "
        "arrival_ts TIMESTAMP"
    ),
    "browse_stream": (
        "event_id BIGINT, user_id STRING, event_type STRING, ts TIMESTAMP, "
        "arrival_ts TIMESTAMP"
    ),
    "person_weights": "name STRING, value INT, recorded_ts TIMESTAMP",
    "person_ages": "name STRING, value INT, recorded_ts TIMESTAMP",
    "events": (
        "event_id BIGINT, ts TIMESTAMP_NTZ, user_id BIGINT, event_type STRING, "
        "value DOUBLE, props STRING"
    ),
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
}

# The column that identifies one delivery of a row; copies share it.
DELIVERY_ID: dict[str, str] = {
    "sensor_readings": "seq",
    "switch_commands": "cmd_id",
    "word_lines": "line_id",
    "key_lines": "line_id",
    "click_stream": "event_id",
    "browse_stream": "event_id",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def distinct_deliveries(df: DataFrame, id_col: str) -> DataFrame:
    """Keep one row per delivery id.

    Redelivered rows are whole-row copies, so every projection of two copies
    is identical too and a plain ``distinct`` over the projected columns
    (which include the id) keeps exactly one row per delivery.  It plans as a
    hash aggregate that combines map-side, so an id delivered very many times
    collapses before the shuffle, and it lets filters and column pruning
    reach the Parquet scan, which a first-value aggregate would block.
    """
    if id_col not in df.columns:
        raise ValueError(f"the delivery id {id_col!r} must be kept to tell deliveries apart")
    return df.distinct()


def read_deliveries(
    spark: SparkSession,
    data_dir: str,
    name: str,
    columns: list[str] | None = None,
    where: Column | None = None,
) -> DataFrame:
    """Read a delivery-logged table and keep one row per delivery id.

    ``columns`` (the id is always added) and ``where`` are applied before the
    de-duplication; both are safe there because copies agree on every column.
    """
    df = read_table(spark, data_dir, name)
    id_col = DELIVERY_ID[name]
    if where is not None:
        df = df.where(where)
    if columns is not None:
        df = df.select(*([id_col] + [c for c in columns if c != id_col]))
    return distinct_deliveries(df, id_col)
