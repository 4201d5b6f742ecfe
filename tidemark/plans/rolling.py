"""Rolling (one row per input row) aggregates and the keyed last-state table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.scan import Running, keyed_scan
from tidemark.plans.windows import epoch, keyed_readings, valid_readings


def running_min_of(readings: DataFrame) -> DataFrame:
    """Per reading (``seq, sensor_id, ts, temperature``), the sensor's lowest
    temperature so far in order ``(ts, seq)``, its first time and the
    reading's position (``_n``, from 1)."""
    return keyed_scan(
        readings.select("seq", "sensor_id", "ts", "temperature"), ["sensor_id"], ["ts", "seq"],
        [Running("min_temperature", "min", "temperature"), Running("first_ts", "first", "ts"),
         Running("_n", "count")],
        name="running-min",
    )


def running_reduce_of(readings: DataFrame) -> DataFrame:
    """A running reduce keeping the lowest temperature: a sensor's first
    reading passes unchanged, every later one carries the running minimum and
    the epoch as its time."""
    scanned = running_min_of(readings)
    first = F.col("_n") == 1
    return scanned.select(
        "seq", "sensor_id",
        F.when(first, F.col("ts")).otherwise(epoch()).alias("ts"),
        F.when(first, F.col("temperature")).otherwise(F.col("min_temperature")).alias("temperature"),
    )


def running_min_per_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reading, the sensor's lowest temperature so far in event order,
    labelled with the time of the sensor's first reading (a keyed running
    minimum keeps the other fields of the key's first record)."""
    return running_min_of(keyed_readings(spark, data_dir)).select(
        "seq", "sensor_id", "first_ts", "min_temperature")


def running_reduce_per_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """A running reduce keeping the lowest temperature per sensor (see
    :func:`running_reduce_of`)."""
    return running_reduce_of(keyed_readings(spark, data_dir))


def last_state(readings: DataFrame) -> DataFrame:
    """Per sensor, the latest valid reading by ``(ts, seq)`` and the count of
    readings: a mergeable aggregate (``max`` of a struct), combined map-side."""
    latest = F.max(F.struct("ts", "seq", "temperature"))
    return readings.groupBy("sensor_id").agg(
        latest["seq"].alias("last_seq"),
        latest["ts"].alias("last_ts"),
        latest["temperature"].alias("last_temperature"),
        F.count(F.lit(1)).alias("readings"),
    )


def sensor_last_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sensor's latest valid reading and number of kept readings."""
    return last_state(valid_readings(spark, data_dir))


# --------------------------------------------------------------------------
# The same results stated in SQL (DuckDB) over the raw tables, for tests
# --------------------------------------------------------------------------

RUNNING_MIN_PER_SENSOR_SQL = r"""
SELECT seq, sensor_id,
       first_value(ts) OVER (PARTITION BY sensor_id ORDER BY ts, seq
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS first_ts,
       min(temperature) OVER (PARTITION BY sensor_id ORDER BY ts, seq
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS min_temperature
FROM (SELECT DISTINCT * FROM sensor_readings) WHERE sensor_id IS NOT NULL AND ts IS NOT NULL
"""

RUNNING_REDUCE_PER_SENSOR_SQL = r"""
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY ts, seq) AS n,
         min(temperature) OVER (PARTITION BY sensor_id ORDER BY ts, seq
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS m
  FROM (SELECT DISTINCT * FROM sensor_readings) WHERE sensor_id IS NOT NULL AND ts IS NOT NULL
)
SELECT seq, sensor_id,
       CASE WHEN n = 1 THEN ts ELSE timezone('UTC', make_timestamp(0)) END AS ts,
       CASE WHEN n = 1 THEN temperature ELSE m END AS temperature
FROM r
"""

SENSOR_LAST_STATE_SQL = r"""
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY ts DESC, seq DESC) AS rn,
         count(*) OVER (PARTITION BY sensor_id) AS readings
  FROM (SELECT DISTINCT * FROM sensor_readings)
  WHERE sensor_id IS NOT NULL AND ts IS NOT NULL AND temperature IS NOT NULL AND NOT isnan(temperature)
)
SELECT sensor_id, seq AS last_seq, ts AS last_ts, temperature AS last_temperature, readings
FROM r WHERE rn = 1
"""
