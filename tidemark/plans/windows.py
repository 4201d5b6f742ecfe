"""Tumbling-window and calendar aggregates of sensor readings."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.timecols import floor_to, utc_date
from tidemark.operators.windows import mean_of_rows, tumbling_aggregate, window_apply, window_fold
from tidemark.plans.routing import FREEZING
from tidemark.sources.tables import read_deliveries, read_table

def epoch():
    """1970-01-01 00:00:00 UTC as a timestamp column."""
    return F.timestamp_micros(F.lit(0))


READING_FIELDS = ["seq", "sensor_id", "ts", "temperature"]


def keyed_readings(spark: SparkSession, data_dir: str, columns: list[str] = READING_FIELDS) -> DataFrame:
    """Distinct readings with a sensor id and an event time."""
    return read_deliveries(spark, data_dir, "sensor_readings", columns,
                           F.col("sensor_id").isNotNull() & F.col("ts").isNotNull())


def valid_readings(spark: SparkSession, data_dir: str, columns: list[str] = READING_FIELDS) -> DataFrame:
    """Distinct readings with sensor id, time and a real (non-NaN) temperature."""
    valid = (F.col("sensor_id").isNotNull() & F.col("ts").isNotNull()
             & F.col("temperature").isNotNull() & ~F.isnan("temperature"))
    return read_deliveries(spark, data_dir, "sensor_readings", columns, valid)


def window_min_of(readings: DataFrame, size: str = "10 seconds") -> DataFrame:
    """Lowest temperature per sensor and window; the time is the reading's own
    when the window holds one reading, else the epoch."""
    out = tumbling_aggregate(
        readings, ["sensor_id"], "ts", size,
        [F.min("temperature").alias("temperature"), F.count(F.lit(1)).alias("_n"), F.min("ts").alias("_ts")],
    )
    return out.select(
        "sensor_id", "window_start",
        F.when(F.col("_n") == 1, F.col("_ts")).otherwise(epoch()).alias("ts"),
        "temperature",
    )


def window_stats_of(readings: DataFrame, size: str = "5 seconds") -> DataFrame:
    """Mean, lowest and highest temperature per sensor and window, with both
    bounds: every tumbling-window statistic of the readings in one
    aggregation."""
    return tumbling_aggregate(
        readings, ["sensor_id"], "ts", size,
        [F.avg("temperature").alias("avg_temperature"), F.min("temperature").alias("min_temperature"),
         F.max("temperature").alias("max_temperature")],
    )


def window_min_10s(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowest temperature per sensor and 10 s window (see :func:`window_min_of`)."""
    return window_min_of(keyed_readings(spark, data_dir))


def _window_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    return window_stats_of(keyed_readings(spark, data_dir), "5 seconds")


def window_avg_5s(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean temperature per sensor and 5 s window, from a mergeable sum and count."""
    return _window_mean(spark, data_dir).select("sensor_id", "window_start", "avg_temperature")


def window_avg_bounds_5s(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incremental mean per sensor and 5 s window, with both bounds."""
    return _window_mean(spark, data_dir).select("sensor_id", "avg_temperature", "window_start", "window_end")


def window_apply_avg_5s(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 s window mean computed by a function that sees all of a window's
    readings at once (the whole-window path)."""
    out = window_apply(
        keyed_readings(spark, data_dir), ["sensor_id"], "ts", "5 seconds",
        lambda rows: mean_of_rows(rows, "temperature"), ["temperature"],
    )
    return out.select(
        "sensor_id", F.col("result").alias("avg_temperature"), "window_start", "window_end"
    )


def halfway(so_far: Column, value: Column) -> Column:
    """Half the sum of the value so far and the next: later readings weigh more."""
    return (so_far + value) / 2


def window_fold_smoothed_10s(spark: SparkSession, data_dir: str, combine: Callable[[Column, Column], Column] = halfway) -> DataFrame:
    """Per sensor and 10 s window, the readings folded in event order by ``combine``,
    by default into a smoothed temperature."""
    folded = window_fold(valid_readings(spark, data_dir), ["sensor_id"], "ts", "10 seconds", "temperature", ["ts", "seq"], combine)
    return folded.withColumnRenamed("result", "smoothed_temperature")


def _window_min_max(spark: SparkSession, data_dir: str) -> DataFrame:
    # A repeated delivery cannot change a minimum or a maximum, so the
    # readings are not de-duplicated first: the partial aggregate absorbs
    # copies before the only shuffle.  Unused aggregates are pruned.
    readings = read_table(spark, data_dir, "sensor_readings").where(
        F.col("sensor_id").isNotNull() & F.col("ts").isNotNull()
    ).select("sensor_id", "ts", "temperature")
    return window_stats_of(readings, "5 seconds")


def window_min_max_5s(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowest and highest temperature per sensor and 5 s window, both bounds."""
    return _window_min_max(spark, data_dir).select(
        "sensor_id", "min_temperature", "max_temperature", "window_start", "window_end"
    )


def window_min_max_end_5s(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowest and highest temperature per sensor and 5 s window, labelled with
    the window end.  ``min``/``max`` are pairwise reductions, merged map-side."""
    return _window_min_max(spark, data_dir).select(
        "sensor_id", "min_temperature", "max_temperature", "window_end"
    )


def daily_sensor_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor and UTC day: reading count, lowest, highest and mean temperature."""
    readings = valid_readings(spark, data_dir).withColumn("day", utc_date("ts"))
    return readings.groupBy("sensor_id", "day").agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("temperature").alias("min_temperature"),
        F.max("temperature").alias("max_temperature"),
        F.avg("temperature").alias("avg_temperature"),
    )


def arrival_window_count_5s(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor and 5 s window of arrival time: readings and their mean."""
    readings = read_deliveries(spark, data_dir, "sensor_readings", ["seq", "sensor_id", "temperature", "arrival_ts"],
                               F.col("sensor_id").isNotNull())
    out = tumbling_aggregate(
        readings, ["sensor_id"], "arrival_ts", "5 seconds",
        [F.count(F.lit(1)).alias("readings"), F.avg("temperature").alias("avg_temperature")],
    )
    return out.select("sensor_id", "window_start", "window_end", "readings", "avg_temperature")


def hourly_freezing_alarm_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor and hour of event time: all readings and those below freezing."""
    readings = keyed_readings(spark, data_dir).withColumn("hour_start", floor_to("ts", "1 hour"))
    return readings.groupBy("sensor_id", "hour_start").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(F.coalesce(F.col("temperature") < F.lit(FREEZING), F.lit(False))).alias("alarms"),
    )


def events_daily_sensor_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shared event log read as sensor readings: mean value per sensor and UTC day."""
    events = read_table(spark, data_dir, "events").where(
        F.col("user_id").isNotNull() & F.col("ts").isNotNull() & F.col("value").isNotNull()
    )
    readings = events.select(
        F.concat(F.lit("sensor_"), F.col("user_id").cast("string")).alias("sensor_id"),
        F.col("ts").cast("date").alias("day"),
        "value",
    )
    return readings.groupBy("sensor_id", "day").agg(
        F.count(F.lit(1)).alias("readings"), F.avg("value").alias("avg_value")
    )


# --------------------------------------------------------------------------
# The same results stated in SQL (DuckDB) over the raw tables, for tests
# --------------------------------------------------------------------------

# Distinct readings with a sensor id and a time, with the 5 s and 10 s window starts.
KEYED_READINGS_CTE = r"""
WITH r AS (
  SELECT *, epoch_us(ts) AS us FROM (SELECT DISTINCT * FROM sensor_readings)
  WHERE sensor_id IS NOT NULL AND ts IS NOT NULL
),
w AS (
  SELECT *, us - (((us % 5000000) + 5000000) % 5000000) AS w5,
            us - (((us % 10000000) + 10000000) % 10000000) AS w10
  FROM r
)
"""

WINDOW_MIN_10S_SQL = KEYED_READINGS_CTE + r"""
SELECT sensor_id, timezone('UTC', make_timestamp(w10)) AS window_start,
       CASE WHEN count(*) = 1 THEN min(ts) ELSE timezone('UTC', make_timestamp(0)) END AS ts,
       min(temperature) AS temperature
FROM w GROUP BY sensor_id, w10
"""

WINDOW_AVG_5S_SQL = KEYED_READINGS_CTE + r"""
SELECT sensor_id, timezone('UTC', make_timestamp(w5)) AS window_start, avg(temperature) AS avg_temperature
FROM w GROUP BY sensor_id, w5
"""

WINDOW_AVG_BOUNDS_5S_SQL = KEYED_READINGS_CTE + r"""
SELECT sensor_id, avg(temperature) AS avg_temperature,
       timezone('UTC', make_timestamp(w5)) AS window_start,
       timezone('UTC', make_timestamp(w5 + 5000000)) AS window_end
FROM w GROUP BY sensor_id, w5
"""

WINDOW_MIN_MAX_5S_SQL = KEYED_READINGS_CTE + r"""
SELECT sensor_id, min(temperature) AS min_temperature, max(temperature) AS max_temperature,
       timezone('UTC', make_timestamp(w5)) AS window_start,
       timezone('UTC', make_timestamp(w5 + 5000000)) AS window_end
FROM w GROUP BY sensor_id, w5
"""

WINDOW_MIN_MAX_END_5S_SQL = KEYED_READINGS_CTE + r"""
SELECT sensor_id, min(temperature) AS min_temperature, max(temperature) AS max_temperature,
       timezone('UTC', make_timestamp(w5 + 5000000)) AS window_end
FROM w GROUP BY sensor_id, w5
"""

DAILY_SENSOR_STATS_SQL = r"""
SELECT sensor_id, CAST(timezone('UTC', ts) AS DATE) AS day, count(*) AS readings,
       min(temperature) AS min_temperature, max(temperature) AS max_temperature,
       avg(temperature) AS avg_temperature
FROM (SELECT DISTINCT * FROM sensor_readings)
WHERE sensor_id IS NOT NULL AND ts IS NOT NULL AND temperature IS NOT NULL AND NOT isnan(temperature)
GROUP BY 1, 2
"""

ARRIVAL_WINDOW_COUNT_5S_SQL = r"""
WITH r AS (
  SELECT *, epoch_us(arrival_ts) - (((epoch_us(arrival_ts) % 5000000) + 5000000) % 5000000) AS w5
  FROM (SELECT DISTINCT * FROM sensor_readings) WHERE sensor_id IS NOT NULL
)
SELECT sensor_id, timezone('UTC', make_timestamp(w5)) AS window_start,
       timezone('UTC', make_timestamp(w5 + 5000000)) AS window_end,
       count(*) AS readings, avg(temperature) AS avg_temperature
FROM r GROUP BY sensor_id, w5
"""

HOURLY_FREEZING_ALARM_COUNTS_SQL = KEYED_READINGS_CTE + r"""
SELECT sensor_id, timezone('UTC', make_timestamp(us - (((us % 3600000000) + 3600000000) % 3600000000))) AS hour_start,
       count(*) AS readings, count(*) FILTER (WHERE temperature < 32.0) AS alarms
FROM w GROUP BY 1, 2
"""

EVENTS_DAILY_SENSOR_MEAN_SQL = r"""
SELECT 'sensor_' || CAST(user_id AS VARCHAR) AS sensor_id, CAST(ts AS DATE) AS day,
       count(*) AS readings, avg(value) AS avg_value
FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL AND value IS NOT NULL
GROUP BY 1, 2
"""

WINDOW_FOLD_SMOOTHED_10S_SQL = """
SELECT sensor_id, timezone('UTC', make_timestamp(ws)) AS window_start, timezone('UTC', make_timestamp(ws + 10000000)) AS window_end,
       len(v) AS readings, list_reduce(v, lambda a, b: (a + b) / 2) AS smoothed_temperature
FROM (SELECT sensor_id, epoch_us(ts) - (epoch_us(ts) % 10000000 + 10000000) % 10000000 AS ws, list(temperature ORDER BY ts, seq) AS v
      FROM (SELECT DISTINCT * FROM sensor_readings)
      WHERE sensor_id IS NOT NULL AND ts IS NOT NULL AND temperature IS NOT NULL AND NOT isnan(temperature)
      GROUP BY ALL)
"""
