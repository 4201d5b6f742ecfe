"""Timer jobs: follow-ups, rising-temperature alerts and periodic counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.timecols import utc_date
from tidemark.operators.timers import followups, periodic_counts, rising_alerts
from tidemark.plans.ingest import KEY_LINES_PARSED_CTE, key_events
from tidemark.plans.windows import keyed_readings, valid_readings


def event_time_followup(spark: SparkSession, data_dir: str) -> DataFrame:
    """A follow-up 10 s after each event's time; same key and time merge.

    Follow-ups merge anyway, so repeated lines need no separate removal.
    """
    return followups(key_events(spark, data_dir, "feed_s", distinct=False), "key", "ts", "10 seconds")


def arrival_time_followup(spark: SparkSession, data_dir: str) -> DataFrame:
    """A follow-up 10 s after each event arrived, whatever time it carries.

    Follow-ups merge anyway, so repeated lines need no separate removal.
    """
    return followups(key_events(spark, data_dir, "feed_s", distinct=False), "key", "arrival_ts", "10 seconds")


def temperature_alerts(readings: DataFrame, hold: str = "1 second") -> DataFrame:
    """Rising-temperature alerts of valid, de-duplicated readings."""
    return rising_alerts(readings, "sensor_id", "ts", "seq", "temperature", hold)


def rising_temperature_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert when a sensor's temperature rises and does not fall for one second."""
    return temperature_alerts(valid_readings(spark, data_dir))


def daily_alert_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rising-temperature alerts per sensor and UTC day."""
    alerts = rising_temperature_alerts(spark, data_dir)
    return alerts.groupBy("sensor_id", utc_date("alert_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("alerts")
    )


def periodic_cumulative_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor, every reading arms a 5 s timer when none is pending; a
    firing reports the sensor's readings so far."""
    readings = keyed_readings(spark, data_dir)
    return periodic_counts(readings, "sensor_id", "ts", "seq", "5 seconds")


# --------------------------------------------------------------------------
# The same results stated in SQL (DuckDB) over the raw tables, for tests
# --------------------------------------------------------------------------

EVENT_TIME_FOLLOWUP_SQL = KEY_LINES_PARSED_CTE + r"""
SELECT DISTINCT key, timezone('UTC', make_timestamp(ts_us + 10000000)) AS fire_ts
FROM parsed WHERE source = 'feed_s' AND reason IS NULL
"""

ARRIVAL_TIME_FOLLOWUP_SQL = KEY_LINES_PARSED_CTE + r"""
SELECT DISTINCT key, timezone('UTC', make_timestamp(epoch_us(arrival_ts) + 10000000)) AS fire_ts
FROM parsed WHERE source = 'feed_s' AND reason IS NULL
"""

# Periodic counts as a recursive walk over each sensor's readings: the next
# timer is armed by the first reading after the previous one fired.
PERIODIC_CUMULATIVE_COUNT_SQL = r"""
WITH RECURSIVE r AS (
  SELECT sensor_id, epoch_us(ts) AS us,
         row_number() OVER (PARTITION BY sensor_id ORDER BY ts, seq) AS i
  FROM (SELECT DISTINCT * FROM sensor_readings) WHERE sensor_id IS NOT NULL AND ts IS NOT NULL
),
fire AS (
  SELECT sensor_id, min(us) + 5000000 AS t FROM r GROUP BY sensor_id
  UNION ALL
  SELECT f.sensor_id, (SELECT min(us) FROM r WHERE r.sensor_id = f.sensor_id AND r.us > f.t) + 5000000
  FROM fire f
  WHERE EXISTS (SELECT 1 FROM r WHERE r.sensor_id = f.sensor_id AND r.us > f.t)
)
SELECT f.sensor_id, timezone('UTC', make_timestamp(f.t)) AS fire_ts,
       (SELECT count(*) FROM r WHERE r.sensor_id = f.sensor_id AND r.us <= f.t) AS readings
FROM fire f
"""
