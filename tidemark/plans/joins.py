"""Click/browse joins and switch-gated readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.gate import gate_intervals, gate_passes
from tidemark.operators.joins import interval_join, interval_semi_join, window_join
from tidemark.plans.ingest import usable_commands
from tidemark.plans.windows import keyed_readings
from tidemark.sources.tables import read_deliveries

# The interval-join range: browses from 600 s before to 500 s after a click.
BROWSE_BEFORE = "-600 seconds"
BROWSE_AFTER = "500 seconds"


def _actions(spark: SparkSession, data_dir: str, table: str, prefix: str) -> DataFrame:
    rows = read_deliveries(spark, data_dir, table, ["event_id", "user_id", "ts"],
                           F.col("user_id").isNotNull() & F.col("ts").isNotNull())
    return rows.select(
        F.col("event_id").alias(f"{prefix}_event_id"),
        F.col("user_id").alias(f"{prefix}_user_id"),
        F.col("ts").alias(f"{prefix}_ts"),
    )


def clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    return _actions(spark, data_dir, "click_stream", "click")


def browses(spark: SparkSession, data_dir: str) -> DataFrame:
    return _actions(spark, data_dir, "browse_stream", "browse")


def click_browse_pairs(click_df: DataFrame, browse_df: DataFrame) -> DataFrame:
    pairs = interval_join(click_df, browse_df, "click_user_id", "browse_user_id", "click_ts", "browse_ts",
                          BROWSE_BEFORE, BROWSE_AFTER)
    return pairs.select(
        "click_event_id", "browse_event_id", F.col("click_user_id").alias("user_id"), "click_ts", "browse_ts"
    )


def interval_join_click_browse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each click paired with the same user's browses from 600 s before to 500 s after."""
    return click_browse_pairs(clicks(spark, data_dir), browses(spark, data_dir))


def window_join_click_browse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every click and browse of the same user in the same 10 s window."""
    pairs = window_join(clicks(spark, data_dir), browses(spark, data_dir), "click_user_id", "browse_user_id",
                        "click_ts", "browse_ts", "10 seconds")
    return pairs.select(
        "click_event_id", "browse_event_id", F.col("click_user_id").alias("user_id"),
        "window_start", "click_ts", "browse_ts",
    )


def click_browse_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: clicks, and clicks with at least one browse in the interval range."""
    click_df = clicks(spark, data_dir)
    matched = interval_semi_join(click_df, browses(spark, data_dir), "click_event_id", "click_user_id",
                                 "browse_user_id", "click_ts", "browse_ts", BROWSE_BEFORE, BROWSE_AFTER)
    total = click_df.groupBy(F.col("click_user_id").alias("user_id")).agg(F.count(F.lit(1)).alias("clicks"))
    hits = matched.groupBy(F.col("click_user_id").alias("user_id")).agg(
        F.count(F.lit(1)).alias("matched_clicks")
    )
    return total.join(hits, "user_id", "left").select(
        "user_id", "clicks", F.coalesce(F.col("matched_clicks"), F.lit(0)).cast("bigint").alias("matched_clicks")
    )


def gated(spark: SparkSession, data_dir: str) -> DataFrame:
    readings = keyed_readings(spark, data_dir).select("seq", "sensor_id", "ts", "temperature")
    return gate_passes(
        readings, usable_commands(spark, data_dir),
        key="sensor_id", data_id="seq", data_ts="ts",
        cmd_id="cmd_id", cmd_ts="ts", cmd_close_ts="close_ts",
    )


def switch_gated_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings that pass while a switch command holds their sensor's gate open."""
    return gated(spark, data_dir).where(F.col("passed")).drop("passed")


def switch_gate_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor, the maximal spans during which its gate is open."""
    return gate_intervals(usable_commands(spark, data_dir), key="sensor_id", cmd_id="cmd_id",
                          cmd_ts="ts", cmd_close_ts="close_ts")


def sensor_gate_pass_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor: its readings and how many of them passed the gate."""
    return gated(spark, data_dir).groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("readings"), F.count_if("passed").alias("passed")
    )


# --------------------------------------------------------------------------
# The same results stated in SQL (DuckDB) over the raw tables, for tests
# --------------------------------------------------------------------------

_ACTIONS_CTE = r"""
WITH c AS (SELECT DISTINCT event_id, user_id, ts FROM click_stream WHERE user_id IS NOT NULL AND ts IS NOT NULL),
b AS (SELECT DISTINCT event_id, user_id, ts FROM browse_stream WHERE user_id IS NOT NULL AND ts IS NOT NULL)
"""

INTERVAL_JOIN_CLICK_BROWSE_SQL = _ACTIONS_CTE + r"""
SELECT c.event_id AS click_event_id, b.event_id AS browse_event_id, c.user_id, c.ts AS click_ts, b.ts AS browse_ts
FROM c JOIN b ON c.user_id = b.user_id
 AND epoch_us(b.ts) BETWEEN epoch_us(c.ts) - 600000000 AND epoch_us(c.ts) + 500000000
"""

WINDOW_JOIN_CLICK_BROWSE_SQL = _ACTIONS_CTE + r"""
SELECT c.event_id AS click_event_id, b.event_id AS browse_event_id, c.user_id,
       timezone('UTC', make_timestamp(epoch_us(c.ts) - (((epoch_us(c.ts) % 10000000) + 10000000) % 10000000)))
         AS window_start,
       c.ts AS click_ts, b.ts AS browse_ts
FROM c JOIN b ON c.user_id = b.user_id
 AND epoch_us(c.ts) - (((epoch_us(c.ts) % 10000000) + 10000000) % 10000000)
   = epoch_us(b.ts) - (((epoch_us(b.ts) % 10000000) + 10000000) % 10000000)
"""

CLICK_BROWSE_CONVERSION_SQL = _ACTIONS_CTE + r"""
SELECT c.user_id, count(*) AS clicks,
       count(*) FILTER (WHERE EXISTS (
         SELECT 1 FROM b WHERE b.user_id = c.user_id
           AND epoch_us(b.ts) BETWEEN epoch_us(c.ts) - 600000000 AND epoch_us(c.ts) + 500000000)) AS matched_clicks
FROM c GROUP BY c.user_id
"""

# Opens (0), readings (1) and shuts (2) of each sensor's gate in event order;
# a reading passes when the latest open-or-shut event before it is an open.
_GATE_EVENTS_CTE = r"""
WITH cmd AS (
  SELECT DISTINCT cmd_id, sensor_id, epoch_us(ts) AS us, duration_ms FROM switch_commands
  WHERE sensor_id IS NOT NULL AND ts IS NOT NULL AND duration_ms IS NOT NULL AND duration_ms > 0
),
rd AS (
  SELECT DISTINCT seq, sensor_id, ts, temperature FROM sensor_readings
  WHERE sensor_id IS NOT NULL AND ts IS NOT NULL
),
ev AS (
  SELECT sensor_id, us AS t, 0 AS prio, cmd_id AS id, true AS state FROM cmd
  UNION ALL
  SELECT sensor_id, us + duration_ms * 1000 AS t, 2 AS prio, cmd_id AS id, false AS state FROM cmd
  UNION ALL
  SELECT sensor_id, epoch_us(ts) AS t, 1 AS prio, seq AS id, NULL AS state FROM rd
),
g AS (
  SELECT *, last_value(state IGNORE NULLS) OVER (PARTITION BY sensor_id ORDER BY t, prio, id
                                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS open
  FROM ev
),
passed AS (
  SELECT rd.*, coalesce(g.open, false) AS passed
  FROM rd JOIN g ON g.prio = 1 AND g.id = rd.seq AND g.sensor_id = rd.sensor_id
)
"""

SWITCH_GATED_READINGS_SQL = _GATE_EVENTS_CTE + r"""
SELECT seq, sensor_id, ts, temperature FROM passed WHERE passed
"""

SENSOR_GATE_PASS_RATE_SQL = _GATE_EVENTS_CTE + r"""
SELECT sensor_id, count(*) AS readings, count(*) FILTER (WHERE passed) AS passed
FROM passed GROUP BY sensor_id
"""

SWITCH_GATE_INTERVALS_SQL = r"""
WITH cmd AS (
  SELECT DISTINCT cmd_id, sensor_id, epoch_us(ts) AS us, duration_ms FROM switch_commands
  WHERE sensor_id IS NOT NULL AND ts IS NOT NULL AND duration_ms IS NOT NULL AND duration_ms > 0
),
ev AS (
  SELECT sensor_id, us AS t, 0 AS prio, cmd_id AS id, true AS state FROM cmd
  UNION ALL
  SELECT sensor_id, us + duration_ms * 1000 AS t, 2 AS prio, cmd_id AS id, false AS state FROM cmd
),
p AS (
  SELECT *, coalesce(lag(state) OVER (PARTITION BY sensor_id ORDER BY t, prio, id), false) AS was_open FROM ev
),
edges AS (
  SELECT *, row_number() OVER (PARTITION BY sensor_id, state ORDER BY t, prio, id) AS k
  FROM p WHERE state <> was_open
)
SELECT o.sensor_id, timezone('UTC', make_timestamp(o.t)) AS open_ts, timezone('UTC', make_timestamp(s.t)) AS close_ts
FROM edges o JOIN edges s ON o.sensor_id = s.sensor_id AND o.k = s.k AND o.state AND NOT s.state
"""
