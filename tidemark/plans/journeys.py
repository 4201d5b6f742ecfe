"""What users did, from their clicks and browses: sessions and credited clicks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.timecols import micros, to_micros
from tidemark.operators.scan import Running, keyed_scan
from tidemark.sources.tables import read_deliveries

ACTION_FIELDS = ["event_id", "user_id", "ts"]


def user_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct clicks and browses with a user and a time: ``user_id, ts, is_browse, event_id``."""
    known = F.col("user_id").isNotNull() & F.col("ts").isNotNull()
    clicks, browses = (
        read_deliveries(spark, data_dir, table, ACTION_FIELDS, known).select("user_id", "ts", F.lit(browse).alias("is_browse"), "event_id")
        for table, browse in (("click_stream", False), ("browse_stream", True)))
    return clicks.unionByName(browses)


def sessions(actions: DataFrame, key: str, ts: str, order: list[str], gap: str) -> DataFrame:
    """``actions`` with ``session_start``: the time of the first of a run of actions of one
    ``key`` that lie at most ``gap`` apart.  ``ts`` and ``order`` are a total order per key.

    Both steps are prefix scans, so a key with most of the actions is spread over tasks."""
    marked = keyed_scan(actions, [key], [ts, *order], [Running("_before", "prev", ts)], name="session-gaps")
    opens = F.col("_before").isNull() | (micros(ts) - micros("_before") > to_micros(gap))
    marked = marked.withColumn("_opened", F.when(opens, F.col(ts))).drop("_before")
    return keyed_scan(marked, [key], [ts, *order], [Running("session_start", "last", "_opened")], name="sessions").drop("_opened")


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's runs of clicks and browses without a pause of over 30 minutes."""
    actions = sessions(user_actions(spark, data_dir), "user_id", "ts", ["is_browse", "event_id"], "30 minutes")
    return actions.groupBy("user_id", "session_start").agg(
        F.max("ts").alias("session_end"), F.count_if(~F.col("is_browse")).alias("clicks"), F.count_if("is_browse").alias("browses"))


def latest_before(rows: DataFrame, key: str, ts: str, order: list[str], value: str, within: str) -> DataFrame:
    """``rows`` with the latest non-null ``value``, a struct with the time ``ts``, among the
    rows of the same key up to each row, if it is at most ``within`` old.

    Joins each row to the one before it on another table: put both tables into ``rows``,
    and set ``value`` on the rows to be found."""
    scanned = keyed_scan(rows, [key], [ts, *order], [Running("_found", "last", value)], name="latest-before")
    recent = micros(ts) - micros(F.col("_found")[ts]) <= to_micros(within)
    return scanned.withColumn(value, F.when(recent, F.col("_found"))).drop("_found")


def browse_click_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every browse with the user's latest click in the 500 seconds up to it, if any."""
    click = F.when(~F.col("is_browse"), F.struct("event_id", "ts"))
    # At equal times clicks come first, so that they count for the browse.
    credited = latest_before(user_actions(spark, data_dir).withColumn("click", click), "user_id", "ts", ["is_browse", "event_id"],
                             "click", "500 seconds")
    return credited.where("is_browse").select(
        F.col("event_id").alias("browse_event_id"), "user_id", F.col("ts").alias("browse_ts"),
        F.col("click.event_id").alias("click_event_id"), F.col("click.ts").alias("click_ts"))


# --------------------------------------------------------------------------
# The same results stated in SQL (DuckDB) over the raw tables, for tests
# --------------------------------------------------------------------------

USER_SESSIONS_SQL = """
WITH a AS (
  SELECT user_id, ts, 1 AS click, 0 AS browse, event_id FROM (SELECT DISTINCT * FROM click_stream)
  UNION ALL SELECT user_id, ts, 0, 1, event_id FROM (SELECT DISTINCT * FROM browse_stream)),
g AS (SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) > INTERVAL 30 MINUTE, true) AS opens
      FROM a WHERE user_id IS NOT NULL AND ts IS NOT NULL),
s AS (SELECT *, sum(opens::INT) OVER (PARTITION BY user_id ORDER BY ts RANGE UNBOUNDED PRECEDING) AS nth FROM g)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, sum(click)::BIGINT AS clicks, sum(browse)::BIGINT AS browses
FROM s GROUP BY user_id, nth
"""

BROWSE_CLICK_ATTRIBUTION_SQL = """
WITH c AS (SELECT DISTINCT * FROM click_stream WHERE user_id IS NOT NULL AND ts IS NOT NULL),
b AS (SELECT DISTINCT * FROM browse_stream WHERE user_id IS NOT NULL AND ts IS NOT NULL)
SELECT b.event_id AS browse_event_id, b.user_id, b.ts AS browse_ts,
       arg_max(c.event_id, (c.ts, c.event_id)) AS click_event_id, max(c.ts) AS click_ts
FROM b LEFT JOIN c ON c.user_id = b.user_id AND c.ts <= b.ts AND b.ts <= c.ts + INTERVAL 500 SECOND
GROUP BY ALL
"""
