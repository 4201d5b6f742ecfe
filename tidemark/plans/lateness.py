"""Event-time jobs over arrival-ordered feeds: watermarks, late rows, expired
windows, allowed lateness and early (per-second) window results.

Every watermark here is the table form of a stream's: for a row, the largest
event time among rows that arrived strictly earlier (by ``arrival_ts`` and
then the row id), minus the allowed disorder; global over all keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.timecols import floor_to, micros, to_micros
from tidemark.operators.scan import Running, keyed_scan
from tidemark.operators.watermark import (
    is_late, least_watermark, window_expired, with_periodic_watermark, with_watermark,
)
from tidemark.operators.windows import tumble
from tidemark.plans.ingest import KEY_LINES_PARSED_CTE, key_events
from tidemark.session import materialize
from tidemark.sources.tables import read_deliveries

ARRIVAL = ["arrival_ts", "line_id"]


def expired_window_counts(events: DataFrame, size: str) -> DataFrame:
    """Per key and window: the count of rows whose window was still open."""
    kept = tumble(events, "ts", size).where(~window_expired("window_end", "watermark"))
    return kept.groupBy("key", "window_start", "window_end").agg(F.count(F.lit(1)).alias("count"))


def event_window_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """10 s event-time window counts with 5 s of disorder; rows whose window
    had closed when they arrived are dropped."""
    events = with_watermark(key_events(spark, data_dir, "feed_s"), "ts", ARRIVAL, "5 seconds")
    return expired_window_counts(events, "10 seconds")


def periodic_watermark_window_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """As :func:`event_window_count`, under a watermark 10 s behind the largest
    time that is refreshed only every 30 s of arrival time."""
    events = with_periodic_watermark(key_events(spark, data_dir, "feed_s"), "ts", "arrival_ts",
                                     "30 seconds", "10 seconds")
    return expired_window_counts(events, "10 seconds")


def watermark_union_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """The combined watermark each event of the merged feeds sees: the smaller
    of the two feeds' watermarks (1 ms delay), none while either has none."""
    merged = None
    for source in ("feed_s", "feed_ms"):
        ev = key_events(spark, data_dir, source).withColumn("source", F.lit(source))
        merged = ev if merged is None else merged.unionByName(ev)
    tagged = merged.withColumns({
        "_ts_s": F.when(F.col("source") == "feed_s", F.col("ts")),
        "_ts_ms": F.when(F.col("source") == "feed_ms", F.col("ts")),
    })
    scanned = keyed_scan(
        tagged, [], ARRIVAL,
        [Running("_max_s", "max", "_ts_s", inclusive=False), Running("_max_ms", "max", "_ts_ms", inclusive=False)],
        name="union-watermark",
    )
    one_ms = F.lit(to_micros("1 ms"))
    wm_s = F.timestamp_micros(micros("_max_s") - one_ms)
    wm_ms = F.timestamp_micros(micros("_max_ms") - one_ms)
    return scanned.select("line_id", "source", "key", "ts", least_watermark(wm_s, wm_ms).alias("watermark"))


def _late_window_split(spark: SparkSession, data_dir: str) -> DataFrame:
    events = with_watermark(key_events(spark, data_dir, "feed_s"), "ts", ARRIVAL, "1 ms")
    return tumble(events, "ts", "10 seconds").withColumn("_late", window_expired("window_end", "watermark"))


def late_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main output of the late-data split: per key and 10 s window, the rows
    that arrived while the window was open."""
    split = _late_window_split(spark, data_dir).where(~F.col("_late"))
    return split.groupBy("key", "window_start", "window_end").agg(F.count(F.lit(1)).alias("count"))


def late_window_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Side output of the late-data split: rows whose window had closed."""
    split = _late_window_split(spark, data_dir).where(F.col("_late"))
    return split.select("line_id", "key", "ts", "arrival_ts", "window_end", "watermark")


def late_row_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event with its watermark (1 ms delay) and whether it is late
    (``ts < watermark``).  On-time rows are written to a main table and late rows,
    with a notice, to a side table; the result is read from both."""
    events = with_watermark(key_events(spark, data_dir, "feed_s"), "ts", ARRIVAL, "1 ms")
    flagged = events.select("line_id", "key", "ts", "arrival_ts", "watermark",
                            is_late("ts", "watermark").alias("is_late"))
    on_time, late = late_row_outputs(flagged)
    return materialize(on_time, "on-time-rows").unionByName(materialize(late, "late-rows").drop("notice"))


def late_row_outputs(flagged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(on-time rows, late rows with a notice) of :func:`late_row_split`."""
    on_time = flagged.where(~F.col("is_late"))
    late = flagged.where(F.col("is_late")).withColumn(
        "notice", F.format_string("late event: key %s at %s behind watermark %s", "key", "ts", "watermark")
    )
    return on_time, late


def allowed_lateness(events: DataFrame, size: str, delay: str, lateness: str) -> DataFrame:
    """Window counts with allowed lateness: per key and window, one count of
    the on-time rows (if any), then one corrected count per accepted late row
    in arrival order.

    A row is on time without a watermark or while ``window_end - 1 ms >
    watermark``; accepted late while the watermark is less than ``lateness``
    past that; dropped after.  Since the watermark never decreases in arrival
    order, all on-time rows of a window precede its late rows, so the count
    emitted for the k-th accepted late row is ``on_time + k``.
    """
    wm = with_watermark(events, "ts", ARRIVAL, delay)
    win = tumble(wm, "ts", size)
    closed = window_expired("window_end", "watermark")
    dropped = window_expired("window_end", "watermark", lateness)
    win = win.withColumn("_class", F.when(~closed, F.lit(0)).when(~dropped, F.lit(1)).otherwise(F.lit(2)))
    on_time = win.where(F.col("_class") == 0).groupBy("key", "window_start").agg(
        F.count(F.lit(1)).alias("_on_time")
    )
    late = win.where(F.col("_class") == 1).select("key", "window_start", "arrival_ts", "line_id")
    late = keyed_scan(late, ["key", "window_start"], ARRIVAL, [Running("_k", "count")], name="late-rank")
    late = late.join(on_time, ["key", "window_start"], "left").select(
        "key", "window_start",
        (F.col("_k") - F.when(F.col("_on_time").isNull(), F.lit(1)).otherwise(F.lit(0))).cast("int").alias("emission"),
        (F.coalesce(F.col("_on_time"), F.lit(0)) + F.col("_k")).alias("count"),
        F.col("line_id").alias("trigger_line_id"),
    )
    first = on_time.select(
        "key", "window_start", F.lit(0).alias("emission"), F.col("_on_time").alias("count"),
        F.lit(None).cast("bigint").alias("trigger_line_id"),
    )
    out = first.unionByName(late)
    return out.select(
        "key", "window_start", "emission",
        F.when(F.col("emission") == 0, F.lit("first")).otherwise(F.lit("update")).alias("kind"),
        "count", "trigger_line_id",
    )


def allowed_lateness_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """5 s window counts with 5 s disorder and 5 s allowed lateness."""
    return allowed_lateness(key_events(spark, data_dir, "feed_s"), "5 seconds", "5 seconds", "5 seconds")


def early_counts(events: DataFrame, size: str, step: str) -> DataFrame:
    """Per key and window, the count so far at every ``step`` boundary after
    the window's first event, up to and including the window end.

    Each event is counted from the first boundary strictly after it, so one
    aggregation per ``(key, window, boundary)`` plus a short per-window array
    (at most ``size / step`` entries) gives every running count; nothing is
    ever collected per window beyond those entries.
    """
    size_us, step_us = to_micros(size), to_micros(step)
    n_ticks = size_us // step_us
    win = tumble(events, "ts", size)
    offset = micros("ts") - micros("window_start")
    per_tick = win.withColumn("_tick", (F.floor(offset / F.lit(step_us)) + 1).cast("int")).groupBy(
        "key", "window_start", "_tick"
    ).agg(F.count(F.lit(1)).alias("_n"))
    per_window = per_tick.groupBy("key", "window_start").agg(
        F.min("_tick").alias("_first"),
        F.collect_list(F.struct("_tick", "_n")).alias("_counts"),
    )
    ticks = F.sequence(F.col("_first"), F.lit(n_ticks))
    running = F.transform(
        ticks,
        lambda k: F.struct(
            k.alias("k"),
            F.aggregate(F.filter("_counts", lambda c: c["_tick"] <= k), F.lit(0).cast("bigint"),
                        lambda acc, c: acc + c["_n"]).alias("n"),
        ),
    )
    exploded = per_window.select("key", "window_start", F.inline(running))
    return exploded.select(
        "key", "window_start",
        F.timestamp_micros(micros("window_start") + F.col("k") * F.lit(step_us)).alias("tick"),
        F.col("n").alias("count"),
        (F.col("k") == F.lit(n_ticks)).alias("is_final"),
    )


def early_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per key and 10 s window of the milliseconds feed: the count at every
    whole second after the window's first event and the final count."""
    return early_counts(key_events(spark, data_dir, "feed_ms"), "10 seconds", "1 second")


def window_close_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per key and 10 s window of the milliseconds feed, the count emitted once
    at close (1 ms watermark delay; rows of closed windows dropped)."""
    events = with_watermark(key_events(spark, data_dir, "feed_ms"), "ts", ARRIVAL, "1 ms")
    return expired_window_counts(events, "10 seconds").select("key", "window_end", "count")


def _reading_marks(spark: SparkSession, data_dir: str, delay: str) -> DataFrame:
    readings = read_deliveries(spark, data_dir, "sensor_readings", ["seq", "sensor_id", "ts", "arrival_ts"],
                               F.col("ts").isNotNull())
    return with_watermark(readings, "ts", ["arrival_ts", "seq"], delay)


def readings_watermark_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading with the watermark it saw (5 s disorder) and whether it was late."""
    marked = _reading_marks(spark, data_dir, "5 seconds")
    return marked.select("seq", "sensor_id", "ts", "arrival_ts", "watermark",
                         is_late("ts", "watermark").alias("is_late"))


def readings_lateness_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour of event time: readings, those behind a one-minute watermark,
    and those that arrived after their hour had closed."""
    marked = _reading_marks(spark, data_dir, "1 minute").withColumn("hour_start", floor_to("ts", "1 hour"))
    hour_end = F.timestamp_micros(micros("hour_start") + F.lit(to_micros("1 hour")))
    return marked.groupBy("hour_start").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(is_late("ts", "watermark")).alias("late_readings"),
        F.count_if(window_expired(hour_end, "watermark")).alias("expired_readings"),
    )


# --------------------------------------------------------------------------
# The same results stated in SQL (DuckDB) over the raw tables, for tests
# --------------------------------------------------------------------------

# Events of the seconds feed (ev_s) and of the milliseconds feed (ev_ms), with
# the event time in epoch microseconds.
_EVENTS_CTE = KEY_LINES_PARSED_CTE + r""",
ev_s AS (SELECT line_id, key, ts_us, timezone('UTC', make_timestamp(ts_us)) AS ts, arrival_ts
         FROM parsed WHERE source = 'feed_s' AND reason IS NULL),
ev_ms AS (SELECT line_id, key, ts_us, timezone('UTC', make_timestamp(ts_us)) AS ts, arrival_ts
          FROM parsed WHERE source = 'feed_ms' AND reason IS NULL)
"""


def _window_count_sql(events: str, delay_us: int, size_us: int, select: str) -> str:
    return _EVENTS_CTE + f""",
wm AS (SELECT *, max(ts_us) OVER (ORDER BY arrival_ts, line_id
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - {delay_us} AS wm_us
       FROM {events}),
win AS (SELECT *, ts_us - (((ts_us % {size_us}) + {size_us}) % {size_us}) AS ws FROM wm),
kept AS (SELECT * FROM win WHERE wm_us IS NULL OR ws + {size_us} - 1000 > wm_us)
{select}
"""


EVENT_WINDOW_COUNT_SQL = _window_count_sql("ev_s", 5_000_000, 10_000_000, """
SELECT key, timezone('UTC', make_timestamp(ws)) AS window_start,
       timezone('UTC', make_timestamp(ws + 10000000)) AS window_end, count(*) AS count
FROM kept GROUP BY key, ws""")

LATE_WINDOW_COUNTS_SQL = _window_count_sql("ev_s", 1_000, 10_000_000, """
SELECT key, timezone('UTC', make_timestamp(ws)) AS window_start,
       timezone('UTC', make_timestamp(ws + 10000000)) AS window_end, count(*) AS count
FROM kept GROUP BY key, ws""")

WINDOW_CLOSE_COUNT_SQL = _window_count_sql("ev_ms", 1_000, 10_000_000, """
SELECT key, timezone('UTC', make_timestamp(ws + 10000000)) AS window_end, count(*) AS count
FROM kept GROUP BY key, ws""")

LATE_WINDOW_ROWS_SQL = _window_count_sql("ev_s", 1_000, 10_000_000, """
SELECT line_id, key, ts, arrival_ts, timezone('UTC', make_timestamp(ws + 10000000)) AS window_end,
       timezone('UTC', make_timestamp(wm_us)) AS watermark
FROM win WHERE wm_us IS NOT NULL AND ws + 10000000 - 1000 <= wm_us""")

LATE_ROW_SPLIT_SQL = _EVENTS_CTE + r""",
wm AS (SELECT *, max(ts_us) OVER (ORDER BY arrival_ts, line_id
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1000 AS wm_us
       FROM ev_s)
SELECT line_id, key, ts, arrival_ts, timezone('UTC', make_timestamp(wm_us)) AS watermark,
       coalesce(ts_us < wm_us, false) AS is_late
FROM wm
"""

PERIODIC_WATERMARK_WINDOW_COUNT_SQL = _EVENTS_CTE + r""",
b AS (SELECT *, epoch_us(arrival_ts) - (((epoch_us(arrival_ts) % 30000000) + 30000000) % 30000000) AS bucket
      FROM ev_s),
bm AS (SELECT bucket, max(ts_us) AS mx FROM b GROUP BY bucket),
bw AS (SELECT bucket, max(mx) OVER (ORDER BY bucket ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                      - 10000000 AS wm_us FROM bm),
win AS (SELECT b.*, bw.wm_us, ts_us - (((ts_us % 10000000) + 10000000) % 10000000) AS ws
        FROM b JOIN bw USING (bucket)),
kept AS (SELECT * FROM win WHERE wm_us IS NULL OR ws + 10000000 - 1000 > wm_us)
SELECT key, timezone('UTC', make_timestamp(ws)) AS window_start,
       timezone('UTC', make_timestamp(ws + 10000000)) AS window_end, count(*) AS count
FROM kept GROUP BY key, ws
"""

WATERMARK_UNION_TRACE_SQL = _EVENTS_CTE + r""",
u AS (SELECT 'feed_s' AS source, * FROM ev_s UNION ALL SELECT 'feed_ms' AS source, * FROM ev_ms),
m AS (SELECT *,
        max(CASE WHEN source = 'feed_s' THEN ts_us END) OVER (ORDER BY arrival_ts, line_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1000 AS wm_s,
        max(CASE WHEN source = 'feed_ms' THEN ts_us END) OVER (ORDER BY arrival_ts, line_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1000 AS wm_ms
      FROM u)
SELECT line_id, source, key, ts,
       CASE WHEN wm_s IS NULL OR wm_ms IS NULL THEN NULL
            ELSE timezone('UTC', make_timestamp(least(wm_s, wm_ms))) END AS watermark
FROM m
"""

ALLOWED_LATENESS_UPDATES_SQL = _EVENTS_CTE + r""",
wm AS (SELECT *, max(ts_us) OVER (ORDER BY arrival_ts, line_id
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 5000000 AS wm_us
       FROM ev_s),
c AS (SELECT *, ts_us - (((ts_us % 5000000) + 5000000) % 5000000) AS ws,
             CASE WHEN wm_us IS NULL
                    OR ts_us - (((ts_us % 5000000) + 5000000) % 5000000) + 5000000 - 1000 > wm_us THEN 0
                  WHEN ts_us - (((ts_us % 5000000) + 5000000) % 5000000) + 5000000 - 1000 + 5000000 > wm_us THEN 1
                  ELSE 2 END AS cls
      FROM wm),
ontime AS (SELECT key, ws, count(*) AS n FROM c WHERE cls = 0 GROUP BY key, ws),
late AS (SELECT key, ws, line_id,
                row_number() OVER (PARTITION BY key, ws ORDER BY arrival_ts, line_id) AS k
         FROM c WHERE cls = 1)
SELECT key, timezone('UTC', make_timestamp(ws)) AS window_start, 0 AS emission, 'first' AS kind,
       n AS count, CAST(NULL AS BIGINT) AS trigger_line_id
FROM ontime
UNION ALL
SELECT l.key, timezone('UTC', make_timestamp(l.ws)) AS window_start,
       CAST(CASE WHEN o.n IS NULL THEN l.k - 1 ELSE l.k END AS INTEGER) AS emission,
       CASE WHEN o.n IS NULL AND l.k = 1 THEN 'first' ELSE 'update' END AS kind,
       coalesce(o.n, 0) + l.k AS count, l.line_id AS trigger_line_id
FROM late l LEFT JOIN ontime o ON l.key = o.key AND l.ws = o.ws
"""

EARLY_WINDOW_COUNTS_SQL = _EVENTS_CTE + r""",
w AS (SELECT *, ts_us - (((ts_us % 10000000) + 10000000) % 10000000) AS ws FROM ev_ms),
first_ev AS (SELECT key, ws, min(ts_us) AS m FROM w GROUP BY key, ws),
ticks AS (SELECT key, ws, unnest(generate_series(CAST(floor((m - ws) / 1000000) AS BIGINT) + 1, 10)) AS k
          FROM first_ev)
SELECT t.key, timezone('UTC', make_timestamp(t.ws)) AS window_start,
       timezone('UTC', make_timestamp(t.ws + t.k * 1000000)) AS tick,
       count(*) AS count, t.k = 10 AS is_final
FROM ticks t JOIN w ON w.key = t.key AND w.ws = t.ws AND w.ts_us < t.ws + t.k * 1000000
GROUP BY t.key, t.ws, t.k
"""

_READING_MARKS_CTE = r"""
WITH r AS (SELECT seq, sensor_id, ts, arrival_ts, epoch_us(ts) AS us
           FROM (SELECT DISTINCT * FROM sensor_readings) WHERE ts IS NOT NULL)
"""

READINGS_WATERMARK_TRACE_SQL = _READING_MARKS_CTE + r""",
m AS (SELECT *, max(us) OVER (ORDER BY arrival_ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                - 5000000 AS wm_us FROM r)
SELECT seq, sensor_id, ts, arrival_ts, timezone('UTC', make_timestamp(wm_us)) AS watermark,
       coalesce(us < wm_us, false) AS is_late
FROM m
"""

READINGS_LATENESS_AUDIT_SQL = _READING_MARKS_CTE + r""",
m AS (SELECT *, max(us) OVER (ORDER BY arrival_ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                - 60000000 AS wm_us,
             us - (((us % 3600000000) + 3600000000) % 3600000000) AS h FROM r)
SELECT timezone('UTC', make_timestamp(h)) AS hour_start, count(*) AS readings,
       count(*) FILTER (WHERE us < wm_us) AS late_readings,
       count(*) FILTER (WHERE h + 3600000000 - 1000 <= wm_us) AS expired_readings
FROM m GROUP BY h
"""


# --------------------------------------------------------------------------
# Choosing a watermark delay
# --------------------------------------------------------------------------

# Candidate disorder bounds reported by the delay profile.
DELAY_BOUNDS = {"over_5s": "5 seconds", "over_1min": "1 minute", "over_30min": "30 minutes"}


def readings_arrival_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC hour of arrival: how late readings arrive after their event
    time, to choose a watermark delay.

    Reports the readings, the approximate median and 99th-percentile delay
    (``percentile_approx``, a mergeable sketch, so one hour's readings are
    never gathered in one place), the largest delay, and how many readings a
    watermark of 5 s, 1 min or 30 min would have called late.
    """
    readings = read_deliveries(spark, data_dir, "sensor_readings", ["seq", "ts", "arrival_ts"],
                               F.col("ts").isNotNull())
    delay_ms = (micros("arrival_ts") - micros("ts")) / F.lit(1000.0)
    staged = readings.select(floor_to("arrival_ts", "1 hour").alias("hour_start"), delay_ms.alias("delay_ms"))
    counts = [
        F.count_if(F.col("delay_ms") > F.lit(to_micros(bound) / 1000.0)).alias(name)
        for name, bound in DELAY_BOUNDS.items()
    ]
    return staged.groupBy("hour_start").agg(
        F.count(F.lit(1)).alias("readings"),
        F.percentile_approx("delay_ms", 0.5).alias("p50_delay_ms"),
        F.percentile_approx("delay_ms", 0.99).alias("p99_delay_ms"),
        F.max("delay_ms").alias("max_delay_ms"),
        *counts,
    )
