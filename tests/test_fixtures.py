"""Small hand-made cases with results worked out by hand.

All rows are made up for these tests.  Times are seconds or milliseconds
after 2024-01-01 UTC unless a case needs the epoch itself.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidemark.functions.text import SPACE, split_tokens
from tidemark.operators.gate import gate_intervals, gate_passes
from tidemark.operators.joins import interval_join, window_join
from tidemark.operators.routing import co_flat_map, co_map, repeat_rows
from tidemark.operators.scan import Running, keyed_scan
from tidemark.operators.timers import followups, periodic_counts, rising_alerts
from tidemark.operators.watermark import (
    is_late, least_watermark, window_expired, with_periodic_watermark, with_watermark,
)
from tidemark.operators.windows import tumble
from tidemark.plans.ingest import parse_key_lines
from tidemark.plans.lateness import allowed_lateness, early_counts, expired_window_counts

BASE = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
BASE_MS = int(BASE.timestamp() * 1000)


def at_ms(ms: int) -> dt.datetime:
    return BASE + dt.timedelta(milliseconds=ms)


def ms_of(ts) -> int:
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=dt.timezone.utc)
    return int(round(ts.timestamp() * 1000)) - BASE_MS


def arrivals(spark, seconds, key="k"):
    """Events in arrival order: one row per second value, arrival order = list order."""
    rows = [(i, key, at_ms(s * 1000), at_ms(100_000 + i * 1000)) for i, s in enumerate(seconds)]
    return spark.createDataFrame(rows, "line_id long, key string, ts timestamp, arrival_ts timestamp")


def test_running_word_count(spark):
    lines = ["red boat", "red kite red", "far kite", "boat"]
    df = spark.createDataFrame([(i, at_ms(i), l) for i, l in enumerate(lines)],
                               "line_id long, arrival_ts timestamp, line string")
    words = df.select("line_id", "arrival_ts", F.posexplode(split_tokens(F.col("line"), SPACE)).alias("pos", "word"))
    out = keyed_scan(words, ["word"], ["arrival_ts", "line_id", "pos"], [Running("n", "count")])
    got = [(r.word, r.n) for r in out.orderBy("line_id", "pos").collect()]
    assert got == [("red", 1), ("boat", 1), ("red", 2), ("kite", 1), ("red", 3), ("far", 1), ("kite", 2), ("boat", 2)]


def test_split_tokens_follows_split_rules(spark):
    df = spark.createDataFrame([(0, " a  b "), (1, ""), (2, "  "), (3, None)], "i int, line string")
    got = {r.i: r.t for r in df.select("i", split_tokens(F.col("line"), SPACE).alias("t")).collect()}
    assert got == {0: ["", "a", "", "b"], 1: [""], 2: [], 3: None}


def test_flat_map_repeat(spark):
    df = spark.createDataFrame([("oak",), ("elm",), ("ash",), ("elm",)], "tree string")
    out = repeat_rows(df, "tree", {"oak": 1, "elm": 3})
    assert sorted((r.tree, r.copy) for r in out.collect()) == [("elm", n) for n in (1, 1, 2, 2, 3, 3)] + [("oak", 1)]


def test_co_map_and_co_flat_map(spark):
    w = spark.createDataFrame([("mira", 61), ("otto", 88), ("mira", 62)], "name string, value int")
    a = spark.createDataFrame([("mira", 34)], "name string, value int")
    lw = [F.lit("weight").alias("side"), "name"]
    la = [F.lit("age").alias("side"), "name"]
    assert co_map(w, lw, a, la).count() == 4
    assert co_flat_map(w, lw, 2, a, la, 3).count() == 9


def _clicks_browses(spark, browse_seconds):
    clicks = spark.createDataFrame([(1, "u1", at_ms(3600_000))], "c_id long, c_user string, c_ts timestamp")
    browses = spark.createDataFrame([(i, "u1", at_ms(s * 1000)) for i, s in enumerate(browse_seconds)],
                                    "b_id long, b_user string, b_ts timestamp")
    return clicks, browses


@pytest.mark.parametrize("browse_s,expected", [
    ([2999, 3001, 3600, 4099, 4101], [3001, 3600, 4099]),
    ([10, 3000, 4100, 9000], [3000, 4100]),
])
def test_interval_join_bounds_inclusive(spark, browse_s, expected):
    clicks, browses = _clicks_browses(spark, browse_s)
    out = interval_join(clicks, browses, "c_user", "b_user", "c_ts", "b_ts", "-600 seconds", "500 seconds")
    assert sorted(ms_of(r.b_ts) // 1000 for r in out.collect()) == expected


def test_window_join_pairs_per_window(spark):
    rows = [("p", 5, 0), ("p", 6, 9), ("q", 7, 9), ("p", 8, 10)]
    left = spark.createDataFrame([(k, v, at_ms(s * 1000)) for k, v, s in rows], "lk string, lv int, lts timestamp")
    right = spark.createDataFrame([(k, v * 10, at_ms(s * 1000)) for k, v, s in rows],
                                  "rk string, rv int, rts timestamp")
    out = window_join(left, right, "lk", "rk", "lts", "rts", "10 seconds")
    got = sorted((r.lk, r.lv, r.rv) for r in out.collect())
    assert got == [("p", 5, 50), ("p", 5, 60), ("p", 6, 50), ("p", 6, 60), ("p", 8, 80), ("q", 7, 70)]


LATE_SECONDS = [1, 2, 15, 3, 11, 25]


def _window_counts(df):
    return sorted((ms_of(r.window_start) // 1000, r["count"]) for r in df.collect())


def test_bounded_watermark_drops_rows_of_closed_windows(spark):
    events = with_watermark(arrivals(spark, LATE_SECONDS), "ts", ["arrival_ts", "line_id"], "5 seconds")
    assert _window_counts(expired_window_counts(events, "10 seconds")) == [(0, 2), (10, 2), (20, 1)]


def test_periodic_watermark_one_row_per_refresh(spark):
    events = with_periodic_watermark(arrivals(spark, LATE_SECONDS), "ts", "arrival_ts", "1 second", "10 seconds")
    assert _window_counts(expired_window_counts(events, "10 seconds")) == [(0, 3), (10, 2), (20, 1)]


def test_late_window_split_and_late_rows(spark):
    events = with_watermark(arrivals(spark, LATE_SECONDS), "ts", ["arrival_ts", "line_id"], "1 ms")
    win = tumble(events, "ts", "10 seconds").withColumn("late", window_expired("window_end", "watermark"))
    assert sorted(ms_of(r.ts) // 1000 for r in win.where("late").collect()) == [3]
    assert _window_counts(expired_window_counts(events, "10 seconds")) == [(0, 2), (10, 2), (20, 1)]
    late_rows = events.where(is_late("ts", "watermark"))
    assert sorted(ms_of(r.ts) // 1000 for r in late_rows.collect()) == [3, 11]


def test_union_watermark_is_the_smaller_one(spark):
    seq = [("L", 10), ("R", 5), ("L", 20), ("R", 25), ("L", 30)]
    df = spark.createDataFrame(
        [(i, side, at_ms(s * 1000), at_ms(100_000 + i)) for i, (side, s) in enumerate(seq)],
        "line_id long, side string, ts timestamp, arrival_ts timestamp",
    ).withColumns({"l_ts": F.when(F.col("side") == "L", F.col("ts")),
                   "r_ts": F.when(F.col("side") == "R", F.col("ts"))})
    out = keyed_scan(df, [], ["arrival_ts", "line_id"],
                     [Running("lm", "max", "l_ts", inclusive=False), Running("rm", "max", "r_ts", inclusive=False)])
    wm = least_watermark(F.timestamp_micros(F.unix_micros("lm") - 1000), F.timestamp_micros(F.unix_micros("rm") - 1000))
    got = [r.wm for r in out.select("line_id", wm.alias("wm")).orderBy("line_id").collect()]
    assert [None if w is None else ms_of(w) for w in got] == [None, None, 4999, 4999, 19999]


def test_allowed_lateness_emissions(spark):
    events = arrivals(spark, [1, 2, 10, 3, 15, 4, 7])
    out = allowed_lateness(events, "5 seconds", "5 seconds", "5 seconds")
    got = sorted((ms_of(r.window_start) // 1000, r.emission, r.kind, r["count"]) for r in out.collect())
    assert got == [(0, 0, "first", 2), (0, 1, "update", 3), (5, 0, "first", 1), (10, 0, "first", 1),
                   (15, 0, "first", 1)]


def test_early_counts_per_second(spark):
    rows = [(i, "k", at_ms(ms), at_ms(100_000 + i)) for i, ms in enumerate([1000, 2500, 2600, 12000])]
    events = spark.createDataFrame(rows, "line_id long, key string, ts timestamp, arrival_ts timestamp")
    out = early_counts(events, "10 seconds", "1 second").collect()
    assert len(out) == 17
    got = {ms_of(r.tick): (r["count"], r.is_final) for r in out}
    assert got[2000] == (1, False) and got[3000] == (3, False) and got[10000] == (3, True)
    assert got[13000] == (1, False) and got[20000] == (1, True)


def test_key_line_parsing(spark):
    lines = spark.createDataFrame(
        [(0, "feed_s", at_ms(0), "a 1"), (1, "feed_s", at_ms(1), "a 2 extra"),
         (2, "feed_s", at_ms(2), "a"), (3, "feed_s", at_ms(3), "a x"),
         (4, "feed_s", at_ms(4), "a  5"), (5, "feed_s", at_ms(5), "a\t6"),
         (6, "feed_s", at_ms(6), "a 99999999999999999999"), (7, "feed_s", at_ms(7), "a 7 "),
         (8, "feed_s", at_ms(8), "a 1.5"), (9, "feed_s", at_ms(9), "a -5")],
        "line_id long, source string, arrival_ts timestamp, line string",
    )
    events, rejects = parse_key_lines(lines, "seconds")
    got = sorted((r.line_id, r.key, int(r.ts.replace(tzinfo=dt.timezone.utc).timestamp())) for r in events.collect())
    assert got == [(0, "a", 1), (1, "a", 2), (7, "a", 7), (9, "a", -5)]
    reasons = {r.line_id: r.reason for r in rejects.collect()}
    assert reasons == {2: "missing_time", 3: "bad_time", 4: "bad_time", 5: "missing_time",
                       6: "bad_time", 8: "bad_time"}


def test_followups_merge(spark):
    df = arrivals(spark, [1, 1, 11, 12])
    got = sorted(ms_of(r.fire_ts) // 1000 for r in followups(df, "key", "ts", "10 seconds").collect())
    assert got == [11, 21, 22]


RISE = [(0, 10.0), (300, 11.0), (600, 11.0), (900, 12.0), (1500, 13.0), (1800, 9.0), (2100, 0.0),
        (2400, 5.0), (2700, 6.0)]


@pytest.mark.parametrize("zero_resets,expected", [(True, [1300, 3700]), (False, [1300, 3400])])
def test_rising_alerts(spark, zero_resets, expected):
    df = spark.createDataFrame([(i, "s", at_ms(ms), v) for i, (ms, v) in enumerate(RISE)],
                               "seq long, sensor_id string, ts timestamp, temperature double")
    out = rising_alerts(df, "sensor_id", "ts", "seq", "temperature", "1 second", zero_resets=zero_resets)
    assert sorted(ms_of(r.alert_ts) for r in out.collect()) == expected


def test_periodic_counts(spark):
    df = spark.createDataFrame([(i, "s", at_ms(ms)) for i, ms in enumerate([1000, 2000, 6000, 7000])],
                               "seq long, sensor_id string, ts timestamp")
    out = periodic_counts(df, "sensor_id", "ts", "seq", "5 seconds")
    assert sorted((ms_of(r.fire_ts), r.readings) for r in out.collect()) == [(6000, 3), (12000, 4)]


def _gate_inputs(spark):
    cmds = spark.createDataFrame(
        [(1, "s2", at_ms(1000), at_ms(11000)), (2, "s2", at_ms(5000), at_ms(15000)),
         (3, "s3", at_ms(1000), at_ms(6000))],
        "cmd_id long, sensor_id string, ts timestamp, close_ts timestamp",
    )
    reads = spark.createDataFrame(
        [(i, k, at_ms(ms)) for i, (k, ms) in enumerate(
            [("s1", 2000), ("s2", 500), ("s2", 2000), ("s2", 11000), ("s2", 12000), ("s3", 4000), ("s3", 7000)])],
        "seq long, sensor_id string, ts timestamp",
    )
    return cmds, reads


def test_gate_passes(spark):
    cmds, reads = _gate_inputs(spark)
    out = gate_passes(reads, cmds, key="sensor_id", data_id="seq", data_ts="ts",
                      cmd_id="cmd_id", cmd_ts="ts", cmd_close_ts="close_ts")
    got = sorted((r.sensor_id, ms_of(r.ts)) for r in out.where("passed").collect())
    assert got == [("s2", 2000), ("s2", 11000), ("s3", 4000)]
    assert out.count() == 7


def test_gate_intervals(spark):
    cmds, _ = _gate_inputs(spark)
    out = gate_intervals(cmds, key="sensor_id", cmd_id="cmd_id", cmd_ts="ts", cmd_close_ts="close_ts")
    got = sorted((r.sensor_id, ms_of(r.open_ts), ms_of(r.close_ts)) for r in out.collect())
    assert got == [("s2", 1000, 11000), ("s3", 1000, 6000)]


def test_from_rows_keeps_order(spark):
    from tidemark.sources.literal import from_rows

    df = from_rows(spark, [("b", 2), ("a", 1)], "k string, v int")
    assert [tuple(r) for r in df.orderBy("seq").collect()] == [(0, "b", 2), (1, "a", 1)]


def test_text_lines_and_one_output_flat_map(spark, tmp_path):
    from tidemark.operators.routing import flat_map_one
    from tidemark.sources.literal import text_lines

    (tmp_path / "a.txt").write_text("x y\nz\n")
    lines = text_lines(spark, str(tmp_path))
    assert sorted(r.line for r in lines.collect()) == ["x y", "z"]
    assert sorted(r.first for r in flat_map_one(lines, F.split("line", " ")[0], "first").collect()) == ["x", "z"]


def test_custom_mergeable_aggregate(spark):
    from tidemark.operators.windows import custom_aggregate

    rows = [("s", at_ms(ms), v) for ms, v in [(1000, 5.0), (2000, 3.0), (6000, 4.0)]]
    df = spark.createDataFrame(rows, "sensor_id string, ts timestamp, temperature double")
    out = custom_aggregate(df, ["sensor_id"], "ts", "5 seconds",
                           {"total": F.sum("temperature"), "n": F.count("temperature")},
                           lambda acc: acc["total"] / acc["n"], out="avg")
    assert sorted((ms_of(r.window_start), r.avg) for r in out.collect()) == [(0, 4.0), (5000, 4.0)]


def _readings(spark, rows):
    return spark.createDataFrame(
        [(i, "s", at_ms(ms), v) for i, (ms, v) in enumerate(rows)],
        "seq long, sensor_id string, ts timestamp, temperature double",
    )


SMALL = [(1000, 5.0), (2000, 3.0), (6000, 4.0)]


def test_running_min_keeps_the_first_time(spark):
    from tidemark.plans.rolling import running_min_of

    out = running_min_of(_readings(spark, SMALL)).orderBy("seq").collect()
    assert [(ms_of(r.first_ts), r.min_temperature) for r in out] == [(1000, 5.0), (1000, 3.0), (1000, 3.0)]


def test_running_reduce_zeroes_later_times(spark):
    from tidemark.plans.rolling import running_reduce_of

    out = running_reduce_of(_readings(spark, SMALL)).orderBy("seq").collect()
    epoch_ms = [ms_of(r.ts) + BASE_MS for r in out]
    assert [(t, r.temperature) for t, r in zip(epoch_ms, out)] == [
        (BASE_MS + 1000, 5.0), (0, 3.0), (0, 3.0)]


def test_window_min_zeroes_time_of_shared_windows(spark):
    from tidemark.plans.windows import window_min_of

    got = [(r.temperature, ms_of(r.ts) + BASE_MS) for r in window_min_of(_readings(spark, SMALL)).collect()]
    assert got == [(3.0, 0)]


def test_window_statistics_per_5s(spark):
    from tidemark.plans.windows import window_stats_of

    got = sorted((ms_of(r.window_start), ms_of(r.window_end), r.avg_temperature, r.min_temperature,
                  r.max_temperature) for r in window_stats_of(_readings(spark, SMALL), "5 seconds").collect())
    assert got == [(0, 5000, 4.0, 3.0, 5.0), (5000, 10000, 4.0, 4.0, 4.0)]


def test_freezing_alarm_side_output(spark):
    from tidemark.plans.routing import freezing_outputs

    main, alarms = freezing_outputs(_readings(spark, [(0, 31.9), (1, 32.0), (2, 40.0)]).withColumn(
        "arrival_ts", F.col("ts")))
    assert main.count() == 3
    assert [(r.temperature, r.alarm) for r in alarms.collect()] == [(31.9, "s low temperature")]


def test_window_close_counts(spark):
    rows = [(i, "k", at_ms(ms), at_ms(100_000 + i)) for i, ms in enumerate([1000, 2500, 2600, 12000])]
    events = spark.createDataFrame(rows, "line_id long, key string, ts timestamp, arrival_ts timestamp")
    marked = with_watermark(events, "ts", ["arrival_ts", "line_id"], "1 ms")
    got = sorted((ms_of(r.window_end), r["count"]) for r in expired_window_counts(marked, "10 seconds").collect())
    assert got == [(10000, 3), (20000, 1)]


def test_python_window_function_sees_key_bounds_and_rows(spark):
    import pandas as pd

    from tidemark.operators.windows import window_apply_pandas

    def describe(key, window, rows):
        return pd.DataFrame({"sensor_id": [key[0]], "start": [window[0]], "n": [len(rows)],
                             "top": [rows["temperature"].max()]})

    out = window_apply_pandas(_readings(spark, SMALL), ["sensor_id"], "ts", "5 seconds", describe,
                              "sensor_id string, start timestamp, n long, top double")
    assert sorted((ms_of(r.start), r.n, r.top) for r in out.collect()) == [(0, 2, 5.0), (5000, 1, 4.0)]


def test_process_function_with_tagged_outputs(spark):
    import pandas as pd

    from tidemark.operators.routing import process_with_outputs

    def classify(batch):
        # every reading goes to "main"; readings below 32 also go to "alarm"
        main = batch.assign(output="main")
        alarm = batch[batch["temperature"] < 32.0].assign(output="alarm")
        return pd.concat([main, alarm])[["seq", "temperature", "output"]]

    outs = process_with_outputs(_readings(spark, [(0, 31.9), (1, 32.0), (2, 40.0)]), classify,
                                "seq long, temperature double, output string", ["main", "alarm"])
    assert outs["main"].count() == 3
    assert [r.temperature for r in outs["alarm"].collect()] == [31.9]


def test_gate_that_never_closes_in_range(spark):
    from tidemark.plans.ingest import split_commands

    df = spark.createDataFrame([(1, "s", at_ms(0), 2**62, at_ms(0))],
                               "cmd_id long, sensor_id string, ts timestamp, duration_ms long, arrival_ts timestamp")
    usable, _ = split_commands(df)
    assert usable.select(F.year("close_ts")).first()[0] == 9999
