"""Operators against plain Python loops written from their rules.

Inputs are random but seeded, with ties in time, repeated and zero values,
and many keys, and Spark is given several partitions so keys and batches are
cut at arbitrary places.  All rows are made up for these tests.
"""

from __future__ import annotations

import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tidemark.operators import timers
from tidemark.operators.scan import Running, keyed_scan
from tidemark.operators.timers import periodic_counts, rising_alerts
from tidemark.plans.alerts import daily_alert_counts
from tidemark.session import materialize


def _readings(seed: int, n: int = 600):
    rnd = random.Random(seed)
    rows = []
    for seq in range(n):
        key = rnd.choice(["hot"] * 6 + ["a", "b", "c", "d"])
        t = rnd.randrange(0, 40) * 250  # ms, many ties
        v = rnd.choice([0.0, 1.0, 1.0, 2.0, 3.0, 2.5, -1.0])
        rows.append((seq, key, t, v))
    return rows


def _expected_alerts(rows, hold_ms, zero_resets=True):
    out = []
    by_key = defaultdict(list)
    for seq, k, t, v in rows:
        by_key[k].append((t, seq, v))
    for k, rs in by_key.items():
        rs.sort()
        prev, pending = None, None
        for t, _, v in rs:
            if pending is not None and pending < t:
                out.append((k, pending))
                pending = None
            if prev is None or (zero_resets and prev == 0.0) or v < prev:
                pending = None
            elif v > prev and pending is None:
                pending = t + hold_ms
            prev = v
        if pending is not None:
            out.append((k, pending))
    return sorted(out)


def _expected_periodic(rows, period_ms):
    out = []
    by_key = defaultdict(list)
    for seq, k, t, _ in rows:
        by_key[k].append((t, seq))
    for k, rs in by_key.items():
        ts = sorted(rs)
        i = 0
        while i < len(ts):
            fire = ts[i][0] + period_ms
            n = sum(1 for t, _ in ts if t <= fire)
            out.append((k, fire, n))
            i = n
    return sorted(out)


def _frame(spark, rows):
    df = spark.createDataFrame(rows, "seq long, sensor_id string, t long, temperature double")
    return df.withColumn("ts", F.timestamp_millis("t")).repartition(5)


@pytest.mark.parametrize("seed", [1, 2])
def test_rising_alerts_match_loop(spark, seed):
    rows = _readings(seed)
    out = rising_alerts(_frame(spark, rows), "sensor_id", "ts", "seq", "temperature", "1 second")
    got = sorted((r.sensor_id, F_ms(r.alert_ts)) for r in out.collect())
    assert got == _expected_alerts(rows, 1000)


@pytest.mark.parametrize("seed", [3])
def test_periodic_counts_match_loop(spark, seed):
    rows = _readings(seed)
    out = periodic_counts(_frame(spark, rows), "sensor_id", "ts", "seq", "2 seconds")
    got = sorted((r.sensor_id, F_ms(r.fire_ts), r.readings) for r in out.collect())
    assert got == _expected_periodic(rows, 2000)


@pytest.fixture
def narrow_partitions(spark):
    """Ranges of rows stay apart, however few they are."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "24")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.shuffle.partitions", "8")


def _dense_readings(climbs):
    """One sensor without a pause, and without a fall if it climbs; a second one has two rows."""
    rnd = random.Random(7)
    t, v, rows = 0, 1.0, []
    for seq in range(6000):
        t += rnd.choice([0, 1, 3, 40])
        v += rnd.choice([0, 0, 1]) if climbs or rnd.random() < 0.999 else -1
        rows.append((seq, "dense", t, v))
    return [*rows, (6000, "later", 5, 1.0), (6001, "later", 6, 2.0)]


@pytest.fixture
def one_partition(spark, monkeypatch):
    """All rows in one task, which folds about 500 of them at once."""
    monkeypatch.setattr(timers, "SLICE_ROWS", 500)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "250")
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.shuffle.partitions", "8")


def _largest_fold(monkeypatch, run):
    """What ``run`` returns, and the most rows of one key that a task folded at once."""
    kept = {}

    def keep(df, name):
        kept[name] = materialize(df, name)
        return kept[name]

    monkeypatch.setattr(timers, "materialize", keep)
    rows = run().collect()
    pieces = next(df for df in kept.values() if "kind" in df.columns)
    return rows, pieces.where("kind = 'part'").agg(F.max("n")).first()[0]


def test_periodic_counts_fold_a_large_partition_in_parts(spark, one_partition, monkeypatch):
    rows = _dense_readings(False)
    counts, largest = _largest_fold(
        monkeypatch, lambda: periodic_counts(_frame(spark, rows), "sensor_id", "ts", "seq", "2 seconds"))
    assert sorted((r.sensor_id, F_ms(r.fire_ts), r.readings) for r in counts) == _expected_periodic(rows, 2000)
    assert largest <= 500


def test_rising_alerts_fold_a_large_partition_in_parts(spark, one_partition, monkeypatch):
    rows = _dense_readings(True)
    alerts, largest = _largest_fold(
        monkeypatch, lambda: rising_alerts(_frame(spark, rows), "sensor_id", "ts", "seq", "temperature", "1 second"))
    assert sorted((r.sensor_id, F_ms(r.alert_ts)) for r in alerts) == _expected_alerts(rows, 1000)
    assert largest <= 500


def test_daily_alert_counts_fold_a_large_partition_in_parts(spark, one_partition, monkeypatch, tmp_path):
    rows = _dense_readings(False)
    readings = _frame(spark, rows).select("seq", "sensor_id", "ts", "temperature", F.col("ts").alias("arrival_ts"))
    readings.write.parquet(f"{tmp_path}/sensor_readings.parquet")
    days, largest = _largest_fold(monkeypatch, lambda: daily_alert_counts(spark, str(tmp_path)))
    assert sum(r.alerts for r in days) == len(_expected_alerts(rows, 1000))
    assert largest <= 500


@pytest.mark.parametrize("readings", [lambda: _dense_readings(True), lambda: _dense_readings(False), lambda: _readings(4)])
def test_deadlines_cross_partitions(spark, narrow_partitions, readings):
    rows = readings()
    alerts = rising_alerts(_frame(spark, rows), "sensor_id", "ts", "seq", "temperature", "1 second")
    assert sorted((r.sensor_id, F_ms(r.alert_ts)) for r in alerts.collect()) == _expected_alerts(rows, 1000)
    counts = periodic_counts(_frame(spark, rows), "sensor_id", "ts", "seq", "2 seconds")
    assert sorted((r.sensor_id, F_ms(r.fire_ts), r.readings) for r in counts.collect()) == _expected_periodic(rows, 2000)


def F_ms(ts) -> int:
    import datetime as dt

    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=dt.timezone.utc)
    return int(round(ts.timestamp() * 1000))


def _nan_min(vals):
    present = [v for v in vals if v is not None]
    real = [v for v in present if not math.isnan(v)]
    if real:
        return min(real)
    return float("nan") if present else None


def test_keyed_scan_matches_loop_across_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "13")
    try:
        rnd = random.Random(7)
        rows = []
        for i in range(500):
            k = rnd.choice(["x"] * 5 + ["y", "z", None])
            v = rnd.choice([None, float("nan"), 1.0, -2.0, 3.5])
            rows.append((i, k, v))
        df = spark.createDataFrame(rows, "id long, k string, v double")
        out = keyed_scan(df, ["k"], ["id"], [
            Running("mn", "min", "v"), Running("n_before", "count", inclusive=False),
            Running("last_v", "last", "v"), Running("prev_v", "prev", "v"),
        ]).collect()
        got = {r.id: r for r in out}
        seen = defaultdict(list)
        for i, k, v in rows:
            r = got[i]
            before = seen[k]
            exp_min = _nan_min(before + [v])
            assert (r.mn is None and exp_min is None) or (
                r.mn is not None and exp_min is not None
                and (r.mn == exp_min or (math.isnan(r.mn) and math.isnan(exp_min))))
            assert r.n_before == len(before)
            nn = [x for x in before + [v] if x is not None]
            exp_last = nn[-1] if nn else None
            assert (r.last_v is None) == (exp_last is None)
            exp_prev = before[-1] if before else None
            assert (r.prev_v is None) == (exp_prev is None)
            if exp_prev is not None:
                assert r.prev_v == exp_prev or (math.isnan(r.prev_v) and math.isnan(exp_prev))
            seen[k].append(v)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def _gate_expected(cmds, reads):
    events = []
    for cid, k, t, dur in cmds:
        events.append((k, t, 0, cid))
        events.append((k, t + dur, 2, cid))
    for seq, k, t in reads:
        events.append((k, t, 1, seq))
    events.sort()
    open_by_key, passed = {}, []
    for k, t, prio, ident in events:
        if prio == 0:
            open_by_key[k] = True
        elif prio == 2:
            open_by_key[k] = False
        elif open_by_key.get(k, False):
            passed.append(ident)
    return sorted(passed)


@pytest.mark.parametrize("seed", [5, 6])
def test_gate_matches_loop(spark, seed):
    from tidemark.operators.gate import gate_passes

    rnd = random.Random(seed)
    keys = ["hot"] * 5 + ["a", "b"]
    cmds = [(i, rnd.choice(keys), rnd.randrange(0, 60) * 100, rnd.choice([100, 300, 500, 1200]))
            for i in range(60)]
    reads = [(i, rnd.choice(keys), rnd.randrange(0, 70) * 100) for i in range(400)]
    c = spark.createDataFrame(cmds, "cmd_id long, sensor_id string, t long, dur long").select(
        "cmd_id", "sensor_id", F.timestamp_millis("t").alias("ts"),
        F.timestamp_millis(F.col("t") + F.col("dur")).alias("close_ts")).repartition(3)
    r = spark.createDataFrame(reads, "seq long, sensor_id string, t long").select(
        "seq", "sensor_id", F.timestamp_millis("t").alias("ts")).repartition(4)
    out = gate_passes(r, c, key="sensor_id", data_id="seq", data_ts="ts",
                      cmd_id="cmd_id", cmd_ts="ts", cmd_close_ts="close_ts")
    assert sorted(x.seq for x in out.where("passed").collect()) == _gate_expected(cmds, reads)


def _lateness_expected(events, size, delay, lateness):
    """events: (line_id, key, ts_ms) in arrival order."""
    best = None
    out_on, late_rows = defaultdict(int), defaultdict(list)
    for line_id, key, t in events:
        wm = None if best is None else best - delay
        start = t - t % size
        e = start + size - 1
        if wm is None or e > wm:
            out_on[(key, start)] += 1
        elif wm < e + lateness:
            late_rows[(key, start)].append(line_id)
        best = t if best is None else max(best, t)
    rows = []
    for w in set(out_on) | set(late_rows):
        n0 = out_on.get(w, 0)
        k = 0
        if n0:
            rows.append((w[0], w[1], 0, "first", n0, None))
            k = 1
        for i, lid in enumerate(late_rows.get(w, [])):
            em = k + i
            rows.append((w[0], w[1], em, "first" if em == 0 else "update", n0 + i + 1, lid))
    return sorted(rows, key=str)


@pytest.mark.parametrize("seed", [8, 9])
def test_allowed_lateness_matches_loop(spark, seed):
    from tidemark.plans.lateness import allowed_lateness

    rnd = random.Random(seed)
    events = [(i, rnd.choice(["k", "k", "j"]), rnd.randrange(0, 40) * 500) for i in range(150)]
    df = spark.createDataFrame(
        [(lid, k, t, i) for i, (lid, k, t) in enumerate(events)], "line_id long, key string, t long, i long"
    ).select("line_id", "key", F.timestamp_millis("t").alias("ts"),
             F.timestamp_millis(F.lit(1_000_000) + F.col("i")).alias("arrival_ts"))
    out = allowed_lateness(df, "5 seconds", "5 seconds", "5 seconds").collect()
    got = sorted(((r.key, F_ms(r.window_start), r.emission, r.kind, r["count"], r.trigger_line_id)
                  for r in out), key=str)
    assert got == _lateness_expected(events, 5000, 5000, 5000)


def test_early_counts_match_loop(spark):
    from tidemark.plans.lateness import early_counts

    rnd = random.Random(10)
    events = [(i, rnd.choice(["k", "j"]), rnd.randrange(0, 30_000)) for i in range(200)]
    df = spark.createDataFrame(events, "line_id long, key string, t long").select(
        "line_id", "key", F.timestamp_millis("t").alias("ts"))
    got = sorted((r.key, F_ms(r.window_start), F_ms(r.tick), r["count"], r.is_final)
                 for r in early_counts(df, "10 seconds", "1 second").collect())
    want = []
    by_w = defaultdict(list)
    for _, k, t in events:
        by_w[(k, t - t % 10_000)].append(t)
    for (k, ws), ts in by_w.items():
        m = min(ts)
        for tick in range(ws + 1000, ws + 10_001, 1000):
            if tick > m:
                want.append((k, ws, tick, sum(1 for t in ts if t < tick), tick == ws + 10_000))
    assert got == sorted(want)


def test_keyed_scan_keeps_large_integers_and_far_times_exact(spark):
    big = 2**62 + 12345
    rows = [(1, "k", big, None), (2, "k", None, "9999-12-31 23:59:59.999999"), (3, "k", big + 1, "2024-01-01 00:00:00")]
    df = spark.createDataFrame(rows, "id long, k string, v long, t string").withColumn("t", F.to_timestamp("t"))
    out = {r.id: r for r in keyed_scan(df, ["k"], ["id"], [Running("mx", "max", "v")]).collect()}
    assert out[1].v == big and out[2].v is None and out[3].v == big + 1
    assert out[3].mx == big + 1 and out[2].mx == big
    assert out[1].t is None and out[2].t.year == 9999 and out[2].t.microsecond == 999999


@pytest.mark.parametrize("seed", [11, 12])
def test_interval_join_matches_loop_at_range_ends(spark, seed):
    from tidemark.operators.joins import interval_join, interval_semi_join

    rnd = random.Random(seed)
    width = 1_100_000  # ms: the range width, also the bucket width
    clicks = []
    for i in range(120):
        base = rnd.choice([0, width, 2 * width, -width]) + rnd.choice([0, 1, -1, 600_000, 499_999])
        clicks.append((i, rnd.choice(["hot"] * 6 + ["u", "v"]), base + rnd.randrange(-3, 4) * 100_000))
    browses = []
    for j, (_, u, t) in enumerate(clicks * 2):
        off = rnd.choice([-600_000, 500_000, -600_001, 500_001, 0, 1, -1, 250_000])
        browses.append((j, u if rnd.random() < 0.8 else "v", t + off))
    c = spark.createDataFrame(clicks, "c_id long, c_user string, t long").select(
        "c_id", "c_user", F.timestamp_millis("t").alias("c_ts"))
    b = spark.createDataFrame(browses, "b_id long, b_user string, t long").select(
        "b_id", "b_user", F.timestamp_millis("t").alias("b_ts"))
    got = sorted((r.c_id, r.b_id) for r in interval_join(
        c, b, "c_user", "b_user", "c_ts", "b_ts", "-600 seconds", "500 seconds").collect())
    want = sorted((ci, bi) for ci, cu, ct in clicks for bi, bu, bt in browses
                  if cu == bu and ct - 600_000 <= bt <= ct + 500_000)
    assert got == want
    semi = sorted(r.c_id for r in interval_semi_join(
        c, b, "c_id", "c_user", "b_user", "c_ts", "b_ts", "-600 seconds", "500 seconds").collect())
    assert semi == sorted({ci for ci, _ in want})


def _spans_expected(cmds):
    events = []
    for cid, k, t, dur in cmds:
        events.append((k, t, 0, cid))
        events.append((k, t + dur, 2, cid))
    events.sort()
    spans, open_at = [], {}
    for k, t, prio, _ in events:
        if prio == 0 and k not in open_at:
            open_at[k] = t
        elif prio == 2 and k in open_at:
            spans.append((k, open_at.pop(k), t))
    return sorted(spans)


@pytest.mark.parametrize("seed", [13, 14])
def test_gate_spans_match_loop(spark, seed):
    from tidemark.operators.gate import gate_intervals

    rnd = random.Random(seed)
    cmds = [(i, rnd.choice(["hot"] * 5 + ["a", "b"]), rnd.randrange(0, 60) * 100, rnd.choice([100, 300, 500, 1200]))
            for i in range(80)]
    c = spark.createDataFrame(cmds, "cmd_id long, sensor_id string, t long, dur long").select(
        "cmd_id", "sensor_id", F.timestamp_millis("t").alias("ts"),
        F.timestamp_millis(F.col("t") + F.col("dur")).alias("close_ts")).repartition(3)
    got = sorted((r.sensor_id, F_ms(r.open_ts), F_ms(r.close_ts)) for r in gate_intervals(
        c, key="sensor_id", cmd_id="cmd_id", cmd_ts="ts", cmd_close_ts="close_ts").collect())
    assert got == _spans_expected(cmds)


def test_window_join_matches_loop_at_window_edges(spark):
    from tidemark.operators.joins import window_join

    rnd = random.Random(15)
    left = [(i, rnd.choice(["hot"] * 4 + ["u"]), rnd.choice([0, 9_999, 10_000, 19_999, -1, -10_000]) + rnd.randrange(0, 3))
            for i in range(60)]
    right = [(j, rnd.choice(["hot"] * 4 + ["u"]), rnd.choice([0, 9_999, 10_000, 20_000, -1]) + rnd.randrange(0, 3))
             for j in range(60)]
    lf = spark.createDataFrame(left, "l_id long, l_user string, t long").select(
        "l_id", "l_user", F.timestamp_millis("t").alias("l_ts"))
    rf = spark.createDataFrame(right, "r_id long, r_user string, t long").select(
        "r_id", "r_user", F.timestamp_millis("t").alias("r_ts"))
    got = sorted((r.l_id, r.r_id, F_ms(r.window_start)) for r in window_join(
        lf, rf, "l_user", "r_user", "l_ts", "r_ts", "10 seconds").collect())
    want = sorted((li, ri, lt - lt % 10_000) for li, lu, lt in left for ri, ru, rt in right
                  if lu == ru and lt - lt % 10_000 == rt - rt % 10_000)
    assert got == want


def test_watermarks_match_loop(spark):
    from tidemark.operators.watermark import with_periodic_watermark, with_watermark

    rnd = random.Random(16)
    rows = [(i, rnd.randrange(0, 50) * 1000, rnd.randrange(0, 200) * 100) for i in range(300)]
    df = spark.createDataFrame(rows, "id long, t long, a long").select(
        "id", F.timestamp_millis("t").alias("ts"), F.timestamp_millis("a").alias("arrival_ts")).repartition(4)
    order = sorted(rows, key=lambda r: (r[2], r[0]))
    best, want = None, {}
    for i, t, _ in order:
        want[i] = None if best is None else best - 5000
        best = t if best is None else max(best, t)
    got = {r.id: (None if r.watermark is None else F_ms(r.watermark))
           for r in with_watermark(df, "ts", ["arrival_ts", "id"], "5 seconds").collect()}
    assert got == want

    bucket_max = {}
    for _, t, a in rows:
        b = a - a % 3000
        bucket_max[b] = max(bucket_max.get(b, t), t)
    want_p = {}
    for i, _, a in rows:
        earlier = [m for b, m in bucket_max.items() if b < a - a % 3000]
        want_p[i] = max(earlier) - 10_000 if earlier else None
    got_p = {r.id: (None if r.watermark is None else F_ms(r.watermark))
             for r in with_periodic_watermark(df, "ts", "arrival_ts", "3 seconds", "10 seconds").collect()}
    assert got_p == want_p
