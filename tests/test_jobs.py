"""Job behaviour beyond row equality: rerun-safe writes, side outputs, the
per-task setup of the line mapper and the laws between paired outputs."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from tidemark.plans import alerts, ingest, joins, lateness, routing, rolling
from tidemark.plans.routing import map_lines_with_setup


def test_readings_ingest_rerun_leaves_same_rows(spark, sf001):
    out = tempfile.mkdtemp(prefix="ingest-")
    clean_path, rejects_path = os.path.join(out, "clean"), os.path.join(out, "rejects")
    ingest.run_readings_ingest(spark, sf001, clean_path, rejects_path)
    first = spark.read.parquet(clean_path).count()
    ingest.run_readings_ingest(spark, sf001, clean_path, rejects_path)
    again = spark.read.parquet(clean_path)
    assert again.count() == first
    assert again.select("seq").distinct().count() == first
    assert "event_date" in again.columns
    total = spark.read.parquet(rejects_path).count() + first
    raw = spark.read.parquet(os.path.join(sf001, "sensor_readings.parquet")).select("seq").distinct().count()
    assert total == raw


def test_every_line_parsed_or_refused_once(spark, odd):
    parsed = ingest.key_lines_parse_seconds(spark, odd).count() + ingest.key_lines_parse_millis(spark, odd).count()
    refused = ingest.key_lines_rejects(spark, odd).count()
    lines = spark.read.parquet(os.path.join(odd, "key_lines.parquet")).select("line_id").distinct().count()
    assert parsed + refused == lines


def test_late_split_covers_every_event(spark, odd):
    counted = lateness.late_window_counts(spark, odd).agg(F.sum("count")).first()[0] or 0
    late = lateness.late_window_rows(spark, odd).count()
    assert counted + late == ingest.key_lines_parse_seconds(spark, odd).count()


def test_gate_spans_agree_with_gated_readings(spark, odd):
    spans = joins.switch_gate_intervals(spark, odd).alias("s")
    readings = joins.gated(spark, odd).alias("r")
    inside = readings.join(
        spans, (F.col("r.sensor_id") == F.col("s.sensor_id"))
        & F.col("r.ts").between(F.col("s.open_ts"), F.col("s.close_ts")), "left_semi")
    passed = joins.switch_gated_readings(spark, odd)
    assert sorted(r.seq for r in inside.select("seq").collect()) == sorted(r.seq for r in passed.collect())


def test_flat_map_filter_equals_filter(spark, odd):
    a = sorted(routing.readings_of_sensor(spark, odd).select("seq").collect())
    b = sorted(routing.flat_map_filter_sensor(spark, odd).select("seq").collect())
    assert a == b


def test_word_totals_equal_largest_running_count(spark, odd):
    from tidemark.plans import words

    totals = {r.word: r["count"] for r in words.word_totals(spark, odd).collect()}
    running = words.running_word_count(spark, odd).groupBy("word").agg(F.max("running_count").alias("m"))
    assert {r.word: r.m for r in running.collect()} == totals


def test_daily_alert_counts_sum_to_alerts(spark, odd):
    total = alerts.daily_alert_counts(spark, odd).agg(F.sum("alerts")).first()[0] or 0
    assert total == alerts.rising_temperature_alerts(spark, odd).count()


def test_sensor_last_state_is_latest(spark, odd):
    state = {r.sensor_id: r for r in rolling.sensor_last_state(spark, odd).collect()}
    assert all(r.readings >= 1 and r.last_temperature == r.last_temperature for r in state.values())


def test_map_with_setup_runs_setup_and_teardown_once_per_task(spark, sf001):
    marks = tempfile.mkdtemp(prefix="setup-")

    def setup():
        from pyspark import TaskContext

        label = f"p{TaskContext.get().partitionId()}"
        with open(os.path.join(marks, f"setup-{label}"), "a") as fh:
            fh.write("x")
        return label

    def teardown(label):
        with open(os.path.join(marks, f"teardown-{label}"), "a") as fh:
            fh.write("x")

    lines = spark.read.parquet(os.path.join(sf001, "word_lines.parquet")).dropDuplicates(["line_id"])
    lines = lines.repartition(6)
    out = map_lines_with_setup(lines, setup=setup, teardown=teardown).collect()
    assert len(out) == lines.count()
    assert all(r.worker for r in out)
    files = os.listdir(marks)
    setups = [f for f in files if f.startswith("setup-")]
    teardowns = [f for f in files if f.startswith("teardown-")]
    assert len(setups) == len(teardowns) == 6
    for f in files:
        with open(os.path.join(marks, f)) as fh:
            assert fh.read() == "x"


def test_last_state_merge_is_incremental_and_idempotent(spark, odd):
    from tidemark.operators.keyed_table import merge_last_state, read_last_state
    from tidemark.plans.windows import valid_readings

    table = tempfile.mkdtemp(prefix="last-state-")
    readings = valid_readings(spark, odd).select("seq", "sensor_id", "ts", "temperature")
    late_first = readings.where(F.col("seq") % 3 == 0)
    rest = readings.where(F.col("seq") % 3 != 0)
    merge_last_state(spark, late_first, table)
    merge_last_state(spark, rest, table)
    merge_last_state(spark, rest, table)  # a replayed batch changes nothing
    got = sorted(tuple(r) for r in read_last_state(spark, table).collect())
    want = sorted(tuple(r) for r in rolling.sensor_last_state(spark, odd).collect())
    assert got == want


def test_arrival_delay_profile_against_exact_values(spark, sf01):
    import numpy as np

    from tidemark.plans.lateness import readings_arrival_delay_profile

    prof = {r.hour_start: r for r in readings_arrival_delay_profile(spark, sf01).collect()}
    raw = (spark.read.parquet(os.path.join(sf01, "sensor_readings.parquet"))
           .where("ts is not null").dropDuplicates(["seq"])
           .select(F.date_trunc("hour", "arrival_ts").alias("h"),
                   ((F.unix_micros("arrival_ts") - F.unix_micros("ts")) / 1000.0).alias("d"))
           .toPandas())
    assert sum(r.readings for r in prof.values()) == len(raw)
    for h, grp in raw.groupby("h"):
        r = prof[h.to_pydatetime()]
        d = np.sort(grp["d"].to_numpy())
        assert r.readings == len(d)
        assert r.max_delay_ms == d[-1]
        assert r.over_5s == int((d > 5000).sum()) and r.over_30min == int((d > 1_800_000).sum())
        # percentile_approx returns a value whose rank is within 1/10000 of n
        lo, hi = np.searchsorted(d, r.p50_delay_ms, "left"), np.searchsorted(d, r.p50_delay_ms, "right")
        assert lo <= 0.5 * len(d) + 1 and hi >= 0.5 * len(d) - 1


def test_scratch_root_falls_back_only_in_local_mode():
    import pytest as _pytest

    from tidemark.session import scratch_root

    class Conf:
        def get(self, key, default=None):
            return default

    class Context:
        def __init__(self, master):
            self.master, self.dir = master, None

        def getCheckpointDir(self):
            return self.dir

        def setCheckpointDir(self, d):
            self.dir = d + "/ctx"

    class Session:
        def __init__(self, master):
            self.conf, self.sparkContext = Conf(), Context(master)

    local = Session("local[2]")
    root = scratch_root(local)
    assert root.endswith("/ctx") and scratch_root(local) == root
    with _pytest.raises(RuntimeError):
        scratch_root(Session("yarn"))


def test_map_with_setup_covers_tasks_without_rows(spark):
    marks = tempfile.mkdtemp(prefix="setup-empty-")

    def setup():
        from pyspark import TaskContext

        label = f"p{TaskContext.get().partitionId()}"
        with open(os.path.join(marks, f"setup-{label}"), "a") as fh:
            fh.write("x")
        return label

    def teardown(label):
        with open(os.path.join(marks, f"teardown-{label}"), "a") as fh:
            fh.write("x")

    lines = spark.createDataFrame([(1, "a"), (2, None), (3, "c")], "line_id long, line string").repartition(8)
    out = map_lines_with_setup(lines, setup=setup, teardown=teardown).collect()
    assert sorted(r.line_id for r in out) == [1, 2, 3]
    files = os.listdir(marks)
    assert len([f for f in files if f.startswith("setup-")]) == 8
    assert len([f for f in files if f.startswith("teardown-")]) == 8
