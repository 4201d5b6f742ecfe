"""Physical-plan checks: built-in paths stay in the JVM, filters and column
pruning reach the Parquet scan, and no full-data exchange has one partition."""

from __future__ import annotations

import contextlib
import io

import pytest

from tidemark.plans import joins, lateness, routing, windows, words
from tidemark.sources.tables import read_deliveries

PYTHON_NODES = ("MapInPandas", "ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "PythonUDF")


def plan_of(df) -> str:
    """The physical plan as ``explain`` prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def alarms_of_readings(spark, data_dir):
    return routing.freezing_outputs(read_deliveries(spark, data_dir, "sensor_readings"))[1]


@pytest.mark.parametrize("fn", [
    windows.daily_sensor_stats, windows.window_avg_bounds_5s, windows.window_min_10s,
    windows.hourly_freezing_alarm_counts, windows.window_apply_avg_5s, words.word_totals,
    words.document_word_totals, joins.interval_join_click_browse, joins.window_join_click_browse,
    joins.click_browse_conversion, lateness.early_window_counts, alarms_of_readings,
], ids=lambda f: f.__name__)
def test_builtin_paths_have_no_python(spark, sf001, fn):
    plan = plan_of(fn(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES), plan
    assert "SinglePartition" not in plan


def test_filter_and_projection_reach_the_scan(spark, sf001):
    text = plan_of(routing.readings_of_sensor(spark, sf001))
    assert "EqualTo(sensor_id,sensor_1)" in text
    text = plan_of(windows.daily_sensor_stats(spark, sf001))
    assert "arrival_ts" not in text.split("ReadSchema:")[1].split("\n")[0]
    assert "IsNotNull(temperature)" in text


def test_window_means_aggregate_partially_before_the_shuffle(spark, sf001):
    text = plan_of(windows.window_avg_5s(spark, sf001))
    assert text.count("HashAggregate") >= 2
