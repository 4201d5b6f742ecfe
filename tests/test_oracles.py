"""Every query with a SQL statement of its result equals that SQL in DuckDB,
on the smallest table set and on the odd one (nulls, repeats, variants)."""

from __future__ import annotations

import os

import pytest

from compare import diff, duckdb_tables, rows_of_spark, rows_of_sql
from tidemark.plans import alerts, ingest, joins, journeys, lateness, rolling, routing, windows, words

CASES = [
    ("readings_ingest", ingest.readings_ingest, ingest.READINGS_INGEST_SQL),
    ("readings_rejects", ingest.readings_rejects, ingest.READINGS_REJECTS_SQL),
    ("key_lines_parse_seconds", ingest.key_lines_parse_seconds, ingest.KEY_LINES_PARSE_SECONDS_SQL),
    ("key_lines_parse_millis", ingest.key_lines_parse_millis, ingest.KEY_LINES_PARSE_MILLIS_SQL),
    ("key_lines_rejects", ingest.key_lines_rejects, ingest.KEY_LINES_REJECTS_SQL),
    ("word_lines_tokens", ingest.word_lines_tokens, ingest.WORD_LINES_TOKENS_SQL),
    ("switch_commands_ingest", ingest.switch_commands_ingest, ingest.SWITCH_COMMANDS_INGEST_SQL),
    ("switch_commands_rejects", ingest.switch_commands_rejects, ingest.SWITCH_COMMANDS_REJECTS_SQL),
    ("user_actions_union", routing.user_actions_union, routing.USER_ACTIONS_UNION_SQL),
    ("reading_ids", routing.reading_ids, routing.READING_IDS_SQL),
    ("readings_of_sensor", routing.readings_of_sensor, routing.READINGS_OF_SENSOR_SQL),
    ("flat_map_filter_sensor", routing.flat_map_filter_sensor, routing.READINGS_OF_SENSOR_SQL),
    ("freezing_alarms", routing.freezing_alarms, routing.FREEZING_ALARMS_SQL),
    ("flat_map_repeat_words", routing.flat_map_repeat_words, routing.FLAT_MAP_REPEAT_WORDS_SQL),
    ("person_facts_co_map", routing.person_facts_co_map, routing.PERSON_FACTS_CO_MAP_SQL),
    ("person_facts_co_flat_map", routing.person_facts_co_flat_map, routing.PERSON_FACTS_CO_FLAT_MAP_SQL),
    ("event_window_count", lateness.event_window_count, lateness.EVENT_WINDOW_COUNT_SQL),
    ("periodic_watermark_window_count", lateness.periodic_watermark_window_count,
     lateness.PERIODIC_WATERMARK_WINDOW_COUNT_SQL),
    ("watermark_union_trace", lateness.watermark_union_trace, lateness.WATERMARK_UNION_TRACE_SQL),
    ("late_window_counts", lateness.late_window_counts, lateness.LATE_WINDOW_COUNTS_SQL),
    ("late_window_rows", lateness.late_window_rows, lateness.LATE_WINDOW_ROWS_SQL),
    ("late_row_split", lateness.late_row_split, lateness.LATE_ROW_SPLIT_SQL),
    ("allowed_lateness_updates", lateness.allowed_lateness_updates, lateness.ALLOWED_LATENESS_UPDATES_SQL),
    ("early_window_counts", lateness.early_window_counts, lateness.EARLY_WINDOW_COUNTS_SQL),
    ("window_close_count", lateness.window_close_count, lateness.WINDOW_CLOSE_COUNT_SQL),
    ("readings_watermark_trace", lateness.readings_watermark_trace, lateness.READINGS_WATERMARK_TRACE_SQL),
    ("readings_lateness_audit", lateness.readings_lateness_audit, lateness.READINGS_LATENESS_AUDIT_SQL),
    ("event_time_followup", alerts.event_time_followup, alerts.EVENT_TIME_FOLLOWUP_SQL),
    ("arrival_time_followup", alerts.arrival_time_followup, alerts.ARRIVAL_TIME_FOLLOWUP_SQL),
    ("periodic_cumulative_count", alerts.periodic_cumulative_count, alerts.PERIODIC_CUMULATIVE_COUNT_SQL),
    ("switch_gated_readings", joins.switch_gated_readings, joins.SWITCH_GATED_READINGS_SQL),
    ("switch_gate_intervals", joins.switch_gate_intervals, joins.SWITCH_GATE_INTERVALS_SQL),
    ("sensor_gate_pass_rate", joins.sensor_gate_pass_rate, joins.SENSOR_GATE_PASS_RATE_SQL),
    ("interval_join_click_browse", joins.interval_join_click_browse, joins.INTERVAL_JOIN_CLICK_BROWSE_SQL),
    ("window_join_click_browse", joins.window_join_click_browse, joins.WINDOW_JOIN_CLICK_BROWSE_SQL),
    ("click_browse_conversion", joins.click_browse_conversion, joins.CLICK_BROWSE_CONVERSION_SQL),
    ("running_word_count", words.running_word_count, words.RUNNING_WORD_COUNT_SQL),
    ("word_totals", words.word_totals, words.WORD_TOTALS_SQL),
    ("document_word_totals", words.document_word_totals, words.DOCUMENT_WORD_TOTALS_SQL),
    ("window_word_count", words.window_word_count, words.WINDOW_WORD_COUNT_SQL),
    ("running_min_per_sensor", rolling.running_min_per_sensor, rolling.RUNNING_MIN_PER_SENSOR_SQL),
    ("running_reduce_per_sensor", rolling.running_reduce_per_sensor, rolling.RUNNING_REDUCE_PER_SENSOR_SQL),
    ("sensor_last_state", rolling.sensor_last_state, rolling.SENSOR_LAST_STATE_SQL),
    ("window_min_10s", windows.window_min_10s, windows.WINDOW_MIN_10S_SQL),
    ("user_sessions", journeys.user_sessions, journeys.USER_SESSIONS_SQL),
    ("browse_click_attribution", journeys.browse_click_attribution, journeys.BROWSE_CLICK_ATTRIBUTION_SQL),
    ("window_fold_smoothed_10s", windows.window_fold_smoothed_10s, windows.WINDOW_FOLD_SMOOTHED_10S_SQL),
    ("window_avg_5s", windows.window_avg_5s, windows.WINDOW_AVG_5S_SQL),
    ("window_apply_avg_5s", windows.window_apply_avg_5s, windows.WINDOW_AVG_BOUNDS_5S_SQL),
    ("window_avg_bounds_5s", windows.window_avg_bounds_5s, windows.WINDOW_AVG_BOUNDS_5S_SQL),
    ("window_min_max_5s", windows.window_min_max_5s, windows.WINDOW_MIN_MAX_5S_SQL),
    ("window_min_max_end_5s", windows.window_min_max_end_5s, windows.WINDOW_MIN_MAX_END_5S_SQL),
    ("daily_sensor_stats", windows.daily_sensor_stats, windows.DAILY_SENSOR_STATS_SQL),
    ("arrival_window_count_5s", windows.arrival_window_count_5s, windows.ARRIVAL_WINDOW_COUNT_5S_SQL),
    ("hourly_freezing_alarm_counts", windows.hourly_freezing_alarm_counts,
     windows.HOURLY_FREEZING_ALARM_COUNTS_SQL),
    ("events_daily_sensor_mean", windows.events_daily_sensor_mean, windows.EVENTS_DAILY_SENSOR_MEAN_SQL),
]


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_sql(spark, data_root, table_set, name, fn, sql):
    data_dir = os.path.join(data_root, table_set)
    con = duckdb_tables(data_dir)
    expected = rows_of_sql(con, sql)
    got = rows_of_spark(fn(spark, data_dir))
    assert diff(got, expected) == ""
