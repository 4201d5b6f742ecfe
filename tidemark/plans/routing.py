"""Projection, filter, flat-map, side-output and two-input jobs."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.routing import co_flat_map, co_map, flat_map_keep, map_with_setup, repeat_rows, side_outputs
from tidemark.plans.ingest import READING_COLUMNS, line_tokens
from tidemark.session import materialize
from tidemark.sources.tables import read_deliveries, read_table

FREEZING = 32.0


def user_actions_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Click and browse streams merged into one, every row kept, tagged by origin."""
    cols = ["event_id", "user_id", "event_type", "ts", "arrival_ts"]
    clicks = read_table(spark, data_dir, "click_stream").select(F.lit("click").alias("stream"), *cols)
    browses = read_table(spark, data_dir, "browse_stream").select(F.lit("browse").alias("stream"), *cols)
    return clicks.unionByName(browses)


def reading_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct reading projected to its sensor id."""
    return read_deliveries(spark, data_dir, "sensor_readings", ["seq", "sensor_id"])


def readings_of_sensor(spark: SparkSession, data_dir: str, sensor: str = "sensor_1") -> DataFrame:
    """Distinct readings of one sensor (exact id match); the filter is pushed
    into the Parquet scan."""
    return read_deliveries(spark, data_dir, "sensor_readings", READING_COLUMNS, F.col("sensor_id") == sensor)


def flat_map_filter_sensor(spark: SparkSession, data_dir: str, sensor: str = "sensor_1") -> DataFrame:
    """The same rows as :func:`readings_of_sensor`, built as a flat map that
    emits zero or one row per reading."""
    readings = read_deliveries(spark, data_dir, "sensor_readings").select(*READING_COLUMNS)
    return flat_map_keep(readings, lambda r: r["sensor_id"] == F.lit(sensor))


def with_freezing_alarm(readings: DataFrame, limit: float = FREEZING) -> DataFrame:
    """Flag readings strictly below ``limit``; null and NaN never alarm."""
    return readings.withColumn("_alarm", F.coalesce(F.col("temperature") < F.lit(limit), F.lit(False)))


def freezing_outputs(readings: DataFrame, limit: float = FREEZING) -> tuple[DataFrame, DataFrame]:
    """(main, alarms): every reading unchanged, and an alarm row per reading
    below ``limit`` with the text ``"<sensor_id> low temperature"``."""
    main, side = side_outputs(with_freezing_alarm(readings, limit), F.col("_alarm"))
    alarms = side.select(
        "seq", "sensor_id", "ts", "temperature",
        F.concat(F.col("sensor_id"), F.lit(" low temperature")).alias("alarm"),
    )
    return main.drop("_alarm"), alarms


def freezing_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all readings to a main table and an alarm for each one below freezing to
    a side table; returns the alarms."""
    main, alarms = freezing_outputs(read_deliveries(spark, data_dir, "sensor_readings"))
    materialize(main, "readings")
    return materialize(alarms, "freezing-alarms")


def flat_map_repeat_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """'zen' once and 'vel' twice per occurrence; other tokens give nothing."""
    tokens = line_tokens(read_deliveries(spark, data_dir, "word_lines", ["line_id", "line"]))
    return repeat_rows(tokens, "token", {"zen": 1, "vel": 2}).select("line_id", "pos", "token", "copy")


def _fact_columns(side: str, noun: str):
    sentence = F.concat(F.col("name"), F.lit(f"'s {noun} is "), F.col("value").cast("string"))
    return [F.lit(side).alias("side"), "name", "value", sentence.alias("sentence")]


def person_facts_co_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """One readable sentence per weight row and per age row (not a join)."""
    weights = read_table(spark, data_dir, "person_weights")
    ages = read_table(spark, data_dir, "person_ages")
    return co_map(weights, _fact_columns("weight", "weight"), ages, _fact_columns("age", "age"))


def person_facts_co_flat_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """As the co-map, with each weight row emitted twice and each age row once."""
    weights = read_table(spark, data_dir, "person_weights")
    ages = read_table(spark, data_dir, "person_ages")
    out = co_flat_map(weights, _fact_columns("weight", "weight"), 2, ages, _fact_columns("age", "age"), 1)
    return out.select("side", "copy", "name", "value", "sentence")


def _task_label() -> str:
    from pyspark import TaskContext

    ctx = TaskContext.get()
    return f"task-{ctx.stageId()}-{ctx.partitionId()}-{ctx.attemptNumber()}"


def _tag_batch(label: str, batch: pd.DataFrame) -> pd.DataFrame:
    return batch.assign(worker=label)


def _release(label: str) -> None:
    return None


def map_lines_with_setup(lines: DataFrame, setup=_task_label, teardown=_release) -> DataFrame:
    """Tag every line with the task that handled it, through a mapper with a
    per-task ``setup`` (returning the label) and ``teardown``."""
    return map_with_setup(
        lines.select("line_id", "line"), setup, _tag_batch, teardown,
        "line_id bigint, line string, worker string",
    )


def map_with_setup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct text line with the label of the task that mapped it."""
    return map_lines_with_setup(read_deliveries(spark, data_dir, "word_lines", ["line_id", "line"]))


# --------------------------------------------------------------------------
# The same results stated in SQL (DuckDB) over the raw tables, for tests
# --------------------------------------------------------------------------

USER_ACTIONS_UNION_SQL = r"""
SELECT 'click' AS stream, event_id, user_id, event_type, ts, arrival_ts FROM click_stream
UNION ALL
SELECT 'browse' AS stream, event_id, user_id, event_type, ts, arrival_ts FROM browse_stream
"""

READING_IDS_SQL = r"""
SELECT DISTINCT seq, sensor_id FROM sensor_readings
"""

READINGS_OF_SENSOR_SQL = r"""
SELECT DISTINCT seq, sensor_id, ts, temperature, arrival_ts
FROM sensor_readings WHERE sensor_id = 'sensor_1'
"""

FREEZING_ALARMS_SQL = r"""
SELECT DISTINCT seq, sensor_id, ts, temperature, sensor_id || ' low temperature' AS alarm
FROM sensor_readings WHERE temperature < 32.0
"""

FLAT_MAP_REPEAT_WORDS_SQL = r"""
WITH l AS (SELECT DISTINCT line_id, line FROM word_lines WHERE line IS NOT NULL),
s AS (SELECT line_id, line,
             rtrim(line, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS stripped
      FROM l),
a AS (SELECT line_id,
             CASE WHEN length(line) > 0 AND length(stripped) = 0 THEN []::VARCHAR[]
                  ELSE regexp_split_to_array(stripped, '[ \t\n\v\f\r]') END AS toks
      FROM s),
t AS (SELECT line_id, CAST(generate_subscripts(toks, 1) - 1 AS INTEGER) AS pos, unnest(toks) AS token FROM a)
SELECT t.line_id, t.pos, t.token, c.copy
FROM t JOIN (VALUES ('zen', 1), ('vel', 1), ('vel', 2)) AS c(word, copy) ON t.token = c.word
"""

PERSON_FACTS_CO_MAP_SQL = r"""
SELECT 'weight' AS side, name, value, name || '''s weight is ' || CAST(value AS VARCHAR) AS sentence
FROM person_weights
UNION ALL
SELECT 'age' AS side, name, value, name || '''s age is ' || CAST(value AS VARCHAR) AS sentence
FROM person_ages
"""

PERSON_FACTS_CO_FLAT_MAP_SQL = r"""
SELECT 'weight' AS side, c.copy, name, value,
       name || '''s weight is ' || CAST(value AS VARCHAR) AS sentence
FROM person_weights CROSS JOIN (VALUES (1), (2)) AS c(copy)
UNION ALL
SELECT 'age' AS side, 1 AS copy, name, value, name || '''s age is ' || CAST(value AS VARCHAR) AS sentence
FROM person_ages
"""
