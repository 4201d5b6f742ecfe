"""Ingest jobs: validate raw feeds, drop redelivered copies, quarantine bad rows.

Each job has a *clean* output and a *rejects* output with the reason a row was
refused; every distinct delivery lands in exactly one of them.  The writers
are rerun-safe: they append only deliveries the table does not hold yet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.text import ASCII_WHITESPACE, fields, split_tokens, whole_number
from tidemark.functions.timecols import to_micros, utc_date
from tidemark.session import materialize, new_scratch_path
from tidemark.sources.batches import path_exists
from tidemark.sources.tables import read_deliveries, read_table

# --------------------------------------------------------------------------
# Sensor readings
# --------------------------------------------------------------------------

READING_COLUMNS = ["seq", "sensor_id", "ts", "temperature", "arrival_ts"]


def reading_reject_reason(df: DataFrame) -> Column:
    """First applicable reason a reading is invalid, or null when it is valid."""
    return (
        F.when(F.col("sensor_id").isNull(), F.lit("null_sensor_id"))
        .when(F.col("ts").isNull(), F.lit("null_ts"))
        .when(F.col("temperature").isNull(), F.lit("null_temperature"))
        .when(F.isnan("temperature"), F.lit("nan_temperature"))
    )


def split_readings(readings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean, rejects) of already de-duplicated readings."""
    tagged = readings.withColumn("reason", reading_reject_reason(readings))
    clean = tagged.where(F.col("reason").isNull()).select(
        *READING_COLUMNS, utc_date("ts").alias("event_date")
    )
    rejects = tagged.where(F.col("reason").isNotNull()).select(*READING_COLUMNS, "reason")
    return clean, rejects


def append_new(df: DataFrame, path: str, id_col: str, partition_by: list[str] | None = None) -> None:
    """Append the rows of ``df`` whose ``id_col`` is not yet in the table at
    ``path`` (creating it on first use).

    Rerunning on the same input therefore appends nothing, and nothing is
    ever deleted.  Spark's commit protocol publishes a job's files only when
    the job commits, so a run stopped half-way leaves nothing that readers
    see, and the next run appends what is missing.
    """
    spark = df.sparkSession
    existing = spark.read.parquet(path).select(id_col) if path_exists(spark, path) else None
    fresh = df if existing is None else df.join(existing, id_col, "left_anti")
    writer = fresh.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_readings(clean: DataFrame, path: str) -> None:
    """Add clean readings to a table partitioned by ``event_date``; readings
    whose ``seq`` is already there are skipped, so reruns are exact."""
    append_new(clean, path, "seq", ["event_date"])


def write_rejects(rejects: DataFrame, path: str) -> None:
    """Add quarantined readings to the quarantine table, skipping known ``seq``."""
    append_new(rejects, path, "seq")


def run_readings_ingest(spark: SparkSession, data_dir: str, clean_path: str, rejects_path: str) -> tuple[DataFrame, DataFrame]:
    """The whole batch ingest: write the clean and quarantine tables, and return them."""
    clean, rejects = split_readings(materialize(read_deliveries(spark, data_dir, "sensor_readings"), "distinct-readings"))
    write_readings(clean, clean_path)
    write_rejects(rejects, rejects_path)
    return (spark.read.schema(clean.schema).parquet(clean_path).select(clean.columns),
            spark.read.schema(rejects.schema).parquet(rejects_path))


def readings_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest into new tables; returns the clean one, with one row per distinct
    ``seq`` of a valid reading."""
    return run_readings_ingest(spark, data_dir, new_scratch_path(spark, "readings"), new_scratch_path(spark, "readings-rejects"))[0]


def readings_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest into new tables; returns the quarantined readings with the first
    reason that applies."""
    return run_readings_ingest(spark, data_dir, new_scratch_path(spark, "readings"), new_scratch_path(spark, "readings-rejects"))[1]


# --------------------------------------------------------------------------
# Switch commands
# --------------------------------------------------------------------------

# 9999-12-31T23:59:59.999999 UTC in microseconds.
LAST_MICROS = 253402300799999999


def command_reject_reason() -> Column:
    return (
        F.when(F.col("sensor_id").isNull(), F.lit("null_sensor_id"))
        .when(F.col("ts").isNull(), F.lit("null_ts"))
        .when(F.col("duration_ms").isNull(), F.lit("null_duration"))
        .when(F.col("duration_ms") <= 0, F.lit("nonpositive_duration"))
    )


def close_micros() -> Column:
    """When a command's gate closes.  One that would stay open past the last
    timestamp of year 9999 closes then."""
    opened = F.unix_micros("ts")
    most = F.expr(f"({LAST_MICROS} - unix_micros(ts)) div 1000")
    return opened + F.least(F.col("duration_ms"), most) * F.lit(1000)


def split_commands(commands: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(usable, rejects) of de-duplicated switch commands; usable ones get
    ``close_ts = ts + duration_ms``."""
    tagged = commands.withColumn("reason", command_reject_reason())
    usable = tagged.where(F.col("reason").isNull()).select(
        "cmd_id", "sensor_id", "ts", "duration_ms",
        F.timestamp_micros(close_micros()).alias("close_ts"),
        "arrival_ts",
    )
    rejects = tagged.where(F.col("reason").isNotNull()).select(
        "cmd_id", "sensor_id", "ts", "duration_ms", "arrival_ts", "reason"
    )
    return usable, rejects


def usable_commands(spark: SparkSession, data_dir: str) -> DataFrame:
    usable, _ = split_commands(read_deliveries(spark, data_dir, "switch_commands"))
    return usable


def run_commands_ingest(spark: SparkSession, data_dir: str, usable_path: str, rejects_path: str) -> tuple[DataFrame, DataFrame]:
    """Write the usable and the quarantined switch commands, skipping known
    ``cmd_id``, and return both tables."""
    parts = split_commands(read_deliveries(spark, data_dir, "switch_commands"))
    for part, path in zip(parts, (usable_path, rejects_path)):
        append_new(part, path, "cmd_id")
    return spark.read.parquet(usable_path), spark.read.parquet(rejects_path)


def switch_commands_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest into new tables; returns the usable switch commands, one per distinct
    ``cmd_id``, with their close time."""
    return run_commands_ingest(spark, data_dir, new_scratch_path(spark, "commands"), new_scratch_path(spark, "commands-rejects"))[0]


def switch_commands_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest into new tables; returns the quarantined switch commands with the first
    reason that applies: ``null_sensor_id``, ``null_ts``, ``null_duration`` or
    ``nonpositive_duration``."""
    return run_commands_ingest(spark, data_dir, new_scratch_path(spark, "commands"), new_scratch_path(spark, "commands-rejects"))[1]


# --------------------------------------------------------------------------
# "key number" lines
# --------------------------------------------------------------------------

# Largest and smallest epoch values, per unit, whose time lies in the years
# 0001 to 9999 (0001-01-01T00:00:00 and 9999-12-31T23:59:59.999999 UTC).
_MIN_EPOCH_MICROS = -62_135_596_800_000_000
_MAX_EPOCH_MICROS = 253_402_300_799_999_999


def parse_key_lines(lines: DataFrame, unit: str) -> tuple[DataFrame, DataFrame]:
    """Parse ``"key number"`` lines into ``(events, rejects)``.

    Lines are split at each single space (a trailing space adds no field).
    Field one is the key, kept exactly; field two must be a whole number (an
    optional sign and ASCII digits, within 64 bits) of ``unit`` since the
    epoch whose time lies in the years 0001 to 9999.  Later fields are
    ignored.  Refused lines carry ``reason``: ``missing_time`` or ``bad_time``.
    """
    unit_us = to_micros(f"1 {unit}")
    parts = fields(F.col("line"))
    number = whole_number(F.get(parts, 1))
    lo, hi = _MIN_EPOCH_MICROS // unit_us, _MAX_EPOCH_MICROS // unit_us
    in_range = number.between(F.lit(lo), F.lit(hi))
    parsed = lines.select(
        "*",
        F.get(parts, 0).alias("key"),
        F.when(F.coalesce(in_range, F.lit(False)), F.timestamp_micros(number * F.lit(unit_us))).alias("ts"),
        F.when(F.size(parts) < 2, F.lit("missing_time"))
        .when(~F.coalesce(in_range, F.lit(False)), F.lit("bad_time"))
        .alias("reason"),
    )
    events = parsed.where(F.col("reason").isNull()).select("line_id", "key", "ts", "arrival_ts")
    rejects = parsed.where(F.col("reason").isNotNull()).select(
        "line_id", "source", "arrival_ts", "line", "reason"
    )
    return events, rejects


SOURCE_UNITS = {"feed_s": "seconds", "feed_ms": "ms"}


def key_events(spark: SparkSession, data_dir: str, source: str, distinct: bool = True) -> DataFrame:
    """Parsed events of one feed (``feed_s`` or ``feed_ms``).

    With ``distinct=False`` redelivered lines are kept, for callers whose
    result does not change when a line repeats and so can skip the shuffle
    that drops copies.
    """
    where = F.col("source") == source
    if distinct:
        lines = read_deliveries(spark, data_dir, "key_lines", where=where)
    else:
        lines = read_table(spark, data_dir, "key_lines").where(where)
    events, _ = parse_key_lines(lines, SOURCE_UNITS[source])
    return events


def key_lines_parse_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events of the seconds feed: ``line_id, key, ts, arrival_ts``."""
    return key_events(spark, data_dir, "feed_s")


def key_lines_parse_millis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events of the milliseconds feed: ``line_id, key, ts, arrival_ts``."""
    return key_events(spark, data_dir, "feed_ms")


def key_lines_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the refused lines of both feeds, with the reason, to a new quarantine
    table, and return it."""
    lines = read_deliveries(spark, data_dir, "key_lines")
    out = None
    for source, unit in SOURCE_UNITS.items():
        _, rejects = parse_key_lines(lines.where(F.col("source") == source), unit)
        out = rejects if out is None else out.unionByName(rejects)
    return materialize(out, "key-lines-rejects")


# --------------------------------------------------------------------------
# Text lines
# --------------------------------------------------------------------------

def line_tokens(lines: DataFrame, separator: str = ASCII_WHITESPACE, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per token: ``line_id, pos, token`` plus the ``keep`` columns."""
    return lines.select(
        "line_id", *keep, F.posexplode(split_tokens(F.col("line"), separator)).alias("pos", "token")
    )


def word_lines_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of each distinct line, split at single ASCII white-space characters."""
    return line_tokens(read_deliveries(spark, data_dir, "word_lines"))


# --------------------------------------------------------------------------
# The same results stated in SQL (DuckDB) over the raw tables, for tests
# --------------------------------------------------------------------------

READINGS_INGEST_SQL = r"""
SELECT seq, sensor_id, ts, temperature, arrival_ts,
       CAST(timezone('UTC', ts) AS DATE) AS event_date
FROM (SELECT DISTINCT * FROM sensor_readings)
WHERE sensor_id IS NOT NULL AND ts IS NOT NULL AND temperature IS NOT NULL
  AND NOT isnan(temperature)
"""

READINGS_REJECTS_SQL = r"""
SELECT seq, sensor_id, ts, temperature, arrival_ts,
       CASE WHEN sensor_id IS NULL THEN 'null_sensor_id'
            WHEN ts IS NULL THEN 'null_ts'
            WHEN temperature IS NULL THEN 'null_temperature'
            ELSE 'nan_temperature' END AS reason
FROM (SELECT DISTINCT * FROM sensor_readings)
WHERE sensor_id IS NULL OR ts IS NULL OR temperature IS NULL OR isnan(temperature)
"""

SWITCH_COMMANDS_INGEST_SQL = r"""
SELECT cmd_id, sensor_id, ts, duration_ms,
       timezone('UTC', make_timestamp(epoch_us(ts) + duration_ms * 1000)) AS close_ts,
       arrival_ts
FROM (SELECT DISTINCT * FROM switch_commands)
WHERE sensor_id IS NOT NULL AND ts IS NOT NULL AND duration_ms IS NOT NULL AND duration_ms > 0
"""

# Parsed "key number" lines of both feeds, with the refusal reason (or null).
KEY_LINES_PARSED_CTE = r"""
WITH lines AS (SELECT DISTINCT * FROM key_lines),
split AS (
  SELECT *, string_split(rtrim(line, ' '), ' ') AS parts,
         CASE WHEN source = 'feed_s' THEN 1000000 ELSE 1000 END AS unit_us
  FROM lines
),
num AS (
  SELECT *, parts[1] AS key,
         CASE WHEN len(parts) >= 2 AND regexp_matches(parts[2], '^[+-]?[0-9]+$')
              THEN TRY_CAST(parts[2] AS BIGINT) END AS n
  FROM split
),
parsed AS (
  SELECT *,
         CASE WHEN n IS NOT NULL
               AND n BETWEEN (CASE WHEN unit_us = 1000000 THEN -62135596800 ELSE -62135596800000 END)
                         AND (CASE WHEN unit_us = 1000000 THEN 253402300799 ELSE 253402300799999 END)
              THEN n * unit_us END AS ts_us,
         CASE WHEN len(parts) < 2 THEN 'missing_time'
              WHEN n IS NULL OR NOT (n BETWEEN (CASE WHEN unit_us = 1000000 THEN -62135596800 ELSE -62135596800000 END)
                                      AND (CASE WHEN unit_us = 1000000 THEN 253402300799 ELSE 253402300799999 END))
              THEN 'bad_time' END AS reason
  FROM num
)
"""

KEY_LINES_PARSE_SECONDS_SQL = KEY_LINES_PARSED_CTE + r"""
SELECT line_id, key, timezone('UTC', make_timestamp(ts_us)) AS ts, arrival_ts
FROM parsed WHERE source = 'feed_s' AND reason IS NULL
"""

KEY_LINES_PARSE_MILLIS_SQL = KEY_LINES_PARSED_CTE + r"""
SELECT line_id, key, timezone('UTC', make_timestamp(ts_us)) AS ts, arrival_ts
FROM parsed WHERE source = 'feed_ms' AND reason IS NULL
"""

KEY_LINES_REJECTS_SQL = KEY_LINES_PARSED_CTE + r"""
SELECT line_id, source, arrival_ts, line, reason FROM parsed WHERE reason IS NOT NULL
"""

# Tokens of each distinct line split at single ASCII white-space characters.
WORD_LINES_TOKENS_SQL = r"""
WITH l AS (SELECT DISTINCT line_id, line FROM word_lines WHERE line IS NOT NULL),
s AS (SELECT line_id, line,
             rtrim(line, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS stripped
      FROM l),
a AS (SELECT line_id,
             CASE WHEN length(line) > 0 AND length(stripped) = 0 THEN []::VARCHAR[]
                  ELSE regexp_split_to_array(stripped, '[ \t\n\v\f\r]') END AS toks
      FROM s)
SELECT line_id, CAST(generate_subscripts(toks, 1) - 1 AS INTEGER) AS pos, unnest(toks) AS token FROM a
"""

SWITCH_COMMANDS_REJECTS_SQL = r"""
SELECT cmd_id, sensor_id, ts, duration_ms, arrival_ts,
       CASE WHEN sensor_id IS NULL THEN 'null_sensor_id'
            WHEN ts IS NULL THEN 'null_ts'
            WHEN duration_ms IS NULL THEN 'null_duration'
            ELSE 'nonpositive_duration' END AS reason
FROM (SELECT DISTINCT * FROM switch_commands)
WHERE sensor_id IS NULL OR ts IS NULL OR duration_ms IS NULL OR duration_ms <= 0
"""
