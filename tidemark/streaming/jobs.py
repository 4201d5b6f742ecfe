"""Structured Streaming jobs.

Each ``start_*`` function reads one or more folder streams with their
declared schemas, applies the same operators as the table jobs, and starts a
query that keeps its progress and state in ``checkpoint``.  Restarting with
the same checkpoint resumes where the stopped run left off:

* file sinks publish each micro-batch exactly once (their commit log lives
  next to the data);
* ``foreachBatch`` writers put every attempt of batch ``n`` into a new folder
  and readers take one committed attempt per batch, so a batch replayed after
  a failure neither adds duplicates nor needs anything deleted;
* redelivered copies are dropped across batches by keyed de-duplication under
  a watermark, which bounds the de-duplication state.

``trigger`` is passed to ``DataStreamWriter.trigger`` (for example
``{"processingTime": "1 second"}`` for a continuous run or
``{"availableNow": True}`` to drain what is there and stop).
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import contextmanager
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions.text import ASCII_WHITESPACE, SPACE, split_tokens
from tidemark.operators.joins import interval_join
from tidemark.operators.keyed_table import merge_last_state
from tidemark.operators.scan import Running, keyed_scan
from tidemark.operators.timers import periodic_counts, rising_alerts
from tidemark.plans.ingest import close_micros, parse_key_lines, split_readings
from tidemark.plans.routing import freezing_outputs
from tidemark.session import materialize
from tidemark.sources.batches import read_batches, write_attempt
from tidemark.sources.tables import SCHEMAS
from tidemark.streaming.steps import Step, back, start_steps

# Longest delay between an event and its arrival that the feeds allow.
LATENESS = "13 hours"
# Copies of a delivery share their arrival time; de-duplication state is kept
# for this long after it.  A file delayed by more would lose its rows.
REDELIVERY_WINDOW = "48 hours"
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def state_partitions(spark: SparkSession, partitions: int):
    """Start streaming queries with ``partitions`` shuffle (and state-store)
    partitions.

    A stateful query fixes its state partitioning from
    ``spark.sql.shuffle.partitions`` when it first starts and keeps it in its
    checkpoint; each partition is a state store that every micro-batch opens.
    Size it to the state and the cluster: far more partitions than cores make
    small streams slow.  The session's setting is restored on exit; queries
    started inside keep the value they started with.
    """
    key = "spark.sql.shuffle.partitions"
    old = spark.conf.get(key)
    spark.conf.set(key, str(partitions))
    try:
        yield
    finally:
        spark.conf.set(key, old)


def folder_stream(spark: SparkSession, folder: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet files arriving in ``folder``, read with the
    declared schema of ``table``."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def distinct_arrivals(stream: DataFrame, id_col: str) -> DataFrame:
    """Drop redelivered copies across micro-batches.

    Copies repeat the whole row, arrival time included, so keying the
    de-duplication on ``(id, arrival_ts)`` under an arrival-time watermark
    lets Spark forget an id once its arrival time is well behind.
    """
    return stream.withWatermark("arrival_ts", REDELIVERY_WINDOW).dropDuplicates([id_col, "arrival_ts"])


def _writer(df: DataFrame, checkpoint: str, trigger: dict, mode: str = "append"):
    return df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).trigger(**trigger)


def _batch_folders(path: str):
    """A ``foreachBatch`` body writing each attempt of batch ``n`` into its
    own folder under ``path/batch_id=n`` (see ``sources.batches``)."""

    def write(batch: DataFrame, batch_id: int) -> None:
        write_attempt(batch, path, batch_id)

    return write


def with_rocksdb_state(start: Callable) -> Callable:
    """Start a job's query on the RocksDB state store, for states
    larger than memory; the session's setting is restored after."""

    @wraps(start)
    def run(spark: SparkSession, *args, **options):
        key = "spark.sql.streaming.stateStore.providerClass"
        old = spark.conf.get(key)
        spark.conf.set(key, STATE_STORE)
        try:
            return start(spark, *args, **options)
        finally:
            spark.conf.set(key, old)

    return run


# --------------------------------------------------------------------------
# Ingest
# --------------------------------------------------------------------------

def start_readings_ingest(
    spark: SparkSession, readings_dir: str, clean_path: str, rejects_path: str, checkpoint: str,
    trigger: dict, max_files_per_trigger: int | None = None,
) -> list[StreamingQuery]:
    """Clean readings appended to a table partitioned by ``event_date``, and
    refused readings to a quarantine table, exactly once each."""
    # Copies are alike, so they are dropped after the split: each query remembers its own rows only.
    clean, rejects = (distinct_arrivals(rows, "seq") for rows in split_readings(
        folder_stream(spark, readings_dir, "sensor_readings", max_files_per_trigger)))
    q1 = (_writer(clean, f"{checkpoint}/clean", trigger).format("parquet")
          .partitionBy("event_date").option("path", clean_path).start())
    q2 = (_writer(rejects, f"{checkpoint}/rejects", trigger).format("parquet")
          .option("path", rejects_path).start())
    return [q1, q2]


# --------------------------------------------------------------------------
# Word totals
# --------------------------------------------------------------------------

def start_word_totals(
    spark: SparkSession, lines_dir: str, changes_path: str, checkpoint: str, trigger: dict,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Running word totals; each micro-batch writes the words whose totals
    changed (update mode) into its own folder of ``changes_path``."""
    lines = distinct_arrivals(folder_stream(spark, lines_dir, "word_lines", max_files_per_trigger), "line_id")
    words = lines.select(F.explode(split_tokens(F.col("line"), SPACE)).alias("word"))
    totals = words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    return _writer(totals, checkpoint, trigger, "update").foreachBatch(_batch_folders(changes_path)).start()


def start_window_word_count(
    spark: SparkSession, lines_dir: str, out_path: str, checkpoint: str, trigger: dict,
    size: str = "5 seconds", max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Count of each token (split at single ASCII white-space characters) per
    tumbling window of its line's arrival time, appended once the
    arrival-time watermark closes the window."""
    lines = distinct_arrivals(folder_stream(spark, lines_dir, "word_lines", max_files_per_trigger), "line_id")
    tokens = lines.select("arrival_ts", F.explode(split_tokens(F.col("line"), ASCII_WHITESPACE)).alias("word"))
    counts = tokens.groupBy(F.window("arrival_ts", size).alias("w"), "word").agg(F.count(F.lit(1)).alias("count"))
    out = counts.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "word", "count")
    return _writer(out, checkpoint, trigger).format("parquet").option("path", out_path).start()


def start_running_word_count(
    spark: SparkSession, lines_dir: str, out_path: str, checkpoint: str, trigger: dict,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """One row per word occurrence with the word's running count in arrival
    order ``(arrival_ts, line_id, pos)``; words split at single spaces as in the
    table job.  One row per word carries its count to the next micro-batch."""

    def work(step: Step, batch: DataFrame) -> None:
        words = step.settle(batch, LATENESS, "arrival_ts").distinct().select(
            "line_id", "arrival_ts", F.posexplode(split_tokens(F.col("line"), SPACE)).alias("pos", "word"), F.lit(1).cast("long").alias("rows"))
        # Carried rows have no place, so they come first.
        left = step.left("words", words)
        counted = keyed_scan(words.unionByName(left), ["word"], ["arrival_ts", "line_id", "pos"],
                             [Running("running_count", "sum", "rows")], name="running-words")
        written = step.write(counted.where("pos IS NOT NULL").select("line_id", "pos", "word", "running_count"))
        totals = written.select("word", F.col("running_count").alias("rows")).unionByName(left.select("word", "rows"))
        step.leave(totals.groupBy("word").agg(
            F.lit(None).cast("long").alias("line_id"), F.lit(None).cast("timestamp").alias("arrival_ts"), F.lit(None).cast("int").alias("pos"),
            F.max("rows").alias("rows")), "words")

    return start_steps(folder_stream(spark, lines_dir, "word_lines", max_files_per_trigger), out_path, checkpoint, trigger, work)


def read_word_totals(spark: SparkSession, changes_path: str) -> DataFrame:
    """Current totals: each word's value from the latest batch that changed it."""
    changes = read_batches(spark, changes_path)
    latest = F.max_by("count", "batch_id")
    return changes.groupBy("word").agg(latest.alias("count"))


# --------------------------------------------------------------------------
# Windows and alarms
# --------------------------------------------------------------------------

def start_window_avg_bounds(
    spark: SparkSession, readings_dir: str, out_path: str, checkpoint: str, trigger: dict,
    size: str = "5 seconds", max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Per sensor and tumbling window of event time, the mean temperature with
    both bounds, written once when the window closes (13 h lateness bound).
    Readings of open windows are held in a table of the checkpoint folder."""
    readings = _windowed_readings(spark, readings_dir, "ts", size, max_files_per_trigger)

    def work(step: Step, batch: DataFrame) -> None:
        closed = _distinct_by_window(step.settle(batch, LATENESS, due="window_end"))
        step.write(closed.groupBy("sensor_id", "window_start", "window_end").agg(F.avg("temperature").alias("avg_temperature")).select(
            "sensor_id", "avg_temperature", "window_start", "window_end"))

    return start_steps(readings, out_path, checkpoint, trigger, work, keep=False)


def _windowed_readings(spark: SparkSession, readings_dir: str, ts: str, size: str, max_files_per_trigger: int | None) -> DataFrame:
    """Readings of known sensors with the tumbling window of their time ``ts``."""
    readings = folder_stream(spark, readings_dir, "sensor_readings", max_files_per_trigger).where(
        F.col("sensor_id").isNotNull() & F.col(ts).isNotNull())
    window = F.window(ts, size)
    return readings.select("seq", "sensor_id", ts, "temperature", window.start.alias("window_start"), window.end.alias("window_end"))


def _distinct_by_window(readings: DataFrame) -> DataFrame:
    """Each reading once, with those of a sensor's window in one task, so that counting them needs no other shuffle."""
    return readings.repartition("sensor_id", "window_start").distinct()


def start_window_stats(
    spark: SparkSession, readings_dir: str, out_path: str, checkpoint: str, trigger: dict,
    size: str = "5 seconds", max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Per sensor and tumbling window of event time: readings, lowest,
    highest and mean temperature, and the reading's own time when the window
    holds exactly one reading (else the epoch), appended once per window when
    it closes under the 13 h lateness bound."""
    readings = folder_stream(spark, readings_dir, "sensor_readings", max_files_per_trigger).where(
        F.col("sensor_id").isNotNull() & F.col("ts").isNotNull()
    )
    readings = readings.withWatermark("ts", LATENESS).dropDuplicates(["seq", "ts"])
    stats = readings.groupBy("sensor_id", F.window("ts", size).alias("w")).agg(
        F.count(F.lit(1)).alias("readings"), F.min("temperature").alias("min_temperature"),
        F.max("temperature").alias("max_temperature"), F.avg("temperature").alias("avg_temperature"),
        F.min(F.unix_micros("ts")).alias("_first"),
    )
    out = stats.select(
        "sensor_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "readings",
        "min_temperature", "max_temperature", "avg_temperature",
        F.timestamp_micros(F.when(F.col("readings") == 1, F.col("_first")).otherwise(F.lit(0))).alias("ts"),
    )
    return _writer(out, checkpoint, trigger).format("parquet").option("path", out_path).start()


def start_freezing_alarms(
    spark: SparkSession, readings_dir: str, main_path: str, alarms_path: str, checkpoint: str, trigger: dict,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """All readings to the main output and alarms below freezing to a side
    output, both written from the same micro-batch.  Ids of earlier readings,
    by which copies are dropped, are a table of the checkpoint folder."""
    readings = folder_stream(spark, readings_dir, "sensor_readings", max_files_per_trigger)

    def work(step: Step, batch: DataFrame) -> None:
        main = step.write(freezing_outputs(step.unseen(batch, "seq", REDELIVERY_WINDOW))[0], path=main_path)
        step.write(freezing_outputs(main)[1], path=alarms_path)

    return start_steps(readings, main_path, checkpoint, trigger, work, keep=False)


def start_last_state(
    spark: SparkSession, readings_dir: str, table_path: str, checkpoint: str, trigger: dict,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep the keyed last-state table current: every micro-batch of valid
    readings is merged in place (``operators.keyed_table``).  The merge skips
    readings merged before, so a replayed batch changes nothing."""
    readings = folder_stream(spark, readings_dir, "sensor_readings", max_files_per_trigger).where(
        F.col("sensor_id").isNotNull() & F.col("ts").isNotNull() & F.col("temperature").isNotNull()
        & ~F.isnan("temperature")
    ).select("seq", "sensor_id", "ts", "temperature")

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_last_state(batch.sparkSession, batch, table_path)

    return _writer(readings, checkpoint, trigger).foreachBatch(merge).start()


# --------------------------------------------------------------------------
# Event-ordered jobs: each micro-batch runs the table operator over the rows
# that the watermark has passed, and carries each key's state to the next
# --------------------------------------------------------------------------

def start_rising_alerts(
    spark: SparkSession, readings_dir: str, out_path: str, checkpoint: str, trigger: dict,
    hold: str = "1 second", max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Rising-temperature alerts decided in event order, however the readings
    arrive.  A sensor's latest reading, and those since its pending deadline was
    set, are carried to the next micro-batch."""
    readings = folder_stream(spark, readings_dir, "sensor_readings", max_files_per_trigger).where(
        F.col("sensor_id").isNotNull() & F.col("ts").isNotNull() & F.col("temperature").isNotNull()
        & ~F.isnan("temperature")
    ).select("sensor_id", "ts", "seq", "temperature")

    def work(step: Step, batch: DataFrame) -> None:
        events = step.settle(batch, LATENESS).distinct()
        rows = materialize(events.unionByName(step.left("carried", events)), "rising-rows")
        fired = materialize(rising_alerts(rows, "sensor_id", "ts", "seq", "temperature", hold), "rising-fired")
        step.write(fired.where(F.col("alert_ts") < step.watermark))

        pending = fired.where(F.col("alert_ts") >= step.watermark).select("sensor_id", back(F.col("alert_ts"), hold).alias("since"))
        # A pending deadline was set within ``hold`` of the watermark; of the rows before, only the latest matter.
        known = _with_latest(rows, F.col("ts") >= back(step.watermark, hold)).join(pending, "sensor_id", "left")
        step.leave(_with_latest(known, F.col("ts") >= F.col("since")), "carried")

    return start_steps(readings, out_path, checkpoint, trigger, work)


def _with_latest(readings: DataFrame, kept: Column) -> DataFrame:
    """The readings that are ``kept``, and each sensor's latest of the others, in one pass:
    a kept reading is a group of its own."""
    reading = F.struct("ts", "seq", "temperature")
    groups = readings.groupBy("sensor_id", F.when(kept, reading).alias("own")).agg(F.max(reading).alias("latest"))
    return groups.select("sensor_id", "latest.*")


def start_periodic_counts(
    spark: SparkSession, readings_dir: str, out_path: str, checkpoint: str, trigger: dict,
    period: str = "5 seconds", max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Periodic cumulative counts per sensor (use ``{"processingTime": "1 second"}``
    to checkpoint every second).  The readings since a sensor's pending timer was
    set, and the number of those before, are carried to the next micro-batch."""
    readings = folder_stream(spark, readings_dir, "sensor_readings", max_files_per_trigger).where(
        F.col("sensor_id").isNotNull() & F.col("ts").isNotNull()
    ).select("sensor_id", "ts", "seq")

    def work(step: Step, batch: DataFrame) -> None:
        events = step.settle(batch, LATENESS).distinct()
        rows = materialize(events.unionByName(step.left("carried", events)), "periodic-rows")
        number = lambda df, sign: df.groupBy("sensor_id").agg((sign * F.count(F.lit(1))).alias("earlier"))
        earlier = step.left("earlier", number(rows, 1))
        fired = materialize(periodic_counts(rows, "sensor_id", "ts", "seq", period), "periodic-fired")
        total = F.col("readings") + F.coalesce("earlier", F.lit(0))
        step.write(fired.where(F.col("fire_ts") < step.watermark).join(earlier, "sensor_id", "left").select(
            "sensor_id", "fire_ts", total.alias("readings")))

        pending = fired.where(F.col("fire_ts") >= step.watermark).select("sensor_id", back(F.col("fire_ts"), period).alias("since"))
        # A pending timer was set within ``period`` of the watermark.
        carried = rows.where(F.col("ts") >= back(step.watermark, period)).join(pending, "sensor_id").where("ts >= since").drop("since")
        step.leave(carried, "carried")
        step.leave(earlier.unionByName(number(rows, 1)).unionByName(number(carried, -1))
                   .groupBy("sensor_id").agg(F.sum("earlier").alias("earlier")), "earlier")

    return start_steps(readings, out_path, checkpoint, trigger, work)


def start_gated_readings(
    spark: SparkSession, readings_dir: str, commands_dir: str, out_path: str, checkpoint: str, trigger: dict,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Readings that pass while a switch command holds their sensor's gate
    open, from two input streams merged in event order.  The latest state of
    each gate is carried to the next micro-batch."""
    readings = folder_stream(spark, readings_dir, "sensor_readings", max_files_per_trigger).where(
        F.col("sensor_id").isNotNull() & F.col("ts").isNotNull()
    )
    data = readings.select(
        "sensor_id", "ts", F.col("ts").alias("at"), F.lit(1).alias("prio"), F.col("seq").alias("id"),
        "temperature", F.lit(None).cast("boolean").alias("open"),
    )
    commands = folder_stream(spark, commands_dir, "switch_commands", max_files_per_trigger).where(
        F.col("sensor_id").isNotNull() & F.col("ts").isNotNull() & F.col("duration_ms").isNotNull()
        & (F.col("duration_ms") > 0)
    )
    # Both edges carry the command's own time: a close that lies ahead must not move the watermark.
    edges = commands.select(
        "sensor_id", "cmd_id", "ts",
        F.explode(F.array(
            F.struct(F.col("ts").alias("at"), F.lit(0).alias("prio")),
            F.struct(F.timestamp_micros(close_micros()).alias("at"), F.lit(2).alias("prio")),
        )).alias("e"),
    ).select(
        "sensor_id", "ts", "e.at", "e.prio", F.col("cmd_id").alias("id"),
        F.lit(None).cast("double").alias("temperature"), (F.col("e.prio") == 0).alias("open"),
    )

    def work(step: Step, batch: DataFrame) -> None:
        events = step.settle(batch, LATENESS, due="at")
        events = events.unionByName(step.left("gates", events))
        scanned = keyed_scan(events, ["sensor_id"], ["at", "prio", "id"], [Running("gate", "last", "open")], name="gate", copies=True)
        step.write(scanned.where("prio = 1 AND gate").select(F.col("id").alias("seq"), "sensor_id", "ts", "temperature"))
        latest = F.max(F.struct("at", "prio", "id", "ts", "temperature", "open")).alias("latest")
        step.leave(events.where("prio <> 1").groupBy("sensor_id").agg(latest).select("sensor_id", "latest.*"), "gates")

    return start_steps(data.unionByName(edges), out_path, checkpoint, trigger, work)


def start_running_min(
    spark: SparkSession, readings_dir: str, out_path: str, checkpoint: str, trigger: dict,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Per reading, in event order per sensor, the sensor's first time and
    lowest temperature so far, plus the reading's position; the running
    reduce (first reading unchanged, later ones the minimum at the epoch)
    follows from the same columns.  One row per sensor carries these to the
    next micro-batch."""
    readings = folder_stream(spark, readings_dir, "sensor_readings", max_files_per_trigger).where(
        F.col("sensor_id").isNotNull() & F.col("ts").isNotNull()
    ).select("seq", "sensor_id", "ts", "temperature")

    def work(step: Step, batch: DataFrame) -> None:
        events = step.settle(batch, LATENESS).withColumns({"rows": F.lit(1).cast("long"), "carried": F.lit(False)})
        left = step.left("sensors", events)
        scanned = keyed_scan(
            events.unionByName(left), ["sensor_id"], ["ts", "seq"],
            [Running("min_temperature", "min", "temperature"), Running("first_ts", "first", "ts"), Running("position", "sum", "rows")],
            name="running-min", copies=True)
        written = step.write(scanned.where("NOT carried").select("seq", "sensor_id", "ts", "first_ts", "min_temperature", "position"))
        latest = written.select("sensor_id", F.col("first_ts").alias("ts"), F.col("min_temperature").alias("temperature"), F.col("position").alias("rows"))
        step.leave(latest.unionByName(left.select(*latest.columns)).groupBy("sensor_id").agg(
            F.lit(None).cast("long").alias("seq"), F.min("ts").alias("ts"), F.min("temperature").alias("temperature"),
            F.max("rows").alias("rows"), F.lit(True).alias("carried")), "sensors")

    return start_steps(readings, out_path, checkpoint, trigger, work)


def start_arrival_window_counts(
    spark: SparkSession, readings_dir: str, out_path: str, checkpoint: str, trigger: dict,
    size: str = "5 seconds", max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Per sensor and tumbling window of arrival time: readings and their
    mean, written once the arrival-time watermark closes the window.  Readings
    of open windows are held in a table of the checkpoint folder."""
    readings = _windowed_readings(spark, readings_dir, "arrival_ts", size, max_files_per_trigger)

    def work(step: Step, batch: DataFrame) -> None:
        closed = _distinct_by_window(step.settle(batch, REDELIVERY_WINDOW, "arrival_ts", due="window_end"))
        step.write(closed.groupBy("sensor_id", "window_start", "window_end").agg(
            F.count(F.lit(1)).alias("readings"), F.avg("temperature").alias("avg_temperature")))

    return start_steps(readings, out_path, checkpoint, trigger, work, keep=False)


# --------------------------------------------------------------------------
# Stream-stream joins
# --------------------------------------------------------------------------

def _actions(spark, folder, table, prefix, max_files_per_trigger):
    rows = folder_stream(spark, folder, table, max_files_per_trigger).where(
        F.col("user_id").isNotNull() & F.col("ts").isNotNull()
    )
    rows = rows.withWatermark("ts", LATENESS).dropDuplicates(["event_id", "ts"])
    return rows.select(
        F.col("event_id").alias(f"{prefix}_event_id"), F.col("user_id").alias(f"{prefix}_user_id"),
        F.col("ts").alias(f"{prefix}_ts"),
    )


def start_interval_join(
    spark: SparkSession, clicks_dir: str, browses_dir: str, out_path: str, checkpoint: str, trigger: dict,
    lower: str = "-600 seconds", upper: str = "500 seconds", max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Each click paired with the same user's browses within ``[lower, upper]``
    of it; join state is bounded by the watermarks and the range."""
    clicks = _actions(spark, clicks_dir, "click_stream", "click", max_files_per_trigger)
    browses = _actions(spark, browses_dir, "browse_stream", "browse", max_files_per_trigger)
    pairs = interval_join(clicks, browses, "click_user_id", "browse_user_id", "click_ts", "browse_ts", lower, upper)
    out = pairs.select("click_event_id", "browse_event_id", F.col("click_user_id").alias("user_id"),
                       "click_ts", "browse_ts")
    return _writer(out, checkpoint, trigger).format("parquet").option("path", out_path).start()


def start_window_join(
    spark: SparkSession, clicks_dir: str, browses_dir: str, out_path: str, checkpoint: str, trigger: dict,
    size: str = "10 seconds", max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Every click and browse of one user in one tumbling window, emitted once.

    The window is the join's event-time column, so each side's join state is
    dropped once the watermark passes the window; the row times travel as
    plain copies so that each side has a single event-time column.
    """
    def windowed(table, folder, prefix):
        rows = _actions(spark, folder, table, prefix, max_files_per_trigger)
        ts = F.col(f"{prefix}_ts")
        return rows.select(
            f"{prefix}_event_id", f"{prefix}_user_id",
            F.timestamp_micros(F.unix_micros(ts)).alias(f"{prefix}_time"),
            F.window(ts, size).alias(f"{prefix}_w"),
        )

    clicks = windowed("click_stream", clicks_dir, "click")
    browses = windowed("browse_stream", browses_dir, "browse")
    pairs = clicks.join(
        browses, (F.col("click_user_id") == F.col("browse_user_id")) & (F.col("click_w") == F.col("browse_w"))
    )
    out = pairs.select("click_event_id", "browse_event_id", F.col("click_user_id").alias("user_id"),
                       F.col("click_w.start").alias("window_start"),
                       F.col("click_time").alias("click_ts"), F.col("browse_time").alias("browse_ts"))
    return _writer(out, checkpoint, trigger).format("parquet").option("path", out_path).start()


# --------------------------------------------------------------------------
# Key-line feed: the engine's own watermark
# --------------------------------------------------------------------------

def start_event_window_count(
    spark: SparkSession, lines_dir: str, out_path: str, checkpoint: str, trigger: dict,
    delay: str = "5 seconds", size: str = "10 seconds", max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Event-time window counts per key under the engine's watermark
    (``delay`` of disorder); each window is appended once when it closes and
    rows behind the watermark are dropped by Spark."""
    lines = folder_stream(spark, lines_dir, "key_lines", max_files_per_trigger).where(F.col("source") == "feed_s")
    events = parse_key_lines(lines, "seconds")[0].withWatermark("ts", delay)
    # Copies are dropped by window, which keeps rows behind the watermark while their window is open.
    windowed = events.withColumn("w", F.window("ts", size)).dropDuplicates(["line_id", "w"])
    counts = windowed.groupBy("key", "w").agg(
        F.count(F.lit(1)).alias("count"))
    out = counts.select("key", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "count")
    return _writer(out, checkpoint, trigger).format("parquet").option("path", out_path).start()


def read_sink(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)

