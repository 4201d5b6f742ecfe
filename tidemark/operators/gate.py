"""Control-stream gating: data rows pass only while a command holds a gate open.

Per key the gate starts shut.  A command opens it at ``ts`` and shuts it at
``ts + duration``; shutting is never cancelled, so any shut time closes the
gate even if a later command reopened it, and overlapping commands do not
extend each other.  At equal times opens come first, then data rows, then
shuts.

That makes the gate an as-of lookup: the state a data row sees is the latest
open-or-shut event at or before it in the order ``(time, open < data < shut)``.
Opens, data rows and shuts are merged into one event table and a distributed
"last non-null state" scan answers every lookup at once, with hot keys split
across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.scan import Running, keyed_scan

_OPEN, _DATA, _SHUT = 0, 1, 2


def _command_events(commands: DataFrame, key: str, cmd_id: str, ts: str, close_ts: str) -> DataFrame:
    opens = commands.select(
        F.col(key).alias("_key"), F.col(ts).alias("_t"), F.lit(_OPEN).alias("_prio"),
        F.col(cmd_id).alias("_id"), F.lit(True).alias("_state"),
    )
    shuts = commands.select(
        F.col(key).alias("_key"), F.col(close_ts).alias("_t"), F.lit(_SHUT).alias("_prio"),
        F.col(cmd_id).alias("_id"), F.lit(False).alias("_state"),
    )
    return opens.unionByName(shuts)


def gate_passes(
    data: DataFrame,
    commands: DataFrame,
    *,
    key: str,
    data_id: str,
    data_ts: str,
    cmd_id: str,
    cmd_ts: str,
    cmd_close_ts: str,
    out: str = "passed",
) -> DataFrame:
    """``data`` with a boolean ``out``: whether the gate was open at the row.

    ``data_id`` must identify data rows uniquely; ``commands`` must already be
    the usable commands (non-null key and times, positive duration).
    """
    payload = [c for c in data.columns]
    rows = data.select(
        F.col(key).alias("_key"), F.col(data_ts).alias("_t"), F.lit(_DATA).alias("_prio"),
        F.col(data_id).alias("_id"), F.lit(None).cast("boolean").alias("_state"),
        *[F.col(c) for c in payload],
    )
    events = _command_events(commands, key, cmd_id, cmd_ts, cmd_close_ts).select(
        "*", *[F.lit(None).cast(data.schema[c].dataType).alias(c) for c in payload]
    )
    merged = rows.unionByName(events)
    scanned = keyed_scan(merged, ["_key"], ["_t", "_prio", "_id"], [Running("_gate", "last", "_state")],
                         name="gate")
    return scanned.where(F.col("_prio") == _DATA).select(
        *payload, F.coalesce(F.col("_gate"), F.lit(False)).alias(out)
    )


def gate_intervals(
    commands: DataFrame,
    *,
    key: str,
    cmd_id: str,
    cmd_ts: str,
    cmd_close_ts: str,
) -> DataFrame:
    """Maximal open spans per key: ``key, open_ts, close_ts``.

    A span starts at an open that finds the gate shut and ends at the first
    shut at or after it.  Starts and ends alternate in event order, so after
    one scan marks them, a second scan over just those rows pairs each end
    with the start before it.
    """
    events = _command_events(commands, key, cmd_id, cmd_ts, cmd_close_ts)
    marked = keyed_scan(events, ["_key"], ["_t", "_prio", "_id"], [Running("_before", "prev", "_state")],
                        name="gate-marks")
    was_open = F.coalesce(F.col("_before"), F.lit(False))
    edges = marked.where((F.col("_state") & ~was_open) | (~F.col("_state") & was_open))
    paired = keyed_scan(edges.drop("_before"), ["_key"], ["_t", "_prio", "_id"],
                        [Running("_open_ts", "prev", "_t")], name="gate-spans")
    return paired.where(~F.col("_state")).select(
        F.col("_key").alias(key), F.col("_open_ts").alias("open_ts"), F.col("_t").alias("close_ts")
    )
