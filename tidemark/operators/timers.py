"""Timer-driven keyed operators on tables: follow-ups, rising alerts and
periodic counts.

A table holds the whole history, so "the timer fires at t" becomes "a row
with time t is emitted".  The end of the input fires every pending timer.

Follow-ups merge by ``(key, time)`` and need only a distinct.  Rising alerts
and periodic counts chain their deadlines: each one depends on where the last
one fell.  One range shuffle splits every key's history into slices, array
operations find the next deadline for each row of a slice, and small tables
carry counts and pending deadlines over the edges between slices.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.timecols import micros, plus, to_micros
from tidemark.session import materialize


def followups(df: DataFrame, key: str, ts: str, delay: int | str, out: str = "fire_ts") -> DataFrame:
    """One row per distinct ``(key, ts + delay)``: timers of one key at one
    time merge into one firing."""
    return df.where(F.col(ts).isNotNull()).select(F.col(key), plus(ts, delay).alias(out)).distinct()


_PIECES = ("kind string, part long, k string, first_key string, t long, v double, n long, deadline long, stop long, "
           "filled boolean, of_first boolean")
_COLUMNS = [field.split()[0] for field in _PIECES.split(", ")]
#: Rows that a task folds at once, about: its memory doesn't grow with its partition.
SLICE_ROWS = 250_000
#: Stand for a deadline that is not set and for the end of a key.
_UNSET, _NO_END = -(1 << 63), (1 << 63) - 1


@dataclass(frozen=True)
class _Rule:
    """When a row cancels the pending deadline, and when it sets one ``step``
    microseconds ahead if none is pending.

    ``rises``: a rise sets it; a fall, a missing previous value and (with
    ``zero_resets``) a previous 0.0 cancel it.  Otherwise every row sets it
    and none cancels.
    """

    step: int
    rises: bool
    zero_resets: bool = False

    def roles(self, v: np.ndarray, prev: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Masks of the rows that cancel and of those that may set a deadline."""
        if not self.rises:
            return np.zeros(len(v), bool), np.ones(len(v), bool)
        cancels = begins | (v < prev)
        if self.zero_resets:
            cancels |= prev == 0.0
        return cancels, ~cancels & (v > prev)


def _piece(kind: str, part: int, **columns) -> pd.DataFrame:
    """Output rows of the first pass: as many as its arrays are long, or one."""
    rows = next((len(c) for c in columns.values() if isinstance(c, np.ndarray)), 1)
    columns |= {"kind": kind, "part": part}
    return pd.DataFrame({name: columns.get(name) for name in _COLUMNS}, index=range(rows))


def _walk(following: np.ndarray, start: int) -> np.ndarray:
    """The places met from ``start`` on, each naming the next one."""
    following, met = following.tolist(), []
    while start < len(following):
        met.append(start)
        start = following[start]
    return np.array(met, np.int64)


def _slices(batches: Iterator[pd.DataFrame], rows: int) -> Iterator[list[pd.DataFrame]]:
    """Successive batches, put together to about ``rows`` rows."""
    held, size = [], 0
    for batch in batches:
        if len(batch):
            held.append(batch)
            size += len(batch)
        if size >= rows:
            yield held
            held, size = [], 0
    if held:
        yield held


def _fold_parts(rule: _Rule, rows: int):
    """First pass, over range partitions sorted by key and time: each is cut into
    parts of about ``rows`` rows, numbered in order."""
    fold = _fold_part(rule)

    def fold_all(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        first = TaskContext.get().partitionId() << 32
        for number, held in enumerate(_slices(batches, rows)):
            yield from fold(first + number, held)

    return fold_all


def _fold_part(rule: _Rule):
    """Fold one part, a slice of the rows sorted by key and time.

    From the first row that cancels, follows a gap longer than the step or
    starts a key, nothing depends on earlier parts: these ``fire`` rows
    are final (but for the key's earlier row count).  The rows before it are
    passed on as ``head``.  If they fill the part, ``link`` rows tell which
    deadline is left at its end for each row that may set the first one.  One
    ``part`` row sums the part up.
    """

    def fold(part: int, batches: list[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        step = rule.step
        times, values, starts, keys, last = [], [], [], [], None
        for batch in batches:
            k = batch["k"].to_numpy(object)
            starts.append((k != np.concatenate([[last], k[:-1]])).astype(bool))
            keys += k[starts[-1]].tolist()
            last = k[-1]
            times.append(batch["t"].to_numpy(np.int64))
            values.append(batch["v"].to_numpy(float))
        t, v, begins = np.concatenate(times), np.concatenate(values), np.concatenate(starts)
        size, keys = len(t), np.array(keys, object)
        owner = np.cumsum(begins) - 1
        key_start = np.flatnonzero(begins)[owner]
        cancels, sets = rule.roles(v, np.concatenate([[np.nan], v[:-1]]), begins)
        # Distances up to the step are exact on this clock; longer ones and those between keys only stay longer.
        moves = np.minimum(np.diff(t), step + 1)
        moves[begins[1:]] = step + 1
        clock = np.concatenate([[0], np.cumsum(moves)])
        restarts = np.flatnonzero(cancels[1:] | (moves > step)) + 1
        head = int(restarts[0]) if len(restarts) else size

        def chain(rows: np.ndarray, cancelling: np.ndarray):
            """For each setting row: the first row after its deadline, the next cancelling
            row, and the place of the next setting row."""
            due = np.searchsorted(clock, clock[rows] + step, "right")
            cancelled = np.append(cancelling, size)[np.searchsorted(cancelling, rows, "right")]
            return due, cancelled, np.searchsorted(rows, np.minimum(due, cancelled))

        yield _piece("head", part, t=t[:head], v=v[:head], n=np.arange(head))
        pending = _UNSET
        if head < size:
            rows = np.flatnonzero(sets)
            rows = rows[rows >= head]
            due, cancelled, following = chain(rows, np.flatnonzero(cancels))
            met = _walk(following, 0)
            met = met[due[met] <= cancelled[met]]
            if len(met) and due[met[-1]] == size:
                pending, met = int(t[rows[met[-1]]]) + step, met[:-1]
            at = rows[met]
            yield _piece("fire", part, k=keys[owner[at]], deadline=t[at] + step, n=due[met] - key_start[at], of_first=owner[at] == 0)
        else:
            rows = np.union1d([0], np.flatnonzero(sets))
            due, _, following = chain(rows, np.array([], np.int64))
            final = np.where(following < len(rows), following, np.arange(len(rows)))
            while (final[final] != final).any():
                final = final[final]
            # A deadline set earlier ends at most a step after the first row; only the last of rows with one outcome is needed.
            reach = int(np.searchsorted(t[rows], t[0] + step, "right")) + 1
            use = np.append(final[1:] != final[:-1], True)
            use[0] = True
            use[min(reach, len(rows)) - 1] = True
            use = np.flatnonzero(use[:reach])
            yield _piece("link", part, t=t[rows[use]], v=v[0], n=rows[use], deadline=t[rows[final[use]]] + step)
        stop = int(t[head]) if head < size and owner[head] == 0 else _NO_END
        yield _piece("part", part, k=keys[-1], first_key=keys[0], t=int(t[-1]), v=v[-1], n=int(size - key_start[-1]),
                     deadline=pending, stop=stop, filled=head == size)

    return fold


def _first_row(rule: _Rule, v: float, before: float) -> tuple[bool, bool]:
    """Whether a part's first row cancels or sets a deadline, given the key's value before it."""
    before = np.array([before], float)
    cancels, sets = rule.roles(np.array([v]), before, np.isnan(before))
    return bool(cancels[0]), bool(sets[0])


def _link_parts(rule: _Rule):
    """Follow one key's deadline through the parts that it fills, by their links."""

    def link(links: pd.DataFrame) -> pd.DataFrame:
        out, left = [], _UNSET
        for part, rows in links.sort_values(["part", "n"]).groupby("part"):
            t, deadline, one = rows["t"].to_numpy(), rows["deadline"].to_numpy(), rows.iloc[0]
            entry = left if one["linked"] else one["entry"]
            cancels, sets = _first_row(rule, one["v"], one["before"])
            waits = entry >= t[0] and not cancels
            start = np.searchsorted(t, entry, "right") if waits else 0 if sets else 1
            left = deadline[start] if start < len(t) else entry if waits else _UNSET
            left = left if left >= one["end"] else _UNSET
            out.append((part, left))
        return pd.DataFrame(out, columns=["part", "left"])

    return link


def _fire_heads(rule: _Rule):
    """Second pass, over the rows at the start of one part, with the deadline that was pending before them."""

    def fire(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("n")
        one, t, v = rows.iloc[0], rows["t"].to_numpy(np.int64), rows["v"].to_numpy(float)
        cancels, sets = _first_row(rule, v[0], one["before"])
        _, setting = rule.roles(v, np.concatenate([[np.nan], v[:-1]]), np.zeros(len(v), bool))
        setting[0] = sets
        setting = np.flatnonzero(setting)
        entry = _UNSET if cancels and one["entry"] >= t[0] else one["entry"]
        start = int(np.searchsorted(t[setting], entry, "right"))
        deadlines = t[setting[_walk(np.searchsorted(t[setting], t[setting] + rule.step, "right"), start)]] + rule.step
        if entry != _UNSET:
            deadlines = np.concatenate([[entry], deadlines])
        passed = np.searchsorted(t, deadlines, "right")
        # What is pending after the last row ends at ``stop``, or goes on if these rows fill the part.
        done = (passed < len(t)) | (~one["filled"] & (deadlines < one["stop"]))
        return pd.DataFrame({"k": one["first_key"], "deadline": deadlines[done], "n": passed[done] + int(one["earlier"])})

    return fire


def _chain_firings(df: DataFrame, key: str, ts: str, tiebreak: str, value: str | None, rule: _Rule, name: str) -> DataFrame:
    """``k, deadline, n``: every firing with the key's rows up to it.

    One range shuffle on ``(key, ts, tiebreak)`` spreads every key, hot ones
    included, over balanced tasks, which cut their rows into parts of bounded
    size.  Tables with one row per part carry row counts, last values and
    pending deadlines across their edges.  Where a key fills whole parts
    without a restart, each part tells
    beforehand how it would end for every deadline it may begin with; only
    these links are followed in order, never the rows.
    """
    number = F.lit(0.0) if value is None else F.col(value).cast("double")
    rows = df.select(F.col(key).cast("string").alias("k"), micros(ts).alias("t"), F.col(tiebreak).alias("o"), number.alias("v"))
    ranged = rows.repartitionByRange("k", "t", "o").sortWithinPartitions("k", "t", "o")
    pieces = materialize(ranged.mapInPandas(_fold_parts(rule, SLICE_ROWS), _PIECES), name)

    # One row per part: these windows see one row for every SLICE_ROWS of the data.
    order = Window.partitionBy(F.lit(0)).orderBy("part")
    so_far = F.sum("n").over(Window.partitionBy("k").orderBy("part").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    parts = pieces.where("kind = 'part'").withColumn("so_far", so_far)
    parts = parts.withColumn("last", F.lag(F.struct("part", "k", "v", "deadline", "filled", "so_far")).over(order))
    same = F.coalesce(F.col("last.k") == F.col("first_key"), F.lit(False))
    parts = materialize(parts.select(
        "part", "k", "first_key", "stop", "filled", "so_far", "deadline", F.col("t").alias("end"), F.col("last.part").alias("last_part"),
        F.when(same, F.col("last.v")).alias("before"), F.when(same, F.col("last.deadline")).otherwise(_UNSET).alias("entry"),
        (same & F.coalesce("last.filled", F.lit(False))).alias("linked"), F.when(same, F.col("last.so_far")).otherwise(0).alias("earlier"),
        F.coalesce(F.lead("first_key").over(order) != F.col("k"), F.lit(True)).alias("key_ends")), f"{name}-parts")

    links = pieces.where("kind = 'link'").select("part", "t", "v", "n", "deadline").join(
        F.broadcast(parts.select("part", "first_key", "before", "entry", "linked", "end")), "part")
    left = materialize(links.groupBy("first_key").applyInPandas(_link_parts(rule), "part long, left long"), f"{name}-links")
    entries = parts.join(F.broadcast(left.select(F.col("part").alias("last_part"), "left")), "last_part", "left").select(
        "part", "first_key", "stop", "filled", "before", "earlier", F.when(F.col("linked"), F.col("left")).otherwise(F.col("entry")).alias("entry"))

    heads = pieces.where("kind = 'head'").select("part", "t", "v", "n").join(F.broadcast(entries), "part")
    at_heads = heads.groupBy("part").applyInPandas(_fire_heads(rule), "k string, deadline long, n long")
    later = pieces.where("kind = 'fire'").join(F.broadcast(parts.select("part", "earlier")), "part").select(
        "k", "deadline", (F.col("n") + F.when(F.col("of_first"), F.col("earlier")).otherwise(0)).alias("n"))
    at_ends = parts.where("key_ends").join(F.broadcast(left), "part", "left").select(
        "k", F.when(F.col("filled"), F.col("left")).otherwise(F.col("deadline")).alias("deadline"), F.col("so_far").alias("n"))
    return later.unionByName(at_heads).unionByName(at_ends.where(F.col("deadline") != _UNSET))


def rising_alerts(
    df: DataFrame,
    key: str,
    ts: str,
    tiebreak: str,
    value: str,
    hold: int | str,
    *,
    zero_resets: bool = True,
    out: str = "alert_ts",
) -> DataFrame:
    """Alert when a key's value rises and then does not fall for ``hold``.

    Per key, rows in order ``(ts, tiebreak)``, each compared with the previous
    one.  No previous row, a previous value of exactly 0.0 (with
    ``zero_resets``) or a fall cancels the pending deadline; a rise with none
    pending sets one at ``ts + hold``; an equal value changes nothing.  A
    deadline fires unless a row at or before it cancels it, and deadlines
    pending at the end fire.  Rows must have non-null key, time and value and
    no NaN.  Returns ``key, out``.

    """
    fired = _chain_firings(df, key, ts, tiebreak, value, _Rule(to_micros(hold), True, zero_resets), "rising")
    return fired.select(F.col("k").alias(key), F.timestamp_micros("deadline").alias(out))


def periodic_counts(
    df: DataFrame,
    key: str,
    ts: str,
    tiebreak: str,
    period: int | str,
    *,
    out_ts: str = "fire_ts",
    out_count: str = "readings",
) -> DataFrame:
    """Per key, a row arms a timer at ``ts + period`` when none is pending; a
    firing reports how many rows the key has had with time up to the firing
    (never reset).  Rows at the firing time count before it fires; timers
    pending at the end fire.  Returns ``key, out_ts, out_count``.
    """
    fired = _chain_firings(df, key, ts, tiebreak, None, _Rule(to_micros(period), False), "periodic")
    return fired.select(
        F.col("k").alias(key), F.timestamp_micros("deadline").alias(out_ts), F.col("n").alias(out_count)
    )
