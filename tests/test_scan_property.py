"""The prefix scan against a direct loop on generated rows: null keys and
values, NaN, repeated values, and Arrow batches cut at random sizes."""

from __future__ import annotations

import math

from hypothesis import given, settings
from hypothesis import strategies as st

from tidemark.operators import scan
from tidemark.operators.scan import Running, keyed_scan

values = st.one_of(st.none(), st.just(float("nan")), st.sampled_from([-2.0, 0.0, 1.5, 3.0]))
rows_strategy = st.lists(st.tuples(st.sampled_from(["a", "a", "a", "b", None]), values), min_size=1, max_size=60)


def _same(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and math.isnan(a):
        return isinstance(b, float) and math.isnan(b)
    return a == b


def _expect(rows):
    out, seen = {}, {}
    for i, (k, v) in enumerate(rows):
        before = seen.setdefault(k, [])
        now = before + [v]
        present = [x for x in now if x is not None]
        real = [x for x in present if not math.isnan(x)]
        mx = float("nan") if any(math.isnan(x) for x in present) else (max(real) if real else None)
        earlier = [x for x in before if x is not None]
        out[i] = {
            "mx": mx,
            "n_before": len(before),
            "last_before": earlier[-1] if earlier else None,
            "prev": before[-1] if before else None,
            "first": now[0],
        }
        before.append(v)
    return out


@settings(max_examples=10, deadline=None)
@given(rows=rows_strategy, batch=st.integers(min_value=1, max_value=9))
def test_scan_matches_loop(spark, rows, batch):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(batch))
    try:
        df = spark.createDataFrame([(i, k, v) for i, (k, v) in enumerate(rows)], "id long, k string, v double")
        got = {r.id: r for r in keyed_scan(df, ["k"], ["id"], [
            Running("mx", "max", "v"), Running("n_before", "count", inclusive=False),
            Running("last_before", "last", "v", inclusive=False), Running("prev", "prev", "v"),
            Running("first", "first", "v"),
        ]).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    for i, want in _expect(rows).items():
        for name, value in want.items():
            assert _same(got[i][name], value), (i, name, got[i][name], value)


def test_large_keys_are_cut_and_copies_count_once(spark, monkeypatch):
    monkeypatch.setattr(scan, "SLICE_ROWS", 7)
    monkeypatch.setattr(scan, "CUT_ROWS", 7)
    rows = [(i, "abc"[i % 7 % 3] if i % 11 else None, None if i % 5 == 0 else float(i * 37 % 23)) for i in range(200)]
    df = spark.createDataFrame(rows + rows[::3], "id long, k string, v double")
    assert keyed_scan(df, ["k"], ["id"], [Running("n", "count")]).where("k = 'a' and n > 7").count() > 0
    got = {r.id: r for r in keyed_scan(df, ["k"], ["id"], [
        Running("mx", "max", "v"), Running("n_before", "count", inclusive=False),
        Running("last_before", "last", "v", inclusive=False), Running("prev", "prev", "v"), Running("first", "first", "v"),
    ], copies=True).collect()}
    wanted = _expect([(k, v) for _, k, v in rows])
    assert len(got) == len(rows)
    for i, want in wanted.items():
        for name, value in want.items():
            assert _same(got[i][name], value), (i, name, got[i][name], value)


def test_scan_moves_each_row_once(spark):
    df = spark.range(1000).selectExpr("id", "id % 5 as k")
    plan = keyed_scan(df, ["k"], ["id"], [Running("n", "count")], copies=True)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1 and "Join" not in plan
