"""Key-line parsing matches a plain statement of its rules on generated lines.

The lines are made up for the test: keys, signs, digits, decimals, numbers
too large for 64 bits, tabs and runs of spaces.
"""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidemark.plans.ingest import parse_key_lines

PIECES = ["ab", "Zq", "", " ", "  ", "\t", "12", "-7", "+3", "1.5", "99999999999999999999", "0",
          "253402300799", "253402300800", "-62135596800", "x9", "é", "12\n", "12\r"]
lines_strategy = st.lists(
    st.lists(st.sampled_from(PIECES), min_size=0, max_size=4).map(lambda parts: " ".join(parts)),
    min_size=1, max_size=30,
)

LO, HI = -62135596800, 253402300799  # seconds of 0001-01-01 and 9999-12-31T23:59:59 UTC


def rules(line: str):
    fields = line.split(" ")
    while fields and fields[-1] == "":
        fields.pop()
    if line == "":
        fields = [""]
    if len(fields) < 2:
        return ("reject", "missing_time")
    text = fields[1]
    if not re.fullmatch(r"[+-]?[0-9]+", text):
        return ("reject", "bad_time")
    n = int(text)
    if not (-(2**63) <= n < 2**63) or not (LO <= n <= HI):
        return ("reject", "bad_time")
    return ("event", fields[0], n)


@settings(max_examples=12, deadline=None)
@given(lines=lines_strategy)
@example(lines=["ab -62135596800", "ab 253402300799", "ab 253402300800", "ab 99999999999999999999"])
def test_parse_matches_rules(spark, lines):
    stamp = dt.datetime(2024, 3, 4, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(i, "feed_s", stamp, s) for i, s in enumerate(lines)],
                               "line_id long, source string, arrival_ts timestamp, line string")
    events, rejects = parse_key_lines(df, "seconds")
    # Compared as epoch seconds: the client cannot turn every year-1 instant
    # into a local datetime.
    events = events.select("line_id", "key", F.unix_seconds("ts").alias("secs"))
    got = {r.line_id: ("event", r.key, r.secs) for r in events.collect()}
    got.update({r.line_id: ("reject", r.reason) for r in rejects.collect()})
    assert set(got) == set(range(len(lines)))
    for i, line in enumerate(lines):
        want = rules(line)
        have = got[i]
        if want[0] == "reject":
            assert have == want, (line, have)
        else:
            assert have == want, (line, have)
