"""Tokenizing matches a plain statement of the split rules on generated text,
including white space outside ASCII, which belongs to tokens."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidemark.functions.text import ASCII_WHITESPACE, SPACE, split_tokens, split_words

ALPHABET = ["a", "b", " ", "\t", "\n", "\x0b", "\x0c", "\r", " ", " ", "\x85", "é"]
lines_strategy = st.lists(st.text(alphabet=ALPHABET, max_size=10), min_size=1, max_size=40)


def java_split(line: str, chars: str) -> list[str]:
    if line == "":
        return [""]
    parts = re.split(f"[{re.escape(chars)}]", line)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


@settings(max_examples=12, deadline=None)
@given(lines=lines_strategy)
def test_split_tokens_matches_rules(spark, lines):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i int, line string")
    got = df.select(
        "i",
        split_tokens(F.col("line"), SPACE).alias("space"),
        split_tokens(F.col("line"), ASCII_WHITESPACE).alias("ascii"),
        split_words(F.col("line"), ASCII_WHITESPACE).alias("words"),
    ).collect()
    for r in got:
        line = lines[r.i]
        assert r.space == java_split(line, " ")
        assert r.ascii == java_split(line, " \t\n\x0b\x0c\r")
        assert r.words == [t for t in re.split("[ \t\n\x0b\x0c\r]+", line) if t]
