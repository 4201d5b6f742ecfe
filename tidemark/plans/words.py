"""Word counts over text lines and documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.text import ASCII_WHITESPACE, SPACE, split_words
from tidemark.operators.scan import Running, keyed_scan
from tidemark.operators.windows import tumbling_aggregate
from tidemark.plans.ingest import line_tokens
from tidemark.sources.tables import read_deliveries, read_table


def space_words(spark: SparkSession, data_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Words of each distinct line split at single spaces: ``line_id, pos, word``."""
    lines = read_deliveries(spark, data_dir, "word_lines", ["line_id", "line", *keep])
    return line_tokens(lines, SPACE, keep).withColumnRenamed("token", "word")


def running_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per word occurrence, how often the word has occurred so far in arrival
    order ``(arrival_ts, line_id, pos)``.

    The running count is a distributed prefix scan keyed by word, so a very
    frequent word is spread over many tasks instead of one.
    """
    words = space_words(spark, data_dir, keep=("arrival_ts",))
    counted = keyed_scan(words, ["word"], ["arrival_ts", "line_id", "pos"],
                         [Running("running_count", "count")], name="running-words")
    return counted.select("line_id", "pos", "word", "running_count")


def word_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each word over all distinct lines (split at spaces)."""
    return space_words(spark, data_dir).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def document_word_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each white-space separated token over all documents."""
    docs = read_table(spark, data_dir, "documents").select("text")
    tokens = docs.select(F.explode(split_words(F.col("text"), ASCII_WHITESPACE)).alias("token"))
    return tokens.groupBy("token").agg(F.count(F.lit(1)).alias("count"))


def window_word_count(spark: SparkSession, data_dir: str, size: str = "5 seconds") -> DataFrame:
    """Count of each token per tumbling window of its line's arrival time."""
    lines = read_deliveries(spark, data_dir, "word_lines")
    tokens = line_tokens(lines, ASCII_WHITESPACE, keep=("arrival_ts",)).withColumnRenamed("token", "word")
    counted = tumbling_aggregate(tokens, ["word"], "arrival_ts", size, [F.count(F.lit(1)).alias("count")])
    return counted.select("window_start", "window_end", "word", "count")


# --------------------------------------------------------------------------
# The same results stated in SQL (DuckDB) over the raw tables, for tests
# --------------------------------------------------------------------------

# Words of each distinct line split at single spaces, with arrival time and position.
SPACE_WORDS_CTE = r"""
WITH l AS (SELECT DISTINCT line_id, arrival_ts, line FROM word_lines WHERE line IS NOT NULL),
s AS (SELECT *, rtrim(line, ' ') AS stripped FROM l),
a AS (SELECT line_id, arrival_ts,
             CASE WHEN length(line) > 0 AND length(stripped) = 0 THEN []::VARCHAR[]
                  ELSE string_split(stripped, ' ') END AS ws
      FROM s),
words AS (SELECT line_id, arrival_ts, CAST(generate_subscripts(ws, 1) - 1 AS INTEGER) AS pos,
                 unnest(ws) AS word FROM a)
"""

RUNNING_WORD_COUNT_SQL = SPACE_WORDS_CTE + r"""
SELECT line_id, pos, word,
       count(*) OVER (PARTITION BY word ORDER BY arrival_ts, line_id, pos
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_count
FROM words
"""

WORD_TOTALS_SQL = SPACE_WORDS_CTE + r"""
SELECT word, count(*) AS count FROM words GROUP BY word
"""

DOCUMENT_WORD_TOTALS_SQL = r"""
WITH t AS (
  SELECT unnest(list_filter(regexp_split_to_array(text, '[ \t\n\v\f\r]+'), lambda x: x <> '')) AS token
  FROM documents WHERE text IS NOT NULL
)
SELECT token, count(*) AS count FROM t GROUP BY token
"""

WINDOW_WORD_COUNT_SQL = r"""
WITH l AS (SELECT DISTINCT line_id, arrival_ts, line FROM word_lines WHERE line IS NOT NULL),
s AS (SELECT *, rtrim(line, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS stripped FROM l),
a AS (SELECT arrival_ts,
             CASE WHEN length(line) > 0 AND length(stripped) = 0 THEN []::VARCHAR[]
                  ELSE regexp_split_to_array(stripped, '[ \t\n\v\f\r]') END AS toks
      FROM s),
t AS (SELECT epoch_us(arrival_ts) - (((epoch_us(arrival_ts) % 5000000) + 5000000) % 5000000) AS ws,
             unnest(toks) AS word FROM a)
SELECT timezone('UTC', make_timestamp(ws)) AS window_start,
       timezone('UTC', make_timestamp(ws + 5000000)) AS window_end,
       word, count(*) AS count
FROM t GROUP BY ws, word
"""
