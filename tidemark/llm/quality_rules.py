"""Rule counts and a likelihood-ratio test of text quality, in built-in functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import WORD_PATTERN, small_side, text_of, words_of
from tidemark.session import materialize

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SYMBOLS = r"[#*$%&|<>]"
#: Hash buckets of the two multinomials; their table has at most so many rows.
BUCKETS = 1 << 14
#: Weight of the prior in the trusted model, as a share of the trusted grams.
PRIOR = 0.25
#: One in so many trusted texts is left out of the trusted model and sets the threshold.
FOLDS = 5
#: The share of those texts that may fall below the threshold.
LOST_SHARE = 0.002


def window_hashes(words: Column) -> Column:
    """A hash of each three-word window."""
    hashes = F.transform(F.sequence(F.lit(0), F.size(words) - 3), lambda i: F.xxhash64(
        F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)))
    return F.when(F.size(words) > 3, hashes).otherwise(F.array().cast("array<bigint>"))


def sorted_windows(hashes: Column) -> Column:
    """``struct<h, i>`` of each window, equal ones side by side; null if all differ."""
    placed = F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i")))
    return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), F.sort_array(placed))


def repeated_words(windows: Column) -> Column:
    """Words that lie in a window which occurs twice or more, from :func:`sorted_windows`.

    These functions must be given columns, not expressions: a lambda function would
    work an expression out again for every element."""
    same = lambda window, at: window["h"] == F.get(windows, at)["h"]
    positions = F.transform(windows, lambda w, at: F.when(same(w, at + 1) | ((at > 0) & same(w, at - 1)), w["i"]))
    covered = F.aggregate(
        F.sort_array(F.filter(positions, lambda i: i.isNotNull())), F.struct(F.lit(-3).alias("last"), F.lit(0).alias("n")),
        lambda s, i: F.struct(i.alias("last"), (s["n"] + F.least(F.lit(3), i - s["last"])).alias("n")),
        lambda s: s["n"])
    return F.coalesce(covered, F.lit(0))


def rule_counts(docs: DataFrame) -> DataFrame:
    """Add counts over each whole ``text`` and its ``words``, all long: ``n_words``,
    ``word_chars`` (characters in words), ``n_symbols``, ``n_dup_lines`` (lines with a
    word that equal an earlier line) and ``n_repeat_words`` (words in repeated
    three-word windows)."""
    text, words = F.col("text"), F.col("words")
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(WORD_PATTERN))
    staged = docs.withColumns({"hashes": window_hashes(words), "lines": lines})
    staged = staged.withColumn("windows", sorted_windows(F.col("hashes")))
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": repeated_words(F.col("windows")),
    }
    return staged.withColumns({name: count.cast("long") for name, count in counts.items()}).drop("hashes", "windows", "lines")


def gram_buckets(docs: DataFrame, keep: list[str]) -> DataFrame:
    """A row with ``keep`` and a hash ``bucket`` for each word and word pair of ``words``;
    one row with a null bucket for a document without words."""
    follower = F.slice("words", 2, 2**31 - 1)
    pairs = docs.select(*keep, F.explode_outer(F.arrays_zip(F.col("words").alias("word"), follower.alias("next"))).alias("gram"))
    bucket = lambda *parts: F.when(parts[-1].isNotNull(), F.pmod(F.xxhash64(*parts), F.lit(BUCKETS)).cast("int"))
    word, following = F.col("gram.word"), F.col("gram.next")
    return pairs.select(*keep, F.explode(F.array(bucket(word), bucket(word, following))).alias("bucket"))


def likelihood_ratios(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """``bucket, ratio``: log of a gram bucket's probability in trusted texts over that
    in all texts, counted over whole tables.  The trusted model is smoothed towards
    the other one, so a gram that it happens to lack costs a bounded amount."""
    grams = docs.select("doc_id", words_of(text_of("text")).alias("words"))
    grams = grams.join(trusted, F.col("doc_id") == F.col("trusted_id"), "left").withColumn("good", F.col("trusted_id").isNotNull())
    counts = (gram_buckets(grams, ["good"]).where("bucket is not null").groupBy("bucket")
              .agg(F.count(F.lit(1)).alias("raw"), F.count_if("good").alias("good")))
    counts = materialize(counts, "gram-counts")
    total = counts.agg(F.sum("raw").alias("raw"), F.sum("good").alias("good")).first()
    good, prior = total.good or 0, max(1.0, (total.good or 0) * PRIOR)
    chance = (F.col("raw") + 1) / F.lit(float((total.raw or 0) + BUCKETS))
    return counts.select("bucket", F.log((F.col("good") / chance + prior) / (good + prior)).alias("ratio"))


def score_documents(docs: DataFrame, ratios: DataFrame) -> DataFrame:
    """``doc_id``, the :func:`rule_counts`, mean ``ratio`` and ``base_failed`` of every document."""
    read = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), text_of("text").alias("text"))
    measured = rule_counts(read.withColumn("words", words_of(F.col("text"))))
    rows = ["row", "doc_id", *COUNTS]
    # At most BUCKETS rows are broadcast.
    scored = (gram_buckets(measured, rows).join(F.broadcast(ratios), "bucket", "left")
              .groupBy(*rows).agg(F.avg("ratio").alias("ratio")).drop("row"))
    return scored.withColumn("base_failed", (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")))


def judge_documents(docs: DataFrame, trusted_ids: DataFrame, lost_share: float = LOST_SHARE) -> DataFrame:
    """Counts and verdict for every document.

    ``docs`` has ``doc_id`` and ``text``, ``trusted_ids`` the ``doc_id`` of texts of
    the wanted kind.  A document fails the base rules with under 50 words or with
    over half of its words in repeated three-word windows.  Any other is kept if
    the mean log-likelihood ratio of its words and word pairs, trusted over all
    texts, reaches a threshold.  Ratios shrink as the table grows and its buckets
    fill, so the threshold comes from the table: one in ``FOLDS`` trusted texts
    is left out of the trusted model, and ``lost_share`` of these may lie below it.

    Returns ``doc_id``, the :func:`rule_counts`, ``ratio``, ``base_failed`` and
    ``kept``, a row per document.  Null texts are empty and fail; their ratio is
    null.  Without trusted texts every ratio is 0.  If no text that was left out
    passes the base rules, these alone decide.  Equal rows get equal verdicts.
    """
    left_out = F.pmod(F.xxhash64("trusted_id"), F.lit(FOLDS)) == 0
    trusted = trusted_ids.where("doc_id is not null").select(F.col("doc_id").alias("trusted_id")).distinct()
    trusted = materialize(trusted.withColumn("left_out", left_out), "trusted-ids")
    ratios = likelihood_ratios(docs, small_side(trusted.where("not left_out").select("trusted_id")))
    tests = docs.select("doc_id", "text").join(small_side(trusted.where("left_out")), F.col("doc_id") == F.col("trusted_id"), "left_semi")
    # A filter on base_failed would be pushed down and work the counts out for every element.
    passing = F.when(~F.col("base_failed"), F.col("ratio"))
    least = score_documents(tests, ratios).agg(F.percentile_approx(passing, lost_share, 10_000)).first()[0]
    passed = F.lit(True) if least is None else F.col("ratio") >= least
    return score_documents(docs, ratios).withColumn("kept", ~F.col("base_failed") & passed)
