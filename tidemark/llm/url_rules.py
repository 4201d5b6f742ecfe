"""Allow and block rules for URLs, looked up by their rarest literal token."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
TOKENS = "[a-z0-9]+"


class Rule(NamedTuple):
    """``verdict`` for URLs whose ``host/path`` matches ``pattern`` (a regular
    expression).  ``literals`` are whole tokens (letters and digits between other
    characters) that every match holds."""

    name: str
    verdict: str
    pattern: str
    literals: tuple[str, ...]


def site_rule(verdict: str, host: str, path: str) -> Rule:
    """A rule for a host with its subdomains and all paths that start with ``path``."""
    quoted = "".join(c if c.isalnum() or c in "/-_" else "\\" + c for c in host + path)
    # The last token of the path may go on in the URL, unless something ends it.
    whole = path[: max((i + 1 for i, c in enumerate(path) if not c.isalnum()), default=0)]
    literals = "".join(c if c.isascii() and c.isalnum() else " " for c in (host + "/" + whole).translate(
        str.maketrans(UPPER, LOWER))).split()
    return Rule(host + path, verdict, rf"^([^/]*\.)?{quoted}", tuple(literals))


def word_rule(verdict: str, *words: str) -> Rule:
    """A rule for URLs that hold these words side by side as whole tokens."""
    return Rule("-".join(words), verdict, r"(?i)(?<![a-z0-9])" + r"[^a-z0-9/]".join(words) + r"(?![a-z0-9])", words)


def url_host(url: Column) -> Column:
    """From the first ``://`` to the next ``/``, ``?``, ``#`` or the end, A-Z in lower case."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """From the end of the host to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(pages: DataFrame, first: Iterable[Rule], second: Iterable[Rule], default: str = "allow") -> DataFrame:
    """Judge every URL of ``pages`` (``page_id, url``; other columns are ignored).

    Of the ``first`` rules that match, the one with the longest name decides, else
    of the ``second`` ones, else ``default``.  Rules are indexed by the literal
    token that is rarest among the URLs; a URL's tokens fetch its candidate rules,
    and only their regular expressions run.  Every rule needs a literal.

    Returns ``page_id, host, path, rule, matched, verdict``: ``rule`` is the
    deciding rule of ``first``, ``matched`` that of either list (else null).  Null
    URLs and those without ``://`` have an empty host and path and get
    ``default``.  Repeated pages keep their rows.
    """
    spark = pages.sparkSession
    rules = [(rank, *rule) for rank, group in enumerate((first, second)) for rule in group]
    if any(not rule[-1] for rule in rules):
        raise ValueError("a rule without a literal token can't be indexed")
    listed = spark.createDataFrame(
        rules, "rank int, name string, verdict string, pattern string, literals array<string>")

    urls = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    # Equal hosts and paths are judged once.
    distinct = urls.select("host", "path").distinct()
    address = F.translate(F.concat("host", F.lit("/"), "path"), UPPER, LOWER)
    tokens = distinct.select("host", "path", F.explode(
        F.array_distinct(F.regexp_extract_all(address, F.lit(TOKENS), F.lit(0)))).alias("token"))

    literals = listed.select("name", F.explode("literals").alias("token")).distinct()
    counts = tokens.join(literals.select("token").distinct(), "token").groupBy("token").agg(F.count(F.lit(1)).alias("urls"))
    rarest = (literals.join(counts, "token", "left").groupBy("name")
              .agg(F.min(F.struct(F.coalesce("urls", F.lit(0)), "token"))["token"].alias("token")))
    index = listed.drop("literals").join(rarest, "name")

    fits = F.expr("rlike(concat(host, path), pattern)")
    choice = F.struct((-F.col("rank")).alias("order"), F.length("name").alias("length"), "name", "verdict")
    judged = (tokens.join(index, "token").where(fits)
              .groupBy(F.col("host").alias("of_host"), F.col("path").alias("of_path")).agg(F.max(choice).alias("best")))
    return (urls.join(judged, (F.col("host") == F.col("of_host")) & (F.col("path") == F.col("of_path")), "left")
            .select("page_id", "host", "path",
                    F.when(F.col("best.order") == 0, F.col("best.name")).alias("rule"),
                    F.col("best.name").alias("matched"),
                    F.coalesce("best.verdict", F.lit(default)).alias("verdict")))
