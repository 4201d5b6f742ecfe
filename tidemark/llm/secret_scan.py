"""Secret scanning over an append-only ledger of text versions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import text_of

#: Rules by kind: pattern, the group whose length counts, and its least length.
#: Matches run left to right without overlap; one that is too short is dropped
#: but still uses up its text.
RULES: dict[str, tuple[str, int, int]] = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    # The least length stands in the pattern, as every word holds short runs of these letters.
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}

SPAN = "struct<start:int,kind_order:int,kind:string,end:int>"


def spans_of(text: Column, kind: str, order: int, pattern: str, group: int, least: int) -> Column:
    """Spans of one rule in ``text``, in code points, as an array of ``SPAN``.

    The pieces between matches and the matches themselves alternate, so their
    lengths add up to the positions.
    """
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    counted = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    gaps = F.split(text, pattern, -1)
    pieces = F.zip_with(
        F.slice(F.transform(gaps, F.length), 1, F.size(matches)),
        F.zip_with(F.transform(matches, F.length), F.transform(counted, F.length),
                   lambda length, value: F.struct(length.alias("length"), value.alias("value"))),
        lambda gap, match: F.struct(gap.alias("gap"), match["length"].alias("length"), match["value"].alias("value")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))

    def add(state: Column, piece: Column) -> Column:
        begin = state["at"] + piece["gap"]
        end = begin + piece["length"]
        span = F.struct(begin.alias("start"), F.lit(order).alias("kind_order"), F.lit(kind).alias("kind"), end.alias("end"))
        return F.struct(end.alias("at"), F.when(piece["value"] >= least, F.concat(state["spans"], F.array(span)))
                        .otherwise(state["spans"]).alias("spans"))

    found = F.aggregate(pieces, start, add, lambda state: state["spans"])
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast(f"array<{SPAN}>"))


def scan_new_versions(versions: DataFrame, ledger_path: str, rules: Mapping[str, tuple[str, int, int]] = RULES,
                      rule_version: str = "1") -> DataFrame:
    """Scan the texts that the ledger lacks, and return the findings of all paths.

    ``versions`` has ``path`` and ``text``, one row per path and historical
    version.  A version's blob is its text, addressed by SHA-256; the ledger (a
    Parquet folder, made if missing) has one row per blob and rule version with
    its ``spans``.  Only blobs without a row for ``rule_version`` are scanned and
    appended; a run that was cut off adds nothing, so it can be repeated.

    Returns ``path, blob, spans``, one row per row of ``versions``; ``spans`` are
    sorted by start and then rule order.  Null texts are empty, null paths are
    kept, and an empty table gives an empty result.  Equal texts are scanned once
    and joined back to each of their paths.
    """
    spark = versions.sparkSession
    empty = spark.createDataFrame([], f"blob string, rule_version string, spans array<{SPAN}>")
    empty.write.mode("append").parquet(ledger_path)
    ledger = spark.read.schema(empty.schema).parquet(ledger_path).where(F.col("rule_version") == rule_version)

    text = text_of("text")
    addressed = versions.select("path", text.alias("text"), F.sha2(text, 256).alias("blob"))
    unseen = (addressed.join(ledger.select("blob"), "blob", "left_anti")
              .groupBy("blob").agg(F.first("text").alias("text")))
    found = F.concat(*[spans_of(F.col("text"), kind, order, *rule) for order, (kind, rule) in enumerate(rules.items())])
    (unseen.select("blob", F.lit(rule_version).alias("rule_version"), F.sort_array(found).alias("spans"))
     .write.mode("append").parquet(ledger_path))

    findings = (spark.read.schema(empty.schema).parquet(ledger_path)
                .where((F.col("rule_version") == rule_version) & (F.size("spans") > 0)).select("blob", "spans"))
    return (addressed.select("path", "blob").join(findings, "blob", "left")
            .select("path", "blob", F.coalesce("spans", F.array().cast(f"array<{SPAN}>")).alias("spans")))


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
