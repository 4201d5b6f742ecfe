"""Ready-made corpus jobs over a folder of tables, each ``fn(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import (
    decontamination,
    importance,
    merkle,
    mixing,
    near_duplicates,
    ordinal,
    packing,
    quality_rules,
    secret_scan,
    sharding,
    token_store,
    toxicity,
    url_rules,
)
from tidemark.llm.common import table, text_of
from tidemark.session import new_scratch_path

SHARDS = 40

#: Hosts and paths with a fixed verdict; the longest that fits decides.
SITE_RULES = [
    url_rules.site_rule("allow", "org", "/"),
    url_rules.site_rule("block", "example.org", "/es/"),
    url_rules.site_rule("block", "example.org", "/en/1"),
    url_rules.site_rule("allow", "com", "/fr/"),
    url_rules.site_rule("block", "com", "/de/"),
]
#: Words of hosts and paths that mark advertising, gambling and adult sites.
WORD_RULES = [
    url_rules.word_rule("block", *words)
    for words in [("adult",), ("ads", "track"), ("casino",), ("bets",), ("betting",), ("pills",), ("porn",), ("spam",), ("viagra",), ("xxx",)]
]


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """An allow or block verdict for every page's URL."""
    return url_rules.judge_urls(table(spark, data_dir, "pages"), SITE_RULES, WORD_RULES)


def mixture_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in 40 shards of equal row counts that match the mixture of sources."""
    text = text_of("text")
    docs = table(spark, data_dir, "documents").select(
        "doc_id", "source", (F.octet_length(text).cast("long") + 16).alias("size"), F.crc32(text).alias("text_crc32"))
    placed = sharding.interleave_shards(docs, SHARDS, keys=("doc_id", "text_crc32", "size"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "source")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mixture of 150% of all words takes from each document, sources weighed 3, 1, 2 in turn."""
    plan = mixing.plan_mixture(table(spark, data_dir, "documents"), weights=(3, 1, 2), share=1.5, most_epochs=2)
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every document's token ids to files, and report each document as read back from them."""
    path = new_scratch_path(spark, "token-files")
    token_store.write_token_files(table(spark, data_dir, "documents"), path,
                                  token_store.tokenizer_file("byte_bpe_50k.json"), end_id=2)
    return token_store.read_token_files(spark, path)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document, found through a new ledger of text versions."""
    docs = table(spark, data_dir, "documents").select(F.col("doc_id").alias("path"), "text")
    found = secret_scan.scan_new_versions(docs, new_scratch_path(spark, "secret-ledger"))
    listed = secret_scan.span_list(F.col("spans"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(F.col("path").alias("doc_id"), *map(count, secret_scan.RULES),
                        F.sha2(listed, 256).alias("base_sha256"), listed.alias("spans"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule counts of every document, and whether it reads like the texts labelled good."""
    good = table(spark, data_dir, "labels").where("quality = 1")
    return quality_rules.judge_documents(table(spark, data_dir, "documents"), good)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from labels outside a held-out fifth."""
    docs = table(spark, data_dir, "documents")
    held_out = lambda doc_id: F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))
    model = toxicity.fit_toxicity(docs, table(spark, data_dir, "labels").where(~held_out(F.col("doc_id"))))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                         toxicity.toxicity_column(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def ratings(labels: DataFrame) -> DataFrame:
    """Grades from the labels: 0 for bad texts, 1 for good but toxic ones, 2 for good ones."""
    return labels.select("doc_id", F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).when(F.col("quality") == 1, 2).alias("grade"))


def document_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected grade of every document, and whether it is likelier readable than junk."""
    docs = table(spark, data_dir, "documents")
    model = ordinal.fit_grades(docs, ratings(table(spark, data_dir, "labels")))
    graded = docs.select("doc_id", ordinal.grade_column(model, F.col("text"), tail=1).alias("grade"))
    return graded.select("doc_id", "grade.expected_grade", F.col("grade.tail").alias("p_readable"), (F.col("grade.tail") >= 0.5).alias("kept"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the share of its shingles that they hold."""
    found = decontamination.contained_items(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "item_id", "containment")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-equal texts of every document, and how many documents it is similar to."""
    return near_duplicates.near_duplicates(table(spark, data_dir, "documents")).select("doc_id", "class_id", "n_links", "linked_texts")


def manifest_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every document against a Merkle manifest by its proof, after a third of them
    was made up to have been altered: their text's capital letters are small."""
    small = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    digest = lambda text: merkle.row_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)
    leaves = table(spark, data_dir, "documents").select("doc_id", "lang", digest(F.col("text")).alias("leaf"), F.when(
        F.crc32(F.col("doc_id").cast("string")) % 3 == 0, digest(small)).alias("altered"))
    proved = merkle.prove_rows(leaves, "leaf", order="doc_id", group="lang")
    folded = merkle.folded_root(F.coalesce("altered", "leaf"), F.col("proof"))
    return (proved.select("doc_id", "leaf", "subroot", "root", merkle.proof_digest(F.col("proof")).alias("proof_sha256"), folded.alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))


def benchmark_like_draw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw 5% of the documents so that their n-grams are distributed like the benchmark's."""
    drawn = importance.resample(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank", "n_words")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack every document into sequences of 2,048 tokens beside documents that share its words."""
    pieces = packing.pack_documents(table(spark, data_dir, "documents"), token_store.tokenizer_file("byte_bpe_50k.json"), end_id=1)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
