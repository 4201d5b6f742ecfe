"""From raw documents to a training corpus in five stages.

Each stage takes ``(spark, docs, data_dir)`` and works on what the one before it
kept.  All but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import decontamination, mixing, near_duplicates, ordinal, token_store
from tidemark.llm.common import table, unused_name
from tidemark.llm.queries import ratings
from tidemark.session import materialize, new_scratch_path


def drop_junk(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that are likelier readable than junk, by the quality regression;
    all of them if no document is rated."""
    rated = ratings(table(spark, data_dir, "labels")).where("grade is not null")
    if docs.join(rated.select(F.col("doc_id").alias("rated_id")), F.col("doc_id") == F.col("rated_id"), "left_semi").isEmpty():
        return docs
    model = ordinal.fit_grades(docs, rated)
    grade = unused_name(docs, "grade")
    graded = docs.withColumn(grade, ordinal.grade_column(model, F.col("text"), tail=1)["tail"])
    return graded.where(F.col(grade) >= 0.5).drop(grade)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-equal texts."""
    return near_duplicates.keep_one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontamination.without_items(docs, table(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat and leave out whole documents until the sources match their weights."""
    return mixing.mix_documents(docs, weights=(3, 1, 2), share=1.5, most_epochs=2)


def write_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write token-id files, and list the documents as read back from them."""
    path = new_scratch_path(spark, "corpus-tokens")
    token_store.write_token_files(docs, path, token_store.tokenizer_file("byte_bpe_50k.json"), end_id=2)
    return token_store.read_token_files(spark, path)


STAGES = [
    ("quality", drop_junk),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("mixture", mix_sources),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is stored and read again."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), f"corpus-{name}")
    return docs
