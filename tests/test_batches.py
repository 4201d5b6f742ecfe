"""One batch of an append-only output, read back by the next micro-batch."""

from __future__ import annotations

from tidemark.sources.batches import read_batch, write_attempt


def test_finding_the_first_attempt_runs_no_job(spark, tmp_path):
    path, rows = f"{tmp_path}/a = b/state", spark.createDataFrame([(1, "x"), (1, "x"), (None, None)], "n long, s string")
    write_attempt(rows.where("n = 7"), path, 2)
    for _ in range(3):  # a batch that was repeated after failures
        write_attempt(rows, path, 3)
    context = spark.sparkContext
    context.setJobGroup("read-back", "read back what a batch left")
    try:
        read = read_batch(spark, path, 3, rows)
        assert not context.statusTracker().getJobIdsForGroup("read-back")
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    assert sorted(read.collect(), key=str) == sorted(rows.collect(), key=str)
    assert read_batch(spark, path, 2, rows).collect() == []
