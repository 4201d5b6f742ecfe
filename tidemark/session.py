"""Session helpers: shared scratch storage and materialization.

Multi-pass operators (the distributed prefix scan, for one) write an
intermediate result once and read it back, so that later passes see exactly
the same partitioning and a lost executor never forces a recomputation of the
whole lineage.  Such intermediates live under the folder the cluster names in
``spark.checkpoint.dir``.  Only when that setting is absent *and* Spark runs in
local mode does the library pick a private temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def scratch_root(spark: SparkSession) -> str:
    """Return the shared folder for intermediates (``spark.checkpoint.dir``).

    On a cluster the setting must be present; in local mode, when it is
    unset, a private temporary folder becomes the context's checkpoint
    folder and is used from then on.
    """
    root = spark.conf.get(_CHECKPOINT_KEY, None)
    if root:
        return root
    try:
        context = spark.sparkContext
    except Exception:  # a remote (Spark Connect) session has no local context
        context = None
    if context is not None and context.getCheckpointDir():
        return context.getCheckpointDir()
    if context is None or not (context.master or "").startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; multi-pass operators need a shared "
            "folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="tidemark-scratch-"))
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique path under the scratch root for one intermediate."""
    root = scratch_root(spark).rstrip("/")
    return f"{root}/tidemark/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet under the scratch root and read it back.

    This cuts the lineage: downstream passes read stable files instead of
    re-running (possibly Python) upstream stages.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)

