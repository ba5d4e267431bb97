"""Cutting lineage in iterative jobs.

Iterative jobs (serial folds repeated until their decisions settle) cut the
lineage after each round with a reliable ``checkpoint()`` into the shared
folder named by ``spark.checkpoint.dir`` (or the SparkContext's checkpoint
directory), so a lost executor recomputes one round, not the whole chain.
"""

from __future__ import annotations

import tempfile

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder.  A local session without one gets a
    fresh scratch folder; a cluster session must name a shared one."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured
    if sc.master.startswith("local"):
        path = tempfile.mkdtemp(prefix="vitrine-checkpoint-")
        sc.setCheckpointDir(path)
        return path
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def cut(df: DataFrame) -> DataFrame:
    """Materialize ``df`` into the checkpoint folder and return it without lineage.

    The frame is persisted while it is checkpointed: writing a checkpoint
    runs the plan a second time otherwise."""
    ensure_checkpoint_dir(df.sparkSession)
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    out = kept.checkpoint(eager=True)
    kept.unpersist()
    return out
