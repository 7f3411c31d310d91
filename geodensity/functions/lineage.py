"""Cutting the lineage of iterative jobs.

Iterative jobs (connected regions, repeated merges) checkpoint their state so
that a lost executor recomputes one step, not the whole history.  Checkpoints go
to the shared folder the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, registering it with the context.

    Uses the folder already set on the SparkContext, else the
    ``spark.checkpoint.dir`` setting.  Only a local-mode session with neither
    gets a fresh private folder; on a cluster an unset folder is an error,
    because a machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        configured = tempfile.mkdtemp(prefix="geodensity-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def cut(df: DataFrame) -> DataFrame:
    """``df`` materialised to the checkpoint folder, with its lineage cut."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once as a Parquet table in the checkpoint folder and read back.

    Unlike ``checkpoint``, which runs the last stage a second time to save it,
    this computes every row once, so it suits results that are dear to compute.
    """
    path = f"{checkpoint_dir(df.sparkSession).rstrip('/')}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
