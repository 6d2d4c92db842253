"""Where jobs keep their own files: below the session's checkpoint folder.

On a cluster, ``spark.checkpoint.dir`` names a folder every executor can reach, so tables a
job writes for itself and lineage cuts made with ``DataFrame.checkpoint()`` go there.  Only a
session in local mode without that setting gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting one only for an unconfigured local session."""
    try:
        sc = spark.sparkContext
    except Exception:
        # A remote session has no SparkContext handle; only the setting can be read.
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if configured:
            return configured.rstrip("/")
        raise RuntimeError("spark.checkpoint.dir is not set for this remote session") from None
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="citylayers-checkpoint-"))
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder shared by all executors "
        "so jobs can write their working tables and lineage checkpoints there"
    )


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one run of a job, below the checkpoint folder; never reused."""
    return f"{checkpoint_root(spark)}/citylayers/{purpose}-{uuid.uuid4().hex[:12]}"


def written_aside(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to a fresh work folder as Parquet and read back, for rows that are read many times."""
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def cut_lineage(df):
    """Materialise ``df`` in the checkpoint folder so later stages do not replay its plan.

    Used inside iterative algorithms, where each round would otherwise stack its plan on
    top of all earlier rounds; a lost executor then recomputes from the checkpoint.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
