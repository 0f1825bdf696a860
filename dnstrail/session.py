"""Session-level helpers: where jobs may write intermediate and output data.

Jobs write only below the shared folder the cluster names in
``spark.checkpoint.dir``. A machine-local temporary folder is used only when
that setting is absent and the session runs in local mode.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting one only in local mode.

    On a cluster a missing ``spark.checkpoint.dir`` is an error: a
    driver-local folder is invisible to executors and lost with the driver.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="dnstrail-ckpt-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unused folder below the checkpoint root for one job's outputs."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{label}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df):
    """Materialise ``df`` in the checkpoint folder and return the reloaded plan.

    A reliable checkpoint survives the loss of the executors that computed it,
    unlike a cached or locally checkpointed DataFrame. For a table that a loop
    carries from round to round, use ``staged``.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def staged(df, label):
    """Write ``df`` as Parquet into the shared scratch folder and read it back.

    Later steps then start from files that survive the loss of any executor, and nothing is computed twice. The files
    also have their true size. A checkpoint keeps the size that was estimated for its plan, and each join multiplies
    such estimates: in a loop they gain digits exponentially, until they fill the driver's memory.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
