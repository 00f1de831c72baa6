"""Session-level helpers: the shared folder for checkpoints and job outputs."""

from __future__ import annotations

import os
import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must point at storage every executor reaches.
    Only a ``local`` master, which has no other machines, falls back to a
    fresh temporary folder when it is unset.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is unset; point it at shared storage "
                "that every executor can reach"
            )
        configured = tempfile.mkdtemp(prefix="bibliolake-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, never used folder path under the shared checkpoint folder."""
    base = checkpoint_dir(spark)
    return os.path.join(base, f"{label}-{uuid.uuid4().hex}")


def sortable_id() -> str:
    """A new id that sorts after earlier ones: time in nanoseconds and a random suffix."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def materialize(df: DataFrame) -> DataFrame:
    """Writes ``df`` to the shared checkpoint folder and cuts its lineage.

    Recomputing the result after an executor loss then reads the written
    files instead of replaying (possibly nondeterministic) upstream stages.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, label: str = "step") -> DataFrame:
    """Writes ``df`` as Parquet to the shared checkpoint folder and reads it back.

    Like ``materialize``, but readers see a plain table: its size is known to
    the optimizer, only the columns in use are read, and nothing of the plan
    before it is carried along. Iterative jobs need the latter.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
