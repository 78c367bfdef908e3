"""Shared scratch space for job outputs and streaming checkpoints.

Jobs that write intermediate tables or checkpoints put them under the folder
the session names in ``spark.checkpoint.dir`` (a shared file system or object
store on a cluster), each run in a fresh sub-folder, so that a lost executor
or a restarted driver can still read them.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    On a cluster it must be configured (``spark.checkpoint.dir``). A local
    session, where driver and executors share one machine, gets a fresh
    temporary folder when none is set.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="changelake-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder path for one run of the job ``name``."""
    return f"{checkpoint_root(spark)}/changelake/{name}-{uuid.uuid4().hex[:12]}"
