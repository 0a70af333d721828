"""Where jobs keep what they write: checkpoints, result tables, ledgers.

Everything goes under the shared folder that the cluster names in
``spark.checkpoint.dir``, so that any executor can read it back after another
one is lost. Each run takes a fresh sub-folder, so a run never has to delete
anything it did not write itself.

On a local session with no checkpoint folder configured (a laptop, a test) a
fresh temporary folder is created and registered as the checkpoint folder; on
a cluster the setting is required.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    configured = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    if sc.master.startswith("local"):
        local = tempfile.mkdtemp(prefix="playlytics-")
        sc.setCheckpointDir(local)
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set: point it at a folder every executor can reach"
    )


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unused folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/playlytics/{label}-{uuid.uuid4().hex}"
