"""Where jobs keep their outputs, logs and streaming checkpoints.

Jobs write under the folder named by ``spark.checkpoint.dir``, which on a cluster
must be shared storage every executor can reach. When it is unset and Spark runs
in local mode (tests, a laptop), a fresh temporary folder is created and set as the
SparkContext checkpoint dir; on a cluster an unset checkpoint dir is an error.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_PACKAGE_DIR = "pledgeflow"


def work_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder for job outputs")
        root = tempfile.mkdtemp(prefix="pledgeflow-")
        spark.sparkContext.setCheckpointDir(root)
    return root


def job_dir(spark: SparkSession, job: str) -> str:
    """Stable folder of one job; restartable jobs keep their logs and state here."""
    return os.path.join(work_root(spark), _PACKAGE_DIR, job)


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder no earlier run has used, for outputs that must never overwrite a read path."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return os.path.join(job_dir(spark, job), f"run-{stamp}-{uuid.uuid4().hex[:8]}")
