"""Where jobs keep their own intermediate and sink data.

Jobs that write (stream sinks, iterative plans, incremental tables) work under the shared folder
the session names in ``spark.checkpoint.dir``. That folder must be visible to every executor, so
no job falls back to a machine-local temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job-owned tables, from the session.

    On a cluster the setting is required. A single-machine session (``local`` master) without
    it gets a fresh folder of its own, recorded in the session so later jobs share it.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set: jobs that write need a folder every executor sees"
            )
        root = tempfile.mkdtemp(prefix="changeflow-")
        spark.conf.set(CHECKPOINT_CONF, root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root, unique to one run of one job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
