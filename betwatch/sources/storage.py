"""Where jobs keep the tables, checkpoints and stream state they write.

All output goes below one shared folder that every executor can reach: the
folder the cluster names in ``spark.checkpoint.dir``. Jobs never fall back to
a machine-local temporary folder; without the setting they refuse to run.
"""

from __future__ import annotations

import hashlib
import json
import os

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by "
            "all executors so jobs can write their tables and checkpoints"
        )
    return path


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` write below the shared folder."""
    path = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(os.path.join(path, "rdd-checkpoints"))
    return path


def job_dir(spark: SparkSession, job: str, *inputs: object) -> str:
    """Stable output folder of ``job`` over its ``inputs`` (source folder and
    parameters), so a rerun replaces its own output and no other run's."""
    path = os.path.join(shared_dir(spark), "betwatch", job)
    if not inputs:
        return path
    return os.path.join(path, hashlib.sha1(json.dumps(inputs, default=str).encode()).hexdigest()[:16])
