"""Session helpers: the shared work folder and fresh run folders inside it."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """The folder the cluster names in ``spark.checkpoint.dir``.

    Stage tables and checkpoints go there, because it is shared by all executors.  Only
    a local session without the setting gets a folder of its own.
    """
    sc = spark.sparkContext
    path = spark.conf.get(_CHECKPOINT_KEY, None) or sc.getConf().get(_CHECKPOINT_KEY, None)
    if not path:
        path = sc.getCheckpointDir()
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {_CHECKPOINT_KEY} to a folder every executor can reach")
        path = tempfile.mkdtemp(prefix="soliloquy-ckpt-")
        spark.conf.set(_CHECKPOINT_KEY, path)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the work folder for one run's stage tables."""
    return f"{checkpoint_dir(spark)}/soliloquy-runs/{name}-{uuid.uuid4().hex[:12]}"
