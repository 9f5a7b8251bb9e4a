"""Session-level helpers: where jobs may write their working tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

WORK_DIR_CONF = "spark.checkpoint.dir"


def work_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and working tables.

    It is read from ``spark.checkpoint.dir``.  Only when the session names none
    (a local session, as in tests) is a fresh local folder created and set.
    """
    root = spark.conf.get(WORK_DIR_CONF, None)
    if not root:
        sc = spark.sparkContext
        root = sc.getCheckpointDir() if sc.getCheckpointDir() else None
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(f"set {WORK_DIR_CONF} to a shared folder for working tables")
        root = tempfile.mkdtemp(prefix="candlestack-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under :func:`work_root` for one run."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so that local paths can be listed with ``os``."""
    return path[len("file:"):] if path.startswith("file:") else path
