"""Session settings the jobs rely on, and the shared folder they write to."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Hash keys embed timestamp text, and quote dates are UTC calendar dates.
_SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the settings every job depends on (UTC above all)."""
    for key, value in _SESSION_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written intermediate tables.

    It is read from ``spark.checkpoint.dir``. Only a local-mode session without
    that setting gets a fresh folder of its own; a cluster session must name a
    shared folder, since executors cannot see a machine-local one.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder all "
                "executors share before running jobs that write"
            )
        root = tempfile.mkdtemp(prefix="fxvault-")
        spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the checkpoint root for one job run."""
    run = f"{label}-{uuid.uuid4().hex[:12]}"
    return os.path.join(checkpoint_root(spark), "fxvault-runs", run)
