"""Session settings the jobs rely on, and the shared checkpoint folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job assumes: UTC wall clock, ANSI arithmetic, adaptive execution
# (partition coalescing and skew-join splitting at runtime).
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.datetimeRebaseModeInWrite": "CORRECTED",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "marktspur", extra: dict | None = None) -> SparkSession:
    """A session with the job defaults; the web UI stays off."""
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.driver.memory", "8g"))
    for key, value in {**SESSION_DEFAULTS, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession, fallback: str | None = None) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to storage every executor can reach.  Only when it
    is unset (local tests) is ``fallback`` installed as the session's setting.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        root = configured
    else:
        if fallback is None:
            raise ValueError("spark.checkpoint.dir is not set and no fallback was given")
        root = fallback
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def shared_root(spark: SparkSession) -> str:
    """The checkpoint root; in local mode a fresh temporary folder if none is set.

    A cluster must name shared storage in ``spark.checkpoint.dir``: a folder local to
    one machine is not visible to the executors, so there the setting is required.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return checkpoint_root(spark, configured)
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
    return checkpoint_root(spark, tempfile.mkdtemp(prefix="marktspur-"))


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh sub-folder of the checkpoint root for one job's intermediate tables."""
    return os.path.join(shared_root(spark), f"{label}-{uuid.uuid4().hex[:12]}")
