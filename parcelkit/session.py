"""Session helpers: sensible defaults for the jobs and shared locations."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "parcelkit", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the defaults the jobs are tuned for.

    On a cluster pass no master; the launcher supplies it. Extra settings are
    given as keyword arguments with dots replaced by double underscores, or
    through ``spark-defaults.conf``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from the running session (``spark.checkpoint.dir`` or a directory set
    with ``SparkContext.setCheckpointDir``). Jobs never invent a machine-local
    folder: without a configured location they stop with a clear error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a shared folder before running this job"
    )


def warehouse_dir(spark: SparkSession) -> str:
    """Root under which the jobs publish tables and files.

    ``parcelkit.output.dir`` when set, else the session's ``spark.sql.warehouse.dir``.
    """
    root = spark.conf.get("parcelkit.output.dir", None) or spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def join_path(root: str, *parts: str) -> str:
    """Join path segments of a local path or a URI with forward slashes."""
    if "://" in root or root.startswith("file:"):
        return "/".join([root.rstrip("/"), *[p.strip("/") for p in parts]])
    return os.path.join(root, *parts)
