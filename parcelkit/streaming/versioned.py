"""Idempotent merges for streaming sinks, as numbered table versions.

Each micro-batch writes a complete new version ``<table>/v=<batch>`` built from
the newest earlier version and the batch's rows. A batch that is replayed after
a failure rewrites its own version from the same inputs, so the result is the
same; readers take the newest complete version (one with a _SUCCESS marker).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelkit.operators.common import join_null_safe
from parcelkit.session import join_path


def _versions(spark: SparkSession, table: str) -> list[int]:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(table)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    found = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v="):
            marker = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(marker):
                found.append(int(name[2:]))
    return sorted(found)


def latest_version(spark: SparkSession, table: str, before: int | None = None) -> int | None:
    versions = [v for v in _versions(spark, table) if before is None or v < before]
    return versions[-1] if versions else None


def read_latest(spark: SparkSession, table: str) -> DataFrame | None:
    """The newest complete version of ``table``, or None before the first batch."""
    v = latest_version(spark, table)
    return None if v is None else spark.read.parquet(join_path(table, f"v={v}"))


def _write(df: DataFrame, table: str, version: int) -> None:
    df.write.mode("overwrite").parquet(join_path(table, f"v={version}"))


def merge_by_key(spark: SparkSession, table: str, changes: DataFrame, keys: list[str], version: int) -> None:
    """New version = previous rows whose key is not in ``changes``, plus ``changes``."""
    prev_v = latest_version(spark, table, before=version)
    if prev_v is None:
        _write(changes, table, version)
        return
    prev = spark.read.parquet(join_path(table, f"v={prev_v}"))
    kept = join_null_safe(prev, changes.select(*keys).distinct(), keys, "left_anti")
    _write(kept.unionByName(changes.select(*prev.columns)), table, version)


def replace_groups(spark: SparkSession, table: str, rows: DataFrame, groups: DataFrame, keys: list[str],
                   version: int) -> None:
    """New version = previous rows outside ``groups`` plus ``rows`` (which may be empty for a group)."""
    prev_v = latest_version(spark, table, before=version)
    if prev_v is None:
        _write(rows, table, version)
        return
    prev = spark.read.parquet(join_path(table, f"v={prev_v}"))
    kept = join_null_safe(prev, groups.select(*keys).distinct(), keys, "left_anti")
    _write(kept.unionByName(rows.select(*prev.columns)), table, version)
