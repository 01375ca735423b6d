"""Writers: tables, JSON Lines and small named files.

Every writer goes through Spark or the Hadoop FileSystem of the target path, so
the same code writes to a local folder in tests and to shared storage on a
cluster.
"""

from __future__ import annotations

import time
import uuid

from pyarrow import fs as pafs
from pyspark.sql import DataFrame, SparkSession

from parcelkit.session import join_path


#: Parquet settings for tables in which many rows repeat one long text, as the outline of a housing complex. Sizes are
#: looked at often enough that neither a page nor a row group, of which readers hold a part at once, grows far
#: beyond its limit, and the texts of a row group are stored once each.
LONG_TEXTS = {
    "parquet.page.size.row.check.max": "100",
    "parquet.block.size": str(16 << 20),
    "parquet.dictionary.page.size": str(16 << 20),
}
#: Parquet settings for tables whose single values take up to some megabytes, as parts of map tiles. A row group's limit
#: counts compressed bytes while readers hold it uncompressed, and such values may shrink to a twentieth.
LARGE_VALUES = {
    "parquet.page.size.row.check.min": "10",
    "parquet.page.size.row.check.max": "10",
    "parquet.block.size": str(1 << 20),
    "parquet.dictionary.page.size": str(1 << 20),
}


def new_version(path: str) -> str:
    """A folder for the next version of what is published at ``path``; names ascend with time."""
    return join_path(path, f"v={time.time_ns():020d}-{uuid.uuid4().hex[:8]}")


def latest_version(spark: SparkSession, path: str) -> str | None:
    """The newest complete version below ``path``, or None before the first one.

    A version counts once its _SUCCESS marker is there, so a failed or running write
    leaves readers on the version before it.
    """
    fs, root, jvm = _hadoop_fs(spark, path)
    if not fs.exists(root):
        return None
    names = sorted((s.getPath().getName() for s in fs.listStatus(root) if s.getPath().getName().startswith("v=")), reverse=True)
    return next((join_path(path, n) for n in names if fs.exists(jvm.org.apache.hadoop.fs.Path(root, f"{n}/_SUCCESS"))), None)


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None, settings: dict[str, str] = LONG_TEXTS) -> str:
    """Write ``df`` as the next Parquet version of ``path`` and return the version's folder.

    Earlier versions stay, for jobs that still read them.
    """
    version = new_version(path)
    writer = df.write.options(**settings)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(version)
    return version


def write_json_lines(df: DataFrame, path: str) -> str:
    """The next version of ``path``: one JSON object per line, NULL fields written as null."""
    version = new_version(path)
    df.write.option("ignoreNullFields", "false").json(version)
    return version


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath, jvm


def exists(spark: SparkSession, path: str) -> bool:
    fs, target, _ = _hadoop_fs(spark, path)
    return fs.exists(target)


def write_small_file(spark: SparkSession, path: str, content: str) -> None:
    """Write one small text document (a chart config) to ``path``, replacing it.

    The content is computed before the file is opened, so a failed job leaves
    the previous document in place.
    """
    fs, target, _ = _hadoop_fs(spark, path)
    out = fs.create(target, True)
    try:
        out.write(bytearray(content.encode("utf-8")))
    finally:
        out.close()


def read_small_file(spark: SparkSession, path: str) -> str | None:
    """The text of a small file, or None when it does not exist."""
    fs, target, jvm = _hadoop_fs(spark, path)
    if not fs.exists(target):
        return None
    stream = fs.open(target)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def arrow_filesystem(root: str) -> tuple[pafs.FileSystem, str]:
    """The PyArrow filesystem of a folder and the folder's path in it, for files that tasks write themselves."""
    plain = root[len("file:"):] if root.startswith("file:") and not root.startswith("file://") else root
    return pafs.FileSystem.from_uri(plain if "://" in plain else "file://" + plain)
