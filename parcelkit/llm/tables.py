"""Small helpers that the operators of this package share."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Texts handed to a worker's code at once, by number and by bytes; bounds its memory.
SLICE_ROWS = 256
SLICE_BYTES = 4 << 20


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


#: Called to free what a worker remembers from earlier tasks.
MEMORIES: list[Callable[[], None]] = []


def free_memories() -> None:
    """Workers are used again for other jobs, and what made one job fast only fills the memory of the next."""
    for free in MEMORIES:
        free()


def text_batches(batches: Iterator[pa.RecordBatch], remembers: bool = False) -> Iterator[tuple[pa.Array, pa.Array]]:
    """The first two columns of each batch, in slices of bounded size (one text at least). Only tasks that use
    what earlier ones have remembered let the worker keep it."""
    if not remembers:
        free_memories()
    for batch in batches:
        ids, texts = batch.column(0), batch.column(1)
        start = 0
        while start < len(ids):
            rows = min(SLICE_ROWS, len(ids) - start)
            while rows > 1 and texts.slice(start, rows).nbytes > SLICE_BYTES:
                rows //= 2
            yield ids.slice(start, rows), texts.slice(start, rows)
            start += rows


def sampled(rows: DataFrame, id_column: str, share: float) -> DataFrame:
    """About this share of the rows, chosen by a hash of their id: the same ones at every run. The whole hash
    is compared, so the smallest share of a large table still selects rows."""
    if share >= 1:
        return rows
    return rows.where(F.xxhash64(id_column) < int(share * 2.0**64) - 2**63)


def record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(schema)
    return pa.record_batch([pa.array(column, field.type) for column, field in zip(columns, schema)], schema)


def shared_folder(spark: SparkSession) -> str:
    """The folder that the cluster names for checkpoints, which all its machines can reach.

    Only where none is configured, as on a single machine, a new temporary one is set.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(spark.conf.get("spark.checkpoint.dir", None) or tempfile.mkdtemp(prefix="checkpoints-"))
    return context.getCheckpointDir()


def checkpointed(frame: DataFrame) -> DataFrame:
    """Write the rows to the shared folder and read them from there: later steps never repeat the
    work before, and lost executors take nothing with them."""
    shared_folder(frame.sparkSession)
    return frame.checkpoint(eager=True)


def stored(frame: DataFrame, options: dict[str, str] | None = None) -> DataFrame:
    """Like `checkpointed`, for tables that are joined: written as files, their size is known, so that
    Spark can tell whether a table is small enough to be sent to all tasks. `options` are Parquet settings."""
    path = f"{shared_folder(frame.sparkSession)}/{uuid.uuid4()}"
    frame.write.options(**(options or {})).parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
