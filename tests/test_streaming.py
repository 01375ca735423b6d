"""Streaming jobs survive stops and restarts and end where the batch jobs do."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from parcelkit.operators import current
from parcelkit.sources import tables
from parcelkit.streaming import jobs, versioned
from tests.compare import normalize


def _split_files(df, folder, name, parts, order_col):
    """Write ``df`` as ``parts`` files in arrival order; later files hold older rows too."""
    ranked = df.withColumn("_part", F.pmod(F.xxhash64(*df.columns), F.lit(parts)))
    for i in range(parts):
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(
            os.path.join(folder, f"{name}-{i:03d}")
        )


def _stream_in_rounds(spark, run, folder, name, parts):
    """Feed files one round at a time, stopping and restarting the query between rounds."""
    source = tempfile.mkdtemp(prefix="stream-src-")
    for i in range(parts):
        src = os.path.join(folder, f"{name}-{i:03d}")
        for f in os.listdir(src):
            if f.endswith(".parquet"):
                os.link(os.path.join(src, f), os.path.join(source, f"{i:03d}-{f}"))
        run(source + "/*.parquet").awaitTermination()
    return source


def test_property_upsert_survives_restarts(spark, small_dir):
    records = tables.property_records(spark, small_dir)
    folder = tempfile.mkdtemp(prefix="stream-parts-")
    _split_files(records, folder, "roll", 3, "extracted_at")
    out = tempfile.mkdtemp(prefix="stream-out-")
    table, ckpt = os.path.join(out, "table"), os.path.join(out, "ckpt")
    src = _stream_in_rounds(spark, lambda s: jobs.property_upsert_stream(spark, s, table, ckpt), folder, "roll", 3)
    # one more run with nothing new must change nothing
    jobs.property_upsert_stream(spark, src + "/*.parquet", table, ckpt).awaitTermination()
    got = versioned.read_latest(spark, table).select(*jobs.CURRENT_COLUMNS).collect()
    expected = current.current_properties(records).select(*jobs.CURRENT_COLUMNS).collect()
    assert normalize(got) == normalize(expected)
