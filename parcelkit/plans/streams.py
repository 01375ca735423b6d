"""Streaming jobs run to completion over the files present now (availableNow).

Progress lives beside the output, under the durable output root, and both are keyed
by the source. Running a job again, also in a new session, resumes it: no file is
counted twice and none is lost.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

from parcelkit.plans import charts, inputs
from parcelkit.plans import history as history_plans
from parcelkit.plans import pages as page_plans
from parcelkit.session import join_path
from parcelkit.sources import files
from parcelkit.sources.tables import table_path
from parcelkit.streaming import jobs, versioned


def _locations(spark: SparkSession, name: str, data_dir: str) -> tuple[str, str]:
    """(sink table, checkpoint) of a stream over ``data_dir``.

    The sink records which checkpoint generation feeds it. A sink with no
    complete version starts a new generation, so a checkpoint left behind by a
    removed sink is never resumed into an empty table; a sink with versions
    resumes its own checkpoint.
    """
    table_root = inputs.output_path(spark, "streams", name)
    digest = hashlib.sha1(f"{data_dir}|{table_root}".encode()).hexdigest()[:16]
    table = join_path(table_root, digest)
    marker = join_path(table, "_generation")
    generation = files.read_small_file(spark, marker)
    if generation is None or versioned.latest_version(spark, table) is None:
        generation = uuid.uuid4().hex
        files.write_small_file(spark, marker, generation)
    return table, join_path(table, "_progress", generation.strip())


def _files(data_dir: str, name: str) -> str:
    """Glob of a table's files: the table file itself and any later extracts beside it."""
    return table_path(data_dir, name).replace(f"{name}.parquet", f"{name}*.parquet")


def streaming_property_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    table, ckpt = _locations(spark, "current_properties", data_dir)
    jobs.property_upsert_stream(spark, _files(data_dir, "property_records"), table, ckpt).awaitTermination()
    return versioned.read_latest(spark, table).select(*jobs.CURRENT_COLUMNS)


def streaming_tax_year_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    table, ckpt = _locations(spark, "tax_year_assessment_bins", data_dir)
    jobs.tax_year_bins_stream(spark, _files(data_dir, "assessment_history"), table, ckpt).awaitTermination()
    return versioned.read_latest(spark, table).select("tax_year", "lower_bound", "upper_bound", "number_properties")


def streaming_page_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared page records kept current as fetches arrive; bad fetches quarantined by a second stream."""
    table, ckpt = _locations(spark, "page_records", data_dir)
    files_glob = _files(data_dir, "roll_pages")
    quarantine = jobs.page_quarantine_stream(spark, files_glob, join_path(table, "quarantine"), join_path(ckpt, "quarantine"))
    jobs.page_ingest_stream(spark, files_glob, table, join_path(ckpt, "records")).awaitTermination()
    quarantine.awaitTermination()
    return versioned.read_latest(spark, table).select(*jobs.INGEST_COLUMNS)


# ---------------------------------------------------------------- reference SQL (DuckDB)
# A stream's final table equals its batch job's result over the same files.

STREAMING_PROPERTY_UPSERT_SQL = history_plans.UPSERT_CURRENT_PROPERTIES_SQL
STREAMING_TAX_YEAR_BINS_SQL = charts.TAX_YEAR_ASSESSMENT_BINS_SQL

STREAMING_PAGE_INGEST_SQL = f"""
SELECT 'properties' AS source, page_id, feature_index, parcel_number AS parcel_key, geog
FROM ({page_plans.PREPARE_PROPERTY_FEATURES_SQL})
UNION ALL
SELECT 'assessments', page_id, feature_index, parcel_number, NULL FROM ({page_plans.PREPARE_ASSESSMENT_FEATURES_SQL})
UNION ALL
SELECT 'parcels', page_id, feature_index, brt_id, geog FROM ({page_plans.PREPARE_PARCEL_FEATURES_SQL})"""
