"""Typed inputs shared by the jobs."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelkit.functions import parsing as p
from parcelkit.operators import core, current, parcels
from parcelkit.session import join_path, warehouse_dir
from parcelkit.sources import files, keyed, tables


def output_path(spark: SparkSession, layer: str, name: str) -> str:
    """Where a published table or file set lives: <output root>/<layer>/<name>."""
    return join_path(warehouse_dir(spark), layer, name)


def store(spark: SparkSession, df: DataFrame, layer: str, name: str, partition_by: list[str] | None = None) -> str:
    """Store ``df`` as the next version of ``layer/name`` and return the version's folder."""
    return files.replace_table(df, output_path(spark, layer, name), partition_by)


def publish(spark: SparkSession, df: DataFrame, layer: str, name: str,
            partition_by: list[str] | None = None) -> DataFrame:
    """Store ``df`` as the next version of ``layer/name`` and return that version read back.

    Jobs that run side by side never write to files that another one reads. An empty table
    partitioned by a column has no file, so the version is read with the columns of ``df``.
    """
    return spark.read.schema(df.schema).parquet(store(spark, df, layer, name, partition_by)).select(*df.columns)


def merge(spark: SparkSession, data_dir: str, rows: DataFrame, name: str, keys: list[str], order: list[str]) -> DataFrame:
    """Merge ``rows`` by key into the stored table ``core/name`` that belongs to ``data_dir``; returns all of it."""
    owner = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:16]
    return keyed.merge_by_key(rows, output_path(spark, "core", f"{name}/{owner}"), keys, order)


def published(spark: SparkSession, layer: str, name: str) -> DataFrame | None:
    """The newest stored version of ``layer/name``, or None when there is none yet."""
    version = files.latest_version(spark, output_path(spark, layer, name))
    return None if version is None else spark.read.parquet(version)


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed history (money, year) with property_id, one row per source row."""
    return core.typed_history(tables.assessment_history(spark, data_dir))


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.property_records(spark, data_dir)


def shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.parcel_shapes(spark, data_dir)


def current_parcels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Today's parcel shapes: the registry's later changes and withdrawals merged into the stored table."""
    states = parcels.parcel_states(shapes(spark, data_dir), tables.parcel_updates(spark, data_dir))
    return parcels.present(merge(spark, data_dir, states, "current_parcels", ["parcel_id"], parcels.STATE_ORDER))


def pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.roll_pages(spark, data_dir)


def current_from_roll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current values from the roll itself: each parcel's latest certified market value.

    Used where the map and charts need a current value without a fitted model
    (property_id, assessed_value); the model's predictions have the same shape.
    """
    cur = current.current_values(records(spark, data_dir))
    return cur.select("property_id", F.col("current_value").alias("assessed_value"))


def current_with(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current values with the same record's ZIP code and census tract, trimmed.

    Records tied on load time and value are settled by the greater ZIP code,
    then census tract, so every summary by area sees the same record.
    """
    extra = {"zip_code": p.trimmed("zip_code"), "census_tract": p.trimmed("census_tract")}
    return current.current_values(records(spark, data_dir), extra)
