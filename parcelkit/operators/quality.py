"""Data-quality reports: nothing here removes or repairs a row, it only reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelkit.functions import geometry as geo
from parcelkit.functions import parsing as p

# Sales at or below this price are nominal transfers, not market transactions.
NOMINAL_SALE_LIMIT = 1000


def _duplicates(df: DataFrame, table_name: str, keys: list[str], label) -> DataFrame:
    """Keys with more than one row, with their row count and distinct full rows.

    Exact repeats are first folded to (key, full row, count) by a partial
    aggregate, so a key repeated millions of times moves as a handful of rows.
    ``label`` renders the key columns as the reported ``key_value`` text.
    """
    full = F.struct(*[F.col(c) for c in df.columns])
    folded = df.groupBy(*keys, full.alias("_row")).agg(F.count(F.lit(1)).alias("_n"))
    per_key = folded.groupBy(*keys).agg(
        F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
    )
    return per_key.where(F.col("rows") > 1).select(
        F.lit(table_name).alias("table_name"), label.alias("key_value"),
        F.col("rows").cast("bigint").alias("rows"), F.col("distinct_rows").cast("bigint").alias("distinct_rows"),
    )


def duplicate_key_report(records: DataFrame, history: DataFrame, shapes: DataFrame) -> DataFrame:
    """Keys that occur more than once where one row per key is intended, per table."""
    return (
        _duplicates(records, "property_records", ["parcel_number"], F.col("parcel_number"))
        .unionByName(_duplicates(shapes.where(F.col("brt_id").isNotNull()), "parcel_shapes", ["brt_id"], F.col("brt_id")))
        .unionByName(_duplicates(history, "assessment_history", ["parcel_number", "year"], history_key()))
    )


def history_key():
    """'parcel|year' with both parts as given; without the bar when the year is NULL, so that
    an empty year and a missing one stay two keys."""
    return F.concat_ws("|", "parcel_number", "year")


def value_component_check(history_typed: DataFrame) -> DataFrame:
    """History rows whose taxable and exempt parts do not add up to the market value."""
    parts = ["taxable_land", "taxable_building", "exempt_land", "exempt_building"]
    present = F.col("market_value").isNotNull()
    for c in parts:
        present = present & F.col(c).isNotNull()
    parts_sum = (F.col("taxable_land") + F.col("taxable_building") + F.col("exempt_land") + F.col("exempt_building"))
    return history_typed.where(present & (parts_sum != F.col("market_value"))).select(
        "parcel_number", "year", "market_value",
        parts_sum.cast("decimal(18,2)").alias("parts_sum"),
        (F.col("market_value") - parts_sum).cast("decimal(18,2)").alias("difference"),
    )


def nominal_sale_flags(records: DataFrame, limit: int = NOMINAL_SALE_LIMIT) -> DataFrame:
    """Roll rows whose sale price is at most ``limit``: nominal transfers to exclude from studies."""
    price = p.money("sale_price")
    return records.select("parcel_number", "sale_date", price.alias("sale_price")).where(
        F.col("sale_price").isNotNull() & (F.col("sale_price") <= limit)
    )


def properties_without_parcel(records: DataFrame, shapes: DataFrame) -> DataFrame:
    """Roll parcel numbers with no parcel shape, with their record counts."""
    counts = records.groupBy("parcel_number").agg(F.count(F.lit(1)).alias("records"))
    keys = shapes.where(F.col("brt_id").isNotNull()).select(F.col("brt_id").alias("parcel_number")).distinct()
    return counts.join(keys, "parcel_number", "left_anti")


def parcels_without_property(shapes: DataFrame, records: DataFrame) -> DataFrame:
    """Parcel shapes with no key, or a key that matches no roll record."""
    keys = records.select(F.col("parcel_number").alias("brt_id")).distinct()
    unknown = shapes.where(F.col("brt_id").isNotNull()).join(keys, "brt_id", "left_anti").select(
        "parcel_id", "brt_id", F.lit("unknown key").alias("reason")
    )
    no_key = shapes.where(F.col("brt_id").isNull()).select("parcel_id", "brt_id", F.lit("no key").alias("reason"))
    return no_key.unionByName(unknown)


def invalid_geometry_report(shapes: DataFrame, records: DataFrame) -> DataFrame:
    """Parcel outlines and roll points whose geometry is missing or unusable."""
    # The problem passes through a generator, so that no filter on it is moved below the exchange that spreads
    # the input, where every text would be parsed again.
    parcels = geo.with_polygon(shapes, "geog", "_parts", problem_out="problem").select(
        F.lit("parcel_shapes").alias("table_name"),
        F.col("parcel_id").cast("string").alias("row_ref"),
        F.explode_outer(F.array("problem")).alias("problem"),
    )
    points = geo.with_point_problem(records.select("parcel_number", "geog"), "geog", "problem").select(
        F.lit("property_records").alias("table_name"),
        F.col("parcel_number").alias("row_ref"),
        F.explode_outer(F.array("problem")).alias("problem"),
    )
    return parcels.where(F.col("problem").isNotNull()).unionByName(points.where(F.col("problem").isNotNull()))


def load_volume_by_week(records: DataFrame, history: DataFrame) -> DataFrame:
    """Rows and unreadable market values per table and Monday-starting load week."""

    def weekly(df: DataFrame, name: str) -> DataFrame:
        week = F.date_trunc("week", F.col("extracted_at")).cast("date")
        return df.groupBy(week.alias("load_week")).agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum(p.failed(F.col("market_value"), p.money("market_value"))).alias("bad_value"),
        ).select(
            F.lit(name).alias("table_name"), "load_week",
            F.col("rows").cast("bigint").alias("rows"), F.col("bad_value").cast("bigint").alias("bad_value"),
        )

    return weekly(records, "property_records").unionByName(weekly(history, "assessment_history"))
