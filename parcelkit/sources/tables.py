"""Readers for the input tables, each with its declared schema.

Reading with an explicit schema keeps a drifting file from silently changing
types downstream, and lets Spark prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from parcelkit.session import join_path

# The property roll's 77 attribute columns, in the roll's own order.
ROLL_COLUMNS = [
    "assessment_date", "basements", "beginning_point", "book_and_page", "building_code",
    "building_code_description", "category_code", "category_code_description", "census_tract",
    "central_air", "cross_reference", "date_exterior_condition", "depth", "exempt_building",
    "exempt_land", "exterior_condition", "fireplaces", "frontage", "fuel", "garage_spaces",
    "garage_type", "general_construction", "geographic_ward", "homestead_exemption",
    "house_extension", "house_number", "interior_condition", "location", "mailing_address_1",
    "mailing_address_2", "mailing_care_of", "mailing_city_state", "mailing_street", "mailing_zip",
    "market_value", "market_value_date", "number_of_bathrooms", "number_of_bedrooms",
    "number_of_rooms", "number_stories", "off_street_open", "other_building", "owner_1", "owner_2",
    "parcel_number", "parcel_shape", "quality_grade", "recording_date", "registry_number",
    "sale_date", "sale_price", "separate_utilities", "sewer", "site_type", "state_code",
    "street_code", "street_designation", "street_direction", "street_name", "suffix",
    "taxable_building", "taxable_land", "topography", "total_area", "total_livable_area",
    "type_heater", "unfinished", "unit", "utility", "view_type", "year_built",
    "year_built_estimate", "zip_code", "zoning", "pin", "objectid", "geog",
]

# The seven fields of a yearly assessment record.
HISTORY_COLUMNS = [
    "exempt_building", "exempt_land", "market_value", "parcel_number",
    "taxable_building", "taxable_land", "year",
]

# Attribute keys of a parcel feature.
PARCEL_ATTRIBUTES = ["brt_id", "address", "num_accounts"]

PROPERTY_RECORDS_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in ROLL_COLUMNS]
    + [T.StructField("extracted_at", T.TimestampType())]
)

ASSESSMENT_HISTORY_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in HISTORY_COLUMNS]
    + [T.StructField("extracted_at", T.TimestampType())]
)

PARCEL_SHAPES_SCHEMA = T.StructType([
    T.StructField("parcel_id", T.LongType()),
    T.StructField("brt_id", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("gross_area", T.StringType()),
    T.StructField("num_accounts", T.IntegerType()),
    T.StructField("geog", T.StringType()),
])

ROLL_PAGES_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("page_no", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

PARCEL_UPDATES_SCHEMA = T.StructType([
    T.StructField("update_id", T.LongType()),
    T.StructField("parcel_id", T.LongType()),
    T.StructField("removed", T.BooleanType()),
    T.StructField("brt_id", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("gross_area", T.StringType()),
    T.StructField("num_accounts", T.IntegerType()),
    T.StructField("geog", T.StringType()),
    T.StructField("extracted_at", T.TimestampType()),
])

SCHEMAS = {
    "property_records": PROPERTY_RECORDS_SCHEMA,
    "assessment_history": ASSESSMENT_HISTORY_SCHEMA,
    "parcel_shapes": PARCEL_SHAPES_SCHEMA,
    "roll_pages": ROLL_PAGES_SCHEMA,
    "parcel_updates": PARCEL_UPDATES_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` (a Parquet file or folder) under ``data_dir``."""
    return join_path(data_dir, f"{name}.parquet")


def spread(df: DataFrame) -> DataFrame:
    """Spread an input with fewer splits than the cluster has cores.

    A small table stored as one Parquet row group is read by a single task, so
    all row-level work before the first shuffle would run on one core. Such an
    input is dealt round-robin over the default parallelism; a large input
    (more splits than cores) is left exactly as the scan produces it. Columns
    are still pruned at the scan, so only the columns used are moved.
    """
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without the RDD API (Spark Connect) read inputs as scanned.
        return df
    return df.repartition(cores) if splits < cores else df


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the input tables with its declared schema."""
    return spread(spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name)))


def property_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "property_records")


def assessment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "assessment_history")


def parcel_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "parcel_shapes")


def roll_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "roll_pages")


def parcel_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "parcel_updates")
