"""Data-quality jobs over the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelkit.operators import history as hist_ops
from parcelkit.operators import quality
from parcelkit.plans import inputs, sqltext


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_key_report(
        inputs.records(spark, data_dir),
        inputs.tables.assessment_history(spark, data_dir),
        inputs.shapes(spark, data_dir),
    )


def value_component_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.value_component_check(inputs.history(spark, data_dir))


def nominal_sale_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.nominal_sale_flags(inputs.records(spark, data_dir))


def properties_without_parcel(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.properties_without_parcel(inputs.records(spark, data_dir), inputs.shapes(spark, data_dir))


def parcels_without_property(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.parcels_without_property(inputs.shapes(spark, data_dir), inputs.records(spark, data_dir))


def invalid_geometry_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.invalid_geometry_report(inputs.shapes(spark, data_dir), inputs.records(spark, data_dir))


def load_volume_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.load_volume_by_week(
        inputs.records(spark, data_dir), inputs.tables.assessment_history(spark, data_dir)
    )


def history_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return hist_ops.history_gap_report(inputs.history(spark, data_dir))


def conflicting_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    return hist_ops.conflicting_restatements(inputs.history(spark, data_dir))


# ---------------------------------------------------------------- reference SQL (DuckDB)

VALUE_COMPONENT_CHECK_SQL = f"""
WITH h AS ({sqltext.TYPED_HISTORY})
SELECT parcel_number, year, market_value,
       CAST(taxable_land + taxable_building + exempt_land + exempt_building AS DECIMAL(18,2)) AS parts_sum,
       CAST(market_value - (taxable_land + taxable_building + exempt_land + exempt_building) AS DECIMAL(18,2)) AS difference
FROM h
WHERE market_value IS NOT NULL AND taxable_land IS NOT NULL AND taxable_building IS NOT NULL
  AND exempt_land IS NOT NULL AND exempt_building IS NOT NULL
  AND taxable_land + taxable_building + exempt_land + exempt_building <> market_value"""

NOMINAL_SALE_FLAGS_SQL = f"""
SELECT parcel_number, sale_date, {sqltext.money('sale_price')} AS sale_price
FROM property_records WHERE {sqltext.money('sale_price')} <= 1000"""

PROPERTIES_WITHOUT_PARCEL_SQL = """
SELECT parcel_number, count(*) AS records FROM property_records r
WHERE NOT EXISTS (SELECT 1 FROM parcel_shapes p WHERE p.brt_id = r.parcel_number)
GROUP BY parcel_number"""

PARCELS_WITHOUT_PROPERTY_SQL = """
SELECT parcel_id, brt_id, CASE WHEN brt_id IS NULL THEN 'no key' ELSE 'unknown key' END AS reason
FROM parcel_shapes p
WHERE brt_id IS NULL OR NOT EXISTS (SELECT 1 FROM property_records r WHERE r.parcel_number = p.brt_id)"""

DUPLICATE_KEY_REPORT_SQL = """
SELECT 'property_records' AS table_name, parcel_number AS key_value, count(*) AS rows,
       count(DISTINCT r) AS distinct_rows
FROM property_records r GROUP BY parcel_number HAVING count(*) > 1
UNION ALL
SELECT 'parcel_shapes', brt_id, count(*), count(DISTINCT p) FROM parcel_shapes p
WHERE brt_id IS NOT NULL GROUP BY brt_id HAVING count(*) > 1
UNION ALL
SELECT 'assessment_history', concat_ws('|', parcel_number, year), count(*), count(DISTINCT a)
FROM assessment_history a GROUP BY parcel_number, year HAVING count(*) > 1"""

LOAD_VOLUME_BY_WEEK_SQL = f"""
SELECT 'property_records' AS table_name, CAST(date_trunc('week', extracted_at) AS DATE) AS load_week,
       count(*) AS rows, count(*) FILTER (WHERE market_value IS NOT NULL AND {sqltext.money('market_value')} IS NULL) AS bad_value
FROM property_records GROUP BY 2
UNION ALL
SELECT 'assessment_history', CAST(date_trunc('week', extracted_at) AS DATE), count(*),
       count(*) FILTER (WHERE market_value IS NOT NULL AND {sqltext.money('market_value')} IS NULL)
FROM assessment_history GROUP BY 2"""

HISTORY_GAP_REPORT_SQL = f"""
WITH h AS ({sqltext.TYPED_HISTORY}),
y AS (SELECT DISTINCT parcel_number, year FROM h WHERE year IS NOT NULL),
b AS (SELECT parcel_number, min(year) AS lo, max(year) AS hi FROM y GROUP BY parcel_number)
SELECT b.parcel_number, CAST(g AS INTEGER) AS missing_year
FROM b, range(b.lo + 1, b.hi) t(g)
WHERE NOT EXISTS (SELECT 1 FROM y WHERE y.parcel_number = b.parcel_number AND y.year = g)"""

CONFLICTING_RESTATEMENTS_SQL = f"""
WITH h AS ({sqltext.TYPED_HISTORY}),
g AS (SELECT parcel_number, year,
             count(DISTINCT market_value) + max(CASE WHEN market_value IS NULL THEN 1 ELSE 0 END) AS "values"
      FROM h WHERE year IS NOT NULL GROUP BY parcel_number, year),
l AS (SELECT parcel_number, year, market_value AS latest_value,
             row_number() OVER (PARTITION BY parcel_number, year
                                ORDER BY extracted_at DESC NULLS LAST, market_value DESC NULLS LAST) AS rn
      FROM h WHERE year IS NOT NULL)
SELECT g.parcel_number, g.year, g."values", l.latest_value
FROM g JOIN l ON g.parcel_number = l.parcel_number AND g.year = l.year AND l.rn = 1
WHERE g."values" >= 2"""

INVALID_GEOMETRY_REPORT_SQL = f"""
WITH p AS (
  SELECT 'parcel_shapes' AS table_name, CAST(parcel_id AS VARCHAR) AS row_ref, geog,
         {sqltext.polygon_vertices('geog')} AS vs FROM parcel_shapes),
r AS (
  SELECT 'property_records' AS table_name, parcel_number AS row_ref, geog,
         CASE WHEN json_valid(geog) AND json_extract_string(geog, '$.type') = 'Point'
              THEN TRY_CAST(json_extract(geog, '$.coordinates') AS DOUBLE[]) END AS pt
  FROM property_records)
SELECT table_name, row_ref,
       CASE WHEN geog IS NULL OR (json_valid(geog) AND json_type(CAST(geog AS JSON)) = 'NULL') THEN 'missing'
            WHEN NOT json_valid(geog) THEN 'unparsable' ELSE 'wrong type' END AS problem
FROM p
WHERE geog IS NULL OR NOT json_valid(geog) OR vs IS NULL OR len(vs) = 0
   OR list_bool_or(list_transform(vs, lambda q: q IS NULL OR len(q) < 2 OR q[1] IS NULL OR q[2] IS NULL))
UNION ALL
SELECT table_name, row_ref,
       CASE WHEN geog IS NULL OR (json_valid(geog) AND json_type(CAST(geog AS JSON)) = 'NULL') THEN 'missing'
            WHEN NOT json_valid(geog) THEN 'unparsable' ELSE 'wrong type' END
FROM r
WHERE geog IS NULL OR NOT json_valid(geog) OR pt IS NULL OR len(pt) < 2
   OR list_bool_or(list_transform(pt, lambda c: c IS NULL))"""
