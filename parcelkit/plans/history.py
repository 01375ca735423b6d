"""History jobs: yearly values, series for the widget, changes and merges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelkit.functions import parsing as p
from parcelkit.operators import current, lineage
from parcelkit.operators import history as ops
from parcelkit.operators.maptable import latest_year_value
from parcelkit.plans import inputs, sqltext
from parcelkit.session import checkpoint_dir
from parcelkit.sources.tables import ROLL_COLUMNS

# Address text the history widget searches for when none is given.
DEFAULT_SEARCH = "2000 n orchard"
# Load time the audit snapshot is taken at when none is given.
DEFAULT_AS_OF = "2025-07-01 00:00:00"


def tax_year_assessments(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = ops.tax_year_assessments(inputs.history(spark, data_dir))
    return inputs.publish(spark, rows, "derived", "tax_year_assessments")


def assessment_history_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.assessment_history_series(ops.tax_year_assessments(inputs.history(spark, data_dir)))


def property_history_search(spark: SparkSession, data_dir: str, q: str = DEFAULT_SEARCH) -> DataFrame:
    """Matching properties first, then only their histories: the semi-join keeps the
    series build to the matched keys instead of every property."""
    records = inputs.records(spark, data_dir)
    hist = inputs.history(spark, data_dir)
    needle = " ".join(q.upper().split())
    keys = records.where(F.contains(p.normalized_text("location"), F.lit(needle))).select(
        F.col("parcel_number").alias("property_id")
    ).distinct()
    wanted = hist.join(keys, "property_id", "left_semi")
    series = ops.assessment_history_series(ops.tax_year_assessments(wanted))
    return ops.property_history_search(records, series, q)


def year_over_year_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.year_over_year_change(inputs.history(spark, data_dir))


def top_value_increases(spark: SparkSession, data_dir: str) -> DataFrame:
    hist = inputs.history(spark, data_dir)
    return ops.top_value_increases(ops.year_over_year_change(hist), latest_year_value(hist))


def upsert_assessment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the history loads into the stored table of one row per parcel and tax year."""
    latest = ops.upsert_assessment_history(inputs.history(spark, data_dir))
    return inputs.merge(spark, data_dir, latest, "assessment_history_by_year", ["parcel_number", "year"], ops.RESTATEMENT_ORDER)


def upsert_current_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the roll loads into the stored table of current properties."""
    latest = current.current_properties(inputs.records(spark, data_dir), ["objectid"])
    merged = inputs.merge(spark, data_dir, latest, "properties_by_number", ["property_id"], current.CURRENT_ORDER)
    return merged.drop("objectid")


def property_snapshot_as_of(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return current.snapshot_as_of(inputs.records(spark, data_dir), as_of)


def property_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return current.change_log(inputs.records(spark, data_dir))


def parcel_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which earlier parcels each of today's parcels took its ground from, so that value histories can be
    followed through lot splits and mergers."""
    checkpoint_dir(spark)
    tables_of_shapes = inputs.current_parcels(spark, data_dir), inputs.shapes(spark, data_dir)
    current, earlier = (lineage.measured_outlines(shapes).checkpoint() for shapes in tables_of_shapes)
    return lineage.parcel_lineage(current, earlier)


# ---------------------------------------------------------------- reference SQL (DuckDB)

TAX_YEAR_ASSESSMENTS_SQL = f"""
WITH h AS ({sqltext.TYPED_HISTORY})
SELECT year AS tax_year, property_id, market_value AS assessed_value FROM h"""

YEARLY_VALUES = f"""
SELECT parcel_number, year, market_value AS value FROM (
  SELECT parcel_number, year, market_value,
         row_number() OVER (PARTITION BY parcel_number, year
                            ORDER BY extracted_at DESC NULLS LAST, market_value DESC NULLS LAST) AS rn
  FROM ({sqltext.TYPED_HISTORY}) WHERE year IS NOT NULL) WHERE rn = 1"""

YEAR_OVER_YEAR_CHANGE_SQL = f"""
WITH y AS ({YEARLY_VALUES}),
l AS (SELECT parcel_number, year, value,
             lag(year) OVER (PARTITION BY parcel_number ORDER BY year) AS prev_year,
             lag(value) OVER (PARTITION BY parcel_number ORDER BY year) AS prev_value FROM y)
SELECT parcel_number, year, prev_year, value, CAST(value - prev_value AS DECIMAL(18,2)) AS change,
       CASE WHEN prev_value <> 0 THEN CAST(value - prev_value AS DOUBLE) / CAST(prev_value AS DOUBLE) END AS pct_change
FROM l WHERE prev_year IS NOT NULL"""

TOP_VALUE_INCREASES_SQL = f"""
WITH c AS ({YEAR_OVER_YEAR_CHANGE_SQL}),
latest AS (SELECT max(year) AS y FROM ({sqltext.TYPED_HISTORY}))
SELECT CAST(row_number() OVER (ORDER BY pct_change DESC, parcel_number) AS INTEGER) AS rank,
       parcel_number, prev_year, value, pct_change
FROM c, latest WHERE c.year = latest.y AND pct_change IS NOT NULL
ORDER BY pct_change DESC, parcel_number LIMIT 100"""

UPSERT_ASSESSMENT_HISTORY_SQL = f"""
SELECT parcel_number, year, market_value, taxable_land, taxable_building, exempt_land, exempt_building, extracted_at
FROM (SELECT *, row_number() OVER (PARTITION BY parcel_number, year
                                   ORDER BY extracted_at DESC NULLS LAST, market_value DESC NULLS LAST,
                                            taxable_building DESC NULLS LAST, taxable_land DESC NULLS LAST,
                                            exempt_land DESC NULLS LAST, exempt_building DESC NULLS LAST) AS rn
      FROM ({sqltext.TYPED_HISTORY}) WHERE year IS NOT NULL) WHERE rn = 1"""


def current_properties_sql(where: str = "TRUE") -> str:
    return f"""
SELECT parcel_number AS property_id, parcel_number, market_value, sale_price, owner_1, location, extracted_at
FROM (SELECT parcel_number, {sqltext.money('market_value')} AS market_value, {sqltext.money('sale_price')} AS sale_price,
             owner_1, location, extracted_at,
             row_number() OVER (PARTITION BY parcel_number
                                ORDER BY extracted_at DESC NULLS LAST, {sqltext.money('market_value')} DESC NULLS LAST,
                                         objectid DESC NULLS LAST, {sqltext.money('sale_price')} DESC NULLS LAST,
                                         owner_1 DESC NULLS LAST, location DESC NULLS LAST) AS rn
      FROM property_records WHERE {where}) WHERE rn = 1"""


UPSERT_CURRENT_PROPERTIES_SQL = current_properties_sql()

PROPERTY_SNAPSHOT_AS_OF_SQL = f"""
SELECT property_id, market_value, owner_1, extracted_at
FROM ({current_properties_sql(f"extracted_at <= TIMESTAMP '{DEFAULT_AS_OF}'")})"""

ASSESSMENT_HISTORY_SERIES_SQL = f"""
WITH t AS ({TAX_YEAR_ASSESSMENTS_SQL})
SELECT property_id,
       list({{'tax_year': tax_year, 'assessed_value': assessed_value}}
            ORDER BY tax_year ASC NULLS FIRST, assessed_value ASC NULLS FIRST) AS history
FROM t GROUP BY property_id"""

PROPERTY_HISTORY_SEARCH_SQL = f"""
WITH m AS (
  SELECT DISTINCT parcel_number AS property_id, location FROM property_records
  WHERE contains({sqltext.trimmed("regexp_replace(upper(location), '\\s+', ' ', 'g')")}, '{" ".join(DEFAULT_SEARCH.upper().split())}')),
s AS ({ASSESSMENT_HISTORY_SERIES_SQL})
SELECT m.property_id, m.location, coalesce(s.history, []) AS history
FROM m LEFT JOIN s ON m.property_id = s.property_id"""

PROPERTY_CHANGE_LOG_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM property_records),
o AS (SELECT parcel_number, extracted_at, market_value, owner_1, sale_date, sale_price,
             lag(market_value) OVER w AS p_mv, lag(owner_1) OVER w AS p_owner,
             lag(sale_date) OVER w AS p_sd, lag(sale_price) OVER w AS p_sp,
             row_number() OVER w AS pos
      FROM d
      WINDOW w AS (PARTITION BY parcel_number
                   ORDER BY extracted_at ASC NULLS FIRST, {sqltext.money('market_value')} ASC NULLS FIRST,
                            objectid ASC NULLS FIRST, {sqltext.money('sale_price')} ASC NULLS FIRST,
                            owner_1 ASC NULLS FIRST, location ASC NULLS FIRST,
                            {', '.join(f'{c} ASC NULLS FIRST' for c in ROLL_COLUMNS)}))
SELECT parcel_number, extracted_at,
       market_value IS DISTINCT FROM p_mv AS value_changed,
       owner_1 IS DISTINCT FROM p_owner AS owner_changed,
       (sale_date IS DISTINCT FROM p_sd) OR (sale_price IS DISTINCT FROM p_sp) AS sale_changed
FROM o WHERE pos > 1"""
