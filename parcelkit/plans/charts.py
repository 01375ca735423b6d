"""Distribution jobs: histograms, summaries, quantiles and their chart documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelkit.functions import parsing as p
from parcelkit.operators import export, histograms, maptable, stats
from parcelkit.plans import inputs, sqltext
from parcelkit.session import join_path
from parcelkit.sources import files


def tax_year_assessment_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    bins = histograms.tax_year_assessment_bins(inputs.history(spark, data_dir))
    return inputs.publish(spark, bins, "derived", "tax_year_assessment_bins")


def current_assessment_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    bins = histograms.current_assessment_bins(inputs.current_from_roll(spark, data_dir))
    return inputs.publish(spark, bins, "derived", "current_assessment_bins")


def latest_tax_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return maptable.latest_tax_year(inputs.history(spark, data_dir))


def yearly_value_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.yearly_value_summary(inputs.history(spark, data_dir))


def median_value_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.median_value_by_year(inputs.history(spark, data_dir))


def approx_value_quantiles_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.approx_value_quantiles_by_year(inputs.history(spark, data_dir))


def approx_distinct_parcels_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.approx_distinct_parcels_by_year(inputs.history(spark, data_dir))


def taxable_exempt_totals_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.taxable_exempt_totals_by_year(inputs.history(spark, data_dir))


def sale_price_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    roll = inputs.records(spark, data_dir).select(
        F.col("sale_price").alias("sale_price_text"), p.money("sale_price").alias("sale_price")
    )
    return histograms.sale_price_bins(roll)


def value_bins_by_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    return histograms.value_bins_by_zip(inputs.current_with(spark, data_dir))


def tract_value_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.tract_value_summary(inputs.current_with(spark, data_dir))


def equal_count_value_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.equal_count_value_bins(inputs.current_with(spark, data_dir))


def chart_configs_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both chart documents; each is also written to configs/<file_name>, replacing the old one."""
    yearly = tax_year_assessment_bins(spark, data_dir)
    current = current_assessment_bins(spark, data_dir)
    docs = export.chart_configs(yearly, current)
    root = inputs.output_path(spark, "public", "configs")
    for row in docs.collect():
        files.write_small_file(spark, join_path(root, row["file_name"]), row["content"])
    return docs


# ---------------------------------------------------------------- reference SQL (DuckDB)

TAX_YEAR_ASSESSMENT_BINS_SQL = f"""
WITH h AS ({sqltext.TYPED_HISTORY})
SELECT year AS tax_year, {sqltext.lower_bound('market_value')} AS lower_bound,
       {sqltext.lower_bound('market_value')} + 10000 AS upper_bound, count(*) AS number_properties
FROM h GROUP BY 1, 2, 3"""

CURRENT_ASSESSMENT_BINS_SQL = f"""
WITH c AS ({sqltext.CURRENT_VALUES})
SELECT {sqltext.lower_bound('assessed_value')} AS lower_bound,
       {sqltext.lower_bound('assessed_value')} + 10000 AS upper_bound, count(*) AS number_properties
FROM c GROUP BY 1, 2"""

LATEST_TAX_YEAR_SQL = f"""
WITH h AS ({sqltext.TYPED_HISTORY})
SELECT max(year) AS latest_year FROM h"""

YEARLY_VALUE_SUMMARY_SQL = f"""
WITH h AS ({sqltext.TYPED_HISTORY})
SELECT year, count(*) AS rows, count(market_value) AS valued,
       CAST(sum(market_value) AS DECIMAL(28,2)) AS total,
       CAST(sum(market_value) AS DOUBLE) / nullif(count(market_value), 0) AS mean,
       min(market_value) AS min_value, max(market_value) AS max_value
FROM h GROUP BY year"""

MEDIAN_VALUE_BY_YEAR_SQL = f"""
WITH h AS ({sqltext.TYPED_HISTORY}),
r AS (SELECT year, market_value AS v,
             row_number() OVER (PARTITION BY year ORDER BY market_value) AS i,
             count(*) OVER (PARTITION BY year) AS n
      FROM h WHERE year IS NOT NULL AND market_value IS NOT NULL)
SELECT year, CAST(round(CASE WHEN count(*) = 1 THEN sum(v) ELSE sum(v) * 0.5 END, 2) AS DECIMAL(18,2)) AS median_value
FROM r WHERE i IN ((n + 1) // 2, n // 2 + 1) GROUP BY year"""

TAXABLE_EXEMPT_TOTALS_BY_YEAR_SQL = f"""
WITH h AS ({sqltext.TYPED_HISTORY}),
s AS (SELECT year, CAST(sum(taxable_land) AS DECIMAL(28,2)) AS taxable_land,
             CAST(sum(taxable_building) AS DECIMAL(28,2)) AS taxable_building,
             CAST(sum(exempt_land) AS DECIMAL(28,2)) AS exempt_land,
             CAST(sum(exempt_building) AS DECIMAL(28,2)) AS exempt_building
      FROM h GROUP BY year)
SELECT *, CAST(exempt_land + exempt_building AS DOUBLE)
          / nullif(CAST(taxable_land + taxable_building + exempt_land + exempt_building AS DOUBLE), 0) AS exempt_share
FROM s"""

SALE_PRICE_BINS_SQL = f"""
WITH s AS (SELECT {sqltext.money('sale_price')} AS v FROM property_records WHERE sale_price IS NOT NULL)
SELECT {sqltext.lower_bound('v')} AS lower_bound, {sqltext.lower_bound('v')} + 10000 AS upper_bound,
       count(*) AS number_sales
FROM s GROUP BY 1, 2"""

VALUE_BINS_BY_ZIP_SQL = f"""
WITH c AS ({sqltext.CURRENT_VALUES})
SELECT zip_code, {sqltext.lower_bound('assessed_value')} AS lower_bound,
       {sqltext.lower_bound('assessed_value')} + 10000 AS upper_bound, count(*) AS number_properties
FROM c GROUP BY 1, 2, 3"""

TRACT_VALUE_SUMMARY_SQL = f"""
WITH c AS ({sqltext.CURRENT_VALUES}),
r AS (SELECT census_tract, assessed_value AS v,
             row_number() OVER (PARTITION BY census_tract ORDER BY assessed_value) AS i,
             count(assessed_value) OVER (PARTITION BY census_tract) AS n
      FROM c WHERE assessed_value IS NOT NULL),
m AS (SELECT census_tract, CAST(round(CASE WHEN count(*) = 1 THEN sum(v) ELSE sum(v) * 0.5 END, 2) AS DECIMAL(18,2)) AS median_value
      FROM r WHERE i IN ((n + 1) // 2, n // 2 + 1) GROUP BY census_tract),
a AS (SELECT census_tract, count(*) AS properties, count(assessed_value) AS valued,
             CAST(sum(assessed_value) AS DECIMAL(28,2)) AS total FROM c GROUP BY census_tract)
SELECT a.census_tract, properties, valued, total, median_value
FROM a LEFT JOIN m ON a.census_tract IS NOT DISTINCT FROM m.census_tract"""

CHART_CONFIGS_EXPORT_SQL = f"""
WITH y AS ({TAX_YEAR_ASSESSMENT_BINS_SQL}), c AS ({CURRENT_ASSESSMENT_BINS_SQL})
SELECT 'tax_year_assessment_bins.json' AS file_name,
       CAST(coalesce((SELECT to_json(list({{'tax_year': tax_year, 'lower_bound': lower_bound,
                                           'upper_bound': upper_bound, 'property_count': number_properties}}
                                          ORDER BY tax_year NULLS FIRST, lower_bound NULLS FIRST)) FROM y), '[]') AS VARCHAR) AS content
UNION ALL
SELECT 'current_assessment_bins.json',
       CAST(coalesce((SELECT to_json(list({{'lower_bound': lower_bound, 'upper_bound': upper_bound,
                                           'property_count': number_properties}}
                                          ORDER BY lower_bound NULLS FIRST)) FROM c), '[]') AS VARCHAR)"""
