"""Assessment ratio study: how uniformly certified values track sale prices.

For arm's-length sales (price above the nominal-transfer limit) on each
property's current record, the ratio is certified market value over sale price.
Per property category the study reports the median ratio (level), the
coefficient of dispersion (COD: mean absolute deviation from the median, in
percent of the median; uniformity) and the price-related differential (PRD:
mean ratio over the value-weighted ratio; above 1 means cheaper homes are
assessed relatively higher).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelkit.functions import parsing as p
from parcelkit.operators.common import join_null_safe
from parcelkit.operators.current import latest_per_key, record_order
from parcelkit.operators.quality import NOMINAL_SALE_LIMIT
from parcelkit.operators.stats import exact_median, fine_buckets


def ratio_sales(records: DataFrame) -> DataFrame:
    """Current record of each parcel with an arm's-length sale: category, value, price, ratio."""
    payload = {
        "category": F.upper(p.trimmed("category_code_description")),
        "market_value": p.money("market_value"),
        "sale_price": p.money("sale_price"),
    }
    cur = latest_per_key(records, "parcel_number", record_order(), payload)
    sales = cur.where((F.col("sale_price") > NOMINAL_SALE_LIMIT) & F.col("market_value").isNotNull())
    return sales.withColumn("ratio", F.col("market_value").cast("double") / F.col("sale_price").cast("double"))


def ratio_study(records: DataFrame) -> DataFrame:
    """Per category: sales, median_ratio, cod, prd."""
    sales = ratio_sales(records)
    med = exact_median(sales, ["category"], "ratio", "median_ratio",
                       bucket=fine_buckets("ratio"), scale=None)
    with_med = join_null_safe(sales, med, ["category"])
    return with_med.groupBy("category").agg(
        F.count(F.lit(1)).cast("bigint").alias("sales"),
        F.first("median_ratio").cast("double").alias("median_ratio"),
        (F.avg(F.abs(F.col("ratio") - F.col("median_ratio"))) / F.first("median_ratio") * 100).alias("cod"),
        (F.avg("ratio") / (F.sum(F.col("market_value").cast("double")) / F.sum(F.col("sale_price").cast("double")))).alias("prd"),
    )
