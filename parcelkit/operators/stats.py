"""Summaries, exact medians and sketch-based quantiles of values per group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelkit.functions.bins import BIN_WIDTH, lower_bound
from parcelkit.operators.common import join_null_safe
from parcelkit.session import checkpoint_dir

DECILES = [round(i / 10, 1) for i in range(1, 10)]
# Relative rank accuracy of the quantile sketches (1 / accuracy).
SKETCH_ACCURACY = 10000


def fine_buckets(value: str) -> list[Column]:
    """Coarse and fine buckets of a DOUBLE. A fine one holds at most some millions of different values near 1,
    however large the table, as a DOUBLE has no more digits; a coarse one holds a million fine ones."""
    return [F.floor(F.col(value) * scale).cast("decimal(38,0)") for scale in (1e3, 1e9)]


def order_statistics(df: DataFrame, keys: list[str], value: str, ranks: dict[str, Column],
                     buckets: list[Column]) -> DataFrame:
    """Values at given 1-based ranks of ``value`` within each group, exactly.

    ``ranks`` maps an output name to an expression of ``_n`` (the group's count of
    non-NULL values). ``buckets`` are order-preserving functions of the value, from coarse to fine.

    No task sorts a whole group: distinct values are counted per group (partial
    aggregation), and from one kind of bucket to the next only the bucket that holds a
    wanted rank is opened. With money in cents and 10,000-wide buckets a bucket
    holds at most a million distinct values, whatever the table size.
    """
    levels = [f"_b{i}" for i in range(len(buckets))]
    vals = df.where(F.col(value).isNotNull()).select(*keys, F.col(value).alias("_v"), *[b.alias(name) for b, name in zip(buckets, levels)])
    distinct = vals.groupBy(*keys, *levels, "_v").agg(F.count(F.lit(1)).alias("_c"))
    if len(levels) > 1:
        # Read once per level: without this, what the values come from would be computed as often.
        checkpoint_dir(df.sparkSession)
        distinct = distinct.checkpoint()
    asked = F.explode(F.array(*[F.struct(F.lit(name).alias("_name"), r.alias("_rank")) for name, r in ranks.items()]))
    wanted = distinct.groupBy(*keys).agg(F.sum("_c").alias("_n")).select(*keys, asked.alias("_t")).select(*keys, "_t.*")
    opened = list(keys)
    for level in [*levels, "_v"]:
        inside = distinct if opened == keys else join_null_safe(distinct, wanted.select(*opened).distinct(), opened, "left_semi")
        counts = inside.groupBy(*opened, level).agg(F.sum("_c").alias("_c"))
        running = Window.partitionBy(*opened).orderBy(level).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        counts = counts.withColumn("_cum", F.sum("_c").over(running))
        before = F.col("_cum") - F.col("_c")
        found = join_null_safe(counts, wanted, opened).where((before < F.col("_rank")) & (F.col("_rank") <= F.col("_cum")))
        wanted = found.select(*opened, level, "_name", (F.col("_rank") - before).alias("_rank"))
        opened.append(level)
        if len(levels) > 1:
            wanted = wanted.checkpoint()  # a few rows per group, which the next level reads twice
    return wanted.groupBy(*keys).pivot("_name", list(ranks)).agg(F.first("_v"))


def exact_median(df: DataFrame, keys: list[str], value: str, out: str, lower_middle: bool = False,
                 bucket: Column | list[Column] | None = None, scale: int | None = 2) -> DataFrame:
    """Median of non-NULL ``value`` per group: the middle value, or the mean of the
    two middle values (rounded half up to ``scale`` places) unless ``lower_middle``."""
    n = F.col("_n")
    lo = F.floor((n + 1) / 2).cast("bigint")
    hi = (F.floor(n / 2) + 1).cast("bigint")
    b = bucket if isinstance(bucket, list) else [lower_bound(F.col(value), BIN_WIDTH) if bucket is None else bucket]
    if lower_middle:
        stats = order_statistics(df, keys, value, {"lo": lo}, b)
        return stats.select(*keys, F.col("lo").alias(out))
    stats = order_statistics(df, keys, value, {"lo": lo, "hi": hi}, b)
    mid = (F.col("lo") + F.col("hi")) / 2
    if scale is not None:
        mid = F.round(mid, scale).cast(f"decimal(18,{scale})")
    return stats.select(*keys, mid.alias(out))


def yearly_value_summary(history_typed: DataFrame) -> DataFrame:
    """Per tax year: rows, valued rows, total, mean, min and max certified value."""
    v = F.col("market_value")
    return history_typed.groupBy("year").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(v).alias("valued"),
        F.sum(v).cast("decimal(28,2)").alias("total"),
        (F.sum(v) / F.count(v)).cast("double").alias("mean"),
        F.min(v).alias("min_value"),
        F.max(v).alias("max_value"),
    )


def taxable_exempt_totals_by_year(history_typed: DataFrame) -> DataFrame:
    """Per tax year: the four taxable/exempt totals and the exempt share of their sum."""
    sums = history_typed.groupBy("year").agg(
        *[F.sum(c).cast("decimal(28,2)").alias(c) for c in ("taxable_land", "taxable_building", "exempt_land", "exempt_building")]
    )
    exempt = F.col("exempt_land") + F.col("exempt_building")
    whole = F.col("taxable_land") + F.col("taxable_building") + exempt
    return sums.withColumn("exempt_share", F.try_divide(exempt.cast("double"), whole.cast("double")))


def approx_value_quantiles_by_year(history_typed: DataFrame, accuracy: int = SKETCH_ACCURACY) -> DataFrame:
    """Deciles of certified value per year from mergeable quantile sketches."""
    q = history_typed.where(F.col("year").isNotNull() & F.col("market_value").isNotNull()).groupBy("year").agg(
        F.percentile_approx("market_value", DECILES, accuracy).alias("_qs")
    )
    return q.select(
        "year",
        F.posexplode("_qs").alias("_i", "value"),
    ).select(
        "year",
        F.round((F.col("_i") + 1) / 10.0, 1).cast("double").alias("q"),
        F.col("value").cast("decimal(18,2)").alias("value"),
    )


# log2 of the HLL sketch's register count: 2^16 registers give about 0.4% relative error.
HLL_LG_CONFIG_K = 16


def approx_distinct_parcels_by_year(history_typed: DataFrame, lg_config_k: int = HLL_LG_CONFIG_K) -> DataFrame:
    """Distinct parcel numbers per year from mergeable HLL sketches.

    Each partition builds one compact sketch per year; only sketches cross the
    shuffle, so the cost does not grow with repeated parcels. Small
    cardinalities are counted exactly by the sketch.
    """
    return history_typed.where(F.col("year").isNotNull()).groupBy("year").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("parcel_number", lg_config_k)).cast("bigint").alias("parcels")
    )


def median_value_by_year(history_typed: DataFrame) -> DataFrame:
    """Exact median certified value per tax year."""
    rows = history_typed.where(F.col("year").isNotNull())
    return exact_median(rows, ["year"], "market_value", "median_value")


def tract_value_summary(current: DataFrame) -> DataFrame:
    """Per census tract: properties, valued properties, total and exact median current value."""
    counts = current.groupBy("census_tract").agg(
        F.count(F.lit(1)).alias("properties"),
        F.count("current_value").alias("valued"),
        F.sum("current_value").cast("decimal(28,2)").alias("total"),
    )
    med = exact_median(current, ["census_tract"], "current_value", "median_value")
    return join_null_safe(counts, med, ["census_tract"], "left").select(
        "census_tract", "properties", "valued", "total", "median_value"
    )


def equal_count_value_bins(current: DataFrame, bins: int = 10, accuracy: int = SKETCH_ACCURACY) -> DataFrame:
    """Ten bins holding about equal numbers of current values.

    The inner bounds come from one quantile sketch, the outer ones are the exact
    minimum and maximum. Each value is then counted in the bin whose
    [lower, upper) holds it (the last bin includes the maximum), so counts sum
    to the number of values.
    """
    vals = current.where(F.col("current_value").isNotNull()).select(F.col("current_value").alias("v"))
    fractions = [i / bins for i in range(1, bins)]
    bounds = vals.agg(
        F.min("v").alias("lo"),
        F.max("v").alias("hi"),
        F.percentile_approx("v", fractions, accuracy).alias("inner"),
    )
    edges = bounds.select(F.concat(F.array("lo"), F.col("inner"), F.array("hi")).alias("edges"))
    inner = bounds.select("inner").scalar()
    position = F.lit(1)
    for i in range(bins - 1):
        position = position + (F.col("v") >= inner[i]).cast("int")
    counted = vals.groupBy(position.alias("bin")).agg(F.count(F.lit(1)).alias("number_properties"))
    labels = edges.select(F.posexplode(F.slice("edges", 1, bins)).alias("_i", "lower_bound"), "edges").select(
        (F.col("_i") + 1).cast("int").alias("bin"),
        F.col("lower_bound").cast("decimal(18,2)").alias("lower_bound"),
        F.element_at("edges", F.col("_i") + 2).cast("decimal(18,2)").alias("upper_bound"),
    )
    return labels.join(counted, "bin", "left").select(
        "bin", "lower_bound", "upper_bound", F.coalesce("number_properties", F.lit(0)).cast("bigint").alias("number_properties")
    )
