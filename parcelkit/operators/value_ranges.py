"""Ranges and explanations of predicted values.

A range comes from sales that the model has not seen: their prices show how far it is off. An explanation
shares the distance from a typical property's value among the features in which a property differs.
"""

from __future__ import annotations

from math import factorial

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelkit.operators.valuation import CATEGORICAL_FEATURES, NUMERIC_FEATURES, predict

#: Share of sale prices that a range is meant to hold.
COVERAGE = 0.9
#: Relative rank accuracy of the error quantiles (1 / accuracy).
ACCURACY = 100_000
FEATURES = [*NUMERIC_FEATURES, *CATEGORICAL_FEATURES]
#: Names of the features' parts in an explanation.
PARTS = ["area_part", "bedrooms_part", "year_built_part", "category_part", "zip_code_part"]


def _cents(amount: Column) -> Column:
    return F.round(amount, 2).cast("decimal(18,2)")


def error_bounds(model: PipelineModel, unseen_sales: DataFrame, coverage: float = COVERAGE) -> tuple[float, float]:
    """Factors (at most 1, at least 1) by which the prices of unseen sales lie below and above their predictions.

    Of n errors in order, the bounds leave out (n + 1) * (1 - coverage) / 2 at each end (split conformal
    prediction), so a new sale lies within them with the given likelihood. With too few sales for that the
    greatest errors are the bounds; without any, the value itself.
    """
    errors = predict(model, unseen_sales).select((F.col("sale_price").cast("double") / F.col("prediction")).alias("error"))
    n = errors.count()
    if not n:
        return 1.0, 1.0
    outside = int((n + 1) * (1 - coverage) / 2)
    shares = [max(1, outside) / n, min(n, n + 1 - outside) / n]
    low, high = errors.agg(F.percentile_approx("error", [min(1.0, share) for share in shares], ACCURACY)).first()[0]
    return min(1.0, low), max(1.0, high)


def value_ranges(model: PipelineModel, inputs: DataFrame, bounds: tuple[float, float]) -> DataFrame:
    """property_id, low_value, assessed_value and high_value of every property."""
    value = F.col("prediction")
    return predict(model, inputs).select(
        "property_id", _cents(value * bounds[0]).alias("low_value"), _cents(value).alias("assessed_value"), _cents(value * bounds[1]).alias("high_value")
    )


def covered_share(ranges: DataFrame, sales: DataFrame) -> DataFrame:
    """How many of the given sales lie within their property's range: sales, covered, share."""
    within = F.col("sale_price").between(F.col("low_value"), F.col("high_value")).cast("int")
    return ranges.join(sales.select("property_id", "sale_price"), "property_id").agg(
        F.count(F.lit(1)).alias("sales"), F.sum(within).alias("covered"), F.avg(within).alias("share"))


def typical_property(inputs: DataFrame) -> DataFrame:
    """One row: the middle value (the lower of two) of each number, the commonest of each text (ties: the lesser)."""
    def middle(name: str) -> DataFrame:
        # Distinct values are few however many properties there are; one task reads their counts in order.
        counts = inputs.where(F.col(name).isNotNull()).groupBy(name).agg(F.count(F.lit(1)).alias("n"))
        return counts.agg(F.percentile(F.col(name).cast("double"), F.lit(0.5), F.col("n")).alias("between"), F.sum("n").alias("n"))

    def lower_middle(name: str) -> Column:
        below = middle(name).select("between").scalar()
        return inputs.where(F.col(name) <= below).select(F.max(name)).scalar()

    def commonest(name: str) -> Column:
        counts = inputs.where(F.col(name).isNotNull()).groupBy(name).agg(F.count(F.lit(1)).alias("n"))
        return counts.select(F.min_by(name, F.struct(-F.col("n"), F.col(name)))).scalar()

    chosen = [lower_middle(c).alias(c) for c in NUMERIC_FEATURES] + [commonest(c).alias(c) for c in CATEGORICAL_FEATURES]
    return inputs.sparkSession.range(1).select(*chosen)


def _share(feature: int, mixture: int) -> float:
    """Weight of a mixture's prediction in a feature's part, which is its mean effect over all orders of change."""
    changed, total = mixture.bit_count(), len(FEATURES)
    if mixture >> feature & 1:
        return factorial(changed - 1) * factorial(total - changed) / factorial(total)
    return -factorial(changed) * factorial(total - changed - 1) / factorial(total)


def explain(model: PipelineModel, inputs: DataFrame) -> DataFrame:
    """Each predicted value as that of the typical property plus what each feature adds or takes away.

    Properties alike in all features are explained once. The model values every mixture of typical and own
    features; a feature's part is a weighted sum of these values, added up per distinct property.
    """
    typical = typical_property(inputs).first()
    kinds = inputs.groupBy(*FEATURES).agg(F.min("property_id").alias("_kind"))
    mixtures = kinds.withColumn("_mixture", F.explode(F.sequence(F.lit(0), F.lit((1 << len(FEATURES)) - 1))))
    types = {field.name: field.dataType for field in inputs.schema}
    mixed = mixtures.select("_kind", "_mixture", *[
        F.when(F.col("_mixture").bitwiseAND(1 << i) != 0, F.col(c)).otherwise(F.lit(typical[c]).cast(types[c])).alias(c) for i, c in enumerate(FEATURES)
    ])
    value = F.col("prediction")
    weights = [F.array(*[F.lit(_share(i, m)) for m in range(1 << len(FEATURES))]) for i in range(len(FEATURES))]
    parts = predict(model, mixed).groupBy("_kind").agg(
        F.max(F.when(F.col("_mixture") == 0, value)).alias("base"),
        F.max(F.when(F.col("_mixture") == (1 << len(FEATURES)) - 1, value)).alias("own"),
        *[F.sum(value * F.get(weight, F.col("_mixture"))).alias(name) for name, weight in zip(PARTS, weights)],
    )
    same = [F.col(f"k.{c}").eqNullSafe(F.col(f"i.{c}")) for c in FEATURES]
    explained = inputs.alias("i").join(kinds.join(parts, "_kind").alias("k"), same)
    return explained.select("i.property_id", _cents(F.col("base")).alias("base_value"), *[_cents(F.col(c)).alias(c) for c in PARTS], _cents(F.col("own")).alias("assessed_value"))
