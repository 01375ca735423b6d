"""Repeat-sales price index: how prices moved, from properties that were sold more than once."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelkit.functions import parsing as p
from parcelkit.operators.quality import NOMINAL_SALE_LIMIT


def sale_day(text: str = "sale_date") -> Column:
    """The date that a sale's date text starts with, NULL when it starts with none."""
    return F.when(F.col(text).rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"), F.substring(text, 1, 10).try_cast("date"))


def repeat_sales(records: DataFrame) -> DataFrame:
    """Number of pairs and summed log price change for each two years between which properties were
    sold again. A parcel has one sale a day, at the day's greatest price."""
    sales = records.select("parcel_number", sale_day().alias("day"), p.money("sale_price").alias("price"))
    daily = sales.where((F.col("price") > NOMINAL_SALE_LIMIT) & F.col("day").isNotNull()).groupBy("parcel_number", "day").agg(F.max("price").alias("price"))
    previous = Window.partitionBy("parcel_number").orderBy("day")
    pairs = daily.select(
        F.year(F.lag("day").over(previous)).alias("from_year"), F.year("day").alias("to_year"),
        (F.ln(F.col("price").cast("double")) - F.ln(F.lag("price").over(previous).cast("double"))).alias("change"),
    )
    return pairs.where("from_year <> to_year").groupBy("from_year", "to_year").agg(F.count(F.lit(1)).alias("pairs"), F.sum("change").alias("change"))


def index_levels(moves: list[tuple[int, int, int, float]]) -> list[tuple[int, int, float]]:
    """(year, pairs, index) by least squares from (from_year, to_year, pairs, summed log change).

    The latest year stands at 100. Years that no chain of pairs links to it have no level.
    """
    if not moves:
        return []
    latest = max(to for _, to, _, _ in moves)
    linked, size = {latest}, 0
    while size < len(linked):
        size = len(linked)
        linked |= {year for a, b, _, _ in moves if a in linked or b in linked for year in (a, b)}
    years = sorted(linked)
    place = {year: i for i, year in enumerate(years)}
    weights, changes = np.zeros((size, size)), np.zeros(size)
    for a, b, pairs, change in moves:
        if a in linked:
            i, j = place[a], place[b]
            weights[[i, j], [i, j]] += pairs
            weights[[i, j], [j, i]] -= pairs
            changes[[i, j]] += -change, change
    levels = np.append(np.linalg.solve(weights[:-1, :-1], changes[:-1]), 0.0)
    return [(year, int(weights[i, i]), float(100 * np.exp(levels[i]))) for i, year in enumerate(years)]


def sale_price_index(records: DataFrame) -> DataFrame:
    """Yearly index (latest year 100). Only one row per pair of calendar years reaches the driver."""
    moves = [tuple(row) for row in repeat_sales(records).collect()]
    return records.sparkSession.createDataFrame(index_levels(moves), "year int, pairs bigint, price_index double")
