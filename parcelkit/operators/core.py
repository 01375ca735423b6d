"""Typed core tables: the roll, the history and the parcel shapes.

The loaders receive every column as text. Loading adds ``property_id`` (the
parcel number exactly as given), types money, measures and years, and keeps
every row: repeats and restatements are facts about the source, not noise to
drop silently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelkit.functions import geometry as geo
from parcelkit.functions import parsing as p
from parcelkit.sources.tables import ROLL_COLUMNS

# Roll columns typed as money, DECIMAL(18,2).
ROLL_MONEY_COLUMNS = [
    "exempt_building", "exempt_land", "homestead_exemption", "market_value",
    "sale_price", "taxable_building", "taxable_land",
]
# Roll columns typed as measures, DOUBLE.
ROLL_MEASURE_COLUMNS = [
    "depth", "fireplaces", "frontage", "garage_spaces", "number_of_bathrooms",
    "number_of_bedrooms", "number_of_rooms", "number_stories", "total_area", "total_livable_area",
]
# Roll column typed as a whole number, INT.
ROLL_WHOLE_COLUMNS = ["year_built"]

# History columns typed as money, in the order the typed table lists them.
HISTORY_MONEY_COLUMNS = [
    "market_value", "taxable_land", "taxable_building", "exempt_land", "exempt_building",
]


def roll_casts() -> dict[str, Column]:
    """Typed expression for each cast roll column, keyed by column name."""
    casts = {c: p.money(c) for c in ROLL_MONEY_COLUMNS}
    casts.update({c: p.measure(c) for c in ROLL_MEASURE_COLUMNS})
    casts.update({c: p.whole_number(c) for c in ROLL_WHOLE_COLUMNS})
    return casts


def history_casts() -> dict[str, Column]:
    """Typed expression for each cast history column, keyed by column name."""
    casts = {c: p.money(c) for c in HISTORY_MONEY_COLUMNS}
    casts["year"] = p.year("year")
    return casts


def typed_roll(records: DataFrame) -> DataFrame:
    """property_id, the 77 roll columns (18 of them typed) and extracted_at; one row per input row."""
    casts = roll_casts()
    cols = [F.col("parcel_number").alias("property_id")]
    cols += [casts[c].alias(c) if c in casts else F.col(c) for c in ROLL_COLUMNS]
    cols.append(F.col("extracted_at"))
    return records.select(*cols)


def typed_history(history: DataFrame) -> DataFrame:
    """property_id, parcel_number, year, five money columns, extracted_at; one row per input row."""
    casts = history_casts()
    return history.select(
        F.col("parcel_number").alias("property_id"),
        "parcel_number",
        casts["year"].alias("year"),
        *[casts[c].alias(c) for c in HISTORY_MONEY_COLUMNS],
        "extracted_at",
    )


def typed_parcels(shapes: DataFrame) -> DataFrame:
    """Parcel shapes keyed by property_id with the outline parsed into typed parts.

    ``geom_type`` and ``parts`` are NULL when the outline is missing, unparsable
    or not polygonal; ``geom_problem`` says which, so loads can count them.
    """
    parsed = geo.with_polygon(shapes, "geog", "parts", type_out="geom_type", problem_out="geom_problem")
    return parsed.select(
        "parcel_id",
        F.col("brt_id").alias("property_id"),
        "address",
        p.measure("gross_area").alias("gross_area"),
        "num_accounts",
        "geom_type",
        "parts",
        "geom_problem",
    )


def failure_counts(text_df: DataFrame, casts: dict[str, Column], table_name: str) -> DataFrame:
    """Per cast column: rows with text present, and among them rows whose cast is NULL.

    One global aggregate (partial sums on every partition, one tiny shuffle),
    unpivoted to (table_name, column_name, non_null, failed); every column appears,
    also with zero counts.
    """
    aggs = []
    for c, typed in casts.items():
        text = F.col(c)
        aggs.append(F.count(text).alias(f"{c}__non_null"))
        aggs.append(F.sum(p.failed(text, typed)).alias(f"{c}__failed"))
    wide = text_df.agg(*aggs)
    rows = F.array(*[
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"{c}__non_null").cast("bigint").alias("non_null"),
            F.coalesce(F.col(f"{c}__failed"), F.lit(0)).cast("bigint").alias("failed"),
        )
        for c in casts
    ])
    return wide.select(F.inline(rows)).select(
        F.lit(table_name).alias("table_name"), "column_name", "non_null", "failed"
    )
