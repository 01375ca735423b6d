"""Comparable sales: the nearest recent market sales of a property's kind.

The earth is covered by grids whose cells grow from some 150 metres to the whole globe. A place looks for
sales in its own cell and the eight around it; what lies outside is farther away than one cell's side. Places that have
not found enough within that distance look again on the next grid, so most of them meet a few sales only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelkit.functions import geometry as geo
from parcelkit.functions import parsing as p
from parcelkit.operators.current import full_record_order, latest_per_key
from parcelkit.operators.price_index import sale_day
from parcelkit.operators.quality import NOMINAL_SALE_LIMIT
from parcelkit.sources.tables import ROLL_COLUMNS

EARTH_RADIUS_M = 6371008.8
COMPARABLES = 5
#: Cells of grid n are 360 / 2^n degrees wide. The last grid is one cell, in which everybody finds what there is.
GRIDS = (18, 16, 14, 12, 10, 8, 6, 4, 0)


def great_circle(lon: Column, lat: Column, other_lon: Column, other_lat: Column) -> Column:
    """Distance of two points in degrees, in metres on a sphere."""
    lats = F.pow(F.sin(F.radians(other_lat - lat) / 2), F.lit(2))
    lons = F.pow(F.sin(F.radians(other_lon - lon) / 2), F.lit(2))
    half = F.sqrt(lats + F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)) * lons)
    return 2 * EARTH_RADIUS_M * F.asin(F.least(half, F.lit(1.0)))


def placed_properties(records: DataFrame) -> DataFrame:
    """The current record of each property with a valid point: id, category, place, price and date of its sale."""
    payload = {c: F.col(c) for c in ("category_code_description", "geog", "sale_date")} | {"sale_price": p.money("sale_price")}
    current = latest_per_key(records, "parcel_number", full_record_order(ROLL_COLUMNS), payload)
    found = current.select(
        F.col("parcel_number").alias("property_id"), F.upper(p.trimmed("category_code_description")).alias("category"),
        geo.point_coordinates("geog").alias("_point"), "sale_price", sale_day().alias("sale_date"),
    )
    return found.where("_point IS NOT NULL").select("*", F.col("_point")[0].alias("lon"), F.col("_point")[1].alias("lat")).drop("_point")


def _cell(grid: int, lon: Column, lat: Column) -> tuple[Column, Column]:
    side = 360 / (1 << grid)
    return F.floor((lon + 180) / side).cast("bigint"), F.floor((lat + 90) / side).cast("bigint")


def nearest_sales(places: DataFrame, sales: DataFrame, count: int) -> DataFrame:
    """For each distinct place (category, lon, lat) its ``count`` nearest sales of the category, by whole metres and
    then by id: the place and ``found``, a sorted array of structs (distance_m, sale_property_id)."""
    place = ["category", "lon", "lat"]
    # Of sales at one place only the first few ids can be among the nearest of anybody.
    first = Window.partitionBy(*place).orderBy("property_id")
    sales = sales.select(*place, "property_id").withColumn("_n", F.row_number().over(first)).where(F.col("_n") <= count).drop("_n").checkpoint()
    waiting = places.select(*place).where("category IS NOT NULL").distinct().checkpoint()
    results = None
    for grid in GRIDS:
        columns = 1 << grid
        column, row = _cell(grid, F.col("lon"), F.col("lat")) if grid else (F.lit(0).cast("bigint"), F.lit(0).cast("bigint"))
        cell = ["category", "column", "row"]
        asking = waiting.withColumn("column", F.pmod(column, F.lit(columns))).withColumn("row", row)
        # The sales, of which there are fewer, go to the cells around them. A place then meets all of them in its own
        # cell, and what it meets is ranked where it was joined.
        around = F.array(*[F.lit(step) for step in ((-1, 0, 1) if grid else (0,))])
        stored = sales.select("category", "property_id", F.col("lon").alias("sale_lon"), F.col("lat").alias("sale_lat"), column.alias("column"), row.alias("row"))
        stored = stored.withColumn("column", F.explode(F.transform(around, lambda step: F.pmod(F.col("column") + step, F.lit(columns)))))
        stored = stored.withColumn("row", F.explode(F.transform(around, lambda step: F.col("row") + step)))
        distance = F.round(great_circle(F.col("lon"), F.col("lat"), F.col("sale_lon"), F.col("sale_lat"))).cast("bigint")
        near = asking.join(stored, cell).select(*cell, "lon", "lat", distance.alias("distance_m"), F.col("property_id").alias("sale_property_id"))
        ranked = near.withColumn("_n", F.row_number().over(Window.partitionBy(*cell, "lon", "lat").orderBy("distance_m", "sale_property_id"))).where(F.col("_n") <= count)
        found = ranked.groupBy(*cell, "lon", "lat").agg(F.sort_array(F.collect_list(F.struct("distance_m", "sale_property_id"))).alias("found")).select(*place, "found")
        if grid:
            # Sales outside the nine cells are at least a side away, to the north and south or along the parallels.
            side = F.lit(2 * 3.141592653589793 / columns)
            reach = F.floor(EARTH_RADIUS_M * F.least(side, F.asin(F.cos(F.radians("lat")) * F.sin(side)))) - 1
            found = found.where((F.size("found") == count) & (F.col("found")[count - 1]["distance_m"] < reach))
        found = found.checkpoint()
        results = found if results is None else results.unionByName(found)
        waiting = waiting.join(found.select(*place), place, "left_anti").checkpoint()
        if waiting.isEmpty():
            break
    return results


def comparable_sales(records: DataFrame, sold_since: str, count: int = COMPARABLES) -> DataFrame:
    """Each property's nearest market sales among other properties of its category, ranked by distance and id."""
    properties = placed_properties(records).checkpoint()
    sales = properties.where((F.col("sale_price") > NOMINAL_SALE_LIMIT) & (F.col("sale_date") >= F.lit(sold_since).cast("date")) & F.col("category").isNotNull())
    found = nearest_sales(properties, sales, count + 1)
    own = properties.select("property_id", "category", "lon", "lat").join(found, ["category", "lon", "lat"])
    others = F.slice(F.filter("found", lambda sale: sale["sale_property_id"] != F.col("property_id")), 1, count)
    ranked = own.select("property_id", F.posexplode(others).alias("_place", "_sale"))
    ranked = ranked.select("property_id", (F.col("_place") + 1).alias("rank"), "_sale.sale_property_id", "_sale.distance_m")
    prices = sales.select(F.col("property_id").alias("sale_property_id"), "sale_price", "sale_date")
    return ranked.join(prices, "sale_property_id").select("property_id", "rank", "sale_property_id", "distance_m", "sale_price", "sale_date")
