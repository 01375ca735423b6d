"""Points in outlines, and the repeat-sales index, against plain computations."""

from __future__ import annotations

import json
import math

import pytest

from parcelkit.functions import geometry as geo
from parcelkit.operators import location, price_index
from parcelkit.sources import tables
from pyspark.sql import functions as F

SQUARE = [[0, 0], [4, 0], [4, 4], [0, 4], [0, 0]]
HOLE = [[1, 1], [1, 3], [3, 3], [3, 1], [1, 1]]


@pytest.mark.parametrize("x, y, held", [(0.5, 0.5, True), (2, 2, False), (1, 2, True), (3, 3, True), (0, 2, True), (4, 4, True), (4.1, 2, False), (-1, 4, False), (0.5, 1, True)])
def test_square_with_a_hole(spark, x, y, held):
    shape = json.dumps({"type": "Polygon", "coordinates": [SQUARE, HOLE]})
    row = spark.range(1).select(geo.polygon_parts(F.lit(shape)).alias("parts"))
    assert row.select(location.contains(F.col("parts"), F.lit(float(x)), F.lit(float(y)))).first()[0] is held


def test_grid_finds_what_comparing_all_pairs_finds(spark, small_dir):
    """Every property is tested as if no shape carried its number."""
    records = tables.property_records(spark, small_dir).where("objectid LIKE '%7'")
    records = records.withColumn("parcel_number", F.concat(F.lit("x"), "parcel_number"))
    shapes = tables.parcel_shapes(spark, small_dir)
    found = location.match_by_location(records, shapes).select("property_id", "parcel_id").collect()
    latest = location.latest_per_key(records, "parcel_number", location.full_record_order(tables.ROLL_COLUMNS), {"point": geo.point_coordinates("geog")})
    points = latest.where("point IS NOT NULL").cache()
    outlines = geo.with_polygon(shapes, "geog").where("parts IS NOT NULL").select("parcel_id", "parts")
    pairs = points.join(F.broadcast(outlines), location.contains(F.col("parts"), F.col("point")[0], F.col("point")[1]))
    expected = pairs.select("parcel_number", "parcel_id").collect()
    assert len(expected) > 0
    assert sorted(map(tuple, found)) == sorted(map(tuple, expected))


def test_index_levels():
    assert price_index.index_levels([]) == []
    levels = price_index.index_levels([(2020, 2021, 2, 2 * math.log(2)), (2021, 2022, 1, math.log(1.25)), (2010, 2011, 4, 1.0)])
    assert [(year, pairs) for year, pairs, _ in levels] == [(2020, 2), (2021, 3), (2022, 1)]
    assert [round(level, 6) for *_, level in levels] == [40.0, 80.0, 100.0]
