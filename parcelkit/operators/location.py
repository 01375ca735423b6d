"""Finding the parcel outlines that contain a point.

Every outline stands in the cells of a grid whose cells are at least as large as the outline, so in four
at most. A point visits its cell on each grid. Large or faulty outlines therefore cost no more than
small ones, and only outlines near a point are tested against it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelkit.functions import geometry as geo
from parcelkit.operators.current import full_record_order, latest_per_key
from parcelkit.sources.tables import ROLL_COLUMNS

#: Cells of grid n are 2 ** -n degrees wide: from more than the earth's width to some 25 metres.
COARSEST, FINEST = -9, 12


def ring_edges(ring: Column, test) -> Column:
    """An array of ``test(x0, y0, x1, y1)`` for the edges of a ring, closed if it is not."""
    ends = F.concat(F.slice(ring, 2, F.size(ring)), F.slice(ring, 1, 1))
    return F.zip_with(ring, ends, lambda a, b: test(a[0], a[1], b[0], b[1]))


def on_ring(ring: Column, x: Column, y: Column) -> Column:
    """Whether the point lies on an edge of the ring."""

    def touches(x0, y0, x1, y1):
        within = x.between(F.least(x0, x1), F.greatest(x0, x1)) & y.between(F.least(y0, y1), F.greatest(y0, y1))
        return within & ((x1 - x0) * (y - y0) == (y1 - y0) * (x - x0))

    return F.exists(ring_edges(ring, touches), lambda hit: hit)


def inside_ring(ring: Column, x: Column, y: Column) -> Column:
    """Whether a line from the point to the east crosses the ring an odd number of times."""

    def crosses(x0, y0, x1, y1):
        return ((y0 > y) != (y1 > y)) & (x < (x1 - x0) * F.try_divide(y - y0, y1 - y0) + x0)

    return F.size(F.filter(ring_edges(ring, crosses), lambda hit: hit)) % 2 == 1


def contains(parts: Column, x: Column, y: Column) -> Column:
    """Whether a shape contains a point: in the outer ring of a part and in none of its holes.
    Points on an edge are contained."""

    def in_part(rings: Column) -> Column:
        holes = F.slice(rings, 2, F.size(rings))
        in_hole = F.exists(holes, lambda hole: inside_ring(hole, x, y) & ~on_ring(hole, x, y))
        return on_ring(rings[0], x, y) | (inside_ring(rings[0], x, y) & ~in_hole)

    return F.exists(parts, in_part)


def cell(value: Column, grid: Column) -> Column:
    """The cell of a coordinate. Values that are no degrees count as the grid's edge."""
    value = F.greatest(F.lit(-512.0), F.least(F.lit(512.0), value))
    return F.floor(value * F.pow(F.lit(2.0), grid)).cast("bigint")


def match_by_location(records: DataFrame, shapes: DataFrame) -> DataFrame:
    """(property_id, parcel_id, brt_id, address) for properties whose number no shape carries and the
    shapes that contain their point. Without a valid point, or with one in no shape, there is no row."""
    current = latest_per_key(records, "parcel_number", full_record_order(ROLL_COLUMNS), {"point_text": F.col("geog")})
    unmatched = current.join(shapes.select(F.col("brt_id").alias("parcel_number")), "parcel_number", "left_anti")
    points = unmatched.select(F.col("parcel_number").alias("property_id"), geo.point_coordinates("point_text").alias("point")).where("point IS NOT NULL")
    points = points.select("property_id", F.col("point")[0].alias("x"), F.col("point")[1].alias("y"), F.explode(F.sequence(F.lit(COARSEST), F.lit(FINEST))).alias("grid"))
    points = points.select("*", cell(F.col("x"), F.col("grid")).alias("column"), cell(F.col("y"), F.col("grid")).alias("row"))

    outlines = geo.with_polygon(shapes, "geog").select("parcel_id", "brt_id", "address", "parts", geo.bounding_box("parts").alias("box")).where("parts IS NOT NULL")
    side = F.greatest(F.expr("box.max_lon - box.min_lon"), F.expr("box.max_lat - box.min_lat"))
    grid = F.when(side > 0, F.floor(-F.log2(side))).otherwise(FINEST)
    outlines = outlines.withColumn("grid", F.greatest(F.lit(COARSEST), F.least(F.lit(FINEST), grid)).cast("int"))
    for name, axis in (("column", "lon"), ("row", "lat")):
        first, last = (cell(F.col(f"box.{end}_{axis}"), F.col("grid")) for end in ("min", "max"))
        outlines = outlines.withColumn(name, F.explode(F.sequence(first, last)))

    near = points.join(outlines, ["grid", "column", "row"])
    return near.where(contains(F.col("parts"), F.col("x"), F.col("y"))).select("property_id", "parcel_id", "brt_id", "address")
