"""Which earlier parcels the ground of today's parcels belonged to."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelkit.functions import geometry as geo
from parcelkit.functions.areas import common_areas
from parcelkit.operators.location import COARSEST, FINEST, cell, ring_edges

#: The part of the smaller parcel's area from which common ground counts.
LEAST_SHARE = 0.01
#: Parts that the parcels of one outline are dealt into, so that no task lists all pairs of a housing complex.
OWNER_PARTS = 64


def outline_edges(parts: Column) -> Column:
    """All edges of a shape: struct(x0, y0, x1, y1, part, ring)."""

    def of_ring(ring: Column, part: Column, number: Column) -> Column:
        def edge(*ends: Column) -> Column:
            named = [end.alias(name) for end, name in zip(ends, ("x0", "y0", "x1", "y1"))]
            return F.struct(*named, part.cast("double").alias("part"), number.cast("double").alias("ring"))

        return ring_edges(ring, edge)

    return F.flatten(F.transform(parts, lambda rings, i: F.flatten(F.transform(rings, lambda ring, j: of_ring(ring, i, j)))))


def edge_arrays(column: pa.ListArray) -> list[np.ndarray]:
    """The edges of each row as one table of numbers."""
    values = column.flatten()
    table = np.column_stack([field.to_numpy(zero_copy_only=False) for field in values.flatten()])
    return np.split(table, np.cumsum(column.value_lengths().to_numpy(zero_copy_only=False))[:-1]) if len(column) else []


def measured_outlines(shapes: DataFrame) -> DataFrame:
    """(parcel_id, brt_id, edges, box, area) of the shapes that have a valid outline with an area."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            low, high = (batch["box"].field(name).to_numpy(zero_copy_only=False) for name in ("min_lat", "max_lat"))
            areas = common_areas([(edges, edges) for edges in edge_arrays(batch["edges"])], low, high)
            yield batch.append_column("area", pa.array(areas, pa.float64()))

    outlines = geo.with_polygon(shapes, "geog").where("parts IS NOT NULL")
    outlines = outlines.select("parcel_id", "brt_id", outline_edges(F.col("parts")).alias("edges"), geo.bounding_box("parts").alias("box"))
    fields = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in outlines.schema)
    return outlines.mapInArrow(measure, f"{fields}, area double").where("area > 0 AND area < double('infinity')")


def overlapping_boxes(left: DataFrame, right: DataFrame) -> DataFrame:
    """Pairs (left_id, right_id) of the rows (id, box) whose boxes overlap.

    A box stands on the grid whose cells are just larger than itself, so in four cells at most, and looks for
    larger boxes on the coarser grids. Each pair is taken in one cell only: the one that holds the lower left
    corner of what the boxes have in common.
    """

    def placed(rows: DataFrame, side: str, grids: Column) -> DataFrame:
        width = F.greatest(F.expr("box.max_lon - box.min_lon"), F.expr("box.max_lat - box.min_lat"))
        own = F.greatest(F.lit(COARSEST), F.least(F.lit(FINEST), F.when(width > 0, F.floor(-F.log2(width))).otherwise(FINEST))).cast("int")
        rows = rows.withColumn("own", own).withColumn("grid", F.explode(grids))
        for name, axis in (("column", "lon"), ("row", "lat")):
            first, last = (cell(F.col(f"box.{end}_{axis}"), F.col("grid")) for end in ("min", "max"))
            rows = rows.withColumn(name, F.explode(F.sequence(first, last)))
        return rows.select("grid", "column", "row", F.col("id").alias(f"{side}_id"), F.col("box").alias(f"{side}_box"))

    def meet(one: DataFrame, other: DataFrame) -> DataFrame:
        # Few grids hold any box of their own; only these are worth a visit.
        used = one.select("grid").distinct()
        near = one.join(other.join(F.broadcast(used), "grid", "left_semi"), ["grid", "column", "row"])
        overlap = [F.expr(f"left_box.min_{axis} < right_box.max_{axis} AND right_box.min_{axis} < left_box.max_{axis}") for axis in ("lon", "lat")]
        corner = [cell(F.expr(f"greatest(left_box.min_{axis}, right_box.min_{axis})"), F.col("grid")) for axis in ("lon", "lat")]
        return near.where(overlap[0] & overlap[1] & (corner[0] == F.col("column")) & (corner[1] == F.col("row"))).select("left_id", "right_id")

    own, coarser = F.array("own"), F.sequence(F.lit(COARSEST), F.col("own"))
    larger = F.filter(coarser, lambda grid: grid < F.col("own"))
    larger_left = meet(placed(left, "left", own), placed(right, "right", coarser))
    return larger_left.union(meet(placed(right, "right", own), placed(left, "left", larger)))


def parcel_lineage(current: DataFrame, earlier: DataFrame) -> DataFrame:
    """For every current parcel the earlier ones that it shares ground with, and the common area as a share of
    each. Both tables hold outlines as ``measured_outlines`` gives them; ``parcel_id`` is unique in each.

    The units of a housing complex have a parcel each, all with one outline. Outlines are compared once each,
    and what they share is then listed for all their parcels."""
    tables = [rows.withColumn("id", F.xxhash64("edges")) for rows in (current, earlier)]
    lefts, rights = (rows.select("id", "edges", "box", "area").dropDuplicates(["id"]) for rows in tables)
    shared = common_ground(lefts, rights)

    def owners(rows: DataFrame, side: str) -> DataFrame:
        part = F.pmod(F.xxhash64("parcel_id"), F.lit(OWNER_PARTS)).alias(f"{side}_part")
        return rows.groupBy(F.col("id").alias(f"{side}_id"), part).agg(F.collect_list(F.struct("parcel_id", "brt_id")).alias(f"{side}_owners"))

    listed = shared.join(owners(tables[0], "left"), "left_id").join(owners(tables[1], "right"), "right_id")
    # With a stated number, small tables that grow when they are listed stay spread out.
    partitions = int(current.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    listed = listed.repartition(partitions, "left_id", "left_part", "right_id", "right_part")
    listed = listed.withColumn("left", F.explode("left_owners")).withColumn("right", F.explode("right_owners"))
    return listed.select(
        F.col("left.parcel_id").alias("parcel_id"), F.col("right.parcel_id").alias("earlier_parcel_id"),
        F.col("left.brt_id").alias("property_id"), F.col("right.brt_id").alias("earlier_property_id"),
        (F.col("common") / F.col("left_area")).alias("share_of_current"), (F.col("common") / F.col("right_area")).alias("share_of_earlier"),
    )


def common_ground(lefts: DataFrame, rights: DataFrame) -> DataFrame:
    """(left_id, right_id, left_area, right_area, common) of the outlines (id, edges, box, area) that share ground.
    Equal ids stand for equal outlines."""
    pairs = overlapping_boxes(lefts.select("id", "box"), rights.select("id", "box"))

    def side(rows: DataFrame, name: str) -> DataFrame:
        return rows.select(*[F.col(column).alias(f"{name}_{column}") for column in ("id", "edges", "box", "area")])

    def near(edges: str, box: str) -> Column:
        """The edges that decide what is covered inside a box: those at its height, except to the right of it."""

        def matters(edge: Column) -> Column:
            at_height = (F.greatest(edge.y0, edge.y1) >= F.col(f"{box}.min_lat")) & (F.least(edge.y0, edge.y1) <= F.col(f"{box}.max_lat"))
            return at_height & (F.least(edge.x0, edge.x1) <= F.col(f"{box}.max_lon"))

        return F.filter(edges, matters)

    # A large outline is cut to what matters for its neighbour before the pair moves on.
    boxes = rights.select(F.col("id").alias("right_id"), F.col("box").alias("right_box"))
    met = pairs.join(boxes, "right_id").join(side(lefts, "left"), "left_id").withColumn("left_edges", near("left_edges", "right_box")).drop("right_box")
    met = met.join(side(rights, "right"), "right_id").withColumn("right_edges", near("right_edges", "left_box"))
    low, high = F.greatest("left_box.min_lat", "right_box.min_lat"), F.least("left_box.max_lat", "right_box.max_lat")
    met = met.select("left_id", "right_id", "left_area", "right_area", low.alias("low"), high.alias("high"), "left_edges", "right_edges")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            one, other, area, low, high = (batch[name].to_numpy() for name in ("left_id", "right_id", "left_area", "low", "high"))
            pairs = list(zip(edge_arrays(batch["left_edges"]), edge_arrays(batch["right_edges"])))
            common, differ = area.copy(), np.flatnonzero(one != other)
            common[differ] = common_areas([pairs[i] for i in differ], low[differ], high[differ])
            yield batch.select(range(4)).append_column("common", pa.array(common, pa.float64()))

    shared = met.mapInArrow(measure, "left_id long, right_id long, left_area double, right_area double, common double")
    return shared.where(F.col("common") >= LEAST_SHARE * F.least("left_area", "right_area"))
