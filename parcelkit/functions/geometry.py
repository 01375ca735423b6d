"""GeoJSON geometry as Column expressions.

Inside the jobs a polygonal shape is ``parts``: ARRAY<ARRAY<ARRAY<ARRAY<DOUBLE>>>>,
i.e. parts -> rings -> vertices -> [longitude, latitude]. A Polygon is one part.
Text is parsed once with ``strict_json`` (a VARIANT) and read with
``try_variant_get``, so malformed text gives NULL instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelkit.functions.parsing import strict_json

PARTS_TYPE = "array<array<array<array<double>>>>"
RING_LIST_TYPE = "array<array<array<double>>>"
POINT_TYPE = "array<double>"

POLYGON_TYPES = ("Polygon", "MultiPolygon")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _variant(text: Column) -> Column:
    return strict_json(text)


def is_missing(text: Column | str) -> Column:
    """NULL or the JSON value null (as the text 'null')."""
    t = _col(text)
    v = _variant(t)
    return t.isNull() | (v.isNotNull() & F.is_variant_null(v))


def is_unparsable(text: Column | str) -> Column:
    """Present text that is not one valid JSON document."""
    t = _col(text)
    return t.isNotNull() & _variant(t).isNull()


def _positions_ok(rings_of_positions: Column) -> Column:
    """True when every vertex has at least two numbers and none is NULL."""
    return ~F.exists(
        rings_of_positions,
        lambda p: p.isNull() | (F.size(p) < 2) | F.exists(p, lambda c: c.isNull()),
    )


def polygon_parts(text: Column | str) -> Column:
    """Parts of a Polygon or MultiPolygon, NULL for anything else or bad coordinates."""
    v = _variant(_col(text))
    gtype = F.try_variant_get(v, "$.type", "string")
    poly = F.try_variant_get(v, "$.coordinates", RING_LIST_TYPE)
    multi = F.try_variant_get(v, "$.coordinates", PARTS_TYPE)
    parts = (
        F.when(gtype == "Polygon", F.array(poly))
        .when(gtype == "MultiPolygon", multi)
    )
    vertices = F.flatten(F.flatten(parts))
    ok = parts.isNotNull() & (F.size(parts) > 0) & _positions_ok(vertices) & (F.size(vertices) > 0)
    return F.when(ok, parts)


def point_coordinates(text: Column | str) -> Column:
    """[longitude, latitude] of a GeoJSON Point, NULL for anything else."""
    v = _variant(_col(text))
    gtype = F.try_variant_get(v, "$.type", "string")
    pt = F.try_variant_get(v, "$.coordinates", POINT_TYPE)
    ok = (gtype == "Point") & (F.size(pt) >= 2) & ~F.exists(pt, lambda c: c.isNull())
    return F.when(ok, pt)


def geojson_or_null(text: Column | str) -> Column:
    """The GeoJSON text itself when it is a JSON value other than null, else NULL."""
    t = _col(text)
    return F.when(~is_missing(t) & ~is_unparsable(t), t)


def parts_to_geojson(geom_type: Column | str, parts: Column | str) -> Column:
    """Render typed parts back to GeoJSON text (a Polygon uses its single part)."""
    gt = _col(geom_type)
    p = _col(parts)
    return (
        F.when(gt == "Polygon", F.to_json(F.struct(F.lit("Polygon").alias("type"), p[0].alias("coordinates"))))
        .when(gt == "MultiPolygon", F.to_json(F.struct(F.lit("MultiPolygon").alias("type"), p.alias("coordinates"))))
    )


def bounding_box(parts: Column | str) -> Column:
    """struct(min_lon, min_lat, max_lon, max_lat) over all vertices of all rings."""
    return bounding_box_of_vertices(F.flatten(F.flatten(_col(parts))))


def bounding_box_of_vertices(vertices: Column) -> Column:
    """struct(min_lon, min_lat, max_lon, max_lat) of an array of [lon, lat] vertices."""
    lons = F.transform(vertices, lambda p: p[0])
    lats = F.transform(vertices, lambda p: p[1])
    return F.struct(
        F.array_min(lons).alias("min_lon"),
        F.array_min(lats).alias("min_lat"),
        F.array_max(lons).alias("max_lon"),
        F.array_max(lats).alias("max_lat"),
    )


def with_polygon(df: DataFrame, text: str, parts_out: str = "parts", type_out: str | None = None,
                 problem_out: str | None = None) -> DataFrame:
    """Add typed polygon parts (and optionally the type and the problem) parsed from ``text``.

    The text is parsed once per row into a VARIANT in its own projection, and
    each derived value is computed from that column; Spark does not merge
    projections that would repeat such an expensive expression, so a large
    outline is parsed once however many values are read from it.
    """
    staged = df.withColumn("_gv", strict_json(text))
    staged = staged.withColumn("_gt", F.try_variant_get("_gv", "$.type", "string")).withColumn(
        "_gc",
        F.when(F.col("_gt") == "Polygon", F.array(F.try_variant_get("_gv", "$.coordinates", RING_LIST_TYPE)))
        .when(F.col("_gt") == "MultiPolygon", F.try_variant_get("_gv", "$.coordinates", PARTS_TYPE)),
    )
    staged = staged.withColumn("_gvs", F.flatten(F.flatten("_gc")))
    usable = (
        F.col("_gc").isNotNull() & (F.size("_gc") > 0) & (F.size("_gvs") > 0) & _positions_ok(F.col("_gvs"))
    )
    staged = staged.withColumn("_gok", usable)
    out = staged.withColumn(parts_out, F.when(F.col("_gok"), F.col("_gc")))
    if type_out:
        out = out.withColumn(type_out, F.when(F.col("_gok"), F.col("_gt")))
    if problem_out:
        missing = F.col(text).isNull() | (F.col("_gv").isNotNull() & F.is_variant_null("_gv"))
        out = out.withColumn(
            problem_out,
            F.when(missing, F.lit("missing"))
            .when(F.col("_gv").isNull(), F.lit("unparsable"))
            .when(~F.col("_gok"), F.lit("wrong type")),
        )
    return out.drop("_gv", "_gt", "_gc", "_gvs", "_gok")


def with_point_problem(df: DataFrame, text: str, problem_out: str) -> DataFrame:
    """Add why a GeoJSON Point cannot be used (NULL when it can), parsing the text once per row."""
    staged = df.withColumn("_gv", strict_json(text)).withColumn("_pt", F.try_variant_get("_gv", "$.coordinates", POINT_TYPE))
    usable = (F.try_variant_get("_gv", "$.type", "string") == "Point") & (F.size("_pt") >= 2) & ~F.exists("_pt", lambda c: c.isNull())
    problem = (
        F.when(F.col(text).isNull() | (F.col("_gv").isNotNull() & F.is_variant_null("_gv")), F.lit("missing"))
        .when(F.col("_gv").isNull(), F.lit("unparsable"))
        .when(~F.coalesce(usable, F.lit(False)), F.lit("wrong type"))
    )
    return staged.withColumn(problem_out, problem).drop("_gv", "_pt")
