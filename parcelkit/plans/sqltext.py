"""Typed readings written as DuckDB SQL, for the reference SQL kept beside the jobs.

The reference SQL restates what a job returns in plain SQL over the input
tables, so tests can compare the Spark plan with an independent engine. These
fragments mirror ``parcelkit.functions.parsing``.
"""

from __future__ import annotations


def money(col: str) -> str:
    """Money text as DECIMAL(18,2), half up to cents; anything else NULL."""
    text = f"regexp_extract({col}, '^\\s*([+-]?[0-9]+(\\.[0-9]+)?)\\s*$', 1)"
    return (
        f"(CASE WHEN regexp_matches({col}, '^\\s*[+-]?[0-9]+(\\.[0-9]+)?\\s*$') "
        f"THEN TRY_CAST(round(TRY_CAST({text} AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)) END)"
    )


def measure(col: str) -> str:
    text = f"regexp_extract({col}, '^\\s*([+-]?[0-9]+(\\.[0-9]+)?)\\s*$', 1)"
    return f"(CASE WHEN regexp_matches({col}, '^\\s*[+-]?[0-9]+(\\.[0-9]+)?\\s*$') THEN TRY_CAST({text} AS DOUBLE) END)"


def year(col: str) -> str:
    """Digits-only text (white space around allowed) as INT."""
    text = f"regexp_extract({col}, '^\\s*([0-9]+)\\s*$', 1)"
    return f"(CASE WHEN regexp_matches({col}, '^\\s*[0-9]+\\s*$') THEN TRY_CAST({text} AS INTEGER) END)"


def lower_bound(value: str, width: int = 10000) -> str:
    """Lower edge of the half-open bin, exact in decimals."""
    return f"CAST({value} - ((({value} % {width}) + {width}) % {width}) AS BIGINT)"


def trimmed(col: str) -> str:
    return f"regexp_replace({col}, '^\\s+|\\s+$', '', 'g')"


TYPED_HISTORY = f"""
SELECT parcel_number AS property_id, parcel_number, {year('year')} AS year,
       {money('market_value')} AS market_value, {money('taxable_land')} AS taxable_land,
       {money('taxable_building')} AS taxable_building, {money('exempt_land')} AS exempt_land,
       {money('exempt_building')} AS exempt_building, extracted_at
FROM assessment_history"""

CURRENT_VALUES = f"""
SELECT property_id, assessed_value, zip_code, census_tract FROM (
  SELECT parcel_number AS property_id, {money('market_value')} AS assessed_value,
         {trimmed('zip_code')} AS zip_code, {trimmed('census_tract')} AS census_tract,
         row_number() OVER (PARTITION BY parcel_number
                            ORDER BY extracted_at DESC NULLS LAST, {money('market_value')} DESC NULLS LAST,
                                     {trimmed('zip_code')} DESC NULLS LAST, {trimmed('census_tract')} DESC NULLS LAST) AS rn
  FROM property_records) WHERE rn = 1"""


def geojson_or_null(col: str) -> str:
    """The GeoJSON text when it is valid JSON other than null, else NULL."""
    return (
        f"(CASE WHEN {col} IS NULL OR NOT json_valid({col}) THEN NULL "
        f"WHEN json_type(CAST({col} AS JSON)) = 'NULL' THEN NULL ELSE {col} END)"
    )


def polygon_vertices(col: str) -> str:
    """All [lon, lat] vertices of a Polygon or MultiPolygon, NULL for other geometries."""
    valid = f"json_valid({col})"
    gtype = f"json_extract_string(CASE WHEN {valid} THEN {col} END, '$.type')"
    coords = f"json_extract(CASE WHEN {valid} THEN {col} END, '$.coordinates')"
    return (
        f"(CASE WHEN {gtype} = 'Polygon' THEN flatten(TRY_CAST({coords} AS DOUBLE[][][])) "
        f"WHEN {gtype} = 'MultiPolygon' THEN flatten(flatten(TRY_CAST({coords} AS DOUBLE[][][][]))) END)"
    )


PROPERTY_TILE_INFO = f"""
WITH h AS ({TYPED_HISTORY}),
c AS ({CURRENT_VALUES}),
p AS (SELECT brt_id AS property_id, address, {geojson_or_null('geog')} AS geog_json FROM parcel_shapes),
latest AS (SELECT max(year) AS y FROM h)
SELECT c.property_id, p.address, p.geog_json, c.assessed_value AS current_assessed_value,
       h.market_value AS tax_year_assessed_value
FROM c JOIN p ON c.property_id = p.property_id
LEFT JOIN h ON c.property_id = h.property_id
CROSS JOIN latest
WHERE h.property_id IS NULL OR h.year = latest.y"""


def tile_cover(min_zoom: int = 12, max_zoom: int = 18) -> str:
    """(parcel_id, z, x, y) for each tile a parcel outline's bounding box touches."""
    return f"""
WITH v AS (SELECT parcel_id, {polygon_vertices('geog')} AS vs FROM parcel_shapes),
b AS (SELECT parcel_id,
             list_min(list_transform(vs, lambda p: p[1])) AS w, list_max(list_transform(vs, lambda p: p[1])) AS e,
             list_min(list_transform(vs, lambda p: p[2])) AS s, list_max(list_transform(vs, lambda p: p[2])) AS n
      FROM v WHERE vs IS NOT NULL AND len(vs) > 0
        AND NOT list_bool_or(list_transform(vs, lambda p: p IS NULL OR len(p) < 2 OR p[1] IS NULL OR p[2] IS NULL))),
z AS (SELECT parcel_id, w, e, s, n, zz AS z, pow(2, zz) AS nn FROM b, range({min_zoom}, {max_zoom + 1}) t(zz)),
r AS (SELECT parcel_id, z,
        CAST(least(greatest(floor((w + 180) / 360 * nn), 0), nn - 1) AS INTEGER) AS x0,
        CAST(least(greatest(floor((e + 180) / 360 * nn), 0), nn - 1) AS INTEGER) AS x1,
        CAST(least(greatest(floor((1 - asinh(tan(radians(least(greatest(n, -85.0511), 85.0511)))) / pi()) / 2 * nn), 0), nn - 1) AS INTEGER) AS y0,
        CAST(least(greatest(floor((1 - asinh(tan(radians(least(greatest(s, -85.0511), 85.0511)))) / pi()) / 2 * nn), 0), nn - 1) AS INTEGER) AS y1
      FROM z)
SELECT parcel_id, CAST(z AS INTEGER) AS z, CAST(x AS INTEGER) AS x, CAST(y AS INTEGER) AS y
FROM r, range(x0, x1 + 1) tx(x), range(y0, y1 + 1) ty(y)"""
