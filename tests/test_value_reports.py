"""Value ranges, explanations and comparable sales."""

from __future__ import annotations

import datetime as dt
import itertools
import json
import math
import random

import pytest
from pyspark.sql import functions as F

from parcelkit.operators import comparables
from parcelkit.plans import inputs as stored
from parcelkit.sources.tables import PROPERTY_RECORDS_SCHEMA


def metres(a, b):
    half = math.sin(math.radians(b[1] - a[1]) / 2) ** 2 + math.cos(math.radians(a[1])) * math.cos(math.radians(b[1])) * math.sin(math.radians(b[0] - a[0]) / 2) ** 2
    return 2 * 6371008.8 * math.asin(min(1, math.sqrt(half)))


def test_comparable_sales_match_brute_force(spark):
    """Made-up properties: a town, copies of one place, some across the date line and some near a pole."""
    chance = random.Random(4)
    places = [(-75 + chance.gauss(0, 0.01), 40 + chance.gauss(0, 0.01)) for _ in range(150)] + [(-75.0, 40.0)] * 60
    places += [(chance.choice([179.99, -179.98]) + chance.gauss(0, 0.004), 10 + chance.gauss(0, 0.01)) for _ in range(20)] + [(chance.uniform(-180, 180), 89.9) for _ in range(20)]
    rows = []
    for number, place in enumerate(places):
        row = {"parcel_number": f"{number:04d}", "extracted_at": dt.datetime(2025, 1, 5), "geog": json.dumps({"type": "Point", "coordinates": place})}
        row["category_code_description"] = chance.choice(["Home ", "HOME", "home", "shop", None])
        row["sale_price"] = chance.choice(["1", "90000", "120000.5", None])
        row["sale_date"] = chance.choice(["2021-05-06T00:00", "2019-12-31", "2020-01-01", "soon"])
        rows.append(row)
    rows.append({"parcel_number": "none", "category_code_description": "HOME", "geog": "null", "extracted_at": dt.datetime(2025, 1, 5)})
    records = spark.createDataFrame([tuple(row.get(c) for c in PROPERTY_RECORDS_SCHEMA.names) for row in rows], PROPERTY_RECORDS_SCHEMA)
    found = {(r.property_id, r["rank"]): (r.distance_m, r.sale_property_id) for r in comparables.comparable_sales(records, "2020-01-01").collect()}
    kind = {r["parcel_number"]: (r["category_code_description"] or "").strip().upper() for r in rows}
    sales = [r["parcel_number"] for r in rows[:-1] if r["sale_price"] not in (None, "1") and r["sale_date"] in ("2021-05-06T00:00", "2020-01-01")]
    expected = {}
    for number, place in enumerate(places):
        own = f"{number:04d}"
        near = sorted((math.floor(metres(place, places[int(sale)]) + 0.5), sale) for sale in sales if kind[own] and kind[sale] == kind[own] and sale != own)
        expected |= {(own, place_in_order + 1): sale for place_in_order, sale in enumerate(near[:5])}
    assert found == expected


def test_sales_are_ranked_where_they_were_joined(spark, monkeypatch, capsys):
    """Made-up places. What a place meets is much more than what it keeps, so it must not move again."""
    places = spark.range(40).select(F.lit("A").alias("category"), (F.col("id") / 1e5).alias("lon"), F.lit(40.0).alias("lat"), F.col("id").cast("string").alias("property_id"))
    checkpoint = type(places).checkpoint
    monkeypatch.setattr(type(places), "checkpoint", lambda df: (df.explain(), print("NEXT"), checkpoint(df))[-1])
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        comparables.nearest_sales(places, places, 3)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    ranked = next(plan for plan in capsys.readouterr().out.split("NEXT") if "SortMergeJoin" in plan)
    assert ranked.count("Exchange hashpartitioning") == 2
