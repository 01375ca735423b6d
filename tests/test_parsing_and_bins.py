"""Typed readings, bins and the map colour rule on hand-made values."""

from __future__ import annotations

from decimal import Decimal

from parcelkit.functions import parsing as p


def test_year_and_measures(spark):
    rows = [("2023",), (" 2024",), ("2023.0",), ("",), (None,), ("192Y",), ("0",), ("1958.0",)]
    df = spark.createDataFrame(rows, "t string")
    got = {r["t"]: (r["y"], r["m"], r["yb"]) for r in df.select(
        "t", p.year("t").alias("y"), p.measure("t").alias("m"), p.year_from_decimal("t").alias("yb")).collect()}
    assert got["2023"] == (2023, 2023.0, 2023)
    assert got[" 2024"][0] == 2024
    assert got["2023.0"][0] is None and got["2023.0"][2] == 2023
    assert got[""] == (None, None, None)
    assert got["192Y"] == (None, None, None)
    assert got["0"] == (0, 0.0, None)
    assert got["1958.0"] == (None, 1958.0, 1958)


def test_normalized_text(spark):
    df = spark.createDataFrame([("  2000  n\tOrchard   court ",)], "t string")
    assert df.select(p.normalized_text("t")).first()[0] == "2000 N ORCHARD COURT"
