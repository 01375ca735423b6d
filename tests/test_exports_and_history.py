"""Chart documents, GeoJSON features and shards, and per-property history operators."""

from __future__ import annotations

import glob
import json
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from parcelkit.operators import current
from parcelkit.operators.core import typed_history
from parcelkit.sources import tables


def test_change_log_matches_brute_force(spark, small_dir):
    records = tables.property_records(spark, small_dir)
    got = {(r["parcel_number"], r["extracted_at"]): (r["value_changed"], r["owner_changed"], r["sale_changed"])
           for r in current.change_log(records).collect()}
    by_parcel = {}
    for r in {tuple(x) for x in records.collect()}:
        by_parcel.setdefault(r[records.columns.index("parcel_number")], []).append(r)
    idx = {c: i for i, c in enumerate(records.columns)}
    expected = {}
    for parcel, recs in by_parcel.items():
        recs.sort(key=lambda r: (r[idx["extracted_at"]],))
        for prev, cur in zip(recs, recs[1:]):
            expected[(parcel, cur[idx["extracted_at"]])] = (
                prev[idx["market_value"]] != cur[idx["market_value"]],
                prev[idx["owner_1"]] != cur[idx["owner_1"]],
                prev[idx["sale_date"]] != cur[idx["sale_date"]] or prev[idx["sale_price"]] != cur[idx["sale_price"]],
            )
    assert got == expected


def test_current_merge_is_order_free_and_idempotent(spark, small_dir):
    records = tables.property_records(spark, small_dir)
    weeks = [records.where(F.weekofyear("extracted_at") % 3 == i) for i in range(3)]
    parts = [current.current_properties(w) for w in weeks]
    forward = parts[0]
    for p in parts[1:]:
        forward = current.merge_current_properties(forward, p)
    backward = parts[2]
    for p in [parts[1], parts[0], parts[0]]:
        backward = current.merge_current_properties(backward, p)
    whole = current.current_properties(records)

    def as_set(df):
        return sorted(tuple(r) for r in df.collect())

    assert as_set(forward) == as_set(backward) == as_set(whole)
