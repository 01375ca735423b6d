"""The ratio study against a brute-force computation over the same sales."""

from __future__ import annotations

import statistics

from parcelkit.operators import ratio_study
from parcelkit.sources import tables


def test_ratio_study_matches_brute_force(spark, small_dir):
    records = tables.property_records(spark, small_dir)
    sales = ratio_study.ratio_sales(records).collect()
    groups: dict = {}
    for r in sales:
        groups.setdefault(r["category"], []).append(r)
    got = {r["category"]: r for r in ratio_study.ratio_study(records).collect()}
    assert set(got) == set(groups)
    for cat, rows in groups.items():
        ratios = [r["ratio"] for r in rows]
        med = statistics.median(ratios)
        cod = 100 * statistics.fmean(abs(x - med) for x in ratios) / med
        prd = statistics.fmean(ratios) / (sum(float(r["market_value"]) for r in rows) / sum(float(r["sale_price"]) for r in rows))
        g = got[cat]
        assert g["sales"] == len(rows)
        assert abs(g["median_ratio"] - med) < 1e-9
        assert abs(g["cod"] - cod) < 1e-6 and abs(g["prd"] - prd) < 1e-9
