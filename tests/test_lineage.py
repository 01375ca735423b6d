"""Common ground of outlines, against clipping convex shapes and counting grid cells."""

from __future__ import annotations

import json

import numpy as np
import pytest

from parcelkit.functions.areas import common_area, common_areas
from parcelkit.operators import lineage
from parcelkit.plans import history

COLUMNS = "parcel_id long, brt_id string, geog string"


def edges(*parts):
    """parts: lists of rings, each a list of corners."""
    rows = [(*a, *b, i, j) for i, rings in enumerate(parts) for j, ring in enumerate(rings) for a, b in zip(ring, ring[1:] + ring[:1])]
    return np.array(rows, float)


def box(x, y, width, height):
    return [(x, y), (x + width, y), (x + width, y + height), (x, y + height)]


def convex_common_area(one, other):
    """Clips one convex shape by each edge of another; both run counterclockwise."""
    for (ax, ay), (bx, by) in zip(other, other[1:] + other[:1]):
        side = [(bx - ax) * (y - ay) - (by - ay) * (x - ax) for x, y in one]
        kept = []
        for i, (x, y) in enumerate(one):
            j = i - 1
            if (side[i] >= 0) != (side[j] >= 0):
                t = side[j] / (side[j] - side[i])
                kept.append((one[j][0] + t * (x - one[j][0]), one[j][1] + t * (y - one[j][1])))
            if side[i] >= 0:
                kept.append((x, y))
        one = kept
    return sum(a[0] * b[1] - b[0] * a[1] for a, b in zip(one, one[1:] + one[:1])) / 2 if one else 0.0


def convex_shapes(count, seed):
    rng = np.random.default_rng(seed)
    for _ in range(count):
        angles = np.sort(rng.uniform(0, 2 * np.pi, rng.integers(3, 9)))
        centre, radius = rng.uniform(0, 3, 2), rng.choice([0.2, 1.0, 3.0])
        yield [(float(centre[0] + radius * np.cos(a)), float(centre[1] + radius * np.sin(a))) for a in angles]


def test_convex_shapes_against_clipping():
    shapes = list(convex_shapes(40, 3))
    for one in shapes:
        for other in shapes:
            assert common_area([edges([one]), edges([other[::-1]])]) == pytest.approx(convex_common_area(one, other), abs=1e-9)


def test_many_pairs_at_once_as_one_by_one():
    """Small rings side by side, with a ring of many edges, a hole and an outline without edges among them."""
    circle = [(float(np.cos(a)), float(np.sin(a))) for a in np.linspace(0, 6, 60)]
    outlines = [edges([ring]) for ring in [*convex_shapes(20, 5), circle, [(0, 0), (3, 0), (3, 3), (2, 1), (0, 3)]]]
    outlines += [edges([box(0, 0, 3, 3), box(1, 1, 1, 1)]), np.empty((0, 6))]
    pairs = [(one, other) for one in outlines for other in outlines]
    low, high = np.full(len(pairs), 0.3), np.full(len(pairs), 2.0)
    expected = [common_area([one, other], 0.3, 2.0) for one, other in pairs]
    assert common_areas(pairs, low, high) == pytest.approx(expected, abs=1e-12) and max(expected) > 1


def test_holes_and_overlapping_parts_count_once():
    ring = edges([box(0, 0, 4, 4), box(1, 1, 2, 2)])
    parts = edges([box(2, 2, 4, 4)], [box(3, 3, 4, 1)])
    assert common_area([ring]) == 12 and common_area([parts]) == 17 and common_area([ring, parts]) == 3
    assert common_area([edges([[(0, 0), (1, 1), (2, 2)]])]) == 0


def polygon(ring):
    return json.dumps({"type": "Polygon", "coordinates": [[*map(list, ring), list(ring[0])]]})


def test_lineage_against_all_pairs(spark):
    """Made-up parcels of very different sizes, with unchanged, null and faulty outlines among them."""
    earlier, current = (dict(enumerate(convex_shapes(60, seed))) for seed in (7, 8))
    current |= {i: earlier[i] for i in range(10)}
    odd = [(100, None, None), (101, "x", "{"), (102, "x", polygon([(0, 0), (1, 1), (2, 2)])), (103, "x", '{"type": "Point", "coordinates": [1, 1]}')]
    tables = [spark.createDataFrame([(i, f"p{i}", polygon(ring)) for i, ring in shapes.items()] + odd, COLUMNS) for shapes in (current, earlier)]
    found = lineage.parcel_lineage(*map(lineage.measured_outlines, tables)).collect()
    expected = {}
    for i, one in current.items():
        for j, other in earlier.items():
            common, own, others = convex_common_area(one, other), convex_common_area(one, one), convex_common_area(other, other)
            if common >= 0.01 * min(own, others):
                expected[i, j] = (common / own, common / others)
    assert len(found) == len(expected)
    for row in found:
        assert (row.share_of_current, row.share_of_earlier) == pytest.approx(expected[row.parcel_id, row.earlier_parcel_id], abs=1e-6)
        assert (row.property_id, row.earlier_property_id) == (f"p{row.parcel_id}", f"p{row.earlier_parcel_id}")


def test_outlines_of_many_parcels_are_compared_once(spark, monkeypatch):
    """Made-up housing complex: many parcels with one outline, beside a lot that overlaps it."""
    measured = spark.sparkContext.accumulator(0)
    whole = lineage.edge_arrays

    def counted(column):
        measured.add(len(column))
        return whole(column)

    rows = [(i, f"p{i}", polygon(box(0, 0, 2, 2))) for i in range(150)] + [(200, None, polygon(box(1, 0, 2, 2)))]
    outlines = lineage.measured_outlines(spark.createDataFrame(rows, COLUMNS)).localCheckpoint()
    monkeypatch.setattr(lineage, "edge_arrays", counted)
    found = lineage.parcel_lineage(outlines, outlines).collect()
    assert len({(r.parcel_id, r.earlier_parcel_id) for r in found}) == len(found) == 151**2
    assert all(r.share_of_current == pytest.approx(1 if (r.parcel_id == 200) == (r.earlier_parcel_id == 200) else 0.5) for r in found)
    assert measured.value == 2 * 4


def test_split_lots_and_neighbours(spark):
    lot, halves = box(-75.2, 39.9, 0.002, 0.001), (box(-75.2, 39.9, 0.001, 0.001), box(-75.199, 39.9, 0.001, 0.001))
    earlier = spark.createDataFrame([(1, None, polygon(lot)), (2, None, polygon(box(-75.198, 39.9, 0.001, 0.001)))], COLUMNS)
    current = spark.createDataFrame([(i + 3, None, polygon(half)) for i, half in enumerate(halves)], COLUMNS)
    found = lineage.parcel_lineage(lineage.measured_outlines(current), lineage.measured_outlines(earlier)).collect()
    assert sorted((r.parcel_id, r.earlier_parcel_id) for r in found) == [(3, 1), (4, 1)]
    assert all(r.share_of_current == pytest.approx(1) and r.share_of_earlier == pytest.approx(0.5) for r in found)


def test_unchanged_parcels_descend_from_themselves(spark, tiny_dir):
    found = {(r.parcel_id, r.earlier_parcel_id): r for r in history.parcel_lineage(spark, tiny_dir).collect()}
    shapes = {r.parcel_id: r.geog for r in spark.read.parquet(f"{tiny_dir}/parcel_shapes.parquet").collect()}
    unchanged = [r.parcel_id for r in history.inputs.current_parcels(spark, tiny_dir).collect() if r.geog and r.geog == shapes.get(r.parcel_id)]
    whole = [i for i in unchanged if (i, i) in found]
    assert len(whole) > 0.9 * len(unchanged)
    assert all(found[i, i].share_of_current == found[i, i].share_of_earlier == 1 for i in whole)
