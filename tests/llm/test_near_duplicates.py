"""Near-duplicate documents and vectors against comparing every pair."""

from __future__ import annotations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from parcelkit.llm import links
from parcelkit.llm.links import components
from parcelkit.llm.simhash import document_near_duplicates, fingerprint, near_duplicates
from parcelkit.llm.vectors import similar_vectors


def reachable(size, pairs):
    lowest = list(range(size))
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            least = min(lowest[a], lowest[b])
            if lowest[a] != least or lowest[b] != least:
                lowest[a] = lowest[b] = least
                changed = True
    return lowest


def slow_fingerprint(text, size=4):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("pairs", [[(i, i + 1) for i in range(300)], [(0, i) for i in range(1, 50)], [(7, 7)], [(5, 3), (3, 9), (8, 2)], []])
def test_components_of_chains_and_stars(spark, pairs):
    found = dict(map(tuple, components(spark.createDataFrame(pairs, "a long, b long")).collect()))
    expected = reachable(301, pairs)
    assert found == {i: expected[i] for i in {x for p in pairs if p[0] != p[1] for x in p}}


@pytest.mark.parametrize("tile_rows", [3, 2048])
@pytest.mark.parametrize("max_bits", [0, 3, 4, 6])
def test_document_groups_equal_brute_force(spark, monkeypatch, tile_rows, max_bits):
    """Made-up texts: copies with a few words changed, repeats, odd rows."""
    monkeypatch.setattr(links.in_tiles, "__defaults__", (tile_rows,))
    rng = np.random.default_rng(max_bits)
    words = np.array([f"W{i}" for i in range(3000)])
    texts = [None, "", " \t", "one", "ONE two three", "É é", "x " * 30000]
    for _ in range(6):
        base = rng.choice(words, 150)
        for changes in rng.integers(0, 6, 14):
            copy = base.copy()
            copy[rng.integers(0, 150, changes)] = rng.choice(words, changes)
            texts.append(" ".join(copy))
    rows = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, component_id int")
    found = {r.doc_id: r for r in near_duplicates(rows, max_bits).collect()}
    prints = [slow_fingerprint(t) for t in texts]
    expected = reachable(len(texts), [(i, j) for i in range(len(texts)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= max_bits])
    assert len(set(expected)) < len(texts) - 5
    assert [found[i].fingerprint % 2**64 for i in range(len(texts))] == prints
    assert [found[i].component_id for i in range(len(texts))] == expected


def test_registered_columns_and_repeated_rows(spark, tiny_dir):
    found = document_near_duplicates(spark, tiny_dir).collect()
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{tiny_dir}/documents.parquet").collect()}
    assert {r.doc_id: r.fingerprint for r in found} == {i: f"{fingerprint(t or '') % 2**64:016x}" for i, t in texts.items()}
    twice = spark.createDataFrame([(2, "a b"), (2, "a b"), (1, "a b")], "doc_id long, text string")
    assert [r.component_id for r in near_duplicates(twice).collect()] == [1, 1, 1]
    assert near_duplicates(twice.limit(0)).count() == 0


@pytest.mark.parametrize("tile_rows", [7, 2048])
def test_vector_links_equal_brute_force(spark, monkeypatch, tile_rows):
    """Made-up vectors around a few centres, with copies, multiples and unusable rows."""
    monkeypatch.setattr(links.in_tiles, "__defaults__", (tile_rows,))
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(5, 16))
    vectors = [(centres[i % 5] + rng.normal(size=16) * 0.27).astype(np.float32).tolist() for i in range(90)]
    vectors += [vectors[4]] * 6 + [[2 * x for x in vectors[4]], None, [], [0.0] * 16, [1.0] * 15 + [None], [1.0] * 15 + [float("nan")], [1.0] * 15 + [float("inf")], [1.0] * 3]
    labels = [i % 2 if i < 90 else 0 for i in range(len(vectors))]
    labels[10] = None
    rows = spark.createDataFrame([(i, v, lab, 5) for i, (v, lab) in enumerate(zip(vectors, labels))], "vec_id long, embedding array<float>, label int, n_links int")
    found = {r.vec_id: r for r in similar_vectors(rows).collect()}
    usable = [i for i, v in enumerate(vectors) if v and None not in v and np.isfinite(v).all() and any(v) and labels[i] is not None]

    def cosine(a, b):
        a, b = np.array(vectors[a]), np.array(vectors[b])
        return a @ b / (np.linalg.norm(a) * np.linalg.norm(b)) if len(a) == len(b) else 0

    pairs = [(i, j) for i in usable for j in usable if j < i and labels[i] == labels[j] and cosine(i, j) >= 0.93]
    assert len(pairs) > 50
    counts = np.bincount(np.array(pairs).ravel(), minlength=len(vectors))
    assert [found[i].n_links for i in range(len(vectors))] == counts.tolist()
    assert [found[i].component_id for i in range(len(vectors))] == reachable(len(vectors), pairs)
    assert similar_vectors(rows.limit(0)).count() == 0


def test_rows_without_an_id_join_no_group(spark):
    """Made-up rows: equal texts and vectors, one of them without an id."""
    docs = spark.createDataFrame([(None, "a b c d e"), (7, "a b c d e"), (9, "a b c d e"), (None, "f g h i j")], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.component_id) for r in near_duplicates(docs).collect() if r.doc_id) == [(7, 7), (9, 7)]
    assert [r.component_id for r in near_duplicates(docs).where("doc_id is null").collect()] == [None, None]
    rows = spark.createDataFrame([(None, [1.0, 2.0], 1), (7, [1.0, 2.0], 1), (9, [1.0, 2.1], 1)], "vec_id long, embedding array<double>, label int")
    assert {(r.vec_id, r.n_links, r.component_id) for r in similar_vectors(rows).collect()} == {(None, 0, None), (7, 1, 7), (9, 1, 7)}
