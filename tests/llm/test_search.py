"""Search results against scoring every document."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest

from parcelkit.llm import search as module
from parcelkit.llm.search import search, similar_documents
from parcelkit.llm.tables import record_batch


def brute_force(docs, queries, top):
    words = {i: Counter(re.findall(r"\w+", (t or "").lower())) for i, t in docs.items()}
    frequency = Counter(w for c in words.values() for w in c)
    mean = sum(c.total() for c in words.values()) / len(words)
    results = {}
    for q, text in queries.items():
        scores = {}
        for i, c in words.items():
            parts = [math.log1p((len(docs) - frequency[w] + 0.5) / (frequency[w] + 0.5)) * c[w] * 2.2 / (c[w] + 1.2 * (0.25 + 0.75 * c.total() / mean)) for w in set(re.findall(r"\w+", (text or "").lower())) if c[w]]
            if parts:
                scores[i] = sum(parts)
        results[q] = sorted(scores.values(), reverse=True)[:top], scores
    return results


def same(found, expected, top):
    for q, (best, scores) in expected.items():
        hits = sorted((r for r in found if r.query_id == q), key=lambda r: r["rank"])
        assert [r.score for r in hits] == pytest.approx(best)
        assert all(r.score == pytest.approx(scores[r[1]]) for r in hits)


def test_top_documents_equal_brute_force(spark, monkeypatch):
    """Made-up texts with common and rare words, copies and odd rows, in many shards and blocks."""
    monkeypatch.setattr(module, "SHARD_POSTINGS", 900)
    rng = np.random.default_rng(2)
    texts = [None, "", "!!", "solo", "a " * 5000] + [" ".join(f"w{int(x)}" for x in rng.zipf(1.3, int(rng.integers(1, 80))) if x < 3000) for _ in range(400)]
    docs = dict(enumerate(texts + texts[50:60]))
    rows = spark.createDataFrame([(i, t, 0.0) for i, t in docs.items()], "doc_id long, text string, score double")
    queries = {i: docs[i] for i in docs if i % 7 == 0 or i < 5}
    found = search(rows, rows.where("doc_id % 7 = 0 or doc_id < 5"), top=6).collect()
    same(found, brute_force(docs, queries, 6), 6)
    assert search(rows.limit(0), rows).count() == search(rows, rows.limit(0)).count() == 0


def test_no_task_answers_all_queries(spark, monkeypatch):
    """Made-up texts, each of which is a query."""

    def few_queries(rows, schema):
        assert "query_id" not in schema.names or len({row[0] for row in rows}) < 100
        return record_batch(rows, schema)

    monkeypatch.setattr(module, "QUERY_BLOCK", 30, raising=False)
    monkeypatch.setattr(module, "record_batch", few_queries)
    docs = {i: f"common w{i} w{i % 17}" for i in range(300)}
    rows = spark.createDataFrame(list(docs.items()), "doc_id long, text string")
    same(search(rows, rows, top=4).collect(), brute_force(docs, docs, 4), 4)


def test_neither_queries_nor_shards_are_copied(spark, monkeypatch, capsys):
    """Made-up texts in many shards: what is shuffled for the search are the documents, once each."""
    monkeypatch.setattr(module, "SHARD_POSTINGS", 50)
    monkeypatch.setattr(module, "QUERY_BLOCK", 30)
    docs = {i: f"common w{i} w{i % 17}" for i in range(300)}
    rows = spark.createDataFrame(list(docs.items()), "doc_id long, text string")
    found = search(rows, rows, top=4)
    same(found.collect(), brute_force(docs, docs, 4), 4)
    found.explain()
    assert "Generate" not in capsys.readouterr().out


def test_only_the_best_documents_leave_a_task(spark, monkeypatch):
    """Made-up texts in many shards: each query hands on as many hits as are wanted, not as many for every shard."""
    handed_on = spark.sparkContext.accumulator(0)

    def counted(rows, schema):
        if "query_id" in schema.names:
            handed_on.add(len(rows))
        return record_batch(rows, schema)

    monkeypatch.setattr(module, "SHARD_POSTINGS", 50)
    monkeypatch.setattr(module, "record_batch", counted)
    docs = {i: f"common w{i} w{i % 17}" for i in range(300)}
    rows = spark.createDataFrame(list(docs.items()), "doc_id long, text string")
    same(search(rows, rows, top=4).collect(), brute_force(docs, docs, 4), 4)
    assert handed_on.value == 4 * len(docs)


def test_every_fiftieth_document_finds_itself(spark, tiny_dir):
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{tiny_dir}/documents.parquet").collect()}
    found = similar_documents(spark, tiny_dir).collect()
    same(found, brute_force(docs, {i: t for i, t in docs.items() if i % 50 == 0}, 10), 10)
