"""Suffix arrays against plain sorting, and removal of repeats against looking at every window."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from parcelkit.llm import repeats
from parcelkit.llm.repeats import documents_without_repeats, remove_repeats
from parcelkit.llm.suffix_array import common_prefixes, repeated_windows, suffix_array


@settings(max_examples=300, deadline=None)
@given(st.text("ab", max_size=60) | st.text("aé\x00b", max_size=40) | st.text(max_size=30))
def test_suffixes_are_sorted_to_their_depth(text):
    data = text.encode()
    order = suffix_array(np.frombuffer(data, np.uint8), 12).tolist()
    prefixes = [(data[i:] + b"\xff" * 12)[:12] for i in order]
    assert sorted(order) == list(range(len(data)))
    assert prefixes == sorted(prefixes)
    shared = common_prefixes(np.frombuffer(data, np.uint8), np.array(order, int), 12)
    for a, b, length in zip(prefixes, prefixes[1:], shared[1:]):
        assert a[:length] == b[:length] and (length == 12 or a[length] != b[length])


def brute_force(texts):
    """texts: {id: text}. Marks the bytes of all windows that start earlier as well."""
    seen, kept = set(), {}
    for number in sorted(texts):
        data = (texts[number] or "").encode()
        removed = np.zeros(len(data), bool)
        for start in range(len(data) - 99):
            window = data[start : start + 100]
            if window in seen:
                removed[start : start + 100] = True
            seen.add(window)
        gaps = int(removed[:1].sum() + (removed[1:] & ~removed[:-1]).sum())
        kept[number] = bytes(np.frombuffer(data, np.uint8)[~removed]), gaps, len(data)
    return kept


def made_up_texts():
    """Random words with shared passages, whole copies, runs of one letter and odd rows."""
    rng = np.random.default_rng(11)

    def prose(words):
        return " ".join("".join(rng.choice(list("abcdeéß"), rng.integers(2, 8))) for _ in range(words))

    passages = [prose(n) for n in (12, 30, 90)]
    texts = [None, "", "short", "x" * 99, "x" * 100, "x" * 700, "xy" * 300, "y" + "xy" * 90]
    for i in range(60):
        parts = [prose(int(rng.integers(1, 60)))]
        for _ in range(int(rng.integers(0, 4))):
            parts += [passages[int(rng.integers(0, 3))], prose(int(rng.integers(0, 9)))]
        texts.append(" ".join(parts))
    texts += texts[20:26] + [texts[21] + " and more", "a" + texts[22]]
    return dict(enumerate(texts))


@pytest.mark.parametrize("size", [27, 9, 3, 1])
def test_equal_windows_lie_in_pieces_of_equal_keys(size):
    """Made-up stretches around one string, and text that repeats itself."""
    rng = np.random.default_rng(5)
    shared = bytes(rng.integers(97, 123, 120, np.uint8))
    keys = {}
    for data in (b"x" * 300, b"xyz" * 80, *(bytes(rng.integers(97, 99, 40, np.uint8)) + shared + b"end" for _ in range(4))):
        # Only windows with the same lowest string are cut together.
        for _, _, starts, windows, _ in repeats.stretches(data):
            for a, n in zip(starts.tolist(), windows.tolist()):
                stretch = data[a : a + n + 99]
                found = list(repeats.pieces_of(stretch, size))
                assert [first for _, first, _ in found] == np.cumsum([0] + [count for *_, count in found])[:-1].tolist()
                assert sum(count for *_, count in found) == n and all(count <= size for *_, count in found)
                for key, first, count in found:
                    for place in range(first, first + count):
                        assert keys.setdefault(stretch[place : place + 100], key) == key


@pytest.mark.parametrize("key_bytes", [0, 400, 1 << 18])
def test_repeats_are_removed_to_the_byte(spark, monkeypatch, key_bytes):
    monkeypatch.setattr(repeats, "KEY_BYTES", key_bytes)
    texts = made_up_texts()
    rows = spark.createDataFrame([(i, t, 3) for i, t in texts.items()], "doc_id long, text string, start int")
    found = {r.doc_id: (bytes(r.kept), r.n_spans, r.n_bytes) for r in remove_repeats(rows.repartition(5)).collect()}
    assert found == brute_force(texts)


def test_texts_that_open_alike_are_not_sorted_together(spark, monkeypatch):
    """Made-up texts with one opening, each followed by something else."""

    def sort_few(strings, order, length):
        assert sum(map(len, strings)) < 1_500_000
        return repeated_windows(strings, order, length)

    monkeypatch.setattr(repeats, "repeated_windows", sort_few)
    opening = " ".join(str(i * i) for i in range(50))
    texts = {i: opening + hashlib.sha256(str(i).encode()).hexdigest() * 2 for i in range(20_000)}
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: (bytes(r.kept), r.n_spans, r.n_bytes) for r in remove_repeats(rows).collect()}
    assert found == brute_force(texts)


def test_documents_against_every_window(spark, tiny_dir):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{tiny_dir}/documents.parquet").collect()}
    expected = {i: (hashlib.sha256(kept).hexdigest(), gaps, size - len(kept)) for i, (kept, gaps, size) in brute_force(texts).items()}
    found = documents_without_repeats(spark, tiny_dir).collect()
    assert {r.doc_id: (r.kept_sha256, r.n_spans, r.n_removed) for r in found} == expected
    assert any(r.n_removed for r in found)


def test_repeated_rows_null_ids_and_empty_table(spark):
    text = "made up for this test, long enough to hold one window of a hundred bytes and a little more than that 123"
    rows = spark.createDataFrame([(1, text), (1, text), (None, text), (2, text)], "doc_id long, text string")
    found = sorted(((r.doc_id or 0, len(r.kept)) for r in remove_repeats(rows).collect()))
    assert found == [(0, len(text)), (1, 0), (1, 0), (2, 0)]
    assert remove_repeats(rows.limit(0)).count() == 0
