"""Token files round-trip exactly; packing places every id once and leaves nothing to pad."""

from __future__ import annotations

import os
import uuid
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from parcelkit.llm.packing import Piece, pack, pack_documents
from parcelkit.llm.tables import shared_folder
from parcelkit.llm.token_files import DamagedBlock, code, document_token_files, read_token_files, uncode, write_token_files
from parcelkit.llm.vocabulary import load_vocabulary

WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

#: Made up for these tests, odd rows included; ids repeat and are out of order.
ROWS = [(5, "b b b"), (3, None), (9, ""), (3, "same id"), (None, "no id"), (1, "long " * 20000), (12, "  spaces \n ")]


def rows(spark):
    return spark.createDataFrame([(i, t, 7) for i, t in ROWS], "doc_id long, text string, start int")


def expected(path, end):
    library = load_vocabulary(path).library
    return sorted([(-1 if i is None else i, library.encode(t or "", add_special_tokens=False).ids + [end]) for i, t in ROWS])


@settings(max_examples=30, deadline=None)
@given(st.lists(st.lists(st.integers(0, 65535) | st.integers(0, 3), min_size=1, max_size=300), min_size=1, max_size=12))
def test_blocks_round_trip(blocks):
    blocks = [np.array(block) for block in blocks]
    assert all(np.array_equal(a, b) for a, b in zip(blocks, uncode(code(blocks)), strict=True))


def test_repetition_is_coded_small_and_damage_is_found():
    (coded,) = code([np.tile(np.arange(50), 100)])
    assert len(coded) < 1500
    with pytest.raises(DamagedBlock):
        uncode([coded[:40] + bytes([coded[40] ^ 1]) + coded[41:]])


def test_files_hold_all_documents_in_order(spark):
    path = f"{shared_folder(spark)}/{uuid.uuid4()}"
    write_token_files(rows(spark), path, WORDS, end_id=1)
    found = sorted(read_token_files(spark, path).collect(), key=lambda r: r.start)
    assert sorted((-1 if r.doc_id is None else r.doc_id, np.frombuffer(r.ids, "<u4").tolist()) for r in found) == expected(WORDS, 1)
    assert [r.doc_id for r in found] == [None, 1, 3, 3, 5, 9, 12]
    assert [r.start for r in found] == [sum(r.n_tokens for r in found[:i]) for i in range(len(found))]


def test_files_of_an_empty_table(spark):
    path = f"{shared_folder(spark)}/{uuid.uuid4()}"
    write_token_files(rows(spark).limit(0), path, WORDS, end_id=1)
    assert read_token_files(spark, path).count() == 0


def test_starts_cover_all_documents(spark, tiny_dir):
    found = document_token_files(spark, tiny_dir).orderBy("doc_id").collect()
    assert len(found) == spark.read.parquet(f"{tiny_dir}/documents.parquet").count()
    assert [r.start for r in found] == np.cumsum([0] + [r.n_tokens for r in found])[:-1].tolist()


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 70), max_size=60), st.sampled_from([8, 16, 24]), st.integers(1, 5))
def test_every_id_is_packed_once(lengths, capacity, spaces):
    documents = [Piece(i, n, 0, np.arange(n, dtype="<u4").tobytes()) for i, n in enumerate(lengths)]
    seen = defaultdict(list)
    for sequence in pack(documents, capacity, spaces):
        size = sum(map(len, sequence))
        assert size == capacity or size < capacity and size & (size - 1) == 0
        for piece in sequence:
            assert np.frombuffer(piece.ids, "<u4")[0] == piece.start
            seen[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    assert {i: sorted(ids) for i, ids in seen.items()} == {i: list(range(n)) for i, n in enumerate(lengths)}


def test_packed_pieces_rebuild_the_documents(spark):
    found = pack_documents(rows(spark).coalesce(1), BYTES, end_id=0).collect()
    sequences = defaultdict(list)
    for r in found:
        sequences[r.sequence_id].append(r)
    for pieces in sequences.values():
        pieces.sort(key=lambda r: r.offset)
        assert [r.offset for r in pieces] == [sum(r.length for r in pieces[:i]) for i in range(len(pieces))]
    assert sum(r.length for r in found) == sum(len(ids) for _, ids in expected(BYTES, 0))
    long = b"".join(r.ids for r in sorted(found, key=lambda r: r.start) if r.doc_id == 1)
    assert np.frombuffer(long, "<u4").tolist() == next(ids for i, ids in expected(BYTES, 0) if i == 1)
    assert pack_documents(rows(spark).limit(0), BYTES, end_id=0).count() == 0
