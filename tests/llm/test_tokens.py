"""Encoding, decoding and counting against the tokenizers library itself."""

from __future__ import annotations

import hashlib
import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from parcelkit.llm.bpe import BacktrackingEncoder, TokenText, decode, document_encoding_digests, encode, encoder
from parcelkit.llm.token_counts import count_tokens, document_token_counts, text_counter
from parcelkit.llm.vocabulary import library_ids, load_vocabulary

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

#: Made up for these tests: repeats, mixed scripts, white space, special strings, odd marks.
TEXTS = [
    None,
    "",
    "   \n\t ",
    "The cat's hat isn't WE'LL 2024 a-b c_d!!! ...",
    "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa",
    "abababababababab banana bananas",
    "été İstanbul ΣΑΣ straße 你好 \U0001f600\U0001f600",
    "one<|endoftext|>two <|startoftext|><|ENDOFTEXT|> <|end",
    "tab\tnbsp thin unit\x1fsep\x85next\r\nline",
    "x" * 5000 + " " + "word " * 5000,
    "The cat's hat isn't WE'LL 2024 a-b c_d!!! ...",
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(PATH)


def rows(spark):
    return spark.createDataFrame([(i, t, "other") for i, t in enumerate(TEXTS)], "doc_id long, text string, ids string")


def test_encode_decode_and_count_equal_the_library(spark, library):
    expected = [library.encode(t or "", add_special_tokens=False).ids for t in TEXTS]
    coded = encode(rows(spark), PATH)
    found = {r.doc_id: r for r in decode(coded, PATH).collect()}
    counts = {r.doc_id: r for r in count_tokens(rows(spark), PATH).collect()}
    for i, ids in enumerate(expected):
        assert found[i].ids == ids
        assert found[i].decoded == library.decode(ids, skip_special_tokens=False)
        assert counts[i].n_tokens == len(ids)
        assert counts[i].n_bytes == len((TEXTS[i] or "").encode())


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@settings(max_examples=400, deadline=None)
@given(text=st.text(max_size=60) | st.text("abcdeinorstéß ' \n,.1", max_size=80))
def test_any_text_encodes_like_the_library(name, text):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    ids = load_vocabulary(path).library.encode(text, add_special_tokens=False).ids
    assert memoryview(library_ids(path)(text)).cast("I").tolist() == ids
    assert memoryview(encoder(path).encode(text)).cast("I").tolist() == ids
    if load_vocabulary(path).suffix:
        assert text_counter(path)(text) == len(ids)


def test_every_token_of_the_vocabulary_decodes_by_its_offset():
    table, encoder = TokenText(PATH), BacktrackingEncoder(PATH)
    tokens = list(encoder.vocabulary.ids.items())
    import numpy as np

    assert table.decode(np.array([i for _, i in tokens])).decode() == " ".join(t for t, _ in tokens)


def test_documents_agree_with_the_library(spark, tiny_dir, library):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{tiny_dir}/documents.parquet").collect()}
    counts = {r.doc_id: r for r in document_token_counts(spark, tiny_dir).collect()}
    digests = document_encoding_digests(spark, tiny_dir).collect()
    assert len(digests) == len(texts) == len(counts)
    for row in digests:
        ids = library.encode(texts[row.doc_id], add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        assert row.n_tokens == counts[row.doc_id].n_tokens == len(ids)
        assert counts[row.doc_id].over_limit == (len(ids) > 2048)
        assert row.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(decoded.encode()).hexdigest()


def test_empty_table(spark):
    empty = rows(spark).limit(0)
    assert decode(encode(empty, PATH), PATH).count() == 0
    assert count_tokens(empty, PATH).count() == 0
