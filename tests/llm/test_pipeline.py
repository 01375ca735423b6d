"""The stages keep clean documents, their columns, and drop what they should."""

from __future__ import annotations

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

corpus_pipeline = pytest.importorskip("corpus_pipeline")


def test_stages_filter_and_keep_columns(spark, tiny_dir):
    docs = spark.read.parquet(f"{tiny_dir}/documents.parquet")
    columns, before = docs.columns, docs.count()
    odd = spark.createDataFrame([(10_000_001, None, None, None, None), (10_000_002, "123 !!", "en", "s", 6)], docs.schema)
    docs = docs.union(odd)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, tiny_dir))
        assert docs.columns == columns, name
        assert docs.where("doc_id > 10000000").count() == 0, name
        assert before * 0.6 < docs.count() <= before, name
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert len(set(texts.values())) == len(texts)
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, tiny_dir)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == set(texts)


def test_empty_table(spark, tiny_dir):
    docs = spark.read.parquet(f"{tiny_dir}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, tiny_dir)
    assert docs.count() == 0


def test_passages_that_end_inside_a_character(spark, tiny_dir):
    """Made-up texts: the shared passage is followed by letters that agree in their first byte only."""
    passage = " ".join(str(i * i) for i in range(40))
    schema = "doc_id long, text string, n_chars int"
    docs = spark.createDataFrame([(1, passage + "é one", 0), (2, passage + "è two", 0)], schema)
    found = {r.doc_id: r.text for r in corpus_pipeline.remove_repeated_passages(spark, docs, tiny_dir).collect()}
    assert found == {1: passage + "é one", 2: " two"}


def test_replacement_characters_of_the_documents_stay(spark, tiny_dir):
    """Made-up texts that hold the character U+FFFD themselves, with and without a removed passage."""
    passage = " ".join(str(i * i) for i in range(40))
    texts = {1: passage + "é \ufffd one", 2: "\ufffd two é" + passage + "è \ufffd", 3: "three \ufffd"}
    docs = spark.createDataFrame([(i, text, 0) for i, text in texts.items()], "doc_id long, text string, n_chars int")
    found = {r.doc_id: r.text for r in corpus_pipeline.remove_repeated_passages(spark, docs, tiny_dir).collect()}
    assert found == texts | {2: "\ufffd two é \ufffd"}


def test_sequences_hold_the_tokens_of_every_document(spark, tiny_dir):
    texts = ["one short text", "a longer text " * 900, None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    pieces = sorted(corpus_pipeline.pack_sequences(spark, docs, tiny_dir).collect(), key=lambda r: (r.doc_id, r.start))
    encode = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).encode
    for number, text in enumerate(texts):
        ids = b"".join(r.ids for r in pieces if r.doc_id == number)
        assert np.frombuffer(ids, "<u4").tolist() == encode(text or "", add_special_tokens=False).ids + [0]


def test_the_whole_pipeline(spark, tiny_dir):
    packed = corpus_pipeline.run(spark, tiny_dir)
    pieces = packed.select("doc_id", "start", "length", "sequence_id", "offset").collect()
    given = {r.doc_id for r in spark.read.parquet(f"{tiny_dir}/documents.parquet").select("doc_id").collect()}
    assert 0.6 * len(given) < len({r.doc_id for r in pieces}) <= len(given)
    ends = {}
    for piece in sorted(pieces, key=lambda r: (r.sequence_id, r.offset)):
        assert piece.offset == ends.get(piece.sequence_id, 0)
        ends[piece.sequence_id] = piece.offset + piece.length
    assert max(ends.values()) <= 1024
