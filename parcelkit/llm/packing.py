"""Packing of documents into training sequences with a bounded number of open windows."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from operator import attrgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelkit.llm.tables import read_documents, record_batch, text_batches
from parcelkit.llm.vocabulary import library_ids

SEQUENCE_TOKENS = 1024
OPEN_WINDOWS = 32
#: Bytes of an id, and ids handed to Spark at once.
ID_BYTES = 4
BATCH_IDS = 1 << 20
LONGS = ("id", "start", "length", "doc_tokens", "sequence_id", "offset")
PIECE = pa.schema([(name, pa.int64()) for name in LONGS] + [("ids", pa.binary())])


@dataclass
class Piece:
    doc_id: int | None
    doc_tokens: int
    start: int
    ids: bytes | memoryview

    def __len__(self) -> int:
        return len(self.ids) // ID_BYTES

    def cut(self, length: int) -> tuple[Piece, Piece]:
        head, tail = self.ids[: length * ID_BYTES], self.ids[length * ID_BYTES :]
        return Piece(self.doc_id, self.doc_tokens, self.start, head), Piece(self.doc_id, self.doc_tokens, self.start + length, tail)


@dataclass(eq=False)
class Window:
    free: int
    pieces: list[Piece] = field(default_factory=list)

    def add(self, piece: Piece) -> None:
        self.pieces.append(piece)
        self.free -= len(piece)


FREE = attrgetter("free")


def pack(documents: Iterable[Piece], capacity: int = SEQUENCE_TOKENS, spaces: int = OPEN_WINDOWS) -> Iterator[list[Piece]]:
    """Sequences of pieces, from documents that come one at a time.

    Full sequences are cut from long documents. What is left of one goes to the open window that it
    fills best. If it fits none and no more may be opened, the fullest window takes as much as it
    can hold and is given out; the rest is placed anew. At the end the open windows are merged: they
    fill whole sequences, and the last ids go to sequences whose lengths are powers of two, which
    need no padding.
    """
    windows: list[Window] = []
    for piece in documents:
        while len(piece) >= capacity:
            head, piece = piece.cut(capacity)
            yield [head]
        while len(piece):
            size = len(piece)
            fitting = [w for w in windows if w.free >= size]
            if fitting:
                window = min(fitting, key=FREE)
            elif len(windows) < spaces:
                windows.append(window := Window(capacity))
            else:
                window = min(windows, key=FREE)
            head, piece = piece.cut(min(len(piece), window.free))
            window.add(head)
            if not window.free:
                windows.remove(window)
                yield window.pieces
    left = sum(capacity - w.free for w in windows)
    sizes = [capacity] * (left // capacity) + [1 << b for b in reversed(range(capacity.bit_length())) if left % capacity >> b & 1]
    pieces = [piece for w in sorted(windows, key=lambda w: w.free) for piece in w.pieces]
    for size in sizes:
        window = Window(size)
        while window.free:
            head, tail = pieces[0].cut(min(len(pieces[0]), window.free))
            window.add(head)
            pieces[:1] = [tail] if len(tail) else []
        yield window.pieces


def pack_documents(
    docs: DataFrame, tokenizer: str, end_id: int, capacity: int = SEQUENCE_TOKENS, spaces: int = OPEN_WINDOWS, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Tokenise every text, append `end_id` and pack all ids into sequences of `capacity`.

    Returns one row per piece: the document's id, `start` (its ids before the piece), `length`, `ids`
    (a binary of little-endian unsigned 32-bit integers), `doc_tokens`, `sequence_id` and `offset` in
    the sequence. Each partition of the input is packed by itself, so no rows move. A null or empty
    text is the end id alone. Rows with equal ids are packed each. Other columns are ignored.
    """
    end = end_id.to_bytes(ID_BYTES, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = library_ids(tokenizer)
        first = TaskContext.get().partitionId() << 40
        documents = (
            Piece(number, len(ids) // ID_BYTES, 0, ids)
            for numbers, texts in text_batches(batches, remembers=True)
            for number, text in zip(numbers.to_pylist(), texts.to_pylist())
            for ids in [memoryview(encode(text or "") + end)]
        )
        rows, size = [], 0
        for number, pieces in enumerate(pack(documents, capacity, spaces)):
            offset = 0
            for piece in pieces:
                rows.append((piece.doc_id, piece.start, len(piece), piece.doc_tokens, first + number, offset, bytes(piece.ids)))
                offset += len(piece)
            size += offset
            if size >= BATCH_IDS:
                yield record_batch(rows, PIECE)
                rows, size = [], 0
        if rows:
            yield record_batch(rows, PIECE)

    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    schema = "id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
    return rows.mapInArrow(run, schema).withColumnRenamed("id", id_column)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document stands in the training sequences, with a checksum of its ids."""
    pieces = packed_pieces(read_documents(spark, data_dir))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def packed_pieces(docs: DataFrame) -> DataFrame:
    """The rows of `pack_documents`, token ids included, for the byte-level tokenizer."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(docs, tokenizer, end_id=0)
