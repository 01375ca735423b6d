"""Files of token ids: documents in ascending order, range-coded in small independent blocks.

A file is a Parquet file. Each row holds whole consecutive documents: `shard` (number of the file in
document order), `start` (ids before it in the shard), `doc_ids`, `lengths` and `blocks`. A block
states its number of ids and their CRC-32 and can be decoded without any other.
"""

from __future__ import annotations

import os
import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelkit.llm.id_coder import decode_blocks, encode_blocks
from parcelkit.llm.tables import read_documents, record_batch, shared_folder, text_batches
from parcelkit.llm.vocabulary import library_ids

#: Ids of a block at most, and blocks that a worker codes side by side.
BLOCK_IDS = 1024
BLOCKS_AT_ONCE = 2048
HEADER = struct.Struct("<II")

ROW = pa.schema(
    [
        ("shard", pa.int32()),
        ("start", pa.int64()),
        ("doc_ids", pa.list_(pa.int64())),
        ("lengths", pa.list_(pa.int64())),
        ("blocks", pa.list_(pa.binary())),
    ]
)

DOCUMENT = pa.schema([("shard", pa.int32()), ("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary())])


class DamagedBlock(ValueError):
    """A block whose ids do not give the checksum that was written with them."""


def code(blocks: list[np.ndarray]) -> list[bytes]:
    order = sorted(range(len(blocks)), key=lambda i: -len(blocks[i]))
    coded = [b""] * len(blocks)
    for i, body in zip(order, encode_blocks([blocks[i] for i in order])):
        coded[i] = HEADER.pack(len(blocks[i]), zlib.crc32(blocks[i].astype("<u4"))) + body
    return coded


def uncode(coded: list[bytes]) -> list[np.ndarray]:
    heads = [HEADER.unpack_from(block) for block in coded]
    order = sorted(range(len(coded)), key=lambda i: -heads[i][0])
    blocks = [np.empty(0, "<u4")] * len(coded)
    bodies = [coded[i][HEADER.size :] for i in order]
    for i, ids in zip(order, decode_blocks(bodies, np.array([heads[i][0] for i in order]))):
        blocks[i] = ids.astype("<u4")
        if zlib.crc32(blocks[i]) != heads[i][1]:
            raise DamagedBlock(f"block of {heads[i][0]} ids: checksum differs")
    return blocks


def rows_of(documents: Iterable[tuple[int, np.ndarray]]) -> Iterator[list[tuple[int, np.ndarray]]]:
    """Consecutive documents, in rows of one block where they fit; longer ones stand alone."""
    row: list[tuple[int, np.ndarray]] = []
    size = 0
    for document in documents:
        if row and size + len(document[1]) > BLOCK_IDS:
            yield row
            row, size = [], 0
        row.append(document)
        size += len(document[1])
    if row:
        yield row


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int, id_column: str = "doc_id", text_column: str = "text") -> None:
    """Encode every text with the tokenizers library, append `end_id` and write files to `path`.

    Documents stand in ascending order of their id, within files and from shard to shard; equal
    ids keep a row each. A null or empty text is written as the end id alone. An empty table gives
    files without rows. Columns other than the two named are ignored.
    """
    end = np.array([end_id], "<u4").tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = library_ids(tokenizer)
        shard = TaskContext.get().partitionId()
        documents = (
            (number, np.frombuffer(encode(text or "") + end, "<u4"))
            for numbers, texts in text_batches(batches, remembers=True)
            for number, text in zip(numbers.to_pylist(), texts.to_pylist())
        )
        start, waiting, blocks = 0, [], []

        def coded() -> pa.RecordBatch:
            done = iter(code(blocks))
            rows = [row | {"blocks": [next(done) for _ in range(row["blocks"])]} for row in waiting]
            return pa.RecordBatch.from_pylist(rows, ROW)

        for row in rows_of(documents):
            ids = np.concatenate([d for _, d in row])
            parts = np.split(ids, range(BLOCK_IDS, len(ids), BLOCK_IDS))
            waiting.append({"shard": shard, "start": start, "doc_ids": [n for n, _ in row], "lengths": [len(d) for _, d in row], "blocks": len(parts)})
            blocks += parts
            start += len(ids)
            if len(blocks) >= BLOCKS_AT_ONCE:
                yield coded()
                waiting, blocks = [], []
        if blocks:
            yield coded()

    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    ordered = rows.repartitionByRange("id").sortWithinPartitions("id", "text")
    schema = "shard int, start long, doc_ids array<long>, lengths array<long>, blocks array<binary>"
    ordered.mapInArrow(write, schema).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: doc_id, `start` (ids of all documents before it), n_tokens and `ids`,
    a binary of little-endian unsigned 32-bit integers. A damaged block stops the read."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in groups(batch.to_pylist()):
                blocks = iter(uncode([block for row in rows for block in row["blocks"]]))
                found = []
                for row in rows:
                    ids = np.concatenate([next(blocks) for _ in row["blocks"]])
                    ends = np.cumsum(row["lengths"])
                    for number, size, end in zip(row["doc_ids"], row["lengths"], ends.tolist()):
                        found.append((row["shard"], number, row["start"] + end - size, size, ids[end - size : end].tobytes()))
                yield record_batch(found, DOCUMENT)

    def groups(rows: list[dict]) -> Iterator[list[dict]]:
        group, size = [], 0
        for row in rows:
            group.append(row)
            size += len(row["blocks"])
            if size >= BLOCKS_AT_ONCE:
                yield group
                group, size = [], 0
        if group:
            yield group

    table = spark.read.parquet(path)
    # One number per file; a running sum over them gives what stands before each.
    sizes = table.groupBy("shard").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b))).collect()
    before, total = [(-1, 0)], 0
    for shard, size in sorted(map(tuple, sizes)):
        before.append((shard, total))
        total += size
    offsets = F.broadcast(spark.createDataFrame(before, "shard int, before long"))
    documents = table.mapInArrow(read, "shard int, doc_id long, start long, n_tokens long, ids binary")
    return documents.join(offsets, "shard").select("doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids")


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token files of all documents and report what reading them back gives."""
    path = f"{shared_folder(spark)}/token-files-{uuid.uuid4()}"
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_token_files(read_documents(spark, data_dir), path, tokenizer, end_id=1)
    documents = read_token_files(spark, path)
    return documents.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
