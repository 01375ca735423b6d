"""Near-duplicate documents by SimHash fingerprints.

Fingerprints of 64 bits are embedded as the number of set bits in each of 32 segments of two bits.
The Manhattan distance of two embeddings never exceeds the number of bits in which the fingerprints
differ. Neighbours within d bits are therefore found by a range join on a grid of the embeddings,
and then verified on the fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from parcelkit.llm.links import components, in_tiles, roots
from parcelkit.llm.tables import checkpointed, read_documents, stored, text_batches

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
SEGMENTS = 32
#: The lower bit of every segment.
LOW_BITS = 0x5555555555555555
#: Pairs compared at once by a task.
PAIRS_AT_ONCE = 1 << 21


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """Each bit is set if more than half of the shingles' hashes have it set. Upper-case A to Z count
    as lower case; words are parted by ASCII white space. A text without words gives zero."""
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words])
    starts = np.concatenate([[0], ends[:-1]])
    count = max(1, len(words) - shingle_words + 1)
    spans = zip(starts[:count].tolist(), (ends[-count:] - 1).tolist())
    hashes = np.array([xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in spans], "<u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per input row: `id` and `fingerprint`, a signed 64-bit integer. A null text counts as
    one without words. Columns other than the two named are ignored."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in text_batches(batches):
            prints = [fingerprint(text or "", shingle_words) for text in texts.to_pylist()]
            yield pa.record_batch([ids, pa.array(prints, pa.int64())], ["id", "fingerprint"])

    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(run, "id long, fingerprint long")


def grid_cells(max_bits: int) -> Column:
    """The grid cells in which a fingerprint meets its neighbours.

    The segments form max_bits // 2 + 1 groups. If two embeddings differ by max_bits at most, they
    differ by one at most in some of the first groups, or not at all in some of the rest. So each
    fingerprint stands in its own cell of every group, and of the first groups it also visits the
    cells that lie one set bit higher. A segment's count is written as 00, 01 or 11.
    """
    low, high = F.col("fingerprint").bitwiseAND(LOW_BITS), F.shiftrightunsigned("fingerprint", 1).bitwiseAND(LOW_BITS)
    counts = low.bitwiseOR(high).bitwiseOR(F.shiftleft(low.bitwiseAND(high), 1))
    groups = max_bits // 2 + 1
    bounds = [round(g * SEGMENTS / groups) for g in range(groups + 1)]
    cells = []
    for group in range(groups):
        segments = range(bounds[group], bounds[group + 1])
        mask = sum(3 << 2 * s for s in segments)
        own = counts.bitwiseAND(mask - (1 << 64) if mask >> 63 else mask)
        cells.append(F.struct(F.lit(group).alias("group"), own.alias("cell"), F.lit(False).alias("visits")))
        if group < max_bits + 1 - groups:
            for bit in (2 * s for s in segments):
                digit = F.shiftrightunsigned(own, bit).bitwiseAND(3)
                step = F.when(digit == 0, F.lit(_signed(1 << bit))).when(digit == 1, F.lit(_signed(2 << bit)))
                cells.append(F.struct(F.lit(group).alias("group"), own.bitwiseOR(step).alias("cell"), F.lit(True).alias("visits")))
    return F.filter(F.array(*cells), lambda cell: cell["cell"].isNotNull())


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def link_cells(rows: pa.Table, max_bits: int) -> pa.RecordBatch:
    """Links inside whole cells, each id tied to the lowest it reaches there.

    Rows are sorted by cell, own fingerprints before visiting ones. Each own one is compared with the
    own ones before it, each visiting one with all own ones.
    """
    ids, prints = rows["id"].to_numpy(), rows["fingerprint"].to_numpy().view(np.uint64)
    visits = rows["visits"].to_numpy()
    place = np.arange(len(ids))
    starts = np.flatnonzero(cell_starts(rows))
    cell = np.searchsorted(starts, place, "right") - 1
    own = np.add.reduceat((~visits).astype(np.int64), starts)[cell]
    partners = np.where(visits, own, place - starts[cell])
    left, right = [], []
    ends = np.cumsum(partners)
    for low in range(0, int(ends[-1]), PAIRS_AT_ONCE):
        pairs = np.arange(low, min(low + PAIRS_AT_ONCE, int(ends[-1])))
        a = np.searchsorted(ends, pairs, "right")
        b = starts[cell[a]] + pairs - (ends[a] - partners[a])
        near = np.bitwise_count(prints[a] ^ prints[b]) <= max_bits
        left.append(a[near])
        right.append(b[near])
    a, b = (np.concatenate([np.empty(0, np.int64), *side]) for side in (left, right))
    numbers, items = np.unique(np.concatenate([ids[a], ids[b]]), return_inverse=True)
    lowest = numbers[roots(len(numbers), items[: len(a)], items[len(a) :])]
    tied = numbers != lowest
    return pa.record_batch([pa.array(numbers[tied]), pa.array(lowest[tied])], ["id", "other"])


def cell_starts(rows: pa.Table) -> np.ndarray:
    """Whether each row is the first of its cell."""
    first = np.ones(len(rows), bool)
    first[1:] = False
    for name in ("group", "cell", "tile", "other_tile"):
        values = rows[name].to_numpy()
        first[1:] |= values[1:] != values[:-1]
    return first


def near_duplicates(docs: DataFrame, max_bits: int = MAX_BITS, shingle_words: int = SHINGLE_WORDS, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Group documents whose fingerprints are linked by steps of `max_bits` differing bits or fewer.

    Returns one row per input row: the id, `fingerprint` (signed 64-bit integer) and `component_id`,
    the lowest id in its group. Texts without words share the fingerprint zero and so a group. Equal
    fingerprints are searched once, and each task passes on one link per document it ties. A row with a
    null id belongs to no group: its component is null.
    """
    prints = checkpointed(fingerprints(docs, shingle_words, id_column, text_column))
    distinct = stored(prints.where("id is not null").groupBy("fingerprint").agg(F.min("id").alias("id")))
    placed = distinct.select("id", "fingerprint", F.explode(grid_cells(max_bits)).alias("at")).select("id", "fingerprint", "at.*")
    blocks = in_tiles(placed, ["group", "cell"], "fingerprint").drop("own_tile")
    cell = ["group", "cell", "tile", "other_tile"]

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = pa.concat_tables([rest, rows]).combine_chunks() if rest else rows
            last = int(np.flatnonzero(cell_starts(rows))[-1]) if len(rows) else 0
            if last:
                yield link_cells(rows.slice(0, last), max_bits)
            rest = rows.slice(last)
        if rest:
            yield link_cells(rest, max_bits)

    links = blocks.repartition(*cell).sortWithinPartitions(*cell, "visits").mapInArrow(link, "id long, other long")
    groups = components(links)
    known = stored(distinct.join(groups, "id", "left").select("fingerprint", F.coalesce("component_id", "id").alias("component_id")))
    component = F.when(F.col("id").isNotNull(), F.col("component_id")).alias("component_id")
    return prints.join(known, "fingerprint", "left").select(F.col("id").alias(id_column), "fingerprint", component)


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document and the group of near-duplicates it belongs to."""
    found = near_duplicates(read_documents(spark, data_dir))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
