"""Removal of long strings that repeat anywhere in a corpus, exact to the byte.

Comparing every suffix of a corpus would move each text a hundred times over. Instead every text is
cut into stretches by what it says, not by position: each window of 100 bytes belongs to the 32-byte
string inside it with the lowest hash, so equal windows belong to equal strings wherever they stand.
Only stretches whose string occurs again can hold repeats, and of equal stretches all but the first
are repeats as a whole. The distinct ones are sorted as suffix arrays, key by key. Where very many
stretches share a key, as when documents open alike and then differ, they are cut into pieces whose
windows share a longer string, and dealt anew by it. Few of these still meet others, so no task holds
them all and little is compared twice.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from xxhash import xxh3_64_digest, xxh3_64_intdigest

from parcelkit.llm.suffix_array import repeated_windows
from parcelkit.llm.tables import checkpointed, read_documents, record_batch, stored, text_batches

WINDOW_BYTES = 100
#: Length of the strings that windows are dealt by; a power of two.
ANCHOR_BYTES = 32
#: Bytes of a text that are hashed at once, and bytes whose suffixes are sorted at once.
PART_BYTES = 1 << 22
SORT_BYTES = 1 << 20
#: Bytes of the distinct stretches of one key, up to which they are sorted together.
KEY_BYTES = 1 << 18
#: Windows that a piece of a crowded key's stretches has at most, from step to step. In the last step the
#: windows of a key are equal, so nothing is left to compare.
PIECE_WINDOWS = (27, 9, 3, 1)
#: Pieces that a task hands on at once.
PIECE_ROWS = 1 << 14

SPAN = pa.schema([("id", pa.int64()), ("start", pa.int64()), ("end", pa.int64())])


def anchor_hashes(data: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every ANCHOR_BYTES consecutive bytes, built by doubling."""
    odd = np.uint64(0x9E3779B97F4A7C15)
    hashes = (data.astype(np.uint64) + np.uint64(1)) * odd
    size = 1
    while size < ANCHOR_BYTES:
        hashes ^= hashes >> np.uint64(29)
        hashes = hashes[:-size] * odd + hashes[size:]
        size *= 2
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(32))


def stretches(text: bytes) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Runs of windows with the same lowest hash, part by part of a long text: the part's offset and,
    for each run in it, the key, start, number of windows and whether the run is folded. A folded run
    may repeat itself, as its string stands in it more than once."""
    for offset in range(0, len(text) - WINDOW_BYTES + 1, PART_BYTES):
        hashes = anchor_hashes(np.frombuffer(text[offset : offset + PART_BYTES + WINDOW_BYTES - 1], np.uint8))
        lowest, reach, span = hashes, 1, WINDOW_BYTES - ANCHOR_BYTES + 1
        while reach < span:
            step = min(reach, span - reach)
            lowest = np.minimum(lowest[:-step], lowest[step:])
            reach += step
        same = lowest[1:] == lowest[:-1]
        starts = np.flatnonzero(np.concatenate([[True], ~same]))
        # The leftmost lowest string has just left the window, yet the lowest hash stays the same.
        again = np.concatenate([[False], same & (hashes[: len(same)] == lowest[:-1])])
        yield offset, lowest[starts].view(np.int64), starts, np.diff(np.append(starts, len(lowest))), np.logical_or.reduceat(again, starts)


def cut(text: bytes, spans: list[tuple[int, int]], whole_characters: bool = False) -> tuple[bytes, int]:
    """The text without the bytes of the spans, and the number of gaps. With `whole_characters`, those
    that a span cuts in two go as well."""
    kept, at, gaps = [], 0, 0
    removed_to = -1
    for start, end in sorted(spans):
        if start > removed_to:
            kept.append(text[max(at, 0) : start])
            gaps += 1
        removed_to = max(removed_to, end)
        at = removed_to
    kept.append(text[at:])
    if whole_characters and gaps:
        kept = [part.decode(errors="ignore").encode() for part in kept]
    return b"".join(kept), gaps


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Spans (id, start, end) that cover every repeated window of the columns id and text."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in text_batches(batches):
            parts = [(keys, folded) for text in texts.to_pylist() for _, keys, _, _, folded in stretches((text or "").encode())]
            if parts:
                yield pa.record_batch([np.concatenate(column) for column in zip(*parts)], ["key", "folded"])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in text_batches(batches):
            parts, digests, owners = [], [], []
            for number, text in enumerate(texts.to_pylist()):
                data = (text or "").encode()
                for offset, keys, starts, windows, _ in stretches(data):
                    starts = starts + offset
                    spans = zip(starts.tolist(), (starts + windows + (WINDOW_BYTES - 1)).tolist())
                    digests += [xxh3_64_digest(data[a:b]) for a, b in spans]
                    parts.append((keys, starts, windows))
                    owners.append(np.full(len(keys), number))
            if parts:
                keys, starts, windows = (np.concatenate(column) for column in zip(*parts))
                digest = np.frombuffer(b"".join(digests), np.int64)
                yield pa.record_batch([keys, digest, ids.take(pa.array(np.concatenate(owners))), starts, windows], ["key", "digest", "id", "start", "windows"])

    keys = docs.mapInArrow(count, "key long, folded boolean").groupBy("key").agg(F.count("*").alias("times"), F.bool_or("folded").alias("folded"))
    again = keys.where("times > 1 or folded").select("key")
    candidates = checkpointed(docs.mapInArrow(place, "key long, digest long, id long, start long, windows long").join(again, "key"))
    same = ["key", "digest"]
    firsts = stored(candidates.groupBy(*same).agg(F.min(F.struct("id", "start", "windows")).alias("first")))
    copies = candidates.join(firsts, same).where(~(F.col("id").eqNullSafe(F.col("first.id")) & (F.col("start") == F.col("first.start"))))
    whole = copies.select("id", "start", (F.col("start") + F.col("windows") + (WINDOW_BYTES - 1)).alias("end"))

    # The text of each distinct stretch, taken from the document where it stands first.
    wanted = firsts.select("key", "first.*").groupBy("id").agg(F.collect_list(F.struct("key", "start", "windows")).alias("wanted"))

    def stretch(data: Column, w: Column) -> Column:
        size = w["windows"] + (WINDOW_BYTES - 1)
        return F.struct(w["key"].alias("key"), w["start"].alias("start"), F.substring(data, (w["start"] + 1).cast("int"), size.cast("int")).alias("data"))

    # The outer transform has one element: it encodes a text once for all of its stretches.
    pieces = F.flatten(F.transform(F.array(F.encode("text", "utf-8")), lambda data: F.transform("wanted", lambda w: stretch(data, w))))
    distinct = stored(docs.join(wanted, "id").select("id", F.explode(pieces).alias("piece")).select("id", "piece.*"))
    return whole.union(spans_of_distinct(distinct))


def sorted_spans(pieces: DataFrame) -> DataFrame:
    """Spans of the windows that also stand earlier under the same key, by sorting the suffixes of all
    pieces of a key. Pieces have the columns key, id, start and data."""

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size, last = [], 0, None
        for batch in batches:
            for key, *row in zip(*(batch[name].to_pylist() for name in ("key", "id", "start", "data"))):
                if size > SORT_BYTES and key != last:
                    yield spans_of(rows)
                    rows, size = [], 0
                rows.append(row)
                size += len(row[2])
                last = key
        if rows:
            yield spans_of(rows)

    def spans_of(rows: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
        ranks = {place: rank for rank, place in enumerate(sorted({(-1 if i is None else i, start) for i, start, _ in rows}))}
        order = np.array([ranks[-1 if i is None else i, start] for i, start, _ in rows])
        spans = []
        for (number, start, _), places in zip(rows, repeated_windows([data for _, _, data in rows], order, WINDOW_BYTES)):
            for run in np.split(places, np.flatnonzero(np.diff(places) > 1) + 1) if len(places) else ():
                spans.append((number, start + int(run[0]), start + int(run[-1]) + WINDOW_BYTES))
        return record_batch(spans, SPAN)

    return pieces.repartition("key").sortWithinPartitions("key").mapInArrow(sort, "id long, start long, end long")


def spans_of_distinct(distinct: DataFrame) -> DataFrame:
    """Spans of the repeated windows of distinct stretches (key, id, start and data). Those of crowded
    keys are cut into ever smaller pieces, until few enough share a key to be sorted."""
    spans, smaller = [], []
    for size in PIECE_WINDOWS:
        sizes = distinct.groupBy("key").agg(F.sum(F.length("data")).alias("size")).where(F.col("size") > KEY_BYTES)
        crowded = stored(sizes.select("key"))
        if crowded.isEmpty():
            break
        spans.append(sorted_spans(distinct.join(crowded, "key", "left_anti")))
        parts = stored(in_pieces(distinct.join(crowded, "key", "left_semi"), size))
        same = ["key", "digest"]
        first = F.min(F.struct("id", "start", "data")).alias("first")
        firsts = stored(parts.where("key IS NOT NULL").groupBy(*same).agg(F.count("*").alias("times"), first))
        # A piece without a key repeats one of the same stretch.
        smaller.append(parts.where("key IS NULL").select("id", "start", "end"))
        copied = firsts.where("times > 1").select(*same, F.col("first.id").alias("first_id"), F.col("first.start").alias("first_start"))
        smaller.append(parts.join(copied, same).where("NOT (id <=> first_id AND start = first_start)").select("id", "start", "end"))
        again = firsts.groupBy("key").agg(F.count("*").alias("different")).where("different > 1").select("key")
        distinct = stored(firsts.join(again, "key", "left_semi").select("key", "first.*"))
    spans.append(sorted_spans(distinct))
    if smaller:
        spans.append(merged(reduce(DataFrame.union, smaller)))
    return reduce(DataFrame.union, spans)


def pieces_of(data: bytes, size: int) -> Iterator[tuple[int, int, int]]:
    """Cut a stretch into pieces of up to `size` windows that equal windows agree on: (key, first window,
    windows). Where the string with the lowest hash stands in a window decides its piece, and what all
    windows of such a piece have in common is its key."""
    hashes = anchor_hashes(np.frombuffer(data, np.uint8))
    windows = np.arange(len(data) - WINDOW_BYTES + 1)
    anchors = np.flatnonzero(hashes == hashes.min())
    anchor = anchors[np.searchsorted(anchors, windows)]
    part = (anchor - windows) // size
    starts = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (part[1:] != part[:-1])]))
    nearest = part[starts] * size
    farthest = np.minimum(nearest + size - 1, WINDOW_BYTES - ANCHOR_BYTES)
    common = zip((anchor[starts] - nearest).tolist(), (anchor[starts] - farthest + WINDOW_BYTES).tolist(), part[starts].tolist())
    keys = (xxh3_64_intdigest(data[a:b], seed=number) for a, b, number in common)
    yield from zip(keys, starts.tolist(), np.diff(np.append(starts, len(windows))).tolist())


def in_pieces(stretches: DataFrame, size: int) -> DataFrame:
    """The pieces of stretches: key, digest, id, start, end and data. Those that stand earlier in their own
    stretch are given as spans without key and data, so text that repeats itself stays small."""
    schema = pa.schema([("key", pa.int64()), ("digest", pa.int64()), *SPAN, ("data", pa.binary())])

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = []
        for batch in batches:
            for number, start, data in zip(*(batch[name].to_pylist() for name in ("id", "start", "data"))):
                seen, repeated = set(), []
                for key, first, windows in pieces_of(data, size):
                    end = first + windows + WINDOW_BYTES - 1
                    digest = xxh3_64_intdigest(data[first:end])
                    if (key, digest) not in seen:
                        seen.add((key, digest))
                        found.append((signed(key), signed(digest), number, start + first, start + end, data[first:end]))
                    elif repeated and first <= repeated[-1][1]:
                        repeated[-1][1] = end
                    else:
                        repeated.append([first, end])
                    if len(found) >= PIECE_ROWS:
                        yield record_batch(found, schema)
                        found = []
                found += [(None, None, number, start + first, start + end, None) for first, end in repeated]
        yield record_batch(found, schema)

    return stretches.select("id", "start", "data").mapInArrow(split, "key long, digest long, id long, start long, end long, data binary")


def signed(number: int) -> int:
    """An unsigned 64-bit number as the signed one of the same bits."""
    return number - (1 << 64) if number >> 63 else number


def merged(spans: DataFrame) -> DataFrame:
    """Spans (id, start, end) with those that touch or overlap joined."""
    in_order = Window.partitionBy("id").orderBy("start", "end")
    reached = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    apart = spans.withColumn("apart", F.when(F.col("start") <= reached, 0).otherwise(1))
    runs = apart.withColumn("run", F.sum("apart").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    return runs.groupBy("id", "run").agg(F.min("start").alias("start"), F.max("end").alias("end")).drop("run")


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", whole_characters: bool = False) -> DataFrame:
    """Remove every byte that is covered by a string of 100 bytes which also starts earlier in the
    corpus: in a document of lower id, or before in the same one.

    Returns one row per input row: the id, `n_bytes`, `n_spans` (maximal removed runs) and `kept`, the
    remaining bytes in UTF-8 (a run may end inside a character; with `whole_characters`, what is left of
    that character goes too). Null, empty and short texts stay as
    they are. Rows of the same id and text count as one document. A null id comes before all others
    and keeps its text. Columns other than the two named are ignored.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    spans = repeated_spans(rows).groupBy("id").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    schema = pa.schema([("id", pa.int64()), ("n_bytes", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for number, text, spans in zip(*(column.to_pylist() for column in batch.columns)):
                data = (text or "").encode()
                kept, gaps = cut(data, [(s["start"], s["end"]) for s in spans or ()], whole_characters)
                found.append((number, len(data), gaps, kept))
            yield record_batch(found, schema)

    cut_rows = rows.join(spans, "id", "left").mapInArrow(run, "id long, n_bytes long, n_spans long, kept binary")
    return cut_rows.withColumnRenamed("id", id_column)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document once long repeated strings are removed."""
    found = remove_repeats(read_documents(spark, data_dir))
    return found.select("doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"), "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
