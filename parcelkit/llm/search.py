"""Exact top-k search by BM25 over an inverted index in shards.

Every shard keeps the postings of each term and, for frequent terms, the highest contribution in each block of
documents. A query adds up the postings of its rare terms. With the block maxima of its frequent terms this
bounds the score of any document in a block, and blocks that can't reach the k-th best score found so far are
passed over. The documents that may be among the best are then scored exactly by their own lists of terms.

The shards are built where the documents are read, stored once, and read by the tasks that answer queries.
A query meets one shard after the other in the same task: what it has found bounds the work in the next
shard, and only its best documents leave the task. Document frequencies and lengths are those of the whole
corpus, so scores don't depend on the shards.
"""

from __future__ import annotations

import re
from array import array
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from xxhash import xxh3_64_intdigest

from parcelkit.llm.tables import read_documents, record_batch, stored, text_batches

TOP = 10
K1, B = 1.2, 0.75
#: Terms of documents that one shard holds, give or take one document; bounds the memory of a task.
SHARD_POSTINGS = 3_000_000
#: Queries that a task answers at once; bounds its memory.
QUERY_BLOCK = 8192
BLOCK_DOCUMENTS = 64
#: A stored shard is a row group of its own, so that readers hold one at a time.
ONE_ROW_GROUPS = {"parquet.page.size.row.check.min": "1", "parquet.page.size.row.check.max": "1", "parquet.block.size": "1"}
#: Terms of a shard, the most frequent ones, whose contributions stand in a table.
FREQUENT_TERMS = 512
#: Queries scored together; bounds the memory for their scores.
QUERIES_AT_ONCE = 128
#: What rounding to single precision leaves of a score at least.
ROUNDED = 1 - 1e-4
WORD = re.compile(r"\w+")

SHARD = pa.schema(
    [
        ("documents", pa.int64()),
        ("words", pa.int64()),
        ("terms", pa.list_(pa.int64())),
        ("frequencies", pa.list_(pa.int64())),
        *[(name, pa.binary()) for name in ("ids", "lengths", "posted", "posted_counts", "sizes", "held", "held_counts")],
    ]
)
HIT = pa.schema([("query_id", pa.int64()), ("id", pa.int64()), ("score", pa.float64())])


def packed(values: np.ndarray) -> bytes:
    """Numbers from zero on, in as few bytes each as the largest needs."""
    return values.astype(np.min_scalar_type(int(values.max(initial=0)))).tobytes()


def unpacked(data: bytes, count: int) -> np.ndarray:
    return np.frombuffer(data, f"<u{len(data) // count}") if count else np.empty(0, np.uint8)


def shard_row(ids: array, lengths: array, sizes: array, terms: array, counts: array) -> tuple:
    """The row that stores some documents: by term (`posted`) and by document (`held`), both in ascending order."""
    by_length = np.argsort(lengths, kind="stable")  # alike lengths give tight bounds
    owners = np.repeat(np.argsort(by_length), sizes)
    vocabulary, numbers = np.unique(np.frombuffer(terms, np.uint64).view(np.int64), return_inverse=True)
    counts = np.frombuffer(counts, np.uint32)
    by_term = np.argsort(numbers * len(ids) + owners)
    by_document = np.argsort(owners * len(vocabulary) + numbers)
    return (
        len(ids), sum(lengths), vocabulary, np.bincount(numbers, minlength=len(vocabulary)),
        np.array(ids, np.int64)[by_length].tobytes(), packed(np.array(lengths)[by_length]),
        packed(owners[by_term]), packed(counts[by_term]),
        packed(np.array(sizes)[by_length]), packed(numbers[by_document]), packed(counts[by_document]),
    )


class Shard:
    """Inverted index of some documents, from its stored row. Terms are hashes of words; contributions lack the
    weight of the term, which belongs to the query. Those of frequent terms also stand in a table, one column for
    each document, so that many queries are scored against a block at once."""

    def __init__(self, row: pa.RecordBatch, mean_length: float):
        def column(name: str, count: int) -> np.ndarray:
            return unpacked(row[name][0].as_buffer(), count)

        self.terms, frequencies = (row[name][0].values.to_numpy() for name in ("terms", "frequencies"))
        self.ids = np.frombuffer(row["ids"][0].as_buffer(), np.int64)
        documents, postings = len(self.ids), int(frequencies.sum())
        self.norms = K1 * (1 - B + B * column("lengths", documents) / mean_length)
        self.sizes = column("sizes", documents).astype(np.int64)
        self.held, self.held_counts = column("held", postings), column("held_counts", postings)
        self.held_ends = np.cumsum(self.sizes)
        self.documents = column("posted", postings)
        self.parts = self.contributions(column("posted_counts", postings), self.documents)
        self.ends = np.cumsum(frequencies)
        self.starts = self.ends - frequencies
        frequent = np.argsort(-frequencies, kind="stable")[:FREQUENT_TERMS]
        frequent = frequent[frequencies[frequent] * BLOCK_DOCUMENTS > documents]
        #: The row of each frequent term in the table, -1 for other terms.
        self.table_row = np.full(len(self.terms), -1)
        self.table_row[frequent] = np.arange(len(frequent))
        self.blocks = -(-documents // BLOCK_DOCUMENTS)
        self.table = np.zeros((len(frequent), self.blocks * BLOCK_DOCUMENTS), np.float32)
        for line, term in zip(self.table, frequent):
            line[self.documents[self.starts[term] : self.ends[term]]] = self.parts[self.starts[term] : self.ends[term]]
        self.highest = self.table.reshape(len(frequent), self.blocks, BLOCK_DOCUMENTS).max(2)
        self.asked = np.zeros(len(self.terms))

    def contributions(self, counts: np.ndarray, documents: np.ndarray) -> np.ndarray:
        return counts * (K1 + 1) / (counts + self.norms[documents])

    def search(self, queries: list[tuple[np.ndarray, np.ndarray]], top: int, least: np.ndarray) -> list[list[tuple[float, int]]]:
        """For each query (terms, weights) the (-score, id) of its best documents that share a term with it and may
        reach its score in `least`, best first; equal scores by ascending id."""
        if not len(self.terms):
            return [[] for _ in queries]
        owners = np.repeat(np.arange(len(queries)), [len(terms) for terms, _ in queries])
        terms, weights = (np.concatenate(parts) for parts in zip(*queries))
        at = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        known = self.terms[at] == terms
        owners, at, weights = owners[known], at[known], weights[known]
        scores = self.block_scores(owners, at, weights, least)
        limits = np.searchsorted(owners, np.arange(len(queries) + 1))
        found = []
        for i, row in enumerate(scores):
            lowest = least[i]
            if np.count_nonzero(row >= max(lowest * ROUNDED, 1e-30)) > 4 * top:
                lowest = max(lowest, np.partition(row, -top)[-top])
            near = np.flatnonzero((row >= lowest * ROUNDED) & (row > 0))
            if not len(near):
                found.append([])
                continue
            own = slice(limits[i], limits[i + 1])
            exact = self.scores(near, at[own], weights[own])
            best = np.lexsort((self.ids[near], -exact))[:top]
            found.append(list(zip((-exact[best]).tolist(), self.ids[near[best]].tolist())))
        return found

    def block_scores(self, owners: np.ndarray, at: np.ndarray, weights: np.ndarray, least: np.ndarray) -> np.ndarray:
        """Scores of all documents for each query, up to rounding. In blocks that can't reach the query's `least`
        score even with the block maxima of all frequent terms, these terms are left out."""
        width = self.blocks * BLOCK_DOCUMENTS
        line = self.table_row[at]
        rare = line < 0
        first, last = self.starts[at[rare]], self.ends[at[rare]]
        postings = expand(first, last)
        places = self.documents[postings] + np.repeat(owners[rare] * width, last - first)
        scores = np.bincount(places, self.parts[postings] * np.repeat(weights[rare], last - first), len(least) * width)
        scores = scores.astype(np.float32).reshape(len(least), self.blocks, BLOCK_DOCUMENTS)
        asked = np.zeros((len(least), len(self.table)), np.float32)
        asked[owners[~rare], line[~rare]] = weights[~rare]
        reached = scores.max(2) + asked @ self.highest >= least[:, None] * ROUNDED
        for block in range(self.blocks):
            rows = np.flatnonzero(reached[:, block])
            if len(rows):
                scores[rows, block] += asked[rows] @ self.table[:, block * BLOCK_DOCUMENTS : (block + 1) * BLOCK_DOCUMENTS]
        return scores.reshape(len(least), width)

    def scores(self, documents: np.ndarray, at: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Exact scores. Terms are added in one order everywhere, so that copies score alike in all shards."""
        sizes = self.sizes[documents]
        held = expand(self.held_ends[documents] - sizes, self.held_ends[documents])
        self.asked[at] = weights
        parts = self.asked[self.held[held]]
        self.asked[at] = 0
        met = np.flatnonzero(parts)
        owners = np.repeat(np.arange(len(documents)), sizes)[met]
        return np.bincount(owners, parts[met] * self.contributions(self.held_counts[held[met]], documents[owners]), len(documents))


def expand(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All whole numbers of the ranges, one range after the other."""
    sizes = ends - starts
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def count_words(text: str | None) -> Counter[str]:
    """Words are lower-case runs of letters, digits and underscores."""
    return Counter(WORD.findall((text or "").lower()))


def index_shards(rows: DataFrame) -> DataFrame:
    """The stored shards of the documents (id, text). A term is the 64-bit hash of a word."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = [array(kind) for kind in "qqqQI"]
        for numbers, texts in text_batches(batches):
            for number, text in zip(numbers.to_pylist(), texts.to_pylist()):
                words = count_words(text)
                ids, lengths, sizes, terms, counts = shard
                ids.append(number)
                lengths.append(words.total())
                sizes.append(len(words))
                terms.extend(map(xxh3_64_intdigest, words))
                counts.extend(words.values())
                if len(terms) >= SHARD_POSTINGS:
                    yield record_batch([shard_row(*shard)], SHARD)
                    shard = [array(kind) for kind in "qqqQI"]
        if shard[0]:
            yield record_batch([shard_row(*shard)], SHARD)

    binaries = ", ".join(f"{field.name} binary" for field in SHARD if field.type == pa.binary())
    return stored(rows.mapInArrow(run, f"documents long, words long, terms array<long>, frequencies array<long>, {binaries}"), ONE_ROW_GROUPS)


def query_terms(rows: DataFrame) -> DataFrame:
    """(id, terms) of each query text: the hashes of its distinct words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("id", pa.int64()), ("terms", pa.list_(pa.int64()))])
        for numbers, texts in text_batches(batches):
            terms = [np.fromiter(map(xxh3_64_intdigest, count_words(text)), np.uint64).view(np.int64) for text in texts.to_pylist()]
            yield record_batch(list(zip(numbers.to_pylist(), terms)), schema)

    return rows.mapInArrow(run, "id long, terms array<long>")


def search(docs: DataFrame, queries: DataFrame, top: int = TOP, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The `top` documents for each query text by BM25, over all documents.

    Returns query_id, id, score and rank. A query is the set of its words. Documents without a word of
    the query are not hits, so a query without words has no row. Equal scores rank by ascending id.
    Rows with a null id are left out; of documents and queries with equal ids each row counts.
    """

    def texts(rows: DataFrame) -> DataFrame:
        return rows.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).where("id is not null")

    shards = index_shards(texts(docs))
    total, words = shards.agg(F.sum("documents"), F.sum("words")).first()
    mean = (words or 0) / (total or 1) or 1.0
    frequency = shards.select(F.explode(F.arrays_zip("terms", "frequencies")).alias("of")).groupBy("of.terms").agg(F.sum("of.frequencies").alias("documents"))
    asked = query_terms(texts(queries)).withColumn("row", F.monotonically_increasing_id())
    asked = asked.select("row", "id", F.explode("terms").alias("term"))
    weight = F.log1p((F.lit(total) - F.col("documents") + 0.5) / (F.col("documents") + 0.5))
    weighted = asked.join(frequency.withColumnRenamed("terms", "term"), "term").groupBy("row", "id").agg(F.sort_array(F.collect_list(F.struct("term", weight.alias("weight")))).alias("terms"))
    weighted = stored(weighted.select("row", F.col("id").alias("query_id"), F.col("terms.term").alias("terms"), F.col("terms.weight").alias("weights")))
    files = shards.inputFiles()

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks_of(batches, QUERY_BLOCK):
            asked = [
                (words.values.to_numpy(), weights.values.to_numpy())
                for batch in block
                for words, weights in zip(batch["terms"], batch["weights"])
            ]
            found: list[list[tuple[float, int]]] = [[] for _ in asked]
            for row in shard_rows(files):
                shard = Shard(row, mean)
                for start in range(0, len(asked), QUERIES_AT_ONCE):
                    least = np.array([-hits[-1][0] if len(hits) == top else 0.0 for hits in found[start : start + QUERIES_AT_ONCE]])
                    for i, hits in enumerate(shard.search(asked[start : start + QUERIES_AT_ONCE], top, least), start):
                        if hits:
                            found[i] = sorted(found[i] + hits)[:top]
            numbers = [number for batch in block for number in batch["query_id"].to_pylist()]
            yield record_batch([(number, document, -score) for number, hits in zip(numbers, found) for score, document in hits], HIT)

    tasks = max(docs.sparkSession.sparkContext.defaultParallelism, -(-weighted.count() // QUERY_BLOCK))
    hits = weighted.repartition(tasks, "row").select("query_id", "terms", "weights").mapInArrow(answer, "query_id long, id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return hits.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)


def blocks_of(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[list[pa.RecordBatch]]:
    """The batches in lists of at most `size` rows together."""
    block: list[pa.RecordBatch] = []
    free = size
    for batch in batches:
        while len(batch):
            block.append(batch.slice(0, free))
            batch, free = batch.slice(free), free - len(block[-1])
            if not free:
                yield block
                block, free = [], size
    if block:
        yield block


def shard_rows(files: list[str]) -> Iterator[pa.RecordBatch]:
    for file in files:
        filesystem, name = pafs.FileSystem.from_uri(file)
        with filesystem.open_input_file(name) as source:
            yield from pq.ParquetFile(source).iter_batches(1)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every fiftieth document, the documents of the corpus that are most like it."""
    docs = read_documents(spark, data_dir)
    return search(docs, docs.where(F.col("doc_id") % 50 == 0)).withColumnRenamed("id", "doc_id")
