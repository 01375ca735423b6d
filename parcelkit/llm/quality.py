"""Quality scores of documents: boosted trees over statistics of their texts.

Each text is described by a row of numbers (`STATISTICS`). Trees are grown one after the other on
histograms of these numbers, each correcting the sum of those before it, and are kept as plain arrays, so
that a batch of texts descends all trees at once.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelkit.llm.tables import read_documents, record_batch, sampled, text_batches

#: Labelled documents to learn from at most; one task holds their statistics.
SAMPLE_ROWS = 20_000
#: A document counts as good from this score on.
GOOD_SCORE = 0.7

TREES = 60
DEPTH = 4
#: Histogram bins of each statistic.
BINS = 64
LEARNING_RATE = 0.15
#: Keeps leaves of few documents near zero.
SHRINKAGE = 2.0

SENTENCE_SIGNS = frozenset(".,;:!?'\"()-")
STATISTICS = (
    "characters", "spaces", "small letters", "capitals", "digits", "sentence signs", "other signs",
    "words", "mean word length", "longest word", "distinct words", "most frequent word", "words repeated at once",
    "words ending in a sign", "words without a letter", "lines", "distinct lines", "lines ending a sentence",
)


@lru_cache(maxsize=1)
def character_classes() -> np.ndarray:
    """Class of each code point: space, small or uncased letter, capital, digit, sentence sign, other."""

    def kind(character: str) -> int:
        if character.isspace():
            return 0
        if character.isalpha():
            return 2 if character.isupper() else 1
        return 3 if character.isdigit() else 4 if character in SENTENCE_SIGNS else 5

    return np.array([kind(chr(code)) for code in range(0x110000)], np.uint8)


def statistics(text: str) -> list[float]:
    """The STATISTICS of a text: logarithms of counts and lengths, and shares of characters, words or lines.
    An empty text has zeros."""
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    shares = np.bincount(character_classes()[codes], minlength=6) / max(1, len(codes))
    words, lines = text.split(), [line for line in text.splitlines() if line]
    counts = Counter(words)
    n_words, n_lines = max(1, len(words)), max(1, len(lines))
    signed = sum(count for word, count in counts.items() if not word[-1].isalnum())
    unlettered = sum(count for word, count in counts.items() if not any(map(str.isalpha, word)))
    return [
        np.log1p(len(text)), *shares,
        np.log1p(len(words)), sum(map(len, words)) / n_words, np.log1p(max(map(len, counts), default=0)),
        len(counts) / n_words, max(counts.values(), default=0) / n_words, sum(eq(*pair) for pair in pairwise(words)) / n_words,
        signed / n_words, unlettered / n_words,
        np.log1p(len(lines)), len(set(lines)) / n_lines, sum(line.rstrip()[-1:] in (".", "!", "?") for line in lines) / n_lines,
    ]


@dataclass
class Forest:
    """Complete binary trees as arrays of (tree, node): node n has the children 2n + 1 and 2n + 2."""

    start: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Likelihood of label 1 for each row of statistics."""
        trees, node = np.arange(len(self.features)), np.zeros((len(rows), len(self.features)), np.int64)
        inner = self.features.shape[1]
        for _ in range((inner + 1).bit_length() - 1):
            values = np.take_along_axis(rows, self.features[trees, node], 1)
            node = 2 * node + 1 + (values > self.thresholds[trees, node])
        total = self.start + self.leaves[trees, node - inner].sum(1)
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def grow_forest(rows: np.ndarray, labels: np.ndarray, trees: int = TREES, depth: int = DEPTH) -> Forest:
    """Fit trees to labels 0 and 1 by gradient boosting of the logistic loss. The order of the rows does
    not matter. Without rows, or with one label only, every score is near that of the labels seen."""
    order = np.lexsort((labels, *rows.T))
    rows, labels = rows[order], labels[order]
    n, width = rows.shape
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS)[1:-1], method="lower")) if n else np.zeros(0) for column in rows.T]
    binned = np.stack([np.searchsorted(cuts, column) for cuts, column in zip(edges, rows.T)], 1)
    places = binned + np.arange(width) * BINS
    inner = (1 << depth) - 1
    start = float(np.log((labels.sum() + 1) / (n - labels.sum() + 1)))
    forest = Forest(start, np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)))
    total = np.full(n, start)
    for tree in range(trees):
        likely = 1 / (1 + np.exp(-total))
        slope, curve = labels - likely, likely * (1 - likely)
        node = np.zeros(n, np.int64)
        for level in range(depth):
            first, nodes = (1 << level) - 1, 1 << level
            cells = ((node - first)[:, None] * width * BINS + places).ravel()
            left_slope, left_curve = (
                np.bincount(cells, np.repeat(values, width), nodes * width * BINS).reshape(nodes, width, BINS).cumsum(2) for values in (slope, curve)
            )
            all_slope, all_curve = left_slope[:, :, -1:], left_curve[:, :, -1:]
            gain = left_slope**2 / (left_curve + SHRINKAGE) + (all_slope - left_slope) ** 2 / (all_curve - left_curve + SHRINKAGE)
            gain -= all_slope**2 / (all_curve + SHRINKAGE)
            for place, gains in enumerate(gain.reshape(nodes, -1)):
                feature, cut = divmod(int(gains.argmax()), BINS)
                if gains.max() > 1e-6 and cut < len(edges[feature]):
                    forest.features[tree, first + place], forest.thresholds[tree, first + place] = feature, edges[feature][cut]
            chosen = forest.features[tree, node]
            node = 2 * node + 1 + (rows[np.arange(n), chosen] > forest.thresholds[tree, node])
        leaf = node - inner
        step = np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, curve, inner + 1) + SHRINKAGE)
        forest.leaves[tree] = LEARNING_RATE * step
        total += forest.leaves[tree][leaf]
    return forest


def train_forest(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Forest:
    """Learn from documents (`doc_id`, `text`) with a label (`doc_id`, `quality` 0 or 1).

    About `sample_rows` of them are used at most, chosen by a hash of their id. Their statistics are taken
    where the texts lie; one task grows the trees from these. Rows without an id or label are left out, a
    null text counts as empty. Without labels every score is one half.
    """
    known = labels.where("quality is not null and doc_id is not null").select("doc_id", F.col("quality").cast("double").alias("quality"))
    chosen = sampled(known, "doc_id", sample_rows / max(1, known.count()))
    texts = docs.select("doc_id", "text").join(chosen, "doc_id").select("quality", "text")
    described = pa.schema([("quality", pa.float64()), ("statistics", pa.list_(pa.float64()))])

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for marks, part in text_batches(batches):
            yield record_batch([(mark, statistics(text or "")) for mark, text in zip(marks.to_pylist(), part.to_pylist())], described)

    grown = pa.schema([("start", pa.float64()), ("features", pa.list_(pa.int64())), ("thresholds", pa.list_(pa.float64())), ("leaves", pa.list_(pa.float64()))])

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [(batch["quality"].to_numpy(), batch["statistics"].flatten().to_numpy()) for batch in batches]
        marks = np.concatenate([np.zeros(0), *(part[0] for part in parts)])
        rows = np.concatenate([np.zeros(0), *(part[1] for part in parts)]).reshape(-1, len(STATISTICS))
        forest = grow_forest(rows, marks)
        trees = zip(forest.features.tolist(), forest.thresholds.tolist(), forest.leaves.tolist())
        yield record_batch([(forest.start, *tree) for tree in trees], grown)

    rows = texts.mapInArrow(describe, "quality double, statistics array<double>").repartition(1)
    trees = rows.mapInArrow(grow, "start double, features array<long>, thresholds array<double>, leaves array<double>").collect()
    if not trees:
        return grow_forest(np.zeros((0, len(STATISTICS))), np.zeros(0))
    return Forest(trees[0].start, *(np.array([tree[name] for tree in trees]) for name in ("features", "thresholds", "leaves")))


def score_quality(docs: DataFrame, forest: Forest, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per input row: the id, `score` (0 to 1, higher for texts likelier to be good) and `good`,
    whether the score reaches GOOD_SCORE. A null text is scored like an empty one. Columns other than the
    two named are ignored."""
    schema = pa.schema([("id", pa.int64()), ("score", pa.float64()), ("good", pa.bool_())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in text_batches(batches):
            scores = forest.scores(np.array([statistics(text or "") for text in texts.to_pylist()]))
            yield pa.record_batch([ids, pa.array(scores), pa.array(scores >= GOOD_SCORE)], schema=schema)

    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(run, "id long, score double, good boolean").withColumnRenamed("id", id_column)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document. A quarter of the documents is held out from learning, so that scores can be
    held against labels that the trees have not seen."""
    docs = read_documents(spark, data_dir)
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    forest = train_forest(docs, spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out))
    scores = score_quality(docs, forest)
    return scores.select("doc_id", held_out.alias("held_out"), "score", F.col("good").cast("int").alias("predicted"))
