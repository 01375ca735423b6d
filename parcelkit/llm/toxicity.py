"""Toxicity scores from a weighted lexicon that is learned from labelled documents."""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from zlib import crc32

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelkit.llm.tables import free_memories, read_documents, record_batch, sampled, text_batches

#: Labelled documents to learn from at most; one task reads them.
SAMPLE_ROWS = 10_000
#: A document counts as toxic from this score on.
TOXIC_SCORE = 0.7
#: Lengths of word beginnings that may become terms, besides whole words.
STEMS = range(3, 9)
#: Standard deviations by which the share of toxic documents must be sure to exceed one half.
CERTAINTY = 2.5

#: Characters that are written in place of a letter: look-alikes of other scripts, then digits and
#: signs. The letters i and l have the same substitutes and are folded together.
LOOK_ALIKES = dict(zip("авеиіјкмнорѕстухԁɡαεικνορτυχ", "abeuijkmhopsctyxdgaeiknoptux"))
SUBSTITUTES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "@": "a", "$": "s", "!": "i", "|": "i", "l": "i"}
FOLD = str.maketrans(LOOK_ALIKES | SUBSTITUTES)
#: Words, with the signs of SUBSTITUTES inside them.
WORD = re.compile(r"\w(?:[\w@$!|]*\w)?")


def fold(text: str) -> str:
    """The words of a text, folded, with a space around each."""
    return f" {' '.join(WORD.findall(text.lower())).translate(FOLD)} "


@dataclass
class Lexicon:
    """Terms with their weights, phrases in which a term is harmless, and the curve that turns the
    weight found per length into a score. A term is a beginning of words (" stem") or a word (" word ")."""

    weights: dict[str, float] = field(default_factory=dict)
    exceptions: list[str] = field(default_factory=list)
    slope: float = 1.0
    middle: float = 1.0

    def __post_init__(self) -> None:
        self.automaton = ahocorasick.Automaton()
        for term, weight in self.weights.items():
            self.automaton.add_word(term, (len(term), weight))
        for phrase in self.exceptions:
            self.automaton.add_word(f" {phrase} ", (len(phrase) + 2, 0.0))
        if len(self.automaton):
            self.automaton.make_automaton()

    def weight(self, folded: str) -> float:
        """Summed weights of the terms outside of harmless phrases, divided by the logarithm of the length:
        a long text needs more than a short one, but not in proportion."""
        if not self.weights:
            return 0.0
        matches = list(self.automaton.iter(folded))
        harmless = [(end - size + 1, end) for end, (size, weight) in matches if not weight]
        total = 0.0
        for end, (size, weight) in matches:
            if weight and not any(a <= end - size + 1 and end <= b + 1 for a, b in harmless):
                total += weight
        return total / math.log(math.e + folded.count(" ") / 100)

    def score(self, text: str) -> float:
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, self.slope * (self.weight(fold(text)) - self.middle)))))


def sure_share(part: int, whole: int) -> float:
    """Lower end of the confidence interval of part / whole (Wilson)."""
    z = CERTAINTY**2
    share = part / whole
    return (share + z / (2 * whole) - CERTAINTY * math.sqrt(share * (1 - share) / whole + z / (4 * whole**2))) / (1 + z / whole)


def learn_lexicon(documents: Iterable[tuple[str, int]]) -> Lexicon:
    """Find terms that surely stand in toxic documents more often than not.

    Copies of a document would make its rare words look telling, so of documents that share the
    lowest hash of their word pairs only one counts: the one whose words come first in the alphabet, so that
    the order of the documents does not matter.
    """
    seen: dict[tuple[int, int], list[str]] = {}
    known: dict[str, str] = {}  # each word is held once, however many documents have it
    for text, toxic in documents:
        words = [known.setdefault(word, word) for word in fold(text or "").split()]
        lowest = min((crc32(f"{a} {b}".encode()) for a, b in zip(words, words[1:])), default=0)
        seen[lowest, toxic] = min(words, seen.get((lowest, toxic), words))
    seen = dict(sorted(seen.items()))
    counts: defaultdict[str, list[int]] = defaultdict(lambda: [0, 0])
    for (_, toxic), words in seen.items():
        distinct = set(words)
        terms = {f" {word} " for word in distinct} | {f" {word[:n]}" for word in distinct for n in STEMS if len(word) >= n}
        for term in terms:
            counts[term][toxic] += 1
    everywhere = [sum(toxic for _, toxic in seen) + 1, len(seen) + 2]
    telling: dict[str, float] = {}
    for term, (clean, toxic) in counts.items():
        if toxic > 3 and sure_share(toxic, toxic + clean) > 0.5:
            telling[term] = math.log((toxic + 1) / (clean + 1)) - math.log(everywhere[0] / (everywhere[1] - everywhere[0]))
    # Of a word and its beginnings the most telling one stands for the others; of about equally
    # telling ones the longest beginning, which matches inflected forms but few other words.
    weights: dict[str, float] = {}
    shadowed: set[str] = set()
    for term in sorted(telling, key=lambda t: (-round(2 * telling[t]), t.endswith(" "), -len(t), t)):
        beginnings = {term[:n] for n in range(1 + STEMS[0], len(term))}
        if term not in shadowed and not beginnings & weights.keys():
            weights[term] = telling[term]
            shadowed |= beginnings
    phrases: defaultdict[str, list[int]] = defaultdict(lambda: [0, 0])
    found = Lexicon(weights)
    for (_, toxic), words in seen.items():
        if found.weight(f" {' '.join(words)} "):
            for phrase in {f"{a} {b}" for a, b in zip(words, words[1:]) if found.weight(f" {a} {b} ")}:
                phrases[phrase][toxic] += 1
    exceptions = [phrase for phrase, (clean, toxic) in phrases.items() if clean > 3 and sure_share(clean, clean + toxic) > 0.5]
    lexicon = Lexicon(weights, sorted(exceptions))
    values = np.array([[lexicon.weight(f" {' '.join(words)} "), toxic] for (_, toxic), words in seen.items()]).reshape(-1, 2)
    lexicon.slope, lexicon.middle = fit_curve(values[:, 0], values[:, 1])
    return lexicon


def fit_curve(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Logistic curve through the labels by Newton steps, held back a little so that perfectly
    separated labels give a finite slope."""
    a = np.stack([x, np.ones_like(x)], 1)
    b = np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(a @ b, -30, 30)))
        gradient = a.T @ (y - p) - 0.1 * b
        b += np.linalg.solve((a * (p * (1 - p))[:, None]).T @ a + 0.1 * np.eye(2), gradient)
    return (float(b[0]), float(-b[1] / b[0])) if b[0] > 1e-6 else (1.0, 5.0)


def score_documents(docs: DataFrame, lexicon: Lexicon, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per input row: the id, `score` (0 to 1, higher for texts likelier to be toxic) and
    `toxic`, whether the score reaches TOXIC_SCORE. A null or empty text has the score of a text
    without any term. Columns other than the two named are ignored."""
    shape = lexicon.weights, lexicon.exceptions, lexicon.slope, lexicon.middle
    schema = pa.schema([("id", pa.int64()), ("score", pa.float64()), ("toxic", pa.bool_())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Lexicon(*shape)
        for ids, texts in text_batches(batches):
            scores = [own.score(text or "") for text in texts.to_pylist()]
            yield record_batch([(i, s, s >= TOXIC_SCORE) for i, s in zip(ids.to_pylist(), scores)], schema)

    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(run, "id long, score double, toxic boolean").withColumnRenamed("id", id_column)


def train_lexicon(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Lexicon:
    """Learn from documents (`doc_id`, `text`) with a label (`doc_id`, `toxic` 0 or 1).

    At most about `sample_rows` of them are used, chosen by a hash of their id, so that one task can
    hold them. Rows without a text or label are left out; without labels nothing is toxic.
    """
    labels = labels.where("toxic is not null and doc_id is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    share = min(1.0, sample_rows / max(1, labels.count()))
    chosen = sampled(labels, "doc_id", share)
    texts = docs.where("text is not null").select("doc_id", "text").join(chosen, "doc_id").select("text", "toxic")

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_memories()
        rows = ((text.as_py(), toxic.as_py()) for batch in batches for text, toxic in zip(batch[0], batch[1]))
        learned = learn_lexicon(rows)
        terms = [*learned.weights.items(), *((phrase, 0.0) for phrase in learned.exceptions)]
        yield pa.record_batch([pa.array([t for t, _ in terms], pa.string()), pa.array([w for _, w in terms], pa.float64())], ["term", "weight"])
        yield pa.record_batch([pa.array([None, None], pa.string()), pa.array([learned.slope, learned.middle])], ["term", "weight"])

    found = texts.repartition(1).mapInArrow(learn, "term string, weight double").collect()
    if not found:
        return Lexicon()
    slope, middle = [weight for term, weight in found if term is None]
    weights = {term: weight for term, weight in found if term is not None and weight}
    return Lexicon(weights, [term for term, weight in found if weight == 0.0], slope, middle)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document. A third of the documents is held out from learning, so that scores
    can be held against labels that the lexicon has not seen."""
    docs = read_documents(spark, data_dir)
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 1
    lexicon = train_lexicon(docs, spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out))
    scores = score_documents(docs, lexicon)
    return scores.select("doc_id", held_out.alias("held_out"), "score", F.col("toxic").cast("int").alias("predicted"))
