"""Language identification by high-dimensional letter profiles.

Every letter has a random vector of +1 and -1. Three consecutive letters are bound into one vector:
the first is rotated twice, the second once, and all three are multiplied. A text's profile is the sum
over its letter triples, a language's prototype the sum of the profiles of its texts, each scaled to
length one. A text has the language whose prototype forms the smallest angle with its profile.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelkit.llm.tables import read_documents, record_batch, sampled, text_batches

DIMENSIONS = 512
#: Labelled documents to learn from at most.
SAMPLE_ROWS = 20_000
#: Language of texts without any letter.
UNDETERMINED = "und"
#: Letters are told apart by this many bits, with 0 for everything between words.
LETTER_BITS = 5
TEXTS_AT_ONCE = 64


@lru_cache(maxsize=1)
def letter_codes() -> np.ndarray:
    """Code of each character: 1 to 26 for a to z; other letters share the codes 1 to 31."""
    codes = np.array([1 + i % 31 if chr(i).isalpha() else 0 for i in range(0x110000)], np.int64)
    codes[ord("a") : ord("z") + 1] = range(1, 27)
    return codes


@lru_cache(maxsize=1)
def triple_vectors() -> np.ndarray:
    letters = (np.random.default_rng(7).integers(0, 2, (1 << LETTER_BITS, DIMENSIONS)) * 2 - 1).astype(np.int8)
    first, second = np.roll(letters, 2, 1), np.roll(letters, 1, 1)
    return (first[:, None, None] * second[:, None] * letters).reshape(-1, DIMENSIONS)


def triples(text: str) -> np.ndarray:
    """Codes of the letter triples of a text, gaps between words counting as one letter."""
    codes = letter_codes()[np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)]
    codes = codes[1:][(codes[1:] | codes[:-1]) != 0]
    if not codes.any():
        return np.empty(0, np.int64)
    codes = np.concatenate([[0], codes])
    return (codes[:-2] << 2 * LETTER_BITS) | (codes[1:-1] << LETTER_BITS) | codes[2:]


def profiles(texts: list[str | None]) -> np.ndarray:
    """A row of length one for each text; zeros for a text without letters."""
    size = 1 << 3 * LETTER_BITS
    found = np.zeros((len(texts), DIMENSIONS), np.float32)
    for start in range(0, len(texts), TEXTS_AT_ONCE):
        part = texts[start : start + TEXTS_AT_ONCE]
        counts = np.stack([np.bincount(triples(text or ""), minlength=size) for text in part])
        used = np.flatnonzero(counts.any(0))
        found[start : start + len(part)] = counts[:, used].astype(np.float32) @ triple_vectors()[used].astype(np.float32)
    return found / np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-9)


def learn_prototypes(docs: DataFrame, sample_rows: int = SAMPLE_ROWS) -> dict[str, list[float]]:
    """Prototype of each language from documents with the columns doc_id, text and lang.

    About `sample_rows` rows are used at most, chosen by a hash of their id. Rows without a text or
    language are left out. Only sums leave the tasks, so the driver gets one vector per language.
    """
    labelled = docs.where("lang is not null and text is not null")
    share = min(1.0, sample_rows / max(1, labelled.count()))
    chosen = sampled(labelled, "doc_id", share)
    schema = pa.schema([("lang", pa.string()), ("profile", pa.list_(pa.float64()))])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for languages, texts in text_batches(batches):
            for language, profile in zip(languages.to_pylist(), profiles(texts.to_pylist())):
                sums[language] = sums.get(language, 0) + profile.astype(np.float64)
        yield record_batch([(language, total.tolist()) for language, total in sums.items()], schema)

    sums = chosen.select("lang", "text").mapInArrow(add_up, "lang string, profile array<double>")
    entries = sums.select("lang", F.posexplode("profile").alias("place", "value")).groupBy("lang", "place").agg(F.sum("value").alias("value"))
    rows = entries.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("place", "value"))).alias("entries")).collect()
    return {row.lang: [entry.value for entry in row.entries] for row in rows}


def identify(docs: DataFrame, prototypes: dict[str, list[float]], id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per input row: the id, `language` and `score`, the cosine with its prototype (0 at least).

    A null text or one without letters is "und" with score 0, as is any text where no language has been
    learned. Of languages at equal angles the alphabetically first is given. Other columns are ignored.
    """
    schema = pa.schema([("id", pa.int64()), ("language", pa.string()), ("score", pa.float64())])
    languages = sorted(prototypes)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.array([prototypes[name] for name in languages]).reshape(-1, DIMENSIONS)
        table = table / np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1e-9)
        for ids, texts in text_batches(batches):
            found = profiles(texts.to_pylist())
            cosines = np.clip(found @ table.T, 0, 1) if languages else np.zeros((len(found), 1))
            rows = []
            for number, lettered, row in zip(ids.to_pylist(), found.any(1), cosines):
                best = int(row.argmax())
                rows.append((number, languages[best], float(row[best])) if lettered and languages else (number, UNDETERMINED, 0.0))
            yield record_batch(rows, schema)

    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(run, "id long, language string, score double").withColumnRenamed("id", id_column)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document. A quarter of them is held out from learning, so that
    predictions can be held against labels that the prototypes have not seen."""
    docs = read_documents(spark, data_dir)
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    found = identify(docs, learn_prototypes(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), F.col("language").alias("lang_pred"), "score")
