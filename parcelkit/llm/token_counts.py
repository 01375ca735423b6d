"""Token counts by byte-pair merging, without producing token ids."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelkit.llm.tables import MEMORIES, read_documents, text_batches
from parcelkit.llm.vocabulary import Memo, Vocabulary, load_vocabulary

#: Documents above this many tokens do not fit one context window.
CONTEXT_TOKENS = 2048


def count_word(vocabulary: Vocabulary, word: str) -> int:
    """Initial symbols minus merges.

    Symbols form a linked list. A heap holds every adjacent pair that has a merge; the pair of
    lowest rank, leftmost first, is merged until none is left. Entries whose symbols have
    changed since they were pushed are skipped.
    """
    merges = vocabulary.merges
    last = len(word) - 1
    symbols = [vocabulary.ids[c] for c in word[:last]]
    symbols.append(vocabulary.ids[word[last] + vocabulary.suffix])
    after = list(range(1, last + 2))
    before = list(range(-1, last))
    heap = []
    for at in range(last):
        pair = symbols[at], symbols[at + 1]
        if pair in merges:
            heap.append((merges[pair][0], at, pair))
    heapify(heap)
    count = last + 1
    while heap:
        _, at, pair = heappop(heap)
        right = after[at]
        if right > last or (symbols[at], symbols[right]) != pair:
            continue
        symbols[at], symbols[right] = merges[pair][1], -1
        count -= 1
        after[at] = beyond = after[right]
        if beyond <= last:
            before[beyond] = at
            new = symbols[at], symbols[beyond]
            if new in merges:
                heappush(heap, (merges[new][0], at, new))
        if (left := before[at]) >= 0:
            new = symbols[left], symbols[at]
            if new in merges:
                heappush(heap, (merges[new][0], left, new))
    return count


@lru_cache(maxsize=1)
def text_counter(path: str) -> Callable[[str], int]:
    vocabulary = load_vocabulary(path)
    words = Memo(lambda word: 1 if isinstance(word, int) else count_word(vocabulary, word))
    chunks = vocabulary.remember(lambda pieces: sum(map(words.__getitem__, pieces)))
    return lambda text: sum(chunks(text))


MEMORIES += [text_counter.cache_clear]


def count_tokens(docs: DataFrame, tokenizer: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Count the tokens of every text.

    Returns one row per input row: the id, `n_bytes` (length in UTF-8) and `n_tokens`. A null
    or empty text has zero of both. Special strings inside a text count as one token. Repeated
    rows are counted each; columns other than the two named are ignored.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens_in = text_counter(tokenizer)
        for ids, texts in text_batches(batches, remembers=True):
            counts = [tokens_in(text or "") for text in texts.to_pylist()]
            size = pc.fill_null(pc.binary_length(texts), 0).cast(pa.int64())
            yield pa.record_batch([ids, size, pa.array(counts, pa.int64())], ["id", "n_bytes", "n_tokens"])

    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(count, "id long, n_bytes long, n_tokens long").withColumnRenamed("id", id_column)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document and whether it exceeds one context window."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    counts = count_tokens(read_documents(spark, data_dir), tokenizer)
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)
