"""Byte-pair encoding by backtracking over longest matches, and decoding by an offset table."""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelkit.llm.tables import MEMORIES, read_documents, text_batches
from parcelkit.llm.vocabulary import Memo, load_vocabulary

#: Stands for the end-of-word suffix; no byte is ever written as this character.
WORD_END = "\n"

#: Token pairs whose compatibility is remembered per worker.
PAIRS_SIZE = 1_000_000


class BacktrackingEncoder:
    """Gives the ids that merging by rank gives, without merging.

    An Aho-Corasick pass finds every token inside a word. The longest token at each position is
    taken if merging would keep it apart from the token before it, else the next shorter one. A
    position from which no token leads on is ruled out for good, so each is left at most once
    and the work is linear in the length of the word.
    """

    def __init__(self, path: str):
        self.vocabulary = load_vocabulary(path)
        size = 1 + max(self.vocabulary.ids.values())
        #: How each token came about: rank of its merge (-1 for symbols) and its two parts.
        self.rank, self.left, self.right = [-1] * size, [-1] * size, [-1] * size
        for (left, right), (rank, merged) in self.vocabulary.merges.items():
            if self.rank[merged] >= 0:
                raise ValueError(f"{path}: two merges give the token {merged}")
            self.rank[merged], self.left[merged], self.right[merged] = rank, left, right
        self.automaton = ahocorasick.Automaton()
        suffix = self.vocabulary.suffix
        for token, number in self.vocabulary.ids.items():
            written = token.removesuffix(suffix) + WORD_END if suffix and token.endswith(suffix) else token
            self.automaton.add_word(written, (len(written), number))
        self.automaton.make_automaton()
        self.apart = Memo(self._stay_apart, PAIRS_SIZE)
        self.words = Memo(self.encode_word)
        self.chunks = self.vocabulary.remember(lambda pieces: b"".join(map(self.words.__getitem__, pieces)))

    def _stay_apart(self, pair: tuple[int, int]) -> bool:
        """Whether merging by rank would leave these two neighbours as they are.

        Undoes the merges of both tokens, latest first, and asks at each step whether a merge
        across the boundary would have come before the one just undone. Among equal merges the
        leftmost comes first: one inside the left token precedes, one inside the right follows.
        """
        left, right = pair
        limit = float("inf")
        while True:
            across = self.vocabulary.merges.get((left, right))
            if across and across[0] < limit:
                return False
            if self.rank[left] > self.rank[right]:
                limit, left = self.rank[left], self.right[left]
            elif self.rank[right] >= 0:
                limit, right = self.rank[right] + 0.5, self.left[right]
            else:
                return True

    def encode_word(self, word: str | int) -> bytes:
        """Ids as consecutive little-endian 32-bit integers; a special string's id stays."""
        if isinstance(word, int):
            return word.to_bytes(4, "little")
        written = word + WORD_END if self.vocabulary.suffix else word
        size = len(written)
        starting: list[list[tuple[int, int]]] = [[] for _ in range(size)]
        for end, match in self.automaton.iter(written):
            starting[end + 1 - match[0]].append(match)  # by growing length
        tokens: list[int] = []
        ends = [0]
        apart = self.apart
        while (at := ends[-1]) < size:
            options = starting[at]
            while options:
                length, token = options[-1]
                end = at + length
                if (end == size or starting[end]) and (not tokens or apart[tokens[-1], token]):
                    tokens.append(token)
                    ends.append(end)
                    break
                options.pop()
            else:
                if not tokens:
                    raise ValueError(f"no sequence of tokens gives {word!r}")
                tokens.pop()
                ends.pop()
        return array("I", tokens).tobytes()

    def encode(self, text: str) -> bytes:
        return b"".join(self.chunks(text))


class TokenText:
    """All token strings in one buffer; an offset table says where each begins.

    Decoding copies the strings of a sequence of ids in one step. The vocabulary names no
    decoder, so tokens are written as they are with a space between them.
    """

    def __init__(self, path: str):
        vocabulary = load_vocabulary(path)
        tokens = {number: token for token, number in (vocabulary.ids | vocabulary.special).items()}
        strings = [(tokens.get(i, "") + " ").encode() for i in range(1 + max(tokens))]
        self.buffer = np.frombuffer(b"".join(strings), np.uint8)
        self.offsets = np.concatenate([[0], np.cumsum([len(s) for s in strings])]).astype(np.int64)

    def decode(self, ids: np.ndarray) -> bytes:
        if not len(ids):
            return b""
        starts = self.offsets[ids]
        lengths = self.offsets[ids + 1] - starts
        ends = np.cumsum(lengths)
        places = np.arange(ends[-1]) + np.repeat(starts - ends + lengths, lengths)
        return self.buffer[places[:-1]].tobytes()


@lru_cache(maxsize=1)
def encoder(path: str) -> BacktrackingEncoder:
    return BacktrackingEncoder(path)


@lru_cache(maxsize=1)
def token_text(path: str) -> TokenText:
    return TokenText(path)


MEMORIES += [encoder.cache_clear, token_text.cache_clear]


def encode(docs: DataFrame, tokenizer: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode every text: one row per input row with the id and `ids`, an array of integers.

    A null or empty text, or one of white space alone, has an empty array. Special strings
    inside a text become their ids. Columns other than the two named are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(tokenizer)
        for ids, texts in text_batches(batches, remembers=True):
            coded = [coder.encode(text or "") for text in texts.to_pylist()]
            offsets = np.cumsum([0] + [len(c) // 4 for c in coded]).astype(np.int32)
            lists = pa.ListArray.from_arrays(offsets, pa.array(np.frombuffer(b"".join(coded), "<i4")))
            yield pa.record_batch([ids, lists], ["id", "ids"])

    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(run, "id long, ids array<int>").withColumnRenamed("id", id_column)


def decode(encoded: DataFrame, tokenizer: str, id_column: str = "doc_id") -> DataFrame:
    """Decode the column `ids`: one row per input row with the id, `ids` and `decoded`, a text.

    A null or empty array gives an empty text; null ids inside an array are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = token_text(tokenizer)
        for keys, lists in text_batches(batches, remembers=True):
            texts = [table.decode(np.asarray(one.values.drop_null(), np.int64)).decode() if one.is_valid else "" for one in lists]
            yield pa.record_batch([keys, lists, pa.array(texts, pa.string())], ["id", "ids", "decoded"])

    rows = encoded.select(F.col(id_column).alias("id"), "ids")
    return rows.mapInArrow(run, "id long, ids array<int>, decoded string").withColumnRenamed("id", id_column)


def document_encoding_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document; digests of both show whether two runs agree."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    decoded = decode(encode(read_documents(spark, data_dir), tokenizer), tokenizer)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
