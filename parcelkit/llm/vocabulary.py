"""Byte-pair vocabularies read from a tokenizer's JSON file, and the cutting of texts into words.

A text is cut into chunks that no rule of the tokenizer reaches across, so what a chunk gives
can be remembered: most chunks of a corpus have been seen before.
"""

from __future__ import annotations

import json
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain
from typing import Any

import regex
from tokenizers import Tokenizer

from parcelkit.llm.tables import MEMORIES

#: Chunks or words remembered per worker before a memory starts anew, about 100 MB.
MEMORY_SIZE = 500_000

#: How byte-level tokenizers split a text where their file states no pattern.
BYTE_LEVEL_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: All characters below this one are long since assigned, so pattern libraries agree on them.
LATIN_END = "ɐ"


class Memo(dict):
    """Remembers a function's results by argument and starts anew when full."""

    def __init__(self, compute: Callable[[Any], Any], size: int = MEMORY_SIZE):
        super().__init__()
        self.compute, self.size = compute, size

    def __missing__(self, key: Any) -> Any:
        if len(self) >= self.size:
            self.clear()
        value = self[key] = self.compute(key)
        return value


def byte_characters() -> list[str]:
    """The printable character that byte-level vocabularies write for each byte value:
    itself where it is visible, else the next unused character from code point 256 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = iter(range(256, 512))
    return [chr(b) if b in visible else chr(next(hidden)) for b in range(256)]


class Vocabulary:
    """Tokens, merges and text rules of one tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        model = content["model"]
        if model["type"] != "BPE":
            raise ValueError(f"{path}: not a byte-pair vocabulary")
        self.suffix = model["end_of_word_suffix"] or ""
        self.library = Tokenizer.from_file(path)
        #: With word ends marked, white space is dropped; else it belongs to the next word.
        self.drops_space = bool(self.suffix)
        stated = content["pre_tokenizer"].get("pretokenizers", [{}])[0].get("pattern", {})
        self.pattern = regex.compile(stated.get("Regex", BYTE_LEVEL_PATTERN))
        self.characters = dict(enumerate(byte_characters()))
        #: For visible ASCII, normalising changes at most the case.
        normal = self.library.normalizer.normalize_str("A") if self.library.normalizer else "A"
        self.plain = {"A": str, "a": str.lower}[normal]
        self.special = {token["content"]: token["id"] for token in content["added_tokens"]}
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.ids: dict[str, int] = model["vocab"]
        #: (left id, right id) -> (rank, id of the merged token)
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, (left, right) in enumerate(model["merges"]):
            self.merges[self.ids[left], self.ids[right]] = (rank, self.ids[left + right])

    def chunks(self, text: str) -> list[str]:
        """Cut at spaces, which the chunks do not show. Where white space counts, a run of spaces
        stays with the chunk before it except for the last, which belongs to the next one."""
        if self.drops_space:
            return text.replace("\n", " ").split(" ")
        if any(token in text for token in self.special):
            return [text]
        if "  " in text or text.endswith(" "):
            return regex.split(" (?=[^ ])", text)
        return text.split(" ")

    def remember(self, compute: Callable[[list[int | str]], Any]) -> Callable[[str], Iterator[Any]]:
        """A function that gives what `compute` makes of the pieces of each chunk of a text."""
        first = Memo(lambda chunk: compute(self.pieces(chunk)))
        later = first if self.drops_space else Memo(lambda chunk: compute(self.pieces(" " + chunk)))

        def results(text: str) -> Iterator[Any]:
            chunks = iter(self.chunks(text))
            return chain((first[next(chunks)],), map(later.__getitem__, chunks))

        return results

    def pieces(self, chunk: str) -> list[int | str]:
        """The words of a chunk, a printable character for each byte, and the ids of the
        special strings in it."""
        found: list[int | str] = []
        for part in self.special_pattern.split(chunk) if "<" in chunk else [chunk]:
            if part in self.special:
                found.append(self.special[part])
            elif part:
                found += self.words(part)
        return found

    def words(self, text: str) -> list[str]:
        if text.isascii() and text.isprintable():
            return [word.replace(" ", self.characters[32]) for word in self.pattern.findall(self.plain(text))]
        if self.library.normalizer:
            text = self.library.normalizer.normalize_str(text)
        if text and max(text) < LATIN_END:
            return [word.encode().decode("latin-1").translate(self.characters) for word in self.pattern.findall(text)]
        return [word for word, _ in self.library.pre_tokenizer.pre_tokenize_str(text)]


@lru_cache(maxsize=1)
def load_vocabulary(path: str) -> Vocabulary:
    return Vocabulary(path)


@lru_cache(maxsize=1)
def library_ids(path: str) -> Callable[[str], bytes]:
    """A function that encodes a text with the tokenizers library, without special tokens
    around it, into consecutive little-endian 32-bit integers."""
    vocabulary = load_vocabulary(path)
    tokenize = vocabulary.library.model.tokenize

    def encode_word(word: int | str) -> bytes:
        return array("I", [word] if isinstance(word, int) else [token.id for token in tokenize(word)]).tobytes()

    words = Memo(encode_word)
    chunks = vocabulary.remember(lambda pieces: b"".join(map(words.__getitem__, pieces)))
    return lambda text: b"".join(chunks(text))


MEMORIES += [load_vocabulary.cache_clear, library_ids.cache_clear]
