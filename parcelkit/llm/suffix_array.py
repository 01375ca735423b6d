"""Suffix arrays by two-stage sorting, for finding repeated strings in UTF-8 text."""

from __future__ import annotations

import numpy as np

#: Ends every string; no UTF-8 text holds this byte.
SEPARATOR = 0xFF


def eight_bytes(text: np.ndarray, depth: int) -> np.ndarray:
    """The eight bytes from every place on as one number, places up to `depth` past the end included.
    Numbers compare as their bytes do."""
    padded = np.concatenate([text, np.full(depth + 16, SEPARATOR, np.uint8)])
    words = np.zeros(len(padded) - 7, np.uint64)
    for place in range(8):
        words = (words << np.uint64(8)) | padded[place : len(padded) - 7 + place]
    return words


def sort_directly(words: np.ndarray, suffixes: np.ndarray, depth: int) -> np.ndarray:
    """Sort suffixes by their first `depth` bytes, eight at a time; only ties are looked at again."""
    order = suffixes[np.argsort(words[suffixes], kind="stable")]
    tied = np.arange(len(order))
    group = np.cumsum(np.concatenate([[0], words[order][1:] != words[order][:-1]])) if len(order) else tied
    for skip in range(8, depth, 8):
        size = np.bincount(group)
        keep = size[group] > 1
        tied, group = tied[keep], group[keep]
        if not len(tied):
            break
        keys = words[order[tied] + skip]
        by = np.lexsort((keys, group))
        order[tied] = order[tied[by]]
        keys, group = keys[by], group[by]
        group = np.cumsum(np.concatenate([[0], (keys[1:] != keys[:-1]) | (group[1:] != group[:-1])]))
    return order


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """All suffixes of `text` in the order of their first `depth` bytes.

    Only suffixes smaller than their successors are sorted directly. Every other suffix is its first
    byte followed by a smaller suffix, so a scan over the buckets of first bytes, in ascending order,
    meets its successor first and puts it next in its own bucket.
    """
    size = len(text)
    words = eight_bytes(text, depth)
    # Equal neighbours are as small or large as the next pair that differs.
    padded = np.concatenate([text, [np.uint8(SEPARATOR)]])
    different = np.flatnonzero(padded[:-1] != padded[1:])
    at = np.searchsorted(different, np.arange(size))
    decided = different[np.minimum(at, len(different) - 1)]
    smaller = (padded[decided] < padded[decided + 1]) | (at >= len(different))
    direct = sort_directly(words, np.flatnonzero(smaller), depth)
    direct_ends = np.searchsorted(text[direct], np.arange(257))
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    if size and not smaller[-1]:
        waiting[text[-1]].append(np.array([size - 1]))
    sorted_suffixes = []

    def induce(suffixes: np.ndarray) -> None:
        before = suffixes[suffixes > 0] - 1
        before = before[~smaller[before]]
        firsts = text[before]
        by = np.argsort(firsts, kind="stable")
        ends = np.searchsorted(firsts[by], np.arange(257))
        for first in np.unique(firsts).tolist():
            waiting[first].append(before[by[ends[first] : ends[first + 1]]])

    for first in range(256):
        while waiting[first]:
            found = np.concatenate(waiting[first])
            waiting[first] = []
            sorted_suffixes.append(found)
            induce(found)
        own = direct[direct_ends[first] : direct_ends[first + 1]]
        if len(own):
            sorted_suffixes.append(own)
            induce(own)
    return np.concatenate(sorted_suffixes) if sorted_suffixes else np.empty(0, np.int64)


def common_prefixes(text: np.ndarray, suffixes: np.ndarray, limit: int) -> np.ndarray:
    """How many bytes, up to `limit`, each suffix shares with the one before it in the order."""
    words = eight_bytes(text, limit)
    shared = np.zeros(len(suffixes), np.int64)
    same = np.arange(1, len(suffixes))
    for depth in range(0, limit, 8):
        difference = words[suffixes[same] + depth] ^ words[suffixes[same - 1] + depth]
        ended = difference != 0
        leading = sum((difference[ended] < np.uint64(1 << 64 - 8 * size)).astype(np.int64) for size in range(1, 8))
        shared[same[ended]] = depth + leading
        same = same[~ended]
    shared[same] = limit
    return np.minimum(shared, limit)


def repeated_windows(strings: list[bytes], order: np.ndarray, length: int) -> list[np.ndarray]:
    """For each string, the places where a window of `length` bytes starts that also stands earlier:
    in a string of lower `order`, or before in the same string."""
    text = np.frombuffer(b"".join(s + bytes([SEPARATOR]) for s in strings), np.uint8)
    sizes = np.array([len(s) + 1 for s in strings])
    starts = np.cumsum(sizes) - sizes
    suffixes = suffix_array(text, length)
    shared = common_prefixes(text, suffixes, length)
    owner = np.repeat(np.arange(len(strings)), sizes)
    place = np.arange(len(text)) - starts[owner]
    group = np.cumsum(shared < length) - 1
    whole = (place + length < sizes[owner])[suffixes]
    suffixes, group = suffixes[whole], group[whole]
    if not len(suffixes):
        return [suffixes for _ in strings]
    age = (order[owner] << 32 | place)[suffixes]
    firsts = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
    oldest = np.repeat(np.minimum.reduceat(age, firsts), np.diff(np.append(firsts, len(group))))
    repeated = np.sort(suffixes[age != oldest])
    return [part - start for part, start in zip(np.split(repeated, np.searchsorted(repeated, starts[1:])), starts)]
