"""Range coder for blocks of token ids, driven by predictions from the ids before.

Every block starts from the same fresh model and is coded by itself. Many blocks advance side by
side, one id each per step, so that numpy does the arithmetic; all of it is in integers, hence a
block decodes alike on any machine.

For each id the model offers two guesses: what last followed the same two ids (order 2) and what
last followed the same single id (order 1). Counts kept by the confidence of each guess are added
up to the odds of "first guess", "second guess" and "neither". An id that neither names is coded
by the frequencies of its high and low byte so far (order 0).
"""

from __future__ import annotations

import numpy as np

#: Size of the tables of guesses for order 1 and order 2.
GUESS_BITS = (11, 12)
#: Counts are halved when their sum would pass this, so recent ids weigh more.
COUNT_LIMIT = 1 << 13
#: Steps between two updates of the cumulative byte frequencies.
REFRESH = 32
WORD = np.uint64(32)
LOW_WORD = np.uint64(0xFFFFFFFF)


class Model:
    """What each block's coder has learned so far. Tables are flat, one stretch per block."""

    def __init__(self, blocks: int):
        #: The guessed id and, in the lowest two bits, how sure it is.
        self.guesses = [np.zeros(blocks << bits, np.int32) for bits in GUESS_BITS]
        #: Counts of the three outcomes by order, confidence and whether the guesses agree.
        self.outcomes = np.ones((2, 3, blocks * 8), np.int32)
        self.bytes = np.ones((2, blocks * 256), np.int32)
        self.last = np.zeros((2, blocks), np.int64)
        self.rows = np.arange(blocks)
        self.steps = 0

    def refresh(self, active: int) -> None:
        """Recompute cumulative byte frequencies, each block's lifted above the one before it
        so that a single search finds places in all blocks."""
        counts = self.bytes.reshape(2, -1, 256)[:, :active]
        counts[counts.sum(2) > COUNT_LIMIT] >>= 1
        np.maximum(counts, 1, out=counts)
        self.total = counts.sum(2)
        self.frequency = counts.reshape(2, -1).copy()
        below = np.cumsum(counts, 2) - counts
        self.below = below.reshape(2, -1)
        self.lifted = (below + self.rows[:active, None] * (4 * COUNT_LIMIT)).reshape(2, -1)

    def look(self, active: int) -> None:
        if self.steps % REFRESH == 0:
            self.refresh(active)
        self.steps += 1
        rows, one, two = self.rows[:active], self.last[0, :active], self.last[1, :active]
        mixed = one * 0x9E35
        slots = (mixed >> 3, (mixed + two * 0x6A5D) >> 2)
        self.slots = [(rows << bits) + (slot & ((1 << bits) - 1)) for bits, slot in zip(GUESS_BITS, slots)]
        found = [guesses.take(slot) for guesses, slot in zip(self.guesses, self.slots)]
        self.offers, self.sure = [f >> 2 for f in found], [f & 3 for f in found]
        agree = (self.offers[0] == self.offers[1]) + rows * 8
        self.contexts = [agree + 2 * sure for sure in self.sure]
        self.counts = [self.outcomes[order].take(self.contexts[order], axis=1) for order in (0, 1)]
        first, second, neither = self.counts[0] + self.counts[1]
        #: Lower ends of the three outcomes' ranges, and the upper end of the last.
        self.bounds = np.stack([np.zeros_like(first), first, first + second, first + second + neither])

    def outcome_range(self, outcome: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = outcome * len(outcome) + self.rows[: len(outcome)]
        below = self.bounds.take(at)
        return below, self.bounds.take(at + len(outcome)) - below

    def learn(self, ids: np.ndarray, outcome: np.ndarray, new: np.ndarray) -> None:
        active = len(ids)
        counted = outcome * active + self.rows[:active]
        for order in (0, 1):
            counts = self.counts[order]
            counts.reshape(-1)[counted] += 24
            counts >>= counts.sum(0) > COUNT_LIMIT
            np.maximum(counts, 1, out=counts)
            self.outcomes[order][:, self.contexts[order]] = counts
            sure, offer = self.sure[order], self.offers[order]
            right = offer == ids
            kept = np.where(right | (sure > 1), offer, ids)
            self.guesses[order][self.slots[order]] = (kept << 2) | np.where(right, np.minimum(sure + 1, 3), sure >> 1)
        values = ids[new]
        self.bytes[0][new * 256 + (values >> 8)] += 16
        self.bytes[1][new * 256 + (values & 255)] += 16
        self.last[1, :active] = self.last[0, :active]
        self.last[0, :active] = ids


class Coder:
    """The interval of each block. The same steps narrow it when writing and when reading; once
    its upper 32 bits are settled, or would stay open for too long, they are passed on."""

    def __init__(self, blocks: int):
        self.low = np.zeros(blocks, np.uint64)
        self.width = np.full(blocks, 2**64 - 1, np.uint64)

    def narrow(self, rows: np.ndarray, unit: np.ndarray, below: np.ndarray, frequency: np.ndarray) -> None:
        low = self.low.take(rows) + unit * below.astype(np.uint64)
        width = unit * frequency.astype(np.uint64)
        if (small := width <= LOW_WORD).any():
            at, settled = rows[small], low[small]
            self.shift(at, settled)
            rest = settled & LOW_WORD
            width[small] = np.minimum(width[small], LOW_WORD + np.uint64(1) - rest) << WORD
            low[small] = rest << WORD
        self.low[rows], self.width[rows] = low, width

    def shift(self, rows: np.ndarray, settled: np.ndarray) -> None:
        raise NotImplementedError


class Writer(Coder):
    def __init__(self, blocks: int):
        super().__init__(blocks)
        self.written: list[tuple[np.ndarray, np.ndarray]] = []

    def shift(self, rows: np.ndarray, settled: np.ndarray) -> None:
        self.written.append((rows, (settled >> WORD).astype("<u4")))

    def put(self, rows: np.ndarray, below: np.ndarray, frequency: np.ndarray, total: np.ndarray) -> None:
        self.narrow(rows, self.width.take(rows) // total.astype(np.uint64), below, frequency)

    def finish(self) -> list[bytes]:
        every = np.arange(len(self.low))
        self.shift(every, self.low)
        self.shift(every, self.low << WORD)
        owners = np.concatenate([rows for rows, _ in self.written])
        words = np.concatenate([words for _, words in self.written])[np.argsort(owners, kind="stable")]
        ends = np.cumsum(np.bincount(owners, minlength=len(every)))
        return [part.tobytes() for part in np.split(words, ends[:-1])]


class Reader(Coder):
    def __init__(self, coded: list[bytes]):
        super().__init__(len(coded))
        sizes = np.array([len(part) // 4 for part in coded])
        self.words = np.frombuffer(b"".join(coded) + bytes(8), "<u4").astype(np.uint64)
        self.next = np.cumsum(sizes) - sizes + 2
        self.code = (self.words[self.next - 2] << WORD) | self.words[self.next - 1]

    def shift(self, rows: np.ndarray, settled: np.ndarray) -> None:
        self.code[rows] = (self.code[rows] << WORD) | self.words[np.minimum(self.next[rows], len(self.words) - 1)]
        self.next[rows] += 1

    def place(self, rows: np.ndarray, total: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        unit = self.width.take(rows) // total.astype(np.uint64)
        return unit, np.minimum(((self.code.take(rows) - self.low.take(rows)) // unit).astype(np.int64), total - 1)


def encode_blocks(blocks: list[np.ndarray]) -> list[bytes]:
    """Code blocks of ids below 65,536, longest first; every block has one id at least."""
    sizes = np.array([len(block) for block in blocks])
    ids = np.zeros((sizes[0], len(blocks)), np.int64)
    for i, block in enumerate(blocks):
        ids[: len(block), i] = block
    if ids.max(initial=0) > 0xFFFF:
        raise ValueError(f"token id {ids.max()} does not fit into two bytes")
    model, writer = Model(len(blocks)), Writer(len(blocks))
    for step, active in enumerate(np.searchsorted(-sizes, -np.arange(sizes[0]), "left")):
        now, rows = ids[step, :active], model.rows[:active]
        model.look(active)
        outcome = np.where(now == model.offers[1], 0, np.where(now == model.offers[0], 1, 2))
        writer.put(rows, *model.outcome_range(outcome), model.bounds[3])
        new = np.flatnonzero(outcome == 2)
        for part, value in enumerate((now[new] >> 8, now[new] & 255)):
            at = new * 256 + value
            writer.put(new, model.below[part].take(at), model.frequency[part].take(at), model.total[part].take(new))
        model.learn(now, outcome, new)
    return writer.finish()


def decode_blocks(coded: list[bytes], sizes: np.ndarray) -> list[np.ndarray]:
    """Inverse of `encode_blocks`; `sizes` are the numbers of ids, in the same order."""
    ids = np.zeros((sizes[0], len(coded)), np.int64)
    model, reader = Model(len(coded)), Reader(coded)
    for step, active in enumerate(np.searchsorted(-sizes, -np.arange(sizes[0]), "left")):
        rows = model.rows[:active]
        model.look(active)
        unit, place = reader.place(rows, model.bounds[3])
        outcome = (place >= model.bounds[1]).astype(np.int64) + (place >= model.bounds[2])
        reader.narrow(rows, unit, *model.outcome_range(outcome))
        now = np.where(outcome == 0, model.offers[1], model.offers[0])
        new = np.flatnonzero(outcome == 2)
        values = []
        for part in (0, 1):
            unit, place = reader.place(new, model.total[part].take(new))
            at = np.searchsorted(model.lifted[part], place + new * (4 * COUNT_LIMIT), "right") - 1
            reader.narrow(new, unit, model.below[part].take(at), model.frequency[part].take(at))
            values.append(at - new * 256)
        now[new] = (values[0] << 8) | values[1]
        ids[step, :active] = now
        model.learn(now, outcome, new)
    return [ids[:size, i] for i, size in enumerate(sizes)]
