"""Areas that outlines cover, alone or together.

An outline is an array of edges (x0, y0, x1, y1, part, ring). Ring 0 of a part is its outer ring, the others
are holes. Between the heights at which edges start, end or cross, the width of the covered ground changes
evenly, so its width at half height gives the exact area of each strip.
"""

from __future__ import annotations

import numpy as np

#: Numbers in one block of a calculation, so that outlines of many thousand edges need little memory.
BLOCK = 1 << 20
#: Pairs of single rings with at most this many edges together are measured side by side.
FEW_EDGES = 48


def crossing_heights(edges: np.ndarray) -> np.ndarray:
    """The heights at which edges cross each other."""
    x0, y0, x1, y1 = edges[:, :4].T
    dx, dy = x1 - x0, y1 - y0
    found = []
    rows = max(1, BLOCK // len(edges))
    for start in range(0, len(edges), rows):
        one = slice(start, start + rows)
        turn = dx[one, None] * dy - dy[one, None] * dx
        across, down = x0 - x0[one, None], y0 - y0[one, None]
        with np.errstate(divide="ignore", invalid="ignore"):
            along = (across * dy - down * dx) / turn
            other = (across * dy[one, None] - down * dx[one, None]) / turn
        crossing = (turn != 0) & (along > 0) & (along < 1) & (other > 0) & (other < 1)
        rising = np.nonzero(crossing)[0] + start
        found.append(y0[rising] + along[crossing] * dy[rising])
    return np.concatenate(found)


def common_area(outlines: list[np.ndarray], low: float = -np.inf, high: float = np.inf) -> float:
    """The area of the ground between two heights that every one of the outlines covers. Ground covered by
    two parts of an outline counts once."""
    if not all(map(len, outlines)):
        return 0.0
    edges = np.concatenate(outlines)
    edges[:, [0, 2]] -= edges[0, 0]
    shift = edges[0, 1]
    edges[:, [1, 3]] -= shift
    owner = np.repeat(np.arange(len(outlines)), [len(outline) for outline in outlines])
    heights = np.concatenate([edges[:, 1], edges[:, 3], crossing_heights(edges), [low - shift, high - shift]])
    heights = np.unique(np.clip(heights[np.isfinite(heights)], low - shift, high - shift))
    _, ring = np.unique(np.column_stack([owner, edges[:, 4:]]), axis=0, return_inverse=True)
    ring = ring.ravel()
    firsts = np.unique(ring, return_index=True)[1]
    rings = [(int(owner[i]), int(edges[i, 4]), edges[i, 5] > 0) for i in firsts]

    x0, y0, x1, y1 = edges[:, :4].T
    area = 0.0
    rows = max(1, BLOCK // len(edges))
    for start in range(0, len(heights) - 1, rows):
        ends = heights[start : start + rows + 1]
        middle = ((ends[1:] + ends[:-1]) / 2)[:, None]
        with np.errstate(divide="ignore", invalid="ignore"):
            x = np.where((y0 > middle) != (y1 > middle), x0 + (middle - y0) / (y1 - y0) * (x1 - x0), np.inf)
        order = np.argsort(x, axis=1)
        x = np.take_along_axis(x, order, axis=1)
        met = ring[order]
        covered = {}
        # Outer rings come before the holes of their part.
        for number, (outline, part, hole) in enumerate(rings):
            inside = np.logical_xor.accumulate(met == number, axis=1)
            if hole:
                covered[outline, part] = covered.get((outline, part), np.zeros_like(inside)) & ~inside
            else:
                covered[outline, part] = inside
        every = np.ones(x.shape, bool)
        for outline in range(len(outlines)):
            parts = [inside for (owned_by, _), inside in covered.items() if owned_by == outline]
            every &= np.logical_or.reduce(parts)
        finite = np.isfinite(x[:, 1:])
        widths = np.subtract(x[:, 1:], x[:, :-1], out=np.zeros_like(x[:, 1:]), where=finite)
        area += float((widths * (every[:, :-1] & finite)).sum(axis=1) @ np.diff(ends))
    return area


def common_areas(pairs: list[tuple[np.ndarray, np.ndarray]], low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """``common_area`` of each pair of outlines, between its own two heights."""
    areas = np.zeros(len(pairs))
    alike: dict[int, list[int]] = {}
    for i, (one, other) in enumerate(pairs):
        edges = len(one) + len(other)
        if edges > FEW_EDGES or one[:, 4:].any() or other[:, 4:].any():
            areas[i] = common_area([one, other], low[i], high[i])
        elif len(one) and len(other):
            alike.setdefault(-(-edges // 4) * 4, []).append(i)
    for edges, members in alike.items():
        size = max(1, BLOCK // (4 * edges * edges))
        for start in range(0, len(members), size):
            part = members[start : start + size]
            areas[part] = ring_pair_areas([pairs[i] for i in part], edges, low[part], high[part])
    return areas


def ring_pair_areas(pairs: list[tuple[np.ndarray, np.ndarray]], edges: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """The common areas of pairs of single rings, each pair with at most so many edges."""
    # Unused places hold edges without height, which no strip meets.
    table, first = np.zeros((len(pairs), edges, 4)), np.zeros((len(pairs), edges), bool)
    for i, (one, other) in enumerate(pairs):
        both = len(one) + len(other)
        table[i, : len(one)], table[i, len(one) : both], table[i, both:] = one[:, :4], other[:, :4], one[0, [0, 1, 0, 1]]
        first[i, : len(one)] = True
    table[:, :, [0, 2]] -= table[:, :1, :1].copy()
    table[:, :, [1, 3]] -= low[:, None, None]
    x0, y0, x1, y1 = np.moveaxis(table, 2, 0)
    dx, dy = x1 - x0, y1 - y0
    i, j = np.triu_indices(edges, 1)
    with np.errstate(divide="ignore", invalid="ignore"):
        turn = dx[:, i] * dy[:, j] - dy[:, i] * dx[:, j]
        across, down = x0[:, j] - x0[:, i], y0[:, j] - y0[:, i]
        along, other = (across * dy[:, j] - down * dx[:, j]) / turn, (across * dy[:, i] - down * dx[:, i]) / turn
        crossing = (turn != 0) & (along > 0) & (along < 1) & (other > 0) & (other < 1)
        crossings = np.sort(np.where(crossing, y0[:, i] + along * dy[:, i], np.inf), axis=1)[:, : crossing.sum(1).max()]
    top = (high - low)[:, None]
    heights = np.sort(np.clip(np.concatenate([y0, y1, crossings, np.zeros_like(top), top], axis=1), 0, top), axis=1)
    middle = ((heights[:, 1:] + heights[:, :-1]) / 2)[:, :, None]
    x0, y0, y1, dx, dy, first = (values[:, None] for values in (x0, y0, y1, dx, dy, first))
    with np.errstate(divide="ignore", invalid="ignore"):
        x = np.where((y0 > middle) != (y1 > middle), x0 + (middle - y0) / dy * dx, np.inf)
    order = np.argsort(x, axis=2)
    x = np.take_along_axis(x, order, axis=2)
    owned = np.take_along_axis(np.broadcast_to(first, x.shape), order, axis=2)
    covered = np.logical_xor.accumulate(owned, axis=2) & np.logical_xor.accumulate(~owned, axis=2)
    counted = covered[:, :, :-1] & np.isfinite(x[:, :, 1:])
    widths = np.subtract(x[:, :, 1:], x[:, :, :-1], out=np.zeros(counted.shape), where=counted)
    # Added one after the other, so that an outline's area doesn't depend on the pairs beside it.
    return np.cumsum(widths.sum(2) * np.diff(heights, axis=1), axis=1)[:, -1]
