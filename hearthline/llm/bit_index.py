"""A hierarchical index over 64-bit fingerprints in Gray order, in numpy.

Sorted by Gray rank, neighbours in the order share most of their bits. Every
run of eight entries becomes a node that stores the bits its members share;
runs of nodes form the next level, and a node keeps only the shared bits that
its parent does not state already. A search goes down from the top, adds up the
differences on the stated bits, and leaves out whole groups once the sum is too
large.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

RUN = 8
ALL_BITS = np.uint64(0xFFFFFFFFFFFFFFFF)
PAIRS_AT_ONCE = 1 << 21


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """The place of each code in the reflected Gray sequence."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


@dataclass(frozen=True)
class Level:
    """Nodes of one level: where their children start, and the bits they state."""

    start: np.ndarray
    mask: np.ndarray
    bits: np.ndarray


def build(codes: np.ndarray, group: np.ndarray) -> list[Level]:
    """Levels from the top down to the entries, for codes sorted by (group, Gray rank).

    A top node covers exactly one group, so a search never leaves its group.
    """
    count = len(codes)
    start, every, some, of = np.arange(count + 1), codes, codes, group
    raw = [(start, every, some)]
    while len(of) > 1 and (of[1:] == of[:-1]).any():
        first = np.r_[True, of[1:] != of[:-1]]
        place = np.arange(len(of)) - np.maximum.accumulate(np.where(first, np.arange(len(of)), 0))
        heads = np.flatnonzero(place % RUN == 0)
        every, some, of = np.bitwise_and.reduceat(every, heads), np.bitwise_or.reduceat(some, heads), of[heads]
        raw.append((np.r_[heads, len(place)], every, some))
    levels, above = [], np.zeros(len(of), np.uint64)
    for start, every, some in reversed(raw):
        shared = ~(every ^ some)
        levels.append(Level(start, shared & ~above, every))
        if len(levels) < len(raw):
            above = np.repeat(shared, np.diff(start))
    return levels


def near_pairs(codes: np.ndarray, group: np.ndarray, most: int):
    """Yield arrays (i, j), i < j, of entries of one group that differ in at most ``most`` bits."""
    levels = build(codes, group)
    top = np.repeat(np.arange(len(levels[0].start) - 1), _covered(levels))
    sizes = np.bincount(top)[top]
    ends = np.searchsorted(np.cumsum(sizes), np.arange(PAIRS_AT_ONCE, sizes.sum() + PAIRS_AT_ONCE, PAIRS_AT_ONCE), "right")
    begin = 0
    for end in np.maximum.accumulate(np.maximum(ends, 1)):
        end = min(max(end, begin + 1), len(codes))
        if begin >= len(codes):
            break
        query, node = np.arange(begin, end), top[begin:end]
        far = np.zeros(len(query), np.uint8)
        for depth, level in enumerate(levels):
            far = far + np.bitwise_count((codes[query] ^ level.bits[node]) & level.mask[node])
            near = far <= most
            query, node, far = query[near], node[near], far[near]
            if depth + 1 < len(levels):
                width = level.start[node + 1] - level.start[node]
                first = np.cumsum(width) - width
                node = np.repeat(level.start[node] - first, width) + np.arange(width.sum())
                query, far = np.repeat(query, width), np.repeat(far, width)
        later = node > query
        yield query[later], node[later]
        begin = end


def _covered(levels: list[Level]) -> np.ndarray:
    """How many entries each top node covers."""
    edges = levels[0].start
    for level in levels[1:-1]:
        edges = level.start[edges]
    return np.diff(edges) if len(levels) > 1 else np.ones(len(edges) - 1, np.int64)


def link(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Join the components of each pair in ``labels``, where a label is the smallest entry of its component."""
    while True:
        left, right = labels[left], labels[right]
        apart = left != right
        if not apart.any():
            return
        left, right = left[apart], right[apart]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while (labels[labels] != labels).any():
            labels[:] = labels[labels]
