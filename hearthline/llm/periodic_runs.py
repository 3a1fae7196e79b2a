"""Runs: stretches of a text in which the same words repeat over and over.

Each text goes word by word into a suffix automaton. The suffixes of what has
been read are a path in the automaton's tree, and a link-cut tree keeps such
paths in segments whose suffixes last occurred at the same place. Appending a
word recolours the path: every segment it meets names an earlier place, and how
far the text before both places agrees. Where that is at least the distance
between them, the text repeats with that distance as its period.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hearthline.llm.storage import text_bytes

LEAST_WORDS = 24
LEAST_PERIODS = 3
Run = tuple[int, int, int]


class LastOccurrences:
    """A suffix automaton whose suffix tree is a link-cut tree coloured by last occurrence.

    State 0 stands for none and state 1 for the empty text. The preferred paths
    of the link-cut tree are the segments of one colour, each held in a splay
    tree ordered by depth; ``last`` is right at the root of each splay tree.
    """

    def __init__(self) -> None:
        self.next: list[dict[int, int]] = [{}, {}]
        self.link, self.length, self.last = [0, 0], [0, 0], [0, 0]
        self.up, self.left, self.right = [0, 0], [0, 0], [0, 0]
        self.whole, self.size = 1, 0

    def _state(self, length: int, steps: dict[int, int], link: int, last: int) -> int:
        self.next.append(steps)
        self.length.append(length)
        self.link.append(link)
        self.last.append(last)
        self.up.append(link)
        self.left.append(0)
        self.right.append(0)
        return len(self.next) - 1

    def _rotate(self, node: int) -> None:
        up, left, right = self.up, self.left, self.right
        parent = up[node]
        above = up[parent]
        if left[above] == parent:
            left[above] = node
        elif right[above] == parent:
            right[above] = node
        if left[parent] == node:
            inner = left[parent] = right[node]
            right[node] = parent
        else:
            inner = right[parent] = left[node]
            left[node] = parent
        if inner:
            up[inner] = parent
        up[parent], up[node] = node, above
        self.last[node] = self.last[parent]

    def _splay(self, node: int) -> None:
        """Bring a node to the root of its splay tree."""
        up, left, right = self.up, self.left, self.right
        while (parent := up[node]) and (left[parent] == node or right[parent] == node):
            above = up[parent]
            if above and (left[above] == parent or right[above] == parent):
                self._rotate(parent if (left[above] == parent) == (left[parent] == node) else node)
            self._rotate(node)

    def _split(self, state: int, length: int) -> int:
        """A new state for the shorter suffixes of ``state``, up to ``length``, just above it in the tree."""
        self._splay(state)
        clone = self._state(length, dict(self.next[state]), self.link[state], self.last[state])
        self.link[state] = clone
        above = self.left[state]
        self.up[clone], self.left[clone], self.left[state] = state, above, clone
        if above:
            self.up[above] = clone
        return clone

    def append(self, word: int) -> list[tuple[int, int]]:
        """Read a word; returns (distance, agreeing) for the places where suffixes of the text last ended.

        ``distance`` is how many words ago that was, and the ``agreeing`` last
        words of the text are the same there, but not one more.
        """
        steps, link, length = self.next, self.link, self.length
        self.size += 1
        new, state = self._state(self.size, {}, 0, self.size), self.whole
        while state and word not in steps[state]:
            steps[state][word] = new
            state = link[state]
        if not state:
            base = 1
        else:
            base = steps[state][word]
            if length[base] != length[state] + 1:
                old, base = base, self._split(base, length[state] + 1)
                while state and steps[state].get(word) == old:
                    steps[state][word] = base
                    state = link[state]
        link[new] = self.up[new] = base
        self.whole = new
        return self._recolour(new)

    def _recolour(self, new: int) -> list[tuple[int, int]]:
        """Make the path from the root to ``new`` one segment, coloured by the current place."""
        up, right, last = self.up, self.right, self.last
        below, node, met = new, up[new], []
        while node:
            self._splay(node)
            met.append((self.size - last[node], self.length[node]))
            if right[node]:
                last[right[node]] = last[node]
            right[node] = below
            below, node = node, up[node]
        last[below] = self.size
        self._splay(new)
        return met


def stretch_runs(words: list[int], least: int = LEAST_WORDS, periods: int = LEAST_PERIODS) -> dict[tuple[int, int], int]:
    """The end (exclusive) of each run by its start and period."""
    index, ends = LastOccurrences(), {}
    for end, word in enumerate(words, 1):
        for distance, agreeing in index.append(word):
            if agreeing >= (periods - 1) * distance and agreeing + distance >= least:
                ends[end - distance - agreeing, distance] = end
    return ends


def repeated_stretches(words: np.ndarray, least: int, periods: int) -> list[tuple[int, int]]:
    """(start, end) of the stretches that may hold runs; every run lies whole in one of them.

    A run agrees with itself one period on for ``least - least / periods`` words
    or more, so each of its words lies in a window of that size that occurs twice.
    """
    size = -(-least * (periods - 1) // periods)
    if len(words) < least:
        return []
    value, width = words.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15), 1
    while width < size:
        step = min(width, size - width)
        value = value[:-step] * np.uint64(0xC2B2AE3D27D4EB4F) + (value[step:] ^ (value[step:] >> np.uint64(29))) * np.uint64(2 * step + 1)
        width += step
    order = np.argsort(value, kind="stable")
    same = value[order[1:]] == value[order[:-1]]
    marks = np.zeros(len(words) + 1, np.int64)
    for windows in (order[1:][same], order[:-1][same]):
        np.add.at(marks, windows, 1)
        np.add.at(marks, windows + size, -1)
    edges = np.flatnonzero(np.diff(np.r_[0, np.cumsum(marks[:-1]) > 0, 0].astype(np.int8)))
    return [(a, b) for a, b in edges.reshape(-1, 2).tolist() if b - a >= least]


def text_runs(words: list[bytes], least: int = LEAST_WORDS, periods: int = LEAST_PERIODS) -> list[Run]:
    """(start, length, period) of every run of a text's words, by start and then period."""
    if len(words) < least:
        return []
    numbers = {word: i for i, word in enumerate(set(words))}
    ids = np.array([numbers[word] for word in words])
    return sorted((start + at, end - start, period)
                  for at, stop in repeated_stretches(ids, least, periods)
                  for (start, period), end in stretch_runs(ids[at:stop].tolist(), least, periods).items())


def collapse(words: list[bytes], runs: list[Run]) -> bytes:
    """The text with one period left of each run, its words joined by one space."""
    if runs:
        marks = [0] * (len(words) + 1)
        for start, length, period in runs:
            marks[start + period] += 1
            marks[start + length] -= 1
        words = [word for word, covered in zip(words, accumulate(marks), strict=False) if not covered]
    return b" ".join(words)


def periodic_runs(docs: DataFrame, least: int = LEAST_WORDS, periods: int = LEAST_PERIODS) -> DataFrame:
    """Runs of repeated words in each whole text: (doc_id, runs, collapsed).

    Words are separated by ASCII white space. A run is a longest stretch of at
    least ``least`` words whose smallest period fits in it ``periods`` times or
    more (two at least); ``runs`` lists (start, length, period) in words, by start and then period.
    ``collapsed`` is the text without the repetitions: a word goes when a run
    contains it after that run's first period. Null and blank texts have no
    runs and an empty ``collapsed``. Every input row gives one result row, and
    other columns of ``docs`` are not read.
    """
    fields = [pa.field(name, pa.int64()) for name in ("start", "length", "period")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text.split() for text in batch.column(1).to_pylist()]
            found = [text_runs(words, least, periods) for words in texts]
            flat = np.array([run for runs in found for run in runs], np.int64).reshape(-1, 3).T
            offsets = pa.array([0, *accumulate(map(len, found))], pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(map(pa.array, flat), fields=fields)),
                 pa.array(map(collapse, texts, found), pa.binary()).cast(pa.string())], ["doc_id", "runs", "collapsed"])

    return docs.select("doc_id", text_bytes()).mapInArrow(
        run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, "
             "runs array<struct<start:long,length:long,period:long>>, collapsed string")
