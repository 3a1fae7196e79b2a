"""Byte-level BPE: texts to token ids and back.

A text is split by a pattern, and each piece is merged on its own: the adjacent
pair of lowest rank first, the leftmost of equals. Pieces of similar length are
the rows of one padded matrix, so one round merges one pair in every row, and
rows without a pair left drop out.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from hearthline.llm.storage import text_bytes

# Contractions, letters, digits and other characters, each with one space before, and white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
NO_RANK = np.iinfo(np.int32).max
WIDEST_ROW = 512
MATRIX_CELLS = 1 << 21
CACHED_PIECES = 1 << 18
STEP_CHARACTERS = 1 << 20
STEP_ROWS = 500


def read_ranks(file_text: str) -> dict[bytes, int]:
    """Token bytes and ids of a rank file: a line holds a token in base64 and its rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(str.split, filter(str.strip, file_text.splitlines()))}


class PairRanks:
    """The token that two adjacent tokens merge into, in an open-addressing hash table."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        rows = [(ranks[token[:cut]], ranks[token[cut:]], rank) for token, rank in ranks.items()
                for cut in range(1, len(token)) if token[:cut] in ranks and token[cut:] in ranks]
        left, right, rank = np.array(rows, np.int64).reshape(-1, 3).T
        keys = left << 32 | right
        self.bits = max(4, (8 * len(keys)).bit_length())
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.ranks = np.full(1 << self.bits, NO_RANK, np.int32)
        self.probes = 0
        while len(keys):
            slot = self._slot(keys, self.probes)
            free = self.keys[slot] < 0
            self.keys[slot[free]] = keys[free]  # of keys that share a free slot one gets it
            placed = self.keys[slot] == keys
            self.ranks[slot[placed]] = rank[placed]
            keys, rank = keys[~placed], rank[~placed]
            self.probes += 1

    def _slot(self, keys: np.ndarray, probe: int) -> np.ndarray:
        mixed = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return ((mixed >> np.uint64(64 - self.bits)).astype(np.int64) + probe) & ((1 << self.bits) - 1)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair, NO_RANK where it doesn't merge; negative tokens merge with none."""
        found = np.full(left.shape, NO_RANK, np.int32)
        where = np.flatnonzero((left >= 0) & (right >= 0))
        keys = left.ravel()[where].astype(np.int64) << 32 | right.ravel()[where]
        for probe in range(self.probes):
            slot = self._slot(keys, probe)
            held = self.keys[slot]
            hit = held == keys
            found.ravel()[where[hit]] = self.ranks[slot[hit]]
            going = ~hit & (held >= 0)  # an empty slot ends the search
            where, keys = where[going], keys[going]
        return found


class Encoder:
    """Encodes with one rank file; encoded pieces are kept while there is room."""

    def __init__(self, file_text: str, pattern: str = SPLIT_PATTERN) -> None:
        self.ranks = read_ranks(file_text)
        self.byte_ids = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)
        self.pairs = PairRanks(self.ranks)
        self.split = regex.compile(pattern)
        self.known: dict[str, bytes] = {}

    def merge_rows(self, pieces: list[bytes]) -> list[bytes]:
        """Ids of pieces of similar length, merged together round by round."""
        width = max(map(len, pieces))
        sizes = np.array([len(p) for p in pieces])
        inside = np.arange(width) < sizes[:, None]
        token = np.full((len(pieces), width), -1, np.int32)
        token[inside] = self.byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        rank = np.full((len(pieces), width), NO_RANK, np.int32)  # of each token with the one after it
        rank[:, :-1] = self.pairs.find(token[:, :-1], token[:, 1:])
        row, out = np.arange(len(pieces)), [b""] * len(pieces)
        while len(row):
            at = rank.argmin(1)
            each = np.arange(len(row))
            merged = rank[each, at]
            ended = merged == NO_RANK
            for i, ids in zip(row[ended].tolist(), token[ended].astype("<i4"), strict=True):
                out[i] = ids[:sizes[i]].tobytes()
            going = ~ended
            row, at, merged, token, rank = row[going], at[going], merged[going], token[going], rank[going]
            if not len(row):
                break
            sizes[row] -= 1
            width = int(sizes[row].max()) + 1  # the last column stays empty
            each, column = np.arange(len(row)), np.arange(width)
            token[each, at] = merged
            source = np.minimum(column + (column > at[:, None]), token.shape[1] - 1)
            token, rank = np.take_along_axis(token, source, 1), np.take_along_axis(rank, source, 1)
            past = column >= sizes[row][:, None]
            token[past], rank[past] = -1, NO_RANK
            rank[each, at] = self.pairs.find(merged, token[each, np.minimum(at + 1, width - 1)])
            later = at > 0
            each, at = each[later], at[later]
            rank[each, at - 1] = self.pairs.find(token[each, at - 1], merged[later])
        return out

    def merge_long(self, piece: bytes) -> bytes:
        """Ids of one long piece, by a heap of its pairs."""
        token: list[int | None] = self.byte_ids[np.frombuffer(piece, np.uint8)].tolist()
        spelt, ranks = [bytes([b]) for b in piece], self.ranks
        before, after = list(range(-1, len(piece) - 1)), list(range(1, len(piece) + 1))
        heap = [(ranks[piece[i:i + 2]], i, 1, 1) for i in range(len(piece) - 1) if piece[i:i + 2] in ranks]
        heapq.heapify(heap)

        def offer(left: int, right: int) -> None:
            if left >= 0 and right < len(piece) and (rank := ranks.get(spelt[left] + spelt[right])) is not None:
                heapq.heappush(heap, (rank, left, len(spelt[left]), len(spelt[right])))

        while heap:
            rank, left, size, next_size = heapq.heappop(heap)
            right = after[left]
            if token[left] is None or right == len(piece) or (len(spelt[left]), len(spelt[right])) != (size, next_size):
                continue  # one of the two has been merged since
            token[left], token[right] = rank, None
            spelt[left] += spelt[right]
            after[left] = after[right]
            if after[left] < len(piece):
                before[after[left]] = left
            offer(before[left], left)
            offer(left, after[left])
        return np.array([t for t in token if t is not None], "<i4").tobytes()

    def learn(self, pieces: set[str]) -> None:
        """Encode the pieces that are not known yet."""
        if len(self.known) > CACHED_PIECES:
            self.known.clear()
        by_width: dict[int, list[tuple[str, bytes]]] = {}
        for piece in pieces.difference(self.known):
            raw = piece.encode()
            if (rank := self.ranks.get(raw)) is not None:
                self.known[piece] = rank.to_bytes(4, "little")
            elif len(raw) > WIDEST_ROW:
                self.known[piece] = self.merge_long(raw)
            else:
                by_width.setdefault(len(raw).bit_length(), []).append((piece, raw))
        for bits, bucket in by_width.items():
            rows = max(1, MATRIX_CELLS >> bits)
            for start in range(0, len(bucket), rows):
                names, raws = zip(*bucket[start:start + rows], strict=True)
                self.known.update(zip(names, self.merge_rows(list(raws)), strict=True))

    def _joined(self, pieces: list[str]) -> bytes:
        return b"".join(map(self.known.__getitem__, pieces))

    def _encode_long(self, text: str) -> bytes:
        found, ids = (match.group() for match in self.split.finditer(text)), []
        while pieces := list(islice(found, STEP_CHARACTERS)):
            self.learn(set(pieces))
            ids.append(self._joined(pieces))
        return b"".join(ids)

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """Token ids of each text as little-endian 32-bit integers."""
        at = 0
        while at < len(texts):
            if len(texts[at]) > STEP_CHARACTERS:
                yield self._encode_long(texts[at])
                at += 1
                continue
            group, size = [], 0
            while at < len(texts) and size + len(texts[at]) <= STEP_CHARACTERS:
                group.append(self.split.findall(texts[at]))
                size, at = size + len(texts[at]), at + 1
            self.learn(set().union(*group))
            yield from map(self._joined, group)


@lru_cache(maxsize=1)
def encoder(file_text: str, pattern: str) -> Encoder:
    """The encoder of this worker, kept from task to task."""
    return Encoder(file_text, pattern)


@lru_cache(maxsize=1)
def token_spellings(file_text: str) -> dict[int, bytes]:
    """The bytes of each token id."""
    return {rank: token for token, rank in read_ranks(file_text).items()}


def decode(ids: bytes, spellings: dict[int, bytes]) -> bytes:
    """The bytes that little-endian 32-bit token ids spell."""
    return b"".join(map(spellings.__getitem__, np.frombuffer(ids, "<i4").tolist()))


def small_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of few, so that a worker holds few texts in several forms at once."""
    return (batch.slice(start, STEP_ROWS) for batch in batches for start in range(0, batch.num_rows, STEP_ROWS))


def encode_texts(docs: DataFrame, ranks: str, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """(doc_id, ids): the token ids of each whole text, as little-endian 32-bit integers in one binary value.

    ``ranks`` is the content of a rank file that holds all single bytes.
    Special tokens are ordinary text. Null and empty texts have no ids, and
    every input row gives one result row; other columns of ``docs`` are not read.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(ranks, pattern)
        for batch in small_batches(batches):
            texts = [text.decode("utf-8", "replace") for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(own.encode(texts), pa.binary())], ["doc_id", "ids"])

    return docs.select("doc_id", text_bytes()).mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids binary")


def decode_ids(encoded: DataFrame, ranks: str) -> DataFrame:
    """(doc_id, ids, decoded): the bytes that each row's ``ids`` spell; null ids spell null."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spellings = token_spellings(ranks)
        for batch in small_batches(batches):
            spelt = [None if ids is None else decode(ids, spellings) for ids in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(spelt, pa.binary())], ["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(
        run, f"doc_id {encoded.schema['doc_id'].dataType.simpleString()}, ids binary, decoded binary")
