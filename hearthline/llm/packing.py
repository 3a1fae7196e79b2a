"""Packing of tokenized documents into sequences of fixed length.

Documents are cut only where they are longer than a sequence. The pieces are
dealt into groups of bounded size, and each group is packed on its own: a
best-fit start, then a local search that moves and swaps pieces between
sequences with room, always towards the fuller one, until sequences fall empty.
"""

from __future__ import annotations

import os
import string
import zlib
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthline.llm.storage import text_bytes, written

CAPACITY = 4096
END_OF_TEXT = 1
GROUP_PIECES = 16_384
CACHED_WORDS = 1 << 20
TEXT_STEP = 1 << 20


class WordIds(dict):
    """Token ids of white-space separated words, as little-endian 32-bit bytes.

    The tokenizer drops white space, lowers case and splits letters from other
    characters before it looks for tokens, so a text's ids are those of its
    words in order. Each word is encoded once and kept while there is room.
    """

    def __init__(self, tokenizer: str) -> None:
        super().__init__()
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        definition = Tokenizer.from_str(tokenizer)
        self.encode = definition.encode_batch_fast
        vocabulary = definition.get_vocab(with_added_tokens=True)
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True

    def learn(self, words: set[bytes]) -> None:
        """Encode the words that are new."""
        if len(self) > CACHED_WORDS:
            self.clear()
        letters, others, joined = set(), set(), []
        for word in words.difference(self):
            text = word.decode("utf-8", "replace")
            stem = text.rstrip(string.punctuation)
            if stem.isalpha():
                letters.add(stem)
                if stem != text:
                    others.add(text[len(stem):])
                    joined.append((word, stem.encode(), text[len(stem):].encode()))
            else:
                others.add(text)
        self._learn_letters([w for w in letters if w.encode() not in self])
        self._learn_each([w for w in others if w.encode() not in self])
        for word, stem, tail in joined:
            self[word] = self[stem] + self[tail]

    def _learn_letters(self, words: list[str]) -> None:
        """Encode words of letters as one text; each ends at a token that ends a word."""
        ids = np.array(self.encode([" ".join(words)], add_special_tokens=False)[0].ids, "<u4")
        ends = (np.flatnonzero(self.ends_word[ids]) + 1) * 4
        if len(ends) != len(words):  # lower case can turn one letter into more than letters
            return self._learn_each(words)
        flat, start = ids.tobytes(), 0
        for word, end in zip(words, ends.tolist(), strict=True):
            self[word.encode()] = flat[start:end]
            start = end

    def _learn_each(self, words: list[str]) -> None:
        for word, found in zip(words, self.encode(words, add_special_tokens=False), strict=True):
            self[word.encode()] = np.array(found.ids, "<u4").tobytes()

    def ids(self, texts: list[bytes]) -> Iterator[bytes]:
        """The ids of each text."""
        at = 0
        while at < len(texts):
            size, end = 0, at
            while end < len(texts) and (end == at or size + len(texts[end]) <= TEXT_STEP):
                size, end = size + len(texts[end]), end + 1
            # "<|" may begin a special token, which is known by its case.
            split = [(t if b"<|" in t else t.lower()).split() for t in texts[at:end]]
            self.learn(set().union(*split))
            for words in split:
                yield b"".join(map(self.__getitem__, words))
            at = end


@lru_cache(maxsize=1)
def known_words(tokenizer: str) -> WordIds:
    """The words this worker has met, kept from task to task."""
    return WordIds(tokenizer)


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32): each document's ids and end id in pieces of at most ``capacity``.

    ``tokenizer`` is the content of a ``tokenizers`` JSON file whose tokenizer drops white space.
    """
    end = np.array([END_OF_TEXT], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = known_words(tokenizer)
        for batch in batches:
            rows = []
            for i, ids in enumerate(known.ids(batch.column(1).to_pylist())):
                ids += end
                rows += [(i, k, at // 4, min(len(ids) - at, 4 * capacity) // 4, zlib.crc32(ids[at:at + 4 * capacity]))
                         for k, at in enumerate(range(0, len(ids), 4 * capacity))]
            row, piece, start, length, crc = np.array(rows, np.int64).reshape(-1, 5).T
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row)), pa.array(piece.astype(np.int32)), pa.array(start), pa.array(length), pa.array(crc)],
                ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select("doc_id", text_bytes()).mapInArrow(
        run, "doc_id long, piece int, start long, length long, ids_crc32 long")


def best_fit(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Bins of item numbers: longest first, each into the fullest bin with room for it."""
    bins: list[list[int]] = []
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set while some bin has r left
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            where = by_room[room].pop()
            rooms ^= (not by_room[room]) << room
        else:
            room, where = capacity, len(bins)
            bins.append([])
        bins[where].append(item)
        by_room[room - length].append(where)
        rooms |= 1 << (room - length)
    return bins


def _better_swap(low: list[int], high: list[int], room: int, length) -> tuple[list[int], list[int]] | None:
    """Items of ``low`` to exchange for items of ``high`` so that ``high`` grows most within its ``room``.

    Tries to move one item, to swap one for one, and to swap two for one.
    """
    ordered = sorted(high, key=length)
    sizes = [length(i) for i in ordered]
    best, gain = None, 0
    offers = [[i] for i in low] + [[i, j] for n, i in enumerate(low) for j in low[n + 1:]]
    for offer in offers:
        size = sum(map(length, offer))
        if gain < size <= room and len(offer) == 1:
            best, gain = (offer, []), size
        at = bisect_right(sizes, size - gain - 1) - 1
        first = bisect_right(sizes, size - room - 1)
        if first <= at and size - sizes[first] > gain:
            best, gain = (offer, [ordered[first]]), size - sizes[first]
    return best


def local_search(bins: list[list[int]], lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Exchange items between bins with room, always towards the fuller one, while the bins outnumber the least possible.

    Every exchange raises the sum of squared loads. The search ends when none is
    left that does. Partners are looked up by their room and their smallest item:
    others can neither take an item nor give a smaller one back.
    """
    length = lengths.tolist().__getitem__
    least = -(-int(lengths.sum()) // capacity)
    bins = [list(b) for b in bins]
    load = np.array([sum(map(length, b)) for b in bins], np.int64)
    smallest = np.array([min(map(length, b), default=capacity) for b in bins], np.int64)
    count, moved = len(bins), True
    while moved and count > least:
        moved = False
        loose = np.flatnonzero((load > 0) & (load < capacity))
        loose = loose[np.argsort(load[loose], kind="stable")]
        for low in loose.tolist():
            ahead, swap = loose, True
            while swap and load[low]:
                swap = None
                room, most = capacity - load[ahead], sum(sorted(map(length, bins[low]))[-2:])
                useful = (load[ahead] >= load[low]) & (room > 0) & ((smallest[low] <= room) | (smallest[ahead] < most)) & (ahead != low)
                for at in np.flatnonzero(useful)[::-1].tolist():
                    high = int(ahead[at])
                    if swap := _better_swap(bins[low], bins[high], int(capacity - load[high]), length):
                        out, back = swap
                        bins[low] = [i for i in bins[low] if i not in out] + back
                        bins[high] = [i for i in bins[high] if i not in back] + out
                        for b in (low, high):
                            load[b], smallest[b] = sum(map(length, bins[b])), min(map(length, bins[b]), default=capacity)
                        ahead, moved = ahead[:at], True
                        break
            count -= not load[low]
            if count == least:
                break
    return [b for b in bins if b]


def pack(lengths: np.ndarray, capacity: int = CAPACITY) -> list[list[int]]:
    """Bins of item numbers; every item of at most ``capacity`` lies in one bin."""
    return local_search(best_fit(lengths, capacity), lengths, capacity)


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """A place in a sequence for each piece of each document.

    (doc_id, piece, start, length, ids_crc32, sequence_id, offset). Null texts
    count as empty and hold the end id alone. Repeated rows are packed one by
    one, and rows without an id like others. Other columns of ``docs`` are not
    read.
    """
    pieces = written(token_pieces(docs, tokenizer, capacity), "pieces")
    groups = -(-pieces.count() // GROUP_PIECES) or 1

    def run(table: pa.Table) -> pa.Table:
        bins = pack(table.column("length").to_numpy(), capacity)
        order = np.array([i for b in bins for i in b], np.int64)
        counts = np.array([len(b) for b in bins])
        length = table.column("length").to_numpy()[order]
        sequence = np.repeat(np.arange(len(bins)), counts)
        ends = np.cumsum(length)
        before = np.repeat((ends - length)[np.cumsum(counts) - counts], counts)
        number = (table.column("group")[0].as_py() << 32) + sequence
        return (table.take(pa.array(order)).drop_columns(["group"]).append_column("sequence_id", pa.array(number))
                .append_column("offset", pa.array(ends - length - before)))

    return (pieces.withColumn("group", F.monotonically_increasing_id() % groups).groupBy("group").applyInArrow(
        run, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"))
