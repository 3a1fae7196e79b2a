"""Near-duplicates by SimHash fingerprints and a Gray-order bit index.

Equal fingerprints are folded first. Two fingerprints that differ in at most
``k`` bits agree on at least one of ``k + 1`` blocks of bits, and on one of
``k + 1`` parts of the other bits, so every fingerprint is sent to the few
keys made of such a block and part. Within a key the index finds the links and
returns a spanning tree of them, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthline.llm import bit_index
from hearthline.llm.storage import text_bytes, written
from hearthline.plans.insights import connected_components

SHINGLE_WORDS = 3
MOST_BITS = 3
STEP = 1 << 17
BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: bytes, words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text's word shingles, repeats included; 0 without words."""
    tokens = text.lower().split()
    if not tokens:
        return 0
    hashed = xxhash.xxh64_intdigest
    total, ones = max(len(tokens) - words + 1, 1), np.zeros((8, 256), np.int64)
    places = (np.arange(8) * 256)[None, :]
    for start in range(0, total, STEP):
        part = tokens[start:start + STEP + words - 1]
        shingles = zip(*(part[i:] for i in range(words)), strict=False) if len(part) >= words else [part]
        values = np.array([hashed(b" ".join(s), 42) for s in shingles], np.uint64)
        ones += np.bincount((values.view(np.uint8).reshape(-1, 8) + places).ravel(), minlength=2048).reshape(8, 256)
    majority = (ones @ BYTE_BITS).ravel() * 2 > total
    return int(np.packbits(majority, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, code) of every row; ``code`` is the fingerprint as a signed long."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = np.array([fingerprint(t, words) for t in batch.column(1).to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(codes.view(np.int64))], ["doc_id", "code"])

    return docs.select("doc_id", text_bytes()).mapInArrow(run, "doc_id long, code long")


def _bit_masks(most: int) -> list[int]:
    """Masks of one block of bits and one part of the rest, for every choice of both."""
    cut = lambda bits: [bits[i * len(bits) // (most + 1):(i + 1) * len(bits) // (most + 1)] for i in range(most + 1)]
    blocks = cut(list(range(64)))
    return [sum(1 << b for b in block + part) for block in blocks
            for part in cut([b for other in blocks if other is not block for b in other])]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def links(codes: DataFrame, most: int = MOST_BITS) -> DataFrame:
    """(a, b): links that connect all of the distinct ``codes`` within ``most`` bits of each other.

    Not every pair is returned, but any two linked codes are joined by a path.
    """
    keys = F.array(*[F.struct(F.lit(i).alias("mask"), F.col("code").bitwiseAND(F.lit(_signed(m))).alias("shared"))
                     for i, m in enumerate(_bit_masks(most))])
    keyed = (codes.select("code", F.explode(keys).alias("key")).select("key.*", "code")
             .repartition("mask", "shared").sortWithinPartitions("mask", "shared"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.zeros(0, np.int64)] * 3
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = [np.concatenate([old, batch.column(i).to_numpy(zero_copy_only=False)]) for i, old in enumerate(held)]
            last = np.flatnonzero((rows[0] != rows[0][-1]) | (rows[1] != rows[1][-1]))
            whole = last[-1] + 1 if len(last) else 0
            held = [r[whole:] for r in rows]
            yield from found(*[r[:whole] for r in rows])
        yield from found(*held)

    def found(mask, shared, code) -> Iterator[pa.RecordBatch]:
        if len(code) < 2:
            return
        group = np.cumsum(np.r_[False, (mask[1:] != mask[:-1]) | (shared[1:] != shared[:-1])])
        several = np.bincount(group)[group] > 1
        group, code = group[several], code[several].view(np.uint64)
        if not len(code):
            return
        order = np.lexsort((bit_index.gray_rank(code), group))
        group, code = group[order], code[order]
        labels = np.arange(len(code))
        for left, right in bit_index.near_pairs(code, group, most):
            bit_index.link(labels, left, right)
        joined = np.flatnonzero(labels != np.arange(len(code)))
        signed = code.view(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(signed[joined]), pa.array(signed[labels[joined]])], ["a", "b"])

    return keyed.mapInArrow(run, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, most: int = MOST_BITS) -> DataFrame:
    """Groups of similar texts: (doc_id, fingerprint, component_id).

    A-Z are lower-cased and words are runs of characters other than ASCII white
    space. Each shingle of ``words`` words votes with its XXH64 hash; a shorter
    text is one shingle, and null, empty and blank texts have fingerprint zero.
    Documents within ``most`` differing bits are linked, and a component is
    named by the smallest doc_id that links reach. Every input row gives one
    result row; rows without an id get their group's name, or null if no member
    has an id. Other columns of ``docs`` are not read.
    """
    prints = written(fingerprints(docs, words), "fingerprints")
    firsts = written(prints.groupBy("code").agg(F.min("doc_id").alias("first_id")), "codes")
    parts = connected_components(written(links(firsts.select("code"), most), "links"))
    named = firsts.join(parts.withColumnRenamed("node", "code"), "code", "left").withColumn("label", F.coalesce("label", "code"))
    smallest = named.groupBy("label").agg(F.min("first_id").alias("component_id"))
    groups = written(named.join(smallest, "label").select("code", "component_id"), "components")
    return (prints.join(groups, "code")
            .select("doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id"))


def keep_representatives(docs: DataFrame, words: int = SHINGLE_WORDS, most: int = MOST_BITS) -> DataFrame:
    """The rows of ``docs`` without near-duplicates: each group keeps its smallest doc_id.

    Rows without an id can't be told apart and stay.
    """
    dropped = written(near_duplicates(docs, words, most).filter("doc_id != component_id").select("doc_id"), "near-copies")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
