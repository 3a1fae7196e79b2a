"""Mixing of sources to target weights, in blocks of words.

The documents of a source form one stream of words, cut into blocks of fixed
length. Every output shard draws how many blocks it takes from each source. A
source's draws are numbered through, and a pseudorandom permutation of its
blocks says which block each draw means; after one round through all blocks
the next round permutes them anew.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthline.llm.storage import written

WEIGHTS = (5.0, 2.0, 1.0)
MOST_TIMES = 3
BLOCK_WORDS = 128
BUCKET_ROWS = 8192
OUTPUT_SHARDS = 64
RUN = 4096
SEED = 17
WORD = r"[^\x20\x09-\x0D]+"
SPACES = r"[\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.length(F.regexp_replace(F.regexp_replace(text, WORD, "x"), SPACES, "")), F.lit(0)).cast("long")


def source_targets(sizes: Sequence[int], weights: Sequence[float] = WEIGHTS, most: float = MOST_TIMES) -> list[float]:
    """Words to take from each source: shares by repeating weights, at most ``most`` times its size.

    What a source can't take goes to the others by weight, until none is above its limit.
    """
    each = [weights[i % len(weights)] for i in range(len(sizes))]
    targets, open_ = [0.0] * len(sizes), set(range(len(sizes)))
    left = float(sum(sizes))
    while open_:
        unit = left / sum(each[i] for i in open_)
        above = {i for i in open_ if unit * each[i] > most * sizes[i]}
        for i in above or open_:
            targets[i] = float(most * sizes[i]) if above else unit * each[i]
        if not above:
            break
        left -= sum(targets[i] for i in above)
        open_ -= above
    return targets


def draw_counts(wanted: np.ndarray, shards: int, seed: int = SEED) -> np.ndarray:
    """Blocks of each source in each output shard: multinomial draws whose columns add up to ``wanted``."""
    left, rng = wanted.astype(np.int64).copy(), np.random.default_rng(seed)
    drawn = np.zeros((shards, len(wanted)), np.int64)
    for shard in range(shards):
        take = -(-int(left.sum()) // (shards - shard))
        while take and left.sum():
            part = np.minimum(rng.multinomial(take, left / left.sum()), left)
            drawn[shard] += part
            left -= part
            take -= int(part.sum())
    return drawn


def _permutation(blocks: int, source: int, turn: int) -> tuple[int, int]:
    """Factor and shift of an index permutation ``(factor * i + shift) mod blocks``."""
    rng = np.random.default_rng((SEED, source, turn))
    most = max(2, min(blocks, (1 << 61) // max(blocks, 1)))
    factor = int(rng.integers(most // 2, most)) | 1
    while math.gcd(factor, blocks) != 1:
        factor += 1
    return factor, int(rng.integers(blocks))


def mixing_plan(docs: DataFrame, weights: Sequence[float] = WEIGHTS, most: int = MOST_TIMES,
                block_words: int = BLOCK_WORDS, shards: int = OUTPUT_SHARDS) -> tuple[DataFrame, DataFrame]:
    """Rows with their sizes and targets, and the parts of each row that the mix takes.

    The parts are (source_no, bucket, row_no, first, words, times): ``words``
    words of that row from word ``first`` on, taken ``times`` times.
    """
    spark = docs.sparkSession
    rows = written(docs.select("doc_id", "source", F.xxhash64("text").alias("text_key"), word_count(F.col("text")).alias("size")), "word-counts")
    totals = rows.groupBy("source").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n")).collect()  # one row per source
    totals.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    targets = source_targets([r["size"] for r in totals], weights, most)
    sources = spark.createDataFrame(
        [(r["source"], i, r["size"], t, -(-r["n"] // BUCKET_ROWS)) for i, (r, t) in enumerate(zip(totals, targets, strict=True))],
        "source string, source_no int, source_size long, target double, buckets long")
    order = [F.xxhash64("doc_id"), F.col("doc_id"), F.col("text_key")]
    bucket = Window.partitionBy("source_no", "bucket").orderBy(*order)
    placed = written(
        rows.withColumnRenamed("source", "of").join(sources, F.col("of").eqNullSafe(F.col("source")))
        .withColumn("bucket", F.pmod(F.xxhash64("doc_id", "text_key"), "buckets"))
        .withColumn("row_no", F.row_number().over(bucket))
        .withColumn("end", F.sum("size").over(bucket.rowsBetween(Window.unboundedPreceding, 0)))
        .select("doc_id", "text_key", "size", "source_no", "source_size", "target", "bucket", "row_no", (F.col("end") - F.col("size")).alias("start")),
        "placed-rows")

    length = F.ceil(F.sum("size") / block_words)
    buckets = placed.groupBy("source_no", "bucket").agg(length.alias("blocks"))
    before = Window.partitionBy("source_no").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = written(buckets.withColumn("base", F.coalesce(F.sum("blocks").over(before), F.lit(0))), "buckets")
    blocks = {r["source_no"]: r["blocks"] for r in buckets.groupBy("source_no").agg(F.sum("blocks").alias("blocks")).collect()}

    wanted = np.array([min(most * blocks[i], round(t * blocks[i] / r["size"])) if r["size"] else 0
                       for i, (r, t) in enumerate(zip(totals, targets, strict=True))], np.int64)
    drawn = draw_counts(wanted, shards)
    first = np.cumsum(drawn, axis=0) - drawn
    draws = spark.createDataFrame(
        [(s, i, int(first[s, i]), int(drawn[s, i])) for s in range(shards) for i in range(len(wanted)) if drawn[s, i]],
        "shard int, source_no int, first long, n long")
    runs = draws.withColumn("run", F.explode(F.expr(f"sequence(0L, (n - 1) div {RUN})")))
    slots = runs.select("source_no", F.explode(F.expr(
        f"sequence(first + run * {RUN}, first + least(n, (run + 1) * {RUN}) - 1)")).alias("slot"))
    turns = spark.createDataFrame(
        [(i, turn, n, *_permutation(n, i, turn)) for i, n in blocks.items() if n for turn in range(most)],
        "source_no int, turn long, blocks long, factor long, shift long")
    taken = (slots.join(F.broadcast(turns), (slots["source_no"] == turns["source_no"]) & (F.expr("slot div blocks") == turns["turn"]))
             .select(slots["source_no"], F.expr("(factor * (slot % blocks) + shift) % blocks").alias("block"))
             .groupBy("source_no", "block").agg(F.count(F.lit(1)).alias("times")))

    begin = F.greatest("start", F.col("local") * block_words)
    parts = (placed.filter("size > 0").join(buckets, ["source_no", "bucket"])
             .withColumn("local", F.explode(F.expr(f"sequence(start div {block_words}, (start + size - 1) div {block_words})")))
             .select("source_no", "bucket", "row_no", (F.col("base") + F.col("local")).alias("block"), (begin - F.col("start")).alias("first"),
                     (F.least(F.col("start") + F.col("size"), (F.col("local") + 1) * block_words) - begin).alias("words")))
    return placed, parts.join(taken, ["source_no", "block"]).drop("block")


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS, most: int = MOST_TIMES,
                block_words: int = BLOCK_WORDS) -> DataFrame:
    """How much the mix takes of each document: (doc_id, size, source_size, target, taken).

    Sizes are words. Sources are ordered by code point with null last, get the
    repeating ``weights``, and share the words of all documents; no source and
    no document is taken more than ``most`` times. Null and blank texts have
    size 0 and are not taken. The same rows give the same result in any layout.
    Every input row gives one result row; columns other than doc_id, text and
    source are not read.
    """
    placed, parts = mixing_plan(docs, weights, most, block_words)
    key = ["source_no", "bucket", "row_no"]
    taken = parts.groupBy(*key).agg(F.sum(F.col("words") * F.col("times")).alias("taken"))
    return placed.join(taken, key, "left").select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))


def mixed_documents(docs: DataFrame, weights: Sequence[float] = WEIGHTS, most: int = MOST_TIMES,
                    block_words: int = BLOCK_WORDS) -> DataFrame:
    """The mix itself, with the columns of ``docs``.

    A document comes back once for each time that some of its blocks are taken,
    with the words of those blocks; a copy that takes all of them has the text
    unchanged. Documents of which nothing is taken are left out, and
    ``n_chars``, where it is a column, is the length of the new text.
    """
    placed, parts = mixing_plan(docs, weights, most, block_words)
    key = ["source_no", "bucket", "row_no"]
    copies = (parts.withColumn("copy", F.explode(F.expr("sequence(1L, times)"))).groupBy(*key, "copy")
              .agg(F.array_sort(F.collect_list(F.struct("first", "words"))).alias("taken_parts"), F.sum("words").alias("taken_words")))
    plan = (placed.dropDuplicates(["doc_id", "text_key"]).join(copies, key)
            .select(F.col("doc_id").alias("_mix_id"), F.col("text_key").alias("_mix_text"), (F.col("taken_words") == F.col("size")).alias("_mix_whole"), F.col("taken_parts").alias("_mix_parts")))
    words = F.split(F.regexp_replace("text", r"^[\x20\x09-\x0D]+", ""), SPACES)
    text = F.when(F.col("_mix_whole"), F.col("text")).otherwise(F.array_join(F.flatten(F.transform(
        "_mix_parts", lambda p: F.slice(words, p["first"].cast("int") + 1, p["words"].cast("int")))), " "))
    same = docs["doc_id"].eqNullSafe(F.col("_mix_id")) & (F.xxhash64(docs["text"]) == F.col("_mix_text"))
    mixed = docs.join(plan, same).withColumn("text", text)
    if "n_chars" in docs.columns:
        mixed = mixed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return mixed.select(*docs.columns)
