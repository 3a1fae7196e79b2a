"""The operators over a folder of tables: (spark, folder) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthline.llm import (
    byte_bpe,
    exact_dedup,
    html_text,
    line_dedup,
    mixing,
    neighbours,
    packing,
    periodic_runs,
    quality,
    sharding,
    simhash,
    url_filter,
)
from hearthline.sources.tables import read_table

TOKENIZER_FILE = "word_bpe_49k.json"
RANK_FILE = "byte_bpe_50k.tiktoken"
QUERY_STEP = 50


def tokenizer_text(folder: str | None = None, name: str = TOKENIZER_FILE) -> str:
    """A tokenizer's definition, from ``folder`` or the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The chance that each document is good, learnt from the labels."""
    return quality.score_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which of each group of equal texts stays."""
    return exact_dedup.exact_duplicates(read_table(spark, folder, "documents"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of each document."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed, and the rule that says so."""
    return url_filter.judge_urls(read_table(spark, folder, "pages"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of each document, in 24 shards of nearly equal bytes."""
    return sharding.shard_documents(read_table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each page."""
    return html_text.extract_text(read_table(spark, folder, "pages"))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of each document that repeat, but for small edits, a line elsewhere."""
    return line_dedup.repeated_lines(read_table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors to every fiftieth one, among all."""
    vectors = read_table(spark, folder, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.filter(vectors["vec_id"] % QUERY_STEP == 0))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """A place in a 4096-token sequence for each piece of each document."""
    return packing.pack_documents(read_table(spark, folder, "documents"), tokenizer_text())


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a weighted mix of the sources takes."""
    return mixing.mix_sources(read_table(spark, folder, "documents"))


def run_digests(docs: DataFrame) -> DataFrame:
    """Each document's number of runs, its run of most periods, and digests of all runs and of the collapsed text."""
    run = lambda best, r: F.when(best.isNull() | (r.length * best.period > best.length * r.period), r).otherwise(best)
    kind = "struct<start:long,length:long,period:long>"
    line = lambda r: F.concat(F.concat_ws(",", r.start.cast("string"), r.length.cast("string"), r.period.cast("string")), F.lit("\n"))
    return (periodic_runs.periodic_runs(docs)
            .withColumn("best", F.reduce("runs", F.lit(None).cast(kind), run))
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), "best.*",
                    F.floor(1000 * F.col("best.length") / F.col("best.period")).alias("exponent_milli"),
                    F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
                    F.sha2("collapsed", 256).alias("collapsed_sha256")))


def token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of each document's token ids, and the digest of the text decoded from them."""
    ranks = tokenizer_text(name=RANK_FILE)
    encoded = byte_bpe.encode_texts(read_table(spark, folder, "documents"), ranks)
    return byte_bpe.decode_ids(encoded, ranks).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
