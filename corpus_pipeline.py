"""From raw documents to packed training sequences, in five stages.

Each stage reads what its predecessor kept, as a Parquet table, and passes on
the columns of ``documents``; the last one returns the places of all pieces in
their sequences. Null texts count as empty; the quality stage judges them by
their statistics like other texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hearthline.llm import exact_dedup, mixing, packing, quality, simhash
from hearthline.llm.queries import tokenizer_text
from hearthline.llm.storage import written
from hearthline.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return quality.keep_good(docs, read_table(spark, sf_dir, "labels"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each text."""
    return exact_dedup.keep_distinct(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.keep_representatives(docs)


def mix_by_weight(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take from each source what its weight asks for; documents may repeat or lose blocks."""
    return mixing.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give each piece of each document a place in a training sequence."""
    return packing.pack_documents(docs, tokenizer_text())


STAGES = [
    ("quality", keep_good_documents),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("mix", mix_by_weight),
    ("pack", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
