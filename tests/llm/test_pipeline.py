"""The corpus pipeline on the small tables, and each stage on odd and empty input."""

from __future__ import annotations

import corpus_pipeline
from hearthline.llm.storage import written


def test_stages_pass_on_the_columns_of_documents(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    columns, left = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = written(stage(spark, docs, odd), "stage")
        assert docs.columns == columns and 0 < docs.count() <= left, name
        left = docs.count()
    mixed = written(corpus_pipeline.mix_by_weight(spark, docs, odd), "stage")
    assert mixed.columns == columns
    assert corpus_pipeline.pack_sequences(spark, mixed, odd).count() >= mixed.count()


def test_stages_take_empty_tables(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet").limit(0)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, odd).count() == 0, name
