"""Intermediate tables in the session's shared folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthline.session import work_dir


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet into a fresh shared folder and read it back.

    This cuts the lineage: a lost executor costs the tasks it ran, not the
    steps before this table, and the columns that later steps leave out are
    never read. The reader gets real file sizes, so the optimizer broadcasts
    such a table only when it is small.
    """
    path = work_dir(df.sparkSession, f"llm-{name}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_bytes(column: str = "text") -> Column:
    """A text column as UTF-8 bytes for Python workers; null counts as empty."""
    return F.coalesce(F.col(column), F.lit("")).cast("binary")
