"""Parquet table folders: read a named table, or a set of them.

A *table folder* holds one Parquet dataset per table, named
``<table>.parquet`` (a single file or a directory of part files). Snapshots
written by :mod:`hearthline.sources.snapshots` use the same layout, so every
job reads given tables and published snapshots alike.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from hearthline import schema as S
from hearthline.session import work_dir


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one table; filters and projections applied later reach the scan."""
    return spark.read.parquet(table_path(root, name))


def read_tables(spark: SparkSession, root: str, names: Iterable[str]) -> dict[str, DataFrame]:
    return {name: read_table(spark, root, name) for name in names}


def read_snapshot_tables(spark: SparkSession, root: str,
                         names: Iterable[str] | None = None) -> dict[str, DataFrame]:
    """The report tables of a folder, cast to their declared types."""
    out = {}
    for name in names or S.SNAPSHOT_TABLES:
        df = read_table(spark, root, name)
        schema = S.snapshot_schema(name)
        out[name] = df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
    return out


def read_given_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The report tables of a folder with their declared columns, of the types they are stored with."""
    return {name: read_table(spark, root, name).select(*S.snapshot_schema(name).names) for name in S.SNAPSHOT_TABLES}


def materialized(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate result into a fresh shared folder and read it back.

    A lost executor then costs only the tasks it ran, and joins are planned with the result's real size.
    """
    folder = work_dir(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def need(tables: Mapping[str, DataFrame], *names: str) -> list[DataFrame]:
    """Fetch tables by name, failing with a clear message when one is absent."""
    missing = [n for n in names if n not in tables]
    if missing:
        raise KeyError(f"tables not given: {', '.join(missing)}")
    return [tables[n] for n in names]
