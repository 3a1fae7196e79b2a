"""Helpers that compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import glob
import os
from decimal import Decimal

import duckdb
from pyspark.sql import DataFrame


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per ``<table>.parquet`` of ``folder``."""
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        target = os.path.join(path, "*.parquet") if os.path.isdir(path) else path
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{target}')")
    return con


def _norm(value):
    if isinstance(value, Decimal):
        return ("n", value.normalize() if value == value else value)
    if isinstance(value, float):
        return ("n", Decimal(repr(value)).normalize())
    if isinstance(value, bool):
        return ("b", value)
    if isinstance(value, int):
        return ("n", Decimal(value))
    if isinstance(value, (list, tuple)):
        return ("l", tuple(_norm(v) for v in value))
    if isinstance(value, dt.datetime):
        return ("t", value.replace(tzinfo=None))
    if value is None:
        return ("0", "")
    return (type(value).__name__, value)


def normalized_rows(rows) -> list:
    return sorted(tuple(_norm(v) for v in row) for row in rows)


def spark_rows(df: DataFrame) -> tuple[list[str], list]:
    return df.columns, normalized_rows(tuple(r) for r in df.collect())


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list]:
    con = duckdb_over(folder)
    rel = con.sql(sql)
    cols = list(rel.columns)
    return cols, normalized_rows(rel.fetchall())


def assert_same(df: DataFrame, folder: str, sql: str) -> None:
    cols, got = spark_rows(df)
    want_cols, want = duckdb_rows(folder, sql)
    assert cols == want_cols
    assert len(got) == len(want), (len(got), len(want))
    mismatches = [(g, w) for g, w in zip(got, want) if g != w]
    assert not mismatches, mismatches[:5]
