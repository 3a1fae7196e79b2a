"""Warehouse snapshots: write tables, then publish them in one step.

Layout under a warehouse root (any Hadoop file system with an atomic rename)::

    <root>/snapshots/<snapshot id>/<table>.parquet   the tables that one job wrote
    <root>/published/<number>                        manifests, one per version

A manifest lists the folder of every table of its version, so a job writes only
the tables it changes and shares the others with earlier versions; snapshot
folders are never overwritten and must stay while a manifest names them.

Versions are numbered without gaps, and a manifest appears whole, by a rename
that fails if its number is taken. A job that builds on version n publishes as
n + 1: if another job has done so in the meantime, it gets a
:class:`SnapshotConflict`, publishes nothing, and can build again on the new
version. Readers see complete versions only. Folders left by a stopped run are
named by no manifest and never reused.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field
from typing import TypeVar

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from hearthline.sources.tables import read_table, table_path

Result = TypeVar("Result")


class SnapshotConflict(RuntimeError):
    """Another job has published since the version that this one was built on."""


@dataclass(frozen=True)
class Version:
    """A published state of the warehouse: its number, the snapshot that made it, and each table's folder."""

    number: int = 0
    snapshot_id: str | None = None
    folders: Mapping[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession, root: str, names: Iterable[str] | None = None) -> dict[str, DataFrame]:
        """The version's tables, or those named."""
        return {name: read_table(spark, f"{root.rstrip('/')}/{self.folders[name]}", name) for name in names or self.folders}


def _path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def new_snapshot_id() -> str:
    return f"{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:12]}"


def snapshot_dir(root: str, snapshot_id: str) -> str:
    return f"{root.rstrip('/')}/snapshots/{snapshot_id}"


def write_tables(tables: Mapping[str, DataFrame], folder: str) -> None:
    """Write each table to ``folder/<table>.parquet``, failing if one already exists."""
    for name in tables:
        tables[name].write.mode("errorifexists").parquet(table_path(folder, name))


def _create_once(spark: SparkSession, path: str, content: str) -> None:
    """Make a file appear whole; SnapshotConflict if it exists already."""
    jvm = spark.sparkContext._jvm
    folder, name = path.rsplit("/", 1)
    fs, draft = _path(spark, f"{folder}/.{name}-{uuid.uuid4().hex}")
    stream = fs.create(draft, False)
    stream.write(content.encode())
    stream.close()
    options = spark.sparkContext._gateway.new_array(getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 1)
    options[0] = getattr(jvm.org.apache.hadoop.fs, "Options$Rename").NONE
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(
        fs.makeQualified(draft).toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    try:
        context.rename(fs.makeQualified(draft), fs.makeQualified(jvm.org.apache.hadoop.fs.Path(path)), options)
    except Py4JJavaError as error:
        fs.delete(draft, False)
        if "FileAlreadyExistsException" in error.java_exception.getClass().getName():
            raise SnapshotConflict(f"{path} has been published by another job") from None
        raise


def current_version(spark: SparkSession, root: str) -> Version:
    """The latest published version; number 0 and no tables when nothing is published."""
    fs, folder = _path(spark, f"{root.rstrip('/')}/published")
    names = [status.getPath().getName() for status in fs.listStatus(folder)] if fs.exists(folder) else []
    numbers = [int(name) for name in names if name.isdigit()]
    if not numbers:
        return Version()
    stream = fs.open(_path(spark, f"{root.rstrip('/')}/published/{max(numbers):012d}")[1])
    try:
        manifest = json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()
    return Version(max(numbers), manifest["snapshot_id"], manifest["folders"])


def publish(spark: SparkSession, root: str, snapshot_id: str, names: Iterable[str], base: Version, carry: bool = False) -> Version:
    """Make a written snapshot the version after ``base``; SnapshotConflict if ``base`` is no longer the latest.

    ``names`` are the tables in its folder. With ``carry`` the other tables of ``base`` stay part of the warehouse.
    """
    folders = {**(base.folders if carry else {}), **{name: f"snapshots/{snapshot_id}" for name in names}}
    version = Version(base.number + 1, snapshot_id, folders)
    _create_once(spark, f"{root.rstrip('/')}/published/{version.number:012d}",
                 json.dumps({"snapshot_id": snapshot_id, "folders": folders}, indent=1))
    return version


def retry_conflicts(attempt: Callable[[], Result], tries: int = 10) -> Result:
    """The result of ``attempt``, made again whenever another job has published first."""
    for left in reversed(range(tries)):
        try:
            return attempt()
        except SnapshotConflict:
            if not left:
                raise
    raise ValueError("tries must be positive")


def current_snapshot(spark: SparkSession, root: str) -> str | None:
    """Id of the latest published snapshot, or None when nothing is published."""
    return current_version(spark, root).snapshot_id


def write_snapshot(spark: SparkSession, root: str, tables: Mapping[str, DataFrame], base: Version | None = None) -> str:
    """Write tables into a new snapshot folder, then publish them; returns the snapshot's id.

    Without ``base`` they are the whole warehouse from now on, whatever it held.
    With it they are changes to that version: its other tables stay, unwritten,
    and SnapshotConflict is raised if another job has published since.
    """
    snapshot_id = new_snapshot_id()
    write_tables(tables, snapshot_dir(root, snapshot_id))
    if base is None:
        retry_conflicts(lambda: publish(spark, root, snapshot_id, tables, current_version(spark, root)))
    else:
        publish(spark, root, snapshot_id, tables, base, carry=True)
    return snapshot_id


def read_current(spark: SparkSession, root: str, names: Iterable[str]) -> dict[str, DataFrame]:
    """The tables of the latest published snapshot."""
    version = current_version(spark, root)
    if not version.number:
        raise FileNotFoundError(f"no snapshot published under {root}")
    return version.read(spark, root, names)


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table: table_name and row_count, computed by one Spark job per table."""
    spark = next(iter(tables.values())).sparkSession
    counts = [(name, df.count()) for name, df in tables.items()]
    return spark.createDataFrame(counts, "table_name string, row_count long").orderBy("table_name")
