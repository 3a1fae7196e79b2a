"""The raw listing feed: delivered CSV files, or a table of their lines.

Every feed column is read as text and bound by its header name, never by
position and never with schema inference (which would turn ZIP ``07302`` into
``7302``). Each line keeps its lineage: the delivered file's name
(``source_file``; names sort in delivery order) and its line number in that
file (``line_no``; line 1 is the header).
"""

from __future__ import annotations

import csv

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearthline import schema as S
from hearthline.sources.tables import read_table


def read_feed_table(spark: SparkSession, root: str, name: str = "listing_feed") -> DataFrame:
    """Feed lines already landed as a table with ``source_file`` and ``line_no``."""
    return read_table(spark, root, name)


def _csv_files(spark: SparkSession, paths: list[str]) -> list[str]:
    """Every file a path names: the file itself, or the files of a folder or glob."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    found = []
    for path in paths:
        p = jvm.org.apache.hadoop.fs.Path(path)
        fs = p.getFileSystem(conf)
        for status in fs.globStatus(p) or []:
            children = fs.listStatus(status.getPath()) if status.isDirectory() else [status]
            for child in children:
                name = child.getPath().getName()
                if child.isFile() and not name.startswith(("_", ".")):
                    found.append(child.getPath().toString())
    return sorted(found)


def _header(spark: SparkSession, path: str) -> tuple[str, ...]:
    """The column names in a CSV file's first line."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    stream = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).open(p)
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
    try:
        line = reader.readLine() or ""
    finally:
        reader.close()
    return tuple(next(csv.reader([line.lstrip("\ufeff")]), []))


def read_feed_csv(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Delivered CSV files as feed lines, columns bound by each file's own header.

    Spark's CSV reader takes one header for all files and binds the others by
    position, so files are grouped by header (only the first line of each is
    read here) and each group is read with its own header; the groups are then
    unioned by column name. Each file is read whole by one task (``multiLine``
    keeps quoted line breaks inside a record and makes the file
    unsplittable), so records keep their order and get their line number from
    a per-file numbering. Many files spread over many tasks.
    """
    files = _csv_files(spark, [paths] if isinstance(paths, str) else list(paths))
    groups: dict[tuple[str, ...], list[str]] = {}
    for path in files:
        groups.setdefault(_header(spark, path), []).append(path)
    parts = []
    for header, group in sorted(groups.items()):
        missing = [c for c in S.FEED_COLUMNS if c not in header and c not in S.FEED_OPTIONAL_COLUMNS]
        if missing:
            raise ValueError(f"feed files {group[:3]} lack required columns: {', '.join(missing)}")
        raw = (spark.read
               .option("header", True)
               .option("multiLine", True)
               .option("escape", '"')
               .option("inferSchema", False)
               .option("encoding", "UTF-8")
               .csv(group)
               .withColumn("source_file", F.col("_metadata.file_name"))
               .withColumn("_read_order", F.monotonically_increasing_id()))
        parts.append(raw.select(
            *[F.col(c).cast("string") if c in header else F.lit(None).cast("string").alias(c)
              for c in S.FEED_COLUMNS], "source_file", "_read_order"))
    if not parts:
        raise FileNotFoundError(f"no feed files under {paths}")
    lines = parts[0]
    for part in parts[1:]:
        lines = lines.unionByName(part)
    per_file = Window.partitionBy("source_file").orderBy("_read_order")
    return lines.select(*S.FEED_COLUMNS, "source_file",
                        (F.row_number().over(per_file) + 1).cast("long").alias("line_no"))
