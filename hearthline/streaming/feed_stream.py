"""Continuous feed staging with Structured Streaming.

Delivered feed files land in a folder; a file stream picks them up in
micro-batches and each batch is validated exactly like the batch staging job.
Valid typed lines and quarantined lines are *appended* to two logs under the
output folder, each batch into a folder of its own that is never
overwritten.

The current staging table is the latest line per raw_id over the staging
log (larger source_file, then line_no), and the current quarantine is the
distinct failing lines of the quarantine log. Both are order-independent and
tolerate a batch written twice, so the result does not depend on how files
are grouped into micro-batches, and a restart from the checkpoint (which
records which files were consumed) neither skips nor double-counts a file.

Every so many batches the staging log is compacted: the latest lines of all
complete batches become one table, published together with the names of the
batches in it. Reading the current staging takes that table and the batches
since, and only the table's rows that those batches name are compared.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hearthline import schema as S
from hearthline.plans import staging
from hearthline.session import prepare_for_feed_plans
from hearthline.sources import snapshots

STAGING_LOG = "staging_log"
QUARANTINE_LOG = "quarantine_log"
COMPACTED = "compacted"
LINES, BATCHES = "staging_lines", "merged_batches"
COMPACT_EVERY = 100


def feed_line_schema() -> str:
    return ", ".join(f"{c} string" for c in S.FEED_COLUMNS) + ", source_file string, line_no long"


def _latest_lines(lines: DataFrame) -> DataFrame:
    """The latest line of each raw_id, with the file and number of the line."""
    return lines.groupBy("raw_id").agg(F.max_by(F.struct(*lines.columns), F.struct("source_file", "line_no")).alias("line")).select("line.*")


def _newer_batches(spark: SparkSession, out_dir: str, version: snapshots.Version) -> list[str]:
    """Names of the completely written batches that aren't in the compacted table."""
    merged = set()
    if version.number:
        merged = {r.name for r in version.read(spark, f"{out_dir}/{COMPACTED}", [BATCHES])[BATCHES].collect()}
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{out_dir}/{STAGING_LOG}/*/_SUCCESS")
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return sorted({status.getPath().getParent().getName() for status in found} - merged)


def _current_lines(spark: SparkSession, out_dir: str, version: snapshots.Version, newer: list[str]) -> DataFrame:
    held = version.read(spark, f"{out_dir}/{COMPACTED}", [LINES])[LINES] if version.number else None
    if not newer:
        return held
    batches = spark.read.parquet(*[f"{out_dir}/{STAGING_LOG}/{name}" for name in newer])
    if held is None:
        return _latest_lines(batches)
    ids = batches.select("raw_id").distinct()
    return held.join(ids, "raw_id", "left_anti").unionByName(
        _latest_lines(held.join(ids, "raw_id", "left_semi").unionByName(batches)))


def compact_staging(spark: SparkSession, out_dir: str) -> int:
    """Merge the batches written since the last time into the compacted table; returns their number.

    The table and the names of its batches appear together, so a stopped
    compaction leaves everything as it was.
    """
    root = f"{out_dir}/{COMPACTED}"

    def attempt() -> int:
        version = snapshots.current_version(spark, root)
        newer = _newer_batches(spark, out_dir, version)
        if newer:
            names = spark.createDataFrame([(name,) for name in newer], "name string")
            if version.number:
                names = version.read(spark, root, [BATCHES])[BATCHES].unionByName(names)
            snapshots.write_snapshot(spark, root, {LINES: _current_lines(spark, out_dir, version, newer), BATCHES: names}, version)
        return len(newer)

    return snapshots.retry_conflicts(attempt)


def _write_batch(out_dir: str, compact_every: int):
    def process(batch: DataFrame, batch_id: int) -> None:
        lines = staging.validate_lines(batch)
        tag = f"batch-{batch_id:012d}-{uuid.uuid4().hex[:8]}"
        valid = staging.typed_lines(lines.filter(F.size("failed_columns") == 0))
        valid.write.mode("errorifexists").parquet(f"{out_dir}/{STAGING_LOG}/{tag}")
        bad = lines.filter(F.size("failed_columns") > 0).select(
            "source_file", "line_no", "raw_id", "failed_columns")
        bad.write.mode("errorifexists").parquet(f"{out_dir}/{QUARANTINE_LOG}/{tag}")
        if (batch_id + 1) % compact_every == 0:
            compact_staging(batch.sparkSession, out_dir)
    return process


def start_feed_staging(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                       files_per_trigger: int = 50, available_now: bool = True,
                       compact_every: int = COMPACT_EVERY) -> StreamingQuery:
    """Start staging the files that land in ``landing_dir``.

    With ``available_now`` the query consumes what has landed (in batches of
    ``files_per_trigger`` files) and stops; otherwise it keeps running. The
    staging log is compacted after every ``compact_every`` batches.
    """
    prepare_for_feed_plans(spark)
    stream = (spark.readStream.schema(feed_line_schema())
              .option("maxFilesPerTrigger", files_per_trigger)
              .parquet(landing_dir))
    writer = (stream.writeStream.foreachBatch(_write_batch(out_dir, compact_every))
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def current_staging(spark: SparkSession, out_dir: str) -> DataFrame:
    """Staging as of the batches committed so far: latest valid line per raw_id."""
    version = snapshots.current_version(spark, f"{out_dir}/{COMPACTED}")
    lines = _current_lines(spark, out_dir, version, _newer_batches(spark, out_dir, version))
    if lines is None:
        return spark.createDataFrame([], S.staging_schema())
    return lines.select(*S.STAGING_COLUMNS)


def current_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    log = spark.read.parquet(f"{out_dir}/{QUARANTINE_LOG}/*")
    return (log.groupBy("source_file", "line_no")
            .agg(F.first("raw_id").alias("raw_id"), F.first("failed_columns").alias("failed_columns")))
