"""Spark session settings and the shared folders jobs write to.

Jobs never pick a machine-local scratch folder: anything they materialise
(checkpoints, snapshots, stream state) goes under the shared folder the
cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution (partition coalescing and
# skew-join splitting), no web UI, and a session time zone so timestamp_ntz
# arithmetic and date formatting never depend on the machine.
DEFAULT_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    # Feed validation is one wide projection of many derived columns; inferring
    # filter constraints across its aliases grows combinatorially in Catalyst
    # (minutes and gigabytes of planning), while it prunes nothing here.
    "spark.sql.constraintPropagation.enabled": "false",
}


def prepare_for_feed_plans(spark: SparkSession) -> None:
    """Session settings the feed-validation plans need (see ``DEFAULT_CONF``)."""
    spark.conf.set("spark.sql.constraintPropagation.enabled", "false")


def build_session(app_name: str = "hearthline", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the engine's default settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Reads ``spark.checkpoint.dir`` (or a folder set with ``setCheckpointDir``).
    When neither is set it falls back to a folder inside the session's
    warehouse directory (``spark.sql.warehouse.dir``), which a cluster keeps
    on shared storage; it never picks a machine-local temporary folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_hearthline_checkpoints"
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` use the session's checkpoint folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder, unique to this call, under the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/hearthline/{name}-{uuid.uuid4().hex[:12]}"
