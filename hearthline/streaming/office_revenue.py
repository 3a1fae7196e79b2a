"""Live monthly commission revenue per office from streams of deals and revenue postings.

Deals and revenue postings arrive as two file streams, in any order: a
posting may land long before or after its deal, and a deal may be re-sent
with a new status or closing date. Agents and offices are static tables.

Per deal, a streaming aggregate keyed by ``transaction_id`` keeps the versions
of the deal and its postings, each with the time of the batch that brought
it. So what the deal contributed to an (office, month) before the batch and
what it contributes now both follow from its state. Where they differ the
stream emits *deltas*: minus the one and plus the other, so late postings and
changed deals correct the months they touch. State lives in the query's
checkpoint, so a restart neither loses nor double-counts a row; a batch that is
repeated keeps its time.

A ``foreachBatch`` sink adds each batch's deltas to the running result, a
small table (offices x months) written as a new version per batch and never
overwritten; the current result is the latest version.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hearthline import schema as S

MONEY = "decimal(22,2)"


def _contribution(versions: Column, postings: Column) -> Column:
    """(office_name, tx_month, revenue) of a deal by its latest version and each posting's latest amount; NULL without any."""
    deal = F.array_max(versions)
    ordered = F.array_sort(postings)
    # The last of the entries of each revenue_id counts.
    counted = F.filter(ordered, lambda p, i: ~F.get(ordered, i + 1).revenue_id.eqNullSafe(p.revenue_id))
    revenue = F.aggregate(counted, F.lit(0).cast(MONEY), lambda total, p: (total + F.coalesce(p.amount, F.lit(0))).cast(MONEY))
    counts = deal.is_closed & deal.office_name.isNotNull() & deal.tx_month.isNotNull() & (F.size(postings) > 0)
    return F.when(counts, F.struct(deal.office_name.alias("office_name"), deal.tx_month.alias("tx_month"), revenue.alias("revenue")))


def revenue_deltas(events: DataFrame) -> DataFrame:
    """(office_name, tx_month, delta, deals_delta): what each batch of events changes about the monthly revenue."""
    now = F.current_timestamp()  # the same for all rows of a batch
    deals = events.withColumn("arrived", now).groupBy("transaction_id").agg(
        F.collect_list(F.when(F.col("kind") == "deal", F.struct("seq", "office_name", "tx_month", "is_closed", "arrived"))).alias("versions"),
        F.collect_list(F.when(F.col("kind") == "revenue", F.struct("revenue_id", "arrived", "seq", "amount"))).alias("postings")
    ).withColumn("now", now)
    earlier = lambda entries: F.filter(entries, lambda e: e.arrived != F.col("now"))
    changed = deals.select(_contribution(earlier("versions"), earlier("postings")).alias("before"),
                           _contribution(F.col("versions"), F.col("postings")).alias("after")).filter(~F.col("before").eqNullSafe(F.col("after")))
    delta = lambda side, sign: F.when(F.col(side).isNotNull(), F.struct(
        F.col(f"{side}.office_name").alias("office_name"), F.col(f"{side}.tx_month").alias("tx_month"),
        (F.col(f"{side}.revenue") * sign).cast(MONEY).alias("delta"), F.lit(sign).cast("long").alias("deals_delta")))
    return changed.select(F.inline(F.array_compact(F.array(delta("before", -1), delta("after", 1)))))


def _arrival():
    """Arrival order of a row: its file's modification time, then the file name."""
    return F.concat(F.date_format("_metadata.file_modification_time", "yyyyMMddHHmmssSSS"),
                    F.lit("/"), F.col("_metadata.file_name"))


def deal_events(deals: DataFrame, agents: DataFrame, offices: DataFrame) -> DataFrame:
    """Deal rows as events: office of the closing agent (NULL if unknown) and closing month."""
    office_of = agents.select(F.col("agent_id").alias("closing_agent_id"), "office_id").join(
        offices.select("office_id", "office_name"), "office_id")
    return (deals.withColumn("seq", _arrival()).join(office_of, "closing_agent_id", "left")
            .select("transaction_id", F.lit("deal").alias("kind"), "seq", "office_name",
                    F.date_format("closing_date", "yyyy-MM").alias("tx_month"),
                    (F.col("status") == "Closed").alias("is_closed"),
                    F.lit(None).cast("long").alias("revenue_id"),
                    F.lit(None).cast("decimal(12,2)").alias("amount")))


def revenue_events(revenues: DataFrame) -> DataFrame:
    return revenues.select("transaction_id", F.lit("revenue").alias("kind"),
                           _arrival().alias("seq"),
                           F.lit(None).cast("string").alias("office_name"),
                           F.lit(None).cast("string").alias("tx_month"),
                           F.lit(None).cast("boolean").alias("is_closed"), "revenue_id",
                           F.col("amount").cast("decimal(12,2)"))


def _apply_deltas(spark: SparkSession, out_dir: str):
    def sink(deltas: DataFrame, batch_id: int) -> None:
        summed = deltas.groupBy("office_name", "tx_month").agg(
            F.sum("delta").alias("delta"), F.sum("deals_delta").alias("deals_delta"))
        previous = _latest_version(spark, out_dir, before_batch=batch_id)
        if previous is None:
            merged = summed.select("office_name", "tx_month", F.col("delta").alias("monthly_rev"),
                                   F.col("deals_delta").alias("deals"))
        else:
            merged = (previous.join(summed, ["office_name", "tx_month"], "full")
                      .select("office_name", "tx_month",
                              (F.coalesce("monthly_rev", F.lit(0)) + F.coalesce("delta", F.lit(0)))
                              .alias("monthly_rev"),
                              (F.coalesce("deals", F.lit(0)) + F.coalesce("deals_delta", F.lit(0)))
                              .alias("deals")))
        merged = merged.select("office_name", "tx_month", F.col("monthly_rev").cast("decimal(22,2)"),
                               F.col("deals").cast("long")).filter(F.col("deals") > 0)
        merged.write.mode("errorifexists").parquet(
            f"{out_dir}/versions/batch-{batch_id:012d}-{uuid.uuid4().hex[:8]}")
    return sink


def _versions(spark: SparkSession, out_dir: str) -> list[tuple[int, str]]:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{out_dir}/versions")
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    found = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith("batch-") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            found.append((int(name.split("-")[1]), status.getPath().toString()))
    return sorted(found)


def _latest_version(spark: SparkSession, out_dir: str, before_batch: int | None = None) -> DataFrame | None:
    versions = [v for v in _versions(spark, out_dir) if before_batch is None or v[0] < before_batch]
    if not versions:
        return None
    return spark.read.parquet(versions[-1][1])


def current_revenue(spark: SparkSession, out_dir: str) -> DataFrame:
    """Monthly revenue per (office_name, tx_month) as of the latest committed batch."""
    latest = _latest_version(spark, out_dir)
    if latest is None:
        return spark.createDataFrame([], "office_name string, tx_month string, monthly_rev decimal(22,2)")
    return latest.select("office_name", "tx_month", "monthly_rev")


def start_office_revenue(spark: SparkSession, deals_dir: str, revenues_dir: str, agents: DataFrame,
                         offices: DataFrame, out_dir: str, checkpoint_dir: str,
                         files_per_trigger: int = 10, available_now: bool = True) -> StreamingQuery:
    deals = (spark.readStream.schema(S.SNAPSHOT_DDL["deals"])
             .option("maxFilesPerTrigger", files_per_trigger).parquet(deals_dir))
    revenues = (spark.readStream.schema(S.SNAPSHOT_DDL["revenues"])
                .option("maxFilesPerTrigger", files_per_trigger).parquet(revenues_dir))
    events = deal_events(deals, agents, offices).unionByName(revenue_events(revenues))
    writer = (revenue_deltas(events).writeStream.foreachBatch(_apply_deltas(spark, out_dir))
              .option("checkpointLocation", checkpoint_dir).outputMode("update"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
