"""Continuous feed staging, its compaction, and restarts."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from hearthline import jobs
from hearthline import schema as S
from hearthline.sources import snapshots
from hearthline.sources.feed import read_feed_table
from hearthline.streaming import feed_stream, office_revenue


def stage_wave(spark, lines, root: str, compact_every: int) -> None:
    lines.coalesce(1).write.mode("append").parquet(f"{root}/landing")
    feed_stream.start_feed_staging(spark, f"{root}/landing", f"{root}/out", f"{root}/checkpoint", compact_every=compact_every).awaitTermination()


def test_compacted_staging_equals_the_batch_job(spark, sf0001, tmp_path, monkeypatch):
    root, feed = str(tmp_path), read_feed_table(spark, sf0001)
    assert feed_stream.current_staging(spark, f"{root}/out").isEmpty()
    # Later lines of a raw_id may arrive before earlier ones.
    waves = [feed.filter(F.pmod(F.hash("source_file", "line_no"), F.lit(4)) == i) for i in range(4)]
    for wave in waves[:3]:
        stage_wave(spark, wave, root, compact_every=2)
    before = feed_stream.current_staging(spark, f"{root}/out")
    assert sum("batch-" in name for name in map(lambda f: f.split(feed_stream.STAGING_LOG)[-1], before.inputFiles())) == 1
    rows = sorted(map(str, before.collect()))

    def stop(*args, **kwargs):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(snapshots, "publish", stop)
        with pytest.raises(KeyboardInterrupt):
            feed_stream.compact_staging(spark, f"{root}/out")
    assert sorted(map(str, feed_stream.current_staging(spark, f"{root}/out").collect())) == rows
    stage_wave(spark, waves[3], root, compact_every=100)
    assert feed_stream.compact_staging(spark, f"{root}/out") == 2
    assert feed_stream.compact_staging(spark, f"{root}/out") == 0
    got, want = feed_stream.current_staging(spark, f"{root}/out"), jobs.staged_feed(spark, sf0001)
    assert not any(feed_stream.STAGING_LOG in name for name in got.inputFiles())
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))


def test_revenue_follows_changed_deals_and_postings(spark, tmp_path):
    root, may = str(tmp_path), dt.date(2024, 5, 3)
    agents = spark.createDataFrame([(1, 1), (2, 2)], "agent_id long, office_id long")
    offices = spark.createDataFrame([(1, "North"), (2, "South")], "office_id long, office_name string")
    big = 2 ** 53  # ids next to each other that a double can't tell apart

    def deliver(deals: list, postings: list) -> dict:
        for name, rows in (("deals", [(n, 1, 1, agent, Decimal(1), day, status) for n, agent, day, status in deals]),
                           ("revenues", [(n, deal, Decimal(amount), may, None) for n, deal, amount in postings])):
            spark.createDataFrame(rows, S.SNAPSHOT_DDL[name]).coalesce(1).write.mode("append").parquet(f"{root}/{name}")
        query = office_revenue.start_office_revenue(spark, f"{root}/deals", f"{root}/revenues", agents, offices, f"{root}/out", f"{root}/checkpoint")
        query.awaitTermination()
        assert all(op.operatorName == "stateStoreSave" for op in query.lastProgress.stateOperators)
        return {(r.office_name, r.tx_month): r.monthly_rev for r in office_revenue.current_revenue(spark, f"{root}/out").collect()}

    assert deliver([(7, 1, may, "Closed"), (8, 1, may, "Pending")], [(big, 7, 10), (big + 1, 7, 5), (3, 8, 100)]) == {("North", "2024-05"): 15}
    assert deliver([(8, 2, may, "Closed")], [(big, 7, 20)]) == {("North", "2024-05"): 25, ("South", "2024-05"): 100}
    assert deliver([(7, 1, dt.date(2024, 6, 1), "Closed"), (8, 2, may, "Cancelled")], [(4, 9, 1)]) == {("North", "2024-06"): 25}
    assert deliver([(9, 2, may, "Closed")], []) == {("North", "2024-06"): 25, ("South", "2024-05"): 1}
