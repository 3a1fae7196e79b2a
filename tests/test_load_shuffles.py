"""What the load's steps shuffle and write: narrow rows, however many columns the feed has."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from hearthline import jobs
from hearthline import schema as S
from hearthline.plans import load, staging


@pytest.fixture
def without_broadcasts(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_attendees_are_not_shuffled_one_by_one(spark, without_broadcasts):
    day = dt.date(2024, 5, 1)
    rows = spark.createDataFrame(
        [(1, "1 Elm", "01001", day, 1, 1, 300), (2, "1 Elm", "01001", day, 2, 2, 300), (3, "2 Oak", "01001", day, 19, 299, 300)],
        "raw_id long, property_address string, zip_code string, transaction_date date, idx long, seller_no long, client_count long")
    clients = spark.createDataFrame([(f"c{n}", n, 300) for n in range(1, 301)], "email string, client_no long, client_count long")
    signed = load.attendees(rows, clients, load.LoadParams())
    want = {}
    for raw_id, address, _, _, idx, seller, count in sorted(map(tuple, rows.collect())):
        for j in range(idx % 20 + 3):
            want.setdefault((address, f"c{(seller + 3 * j + idx) % count + 1}"), raw_id)
    got = signed.select("address", "client_email", "first_raw_id").collect()
    assert sorted(map(tuple, got)) == sorted((*key, raw_id) for key, raw_id in want.items())
    shuffled_by = re.findall(r"hashpartitioning\((.*?), \d+\)", signed._jdf.queryExecution().executedPlan().toString())
    assert any("page" in keys for keys in shuffled_by)
    assert not any("client_no" in keys or "client_email" in keys for keys in shuffled_by)


def test_positions_are_given_to_narrow_rows(spark, odd):
    steps = jobs._natural(spark, odd)
    assert steps.numbered.columns == ["raw_id", "client_email", "idx", "known_count"]
    assert not {"agent_phone", "client_full_name", "office_name"} & set(steps.resolved.columns)


def test_whole_feed_lines_are_sorted_only_after_their_shuffle(spark):
    lines = spark.createDataFrame([(1, "Active", "a.csv", 9), (1, "Closed", "b.csv", 2), (1, "Closed", "b.csv", 2), (2, "Expired", "a.csv", 3)],
                                  "raw_id long, status string, source_file string, line_no long")
    others = [F.lit("").alias(c) for c in S.STAGING_COLUMNS if c not in lines.columns]
    latest = staging.latest_per_raw_id(lines.select("*", *others))
    above, below = latest._jdf.queryExecution().executedPlan().toString().split("Exchange hashpartitioning(raw_id")
    assert "Sort" in above and "Sort" not in below
    assert sorted(map(tuple, latest.select("raw_id", "status").collect())) == [(1, "Closed"), (2, "Expired")]


def test_closed_rows_are_sorted_only_after_their_shuffle(spark):
    day = dt.date(2024, 5, 1)
    rows = spark.createDataFrame(
        [(1, "1 Elm", "01001", day, "Closed", "b1", 100, 1), (2, "1 Elm", "01001", day, "Closed", "b2", 200, 2),
         (3, "1 Elm", "01001", day, "Active", "b3", 300, 3), (4, "2 Oak", "01001", day, "Closed", "b4", 400, 4)],
        "raw_id long, property_address string, zip_code string, transaction_date date, status string, buyer_email string, agreed_price long, idx long")
    rows = rows.selectExpr("*", "'a1' AS agent_email", "'Sell' AS service_type", "5.00BD AS commission_pct")
    terms = load.deal_terms(rows, load.LoadParams())
    above, below = terms._jdf.queryExecution().executedPlan().toString().split("Exchange hashpartitioning(property_address")
    assert "Sort" in above and "Sort" not in below
    got = terms.select("property_address", "f.buyer_email", "l.agreed_price", "first_raw_id").collect()
    assert sorted(map(tuple, got)) == [("1 Elm", "b1", 200, 1), ("2 Oak", "b4", 400, 4)]
