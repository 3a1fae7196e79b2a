"""Feed staging queries against their DuckDB statements, plus cleaning edge cases."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from hearthline.functions import cleanse as C
from hearthline.plans import staging

STAGING_QUERIES = ["feed_quarantine", "normalize_states", "clean_prices", "row_ordinal",
                   "feed_quality_profile"]


def test_price_cleaning_examples(spark):
    values = ["$1,250.50", "-5", "1e3", "(100)", "", None, "N/A", "TBD", "nan", "inf",
              "1_000", "$ 1,234", "1.005", "99999999999"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(C.clean_price("v")).collect()]
    assert got == [Decimal("1250.50"), Decimal("-5.00"), Decimal("1000.00"), Decimal("0.00"),
                   Decimal("0.00"), Decimal("0.00"), Decimal("0.00"), Decimal("0.00"),
                   Decimal("0.00"), Decimal("0.00"), Decimal("0.00"), Decimal("1234.00"),
                   Decimal("1.01"), Decimal("99999999999.00")]


def test_state_normalisation_examples(spark):
    values = ["\tnj", "Connecticut", "", None, "PA", "N.Y.", "  new york ", "ct "]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(C.normalize_state("v")).collect()]
    assert got == ["NJ", "CT", "NY", "NY", "NY", "NY", "NY", "CT"]


def test_latest_line_wins_and_invalid_lines_are_set_aside(spark):
    cols = ["raw_id", "property_address", "city_name", "state_code", "zip_code",
            "neighborhood_name", "property_type", "bedrooms", "bathrooms", "sqft",
            "asking_price", "closed_price", "transaction_date", "status", "agent_full_name",
            "agent_email", "agent_phone", "office_name", "client_full_name", "client_email",
            "client_phone", "client_type", "service_type", "source_file", "line_no"]

    def line(raw_id, price, date, source, line_no, beds="2"):
        return (raw_id, "1 Main St", "Town", "ny", "00001", "Center", "Loft", beds, "1.5",
                "900", price, "", date, "Active", "Ann Lee", "ann@x.test", "1", "North",
                "Bo Kim", "bo@x.test", "2", "Buyer", "Sell", source, line_no)

    rows = [line("7", "$100", "2024-01-01", "a.csv", 2),
            line("7", "$200", "2024-01-01", "b.csv", 2),
            line("7", "$300", "2024-01-01", "b.csv", 3, beds="Studio"),   # latest but invalid
            line("8", "$5", "01/05/2024", "a.csv", 3),                    # not an ISO date
            line("8", "$5", "01/05/2024", "a.csv", 3)]                    # delivered twice
    feed = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in cols[:-1]) + ", line_no long")
    staged = staging.stage(feed).collect()
    assert [(r.raw_id, r.asking_price) for r in staged] == [(7, Decimal("200.00"))]
    quarantined = sorted(tuple(r) for r in staging.quarantine(feed).collect())
    assert quarantined == [("a.csv", 3, "8", ["transaction_date"]),
                           ("b.csv", 3, "7", ["bedrooms"])]


def test_row_ordinal_is_dense_for_any_partitioning(spark, odd):
    feed = spark.read.parquet(f"{odd}/listing_feed.parquet").repartition(13)
    numbered = staging.line_ordinals(feed)
    stats = numbered.agg(F.min("ordinal"), F.max("ordinal"), F.count("*"),
                         F.count_distinct("ordinal")).first()
    assert stats[0] == 1 and stats[1] == stats[2] == stats[3]
