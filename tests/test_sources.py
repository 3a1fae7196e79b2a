"""Feed files and snapshots: CSV binding by header name, atomic publishing."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from hearthline import jobs
from hearthline import schema as S
from hearthline.plans import staging
from hearthline.sources import snapshots
from hearthline.sources.feed import read_feed_csv

# Made-up feed lines for the test; columns are deliberately out of the usual
# order and the optional state and price columns are missing from one file.
HEADER_A = ",".join(reversed([c for c in S.FEED_COLUMNS]))
HEADER_B = ",".join(c for c in S.FEED_COLUMNS if c not in S.FEED_OPTIONAL_COLUMNS)


def _line(values: dict, header: str) -> str:
    return ",".join(values.get(c, "") for c in header.split(","))


def test_csv_feed_binds_by_name_and_numbers_lines(spark, tmp_path):
    base = {"raw_id": "7", "property_address": '"1 Main St, Unit 2"', "city_name": "Town",
            "zip_code": "07302", "neighborhood_name": "Center", "property_type": "Loft",
            "bedrooms": "2", "bathrooms": "1.5", "sqft": "900", "transaction_date": "2024-01-01",
            "status": "Active", "agent_full_name": "Ann Lee", "agent_email": "ann@x.test",
            "agent_phone": "1", "office_name": "North", "client_full_name": "Bo Kim",
            "client_email": "bo@x.test", "client_phone": "2", "client_type": "Buyer",
            "service_type": "Sell"}
    a = dict(base, state_code="nj", asking_price='"$1,000"', closed_price="")
    (tmp_path / "feed_001.csv").write_text(HEADER_A + "\n" + _line(a, HEADER_A) + "\n"
                                           + _line(dict(a, raw_id="8"), HEADER_A) + "\n")
    (tmp_path / "feed_002.csv").write_text(HEADER_B + "\n" + _line(dict(base, raw_id="7"), HEADER_B) + "\n")
    lines = read_feed_csv(spark, str(tmp_path))
    got = sorted((r.source_file, r.line_no, r.raw_id, r.zip_code, r.property_address, r.state_code)
                 for r in lines.collect())
    assert got == [("feed_001.csv", 2, "7", "07302", "1 Main St, Unit 2", "nj"),
                   ("feed_001.csv", 3, "8", "07302", "1 Main St, Unit 2", "nj"),
                   ("feed_002.csv", 2, "7", "07302", "1 Main St, Unit 2", None)]
    staged = {r.raw_id: r for r in staging.stage(lines).collect()}
    assert staged[7].state_code == "NY" and str(staged[7].asking_price) == "0.00"
    assert staged[8].state_code == "NJ" and str(staged[8].asking_price) == "1000.00"


def test_csv_ingest_keeps_text_whole_and_refuses_a_short_header(spark, tmp_path):
    # A made-up line with a line break, quotes, a backslash and padding, and a column nobody knows.
    given = {"raw_id": "7", "property_address": '" 1 ""Main""\nSt\\ "', "zip_code": "07302", "bedrooms": "2", "bathrooms": "1",
             "sqft": "900", "transaction_date": "2024-01-01", "status": "Active", "color": "red"}
    header = "color," + HEADER_A
    drop = tmp_path / "drop"
    drop.mkdir()
    (drop / "feed_001.csv").write_text(header + "\n" + _line(given, header) + "\n")
    (row,) = jobs.feed_csv_ingest(spark, str(drop), str(tmp_path / "out")).collect()
    assert (row.property_address, row.zip_code) == (' 1 "Main"\nSt\\ ', "07302")
    (drop / "feed_002.csv").write_text("raw_id,status\n8,Active\n")
    with pytest.raises(ValueError, match="lack required columns"):
        jobs.feed_csv_ingest(spark, str(drop), str(tmp_path / "refused"))
    assert not (tmp_path / "refused").exists()


def test_snapshot_is_invisible_until_published(spark, tmp_path):
    root = str(tmp_path / "wh")
    table = spark.createDataFrame([(1, "a")], "id long, name string")
    assert snapshots.current_snapshot(spark, root) is None
    first = snapshots.write_snapshot(spark, root, {"things": table})
    broken = table.select(F.raise_error(F.lit("made up for the test")).cast("long").alias("id"))
    with pytest.raises(Exception, match="made up for the test"):
        snapshots.write_snapshot(spark, root, {"things": table, "more": broken})
    assert snapshots.current_snapshot(spark, root) == first
    second = snapshots.write_snapshot(spark, root, {"things": table.union(table)})
    assert snapshots.current_snapshot(spark, root) == second
    assert snapshots.read_current(spark, root, ["things"])["things"].count() == 2


def test_csv_deliveries_after_a_reset(spark, sf0001, tmp_path):
    from hearthline import jobs
    feed = spark.read.parquet(f"{sf0001}/listing_feed.parquet").select(*S.FEED_COLUMNS)
    for part, rows in enumerate(feed.randomSplit([0.7, 0.3], seed=3)):
        rows.toPandas().to_csv(tmp_path / f"feed_{part}.csv", index=False)
    root = str(tmp_path / "warehouse")
    jobs.reset_warehouse(spark, root)
    jobs.warehouse_delivery(spark, sf0001, [str(tmp_path / "feed_0.csv")], root)
    before = snapshots.read_current(spark, root, ["properties", "listings"])
    jobs.warehouse_delivery(spark, sf0001, [str(tmp_path / "feed_1.csv")], root)
    after = snapshots.read_current(spark, root, ["properties", "listings"])
    assert before["listings"].selectExpr("min(listing_id)").first()[0] == 1
    for name, key in (("properties", ["property_id", "address"]), ("listings", ["listing_id", "property_id", "list_date"])):
        assert before[name].select(*key).exceptAll(after[name].select(*key)).isEmpty()
        assert after[name].count() > before[name].count()
