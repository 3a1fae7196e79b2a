"""Operator laws: ordinals, ranks and tiles, keyed merges, integrity checks, deletes, snapshots."""

from __future__ import annotations

import duckdb
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hearthline import jobs
from hearthline import schema as S
from hearthline.functions.cleanse import clean_price
from hearthline.operators import merge as M
from hearthline.operators.ordinal import with_ntile, with_ordinal, with_rank
from hearthline.plans import load, staging
from hearthline.sources import snapshots


def test_ordinal_is_dense_and_ordered(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("k")).repartition(7)
    rows = with_ordinal(df, ["k"], name="n", total="total").orderBy("n").collect()
    assert [r.n for r in rows] == list(range(1, 5001))
    assert [r.k for r in rows] == sorted(r.k for r in rows)
    assert {r.total for r in rows} == {5000}


@settings(max_examples=8, deadline=None)
@given(st.lists(st.integers(min_value=-3, max_value=3), min_size=1, max_size=40))
def test_rank_and_ntile_match_sql(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id long, v long")
    ranked = {r.id: r.rk for r in with_rank(df, "v", name="rk", tiebreak=["id"]).collect()}
    tiled = {r.id: r.q for r in with_ntile(df, [F.col("v").desc(), F.col("id")], 4, name="q").collect()}
    con = duckdb.connect()
    con.execute("CREATE TABLE t(id BIGINT, v BIGINT)")
    con.executemany("INSERT INTO t VALUES (?, ?)", list(enumerate(values)))
    want = con.sql("SELECT id, RANK() OVER (ORDER BY v DESC), NTILE(4) OVER (ORDER BY v DESC, id) "
                   "FROM t").fetchall()
    assert ranked == {i: r for i, r, _ in want}
    assert tiled == {i: q for i, _, q in want}


def test_insert_missing_laws(spark):
    stored = spark.createDataFrame([("a@x", "Ann", None), ("b@x", "Bo", "1")], "email string, name string, phone string")
    batch = spark.createDataFrame([("b@x", "Other", "9", 1), ("c@x", "Cy", None, 3), ("c@x", "Late", "7", 5)],
                                  "email string, name string, phone string, raw_id long")
    once = M.insert_missing(stored, batch, ["email"], "raw_id")
    assert sorted(tuple(r) for r in once.collect()) == [
        ("a@x", "Ann", None, False), ("b@x", "Bo", "1", False), ("c@x", "Cy", None, True)]
    twice = M.insert_missing(once.drop("is_new"), batch, ["email"], "raw_id")
    assert twice.filter("is_new").count() == 0 and twice.count() == 3


def test_upsert_columns_keeps_stored_and_null_updates(spark):
    stored = spark.createDataFrame([("k1", "old", 10), ("k2", "keep", 20)], "k string, attr string, area int")
    batch = spark.createDataFrame([("k1", "new", 11, 1), ("k1", "newer", None, 2), ("k3", "first", 5, 3),
                                   ("k3", "second", 6, 4)], "k string, attr string, area int, raw_id long")
    out = sorted(tuple(r) for r in M.upsert_columns(stored, batch, ["k"], ["area"], "raw_id").collect())
    assert out == [("k1", "old", None, False), ("k2", "keep", 20, False), ("k3", "first", 6, True)]


def test_assign_ids_continue_above_stored(spark, odd):
    homes = spark.read.parquet(f"{odd}/homes.parquet")
    top = homes.agg(F.max("property_id")).first()[0]
    ids = jobs.assign_ids(spark, odd)
    stats = ids.agg(F.min("property_id"), F.max("property_id"), F.count("*")).first()
    assert stats[2] == 0 or (stats[0] == top + 1 and stats[1] == top + stats[2])
    attached = jobs.attach_keys(spark, odd)
    assert attached.filter(F.col("property_id").isNull()).count() == 0


def test_restrict_refuses_and_cascade_is_idempotent(spark, sf0001, tmp_path):
    report = jobs.delete_restrict(spark, sf0001, office_id=1, root=str(tmp_path / "r"))
    blocked = report.filter(F.size("blocking_tables") > 0).count()
    assert blocked > 0 and snapshots.current_snapshot(spark, str(tmp_path / "r")) is None
    root = str(tmp_path / "c")
    deleted = jobs.delete_cascade(spark, sf0001, root=root)
    assert deleted.filter("table_name = 'deals'").count() == spark.read.parquet(
        f"{sf0001}/deals.parquet").filter("status = 'Cancelled'").count()
    after = snapshots.snapshot_dir(root, snapshots.current_snapshot(spark, root))
    assert jobs.delete_cascade(spark, after, root=str(tmp_path / "c2")).count() == 0


def _published(spark, root):
    tables = snapshots.read_current(spark, root, S.WAREHOUSE_TABLES)
    return {name: sorted(map(str, df.collect())) for name, df in tables.items()}


def test_property_load_builds_no_showings(spark, sf0001):
    kept = []

    def keep(name, df):
        kept.append(name)
        return df

    nat = load.build(jobs.staged_feed(spark, sf0001), jobs.load_seeds(spark, sf0001, load.LoadParams()), keep=keep)
    assert nat.properties.columns[0] == "address"
    assert set(kept) == {"zip_codes", "neighborhoods", "offices", "agents", "clients", "resolved"}


def test_feed_ingest_runs_twice_into_one_folder(spark, sf0001, tmp_path):
    once, again = (jobs.feed_ingest(spark, sf0001, str(tmp_path)) for _ in range(2))
    assert once.exceptAll(again).isEmpty() and once.count() == again.count() > 0


def test_prices_with_extreme_exponents(spark):
    texts = ["1e-999999999", "1e-5000000", "-2.5E-00000000000000000000000007", "1e-2", "12e3", "1e999999999", "5e-3"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(clean_price("t").alias("p")).collect()
    assert [None if r.p is None else str(r.p) for r in rows] == ["0.00", "0.00", "0.00", "0.01", "12000.00", None, "0.01"]


def test_set_null_refuses_referenced_agents_and_deletes_others(spark, sf0001, tmp_path):
    busy = spark.read.parquet(f"{sf0001}/listings.parquet").first().agent_id
    assert jobs.delete_set_null(spark, sf0001, str(tmp_path / "a"), [busy]).isEmpty()
    assert snapshots.current_snapshot(spark, str(tmp_path / "a")) is None
    gone = jobs.delete_set_null(spark, sf0001, str(tmp_path / "b")).filter("table_name = 'agents'").collect()
    left = snapshots.read_current(spark, str(tmp_path / "b"), ["agents", "client_accounts"])
    ids = [r.row_id for r in gone]
    assert left["agents"].filter(F.col("agent_id").isin(ids)).isEmpty()
    assert left["client_accounts"].filter(F.col("assigned_agent_id").isin(ids)).isEmpty()


def test_empty_office_is_deleted_without_blockers(spark, sf0001, tmp_path):
    report = jobs.delete_restrict(spark, sf0001, office_id=-1, root=str(tmp_path))
    assert report.isEmpty() and snapshots.current_snapshot(spark, str(tmp_path)) is not None


def test_reset_tables_empties_all(spark, sf0001, tmp_path):
    assert {(r.row_count, r.next_id) for r in jobs.reset_tables(spark, sf0001, str(tmp_path)).collect()} == {(0, 1)}


def test_history_follows_every_change_of_a_listing(spark, odd):
    feed = spark.read.parquet(f"{odd}/listing_feed.parquet")
    held = ["asking_price", "agreed_price", "status"]
    lines = staging.typed_lines(staging.validate_lines(feed).filter(F.size("failed_columns") == 0)).distinct().collect()
    wanted, last = [], {}
    for r in sorted(lines, key=lambda r: (r.raw_id, r.source_file, r.line_no)):
        values = [r[c] for c in held]
        if r.raw_id not in last or last[r.raw_id][2:5] != values:
            if r.raw_id in last:
                last[r.raw_id][6] = r.source_file
            last[r.raw_id] = [r.raw_id, last[r.raw_id][1] + 1 if r.raw_id in last else 1, *values, r.source_file, None]
            wanted.append(last[r.raw_id])
    assert sorted(map(str, map(list, jobs.listing_history(spark, odd).collect()))) == sorted(map(str, wanted))


def test_merged_accounts_lose_no_listing_or_deal(spark, sf0001, tmp_path):
    removed = {r.client_id: r for r in jobs.merge_client_accounts(spark, sf0001, str(tmp_path)).collect()}
    merged = snapshots.read_current(spark, str(tmp_path), ["client_accounts", "listings", "deals"])
    assert removed and merged["client_accounts"].filter(F.col("client_id").isin(list(removed))).isEmpty()
    for name, key, column in (("listings", "listing_id", "seller_client_id"), ("deals", "transaction_id", "buyer_client_id")):
        before = {r[key]: r[column] for r in spark.read.parquet(f"{sf0001}/{name}.parquet").collect()}
        after = {r[key]: r[column] for r in merged[name].collect()}
        assert after == {k: removed[c].kept_client_id if c in removed else c for k, c in before.items()}
        assert sum(r[f"moved_{name}"] for r in removed.values()) == sum(c in removed for c in before.values())


def test_lookup_names_keep_their_descriptions(spark, sf0001):
    rows = {(r.dimension, r.name): r.description for r in jobs.seed_lookup_descriptions(spark, sf0001).collect()}
    assert rows["property_type", "Condo"] == "Condominium" and rows["expense_category", "Title & Escrow"]
    used = {r[0] for r in spark.read.parquet(f"{sf0001}/expenses.parquet").select("category_name").distinct().collect()}
    assert {("expense_category", name) for name in used} <= rows.keys()
