"""Estimates, identity clusters and the price model against exact or brute-force answers."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from datetime import date, timedelta

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from hearthline import jobs
from hearthline.plans import pricing
from hearthline.plans.price_index import repeat_sales_index
from hearthline.sources.tables import read_snapshot_tables


def test_buyer_reach_within_five_percent(spark, sf001):
    t = read_snapshot_tables(spark, sf001, ["offices", "agents", "deals"])
    exact = (t["deals"].filter("status = 'Closed'")
             .join(t["agents"].withColumnRenamed("agent_id", "closing_agent_id"), "closing_agent_id")
             .join(t["offices"], "office_id")
             .groupBy("office_name").agg(F.count_distinct("buyer_client_id").alias("n")))
    got = {r.office_name: r.approx_distinct_buyers for r in jobs.approx_buyer_reach(spark, sf001).collect()}
    want = {r.office_name: r.n for r in exact.collect()}
    assert set(got) == set(want)
    assert all(abs(got[k] - want[k]) <= 0.05 * want[k] for k in want)


def test_median_rank_error_within_one_percent(spark, sf001):
    t = read_snapshot_tables(spark, sf001, ["homes", "cities", "listings", "deals"])
    pdf = (t["deals"].filter("status = 'Closed'").join(t["listings"], "listing_id")
           .join(t["homes"].filter("sqft > 0"), "property_id").join(t["cities"], "city_id")
           .select("neighborhood_name", "city_name",
                   (F.col("agreed_price") / F.col("sqft")).cast("double").alias("v")).toPandas())
    got = jobs.approx_ppsf_median(spark, sf001).toPandas()
    assert len(got) == pdf.groupby(["neighborhood_name", "city_name"]).ngroups
    for r in got.itertuples():
        values = pdf[(pdf.neighborhood_name == r.neighborhood_name) & (pdf.city_name == r.city_name)].v
        n = len(values)
        assert r.deal_count == n
        slack = n / 2 + 0.01 * n
        assert (values < r.median_ppsf).sum() <= slack and (values > r.median_ppsf).sum() <= slack


def _union_find_clusters(clients: pd.DataFrame, feed: pd.DataFrame) -> dict[int, tuple[int, int]]:
    parent: dict[str, str] = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def email(v):
        v = (v or "").strip().lower()
        return "e:" + v if v else None

    def phone(v):
        d = re.sub(r"[^0-9]", "", v or "")
        return "p:" + d if len(d) >= 7 else None

    for e, p in list(zip(clients.email, clients.phone)) + list(zip(feed.client_email, feed.client_phone)):
        a, b = email(e), phone(p)
        if a and b:
            parent[find(a)] = find(b)
        elif a:
            find(a)
    groups = defaultdict(list)
    for cid, e in zip(clients.client_id, clients.email):
        node = email(e)
        if node:
            groups[find(node)].append(cid)
    return {cid: (min(ids), len(ids)) for ids in groups.values() if len(ids) >= 2 for cid in ids}


def test_identity_clusters_match_union_find(spark, odd):
    clients = spark.read.parquet(f"{odd}/client_accounts.parquet").toPandas()
    feed = spark.read.parquet(f"{odd}/listing_feed.parquet").select("client_email", "client_phone").toPandas()
    want = _union_find_clusters(clients, feed)
    got = {r.client_id: (r.cluster_id, r.cluster_size)
           for r in jobs.client_identity_clusters(spark, odd).collect()}
    assert got == want


def test_price_model_holdout_error_and_determinism(spark, sf001):
    t = read_snapshot_tables(spark, sf001, ["deals", "listings", "homes"])
    train = pricing.training_rows(t["deals"], t["listings"], t["homes"])
    fitted = pricing.fit(train, seed=7)
    assert fitted.holdout_mdape <= 0.10
    first = pricing.predict_active(fitted, t["listings"], t["homes"])
    again = pricing.predict_active(pricing.fit(train, seed=7), t["listings"], t["homes"])
    assert first.filter(F.col("predicted_price") <= 0).count() == 0
    assert first.exceptAll(again).count() == 0
    active = (t["listings"].filter("status = 'Active' AND service_type IN ('Sell', 'Buy')")
              .join(t["homes"].select("property_id"), "property_id").count())
    assert first.count() == active


def test_components_converge_on_a_long_chain(spark):
    from hearthline.plans.insights import connected_components
    # a path n0 - n1 - ... - n299 plus a separate pair; node names sort as numbers
    edges = [(f"n{i:04d}", f"n{i + 1:04d}") for i in range(299)] + [("x1", "x2")]
    labels = {r.node: r.label for r in connected_components(
        spark.createDataFrame(edges, "a string, b string")).collect()}
    assert {labels[f"n{i:04d}"] for i in range(300)} == {"n0000"}
    assert labels["x1"] == labels["x2"] == "x1"


def test_components_of_a_shuffled_chain_take_few_rounds(spark):
    import random

    from hearthline.plans.insights import connected_components
    names = [f"n{i:04d}" for i in range(1000)]
    random.Random(4).shuffle(names)
    edges = [*zip(names, names[1:]), ("z", "z")]
    rows = connected_components(spark.createDataFrame(edges, "a string, b string"), max_rounds=20).collect()
    assert len(rows) == 1001
    assert {r.node: r.label for r in rows} == {**dict.fromkeys(names, "n0000"), "z": "z"}


def _pair_index(sales: list[tuple]) -> dict[str, float]:
    """Quarter values by least squares over single pairs of (home, date, price) sales that share one component."""
    homes = defaultdict(list)
    for home, day, price in sorted(sales):
        homes[home].append((f"{day.year}-Q{(day.month + 2) // 3}", price))
    pairs = [(a, b) for of in homes.values() for a, b in zip(of, of[1:]) if a[0] != b[0]]
    quarters = sorted({q for pair in pairs for q, _ in pair})
    design = np.array([[(q == b[0]) - (q == a[0]) for q in quarters[1:]] for a, b in pairs], float)
    values = np.linalg.lstsq(design, np.log([b[1] / a[1] for a, b in pairs]), rcond=None)[0]
    return dict(zip(quarters, 100 * np.exp(np.r_[0, values])))


def _index_of(spark, sales: list[tuple], factor: int = 1) -> dict[str, tuple[float, int]]:
    deals = spark.createDataFrame([(i, i, "Closed", price * factor, day) for i, (_, day, price) in enumerate(sales)],
                                  "transaction_id long, listing_id long, status string, agreed_price long, closing_date date")
    listings = spark.createDataFrame([(i, home, "Sell") for i, (home, _, _) in enumerate(sales)],
                                     "listing_id long, property_id long, service_type string")
    return {r.quarter: (r.price_index, r.pair_count) for r in repeat_sales_index(deals, listings).collect()}


def test_repeat_sales_index_matches_single_pairs(spark):
    rng = random.Random(3)
    sales = [(rng.randrange(60), date(2021, 1, 1) + timedelta(rng.randrange(900)), rng.randrange(100, 900)) for _ in range(250)]
    want, got = _pair_index(sales), _index_of(spark, sales)
    assert got.keys() == want.keys()
    assert all(abs(got[q][0] - want[q]) < 1e-6 * want[q] for q in want)
    # Sold once, in a quarter of its own; all prices three times as high.
    again = _index_of(spark, [*sales, (99, date(2010, 1, 1), 5)], factor=3)
    assert all(abs(again[q][0] - want[q]) < 1e-6 * want[q] for q in want) and again.keys() == want.keys()


def test_repeat_sales_index_leaves_out_unlinked_quarters(spark):
    sales = [(1, date(2020, 1, 5), 100), (1, date(2020, 4, 5), 150), (2, date(2021, 1, 5), 100), (2, date(2021, 4, 5), 300),
             (3, date(2020, 5, 5), 100), (3, date(2020, 6, 5), 900)]
    got = _index_of(spark, sales)
    assert got.keys() == {"2020-Q1", "2020-Q2"} and got["2020-Q1"] == (100.0, 1)
    assert abs(got["2020-Q2"][0] - 150) < 1e-9 and got["2020-Q2"][1] == 1
    assert _index_of(spark, sales[4:]) == {}
