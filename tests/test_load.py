"""Load steps against a brute-force pandas model of the same rules.

The model follows the rules row by row over the staged rows (which the
staging tests check against DuckDB), so it is slow but plainly correct; it
runs on the small tables with odd rows.
"""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd
import pytest

from hearthline import jobs

RATES = {"Sell": Decimal("5.00"), "Buy": Decimal("2.50"), "Lease": Decimal("15.00")}


def split(name: str, part: int) -> str:
    tokens = (name or "").split(" ")
    return tokens[part - 1] if len(tokens) >= part else ""


class Model:
    """The load's rules applied with plain pandas and Python loops."""

    def __init__(self, staged: pd.DataFrame, cities: pd.DataFrame, homes: pd.DataFrame):
        s = staged.sort_values("raw_id").reset_index(drop=True)
        s["idx"] = range(1, len(s) + 1)
        self.s = s
        seeded = set(cities.city_name)
        self.types = set(homes.property_type)
        in_city = s[s.city_name.isin(seeded)]
        self.zips = in_city.groupby("zip_code").first()["city_name"].to_dict()
        self.hoods = set(zip(in_city.neighborhood_name, in_city.city_name))
        office_rows = in_city[in_city.zip_code.isin(self.zips)]
        self.offices = office_rows.groupby("office_name").first()[["city_name", "zip_code"]]
        agent_rows = s[s.office_name.isin(self.offices.index)]
        self.agents = agent_rows.groupby("agent_email").first()[["agent_full_name", "agent_phone", "office_name"]]
        client_rows = s[s.agent_email.isin(self.agents.index)]
        firsts = client_rows.groupby("client_email").first()
        firsts["first_raw_id"] = client_rows.groupby("client_email")["raw_id"].min()
        self.clients = firsts.sort_values("first_raw_id")
        self.client_no = {email: i + 1 for i, email in enumerate(self.clients.index)}
        self.client_at = {i + 1: email for i, email in enumerate(self.clients.index)}

    def missing(self, r) -> list[str]:
        out = []
        if r.agent_email not in self.agents.index:
            out.append("agent")
        if (r.neighborhood_name, r.city_name) not in self.hoods:
            out.append("neighborhood")
        if r.property_type not in self.types:
            out.append("property_type")
        if r.client_email not in self.client_no:
            out.append("seller")
        if r.service_type not in RATES:
            out.append("service")
        if r.zip_code not in self.zips:
            out.append("zip_code")
        return out

    def rows(self) -> pd.DataFrame:
        keep = self.s[[not self.missing(r) for r in self.s.itertuples()]].copy()
        n = len(self.client_no)
        buyers = []
        for r in keep.itertuples():
            seller = self.client_no[r.client_email]
            b = (seller + 7 * r.idx) % n + 1
            if b == seller:
                b = (seller + 1) % n + 1
            buyers.append(self.client_at[b])
        keep["buyer_email"] = buyers
        keep["seller_no"] = [self.client_no[e] for e in keep.client_email]
        return keep


@pytest.fixture(scope="module")
def model(spark, odd):
    staged = jobs.staged_feed(spark, odd).toPandas()
    cities = spark.read.parquet(f"{odd}/cities.parquet").toPandas()
    homes = spark.read.parquet(f"{odd}/homes.parquet").toPandas()
    return Model(staged, cities, homes)


def rows_of(df) -> set:
    return {tuple(r) for r in df.collect()}


def test_zip_codes(spark, odd, model):
    assert rows_of(jobs.load_zip_codes(spark, odd)) == set(model.zips.items())


def test_offices(spark, odd, model):
    got = rows_of(jobs.load_offices(spark, odd))
    want = {(name, r.city_name, r.zip_code, name.replace(" ", "").lower() + "@example.com")
            for name, r in model.offices.iterrows()}
    assert got == want


def test_agents_and_clients(spark, odd, model):
    got = rows_of(jobs.load_agents(spark, odd))
    want = {(email, split(r.agent_full_name, 1), split(r.agent_full_name, 2), r.agent_phone, r.office_name)
            for email, r in model.agents.iterrows()}
    assert got == want
    got = rows_of(jobs.load_clients(spark, odd))
    want = {(email, split(r.client_full_name, 1), split(r.client_full_name, 2), r.client_phone,
             r.client_type, r.agent_email) for email, r in model.clients.iterrows()}
    assert got == want


def test_resolve_keys(spark, odd, model):
    got = {r.raw_id: (r.idx, tuple(r.missing), r.commission_pct)
           for r in jobs.resolve_keys(spark, odd).collect()}
    want = {r.raw_id: (r.idx, tuple(model.missing(r)), RATES.get(r.service_type))
            for r in model.s.itertuples()}
    assert got == want


def test_assign_buyers(spark, odd, model):
    rows = model.rows()
    want = set(zip(rows.raw_id, rows.client_email, rows.buyer_email))
    assert rows_of(jobs.assign_buyers(spark, odd)) == want
    assert all(s != b for _, s, b in want) or len(model.client_no) <= 2


def test_properties_listings_and_deals(spark, odd, model):
    rows = model.rows().sort_values("raw_id")
    first_attrs, last_sqft = {}, {}
    for r in rows.itertuples():
        key = (r.property_address, r.zip_code)
        first_attrs.setdefault(key, (r.neighborhood_name, r.city_name, r.property_type, r.bedrooms,
                                     r.bathrooms))
        last_sqft[key] = r.sqft
    want = {k + first_attrs[k] + (last_sqft[k],) for k in first_attrs}
    assert rows_of(jobs.load_properties(spark, odd)) == want

    listings, deals = {}, {}
    for r in rows.itertuples():
        key = (r.property_address, r.zip_code, r.transaction_date)
        status = r.status
        if status == "Closed":
            status = "Sold" if r.service_type in ("Sell", "Buy") else "Rented"
        first = listings.get(key, (r.client_email, r.agent_email, r.service_type))[:3]
        listings[key] = first + (r.asking_price, status)
        if r.status == "Closed":
            closing = r.transaction_date + dt.timedelta(days=int(r.idx % 65 + 18))
            earlier = deals.get(key)
            head = earlier[:3] if earlier else (r.buyer_email, r.agent_email, closing)
            pct_first = earlier[5] if earlier else RATES[r.service_type]
            svc_first = earlier[6] if earlier else r.service_type
            deals[key] = head + (r.agreed_price, closing, pct_first, svc_first, RATES[r.service_type])
    assert rows_of(jobs.load_listings(spark, odd)) == {k + v for k, v in listings.items()}
    want_tx = {k + (v[0], v[1], v[3], v[4], "Closed") for k, v in deals.items()}
    got_tx = {(a, z, d, b, c, p, cd, s) for a, z, d, b, c, p, cd, s in rows_of(jobs.load_transactions(spark, odd))}
    assert got_tx == want_tx

    cent = Decimal("0.01")
    want_rev = set()
    want_exp = set()
    for k, v in deals.items():
        commission = v[3] * v[7] / 100
        first_close = v[2]
        note = f"{v[5].quantize(Decimal('0.1'), ROUND_HALF_UP)}% Commission Revenue ({v[6]})"
        want_rev.add(k + (commission.quantize(cent, ROUND_HALF_UP), first_close, note))
        for name, share in (("Advertising", Decimal("0.60")), ("Home Staging", Decimal("0.25")),
                            ("Legal Fees", Decimal("0.15"))):
            amount = (commission * Decimal("0.08") * share).quantize(cent, ROUND_HALF_UP)
            want_exp.add(k + (name, amount, first_close))
    assert rows_of(jobs.load_revenues(spark, odd)) == want_rev
    assert rows_of(jobs.load_expenses(spark, odd)) == want_exp


def test_open_houses_and_attendees(spark, odd, model):
    rows = model.rows().sort_values("raw_id")
    n = len(model.client_no)
    houses, attendees = {}, set()
    for r in rows.itertuples():
        key = (r.property_address, r.zip_code, r.transaction_date)
        agent = houses.get(key, (r.agent_email,))[0]
        houses[key] = (agent, int(r.idx % 20 + 3))
        for j in range(int(r.idx % 20 + 3)):
            attendees.add(key + (model.client_at[(r.seller_no + 3 * j + r.idx) % n + 1],))
    got = {(a, z, d, agent, count) for a, z, d, _, _, agent, count in rows_of(jobs.load_open_houses(spark, odd))}
    assert got == {k + v for k, v in houses.items()}
    got = {(a, z, d, c) for a, z, d, c, _, _ in rows_of(jobs.load_attendees(spark, odd))}
    assert got == attendees


def test_schools_link_by_zip_or_fallback(spark, odd, model):
    from hearthline.plans import load as L
    zips = sorted(model.zips)
    # made-up seed schools: one at a loaded ZIP (the fallback), one at a ZIP no row has
    params = L.LoadParams(
        seed_schools=(("Hill Academy", "North District", "High", 9.5, zips[0]),
                      ("Nowhere Prep", "North District", "Middle", 7.0, "00000-none")),
        school_zip_map={zips[1]: "Hill Academy", zips[2]: "Nowhere Prep"})
    staged = jobs.staged_feed(spark, odd)
    cities = spark.read.parquet(f"{odd}/cities.parquet")
    homes = spark.read.parquet(f"{odd}/homes.parquet")
    expenses = spark.read.parquet(f"{odd}/expenses.parquet")
    nat = L.build(staged, L.seeds_from_tables(cities, homes, expenses, params), params)
    loaded = {r.school_name for r in nat.schools.collect()}
    assert loaded == {"Hill Academy"}
    links = {(r.address, r.zip_code): r.school_name for r in nat.school_links.collect()}
    props = {(r.address, r.zip_code) for r in nat.properties.collect()}
    # a ZIP mapped to an unloaded school gets no link; every other property links to Hill Academy
    want = {p: "Hill Academy" for p in props if p[1] != zips[2]}
    assert links == want
