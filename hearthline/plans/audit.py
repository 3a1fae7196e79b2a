"""Warehouse audits and deletes over a snapshot's tables.

* integrity: NOT NULL and length rules, duplicate keys, dangling references;
* consistency findings the reports are sensitive to: reopened listings that
  keep a closed deal, and deals whose ledger (revenue, expenses) disagrees
  with their status;
* deletes under the schema's restrict, cascade and set-null rules, returning
  what was (or would be) touched and, when allowed, the changed tables.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthline import schema as S
from hearthline.operators import integrity as I

Tables = Mapping[str, DataFrame]


def check_columns(tables: Tables) -> DataFrame:
    return I.check_columns(tables, S.snapshot_required, S.snapshot_limit, S.snapshot_schema)


def check_unique(tables: Tables) -> DataFrame:
    return I.check_unique(tables, S.snapshot_keys())


def check_references(tables: Tables) -> DataFrame:
    return I.check_references(tables, S.SNAPSHOT_REFERENCES)


def integrity_audit(tables: Tables) -> DataFrame:
    """Every violation of the snapshot's rules; no row means a consistent warehouse.

    ``column_names`` joins the checked columns with ',' in declared order.
    """
    return I.audit(tables, S.snapshot_required, S.snapshot_limit, S.snapshot_keys(),
                   S.SNAPSHOT_REFERENCES, declared=S.snapshot_schema)


def reopened_listing_deals(listings: DataFrame, deals: DataFrame) -> DataFrame:
    """Listings back on the market (not Sold or Rented) that still carry a closed deal."""
    open_listings = listings.filter(~F.col("status").isin("Sold", "Rented")).select(
        "listing_id", F.col("status").alias("listing_status"))
    closed = deals.filter(F.col("status") == "Closed").select("listing_id", "transaction_id",
                                                              "closing_date")
    return open_listings.join(closed, "listing_id").orderBy("listing_id")


def deal_ledger_gaps(deals: DataFrame, revenues: DataFrame, expenses: DataFrame) -> DataFrame:
    """Closed deals missing revenue or expenses, and unclosed deals with ledger rows."""
    rev = revenues.groupBy("transaction_id").agg(F.count(F.lit(1)).alias("revenue_rows"))
    exp = expenses.groupBy("transaction_id").agg(F.count(F.lit(1)).alias("expense_rows"))
    rows = (deals.select("transaction_id", "status")
            .join(rev, "transaction_id", "left").join(exp, "transaction_id", "left")
            .fillna(0, ["revenue_rows", "expense_rows"]))
    closed = F.col("status") == "Closed"
    gap = (closed & ((F.col("revenue_rows") == 0) | (F.col("expense_rows") == 0))) | \
          (~closed & ((F.col("revenue_rows") > 0) | (F.col("expense_rows") > 0)))
    return (rows.filter(gap)
            .select("transaction_id", "status", F.col("revenue_rows").cast("long"),
                    F.col("expense_rows").cast("long"))
            .orderBy("transaction_id"))


def commission_audit(deals: DataFrame, listings: DataFrame, revenues: DataFrame, rates: Sequence[tuple[str, Decimal]]) -> DataFrame:
    """Closed deals whose booked revenue isn't the commission that the listing's service asks for.

    ``rates`` are (service, percent); deals of other services have no expected
    amount and no row. A deal without revenue rows has booked nothing.
    """
    booked = revenues.groupBy("transaction_id").agg(F.sum("amount").alias("booked"))
    percent = F.try_element_at(F.create_map(*[F.lit(x) for pair in rates for x in pair]), F.col("service_type"))
    rows = (deals.filter(F.col("status") == "Closed").join(listings.select("listing_id", percent.alias("percent")), "listing_id")
            .filter("percent IS NOT NULL").join(booked, "transaction_id", "left"))
    expected = F.round(F.col("agreed_price") * F.col("percent") / F.lit(100).cast("decimal(3,0)"), 2).cast("decimal(12,2)")
    return (rows.select("transaction_id", "closing_agent_id", expected.alias("expected_amount"),
                        F.coalesce("booked", F.lit(0)).cast("decimal(22,2)").alias("booked_amount"))
            .withColumn("difference", (F.col("booked_amount") - F.col("expected_amount")).cast("decimal(22,2)"))
            .filter("difference != 0"))


def feed_differences(feed_listings: DataFrame, listings: DataFrame, homes: DataFrame) -> DataFrame:
    """Listings that only the feed or only the warehouse has, or whose price or status differ between them.

    They match by address, ZIP code and list date; a listing without a home matches none.
    """
    key = ["address", "zip_code", "list_date"]
    stored = (listings.join(homes.select("property_id", "address", "zip_code"), "property_id", "left")
              .select(*key, "listing_id", F.col("asking_price").alias("warehouse_price"), F.col("status").alias("warehouse_status")))
    feed = feed_listings.select(*key, F.lit(True).alias("in_feed"), F.col("asking_price").alias("feed_price"), F.col("status").alias("feed_status"))
    same = F.col("feed_price").eqNullSafe(F.col("warehouse_price")) & F.col("feed_status").eqNullSafe(F.col("warehouse_status"))
    kind = (F.when(F.col("listing_id").isNull(), "missing_in_warehouse").when(F.col("in_feed").isNull(), "missing_in_feed")
            .when(~same, "values_differ"))
    return (stored.join(feed, key, "full").withColumn("difference", kind).filter("difference IS NOT NULL")
            .select(*key, "listing_id", "difference", "feed_price", "warehouse_price", "feed_status", "warehouse_status"))


# --- deletes -------------------------------------------------------------------------

AGENT_RESTRICTS = {"deals": "closing_agent_id", "listings": "agent_id"}


def agent_blockers(agents_requested: DataFrame, tables: Tables) -> DataFrame:
    """For each requested agent, the tables (deals, listings) that still reference it."""
    blockers = {name: (tables[name], col) for name, col in AGENT_RESTRICTS.items()}
    return I.blocked_deletes(agents_requested.select("agent_id"), "agent_id", blockers).select(
        "agent_id", "blocking_tables")


def delete_agents(requested: DataFrame, tables: Tables) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Delete agents with their cascades (open houses) and cleared client assignments.

    Returns (affected rows as table_name, row_id, action) and the changed tables.
    """
    gone = requested.select("agent_id").distinct()
    open_houses = tables["open_houses"]
    dropped_oh = I.rows_referencing(open_houses, "agent_id", gone, "agent_id")
    clients = tables["client_accounts"]
    cleared = I.rows_referencing(clients, "assigned_agent_id", gone, "agent_id")
    affected = (gone.select(F.lit("agents").alias("table_name"), F.col("agent_id").alias("row_id"),
                            F.lit("deleted").alias("action"))
                .unionByName(dropped_oh.select(F.lit("open_houses").alias("table_name"),
                                               F.col("open_house_id").alias("row_id"),
                                               F.lit("deleted").alias("action")))
                .unionByName(cleared.select(F.lit("client_accounts").alias("table_name"),
                                            F.col("client_id").alias("row_id"),
                                            F.lit("set_null").alias("action"))))
    changed = {
        "agents": I.without(tables["agents"], gone, "agent_id"),
        "open_houses": I.without(open_houses, dropped_oh, "open_house_id"),
        "client_accounts": I.set_null(clients, "assigned_agent_id", gone, "agent_id"),
    }
    return affected, changed


def unreferenced_agents(tables: Tables) -> DataFrame:
    """Agents that no listing and no deal references."""
    agents = tables["agents"].select("agent_id")
    for name, col in AGENT_RESTRICTS.items():
        agents = agents.join(tables[name].select(F.col(col).alias("agent_id")), "agent_id", "left_anti")
    return agents


def cancelled_and_dead(tables: Tables) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Delete cancelled deals, then expired listings no remaining deal references, with dependants."""
    deals, listings = tables["deals"], tables["listings"]
    gone_deals = deals.filter(F.col("status") == "Cancelled").select("transaction_id")
    kept_deals = I.without(deals, gone_deals, "transaction_id")
    gone_listings = (listings.filter(F.col("status") == "Expired").select("listing_id")
                     .join(kept_deals.select("listing_id"), "listing_id", "left_anti"))
    gone_rev = I.rows_referencing(tables["revenues"], "transaction_id", gone_deals, "transaction_id")
    gone_exp = I.rows_referencing(tables["expenses"], "transaction_id", gone_deals, "transaction_id")
    gone_oh = I.rows_referencing(tables["open_houses"], "listing_id", gone_listings, "listing_id")

    def tag(df: DataFrame, table: str, col: str) -> DataFrame:
        return df.select(F.lit(table).alias("table_name"), F.col(col).cast("long").alias("row_id"))

    deleted = (tag(gone_deals, "deals", "transaction_id")
               .unionByName(tag(gone_rev, "revenues", "revenue_id"))
               .unionByName(tag(gone_exp, "expenses", "expense_id"))
               .unionByName(tag(gone_listings, "listings", "listing_id"))
               .unionByName(tag(gone_oh, "open_houses", "open_house_id")))
    changed = {
        "deals": kept_deals,
        "revenues": I.without(tables["revenues"], gone_rev, "revenue_id"),
        "expenses": I.without(tables["expenses"], gone_exp, "expense_id"),
        "listings": I.without(listings, gone_listings, "listing_id"),
        "open_houses": I.without(tables["open_houses"], gone_oh, "open_house_id"),
    }
    return deleted, changed
