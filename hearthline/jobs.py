"""Runnable jobs: each takes a session and a table folder and returns a DataFrame.

A table folder holds ``<table>.parquet`` datasets: the raw feed
(``listing_feed``) and/or a warehouse snapshot (``cities`` ...
``school_links``). Jobs that write (loads, snapshots, deletes, streams) put
their output in a fresh folder under the session's shared
``spark.checkpoint.dir`` unless a folder is given.

Run one from the command line with ``python -m hearthline JOB TABLE_FOLDER``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthline import schema as S
from hearthline.operators import deletes as D
from hearthline.plans import audit as A
from hearthline.plans import comparables
from hearthline.plans import load as L
from hearthline.plans import merges as G
from hearthline.plans import insights as X
from hearthline.plans import pricing as P
from hearthline.plans import price_index, reports, schools, staging
from hearthline.plans import warehouse as W
from hearthline.sources import snapshots
from hearthline.session import prepare_for_feed_plans, work_dir
from hearthline.sources.feed import read_feed_csv, read_feed_table
from hearthline.sources.tables import read_given_tables, read_snapshot_tables, read_table, table_path


def _report(spark: SparkSession, tables_dir: str, fn, *names: str) -> DataFrame:
    return fn(read_snapshot_tables(spark, tables_dir, names))


# --- reports ---------------------------------------------------------------

def agent_profit_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _report(spark, tables_dir, reports.agent_profit_scorecard,
                   "deals", "revenues", "expenses", "agents", "offices")


def buyer_value_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _report(spark, tables_dir, reports.buyer_value_quartiles,
                   "deals", "revenues", "expenses", "client_accounts")


def office_monthly_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _report(spark, tables_dir, reports.office_monthly_growth,
                   "offices", "agents", "deals", "revenues")


def neighborhood_price_per_sqft(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _report(spark, tables_dir, reports.neighborhood_price_per_sqft,
                   "homes", "cities", "listings", "deals")


def listing_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _report(spark, tables_dir, reports.listing_conversion, "listings")


def school_tier_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _report(spark, tables_dir, reports.school_tier_prices,
                   "homes", "school_links", "listings", "deals")


def cross_sell_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _report(spark, tables_dir, reports.cross_sell_candidates,
                   "client_accounts", "listings")


def open_house_turnout(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _report(spark, tables_dir, reports.open_house_turnout,
                   "listings", "open_houses", "deals")


def expense_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _report(spark, tables_dir, reports.expense_breakdown, "expenses")


def state_dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _report(spark, tables_dir, reports.state_dashboard,
                   "cities", "offices", "agents", "deals", "revenues", "expenses")


def comparable_sales(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The closed sales most like each active sale listing."""
    t = read_snapshot_tables(spark, tables_dir, ["listings", "homes", "deals"])
    return comparables.comparable_sales(t["listings"], t["homes"], t["deals"], k)


# --- feed staging ------------------------------------------------------------

def _feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare_for_feed_plans(spark)
    return read_feed_table(spark, tables_dir)


def staged_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging rows of the folder's feed, computed (not written)."""
    return staging.stage(_feed(spark, tables_dir))


def _publish_staging(spark: SparkSession, feed: DataFrame, out_dir: str | None) -> DataFrame:
    out_dir = out_dir or work_dir(spark, "feed_ingest")
    folder = work_dir(spark, "validated")
    staging.validate_lines(feed).write.parquet(table_path(folder, "feed_lines"))
    lines = read_table(spark, folder, "feed_lines")
    snapshots.write_snapshot(spark, out_dir, {"staging_raw_data": staging.stage_validated(lines),
                                              "feed_quarantine": staging.quarantine_validated(lines)})
    return snapshots.read_current(spark, out_dir, ["staging_raw_data"])["staging_raw_data"]


def feed_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate and stage the whole feed; publish staging and quarantine together; return staging.

    A run over the same files into the same folder publishes equal tables again.
    """
    return _publish_staging(spark, _feed(spark, tables_dir), out_dir)


def feed_csv_ingest(spark: SparkSession, files: str | list[str], out_dir: str | None = None) -> DataFrame:
    """``feed_ingest`` of the delivered CSV files that ``files`` names (files, folders or globs).

    Columns are found by each file's header. A file without a required column
    is refused before anything is staged.
    """
    return _publish_staging(spark, read_feed_csv(spark, files), out_dir)


def feed_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.quarantine(_feed(spark, tables_dir))


def listing_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every price and status that a feed listing has had."""
    return staging.listing_history(_feed(spark, tables_dir))


def normalize_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.normalized_states(_feed(spark, tables_dir))


def clean_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.cleaned_prices(_feed(spark, tables_dir))


def row_ordinal(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.line_ordinals(_feed(spark, tables_dir))


def feed_quality_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.quality_profile(_feed(spark, tables_dir))


def agent_office_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.agent_office_conflicts(staged_feed(spark, tables_dir))


# --- the warehouse load, step by step ----------------------------------------------

def load_seeds(spark: SparkSession, tables_dir: str, params: L.LoadParams) -> L.Seeds:
    t = read_snapshot_tables(spark, tables_dir, ["cities", "homes", "expenses"])
    return L.seeds_from_tables(t["cities"], t["homes"], t["expenses"], params)


def _natural(spark: SparkSession, tables_dir: str, params: L.LoadParams = L.LoadParams()) -> L.NaturalLoad:
    """The load's tables by natural keys; staging is written once, because each of them reads it several times."""
    folder = work_dir(spark, "staging")
    staged_feed(spark, tables_dir).write.parquet(table_path(folder, "staging_raw_data"))
    return L.build(read_table(spark, folder, "staging_raw_data"), load_seeds(spark, tables_dir, params), params)


def seed_dimensions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.seed_dimensions(load_seeds(spark, tables_dir, L.LoadParams()))


def seed_lookup_descriptions(spark: SparkSession, tables_dir: str, params: L.LoadParams = L.LoadParams()) -> DataFrame:
    t = read_snapshot_tables(spark, tables_dir, ["homes", "expenses"])
    return L.lookup_descriptions(t["homes"], t["expenses"], params)


def load_zip_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _natural(spark, tables_dir).zip_codes.select("zip_code", "city_name")


def load_neighborhoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _natural(spark, tables_dir).neighborhoods.select("neighborhood_name", "city_name")


def load_offices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _natural(spark, tables_dir).offices.select(
        "office_name", "city_name", "zip_code", "email")


def load_schools(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _natural(spark, tables_dir).schools.select(
        "school_name", "zip_code", "school_level", "rating")


def load_schools_seeded(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Load the school directory and link every loaded property; return the schools with their numbers of properties.

    With an existing warehouse folder of schools in ``root``, only what it lacks is added.
    """
    names = ["school_districts", "schools", "property_schools"]
    root = root or work_dir(spark, "schools")
    stored = snapshots.read_current(spark, root, names) if snapshots.current_snapshot(spark, root) else None
    load = _natural(spark, tables_dir)
    snapshots.write_snapshot(spark, root, schools.load_directory(
        read_table(spark, tables_dir, "school_directory"), load.zip_codes, load.properties, stored))
    loaded = snapshots.read_current(spark, root, names)
    return schools.linked_schools(loaded["schools"], loaded["property_schools"])


def load_agents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _natural(spark, tables_dir).agents.select(
        "email", "first_name", "last_name", "phone", "office_name")


def load_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _natural(spark, tables_dir).clients.select(
        "email", "first_name", "last_name", "phone", "client_type", "assigned_agent_email")


def load_assignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _natural(spark, tables_dir).assignments.select(
        "client_email", "agent_email", "service_name", "status")


def resolve_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _natural(spark, tables_dir).resolved.select("raw_id", "idx", "missing", "commission_pct")


def assign_buyers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _natural(spark, tables_dir).loadable.select(
        "raw_id", F.col("client_email").alias("seller_email"), "buyer_email")


def load_properties(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _natural(spark, tables_dir).properties.select(
        "address", "zip_code", "neighborhood_name", "city_name", "property_type", "bedrooms",
        "bathrooms", "sqft")


def load_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _natural(spark, tables_dir).features.select(
        "address", "zip_code", "feature_name", "feature_value")


def link_schools(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _natural(spark, tables_dir).school_links.select(
        "address", "zip_code", "school_name", "distance_miles")


def load_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _natural(spark, tables_dir).listings.select(
        "address", "zip_code", "list_date", "seller_email", "agent_email", "service_name",
        "asking_price", "status")


def load_appointments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _natural(spark, tables_dir).appointments.select(
        "buyer_email", "address", "zip_code", "list_date", "appointment_datetime", "agent_email",
        "appointment_type", "status")


def load_open_houses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _natural(spark, tables_dir).open_houses.select(
        "address", "zip_code", "list_date", "start_time", "end_time", "agent_email",
        "attendees_count")


def load_attendees(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _natural(spark, tables_dir).attendees.select(
        "address", "zip_code", "list_date", "client_email", "signed_in_at", "interest_level")


def load_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _natural(spark, tables_dir).transactions.select(
        "address", "zip_code", "list_date", "buyer_email", "closing_agent_email", "agreed_price",
        "closing_date", "status")


def load_participants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _natural(spark, tables_dir).participants.select(
        "address", "zip_code", "list_date", "client_email", "role", "notes")


def load_revenues(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _natural(spark, tables_dir).revenues.select(
        "address", "zip_code", "list_date", "amount", "revenue_date", "notes")


def load_expenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _natural(spark, tables_dir).expenses.select(
        "address", "zip_code", "list_date", "category_name", "amount", "expense_date")


# --- whole loads ---------------------------------------------------------------------

def _row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    return snapshots.row_counts(tables)


def warehouse_initial_load(spark: SparkSession, tables_dir: str, root: str | None = None,
                           params: L.LoadParams = L.LoadParams(), set_aside: bool = True) -> DataFrame:
    """Build the normalised warehouse from the folder's feed into a new, empty warehouse root.

    Rows whose lookups fail are set aside (``load_rejects``) unless
    ``set_aside`` is False, in which case they stop the load.
    """
    root = root or work_dir(spark, "warehouse")
    staged = staged_feed(spark, tables_dir)
    _, tables = W.run_load(spark, staged, load_seeds(spark, tables_dir, params), root, params,
                           set_aside=set_aside)
    return _row_counts(tables)


def warehouse_incremental_load(spark: SparkSession, tables_dir: str, root: str | None = None,
                               params: L.LoadParams = L.LoadParams(),
                               cutoff: str | None = None) -> DataFrame:
    """Load the files delivered before ``cutoff``, then merge the later ones in without a reset.

    The default cutoff is the middle delivered file. Returns the published
    snapshot's row counts.
    """
    root = root or work_dir(spark, "warehouse")
    feed = _feed(spark, tables_dir)
    cutoff = cutoff if cutoff is not None else staging.middle_file(feed)
    early, late = G.split_feed(feed, cutoff)
    seeds = load_seeds(spark, tables_dir, params)
    W.incremental_load(spark, root, early, seeds, params)
    W.incremental_load(spark, root, late, seeds, params)
    return _row_counts(snapshots.read_current(spark, root, S.WAREHOUSE_TABLES))


def warehouse_delivery(spark: SparkSession, tables_dir: str, files: list[str] | None = None, root: str | None = None,
                       params: L.LoadParams = L.LoadParams()) -> DataFrame:
    """Merge one delivery into the warehouse under ``root``, which may be new; returns its row counts.

    ``files`` are delivered CSV files or folders of them; without any, the
    folder's ``listing_feed`` table is the delivery. Stored ids are kept and no
    stored row is removed. Seeds come from ``tables_dir``.
    """
    root = root or work_dir(spark, "warehouse")
    lines = _feed(spark, tables_dir) if not files else read_feed_csv(spark, files)
    W.incremental_load(spark, root, lines, load_seeds(spark, tables_dir, params), params)
    return _row_counts(snapshots.read_current(spark, root, S.WAREHOUSE_TABLES))


def warehouse_reset_load(spark: SparkSession, tables_dir: str, root: str | None = None,
                         params: L.LoadParams = L.LoadParams()) -> DataFrame:
    """Replace the whole warehouse by a load of the feed from scratch, with ids from 1.

    Readers see the old snapshot until the new one is complete.
    """
    return warehouse_initial_load(spark, tables_dir, root=root, params=params)


def reset_warehouse(spark: SparkSession, root: str) -> str:
    """Publish a snapshot in which every normalised table is empty; a later load starts ids at 1."""
    return snapshots.write_snapshot(spark, root, W.empty_warehouse(spark))


# --- snapshots ------------------------------------------------------------------------

def publish_snapshot(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Write the folder's eleven tables as one new snapshot and publish it; counts read back."""
    root = root or work_dir(spark, "snapshots")
    snapshots.write_snapshot(spark, root, read_snapshot_tables(spark, tables_dir))
    return _row_counts(snapshots.read_current(spark, root, S.SNAPSHOT_TABLES))


def reset_tables(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Publish every given table emptied; report its row count and the next id it would give."""
    root = root or work_dir(spark, "snapshots")
    given = read_snapshot_tables(spark, tables_dir)
    snapshots.write_snapshot(spark, root, {name: df.limit(0) for name, df in given.items()})
    published = snapshots.read_current(spark, root, S.SNAPSHOT_TABLES)
    rows = []
    for name, df in published.items():
        first = df.columns[0]
        stats = df.agg(F.count(F.lit(1)), F.coalesce(F.max(first), F.lit(0)) + 1).first()
        rows.append((name, stats[0], stats[1]))
    return spark.createDataFrame(rows, "table_name string, row_count long, next_id long").orderBy("table_name")


def report_suite(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the ten reports on one snapshot, write each as a sorted table, return row counts."""
    out_dir = out_dir or work_dir(spark, "reports")
    tables = read_snapshot_tables(spark, tables_dir)
    counts = []
    for name, fn in reports.REPORTS.items():
        fn(tables).write.mode("errorifexists").parquet(table_path(out_dir, name))
        counts.append((name, read_table(spark, out_dir, name).count()))
    return spark.createDataFrame(counts, "report_name string, row_count long")


def warehouse_report_suite(spark: SparkSession, tables_dir: str, root: str | None = None,
                           params: L.LoadParams = L.LoadParams()) -> DataFrame:
    """Load the folder's feed into a new warehouse, then run the ten reports on what it published."""
    root = root or work_dir(spark, "warehouse")
    warehouse_initial_load(spark, tables_dir, root=root, params=params)
    view = W.report_view(snapshots.read_current(spark, root, S.WAREHOUSE_TABLES))
    out_dir = f"{root}/reports-{snapshots.current_snapshot(spark, root)}"
    counts = []
    for name, fn in reports.REPORTS.items():
        fn(view).write.mode("errorifexists").parquet(table_path(out_dir, name))
        counts.append((name, read_table(spark, out_dir, name).count()))
    return spark.createDataFrame(counts, "report_name string, row_count long")


# --- merges -----------------------------------------------------------------------------

def insert_missing(spark: SparkSession, tables_dir: str) -> DataFrame:
    clients = read_snapshot_tables(spark, tables_dir, ["client_accounts"])["client_accounts"]
    return G.new_sellers(clients, staged_feed(spark, tables_dir))


def upsert_rows(spark: SparkSession, tables_dir: str, cutoff: str | None = None) -> DataFrame:
    """Staging built from earlier deliveries, merged with the later ones (cutoff: default mid-feed)."""
    feed = _feed(spark, tables_dir)
    cutoff = cutoff if cutoff is not None else staging.middle_file(feed)
    early, late = G.split_feed(feed, cutoff)
    return G.merge_staging(staging.stage(early), late)


def merge_change_summary(spark: SparkSession, tables_dir: str, cutoff: str | None = None) -> DataFrame:
    feed = _feed(spark, tables_dir)
    cutoff = cutoff if cutoff is not None else staging.middle_file(feed)
    early, late = G.split_feed(feed, cutoff)
    return G.change_summary(staging.stage(early), late)


def upsert_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    homes = read_snapshot_tables(spark, tables_dir, ["homes"])["homes"]
    return G.merge_homes(homes, staged_feed(spark, tables_dir))


def assign_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    homes = read_snapshot_tables(spark, tables_dir, ["homes"])["homes"]
    return G.new_home_ids(homes, staged_feed(spark, tables_dir))


def attach_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    homes = read_snapshot_tables(spark, tables_dir, ["homes"])["homes"]
    return G.home_keys(homes, staged_feed(spark, tables_dir))


def merge_property_spellings(spark: SparkSession, tables_dir: str, root: str | None = None,
                             params: L.LoadParams = L.LoadParams()) -> DataFrame:
    """Load the feed with one spelling for each home and publish the warehouse; returns the homes that had several."""
    folder = work_dir(spark, "spellings")
    load = _natural(spark, tables_dir, params)
    G.home_spellings(load.loadable).write.parquet(table_path(folder, "home_spellings"))
    homes = read_table(spark, folder, "home_spellings")
    W.run_load(spark, G.with_kept_spelling(load.staged, load.loadable, homes), load.seeds,
               root or work_dir(spark, "merged_properties"), params, set_aside=True)
    return homes


def merge_client_accounts(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Merge each person's accounts into one and publish the changed tables; returns the removed accounts."""
    tables = read_snapshot_tables(spark, tables_dir, ["client_accounts", "listings", "deals"])
    folder = work_dir(spark, "identities")
    client_identity_clusters(spark, tables_dir).write.parquet(table_path(folder, "clusters"))
    report, merged = G.merge_accounts(read_table(spark, folder, "clusters"), tables)
    snapshots.write_snapshot(spark, root or work_dir(spark, "merged_accounts"), merged)
    return report


# --- audits and deletes ----------------------------------------------------------------

def check_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.check_columns(read_given_tables(spark, tables_dir))


def check_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.check_unique(read_snapshot_tables(spark, tables_dir))


def check_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.check_references(read_snapshot_tables(spark, tables_dir))


def warehouse_integrity_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.integrity_audit(read_given_tables(spark, tables_dir))


def reopened_listing_deals(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_snapshot_tables(spark, tables_dir, ["listings", "deals"])
    return A.reopened_listing_deals(t["listings"], t["deals"])


def deal_ledger_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_snapshot_tables(spark, tables_dir, ["deals", "revenues", "expenses"])
    return A.deal_ledger_gaps(t["deals"], t["revenues"], t["expenses"])


def commission_audit(spark: SparkSession, tables_dir: str, params: L.LoadParams = L.LoadParams()) -> DataFrame:
    """Closed deals whose booked commission differs from the service's rate."""
    t = read_snapshot_tables(spark, tables_dir, ["deals", "listings", "revenues"])
    return A.commission_audit(t["deals"], t["listings"], t["revenues"], params.services)


def feed_warehouse_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where the listings of the warehouse and of its feed disagree."""
    t = read_snapshot_tables(spark, tables_dir, ["listings", "homes"])
    return A.feed_differences(load_listings(spark, tables_dir), t["listings"], t["homes"])


def _publish_changed(spark: SparkSession, tables: dict[str, DataFrame],
                     changed: dict[str, DataFrame], root: str) -> None:
    snapshots.write_snapshot(spark, root, {**tables, **changed})


def delete_restrict(spark: SparkSession, tables_dir: str, office_id: int = 1,
                    root: str | None = None) -> DataFrame:
    """Request to delete every agent of one office; refused whole when any agent is referenced."""
    tables = read_snapshot_tables(spark, tables_dir)
    requested = tables["agents"].filter(F.col("office_id") == office_id).select("agent_id")
    report = A.agent_blockers(requested, tables)
    if report.filter(F.size("blocking_tables") > 0).limit(1).count() == 0:
        _, changed = A.delete_agents(requested, tables)
        _publish_changed(spark, tables, changed, root or work_dir(spark, "deletes"))
    return report


def delete_cascade(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Delete cancelled deals and expired unreferenced listings with their dependants."""
    tables = read_snapshot_tables(spark, tables_dir)
    deleted, changed = A.cancelled_and_dead(tables)
    _publish_changed(spark, tables, changed, root or work_dir(spark, "deletes"))
    return deleted


def delete_set_null(spark: SparkSession, tables_dir: str, root: str | None = None,
                    agent_ids: list[int] | None = None) -> DataFrame:
    """Delete agents, drop their open houses and unassign their clients; returns the affected rows.

    By default the agents that nothing references go. A request for
    ``agent_ids`` is refused whole when a listing or deal references any of
    them: then nothing is published, and no row is affected.
    """
    tables = read_snapshot_tables(spark, tables_dir)
    if agent_ids is None:
        requested = A.unreferenced_agents(tables)
    else:
        requested = tables["agents"].filter(F.col("agent_id").isin(agent_ids)).select("agent_id")
        if not A.agent_blockers(requested, tables).filter(F.size("blocking_tables") > 0).isEmpty():
            return A.delete_agents(requested.limit(0), tables)[0]
    affected, changed = A.delete_agents(requested, tables)
    _publish_changed(spark, tables, changed, root or work_dir(spark, "deletes"))
    return affected


def delete_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What deleting each single row of the report tables would do; nothing is changed.

    One row per row of the eleven tables: the tables whose rows forbid the
    delete, the number of rows that would go, and of rows that would lose a reference.
    """
    tables = read_snapshot_tables(spark, tables_dir)
    requests = D.all_rows(tables).select(F.struct("table_name", "row_id").alias("request"), "table_name", "row_id")
    return D.plan_deletes(tables, S.SNAPSHOT_REFERENCES, requests).judged().select("request.*", "blocked_by", "deleted_rows", "cleared_rows")


def delete_rows(spark: SparkSession, root: str, rows: DataFrame) -> DataFrame:
    """Delete rows (table_name, row_id) of any tables of the warehouse under ``root``, all or none.

    Returns one row: the tables whose rows forbid it (then nothing is published),
    and the numbers of deleted rows and of rows that lost a reference. Only
    changed tables are written. If another job publishes first, the request is
    judged again on what it published.
    """
    def attempt() -> DataFrame:
        base = snapshots.current_version(spark, root)
        tables = base.read(spark, root, S.WAREHOUSE_TABLES)
        plan = D.plan_deletes(tables, S.WAREHOUSE_REFERENCES, rows.select(F.lit(1).alias("request"), "table_name", "row_id"))
        verdict = plan.judged().drop("request")
        outcome = verdict.collect()
        if outcome and not outcome[0].blocked_by:
            snapshots.write_snapshot(spark, root, D.apply_plan(tables, plan), base)
        return spark.createDataFrame(outcome, verdict.schema)

    return snapshots.retry_conflicts(attempt)


# --- approximate summaries, identities and prices -------------------------------------

def approx_buyer_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_snapshot_tables(spark, tables_dir, ["offices", "agents", "deals"])
    return X.approx_buyer_reach(t["deals"], t["agents"], t["offices"])


def approx_ppsf_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_snapshot_tables(spark, tables_dir, ["homes", "cities", "listings", "deals"])
    return X.approx_ppsf_median(t["deals"], t["listings"], t["homes"], t["cities"])


def repeat_sales_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How sale prices move from quarter to quarter, measured on homes sold more than once."""
    t = read_snapshot_tables(spark, tables_dir, ["deals", "listings"])
    return price_index.repeat_sales_index(t["deals"], t["listings"])


def client_identity_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    clients = read_snapshot_tables(spark, tables_dir, ["client_accounts"])["client_accounts"]
    return X.client_identity_clusters(clients, _feed(spark, tables_dir))


def closing_price_model(spark: SparkSession, tables_dir: str, model_dir: str | None = None,
                        seed: int = 42) -> DataFrame:
    """Fit on closed sales (reporting held-out error), save the model, predict active listings."""
    t = read_snapshot_tables(spark, tables_dir, ["deals", "listings", "homes"])
    fitted = P.fit(P.training_rows(t["deals"], t["listings"], t["homes"]), seed=seed)
    P.save(spark, fitted, model_dir or work_dir(spark, "closing_price_model"))
    print(f"closing_price_model: held-out median absolute percentage error {fitted.holdout_mdape:.4f}")
    return P.predict_active(fitted, t["listings"], t["homes"])
