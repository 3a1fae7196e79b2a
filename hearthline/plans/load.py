"""The feed load: from staging rows to the warehouse's dimension and fact rows.

Every step is a whole-table DataFrame transform over the staging table ``S``
(one typed row per raw_id). Entities are described by their natural keys
(emails, addresses, names); :mod:`hearthline.plans.warehouse` later gives
them dense ids and writes the normalised tables.

Rules shared by all steps:

* when several staged rows describe one entity, its *fixed* attributes come
  from the row with the lowest ``raw_id`` and its *updatable* attributes from
  the row with the highest, using ``min_by`` / ``max_by`` aggregates that
  combine map-side (a hot key never lands whole in one task);
* text is compared exactly, so case or spacing variants are distinct keys;
* values the feed does not carry (buyers, showings, turnout, closing dates,
  costs) are derived by fixed formulas from a row's position ``idx`` in
  ascending raw_id order and from the clients' numbering; the formulas'
  constants are parameters of :class:`LoadParams`.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from decimal import Decimal
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthline.functions.cleanse import split_name
from hearthline.operators.merge import assign_ids
from hearthline.operators.ordinal import with_ordinal
from hearthline.session import work_dir
from hearthline.sources.tables import materialized, read_table, table_path

LISTING_KEY = ["property_address", "zip_code", "list_date"]
PROPERTY_KEY = ["property_address", "zip_code"]
# What lookups and facts need of a staged row; names and phone numbers go into agents and clients only.
FACT_COLUMNS = ["raw_id", *PROPERTY_KEY, "city_name", "neighborhood_name", "property_type", "bedrooms", "bathrooms", "sqft",
                "asking_price", "agreed_price", "transaction_date", "status", "agent_email", "client_email", "service_type"]
# Clients in one array of :func:`client_pages`.
PAGE = 128


@dataclass(frozen=True)
class LoadParams:
    """Seeds and constants of the load."""

    # Services and their commission in percent.
    services: tuple = (("Sell", Decimal("5.00")), ("Buy", Decimal("2.50")), ("Lease", Decimal("15.00")))
    # Lookup names and their descriptions; names without one are stored with none.
    property_types: tuple = (("Condo", "Condominium"), ("Co-op", "Cooperative Apartment"), ("Single Family", "Single Family Home"),
                             ("Townhouse", "Townhouse Structure"), ("Multi-Family", "Multi-Family Residential"))
    expense_categories: tuple = (("Marketing & Ads", "Digital and print advertising"),
                                 ("Staging & Interior", "Home staging and interior preparation"),
                                 ("Legal & Administrative", "Contract and legal representation fees"),
                                 ("Inspection & Appraisal", "Property condition inspections"),
                                 ("Title & Escrow", "Title search and closing escrow fees"))
    # (district_name, city_name, state_abbr)
    school_districts: tuple = ()
    # (school_name, district_name, school_level, rating, zip_code); the first is the fallback.
    seed_schools: tuple = ()
    # ZIP code -> school_name of the school a property in that ZIP is linked to.
    school_zip_map: dict = field(default_factory=dict)
    fallback_school: bool = True
    school_distance_miles: Decimal = Decimal("0.40")
    email_domain: str = "example.com"
    office_address: str = "Address not given"
    office_phone: str = "555-0134"
    # Cost lines of a deal: category and share of the cost budget.
    expense_shares: tuple = (("Advertising", Decimal("0.60")), ("Home Staging", Decimal("0.25")),
                             ("Legal Fees", Decimal("0.15")))
    cost_rate: Decimal = Decimal("0.08")
    features: tuple = (("HVAC System", "Central Air"), ("Flooring", "Hardwood Oak"))
    # Formula constants: buyer rotation step, attendee rotation step, turnout
    # and closing-delay moduli and bases, and event offsets.
    buyer_step: int = 7
    attendee_step: int = 3
    turnout_modulus: int = 20
    turnout_base: int = 3
    close_modulus: int = 65
    close_base_days: int = 18
    showing_days: int = 5
    open_house_days: int = 10
    open_house_hours: int = 3
    sign_in_hours: int = 1
    showing_type: str = "In-Person Showing"
    showing_status: str = "Completed"
    showing_note: str = "Showing held"
    interest_level: str = "High"
    participant_role: str = "Buyer"
    participant_note: str = "Primary Purchaser"
    assignment_status: str = "Active"


CLOSED = "Closed"


def _first(cols: list[str], order: str = "raw_id") -> Column:
    return F.min_by(F.struct(*cols), F.col(order))


def _last(cols: list[str], order: str = "raw_id") -> Column:
    return F.max_by(F.struct(*cols), F.col(order))


# --- seeds ------------------------------------------------------------------

@dataclass
class Seeds:
    states: DataFrame            # state_abbr, state_name
    cities: DataFrame            # city_name, state_abbr
    services: DataFrame          # service_name, default_commission_pct
    property_types: DataFrame    # type_name, description
    expense_categories: DataFrame  # category_name, description
    school_districts: DataFrame  # district_name, city_name, state_abbr
    schools: DataFrame           # school_name, district_name, school_level, rating, zip_code, position


def described(name: str, descriptions: tuple) -> Column:
    """The description of the lookup name in column ``name``; null if it has none."""
    if not descriptions:
        return F.lit(None).cast("string")
    return F.try_element_at(F.create_map(*[F.lit(text) for pair in descriptions for text in pair]), F.col(name))


def lookup_descriptions(homes: DataFrame, expenses: DataFrame, params: LoadParams = LoadParams()) -> DataFrame:
    """(dimension, name, description) of every property type and expense category, seeded or in use."""
    parts = []
    for dimension, used, seeded in (("property_type", homes.select(F.col("property_type").alias("name")), params.property_types),
                                    ("expense_category", expenses.select(F.col("category_name").alias("name")), params.expense_categories)):
        names = used.unionByName(homes.sparkSession.createDataFrame([(name,) for name, _ in seeded], "name string"))
        parts.append(names.dropna().distinct().select(F.lit(dimension).alias("dimension"), "name", described("name", seeded).alias("description")))
    return parts[0].unionByName(parts[1])


def seeds_from_tables(cities: DataFrame, homes: DataFrame, expenses: DataFrame,
                      params: LoadParams = LoadParams()) -> Seeds:
    """Fixed lookup rows: states and cities from a city table, property types and
    expense categories from the vocabularies in use, services and schools from parameters."""
    spark = cities.sparkSession
    states = cities.groupBy("state_abbr").agg(F.min("state_name").alias("state_name"))
    seed_cities = cities.select("city_name", "state_abbr").distinct()
    services = spark.createDataFrame(list(params.services),
                                     "service_name string, default_commission_pct decimal(5,2)")
    types = homes.select(F.col("property_type").alias("type_name")).distinct().withColumn(
        "description", described("type_name", params.property_types))
    categories = expenses.select("category_name").distinct().withColumn(
        "description", described("category_name", params.expense_categories))
    districts = spark.createDataFrame(list(params.school_districts),
                                      "district_name string, city_name string, state_abbr string")
    schools = spark.createDataFrame(
        [(s[0], s[1], s[2], Decimal(str(s[3])) if s[3] is not None else None, s[4], i + 1)
         for i, s in enumerate(params.seed_schools)],
        "school_name string, district_name string, school_level string, rating decimal(3,1), "
        "zip_code string, position int")
    return Seeds(states, seed_cities, services, types, categories, districts, schools)


def seed_dimensions(seeds: Seeds) -> DataFrame:
    """All seeded lookup rows as (dimension, natural_key, value, id); ids follow the key order."""
    null_value = F.lit(None).cast("decimal(5,2)")
    parts = [
        seeds.states.select(F.lit("state").alias("dimension"), F.col("state_abbr").alias("natural_key"),
                            null_value.alias("value")),
        seeds.cities.select(F.lit("city"), F.concat_ws("|", "city_name", "state_abbr"), null_value),
        seeds.services.select(F.lit("service"), F.col("service_name"),
                              F.col("default_commission_pct").cast("decimal(5,2)")),
        seeds.property_types.select(F.lit("property_type"), F.col("type_name"), null_value),
        seeds.expense_categories.select(F.lit("expense_category"), F.col("category_name"), null_value),
        seeds.school_districts.select(F.lit("school_district"), F.col("district_name"), null_value),
    ]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionAll(part.toDF(*rows.columns))
    # Seed vocabularies are small and bounded; the window is per dimension.
    ids = F.row_number().over(Window.partitionBy("dimension").orderBy("natural_key"))
    return rows.withColumn("id", ids.cast("long"))


# --- dimensions from staging ---------------------------------------------------

def seeded_city_rows(staged: DataFrame, seeds: Seeds) -> DataFrame:
    names = seeds.cities.select("city_name").distinct()
    return staged.join(names, "city_name", "left_semi")


def zip_codes(staged: DataFrame, seeds: Seeds) -> DataFrame:
    """One row per ZIP seen with a seeded city; the city of its first row."""
    rows = seeded_city_rows(staged, seeds)
    return (rows.groupBy("zip_code")
            .agg(F.min_by("city_name", "raw_id").alias("city_name"), F.min("raw_id").alias("first_raw_id")))


def neighborhoods(staged: DataFrame, seeds: Seeds) -> DataFrame:
    """One row per (neighborhood_name, city_name) seen with a seeded city."""
    rows = seeded_city_rows(staged, seeds)
    return (rows.groupBy("neighborhood_name", "city_name")
            .agg(F.min("raw_id").alias("first_raw_id")))


def offices(staged: DataFrame, seeds: Seeds, zips: DataFrame, params: LoadParams) -> DataFrame:
    """One office per name, located by its first row's property (a seeded city and loaded ZIP)."""
    rows = (seeded_city_rows(staged, seeds)
            .join(zips.select("zip_code"), "zip_code", "left_semi"))
    firsts = rows.groupBy("office_name").agg(_first(["city_name", "zip_code"]).alias("f"),
                                             F.min("raw_id").alias("first_raw_id"))
    email = F.concat(F.lower(F.replace(F.col("office_name"), F.lit(" "), F.lit(""))),
                     F.lit("@" + params.email_domain))
    return firsts.select("office_name", "f.city_name", "f.zip_code", email.alias("email"),
                         F.lit(params.office_address).alias("address"),
                         F.lit(params.office_phone).alias("phone"), "first_raw_id")


def schools(seeds: Seeds, zips: DataFrame) -> DataFrame:
    """Seed schools whose ZIP code was loaded."""
    return seeds.schools.join(zips.select("zip_code"), "zip_code", "left_semi")


def agents(staged: DataFrame, offices_df: DataFrame) -> DataFrame:
    """One agent per email among rows of loaded offices, from its first row."""
    rows = staged.join(offices_df.select("office_name"), "office_name", "left_semi")
    firsts = rows.groupBy("agent_email").agg(
        _first(["agent_full_name", "agent_phone", "office_name"]).alias("f"),
        F.min("raw_id").alias("first_raw_id"))
    return firsts.select(F.col("agent_email").alias("email"),
                         split_name("f.agent_full_name", 1).alias("first_name"),
                         split_name("f.agent_full_name", 2).alias("last_name"),
                         F.col("f.agent_phone").alias("phone"),
                         F.col("f.office_name").alias("office_name"), "first_raw_id")


def clients(staged: DataFrame, agents_df: DataFrame) -> DataFrame:
    """One client per email among rows of loaded agents, assigned to its first row's agent."""
    rows = staged.join(agents_df.select(F.col("email").alias("agent_email")), "agent_email",
                       "left_semi")
    firsts = rows.groupBy("client_email").agg(
        _first(["client_full_name", "client_phone", "client_type", "agent_email"]).alias("f"),
        F.min("raw_id").alias("first_raw_id"))
    return firsts.select(F.col("client_email").alias("email"),
                         split_name("f.client_full_name", 1).alias("first_name"),
                         split_name("f.client_full_name", 2).alias("last_name"),
                         F.col("f.client_phone").alias("phone"),
                         F.col("f.client_type").alias("client_type"),
                         F.col("f.agent_email").alias("assigned_agent_email"), "first_raw_id")


def assignments(staged: DataFrame, clients_df: DataFrame, seeds: Seeds,
                params: LoadParams) -> DataFrame:
    """Distinct (client, the client's assigned agent, seeded service) of staged rows."""
    assigned = clients_df.filter(F.col("assigned_agent_email").isNotNull()).select(
        F.col("email").alias("client_email"), F.col("assigned_agent_email").alias("agent_email"))
    rows = (staged.select("client_email", "service_type", "raw_id")
            .join(assigned, "client_email")
            .join(seeds.services.select(F.col("service_name").alias("service_type")),
                  "service_type", "left_semi"))
    return (rows.groupBy("client_email", "agent_email", F.col("service_type").alias("service_name"))
            .agg(F.min("raw_id").alias("first_raw_id"))
            .withColumn("status", F.lit(params.assignment_status)))


# --- resolving staged rows -------------------------------------------------------

LOOKUPS = ["agent", "neighborhood", "property_type", "seller", "service", "zip_code"]


def resolve_keys(staged: DataFrame, parties: DataFrame, seeds: Seeds, zips: DataFrame, hoods: DataFrame,
                 agents_df: DataFrame) -> DataFrame:
    """Every staged row with its position and parties, its failed lookups and commission rate.

    ``parties`` (see :func:`with_buyers`) has one narrow row per raw_id.
    """
    hit = F.lit(True)
    joined = (staged.select(*FACT_COLUMNS).join(parties.drop("client_email"), "raw_id")
              .join(hoods.select("neighborhood_name", "city_name", hit.alias("_neighborhood")),
                    ["neighborhood_name", "city_name"], "left")
              .join(zips.select("zip_code", hit.alias("_zip_code")), "zip_code", "left")
              .join(seeds.property_types.select(F.col("type_name").alias("property_type"), hit.alias("_property_type")),
                    "property_type", "left")
              .join(agents_df.select(F.col("email").alias("agent_email"), hit.alias("_agent")),
                    "agent_email", "left")
              .withColumn("_seller", F.col("seller_no"))
              .join(F.broadcast(seeds.services.select(
                  F.col("service_name").alias("service_type"), hit.alias("_service"),
                  F.col("default_commission_pct").alias("commission_pct"))),
                  "service_type", "left"))
    missing = F.array_compact(F.array(*[F.when(F.col(f"_{name}").isNull(), F.lit(name))
                                        for name in LOOKUPS]))
    return joined.withColumn("missing", missing).drop(*[f"_{name}" for name in LOOKUPS])


def numbered_clients(clients_df: DataFrame) -> DataFrame:
    """Clients numbered 1..N in ascending raw_id of the row each was taken from, with N."""
    return with_ordinal(clients_df.select("email", "first_raw_id"), ["first_raw_id"],
                        name="client_no", total="client_count")


def with_buyers(numbered: DataFrame, sellers: DataFrame, client_numbers: DataFrame, params: LoadParams) -> DataFrame:
    """Attach seller number, buyer email and client count to (raw_id, client_email, idx, known_count); NULL without a loaded seller.

    A row counts the clients there were when it got its position, so later clients don't change its buyer.
    """
    nums = sellers.select(F.col("email").alias("client_email"),
                          F.col("client_no").alias("seller_no"), "client_count")
    known = F.nullif("known_count", F.lit(0))
    rows = numbered.join(nums, "client_email", "left").withColumn("client_count", F.coalesce(known, "client_count"))
    n = F.col("client_count")
    s = F.col("seller_no")
    first = F.pmod(s + F.lit(params.buyer_step) * F.col("idx"), n) + 1
    buyer = F.when(first == s, F.pmod(s + 1, n) + 1).otherwise(first)
    buyers = client_numbers.select(F.col("client_no").alias("buyer_no"),
                                   F.col("email").alias("buyer_email"))
    return rows.withColumn("buyer_no", buyer).join(buyers, "buyer_no", "left").drop("buyer_no")


# --- facts -----------------------------------------------------------------------

def properties(rows: DataFrame) -> DataFrame:
    """One property per (address, ZIP): fixed attributes of the first row, area of the last."""
    out = rows.groupBy(*PROPERTY_KEY).agg(
        _first(["neighborhood_name", "city_name", "property_type", "bedrooms", "bathrooms"]).alias("f"),
        F.max_by("sqft", "raw_id").alias("sqft"),
        F.min("raw_id").alias("first_raw_id"))
    return out.select(F.col("property_address").alias("address"), "zip_code", "f.*", "sqft",
                      "first_raw_id")


def features(props: DataFrame, params: LoadParams) -> DataFrame:
    items = F.array(*[F.struct(F.lit(name).alias("feature_name"), F.lit(value).alias("feature_value"))
                      for name, value in params.features])
    return props.select("address", "zip_code", "first_raw_id", F.inline(items))


def school_links(props: DataFrame, loaded_schools: DataFrame, params: LoadParams) -> DataFrame:
    """Each property to its ZIP's school, else the fallback school, when that school was loaded."""
    spark = props.sparkSession
    mapping = spark.createDataFrame(list(params.school_zip_map.items()),
                                    "zip_code string, mapped_school string")
    target = F.col("mapped_school")
    if params.fallback_school and params.seed_schools:
        target = F.coalesce(target, F.lit(params.seed_schools[0][0]))
    linked = (props.join(F.broadcast(mapping), "zip_code", "left")
              .withColumn("school_name", target))
    return (linked.join(loaded_schools.select("school_name"), "school_name", "left_semi")
            .select("address", "zip_code", "school_name",
                    F.lit(params.school_distance_miles).cast("decimal(4,2)").alias("distance_miles"),
                    "first_raw_id"))


def listing_rows(rows: DataFrame) -> DataFrame:
    return rows.withColumn("list_date", F.col("transaction_date"))


def listings(rows: DataFrame) -> DataFrame:
    """One listing per (address, ZIP, list date); price and status from the last row."""
    out = listing_rows(rows).groupBy(*LISTING_KEY).agg(
        _first(["client_email", "agent_email", "service_type"]).alias("f"),
        _last(["asking_price", "status", "service_type"]).alias("l"),
        F.min("raw_id").alias("first_raw_id"))
    status = (F.when(F.col("l.status") == CLOSED,
                     F.when(F.col("l.service_type").isin("Sell", "Buy"), F.lit("Sold"))
                     .otherwise(F.lit("Rented")))
              .otherwise(F.col("l.status")))
    return out.select(F.col("property_address").alias("address"), "zip_code", "list_date",
                      F.col("f.client_email").alias("seller_email"),
                      F.col("f.agent_email").alias("agent_email"),
                      F.col("f.service_type").alias("service_name"),
                      F.col("l.asking_price").alias("asking_price"), status.alias("status"),
                      "first_raw_id")


def _at(day: Column, days: int, hours: int = 0) -> Column:
    ts = F.to_timestamp_ntz(F.date_add(day, days).cast("string"))
    return ts + F.make_dt_interval(F.lit(0), F.lit(hours)) if hours else ts


def appointments(rows: DataFrame, params: LoadParams) -> DataFrame:
    """A completed showing per row for its buyer, ``showing_days`` after listing."""
    shown = listing_rows(rows).withColumn("appointment_datetime", _at(F.col("list_date"), params.showing_days))
    out = shown.groupBy("buyer_email", *LISTING_KEY, "appointment_datetime").agg(
        F.min_by("agent_email", "raw_id").alias("agent_email"), F.min("raw_id").alias("first_raw_id"))
    return out.select("buyer_email", F.col("property_address").alias("address"), "zip_code",
                      "list_date", "appointment_datetime", "agent_email",
                      F.lit(params.showing_type).alias("appointment_type"),
                      F.lit(params.showing_status).alias("status"),
                      F.lit(params.showing_note).alias("notes"), "first_raw_id")


def turnout(params: LoadParams) -> Column:
    return (F.pmod(F.col("idx"), F.lit(params.turnout_modulus)) + params.turnout_base).cast("int")


def open_houses(rows: DataFrame, params: LoadParams) -> DataFrame:
    """One open house per listing; turnout from the last row's position."""
    out = (listing_rows(rows).withColumn("attendees_count", turnout(params))
           .groupBy(*LISTING_KEY)
           .agg(F.min_by("agent_email", "raw_id").alias("agent_email"),
                F.max_by("attendees_count", "raw_id").alias("attendees_count"),
                F.min("raw_id").alias("first_raw_id")))
    start = _at(F.col("list_date"), params.open_house_days)
    end = _at(F.col("list_date"), params.open_house_days, params.open_house_hours)
    return out.select(F.col("property_address").alias("address"), "zip_code", "list_date",
                      start.alias("start_time"), end.alias("end_time"), "agent_email",
                      "attendees_count", "first_raw_id")


def client_pages(client_numbers: DataFrame) -> DataFrame:
    """(page, emails): the emails of each ``PAGE`` consecutive client numbers, which have no gaps, in order."""
    return (client_numbers.groupBy(F.floor((F.col("client_no") - 1) / PAGE).alias("page"))
            .agg(F.sort_array(F.collect_list(F.struct("client_no", "email"))).email.alias("emails")))


def sign_ins(rows: DataFrame, key: list[str], params: LoadParams) -> DataFrame:
    """(``key``, client_no, first_raw_id): the clients that the rotation signs in to each open house, which ``key`` tells apart.

    A row signs in many clients. So the rows of an open house are brought together before they spread.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = (rows.select(*key, "raw_id", "idx", "seller_no", "client_count").repartition(parts, *key)
              .select("*", F.explode(F.sequence(F.lit(0), turnout(params) - 1)).alias("j")))
    client_no = F.pmod(F.col("seller_no") + F.lit(params.attendee_step) * F.col("j") + F.col("idx"), F.col("client_count")) + 1
    return spread.groupBy(*key, client_no.alias("client_no")).agg(F.min("raw_id").alias("first_raw_id"))


def signed_in_at(params: LoadParams) -> Column:
    return _at(F.col("list_date"), params.open_house_days, params.sign_in_hours)


def attendees(rows: DataFrame, client_numbers: DataFrame, params: LoadParams) -> DataFrame:
    """Clients signed in to each open house by the rotation; one row per (listing, client).

    A listing looks its clients up by whole pages, which doesn't shuffle a row per client.
    """
    firsts = sign_ins(listing_rows(rows), LISTING_KEY, params)
    signed = firsts.groupBy(*LISTING_KEY, F.floor((F.col("client_no") - 1) / PAGE).alias("page")).agg(
        F.collect_list(F.struct(F.pmod(F.col("client_no") - 1, F.lit(PAGE)).cast("int").alias("place"), "first_raw_id")).alias("signed"))
    named = F.transform("signed", lambda s: F.struct(F.get("emails", s.place).alias("client_email"), s.first_raw_id.alias("first_raw_id")))
    out = signed.join(client_pages(client_numbers), "page").select(*LISTING_KEY, F.inline(named))
    return out.select(F.col("property_address").alias("address"), "zip_code", "list_date",
                      "client_email", signed_in_at(params).alias("signed_in_at"),
                      F.lit(params.interest_level).alias("interest_level"), "first_raw_id")


def closed_rows(rows: DataFrame, params: LoadParams) -> DataFrame:
    delay = (F.pmod(F.col("idx"), F.lit(params.close_modulus)) + params.close_base_days).cast("int")
    return (listing_rows(rows).filter(F.col("status") == CLOSED)
            .withColumn("closing_date", F.date_add(F.col("list_date"), delay)))


def deal_terms(rows: DataFrame, params: LoadParams) -> DataFrame:
    """Per listing with a closed row: first and last closed rows' terms.

    Few listings close twice, so combining before the shuffle would sort and spill all rows and drop hardly any.
    """
    return closed_rows(rows, params).repartition(*LISTING_KEY).groupBy(*LISTING_KEY).agg(
        _first(["buyer_email", "agent_email", "closing_date", "commission_pct", "service_type"]).alias("f"),
        _last(["agreed_price", "closing_date", "commission_pct"]).alias("l"),
        F.min("raw_id").alias("first_raw_id"))


def transactions(terms: DataFrame) -> DataFrame:
    return terms.select(F.col("property_address").alias("address"), "zip_code", "list_date",
                        F.col("f.buyer_email").alias("buyer_email"),
                        F.col("f.agent_email").alias("closing_agent_email"),
                        F.col("l.agreed_price").alias("agreed_price"),
                        F.col("l.closing_date").alias("closing_date"),
                        F.lit(CLOSED).alias("status"), "first_raw_id")


def participants(rows: DataFrame, params: LoadParams) -> DataFrame:
    out = (closed_rows(rows, params)
           .groupBy(*LISTING_KEY, F.col("buyer_email").alias("client_email"))
           .agg(F.min("raw_id").alias("first_raw_id")))
    return out.select(F.col("property_address").alias("address"), "zip_code", "list_date",
                      "client_email", F.lit(params.participant_role).alias("role"),
                      F.lit(params.participant_note).alias("notes"), "first_raw_id")


def commission(price: Column, pct: Column) -> Column:
    """Exact commission ``price * pct / 100`` (unrounded)."""
    return price * pct / F.lit(100).cast("decimal(3,0)")


def revenues(terms: DataFrame) -> DataFrame:
    amount = F.round(commission(F.col("l.agreed_price"), F.col("l.commission_pct")), 2)
    rate = F.round(F.col("f.commission_pct"), 1).cast("decimal(6,1)").cast("string")
    notes = F.concat(rate, F.lit("% Commission Revenue ("), F.col("f.service_type"), F.lit(")"))
    return terms.select(F.col("property_address").alias("address"), "zip_code", "list_date",
                        amount.cast("decimal(12,2)").alias("amount"),
                        F.col("f.closing_date").alias("revenue_date"), notes.alias("notes"),
                        "first_raw_id")


def expenses(terms: DataFrame, params: LoadParams) -> DataFrame:
    digits = max((-Decimal(share).as_tuple().exponent for _, share in params.expense_shares), default=0)
    shares = F.array(*[F.struct(F.lit(name).alias("category_name"),
                                F.lit(share).cast(f"decimal({digits + 1},{digits})").alias("share"))
                       for name, share in params.expense_shares])
    rate = F.lit(params.cost_rate)
    lines = terms.select("*", F.inline(shares))
    amount = F.round(commission(F.col("l.agreed_price"), F.col("l.commission_pct")) * rate
                     * F.col("share"), 2)
    return lines.select(F.col("property_address").alias("address"), "zip_code", "list_date",
                        "category_name", amount.cast("decimal(12,2)").alias("amount"),
                        F.col("f.closing_date").alias("expense_date"), "first_raw_id")


# --- the whole natural-key load ------------------------------------------------------

@dataclass(frozen=True)
class Known:
    """What earlier loads have stored, by natural keys."""

    zip_codes: DataFrame       # zip_code
    neighborhoods: DataFrame   # neighborhood_name, city_name
    offices: DataFrame         # office_name
    agents: DataFrame          # email
    clients: DataFrame         # email, assigned_agent_email
    client_numbers: DataFrame  # email, client_no
    positions: DataFrame       # raw_id, idx, client_count


@dataclass
class NaturalLoad:
    """Every table of one load, keyed by natural keys (no ids yet).

    A table is planned when it is first asked for, with only the tables it
    needs. What several tables read, such as the dimensions and the resolved
    rows, goes through ``keep(name, df)``, which materialises it once.

    A later load gives ``known``. Then ``staged`` may be a part of staging that
    holds all rows of the homes in it; lookups also find what is stored, and
    rows and clients keep the numbers they have.
    """

    staged: DataFrame
    seeds: Seeds
    params: LoadParams
    keep: Callable[[str, DataFrame], DataFrame]
    known: Known | None = None

    def _loaded(self, name: str, own: DataFrame) -> DataFrame:
        """The keys of a table, stored ones included; of a key in both the stored row counts."""
        if self.known is None:
            return own
        stored = getattr(self.known, name)
        key = [c for c in stored.columns if c != "assigned_agent_email"]
        return stored.unionByName(own.select(*stored.columns).join(stored, key, "left_anti"))

    @cached_property
    def zip_codes(self) -> DataFrame:
        return self.keep("zip_codes", zip_codes(self.staged, self.seeds))

    @cached_property
    def neighborhoods(self) -> DataFrame:
        return self.keep("neighborhoods", neighborhoods(self.staged, self.seeds))

    @cached_property
    def offices(self) -> DataFrame:
        return self.keep("offices", offices(self.staged, self.seeds, self._loaded("zip_codes", self.zip_codes), self.params))

    @cached_property
    def schools(self) -> DataFrame:
        return schools(self.seeds, self._loaded("zip_codes", self.zip_codes))

    @cached_property
    def agents(self) -> DataFrame:
        return self.keep("agents", agents(self.staged, self._loaded("offices", self.offices)))

    @cached_property
    def clients(self) -> DataFrame:
        return self.keep("clients", clients(self.staged, self._loaded("agents", self.agents)))

    @cached_property
    def assignments(self) -> DataFrame:
        return assignments(self.staged, self._loaded("clients", self.clients), self.seeds, self.params)

    @cached_property
    def numbered(self) -> DataFrame:
        """(raw_id, client_email, idx, known_count) of every staged row: new rows follow those that have a position, in order of raw_id.

        ``known_count`` is the number of clients when the row got its position, NULL for new rows.
        """
        keys = self.staged.select("raw_id", "client_email")
        if self.known is None:
            return with_ordinal(keys, ["raw_id"], name="idx").withColumn("known_count", F.lit(None).cast("long"))
        own = self.known.positions.join(keys.select("raw_id"), "raw_id", "left_semi")
        placed = self.keep("placed", keys.join(own.withColumnRenamed("client_count", "known_count"), "raw_id", "left"))
        new = assign_ids(placed.filter("idx IS NULL").drop("idx"), self.known.positions, "idx", ["raw_id"])
        return placed.filter("idx IS NOT NULL").unionByName(new)

    @cached_property
    def sellers(self) -> DataFrame:
        """(email, client_no, client_count) of the clients that are loaded."""
        if self.known is None:
            return self.client_numbers
        return self._loaded("clients", self.clients).select("email").join(self.client_numbers, "email")

    @cached_property
    def resolved(self) -> DataFrame:
        """Every staged row with its position, its buyer and its failed lookups."""
        parties = with_buyers(self.numbered, self.sellers, self.client_numbers, self.params)
        return self.keep("resolved", resolve_keys(
            self.staged, parties, self.seeds, self._loaded("zip_codes", self.zip_codes), self._loaded("neighborhoods", self.neighborhoods),
            self._loaded("agents", self.agents)))

    @cached_property
    def loadable(self) -> DataFrame:
        """The rows whose lookups all resolved."""
        return self.resolved.filter(F.size("missing") == 0)

    @cached_property
    def rejected(self) -> DataFrame:
        return self.resolved.filter(F.size("missing") > 0)

    @cached_property
    def client_numbers(self) -> DataFrame:
        """(email, client_no, client_count): new clients follow those that have a number."""
        if self.known is None:
            return materialized(numbered_clients(self.clients), "client-numbers")
        stored = self.known.client_numbers
        new = self.clients.select("email", "first_raw_id").join(stored, "email", "left_anti")
        numbered = assign_ids(new, stored, "client_no", ["first_raw_id"]).select(*stored.columns)
        numbers = self.keep("new_client_numbers", numbered)
        return stored.unionByName(numbers).withColumn("client_count", F.lit(stored.count() + numbers.count()).cast("long"))

    @cached_property
    def positions(self) -> DataFrame:
        """(raw_id, idx, client_count) of this load's rows, to be kept for later loads."""
        count = self.client_numbers.agg(F.coalesce(F.max("client_count"), F.lit(0).cast("long"))).scalar()
        return self.resolved.select("raw_id", "idx", F.coalesce("known_count", count).alias("client_count"))

    @cached_property
    def properties(self) -> DataFrame:
        return properties(self.loadable)

    @cached_property
    def features(self) -> DataFrame:
        return features(self.properties, self.params)

    @cached_property
    def school_links(self) -> DataFrame:
        return school_links(self.properties, self.schools, self.params)

    @cached_property
    def listings(self) -> DataFrame:
        return listings(self.loadable)

    @cached_property
    def appointments(self) -> DataFrame:
        return appointments(self.loadable, self.params)

    @cached_property
    def open_houses(self) -> DataFrame:
        return open_houses(self.loadable, self.params)

    @cached_property
    def attendees(self) -> DataFrame:
        return attendees(self.loadable, self.client_numbers, self.params)

    @cached_property
    def terms(self) -> DataFrame:
        return deal_terms(self.loadable, self.params)

    @cached_property
    def transactions(self) -> DataFrame:
        return transactions(self.terms)

    @cached_property
    def participants(self) -> DataFrame:
        return participants(self.loadable, self.params)

    @cached_property
    def revenues(self) -> DataFrame:
        return revenues(self.terms)

    @cached_property
    def expenses(self) -> DataFrame:
        return expenses(self.terms, self.params)


def build(staged: DataFrame, seeds: Seeds, params: LoadParams = LoadParams(),
          keep: Callable[[str, DataFrame], DataFrame] | None = None, known: Known | None = None) -> NaturalLoad:
    """The tables of a load from staging rows and seeds, each planned on demand.

    By default shared tables are written to a fresh folder under the session's
    shared checkpoint folder; a load writes them beside its snapshot. The
    resolved rows are not, as for a single table Spark reads only the rows and columns that it needs.
    """
    if keep is None:
        folder = work_dir(staged.sparkSession, "load")

        def keep(name: str, df: DataFrame) -> DataFrame:
            if name == "resolved":
                return df
            df.write.parquet(table_path(folder, name))
            return read_table(df.sparkSession, folder, name)
    return NaturalLoad(staged, seeds, params, keep, known)
