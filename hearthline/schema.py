"""Table schemas and key metadata.

Two families of tables live here:

* the *snapshot* tables the reports read (``cities`` ... ``school_links``),
  with the integrity rules the audit enforces on them;
* the *normalised* warehouse the feed load builds (``states`` ...
  ``property_school_proximity``) plus its staging table.

Everything is metadata: plain dictionaries and Spark DDL strings that the
operators interpret with DataFrame expressions.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql.types import StructType

# What deleting a parent row does to the rows that refer to it: they forbid it,
# go with it, or lose the reference.
RESTRICT, CASCADE, SET_NULL = "restrict", "cascade", "set_null"

# ---------------------------------------------------------------------------
# Raw feed and staging
# ---------------------------------------------------------------------------

# Data columns of one feed line, in delivery order; every value is text.
FEED_COLUMNS = [
    "raw_id", "property_address", "city_name", "state_code", "zip_code",
    "neighborhood_name", "property_type", "bedrooms", "bathrooms", "sqft",
    "asking_price", "closed_price", "transaction_date", "status",
    "agent_full_name", "agent_email", "agent_phone", "office_name",
    "client_full_name", "client_email", "client_phone", "client_type",
    "service_type",
]

# Feed columns that may be missing from a delivered file's header.
FEED_OPTIONAL_COLUMNS = ["state_code", "asking_price", "closed_price"]

# Columns that record where a line came from: the delivered file and the
# line in it (line 1 is the header).
FEED_LINEAGE_COLUMNS = ["source_file", "line_no"]

STAGING_DDL = (
    "raw_id long, property_address string, city_name string, state_code string, "
    "zip_code string, neighborhood_name string, property_type string, bedrooms int, "
    "bathrooms decimal(3,1), sqft int, asking_price decimal(12,2), "
    "agreed_price decimal(12,2), transaction_date date, status string, "
    "agent_full_name string, agent_email string, agent_phone string, office_name string, "
    "client_full_name string, client_email string, client_phone string, "
    "client_type string, service_type string")

STAGING_COLUMNS = [
    "raw_id", "property_address", "city_name", "state_code", "zip_code",
    "neighborhood_name", "property_type", "bedrooms", "bathrooms", "sqft",
    "asking_price", "agreed_price", "transaction_date", "status",
    "agent_full_name", "agent_email", "agent_phone", "office_name",
    "client_full_name", "client_email", "client_phone", "client_type",
    "service_type",
]


def staging_schema() -> StructType:
    return StructType.fromDDL(STAGING_DDL)

# Character limits of the staged text columns; columns not listed allow 50.
FEED_TEXT_LIMITS = {
    "property_address": 255,
    "city_name": 100,
    "neighborhood_name": 100,
    "agent_full_name": 150,
    "client_full_name": 150,
    "agent_email": 150,
    "client_email": 150,
    "office_name": 150,
    "zip_code": 20,
}
FEED_TEXT_COLUMNS = [
    "property_address", "city_name", "state_code", "zip_code", "neighborhood_name",
    "property_type", "status", "agent_full_name", "agent_email", "agent_phone",
    "office_name", "client_full_name", "client_email", "client_phone",
    "client_type", "service_type",
]


def feed_text_limit(column: str) -> int:
    return FEED_TEXT_LIMITS.get(column, 50)


# ---------------------------------------------------------------------------
# Snapshot tables read by the reports
# ---------------------------------------------------------------------------

SNAPSHOT_DDL = {
    "cities": "city_id long, city_name string, state_abbr string, state_name string",
    "offices": ("office_id long, office_name string, address string, city_id long, "
                "zip_code string, phone string, email string"),
    "agents": ("agent_id long, first_name string, last_name string, email string, "
               "phone string, office_id long"),
    "client_accounts": ("client_id long, first_name string, last_name string, email string, "
                        "phone string, client_type string, assigned_agent_id long"),
    "homes": ("property_id long, address string, neighborhood_name string, city_id long, "
              "zip_code string, property_type string, bedrooms int, bathrooms decimal(3,1), "
              "sqft int"),
    "listings": ("listing_id long, property_id long, seller_client_id long, agent_id long, "
                 "service_type string, asking_price decimal(12,2), list_date date, "
                 "status string"),
    "deals": ("transaction_id long, listing_id long, buyer_client_id long, "
              "closing_agent_id long, agreed_price decimal(12,2), closing_date date, "
              "status string"),
    "revenues": ("revenue_id long, transaction_id long, amount decimal(12,2), "
                 "revenue_date date, notes string"),
    "expenses": ("expense_id long, transaction_id long, category_name string, "
                 "amount decimal(12,2), expense_date date"),
    "open_houses": ("open_house_id long, listing_id long, agent_id long, "
                    "start_time timestamp_ntz, end_time timestamp_ntz, attendees_count int"),
    "school_links": ("proximity_id long, property_id long, school_id long, "
                     "school_name string, school_level string, rating decimal(3,1), "
                     "distance_miles decimal(4,2)"),
}
SNAPSHOT_TABLES = list(SNAPSHOT_DDL)


def snapshot_schema(name: str) -> StructType:
    return StructType.fromDDL(SNAPSHOT_DDL[name])


# Columns that may hold NULL; every other column is required.
SNAPSHOT_NULLABLE = {
    "offices": {"phone", "email"},
    "agents": {"phone"},
    "client_accounts": {"phone", "client_type", "assigned_agent_id"},
    "revenues": {"notes"},
    "open_houses": {"attendees_count"},
    "school_links": {"rating", "distance_miles"},
}

# Character limits by column name; other strings allow 50, ``notes`` is unlimited.
SNAPSHOT_TEXT_LIMITS = {
    "address": 255,
    "first_name": 100, "last_name": 100, "city_name": 100, "state_name": 100,
    "neighborhood_name": 100, "category_name": 100,
    "email": 150, "office_name": 150, "school_name": 150,
    "zip_code": 20,
    "state_abbr": 10,
}
UNLIMITED_TEXT = {"notes"}
DEFAULT_TEXT_LIMIT = 50

# Natural (unique) keys besides each table's first column.
SNAPSHOT_NATURAL_KEYS = {
    "cities": ["city_name", "state_abbr"],
    "offices": ["office_name"],
    "agents": ["email"],
    "client_accounts": ["email"],
    "homes": ["address", "zip_code"],
    "listings": ["property_id", "list_date"],
    "deals": ["listing_id"],
    "revenues": ["transaction_id"],
    "expenses": ["transaction_id", "category_name"],
    "open_houses": ["listing_id", "start_time"],
    "school_links": ["property_id", "school_id"],
}

# (child table, child column, parent table, delete rule); the parent column is
# the parent's first column.
SNAPSHOT_REFERENCES = [
    ("offices", "city_id", "cities", RESTRICT),
    ("homes", "city_id", "cities", RESTRICT),
    ("agents", "office_id", "offices", RESTRICT),
    ("client_accounts", "assigned_agent_id", "agents", SET_NULL),
    ("listings", "agent_id", "agents", RESTRICT),
    ("deals", "closing_agent_id", "agents", RESTRICT),
    ("open_houses", "agent_id", "agents", CASCADE),
    ("listings", "seller_client_id", "client_accounts", RESTRICT),
    ("deals", "buyer_client_id", "client_accounts", RESTRICT),
    ("listings", "property_id", "homes", RESTRICT),
    ("school_links", "property_id", "homes", CASCADE),
    ("deals", "listing_id", "listings", RESTRICT),
    ("open_houses", "listing_id", "listings", CASCADE),
    ("revenues", "transaction_id", "deals", CASCADE),
    ("expenses", "transaction_id", "deals", CASCADE),
]

# Column defaults of the schema, used when a batch omits the column.
SNAPSHOT_DEFAULTS = {
    "open_houses": {"attendees_count": 0},
    "deals": {"status": "Closed"},
    "listings": {"status": "Active"},
}

WAREHOUSE_DEFAULTS = {
    "open_houses": {"attendees_count": 0},
    "transactions": {"status": "Closed"},
    "listings": {"status": "Active"},
    "client_agent_assignments": {"status": "Active"},
    "service_types": {"default_commission_pct": Decimal("5.00")},
}

# ---------------------------------------------------------------------------
# Normalised warehouse built by the feed load
# ---------------------------------------------------------------------------

WAREHOUSE_DDL = {
    "staging_raw_data": STAGING_DDL,
    "states": "state_id long, state_name string, state_abbr string",
    "cities": "city_id long, city_name string, state_id long",
    "zip_codes": "zip_code_id long, zip_code string, city_id long",
    "neighborhoods": "neighborhood_id long, neighborhood_name string, city_id long",
    "offices": ("office_id long, office_name string, address string, city_id long, "
                "zip_code_id long, phone string, email string"),
    "agents": ("agent_id long, first_name string, last_name string, email string, "
               "phone string, office_id long"),
    "clients": ("client_id long, first_name string, last_name string, email string, "
                "phone string, client_type string, assigned_agent_id long"),
    "service_types": "service_type_id long, service_name string, default_commission_pct decimal(5,2)",
    "client_agent_assignments": ("assignment_id long, client_id long, agent_id long, "
                                 "service_type_id long, status string"),
    "property_types": "property_type_id long, type_name string, description string",
    "properties": ("property_id long, address string, neighborhood_id long, zip_code_id long, "
                   "property_type_id long, bedrooms int, bathrooms decimal(3,1), sqft int"),
    "property_features": "feature_id long, property_id long, feature_name string, feature_value string",
    "listings": ("listing_id long, property_id long, seller_client_id long, agent_id long, "
                 "service_type_id long, asking_price decimal(12,2), list_date date, status string"),
    "transactions": ("transaction_id long, listing_id long, buyer_client_id long, "
                     "closing_agent_id long, agreed_price decimal(12,2), closing_date date, "
                     "status string"),
    "transaction_participants": ("participant_id long, transaction_id long, client_id long, "
                                 "role string, notes string"),
    "revenues": "revenue_id long, transaction_id long, amount decimal(12,2), revenue_date date, notes string",
    "expense_categories": "category_id long, category_name string, description string",
    "expenses": ("expense_id long, transaction_id long, category_id long, amount decimal(12,2), "
                 "expense_date date"),
    "appointments": ("appointment_id long, client_id long, agent_id long, listing_id long, "
                     "appointment_datetime timestamp_ntz, appointment_type string, status string, "
                     "notes string"),
    "open_houses": ("open_house_id long, listing_id long, agent_id long, start_time timestamp_ntz, "
                    "end_time timestamp_ntz, attendees_count int"),
    "open_house_attendees": ("attendee_id long, open_house_id long, client_id long, "
                             "signed_in_at timestamp_ntz, interest_level string"),
    "school_districts": "district_id long, district_name string, city_id long, state_id long",
    "schools": ("school_id long, school_name string, district_id long, school_level string, "
                "rating decimal(3,1), address string, city_id long, zip_code_id long"),
    "property_school_proximity": ("proximity_id long, property_id long, school_id long, "
                                  "distance_miles decimal(4,2)"),
}
WAREHOUSE_TABLES = list(WAREHOUSE_DDL)


def warehouse_schema(name: str) -> StructType:
    return StructType.fromDDL(WAREHOUSE_DDL[name])

# Columns of the normalised warehouse that may hold NULL.
WAREHOUSE_NULLABLE = {
    "staging_raw_data": set(STAGING_COLUMNS) - {"raw_id"},
    "offices": {"phone", "email"},
    "agents": {"phone"},
    "clients": {"phone", "client_type", "assigned_agent_id"},
    "service_types": {"default_commission_pct"},
    "client_agent_assignments": {"service_type_id", "status"},
    "property_types": {"description"},
    "property_features": {"feature_value"},
    "transaction_participants": {"notes"},
    "revenues": {"notes"},
    "expense_categories": {"description"},
    "appointments": {"appointment_type", "status", "notes"},
    "open_houses": {"attendees_count"},
    "open_house_attendees": {"interest_level"},
    "schools": {"school_level", "rating", "address"},
    "property_school_proximity": {"distance_miles"},
}

# Character limits of the normalised warehouse's text columns, by column name.
WAREHOUSE_TEXT_LIMITS = {
    "address": 255, "property_address": 255, "feature_value": 255,
    "first_name": 100, "last_name": 100, "city_name": 100, "state_name": 100,
    "neighborhood_name": 100, "category_name": 100, "feature_name": 100,
    "email": 150, "office_name": 150, "school_name": 150, "district_name": 150,
    "agent_full_name": 150, "client_full_name": 150, "agent_email": 150, "client_email": 150,
    "zip_code": 20, "state_abbr": 10, "state_code": 10,
}
WAREHOUSE_UNLIMITED = {"notes", "description"}

WAREHOUSE_NATURAL_KEYS = {
    "staging_raw_data": [["raw_id"]],
    "states": [["state_id"], ["state_abbr"], ["state_name"]],
    "cities": [["city_id"], ["city_name", "state_id"]],
    "zip_codes": [["zip_code_id"], ["zip_code"]],
    "neighborhoods": [["neighborhood_id"], ["neighborhood_name", "city_id"]],
    "offices": [["office_id"], ["office_name"]],
    "agents": [["agent_id"], ["email"]],
    "clients": [["client_id"], ["email"]],
    "service_types": [["service_type_id"], ["service_name"]],
    "client_agent_assignments": [["assignment_id"], ["client_id", "agent_id", "service_type_id"]],
    "property_types": [["property_type_id"], ["type_name"]],
    "properties": [["property_id"], ["address", "zip_code_id"]],
    "property_features": [["feature_id"], ["property_id", "feature_name"]],
    "listings": [["listing_id"], ["property_id", "list_date"]],
    "transactions": [["transaction_id"], ["listing_id"]],
    "transaction_participants": [["participant_id"], ["transaction_id", "client_id", "role"]],
    "revenues": [["revenue_id"], ["transaction_id"]],
    "expense_categories": [["category_id"], ["category_name"]],
    "expenses": [["expense_id"], ["transaction_id", "category_id"]],
    "appointments": [["appointment_id"], ["client_id", "listing_id", "appointment_datetime"]],
    "open_houses": [["open_house_id"], ["listing_id", "start_time"]],
    "open_house_attendees": [["attendee_id"], ["open_house_id", "client_id"]],
    "school_districts": [["district_id"], ["district_name"]],
    "schools": [["school_id"], ["school_name"]],
    "property_school_proximity": [["proximity_id"], ["property_id", "school_id"]],
}

# (child table, child column, parent table, delete rule) for the 40 foreign keys.
WAREHOUSE_REFERENCES = [
    ("cities", "state_id", "states", RESTRICT),
    ("zip_codes", "city_id", "cities", RESTRICT),
    ("neighborhoods", "city_id", "cities", RESTRICT),
    ("offices", "city_id", "cities", RESTRICT),
    ("offices", "zip_code_id", "zip_codes", RESTRICT),
    ("agents", "office_id", "offices", RESTRICT),
    ("clients", "assigned_agent_id", "agents", SET_NULL),
    ("client_agent_assignments", "client_id", "clients", CASCADE),
    ("client_agent_assignments", "agent_id", "agents", CASCADE),
    ("client_agent_assignments", "service_type_id", "service_types", SET_NULL),
    ("properties", "neighborhood_id", "neighborhoods", RESTRICT),
    ("properties", "zip_code_id", "zip_codes", RESTRICT),
    ("properties", "property_type_id", "property_types", RESTRICT),
    ("property_features", "property_id", "properties", CASCADE),
    ("listings", "property_id", "properties", RESTRICT),
    ("listings", "seller_client_id", "clients", RESTRICT),
    ("listings", "agent_id", "agents", RESTRICT),
    ("listings", "service_type_id", "service_types", RESTRICT),
    ("transactions", "listing_id", "listings", RESTRICT),
    ("transactions", "buyer_client_id", "clients", RESTRICT),
    ("transactions", "closing_agent_id", "agents", RESTRICT),
    ("transaction_participants", "transaction_id", "transactions", CASCADE),
    ("transaction_participants", "client_id", "clients", CASCADE),
    ("revenues", "transaction_id", "transactions", CASCADE),
    ("expenses", "transaction_id", "transactions", CASCADE),
    ("expenses", "category_id", "expense_categories", RESTRICT),
    ("appointments", "client_id", "clients", CASCADE),
    ("appointments", "agent_id", "agents", CASCADE),
    ("appointments", "listing_id", "listings", CASCADE),
    ("open_houses", "listing_id", "listings", CASCADE),
    ("open_houses", "agent_id", "agents", CASCADE),
    ("open_house_attendees", "open_house_id", "open_houses", CASCADE),
    ("open_house_attendees", "client_id", "clients", CASCADE),
    ("school_districts", "city_id", "cities", RESTRICT),
    ("school_districts", "state_id", "states", RESTRICT),
    ("schools", "district_id", "school_districts", RESTRICT),
    ("schools", "city_id", "cities", RESTRICT),
    ("schools", "zip_code_id", "zip_codes", RESTRICT),
    ("property_school_proximity", "property_id", "properties", CASCADE),
    ("property_school_proximity", "school_id", "schools", CASCADE),
]


def snapshot_required(table: str, column: str) -> bool:
    return column not in SNAPSHOT_NULLABLE.get(table, set())


def snapshot_limit(table: str, column: str) -> int | None:
    if column in UNLIMITED_TEXT:
        return None
    return SNAPSHOT_TEXT_LIMITS.get(column, DEFAULT_TEXT_LIMIT)


def snapshot_keys() -> dict[str, list[list[str]]]:
    out = {}
    for name in SNAPSHOT_TABLES:
        first = SNAPSHOT_DDL[name].split(" ", 1)[0]
        out[name] = [[first], SNAPSHOT_NATURAL_KEYS[name]]
    return out


def warehouse_required(table: str, column: str) -> bool:
    return column not in WAREHOUSE_NULLABLE.get(table, set())


def warehouse_limit(table: str, column: str) -> int | None:
    if column in WAREHOUSE_UNLIMITED:
        return None
    return WAREHOUSE_TEXT_LIMITS.get(column, DEFAULT_TEXT_LIMIT)
