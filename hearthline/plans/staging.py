"""Feed staging: validate every delivered line, clean it, and keep the latest line per raw_id.

The feed arrives as text. A line is *valid* when its numbers, date, prices
and text lengths fit the staging types; invalid lines are set aside in the
quarantine with the names of the failing columns, valid lines are typed and
merged so that for each ``raw_id`` the latest delivery wins (larger
``source_file``, then larger ``line_no``).

Scale notes: validation is one projection (whole-stage codegen, no Python);
"latest line per key" is a ``max_by`` aggregate over lines that are already
dealt by raw_id, so whole lines are sorted once, in partitions after the shuffle,
and not before it in the few large ones of the feed's files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthline import schema as S
from hearthline.functions import cleanse as C
from hearthline.operators.ordinal import with_ordinal

LINE_KEY = ["source_file", "line_no"]
INTEGER_COLUMNS = {"raw_id": "long", "bedrooms": "int", "sqft": "int"}
PRICE_COLUMNS = ["asking_price", "closed_price"]
# Text columns whose stored value is the raw text and so has a length rule;
# state_code is replaced by a cleaned code and has none.
LENGTH_RULED = [c for c in S.FEED_TEXT_COLUMNS if c != "state_code"]


def bind_feed(feed: DataFrame) -> DataFrame:
    """Select the feed columns by name; optional columns absent from the input are NULL."""
    present = set(feed.columns)
    missing = [c for c in S.FEED_COLUMNS if c not in present and c not in S.FEED_OPTIONAL_COLUMNS]
    if missing:
        raise ValueError(f"feed lacks required columns: {', '.join(missing)}")
    cols = [F.col(c).cast("string") if c in present else F.lit(None).cast("string").alias(c)
            for c in S.FEED_COLUMNS]
    return feed.select(*cols, F.col("source_file").cast("string"), F.col("line_no").cast("long"))


def column_checks() -> dict[str, Column]:
    """For each feed column with a rule, a boolean that is true when the line passes it."""
    checks: dict[str, Column] = {}
    for name, type_name in INTEGER_COLUMNS.items():
        checks[name] = C.integer_text_ok(name, type_name)
    checks["bathrooms"] = C.decimal_text_ok("bathrooms", 3, 1)
    checks["transaction_date"] = C.iso_date_ok("transaction_date")
    for name in PRICE_COLUMNS:
        checks[name] = C.fits_decimal(C.clean_price(name), 12, 2)
    for name in LENGTH_RULED:
        checks[name] = C.text_fits(name, S.feed_text_limit(name))
    return checks


def failed_columns(checks: dict[str, Column] | None = None) -> Column:
    """Sorted names of the columns whose rule the line breaks."""
    checks = checks or column_checks()
    flags = [F.when(~ok, F.lit(name)) for name, ok in checks.items()]
    return F.array_sort(F.array_compact(F.array(*flags)))


def validate_lines(feed: DataFrame) -> DataFrame:
    """Every bound feed line with ``failed_columns`` (empty when the line is valid)."""
    return bind_feed(feed).withColumn("failed_columns", failed_columns())


def typed_lines(lines: DataFrame) -> DataFrame:
    """Staging columns of valid lines: typed numbers, cleaned codes and prices, text as given."""
    def text(name: str) -> Column:
        return F.coalesce(F.col(name), F.lit("")).alias(name)

    return lines.select(
        C.parse_integer("raw_id", "long").alias("raw_id"),
        text("property_address"), text("city_name"),
        C.normalize_state("state_code").alias("state_code"),
        text("zip_code"), text("neighborhood_name"), text("property_type"),
        C.parse_integer("bedrooms", "int").alias("bedrooms"),
        C.parse_decimal("bathrooms", 3, 1).alias("bathrooms"),
        C.parse_integer("sqft", "int").alias("sqft"),
        C.clean_price("asking_price").cast("decimal(12,2)").alias("asking_price"),
        C.clean_price("closed_price").cast("decimal(12,2)").alias("agreed_price"),
        C.parse_iso_date("transaction_date").alias("transaction_date"),
        text("status"), text("agent_full_name"), text("agent_email"), text("agent_phone"),
        text("office_name"), text("client_full_name"), text("client_email"),
        text("client_phone"), text("client_type"), text("service_type"),
        "source_file", "line_no",
    )


def latest_per_raw_id(typed: DataFrame) -> DataFrame:
    """One row per raw_id: the line with the largest (source_file, line_no)."""
    payload = F.struct(*[F.col(c) for c in S.STAGING_COLUMNS if c != "raw_id"])
    order = F.struct("source_file", "line_no")
    # Combining before the shuffle would sort, and spill, every whole line to drop the few that were sent again.
    latest = typed.repartition("raw_id").groupBy("raw_id").agg(F.max_by(payload, order).alias("row"))
    return latest.select("raw_id", "row.*")


def stage_validated(lines: DataFrame) -> DataFrame:
    """The valid ones of ``validate_lines``, cleaned and typed, one row per raw_id (the latest line)."""
    valid = lines.filter(F.size("failed_columns") == 0)
    return latest_per_raw_id(typed_lines(valid)).select(*S.STAGING_COLUMNS)


def stage(feed: DataFrame) -> DataFrame:
    """Valid feed lines, cleaned and typed, one row per raw_id (the latest line)."""
    return stage_validated(validate_lines(feed))


def listing_history(feed: DataFrame) -> DataFrame:
    """Every version of a listing's prices and status, and the files between which it held.

    Lines of a raw_id that follow each other with equal prices and status are
    one version; a value that comes back later starts another. The current
    version has no ``valid_to_file`` and holds what staging keeps.
    """
    lines = validate_lines(feed).filter(F.size("failed_columns") == 0).dropDuplicates(LINE_KEY)
    held = ["asking_price", "agreed_price", "status"]
    delivered = Window.partitionBy("raw_id").orderBy(*LINE_KEY)
    now = F.struct(*held)
    starts = (typed_lines(lines).select("raw_id", *held, *LINE_KEY)
              .withColumn("same", now.eqNullSafe(F.lag(now).over(delivered))).filter(~F.col("same")))
    return starts.select("raw_id", F.row_number().over(delivered).cast("long").alias("version_no"), *held,
                         F.col("source_file").alias("valid_from_file"),
                         F.lead("source_file").over(delivered).alias("valid_to_file"))


def quarantine_validated(lines: DataFrame) -> DataFrame:
    """The failing ones of ``validate_lines``, once per (source_file, line_no), with the failing columns."""
    return (lines.filter(F.size("failed_columns") > 0).groupBy(*LINE_KEY)
            .agg(F.first("raw_id").alias("raw_id"), F.first("failed_columns").alias("failed_columns"))
            .select("source_file", "line_no", "raw_id", "failed_columns"))


def quarantine(feed: DataFrame) -> DataFrame:
    """Feed lines that break a rule, once per (source_file, line_no), with the failing columns."""
    return quarantine_validated(validate_lines(feed))


def distinct_lines(feed: DataFrame) -> DataFrame:
    """One row per (source_file, line_no); copies of a line are identical."""
    return bind_feed(feed).dropDuplicates(LINE_KEY)


def normalized_states(feed: DataFrame) -> DataFrame:
    return distinct_lines(feed).select(
        "source_file", "line_no", C.normalize_state("state_code").alias("state_code"))


def cleaned_prices(feed: DataFrame) -> DataFrame:
    return distinct_lines(feed).select(
        "source_file", "line_no",
        C.clean_price("asking_price").alias("asking_price"),
        C.clean_price("closed_price").alias("closed_price"))


def line_ordinals(feed: DataFrame) -> DataFrame:
    """Dense 1..n numbering of distinct lines in delivery order."""
    keys = feed.select("source_file", F.col("line_no").cast("long")).distinct()
    return with_ordinal(keys, ["source_file", "line_no"], name="ordinal").select(
        "source_file", "line_no", "ordinal")


def quality_profile(feed: DataFrame) -> DataFrame:
    """Missing, blank, invalid and distinct values of each feed column over distinct lines."""
    checks = column_checks()
    lines = distinct_lines(feed)
    cells = []
    for name in S.FEED_COLUMNS:
        value = F.col(name)
        invalid = (~checks[name]) if name in checks else F.lit(False)
        cells.append(F.struct(
            F.lit(name).alias("column_name"),
            value.alias("value"),
            value.isNull().alias("is_null"),
            F.coalesce(C.is_blank(value), F.lit(False)).alias("is_blank"),
            (value.isNotNull() & ~F.coalesce(C.is_blank(value), F.lit(False)) & invalid)
            .alias("is_invalid"),
        ))
    long = lines.select(F.inline(F.array(*cells)))
    return (long.groupBy("column_name")
            .agg(F.count_if("is_null").alias("null_lines"),
                 F.count_if("is_blank").alias("blank_lines"),
                 F.count_if("is_invalid").alias("invalid_lines"),
                 F.count_distinct("value").alias("distinct_values"))
            .orderBy("column_name"))


def agent_office_conflicts(staged: DataFrame) -> DataFrame:
    """Agents whose staged rows name more than one office, and the office the load keeps."""
    per_agent = (staged.groupBy("agent_email")
                 .agg(F.count_distinct("office_name").alias("office_count"),
                      F.array_sort(F.collect_set("office_name")).alias("offices"),
                      F.min_by("office_name", "raw_id").alias("kept_office")))
    return (per_agent.filter(F.col("office_count") > 1)
            .select("agent_email", F.col("office_count").cast("long"), "offices", "kept_office")
            .orderBy("agent_email"))


def middle_file(feed: DataFrame) -> str:
    """The delivered file at the middle of delivery order: a default merge cutoff."""
    files = feed.select("source_file").distinct()
    numbered = with_ordinal(files, ["source_file"], name="position", total="files")
    row = numbered.filter(F.col("position") == F.floor(F.col("files") / 2) + 1).first()
    return row["source_file"] if row else ""
