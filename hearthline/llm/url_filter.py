"""URL filter: explicit rules, and a tree of path templates for everything else.

The paths of each host form a tree of segments. Going down level by level,
segments that vary (they hold a digit, or few pages share them) become a
wildcard, and branches with the same share of rejected pages are merged. A
template is rejected when nearly all of its labelled pages are bad.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthline.llm.storage import written

# (verdict, host, start of the path); a host's rule covers its subdomains, the longest rule wins.
RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
WILDCARD, MERGED, DECIDED = "*", "~", "="
DEPTH = 4
MIN_PAGES = 20
REJECT = 0.9


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host and path of a URL; both empty for null and for text without ``://``."""
    known = F.coalesce(url, F.lit(""))
    return (F.translate(F.regexp_extract(known, URL, 1), UPPER, LOWER), F.regexp_extract(known, URL, 2))


def _first_match(rules: Sequence[tuple[str, str, str]], value) -> Column:
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r[1]) + len(r[2])):
        _, host, path = rule
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(path)
        found = F.when(fits, F.lit(value(rule))).otherwise(found)
    return found


def _decided_level(path: str) -> int | None:
    """The level of the segment that a rule for a whole folder decides; other rules decide none."""
    segments = [s for s in path.split("/") if s]
    return len(segments) - 1 if segments and path.endswith("/") else None


def templates(urls: DataFrame, depth: int = DEPTH, min_pages: int = MIN_PAGES) -> DataFrame:
    """Add ``template`` to rows of (host, path, pages, labelled, bad, decided).

    Segments below ``depth`` levels share their parent's template. A segment at
    level ``decided`` is known as a whole and says nothing about its siblings,
    so it stays apart from them.
    """
    urls = urls.withColumn("template", F.lit("")).withColumn(
        "segments", F.filter(F.split("path", "/"), lambda s: s != ""))
    for level in range(depth):
        decided = F.col("decided").eqNullSafe(F.lit(level))
        urls = urls.withColumn("segment", F.coalesce(F.get("segments", F.lit(level)), F.lit("")))
        branches = (urls.filter(~decided & ~F.col("segment").rlike("[0-9]") & (F.col("segment") != ""))
                    .groupBy("host", "template", "segment")
                    .agg(*[F.sum(c).alias(f"branch_{c}") for c in ("pages", "labelled", "bad")])
                    .filter(F.col("branch_pages") >= min_pages))
        siblings = branches.groupBy("host", "template").agg(
            F.sum("branch_labelled").alias("all_labelled"), F.sum("branch_bad").alias("all_bad"))
        share = F.try_divide("all_bad", "all_labelled")
        spread = 2 * F.sqrt(share * (1 - share) / F.col("branch_labelled"))
        alike = (F.col("branch_labelled") > 0) & (F.abs(F.col("branch_bad") / F.col("branch_labelled") - share) <= spread)
        named = (branches.join(siblings, ["host", "template"])
                 .select("host", "template", "segment", F.when(alike, MERGED).otherwise(F.col("segment")).alias("name")))
        urls = (urls.join(named, ["host", "template", "segment"], "left")
                .withColumn("template", F.when(F.col("segment") == "", F.col("template"))
                            .when(decided, F.concat("template", F.lit(f"/{DECIDED}")))
                            .otherwise(F.concat("template", F.lit("/"), F.coalesce("name", F.lit(WILDCARD)))))
                .drop("segment", "name"))
    return urls.drop("segments")


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES, depth: int = DEPTH,
               min_pages: int = MIN_PAGES, reject: float = REJECT) -> DataFrame:
    """A verdict for each page: (page_id, host, path, rule, verdict).

    A rule decides where one fits. The pages that rules decide are also the
    labelled examples for the templates: a page without a rule is blocked when
    the bad share of its template's labelled pages, smoothed by one bad and
    one other page, reaches ``reject``, and allowed otherwise. So pages of hosts
    without labels, null URLs and text that is no URL are allowed. Every input
    row gives one result row; other columns of ``pages`` are not read.
    """
    host, path = url_parts(F.col("url"))
    judged = (pages.select("page_id", host.alias("host"), path.alias("path"))
              .select("page_id", "host", "path", _first_match(rules, lambda r: r[1] + r[2]).alias("rule"),
                      _first_match(rules, lambda r: r[0]).alias("ruled"),
                      _first_match(rules, lambda r: _decided_level(r[2])).cast("int").alias("decided")))
    urls = judged.groupBy("host", "path").agg(
        F.count(F.lit(1)).alias("pages"), F.count("ruled").alias("labelled"), F.count_if(F.col("ruled") == "block").alias("bad"),
        F.max("decided").alias("decided"))
    named = written(templates(written(urls, "urls"), depth, min_pages), "templates")
    rejected = (named.groupBy("host", "template").agg(F.sum("labelled").alias("known"), F.sum("bad").alias("rejected"))
                .filter((F.col("rejected") + 1) / (F.col("known") + 2) >= reject).select("host", "template"))
    blocked = written(named.filter("labelled = 0").join(rejected, ["host", "template"], "left_semi")
                      .select("host", "path", F.lit("block").alias("learnt")), "rejected-urls")
    return (judged.join(blocked, ["host", "path"], "left")
            .select("page_id", "host", "path", "rule", F.coalesce("ruled", "learnt", F.lit("allow")).alias("verdict")))
