"""Shards of equal size by a k-d tree over document metadata.

All documents start in one node. A node is cut at the weighted median of its
widest dimension, so each side gets its share of the bytes, until every leaf is
one shard. Medians come from distributed histograms that are narrowed down to
the cut; only their bins reach the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthline.llm.storage import written
from hearthline.operators.ordinal import with_ordinal

SHARDS = 24
BINS = 4096
# A coordinate holds the place in its dimension and, below it, bits of the
# text's hash, which separate documents at the same place.
PLACE_BITS, TIE_BITS = 22, 40
ROW_BYTES = 8


def _dimensions() -> list[Column]:
    """Places of a group of equal texts in each dimension, from 0 to 2^22 - 1."""
    most = (1 << PLACE_BITS) - 1
    spot = lambda c: F.when(F.col(c).isNull(), most).otherwise(F.xxhash64(c).bitwiseAND(most))
    length = F.least(F.lit(most), (F.log2(F.col("length") + 1) * F.lit(most / 40.0)).cast("long"))
    return [spot("source"), spot("lang"), length]


def _points(groups: DataFrame) -> DataFrame:
    """Weight and coordinates of each group of equal texts."""
    tie = F.col("text_key").bitwiseAND((1 << TIE_BITS) - 1)
    return groups.select("text_key", "weight", F.array(*[
        F.shiftleft(place.cast("long"), TIE_BITS) + tie for place in _dimensions()]).alias("at"))


def find_cuts(points: DataFrame, nodes: dict[int, int]) -> list[tuple[int, int, int]]:
    """(node, dimension, cut) for each of ``nodes``, given with the number of shards it stands for.

    Points below the cut weigh as near to half the node's shards as a cut can
    get. Each pass keeps the histogram bin that holds the median and spreads it
    out again, until it holds one coordinate.
    """
    spark = points.sparkSession
    points = points.filter(F.col("node").isin(list(nodes)))
    widths = range(len(_dimensions()))
    searched = []
    for row in points.groupBy("node").agg(F.sum("weight").alias("weight"), *[
            f(F.get("at", F.lit(i))).alias(f"{f.__name__}_{i}") for i in widths for f in (F.min, F.max)]).collect():
        by = max(widths, key=lambda i, r=row: (r[f"max_{i}"] >> TIE_BITS) - (r[f"min_{i}"] >> TIE_BITS))
        shards = nodes[row["node"]]
        searched.append({"node": row["node"], "by": by, "low": row[f"min_{by}"], "high": row[f"max_{by}"], "below": 0,
                         "want": row["weight"] * (shards // 2) / shards})
    cuts = []
    while searched:
        ranges = spark.createDataFrame([(n["node"], n["by"], n["low"], n["high"], (n["high"] - n["low"]) // BINS + 1) for n in searched],
                                       "node int, by int, low long, high long, step long")
        bins = (points.join(F.broadcast(ranges), "node").withColumn("spot", F.get("at", F.col("by")))
                .filter("spot BETWEEN low AND high").groupBy("node", F.expr("(spot - low) div step").alias("bin"))
                .agg(F.min("spot").alias("low"), F.max("spot").alias("high"), F.sum("weight").alias("weight")).collect())
        for n in searched:
            for row in sorted((r for r in bins if r["node"] == n["node"]), key=lambda r: r["bin"]):
                if n["below"] + row["weight"] > n["want"]:
                    break
                n["below"] += row["weight"]
            n |= {"low": row["low"], "high": row["high"], "over": row["weight"]}
        cuts += [(n["node"], n["by"], n["low"] + (n["below"] + n["over"] - n["want"] < n["want"] - n["below"]))
                 for n in searched if n["low"] == n["high"]]
        searched = [n for n in searched if n["low"] < n["high"]]
    return cuts


def split_points(points: DataFrame, shards: int) -> DataFrame:
    """Add to each point its ``node``: the shard in which it lies."""
    points, nodes = points.withColumn("node", F.lit(0)), {0: shards}
    while wide := {node: n for node, n in nodes.items() if n > 1}:
        cuts = find_cuts(points, wide)
        table = points.sparkSession.createDataFrame(
            [(*cut, cut[0] + wide[cut[0]] // 2) for cut in cuts], "node int, by int, cut long, upper int")
        points = written(points.join(F.broadcast(table), "node", "left").select(
            "text_key", "weight", "at",
            F.when(F.get("at", F.col("by")) >= F.col("cut"), F.col("upper")).otherwise(F.col("node")).alias("node")), "nodes")
        nodes = {node: n for node, n in nodes.items() if n == 1}
        for node, *_ in cuts:
            part = wide[node] // 2
            nodes |= {node: part, node + part: wide[node] - part}
    return points


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """A shard for each document: (doc_id, size, text_crc32, law, shard, slot, grown_shard).

    The law is ``bytes``: the shards' sizes are as equal as whole groups of
    equal texts allow, which always share a shard. A document's size is its
    UTF-8 bytes plus 8; null counts as empty. Slots number a shard's documents
    from 0 in the order of their ids. ``grown_shard`` is null, because one more
    shard moves every border. Null sources and languages are places of their
    own. Every input row gives one result row; columns other than doc_id, text,
    lang and source are not read.
    """
    text = F.coalesce("text", F.lit(""))
    rows = written(docs.select(
        "doc_id", "source", "lang", (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("text_key")), "sizes")
    groups = rows.groupBy("text_key").agg(F.sum("size").alias("weight"), F.max("size").alias("length"),
                                          F.min("source").alias("source"), F.min("lang").alias("lang"))
    placed = split_points(written(_points(groups), "points"), shards).select("text_key", F.col("node").alias("shard"))
    numbered = with_ordinal(rows.join(placed, "text_key").select("doc_id", "size", "text_crc32", "shard"),
                            ["shard", "doc_id", "text_crc32"], name="place", start=0)
    firsts = numbered.groupBy("shard").agg(F.min("place").alias("first"))  # one row per shard
    return (numbered.join(F.broadcast(firsts), "shard")
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                    (F.col("place") - F.col("first")).alias("slot"), F.lit(None).cast("int").alias("grown_shard")))
