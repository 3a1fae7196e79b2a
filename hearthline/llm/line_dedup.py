"""Near-duplicate lines by an edit join.

One edit is allowed for every 20 characters of the shorter line. A short line is
cut into one segment more than the edits allowed, so a line within that many
edits holds at least one of its segments unchanged, at nearly the same place.
The places to look at grow with the cube of the edits, so longer lines meet in
another way: edits that rare leave a run of characters unchanged, and of every
run that long the substring with the lowest hash is a key. Pairs whose letters
differ too much are dropped, and the others are checked by their edit distance.
All of it is built from SQL functions.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthline.llm.storage import written
from hearthline.plans.insights import connected_components
from hearthline.session import work_dir

# Lines with at most so many edits allowed meet by segments.
SEGMENT_EDITS = 2
# One edit is allowed for every so many characters of the shorter line.
EDIT_CHARS = 20
# UTF-32 has a fixed number of bytes for each character.
LETTER_BYTES = 4
# From each of these lengths of the shorter line on, the edits allowed leave a run of so many characters unchanged.
UNCHANGED_RUNS = ((60, 15), (180, 18))
KEY_CHARS = 10
COUNTED_LETTERS = "etaoinsrhldcumgb"


def edits_allowed(length: Column) -> Column:
    return F.floor(length / EDIT_CHARS).cast("int")


def _meeting_places(most: int) -> Column:
    """Where a line may hold a segment of a line that is not longer: (longer_by, edits, number, shift).

    Segment ``number`` of a line with ``edits`` edits allowed lies ``shift``
    characters further on in a line that is ``longer_by`` longer. Before segment i at most
    i edits have moved it, and after it at most the others; starts that fit only
    one of the two can't be the first match.
    """
    return F.array(*[
        F.struct(F.lit(longer_by).alias("longer_by"), F.lit(edits).alias("edits"), F.lit(i).alias("number"), F.lit(shift).alias("shift"))
        for longer_by in range(most + 1) for edits in range(max(1, longer_by), most + 1)
        for i in range(edits + 1) for shift in range(-i, i + 1) if abs(shift - longer_by) <= edits - i])


def substring_keys(texts: DataFrame, most: int = SEGMENT_EDITS) -> DataFrame:
    """(line_key, key, own) of the substrings under which near lines meet, where at most ``most`` edits are allowed.

    ``own`` marks a line's own segments, under which longer lines find it. The
    places are rows and not expressions of one projection, as the JVM never
    compiles a method of that size. In UTF-32 a substring is found without
    reading the line up to it.
    """
    found = (texts.select("line_key", F.encode("line", "UTF-32").alias("letters"))
             .select("line_key", "letters", F.explode(_meeting_places(most)).alias("at")).select("line_key", "letters", "at.*")
             .withColumn("shorter", (F.octet_length("letters") / LETTER_BYTES).cast("int") - F.col("longer_by"))
             .filter(edits_allowed(F.col("shorter")) == F.col("edits")))
    start = lambda number: F.floor(F.col("shorter") * number / (F.col("edits") + 1)).cast("int")
    begin, end = start(F.col("number")), start(F.col("number") + 1)
    segment = F.substring("letters", (begin + F.col("shift")) * LETTER_BYTES + 1, (end - begin) * LETTER_BYTES)
    return found.select("line_key", F.xxhash64("shorter", "number", segment).alias("key"),
                        ((F.col("longer_by") == 0) & (F.col("shift") == 0)).alias("own"))


def letter_parity(line: Column) -> Column:
    """64 bits: whether the characters of each of 64 kinds are odd in number. An edit changes two bits at most."""
    return F.aggregate(F.split(line, ""), F.lit(0).cast("long"), lambda bits, c: bits.bitwiseXOR(
        F.when(c == "", F.lit(0).cast("long")).otherwise(F.call_function("shiftleft", F.lit(1).cast("long"), F.ascii(c) % 64))))


def run_keys(texts: DataFrame, run: int, first: int, end: int | None) -> DataFrame:
    """(line_key, key, at, length): the lowest hash of each ``run`` characters, where it changes.

    Lines that share such a run share a key, at places that differ by the
    shift of the run and less than ``run``. Short hashes will do, as substrings of
    ``KEY_CHARS`` repeat more often than they collide. Only lines that can be near one of
    ``first`` to ``end`` characters are read. Lengths of each doubling have keys of their own.
    """
    length = F.length("line")
    shortest = F.floor(length * EDIT_CHARS / (EDIT_CHARS + 1))
    doubling = lambda n: F.floor(F.log2(F.greatest(n, F.lit(first)) / first)).cast("int")
    near = texts.filter((length >= first) & (F.lit(True) if end is None else shortest < end))
    spread = near.select("line_key", F.encode("line", "UTF-32").alias("letters"), length.alias("length"),
                         F.array_distinct(F.array(doubling(length), doubling(shortest))).alias("sizes"))
    starts = spread.select("line_key", "letters", "length", "sizes", F.explode(F.sequence(F.lit(0), F.col("length") - run)).alias("at"))
    hashed = [F.hash(F.substring("letters", (F.col("at") + i) * LETTER_BYTES + 1, F.lit(KEY_CHARS * LETTER_BYTES)))
              for i in range(-1, run - KEY_CHARS + 1)]
    changed = (F.col("at") == 0) | (F.least(hashed[0], hashed[-1]) <= F.least(*hashed[1:-1]))
    return (starts.filter(changed).select("line_key", "length", "at", F.least(*hashed[1:]).alias("lowest"), F.explode("sizes").alias("size"))
            .select("line_key", F.hash("lowest", "size").alias("key"), "at", "length"))


def _long_pairs(texts: DataFrame) -> DataFrame:
    """(a, b) of the longer lines that share a key at nearly the same place and have nearly the same letters."""
    ends = [first for first, _ in UNCHANGED_RUNS[1:]] + [None]
    pairs = None
    for (first, run), end in zip(UNCHANGED_RUNS, ends, strict=True):
        keys = run_keys(texts, run, first, end)
        a, b = keys.alias("a"), keys.alias("b")
        allowed = edits_allowed(F.least("a.length", "b.length"))
        near = ((F.col("a.line_key") < F.col("b.line_key")) & (F.abs(F.col("a.length") - F.col("b.length")) <= allowed)
                & (F.abs(F.col("a.at") - F.col("b.at")) <= allowed + run))
        met = a.join(b, (F.col("a.key") == F.col("b.key")) & near).select(F.col("a.line_key").alias("a"), F.col("b.line_key").alias("b"))
        pairs = met if pairs is None else pairs.union(met)
    pairs = written(pairs.distinct(), "long-line-pairs")
    counts = written(texts.filter(F.length("line") >= UNCHANGED_RUNS[0][0]).select(
        "line_key", F.length("line").alias("length"),
        *[(F.length("line") - F.length(F.replace("line", F.lit(c), F.lit("")))).alias(c) for c in COUNTED_LETTERS]), "letter-counts")
    side = lambda name: counts.select(F.col("line_key").alias(name), *[F.col(c).alias(f"{c}_{name}") for c in ("length", *COUNTED_LETTERS)])
    # An edit changes the numbers of two letters at most.
    differ = sum((F.abs(F.col(f"{c}_a") - F.col(f"{c}_b")) for c in COUNTED_LETTERS), F.lit(0))
    return (pairs.join(side("a"), "a").join(side("b"), "b")
            .filter(differ <= 2 * edits_allowed(F.least("length_a", "length_b"))).select("a", "b"))


def document_lines(docs: DataFrame) -> DataFrame:
    """(doc_id, line_no, line, line_key, length) of every line that is not blank."""
    return (docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
            .filter(F.trim("line") != "")
            .select("doc_id", "line_no", "line", F.xxhash64("line").alias("line_key"), F.length("line").alias("length")))


def _bucketed_texts(lines: DataFrame) -> str:
    """The name of a new table of the distinct lines, in buckets of their key, so that joins on it leave the texts in place."""
    spark = lines.sparkSession
    name = f"line_texts_{uuid.uuid4().hex}"
    (lines.groupBy("line_key").agg(F.min("line").alias("line"))
     .write.bucketBy(int(spark.conf.get("spark.sql.shuffle.partitions")), "line_key")
     .option("path", work_dir(spark, "llm-line-texts")).option("compression", "zstd").saveAsTable(name))
    return name


def similar_lines(docs: DataFrame) -> DataFrame:
    """(a, b): keys of different lines within the edits allowed for the shorter one."""
    spark = docs.sparkSession
    name = _bucketed_texts(document_lines(docs).filter(F.col("length") >= EDIT_CHARS))
    try:
        return written(_similar_texts(spark.table(name)), "similar-lines")
    finally:
        spark.sql(f"DROP TABLE {name}")


def _short_pairs(texts: DataFrame, most: int = SEGMENT_EDITS) -> DataFrame:
    """(a, b) of lines that share a segment of the shorter one and have nearly the same letters."""
    found = substring_keys(texts, most)
    # One exchange by key serves both the search for shared keys and the choice of their rows.
    same_key = Window.partitionBy("key")
    shared = (found.withColumns({"first": F.min("line_key").over(same_key), "last": F.max("line_key").over(same_key), "held": F.max("own").over(same_key)})
              .filter("held AND first != last").select("key", "own", "line_key"))
    met = written(shared.distinct(), "shared-places")
    parities = written(texts.join(met.select("line_key").distinct(), "line_key")
                       .select("line_key", letter_parity(F.col("line")).alias("parity")), "line-parities")
    known = met.join(parities, "line_key")
    own = known.filter("own").select("key", F.col("line_key").alias("a"), F.col("parity").alias("parity_a"))
    other = known.select(F.col("key").alias("key_b"), F.col("line_key").alias("b"), F.col("parity").alias("parity_b"))
    alike = F.bit_count(F.col("parity_a").bitwiseXOR(F.col("parity_b"))) <= 2 * most
    return (own.join(other, (F.col("key") == F.col("key_b")) & (F.col("a") != F.col("b")) & alike)
                    .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())


def _similar_texts(texts: DataFrame) -> DataFrame:
    pairs = written(_short_pairs(texts).union(_long_pairs(texts)), "line-pairs")
    side = lambda name: texts.select(F.col("line_key").alias(name), F.col("line").alias(f"line_{name}"))
    allowed = edits_allowed(F.least(F.length("line_a"), F.length("line_b")))
    near = F.call_function("levenshtein", F.col("line_a"), F.col("line_b"), allowed) >= 0  # -1 beyond the edits allowed
    return pairs.join(side("a"), "a").join(side("b"), "b").filter(near).select("a", "b")


def repeated_lines(docs: DataFrame) -> DataFrame:
    """The lines of each document that repeat a line elsewhere: (doc_id, lines, repeated).

    Lines are split at line ends. Lines linked by at most one edit for every
    20 characters form a class, and shorter lines only with equal ones. The class's first line, by doc_id and place, is the original;
    ``repeated`` holds the numbers, from 0, of the others, in order. Blank lines
    are neither counted nor repeated. Every doc_id gives one result row, null
    included, so rows that repeat an id count as one document; null and empty
    texts have no lines. Other columns of ``docs`` are not read.
    """
    places = written(document_lines(docs).select("doc_id", "line_no", "line_key"), "line-places")
    links = connected_components(similar_lines(docs))
    firsts = (places.groupBy("line_key").agg(F.min(F.struct("doc_id", "line_no")).alias("first"), F.count(F.lit(1)).alias("n"))
              .join(links.withColumnRenamed("node", "line_key"), "line_key", "left").withColumn("label", F.coalesce("label", "line_key")))
    firsts = written(firsts, "first-places")
    originals = firsts.groupBy("label").agg(F.min("first").alias("original"), F.sum("n").alias("n")).filter("n > 1")
    classes = written(firsts.join(originals.select("label", "original"), "label").select("line_key", "original"), "line-classes")
    again = (places.join(classes, "line_key").filter(~F.struct("doc_id", "line_no").eqNullSafe(F.col("original")))
             .groupBy("doc_id").agg(F.sort_array(F.collect_set("line_no")).alias("repeated")))
    counts = docs.select("doc_id").distinct().join(
        places.groupBy(F.col("doc_id").alias("of")).agg(F.count_distinct("line_no").alias("lines")),
        F.col("doc_id").eqNullSafe(F.col("of")), "left").drop("of")
    return (counts.join(again.withColumnRenamed("doc_id", "of"), F.col("doc_id").eqNullSafe(F.col("of")), "left")
            .select("doc_id", F.coalesce("lines", F.lit(0)).alias("lines"),
                    F.coalesce("repeated", F.array().cast("array<int>")).alias("repeated")))


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with the repeated lines taken out of each text; rows without any are unchanged."""
    again = repeated_lines(docs).filter(F.size("repeated") > 0).select(
        F.col("doc_id").alias("_repeated_in"), F.col("repeated").alias("_repeated_lines"))
    lines = F.filter(F.split("text", "\n"), lambda line, i: ~F.array_contains("_repeated_lines", i))
    text = F.when(F.col("_repeated_lines").isNull(), F.col("text")).otherwise(F.array_join(lines, "\n"))
    return docs.join(again, F.col("doc_id").eqNullSafe(F.col("_repeated_in")), "left").withColumn("text", text).select(*docs.columns)
