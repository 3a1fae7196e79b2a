"""Exact duplicates by content-defined chunk recipes.

A text is cut where its own words say so, and each chunk gets a 128-bit
identifier. The distinct chunks are checked: no identifier may stand for two
contents. A document's recipe is the ordered list of its chunks' identifiers,
and texts are equal exactly when their recipes are. Long texts stay where they
are read; only identifiers and digests are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthline.llm.storage import written

# A chunk ends after 256 to 8192 characters, at a space between a word that
# ends in one of the first letters and a word that starts with one of the second.
CHUNK = r"(?s).{256,8192}?[bdgkptv.]\s(?=[b-dg-kp])|.{1,8192}"


def chunks(text: Column) -> Column:
    """The text as an array of chunks that join to the whole text again."""
    return F.regexp_extract_all(text, F.lit(CHUNK), F.lit(0))


def chunk_identifier(chunk: Column, seed: int) -> Column:
    return F.struct(F.xxhash64(F.lit(2 * seed), chunk).alias("high"), F.xxhash64(F.lit(2 * seed + 1), chunk).alias("low"))


def recipes(docs: DataFrame, seed: int = 0, identifier=chunk_identifier) -> DataFrame:
    """(doc_id, text_sha256, recipe, contents) per row; ``contents`` are the chunks' SHA-256 digests."""
    text = F.coalesce("text", F.lit(""))
    return (docs.select("doc_id", text.alias("text"))
            .select("doc_id", F.sha2(F.col("text").cast("binary"), 256).alias("text_sha256"), chunks(F.col("text")).alias("chunks"))
            .select("doc_id", "text_sha256", F.transform("chunks", lambda c: identifier(c, seed)).alias("recipe"),
                    F.transform("chunks", lambda c: F.unhex(F.sha2(c.cast("binary"), 256))).alias("contents")))


def verified_recipes(docs: DataFrame, identifier=chunk_identifier) -> tuple[DataFrame, int]:
    """Recipes whose identifiers each stand for one chunk content, and the seed that names them.

    Should two contents share an identifier, all are named again with the next seed.
    """
    seed = 0
    while True:
        table = written(recipes(docs, seed, identifier), "recipes")
        named = table.select(F.explode(F.arrays_zip("recipe", "contents")).alias("chunk")).select("chunk.*").distinct()
        if named.groupBy("recipe").count().filter("count > 1").isEmpty():
            return table.drop("contents"), seed
        seed += 1


def exact_duplicates(docs: DataFrame, identifier=chunk_identifier) -> DataFrame:
    """Which of equal texts stays: (doc_id, keep_id, group_size, kept, text_sha256).

    Texts are equal when all their characters are; null counts as empty. The
    row with the largest doc_id stays, and every input row gives one result
    row. Of rows that repeat text and id alike exactly one is kept. Rows
    without an id come after all others. Other columns of ``docs`` are not read.
    """
    table, _ = verified_recipes(docs, identifier)
    rows = (table.groupBy("recipe", "doc_id", "text_sha256")
            .agg(F.count(F.lit(1)).alias("copies")))
    groups = rows.groupBy("recipe").agg(F.max("doc_id").alias("keep_id"), F.sum("copies").alias("group_size"))
    return (rows.join(groups, "recipe")
            .select("doc_id", "keep_id", "group_size", "text_sha256",
                    F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy"))
            .select("doc_id", "keep_id", "group_size",
                    (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1)).alias("kept"), "text_sha256"))


def keep_distinct(docs: DataFrame, identifier=chunk_identifier) -> DataFrame:
    """One whole row of ``docs`` for each text: the one with the largest doc_id.

    Rows meet by their verified recipes. Copies are folded before the shuffle,
    so a text with many copies does not gather in one task.
    """
    _, seed = verified_recipes(docs, identifier)
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    recipe = F.transform(chunks(F.coalesce("text", F.lit(""))), lambda c: identifier(c, seed))
    return (docs.groupBy(recipe.alias("recipe"))
            .agg(F.max_by(row, F.struct("doc_id", F.xxhash64(row))).alias("row")).select("row.*"))
