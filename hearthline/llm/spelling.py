"""Spelling variants: words one edit apart, grouped under the commonest spelling.

Every rotation of a word with an end mark is a row. A rotation that ends in the
edited letter shares all before it with the rotations of the words that have
another letter in that place, and with the whole rotation of the word that
lacks it. So sorting the rotations by what lies before the last letter brings
all neighbours by one edit together, and each group is read once in order. A
group holds one word per letter and the word without it, so it stays small.
"""

from __future__ import annotations

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthline.llm.storage import written

LETTERS = "[A-Za-zÀ-ÿ]+"
LEAST_LETTERS = 6
LEAST_COUNT = 5
FORM_RATIO = 5
END = "\u0000"
LONGEST_KEY = 64


def word_counts(docs: DataFrame, pattern: str = LETTERS, least_letters: int = LEAST_LETTERS,
                least_count: int = LEAST_COUNT) -> DataFrame:
    """(word, n): how often each word of the whole texts occurs, A-Z in lower case.

    Shorter and rarer words are left out; null texts hold no words.
    """
    words = F.explode(F.regexp_extract_all("text", F.lit(pattern), F.lit(0)))
    return (docs.select(words.alias("word")).filter(F.length("word") >= least_letters)
            .select(F.translate("word", string.ascii_uppercase, string.ascii_lowercase).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= least_count))


def rotations(counts: DataFrame) -> DataFrame:
    """(shared, letter, first, word, n): the rotations of each marked word.

    With a ``letter``, ``shared`` is the rotation without that last letter.
    Leaving out any of several equal letters in a row gives the same word;
    ``first`` marks the first of them. Without a ``letter``, ``shared`` is the
    whole rotation. A digest stands for what is very long.
    """
    place, word, size = F.col("place"), F.col("word"), F.length("word")
    before, letter = F.substring(word, F.lit(1), place - 1), F.substring(word, place, F.lit(1))

    def row(start, letter, first):
        shared = F.concat(F.substring(word, start, size), F.lit(END), before)
        key = F.when(F.length(shared) > LONGEST_KEY, F.sha2(shared, 256)).otherwise(shared)
        return F.struct(key.alias("shared"), letter.alias("letter"), first.alias("first"))

    whole = row(place, F.lit(None).cast("string"), F.lit(False))
    edited = row(place + 1, letter, F.substring(before, -1, 1) != letter)
    return (counts.select("word", "n", F.explode(F.sequence(F.lit(1), size + 1)).alias("place"))
            .select("word", "n", F.explode(F.when(place > size, F.array(whole)).otherwise(F.array(whole, edited))).alias("rotation"))
            .select("rotation.*", "word", "n"))


def near_words(counts: DataFrame) -> DataFrame:
    """(word, n_near, best): how many words lie one edit away, and the commonest of them.

    ``best`` is (minus, word), where ``minus`` is the count below zero: the
    smallest one is the commonest word, and of equals the first in code-point
    order. Words without a near word have no row.
    """
    member = F.struct((-F.col("n")).alias("minus"), "word", "letter", "first")
    groups = (rotations(counts).groupBy("shared").agg(F.array_sort(F.collect_list(member)).alias("members"))
              .filter(F.size("members") > 1)
              .select("members", F.filter("members", lambda m: m.letter.isNotNull()).alias("longer"))
              .select("members", "longer", F.filter("longer", lambda m: m["first"]).alias("linked"),
                      F.get(F.filter("members", lambda m: m.letter.isNull()), F.lit(0)).alias("shorter")))
    rank = lambda m: F.when(m.isNotNull(), F.struct(m.minus.alias("minus"), m.word.alias("word")))
    first, second = F.get("longer", F.lit(0)), F.get("longer", F.lit(1))
    m, shorter = F.col("m"), F.col("shorter")
    other = F.when(first.word == m.word, rank(second)).otherwise(rank(first))
    joined = m["first"] & shorter.isNotNull()
    near = F.when(m.letter.isNull(), F.size("linked")).otherwise(F.size("longer") - 1 + joined.cast("int"))
    best = F.when(m.letter.isNull(), rank(F.get("linked", F.lit(0)))).otherwise(F.least(other, F.when(joined, rank(shorter))))
    return (groups.select("*", F.explode("members").alias("m")).select(m.word.alias("word"), near.alias("near"), best.alias("best"))
            .groupBy("word").agg(F.sum("near").alias("n_near"), F.min("best").alias("best")).filter("n_near > 0"))


def follow_forms(forms: DataFrame) -> DataFrame:
    """(word, root): the last form that each word of (word, form) leads to.

    Each step doubles how far all words have got. Counts grow along the forms, so these never lead in a circle.
    """
    reached = written(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if reached.join(further, "root", "left_semi").isEmpty():
            return reached
        reached = written(reached.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")


def spelling_variants(docs: DataFrame, pattern: str = LETTERS, least_letters: int = LEAST_LETTERS,
                      least_count: int = LEAST_COUNT, ratio: int = FORM_RATIO) -> DataFrame:
    """Words grouped under their usual spelling: (word, form, root, n, n_near, form_n).

    Words are the matches of ``pattern`` in the whole texts, A-Z in lower case,
    that have ``least_letters`` letters and occur ``least_count`` times.
    ``n_near`` words differ from one by exactly one inserted, deleted or
    replaced letter. Its ``form`` is the commonest of them (of equals, the first
    in code-point order), if that one is ``ratio`` times (two at least) as
    common as the word. ``root`` is where following the forms ends, the word
    itself if it has none. Null texts hold no words, repeated rows count each
    time, an empty table gives no rows, and only ``text`` is read.
    """
    counts = written(word_counts(docs, pattern, least_letters, least_count), "words")
    best = F.when(-F.col("best.minus") >= ratio * F.col("n"), F.col("best"))
    variants = written(counts.join(near_words(counts), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), best.word.alias("form"), (-best.minus).alias("form_n")), "variants")
    roots = follow_forms(variants.filter("form IS NOT NULL"))
    return variants.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
