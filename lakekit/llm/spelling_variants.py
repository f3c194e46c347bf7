"""Groups spelling variants of words: those that differ by one inserted, deleted or replaced letter.

A word is marked at its end and rotated, so that any one letter can be made the last.  What stands
before that letter is a prefix shared by exactly the words that differ there: replacing the letter
gives another rotation with the same prefix, and dropping it gives a word whose whole rotation is the
prefix.  Sorting all rotations brings these together, and one scan of each prefix tells every word in
it how many neighbours it has and which of them is the most frequent.  A prefix holds at most one word
for each letter of the alphabet, however large the vocabulary, and no pairs are written out.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Stands behind the last letter of a word and must not occur in words.
END = "$"
#: How often a word must occur for each occurrence of a variant to be its form.
FORM_RATIO = 5
LEAST_LETTERS, LEAST_OCCURRENCES = 6, 5


def word_runs(text: Column) -> Column:
    """All runs of letters from A to Z and from \\u00c0 to \\u00ff in a text, A-Z in lower case; none for null."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    runs = F.regexp_extract_all(text, F.lit("[A-Za-z\\u00C0-\\u00FF]+"), F.lit(0))
    return F.transform(runs, lambda run: F.translate(run, upper, upper.lower()))


def count_words(words: DataFrame) -> DataFrame:
    """Returns each word of at least LEAST_LETTERS and LEAST_OCCURRENCES with n, how often it occurs in a column word."""
    counted = words.where(F.length("word") >= LEAST_LETTERS).groupBy("word").agg(F.count("*").alias("n"))
    return counted.where(F.col("n") >= LEAST_OCCURRENCES)


def _rotations(words: DataFrame) -> DataFrame:
    """Rows of prefix, letter, first and n.

    For every letter of a word, prefix is what stands before it in the rotation that ends with it, and
    first tells whether it differs from the letter before it in the word: dropping either of two equal
    letters gives the same word, so only the first counts.  Whole rotations have no letter.
    """

    def around(before: Column | int, after: Column | int) -> Column:
        """The word from place ``after`` on, the end mark, and the word's first letters."""
        word = F.col("word")
        return F.concat(word.substr(F.lit(1) * after, F.length(word)), F.lit(END), word.substr(F.lit(1), F.lit(1) * before))

    def letter(i: Column) -> Column:
        return F.col("word").substr(i, F.lit(1))

    dropped = F.transform(
        F.sequence(F.lit(1), F.length("word")),
        lambda i: F.struct(around(i - 1, i + 1).alias("prefix"), letter(i).alias("letter"), ((i == 1) | (letter(i) != letter(i - 1))).alias("first")),
    )
    whole = F.transform(
        F.sequence(F.lit(0), F.length("word")),
        lambda i: F.struct(around(i, i + 1).alias("prefix"), F.lit(None).cast("string").alias("letter"), F.lit(False).alias("first")),
    )
    return words.select("n", F.inline(F.concat(dropped, whole)))


def _neighbours(words: DataFrame) -> DataFrame:
    """Returns word, near (its number of neighbours) and best (less and word of the most frequent) for words with any."""
    group = Window.partitionBy("prefix")
    has_letter = F.col("letter").isNotNull()
    word = F.concat(F.substring_index("prefix", END, -1), F.coalesce("letter", F.lit("")), F.substring_index("prefix", END, 1))
    me = F.struct((-F.col("n")).alias("less"), F.col("word"))  # the smallest is the most frequent, then the first by code points
    scanned = _rotations(words).withColumn("word", word).select(
        "word", "letter", "first", me.alias("me"),
        F.sort_array(F.collect_list(F.when(has_letter, me)).over(group)).alias("replaced"),
        F.min(F.when(~has_letter, me)).over(group).alias("dropped"),
        F.min(F.when(F.col("first"), me)).over(group).alias("inserted"),
        F.count_if("first").over(group).alias("insertions"),
    )
    shorter = F.when(F.col("first"), F.col("dropped"))
    others = F.size("replaced") - 1 + F.when(shorter.isNotNull(), 1).otherwise(0)
    other = F.when(F.get("replaced", F.lit(0)) == F.col("me"), F.get("replaced", F.lit(1))).otherwise(F.get("replaced", F.lit(0)))
    seen = scanned.select(
        "word",
        F.when(has_letter, others).otherwise(F.col("insertions")).alias("near"),
        F.when(has_letter, F.array_min(F.array(other, shorter))).otherwise(F.col("inserted")).alias("best"),
    )
    return seen.where("near > 0").groupBy("word").agg(F.sum("near").alias("near"), F.min("best").alias("best"))


def find_variants(words: DataFrame) -> DataFrame:
    """Returns word, form, root, n, n_near and form_n for distinct words with their occurrences n.

    n_near counts the words that differ by one letter.  form is the most frequent of them (of equal
    ones the first by code points) if it occurs at least FORM_RATIO times as often as the word, and
    form_n its n; else both are null.  root is the last word that forms lead to, or the word itself.
    Words must be distinct, without END and not null; an empty table gives an empty result.
    """
    words = words.select("word", "n").checkpoint()
    usual = F.when(-F.col("best.less") >= FORM_RATIO * F.col("n"), F.col("best"))
    found = words.join(_neighbours(words), "word", "left").select(
        "word", "n", F.coalesce("near", F.lit(0)).cast("long").alias("n_near"), usual["word"].alias("form"), (-usual["less"]).alias("form_n"),
    ).checkpoint()
    # Each step to a form multiplies n, which bounds the steps; every round doubles those taken.
    most = found.agg(F.max("n")).first()[0] or 1
    steps = max(1, int(math.log(most, FORM_RATIO)) + 1)
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(steps.bit_length()):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")).checkpoint()
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
