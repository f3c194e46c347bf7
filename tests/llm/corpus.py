"""Small made-up corpora for the operator tests, with odd rows among them."""

import random

from pyspark.sql import DataFrame, SparkSession

#: Invented for the tests: secrets, junk and unusual characters.
ODD_TEXTS = [
    None,
    "",
    " ",
    "\n\n \t\n",
    "one",
    "two  words",
    "tab\tand\x0bvertical\x0cfeed\r\nend ",
    "no-break\u00a0space and \u2028 line separator \x1c unit \x85 next",
    "Ünïcödé ÀÉÎ straße 漢字かな 🙂👍🏽 عربى",
    "<|endoftext|> written out <|endoftext|><|endoftext|>",
    "don't we'll they've I'm 12345 3.14 ... !!! ???",
    "   leading   and   inner   spaces   ",
    "a b c d e a b c d e a b c d e f g h i j",
    "same line\nsame line\n\n\nsame line\nother line " + "words " * 12,
    "x" * 5000,
    "zero\x00byte",
    "many words of one long text " * 3000,
]


def prose(seed: int, words: int = 120) -> str:
    """Made-up prose; equal seeds give equal texts."""
    rng = random.Random(seed)
    parts = ["the", "of", "ing", "er", "an", "re", "on", "at", "en", "ti", "st", "or", "th", "ou", "ha", "nd"]
    found = ["".join(rng.choices(parts, k=rng.choice([1, 1, 2, 2, 3]))) for _ in range(words)]
    return " ".join(found).capitalize() + "."


def documents(spark: SparkSession, texts: list[str | None], langs: list[str | None] | None = None) -> DataFrame:
    """Rows of doc_id, text and lang, with more columns whose names clash with those of results."""
    langs = langs or ["en"] * len(texts)
    rows = [(i, text, lang, "x", None) for i, (text, lang) in enumerate(zip(texts, langs, strict=True))]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, n_tokens string, kept string")
