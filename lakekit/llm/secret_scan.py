"""Finds secrets in texts with DataFrame functions only.

Three kinds have a fixed form: assignments to names like ``password``, cloud access keys and long
hex strings.  A fourth, ``entropy``, is any other long string that looks random: a window slides
over it, character counts are updated by the character that enters and the one that leaves, and the
highest Shannon entropy of any window decides, with a threshold for each character class.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

NAMED_VALUE = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
LEAST_VALUE = 6
#: Kinds in the order in which spans that start together are listed.
PATTERNS = {"assign": NAMED_VALUE, "access": "AKIA[A-Z0-9]{16,}", "hex": "[0-9a-f]{24,}", "entropy": "[A-Za-z0-9+/_-]{20,}"}
WINDOW = 20
#: Hits of a text that are worked off together.
CHUNK = 256
#: Lowest entropy, in bits a character, at which a window looks random: hex strings have 16 characters at most.
HEX_ENTROPY, TEXT_ENTROPY = 2.9, 3.8
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-"
#: Random-looking strings that are no secrets: identifiers, placeholders, paths and alphabets.
ALLOWED = (
    "^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",
    "(?i)example|placeholder|your[_-]|changeme|xxxx",
    "(?i)abcdefgh|0123456789",
    # Words of small letters, each with digits at its end at most, and signs between them.
    "^(?!.*([A-Z+]|[0-9][a-z]|[/_-]([^a-z]|$)))/?[a-z].*[/_-]",
)


def _running(items: Column, first: Column, output: str, step: Callable[[Column, Column], tuple[Column, Column]]) -> Column:
    """The outputs for all items of an array column in order; step(state, item) gives the next state and an output.

    Adding to an array copies it, so outputs are gathered in chunks and the chunks joined at the end.
    """

    def one(done: Column, item: Column) -> Column:
        state, found = step(done["state"], item)
        return F.struct(state.alias("state"), F.concat(done["found"], F.array(found)).alias("found"))

    def chunk(done: Column, start: Column) -> Column:
        empty = F.struct(done["state"].alias("state"), F.array().cast(f"array<{output}>").alias("found"))
        part = F.aggregate(F.slice(items, start, F.lit(CHUNK)), empty, one)
        added = lambda p: F.struct(p["state"].alias("state"), F.concat(done["found"], F.array(p["found"])).alias("found"))
        return F.get(F.transform(F.array(part), added), 0)  # the lambda lets the chunk be worked off once

    start = F.struct(first.alias("state"), F.array().cast(f"array<array<{output}>>").alias("found"))
    chunks = F.aggregate(F.sequence(F.lit(1), F.size(items), F.lit(CHUNK)), start, chunk)
    return F.when(F.size(items) > 0, F.flatten(chunks["found"])).otherwise(F.array().cast(f"array<{output}>"))


def _parts(text: Column, pattern: str, hits: Column) -> Column:
    """Each match with the length of the text between it and the one before."""
    gaps = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(hits))
    parts = F.zip_with(hits, gaps, lambda hit, gap: F.struct(hit.alias("value"), F.length(gap).alias("gap")))
    return F.when(F.size(hits) > 0, parts).otherwise(F.array().cast("array<struct<value:string,gap:int>>"))


def _place(at: Column, part: Column) -> tuple[Column, Column]:
    """Where a match ends, and its span, from where the one before ended."""
    start = at + part["gap"]
    end = start + F.length(part["value"])
    return end, F.struct(start.alias("start"), end.alias("end"), part["value"].alias("value"))


def highest_entropy(value: Column, window: int = WINDOW) -> Column:
    """Highest Shannon entropy of any window of a string, in bits a character."""

    def weight(n: Column) -> Column:
        return F.when(n > 1, n * F.log2(n)).otherwise(0.0)

    def moves(chars: Column) -> Column:
        """For each place, the characters that enter and leave the window there, and whether it is full."""
        pairs = F.zip_with(chars, F.concat(F.array_repeat(F.lit(0), window), chars), lambda c, d: F.struct(c.alias("enters"), d.alias("leaves")))
        pairs = F.slice(pairs, F.lit(1), F.size(chars))
        return F.transform(pairs, lambda p, i: F.struct(p["enters"].alias("enters"), p["leaves"].alias("leaves"), (i + 1 >= window).alias("full")))

    chars = F.transform(F.split(value, ""), lambda c: F.instr(F.lit(ALPHABET), c))
    places = F.get(F.transform(F.array(chars), moves), 0)
    first = F.struct(
        F.array_repeat(F.lit(0), len(ALPHABET) + 1).alias("counts"), F.lit(0.0).alias("sum"), F.lit(0.0).alias("best")
    )

    def step(done: Column, place: Column) -> Column:
        enters, leaves = place["enters"], place["leaves"]
        same = enters == leaves
        more, less = F.get(done["counts"], enters), F.get(done["counts"], leaves)
        change = weight(more + 1) - weight(more) + F.when(leaves > 0, weight(less - 1) - weight(less)).otherwise(0.0)
        total = done["sum"] + F.when(same, 0.0).otherwise(change)
        counts = F.transform(
            done["counts"],
            lambda n, i: n + F.when(i == enters, 1).otherwise(0) - F.when((i == leaves) & (leaves > 0), 1).otherwise(0),
        )
        entropy = F.log2(F.lit(float(window))) - total / window
        best = F.when(place["full"], F.greatest(done["best"], entropy)).otherwise(done["best"])
        return F.struct(counts.alias("counts"), total.alias("sum"), best.alias("best"))

    return F.aggregate(places, first, step)["best"]


def _looks_random(value: Column, allowed: tuple[str, ...]) -> Column:
    is_hex = value.rlike("^([0-9a-f]+|[0-9A-F]+)$")
    mixed = value.rlike("[0-9]") & value.rlike("[A-Za-z]")
    known = F.lit(False)
    for pattern in allowed:
        known = known | value.rlike(pattern)
    return mixed & ~known & (highest_entropy(value) >= F.when(is_hex, HEX_ENTROPY).otherwise(TEXT_ENTROPY))


def scan_secrets(documents: DataFrame, allowed: tuple[str, ...] = ALLOWED) -> DataFrame:
    """Adds secrets to every row: an array of (start, end, kind) in code points, end exclusive.

    Needs a column text; a null text has no secrets.  Spans are ordered by start and kind.  Strings
    that match a pattern in ``allowed`` are no ``entropy`` secrets, nor are parts of other secrets;
    the fixed kinds are always reported.  A column ``secrets`` is replaced, and names that start
    with ``_scan_`` are used meanwhile.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    found = documents
    span = "struct<start:int,end:int,value:string>"
    for kind, pattern in PATTERNS.items():
        found = found.withColumn(f"_scan_{kind}_hits", F.regexp_extract_all(text, F.lit(pattern), F.lit(0)))
    for kind, pattern in PATTERNS.items():
        found = found.withColumn(f"_scan_{kind}_parts", _parts(text, pattern, F.col(f"_scan_{kind}_hits")))
    for kind in PATTERNS:
        found = found.withColumn(f"_scan_{kind}", _running(F.col(f"_scan_{kind}_parts"), F.lit(0), span, _place))

    def spans(column: str, kind: str, order: int, keep) -> Column:
        return F.transform(
            F.filter(F.col(column), keep),
            lambda s: F.struct(s["start"].alias("start"), F.lit(order).alias("place"), s["end"].alias("end"), F.lit(kind).alias("kind")),
        )

    fixed = F.concat(
        spans("_scan_assign", "assign", 0, lambda s: F.length(F.regexp_extract(s["value"], NAMED_VALUE, 1)) >= LEAST_VALUE),
        spans("_scan_access", "access", 1, lambda s: F.lit(True)),
        spans("_scan_hex", "hex", 2, lambda s: F.lit(True)),
    )
    found = found.withColumn("_scan_fixed", fixed)

    # Candidates that overlap a fixed secret are parts of it.  In the order of their starts, one that starts
    # earlier reaches into them; in the opposite order, they reach into one that starts later.
    no_value = F.lit(None).cast("string").alias("value")
    both = F.concat(F.transform("_scan_fixed", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), no_value)), F.col("_scan_entropy"))
    mixed = (F.size("_scan_fixed") > 0) & (F.size("_scan_entropy") > 0)
    found = found.withColumn("_scan_both", F.when(mixed, F.array_sort(both)).otherwise(F.array().cast(f"array<{span}>")))

    def reached(end: Column, s: Column) -> tuple[Column, Column]:
        part_of = s["value"].isNotNull() & (end > s["start"])
        return F.when(s["value"].isNull(), F.greatest(end, s["end"])).otherwise(end), F.when(~part_of, s)

    def reaches(start: Column, s: Column) -> tuple[Column, Column]:
        part_of = s["value"].isNotNull() & (start < s["end"])
        return F.when(s["value"].isNull(), F.least(start, s["start"])).otherwise(start), F.when(~part_of, s)

    found = found.withColumn("_scan_later", F.reverse(F.array_compact(_running(F.col("_scan_both"), F.lit(0), span, reached))))
    found = found.withColumn("_scan_apart", _running(F.col("_scan_later"), F.lit(2**31 - 1), span, reaches))
    found = found.withColumn("_scan_apart", F.when(mixed, F.col("_scan_apart")).otherwise(F.col("_scan_entropy")))
    found = found.withColumn("_scan_random", spans("_scan_apart", "entropy", 3, lambda s: s["value"].isNotNull() & _looks_random(s["value"], allowed)))
    ordered = F.transform(F.array_sort(F.concat("_scan_fixed", "_scan_random")), lambda s: s.dropFields("place"))
    return found.withColumn("secrets", ordered).drop(*[c for c in found.columns if c.startswith("_scan_")])


def redact(text: Column, secrets: Column, mask: str = "[SECRET]") -> Column:
    """The text with a mask in place of each secret; overlapping ones get one mask."""

    def step(at: Column, span: Column) -> tuple[Column, Column]:
        masked = F.concat(F.substring(text, at + 1, span["start"] - at), F.lit(mask))
        return F.greatest(at, span["end"]), F.when((span["start"] < at), F.lit("")).otherwise(masked)

    end = F.array_max(F.transform(secrets, lambda s: s["end"]))
    masked = F.concat(F.array_join(_running(secrets, F.lit(0), "string", step), ""), F.substring(text, end + 1, F.length(text)))
    return F.when(F.size(secrets) > 0, masked).otherwise(text)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts of the fixed kinds, and all spans as ``kind:start:end`` joined by commas."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    found = scan_secrets(documents).drop("text")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    fixed = F.filter("secrets", lambda s: s["kind"] != "entropy")
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"), count("entropy"),
        F.sha2(listed(fixed), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"),
    )
