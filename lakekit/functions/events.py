"""Strict decoding of app-event JSON text into typed columns.

A line is decoded with Spark's variant type: ``try_parse_json`` parses the text once and
``schema_of_variant`` tells a JSON integer from a string or a decimal, which a plain
``from_json`` cannot (it coerces numbers to strings and back).  Everything stays in the JVM.

Status of a line:

* ``malformed``     - the text is not a JSON object (empty, truncated, junk, array, null);
* ``missing_field`` - event_id or user_id is not a JSON integer, event_type is not a JSON string,
  or ts is not an ISO-8601 string with seconds, an optional fraction of up to 6 digits and a
  ``Z`` or ``+hh:mm`` offset;
* ``ok``            - otherwise.  Decoded columns are null for every other status.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Event types the curated zone accepts (after trimming and lower-casing).
ACCEPTED_EVENT_TYPES = ("view", "submit", "review", "reward", "error", "signup")

# Top-level keys of the event schema.
EXPECTED_EVENT_KEYS = ("event_id", "user_id", "event_type", "ts", "value", "props")

ISO_8601_UTC_OR_OFFSET = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})\z"

# The last millisecond of the year 9999, counted from 1970.
LAST_MILLISECOND = 253_402_300_799_999

DECODED_FIELDS = (
    ("event_id", "bigint"),
    ("user_id", "bigint"),
    ("event_type", "string"),
    ("ts", "timestamp"),
    ("value", "double"),
    ("task_id", "bigint"),
    ("lang", "string"),
    ("note", "string"),
)

def _parse_with_digest(text: Column) -> Column:
    """The text parsed as the first item of an array whose second item is the text's own digest.

    The JSON parser ignores what follows the first value.  Only if the text is one JSON value is the
    digest the second item, because no text can hold its own.  Null for what can't be an object.
    """
    array = F.concat(F.lit("["), text, F.lit(',"'), F.md5(text), F.lit('"]'))
    return F.when(text.rlike(r"^\s*\{"), F.call_function("try_parse_json", array))


def _ends_with_digest(parsed: Column, text: Column) -> Column:
    return F.call_function("try_variant_get", parsed, F.lit("$[1]"), F.lit("string")) == F.md5(text)


def _first_item(parsed: Column) -> Column:
    return F.call_function("variant_get", parsed, F.lit("$[0]"), F.lit("variant"))


def json_object(text: Column) -> Column:
    """The text parsed as a variant when all of it is one JSON object, else null."""
    # The lambda lets the text be parsed once.
    only_object = F.transform(F.array(_parse_with_digest(text)), lambda parsed: F.when(_ends_with_digest(parsed, text), _first_item(parsed)))
    return F.get(only_object, 0)


def trim_space(text: Column) -> Column:
    """The text without white space of any kind around it."""
    return F.regexp_replace(text, r"^\s+|\s+\z", "")


def _typ(path: str) -> Column:
    return F.expr(f"schema_of_variant(variant_get(__obj, '{path}'))")


def _get(path: str, spark_type: str) -> Column:
    return F.expr(f"variant_get(__obj, '{path}', '{spark_type}')")


def with_decoded_event(df, text_col: str = "body", keep_object: bool = False, epoch_millis: bool = False):
    """Append ``status`` and the decoded event columns, decoding ``text_col`` once per row.

    With ``epoch_millis``, a ts that is a JSON integer is read as milliseconds since 1970, up to the year 9999.
    """
    # Fields are looked up in the parsed array itself, once each, and stay variants until their type is
    # known.  Taking the object out first would copy all of it.
    def found(*paths: str) -> list[Column]:
        return [F.expr(f"variant_get(__parsed, '$[0].{path}')").alias(f"__{path.split('.')[-1]}") for path in paths]

    def kind(field: str) -> Column:
        return F.call_function("schema_of_variant", F.col(f"__{field}"))

    text, ts_text = F.col(text_col), F.col("__ts").cast("string")
    parsed = df.select("*", _parse_with_digest(text).alias("__parsed"))
    required = parsed.select(
        "*", F.coalesce(_ends_with_digest(F.col("__parsed"), text), F.lit(False)).alias("__whole"),
        *found("event_id", "user_id", "event_type", "ts"))
    iso = F.when((kind("ts") == "STRING") & ts_text.rlike(ISO_8601_UTC_OR_OFFSET), ts_text.try_cast("timestamp"))
    millis = F.when(kind("ts") == "BIGINT", F.col("__ts").cast("bigint"))
    ts = F.coalesce(iso, F.when(millis.between(0, LAST_MILLISECOND), F.timestamp_millis(millis))) if epoch_millis else iso
    timed = required.withColumn("__time", ts)
    complete = (
        F.col("__time").isNotNull() & (kind("event_id") == "BIGINT") & (kind("user_id") == "BIGINT") & (kind("event_type") == "STRING")
    )
    judged = timed.withColumn(
        "__status", F.when(~F.col("__whole"), F.lit("malformed")).when(complete, F.lit("ok")).otherwise(F.lit("missing_field")))
    # The status passes through a one-row generator.  Filters on it then stay above, so that they neither
    # repeat the parse and the checks nor let the other fields of dropped lines be looked up.
    checked = judged.select("*", F.inline(F.array(F.struct(F.col("__status").alias("status")))))
    ok = F.col("status") == "ok"
    optional = checked.select("*", *found("value", "props.task_id", "props.lang", "props.note"))
    number = kind("value").isin("BIGINT", "DOUBLE", "FLOAT") | kind("value").startswith("DECIMAL")
    return optional.select(
        *df.columns,
        *([F.when(F.col("__whole"), _first_item(F.col("__parsed"))).alias("__obj")] if keep_object else []),
        "status",
        F.when(ok, F.col("__event_id").cast("bigint")).alias("event_id"),
        F.when(ok, F.col("__user_id").cast("bigint")).alias("user_id"),
        F.when(ok, normalize_event_type(F.col("__event_type").cast("string"))).alias("event_type"),
        F.when(ok, F.col("__time")).alias("ts"),
        F.when(ok & number, F.col("__value").cast("double")).alias("value"),
        F.when(ok & (kind("task_id") == "BIGINT"), F.col("__task_id").cast("bigint")).alias("task_id"),
        F.when(ok & (kind("lang") == "STRING"), F.col("__lang").cast("string")).alias("lang"),
        F.when(ok & (kind("note") == "STRING"), F.col("__note").cast("string")).alias("note"),
    )


def raw_event_type() -> Column:
    """The event_type text exactly as sent, when it is a JSON string (needs ``__obj``)."""
    return F.when(_typ("$.event_type") == "STRING", _get("$.event_type", "string"))


def normalize_event_type(c: Column) -> Column:
    return F.lower(trim_space(c))


def is_accepted_event_type(c: Column) -> Column:
    return c.isin(*ACCEPTED_EVENT_TYPES)
