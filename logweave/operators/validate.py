"""Ingest validation: request envelopes and log entries.

A request body should be ``{"logs": [entry, ...]}``.  Entries are parsed to
``VARIANT`` so JSON types stay visible (``"service": 5`` is a number, not the
text ``"5"``); repeated keys keep their last value.

Each entry is judged by an ordered chain of checks and only the first
failure is reported:

``invalid_entry`` (not an object), ``invalid_timestamp``, ``invalid_level``,
``invalid_service``, ``invalid_message``, ``invalid_attributes`` and last
``future_timestamp`` (more than five minutes after the request arrived).

All checks are column expressions over one entry.  What several of them look at
is read into a column first: within one expression Spark would read it for each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.functions.times import parse_entry_timestamp
from logweave.schema import FUTURE_TOLERANCE_MICROS, LEVELS, MAX_ENTRIES_PER_REQUEST


# Standard JSON, with numbers, strings and nesting of any length.
JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxNumLen": str(2**31 - 1),
    "maxStringLen": str(2**31 - 1),
    "maxNestingDepth": "100000",
}


def maybe_repeated(body: Column) -> Column:
    """Whether a body may hold the key "logs" more than once, also in escaped letters."""
    twice = F.substring_index(body, 'logs"', 2) != body
    return twice | (F.contains(body, F.lit(r"\u00")) & body.rlike(r"\\u00[67]"))


def read_bodies(requests: DataFrame) -> DataFrame:
    """Requests with ``logs``, the ``logs`` array of an object body as ``array<variant>``,
    and ``error``, the whole-request error code, in place of ``body``.  ``error`` is NULL
    when the entries can be judged.

    ``logs`` is NULL when the body is not one JSON value, is not an object, has no
    ``logs`` key, or the last value of that key is not an array.  Each entry is a
    VARIANT of its own, so the size limit of VARIANT values holds for an entry and not
    for the request.

    The body is read as the first of two elements of an array.  With text behind its
    value, the array breaks off or has another length.
    """
    others = [name for name in requests.columns if name != "body"]
    wrapped, first = F.concat(F.lit("["), F.col("body"), F.lit(",{}]")), F.get("objects", F.lit(0))["logs"]
    objects = requests.withColumn("objects", F.from_json(wrapped, "array<struct<logs:array<variant>>>", JSON_OPTIONS))
    # Without an array there, all of the body must be read to know that it is JSON.  And
    # an array under an earlier key of the same name would stay if the last is none.
    again = F.when(first.isNull() | maybe_repeated(F.col("body")), F.from_json(wrapped, "array<variant>", JSON_OPTIONS))
    both = objects.select(*others, "objects", again.alias("values"))
    valid = F.coalesce(F.when(first.isNotNull(), F.size("objects")).otherwise(F.size("values")) == 2, F.lit(False))
    last = F.try_variant_get(F.get("values", F.lit(0)), "$.logs", "array<variant>")
    logs = F.when(valid, F.when(F.col("values").isNotNull(), last).otherwise(first))
    error = (
        F.when(~F.col("valid"), F.lit("malformed_json"))
        .when(F.col("logs").isNull(), F.lit("missing_logs_array"))
        .when(F.size("logs") > F.lit(MAX_ENTRIES_PER_REQUEST), F.lit("batch_too_large"))
    )
    return both.select(*others, valid.alias("valid"), logs.alias("logs")).select(*others, "logs", error.alias("error"))


def _kind(value: Column) -> Column:
    return F.schema_of_variant(value)


# The fields of an entry, each null when absent and a VARIANT null for JSON ``null``.
ENTRY_FIELDS = "struct<timestamp:variant,level:variant,service:variant,message:variant,attributes:variant>"


def read_fields(entries: DataFrame) -> DataFrame:
    """Rows with a column ``entry`` (VARIANT), and in its place what the checks need of
    it: ``is_object``; ``ts_text``, ``level``, ``service`` and ``message``, null unless
    JSON strings; ``timestamp``, the strictly parsed ``ts_text``; and ``attributes``
    with ``attributes_ok``."""

    def text(name: str) -> Column:
        value = F.col("fields")[name]
        return F.when(_kind(value) == "STRING", F.variant_get(value, "$", "string"))

    others = [name for name in entries.columns if name != "entry"]
    fields = entries.select(*others, F.try_variant_get("entry", "$", ENTRY_FIELDS).alias("fields"))
    texts = fields.select(
        *others,
        F.col("fields").isNotNull().alias("is_object"),
        text("timestamp").alias("ts_text"),
        *(text(name).alias(name) for name in ("level", "service", "message")),
        F.col("fields.attributes").alias("attributes"),
        F.map_values(F.try_variant_get("fields.attributes", "$", "map<string,variant>")).alias("values"),
    )
    kinds = texts.withColumn("kinds", F.transform("values", _kind))
    return kinds.withColumns(
        {"timestamp": parse_entry_timestamp(F.col("ts_text")), "attributes_ok": _attributes_ok()}
    ).drop("values", "kinds")


def _attributes_ok() -> Column:
    """Attributes absent, or an object of strings, finite numbers and booleans."""
    scalar = F.forall("kinds", lambda kind: kind.isin("STRING", "BOOLEAN", "BIGINT", "DOUBLE") | kind.startswith("DECIMAL"))

    def finite(value: Column) -> Column:
        return (_kind(value) != "DOUBLE") | (F.abs(F.try_variant_get(value, "$", "double")) < F.lit(float("inf")))

    flat = scalar & (~F.array_contains("kinds", "DOUBLE") | F.forall("values", finite))
    return F.col("attributes").isNull() | F.coalesce(flat, F.lit(False))


def schema_reason() -> Column:
    """First failing schema check of an entry's fields (see :func:`read_fields`), or
    NULL when it is valid."""
    return (
        F.when(~F.col("is_object"), F.lit("invalid_entry"))
        .when(F.col("timestamp").isNull(), F.lit("invalid_timestamp"))
        .when(~F.coalesce(F.col("level").isin(*LEVELS), F.lit(False)), F.lit("invalid_level"))
        .when(F.coalesce(F.length("service") == 0, F.lit(True)), F.lit("invalid_service"))
        .when(F.coalesce(F.length("message") == 0, F.lit(True)), F.lit("invalid_message"))
        .when(~F.col("attributes_ok"), F.lit("invalid_attributes"))
    )


def is_future(ts: Column, received_at: Column) -> Column:
    """Stamped more than exactly five minutes after the request arrived."""
    return F.unix_micros(ts) > F.unix_micros(received_at) + F.lit(FUTURE_TOLERANCE_MICROS)


def judge_entries(entries: DataFrame) -> DataFrame:
    """``entries`` with the verdict on ``entry`` in its place: ``reason`` (NULL when
    accepted) and the normalised fields ``timestamp, level, service, message,
    attributes`` (attributes default to ``{}``)."""
    late = is_future(F.col("timestamp"), F.col("received_at"))
    attributes = F.coalesce(F.col("attributes"), F.parse_json(F.lit("{}")))
    read = read_fields(entries).withColumn("reason", F.coalesce(schema_reason(), F.when(late, F.lit("future_timestamp"))))
    columns = [name for name in entries.columns if name != "entry"]
    verdict = ["reason", "timestamp", "level", "service", "message", attributes.alias("attributes")]
    # Made of a list of one, rows are judged before they are filtered by their verdict.
    # Otherwise Spark moves such filters to the entries, and judges each of them twice.
    return read.select(*columns, F.inline(F.array(F.struct(*verdict))))
