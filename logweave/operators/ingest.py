"""Ingest of request batches: entries, verdicts, ids, logs, rejects and reports.

Requests are spread over the cores by ``request_seq``, then every ``logs`` array is exploded to one row per entry and
each entry is judged with plain column expressions.  Requests without entries keep one placeholder row so that every
request reaches its report.

The per-request report is a grouped aggregate over the judged entries.  The
entries of one request never leave the partition of their request, so the
partial aggregate already yields one row per request, and as the requests were
spread by ``request_seq`` the aggregate needs no shuffle at all.

Log ids are ``request_seq * 2**20 + index``: unique, increasing with the
request number and with the position inside a request, stable across reruns
and micro-batch splits, and computed without a shuffle.  Requests therefore
hold at most ``2**20 - 1`` entries (``batch_too_large`` otherwise).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.functions.attributes import attribute_text, attributes_json
from logweave.operators.validate import is_future, judge_entries, read_bodies, read_fields, schema_reason
from logweave.schema import INDEX_BITS, REJECTED_TYPE

PARTS_PER_CORE = 3


def spread(requests: DataFrame) -> DataFrame:
    """Requests spread evenly over several partitions for each core.

    Parsing and judging bodies is CPU-bound and happens per request row, but the
    splits of a file say little about its rows: a row group is read by one task, the
    other splits of its file are empty, and so are those outside a range of requests.
    A shuffle of raw rows by ``request_seq`` is cheap and keeps each request whole.
    """
    cores = requests.sparkSession.sparkContext.defaultParallelism
    return requests.repartition(max(PARTS_PER_CORE * cores, requests.rdd.getNumPartitions()), "request_seq")


def envelopes(requests: DataFrame) -> DataFrame:
    """``request_seq, received_at, logs, error`` per request."""
    return read_bodies(spread(requests).select("request_seq", "received_at", "body"))


def batch_errors(requests: DataFrame) -> DataFrame:
    """Per request: ``request_seq, error`` where error is ``malformed_json``,
    ``missing_logs_array``, ``batch_too_large`` or NULL."""
    return envelopes(requests).select("request_seq", "error")


def submitted_entries(requests: DataFrame) -> DataFrame:
    """One row per element of every ``logs`` array: ``request_seq,
    received_at, index, entry`` (entry as VARIANT)."""
    env = envelopes(requests)
    return env.select(
        "request_seq", "received_at", F.posexplode("logs").alias("index", "entry")
    ).withColumn("index", F.col("index").cast("int"))


# Put behind the word in texts, so that it differs from an infinite number, which is
# rendered as "Infinity".
TEXT_MARK = "\ue000"


def entry_texts(requests: DataFrame) -> DataFrame:
    """``request_seq, index, entry`` with each entry as JSON text.  Numbers too large
    for a double are written as ``1e999``, which reads back as the same number."""
    word, marked = F.lit("Infinity"), F.lit("Infinity" + TEXT_MARK)
    entries = submitted_entries(requests.withColumn("body", F.replace("body", word, marked)))
    text = F.to_json("entry")
    for written, meant in (('"Infinity"', "1e999"), ('"-Infinity"', "-1e999"), ("Infinity" + TEXT_MARK, "Infinity")):
        text = F.replace(text, F.lit(written), F.lit(meant))
    return entries.select("request_seq", "index", text.alias("entry"))


def entry_schema_reasons(requests: DataFrame) -> DataFrame:
    """``request_seq, index, reason``: first failing schema check, future check excluded."""
    return read_fields(submitted_entries(requests)).select("request_seq", "index", schema_reason().alias("reason"))


def object_entries(requests: DataFrame) -> DataFrame:
    """The fields of the entries that are objects (see :func:`validate.read_fields`)."""
    return read_fields(submitted_entries(requests)).where("is_object")


def entry_timestamps(requests: DataFrame) -> DataFrame:
    """For object entries: ``request_seq, index, ts_text, ts`` (strict ISO 8601 UTC)."""
    return object_entries(requests).select("request_seq", "index", "ts_text", F.col("timestamp").alias("ts"))


def entry_attribute_checks(requests: DataFrame) -> DataFrame:
    """For object entries: ``request_seq, index, attributes_ok``."""
    return object_entries(requests).select("request_seq", "index", "attributes_ok")


def entry_future_flags(requests: DataFrame) -> DataFrame:
    """For entries with a valid timestamp: ``request_seq, index, future``."""
    return object_entries(requests).where("timestamp IS NOT NULL").select(
        "request_seq", "index", is_future(F.col("timestamp"), F.col("received_at")).alias("future")
    )


def judged_requests(requests: DataFrame, include_oversized: bool = False) -> DataFrame:
    """One row per judged entry, plus one placeholder row (NULL ``index``) for
    every request with no entry to judge: ``request_seq, error`` and the
    verdict fields ``index, reason, timestamp, level, service, message,
    attributes`` (see :func:`validate.judge_entries`).

    Entries of requests rejected as a whole are not judged, except oversized
    ones when ``include_oversized`` asks for them.
    """
    env = envelopes(requests)
    judge = F.col("error").isNull()
    if include_oversized:
        judge = judge | (F.col("error") == "batch_too_large")
    entries = env.select(
        "request_seq",
        "received_at",
        "error",
        F.posexplode_outer(F.when(judge, F.col("logs"))).alias("index", "entry"),
    )
    return judge_entries(entries.withColumn("index", F.col("index").cast("int")))


def verdicts_of(judged: DataFrame) -> DataFrame:
    """The judged entries only (placeholders dropped)."""
    return judged.where(F.col("index").isNotNull())


def verdict_rows(requests: DataFrame, include_oversized: bool = True) -> DataFrame:
    """One row per submitted entry with its verdict fields and ``request_seq``."""
    return verdicts_of(judged_requests(requests, include_oversized))


def entry_verdicts(requests: DataFrame) -> DataFrame:
    """``request_seq, index, accepted, reason`` for every submitted entry."""
    return verdict_rows(requests).select(
        "request_seq", "index", F.col("reason").isNull().alias("accepted"), "reason"
    )


def normalized_entries(requests: DataFrame) -> DataFrame:
    """Schema-valid entries (future ones included) reduced to the five log
    fields, attributes as JSON text (``{}`` when absent)."""
    rows = verdict_rows(requests)
    return rows.where(F.col("reason").isNull() | (F.col("reason") == "future_timestamp")).select(
        "request_seq",
        "index",
        "timestamp",
        "level",
        "service",
        "message",
        attributes_json(F.col("attributes")).alias("attributes"),
    )


def log_id(request_seq: Column, index: Column) -> Column:
    """``request_seq * 2**20 + index``; request numbers that this would carry
    out of 64 bits are an error, as their ids would repeat others."""
    request, most = request_seq.cast("long"), 1 << (63 - INDEX_BITS)
    fits = request.between(-most, most - 1)
    refused = F.raise_error(F.concat(F.lit("request_seq out of range for log ids: "), request.cast("string"))).cast("long")
    return F.when(~fits, refused).otherwise(F.shiftleft(request, INDEX_BITS) + index.cast("long"))


def id_above(log_id: Column, taken: int) -> Column:
    """Ids moved above ``taken``, the largest id of logs that were there before."""
    below = F.raise_error(F.concat(F.lit("log id below those taken: "), log_id.cast("string"))).cast("long")
    return F.when(log_id < 0, below).otherwise(log_id + F.lit(taken + 1))


def accepted_logs(requests: DataFrame) -> DataFrame:
    """Accepted entries as log rows: ``request_seq, index, id, timestamp,
    level, service, message, attributes`` (JSON text), ``attr_text`` (key to
    value text) and ``log_date`` (UTC date).  Requests rejected as a whole
    add nothing."""
    return logs_of(judged_requests(requests))


LOG_ROW_COLUMNS = (
    "request_seq", "index", "id", "timestamp", "level", "service", "message", "attributes", "attr_text", "log_date"
)


def ingest_rows(judged: DataFrame) -> DataFrame:
    """Judged rows in their stored form: ``request_seq, error, index,
    reason`` plus, for accepted entries, the log columns ``id, timestamp,
    level, service, message, attributes`` (JSON text), ``attr_text`` and
    ``log_date``.  Holds only plain column types, which cache compactly."""
    accepted = F.col("index").isNotNull() & F.col("reason").isNull()

    def kept(column: Column) -> Column:
        return F.when(accepted, column)

    return judged.select(
        "request_seq",
        "error",
        "index",
        "reason",
        kept(log_id(F.col("request_seq"), F.col("index"))).alias("id"),
        kept(F.col("timestamp")).alias("timestamp"),
        kept(F.col("level")).alias("level"),
        kept(F.col("service")).alias("service"),
        kept(F.col("message")).alias("message"),
        kept(attributes_json(F.col("attributes"))).alias("attributes"),
        kept(attribute_text(F.col("attributes"))).alias("attr_text"),
        kept(F.to_date("timestamp")).alias("log_date"),
    )


def logs_of(judged: DataFrame) -> DataFrame:
    """:func:`accepted_logs` from judged requests or from :func:`ingest_rows`."""
    rows = judged if "attr_text" in judged.columns else ingest_rows(judged)
    return verdicts_of(rows).where(F.col("reason").isNull()).select(*LOG_ROW_COLUMNS)


def assigned_ids(requests: DataFrame) -> DataFrame:
    """``request_seq, index, id`` of every accepted entry."""
    rows = verdicts_of(judged_requests(requests)).where(F.col("reason").isNull())
    return rows.select("request_seq", "index", log_id(F.col("request_seq"), F.col("index")).alias("id"))


def rejected_entries(requests: DataFrame) -> DataFrame:
    """Quarantine rows ``request_seq, index, reason`` of every rejected entry of
    requests whose envelope is valid."""
    return rejects_of(judged_requests(requests))


def rejects_of(judged: DataFrame) -> DataFrame:
    """:func:`rejected_entries` from already judged requests."""
    rows = verdicts_of(judged)
    return rows.where(F.col("reason").isNotNull()).select("request_seq", "index", "reason")


def ingest_report(requests: DataFrame) -> DataFrame:
    """Per request: ``request_seq, ok, error, accepted, rejected``.

    ``rejected`` lists ``(index, reason)`` in index order; it is empty for
    envelope errors.  A request with no accepted entry fails with
    ``no_valid_entries``.
    """
    return report_of(judged_requests(requests))


def report_of(judged: DataFrame) -> DataFrame:
    """:func:`ingest_report` from already judged requests."""
    is_entry = F.col("index").isNotNull()
    rejected_entry = F.when(
        is_entry & F.col("reason").isNotNull(),
        F.struct(F.col("index").alias("index"), F.col("reason").alias("reason")),
    )
    per_request = judged.groupBy("request_seq").agg(
        F.first("error").alias("envelope"),
        F.count_if(is_entry & F.col("reason").isNull()).alias("n_accepted"),
        F.array_sort(F.collect_list(rejected_entry)).alias("rejected"),
    )
    error = F.when(F.col("envelope").isNotNull(), F.col("envelope")).when(
        F.col("n_accepted") == 0, F.lit("no_valid_entries")
    )
    return per_request.select(
        "request_seq",
        error.isNull().alias("ok"),
        error.alias("error"),
        F.when(error.isNull(), F.col("n_accepted")).otherwise(F.lit(0)).cast("long").alias("accepted"),
        F.col("rejected").cast(REJECTED_TYPE).alias("rejected"),
    )


def reason_counts(requests: DataFrame) -> DataFrame:
    """Ingest quality summary ``kind, code, n``: failed requests per error
    code (kind ``request``), and entries per rejection reason or ``accepted``
    (kind ``entry``).  Partial aggregation keeps the shuffle to a few rows per task."""
    judged = judged_requests(requests)
    report = report_of(judged)
    failed = report.where(F.col("error").isNotNull()).groupBy(
        F.lit("request").alias("kind"), F.col("error").alias("code")
    ).agg(F.count(F.lit(1)).alias("n"))
    entries = (
        verdicts_of(judged)
        .groupBy(F.lit("entry").alias("kind"), F.coalesce(F.col("reason"), F.lit("accepted")).alias("code"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return failed.unionByName(entries)


# Arrival delay classes: (label, upper bound in seconds), checked in order.
# Entries stamped after their request arrived (up to five minutes ahead is
# accepted) are "ahead".
DELAY_CLASSES = (("under_1m", 60), ("under_1h", 3600), ("under_1d", 86400))


def arrival_delays(requests: DataFrame) -> DataFrame:
    """Accepted entries per ``service`` and ``delay`` class (``ahead``,
    ``under_1m``, ``under_1h``, ``under_1d``, ``later``): how long after their
    own timestamp entries reached ingest.  Late entries change minute counts
    of past minutes, so this profile says how far back counts keep moving."""
    rows = verdicts_of(judged_requests(requests)).where(F.col("reason").isNull())
    delay_us = F.unix_micros("received_at") - F.unix_micros("timestamp")
    label = F.when(delay_us < 0, F.lit("ahead"))
    for name, seconds in DELAY_CLASSES:
        label = label.when(delay_us < F.lit(seconds * 1_000_000), F.lit(name))
    label = label.otherwise(F.lit("later"))
    return rows.groupBy("service", label.alias("delay")).agg(F.count(F.lit(1)).alias("n"))
