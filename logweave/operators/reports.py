"""Reports over the log table: drifted counts, repeated logs, error messages alike,
incidents, attributes in use, durations, and the way of traced requests.

Groups may be as uneven as services are.  Each report first reduces rows to partial
counts, least and greatest values, so that a group costs one row per task, however
large it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweave.functions.attributes import attribute_map, parse_attributes, value_text
from logweave.operators.rollup import ROLLUP_KEYS, rollup_minutes


def drifted_counts(counts: DataFrame, logs: DataFrame) -> DataFrame:
    """Minute count keys where the stored counts and the logs disagree:
    ``bucket_start, service, level, counted, logged``.

    Both sides are summed in one aggregation, as a join would need both complete.
    """
    none = F.lit(0).cast("long")
    counted = counts.select(*ROLLUP_KEYS, F.col("count").alias("counted"), none.alias("logged"))
    logged = rollup_minutes(logs).select(*ROLLUP_KEYS, none.alias("counted"), F.col("count").alias("logged"))
    sums = counted.unionByName(logged).groupBy(*ROLLUP_KEYS).agg(F.sum("counted").alias("counted"), F.sum("logged").alias("logged"))
    return sums.where(F.col("counted") != F.col("logged"))


def error_patterns(logs: DataFrame) -> DataFrame:
    """Error messages that differ only in their numbers, per service: ``service,
    pattern, count, first_seen, last_seen``.  A pattern has ``#`` for every number."""
    pattern = F.regexp_replace("message", "[0-9]+", "#").alias("pattern")
    return logs.where(F.col("level") == "error").groupBy("service", pattern).agg(
        F.count("*").alias("count"), F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen")
    )


def error_incidents(logs: DataFrame, gap_minutes: int = 5) -> DataFrame:
    """Errors of a service that follow one another within ``gap_minutes``: ``service,
    started_at, ended_at, errors, logs, first_id, first_message``.

    ``logs`` counts the service's rows of any level from the first error to the last.
    The first row is the earliest, of several at one time that with the smallest id.
    Rows without a timestamp are left out.

    Errors in the same slot of ``gap_minutes`` always belong together, and an incident
    has errors in every slot that it spans.  So only one row per slot is sorted, however
    many errors a service has, and each log belongs to the incident of its slot, if any.
    """
    slotted = logs.where(F.col("timestamp").isNotNull()).withColumn("slot", F.window("timestamp", f"{gap_minutes} minutes")["start"])
    errors = slotted.where(F.col("level") == "error").groupBy("service", "slot").agg(
        F.count("*").alias("errors"), F.min("timestamp").alias("first_error"), F.max("timestamp").alias("last_error"),
        F.min(F.struct("timestamp", "id", "message")).alias("first"),
    )
    in_time = Window.partitionBy("service").orderBy("slot")
    late = F.col("first_error") - F.lag("last_error").over(in_time) > F.make_dt_interval(mins=F.lit(gap_minutes))
    slots = errors.withColumn("begins", F.when(F.coalesce(late, F.lit(True)), F.col("first_error")))
    slots = slots.withColumn("started_at", F.last("begins", ignorenulls=True).over(in_time))
    incidents = slots.groupBy("service", "started_at").agg(
        F.max("last_error").alias("ended_at"), F.sum("errors").alias("errors"), F.min("first").alias("first"), F.collect_list("slot").alias("slots")
    )
    spans = incidents.select("service", "started_at", "ended_at", F.explode("slots").alias("slot"))
    moments = slotted.groupBy("service", "slot", "timestamp").agg(F.count("*").alias("rows"))
    counted = moments.join(spans, ["service", "slot"]).where(F.col("timestamp").between(F.col("started_at"), F.col("ended_at")))
    sizes = counted.groupBy("service", "started_at").agg(F.sum("rows").alias("logs"))
    return incidents.join(sizes, ["service", "started_at"]).select(
        "service", "started_at", "ended_at", "errors", "logs", F.col("first.id").alias("first_id"), F.col("first.message").alias("first_message")
    )


def typed_attributes(attributes: Column) -> Column:
    """Attributes in a form that is equal for equal JSON objects: entries in the order
    of their keys, numbers as doubles, and a field of its own for each type."""

    def typed(entry: Column) -> Column:
        value, kind = entry["value"], F.schema_of_variant(entry["value"])
        text, truth = kind == "STRING", kind == "BOOLEAN"
        return F.struct(
            entry["key"].alias("key"),
            F.when(text, F.variant_get(value, "$", "string")).alias("text"),
            F.when(truth, F.variant_get(value, "$", "boolean")).alias("truth"),
            F.when(~text & ~truth, F.variant_get(value, "$", "double") + F.lit(0.0)).alias("number"),
        )

    return F.array_sort(F.transform(F.map_entries(attribute_map(attributes)), typed))


def repeated_logs(logs: DataFrame) -> DataFrame:
    """Rows equal to one with a smaller id in everything but the id: ``id, first_id``.

    All fields are compared, attributes as parsed JSON.  Only rows that share a hash of
    them with another row are compared, so memory is needed for hashes and likely
    copies, not for all messages.
    """
    fields = logs.select("id", "timestamp", "level", "service", "message", typed_attributes(parse_attributes(F.col("attributes"))).alias("attributes"))
    names = fields.columns[1:]
    hashed = fields.withColumn("hash", F.xxhash64(*names))
    shared = hashed.groupBy("hash").agg(F.count("*").alias("rows")).where(F.col("rows") > 1).select("hash")
    hashed = hashed.join(shared.hint("shuffle_hash"), "hash", "left_semi")
    firsts = hashed.groupBy("hash", *names).agg(F.min("id").alias("first_id"), F.count("*").alias("rows")).where(F.col("rows") > 1)
    return hashed.join(firsts, ["hash", *names]).where(F.col("id") > F.col("first_id")).select("id", "first_id")


def attribute_catalog(logs: DataFrame) -> DataFrame:
    """Attributes that each service logs: ``service, key``, the number of ``logs`` with
    it, how many of its values are ``strings``, ``numbers`` and ``booleans``, the
    number of ``distinct_values`` as text, and when it was ``last_seen``."""
    pairs = logs.select("service", "timestamp", F.explode(attribute_map(parse_attributes(F.col("attributes")))).alias("key", "value"))
    kind = F.schema_of_variant("value")
    named = F.when(kind == "STRING", "strings").when(kind == "BOOLEAN", "booleans").otherwise("numbers")
    values = pairs.groupBy("service", "key", value_text(F.col("value")).alias("text"), named.alias("kind")).agg(
        F.count("*").alias("logs"), F.max("timestamp").alias("last_seen")
    )
    of_kind = lambda name: F.coalesce(F.sum(F.when(F.col("kind") == name, F.col("logs"))), F.lit(0)).alias(name)
    # One row per value first, whatever its types, so that values are counted by sums.
    texts = values.groupBy("service", "key", "text").agg(
        F.sum("logs").alias("logs"), of_kind("strings"), of_kind("numbers"), of_kind("booleans"), F.max("last_seen").alias("last_seen")
    )
    return texts.groupBy("service", "key").agg(
        *(F.sum(name).alias(name) for name in ("logs", "strings", "numbers", "booleans")),
        F.count("*").alias("distinct_values"), F.max("last_seen").alias("last_seen"),
    )


def latency_report(logs: DataFrame, key: str = "duration_ms") -> DataFrame:
    """Exact percentiles of a numeric attribute per date and service: ``log_date,
    service, n, p50, p95, p99, slowest``, each one of the logged values.

    Equal values are counted first.  Only distinct values are sorted, with the number
    of rows up to each.
    """
    value = F.element_at(attribute_map(parse_attributes(F.col("attributes"))), F.lit(key))
    kind = F.schema_of_variant(value)
    number = F.when(~kind.isin("STRING", "BOOLEAN", "VOID"), F.try_variant_get(value, "$", "double"))
    counts = logs.select(F.to_date("timestamp").alias("log_date"), "service", number.alias("value")).where(
        F.abs("value") < float("inf")
    ).groupBy("log_date", "service", "value").agg(F.count("*").alias("rows"))
    group = Window.partitionBy("log_date", "service")
    ranked = counts.withColumn("up_to", F.sum("rows").over(group.orderBy("value"))).withColumn("n", F.sum("rows").over(group))
    percentile = lambda p: F.min(F.when(100 * F.col("up_to") >= p * F.col("n"), F.col("value"))).alias(f"p{p}")
    return ranked.groupBy("log_date", "service").agg(
        F.first("n").alias("n"), *map(percentile, (50, 95, 99)), F.max("value").alias("slowest")
    )


def trace_paths(logs: DataFrame, key: str = "trace_id") -> DataFrame:
    """The services that each traced request passed: ``trace_id, logs, errors,
    started_at, ended_at, services`` in the order of their first row, and the service
    it first ``failed_in``.

    A trace's rows are reduced to one per service before they meet.
    """
    value = F.element_at(attribute_map(parse_attributes(F.col("attributes"))), F.lit(key))
    rows = logs.select(value_text(value).alias("trace_id"), value.isNotNull().alias("traced"), "service", "timestamp", "id", "level")
    at, failed = F.struct("timestamp", "id"), F.col("level") == "error"
    visits = rows.where("traced").groupBy("trace_id", "service").agg(
        F.count("*").alias("logs"), F.count_if(failed).alias("errors"), F.min(at).alias("first"),
        F.max("timestamp").alias("last"), F.min(F.when(failed, at)).alias("failure"),
    )
    ordered = F.array_sort(F.collect_list(F.struct("first", "service")))
    return visits.groupBy("trace_id").agg(
        F.sum("logs").alias("logs"), F.sum("errors").alias("errors"), F.min("first.timestamp").alias("started_at"),
        F.max("last").alias("ended_at"), F.transform(ordered, lambda visit: visit["service"]).alias("services"),
        F.min_by("service", "failure").alias("failed_in"),
    )
