"""Ingest jobs over recorded requests, and the table jobs that write results.

The batch ingest (:func:`ingest`) judges every request once, keeps the
judged rows in their stored form (plain columns) in memory for the four
outputs, and shows all four with one commit at the end.  Jobs that write return the written table read
back, from a fresh folder under the session's checkpoint root.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.operators import ingest as ops
from logweave.operators.rollup import compact_rollup, merge_rollup, rollup_minutes
from logweave.plans.log_jobs import stored_logs
from logweave.session import configure, scratch_dir
from logweave.sources.store import LogStore, VersionedTable
from logweave.sources.tables import read_minute_counts, read_requests, table_path

LOG_TABLE_COLUMNS = ("request_seq", "index", "id", "timestamp", "level", "service", "message", "attributes", "log_date")


def requests_table(spark: SparkSession, root: str) -> DataFrame:
    configure(spark)
    return read_requests(spark, table_path(root, "log_requests"))


def ingest(requests: DataFrame, store: LogStore, batch: str) -> None:
    """Validate ``requests`` and store batch ``batch``: accepted logs by date,
    their minute counts, rejects and one report row per request.

    Running it again with the same batch id replaces the batch as a whole, so a
    rerun or a retry after a failure changes nothing.  Ids start above those of an
    imported history.
    """
    spark = requests.sparkSession
    taken = store.snapshot(spark).last_id
    rows = ops.ingest_rows(ops.judged_requests(requests)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        logs = ops.logs_of(rows)
        if taken is not None:
            logs = logs.withColumn("id", ops.id_above(F.col("id"), taken))
        store.append(
            batch, logs=logs, rollup=rollup_minutes(logs), rejects=ops.rejects_of(rows), reports=ops.report_of(rows)
        )
    finally:
        rows.unpersist()


# -- entry-level views ----------------------------------------------------------


def log_batches(spark: SparkSession, root: str) -> DataFrame:
    """One row per submitted entry with its position and JSON text."""
    return ops.entry_texts(requests_table(spark, root))


def envelope_errors(spark: SparkSession, root: str) -> DataFrame:
    """Per request, whether its envelope can be ingested at all."""
    return ops.batch_errors(requests_table(spark, root))


def log_ids(spark: SparkSession, root: str) -> DataFrame:
    """Ids of accepted entries: ``request_seq * 2**20 + index``."""
    return ops.assigned_ids(requests_table(spark, root))


def entry_schema_checks(spark: SparkSession, root: str) -> DataFrame:
    """First failing schema check of every entry (the future check excluded)."""
    return ops.entry_schema_reasons(requests_table(spark, root))


def entry_timestamp_parses(spark: SparkSession, root: str) -> DataFrame:
    """Timestamp text and strict parse of every object entry."""
    return ops.entry_timestamps(requests_table(spark, root))


def entry_attribute_validity(spark: SparkSession, root: str) -> DataFrame:
    """Whether each object entry's attributes are absent or flat scalars."""
    return ops.entry_attribute_checks(requests_table(spark, root))


def entry_future_checks(spark: SparkSession, root: str) -> DataFrame:
    """Whether each timestamped entry is more than five minutes ahead of arrival."""
    return ops.entry_future_flags(requests_table(spark, root))


def schema_valid_entries(spark: SparkSession, root: str) -> DataFrame:
    """Schema-valid entries reduced to the five log fields."""
    return ops.normalized_entries(requests_table(spark, root))


def entry_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Every entry judged accepted or rejected with one reason code."""
    return ops.entry_verdicts(requests_table(spark, root))


def request_reports(spark: SparkSession, root: str) -> DataFrame:
    """The per-request ingest answer."""
    return ops.ingest_report(requests_table(spark, root))


def ingest_delays(spark: SparkSession, root: str) -> DataFrame:
    """Accepted entries per service by how long after their timestamp they arrived."""
    return ops.arrival_delays(requests_table(spark, root))


def quality_summary(spark: SparkSession, root: str) -> DataFrame:
    """Failed requests per error code and entries per rejection reason."""
    return ops.reason_counts(requests_table(spark, root))


# -- jobs that write tables -----------------------------------------------------------


def quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Write rejected entries as their own table and read it back."""
    requests = requests_table(spark, root)
    path = scratch_dir(spark, "rejects")
    ops.rejected_entries(requests).write.parquet(path)
    return spark.read.parquet(path).select("request_seq", "index", "reason")


def appended_logs(spark: SparkSession, root: str) -> DataFrame:
    """Append accepted entries to a date-partitioned log table, in two batches of
    which the second goes onto the rows of the first, and read it back."""
    requests = requests_table(spark, root)
    store = LogStore(scratch_dir(spark, "logs"))
    logs, halves = ops.accepted_logs(requests), F.pmod("request_seq", F.lit(2))
    store.append("b000001", logs=logs.where(halves == 0))
    store.append("b000002", logs=logs.where(halves == 1))
    return store.logs(spark).select("id", "timestamp", "level", "service", "message", "attributes", "log_date")


def ingested_logs(spark: SparkSession, root: str) -> DataFrame:
    """The batch ingest job over all recorded requests, on top of the
    existing minute counts; returns the log table it wrote."""
    requests = requests_table(spark, root)
    store = LogStore(scratch_dir(spark, "store"))
    store.append("b000000", rollup=read_minute_counts(spark, table_path(root, "minute_counts")))
    ingest(requests, store, "b000001")
    return store.logs(spark).select(*LOG_TABLE_COLUMNS)


def merged_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Existing minute counts plus the counts of newly accepted entries,
    written as the new rollup and read back."""
    requests = requests_table(spark, root)
    existing = read_minute_counts(spark, table_path(root, "minute_counts"))
    delta = rollup_minutes(ops.accepted_logs(requests))
    table = VersionedTable(scratch_dir(spark, "rollup"))
    merged = merge_rollup(existing, delta).withColumn("log_date", F.to_date("bucket_start"))
    table.publish(merged, ("log_date",))
    return table.read(spark).select("bucket_start", "service", "level", "count")


def compacted_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Fold minute-count deltas into one row per key, written to a new
    version that readers switch to in one step."""
    configure(spark)
    deltas = read_minute_counts(spark, table_path(root, "minute_counts"))
    table = VersionedTable(scratch_dir(spark, "rollup"))
    table.publish(compact_rollup(deltas).withColumn("log_date", F.to_date("bucket_start")), ("log_date",))
    return table.read(spark).select("bucket_start", "service", "level", "count")


def rebuilt_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Backfill: rebuild the minute rollup from the whole log table, written by
    date as a new version that replaces the previous rollup in one step."""
    counts = rollup_minutes(stored_logs(spark, root)).withColumn("log_date", F.to_date("bucket_start"))
    table = VersionedTable(scratch_dir(spark, "rollup"))
    table.publish(counts, ("log_date",))
    return table.read(spark).select("bucket_start", "service", "level", "count")
