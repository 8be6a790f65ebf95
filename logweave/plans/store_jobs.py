"""Jobs on a whole log store: taking over a history, and retention."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.functions.attributes import attribute_text, parse_attributes
from logweave.operators.rollup import rollup_minutes
from logweave.plans.ingest_jobs import ingest, requests_table
from logweave.plans.log_jobs import stored_logs
from logweave.session import scratch_dir
from logweave.sources.store import LogStore

RETAINED_SINCE = dt.datetime(2026, 7, 15, 12)


def take_over(logs: DataFrame, store: LogStore, batch: str) -> None:
    """Store existing logs with the ids they have, and their minute counts.  Ids of
    requests ingested later start above them."""
    rows = logs.select(
        F.lit(None).cast("long").alias("request_seq"), F.lit(None).cast("int").alias("index"), *logs.columns,
        attribute_text(parse_attributes(F.col("attributes"))).alias("attr_text"), F.to_date("timestamp").alias("log_date"),
    )
    store.append(batch, last_id=logs.agg(F.max("id")).first()[0], logs=rows, rollup=rollup_minutes(logs))


def joint_logs(spark: SparkSession, root: str) -> DataFrame:
    """Take over the stored logs with their ids, ingest the recorded requests on top,
    and return the joint log table with each row's source."""
    requests, store = requests_table(spark, root), LogStore(scratch_dir(spark, "joint"))
    take_over(stored_logs(spark, root), store, "h000001")
    ingest(requests, store, "b000001")
    known = F.col("request_seq").isNull()
    return store.logs(spark).select(
        F.when(known, "history").otherwise("request").alias("source"),
        F.coalesce("request_seq", "id").alias("source_id"), F.coalesce("index", F.lit(0)).alias("index"),
        "id", "timestamp", "level", "service", "message", "attributes", "log_date",
    )


def retained_dates(spark: SparkSession, root: str) -> DataFrame:
    """Store the logs, remove those from before noon of 15 July with their counts, and
    return what is left per date: ``log_date``, ``logs`` and the sum ``counted``."""
    store = LogStore(scratch_dir(spark, "retention"))
    take_over(stored_logs(spark, root), store, "h000001")
    store.expire(spark, "x000001", RETAINED_SINCE)
    left, none = store.snapshot(spark), F.lit(0).cast("long")
    logs = left.logs().select("log_date", F.lit(1).cast("long").alias("logs"), none.alias("counted"))
    counts = left.read("rollup").select("log_date", none.alias("logs"), F.col("count").alias("counted"))
    return logs.unionByName(counts).groupBy("log_date").agg(F.sum("logs").alias("logs"), F.sum("counted").alias("counted"))


RETAINED_DATES_SQL = """
SELECT CAST(timestamp AS DATE) AS log_date, count(*) AS logs, count(*) AS counted
FROM stored_logs WHERE timestamp >= TIMESTAMPTZ '2026-07-15 12:00:00+00' GROUP BY 1
"""
