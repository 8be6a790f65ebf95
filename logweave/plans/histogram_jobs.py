"""Histogram and rollup jobs over the stored logs and the minute count table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.operators.histogram import histogram_from_rollup, log_histogram
from logweave.operators.ranking import with_positions
from logweave.operators.rollup import compact_rollup, rollup_minutes
from logweave.functions.times import parse_time_argument
from logweave.plans.log_jobs import stored_logs
from logweave.session import configure
from logweave.sources.tables import read_minute_counts, table_path


def minute_counts(spark: SparkSession, root: str) -> DataFrame:
    configure(spark)
    return read_minute_counts(spark, table_path(root, "minute_counts"))


def _duck_floor(column: str, width_micros: int) -> str:
    us = f"epoch_us({column})"
    w = width_micros
    return f"to_timestamp(({us} - ({us} % {w} + {w}) % {w}) / 1000000)"


def minute_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Stored logs counted per UTC minute, service and level."""
    return rollup_minutes(stored_logs(spark, root))


MINUTE_ROLLUP_SQL = f"""
SELECT {_duck_floor('timestamp', 60_000_000)} AS bucket_start, service, level, count(*) AS count
FROM stored_logs GROUP BY ALL
"""


def compacted_counts(spark: SparkSession, root: str) -> DataFrame:
    """Minute count deltas folded into one row per key (lazy form of the
    compaction job :func:`logweave.plans.ingest_jobs.compacted_rollup`)."""
    return compact_rollup(minute_counts(spark, root))


COMPACTED_COUNTS_SQL = """
SELECT bucket_start, service, level, CAST(sum(count) AS BIGINT) AS count
FROM minute_counts GROUP BY ALL
"""


def hourly_counts_from_rollup(
    spark: SparkSession,
    root: str,
    since: str = "2026-07-01T00:00:00Z",
    until: str = "2026-07-29T00:00:00Z",
    bucket: str = "1h",
) -> DataFrame:
    """Minute counts re-bucketed to a coarser width over a time range."""
    return histogram_from_rollup(
        minute_counts(spark, root),
        since=parse_time_argument(since),
        until=parse_time_argument(until),
        bucket=bucket,
    )


HOURLY_COUNTS_FROM_ROLLUP_SQL = f"""
SELECT {_duck_floor('bucket_start', 3_600_000_000)} AS start, CAST(NULL AS VARCHAR) AS "group",
       CAST(sum(count) AS BIGINT) AS count
FROM minute_counts
WHERE bucket_start >= TIMESTAMPTZ '2026-07-01 00:00:00+00' AND bucket_start < TIMESTAMPTZ '2026-07-29 00:00:00+00'
GROUP BY 1
"""


def message_histogram(spark: SparkSession, root: str) -> DataFrame:
    """5-minute counts of logs whose message mentions "database" on 2026-07-10."""
    return log_histogram(
        stored_logs(spark, root),
        since="2026-07-10T00:00:00Z",
        until="2026-07-11T00:00:00Z",
        bucket="5m",
        q="database",
        ordered=False,
    )


MESSAGE_HISTOGRAM_SQL = f"""
SELECT {_duck_floor('timestamp', 300_000_000)} AS start, CAST(NULL AS VARCHAR) AS "group", count(*) AS count
FROM stored_logs
WHERE timestamp >= TIMESTAMPTZ '2026-07-10 00:00:00+00' AND timestamp < TIMESTAMPTZ '2026-07-11 00:00:00+00'
  AND message ILIKE '%database%' ESCAPE '\\'
GROUP BY 1
"""


def attribute_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Hourly counts per level of logs in region nordic-1 in the first week of July."""
    return log_histogram(
        stored_logs(spark, root),
        since="2026-07-01T00:00:00Z",
        until="2026-07-08T00:00:00Z",
        bucket="1h",
        group_by="level",
        attributes={"region": "nordic-1"},
        ordered=False,
    )


ATTRIBUTE_HISTOGRAM_SQL = f"""
SELECT {_duck_floor('timestamp', 3_600_000_000)} AS start, level AS "group", count(*) AS count
FROM stored_logs
WHERE timestamp >= TIMESTAMPTZ '2026-07-01 00:00:00+00' AND timestamp < TIMESTAMPTZ '2026-07-08 00:00:00+00'
  AND json_type(attributes, '$."region"') = 'VARCHAR'
  AND json_extract_string(attributes, '$."region"') = 'nordic-1'
GROUP BY 1, 2
"""


def daily_service_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Daily counts per service over July 1 to 28."""
    return log_histogram(
        stored_logs(spark, root),
        since="2026-07-01T00:00:00Z",
        until="2026-07-29T00:00:00Z",
        bucket="1d",
        group_by="service",
        ordered=False,
    )


DAILY_SERVICE_HISTOGRAM_SQL = f"""
SELECT {_duck_floor('timestamp', 86_400_000_000)} AS start, service AS "group", count(*) AS count
FROM stored_logs
WHERE timestamp >= TIMESTAMPTZ '2026-07-01 00:00:00+00' AND timestamp < TIMESTAMPTZ '2026-07-29 00:00:00+00'
GROUP BY 1, 2
"""


def level_histogram(spark: SparkSession, root: str, q: str | None = None) -> DataFrame:
    """Hourly counts per level for a week starting 30 seconds past midnight.

    Without a search text the minute path answers and the range applies to
    whole minutes; with ``q`` (even empty) the range applies exactly.
    """
    return log_histogram(
        stored_logs(spark, root),
        since="2026-07-08T00:00:30Z",
        until="2026-07-15T00:00:00Z",
        bucket="1h",
        group_by="level",
        q=q,
        ordered=False,
    )


LEVEL_HISTOGRAM_SQL = f"""
SELECT {_duck_floor('timestamp', 3_600_000_000)} AS start, level AS "group", count(*) AS count
FROM stored_logs
WHERE {_duck_floor('timestamp', 60_000_000)} >= TIMESTAMPTZ '2026-07-08 00:00:30+00'
  AND {_duck_floor('timestamp', 60_000_000)} < TIMESTAMPTZ '2026-07-15 00:00:00+00'
GROUP BY 1, 2
"""


def level_histogram_exact_edges(spark: SparkSession, root: str) -> DataFrame:
    """:func:`level_histogram` with an empty search text: exact range edges."""
    return level_histogram(spark, root, q="")


LEVEL_HISTOGRAM_EXACT_EDGES_SQL = f"""
SELECT {_duck_floor('timestamp', 3_600_000_000)} AS start, level AS "group", count(*) AS count
FROM stored_logs
WHERE timestamp >= TIMESTAMPTZ '2026-07-08 00:00:30+00' AND timestamp < TIMESTAMPTZ '2026-07-15 00:00:00+00'
GROUP BY 1, 2
"""


def ordered_daily_service_counts(spark: SparkSession, root: str) -> DataFrame:
    """Daily minute-count sums per service, numbered in delivery order
    (start, then service in binary order)."""
    hist = histogram_from_rollup(
        minute_counts(spark, root),
        since=parse_time_argument("2026-07-01T00:00:00Z"),
        until=parse_time_argument("2026-07-29T00:00:00Z"),
        bucket="1d",
        group_by="service",
    )
    positioned = with_positions(hist, [F.col("start").asc(), F.col("group").asc_nulls_first()])
    return positioned.select("position", "start", "group", "count")


ORDERED_DAILY_SERVICE_COUNTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY start, "group") AS INTEGER) AS position, start, "group", count
FROM (
  SELECT {_duck_floor('bucket_start', 86_400_000_000)} AS start, service AS "group", CAST(sum(count) AS BIGINT) AS count
  FROM minute_counts
  WHERE bucket_start >= TIMESTAMPTZ '2026-07-01 00:00:00+00' AND bucket_start < TIMESTAMPTZ '2026-07-29 00:00:00+00'
  GROUP BY 1, 2)
"""
