"""Reports over the stored logs, and their results in DuckDB SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logweave.operators import reports
from logweave.plans.log_jobs import stored_logs
from logweave.sources.tables import read_minute_counts, table_path


def drifted_minutes(spark: SparkSession, root: str) -> DataFrame:
    """Minutes whose stored counts differ from the number of stored logs."""
    logs = stored_logs(spark, root)
    return reports.drifted_counts(read_minute_counts(spark, table_path(root, "minute_counts")), logs)


DRIFTED_MINUTES_SQL = """
SELECT bucket_start, service, level, sum(counted)::BIGINT AS counted, sum(logged)::BIGINT AS logged FROM (
    SELECT bucket_start, service, level, count AS counted, 0 AS logged FROM minute_counts
    UNION ALL SELECT date_trunc('minute', timestamp), service, level, 0, 1 FROM stored_logs)
GROUP BY ALL HAVING sum(counted) <> sum(logged)
"""


def service_error_patterns(spark: SparkSession, root: str) -> DataFrame:
    """Each service's error messages, alike but for their numbers."""
    return reports.error_patterns(stored_logs(spark, root))


SERVICE_ERROR_PATTERNS_SQL = """
SELECT service, regexp_replace(message, '[0-9]+', '#', 'g') AS pattern, count(*) AS count,
       min(timestamp) AS first_seen, max(timestamp) AS last_seen
FROM stored_logs WHERE level = 'error' GROUP BY 1, 2
"""


def service_incidents(spark: SparkSession, root: str) -> DataFrame:
    """Each service's errors that follow one another within five minutes, as incidents."""
    return reports.error_incidents(stored_logs(spark, root))


SERVICE_INCIDENTS_SQL = """
WITH errors AS (
    SELECT *, coalesce(timestamp - lag(timestamp) OVER (PARTITION BY service ORDER BY timestamp, id) > INTERVAL 5 MINUTE, true) AS begins
    FROM stored_logs WHERE level = 'error'),
numbered AS (SELECT *, sum(begins::INT) OVER (PARTITION BY service ORDER BY timestamp, id ROWS UNBOUNDED PRECEDING) AS incident FROM errors),
incidents AS (
    SELECT service, min(timestamp) AS started_at, max(timestamp) AS ended_at, count(*) AS errors,
           first(id ORDER BY timestamp, id) AS first_id, first(message ORDER BY timestamp, id) AS first_message
    FROM numbered GROUP BY service, incident)
SELECT i.service, started_at, ended_at, errors, count(*) AS logs, first_id, first_message
FROM incidents i JOIN stored_logs l ON l.service = i.service AND l.timestamp BETWEEN started_at AND ended_at
GROUP BY ALL
"""


def resent_logs(spark: SparkSession, root: str) -> DataFrame:
    """Logs that came a second time, with the id of the first."""
    return reports.repeated_logs(stored_logs(spark, root))


def service_attributes(spark: SparkSession, root: str) -> DataFrame:
    """The attributes that each service logs, with their types and number of values."""
    return reports.attribute_catalog(stored_logs(spark, root))


def daily_latencies(spark: SparkSession, root: str) -> DataFrame:
    """Percentiles of logged durations per date and service."""
    return reports.latency_report(stored_logs(spark, root))


DAILY_LATENCIES_SQL = """
SELECT CAST(timestamp AS DATE) AS log_date, service, count(*) AS n, quantile_disc(value, 0.5) AS p50,
       quantile_disc(value, 0.95) AS p95, quantile_disc(value, 0.99) AS p99, max(value) AS slowest
FROM (SELECT timestamp, service, CAST(attributes->'$.duration_ms' AS DOUBLE) AS value FROM stored_logs
      WHERE json_type(attributes, '$.duration_ms') IN ('DOUBLE', 'BIGINT', 'UBIGINT'))
GROUP BY 1, 2
"""


def traced_requests(spark: SparkSession, root: str) -> DataFrame:
    """The way of each traced request through the services."""
    return reports.trace_paths(stored_logs(spark, root))
