"""Readers for the stored tables.

Each reader takes an explicit path and returns a DataFrame with a fixed
schema, so Parquet scans prune columns and receive pushed-down filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.schema import LOG_COLUMNS, REQUESTS_SCHEMA


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` inside a folder of ``<name>.parquet`` tables."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_stored_logs(spark: SparkSession, path: str) -> DataFrame:
    """The log table: ``id, timestamp, level, service, message, attributes``.

    ``attributes`` is the JSON text of a flat object.
    """
    return spark.read.parquet(path).select(*LOG_COLUMNS)


def read_minute_counts(spark: SparkSession, path: str) -> DataFrame:
    """Minute count rows ``bucket_start, service, level, count``; keys may repeat."""
    return spark.read.parquet(path).select(
        "bucket_start", "service", "level", F.col("count").cast("bigint").alias("count")
    )


def read_requests(spark: SparkSession, path: str) -> DataFrame:
    """Raw ingest requests ``request_seq, received_at, body`` with a fixed schema."""
    return spark.read.schema(REQUESTS_SCHEMA).parquet(path)


def read_search_args(spark: SparkSession, path: str) -> DataFrame:
    """Recorded search calls with their arguments as received."""
    return spark.read.parquet(path)


def read_histogram_args(spark: SparkSession, path: str) -> DataFrame:
    """Recorded histogram calls with their arguments as received."""
    return spark.read.parquet(path)
