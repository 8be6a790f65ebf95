"""Minute rollup: counts per UTC minute, service and level.

The rollup is kept as additive count rows.  A key may occur in many rows
(one per ingest run or micro-batch); its count is the sum of its rows, so
new counts are appended rather than updated in place, and compaction folds
them into one row per key.  Aggregations combine partially on the map side
before the shuffle, so a hot service or minute costs one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.functions.times import truncate_minute
from logweave.schema import ROLLUP_COLUMNS

ROLLUP_KEYS = ("bucket_start", "service", "level")


def rollup_minutes(logs: DataFrame, ts_column: str = "timestamp") -> DataFrame:
    """Count log rows per ``(bucket_start, service, level)``; rows equal except
    in id count separately."""
    return logs.groupBy(
        truncate_minute(F.col(ts_column)).alias("bucket_start"), "service", "level"
    ).agg(F.count(F.lit(1)).alias("count"))


def compact_rollup(rows: DataFrame) -> DataFrame:
    """One row per key with the sum of all its count rows (64-bit, no overflow
    below 2**63)."""
    return rows.groupBy(*ROLLUP_KEYS).agg(F.sum("count").cast("bigint").alias("count"))


def merge_rollup(existing: DataFrame, delta: DataFrame) -> DataFrame:
    """Add ``delta`` counts into ``existing``, inserting missing keys."""
    return compact_rollup(existing.select(*ROLLUP_COLUMNS).unionByName(delta.select(*ROLLUP_COLUMNS)))
