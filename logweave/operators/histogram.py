"""Time-bucketed log counts.

Buckets are 1m, 5m, 1h or 1d wide and aligned to the epoch in UTC, so the
first bucket may start before ``since``; empty buckets are left out.  Counts
may be split by service or by level, never both.

Two paths give the counts:

* **rollup** (no search text and no attribute filter): minute counts summed
  into coarser buckets.  The range applies to the minute, so both bounds act
  as if rounded up to a whole minute.
* **raw** (a search text, even an empty one, or attribute filters): matching
  log rows counted directly, with the range on the exact timestamp.

Both are a filter, a partial aggregate, one shuffle of bucket keys and a
final aggregate.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.functions.times import bucket_start, ceil_minute, parse_time_argument, utc_literal
from logweave.operators.filters import LogFilter, check_level
from logweave.schema import BUCKET_WIDTHS, GROUP_BY_COLUMNS

def check_histogram_args(since: object, until: object, bucket: object, group_by: object) -> tuple[dt.datetime, dt.datetime]:
    """Validate the required range and width and the optional split."""
    if since is None or until is None or bucket is None:
        raise ValueError("since, until and bucket are required")
    lo = parse_time_argument(since)
    hi = parse_time_argument(until)
    if hi < lo:
        raise ValueError("until is earlier than since")
    if bucket not in BUCKET_WIDTHS:
        raise ValueError(f"invalid bucket: {bucket!r}")
    if group_by is not None and group_by not in GROUP_BY_COLUMNS:
        raise ValueError(f"invalid group_by: {group_by!r}")
    return lo, hi


def _group_column(group_by: str | None) -> Column:
    return F.col(group_by) if group_by else F.lit(None).cast("string")


def bucket_counts(rows: DataFrame, ts_column: str, bucket: str, group_by: str | None, measure: Column) -> DataFrame:
    """Aggregate ``measure`` per (bucket start, group)."""
    return rows.groupBy(
        bucket_start(F.col(ts_column), bucket).alias("start"), _group_column(group_by).alias("group")
    ).agg(measure.cast("bigint").alias("count"))


def histogram_from_rollup(
    rollup: DataFrame,
    *,
    since: dt.datetime,
    until: dt.datetime,
    bucket: str,
    group_by: str | None = None,
    service: str | None = None,
    level: str | None = None,
) -> DataFrame:
    """Sum minute counts with ``since <= bucket_start < until`` into buckets."""
    cond = (F.col("bucket_start") >= utc_literal(since)) & (F.col("bucket_start") < utc_literal(until))
    if "log_date" in rollup.columns:
        cond = cond & F.col("log_date").between(F.lit(since.date()), F.lit(until.date()))
    if service is not None:
        cond = cond & (F.col("service") == F.lit(service))
    if level is not None:
        cond = cond & (F.col("level") == F.lit(level))
    return bucket_counts(rollup.where(cond), "bucket_start", bucket, group_by, F.sum("count"))


def histogram_from_logs(logs: DataFrame, filters: LogFilter, *, bucket: str, group_by: str | None = None) -> DataFrame:
    """Count filtered log rows into buckets."""
    return bucket_counts(filters.apply(logs), "timestamp", bucket, group_by, F.count(F.lit(1)))


def order_buckets(histogram: DataFrame) -> DataFrame:
    """Histogram rows by start, then group in binary order (NULL group first)."""
    return histogram.orderBy(F.col("start").asc(), F.col("group").asc_nulls_first())


def log_histogram(
    logs: DataFrame,
    *,
    since: object,
    until: object,
    bucket: str,
    group_by: str | None = None,
    service: str | None = None,
    level: str | None = None,
    q: str | None = None,
    attributes: Mapping[str, str] | None = None,
    rollup: DataFrame | None = None,
    exact: bool = False,
    ordered: bool = True,
) -> DataFrame:
    """The public histogram: ``start, group, count`` per non-empty bucket.

    Without ``q`` or ``attributes`` the minute path answers, from ``rollup``
    when given and otherwise from the logs with the range rounded up to whole
    minutes, which gives the same counts.  ``exact=True`` forces the raw path
    with exact range edges.  Arguments are checked before any job starts.
    """
    lo, hi = check_histogram_args(since, until, bucket, group_by)
    check_level(level)
    raw = exact or q is not None or bool(attributes)
    if not raw and rollup is not None:
        result = histogram_from_rollup(
            rollup, since=lo, until=hi, bucket=bucket, group_by=group_by, service=service, level=level
        )
    else:
        if not raw:
            lo, hi = ceil_minute(lo), ceil_minute(hi)
        filters = LogFilter.of(service=service, level=level, since=lo, until=hi, q=q, attributes=attributes)
        result = histogram_from_logs(logs, filters, bucket=bucket, group_by=group_by)
    return order_buckets(result) if ordered else result


def counts_at_widths(rows: DataFrame, widths: tuple[str, ...], group_by: str | None = None) -> DataFrame:
    """``width, start, group, count`` for several widths in one aggregation.

    Each row is expanded to one (width, start) pair per width before a single
    partial aggregate, so all widths share one scan and one shuffle.
    """
    pairs = F.explode(
        F.array(*[F.struct(F.lit(w).alias("width"), bucket_start(F.col("timestamp"), w).alias("start")) for w in widths])
    )
    expanded = rows.select(pairs.alias("b"), _group_column(group_by).alias("group"))
    return expanded.groupBy(F.col("b.width").alias("width"), F.col("b.start").alias("start"), "group").agg(
        F.count(F.lit(1)).alias("count")
    )
