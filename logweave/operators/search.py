"""Newest-first search with keyset pagination.

A page is the filtered rows after the cursor, ordered by timestamp then id,
both descending, cut to ``limit + 1`` rows.  Spark plans the ordered limit as
``TakeOrderedAndProject``: every task keeps its own top rows and only those
reach the final merge, so no full sort or shuffle of the matches happens.
The extra row only tells whether more rows follow; it is not returned.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweave.operators.filters import Cursor, LogFilter, after_cursor, check_limit


def newest_first_order() -> list:
    """Sort keys of newest-first order: timestamp, then id, both descending."""
    return [F.col("timestamp").desc(), F.col("id").desc()]


def newest_first(logs: DataFrame, limit: int) -> DataFrame:
    """The first ``limit`` rows in newest-first order, numbered from 1 in ``position``."""
    top = logs.orderBy(*newest_first_order()).limit(limit)
    # The window runs over at most ``limit`` rows left after the ordered limit.
    return top.withColumn("position", F.row_number().over(Window.orderBy(*newest_first_order())))


def latest_logs(logs: DataFrame, limit: int = 100) -> DataFrame:
    """The newest ``limit`` logs with their ``position`` (1 is the newest)."""
    return newest_first(logs, check_limit(limit))


def search_page(
    logs: DataFrame,
    filters: LogFilter | None = None,
    *,
    limit: int = 100,
    cursor: Cursor | tuple | None = None,
) -> DataFrame:
    """One page of a filtered newest-first search.

    Returns the page rows with ``position`` (from 1) and ``is_cursor``, which
    is true only on the last row of the page and only when more matching rows
    follow it; that row's ``(timestamp, id)`` is the next page's cursor.
    """
    limit = check_limit(limit)
    cursor = Cursor.of(cursor)
    matches = (filters or LogFilter()).apply(logs)
    if cursor is not None:
        matches = matches.where(after_cursor(logs, cursor))
    fetched = newest_first(matches, limit + 1)
    more = F.max("position").over(Window.partitionBy()) > F.lit(limit)
    return (
        fetched.withColumn("is_cursor", (F.col("position") == F.lit(limit)) & more)
        .where(F.col("position") <= F.lit(limit))
    )


def next_cursor(page: DataFrame) -> Cursor | None:
    """The cursor of a page from :func:`search_page`, or None on the last page.

    Reads back at most one row of the already limited page.
    """
    row = page.where("is_cursor").select(F.unix_micros("timestamp").alias("us"), "id").first()
    if row is None:
        return None
    return Cursor(dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=row["us"]), row["id"])
