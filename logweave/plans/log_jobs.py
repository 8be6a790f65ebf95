"""Jobs over the stored log table: scans, filters, search pages and per-row
functions.

Every job takes the session and the folder holding the tables and returns a
lazy DataFrame.  Parameters default to a representative call.  The ``*_SQL``
constants state the same results in DuckDB SQL over the same tables, and the
test suite compares both.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.functions.attributes import (
    attribute_map,
    attribute_text,
    attribute_tokens,
    parse_attributes,
    value_text,
)
from logweave.functions.render import id_text, timestamp_text
from logweave.functions.times import bucket_start, truncate_minute
from logweave.operators.filters import Cursor, LogFilter, after_cursor
from logweave.operators.paging import walk_pages
from logweave.operators.search import latest_logs, search_page
from logweave.session import configure
from logweave.sources.tables import read_stored_logs, table_path


def stored_logs(spark: SparkSession, root: str) -> DataFrame:
    configure(spark)
    return read_stored_logs(spark, table_path(root, "stored_logs"))


def scan_logs(spark: SparkSession, root: str) -> DataFrame:
    """The six public columns of every stored row, unchanged."""
    return stored_logs(spark, root)


SCAN_LOGS_SQL = "SELECT id, timestamp, level, service, message, attributes FROM stored_logs"


def logs_matching(spark: SparkSession, root: str, filters: LogFilter) -> DataFrame:
    """Ids of the rows meeting every given filter."""
    logs = stored_logs(spark, root)
    return filters.apply(logs).select("id")


def service_logs(spark: SparkSession, root: str, service: str = "checkout-api") -> DataFrame:
    """Ids of one service's rows, by exact, case-sensitive name."""
    return logs_matching(spark, root, LogFilter.of(service=service))


SERVICE_LOGS_SQL = "SELECT id FROM stored_logs WHERE service = 'checkout-api'"


def level_logs(spark: SparkSession, root: str, level: str = "error") -> DataFrame:
    """Ids of one level's rows (exact match, not a severity threshold)."""
    return logs_matching(spark, root, LogFilter.of(level=level))


LEVEL_LOGS_SQL = "SELECT id FROM stored_logs WHERE level = 'error'"


def logs_in_range(
    spark: SparkSession, root: str, since: str = "2026-07-10T00:00:00Z", until: str = "2026-07-11T00:00:00Z"
) -> DataFrame:
    """Rows with ``since <= timestamp < until``."""
    logs = stored_logs(spark, root)
    return LogFilter.of(since=since, until=until).apply(logs).select("id", "timestamp")


LOGS_IN_RANGE_SQL = """
SELECT id, timestamp FROM stored_logs
WHERE timestamp >= TIMESTAMPTZ '2026-07-10 00:00:00+00' AND timestamp < TIMESTAMPTZ '2026-07-11 00:00:00+00'
"""


def message_search(spark: SparkSession, root: str, q: str = "cache_miss") -> DataFrame:
    """Ids of rows whose message matches the search text (case-insensitive,
    ``%`` and ``_`` wildcards, backslash escapes)."""
    return logs_matching(spark, root, LogFilter.of(q=q))


MESSAGE_SEARCH_SQL = r"SELECT id FROM stored_logs WHERE message ILIKE '%cache_miss%' ESCAPE '\'"


def escaped_message_search(spark: SparkSession, root: str, q: str = "cache\\_miss") -> DataFrame:
    """Message search where ``\\_`` is a literal underscore."""
    return logs_matching(spark, root, LogFilter.of(q=q))


ESCAPED_MESSAGE_SEARCH_SQL = r"SELECT id FROM stored_logs WHERE message ILIKE '%cache\_miss%' ESCAPE '\'"


def attribute_logs(
    spark: SparkSession, root: str, attributes: Mapping[str, str] | None = None
) -> DataFrame:
    """Ids of rows whose attributes hold every given key with the given text."""
    return logs_matching(spark, root, LogFilter.of(attributes=attributes or {"region": "nordic-1"}))


ATTRIBUTE_LOGS_SQL = """
SELECT id FROM stored_logs
WHERE json_type(attributes, '$."region"') = 'VARCHAR'
  AND json_extract_string(attributes, '$."region"') = 'nordic-1'
"""


def attribute_number_logs(
    spark: SparkSession, root: str, attributes: Mapping[str, str] | None = None
) -> DataFrame:
    """Attribute match by canonical text: the number 1.50 and the string
    "1.5" both have the text ``1.5``."""
    return logs_matching(spark, root, LogFilter.of(attributes=attributes or {"ratio": "1.5"}))


ATTRIBUTE_NUMBER_LOGS_SQL = """
SELECT id FROM stored_logs
WHERE CASE json_type(attributes, '$."ratio"')
        WHEN 'VARCHAR' THEN json_extract_string(attributes, '$."ratio"') = '1.5'
        WHEN 'DOUBLE' THEN CAST(json_extract(attributes, '$."ratio"') AS DOUBLE) = 1.5
        ELSE FALSE END
"""


def combined_filter_logs(spark: SparkSession, root: str) -> DataFrame:
    """All search filters at once: service, level, range, text and attributes."""
    filters = LogFilter.of(
        service="checkout-api",
        level="info",
        since="2026-07-05T00:00:00Z",
        until="2026-07-20T00:00:00Z",
        q="ms",
        attributes={"retry": "false"},
    )
    return logs_matching(spark, root, filters)


COMBINED_FILTER_LOGS_SQL = r"""
SELECT id FROM stored_logs
WHERE service = 'checkout-api' AND level = 'info'
  AND timestamp >= TIMESTAMPTZ '2026-07-05 00:00:00+00' AND timestamp < TIMESTAMPTZ '2026-07-20 00:00:00+00'
  AND message ILIKE '%ms%' ESCAPE '\'
  AND CASE json_type(attributes, '$."retry"')
        WHEN 'VARCHAR' THEN json_extract_string(attributes, '$."retry"') = 'false'
        WHEN 'BOOLEAN' THEN json_extract_string(attributes, '$."retry"') = 'false'
        ELSE FALSE END
"""


def logs_after_cursor(
    spark: SparkSession, root: str, cursor: tuple = ("2026-07-15T12:00:00.000000Z", 1000)
) -> DataFrame:
    """Ids of rows strictly after a keyset cursor in newest-first order."""
    logs = stored_logs(spark, root)
    return logs.where(after_cursor(logs, Cursor.of(cursor))).select("id")


LOGS_AFTER_CURSOR_SQL = """
SELECT id FROM stored_logs
WHERE timestamp < TIMESTAMPTZ '2026-07-15 12:00:00+00'
   OR (timestamp = TIMESTAMPTZ '2026-07-15 12:00:00+00' AND id < 1000)
"""


def newest_logs(spark: SparkSession, root: str, limit: int = 100) -> DataFrame:
    """The newest ``limit`` rows: ``position, id, timestamp``."""
    return latest_logs(stored_logs(spark, root), limit).select(
        F.col("position").cast("int").alias("position"), "id", "timestamp"
    )


NEWEST_LOGS_SQL = """
SELECT CAST(position AS INTEGER) AS position, id, timestamp FROM (
  SELECT id, timestamp, row_number() OVER (ORDER BY timestamp DESC, id DESC) AS position FROM stored_logs)
WHERE position <= 100
"""


def first_page(
    spark: SparkSession, root: str, service: str = "checkout-api", level: str = "error", limit: int = 50
) -> DataFrame:
    """First page of a filtered search, marking the row the next page continues after."""
    page = search_page(stored_logs(spark, root), LogFilter.of(service=service, level=level), limit=limit)
    return page.select(F.col("position").cast("int").alias("position"), "id", "timestamp", "is_cursor")


FIRST_PAGE_SQL = """
WITH m AS (
  SELECT id, timestamp, row_number() OVER (ORDER BY timestamp DESC, id DESC) AS rn,
         count(*) OVER () AS n
  FROM stored_logs WHERE service = 'checkout-api' AND level = 'error')
SELECT CAST(rn AS INTEGER) AS position, id, timestamp, (rn = 50 AND n > 50) AS is_cursor
FROM m WHERE rn <= 50
"""


def minute_of_logs(spark: SparkSession, root: str) -> DataFrame:
    """Each row's timestamp floored to its UTC minute."""
    return stored_logs(spark, root).select("id", truncate_minute(F.col("timestamp")).alias("minute"))


MINUTE_OF_LOGS_SQL = """
SELECT id, to_timestamp((epoch_us(timestamp) - (epoch_us(timestamp) % 60000000 + 60000000) % 60000000) / 1000000) AS minute
FROM stored_logs
"""


def buckets_of_logs(spark: SparkSession, root: str) -> DataFrame:
    """Each row's timestamp floored to the 1m, 5m, 1h and 1d histogram buckets."""
    ts = F.col("timestamp")
    return stored_logs(spark, root).select(
        "id",
        bucket_start(ts, "1m").alias("b1m"),
        bucket_start(ts, "5m").alias("b5m"),
        bucket_start(ts, "1h").alias("b1h"),
        bucket_start(ts, "1d").alias("b1d"),
    )


def _duck_floor(width_micros: int) -> str:
    us = "epoch_us(timestamp)"
    w = width_micros
    return f"to_timestamp(({us} - ({us} % {w} + {w}) % {w}) / 1000000)"


BUCKETS_OF_LOGS_SQL = f"""
SELECT id, {_duck_floor(60_000_000)} AS b1m, {_duck_floor(300_000_000)} AS b5m,
       {_duck_floor(3_600_000_000)} AS b1h, {_duck_floor(86_400_000_000)} AS b1d
FROM stored_logs
"""


def attribute_rows(spark: SparkSession, root: str) -> DataFrame:
    """One row per (id, key) with the value's text; ``{}`` gives no rows."""
    logs = stored_logs(spark, root)
    return logs.select(
        "id", F.explode(attribute_map(parse_attributes(F.col("attributes")))).alias("key", "value")
    ).select("id", "key", value_text(F.col("value")).alias("value_text"))


def attribute_token_arrays(spark: SparkSession, root: str) -> DataFrame:
    """Each row's sorted ``<key length>:<key>=<value>`` tokens, NULL for ``{}``."""
    logs = stored_logs(spark, root)
    return logs.select("id", attribute_tokens(attribute_text(parse_attributes(F.col("attributes")))).alias("tokens"))


def rendered_logs(spark: SparkSession, root: str) -> DataFrame:
    """Rows as the service returns them: id text, ISO time with milliseconds,
    attributes as JSON."""
    logs = stored_logs(spark, root)
    return logs.select(
        "id",
        id_text(F.col("id")).alias("id_text"),
        timestamp_text(F.col("timestamp")).alias("ts_text"),
        "level",
        "service",
        "message",
        F.col("attributes").alias("attributes_json"),
    )


RENDERED_LOGS_SQL = """
SELECT id, CAST(id AS VARCHAR) AS id_text,
       strftime(timestamp AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%gZ') AS ts_text,
       level, service, message, attributes AS attributes_json
FROM stored_logs
"""


def all_pages(spark: SparkSession, root: str, service: str = "checkout-api", size: int = 1000) -> DataFrame:
    """Every page of a newest-first search of one service, walked with keyset
    cursors: ``page, position, id``."""
    matches = LogFilter.of(service=service).apply(stored_logs(spark, root))
    return walk_pages(matches.select("timestamp", "id"), size)


ALL_PAGES_SQL = """
SELECT CAST((rn - 1) // 1000 + 1 AS INTEGER) AS page, CAST((rn - 1) % 1000 + 1 AS INTEGER) AS position, id
FROM (SELECT id, row_number() OVER (ORDER BY timestamp DESC, id DESC) AS rn
      FROM stored_logs WHERE service = 'checkout-api')
"""
