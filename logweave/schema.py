"""Schemas, enumerations and limits of the log data model."""

from __future__ import annotations

from pyspark.sql import types as T

# The four log levels.  Matching is exact and case-sensitive; there is no
# severity order between them.
LEVELS = ("debug", "info", "warn", "error")

# Histogram bucket widths and their length in microseconds.  Buckets are
# aligned to the Unix epoch in UTC (equivalently to 2000-01-01T00:00:00Z).
BUCKET_MICROS = {
    "1m": 60 * 1_000_000,
    "5m": 5 * 60 * 1_000_000,
    "1h": 60 * 60 * 1_000_000,
    "1d": 24 * 60 * 60 * 1_000_000,
}
BUCKET_WIDTHS = tuple(BUCKET_MICROS)

# Histogram split dimensions.
GROUP_BY_COLUMNS = ("service", "level")

# Entry rejection reasons, in the order the checks run; the first failure wins.
ENTRY_REASONS = (
    "invalid_entry",
    "invalid_timestamp",
    "invalid_level",
    "invalid_service",
    "invalid_message",
    "invalid_attributes",
    "future_timestamp",
)

# Whole-request error codes.
BATCH_ERRORS = ("malformed_json", "missing_logs_array", "batch_too_large", "no_valid_entries")

# Entries per request are kept below 2**20 so that request_seq * 2**20 + index
# is a unique, increasing 64-bit id.
INDEX_BITS = 20
MAX_ENTRIES_PER_REQUEST = (1 << INDEX_BITS) - 1

# How far ahead of the request's arrival an entry may be stamped, in microseconds.
FUTURE_TOLERANCE_MICROS = 5 * 60 * 1_000_000

# Search paging limits.
DEFAULT_PAGE_SIZE = 100
MAX_PAGE_SIZE = 1000

REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_seq", T.LongType(), False),
        T.StructField("received_at", T.TimestampType(), False),
        T.StructField("body", T.StringType(), True),
    ]
)

# The six public columns of a stored log row.
LOG_COLUMNS = ("id", "timestamp", "level", "service", "message", "attributes")

ROLLUP_COLUMNS = ("bucket_start", "service", "level", "count")

REJECTED_TYPE = T.ArrayType(
    T.StructType(
        [
            T.StructField("index", T.IntegerType(), True),
            T.StructField("reason", T.StringType(), True),
        ]
    )
)

_STRING, _LONG, _DATE, _TIMESTAMP = T.StringType(), T.LongType(), T.DateType(), T.TimestampType()

# Tables of a log store.  Logs that did not come with a request have no
# request_seq and index.
STORE_SCHEMAS = {
    "logs": T.StructType()
    .add("request_seq", _LONG)
    .add("index", T.IntegerType())
    .add("id", _LONG)
    .add("timestamp", _TIMESTAMP)
    .add("level", _STRING)
    .add("service", _STRING)
    .add("message", _STRING)
    .add("attributes", _STRING)
    .add("attr_text", T.MapType(_STRING, _STRING))
    .add("log_date", _DATE),
    "rollup": T.StructType()
    .add("bucket_start", _TIMESTAMP)
    .add("service", _STRING)
    .add("level", _STRING)
    .add("count", _LONG)
    .add("log_date", _DATE),
    "rejects": T.StructType().add("request_seq", _LONG).add("index", T.IntegerType()).add("reason", _STRING),
    "reports": T.StructType()
    .add("request_seq", _LONG)
    .add("ok", T.BooleanType())
    .add("error", _STRING)
    .add("accepted", _LONG)
    .add("rejected", REJECTED_TYPE),
}
