"""Search filters and their argument rules.

All supplied filters are ANDed; none means every row.  Service, level and
time bounds are plain comparisons that reach the Parquet scan (and the
``log_date`` partition column when the table has one); message text and
attributes are evaluated on the rows that remain.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.functions.attributes import attribute_text, attributes_match, parse_attributes
from logweave.functions.text import message_matches
from logweave.functions.times import parse_time_argument, utc_literal
from logweave.schema import LEVELS, MAX_PAGE_SIZE


def check_level(level: str | None) -> str | None:
    """Raise ``ValueError`` unless ``level`` is absent or one of the four levels."""
    if level is not None and level not in LEVELS:
        raise ValueError(f"invalid level: {level!r}")
    return level


def check_range(since: object, until: object) -> tuple[dt.datetime | None, dt.datetime | None]:
    """Parse optional bounds; ``until`` may equal ``since`` but not precede it."""
    lo = parse_time_argument(since) if since is not None else None
    hi = parse_time_argument(until) if until is not None else None
    if lo is not None and hi is not None and hi < lo:
        raise ValueError("until is earlier than since")
    return lo, hi


def check_limit(limit: object) -> int:
    """A page size: an integer from 1 to 1000."""
    if isinstance(limit, bool) or not isinstance(limit, int) or not 1 <= limit <= MAX_PAGE_SIZE:
        raise ValueError(f"invalid limit: {limit!r}")
    return limit


@dataclass(frozen=True)
class Cursor:
    """A keyset position: continue with rows strictly after (timestamp, id)
    in newest-first order."""

    timestamp: dt.datetime
    id: int

    @classmethod
    def of(cls, value: object) -> Cursor | None:
        if value is None or isinstance(value, Cursor):
            return value
        if not isinstance(value, tuple | list) or len(value) != 2 or value[1] is None:
            raise ValueError(f"invalid cursor: {value!r}")
        ts, log_id = value
        if isinstance(log_id, bool) or not isinstance(log_id, int):
            raise ValueError(f"invalid cursor id: {log_id!r}")
        return cls(parse_time_argument(ts), log_id)


@dataclass(frozen=True)
class LogFilter:
    """The search filters: exact service and level, a half-open time range
    ``[since, until)``, a message search text and required attribute texts."""

    service: str | None = None
    level: str | None = None
    since: dt.datetime | None = None
    until: dt.datetime | None = None
    q: str | None = None
    attributes: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def of(
        cls,
        *,
        service: str | None = None,
        level: str | None = None,
        since: object = None,
        until: object = None,
        q: str | None = None,
        attributes: Mapping[str, str] | None = None,
    ) -> LogFilter:
        """Build a filter, raising ``ValueError`` on invalid arguments."""
        lo, hi = check_range(since, until)
        attrs = dict(attributes or {})
        for k, v in attrs.items():
            if not isinstance(k, str) or not isinstance(v, str):
                raise ValueError("attribute filters map text keys to text values")
        return cls(service, check_level(level), lo, hi, q, attrs)

    def predicate(self, logs: DataFrame) -> Column:
        """The AND of all given filters over a log DataFrame."""
        cond = F.lit(True)
        if self.service is not None:
            cond = cond & (F.col("service") == F.lit(self.service))
        if self.level is not None:
            cond = cond & (F.col("level") == F.lit(self.level))
        cond = cond & time_range(logs, self.since, self.until)
        if self.q is not None and self.q != "":
            cond = cond & message_matches(F.col("message"), self.q)
        if self.attributes:
            cond = cond & attributes_match(attribute_text_of(logs), self.attributes)
        return cond

    def apply(self, logs: DataFrame) -> DataFrame:
        return logs.where(self.predicate(logs))


def attribute_text_of(logs: DataFrame) -> Column:
    """Attribute text map of a log DataFrame: the stored ``attr_text`` column
    when present, otherwise derived from the ``attributes`` JSON text."""
    if "attr_text" in logs.columns:
        return F.col("attr_text")
    return attribute_text(parse_attributes(F.col("attributes")))


def time_range(logs: DataFrame, since: dt.datetime | None, until: dt.datetime | None) -> Column:
    """``since <= timestamp < until`` for the given ends, plus matching
    ``log_date`` bounds so date partitions are pruned."""
    cond = F.lit(True)
    if since is not None:
        cond = cond & (F.col("timestamp") >= utc_literal(since))
    if until is not None:
        cond = cond & (F.col("timestamp") < utc_literal(until))
    if "log_date" in logs.columns:
        if since is not None:
            cond = cond & (F.col("log_date") >= F.lit(since.date()))
        if until is not None:
            cond = cond & (F.col("log_date") <= F.lit(until.date()))
    return cond


def after_cursor(logs: DataFrame, cursor: Cursor) -> Column:
    """Rows strictly after the cursor in (timestamp desc, id desc) order.

    The extra ``timestamp <= t`` conjunct is implied, but unlike the
    disjunction it is pushed to the scan.
    """
    t = utc_literal(cursor.timestamp)
    ts = F.col("timestamp")
    cond = (ts <= t) & ((ts < t) | ((ts == t) & (F.col("id") < F.lit(cursor.id))))
    if "log_date" in logs.columns:
        cond = cond & (F.col("log_date") <= F.lit(cursor.timestamp.date()))
    return cond


__all__ = [
    "Cursor",
    "LogFilter",
    "after_cursor",
    "attribute_text_of",
    "check_level",
    "check_limit",
    "check_range",
    "time_range",
]
