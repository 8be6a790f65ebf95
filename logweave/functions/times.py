"""Time functions: minute truncation, histogram buckets and strict time parsing.

All of them are built from native expressions, so they stay inside whole-stage
code generation and work the same on batch and streaming DataFrames.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from logweave.schema import BUCKET_MICROS

# Entry timestamps: date, T, hours and minutes, optional seconds with an
# optional fraction, and a final Z.  \z anchors at the very end, so a trailing
# new line does not pass.
ENTRY_TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2}T([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?)?Z\z"

# Time arguments of search and histogram calls: a bare date, or a date and
# time with optional seconds and fraction, then Z, a +HH:MM/-HH:MM offset or
# nothing (read as UTC).
ARGUMENT_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:\d{2})?)?\z"


def floor_micros(ts: Column, width_micros: int) -> Column:
    """Floor a TIMESTAMP to a multiple of ``width_micros`` counted from the epoch.

    Floor division (``pmod``) keeps times before 1970 in the right bucket.
    """
    us = F.unix_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(width_micros)))


def truncate_minute(ts: Column) -> Column:
    """The UTC minute that contains ``ts``."""
    return floor_micros(ts, BUCKET_MICROS["1m"])


def bucket_start(ts: Column, width: str) -> Column:
    """Start of the histogram bucket of ``width`` (1m, 5m, 1h or 1d) holding ``ts``."""
    return floor_micros(ts, BUCKET_MICROS[width])


def ceil_minute(value: dt.datetime) -> dt.datetime:
    """Round a bound up to a whole minute (a whole minute stays as it is)."""
    floored = value.replace(second=0, microsecond=0)
    return floored if floored == value else floored + dt.timedelta(minutes=1)


def parse_entry_timestamp(text: Column) -> Column:
    """Strict ISO 8601 UTC text to TIMESTAMP, or NULL.

    Only ``YYYY-MM-DDTHH:MM[:SS[.f+]]Z`` naming a real calendar date passes.
    Fractions beyond microseconds are truncated.
    """
    # Texts of these lengths have seconds and no more than six digits behind them.
    normalized = F.when(F.length(text).between(20, 27), text).otherwise(_complete_time_text(text))
    return F.when(text.rlike(ENTRY_TIMESTAMP_PATTERN), normalized.try_cast("timestamp"))


def parse_argument_time(text: Column) -> Column:
    """Time arguments of calls to TIMESTAMP, or NULL when unreadable.

    Accepts a bare date (midnight UTC) or a date and time with an optional
    ``Z`` or ``+HH:MM``/``-HH:MM`` offset; without a zone the time is UTC.
    """
    with_time = F.when(F.length(text) == 10, F.concat(text, F.lit("T00:00"))).otherwise(text)
    zoned = F.when(
        with_time.rlike(r"(Z|[+-]\d{2}:\d{2})\z"), with_time
    ).otherwise(F.concat(with_time, F.lit("Z")))
    return F.when(text.rlike(ARGUMENT_TIME_PATTERN), _complete_time_text(zoned).try_cast("timestamp"))


def _complete_time_text(text: Column) -> Column:
    """Insert missing seconds and cut fractions to six digits before casting."""
    with_seconds = F.regexp_replace(text, r"^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2})(?=Z|[+-]|$)", "$1:00")
    return F.regexp_replace(with_seconds, r"(\.\d{6})\d+", "$1")


_ARGUMENT_RE = re.compile(ARGUMENT_TIME_PATTERN.replace(r"\z", r"\Z"))


def parse_time_argument(value: object) -> dt.datetime:
    """Read a time argument given to a Python function, as naive UTC.

    Accepts a ``datetime`` (naive means UTC) or text in the form of
    :data:`ARGUMENT_TIME_PATTERN`.  Raises ``ValueError`` otherwise.
    """
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    if not isinstance(value, str) or not _ARGUMENT_RE.match(value):
        raise ValueError(f"unreadable time: {value!r}")
    text = value
    if len(text) == 10:
        text += "T00:00"
    zone = "+00:00"
    m = re.search(r"(Z|[+-]\d{2}:\d{2})$", text)
    if m:
        zone = "+00:00" if m.group(1) == "Z" else m.group(1)
        text = text[: m.start()]
    if len(text) == 16:
        text += ":00"
    frac = ""
    if "." in text:
        text, frac = text.split(".", 1)
        frac = (frac + "000000")[:6]
    try:
        parsed = dt.datetime.fromisoformat(text + ("." + frac if frac else "") + zone)
    except ValueError as exc:
        raise ValueError(f"unreadable time: {value!r}") from exc
    return parsed.astimezone(dt.timezone.utc).replace(tzinfo=None)


def utc_literal(value: dt.datetime) -> Column:
    """A TIMESTAMP literal for a naive UTC ``datetime``, independent of session time zone."""
    epoch = dt.datetime(1970, 1, 1)
    delta = value - epoch
    micros = (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds
    return F.timestamp_micros(F.lit(micros))
