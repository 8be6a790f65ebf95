"""A plain-Python model of request validation, for checking the Spark jobs
on small tables row by row."""

from __future__ import annotations

import datetime as dt
import json
import math
import re

LEVELS = {"debug", "info", "warn", "error"}
TS_RE = re.compile(r"\d{4}-\d{2}-\d{2}T([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?)?Z")
MAX_ENTRIES = (1 << 20) - 1


def _reject_constant(name):
    raise ValueError(name)


def parse_body(body):
    """The body as a Python value, or a marker for malformed JSON.

    Python's json keeps the last of repeated keys and refuses NaN/Infinity
    literals; numbers too large for a double become inf."""
    if body is None:
        return _MALFORMED
    try:
        return json.loads(body, parse_constant=_reject_constant)
    except ValueError:
        return _MALFORMED


_MALFORMED = object()


def envelope_error(body):
    doc = parse_body(body)
    if doc is _MALFORMED:
        return "malformed_json", None
    if not isinstance(doc, dict) or not isinstance(doc.get("logs"), list):
        return "missing_logs_array", None
    logs = doc["logs"]
    if len(logs) > MAX_ENTRIES:
        return "batch_too_large", logs
    return None, logs


def parse_ts(text):
    if not isinstance(text, str) or not TS_RE.fullmatch(text):
        return None
    body = text[:-1]
    if len(body) == 16:
        body += ":00"
    frac = ""
    if "." in body:
        body, frac = body.split(".", 1)
        frac = (frac + "000000")[:6]
    try:
        return dt.datetime.fromisoformat(body + ("." + frac if frac else ""))
    except ValueError:
        return None


def _scalar(v):
    if isinstance(v, bool) or isinstance(v, str):
        return True
    if isinstance(v, int):
        return True
    if isinstance(v, float):
        return math.isfinite(v)
    return False


def schema_reason(e):
    if not isinstance(e, dict):
        return "invalid_entry"
    if parse_ts(e.get("timestamp")) is None:
        return "invalid_timestamp"
    if not isinstance(e.get("level"), str) or e["level"] not in LEVELS:
        return "invalid_level"
    if not isinstance(e.get("service"), str) or e["service"] == "":
        return "invalid_service"
    if not isinstance(e.get("message"), str) or e["message"] == "":
        return "invalid_message"
    if "attributes" in e:
        a = e["attributes"]
        if not isinstance(a, dict) or not all(_scalar(v) for v in a.values()):
            return "invalid_attributes"
    return None


def reason(e, received_at):
    r = schema_reason(e)
    if r is not None:
        return r
    if parse_ts(e["timestamp"]) > received_at + dt.timedelta(minutes=5):
        return "future_timestamp"
    return None


def report(body, received_at):
    """``(ok, error, accepted, rejected)`` for one request."""
    error, logs = envelope_error(body)
    if error is not None:
        return False, error, 0, []
    verdicts = [(i, reason(e, received_at)) for i, e in enumerate(logs)]
    rejected = [(i, r) for i, r in verdicts if r is not None]
    accepted = len(verdicts) - len(rejected)
    if accepted == 0:
        return False, "no_valid_entries", 0, rejected
    return True, None, accepted, rejected
