"""Documented search and histogram cases over a small made-up log table."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from logweave.operators.filters import LogFilter
from logweave.operators.histogram import log_histogram
from logweave.operators.rollup import rollup_minutes
from logweave.operators.search import next_cursor, search_page
from logweave.session import configure

DAY = dt.datetime(2026, 8, 20)


def at(h, m, s=0, ms=0):
    return DAY + dt.timedelta(hours=h, minutes=m, seconds=s, milliseconds=ms)


# Made-up log rows: id, time, level, service, message, attributes.
ROWS = [
    (7, at(10, 0, 10), "info", "api", "User logged in", {"user_id": "123", "region": "eu-west"}),
    (8, at(10, 0, 50), "error", "api", "Database timeout", {"user_id": 123, "retry": True}),
    (9, at(10, 1), "warn", "db", "disk 90% full", {}),
    (10, at(10, 1), "error", "db", "database locked", {"region": "eu-west"}),
    (11, at(10, 1, 20), "error", "db", "deadlock", {"a=b": "c"}),
    (12, at(10, 4, 59, 999), "debug", "api", "cache_miss", {"a": "b=c"}),
    (13, at(10, 5), "info", "auth", "cache miss", {"ratio": 1.50}),
    (14, at(11, 0), "info", "api", "User logged out", {"http.status": 200}),
]


@pytest.fixture(scope="module")
def logs(spark):
    configure(spark)
    rows = [(i, t, lv, sv, msg, json.dumps(a)) for i, t, lv, sv, msg, a in ROWS]
    return spark.createDataFrame(
        rows, "id long, timestamp timestamp, level string, service string, message string, attributes string"
    )


SEARCHES = [
    ({}, [14, 13, 12, 11, 10, 9, 8, 7]),
    ({"service": "api"}, [14, 12, 8, 7]),
    ({"level": "error"}, [11, 10, 8]),
    ({"since": "2026-08-20T10:01:00Z", "until": "2026-08-20T10:05:00Z"}, [12, 11, 10, 9]),
    ({"q": "DATABASE"}, [10, 8]),
    ({"q": "cache_miss"}, [13, 12]),
    ({"q": "cache\\_miss"}, [12]),
    ({"q": "dead\\lock"}, [11]),
    ({"attributes": {"user_id": "123"}}, [8, 7]),
    ({"attributes": {"retry": "true"}}, [8]),
    ({"attributes": {"a": "b=c"}}, [12]),
    ({"attributes": {"ratio": "1.5"}}, [13]),
    ({"attributes": {"ratio": "1.50"}}, []),
    ({"attributes": {"http.status": "200"}}, [14]),
    ({"level": "error", "attributes": {"region": "eu-west"}}, [10]),
]


@pytest.mark.parametrize("args,ids", SEARCHES)
def test_search(logs, args, ids):
    page = search_page(logs, LogFilter.of(**args), limit=100).orderBy("position")
    assert [r["id"] for r in page.collect()] == ids


def test_pages_and_cursor(logs):
    first = search_page(logs, limit=5)
    assert [r["id"] for r in first.orderBy("position").collect()] == [14, 13, 12, 11, 10]
    cursor = next_cursor(first)
    assert (cursor.timestamp, cursor.id) == (at(10, 1), 10)
    second = search_page(logs, limit=5, cursor=cursor)
    assert [r["id"] for r in second.orderBy("position").collect()] == [9, 8, 7]
    assert next_cursor(second) is None
    assert next_cursor(search_page(logs, limit=8)) is None


@pytest.mark.parametrize(
    "bad",
    [{"limit": 0}, {"limit": 1001}, {"limit": "20"}, {"cursor": ("2026-08-20T10:00:00Z", None)}],
)
def test_bad_page_arguments(logs, bad):
    with pytest.raises(ValueError):
        search_page(logs, **bad)


def _hist(logs, **kw):
    args = {"since": "2026-08-20T10:00:00Z", "until": "2026-08-20T12:00:00Z", **kw}
    rows = log_histogram(logs, **args).collect()
    return [(r["start"].strftime("%H:%M"), r["group"], r["count"]) for r in rows]


@pytest.mark.parametrize("use_rollup", [False, True])
def test_histograms(spark, logs, use_rollup):
    rollup = rollup_minutes(logs) if use_rollup else None
    assert _hist(logs, bucket="5m", rollup=rollup) == [("10:00", None, 6), ("10:05", None, 1), ("11:00", None, 1)]
    assert _hist(logs, bucket="1h", group_by="service", rollup=rollup) == [
        ("10:00", "api", 3), ("10:00", "auth", 1), ("10:00", "db", 3), ("11:00", "api", 1)
    ]
    assert _hist(logs, bucket="1d", group_by="level", rollup=rollup) == [
        ("00:00", "debug", 1), ("00:00", "error", 3), ("00:00", "info", 3), ("00:00", "warn", 1)
    ]
    edges = {"since": "2026-08-20T10:00:30Z", "until": "2026-08-20T10:01:10Z"}
    assert _hist(logs, bucket="1m", rollup=rollup, **edges) == [("10:01", None, 3)]
    assert _hist(logs, bucket="1m", q="", rollup=rollup, **edges) == [("10:00", None, 1), ("10:01", None, 2)]
    assert _hist(logs, bucket="1h", q="database", attributes={"region": "eu-west"}, rollup=rollup) == [
        ("10:00", None, 1)
    ]


@pytest.mark.parametrize(
    "bad",
    [
        {"bucket": "2m"},
        {"bucket": "1h", "group_by": "host"},
        {"bucket": "1h", "level": "fatal"},
        {"bucket": "1h", "since": "2026-08-20T12:00:00Z", "until": "2026-08-20T10:00:00Z"},
        {"bucket": "1h", "since": None},
    ],
)
def test_bad_histogram_arguments(logs, bad):
    args = {"since": "2026-08-20T10:00:00Z", "until": "2026-08-20T12:00:00Z", **bad}
    with pytest.raises(ValueError):
        log_histogram(logs, **args)


def test_rollup_total_equals_rows(logs):
    assert rollup_minutes(logs).agg(F.sum("count")).first()[0] == len(ROWS)
