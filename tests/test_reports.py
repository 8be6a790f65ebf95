"""Reports whose results depend on parsed attributes, against plain Python."""

import json
from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from logweave.operators.reports import error_incidents, repeated_logs
from logweave.plans import report_jobs
from logweave.plans.log_jobs import stored_logs
from logweave.session import configure
from test_functions import value_text

# Made-up attributes: the same object written in different ways, and ones that differ by type.
SPELLINGS = ['{"a":1.5,"b":"x"}', '{"b": "\\u0078", "a": 1.50}', '{"a":9,"a":15e-1,"b":"x"}', '{"a":"1.5","b":"x"}', "{}", '{"t":true}', '{"t":"true"}', '{"t":-0.0}', '{"t":0}']


@pytest.fixture(scope="module")
def folder(spark, data_root, tmp_path_factory):
    """The stored logs with odd rows, and logs that differ only in how their attributes are written."""
    configure(spark)
    logs, path = stored_logs(spark, f"{data_root}/odd"), tmp_path_factory.mktemp("reports")
    last = logs.orderBy("timestamp").first()
    written = [(-i, last.timestamp, "error", "s", "m", json.dumps(json.loads(text) | {"trace_id": i % 3}) if i % 2 else text) for i, text in enumerate(SPELLINGS * 2, 1)]
    logs.unionByName(spark.createDataFrame(written, logs.schema)).write.parquet(f"{path}/stored_logs.parquet")
    return str(path)


@pytest.fixture(scope="module")
def rows(spark, folder):
    return [row.asDict() | {"attributes": json.loads(row.attributes)} for row in stored_logs(spark, folder).collect()]


def test_resent_logs(spark, folder, rows):
    typed = lambda v: (type(v).__name__, v) if isinstance(v, str | bool) else ("number", float(v))
    groups = defaultdict(list)
    for r in rows:
        attributes = tuple(sorted((k, typed(v)) for k, v in r["attributes"].items()))
        groups[r["timestamp"], r["level"], r["service"], r["message"], attributes].append(r["id"])
    expected = {(i, min(ids)) for ids in groups.values() for i in ids if i != min(ids)}
    assert sorted(tuple(r) for r in report_jobs.resent_logs(spark, folder).collect()) == sorted(expected)


def test_attribute_catalog(spark, folder, rows):
    found = defaultdict(list)
    for r in rows:
        for key, value in r["attributes"].items():
            found[r["service"], key].append((value, r["timestamp"]))
    expected = {
        key: (
            len(values), sum(isinstance(v, str) for v, _ in values), sum(isinstance(v, int | float) and not isinstance(v, bool) for v, _ in values),
            sum(isinstance(v, bool) for v, _ in values), len({value_text(v) for v, _ in values}), max(at for _, at in values),
        )
        for key, values in found.items()
    }
    assert {(r.service, r.key): tuple(r)[2:] for r in report_jobs.service_attributes(spark, folder).collect()} == expected


def test_trace_paths(spark, folder, rows):
    traces = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r["timestamp"], r["id"])):
        if "trace_id" in r["attributes"]:
            traces[value_text(r["attributes"]["trace_id"])].append(r)
    expected = {}
    for trace, passed in traces.items():
        failed = [r["service"] for r in passed if r["level"] == "error"]
        services = list(dict.fromkeys(r["service"] for r in passed))
        expected[trace] = (len(passed), len(failed), passed[0]["timestamp"], passed[-1]["timestamp"], services, next(iter(failed), None))
    assert {r.trace_id: tuple(r)[1:] for r in report_jobs.traced_requests(spark, folder).collect()} == expected


def test_incidents_end_after_five_quiet_minutes(spark):
    """Gaps of exactly five minutes and a little more, ties, and a service that only has other levels."""
    at = lambda seconds: datetime(2024, 1, 1, 0, 4, 59) + timedelta(seconds=seconds)
    rows = [
        (7, at(0), "error", "a", "x"), (3, at(0), "error", "a", "y"), (9, at(-1), "info", "a", "before"), (10, at(150), "info", "a", "within"),
        (4, at(300), "error", "a", "z"), (5, at(600.001), "error", "a", "next"), (6, at(600.001), "debug", "a", "same time"),
        (8, at(1), "error", "A", "alone"), (11, at(1), "warn", "b", "no error"), (12, None, "error", "b", "no time"),
    ]
    logs = spark.createDataFrame(rows, "id bigint, timestamp timestamp, level string, service string, message string")
    assert sorted(map(tuple, error_incidents(logs).collect())) == [
        ("A", at(1), at(1), 1, 1, 8, "alone"),
        ("a", at(0), at(300), 3, 4, 3, "y"),
        ("a", at(600.001), at(600.001), 1, 2, 5, "next"),
    ]
    assert error_incidents(logs.limit(0)).count() == 0


def test_only_likely_copies_are_compared(spark, capsys):
    """Long messages without a copy must not reach the aggregation over all fields."""
    configure(spark)
    logs = spark.createDataFrame(
        [(i, datetime(2026, 7, 1), "info", "api", f"message {i % 4}", "{}") for i in range(5)],
        "id long, timestamp timestamp, level string, service string, message string, attributes string",
    )
    found = repeated_logs(logs)
    assert [tuple(row) for row in found.collect()] == [(4, 0)]
    found.explain()
    assert "LeftSemi" in capsys.readouterr().out
