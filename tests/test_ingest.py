"""Ingest validation against a plain-Python model, on the recorded request
tables (including the copy with odd rows) and on the documented cases."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

import ingest_model
from logweave.operators import ingest as ops
from logweave.schema import REQUESTS_SCHEMA
from logweave.session import configure
from logweave.sources.tables import read_requests, table_path

RECEIVED = dt.datetime(2026, 8, 20, 10, 0, 0)
BASE = {"timestamp": "2026-08-20T09:59:00.000Z", "level": "info", "service": "api", "message": "ok"}

# Entries of one made-up request: each is BASE with fields changed, and the
# expected verdict.
CASES = [
    ({}, None),
    ({"attributes": {"user_id": "123", "retries": 3, "cached": True}}, None),
    ({"host": "a"}, None),
    ({"timestamp": "2026-08-20T10:05:00.000Z"}, None),
    ({"timestamp": "2026-08-20T10:05:00.001Z"}, "future_timestamp"),
    ({"timestamp": "1999-12-31T23:59:59Z"}, None),
    ({"timestamp": "2026-08-20T11:59:00+02:00"}, "invalid_timestamp"),
    ({"timestamp": "2026-02-30T10:00:00Z"}, "invalid_timestamp"),
    ({"timestamp": "2026-08-20"}, "invalid_timestamp"),
    ({"level": "INFO"}, "invalid_level"),
    ({"service": ""}, "invalid_service"),
    ({"service": 5}, "invalid_service"),
    ({"message": ""}, "invalid_message"),
    ({"message": " "}, None),
    ({"attributes": {"a": {"b": 1}}}, "invalid_attributes"),
    ({"attributes": {"a": None}}, "invalid_attributes"),
    ({"attributes": None}, "invalid_attributes"),
    ({"level": "fatal", "message": ""}, "invalid_level"),
    ({"timestamp": "2030-01-01T00:00:00Z", "level": "fatal"}, "invalid_level"),
    (None, "invalid_entry"),
]


def _requests(spark, rows):
    return spark.createDataFrame(rows, REQUESTS_SCHEMA)


def test_documented_entry_cases(spark):
    configure(spark)
    entries = [None if change is None else {**BASE, **change} for change, _ in CASES]
    body = json.dumps({"logs": entries})
    verdicts = ops.entry_verdicts(_requests(spark, [(1, RECEIVED, body)])).orderBy("index").collect()
    assert [r["reason"] for r in verdicts] == [want for _, want in CASES]
    report = ops.ingest_report(_requests(spark, [(1, RECEIVED, body)])).first()
    assert report["ok"] and report["accepted"] == 6 and len(report["rejected"]) == 14


@pytest.mark.parametrize(
    "body,error,n_rejected",
    [
        ('{"logs": [', "malformed_json", 0),
        ("", "malformed_json", 0),
        ("[]", "missing_logs_array", 0),
        ('{"entries": []}', "missing_logs_array", 0),
        ('{"logs": {}}', "missing_logs_array", 0),
        ('{"logs": []}', "no_valid_entries", 0),
        ('{"logs": [5]}', "no_valid_entries", 1),
    ],
)
def test_envelopes(spark, body, error, n_rejected):
    configure(spark)
    row = ops.ingest_report(_requests(spark, [(7, RECEIVED, body)])).first()
    assert (row["ok"], row["error"], row["accepted"], len(row["rejected"])) == (False, error, 0, n_rejected)


def test_repeated_keys_keep_the_last_value(spark):
    configure(spark)
    body = '{"logs": [{"timestamp": "2026-08-20T09:00:00Z", "level": "fatal", "level": "info", "service": "a", "message": "m"}]}'
    row = ops.ingest_report(_requests(spark, [(1, RECEIVED, body)])).first()
    assert row["ok"] and row["accepted"] == 1


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reports_match_model(spark, data_root, folder):
    configure(spark)
    path = table_path(os.path.join(data_root, folder), "log_requests")
    requests = read_requests(spark, path)
    got = {
        r["request_seq"]: (r["ok"], r["error"], r["accepted"], [(x["index"], x["reason"]) for x in r["rejected"]])
        for r in ops.ingest_report(requests).collect()
    }
    rows = requests.select("request_seq", F.unix_micros("received_at").alias("us"), "body").collect()
    assert len(got) == len(rows)
    mismatches = []
    for r in rows:
        received = dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=r["us"])
        want = ingest_model.report(r["body"], received)
        ok, error, accepted, rejected = want
        if got[r["request_seq"]] != (ok, error, accepted, list(rejected)):
            mismatches.append((r["request_seq"], got[r["request_seq"]], want))
    assert not mismatches, mismatches[:3]


def test_ids_unique_and_ordered(spark, data_root):
    configure(spark)
    requests = read_requests(spark, table_path(os.path.join(data_root, "odd"), "log_requests"))
    ids = ops.assigned_ids(requests).orderBy("request_seq", "index").collect()
    values = [r["id"] for r in ids]
    assert len(values) == len(set(values))
    assert values == sorted(values)


def test_accepted_plus_rejected_equals_submitted(spark, data_root):
    configure(spark)
    requests = read_requests(spark, table_path(os.path.join(data_root, "sf0.01"), "log_requests"))
    report = ops.ingest_report(requests).where("error IS NULL OR error = 'no_valid_entries'")
    sizes = ops.envelopes(requests).select("request_seq", F.size("logs").alias("n"))
    bad = report.join(sizes, "request_seq").where(F.col("accepted") + F.size("rejected") != F.col("n"))
    assert bad.count() == 0


def test_arrival_delays_match_model(spark, data_root):
    configure(spark)
    path = table_path(os.path.join(data_root, "odd"), "log_requests")
    requests = read_requests(spark, path)
    got = {(r["service"], r["delay"]): r["n"] for r in ops.arrival_delays(requests).collect()}
    want = {}
    rows = requests.select("request_seq", F.unix_micros("received_at").alias("us"), "body").collect()
    for r in rows:
        received = dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=r["us"])
        error, logs = ingest_model.envelope_error(r["body"])
        if error is not None:
            continue
        for e in logs:
            if ingest_model.reason(e, received) is not None:
                continue
            delay = (received - ingest_model.parse_ts(e["timestamp"])).total_seconds()
            label = "ahead" if delay < 0 else "under_1m" if delay < 60 else "under_1h" if delay < 3600 else (
                "under_1d" if delay < 86400 else "later"
            )
            want[(e["service"], label)] = want.get((e["service"], label), 0) + 1
    assert got == want


BODIES = [
    ("{'logs': []}", "malformed_json"),
    ('{"logs": [NaN]}', "malformed_json"),
    ("", "malformed_json"),
    (" ", "malformed_json"),
    (None, "malformed_json"),
    ("5", "missing_logs_array"),
    ("null", "missing_logs_array"),
    ('"text"', "missing_logs_array"),
    ('[{"logs": [1]}]', "missing_logs_array"),
    ('{"logs": "x"}', "missing_logs_array"),
    ('{"logs": null}', "missing_logs_array"),
    (' {"logs": [1]}\n', None),
    ('{"logs": [' + "9" * 1500 + "]}", None),
    ('{"logs": [' + "[" * 1200 + "]" * 1200 + "]}", None),
]


def test_request_envelopes(spark):
    configure(spark)
    rows = [(i, RECEIVED, body) for i, (body, _) in enumerate(BODIES)]
    errors = ops.batch_errors(_requests(spark, rows)).orderBy("request_seq").collect()
    assert [r["error"] for r in errors] == [error for _, error in BODIES]
