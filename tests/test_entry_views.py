"""Entry-level ingest views against the plain-Python JSON model, over the
recorded request tables (including the copy with odd rows)."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

import ingest_model
from logweave.operators import ingest as ops
from logweave.session import configure
from logweave.sources.tables import read_requests, table_path


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def requests(spark, data_root, request):
    configure(spark)
    return read_requests(spark, table_path(os.path.join(data_root, request.param), "log_requests"))


@pytest.fixture(scope="module")
def model(requests):
    """Per (request_seq, index): (received_at, entry) for envelope-valid
    requests, as the Python model parses them."""
    rows = requests.select("request_seq", F.unix_micros("received_at").alias("us"), "body").collect()
    out = {}
    for r in rows:
        error, logs = ingest_model.envelope_error(r["body"])
        if logs is None:
            continue
        received = dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=r["us"])
        for i, e in enumerate(logs):
            out[(r["request_seq"], i)] = (received, e)
    return out


def _micros(value):
    return None if value is None else dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=value)


def test_entry_texts(requests, model):
    got = {(r["request_seq"], r["index"]): json.loads(r["entry"]) for r in ops.entry_texts(requests).collect()}
    assert got.keys() == model.keys()
    assert all(got[k] == e for k, (_, e) in model.items())


def test_timestamps(requests, model):
    rows = ops.entry_timestamps(requests).select("request_seq", "index", "ts_text", F.unix_micros("ts").alias("us"))
    got = {(r["request_seq"], r["index"]): (r["ts_text"], _micros(r["us"])) for r in rows.collect()}
    want = {}
    for k, (_, e) in model.items():
        if isinstance(e, dict):
            text = e.get("timestamp") if isinstance(e.get("timestamp"), str) else None
            want[k] = (text, ingest_model.parse_ts(text))
    assert got == want


def test_attribute_checks(requests, model):
    got = {(r["request_seq"], r["index"]): r["attributes_ok"] for r in ops.entry_attribute_checks(requests).collect()}
    want = {}
    for k, (_, e) in model.items():
        if isinstance(e, dict):
            a = e.get("attributes", {})
            want[k] = "attributes" not in e or (
                isinstance(a, dict) and all(ingest_model._scalar(v) for v in a.values())
            )
    assert got == want


def test_future_flags(requests, model):
    got = {(r["request_seq"], r["index"]): r["future"] for r in ops.entry_future_flags(requests).collect()}
    want = {}
    for k, (received, e) in model.items():
        if isinstance(e, dict):
            ts = ingest_model.parse_ts(e.get("timestamp"))
            if ts is not None:
                want[k] = ts > received + dt.timedelta(minutes=5)
    assert got == want


def test_normalized_entries(requests, model):
    rows = ops.normalized_entries(requests).select(
        "request_seq", "index", F.unix_micros("timestamp").alias("us"), "level", "service", "message", "attributes"
    )
    got = {
        (r["request_seq"], r["index"]): (_micros(r["us"]), r["level"], r["service"], r["message"], json.loads(r["attributes"]))
        for r in rows.collect()
    }
    want = {}
    for k, (_, e) in model.items():
        if ingest_model.schema_reason(e) is None:
            want[k] = (ingest_model.parse_ts(e["timestamp"]), e["level"], e["service"], e["message"], e.get("attributes", {}))
    assert got == want


def test_accepted_logs(requests, model):
    rows = ops.accepted_logs(requests).select(
        "request_seq", "index", "id", F.unix_micros("timestamp").alias("us"), "level", "service", "message",
        "attributes", "attr_text", "log_date",
    )
    got = {(r["request_seq"], r["index"]): r for r in rows.collect()}
    want = {}
    for (seq, i), (received, e) in model.items():
        if ingest_model.reason(e, received) is None:
            want[(seq, i)] = e
    assert got.keys() == want.keys()
    for key, e in want.items():
        r = got[key]
        ts = ingest_model.parse_ts(e["timestamp"])
        assert r["id"] == (key[0] << 20) + key[1]
        assert (_micros(r["us"]), r["level"], r["service"], r["message"]) == (ts, e["level"], e["service"], e["message"])
        assert json.loads(r["attributes"]) == e.get("attributes", {})
        assert set(r["attr_text"] or {}) == set(e.get("attributes", {}))
        assert r["log_date"] == ts.date()


def test_odd_bodies(spark):
    """Made-up bodies: repeated keys, text behind the value, numbers out of range."""
    configure(spark)
    bodies = [
        '{"logs":[{"a":{"b":{"c":1e999,"d":"Infinity"}}},[-1e999,"x"],"Infinity","5",5,null]}', '{"logs":[1],"logs":5}', '{"logs":5,"logs":[1]}',
        '{"log\\u0073":[7],"logs":{}}', '{"logs":[1]}{"logs":[2,3]}', '{"logs":[1]}]', '{"logs":[1]},{}', '{"logs":[1]} x', '1],[2', "5 6", "5",
        "", "[]", "[[]", '"logs"', "null", ' {"logs":[1]} \n', '{"logs":[1,2', '{"logs":null}', '{"logs":["\\"logs\\":[",{"logs":[]}]}', '{"logs":[NaN]}',
    ]
    requests = spark.createDataFrame([(i, dt.datetime(2026, 7, 1), body) for i, body in enumerate(bodies)], "request_seq bigint, received_at timestamp, body string")
    errors = {r.request_seq: r.error for r in ops.batch_errors(requests).collect()}
    wanted = [ingest_model.envelope_error(body) for body in bodies]
    assert errors == {i: error for i, (error, _) in enumerate(wanted)}
    texts = {(r["request_seq"], r["index"]): json.loads(r.entry) for r in ops.entry_texts(requests).collect()}
    assert texts == {(i, at): entry for i, (_, logs) in enumerate(wanted) for at, entry in enumerate(logs or [])}
