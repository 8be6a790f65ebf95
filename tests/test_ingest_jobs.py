"""Jobs that write tables of accepted entries, against the plain-Python JSON model."""

import collections
import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

import ingest_model
from logweave.functions.times import truncate_minute
from logweave.operators.ingest import spread
from logweave.plans import ingest_jobs
from logweave.sources.tables import read_minute_counts, table_path


@pytest.fixture(scope="module")
def root(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def requests(spark, root):
    """Each request's body with its arrival."""
    rows = ingest_jobs.requests_table(spark, root).select("body", F.unix_micros("received_at")).collect()
    return [(body, dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=us)) for body, us in rows]


@pytest.fixture(scope="module")
def accepted(requests):
    entries = [(entry, at) for body, at in requests for entry in ingest_model.envelope_error(body)[1] or []]
    return [entry for entry, at in entries if ingest_model.reason(entry, at) is None]


def minutes(rows):
    """Counts by minute (as seconds since 1970), service and level."""
    found = rows.select(F.unix_seconds("bucket_start"), "service", "level", "count").collect()
    counts = {tuple(row[:3]): row[3] for row in found}
    assert len(counts) == len(found)
    return counts


def minute_key(entry):
    at = ingest_model.parse_ts(entry["timestamp"]).replace(second=0, microsecond=0, tzinfo=dt.UTC)
    return int(at.timestamp()), entry["service"], entry["level"]


def test_merged_counts_per_key(spark, root, accepted):
    expected = collections.Counter(map(minute_key, accepted))
    before = read_minute_counts(spark, table_path(root, "minute_counts"))
    assert before.where(F.col("bucket_start") != truncate_minute(F.col("bucket_start"))).count() == 0
    for *key, count in before.select(F.unix_seconds("bucket_start"), "service", "level", "count").collect():
        expected[tuple(key)] += count
    assert minutes(ingest_jobs.merged_rollup(spark, root)) == expected


def test_appended_logs_keep_every_row(spark, root, accepted):
    rows = ingest_jobs.appended_logs(spark, root).collect()
    fields = lambda level, service, message, attributes: (level, service, message, json.dumps(attributes, sort_keys=True))
    found = collections.Counter(fields(r.level, r.service, r.message, json.loads(r.attributes, parse_int=float)) for r in rows)
    as_doubles = lambda entry: json.loads(json.dumps(entry.get("attributes", {})), parse_int=float)
    assert found == collections.Counter(fields(e["level"], e["service"], e["message"], as_doubles(e)) for e in accepted)
    assert len({r.id for r in rows}) == len(rows)


def test_reason_counts(spark, root, requests):
    expected = collections.Counter()
    for body, at in requests:
        _, error, accepted, rejected = ingest_model.report(body, at)
        expected["request", error] += error is not None
        expected["entry", "accepted"] += accepted
        expected.update(("entry", reason) for _, reason in rejected)
    found = {(r.kind, r.code): r.n for r in ingest_jobs.quality_summary(spark, root).collect()}
    assert found == {key: n for key, n in expected.items() if n}


def test_requests_of_one_row_group_are_spread(spark, tmp_path):
    """A file can have more splits than cores and still be read by one task."""
    bodies = spark.range(200).selectExpr("id AS request_seq", "now() AS received_at", "repeat(uuid(), 20) AS body")
    bodies.coalesce(1).write.parquet(str(tmp_path / "requests"))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        requests = spark.read.parquet(str(tmp_path / "requests"))
        assert requests.rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism
        assert requests.select(F.spark_partition_id()).distinct().count() == 1
        assert spread(requests).select(F.spark_partition_id()).distinct().count() > 4
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
