"""Commit protocol of the log store and the streaming ingest."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from logweave.operators import ingest as ops
from logweave.operators.histogram import log_histogram
from logweave.plans.ingest_jobs import ingest, requests_table
from logweave.plans.log_jobs import stored_logs
from logweave.plans.store_jobs import joint_logs
from logweave.schema import REQUESTS_SCHEMA
from logweave.session import configure, scratch_dir
from logweave.sources.store import LogStore, VersionedTable

RECEIVED = dt.datetime(2026, 8, 20, 12, 0, 0)


def entry(minute, service="api", level="info", message="m"):
    """A made-up log entry for these tests."""
    return {"timestamp": f"2026-08-20T10:{minute:02d}:00Z", "level": level, "service": service, "message": message}


def requests_df(spark, bodies, first_seq=1):
    rows = [(first_seq + i, RECEIVED, json.dumps({"logs": logs})) for i, logs in enumerate(bodies)]
    return spark.createDataFrame(rows, REQUESTS_SCHEMA)


def totals(spark, store):
    seen = store.snapshot(spark)
    return (
        seen.logs().count(),
        seen.rollup().agg(F.coalesce(F.sum("count"), F.lit(0))).first()[0],
        seen.read("reports").agg(F.coalesce(F.sum("accepted"), F.lit(0))).first()[0],
    )


def test_uncommitted_batch_is_invisible_and_retry_is_harmless(spark):
    configure(spark)
    store = LogStore(scratch_dir(spark, "store-test"))
    first = requests_df(spark, [[entry(1), entry(2)], [entry(3)]])
    ingest(first, store, "b1")
    assert totals(spark, store) == (3, 3, 3)
    second = requests_df(spark, [[entry(4, service="db")]], first_seq=10)
    store.write(logs=ops.accepted_logs(second))  # stops before the rollup write
    assert totals(spark, store) == (3, 3, 3)
    ingest(second, store, "b2")
    ingest(second, store, "b2")
    assert totals(spark, store) == (4, 4, 4)


def test_snapshot_keeps_logs_and_counts_together(spark):
    """What is committed between two reads of a snapshot shows in neither."""
    store = LogStore(scratch_dir(spark, "snapshot-test"))
    assert totals(spark, store) == (0, 0, 0)
    ingest(requests_df(spark, [[entry(1), entry(2)]]), store, "b1")
    seen = store.snapshot(spark)
    assert seen.logs().count() == 2
    ingest(requests_df(spark, [[entry(3)]], first_seq=2), store, "b2")
    store.compact(spark, "k1")
    store.expire(spark, "x1", dt.datetime(2027, 1, 1))
    assert seen.rollup().agg(F.sum("count")).first()[0] == 2 and seen.logs().count() == 2
    assert totals(spark, store) == (0, 0, 3)


def test_batch_written_again_leaves_no_old_rows(spark):
    store = LogStore(scratch_dir(spark, "rewrite-test"))
    ingest(requests_df(spark, [[entry(1)]]), store, "b1")
    ingest(requests_df(spark, [[entry(1) | {"timestamp": "2026-08-19T10:00:00Z"}]]), store, "b1")
    assert [r.log_date for r in store.logs(spark).collect()] == [dt.date(2026, 8, 19)]
    assert totals(spark, store) == (1, 1, 1)


def test_replay_after_compaction_and_expiry_stays_away(spark):
    store, late = LogStore(scratch_dir(spark, "replay-test")), entry(1) | {"timestamp": "2026-08-01T10:00:00Z"}
    first, second = requests_df(spark, [[entry(1)]]), requests_df(spark, [[late, entry(2)]], first_seq=2)
    ingest(first, store, "b1")
    store.compact(spark, "k1")
    ingest(second, store, "b2")
    store.expire(spark, "x1", dt.datetime(2026, 8, 10))
    for _ in range(2):
        assert totals(spark, store)[:2] == (2, 2)
        ingest(first, store, "b1")
        ingest(second, store, "b2")
    ingest(requests_df(spark, [[late]], first_seq=3), store, "b3")
    assert totals(spark, store)[:2] == (3, 3)


def test_expiry_inside_a_minute(spark):
    store = LogStore(scratch_dir(spark, "expiry-test"))
    times = ["08-19T23:59:59", "08-20T00:00:00", "08-20T10:01:10", "08-20T10:01:30", "08-20T10:01:30", "08-20T10:02:00", "08-20T11:59:00"]
    ingest(requests_df(spark, [[entry(1) | {"timestamp": f"2026-{time}Z"} for time in times]]), store, "b1")
    for batch in ("x1", "x1", "x2"):
        store.expire(spark, batch, dt.datetime(2026, 8, 20, 10, 1, 30))
        seen = store.snapshot(spark)
        assert sorted(f"{r.timestamp:%m-%dT%H:%M:%S}" for r in seen.logs().collect()) == times[3:]
        assert sorted((f"{r.bucket_start:%dT%H:%M}", r["count"]) for r in seen.rollup().collect()) == [("20T10:01", 2), ("20T10:02", 1), ("20T11:59", 1)]


def test_compaction_keeps_every_row(spark):
    configure(spark)
    store = LogStore(scratch_dir(spark, "compact-test"))
    for i in range(3):
        ingest(requests_df(spark, [[entry(i), entry(i + 1, service="db")], [{"level": "x"}]], first_seq=10 * i + 1), store, f"b{i}")
    before_logs = sorted(store.logs(spark).collect())
    before_rollup = sorted(store.rollup(spark).collect())
    before_rejects = sorted(store.rejects(spark).collect())
    replaced = store.compact(spark, "k1", partitions=2)
    assert replaced == ["b0", "b1", "b2"]
    assert store.snapshot(spark).batches_of("logs") == ["k1"]
    assert sorted(store.logs(spark).collect()) == before_logs
    assert sorted(store.rollup(spark).collect()) == before_rollup
    assert sorted(store.rejects(spark).collect()) == before_rejects
    assert totals(spark, store) == (6, 6, 6)
    ingest(requests_df(spark, [[entry(9)]], first_seq=100), store, "b3")
    assert totals(spark, store) == (7, 7, 7)


def test_store_histogram_prunes_dates(spark, capsys):
    configure(spark)
    store = LogStore(scratch_dir(spark, "prune-test"))
    ingest(requests_df(spark, [[entry(1), entry(2, level="error")]]), store, "b1")
    hist = log_histogram(
        store.logs(spark), since="2026-08-20T00:00:00Z", until="2026-08-21T00:00:00Z", bucket="1h",
        group_by="level", rollup=store.rollup(spark),
    )
    assert [(r["group"], r["count"]) for r in hist.collect()] == [("error", 1), ("info", 1)]
    capsys.readouterr()
    hist.explain(mode="formatted")
    plan = capsys.readouterr().out
    partition_filters = [line for line in plan.splitlines() if line.startswith("PartitionFilters")]
    assert any("(log_date" in line and ">= 2026-08-20" in line for line in partition_filters)


def test_joint_table_of_history_and_requests(spark, data_root):
    root = f"{data_root}/sf0.001"
    rows = joint_logs(spark, root)
    history, requests = (rows.where(F.col("source") == source).drop("source") for source in ("history", "request"))
    columns = ["id", "timestamp", "level", "service", "message", "attributes"]
    assert sorted(history.select(columns).collect()) == sorted(stored_logs(spark, root).select(columns).collect())
    accepted = ops.accepted_logs(requests_table(spark, root)).select("request_seq", "index", *columns[1:])
    assert sorted(requests.select("source_id", "index", *columns[1:]).collect()) == sorted(accepted.collect())
    ids = requests.agg(F.min("id"), F.count_distinct("id"), F.count("*")).first()
    assert ids[0] > history.agg(F.max("id")).first()[0] and ids[1] == ids[2]


def test_versioned_table_switches_whole(spark):
    configure(spark)
    table = VersionedTable(scratch_dir(spark, "versions"))
    assert table.read(spark) is None
    table.publish(spark.range(3))
    table.publish(spark.range(5))
    assert table.read(spark).count() == 5


def _write_files(spark, folder, bodies_per_file):
    seq = 1
    for i, bodies in enumerate(bodies_per_file):
        requests_df(spark, bodies, first_seq=seq).coalesce(1).write.parquet(f"{folder}/part-{i:03d}")
        seq += len(bodies)


def test_batch_ids_are_text(spark):
    _write_files(spark, f"{(work := scratch_dir(spark, 'zeros'))}/requests", [[[entry(1)]]])
    store = LogStore(f"{work}/store")
    ingest(spark.read.schema(REQUESTS_SCHEMA).parquet(f"{work}/requests/*"), store, "0001")
    assert store.logs(spark).count() == 1
