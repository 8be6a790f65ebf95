"""Plan shapes: filters reach the scan, bounded top-k, partial aggregation,
no Python in the hot paths."""

import os

import pytest

from logweave.operators.ingest import accepted_logs
from logweave.plans import histogram_jobs, ingest_jobs, log_jobs


def plan_of(df, capsys, mode="formatted"):
    capsys.readouterr()
    df.explain(mode=mode)
    return capsys.readouterr().out


@pytest.fixture
def root(data_root):
    return os.path.join(data_root, "sf0.001")


def test_service_and_time_filters_reach_the_scan(spark, root, capsys):
    plan = plan_of(log_jobs.combined_filter_logs(spark, root), capsys)
    assert "PushedFilters" in plan
    assert "EqualTo(service,checkout-api)" in plan
    assert "GreaterThanOrEqual(timestamp" in plan
    assert "ReadSchema: struct<id:bigint,timestamp:timestamp,level:string,service:string,message:string,attributes:string>" in plan


def test_projection_prunes_columns(spark, root, capsys):
    plan = plan_of(log_jobs.level_logs(spark, root), capsys)
    assert "ReadSchema: struct<id:bigint,level:string>" in plan


def test_newest_logs_use_bounded_top_k(spark, root, capsys):
    plan = plan_of(log_jobs.newest_logs(spark, root), capsys)
    assert "TakeOrderedAndProject" in plan


def test_histograms_aggregate_partially_before_the_shuffle(spark, root, capsys):
    plan = plan_of(histogram_jobs.message_histogram(spark, root), capsys)
    assert plan.count("HashAggregate") >= 2
    assert "partial_count" in plan


@pytest.mark.parametrize(
    "job",
    [log_jobs.combined_filter_logs, histogram_jobs.level_histogram, ingest_jobs.request_reports, ingest_jobs.log_ids],
)
def test_no_python_evaluation(spark, root, capsys, job):
    plan = plan_of(job(spark, root), capsys)
    assert "BatchEvalPython" not in plan
    assert "ArrowEvalPython" not in plan
    assert "MapInPandas" not in plan


def test_report_needs_no_shuffle_after_spreading(spark, root, capsys):
    plan = plan_of(ingest_jobs.request_reports(spark, root), capsys, mode="simple")
    assert plan.count("Exchange ") == 1


def test_each_body_and_entry_is_judged_once(spark, root, capsys):
    plan = plan_of(accepted_logs(ingest_jobs.requests_table(spark, root)), capsys, mode="simple")
    assert plan.count("from_json(ArrayType(StructType") == 1
    assert plan.count(r"T([01]\d|2[0-3]):[0-5]\d") == 1
