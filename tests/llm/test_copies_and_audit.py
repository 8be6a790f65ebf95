"""Exact copies and filter interactions against SQL, and on rows with gaps."""

import hashlib

import pytest

from logweave.llm.exact_copies import mark_copies
from logweave.llm.filter_audit import audit_filters
from logweave.llm.jobs import EXACT_COPIES_SQL, FILTER_INTERACTIONS_SQL, exact_copies, filter_interactions
from logweave.llm.runtime import prepare
from oracle import data_dir, diff


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", [(exact_copies, EXACT_COPIES_SQL), (filter_interactions, FILTER_INTERACTIONS_SQL)])
def test_job_matches_sql(spark, folder, job, sql):
    assert diff(job(spark, data_dir(folder)), sql, data_dir(folder)) == ""


def test_copies_with_gaps_ties_and_long_texts(spark):
    prepare(spark)
    long = "word " * 200_000
    rows = [
        (9, "a  b"), (4, "a\t\nb"), (7, "a b"), (7, "a b"), (None, "a b"), (5, "A b"), (6, "a b "),
        (3, None), (2, ""), (1, " "), (None, "alone"), (None, "alone"), (11, long), (10, long + "\n"), (12, long + "x"),
    ] + [(100 + i, "hot") for i in range(300)]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id bigint, text string, digest string, share int").repartition(5)
    found = mark_copies(docs).collect()
    groups = {}
    for r in found:
        groups.setdefault((r.keep_id, r.group_size), []).append((r.doc_id, r.kept))
    assert len(found) == len(rows)
    assert {k: len(v) for k, v in groups.items()} == {
        (4, 5): 5, (5, 1): 1, (6, 1): 1, (2, 2): 2, (1, 1): 1, (None, 2): 2, (10, 2): 2, (12, 1): 1, (100, 300): 300,
    }
    for (keep, _), members in groups.items():
        assert [i for i, kept in members if kept] == [keep]
    assert {r.text_sha256 for r in found if r.doc_id in (4, 7, 9)} == {hashlib.sha256(b"a b").hexdigest()}
    assert mark_copies(docs.limit(0)).count() == 0


def test_audit_with_gaps_and_repeated_rows(spark, tmp_path):
    prepare(spark)
    rows = [(1, "x", None), (2, "x", None), (2, "x", None), (3, None, "en"), (4, "", "en"), (None, "x", "en")]
    docs = spark.createDataFrame([(*row, 1, 2) for row in rows], "doc_id bigint, text string, lang string, part int, hash int")
    labels = spark.createDataFrame([(2, None, 1), (2, 1, 0), (None, 1, 1)], "doc_id bigint, quality int, toxic int")
    found = {(r.part, r.step): r for r in audit_filters(docs, labels, f"{tmp_path}/a").where("filter_order = 'EABCD'").collect()}
    assert len(found) == 10
    assert [found["", 1][3:]] == [(1, 1, 0, 0, 1, 1, 60)]
    assert [found["", 2][3:]] == [(0, 1, 1, 1, 0, 0, 180)]
    assert [found["en", 1][3:]] == [(2, 1, 0, 0, 0, 0, 60)]
    assert [found["en", 2][3:]] == [(0, 2, 1, 2, 0, 0, 300)]
    assert audit_filters(docs.limit(0), labels, f"{tmp_path}/b").count() == 0
    assert audit_filters(docs, labels.limit(0), f"{tmp_path}/c").count() == 1200
