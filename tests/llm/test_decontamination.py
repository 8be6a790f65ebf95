"""Benchmark passages in documents against a word-by-word search."""

import itertools
import random
import re

import pyarrow.parquet as pq
import pytest

from corpus_pipeline import drop_benchmark_leaks
from logweave.llm import decontamination
from logweave.llm.decontamination import find_benchmark
from logweave.llm.runtime import prepare

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def split(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def brute_force(text, items, window, slack=0):
    own, hit, names = split(text), set(), set()
    for item, passage in items:
        sought = split(passage)
        for i in range(max(len(sought) - window, 0) + 1 if sought else 0):
            run = sought[i : i + window]
            for j in range(len(own) - len(run) + 1):
                if all(word in own[max(j + k - slack, 0) : j + k + slack + 1] for k, word in enumerate(run)):
                    hit.update(range(j, j + len(run)))
                    names |= {str(item)} - {"None"}
    return len(own), len(hit), sorted(names)


def merged(spans):
    """Spans without their overlaps."""
    ends = [0, *itertools.accumulate((b for _, b in spans), max)]
    return [(max(a, end), max(b, end)) for (a, b), end in zip(spans, ends)]


@pytest.mark.parametrize("at_once", [16_000_000, 60])
def test_equals_word_by_word_search(spark, tmp_path, monkeypatch, at_once):
    prepare(spark)
    monkeypatch.setattr(decontamination, "ITEM_BYTES_AT_ONCE", at_once)
    draw = random.Random(3)
    text = lambda n: " ".join(draw.choice(["a", "b", "É", "c1", "D-d"]) for _ in range(n))
    docs = [None, "", "?!", "a", *(text(draw.randrange(1, 60)) for _ in range(60)), text(5000)]
    docs += docs[5:8]
    items = [(10, text(12)), (9, text(3)), (9, "b a"), (2, None), (3, ""), (4, docs[6]), (5, "absent words"), (None, "c1 c1")]
    frame = spark.createDataFrame([(i, t, "x") for i, t in enumerate(docs)], "doc_id bigint, text string, items string")
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    for slack in (0, 2):
        found = find_benchmark(frame, benchmark, str(tmp_path / f"index{slack}"), window=5, slack=slack).collect()
        assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in found} == {i: brute_force(t, items, 5) for i, t in enumerate(docs)}
        near = {r.doc_id: (r.n_words, sum(b - a for a, b in merged(r.near_spans)), r.near_items) for r in found}
        assert near == {i: brute_force(t, items, 5, slack) for i, t in enumerate(docs)}
    assert find_benchmark(frame.limit(0), benchmark, str(tmp_path / "none")).count() == 0
    assert find_benchmark(frame, benchmark.limit(0), str(tmp_path / "all")).where("n_hit > 0").count() == 0


def test_near_matches(spark, tmp_path):
    prepare(spark)
    texts = ["one two extra three four", "one three two four", "four three two one", "one two three four"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    benchmark = spark.createDataFrame([(1, "one two three four")], "item_id bigint, text string")
    found = find_benchmark(docs, benchmark, str(tmp_path / "index"), slack=1).collect()
    assert {r.doc_id for r in found if r.near_items} == {0, 1, 3} and {r.doc_id for r in found if r["items"]} == {3}
    with pytest.raises(ValueError):
        find_benchmark(docs, benchmark, str(tmp_path / "wide"), slack=5)


def test_only_ten_word_passages_drop_a_document(spark, tmp_path):
    prepare(spark)
    passage = "one two three four five six seven eight nine ten"
    spark.createDataFrame([(1, "water"), (2, passage)], "item_id bigint, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = [(1, "Water is wet.", "en", "web", 13), (2, f"So: {passage}!", "en", "web", 53)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint")
    assert [r.doc_id for r in drop_benchmark_leaks(spark, docs, str(tmp_path)).collect()] == [1]


def test_index_is_cut_into_small_row_groups(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(decontamination, "ROW_GROUP_BYTES", 10_000)
    prepare(spark)
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "10")
    try:
        texts = [(i, " ".join(f"w{i * 1000 + k}" for k in range(1000))) for i in range(60)]
        decontamination.build_index(spark.createDataFrame(texts, "doc_id long, text string").coalesce(1), str(tmp_path / "index"))
    finally:
        spark.conf.set(setting, before)
    (file,) = (tmp_path / "index").glob("*.parquet")
    assert pq.ParquetFile(file).num_row_groups == 6
