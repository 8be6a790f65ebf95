"""The stages of corpus preparation on made-up documents."""

import random

import pytest

import corpus_pipeline
from logweave.llm.runtime import prepare

DRAW = random.Random(8)
WORDS = {"en": ["the", "house", "with", "thing", "and"], "de": ["das", "haus", "mit", "ding", "und"]}


def prose(lang, n):
    return " ".join(DRAW.choice(WORDS[lang]) + str(DRAW.randrange(1000)) for _ in range(n))


@pytest.fixture
def stage(spark, tmp_path):
    """Runs one stage over ``(id, text, lang)`` rows; gives the texts left by id."""
    prepare(spark)
    benchmark = [("b1", prose("en", 14)), ("b2", "house"), ("b3", None)]
    spark.createDataFrame(benchmark, "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    def run(name, rows):
        docs = spark.createDataFrame([(*row, "web", len(row[1] or "")) for row in rows], "doc_id bigint, text string, lang string, source string, n_chars bigint")
        left = dict(corpus_pipeline.STAGES)[name](spark, docs, str(tmp_path))
        assert left.columns == docs.columns and dict(corpus_pipeline.STAGES)[name](spark, docs.limit(0), str(tmp_path)).count() == 0
        return {r.doc_id: r.text for r in left.collect()}

    run.item = benchmark[0][1]
    return run


def test_language_stage_keeps_what_languages_explain(stage):
    rows = [(i, prose(lang, 30), lang) for i, lang in enumerate(["en", "de"] * 10)]
    odd = [(50, prose("en", 5), None), (60, "Съешь ещё этих мягких булок", None), (61, "12 !", "en"), (62, None, "en"), (63, "", None)]
    assert stage("language", rows + odd).keys() == {*range(20), 50}


def test_language_stage_without_labels_keeps_letters(stage):
    assert stage("language", [(1, "plain text", None), (2, "Съешь ещё", None), (3, "12", None), (4, None, None)]).keys() == {1, 2}


def test_near_duplicate_stage_keeps_one_of_a_group(stage):
    text = prose("en", 60)
    rows = [(5, text + " end", "en"), (2, text, "en"), (3, text.upper(), "en"), (4, prose("de", 60), "de"), (7, None, None), (8, None, None)]
    assert stage("near duplicates", rows).keys() == {2, 4, 7, 8}


def test_passage_stage_keeps_characters_outside_cuts(stage):
    shared = "é" * 20 + prose("en", 40)
    rows = [(1, "first � " + shared, "en"), (2, "a �﷐ é" + shared + "è �z", "en"), (3, shared, "en"), (4, "�", "en")]
    assert stage("repeated passages", rows) == {1: rows[0][1], 2: "a �﷐ éè �z", 4: "�"}


def test_benchmark_stage_drops_whole_passages_only(stage):
    rows = [(1, f"so {stage.item} then", "en"), (2, "a house", "en"), (3, " ".join(stage.item.split()[:9]), "en"), (4, None, None)]
    assert stage("benchmark leaks", rows).keys() == {2, 3, 4}
