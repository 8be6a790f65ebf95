"""Repetition, language, quality and toxicity of small made-up documents."""

import random

from logweave.llm.language_id import identify_languages, learn_languages
from logweave.llm.line_quality import learn_quality, score_quality
from logweave.llm.repetition import measure_repetition
from logweave.llm.runtime import prepare
from logweave.llm.toxicity import learn_toxicity, score_toxicity

DRAW = random.Random(2)


def sentence(words, n):
    return " ".join(DRAW.choice(words) for _ in range(n))


def repeated_words(words, width):
    places = {}
    for i in range(len(words) - width + 1):
        places.setdefault(tuple(words[i : i + width]), []).append(i)
    inside = {i + step for own in places.values() if len(own) > 1 for i in own for step in range(width)}
    longest = max((n for n in range(width, len(words)) if len({tuple(words[i : i + n]) for i in range(len(words) - n + 1)}) < len(words) - n + 1), default=0)
    return len(inside), longest


def test_repetition_equals_a_count_of_all_windows(spark):
    prepare(spark)
    texts = [None, "", " \n\n ", "a", "a " * 40, "x y\nx y\n\n z|#", *(sentence("abc", DRAW.randrange(5, 90)) for _ in range(40))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    for row in measure_repetition(docs, least_words=4).collect():
        words = (row.text or "").split()
        assert (row.n_words, row.word_chars) == (len(words), sum(map(len, words)))
        assert (row.n_repeat_words, row.longest_repeat) == repeated_words(words, 4)
        assert sum(b - a for a, b in row.repeats) == row.n_repeat_words
    assert measure_repetition(docs.limit(0)).count() == 0


def test_languages_of_unseen_texts(spark):
    prepare(spark)
    words = {"en": ["the", "house", "with", "thing"], "de": ["das", "haus", "mit", "ding"]}
    rows = [(i, sentence(words[lang], 12), lang) for i, lang in enumerate(["en", "de"] * 30)]
    docs = spark.createDataFrame([*rows, (90, None, "en"), (91, "12 !", None)], "doc_id bigint, text string, lang string")
    found = identify_languages(docs, learn_languages(docs.where("doc_id < 40"))).where("doc_id >= 40").collect()
    assert all(r.lang_pred == (r.lang if r.doc_id < 90 else "und") and 0 <= r.score <= 1 for r in found)
    nothing = identify_languages(docs, learn_languages(docs.limit(0))).collect()
    assert {r.lang_pred for r in nothing} == {"und"}


def test_quality_and_toxicity_of_unseen_texts(spark):
    prepare(spark)
    words = ["calm", "green", "river", "stone", "walks"]
    plain = lambda: "\n".join(sentence(words, 15) + "." for _ in range(4))
    rows = []
    for i in range(120):
        text = plain()
        bad, toxic = i % 2, i % 3 == 0
        text = text.upper().replace(" ", "!! ") if bad else text
        rows.append((i, text + (" you idiot and scum" if toxic else ""), 1 - bad, int(toxic)))
    docs = spark.createDataFrame([r[:2] for r in rows] + [(500, None), (501, "")], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, q, t) for i, _, q, t in rows if i < 80], "doc_id bigint, quality int, toxic int")
    truth = {i: (q, t) for i, _, q, t in rows}
    scores = {r.doc_id: r.score for r in score_quality(docs, learn_quality(docs, labels)).collect()}
    assert all((scores[i] >= 0.3) == truth[i][0] for i in range(80, 120)) and all(0 <= s <= 1 for s in scores.values())
    chances = {r.doc_id: r.toxic_score for r in score_toxicity(docs, learn_toxicity(docs, labels)).collect()}
    assert all((chances[i] >= 0.5) == truth[i][1] for i in range(80, 120)) and chances[500] < 0.5
    none = labels.limit(0)
    assert {r.score for r in score_quality(docs, learn_quality(docs, none)).collect()} == {0.5}
    assert {r.toxic_score for r in score_toxicity(docs, learn_toxicity(docs, none)).collect()} == {0.0}
