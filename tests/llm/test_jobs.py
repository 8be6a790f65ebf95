"""Result columns of corpus jobs over a small made-up table, against plain Python."""

import re
from hashlib import sha256

import pytest

from logweave.llm import jobs
from logweave.llm.runtime import prepare

SHARED = "".join(f"{i:03d} shared é; " for i in range(20))
NUMBERS = " ".join(map(str, range(40)))
TEXTS = {
    1: None, 2: "", 3: f"one {SHARED} two", 4: f"{SHARED}{NUMBERS}", 5: f"x {SHARED} y {SHARED}", 6: NUMBERS, 7: "a b\n" * 12,
    8: "#$ |\n\n#$ |\n \n", 9: f"{NUMBERS} {' '.join(map(str, range(12)))}",
}
ITEMS = {"b": " ".join(map(str, range(5, 17))), "a": "30 31 32", "c": "not there at all", None: "one"}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    prepare(spark)
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([*TEXTS.items()], "doc_id bigint, text string").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([*ITEMS.items()], "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def digest(data):
    return sha256(data).hexdigest()


def test_unrepeated_documents(spark, folder):
    seen, expected = set(), {}
    for number, text in TEXTS.items():
        data = (text or "").encode()
        gone = [False] * len(data)
        for start in range(len(data) - 99):
            if data[start : start + 100] in seen:
                gone[start : start + 100] = [True] * 100
            seen.add(data[start : start + 100])
        spans = len(re.findall("1+", "".join("01"[g] for g in gone)))
        expected[number] = (len(data), sum(gone), spans, digest(bytes(b for b, g in zip(data, gone) if not g)))
    assert {r.doc_id: tuple(r)[1:] for r in jobs.unrepeated_documents(spark, folder).collect()} == expected
    assert expected[5][2] == 2


def test_document_repetition(spark, folder):
    for row in jobs.document_repetition(spark, folder).collect():
        text = TEXTS[row.doc_id] or ""
        words = text.split()
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        repeated = {i + step for i, window in enumerate(windows) if windows.count(window) > 1 for step in range(8)}
        lines = [line for line in text.split("\n") if line.strip()]
        assert (row.n_words, row.word_chars, row.n_symbols) == (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text))
        assert (row.n_dup_lines, row.n_repeat_words) == (len(lines) - len(set(lines)), len(repeated))
        assert row.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words)) and not (row.base_failed and row.kept)


def test_benchmark_leaks(spark, folder):
    found = {r.doc_id: r for r in jobs.benchmark_leaks(spark, folder).collect()}
    leaks = {3: (1, []), 4: (15, ["a", "b"]), 6: (15, ["a", "b"]), 9: (15, ["a", "b"])}
    for number in TEXTS:
        row, (hit, items) = found[number], leaks.get(number, (0, []))
        assert (row.n_hit, row.n_items, row.items_sha256, row.contaminated) == (hit, len(items), digest(",".join(items).encode()), hit > 0)
