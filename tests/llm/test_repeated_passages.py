"""Removed bytes against a look-up of every window in all earlier ones."""

import random

from logweave.llm.repeated_passages import remove_repeated
from logweave.llm.runtime import prepare


def brute_force(rows, length):
    seen, kept = set(), {}
    for i, text in sorted(rows):
        data = (text or "").encode()
        gone = set()
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                gone.update(range(start, start + length))
            seen.add(data[start : start + length])
        kept[i] = bytes(b for at, b in enumerate(data) if at not in gone)
    return kept


def test_equals_look_up_of_every_window(spark):
    prepare(spark)
    draw = random.Random(11)
    text = lambda n: "".join(draw.choice("abcdé \n") for _ in range(n))
    shared = [text(n) for n in (19, 20, 21, 40, 90, 300)]
    texts = [None, "", "short", "é" * 10, "a" * 400, "ab" * 100, "a" * 19]
    texts += [text(draw.randrange(60)).join(draw.sample(shared, 3)) for _ in range(60)]
    texts += [text(draw.randrange(200)) for _ in range(20)] + texts[8:14]
    draw.shuffle(texts)
    rows = [(i - 20, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id bigint, text string, id string, start int").repartition(7)
    found = remove_repeated(docs, length=20).collect()
    expected = brute_force(rows, 20)
    assert len(found) == len(rows) and found[0].id == "x"
    assert {r.doc_id: bytes(r.kept) for r in found} == expected
    for row in found:
        data = (row.text or "").encode()
        assert sum(b - a for a, b in row.removed) == len(data) - len(row.kept)
        assert all(b < c for (_, b), (c, _) in zip(row.removed, row.removed[1:]))


def test_repeated_ids_and_empty_tables(spark):
    prepare(spark)
    rows = [(1, "x" * 10), (1, "x" * 10), (1, "abcdefghij"), (None, "abcdefghij"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = sorted((r.doc_id or 0, r.text or "", bytes(r.kept)) for r in remove_repeated(docs, length=10).collect())
    assert found == [(0, "", b""), (0, "abcdefghij", b"abcdefghij"), (1, "abcdefghij", b""), (1, "x" * 10, b"x" * 10), (1, "x" * 10, b"x" * 10)]
    assert remove_repeated(docs.limit(0)).count() == 0
