"""Near-duplicate groups against a comparison of all pairs."""

import random
from fractions import Fraction

import pytest

from logweave.llm import near_duplicates
from logweave.llm.near_duplicates import near_duplicate_groups
from logweave.llm.runtime import prepare


def brute_force(texts, width, similarity):
    sets = {}
    for i, text in texts:
        words = (text or "").encode().lower().split()
        sets[i] = {tuple(words[k : k + width]) for k in range(max(len(words) - width, 0) + 1)} if words else set()
    component = {i: i for i in sets}
    for i in sets:
        for j in sets:
            both = len(sets[i] & sets[j])
            if i < j and both and both >= similarity * len(sets[i] | sets[j]) and component[i] != component[j]:
                low, high = sorted((component[i], component[j]))
                component = {k: low if c == high else c for k, c in component.items()}
    return {i: (len(sets[i]), component[i]) for i in sets}


def edited(draw, words, edits):
    words = list(words)
    for _ in range(edits):
        words[draw.randrange(len(words))] = str(draw.random())
    return words


@pytest.mark.parametrize("block", [2_000_000, 3000])
def test_equals_comparison_of_all_pairs(spark, monkeypatch, block):
    prepare(spark)
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", block)
    draw = random.Random(5)
    texts = [None, "", " \n", "a b", "A  b", "a b c", "a b", "a b c d", "a b c D", "a b c d e"]
    for size in (5, 9, 30, 80, 200, 900):
        base = [draw.choice("abcdefghij") * draw.randrange(1, 4) for _ in range(size)]
        texts += [" ".join(edited(draw, base, draw.randrange(0, 1 + size // 25))) for _ in range(25)]
        texts += [" ".join(base[: int(size * part)]) for part in (0.8, 0.86, 0.93)]
    texts += texts[10:14]
    draw.shuffle(texts)
    rows = [(i * 3, text) for i, text in enumerate(texts)]
    docs = spark.createDataFrame([(i, t, 1, 1) for i, t in rows], "doc_id bigint, text string, node int, component int").repartition(5)
    found = near_duplicate_groups(docs, 4, Fraction(85, 100)).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute_force(rows, 4, Fraction(85, 100))
    assert near_duplicate_groups(docs.limit(0)).count() == 0


def test_sets_that_only_share_passages_leave_large_groups(spark, monkeypatch, tmp_path):
    """Of sets that quote the same passage, those with much text of their own are not
    compared with all others, however large their group is."""
    prepare(spark)
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 3000)
    quoting = [(n, 1, [*range(60), *range(1000 * n, 1000 * n + 40)]) for n in range(1, 60)]
    near_copies = [(100 + n, 1, [*range(60), *range(90_000, 90_040), 100_000 + n]) for n in range(3)]
    small = [(200, 2, [1, 2, 3]), (201, 2, [1, 2, 3, 4])]
    sets = spark.createDataFrame(quoting + near_copies + small, "node bigint, component bigint, shingles array<bigint>").repartition(4)
    left = near_duplicates.split_large_groups(sets, Fraction(4, 5), f"{tmp_path}/split").collect()
    assert sorted(row.node for row in left) == [100, 101, 102, 200, 201]
    assert len({row.component for row in left if row.node < 200}) == 1


def test_long_regular_words_stay_apart(spark):
    """Words that sums modulo 2^64 can't tell apart."""
    prepare(spark)
    word = "a"
    while len(word) < 4096:
        word += word.translate({97: 98, 98: 97})
    docs = spark.createDataFrame([(1, word), (2, word.translate({97: 98, 98: 97})), (3, word.upper())], "doc_id bigint, text string")
    assert {r.doc_id: r.component_id for r in near_duplicate_groups(docs).collect()} == {1: 1, 2: 2, 3: 1}
