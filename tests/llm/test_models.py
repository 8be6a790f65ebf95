"""The numbers behind language and quality scores, against counting by hand."""

from collections import Counter, defaultdict
from itertools import product
from math import log2

import numpy as np
import pytest

from logweave.llm.language_id import DEPTH, ContextTrees, letters
from logweave.llm.line_quality import LineField


def test_line_marginals_equal_a_sum_over_all_labellings():
    draw = np.random.default_rng(5)
    counts = np.array([1, 4, 0, 3])
    evidence, field = draw.normal(size=8) * 2, LineField.blank()
    field.moves = draw.normal(size=(2, 2))
    chances, transitions, start = np.zeros((8, 2)), np.zeros((2, 2)), 0
    for n in counts[counts > 0]:
        weights = {}
        for labels in product((0, 1), repeat=int(n)):
            alone = sum((evidence[start + i] if good else -evidence[start + i]) / 2 for i, good in enumerate(labels))
            weights[labels] = np.exp(alone + sum(field.moves[pair] for pair in zip(labels, labels[1:])))
        for labels, weight in weights.items():
            share = weight / sum(weights.values())
            for i, good in enumerate(labels):
                chances[start + i, good] += share
            for pair in zip(labels, labels[1:]):
                transitions[pair] += share
        start += n
    found, expected = field.marginals(evidence, counts)
    assert found == pytest.approx(chances) and expected == pytest.approx(transitions)


def contexts(text):
    """Each byte of a text with the contexts before it, the longest first."""
    data = bytes(DEPTH) + letters(text).tobytes()
    for at in range(DEPTH, len(data)):
        yield data[at], [data[at - depth : at] for depth in range(DEPTH, -1, -1)]


def bits(text, learned):
    """Code length of a text byte by byte: escapes until a context has seen the byte."""
    seen, total = defaultdict(Counter), 0
    for own in learned:
        for byte, before in contexts(own):
            for context in before:
                seen[context][byte] += 1
    for byte, before in contexts(text):
        for counts in (seen[context] for context in before if context in seen):
            spread = counts.total() + len(counts)
            if byte in counts:
                total += log2(spread / counts[byte])
                break
            total += log2(spread / len(counts))
        else:
            total += 8
    return total


def test_code_lengths_equal_coding_byte_by_byte():
    learned = {"de": ["das Haus und der Baum", "ein Haus", "Größe"], "en": ["the house and the tree", "a house"]}
    texts = ["the haus", "", "Größe zählt nicht", "12 !", "xyz " * 500, "a"]
    found, sizes = ContextTrees.learn(learned).code_lengths(texts)
    assert found == pytest.approx(np.array([[bits(text, learned[name]) for name in ("de", "en")] for text in texts]), rel=1e-4)
    assert sizes.tolist() == [len(letters(text)) for text in texts]
