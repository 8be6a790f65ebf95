"""Toxicity categories from a chain of linear classifiers.

The categories are predicted one after another.  Each link is a logistic
regression on the words and word beginnings of a text and on the probabilities
of all categories before it.  In training those probabilities come from models
that did not see the document, as they do when a new document is scored.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Collection, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from logweave.llm.runtime import filled_texts, with_columns
from logweave.llm.sampling import sample_texts

WORD = re.compile(r"\w+")
BEGINNINGS = (4, 5, 6)  # letters of word beginnings, which inflected forms share
FOLDS = 3
LEAST_TEXTS = 3  # of the sample that a telling term occurs in

# English terms of abuse by kind.  Documents labelled toxic that hold such a
# term belong to its category; the last category is the label itself, in any
# language and with any wording.
INSULTS = ("clown", "fool", "idiot", "loser", "moron", "stupid")
CONTEMPT = ("disgusting", "garbage", "pathetic", "scum", "trash", "worthless")
CATEGORIES = ("insult", "contempt", "toxic")


def terms(text: str) -> set[str]:
    """Distinct words of a text, and the beginnings of longer ones, marked ``-``."""
    words = set(WORD.findall(text.lower()))
    return words.union(*({word[:n] + "-" for word in words if len(word) > n} for n in BEGINNINGS))


@dataclass
class Link:
    """One category's logistic regression."""

    weights: dict[str, float]
    earlier: np.ndarray
    bias: float

    def chance(self, held: list[Collection[str]], before: np.ndarray) -> np.ndarray:
        known = self.weights.keys()
        logit = [sum(self.weights[term] for term in known & text) for text in held]
        return 1 / (1 + np.exp(-np.clip(np.array(logit) + before @ self.earlier + self.bias, -40, 40)))


def telling_terms(held: list[Collection[str]], mark: np.ndarray, most: int) -> list[str]:
    """The terms whose presence tells most about a label: those with the largest
    distance between the label's mean with and without them, in standard errors."""
    with_, of = Counter(), Counter()
    for text, toxic in zip(held, mark):
        with_.update(text)
        if toxic:
            of.update(text)
    share, n = mark.mean(), len(held)
    weight = {t: abs(of[t] - c * share) / np.sqrt(c * (1 - c / n) + 1) for t, c in with_.items() if c >= LEAST_TEXTS}
    return sorted(weight, key=lambda t: (-weight[t], t))[:most]


def fit_link(held: list[Collection[str]], before: np.ndarray, mark: np.ndarray, most_terms: int, rounds: int = 150) -> Link:
    chosen = telling_terms(held, mark, most_terms)
    place = {term: i for i, term in enumerate(chosen)}
    rows = [[place[t] for t in place.keys() & text] for text in held]
    column = np.array([i for row in rows for i in row], np.int64)
    row = np.repeat(np.arange(len(rows)), [*map(len, rows)])
    weights, earlier, bias = np.zeros(len(chosen)), np.zeros(before.shape[1]), 0.0
    past = np.full(len(chosen) + len(earlier) + 1, 1e-8)
    for _ in range(rounds):
        logit = np.bincount(row, weights[column], len(held)) + before @ earlier + bias
        missed = (mark - 1 / (1 + np.exp(-np.clip(logit, -40, 40)))) / len(held)
        slope = np.concatenate([np.bincount(column, missed[row], len(chosen)) - 1e-4 * weights, before.T @ missed - 1e-4 * earlier, [missed.sum()]])
        past += slope**2
        step = 0.3 * slope / np.sqrt(past)
        weights, earlier, bias = weights + step[: len(chosen)], earlier + step[len(chosen) : -1], bias + step[-1]
    return Link(dict(zip(chosen, weights.tolist())), earlier, float(bias))


@dataclass
class Chain:
    """The links in order; without any, every probability is 0."""

    categories: tuple[str, ...]
    links: list[Link] = field(default_factory=list)

    @classmethod
    def learn(cls, texts: list[str], marks: np.ndarray, categories: tuple[str, ...], most_terms: int) -> Chain:
        """``marks``: a column of 0 and 1 for each category."""
        # Rare terms are never chosen.  Without them, and with one copy of each other
        # term, the sample takes little memory.
        counts = Counter(term for text in texts for term in terms(text))
        common = {term: term for term, count in counts.items() if count >= LEAST_TEXTS}
        held = [tuple(common[term] for term in terms(text) if term in common) for text in texts]
        chain = cls(categories)
        part, before = np.arange(len(held)) % FOLDS, np.zeros((len(held), 0))
        for i in range(len(categories)):
            mark, unseen = marks[:, i], np.zeros(len(held))
            chain.links.append(fit_link(held, before, mark, most_terms))
            if i + 1 < len(categories):
                for fold in range(FOLDS):
                    rest, own = np.flatnonzero(part != fold), np.flatnonzero(part == fold)
                    link = fit_link([held[j] for j in rest], before[rest], mark[rest], most_terms)
                    unseen[own] = link.chance([held[j] for j in own], before[own])
                before = np.column_stack([before, unseen])
        return chain

    def chances(self, texts: list[str]) -> np.ndarray:
        """Each text's probability of each category."""
        if not self.links:
            return np.zeros((len(texts), len(self.categories)))
        held, before = [terms(text) for text in texts], np.zeros((len(texts), 0))
        for link in self.links:
            before = np.column_stack([before, link.chance(held, before)])
        return before


def learn_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", per_label: int = 3000, longest: int = 50_000, most_terms: int = 1000, id_column: str = "doc_id", column: str = "text") -> Chain:
    """A chain from ``per_label`` toxic (1) and other (0) documents each.

    Without labelled documents of both kinds, nothing is predicted toxic.
    """
    rows = [r for r in sample_texts(docs, labels, [label], per_label, id_column, column, longest) if r[label] in (0, 1)]
    toxic, texts = np.array([row[label] for row in rows], float), [row[column] for row in rows]
    if len(set(toxic.tolist())) < 2:
        return Chain(CATEGORIES)
    words = [set(WORD.findall(text.lower())) for text in texts]
    kinds = [toxic * np.array([not text.isdisjoint(kind) for text in words]) for kind in (INSULTS, CONTEMPT)]
    return Chain.learn(texts, np.column_stack([*kinds, toxic]), CATEGORIES, most_terms)


def score_toxicity(docs: DataFrame, chain: Chain, column: str = "text") -> DataFrame:
    """``docs`` with the probability of each category, as ``<category>_score``,
    from whole texts.  A null text is scored as an empty one.  The names must
    be free in ``docs``.
    """
    names = [f"{category}_score" for category in chain.categories]

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in filled_texts(batches, column):
            yield with_columns(batch, **{name: pa.array(c, pa.float64()) for name, c in zip(names, chain.chances(texts).T)})

    return docs.mapInArrow(scored, T.StructType([*docs.schema.fields, *(T.StructField(n, T.DoubleType()) for n in names)]))
