"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad.  Its own shape and that of the lines around it
speak for either, and transitions tie neighbouring lines together.  Forward
and backward passes give each line's probability of being good; weighted by
length they make up the document's quality.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from logweave.llm.runtime import filled_texts, with_columns
from logweave.llm.sampling import sample_texts

# Signs counted in a line, as shares of its bytes; the lower edges of the bins
# that shares fall into.
SIGNS = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digit": b"0123456789",
    "symbol": b"#*$%&<>{}[]=_\\/@~^+",
    "bar": b"|",
    "shout": b"!?",
    "stop": b".,;:",
    "blank": b" \t",
}
SHARE_EDGES = np.array([1e-9, 0.01, 0.03, 0.06, 0.1, 0.15, 0.2, 0.3, 0.5, 0.8])
LENGTH_EDGES = np.array([1, 5, 12, 25, 50, 100, 200, 400, 1000, 4000])
BINS = len(SHARE_EDGES) + 1
FEATURES = len(SIGNS) + 3  # and the length, repetition of the line, variety of its words


def line_features(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bin of each feature of each line, the lines' lengths in bytes, and
    the number of lines of each text."""
    raw = [text.encode() for text in texts]
    counts = np.array([text.count(b"\n") + 1 for text in raw], np.int64)
    joined = b"\n".join(raw) + b"\n"
    data = np.frombuffer(joined, np.uint8)
    ends = np.flatnonzero(data == 10)
    sizes = np.diff(ends, prepend=-1) - 1
    bins = np.zeros((len(ends), FEATURES), np.int64)
    for i, signs in enumerate(SIGNS.values()):
        member = np.zeros(256, np.int32)
        member[list(signs)] = 1
        seen = np.diff(np.cumsum(member[data])[ends], prepend=0)
        bins[:, i] = np.digitize(seen / np.maximum(sizes, 1), SHARE_EDGES)
    bins[:, -3] = np.digitize(sizes, LENGTH_EDGES)
    lines = joined.split(b"\n")[:-1]
    whole = pd.DataFrame({"text": np.repeat(np.arange(len(raw)), counts), "line": pd.factorize(np.array(lines, object))[0]})
    bins[:, -2] = whole.duplicated(keep=False).to_numpy() & (sizes > 0)
    words = [line.split() for line in lines]
    variety = np.array([len(set(w)) / len(w) if w else 1.0 for w in words])
    bins[:, -1] = np.digitize(1 - variety, SHARE_EDGES)
    return bins, sizes, counts


@dataclass
class LineField:
    """Weights for a line being good, by feature bin of the line before, the
    line itself and the line after; log weights of transitions; and the scale
    and shift from mean line quality to the probability of a good document."""

    weights: np.ndarray
    moves: np.ndarray
    scale: float = 0.0
    shift: float = 0.0

    @classmethod
    def blank(cls) -> LineField:
        return cls(np.zeros((3, FEATURES, BINS)), np.zeros((2, 2)))

    def evidence(self, bins: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """How much its features speak for each line being good."""
        columns, total = np.arange(FEATURES), np.zeros(len(bins))
        for weights, at, there in self._around(counts):
            total[there] += weights[columns, bins[at[there]]].sum(1)
        return total

    def _around(self, counts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        document, n = np.repeat(np.arange(len(counts)), counts), int(counts.sum())
        for weights, step in zip(self.weights, (-1, 0, 1)):
            at = np.clip(np.arange(n) + step, 0, n - 1)
            yield weights, at, (document[at] == document) & (at == np.arange(n) + step)

    def marginals(self, evidence: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each line's probabilities of being bad and good, and the expected
        number of each kind of transition.  All documents advance together."""
        chance = np.exp(np.stack([-evidence, evidence], 1).clip(-60, 60) / 2)
        by_size = np.argsort(-counts, kind="stable")
        starts, moves = (np.cumsum(counts) - counts)[by_size], np.exp(self.moves)
        steps = int(counts.max(initial=0))
        active = np.searchsorted(-counts[by_size], -np.arange(steps), side="left")
        forward, behind = np.empty_like(chance), np.ones_like(chance)
        for t in range(steps):
            at = starts[: active[t]] + t
            state = chance[at] * (forward[at - 1] @ moves if t else 1)
            forward[at] = state / state.sum(1, keepdims=True)
        expected = np.zeros((2, 2))
        for t in range(steps - 2, -1, -1):
            at = starts[: active[t + 1]] + t
            later = chance[at + 1] * behind[at + 1]
            state = later @ moves.T
            both = forward[at][:, :, None] * moves * later[:, None, :]
            expected += (both / both.sum((1, 2), keepdims=True)).sum(0)
            behind[at] = state / state.sum(1, keepdims=True)
        result = forward * behind
        return result / result.sum(1, keepdims=True), expected

    def fit(self, bins: np.ndarray, counts: np.ndarray, good: np.ndarray, rounds: int, penalty: float) -> None:
        """Raise the likelihood of the lines' labels, with steps that adapt to
        each weight's past gradients."""
        same = np.repeat(np.arange(len(counts)), counts)
        pairs = np.flatnonzero(same[1:] == same[:-1])
        seen = np.bincount(2 * good[pairs] + good[pairs + 1], minlength=4).reshape(2, 2)
        past_weights, past_moves = np.full_like(self.weights, 1e-8), np.full_like(self.moves, 1e-8)
        for _ in range(rounds):
            states, expected = self.marginals(self.evidence(bins, counts), counts)
            missed, slope = good - states[:, 1], -penalty * self.weights
            for i, (_, at, there) in enumerate(self._around(counts)):
                for feature in range(FEATURES):
                    slope[i, feature] += np.bincount(bins[at[there], feature], missed[there], BINS) / len(bins)
            slope_moves = (seen - expected) / len(bins) - penalty * self.moves
            past_weights += slope**2
            past_moves += slope_moves**2
            self.weights += 0.3 * slope / np.sqrt(past_weights)
            self.moves += 0.1 * slope_moves / np.sqrt(past_moves)

    def line_quality(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Probability of each line being good, and each text's mean of them by
        length; a text without any bytes has the value of its one empty line."""
        bins, sizes, counts = line_features(texts)
        good = self.marginals(self.evidence(bins, counts), counts)[0][:, 1]
        document = np.repeat(np.arange(len(texts)), counts)
        weight = sizes + 1e-6
        return good, np.bincount(document, good * weight, len(texts)) / np.bincount(document, weight, len(texts))

    def scores(self, mean: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.scale * mean + self.shift)))


def learn_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", per_label: int = 1500, longest: int = 50_000, id_column: str = "doc_id", column: str = "text") -> LineField:
    """A line field from ``per_label`` good (1) and bad (0) documents each.

    Only whole documents are labelled, so their lines start with the document's
    label; after a first fit, lines of bad documents that look good are taken
    as good, and the field is fitted again.  Without labelled documents of both
    kinds every score is one half.
    """
    rows = sample_texts(docs, labels, [label], per_label, id_column, column, longest)
    field, marks = LineField.blank(), np.array([row[label] for row in rows], float)
    rows = [row for row, mark in zip(rows, marks) if mark in (0, 1)]
    marks = marks[np.isin(marks, (0, 1))].astype(np.int64)
    if len(set(marks.tolist())) < 2:
        return field
    texts = [row[column] for row in rows]
    bins, _, counts = line_features(texts)
    whole = np.repeat(marks, counts)
    field.fit(bins, counts, whole, rounds=60, penalty=1e-4)
    looks = field.marginals(field.evidence(bins, counts), counts)[0][:, 1]
    field.fit(bins, counts, np.where(whole == 1, 1, looks > 0.7).astype(np.int64), rounds=60, penalty=1e-4)
    mean = field.line_quality(texts)[1]
    for _ in range(50):  # logistic fit of the two numbers that turn means into probabilities, by Newton's method
        chance = field.scores(mean)
        inputs, spread = np.stack([mean, np.ones(len(mean))], 1), chance * (1 - chance) + 1e-6
        slope = inputs.T @ (marks - chance) - 1e-2 * np.array([field.scale, field.shift])
        step = np.linalg.solve(inputs.T @ (inputs * spread[:, None]) + 1e-2 * np.eye(2), slope)
        field.scale, field.shift = field.scale + step[0], field.shift + step[1]
    return field


def score_quality(docs: DataFrame, field: LineField, column: str = "text") -> DataFrame:
    """``docs`` with ``score``, from 0 for bad to 1 for good, from whole texts.

    A null text is scored as an empty one.  ``score`` must be free in ``docs``.
    """

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in filled_texts(batches, column):
            means = field.line_quality(texts)[1] if texts else np.zeros(0)
            yield with_columns(batch, score=pa.array(field.scores(means), pa.float64()))

    return docs.mapInArrow(scored, T.StructType([*docs.schema.fields, T.StructField("score", T.DoubleType())]))
