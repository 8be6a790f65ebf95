"""Repetition inside documents, found with suffix arrays over their words.

Suffixes that start alike stand together in a suffix array.  An interval of it
whose neighbouring suffixes share at least ``least_words`` words is a repeated
passage; the longest shared prefix at each suffix gives the maximal repeats
that start there, and the union of all their spans is the repeated part of the
document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from logweave.llm.runtime import filled_texts, list_column, with_columns

BLANKS = b" \t\n\r\x0b\x0c"
SYMBOLS = b"#*$%&|<>"

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "longest_repeat")


def repeat_lengths(codes: np.ndarray, ends: np.ndarray, least: int) -> np.ndarray:
    """For each position, how many symbols from it on occur at a second place
    of the same document too; 0 where that is fewer than ``least``.

    ``codes`` holds the symbols of all documents in a row, ``ends`` where each
    document ends.  The suffixes are sorted by prefix doubling; those already
    told apart from all others are left out of later rounds.
    """
    n, size = len(codes), np.diff(ends, prepend=0)
    longest = np.zeros(n, np.int64)
    if n == 0:
        return longest
    document = np.repeat(np.arange(len(ends)), size)
    key = document * (int(codes.max()) + 1) + codes
    order = np.argsort(key, kind="stable")
    # A suffix's rank is the place of its group in the suffix array; behind a
    # document's last symbol the rank is -1, smaller than any other.
    rank, level, levels = np.empty(n, np.int64), 1, []
    starts = np.flatnonzero(np.diff(key[order], prepend=-1))
    rank[order] = np.repeat(starts, np.diff(starts, append=n))
    end = ends[document]
    open_ = order[np.repeat(np.diff(starts, append=n) > 1, np.diff(starts, append=n))]
    while len(open_):
        levels.append((level, rank.copy()))
        ahead = open_ + level
        following = np.where(ahead < end[open_], rank[np.minimum(ahead, n - 1)], -1)
        by = np.lexsort((following, rank[open_]))
        open_, following = open_[by], following[by]
        old = rank[open_]
        at = np.arange(len(open_))
        new_old = np.diff(old, prepend=-1) != 0
        new = new_old | (np.diff(following, prepend=-2) != 0)
        old_start = np.maximum.accumulate(np.where(new_old, at, 0))
        start = np.maximum.accumulate(np.where(new, at, 0))
        rank[open_] = old + start - old_start
        group = np.flatnonzero(new)
        sizes = np.diff(group, append=len(open_))
        open_ = open_[np.repeat(sizes > 1, sizes)]
        level *= 2
    suffixes = np.empty(n, np.int64)
    suffixes[rank] = np.arange(n)
    left, right = suffixes[:-1], suffixes[1:]
    near = np.flatnonzero(document[left] == document[right])
    left, right = left[near], right[near]
    shared = np.zeros(len(left), np.int64)
    for level, ranks in reversed(levels):  # equal ranks at a level: that many more symbols are shared
        a, b = left + shared, right + shared
        inside = (a < end[left]) & (b < end[right])
        same = inside & (ranks[np.minimum(a, n - 1)] == ranks[np.minimum(b, n - 1)])
        shared += np.where(same, level, 0)
    np.maximum.at(longest, left, shared)
    np.maximum.at(longest, right, shared)
    return np.where(longest >= least, longest, 0)


def covered(lengths: np.ndarray) -> np.ndarray:
    """Which positions lie in a span that starts at or before them."""
    at = np.arange(len(lengths))
    return np.maximum.accumulate(at + lengths) > at if len(lengths) else lengths > 0


def _duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip(BLANKS)]
    return len(lines) - len(set(lines))


def measure_repetition(docs: DataFrame, column: str = "text", least_words: int = 8) -> DataFrame:
    """``docs`` with repetition measures of a text column.

    Adds the longs ``n_words``, ``word_chars`` (characters in words),
    ``n_symbols``, ``n_dup_lines`` (lines equal to an earlier one),
    ``n_repeat_words`` (words inside passages of ``least_words`` or more that
    occur twice or more), ``longest_repeat`` (in words), and ``repeats``, the
    repeated spans as ``[first word, word after the last]``.  Null and empty
    texts have zeros and no spans.  The names must be free in ``docs``.
    """

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in filled_texts(batches, column):
            raw = [text.encode() for text in texts]
            words = [text.split() for text in raw]
            n_words = np.array([*map(len, words)], np.int64)
            ends = np.cumsum(n_words)
            flat = np.empty(int(n_words.sum()), object)
            flat[:] = [word for text in words for word in text]
            lengths = repeat_lengths(pd.factorize(flat)[0].astype(np.int64), ends, least_words)
            inside = covered(lengths)
            document = np.repeat(np.arange(len(raw)), n_words)
            first = np.ones(len(flat), bool)
            first[1:] = document[1:] != document[:-1]
            starts = np.flatnonzero(inside & (first | ~np.roll(inside, 1)))
            after = np.append(first[1:], True)
            stops = np.flatnonzero(inside & (after | ~np.roll(inside, -1))) + 1
            spans = np.bincount(document[starts], minlength=len(raw))
            base = (ends - n_words)[document[starts]]
            pairs = np.stack([starts - base, stops - base], 1).astype(np.int32).ravel()
            longest = np.zeros(len(raw), np.int64)
            np.maximum.at(longest, document, lengths)
            measures = (
                n_words,
                [len(t) - sum(map(b.count, (b" ", b"\t", b"\n", b"\r", b"\x0b", b"\x0c"))) for t, b in zip(texts, raw)],
                [len(b) - len(b.translate(None, SYMBOLS)) for b in raw],
                [*map(_duplicate_lines, raw)],
                np.bincount(document, inside, len(raw)).astype(np.int64),
                longest,
            )
            columns = {name: pa.array(values, pa.int64()) for name, values in zip(MEASURES, measures)}
            inner = list_column(pairs, np.full(len(starts), 2), pa.int32())
            offsets = pa.array(np.append(0, np.cumsum(spans)).astype(np.int32))
            yield with_columns(batch, **columns, repeats=pa.ListArray.from_arrays(offsets, inner))

    added = [T.StructField(name, T.LongType()) for name in MEASURES]
    added.append(T.StructField("repeats", T.ArrayType(T.ArrayType(T.IntegerType()))))
    return docs.mapInArrow(measured, T.StructType([*docs.schema.fields, *added]))
