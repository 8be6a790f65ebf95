"""Language identification by prediction by partial matching.

Each language has a tree of byte contexts up to four bytes deep.  A byte is
coded in its longest known context; where that context never saw the byte, the
code pays for an escape and tries the context that is one byte shorter.  The
language whose frozen statistics give a text the shortest code is predicted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logweave.llm.runtime import filled_texts, with_columns
from logweave.llm.sampling import sample_rows

UNKNOWN = "und"
DEPTH = 4  # bytes of the longest context
BREAK = np.zeros(DEPTH, np.uint8)

# Letters of ASCII in lower case, bytes of other characters as they are, and a
# blank for everything else: digits, marks and symbols tell nothing of a language.
SYMBOL = np.array([b | 32 if chr(b).isascii() and chr(b).isalpha() else b if b > 127 else 32 for b in range(256)], np.uint8)


def letters(text: str) -> np.ndarray:
    """The bytes of a text's letters, with single blanks between words."""
    symbols = SYMBOL[np.frombuffer(text.lower().encode(), np.uint8)]
    blank = symbols == 32
    return symbols[~(blank & np.append(True, blank[:-1]))] if len(symbols) else symbols


def grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Every byte with the four before it, packed into an integer, and the
    number of bytes of each text.  Nothing stands before a text's first byte."""
    parts = [letters(text) for text in texts]
    joined = np.concatenate([BREAK, *(x for part in parts for x in (part, BREAK))]).astype(np.int64)
    packed = joined[DEPTH:].copy()
    for back in range(1, DEPTH + 1):
        packed |= joined[DEPTH - back : -back] << (8 * back)
    return packed[joined[DEPTH:] > 0], np.array([*map(len, parts)], np.int64)


def found(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the wanted values in sorted keys, and whether they are there."""
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


@dataclass
class ContextTrees:
    """Frozen statistics of all languages.

    For each context length from the longest to none: the known contexts with
    each language's escape cost (0 where the language never met the context),
    and the known bytes after them with each language's code length in bits
    (infinite where the language never met the byte there).
    """

    languages: list[str]
    levels: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]

    @classmethod
    def learn(cls, texts: dict[str, list[str]]) -> ContextTrees:
        languages = sorted(texts)
        seen = [np.unique(grams(texts[name])[0], return_counts=True) for name in languages]
        levels = []
        for depth in range(DEPTH, -1, -1):
            mask = (1 << (8 * (depth + 1))) - 1
            tables = []
            for packed, counts in seen:
                symbols, at = np.unique(packed & mask, return_inverse=True)
                contexts, of = np.unique(symbols >> 8, return_inverse=True)
                total = np.bincount(at, counts, len(symbols))
                uses, kinds = np.bincount(of, total), np.bincount(of)
                tables.append((symbols, np.log2((uses + kinds)[of] / total), contexts, np.log2((uses + kinds) / kinds)))
            symbols = np.unique(np.concatenate([t[0] for t in tables]))
            contexts = np.unique(np.concatenate([t[2] for t in tables]))
            cost = np.full((len(symbols), len(languages)), np.inf, np.float32)
            escape = np.zeros((len(contexts), len(languages)), np.float32)
            for i, (known, bits, places, leave) in enumerate(tables):
                cost[np.searchsorted(symbols, known), i] = bits
                escape[np.searchsorted(contexts, places), i] = leave
            levels.append((symbols, cost, contexts, escape))
        return cls(languages, levels)

    def bits(self, packed: np.ndarray) -> np.ndarray:
        """Code length of each gram's last byte in every language."""
        total = np.zeros((len(packed), len(self.languages)), np.float32)
        open_ = np.ones(total.shape, bool)
        for depth, (symbols, cost, contexts, escape) in zip(range(DEPTH, -1, -1), self.levels):
            tail = packed & ((1 << (8 * (depth + 1))) - 1)
            at, known = found(symbols, tail)
            here = np.where(known[:, None], cost[at], np.inf)
            coded = open_ & np.isfinite(here)
            total[coded] += here[coded]
            open_ &= ~coded
            at, known = found(contexts, tail >> 8)
            total += np.where(open_ & known[:, None], escape[at], 0)
        return total + 8 * open_  # a byte that a language never met costs a whole byte

    def code_lengths(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Bits of each text in every language, and the bytes that they are for."""
        packed, sizes = grams(texts)
        distinct, at = np.unique(packed, return_inverse=True)
        bits, document = self.bits(distinct), np.repeat(np.arange(len(texts)), sizes)
        return np.stack([np.bincount(document, bits[at, i], len(texts)) for i in range(len(self.languages))], 1), sizes


def learn_languages(docs: DataFrame, column: str = "text", label: str = "lang", per_language: int = 300, longest: int = 50_000) -> ContextTrees:
    """Context trees from ``per_language`` labelled documents of each language.

    The sample is bounded: texts of more than ``longest`` characters are not
    learned from.  Rows without text or label are left out; without any other
    rows there are no languages and every text is predicted as ``und``.
    """
    usable = docs.where(F.col(label).isNotNull() & (F.length(column).between(1, longest)))
    texts: dict[str, list[str]] = {}
    for language, text in sample_rows(usable.select(label, column), [label], per_language):
        texts.setdefault(language, []).append(text)
    return ContextTrees.learn({name: rows for name, rows in texts.items() if len(grams(rows)[0])}) if texts else ContextTrees([], [])


def has_letter(column: str) -> Column:
    return F.coalesce(F.col(column).rlike(r"\p{L}"), F.lit(False))


def identify_languages(docs: DataFrame, trees: ContextTrees, column: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` and ``byte_bits`` from whole texts.

    The score is the probability of the predicted language when all were
    equally likely before.  ``byte_bits`` is the mean code length of a letter's byte
    in that language.  Texts that are null or hold no letter get ``und``, score 0 and
    no code length.  The three names must be free in ``docs``.
    """

    def identified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in filled_texts(batches, column):
            known = batch.column(len(batch.schema) - 1).to_numpy(zero_copy_only=False).astype(bool)
            known &= bool(trees.languages)
            names, chance, mean = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts)), np.zeros(len(texts))
            if known.any():
                bits, sizes = trees.code_lengths(texts)
                chance = 1 / np.exp2(np.maximum(bits.min(1, keepdims=True) - bits, -1000)).sum(1)
                names = np.where(known, np.array(trees.languages, object)[bits.argmin(1)], UNKNOWN)
                mean = bits.min(1) / np.maximum(sizes, 1)
            rest = pa.RecordBatch.from_arrays(batch.columns[:-1], batch.schema.names[:-1])
            yield with_columns(
                rest, lang_pred=pa.array(names, pa.string()), score=pa.array(np.where(known, chance, 0.0), pa.float64()),
                byte_bits=pa.array(mean, pa.float64(), mask=~known),
            )

    kinds = {"lang_pred": T.StringType(), "score": T.DoubleType(), "byte_bits": T.DoubleType()}
    marked = docs.select("*", has_letter(column).alias("letters of a text"))
    return marked.mapInArrow(identified, T.StructType([*docs.schema.fields, *(T.StructField(*kind) for kind in kinds.items())]))
