"""Byte-pair encoding and decoding of documents.

A short word is held as one contiguous array of parts with a second array of
the merge ranks of adjacent parts.  The smallest rank is found by scanning, its
boundary deleted, and the two neighbouring ranks refreshed, until no adjacent
pair can be merged.  A long word, where scanning would take quadratic time,
keeps its candidate merges in a heap instead; the result is the same.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Iterable, Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from logweave.llm.pretokens import CHUNK, PRETOKEN
from logweave.llm.runtime import filled_texts, list_column, with_columns

NO_MERGE = 1 << 40
SHORT_WORD = 256  # bytes up to which scanning the rank array beats a heap
KEPT_CHUNKS = 500_000  # encoded chunks remembered by a task before it starts afresh


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a vocabulary file:
    printable Latin-1 bytes stand for themselves, the others follow from U+0100."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class BytePairCodec:
    """Encodes and decodes with the vocabulary of one tokenizer file (JSON text)."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        vocabulary, letters = spec["model"]["vocab"], byte_letters()
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.pieces = {i: bytes(letters[c] for c in token) for token, i in vocabulary.items() if token not in self.special}
        self.pieces |= {i: token.encode() for token, i in self.special.items()}
        self.byte_ids = [0] * 256
        for letter, byte in letters.items():
            self.byte_ids[byte] = vocabulary[letter]
        self.rank, self.merged = {}, []
        for rank, merge in enumerate(spec["model"]["merges"]):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            self.rank[vocabulary[left], vocabulary[right]] = rank
            self.merged.append(vocabulary[left + right])
        longest_first = sorted(self.special, key=len, reverse=True)
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, longest_first)) + ")") if self.special else None
        self.known: dict[str, tuple[int, ...]] = {}

    def encode(self, text: str) -> Iterable[int]:
        """Token ids of a text; strings of special tokens become those tokens."""
        if self.special_pattern and self.special_pattern.search(text):
            parts = self.special_pattern.split(text)
            return chain.from_iterable(
                (self.special[part],) if i % 2 else self._ordinary(part) for i, part in enumerate(parts)
            )
        return self._ordinary(text)

    def decode(self, ids: Iterable[int]) -> str:
        """The text of token ids; bytes that are no UTF-8 become U+FFFD."""
        return b"".join(map(self.pieces.__getitem__, ids)).decode("utf-8", "replace")

    def _ordinary(self, text: str) -> Iterator[int]:
        chunks, known = CHUNK.findall(text), self.known
        if len(known) > KEPT_CHUNKS:
            known.clear()
        for chunk in [chunk for chunk in set(chunks) if chunk not in known]:
            known[chunk] = tuple(chain.from_iterable(self.encode_word(w.encode()) for w in PRETOKEN.findall(chunk)))
        return chain.from_iterable([known[chunk] for chunk in chunks])

    def encode_word(self, word: bytes) -> list[int]:
        """Token ids of one pretoken."""
        parts = [self.byte_ids[b] for b in word]
        if len(parts) > SHORT_WORD:
            return self._encode_long_word(parts)
        rank, merged = self.rank.get, self.merged
        ranks = [rank(pair, NO_MERGE) for pair in zip(parts, parts[1:])]
        while ranks and (least := min(ranks)) != NO_MERGE:
            at = ranks.index(least)
            parts[at] = merged[least]
            del parts[at + 1], ranks[at]
            if at:
                ranks[at - 1] = rank((parts[at - 1], parts[at]), NO_MERGE)
            if at < len(ranks):
                ranks[at] = rank((parts[at], parts[at + 1]), NO_MERGE)
        return parts

    def _encode_long_word(self, parts: list[int]) -> list[int]:
        end = len(parts)
        after, before = [*range(1, end + 1)], [*range(-1, end - 1)]
        heap = [(r, i, a, b) for i, (a, b) in enumerate(zip(parts, parts[1:])) if (r := self.rank.get((a, b))) is not None]
        heapq.heapify(heap)
        while heap:
            rank, at, left, right = heapq.heappop(heap)
            follower = after[at]
            if parts[at] != left or follower >= end or parts[follower] != right:
                continue  # one of the two parts has been merged meanwhile
            parts[at], parts[follower] = self.merged[rank], -1
            after[at] = after[follower]
            if after[at] < end:
                before[after[at]] = at
            for i, j in ((before[at], at), (at, after[at])):
                if i >= 0 and j < end and (r := self.rank.get((parts[i], parts[j]))) is not None:
                    heapq.heappush(heap, (r, i, parts[i], parts[j]))
        return [part for part in parts if part >= 0]


def encode_texts(docs: DataFrame, tokenizer_json: str, column: str = "text", into: str = "token_ids") -> DataFrame:
    """``docs`` with the token ids of a text column as a further column.

    Null and empty texts get an empty array.  Rows, their other columns and
    repeats stay as they are; ``into`` must not be a column of ``docs`` yet.
    """

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = BytePairCodec(tokenizer_json)
        for batch, texts in filled_texts(batches, column):
            ids = [np.fromiter(codec.encode(text), np.int32) for text in texts]
            values = np.concatenate([np.empty(0, np.int32), *ids])
            yield with_columns(batch, **{into: list_column(values, np.array([*map(len, ids)], int), pa.int32())})

    schema = T.StructType([*docs.schema.fields, T.StructField(into, T.ArrayType(T.IntegerType()))])
    return docs.mapInArrow(encoded, schema)


def decode_ids(rows: DataFrame, tokenizer_json: str, column: str = "token_ids", into: str = "decoded") -> DataFrame:
    """``rows`` with the text of a column of token ids as a further column.

    A null array gives an empty text.
    """

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = BytePairCodec(tokenizer_json)
        for batch in batches:
            lists = batch.column(column)
            lengths, ids = pc.fill_null(pc.list_value_length(lists), 0), iter(lists.flatten().to_numpy().tolist())
            texts = [codec.decode(islice(ids, length)) for length in lengths.to_pylist()]
            yield with_columns(batch, **{into: pa.array(texts, pa.string())})

    return rows.mapInArrow(decoded, T.StructType([*rows.schema.fields, T.StructField(into, T.StringType())]))
