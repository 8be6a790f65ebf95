"""Token counts of documents through a cache of counted contents.

A content's key is the digest of its text beside the digest of the tokenizer
file, so another tokenizer, or another version of one, never reads foreign
counts.  Only contents that the cache lacks are encoded, once each, and their
counts are appended to it.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.pretokens import CHUNK
from logweave.llm.runtime import filled_texts

CACHE_SCHEMA = "tokenizer string, digest binary, n_tokens bigint"
KEPT_CHUNKS = 500_000  # counted chunks remembered by a task before it starts afresh
ENCODED_AT_ONCE = 20_000  # chunks given to the library in one call


class TokenCounter:
    """Counts tokens with the ``tokenizers`` library, each distinct chunk once."""

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.newline = self._ids("\n")[0]
        self.known: dict[str, int] = {}

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of each text."""
        plain = [not any(s in text for s in self.special) for text in texts]
        chunks = [CHUNK.findall(text) if ok else [] for text, ok in zip(texts, plain)]
        if len(self.known) > KEPT_CHUNKS:
            self.known.clear()
        new = [chunk for chunk in set().union(*chunks) if chunk not in self.known]
        for start in range(0, len(new), ENCODED_AT_ONCE):
            self._learn(new[start : start + ENCODED_AT_ONCE])
        known = self.known.__getitem__
        # Special tokens take part in splitting, so such texts are encoded whole.
        return [sum(map(known, c)) if ok else len(self._ids(t)) for t, c, ok in zip(texts, chunks, plain)]

    def _learn(self, chunks: list[str]) -> None:
        """Encode new chunks in one call: a line each, as no pretoken crosses a
        single line end between words."""
        words = [chunk for chunk in chunks if not chunk.isspace()]
        ids = np.array(self._ids("\n".join(["", *words, ""])))
        ends = np.flatnonzero(ids == self.newline)
        self.known.update(zip(words, (np.diff(ends) - 1).tolist()))
        self.known.update((chunk, len(self._ids(chunk))) for chunk in chunks if chunk.isspace())


def read_cache(spark: SparkSession, path: str) -> DataFrame:
    """Stored counts; empty when nothing has been stored at ``path`` yet."""
    try:
        return spark.read.schema(CACHE_SCHEMA).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], CACHE_SCHEMA)


def count_tokens(docs: DataFrame, tokenizer_json: str, cache_path: str, id_column: str = "doc_id", column: str = "text") -> DataFrame:
    """One row per document: its id, ``n_bytes`` (UTF-8) and ``n_tokens``.

    New contents are counted and appended to the cache at ``cache_path``, a
    folder that every executor can reach.  A null text counts as an empty one
    (no tokens); repeated rows each get their count; other columns are ignored.
    Two runs that append the same contents at once do no harm: equal keys have
    equal counts and are read as one.
    """
    spark = docs.sparkSession
    tokenizer = hashlib.sha256(tokenizer_json.encode()).hexdigest()
    content = F.coalesce(F.col(column), F.lit(""))
    keyed = docs.select(F.col(id_column), content.alias("content"), F.unhex(F.sha2(content, 256)).alias("digest"))

    def stored() -> DataFrame:
        return read_cache(spark, cache_path).where(F.col("tokenizer") == tokenizer).select("digest", "n_tokens")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(tokenizer_json)
        for batch, texts in filled_texts(batches, "content"):
            n_tokens = pa.array(counter.count(texts), pa.int64())
            names = pa.array([tokenizer] * len(texts), pa.string())
            yield pa.RecordBatch.from_arrays([names, batch.column("digest"), n_tokens], ["tokenizer", "digest", "n_tokens"])

    # One text per digest leaves each task, so many copies cost one row a task.
    misses = keyed.select("digest", "content").dropDuplicates(["digest"]).join(stored(), "digest", "left_anti")
    misses.mapInArrow(counted, CACHE_SCHEMA).write.mode("append").parquet(cache_path)

    counts = stored().groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))
    sizes = keyed.select(id_column, "digest", F.octet_length("content").cast("bigint").alias("n_bytes"))
    return sizes.join(counts, "digest").select(id_column, "n_bytes", "n_tokens")
