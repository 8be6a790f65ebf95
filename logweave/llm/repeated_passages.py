"""Removal of long passages that occur earlier in the corpus, byte by byte.

A position is repeated when the ``length`` bytes from it on also start earlier.
Positions are ranked in two rounds.  Those whose rank is unique after the first are
done; the others are ranked again by all ``length`` bytes.  Ranks are hashes, so each
task can name them alone; sorting them across the corpus shows which are unique.

Neighbouring positions mostly share their fate.  The first round therefore
ranks runs of positions: in every window of ``length`` bytes the prefix with the
smallest hash is its anchor, and windows in a row with the same anchor make up a
run.  Equal windows have equal anchors, so a run whose anchor is unique holds no
repeated position, and a run that equals an earlier one whole holds nothing
else.  Only runs that share their anchor with different runs are opened.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logweave.llm.hashing import SubstringHashes, mixed
from logweave.llm.runtime import filled_texts, list_column, with_columns
from logweave.session import scratch_dir

NO_ID = -(1 << 63)  # stands for a missing document id, before all others

# A stretch of positions in a document: the document's id and a checksum of its
# text, the first position and the number of positions.
PLACE = [("id", np.int64), ("text_sum", np.int32), ("start", np.int32), ("count", np.int32)]
KINDS = {np.int64: (pa.int64(), "bigint"), np.int32: (pa.int32(), "int")}
Columns = dict[str, np.ndarray]


class Batch:
    """The bytes of a batch of documents in a row."""

    def __init__(self, batch: pa.RecordBatch, texts: list[str]):
        raw = [text.encode() for text in texts]
        self.sizes = np.array([*map(len, raw)], np.int64)
        self.begins = np.cumsum(self.sizes) - self.sizes
        self.hashes = SubstringHashes(np.frombuffer(b"".join(raw), np.uint8))
        self.ids = batch.column("id").to_numpy()
        self.text_sums = batch.column("text_sum").to_numpy()

    def places(self, document: np.ndarray, start: np.ndarray, count: np.ndarray) -> Columns:
        values = (self.ids[document], self.text_sums[document], start - self.begins[document], count)
        return {name: value.astype(kind) for (name, kind), value in zip(PLACE, values)}

    def runs(self, length: int) -> Columns:
        """All runs of positions with a common anchor: the anchor's rank, the rank
        of the run's bytes, and its place."""
        prefix = length // 3
        n = len(self.hashes.sums) - 1
        fitting = np.maximum(self.sizes - length + 1, 0)
        document = np.repeat(np.arange(len(fitting)), fitting)
        windows = np.arange(len(document)) + (self.begins - np.cumsum(fitting) + fitting)[document]
        if not len(windows):
            empty = np.empty(0, np.int64)
            return {"anchor": empty, "rank": empty} | self.places(empty, empty, empty)
        at = np.arange(n - prefix + 1)
        bits = np.uint64(max(n, 2).bit_length())
        # The smallest hash in each window; of equal ones the first.
        least = (self.hashes.of(at, at + prefix) >> bits << bits) | at.astype(np.uint64)
        width, span = length - prefix + 1, 1
        while 2 * span <= width:
            least = np.minimum(least[:-span], least[span:])
            span *= 2
        if span < width:
            least = np.minimum(least[: len(least) - width + span], least[width - span :])
        anchors = (least[windows] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
        new = np.ones(len(windows), bool)
        new[1:] = (anchors[1:] != anchors[:-1]) | (document[1:] != document[:-1])
        first = np.flatnonzero(new)
        count = np.diff(first, append=len(windows))
        start, anchor = windows[first], anchors[first]
        rank = mixed(self.hashes.of(start, start + count - 1 + length) + (anchor - start).astype(np.uint64))
        ranks = {"anchor": self.hashes.of(anchor, anchor + prefix).view(np.int64), "rank": rank.view(np.int64)}
        return ranks | self.places(document[first], start, count)

    def positions(self, runs: list[list[list[int]]], length: int) -> Columns:
        """The positions of the given runs of each document, ranked by the pair of
        ranks that the two halves of their ``length`` bytes have."""
        counts = np.array([*map(len, runs)], np.int64)
        flat = np.array([run for own in runs for run in own], np.int64).reshape(-1, 2)
        document = np.repeat(np.repeat(np.arange(len(runs)), counts), flat[:, 1])
        within = np.arange(len(document)) - np.repeat(np.cumsum(flat[:, 1]) - flat[:, 1], flat[:, 1])
        start = self.begins[document] + np.repeat(flat[:, 0], flat[:, 1]) + within
        half = (length + 1) // 2
        near, far = self.hashes.of(start, start + half), self.hashes.of(start + length - half, start + length)
        rank = mixed(near * np.uint64(3) + far).view(np.int64)
        return {"anchor": rank, "rank": rank} | self.places(document, start, np.ones(len(start), np.int64))


def earliest_first(ranked: Columns) -> tuple[Columns, np.ndarray]:
    """Rows in order of anchor, rank and place, and which are the first of theirs.
    Of rows that name the same place one is left."""
    keys = ("start", "text_sum", "id", "rank", "anchor")
    order = np.lexsort([ranked[name] for name in keys])
    again = np.ones(max(len(order) - 1, 0), bool)
    for name in keys:
        again &= ranked[name][order[1:]] == ranked[name][order[:-1]]
    order = order[np.append(True, ~again)] if len(order) else order
    ranked = {name: values[order] for name, values in ranked.items()}
    first = np.ones(len(order), bool)
    first[1:] = (ranked["anchor"][1:] != ranked["anchor"][:-1]) | (ranked["rank"][1:] != ranked["rank"][:-1])
    return ranked, first


def rank_round(source: DataFrame, rank: Callable[[pa.RecordBatch, list[str]], Columns], buckets: int) -> DataFrame:
    """Sort the ranks that ``rank`` gives for the batches of ``source``.

    Returns places with ``repeated``: true where an equal rank stands earlier,
    false where the first of a rank shares its anchor with other ranks.  What is
    unique is left out.  Ranks travel as arrays, one row for each batch and
    bucket.  Only the first of each rank in a batch has to meet those of other
    batches, so a passage of very many documents doesn't gather in one bucket.
    """
    names = ["anchor", "rank", *(name for name, _ in PLACE), "repeated"]
    kinds = [np.int64, np.int64, *(kind for _, kind in PLACE), np.int32]

    def ranked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in filled_texts(batches, "text"):
            rows, first = earliest_first(rank(batch, texts))
            rows["repeated"] = np.where(first, 0, 1)
            bucket = ((mixed(rows["anchor"].view(np.uint64)) >> np.uint64(20)) % np.uint64(buckets)).astype(np.int64)
            bucket = np.where(first, bucket, np.arange(len(first)) % buckets)  # the others are settled and go anywhere
            order, lengths = np.argsort(bucket, kind="stable"), np.bincount(bucket, minlength=buckets)
            lists = [list_column(rows[name][order].astype(kind), lengths, KINDS[kind][0]) for name, kind in zip(names, kinds)]
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(buckets), pa.int32()), *lists], ["bucket", *names])

    def sorted_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = {name: [np.empty(0, kind)] for name, kind in zip(names, kinds)}
        for batch in batches:
            for name, part in parts.items():
                part.append(batch.column(name).flatten().to_numpy())
        rows, first = earliest_first({name: np.concatenate(part) for name, part in parts.items()})
        repeated = ~first | (rows["repeated"] == 1)
        anchor = np.flatnonzero(np.diff(rows["anchor"], prepend=rows["anchor"][:1] - 1)) if len(first) else np.empty(0, np.int64)
        kinds_of = np.add.reduceat(first.astype(np.int64), anchor) if len(anchor) else anchor
        shared = np.repeat(kinds_of > 1, np.diff(anchor, append=len(first)))
        told = repeated | shared
        columns = [pa.array(rows[name][told]) for name, _ in PLACE]
        yield pa.RecordBatch.from_arrays([*columns, pa.array(repeated[told])], [*(name for name, _ in PLACE), "repeated"])

    schema = ", ".join(f"{name} array<{KINDS[kind][1]}>" for name, kind in zip(names, kinds))
    rows = source.mapInArrow(ranked, f"bucket int, {schema}").repartitionById(buckets, "bucket")
    return rows.mapInArrow(sorted_out, ", ".join(f"{name} {KINDS[kind][1]}" for name, kind in PLACE) + ", repeated boolean")


def by_document(places: DataFrame) -> DataFrame:
    """The places of each document as a list ``runs`` of start and count."""
    return places.groupBy("id", "text_sum").agg(F.collect_list(F.array("start", "count")).alias("runs"))


def remove_repeated(docs: DataFrame, length: int = 100, id_column: str = "doc_id", column: str = "text") -> DataFrame:
    """``docs`` with ``kept``, the bytes of the text that remain, and ``removed``,
    the removed spans as ``[first byte, behind the last]``.

    A byte goes when it lies in ``length`` bytes that also start earlier, in a
    document with a smaller id or further up in its own.  All is judged on the
    input.  Null and empty texts keep nothing and lose nothing.  A missing id
    comes before all others; documents with the same id are ordered by a checksum
    of their texts, and rows that are equal in both count as one document.
    ``kept`` and ``removed`` must be free in ``docs``.
    """
    spark = docs.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    identity = (F.coalesce(F.col(id_column).cast("bigint"), F.lit(NO_ID)).alias("id"), F.hash(column).alias("text_sum"))
    texts = docs.select(*identity, F.col(column).alias("text"))
    folder = scratch_dir(spark, "repeated-passages")

    rank_round(texts, lambda batch, own: Batch(batch, own).runs(length), buckets).write.parquet(f"{folder}/runs")
    runs = spark.read.parquet(f"{folder}/runs")
    opened = texts.join(by_document(runs.where(~F.col("repeated"))).hint("shuffle_hash"), ["id", "text_sum"]).dropDuplicates(["id", "text_sum"])
    rank_opened = lambda batch, own: Batch(batch, own).positions(batch.column("runs").to_pylist(), length)
    rank_round(opened, rank_opened, buckets).where("repeated").write.parquet(f"{folder}/positions")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, own in filled_texts(batches, column):
            kept, removed = [], []
            for text, runs in zip(own, batch.column("repeated_runs").to_pylist()):
                data = np.frombuffer(text.encode(), np.uint8)
                steps = np.zeros(len(data) + 1, np.int64)
                for start, count in runs or ():
                    steps[start] += 1
                    steps[start + count - 1 + length] -= 1
                gone = np.cumsum(steps)[:-1] > 0
                kept.append(data[~gone].tobytes())
                removed.append(np.flatnonzero(np.diff(gone, prepend=False, append=False)).reshape(-1, 2).tolist())
            rest = batch.drop_columns(["repeated_runs"])
            yield with_columns(rest, kept=pa.array(kept, pa.binary()), removed=pa.array(removed, pa.list_(pa.list_(pa.int32()))))

    repeated = by_document(runs.where("repeated").unionAll(spark.read.parquet(f"{folder}/positions")))
    repeated = repeated.toDF("repeated_id", "repeated_sum", "repeated_runs").hint("shuffle_hash")
    same = (identity[0] == F.col("repeated_id")) & (identity[1] == F.col("repeated_sum"))
    marked = docs.join(repeated, same, "left").select(*(docs[name] for name in docs.columns), "repeated_runs")
    added = [T.StructField("kept", T.BinaryType()), T.StructField("removed", T.ArrayType(T.ArrayType(T.IntegerType())))]
    return marked.mapInArrow(cut, T.StructType([*docs.schema.fields, *added]))
