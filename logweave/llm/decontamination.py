"""Benchmark passages in training documents, found with a positional index.

The index is a table of segments.  A segment holds a few megabytes of whole
documents as posting lists: for each term, the places where it stands.  To find
a phrase, the list of its rarest term is moved back by the term's offset, which
gives the places where the phrase may start; the lists of the other terms, from
the rarer to the more common, then strike out places that don't fit.  With some
slack for every term the same lists give near matches, where words were put in,
left out or swapped; those that need no slack among them are the exact ones.  Segments
are searched where they lie, so no posting is shuffled, however common its term.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logweave.llm.runtime import filled_texts, list_column

# Words are runs of digits, letters and characters beyond ASCII, in lower case.
WORD_BYTES = bytes(b | 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))

INDEX_COLUMNS = "segment string, sizes array<int>, terms array<binary>, lengths array<int>, places array<int>"
BORDER = 4  # free places behind each document, which no match can cross
MATCH_COLUMNS = ["spans", "items", "near_spans", "near_items"]
ROW_GROUP_BYTES = 16_000_000  # of the index, which a task holds in memory while it writes or reads them
ITEM_BYTES_AT_ONCE = 16_000_000  # benchmark text that is sent to the tasks in one search


def words(text: str) -> list[bytes]:
    return text.encode().translate(WORD_BYTES).split()


def build_index(docs: DataFrame, path: str, id_column: str = "doc_id", column: str = "text") -> None:
    """Write the index of all documents to ``path``, which must be new.

    Null and empty texts have no words but are kept as documents.  Repeated
    rows are documents of their own; other columns are ignored.
    """
    source = docs.select(F.col(id_column).alias("id"), F.col(column).alias("text"))

    def indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        for number, (batch, texts) in enumerate(filled_texts(batches, "text")):
            split = [words(text) for text in texts]
            sizes = np.array([*map(len, split)], np.int64)
            flat = np.empty(int(sizes.sum()), object)
            flat[:] = [word for text in split for word in text]
            codes, terms = pd.factorize(flat)
            places = np.arange(len(flat)) + BORDER * np.repeat(np.arange(len(sizes)), sizes)
            order = np.argsort(codes, kind="stable")
            row = {
                "ids": pa.ListArray.from_arrays(pa.array([0, len(sizes)], pa.int32()), batch.column("id")),
                "segment": pa.array([f"{task}-{number}"]),
                "sizes": list_column(sizes.astype(np.int32), np.array([len(sizes)]), pa.int32()),
                "terms": pa.array([terms.tolist()], pa.list_(pa.binary())),
                "lengths": list_column(np.bincount(codes, minlength=len(terms)).astype(np.int32), np.array([len(terms)]), pa.int32()),
                "places": list_column(places[order].astype(np.int32), np.array([len(flat)]), pa.int32()),
            }
            yield pa.RecordBatch.from_pydict(row)

    ids = T.StructField("ids", T.ArrayType(source.schema["id"].dataType))
    schema = T.StructType([ids, *T.StructType.fromDDL(INDEX_COLUMNS).fields])
    # By default the size of a row group is first looked at after a hundred rows.
    sizes = {"parquet.block.size": ROW_GROUP_BYTES, "parquet.page.size.row.check.min": 1, "parquet.page.size.row.check.max": 1}
    source.mapInArrow(indexed, schema).write.options(**sizes).parquet(path)


class PhraseSearch:
    """Windows of benchmark items, ready to be looked up in any segment."""

    def __init__(self, items: list[tuple[str | None, str]], window: int):
        phrases: dict[tuple[bytes, ...], set[str]] = {}
        for item, text in items:
            split = words(text)
            for start in range(max(len(split) - window, 0) + 1 if split else 0):
                names = phrases.setdefault(tuple(split[start : start + window]), set())
                if item is not None:
                    names.add(item)
        self.vocabulary = {term: i for i, term in enumerate(sorted({term for phrase in phrases for term in phrase}))}
        self.terms = pa.array(self.vocabulary, pa.binary())
        self.phrases = [[self.vocabulary[term] for term in phrase] for phrase in phrases]
        self.items = [sorted(names) for names in phrases.values()]
        # Short items are filled up with a term of theirs, which changes no minimum.
        self.table = np.array([p + p[:1] * (window - len(p)) for p in self.phrases], np.int64).reshape(-1, window)

    def starts(self, phrase: list[int], lists: dict[int, np.ndarray], slack: int) -> tuple[np.ndarray, np.ndarray]:
        """Places where a phrase may start so that each of its words stands at most
        ``slack`` places from its own, and at which of them the phrase is exact."""
        rarest_first = sorted(range(len(phrase)), key=lambda i: len(lists[phrase[i]]))
        found = lists[phrase[rarest_first[0]]] - rarest_first[0]
        if slack:
            found = np.unique(found[:, None] + np.arange(-slack, slack + 1))
        exact = np.ones(len(found), bool)
        for offset in rarest_first if slack else rarest_first[1:]:
            places, wanted = lists[phrase[offset]], found + offset
            after = np.searchsorted(places, wanted - slack)
            near = (after < len(places)) & (places[np.minimum(after, len(places) - 1)] <= wanted + slack)
            found, exact, wanted = found[near], exact[near], wanted[near]
            if not len(found):
                break
            if slack:
                exact &= places[np.minimum(np.searchsorted(places, wanted), len(places) - 1)] == wanted
        return found, exact

    def search(self, sizes: np.ndarray, terms: pa.Array, lengths: np.ndarray, places: np.ndarray, slack: int) -> list[tuple[np.ndarray, set[tuple[int, str]]]]:
        """Which places of a segment lie in a match, and pairs of document and item:
        for exact matches, then for all within the slack."""
        begins = np.cumsum(sizes + BORDER) - sizes - BORDER
        hits, pairs = np.zeros((2, int((sizes + BORDER).sum())), bool), (set(), set())
        ends, lists, counts = np.cumsum(lengths), {}, np.zeros(len(self.vocabulary), bool)
        known = pc.index_in(terms, self.terms)  # most terms of a segment are in no phrase
        for i, term in zip(np.flatnonzero(known.is_valid()).tolist(), known.drop_null().to_pylist()):
            lists[term], counts[term] = places[ends[i] - lengths[i] : ends[i]], True
        for at in np.flatnonzero(counts[self.table].all(1)) if len(self.table) else ():
            phrase = self.phrases[at]
            found, exact = self.starts(phrase, lists, slack)
            if len(found):
                documents = np.searchsorted(begins, found, side="right") - 1
                # With slack a phrase may seem to start or end outside of its document.
                inside = (found >= begins[documents]) & (found + len(phrase) <= begins[documents] + sizes[documents])
                for hit, named, those in zip(hits, pairs, (inside & exact, inside)):
                    for step in range(len(phrase)):
                        hit[found[those] + step] = True
                    named.update((document, item) for document in np.unique(documents[those]).tolist() for item in self.items[at])
        return [*zip(hits, pairs)]


def search_index(spark: SparkSession, path: str, items: list[tuple[str | None, str]], window: int, slack: int = 0) -> DataFrame:
    """``segment, place, id, n_words, spans, items, near_spans, near_items`` for every
    document of the index: its matched words as ``[first, behind the last]`` and the
    items, of exact matches and of all within the slack."""
    index, search = spark.read.parquet(path), PhraseSearch(items, window)

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                get = lambda name: batch.column(name)[row].values
                sizes, lengths, places = (get(name).to_numpy().astype(np.int64) for name in ("sizes", "lengths", "places"))
                begins = np.cumsum(sizes + BORDER) - sizes - BORDER
                matches = []
                for hit, pairs in search.search(sizes, get("terms"), lengths, places, slack):
                    edges = np.flatnonzero(np.diff(hit, prepend=False, append=False)).reshape(-1, 2)
                    owner = np.searchsorted(begins, edges[:, 0], side="right") - 1
                    spans, names = [[] for _ in sizes], [[] for _ in sizes]
                    for document, (first, behind) in zip(owner.tolist(), (edges - begins[owner][:, None]).tolist()):
                        spans[document].append([first, behind])
                    for document, item in sorted(pairs):
                        names[document].append(item)
                    matches += [pa.array(spans, pa.list_(pa.list_(pa.int32()))), pa.array(names, pa.list_(pa.string()))]
                segment = pa.array([batch.column("segment")[row].as_py()] * len(sizes), pa.string())
                yield pa.RecordBatch.from_arrays(
                    [segment, pa.array(range(len(sizes)), pa.int32()), get("ids"), pa.array(sizes, pa.int64()), *matches],
                    ["segment", "place", "id", "n_words", *MATCH_COLUMNS],
                )

    matched = ", ".join(f"{name} array<{'array<int>' if name.endswith('spans') else 'string'}>" for name in MATCH_COLUMNS)
    fields = T.StructType.fromDDL(f"segment string, place int, n_words bigint, {matched}").fields
    identifier = T.StructField("id", index.schema["ids"].dataType.elementType)
    return index.mapInArrow(searched, T.StructType([*fields[:2], identifier, *fields[2:]]))


def covered_words(spans: Column) -> Column:
    """Number of words in the union of spans that are in order of their starts."""
    start = F.struct(F.lit(0).alias("end"), F.lit(0).cast("bigint").alias("words"))
    add = lambda sofar, span: F.struct(
        F.greatest(sofar["end"], span[1]).alias("end"),
        (sofar["words"] + F.greatest(F.lit(0), span[1] - F.greatest(sofar["end"], span[0]))).alias("words"),
    )
    return F.aggregate(spans, start, add, lambda sofar: sofar["words"])


def find_benchmark(docs: DataFrame, benchmark: DataFrame, index_path: str, window: int = 10, slack: int = 0, id_column: str = "doc_id", item_column: str = "item_id", short_items: bool = True) -> DataFrame:
    """One row per document: its id, ``n_words``, ``n_hit`` (words inside exact
    matches), ``items`` (ids of the items found, as sorted texts) and ``spans``; then
    ``near_items`` and ``near_spans`` of all matches within ``slack``.

    An item is looked for by each run of ``window`` of its words, or whole when
    it is shorter, unless ``short_items`` is off.  In a near match every word of
    the phrase stands at most ``slack`` (up to 4) places from its own, so the spans may
    begin and end as many words too early or late.  Items without words match nothing;
    those without an id mark words but are not named.

    The benchmark is sent to the tasks in parts of a bounded size.  With several parts,
    the matches of each are written beside the index before the next part is read, and
    a document's matches are put together in the end.
    """
    if slack > BORDER:
        raise ValueError(f"slack is at most {BORDER}")
    spark = docs.sparkSession
    build_index(docs, index_path, id_column)
    items = benchmark.select(F.col(item_column).cast("string").alias("item"), "text").where(F.col("text").isNotNull())
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + total // ITEM_BYTES_AT_ONCE
    for part in range(parts):
        own = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part)
        sought = [tuple(row) for row in own.collect() if short_items or len(words(row.text)) >= window]
        found = search_index(spark, index_path, sought, window, slack)
        if parts > 1:
            found.write.parquet(f"{index_path}-matches/part={part}")
    if parts > 1:
        gathered = lambda name: F.array_sort(F.flatten(F.collect_list(name))).alias(name)
        found = spark.read.parquet(f"{index_path}-matches").groupBy("segment", "place").agg(
            F.first("id").alias("id"), F.first("n_words").alias("n_words"), *map(gathered, MATCH_COLUMNS)
        )
    named = lambda name: F.array_sort(F.array_distinct(name)).alias(name)
    return found.select(
        F.col("id").alias(id_column), "n_words", covered_words(F.col("spans")).alias("n_hit"), named("items"), "spans", named("near_items"), "near_spans",
    )
