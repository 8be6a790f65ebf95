"""Near duplicates: documents whose sets of word shingles are similar enough.

Similar sets are brought together with PartEnum signatures.  Sets of similar
size differ in a bounded number of shingles.  The shingle domain is cut into so
many partitions that two similar sets differ by at most one shingle in one of
them.  Each partition is cut into three again, and each pair of those three
makes a signature; the one shingle can spoil only two of the pairs, so similar
sets always share a signature.

Sets that share signatures, directly or through others, form a group.  Within a
group the sets that share one are compared exactly, unless links found before
connect them.  Only links that join components leave a task.

Passages that many documents quote tie sets into large groups that have little in
common, the more so the larger the corpus.  So large groups are looked at more closely
first: a set with too many shingles that no other set has is similar to none, and goes.
What is left is grouped again.  A group that is still large is cut into blocks, and each
pair of blocks is a unit of work.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from fractions import Fraction
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.llm.graph import components, link_forest
from logweave.llm.hashing import SubstringHashes, mixed
from logweave.llm.runtime import filled_texts, list_column
from logweave.session import scratch_dir

BLOCK_SHINGLES = 2_000_000  # shingles of the sets that a task compares with each other
SPACE = 32
LONG_WORD = 64

Sets = tuple[np.ndarray, np.ndarray, np.ndarray]  # names, shingles in a row, and sizes


def short_name(word: bytes) -> bytes:
    """The word, or its digest if it is long: sums modulo 2^64 can't tell some very
    long regular words apart."""
    return word if len(word) <= LONG_WORD else blake2b(word, digest_size=16).hexdigest().encode()


def shingle_sets(texts: list[str], width: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of all texts in a row, sorted within each text, and
    the size of each text's set."""
    words = [[*map(short_name, text.encode().lower().split())] for text in texts]  # bytes: only A-Z and ASCII blanks count
    counts = np.array([*map(len, words)], np.int64)
    flat = [word for text in words for word in text]
    ends = np.cumsum([len(word) + 1 for word in flat], dtype=np.int64)
    starts = ends - np.array([len(word) + 1 for word in flat], np.int64)
    hashes = SubstringHashes(np.frombuffer(b" ".join([*flat, b""]), np.uint8))
    owner = np.repeat(np.arange(len(texts)), counts)
    behind = np.cumsum(counts)[owner]
    at = np.arange(len(flat))
    first = (at + width <= behind) | (at == behind - counts[owner])  # a short text is one shingle
    last = np.minimum(at + width, behind) - 1
    values, owner = hashes.of(starts[first], ends[last[first]]), owner[first]
    order = np.lexsort((values, owner))
    values, owner = values[order], owner[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
    return values[new], np.bincount(owner[new], minlength=len(texts))


def set_digests(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A number for each set that equal sets share."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(values ^ np.uint64(SPACE)), dtype=np.uint64)])
    ends = np.cumsum(sizes)
    return mixed(sums[ends] - sums[ends - sizes] + sizes.astype(np.uint64)).view(np.int64)


def distinct_sets(texts: list[str], width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Digests, shingles and sizes of the texts' sets, one of each and none empty."""
    values, sizes = shingle_sets(texts, width)
    nodes = set_digests(values, sizes)
    chosen = np.zeros(len(nodes), bool)
    chosen[np.unique(nodes, return_index=True)[1]] = True
    chosen &= sizes > 0
    return nodes[chosen], values[np.repeat(chosen, sizes)], sizes[chosen]


def signatures(values: np.ndarray, sizes: np.ndarray, similarity: Fraction) -> tuple[np.ndarray, np.ndarray]:
    """All signatures of all sets, and the number of the set that each is of.

    Bands of sizes grow by the factor 1 / similarity, so sets that can be
    similar lie in the same band or in neighbouring ones.  A set signs for its
    own band, shared with the next larger one, and for the next smaller one.

    A signature of few shingles joins sets that have little in common.  There are
    some partitions to spare, so similar sets agree in that many more of them.
    Each set therefore leaves out the signatures with fewer shingles than a limit
    of its own, the largest that no more than the spare number of its partitions
    fall below.  Of two similar sets, take the one with the higher limit: it keeps
    all signatures of some partition in which they agree, and what they share
    there has as many shingles in the other set, whose limit is lower.
    """
    found, owners = [], []
    filled = np.flatnonzero(sizes)
    growth = math.log(1 / similarity)
    band = np.floor(np.log(np.maximum(sizes, 1)) / growth + 1e-9).astype(np.int64)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    for step in (0, -1):
        joint = band + step
        # Sets of sizes r <= s with the wanted similarity differ in at most
        # (1 - similarity) / similarity * r shingles; r stays below the band's end.
        most = np.floor(np.exp((joint + 1) * growth) * (1 + 1e-6) * float((1 - similarity) / similarity)).astype(np.int64)
        parts = most // 2 + 1
        spare = np.where(parts >= 8, 2 + parts // 16, 0)
        parts += spare
        first = np.cumsum(np.where(sizes > 0, parts, 0)) - np.where(sizes > 0, parts, 0)
        spread = mixed(values + np.uint64(SPACE))
        part = ((spread >> np.uint64(32)) % parts[owner].astype(np.uint64)).astype(np.int64)
        cell = (first[owner] + part) * 3 + (spread % np.uint64(3)).astype(np.int64)
        total = int(parts[filled].sum())
        cells = np.zeros(total * 3, np.uint64)
        np.add.at(cells, cell, mixed(values))
        cells, filling = cells.reshape(total, 3), np.bincount(cell, minlength=total * 3).reshape(total, 3)
        of = np.repeat(filled, parts[filled])
        number = (np.arange(total) - first[of]).astype(np.uint64)
        place = mixed(joint[of].astype(np.uint64) << np.uint64(40) ^ number << np.uint64(2))
        held = filling.sum(1, keepdims=True) - filling  # shingles of the signature that leaves a cell out
        fewest = held.min(1)
        limit = np.zeros(len(sizes), np.int64)
        limit[filled] = fewest[np.lexsort((fewest, of))][first[filled] + spare[filled]]
        for left_out in range(3):
            a, b = (cells[:, i] for i in range(3) if i != left_out)
            signed = held[:, left_out] >= limit[of]
            found.append(mixed(mixed(a + place) + b + np.uint64(left_out))[signed])
            owners.append(of[signed])
    return np.concatenate(found), np.concatenate(owners)


def read_sets(docs: DataFrame, column: str, width: int, id_column: str) -> DataFrame:
    """``id, node, size`` of each document; ``node`` names its set, null if empty."""

    def sized(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in filled_texts(batches, column):
            values, sizes = shingle_sets(texts, width)
            node = pa.array(set_digests(values, sizes), mask=sizes == 0)
            yield pa.RecordBatch.from_arrays([batch.column(id_column), node, pa.array(sizes)], ["id", "node", "size"])

    return docs.select(id_column, column).mapInArrow(sized, "id bigint, node bigint, size bigint")


def listed_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[Sets]:
    """Nodes, shingles and sizes of sets that are rows ``node, shingles``."""
    for batch in batches:
        shingles = batch.column("shingles")
        yield batch.column("node").to_numpy(), shingles.flatten().to_numpy().view(np.uint64), shingles.value_lengths().to_numpy().astype(np.int64)


def candidate_links(docs: DataFrame, column: str, width: int, similarity: Fraction, buckets: int) -> DataFrame:
    """Links ``a, b`` that connect all sets of the documents sharing a signature."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[Sets]:
        for _, texts in filled_texts(batches, column):
            yield distinct_sets(texts, width)

    return signature_links(docs.select(column), read, similarity, buckets)


def signature_links(rows: DataFrame, read: Callable[[Iterator[pa.RecordBatch]], Iterator[Sets]], similarity: Fraction, buckets: int) -> DataFrame:
    """Links ``a, b`` that connect all sets sharing a signature.  ``read`` gives the
    distinct sets of each batch of ``rows``.

    Signatures travel as arrays, one row for each task's batch and bucket.  Of
    sets that share a signature within a batch only the first carries it on; the
    others are linked to it at once.  So the most frequent signature makes no
    more rows than there are batches.
    """

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, (nodes, values, sizes) in enumerate(read(batches)):
            marks, owner = signatures(values, sizes, similarity)
            marks, first, at = np.unique(marks, return_index=True, return_inverse=True)
            leader, own = nodes[owner[first]], nodes[owner]
            tied = np.flatnonzero(own != leader[at])
            links = link_forest(own[tied], leader[at][tied])
            bucket = (marks >> np.uint64(40)) % np.uint64(buckets)
            order = np.argsort(bucket, kind="stable")
            lengths = np.bincount(bucket.astype(np.int64), minlength=buckets)
            home = (TaskContext.get().partitionId() + number) % buckets
            spots = np.where(np.arange(buckets) == home, len(links[0]), 0)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.arange(buckets), pa.int32()),
                    list_column(marks[order].view(np.int64), lengths, pa.int64()), list_column(leader[order], lengths, pa.int64()),
                    list_column(links[0], spots, pa.int64()), list_column(links[1], spots, pa.int64()),
                ],
                ["bucket", "marks", "nodes", "a", "b"],
            )

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [[], [], [], []]
        for batch in batches:
            for part, name in zip(parts, ("marks", "nodes", "a", "b")):
                part.append(batch.column(name).flatten().to_numpy())
        marks, nodes, a, b = (np.concatenate([np.empty(0, np.int64), *part]) for part in parts)
        order = np.argsort(marks, kind="stable")
        same = np.flatnonzero(marks[order][1:] == marks[order][:-1])
        a, b = link_forest(np.concatenate([a, nodes[order][same]]), np.concatenate([b, nodes[order][same + 1]]))
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    schema = "bucket int, marks array<bigint>, nodes array<bigint>, a array<bigint>, b array<bigint>"
    return rows.mapInArrow(signed, schema).repartitionById(buckets, "bucket").mapInArrow(linked, "a bigint, b bigint")


def own_shingles(sets: DataFrame, buckets: int) -> DataFrame:
    """``node, own``: how many shingles of a set (``node, shingles``) no other has.
    Sets without any are left out.

    Of a shingle that several sets of a batch have, two of them carry it on: enough to
    show that it is nobody's own.
    """

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for nodes, values, sizes in listed_sets(batches):
            owner = np.repeat(np.arange(len(sizes)), sizes)
            order = np.argsort(values, kind="stable")
            again = np.zeros(len(order), bool)
            again[2:] = values[order][2:] == values[order][:-2]
            kept = np.sort(order[~again])  # in order of sets, so that their names compress well
            bucket = (mixed(values[kept]) >> np.uint64(40)) % np.uint64(buckets)
            kept = kept[np.argsort(bucket, kind="stable")]
            lengths = np.bincount(bucket.astype(np.int64), minlength=buckets)
            lists = (list_column(column, lengths, pa.int64()) for column in (values[kept].view(np.int64), nodes[owner[kept]]))
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(buckets), pa.int32()), *lists], ["bucket", "shingles", "nodes"])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [[np.empty(0, np.int64)], [np.empty(0, np.int64)]]
        for batch in batches:
            for part, name in zip(parts, ("shingles", "nodes")):
                part.append(batch.column(name).flatten().to_numpy())
        shingles, nodes = map(np.concatenate, parts)
        order = np.argsort(shingles)
        new = np.diff(shingles[order], prepend=0, append=0) != 0 if len(order) else np.zeros(1, bool)
        new[[0, -1]] = True
        found, own = np.unique(nodes[order[new[:-1] & new[1:]]] if len(order) else nodes, return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(own)], ["node", "own"])

    rows = sets.select("node", "shingles").mapInArrow(dealt, "bucket int, shingles array<bigint>, nodes array<bigint>")
    counts = rows.repartitionById(buckets, "bucket").mapInArrow(counted, "node bigint, own bigint")
    return counts.groupBy("node").agg(F.sum("own").alias("own"))


def group_weights(sets: DataFrame) -> DataFrame:
    """``component, weight``: the shingles of all sets of each group."""
    return sets.groupBy("component").agg(F.sum(F.size("shingles")).alias("weight"))


def split_large_groups(sets: DataFrame, similarity: Fraction, path: str) -> DataFrame:
    """The distinct ``sets`` (``node, component, shingles``) with those of large groups
    in smaller ones, as far as they may be similar to any other.  The others of large
    groups are left out.  Steps are written to ``path``."""
    spark = sets.sparkSession
    large = group_weights(sets).where(F.col("weight") > BLOCK_SHINGLES // 2).select("component").checkpoint()
    if large.isEmpty():
        return sets
    large = F.broadcast(large)  # there are fewer than one for each million shingles
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    crowded = sets.join(large, "component", "left_semi").select("node", "shingles")
    # Similar sets have at least this share of each in common.
    shared = F.size("shingles") - F.coalesce("own", F.lit(0))
    able = shared * similarity.denominator >= F.size("shingles") * similarity.numerator
    crowded.join(own_shingles(crowded, buckets), "node", "left").where(able).select("node", "shingles").write.parquet(f"{path}/able")
    left = spark.read.parquet(f"{path}/able")
    signature_links(left, listed_sets, similarity, buckets).write.parquet(f"{path}/candidates")
    again = left.join(components(spark.read.parquet(f"{path}/candidates")), "node")
    return sets.join(large, "component", "left_anti").unionByName(again)


def spots_of(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The places of several stretches of an array, one stretch behind the other."""
    return np.arange(lengths.sum()) + np.repeat(starts - np.cumsum(lengths) + lengths, lengths)


def roots(parents: np.ndarray, sets: np.ndarray) -> np.ndarray:
    """The set that stands for the component of each of ``sets``."""
    found = parents[sets]
    while (parents[found] != found).any():
        found = parents[found]
    parents[sets] = found
    return found


def similar_sets(nodes: np.ndarray, values: np.ndarray, sizes: np.ndarray, similarity: Fraction) -> tuple[np.ndarray, np.ndarray]:
    """Links between sets that are similar enough, as a forest that connects all
    that such links connect.

    A set is compared with those that it shares a signature with and that nothing
    connects it to yet.  A signature is done with as soon as all its sets are
    connected, so many near copies cost little more than one comparison each.
    """
    shingles, number = np.unique(values, return_inverse=True)
    first = np.cumsum(sizes) - sizes
    marks, owner = signatures(values, sizes, similarity)
    _, mark = np.unique(marks, return_inverse=True)
    holders = owner[np.argsort(mark, kind="stable")]
    held = np.bincount(mark)
    holder_at = np.cumsum(held) - held
    signed = mark[np.argsort(owner, kind="stable")]
    signed_to = np.cumsum(np.bincount(owner, minlength=len(sizes)))
    unsettled, parents = held > 1, np.arange(len(sizes))
    own, partner = np.zeros(len(shingles), bool), np.zeros(len(sizes), bool)
    for i, (start, stop) in enumerate(zip(np.append(0, signed_to), signed_to)):
        shared = signed[start:stop]
        shared = shared[unsettled[shared]]
        if not len(shared):
            continue
        sets = holders[spots_of(holder_at[shared], held[shared])]
        partner[sets] = True
        partners = np.flatnonzero(partner)
        apart = partners[roots(parents, partners) != roots(parents, np.array([i]))]
        others = apart[apart > i]
        if len(others):
            mine, lengths = number[first[i] : first[i] + sizes[i]], sizes[others]
            own[mine] = True
            common = np.add.reduceat(own[number[spots_of(first[others], lengths)]], np.cumsum(lengths) - lengths, dtype=np.int64)
            own[mine] = False
            near = others[similarity.denominator * common >= similarity.numerator * (sizes[i] + lengths - common)]
            parents[roots(parents, near)] = parents[i]
            apart = apart[roots(parents, apart) != parents[i]]
        partner[partners] = False
        partner[apart] = True
        unsettled[shared] = np.logical_or.reduceat(partner[sets], np.cumsum(held[shared]) - held[shared])
        partner[apart] = False
    root = roots(parents, np.arange(len(sizes)))
    moved = np.flatnonzero(root != np.arange(len(sizes)))
    return nodes[moved], nodes[root[moved]]


def exact_links(docs: DataFrame, groups: DataFrame, column: str, width: int, similarity: Fraction, path: str) -> DataFrame:
    """Links ``a, b`` between similar sets, of those in ``groups`` (``node,
    component``), enough to connect all that are connected.  The sets in groups
    are written to ``path``."""

    def named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in filled_texts(batches, column):
            values, sizes = shingle_sets(texts, width)
            nodes = set_digests(values, sizes)
            firsts = pa.array(np.sort(np.unique(nodes, return_index=True)[1]))
            yield pa.RecordBatch.from_arrays([pa.array(nodes).take(firsts), batch.column(column).take(firsts)], ["node", "text"])

    def spelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in filled_texts(batches, "text"):
            values, sizes = shingle_sets(texts, width)
            shingles = list_column(values.view(np.int64), sizes, pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("node"), batch.column("component"), shingles], ["node", "component", "shingles"])

    def compared(table: pa.Table) -> pa.Table:
        lists = table.column("shingles").combine_chunks()
        sizes = np.diff(lists.offsets.to_numpy()).astype(np.int64)
        a, b = similar_sets(table.column("node").to_numpy(), lists.flatten().to_numpy().view(np.uint64), sizes, similarity)
        return pa.table({"a": a, "b": b})

    # Texts are smaller than their sets, so these are made of texts in groups only.
    texts = docs.select(column).mapInArrow(named, "node bigint, text string")
    grouped = texts.join(groups.hint("shuffle_hash"), "node").dropDuplicates(["node"])
    grouped.mapInArrow(spelled, "node bigint, component bigint, shingles array<bigint>").write.parquet(path)
    sets = docs.sparkSession.read.parquet(path)
    sets = split_large_groups(sets, similarity, f"{path}-split")
    # Blocks of a group follow from its shingles; small groups share a block.
    weights = group_weights(sets)
    total = weights.agg(F.sum("weight")).first()[0] or 0
    blocks = F.ceil(F.col("weight") / (BLOCK_SHINGLES // 2)).cast("int")
    shared = F.pmod(F.xxhash64("component"), F.lit(1 + 2 * total // BLOCK_SHINGLES))
    placed = sets.join(weights.withColumn("blocks", blocks), "component").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    others = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    placed = placed.select("node", "shingles", "component", "blocks", "block", others)
    group = F.when(F.col("blocks") == 1, shared).otherwise(F.col("component"))
    return (
        placed.select("node", "shingles", group.alias("unit"), (F.col("blocks") > 1).alias("large"), F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second"))
        .groupBy("large", "unit", "first", "second")
        .applyInArrow(compared, "a bigint, b bigint")
    )


def near_duplicate_groups(docs: DataFrame, width: int = 5, similarity: Fraction = Fraction(4, 5), id_column: str = "doc_id", column: str = "text") -> DataFrame:
    """One row per document: its id, ``n_shingles`` and ``component_id``.

    Two documents are linked when the Jaccard similarity of their sets of
    ``width``-word shingles (words in lower case, cut at blanks) is at least
    ``similarity``; the component is the smallest id that links lead to.  A text
    with fewer words is one shingle; texts that are null or have no words are
    linked with nothing.  Repeated rows are each returned; rows without an id
    pass their links on but never name a component.
    """
    spark = docs.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Written tables end a step, and with it the shuffle files that it needed.
    folder = scratch_dir(spark, "near-duplicates")
    candidate_links(docs, column, width, similarity, buckets).write.parquet(f"{folder}/candidates")
    groups = components(spark.read.parquet(f"{folder}/candidates"))
    found = components(exact_links(docs, groups, column, width, similarity, f"{folder}/sets"))
    members = read_sets(docs, column, width, id_column).join(found, "node", "left")
    members = members.withColumn("component", F.coalesce("component", "node")).checkpoint()
    least = members.where(F.col("component").isNotNull()).groupBy("component").agg(F.min("id").alias("least"), F.count("*").alias("rows"))
    least = least.where(F.col("rows") > 1)
    return members.join(least, "component", "left").select(F.col("id").alias(id_column), F.col("size").alias("n_shingles"), F.coalesce("least", "id").alias("component_id"))
