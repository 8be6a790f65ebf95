"""The tree of common beginnings of conversations.

A node stands for a sequence of turns that some conversation begins with.  The
conversations are sorted by id and cut into shards of a bounded number of turns.
Within a shard, an index maps each turn at each position to a bitmap of the
conversations that have it there, and another maps each length to those that end
there.  The tree is walked depth first: the bitmap of a node, intersected with the
index at the next position, gives its children.

A node is known across shards by a digest of its turns, which chains from parent to
child.  So a conversation longer than a shard goes on in the next one, and nodes of
all shards are merged by sorting them on their digest.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweave.session import checkpoint_root

SHARD_TURNS = 50_000
SHARD_CONVERSATIONS = 4_096
ROWS_AT_ONCE = 10_000
ROOT = bytes(16)
NODE = "key binary, parent binary, depth bigint, chars bigint, conv_id bigint, n_convs bigint"
NODE_SCHEMA = pa.schema([("key", pa.binary()), ("parent", pa.binary()), *((name, pa.int64()) for name in ("depth", "chars", "conv_id", "n_convs"))])


def child_key(parent: bytes, turn: bytes) -> bytes:
    return hashlib.blake2b(parent + turn, digest_size=16).digest()


class Shard:
    """Some conversations in ascending order of their ids, as bitmaps by position."""

    def __init__(self, begun: tuple[int, bytes] | None = None):
        self.ids: list[int] = []
        self.turns: list[list[tuple[bytes, int]]] = []
        self.size = 0
        self.begun = begun  # turns so far and node of a conversation that the shard before began

    def start(self, conversation: int) -> None:
        self.ids.append(conversation)
        self.turns.append([])

    def add(self, turn: bytes, chars: int) -> None:
        self.turns[-1].append((turn, chars))
        self.size += 1

    def nodes(self, last_goes_on: bool) -> Iterator[tuple]:
        """``(key, parent, depth, chars, smallest id, members, ids that end here)`` of
        the shard's nodes; then ``self.open`` is where its last conversation stands."""
        has, ends, last = {}, {}, len(self.ids) - 1
        for number, turns in enumerate(self.turns):
            for position, (turn, _) in enumerate(turns):
                has[position, turn] = has.get((position, turn), 0) | 1 << number
            if number < last or not last_goes_on:
                ends[len(turns)] = ends.get(len(turns), 0) | 1 << number
        # A conversation that goes on from the shard before starts at its own node,
        # which that shard has counted.
        carried = 1 if self.begun else 0
        walk = [(ROOT, ROOT, 0, 0, 0, (1 << last + 1) - 1 & ~carried)]
        if self.begun:
            walk.append((self.begun[1], b"", self.begun[0], 0, 0, 1))
        while walk:
            key, parent, depth, position, chars, members = walk.pop()
            rest = members & ~ends.get(position, 0)
            if members and (position or not depth):
                ended = [self.ids[number] for number in set_bits(members ^ rest)]
                yield key, parent, depth, chars, self.ids[lowest_bit(members)], members.bit_count(), ended
            if last_goes_on and rest >> last & 1 and position == len(self.turns[last]):
                self.open = (depth, key)
                rest ^= 1 << last
            while rest:
                turn, length = self.turns[lowest_bit(rest)][position]
                child = rest & has[position, turn]
                rest ^= child
                walk.append((child_key(key, turn), key, depth + 1, position + 1, length, child))


def lowest_bit(bitmap: int) -> int:
    return (bitmap & -bitmap).bit_length() - 1


def set_bits(bitmap: int) -> Iterator[int]:
    while bitmap:
        yield lowest_bit(bitmap)
        bitmap &= bitmap - 1


def arrow_rows(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(columns, schema.types)], schema=schema)


def shard_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of the shards of sorted turns ``conv_id, turn, chars``; a row without a
    turn only names a conversation."""
    schema = NODE_SCHEMA.append(pa.field("ends", pa.binary()))

    def made(shard: Shard, last_goes_on: bool = False) -> Iterator[pa.RecordBatch]:
        for some in batched(shard.nodes(last_goes_on), ROWS_AT_ONCE):
            yield arrow_rows([(*node, np.array(ends, "<i8").tobytes()) for *node, ends in some], schema)

    shard = Shard()
    for batch in batches:
        for conversation, turn, chars in zip(*(column.to_pylist() for column in batch.columns)):
            full = shard.size >= SHARD_TURNS
            if not shard.ids or shard.ids[-1] != conversation:
                if full or len(shard.ids) >= SHARD_CONVERSATIONS:
                    yield from made(shard)
                    shard = Shard()
                shard.start(conversation)
            elif full:
                yield from made(shard, last_goes_on=True)
                shard = Shard(shard.open)
                shard.start(conversation)
            if turn is not None:
                shard.add(turn, chars)
    if shard.ids:
        yield from made(shard)


def merged_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per node from rows sorted by node and smallest id, with the digest of
    the ids that end there.  Ids are digested as they come, never held together."""
    schema = NODE_SCHEMA.append(pa.field("ends_sha256", pa.string()))
    node, done = None, []
    for batch in batches:
        for *same, first, members, ends in zip(*(column.to_pylist() for column in batch.columns)):
            if node is None or node[0] != same[0]:
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest, comma = [*same, first, 0], hashlib.sha256(), ""
            node[-1] += members
            if ends:
                digest.update((comma + ",".join(map(str, np.frombuffer(ends, "<i8").tolist()))).encode())
                comma = ","
        if len(done) >= ROWS_AT_ONCE:
            yield arrow_rows(done, schema)
            done = []
    if node:
        yield arrow_rows([*done, (*node, digest.hexdigest())], schema)


def prefix_nodes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The tree's nodes with their members, before anything is summed over subtrees:
    ``key, parent, depth, chars, conv_id, n_convs, ends_sha256``."""
    spark = turns.sparkSession
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    role, text = (F.coalesce(column, F.lit("")) for column in ("role", "text"))
    named = F.concat(F.length(role).cast("string"), F.lit(":"), role, text)
    rows = turns.select("conv_id", F.lit(1).alias("kind"), F.col("turn").alias("at"), F.unhex(F.md5(named)).alias("turn"), F.length(text).cast("bigint").alias("chars"))
    if conversations is not None:
        none = {"kind": F.lit(0), "at": F.lit(None), "turn": F.lit(None), "chars": F.lit(None)}
        rows = rows.unionByName(conversations.select("conv_id", *(value.cast(rows.schema[name].dataType).alias(name) for name, value in none.items())))
    dealt = rows.where(F.col("conv_id").isNotNull()).repartitionByRange(ranges, "conv_id")
    ordered = dealt.sortWithinPartitions("conv_id", "kind", F.asc_nulls_first("at"), "turn").select("conv_id", "turn", "chars")
    parts = ordered.mapInArrow(shard_nodes, f"{NODE}, ends binary")
    together = parts.repartition(ranges, "key").sortWithinPartitions("key", "conv_id")
    return together.mapInArrow(merged_nodes, f"{NODE}, ends_sha256 string")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of conversations, the empty one included.

    ``turns`` has ``conv_id, turn, role, text``; turns are ordered by ``turn``, null
    first, and those that tie by a digest of role and text.  A null role or text is
    empty.  ``conversations``, if given, has a ``conv_id`` for every conversation, so
    that those without turns count too.  Rows without a ``conv_id`` are ignored, as
    are other columns.  No rows give no nodes.

    A node is named by its smallest member ``conv_id`` and its ``depth``.  Columns:
    ``parent_conv_id`` names its parent at the depth before; ``n_convs`` members;
    ``n_children``; ``n_leaves`` below it or itself; ``saved_tokens``, the characters
    of turns in its subtree that need no second computation when beginnings are shared;
    ``ends_sha256``, the digest of the ids of conversations that end at the node,
    ascending and joined by commas.

    A conversation is read by one task as a stream, since its nodes chain.  Memory is
    bounded by a shard, whatever the length of a conversation or a list of ends.
    """
    checkpoint_root(turns.sparkSession)
    nodes = prefix_nodes(turns, conversations).checkpoint()
    children = nodes.where(F.col("depth") > 0).groupBy(F.col("parent").alias("key")).agg(F.count("*").alias("n_children"))
    parents = nodes.select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    above = F.when(F.col("depth") > 0, F.col("parent_conv_id")).alias("parent_conv_id")
    nodes = nodes.join(children, "key", "left").join(parents, "parent", "left").select(
        "conv_id", "depth", above, "n_convs", F.coalesce("n_children", F.lit(0)).cast("bigint").alias("n_children"),
        F.col("n_children").isNull().cast("bigint").alias("leaves"),
        ((F.col("n_convs") - 1) * F.col("chars")).alias("saved"), "ends_sha256",
    ).checkpoint()
    # The nodes of one conv_id follow each other down to a leaf, so a subtree is the
    # rest of that branch and the branches that leave it.
    branches = nodes.groupBy("conv_id").agg(
        F.min_by("parent_conv_id", "depth").alias("into"), (F.min("depth") - 1).alias("at"),
        F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"),
    ).checkpoint()
    joined, moving = [], branches.where(F.col("into").isNotNull())
    while not moving.isEmpty():
        # What branches hold is handed to those they leave, then on to the next.
        joined.append(moving.groupBy("into", "at").agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved")).checkpoint())
        held = joined[-1].groupBy(F.col("into").alias("conv_id")).agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))
        moving = held.join(branches.drop("leaves", "saved").where(F.col("into").isNotNull()), "conv_id")
    if joined:
        added = reduce(DataFrame.unionByName, joined).groupBy(F.col("into").alias("conv_id"), F.col("at").alias("depth")).agg(
            F.sum("leaves").alias("more_leaves"), F.sum("saved").alias("more_saved")
        )
        nodes = nodes.join(added, ["conv_id", "depth"], "left").withColumns({
            name: F.col(name) + F.coalesce(f"more_{name}", F.lit(0)) for name in ("leaves", "saved")
        })
    below = Window.partitionBy("conv_id").orderBy(F.desc("depth"))
    return nodes.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children",
        F.sum("leaves").over(below).alias("n_leaves"), F.sum("saved").over(below).alias("saved_tokens"), "ends_sha256",
    )
