"""The tree of common beginnings against one built of plain dictionaries."""

import hashlib
import random
from collections import defaultdict

import pytest

from logweave.llm import prefix_trie
from logweave.llm.prefix_trie import conversation_trie
from logweave.llm.runtime import prepare


def brute_force(conversations):
    members, children = defaultdict(list), defaultdict(set)
    for i, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(i)
            if depth:
                children[turns[: depth - 1]].add(turns[:depth])
    leaves, saved = defaultdict(int), defaultdict(int)
    for node in members:
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += node not in children
            saved[node[:depth]] += (len(members[node]) - 1) * len(node[-1][1]) if node else 0
    return {
        (min(ids), len(node)): (
            min(members[node[:-1]]) if node else None, len(ids), len(children.get(node, ())), leaves[node], saved[node],
            hashlib.sha256(",".join(str(i) for i in sorted(ids) if conversations[i] == node).encode()).hexdigest(),
        )
        for node, ids in members.items()
    }


def rows_of(frame):
    rows = frame.collect()
    found = {(r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens, r.ends_sha256) for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("turns_at_once, conversations_at_once", [(50_000, 4096), (7, 3)])
def test_equals_tree_of_dictionaries(spark, monkeypatch, turns_at_once, conversations_at_once):
    prepare(spark)
    monkeypatch.setattr(prefix_trie, "SHARD_TURNS", turns_at_once)
    monkeypatch.setattr(prefix_trie, "SHARD_CONVERSATIONS", conversations_at_once)
    draw = random.Random(3)
    # Made-up turns: few different ones, so that many conversations begin alike.
    conversations = {i - 5: tuple((draw.choice("ua"), draw.choice(["", "é", "abc"])) for _ in range(draw.randrange(6))) for i in range(120)}
    conversations[400] = conversations[401] = (("u", "x"),) * 60
    conversations[399] = (("u", "x"),) * 45 + (("a", "y"),)
    rows = [(i, None if at == 0 else at * 3, role or None, text or None, "x") for i, turns in conversations.items() for at, (role, text) in enumerate(turns)]
    draw.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string, depth string").repartition(4)
    ids = spark.createDataFrame([(i,) for i in conversations], "conv_id bigint")
    assert rows_of(conversation_trie(turns, ids)) == brute_force(conversations)
    assert rows_of(conversation_trie(turns)) == brute_force({i: turns for i, turns in conversations.items() if turns})


def test_empty_tables_and_rows_without_conversation(spark):
    prepare(spark)
    turns = spark.createDataFrame([(None, 1, "u", "x")], "conv_id bigint, turn bigint, role string, text string")
    assert conversation_trie(turns).count() == 0
    found = rows_of(conversation_trie(turns, spark.createDataFrame([(8,), (3,)], "conv_id bigint")))
    assert found == brute_force({3: (), 8: ()})
