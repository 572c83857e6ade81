"""The prefix trie against plain dictionaries.  All chat turns are made up for the tests."""

import hashlib
import random
from collections import defaultdict

import pytest

from velomart.llm.conversation_trie import COLUMNS, numbered_turns, prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def plain_trie(conversations):
    """Nodes from every prefix of every conversation, held in dictionaries."""
    members, ends, children = defaultdict(set), defaultdict(list), defaultdict(set)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].add(conv_id)
            if depth:
                children[turns[: depth - 1]].add(turns[:depth])
        ends[turns].append(conv_id)
    leaves, saved, rows = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        below = children[node]
        leaves[node] = sum(leaves[child] for child in below) or 1
        saved[node] = sum(saved[child] for child in below) + (len(members[node]) - 1) * (len(node[-1][1]) if node else 0)
        digest = hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest()
        parent = min(members[node[:-1]]) if node else None
        rows.append((min(members[node]), len(node), parent, len(members[node]), len(below), leaves[node], saved[node], digest))
    return sorted(rows, key=lambda row: row[:2])


@pytest.mark.parametrize("container", [1, 4, 1000])
def test_every_node_equals_a_plain_trie(spark, container):
    dice = random.Random(3)
    conversations = {i: tuple((dice.choice("ua"), dice.choice(["", "hé", "ho ho"])) for _ in range(dice.randrange(6))) for i in range(120)}
    rows = [(i, turn, role, text, "x") for i, turns in conversations.items() for turn, (role, text) in enumerate(turns)]
    turns = numbered_turns(spark.createDataFrame(rows, SCHEMA))
    named = spark.createDataFrame([(i, None, None, None) for i in conversations], "conv_id long, position int, role string, text string")
    found = prefix_trie(turns.union(named), container)
    assert found.columns == COLUMNS
    assert sorted((tuple(row) for row in found.collect()), key=lambda row: row[:2]) == plain_trie(conversations)


def test_odd_turns(spark):
    rows = [(1, None, None, None, ""), (1, 5, "u", "b", ""), (1, 5, "u", "a", ""), (2, 1, "", "", ""), (2, 7, "u", "a", ""), (None, 1, "u", "z", "")]
    found = prefix_trie(numbered_turns(spark.createDataFrame(rows, SCHEMA)))
    expected = plain_trie({1: (("", ""), ("u", "a"), ("u", "b")), 2: (("", ""), ("u", "a"))})
    assert sorted((tuple(row) for row in found.collect()), key=lambda row: row[:2]) == expected
    assert prefix_trie(numbered_turns(spark.createDataFrame([], SCHEMA))).count() == 0


def test_a_very_long_conversation_beside_its_copy(spark):
    rows = [(i, turn, "u", str(turn), "") for i in (1, 2) for turn in range(3000)]
    found = prefix_trie(numbered_turns(spark.createDataFrame(rows, SCHEMA)))
    assert found.count() == 3001 and found.where("n_convs = 2 and n_leaves = 1").count() == 3001
