"""The prefix trie of conversations against one built turn by turn.

All turns are made up for the tests.
"""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from hostgraph.llm import conversation_trie as trie
from hostgraph.llm.conversation_trie import conversation_trie, subtree_totals
from hostgraph.llm.turns import in_order, numbered_turns

SCHEMA = "conv_id long, turn long, role string, text string, depth string, said string"


def made_up(spark, conversations):
    rows = [(c, i, *turn, "own", "own") for c, turns in conversations.items() for i, turn in enumerate(turns)]
    random.Random(5).shuffle(rows)
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def plain(conversations, members):
    """Nodes and ends from a walk through every prefix."""
    starting, ending = defaultdict(list), {}
    for c in members:
        turns = tuple(conversations.get(c, ()))
        for d in range(len(turns) + 1):
            starting[turns[:d]].append(c)
        ending[c] = turns
    name = {prefix: (min(cs), len(prefix)) for prefix, cs in starting.items()}
    children = defaultdict(list)
    for prefix in starting:
        if prefix:
            children[prefix[:-1]].append(prefix)
    leaves, saved = {}, {}
    for prefix in sorted(starting, key=len, reverse=True):
        below = children[prefix]
        leaves[prefix] = sum(leaves[c] for c in below) or 1
        own = (len(starting[prefix]) - 1) * len(prefix[-1][1]) if prefix else 0
        saved[prefix] = own + sum(saved[c] for c in below)
    nodes = {
        (*name[p], min(starting[p[:-1]]) if p else None, len(cs), len(children[p]), leaves[p], saved[p])
        for p, cs in starting.items()
    }
    return nodes, {(c, *name[p]) for c, p in ending.items()}


def found(tables):
    nodes, ends = (t.collect() for t in tables)
    columns = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_chars")
    assert len({(n.conv_id, n.depth) for n in nodes}) == len(nodes)
    return {tuple(n[c] for c in columns) for n in nodes}, {tuple(e) for e in ends}


@pytest.mark.parametrize("stretch", [3, 4096])
def test_equals_walk_through_prefixes(spark, monkeypatch, stretch):
    monkeypatch.setattr(trie, "STRETCH", stretch)
    rng = random.Random(stretch)
    turn = lambda: (rng.choice(["user", "assistant"]), rng.choice(["a", "bb", "é", ""]))
    conversations = {c: [turn() for _ in range(rng.randrange(1, 7))] for c in range(-5, 60)}
    long = [turn() for _ in range(70)]
    # Equal conversations, long chains, and a spine that loses one leaf after another.
    conversations |= {100: long, 101: long, 102: long[:40]}
    conversations |= {200 + i: [("user", "spine")] * i + [("user", "off")] for i in range(12)}
    members = [*conversations, 999]
    ids = spark.createDataFrame([(c, "own") for c in [*members, 999, None]], "conv_id long, depth string")
    assert found(conversation_trie(numbered_turns(made_up(spark, conversations)), ids)) == plain(conversations, members)


def test_subtree_totals_of_a_chain_and_a_star(spark):
    chain = [(0, d, 0 if d else None, d - 1, int(d < 40), 1) for d in range(41)]
    star = [(c, 1, 0, 0, 0, 1) for c in range(1, 30)] + [(0, 0, None, -1, 29, 1)]
    for rows, expected in ((chain, {(0, d): 41 - d for d in range(41)}), (star, {(0, 0): 30} | {(c, 1): 1 for c in range(1, 30)})):
        nodes = spark.createDataFrame(
            rows, "conv_id long, depth long, up_conv long, up_depth long, n_children long, nodes long"
        )
        totals = subtree_totals(nodes, ["nodes"]).collect()
        assert {(t.conv_id, t.depth): t.nodes for t in totals} == expected and len(totals) == len(rows)


def test_order_of_turns(spark):
    rows = [(1, 2, "b", "x"), (1, None, None, "null first"), (1, 2, "a", "z"), (1, 2, "a", "y"), (1, 2, "a", "y"), (1, 1, "z", None), (0, 9, "", "")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(4)
    expected = ["", "null first", "", "y", "y", "z", "x"]
    ordered = in_order(turns).withColumn("at", F.monotonically_increasing_id()).orderBy("at").collect()
    assert [r.text for r in ordered] == expected
    numbered = numbered_turns(turns).orderBy("conv_id", "depth").collect()
    assert [(r.conv_id, r.depth, r.chars) for r in numbered] == [
        (0, 1, 0), *((1, i, len(t)) for i, t in enumerate(expected[1:], 1))
    ]


def test_nothing_and_no_turns(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert found(conversation_trie(numbered_turns(none))) == (set(), set())
    ids = spark.createDataFrame([(7,), (3,)], "conv_id long")
    assert found(conversation_trie(numbered_turns(none), ids)) == ({(3, 0, None, 2, 0, 1, 0)}, {(3, 3, 0), (7, 3, 0)})
