"""The trie of conversation openings, against one that a plain dictionary holds."""

import hashlib
import random
from collections import defaultdict

import pytest

from tessera.llm import prefix_trie as trie

SCHEMA = "conv_id long, turn long, role string, text string, node string, depth int"


def _brute(conversations):
    """The node table of conversations given as lists of (role, text)."""
    members, children = defaultdict(list), defaultdict(list)
    for number, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(number)
    leaves, saved = {}, {}
    for path in sorted(members, key=len, reverse=True):
        words = len(path[-1][1].split()) if path else 0
        leaves[path] = sum(leaves[c] for c in children[path]) or 1
        saved[path] = (len(members[path]) - 1) * words + sum(saved[c] for c in children[path])
        if path:
            children[path[:-1]].append(path)
    return sorted(
        (min(m), len(p), min(members[p[:-1]]) if p else -1, len(m), len(children[p]), leaves[p], saved[p],
         hashlib.sha256(",".join(str(c) for c in sorted(m) if len(conversations[c]) == len(p)).encode()).hexdigest())
        for p, m in members.items())


def _nodes(spark, conversations, part_turns):
    rows = [(c, i, r, t, "x", 1) for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = trie.conversation_nodes(spark.createDataFrame(rows, SCHEMA).repartition(3), ids, part_turns)
    return sorted(tuple(-1 if v is None else v for v in row) for row in found.collect())


@pytest.mark.parametrize(("n", "turns", "part_turns"), [(1, [0], 10), (1, [3], 10), (5, [0], 2), (40, [0, 1, 2, 3], 1), (200, [0, 2, 3, 5], 60), (200, [2, 9], 10_000)])
def test_nodes_equal_a_plain_trie(spark, n, turns, part_turns):
    """Few distinct turns, so that conversations repeat, end inside others and span many partitions."""
    draw = random.Random(n)
    conversations = {
        c: [(draw.choice("ab"), draw.choice(["x", "y  y", ""])) for _ in range(draw.choice(turns))] for c in draw.sample(range(-50, 1000), n)}
    assert _nodes(spark, conversations, part_turns) == _brute(conversations)


def test_a_large_group_of_copies_spans_partitions(spark):
    conversations = {c: [("a", "same"), ("b", "words here")] for c in range(300)} | {400: [("a", "same")], 401: []}
    assert _nodes(spark, conversations, 50) == _brute(conversations)


def test_odd_rows(spark):
    """Nulls count as empty, a null turn comes first, and a role never runs into its text."""
    long = "word " * 200_000
    rows = [(1, 1, "a", long), (1, None, None, None), (2, 0, "", ""), (2, 5, "a", long), (2, 5, "a", long), (3, 0, "ab", "c"), (4, 0, "a", "bc"),
            (None, 0, "a", "left out")]
    df = spark.createDataFrame([(*r, None, None) for r in rows], SCHEMA)
    got = sorted(tuple(-1 if v is None else v for v in row) for row in trie.conversation_nodes(df).collect())
    assert got == _brute({1: [("", ""), ("a", long)], 2: [("", ""), ("a", long), ("a", long)], 3: [("ab", "c")], 4: [("a", "bc")]})
    assert trie.conversation_nodes(df.limit(0)).count() == 0
