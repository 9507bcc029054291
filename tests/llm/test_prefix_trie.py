"""The conversation trie on small conversations made up for these tests, held against a count of all prefixes."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from tidepool.llm import prefix_trie

TURNS = "conv_id long, turn long, role string, text string"


def plain_trie(conversations):
    """``conversations``: id -> list of (role, text)."""
    members = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    children = {p: [q for q in members if len(q) == len(p) + 1 and q[:-1] == p] for p in members}
    rows = []
    for p in members:
        below = [q for q in members if q[:len(p)] == p]
        saved = sum((len(members[q]) - 1) * len(q[-1][1].split()) for q in below if q)
        ends = ",".join(str(c) for c in sorted(members[p]) if len(conversations[c]) == len(p))
        rows.append((min(members[p]), len(p), min(members[p[:-1]]) if p else -1, len(members[p]), len(children[p]),
                     sum(not children[q] for q in below), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows)


def trie(spark, conversations):
    rows = [(c, i, role, text) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    df = spark.createDataFrame(rows, TURNS).withColumn("path", F.lit("x")).withColumn("node", F.lit("x"))
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    return sorted(tuple(-1 if x is None else x for x in r) for r in prefix_trie.trie_report(df, ids).collect())


@pytest.mark.parametrize("shard, merged", [(20_000, 500), (12, 500), (5, 2), (1, 3)])
def test_trie_equals_all_prefixes(spark, monkeypatch, shard, merged):
    monkeypatch.setattr(prefix_trie, "SHARD_PATHS", shard)
    monkeypatch.setattr(prefix_trie, "MERGED_SHARDS", merged)
    rng = random.Random(shard)
    said = [("user", "hi there"), ("user", "hi"), ("assistant", "one two\tthree"), ("assistant", ""), ("", "a b c d")]
    found = {c: [said[min(rng.randrange(9), 4)] for _ in range(rng.randrange(6))] for c in range(60)}
    found |= {c: [said[0], said[2]] for c in range(100, 130)} | {200: [said[0]] * 40, 201: [said[0]] * 41}      # a frequent and two long ones
    assert trie(spark, found) == plain_trie(found)


def test_null_and_repeated_turns(spark):
    rows = [(7, 1, "user", "x"), (7, None, None, None), (3, 0, "", ""), (3, 1, "user", "x"), (3, 1, "user", "x"), (None, 0, "user", "lost")]
    got = prefix_trie.trie_report(spark.createDataFrame(rows, TURNS)).orderBy("depth").collect()
    assert [(r.conv_id, r.depth, r.parent_conv_id, r.n_convs, r.saved_tokens) for r in got] == [(3, 0, None, 2, 1), (3, 1, 3, 2, 1), (3, 2, 3, 2, 1), (3, 3, 3, 1, 0)]


def test_no_conversation_gives_no_node(spark):
    assert prefix_trie.trie_report(spark.createDataFrame([], TURNS)).count() == 0
    (row,) = prefix_trie.trie_report(spark.createDataFrame([], TURNS), spark.createDataFrame([(4,)], "conv_id long")).collect()
    assert (row.conv_id, row.depth, row.parent_conv_id, row.n_convs, row.n_children, row.n_leaves, row.saved_tokens) == (4, 0, None, 1, 0, 1, 0)


def test_search_tree_is_balanced():
    tree = prefix_trie.TernarySearchTree()
    for i in prefix_trie._from_the_middle(1023):
        tree.insert([i])

    def height(node):
        return node and 1 + max(height(tree.smaller[node]), height(tree.larger[node]))

    assert height(tree.below[0]) == 10
