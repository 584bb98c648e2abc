"""Prefix tries against a plain version over nested dictionaries."""

import hashlib
import random
from collections import defaultdict

from punchclock.llm import prefix_trie


def plain_nodes(conversations):
    """Per node: owner, depth, parent's owner, members, children, leaves and saved words."""
    members = defaultdict(list)
    for c in sorted(conversations):
        for d in range(len(conversations[c]) + 1):
            members[tuple(conversations[c][:d])].append(c)

    def below(n):
        return [m for m in members if m[: len(n)] == n]

    found = set()
    for n, m in members.items():
        children = [k for k in below(n) if len(k) == len(n) + 1]
        leaves = sum(1 for k in below(n) if not any(o[:-1] == k for o in members if o))
        saved = sum((len(members[k]) - 1) * len(k[-1][1].split()) for k in below(n) if k)
        found.add((m[0], len(n), members[n[:-1]][0] if n else None, len(m), len(children), leaves, saved))
    return found


def rows_of(nodes):
    names = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    return [tuple(r[n] for n in names) for r in nodes.collect()]


def test_trie_of_long_and_repeated_conversations(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "BLOCKS_PER_WINDOW", 2)
    rng = random.Random(7)
    # Invented turns. Copies of a long conversation part at different depths, some at none.
    long = [(rng.choice(["user", "assistant"]), "word " * rng.randrange(4)) for _ in range(45)]
    conversations = {c: long[: rng.choice([3, 8, 16, 17, 40, 45])] + [("user", rng.choice("ab"))] * rng.randrange(3) for c in range(-3, 20)}
    rows = [(c, 10 * i, *turn, "clash") for c, turns in conversations.items() for i, turn in enumerate(turns)]
    rng.shuffle(rows)
    conversations[99] = []
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth string")
    trie = prefix_trie.build_trie(turns, conversations=spark.createDataFrame([(99,), (1,), (None,)], "conv_id long"))
    got = rows_of(trie.nodes)
    assert len(got) == len(set(got)) and set(got) == plain_nodes(conversations)
    ends = {r.conv_id: (r.node_conv_id, r.depth) for r in trie.ends.collect()}
    assert ends == {c: (min(o for o in conversations if conversations[o][: len(t)] == t), len(t)) for c, t in conversations.items()}


def test_nulls_and_ties(spark):
    rows = [(1, None, None, None), (1, 0, "user", "b"), (1, 0, "user", "b"), (2, 5, "", ""), (None, 0, "user", "x")]
    nodes = prefix_trie.build_trie(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).nodes
    assert set(rows_of(nodes)) == plain_nodes({1: [("", ""), ("user", "b"), ("user", "b")], 2: [("", "")]})


def test_digests_of_many_ends_at_one_node(spark):
    ids = [*range(-5000, 9000, 3)]
    ends = spark.createDataFrame([(i, -5000, 2) for i in ids] + [(1, 1, 0)], "conv_id long, node_conv_id long, depth long")
    got = {(r.conv_id, r.depth): r.ends_sha256 for r in prefix_trie.end_digests(ends).collect()}
    assert got == {(c, d): hashlib.sha256(",".join(map(str, i)).encode()).hexdigest() for c, d, i in [(-5000, 2, ids), (1, 0, [1])]}


def test_empty_table(spark):
    trie = prefix_trie.build_trie(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert trie.nodes.collect() == trie.ends.collect() == []
