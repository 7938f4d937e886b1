"""The trie of conversations against a plain grouping of all their beginnings."""

import hashlib
import random
from collections import defaultdict

from larder.llm import prefix_trie
from larder.llm.prefix_trie import PrefixTrie, end_digests, ends, shared_beginnings

SCHEMA = "conv_id long, turns array<struct<role string, text string>>, depth string"


def expected(conversations):
    """Conversations as (id, list of turns); rows (conv_id, depth, parent, members, children, leaves, saved)."""
    members, children = defaultdict(list), defaultdict(list)
    for key, turns in conversations:
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(key)
    for path in members:
        if path:
            children[path[:-1]].append(path)
    leaves, saved = {}, {}
    for path in sorted(members, key=len, reverse=True):
        below = children[path]
        leaves[path] = sum(leaves[p] for p in below) or 1
        saved[path] = sum(saved[p] for p in below) + (len(members[path]) - 1) * (len(path[-1][1]) if path else 0)
    return sorted((min(m), len(p), min(members[p[:-1]]) if p else -1, len(m), len(children[p]), leaves[p], saved[p])
                  for p, m in members.items())


def found(nodes):
    return sorted((r.conv_id, r.depth, -1 if r.parent_conv_id is None else r.parent_conv_id, r.n_convs, r.n_children,
                   r.n_leaves, r.saved_tokens) for r in nodes.collect())


def made_up(n, seed):
    """Made-up conversations over few different turns, so that many begin alike."""
    rng = random.Random(seed)
    return [(i, [(rng.choice(["user", "bot"]), rng.choice(["", "é🙂", "yes"])) for _ in range(rng.randrange(9))])
            for i in range(n)]


def test_nodes_equal_a_plain_grouping(spark):
    conversations = made_up(600, 1) + [(i, [("user", "hello"), ("bot", "hi")] * 20) for i in range(600, 900)]
    table = spark.createDataFrame([(*c, "kept out") for c in conversations], SCHEMA).repartition(5)
    assert found(shared_beginnings(table)) == expected(conversations)


def test_full_tries_are_summed(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "TRIE_TURNS", 7)
    conversations = made_up(200, 2)
    trees, trie = [], PrefixTrie()
    rows = spark.createDataFrame([(*c, "") for c in conversations], SCHEMA)
    digests = rows.select("conv_id", prefix_trie._digests(rows.turns).alias("turns")).toArrow().to_batches()
    for batch in prefix_trie._local_tries(iter(digests)):
        trees.append(batch)
    assert len(trees) > 10
    counts = defaultdict(int)
    for batch in trees:
        for row in batch.to_pylist():
            counts[row["node"]] += row["n_convs"]
    for batch in digests:
        for conversation in prefix_trie._paths(batch):
            trie.insert(*conversation)
    assert counts == {row[0]: row[4] for row in trie.expand()}


def test_nulls_repeats_and_no_rows(spark):
    rows = [(1, None, ""), (2, [(None, None)], ""), (2, [("", "")], ""), (None, [("", "")], ""), (3, [None], "")]
    got = found(shared_beginnings(spark.createDataFrame(rows, SCHEMA)))
    assert got == [(1, 0, -1, 5, 1, 1, 0), (2, 1, 1, 4, 0, 1, 0)]
    assert shared_beginnings(spark.createDataFrame([], SCHEMA)).count() == 0


def test_ends_and_their_digests(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "ID_RANGE", 10)
    conversations = made_up(300, 3)
    table = spark.createDataFrame([(*c, "") for c in conversations], SCHEMA).repartition(4)
    groups = defaultdict(list)
    for key, turns in conversations:
        groups[tuple(turns)].append(key)
    digests = {hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest() for ids in groups.values()}
    nodes = {r.node for r in shared_beginnings(table).collect()}
    got = end_digests(ends(table)).collect()
    assert {r.ends_sha256 for r in got} == digests and len(got) == len(groups)
    assert {r.node for r in got} <= nodes
