"""Prefix tries against nodes listed one by one."""

import hashlib
import random
from collections import defaultdict

import pytest

from tillroll.llm import prefixes


def slow(convs):
    """Rows of the trie of {conversation: [(role, text), ...]}."""
    members = defaultdict(list)
    for c, turns in convs.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    rows = []
    for node, own in members.items():
        subtree = [n for n in members if n[:len(node)] == node]
        childless = [n for n in subtree if not any(len(m) == len(n) + 1 and m[:-1] == n for m in members)]
        ends = ",".join(str(c) for c in sorted(own) if len(convs[c]) == len(node))
        rows.append((min(own), len(node), min(members[node[:-1]]) if node else None, len(own),
                     sum(len(n) == len(node) + 1 for n in subtree), len(childless),
                     sum((len(members[n]) - 1) * len(n[-1][1]) for n in subtree if n),
                     hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=repr)


COLUMNS = ["conv", "depth", "parent", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


@pytest.mark.parametrize("together", [100_000, 4])
def test_trie_equals_brute_force(spark, monkeypatch, together):
    monkeypatch.setattr(prefixes, "IDS_TOGETHER", together)
    rng = random.Random(together)
    # Made up for the test: short turns that often agree, one long chain and one very common conversation.
    convs = {i: [("user" if d % 2 else "", rng.choice(["a", "bé", ""])) for d in range(rng.randrange(1, 6))] for i in range(60)}
    convs |= {100 + i: [("user", "hot")] * 3 for i in range(25)}
    convs |= {200: [("user", "x")] * 40, 201: [("user", "x")] * 40 + [("user", "y")], 202: [("user", "x")] * 17}
    rows = [(c, d, role or None, text or None, "z", 1) for c, turns in convs.items() for d, (role, text) in enumerate(turns)]
    rows = [(c, None if d == 0 else d, *rest) for c, d, *rest in rows] + [(None, 1, "user", "lost", "z", 1)]
    rng.shuffle(rows)
    convs |= {300: [], 12345678: []}
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, conv string, depth int")
    every = spark.createDataFrame([(c,) for c in convs], "conv_id long")
    found = prefixes.trie(turns.repartition(3), every).select(*COLUMNS).collect()
    assert sorted(map(tuple, found), key=repr) == slow(convs)


def test_empty_and_repeated_rows(spark):
    turns = spark.createDataFrame([(1, None, "user", "a")] * 2, "conv_id long, turn long, role string, text string")
    assert prefixes.trie(turns.limit(0)).count() == 0
    assert sorted(map(tuple, prefixes.trie(turns).select(*COLUMNS).collect()), key=repr) == slow({1: [("user", "a")] * 2})
