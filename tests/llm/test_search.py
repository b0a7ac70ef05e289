"""Ranked search against scores worked out for every document."""

import math
import random
import re
from collections import Counter

import pytest

from tillroll.llm import search

WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def terms(text):
    return re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def slow(docs, queries, k):
    counts = [(i, Counter(terms(t))) for i, t in docs]
    held = [c for _, c in counts if c]
    N, L = len(held), sum(c.total() for c in held)
    out = {}
    for item, asked in queries.items():
        scores = []
        for i, c in counts:
            m = 50 + 50 * c.total() * N // max(L, 1)
            score = sum(math.floor(1000 * math.log((2 * N + 2) / (2 * sum(t in h for h in held) + 1)))
                        * (1000000000 * c[t] // (1000 * c[t] + 20 * m)) for t in asked if c[t])
            if score:
                scores.append((-score, i is not None, i))
        out[item] = [(i, -s) for s, _, i in sorted(scores)[:k]]
    return {item: found for item, found in out.items() if found}


@pytest.mark.parametrize("k,block", [(50, 8192), (3, 7), (1, 40)])
def test_best_documents_equal_brute_force(spark, monkeypatch, k, block):
    monkeypatch.setattr(search, "BLOCK_DOCS", block)
    rng = random.Random(k)
    words = ["The", "été", "x1", "ÄRGER", "ärger", "of", *[f"w{i}" for i in range(60)]]
    say = lambda n: "-".join(rng.choices(words, [60 / (i + 1) for i in range(len(words))], k=n))
    docs = [(i, say(rng.choice([1, 5, 30, 200]))) for i in range(120)]
    docs += [(200 + i, docs[7][1]) for i in range(9)] + [(300, None), (301, ""), (302, "!?"), (None, docs[3][1]), (303, "the " * 3000)]
    asked = [(i, say(rng.choice([1, 2, 9, 30]))) for i in range(12)] + [(90, None), (91, "nothing-such"), (None, "x1 of"), (3, "w5")]
    queries = {}
    for item, text in asked:
        queries.setdefault(item, set()).update(terms(text))
    rows = spark.createDataFrame([(i, t, "x", 1) for i, t in docs], "doc_id long, text string, item string, score int").repartition(3)
    items = spark.createDataFrame(asked, "item_id long, text string")
    found = {}
    for r in sorted(search.best_documents(rows, items, k=k, query_bytes=200 if k == 3 else 10**6).collect(), key=lambda r: r["rank"]):
        found.setdefault(r.item, []).append((r.doc, r.score))
    assert found == slow(docs, queries, k)


def test_empty_tables_find_nothing(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert search.best_documents(docs.limit(0), items).count() == 0
    assert search.best_documents(docs, items.limit(0)).count() == 0
    assert search.best_documents(docs, items).count() == 1
