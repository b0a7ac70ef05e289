"""Fingerprints against a plain count of bits, and groups against a comparison of all pairs."""

import random
import re
from itertools import combinations

import pytest
import xxhash
from pyspark.sql import functions as F

from tillroll.llm import simhash


def plain_fingerprint(text, shingle=4):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    grams = [" ".join(words[i:i + shingle]) for i in range(max(1, len(words) - shingle + 1))]
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(prints, radius):
    root = {d: d for d in prints}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in combinations(prints, 2):
        if (prints[a] ^ prints[b]).bit_count() <= radius:
            low, high = sorted((find(a), find(b)))
            root[high] = low
    return {d: find(d) for d in prints}


def test_masks_miss_any_four_positions():
    masks = simhash.covering_masks(4)
    rng = random.Random(1)
    for _ in range(5000):
        bits = sum(1 << i for i in rng.sample(range(64), 4))
        assert any(m & bits == 0 for m in masks)
    assert all(16 <= (m % (1 << 64)).bit_count() <= 48 for m in masks)


@pytest.mark.parametrize("max_bucket", [50_000, 3])
def test_groups_equal_all_pairs(spark, max_bucket):
    rng = random.Random(5)
    words = [f"w{i}é" for i in range(400)]
    bases = [rng.choices(words, k=120) for _ in range(8)]
    texts = [None, "", " \t", "One", "one", "É a b c D", "a b c d e"]
    for _ in range(120):
        copy = list(rng.choice(bases))
        for _ in range(rng.randrange(4)):
            copy[rng.randrange(120)] = rng.choice(words)
        texts.append(" \n".join(copy))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = simhash.near_duplicates(docs, max_bucket=max_bucket).collect()
    prints = {i: plain_fingerprint(t) for i, t in enumerate(texts)}
    assert {r.doc: r.fingerprint % (1 << 64) for r in found} == prints
    assert {r.doc: r.component for r in found} == groups(prints, 4)


def test_first_of_each_group_stays(spark):
    rows = [(3, "a b c d e", 1), (2, "A b c d e", 2), (1, "quite another text is this", 3), (4, None, 4), (5, "", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint int")
    kept = simhash.keep_first(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [1, 2, 4]
    assert simhash.keep_first(docs.limit(0)).count() == 0


def test_rows_without_an_id_stay(spark):
    rows = [(None, "a b c d e"), (None, "a b c d e"), (2, "a b c d e"), (3, "A b c d e"), (None, "alone in its group here")]
    kept = simhash.keep_first(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(str(r.doc_id) for r in kept) == ["2", "None", "None", "None"]


def test_bucket_members_are_not_sent_through_the_driver(spark):
    members = simhash.bucket_members(spark.range(2000).select((F.col("id") * 64).alias("fingerprint")))
    assert members.count() > 2000
    plan = members._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_shared_values_are_not_sent_through_the_driver(spark):
    links = simhash._neighbour_links(spark.range(50).select(F.col("id").alias("fingerprint")), 4)
    assert links.count() > 0
    plan = links._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
