"""Documents that hold a benchmark text whole, reordered, in part or not at all."""

import random

import numpy as np

from tillroll.llm import decontaminate

WORDS = [f"word{i}" for i in range(3000)]


def slow_tiles(a, b, least):
    """Greedy tiling by comparing all starts; returns the covered length."""
    a, b, total = list(a), list(b), 0
    while True:
        best = (0, 0, 0)
        for i in range(len(a)):
            for j in range(len(b)):
                n = 0
                while i + n < len(a) and j + n < len(b) and a[i + n] == b[j + n] is not None:
                    n += 1
                best = max(best, (n, -i, -j))
        n, i, j = best[0], -best[1], -best[2]
        if n < least:
            return total
        a[i:i + n], b[j:j + n], total = [None] * n, [None] * n, total + n


def test_tiles_cover_as_much_as_comparing_all_starts():
    rng = random.Random(6)
    for _ in range(60):
        a, b = rng.choices(range(1, 4), k=14), rng.choices(range(1, 4), k=25)
        found = decontaminate.tiles(np.array(a, np.uint64), np.array(b, np.uint64), 3)
        assert all(a[i:i + n] == b[j:j + n] and n >= 3 for i, j, n in found)
        assert len({p for i, _, n in found for p in range(i, i + n)}) == sum(n for *_, n in found)
        assert not found or found[0][2] == max(n for *_, n in found)
        assert bool(found) == bool(slow_tiles(a, b, 3))


def test_item_ids_may_repeat_or_be_null(spark):
    rng = random.Random(4)
    texts = [" ".join(rng.sample(WORDS, 30)) for _ in range(4)]
    benchmark = spark.createDataFrame(list(zip([1, 1, None, None], texts)), "item_id long, text string")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = decontaminate.contaminated(docs, benchmark).collect()
    assert sorted((r.doc, r.item) for r in found) == [(0, 1), (1, 1), (2, None), (3, None)]


def test_contaminated_documents(spark):
    rng = random.Random(8)
    items = [rng.sample(WORDS, 30) for _ in range(3)]
    noise = lambda n: rng.sample(WORDS, n)
    moved = items[1][15:] + noise(10) + items[1][:15]
    docs = [(1, " ".join(noise(40) + items[0] + noise(40))), (2, " ".join(moved).upper().replace(" ", ", ")),
            (3, " ".join(noise(20) + items[2][:12] + noise(20))), (4, " ".join(noise(200))), (5, None), (6, ""),
            (7, " ".join(items[0] + items[2]))]
    benchmark = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)] + [(8, None), (9, "too short")],
                                      "item_id long, text string")
    df = spark.createDataFrame(docs, "doc_id long, text string")
    for block_words in (2_000_000, 40):
        found = decontaminate.contaminated(df, benchmark, block_words=block_words).collect()
        assert {(r.doc, r.item, r.tiles) for r in found} == {(1, 0, 1), (2, 1, 2), (7, 0, 1), (7, 2, 1)}
    kept = decontaminate.drop_contaminated(df, benchmark)
    assert kept.columns == df.columns and {r.doc_id for r in kept.collect()} == {3, 4, 5, 6}
    assert decontaminate.drop_contaminated(df, benchmark.limit(0)).count() == 7
