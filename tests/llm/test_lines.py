"""Repeated and nearly repeated lines against a brute-force edit distance."""

import random
import re

import pytest
from pyspark.sql import functions as F

from tillroll.llm import lines


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def units(line):
    words = [w for w in re.split(r"\s+|(?<=[\u2e80-\ud7ff])", line) if w]
    return (True, words) if len(words) >= 10 else (False, list(line))


def similar(a, b):
    (by_word, a), (other, b) = units(a), units(b)
    return by_word == other and distance(a, b) <= min(3, min(len(a), len(b)) // 10)


def edited(rng, line, times):
    for _ in range(times):
        i = rng.randrange(len(line) + 1)
        line = line[:i] + rng.choice(["", "é", line[i:i + 1] + "q"]) + line[i + 1:]
    return line


@pytest.mark.parametrize("edits", [1, 2, 3])
def test_within_edits_equals_full_distance(spark, edits):
    rng = random.Random(7)
    pairs = [("", ""), ("", "ab"), ("abc", "abc"), ("a" * 9, "a" * 8), ("ab", "ba"), ("x😀y", "xy")]
    for _ in range(150):
        a = "".join(rng.choices("ab", k=rng.randrange(1, 12)))
        pairs.append((a, edited(rng, a, rng.randrange(5)) if rng.random() < 0.8 else a[::-1]))
    df = spark.createDataFrame(pairs, "a string, b string")
    for row in df.withColumn("near", lines.within_edits(F.col("a"), F.col("b"), edits)).collect():
        assert row.near == (distance(row.a, row.b) <= edits), row


@pytest.mark.parametrize("max_shared", [64, 1])
def test_later_copies_equal_brute_force(spark, max_shared):
    rng = random.Random(3)
    base = ["".join(rng.choices("abcde ", k=rng.randrange(21, 40))) for _ in range(12)]
    docs = [(i, "\n".join(edited(rng, rng.choice(base), rng.choice([0, 0, 1, 1, 2])) for _ in range(4)))
            for i in range(25)]
    docs += [(30, None), (31, ""), (32, "short\nshort"), (33, " " * 30 + "\n" + " " * 30)]
    found = lines.later_copies(spark.createDataFrame(docs, "doc_id long, text string"), max_shared=max_shared)
    every = [(d, n, x) for d, t in docs for n, x in enumerate((t or "").split("\n")) if x.strip()]
    wanted = {(d, n) for d, n, x in every if any((e, m) < (d, n) and (x == y or min(len(x), len(y)) >= 20 and similar(x, y))
                                                     for e, m, y in every)}
    assert (32, 1) in wanted
    assert {tuple(r) for r in found.collect()} == wanted


@pytest.mark.parametrize("max_shared", [64, 2])
def test_changed_words_equal_brute_force(spark, max_shared):
    rng = random.Random(9)
    vocabulary = ["".join(rng.choices("abcdefgh", k=rng.randrange(2, 9))) for _ in range(300)]
    texts = []
    for size in (9, 10, 12, 20, 31, 33, 60) * 2:
        words = rng.choices(vocabulary, k=size)
        for changes in (0, 1, 2, 2, 3, 3, 3, 4, 5):
            other = list(words)
            for _ in range(changes):
                i = rng.randrange(len(other))
                other[i:i + rng.randrange(2)] = rng.choices(vocabulary, k=rng.randrange(2))
            texts.append(" ".join(other))
    texts += ["今天天气很好我们一起去公园散步然后回家吃饭看书", "今天天气很好我们一起去花园散步然后回家吃面看书"]
    rng.shuffle(texts)
    texts.append("x" * 100_000 + " y" * 5000)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc for r in lines.later_copies(docs, max_shared=max_shared).collect()}
    assert found == {i for i, x in enumerate(texts) if any(x == y or min(len(x), len(y)) >= 20 and similar(x, y) for y in texts[:i])}
    assert 30 < len(found) < 120


def test_emptied_documents_go_and_columns_stay(spark):
    line = "a line that is long enough to be judged"
    rows = [(1, line, 1), (2, line + "\nand another one that only this text has", 2), (3, line + "!", 3), (4, "", 4),
            (5, None, 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, repeated_lines int")
    kept = lines.drop_repeats(docs)
    assert kept.columns == docs.columns
    assert sorted(kept.collect()) == [rows[0], (2, "and another one that only this text has", 2), rows[3], rows[4]]
    assert lines.drop_repeats(docs.limit(0)).count() == 0


def test_rows_without_an_id_lose_nothing(spark):
    rows = [(None, "the same line in two rows"), (None, "the same line in two rows"), (1, "the same line in two rows")]
    kept = lines.drop_repeats(spark.createDataFrame(rows, "doc_id long, text string"))
    assert kept.collect() == rows[:2]


def test_near_copies_are_not_all_compared(spark, monkeypatch):
    rng, n, compared = random.Random(5), 300, []
    base = [f"word{i}" for i in range(40)]
    texts = [" ".join(base)]
    for i in range(n):
        words = list(base)
        for j in rng.sample(range(40), rng.choice([3, 5])):
            words[j] = f"new{i}x{j}"
        texts.append(" ".join(words))

    def counted(df, label, saved=lines.saved):
        rows = saved(df, label)
        compared.extend([rows.count()] if label == "lines-pairs" else [])
        return rows

    monkeypatch.setattr(lines, "saved", counted)
    found = {r.doc for r in lines.later_copies(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert found == {i for i, x in enumerate(texts) if any(similar(x, y) for y in texts[:i])}
    assert sum(compared) < 10 * n
