"""Repeated strings and longest previous matches against brute force."""

import random
from collections import Counter

import pytest

from tillroll.llm import suffixes


def test_longest_previous_equals_brute_force():
    rng = random.Random(2)
    for _ in range(200):
        text = bytes(rng.choices(b"ab", k=rng.randrange(1, 25)))
        common = lambda i, j: next((n for n in range(len(text) - i) if text[i + n] != text[j + n]), len(text) - i)
        found = suffixes.longest_previous([text[i:] for i in range(len(text))], list(range(len(text))))
        for i, (n, source) in enumerate(found):
            assert n == max([common(i, j) for j in range(i)], default=0)
            assert not n or (source < i and text[i:i + n] == text[source:source + n])


@pytest.mark.parametrize("keep_first", [False, True])
def test_kept_bytes_equal_brute_force(spark, keep_first):
    rng = random.Random(5)
    noise = lambda n: "".join(rng.choices("abcdefgh é\n", k=n))
    passage, texts = noise(260), [None, "", "a" * 900, "ab" * 300, "short"]
    base = noise(900)
    for _ in range(12):
        texts += [noise(rng.randrange(300)) + passage[:rng.randrange(150, 260)] + noise(50), noise(400)]
        at = rng.randrange(900)
        texts.append(base[:at] + rng.choice(["", "X", "é"]) + base[at + 1:])
    texts += [texts[7], texts[7]]
    raw = [(t or "").encode() for t in texts]
    times = Counter(b[i:i + 200] for b in raw for i in range(len(b) - 199))
    begun = {}
    for i, b in enumerate(raw):
        for s in range(len(b) - 199):
            begun.setdefault(b[s:s + 200], (i, s))
    repeated = lambda i, s, part: begun[part] != (i, s) if keep_first else times[part] > 1
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc: r for r in suffixes.without_repeats(docs, keep_first=keep_first).collect()}
    assert len(found) == len(texts)
    for i, b in enumerate(raw):
        gone = {p for s in range(len(b) - 199) if repeated(i, s, b[s:s + 200]) for p in range(s, s + 200)}
        spans = sum(p - 1 not in gone for p in gone)
        assert (found[i].n_removed, found[i].n_spans) == (len(gone), spans), i
        assert bytes(found[i].kept) == bytes(c for p, c in enumerate(b) if p not in gone)
    assert suffixes.without_repeats(docs.limit(0)).count() == 0
