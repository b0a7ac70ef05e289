"""Words in repeated runs against a count of all runs."""

import random
import re
from collections import Counter

from tillroll.llm import passages


def test_kept_words_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(passages, "ROWS", 5)
    rng = random.Random(5)
    noise = lambda n: " ".join(rng.choices([f"w{i}é" for i in range(300)], k=n))
    passage, base = noise(60), noise(150).split()
    texts = [None, "", " \n", noise(35), "again " * 90, "again " * 34, "a b " * 40]
    for _ in range(15):
        texts.append(noise(rng.randrange(60)) + "\n " + " ".join(passage.split()[rng.randrange(30):]) + "\t" + noise(9))
        at = rng.randrange(150)
        texts.append(" ".join(base[:at] + ["changed"] + base[at + 1:]))
    texts += [texts[3], noise(500), texts[-1]]
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    times = Counter(tuple(w[i:i + 35]) for w in words for i in range(len(w) - 34))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    found = {r.doc: r for r in passages.without_repeats(docs).collect()}
    assert len(found) == len(texts)
    for i, w in enumerate(words):
        gone = {p for s in range(len(w) - 34) if times[tuple(w[s:s + 35])] > 1 for p in range(s, s + 35)}
        assert (found[i].n_words, found[i].n_removed) == (len(w), len(gone)), i
        assert bytes(found[i].kept).decode() == " ".join(x for p, x in enumerate(w) if p not in gone)
    assert passages.without_repeats(docs.limit(0)).count() == 0
