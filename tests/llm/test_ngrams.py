"""Word counts against a plain count, the trie against its definition, and held-out scores."""

import math
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tillroll.llm import ngrams
from tillroll.llm.text import saved


def test_monotone_list_gives_back_its_values():
    rng = np.random.default_rng(4)
    for top in (1, 300, 1 << 20):
        values = np.sort(rng.integers(0, top, 3000))
        values[:50] = 0
        found = ngrams.Monotone(*ngrams.Monotone.encode(values))
        assert (found[np.arange(3000)] == values).all()


def test_scores_follow_from_counts(spark):
    rng = random.Random(1)
    words = [f"w{i}é" for i in range(60)]
    texts = ["", None, "A a  A\n"] + [" ".join(rng.choice(words[:30] if rng.random() < .5 else words) for _ in range(40))
                                      for _ in range(60)]
    texts += [texts[9]] * 3 + ["never seen words here"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    train = F.col("doc_id") % 5 != 1
    tokens = [[*re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()), None] for t in texts]
    learned = [t for i, t in enumerate(tokens) if i % 5 != 1]
    one, two = Counter(w for t in learned for w in t), Counter(p for t in learned for p in zip(t, t[1:]))
    n, v = sum(one.values()), len(one)
    ones, twos = (sum(c == k for c in one.values()) for k in (1, 2))
    less = ones / (ones + 2 * twos) if ones else 0.5
    alone = lambda w: (one[w] - less) / n if one[w] else max(less * v, 1) / n

    def after(c, w):
        kept = lambda p: two[p] if two[p] > 1 and one[p[0]] > 1 and one[p[1]] > 1 else 0
        if one[c] < 2 or not any(kept((c, x)) for x in one):
            return alone(w)
        total = one[c] + ngrams.PRIOR
        return kept((c, w)) / total + (1 - sum(kept((c, x)) for x in one) / total) * alone(w)

    assert abs(sum(after(words[0], w) for w in one) + after(words[0], "new") - 1) < 0.01
    found = {r.doc: r for r in ngrams.scores(docs, train).collect()}
    assert len(found) == len(texts)
    for i, t in enumerate(tokens):
        r = found[i]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(t), sum(one[w] > 0 for w in t), n)
        assert math.isclose(r.base_score, sum(math.log10((one[w] + .1) / (n + .1 * (v + 1))) for w in t), abs_tol=1e-6)
        want = math.log10(alone(t[0])) + sum(math.log10(after(a, b)) for a, b in zip(t, t[1:]))
        assert abs(r.score - want) < 0.001 * len(t), (i, r.score, want)
    assert ngrams.scores(docs.limit(0), train).count() == 0


def test_rows_without_an_id_are_scored_together(spark):
    docs = spark.createDataFrame([(None, "a b"), (1, "a b c"), (None, "c")], "doc_id long, text string")
    found = {r.doc: r.n_tokens for r in ngrams.scores(docs, F.lit(True)).collect()}
    assert found == {None: 5, 1: 4}


def test_counts_do_not_grow_with_documents_in_every_part(spark, monkeypatch):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.lit("a b c d e f g h i j k l m n o p").alias("text"))
    written = {}

    def kept(df, label):
        written[label] = sum(len(str(value)) for row in df.collect() for value in row)
        return saved(df, label)

    monkeypatch.setattr(ngrams, "saved", kept)
    assert ngrams.scores(docs, F.lit(True)).where("n_known = 17").count() == 3000
    assert written["lm-words"] < 3000
