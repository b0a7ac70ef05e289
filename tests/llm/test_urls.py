"""Rules against plain string tests, and held-out accuracy of the character models."""

import random

from pyspark.sql import functions as F

from tillroll.llm import urls

# Made up for the test.
ODD = [("http://EXAMPLE.org/es/x?q", "example.org", "/es/x", "example.org/es/"), ("https://a.org/x", "a.org", "/x", "org/"),
       ("https://a.org?x=/", "a.org", "", None), ("x://m.example.org/en/12#t", "m.example.org", "/en/12", "example.org/en/1"),
       ("https://myexample.org/es/", "myexample.org", "/es/", "org/"), ("a.com/de/", "", "", None), (None, "", "", None),
       ("", "", "", None), ("https://b.com/de/://c.org/", "b.com", "/de/://c.org/", "com/de/"), ("://", "", "", None)]


def test_parts_and_longest_rule(spark):
    df = spark.createDataFrame([o[:1] for o in ODD], "url string")
    found = df.select(urls.host(F.col("url")).alias("h"), urls.path(F.col("url")).alias("p")).select(
        "h", "p", urls.longest_rule(F.col("h"), F.col("p"))["rule"]).collect()
    assert [tuple(r) for r in found] == [o[1:] for o in ODD]


def test_model_separates_held_out_urls(spark):
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdeinorst", k=6))
    good = lambda end: f"https://{word()}.{end}/news/{word()}"
    bad = lambda end: f"https://{word()}.{end}/de/casino-{word()}"
    known = [good("org") for _ in range(200)] + [bad("com") for _ in range(200)]
    new = {good("net"): "allow" for _ in range(50)} | {bad("net"): "block" for _ in range(50)}
    pages = spark.createDataFrame([(u,) for u in [*known, *new, *known[:9], None]], "url string")
    found = {r.url: r.verdict for r in urls.judge(pages).collect()}
    assert len(found) == 501 and sum(found[u] == v for u, v in new.items()) >= 95
    assert urls.judge(pages.limit(0)).count() == 0
