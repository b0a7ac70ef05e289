"""URL filter: host and path rules, and a character language model for the URLs without a rule.

Two Markov models of the characters of accepted and rejected URLs give each character the
probability that follows from the longest context seen, of up to ``ORDER`` characters, smoothed
with those of shorter contexts. The score of a URL is its mean log-likelihood difference per
character, and the threshold lies between the scores of accepted and of rejected URLs that were
held out. Everything is built from joins and aggregates; each different URL is scored once.

The URLs that a rule decides teach the models: at most ``SAMPLE`` different ones of each verdict,
those with the lowest hashes. That also bounds the model, which is sent to every task. A null URL,
or one without ``://``, has an empty host and path; it is scored like any other, null as empty text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.text import ascii_lower, read, saved

ORDER = 4
SAMPLE = 4_000
SMOOTHING = 2.0
CHARACTERS = 256

# (verdict, rule): a host ending, then the start of the path.
RULES = [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"),
         ("allow", "com/fr/"), ("block", "com/de/")]


def host(url: Column) -> Column:
    """What follows the first ``://``, up to a slash, question mark or hash, with A-Z in lower case."""
    return ascii_lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1))


def path(url: Column) -> Column:
    """What follows the host, up to a question mark or hash."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def longest_rule(host: Column, path: Column, rules=RULES) -> Column:
    """(rule, verdict) of the longest rule for a host or its parent domains and the start of a path."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        domain, start = rule.split("/", 1)
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(f"/{start}")
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _grams(urls: DataFrame) -> DataFrame:
    """``urls`` with a row for each character and context length: (at, size, gram); gram ends at ``at``."""
    whole = F.concat(F.lit("\x02"), F.col("url"), F.lit("\x03"))
    spots = urls.withColumn("whole", whole).withColumn("at", F.explode(F.sequence(F.lit(2), F.length("whole"))))
    return (spots.withColumn("size", F.explode(F.sequence(F.lit(1), F.least(F.col("at"), F.lit(ORDER + 1)))))
            .withColumn("gram", F.substring("whole", F.col("at") - F.col("size") + 1, F.col("size"))).drop("whole"))


def fit(urls: DataFrame) -> DataFrame:
    """(gram, ratio) from rows (url, accepted): the log-ratio of the last character after the others."""
    yes, no = F.count_if("accepted"), F.count_if(~F.col("accepted"))
    counts = saved(_grams(urls).groupBy("size", "gram").agg(yes.alias("yes"), no.alias("no")), "url-grams")
    levels, below = [], None
    for size in range(1, ORDER + 2):
        level = counts.where(F.col("size") == size).withColumn("context", F.expr("left(gram, size - 1)"))
        totals = level.groupBy("context").agg(F.sum("yes").alias("all_yes"), F.sum("no").alias("all_no"))
        level = level.join(totals, "context")
        if below is None:
            level = level.withColumn("p", F.lit(1 / CHARACTERS)).withColumn("q", F.lit(1 / CHARACTERS))
        else:
            level = level.withColumn("shorter", F.expr("substring(gram, 2)")).join(
                below.select(F.col("gram").alias("shorter"), "p", "q"), "shorter")
        below = saved(level.select(
            "gram", ((F.col("yes") + SMOOTHING * F.col("p")) / (F.col("all_yes") + SMOOTHING)).alias("p"),
            ((F.col("no") + SMOOTHING * F.col("q")) / (F.col("all_no") + SMOOTHING)).alias("q")), "url-model")
        levels.append(below.select("gram", F.log(F.col("p") / F.col("q")).alias("ratio")))
    model = levels[0]
    for level in levels[1:]:
        model = model.union(level)
    return saved(model, "url-model")


def scores(urls: DataFrame, model: DataFrame) -> DataFrame:
    """(url, score) of different URLs; characters never seen before count as neutral."""
    grams = _grams(urls.select("url").repartition("url"))  # all that follows stays where its URL is
    longest = (grams.join(F.broadcast(model), "gram").groupBy("url", "at")
               .agg(F.max_by("ratio", "size").alias("ratio")).groupBy("url").agg(F.sum("ratio").alias("total")))
    return urls.select("url").join(longest, "url", "left").select(
        "url", (F.coalesce("total", F.lit(0.0)) / (F.length("url") + 1)).alias("score"))


def threshold(scored: DataFrame) -> float:
    """Halfway between the lowest accepted and the highest rejected twentieth of (score, accepted)."""
    low, high = scored.agg(
        F.percentile_approx(F.when(F.col("accepted"), F.col("score")), 0.05, 1000),
        F.percentile_approx(F.when(~F.col("accepted"), F.col("score")), 0.95, 1000)).first()
    return (low + high) / 2 if low is not None and high is not None else 0.0


def judge(pages: DataFrame, url: str = "url", rules=RULES, sample: int = SAMPLE) -> DataFrame:
    """(url, host, path, rule, verdict, score) of each different URL in ``pages``, null as empty text."""
    different = pages.select(F.coalesce(url, F.lit("")).alias("url")).distinct()
    ruled = saved(different.withColumn("host", host(F.col("url"))).withColumn("path", path(F.col("url")))
                  .withColumn("found", longest_rule(F.col("host"), F.col("path"), rules))
                  .select("url", "host", "path", "found.*"), "urls")
    known = [ruled.where(F.col("verdict") == v).orderBy(F.xxhash64("url"), "url").limit(sample)
             .select("url", (F.col("verdict") == "allow").alias("accepted")) for v in ("allow", "block")]
    labelled = saved(known[0].union(known[1]), "urls-labelled")
    held_out = F.crc32("url") % 5 == 0
    model = fit(labelled.where(~held_out))
    limit = threshold(scores(labelled.where(held_out), model).join(labelled, "url"))
    scored = scores(ruled.where("rule is null"), model)
    return ruled.join(scored, "url", "left").withColumn(
        "verdict", F.coalesce("verdict", F.when(F.col("score") >= limit, "allow").otherwise("block")))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page with its host, path, rule and verdict."""
    pages = read(spark, folder, "pages").select("page_id", F.coalesce("url", F.lit("")).alias("url"))
    return pages.join(saved(judge(pages), "url-verdicts"), "url").select("page_id", "host", "path", "rule", "verdict", "score")
