"""Quality rules: a threshold table compiled into one projection of text ratios.

Every figure comes from built-in expressions over the whole text, so judging a table is one
scan without a shuffle. Null text counts as empty, and empty text fails.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.text import SPACE_CHARS, free_name, let, read, words

WINDOW = 8
SYMBOLS = "#*$%&|<>"

# Frequent function words of English, German, Spanish and French prose.
STOP_WORDS = [
    "the", "of", "and", "to", "in", "is", "that", "for", "with", "as", "on", "by", "at", "from",
    "der", "die", "das", "und", "den", "dem", "von", "zu", "mit", "sich", "ist", "auf", "nicht",
    "de", "la", "el", "los", "las", "que", "en", "un", "por", "con", "del", "se", "no",
    "le", "les", "et", "des", "une", "du", "est", "dans", "qui", "au", "par", "pour", "il",
]

# (figure, least, most): a text passes if every figure lies within its bounds; None is no bound.
RULES = [
    ("n_words", 20, None),
    ("mean_word_chars", 2.0, 15.0),
    ("symbols_per_word", None, 0.1),
    ("stop_words", 1, None),
    ("repeated_line_share", None, 0.5),
    ("repeated_word_share", None, 0.3),
]


def _repeated_words(ws: Column, window: int) -> Column:
    """How many words lie in a window of ``window`` words that the text holds twice or more.

    Windows are compared by a 64-bit hash of their words' hashes.
    """
    def joined(hashes: Column, step: int) -> Column:
        return F.transform(hashes, lambda h, i: F.xxhash64(h, F.get(hashes, i + step)))

    def windows(hashes: Column, span: int = 1) -> Column:
        """Hash of the window at each position, from spans that double and overlap at the end."""
        if 2 * span < window:
            return let(joined(hashes, span), lambda wider: windows(wider, 2 * span))
        return F.slice(joined(hashes, window - span), F.lit(1), F.size(hashes) - window + 1)

    def starts(found: Column) -> Column:
        """Positions of the windows found more than once, ascending."""
        ranked = F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return let(ranked, lambda r: F.sort_array(F.transform(
            F.filter(F.transform(r, lambda x, i: F.when(
                (F.get(r, i - 1)["h"] == x["h"]) | (F.get(r, i + 1)["h"] == x["h"]), x["i"])),
                lambda p: p.isNotNull()), lambda p: p)))

    def covered(p: Column) -> Column:
        return F.aggregate(
            F.transform(p, lambda x, i: F.least(F.lit(window), F.coalesce(F.get(p, i + 1) - x, F.lit(window)))),
            F.lit(0), lambda total, n: total + n)

    some = let(let(F.transform(ws, lambda w: F.xxhash64(w)), lambda h: windows(h)),
               lambda found: F.when(F.size(F.array_distinct(found)) == F.size(found), 0)
               .otherwise(let(starts(found), covered)))
    return F.when(F.size(ws) <= window, 0).otherwise(some)


def figures(text: Column, window: int = WINDOW) -> Column:
    """Struct of counts and ratios of one text; ratios of a text without words are 0."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(SPACE_CHARS)) != "")
    counts = let(words(text), lambda ws: let(lines, lambda ls: F.struct(
        F.size(ws).cast("long").alias("n_words"),
        F.length(F.array_join(ws, "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols"),
        F.size(ls).cast("long").alias("n_lines"),
        (F.size(ls) - F.size(F.array_distinct(ls))).cast("long").alias("n_dup_lines"),
        _repeated_words(ws, window).cast("long").alias("n_repeat_words"),
        F.size(F.array_intersect(ws, F.array(*map(F.lit, STOP_WORDS)))).cast("long").alias("stop_words"))))

    def share(part: Column, whole: Column) -> Column:
        return F.when(whole > 0, part / whole).otherwise(F.lit(0.0))

    return let(counts, lambda c: F.struct(
        *[c[n].alias(n) for n in ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines",
                                  "n_repeat_words", "stop_words")],
        share(c["word_chars"], c["n_words"]).alias("mean_word_chars"),
        share(c["n_symbols"], c["n_words"]).alias("symbols_per_word"),
        share(c["n_dup_lines"], c["n_lines"]).alias("repeated_line_share"),
        share(c["n_repeat_words"], c["n_words"]).alias("repeated_word_share")))


def passes(found: Column, rules=RULES) -> Column:
    """The threshold table as one boolean expression over ``figures``."""
    verdict = F.lit(True)
    for name, least, most in rules:
        if least is not None:
            verdict &= found[name] >= least
        if most is not None:
            verdict &= found[name] <= most
    return verdict


def judge(docs: DataFrame, text: str = "text", rules=RULES) -> DataFrame:
    """``docs`` with a struct of its figures and verdict, named ``quality`` or a free variant of it.

    Other columns, repeated rows and their order of columns stay as they are.
    """
    name = free_name(docs, "quality")
    found = docs.withColumn(name, figures(F.col(text)))
    return found.withColumn(name, F.col(name).withField("kept", passes(F.col(name), rules)))


def keep_good(docs: DataFrame, text: str = "text", rules=RULES) -> DataFrame:
    """The rows of ``docs`` that pass every rule, with their columns unchanged."""
    return docs.where(let(figures(F.col(text)), lambda found: passes(found, rules)))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its text figures, the basic length and repetition test, and the verdict."""
    judged = judge(read(spark, folder, "documents").select("doc_id", "text"))
    q = F.col("quality")
    failed = (q["n_words"] < 20) | (100 * q["n_repeat_words"] > 30 * q["n_words"])
    return judged.select(
        "doc_id", *[q[n].alias(n) for n in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        failed.alias("base_failed"), (~failed & q["kept"]).alias("kept"),
        *[q[n].alias(n) for n in ("stop_words", "mean_word_chars", "symbols_per_word",
                                  "repeated_line_share", "repeated_word_share")])
