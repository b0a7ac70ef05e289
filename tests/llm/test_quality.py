"""Text figures against a plain Python count, and the verdict on good and bad text."""

import re
from collections import Counter

from pyspark.sql import functions as F

from tillroll.llm import quality

LINE = "the cat of the house and a dog in the yard look at 7 birds on the old wall"
# Made up for the test: repeated windows, repeated lines, odd white space, symbols, no words.
TEXTS = [None, "", " \t\n ", "one", "a b c d e f g h", "a b c d e f g h a b c d e f g h", "x " * 9,
         f"{LINE}\n{LINE}\n\n{LINE} \n", "a b #1 $2\x0b|3|\r\né ü\n\r\n", LINE + " more words " * 3 + LINE]


def brute(text):
    text = text or ""
    ws = re.findall(r"[^\x20\x09-\x0D]+", text)
    grams = [tuple(ws[i:i + 8]) for i in range(len(ws) - 7)]
    times, covered, seen, dup = Counter(grams), set(), set(), 0
    for i, g in enumerate(grams):
        if times[g] > 1:
            covered.update(range(i, i + 8))
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            dup += line in seen
            seen.add(line)
    return len(ws), sum(map(len, ws)), len(re.findall(r"[#*$%&|<>]", text)), dup, len(covered)


def test_figures_equal_a_plain_count(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    q = F.col("quality")
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    for row in quality.judge(docs).select("text", *[q[n] for n in names]).collect():
        assert tuple(row)[1:] == brute(row.text), row.text


def test_good_text_stays_with_its_columns(spark):
    good = f"{LINE}\nthen some of us went to see what is in that box, and left"
    rows = [(1, good, 5), (1, good, 5), (2, "## $$ " * 30, 6), (3, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    kept = quality.keep_good(docs)
    assert kept.columns == docs.columns and kept.collect() == docs.where("doc_id = 1").collect()
    assert quality.keep_good(docs.limit(0)).count() == 0
