"""Prepares a text corpus for training: filter, de-duplicate, decontaminate, tokenise.

``STAGES`` lists the steps in order. Each takes (spark, docs, folder) and returns a DataFrame;
all but the last keep the columns of ``documents``. Between stages the rows are written to shared
storage and read again, so that a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.llm import bpe, decontaminate, lines, quality, simhash
from tillroll.llm.text import read, saved


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass every quality rule."""
    return quality.keep_good(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that repeat an earlier line."""
    return lines.drop_repeats(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The first document of each group of near-duplicates."""
    return simhash.keep_first(docs)


def decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark text."""
    return decontaminate.drop_contaminated(docs, read(spark, folder, "benchmark"))


def tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with their token ids, and the text that these decode to."""
    ranks = bpe.tokenizer_ranks()
    decoded = bpe.decode(bpe.encode(docs, ranks).drop("text"), ranks)
    return decoded.withColumn("decoded", decoded["decoded"].cast("string")).withColumnRenamed("decoded", "text")


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("tokens", tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply every stage to the documents in ``folder``."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), f"corpus-{name}")
    return docs
