"""Benchmark decontamination: documents that hold most of a benchmark text, in any order.

Texts are compared as lower-case words without punctuation. A document and a benchmark text that
share a run of ``LEAST`` words are tiled: the longest runs they share are marked, then the longest
among the unmarked words, and so on down to ``LEAST`` words. The document counts as contaminated
if the tiles cover ``COVERAGE`` of the benchmark text, so moving its parts around hides nothing.

The benchmark is taken in blocks of at most ``BLOCK_WORDS`` words or so, each sent to all tasks
and held against every document; documents never move. Benchmark texts under ``LEAST`` words and
null or empty texts match nothing.
"""

from __future__ import annotations

import functools
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from tillroll.llm.text import free_name, read

LEAST = 5
COVERAGE = 0.6
BLOCK_WORDS = 2_000_000

BASE = np.uint64(0x9E3779B97F4A7C15)
_PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def plain_words(text: bytes | None) -> list[bytes]:
    """Lower-case words; ASCII punctuation separates words like white space does."""
    return (text or b"").translate(_PLAIN).split()


def run_hashes(ids: np.ndarray, length: int) -> np.ndarray:
    """Karp-Rabin hash of every run of ``length`` ids, modulo 2^64."""
    n = len(ids) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for i in range(length):
        total = total * BASE + ids[i:i + n]
    return total


def tiles(item: np.ndarray, doc: np.ndarray, least: int = LEAST) -> list[tuple[int, int, int]]:
    """(start in item, start in doc, length) of greedy tiles, longest first.

    The length of the longest shared run is found by bisection, as every part of a shared run is
    shared too. Equal hashes are verified word by word.
    """
    item, doc = item.copy(), doc.copy()

    def shared(length: int) -> list[tuple[int, int]]:
        starts = {}
        for i, h in enumerate(run_hashes(item, length).tolist()):
            starts.setdefault(h, i)
        runs = run_hashes(doc, length)
        found = np.flatnonzero(np.isin(runs, np.array(list(starts), np.uint64)))
        pairs = [(starts[h], j) for h, j in zip(runs[found].tolist(), found.tolist())]
        return [(i, j) for i, j in pairs if np.array_equal(item[i:i + length], doc[j:j + length])]

    marked, most = [], min(len(item), len(doc))
    item_mark, doc_mark = 1 << 62, 1 << 63  # values that no word has, different for each position
    while most >= least and shared(least):
        low = least
        while low < most:
            middle = (low + most + 1) // 2
            low, most = (middle, most) if shared(middle) else (low, middle - 1)
        for i, j in shared(low):
            if (item[i:i + low] < item_mark).all() and (doc[j:j + low] < item_mark).all():
                marked.append((i, j, low))
                item[i:i + low] = item_mark + np.arange(i, i + low, dtype=np.uint64)
                doc[j:j + low] = doc_mark + np.arange(j, j + low, dtype=np.uint64)
    return marked


class Benchmark:
    """One block of benchmark texts as word ids, with an index of their runs of ``least`` words.

    Texts go by their place in the block, as item ids may be null or name several texts.
    """

    def __init__(self, items: list[tuple[object, str | None]], least: int = LEAST):
        self.least, self.ids, self.items, self.runs = least, {}, {}, defaultdict(set)
        self.names = [name for name, _ in items]
        for key, (_, text) in enumerate(items):
            found = [self.ids.setdefault(w, len(self.ids) + 1) for w in plain_words((text or "").encode())]
            if len(found) >= least:
                self.items[key] = np.array(found, np.uint64)
                for at, h in enumerate(run_hashes(self.items[key], least).tolist()):
                    self.runs[h].add((key, at))
        self.seeds = np.sort(np.fromiter(self.runs, np.uint64, len(self.runs)))

    def matches(self, text: bytes | None, coverage: float) -> Iterator[tuple[int, int, int]]:
        """(place, words covered, tiles) of each item of which the text covers enough."""
        known = self.ids.get
        doc = np.array([known(w, 0) for w in plain_words(text)], np.uint64)
        hashes = run_hashes(doc, self.least)
        if not len(hashes) or not len(self.seeds):
            return
        gaps = np.cumsum(np.concatenate([[0], doc == 0]))
        hashes = np.unique(hashes[gaps[self.least:] == gaps[:-self.least]])
        at = np.searchsorted(self.seeds, hashes).clip(max=len(self.seeds) - 1)
        shared = defaultdict(set)
        for h in hashes[self.seeds[at] == hashes].tolist():
            for key, start in self.runs[h]:
                shared[key].update(range(start, start + self.least))
        used = doc.copy()
        used[doc == 0] = (1 << 61) + np.flatnonzero(doc == 0).astype(np.uint64)
        for key, places in shared.items():
            if len(places) >= coverage * len(self.items[key]):  # tiles can cover no more than this
                found = tiles(self.items[key], used, self.least)
                if (covered := sum(n for _, _, n in found)) >= coverage * len(self.items[key]):
                    yield key, covered, len(found)


def contaminated(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text",
                 item_id: str = "item_id", item_text: str = "text", coverage: float = COVERAGE,
                 block_words: int = BLOCK_WORDS) -> DataFrame:
    """(doc, item, item_words, covered, tiles) of every document and benchmark text it holds."""
    spark = docs.sparkSession
    kinds = docs.schema[doc_id].dataType.simpleString(), benchmark.schema[item_id].dataType.simpleString()
    items = benchmark.select(F.col(item_id).alias("item"), F.col(item_text).alias("text")).distinct()
    size = items.agg(F.sum(F.size(F.split("text", r"\s+")))).first()[0] or 0
    blocks = 1 + int(size // block_words)
    schema = f"doc {kinds[0]}, item {kinds[1]}, item_words long, covered long, tiles long"

    def matching(block):
        def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            known = block.value
            for batch in rows:
                ids, texts = batch.column(0), batch.column(1).cast(pa.large_binary())
                found = [(i, *m) for i, t in enumerate(texts) for m in known.matches(t.as_py(), coverage)]
                yield pa.RecordBatch.from_arrays([
                    ids.take(pa.array([f[0] for f in found], pa.int64())),
                    pa.array([known.names[f[1]] for f in found], types[1]),
                    pa.array([len(known.items[f[1]]) for f in found], pa.int64()),
                    pa.array([f[2] for f in found], pa.int64()), pa.array([f[3] for f in found], pa.int64()),
                ], ["doc", "item", "item_words", "covered", "tiles"])
        return batches

    types = [to_arrow_type(docs.schema[doc_id].dataType), to_arrow_type(benchmark.schema[item_id].dataType)]
    parts = []
    for k in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == k).collect()
        block = spark.sparkContext.broadcast(Benchmark([tuple(r) for r in part]))
        parts.append(docs.select(doc_id, text).mapInArrow(matching(block), schema))
    return functools.reduce(DataFrame.union, parts)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the contaminated ones."""
    key = free_name(docs, "contaminated_id")
    found = contaminated(docs, benchmark, doc_id, text).select(F.col("doc").alias(key)).distinct()
    return docs.join(found, F.col(doc_id) == F.col(key), "left_anti")


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Every contaminated document with the benchmark texts it holds."""
    found = contaminated(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
    return found.select(F.col("doc").alias("doc_id"), F.col("item").alias("item_id"), "item_words", "covered", "tiles",
                        (F.col("covered") / F.col("item_words")).alias("coverage"))
