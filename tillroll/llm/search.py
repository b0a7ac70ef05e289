"""Ranked lexical search: the best documents for each query, found by MaxScore with pair bounds.

A document's score is the sum of its impacts for the query's terms, each term once; an impact is
the term's weight times a saturated share of its occurrences. The index is a table of blocks of
documents that stay where they were read. A block holds, for each term that a query can use, the
list of documents with their impacts and the largest of them, and for pairs of terms the list of
documents that hold both, with the largest joint impact.

A query's terms are paired, rare ones with rare ones. A pair adds at most the larger of its joint
maximum and its two single ones, which is less than their sum wherever rare terms seldom meet.
Pairs whose bounds together stay below the score of the worst document worth keeping are left for
later: only documents that hold one of the other terms are looked at, and each is dropped as soon
as what is left cannot lift it high enough.

Queries are taken in blocks of about ``QUERY_BYTES`` of text, each sent to all tasks; an id that
several queries share names one query with the terms of all. Null and empty texts hold no terms:
such queries find nothing and such documents are never found. Documents with equal scores rank by
ascending id, null first; rows that repeat an id are ranked each for itself.
"""

from __future__ import annotations

import functools
import math
from collections import defaultdict
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tillroll.llm.decontaminate import plain_words
from tillroll.llm.text import read, saved

BEST = 50
BLOCK_DOCS = 8192
QUERY_BYTES = 16_000_000
# Share of a term's saturation that doesn't depend on the document's length, in percent.
FLAT = 50


def _lists(values: list, kind: pa.DataType) -> pa.Array:
    """One row holding ``values`` as a list."""
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), pa.array(values, kind))


def postings(docs: DataFrame, terms: dict[bytes, int]) -> DataFrame:
    """Blocks of ``docs`` (doc, text): ids in order, words of each, and the documents of each term.

    ``at`` and ``times`` list the documents and occurrences of all terms one after another;
    ``held`` says how many belong to each of ``term``.
    """
    kind = docs.schema["doc"].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(terms)

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = shared.value.get
        for batch in rows:
            for low in range(0, len(batch), BLOCK_DOCS):
                part = batch.slice(low, BLOCK_DOCS)
                part = part.take(pc.sort_indices(part, [("doc", "ascending")], null_placement="at_start"))
                sizes, keys = [], []
                for i, text in enumerate(part.column(1).cast(pa.large_binary())):
                    words = plain_words(text.as_py())
                    sizes.append(len(words))
                    found = np.fromiter(map(number, words, repeat(-1)), np.int64, len(words))
                    keys.append(found[found >= 0] * BLOCK_DOCS + i)
                key, times = np.unique(np.concatenate(keys), return_counts=True)
                term, held = np.unique(key // BLOCK_DOCS, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [_lists(part.column(0), part.schema.field(0).type), _lists(sizes, pa.int64()),
                     _lists(term, pa.int32()), _lists(held, pa.int32()), _lists(key % BLOCK_DOCS, pa.int32()),
                     _lists(times, pa.int64())], ["docs", "sizes", "term", "held", "at", "times"])

    return docs.select("doc", "text").mapInArrow(
        batches, f"docs array<{kind}>, sizes array<long>, term array<int>, held array<int>, at array<int>, "
                 "times array<long>")


def weights(blocks: DataFrame, n_terms: int) -> tuple[int, int, np.ndarray]:
    """Documents with a term, all their terms, and the weight of each of ``n_terms`` terms."""
    filled, total = blocks.agg(F.sum(F.size(F.filter("sizes", lambda n: n > 0))),
                               F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, n: a + n))).first()
    held = blocks.select(F.inline(F.arrays_zip("term", "held"))).groupBy("term").agg(F.sum("held")).collect()
    out = np.zeros(n_terms, np.int64)
    for term, n in held:
        out[term] = math.floor(1000 * math.log((2 * filled + 2) / (2 * n + 1)))
    return filled or 0, total or 0, out


def paired(terms: list[int], weight: np.ndarray) -> list[tuple[int, ...]]:
    """The terms of a query in pairs, rarest first; the last may stay alone."""
    ranked = sorted(terms, key=lambda t: (-weight[t], t))
    return [tuple(sorted(ranked[i:i + 2])) for i in range(0, len(ranked), 2)]


def _arrays(batch: pa.RecordBatch, row: int, names: list[str]) -> list[np.ndarray]:
    return [batch.column(batch.schema.get_field_index(n))[row].values.to_numpy() for n in names]


def indexed(blocks: DataFrame, n_docs: int, n_words: int, weight: np.ndarray, pairs: list[tuple[int, int]]) -> DataFrame:
    """``blocks`` with impacts, and with the documents and the largest joint impact of each pair that meets.

    ``pair_at`` lists the documents of all pairs one after another, ``pair_held`` of each.
    """
    kind = blocks.schema["docs"].dataType.simpleString()
    shared = blocks.sparkSession.sparkContext.broadcast((weight, pairs))

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weight, pairs = shared.value
        for batch in rows:
            for row in range(len(batch)):
                sizes, term, held, at, times = _arrays(batch, row, ["sizes", "term", "held", "at", "times"])
                length = np.array([FLAT + (100 - FLAT) * n * n_docs // n_words for n in sizes.tolist()] if n_words else sizes, np.int64)
                impact = np.repeat(weight[term], held) * (1_000_000_000 * times // (1000 * times + 20 * length[at]))
                ends = np.cumsum(held)
                span = {t: slice(e - h, e) for t, h, e in zip(term.tolist(), held.tolist(), ends.tolist())}
                joint = np.full(len(sizes), -1, np.int64)
                found = []
                for number, (a, b) in enumerate(pairs):
                    if a in span and b in span:
                        joint[at[span[a]]] = impact[span[a]]
                        both = joint[at[span[b]]]
                        joint[at[span[a]]] = -1
                        if (meet := both >= 0).any():
                            found.append((number, at[span[b]][meet], int((both + impact[span[b]])[meet].max())))
                pair_at = np.concatenate([f[1] for f in found]) if found else []
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, 1), _lists(term, pa.int32()), _lists(held, pa.int32()), _lists(at, pa.int32()),
                     _lists(impact, pa.int64()), _lists([f[0] for f in found], pa.int32()),
                     _lists([len(f[1]) for f in found], pa.int32()), _lists([f[2] for f in found], pa.int64()),
                     _lists(pair_at, pa.int32())],
                    ["docs", "term", "held", "at", "impact", "pair", "pair_held", "pair_best", "pair_at"])

    return blocks.mapInArrow(
        batches, f"docs {kind}, term array<int>, held array<int>, at array<int>, impact array<long>, pair array<int>, "
                 "pair_held array<int>, pair_best array<long>, pair_at array<int>")


class Block:
    """The lists of one block of documents, ready for queries."""

    def __init__(self, n_docs: int, term, held, at, impact, pair, pair_held, pair_best, pair_at):
        cut = lambda values, sizes: np.split(values, np.cumsum(sizes)[:-1]) if len(sizes) else []
        self.lists = dict(zip(term.tolist(), zip(cut(at, held), cut(impact, held))))
        self.most = {t: int(i.max()) for t, (_, i) in self.lists.items()}
        self.pairs = dict(zip(pair.tolist(), zip(cut(pair_at, pair_held), pair_best.tolist())))
        self.total = np.zeros(n_docs, np.int64)

    def bound(self, terms: tuple[int, ...], pair: int) -> int:
        """The most that the terms of a pair, or one term, add to any document's score."""
        return max([self.pairs[pair][1] if pair in self.pairs else 0, *[self.most.get(t, 0) for t in terms]])

    def start(self, units: list[tuple[tuple[int, ...], int]], k: int) -> int:
        """A score that ``k`` documents surely reach, from the lists of pairs."""
        least = 0
        for terms, pair in units:
            at = self.pairs.get(pair, ((), 0))[0]
            if len(at) >= k:
                both = sum(i[np.searchsorted(a, at)] for a, i in (self.lists[t] for t in terms))
                least = max(least, int(np.partition(both, -k)[-k]))
        return least

    def best(self, units: list[tuple[tuple[int, ...], int]], k: int, least: int) -> list[tuple[int, int]]:
        """(score, place) of the ``k`` best documents, all that score ``least`` or more if fewer."""
        least = max(least, self.start(units, k))
        units = sorted((b, terms) for terms, pair in units if (b := self.bound(terms, pair)))
        rest, total, first = 0, self.total, 0
        while first < len(units) and rest + units[first][0] < least:
            rest, first = rest + units[first][0], first + 1
        total[:] = 0
        for _, terms in units[first:]:
            for at, impact in (self.lists[t] for t in terms if t in self.lists):
                total[at] += impact
        left = np.flatnonzero(total + rest >= max(least, rest + 1))
        for bound, terms in reversed(units[:first]):
            rest -= bound
            for at, impact in (self.lists[t] for t in terms if t in self.lists):
                near = np.searchsorted(at, left).clip(max=len(at) - 1)
                total[left] += np.where(at[near] == left, impact[near], 0)
            left = left[total[left] + rest >= least]
        scores = total[left]
        order = np.argsort(-scores, kind="stable")[:k]
        return list(zip(scores[order].tolist(), left[order].tolist()))


def search(index: DataFrame, queries: dict[object, list[tuple[tuple[int, ...], int]]], item: DataType,
           k: int = BEST) -> DataFrame:
    """(item, doc, score) of the best documents of each task; the ``k`` best of all are among them.

    ``queries`` gives the pairs of each query with their numbers in the index, -1 for a term alone;
    ``item`` is the type of the queries' ids.
    """
    item_type = to_arrow_type(item)
    shared = index.sparkSession.sparkContext.broadcast(queries)
    ids = index.schema["docs"].dataType.elementType.simpleString()

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[object, list[tuple]] = defaultdict(list)
        doc_type = None
        for batch in rows:
            doc_type = batch.schema.field(0).type.value_type
            for row in range(len(batch)):
                docs = batch.column(0)[row].values
                block = Block(len(docs), *_arrays(batch, row, batch.schema.names[1:]))
                for item, units in shared.value.items():
                    known = found[item]
                    new = block.best(units, k, known[-1][0] if len(known) == k else 0)
                    known += [(score, docs[at].as_py()) for score, at in new]
                    known.sort(key=lambda f: (-f[0], f[1] is not None, f[1]))
                    del known[k:]
        if doc_type is not None:
            flat = [(item, doc, score) for item, known in found.items() for score, doc in known]
            yield pa.RecordBatch.from_pylist([dict(zip(("item", "doc", "score"), f)) for f in flat], pa.schema(
                [("item", item_type), ("doc", doc_type), ("score", pa.int64())]))

    return index.mapInArrow(batches, f"item {item.simpleString()}, doc {ids}, score long")


def _ranked(found: DataFrame, k: int, *within) -> DataFrame:
    order = Window.partitionBy("item", *within).orderBy(F.desc("score"), "doc")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def best_documents(docs: DataFrame, queries: DataFrame, doc_id: str = "doc_id", text: str = "text",
                   item_id: str = "item_id", item_text: str = "text", k: int = BEST,
                   query_bytes: int = QUERY_BYTES) -> DataFrame:
    """(item, rank, doc, score) of the ``k`` documents that fit each query best, with a score above 0."""
    docs = docs.select(F.col(doc_id).alias("doc"), F.col(text).alias("text"))
    items = queries.select(F.col(item_id).alias("item"), F.col(item_text).alias("text"))
    blocks = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // query_bytes
    parts = []
    for n in range(blocks):
        texts = defaultdict(set)
        for item, said in items.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == n).collect():
            texts[item].update(plain_words((said or "").encode()))
        numbers: dict[bytes, int] = {}
        asked = {item: [numbers.setdefault(w, len(numbers)) for w in sorted(words)] for item, words in texts.items()}
        lists = saved(postings(docs, numbers), "search-postings")
        filled, total, weight = weights(lists, len(numbers))
        units = {item: paired(terms, weight) for item, terms in asked.items()}
        pairs = sorted({u for own in units.values() for u in own if len(u) == 2})
        place = {pair: i for i, pair in enumerate(pairs)}
        index = saved(indexed(lists, filled, total, weight, pairs), "search-index")
        parts.append(search(index, {item: [(u, place.get(u, -1)) for u in own] for item, own in units.items()},
                            items.schema["item"].dataType, k))
    found = functools.reduce(DataFrame.union, parts)
    # Ranked in shares first, so that no task sorts what all others found for a query.
    shares = _ranked(found, k, F.pmod(F.xxhash64("doc"), F.lit(64)))
    return _ranked(shares.drop("rank"), k).select("item", "rank", "doc", "score")


def document_search(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that fit each benchmark text best."""
    found = best_documents(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
    return found.select(F.col("item").alias("item_id"), "rank", F.col("doc").alias("doc_id"), "score")
