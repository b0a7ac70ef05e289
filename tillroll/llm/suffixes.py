"""Byte-level de-duplication with longest-previous-factor arrays.

``longest_previous`` sorts suffixes and finds, for each, the longest match with an earlier one: it
is the match with the nearest earlier text position above or below in suffix order.
``without_repeats`` removes every copy of a repeat, or with ``keep_first`` all but the first in the
order of document id and place.

A corpus is split so that suffixes that may match meet in one task. Each string of ``LENGTH``
bytes has an anchor, its ``ANCHOR`` bytes with the least hash, so equal strings have equal anchors at
the same place. Neighbouring strings with one anchor form a segment. Anchors that occur once
drop out, and segments that are equal (by a 64-bit hash) are repeats whole. Only one of each kind
sends its text, where an anchor has several kinds; only these are cut to strings and sorted.

A null text is empty. Matches never cross rows; rows that repeat an id are different texts, and
each loses what is repeated in any of them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.hashing import part_hashes
from tillroll.llm.text import read, saved

LENGTH = 200
ANCHOR = 56
# Starts whose anchors are found together, so that long texts need little memory.
BLOCK = 1 << 20


def longest_previous(suffixes: list[bytes], places: list) -> list[tuple[int, int]]:
    """(length, index) of the longest match of each suffix with one at an earlier place; (0, -1) if none.

    Both neighbours are found in one pass over the suffix order with a stack: a suffix leaves the
    stack once an earlier one follows, and what it matched passes on to the suffix below it.
    """
    order = sorted(range(len(suffixes)), key=lambda i: (suffixes[i], places[i]))
    best = [(0, -1)] * len(suffixes)
    stack: list[list[int]] = []  # [index, match with the entry below]

    def match(a: bytes, b: bytes) -> int:
        if a == b:
            return len(a)
        low, high = 0, min(len(a), len(b))
        while low < high:
            middle = (low + high + 1) // 2
            low, high = (middle, high) if a[:middle] == b[:middle] else (low, middle - 1)
        return low

    previous = None
    for i in order:
        common = match(suffixes[previous], suffixes[i]) if previous is not None else 0
        while stack and places[stack[-1][0]] > places[i]:
            later, below = stack.pop()
            best[later] = max(best[later], (common, i))
            common = min(common, below)
        if stack:
            best[i] = max(best[i], (common, stack[-1][0]))
        stack.append([i, common])
        previous = i
    return best


def _segments(data: np.ndarray, length: int, anchor: int) -> Iterator[tuple[np.ndarray, ...]]:
    """(key, whole, first, last, at) arrays: anchor hash, segment hash, first and last start, anchor place."""
    if len(data) < length:
        return
    parts, width = part_hashes(data), length - anchor + 1
    for low in range(0, len(data) - length + 1, BLOCK):
        starts = np.arange(low, min(low + BLOCK, len(data) - length + 1))
        places = np.arange(low, starts[-1] + width)
        hashes = parts(places, places + anchor)
        # The place in the low bits settles ties in favour of the first.
        least, span = (hashes & ~np.uint64((1 << 22) - 1)) | (places - low).astype(np.uint64), 1
        while 2 * span <= width:
            least, span = np.minimum(least[:-span], least[span:]), 2 * span
        n = len(starts)
        least = np.minimum(least[:n], least[width - span:width - span + n])
        cut = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
        first, last = starts[cut], starts[np.append(cut[1:], n) - 1]
        at = (least[cut] & np.uint64((1 << 22) - 1)).astype(np.int64)
        whole = parts(first, last + length) + (at + low - first).astype(np.uint64)
        yield hashes[at], whole, first, last, at + low


def _texts(batch: pa.RecordBatch, at: int = 1) -> Iterator[np.ndarray]:
    return (np.frombuffer(t.as_py() or b"", np.uint8) for t in batch.column(at).cast(pa.large_binary()))


def _anchors(docs: DataFrame, length: int, anchor: int) -> DataFrame:
    names = ["key", "whole", "first", "last", "place"]

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            for i, data in enumerate(_texts(batch)):
                for found in _segments(data, length, anchor):
                    owner = batch.column(0).take(pa.array(np.full(len(found[0]), i)))
                    yield pa.RecordBatch.from_arrays([owner, *[pa.array(f.view(np.int64)) for f in found]], ["doc", *names])

    kind = docs.schema["doc"].dataType.simpleString()
    return docs.mapInArrow(_gathered(batches), f"doc {kind}, " + ", ".join(f"{n} long" for n in names))


def _gathered(batches, rows: int = 50_000):
    """``batches`` with its small results joined to larger ones."""
    def joined(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches(source):
            held.append(batch)
            size += len(batch)
            if size >= rows:
                yield from pa.Table.from_batches(held).combine_chunks().to_batches()
                held, size = [], 0
        if held:
            yield from pa.Table.from_batches(held).combine_chunks().to_batches()
    return joined


def _repeated_starts(group: list[tuple], length: int, keep_first: bool) -> Iterator[tuple[object, int]]:
    """(doc, start) of the strings that occur twice among the segments (doc, first, place, text) of an anchor.

    Equal strings start equally far from the anchor, so each distance is sorted for itself. A
    string with an earlier match marks itself and, unless first copies are kept, its source.
    """
    for ahead in range(max(place - first for _, first, place, _ in group) + 1):
        here = [(doc, place - ahead, text[place - ahead - first:place - ahead - first + length])
                for doc, first, place, text in group if 0 <= place - ahead - first <= len(text) - length]
        if len({text for *_, text in here}) == len(here):
            continue  # no two strings are equal, so no match is long enough
        found = longest_previous([text for *_, text in here], list(range(len(here))))
        for i, (common, source) in enumerate(found):
            if common >= length:
                yield here[i][:2]
                if not keep_first:
                    yield here[source][:2]


def repeated_strings(docs: DataFrame, length: int = LENGTH, anchor: int = ANCHOR, keep_first: bool = False) -> DataFrame:
    """(doc, first, last): ranges of starts of strings of ``length`` bytes that also start elsewhere.

    ``docs`` has doc and text. With ``keep_first``, only strings that also start earlier count.
    """
    kind = docs.schema["doc"].dataType.simpleString()
    anchors = _anchors(docs, length, anchor)
    shared = saved(anchors.groupBy("key").agg(F.count("*").alias("n"), F.min("whole").alias("low"), F.max("whole").alias("high"))
                   .where("n > 1").select("key", (F.col("low") == F.col("high")).alias("alike")), "suffix-anchors")
    found = saved(anchors.join(shared, "key"), "suffix-segments")
    segment = F.struct("doc", "first", "last", "place")
    kinds = saved(found.where("not alike").groupBy("key", "whole").agg(F.count("*").alias("n"), F.min(segment).alias("one")),
                  "suffix-kinds")
    wanted = kinds.select("key", "one.*").groupBy("doc").agg(
        F.collect_list(F.struct("key", "first", "last", "place")).alias("parts"))

    def cut(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            out = [(i, p["key"], p["first"], p["place"], data[p["first"]:p["last"] + length].tobytes())
                   for i, (data, parts) in enumerate(zip(_texts(batch), batch.column(2).to_pylist())) for p in parts
                   if p["last"] + length <= len(data)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array([o[0] for o in out], pa.int64())),
                 *[pa.array([o[k] for o in out], pa.int64()) for k in (1, 2, 3)], pa.array([o[4] for o in out], pa.binary())],
                ["doc", "key", "first", "place", "part"])

    def compare(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, group = None, []

        def result():
            ranges = []
            for doc, start in sorted(set(_repeated_starts(group, length, keep_first))) if len(group) > 1 else []:
                if ranges and ranges[-1][0] == doc and ranges[-1][2] == start - 1:
                    ranges[-1][2] = start
                else:
                    ranges.append([doc, start, start])
            return pa.RecordBatch.from_arrays([pa.array([r[k] for r in ranges], kind) for k, kind in enumerate(
                [doc_type, pa.int64(), pa.int64()])], ["doc", "first", "last"])

        for batch in rows:
            doc_type = batch.schema.field(0).type
            for doc, k, first, place, text in zip(*[c.to_pylist() for c in batch.columns]):
                if k != key:
                    if group:
                        yield result()
                    key, group = k, []
                group.append((doc, first, place, text))
        if group:
            yield result()

    parts = docs.join(wanted, "doc").select("doc", "text", "parts").mapInArrow(
        cut, f"doc {kind}, key long, first long, place long, part binary")
    near = parts.repartition("key").sortWithinPartitions("key", "doc", "first").mapInArrow(
        _gathered(compare), f"doc {kind}, first long, last long")
    if keep_first:
        begun = found.groupBy("key", "whole").agg(F.min(segment).alias("one"))
        later = found.join(begun, ["key", "whole"]).where(~segment.eqNullSafe(F.col("one")))
        return later.select("doc", "first", "last").union(near)
    equal = found.join(kinds.where("n > 1").select("key", "whole"), ["key", "whole"], "left_semi")
    return (found.where("alike").select("doc", "first", "last").union(equal.select("doc", "first", "last"))
            .union(near))


def without_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = LENGTH,
                    keep_first: bool = False) -> DataFrame:
    """(doc, n_bytes, n_removed, n_spans, kept) of every row; kept holds the bytes that stay."""
    docs = docs.select(F.col(doc_id).alias("doc"), F.col(text).alias("text"))
    kind = docs.schema["doc"].dataType.simpleString()
    starts = saved(repeated_strings(docs, length, keep_first=keep_first), "suffix-repeats").groupBy("doc").agg(
        F.collect_list("first").alias("first"), F.collect_list("last").alias("last"))

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            out = []
            for data, first, last in zip(_texts(batch), batch.column(2), batch.column(3)):
                gone = np.zeros(len(data), bool)
                for a, b in zip(first.as_py() or [], last.as_py() or []):
                    gone[a:b + length] = True
                edges = np.count_nonzero(gone[1:] & ~gone[:-1]) + int(gone[:1].sum())
                out.append((len(data), int(gone.sum()), int(edges), data[~gone].tobytes()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *[pa.array([o[k] for o in out], pa.int64()) for k in range(3)],
                 pa.array([o[3] for o in out], pa.binary())], ["doc", "n_bytes", "n_removed", "n_spans", "kept"])

    return docs.join(starts, "doc", "left").select("doc", "text", "first", "last").mapInArrow(
        batches, f"doc {kind}, n_bytes long, n_removed long, n_spans long, kept binary")


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the bytes that long repeats cover, and the digest of what stays."""
    done = without_repeats(read(spark, folder, "documents"))
    return done.select(F.col("doc").alias("doc_id"), "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
