"""SimHash near-duplicates: documents whose fingerprints differ in few bits.

A fingerprint sums up the word shingles of a whole text in 64 bits. Covering masks find the close
ones: every bit position has a code of ``radius + 1`` bits, and table t keeps the positions whose
code has an odd overlap with t. However ``radius`` differing positions are chosen, some table
keeps none of them, so every pair within the radius meets in a table; none is left to chance.

Equal fingerprints count once. Within a table's bucket only links that join two groups are
returned, never all pairs. Buckets of more than ``MAX_BUCKET`` fingerprints are not compared
pairwise: each fingerprint is listed under all values within half the radius of it, and those
that share a value are linked, which takes time linear in their number.

Null, empty and blank texts have the fingerprint zero and are linked like any other.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.components import components
from tillroll.llm.text import free_name, read, saved

SHINGLE = 4
RADIUS = 4
MAX_BUCKET = 50_000
SEED = 42


def fingerprint(text: bytes | None, shingle: int = SHINGLE) -> int:
    """64 bits, each set if it is set in over half of the hashes of the text's word shingles."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    ends = list(accumulate(len(w) + 1 for w in words))
    line, width = b" ".join(words), min(shingle, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(line[a:b - 1], SEED) for a, b in zip([0, *ends], ends[width - 1:])), np.uint64)
    total = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 8192):
        bits = np.unpackbits(hashes[i:i + 8192].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        total += bits.sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * total > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = SHINGLE) -> DataFrame:
    """(doc, fingerprint) of every row; the fingerprint is a long that holds the 64 bits."""
    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            texts = batch.column(1).cast(pa.large_binary())
            prints = np.array([fingerprint(t.as_py(), shingle) for t in texts], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["doc", "fingerprint"])

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(doc_id, text).mapInArrow(batches, f"doc {kind}, fingerprint long")


def covering_masks(radius: int = RADIUS) -> list[int]:
    """2^(radius + 1) - 1 masks of 64 bits, one of which misses any ``radius`` given positions."""
    codes = range(1, 1 << (radius + 1))
    code = [codes[i % len(codes)] for i in range(64)]
    masks = [sum(1 << i for i in range(64) if (code[i] & t).bit_count() % 2) for t in codes]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _joining_links(keys: np.ndarray, prints: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links within equal keys (sorted) that connect all fingerprints that are close, without cycles."""
    group, links = np.arange(len(keys)), []
    left, step = np.arange(len(keys)), 0
    while True:
        step += 1
        left = left[left + step < len(keys)]
        left = left[keys[left] == keys[left + step]]
        if not len(left):
            return links
        close = left[np.bitwise_count((prints[left] ^ prints[left + step]).view(np.uint64)) <= radius]
        for i in close[group[close] != group[close + step]].tolist():
            a, b = group[i], group[i + step]
            if a != b:
                links.append((int(prints[i]), int(prints[i + step])))
                lo, hi = np.searchsorted(keys, [keys[i]], "left")[0], np.searchsorted(keys, [keys[i]], "right")[0]
                span = group[lo:hi]
                span[span == b] = a


def _bucket_links(members: DataFrame, radius: int) -> DataFrame:
    """(a, b) links of the rows (key, fingerprint), bucket by bucket."""
    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, prints = np.empty(0, np.int64), np.empty(0, np.int64)

        def links(k, p):
            found = np.array(_joining_links(k, p, radius), np.int64).reshape(-1, 2)
            return pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], ["a", "b"])

        for batch in rows:
            keys = np.concatenate([keys, batch.column(0).to_numpy()])
            prints = np.concatenate([prints, batch.column(1).to_numpy()])
            whole = np.searchsorted(keys, keys[-1]) if len(keys) else 0
            yield links(keys[:whole], prints[:whole])
            keys, prints = keys[whole:], prints[whole:]
        yield links(keys, prints)

    return (members.select("key", "fingerprint").repartition("key").sortWithinPartitions("key")
            .mapInArrow(batches, "a long, b long"))


def _neighbour_links(crowded: DataFrame, radius: int) -> DataFrame:
    """Links through shared values: two fingerprints within ``radius`` bits have a value halfway."""
    flips = [0] + [sum(1 << i for i in c) for n in range(1, (radius + 1) // 2 + 1) for c in combinations(range(64), n)]
    flips = [f - (1 << 64) if f >> 63 else f for f in flips]
    listed = crowded.withColumn("value", F.explode(F.transform(
        F.lit(flips), lambda f: F.col("fingerprint").bitwiseXOR(f))))
    hubs = listed.groupBy("value").agg(F.min("fingerprint").alias("a"), F.count("*").alias("n")).where("n > 1")
    links = listed.join(hubs.hint("merge"), "value").select("a", F.col("fingerprint").alias("b")).where("a != b").distinct()
    return links if radius % 2 == 0 else links.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= radius)


def bucket_members(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """(key, fingerprint, n) of every fingerprint in every bucket of n > 1 fingerprints.

    Spark takes the exploded rows for as small as the fingerprints that they come from, and would
    send all of them through the driver to every executor; the hint makes it shuffle both sides.
    """
    tables = [F.struct(F.xxhash64(F.lit(t), F.col("fingerprint").bitwiseAND(F.lit(m))).alias("key"))
              for t, m in enumerate(covering_masks(radius))]
    listed = prints.select("fingerprint", F.explode(F.array(*tables)).alias("t")).select("t.key", "fingerprint")
    shared = listed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    return listed.join(shared.hint("merge"), "key")


def near_links(prints: DataFrame, radius: int = RADIUS, max_bucket: int = MAX_BUCKET) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``radius`` bits of each other."""
    members = saved(bucket_members(prints, radius), "simhash-buckets")
    links = _bucket_links(members.where(F.col("n") <= max_bucket), radius)
    crowded = members.where(F.col("n") > max_bucket).select("fingerprint").distinct()
    if not crowded.isEmpty():
        links = links.union(_neighbour_links(crowded, radius))
    return links


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = SHINGLE,
                    radius: int = RADIUS, max_bucket: int = MAX_BUCKET) -> DataFrame:
    """(doc, fingerprint, component) of every row; component is the least id reachable by links."""
    prints = saved(fingerprints(docs, doc_id, text, shingle), "simhash")
    firsts = saved(prints.groupBy("fingerprint").agg(F.min("doc").alias("first")), "simhash-distinct")
    groups = components(near_links(firsts.select("fingerprint"), radius, max_bucket)).toDF("fingerprint", "root")
    roots = firsts.join(groups, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    least = roots.groupBy("root").agg(F.min("first").alias("component"))
    named = saved(roots.join(least, "root").select("fingerprint", "component"), "simhash-components")
    return prints.join(named, "fingerprint").select("doc", "fingerprint", "component")


def keep_first(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One document of each group of near-duplicates: the one with the least id.

    Rows that repeat an id are copies of one document, and all stay or go together. Rows without an id stay.
    """
    key = free_name(docs, "dropped_id")
    dropped = (near_duplicates(docs, doc_id, text).groupBy(F.col("doc").alias(key))
               .agg(F.max(F.col("doc") == F.col("component")).alias("first")).where("not first").select(key))
    return docs.join(dropped, F.col(doc_id) == F.col(key), "left_anti")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its fingerprint and its group of near-duplicates."""
    found = near_duplicates(read(spark, folder, "documents"))
    return found.select(F.col("doc").alias("doc_id"),
                        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        F.col("component").alias("component_id"))
