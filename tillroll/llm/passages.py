"""Passage de-duplication: words in long runs that also occur elsewhere, found by fixed-block anchors.

Every document is cut into blocks of ``BLOCK`` words. A run of ``WINDOW`` words holds a whole block
wherever it starts, so if a run is repeated, some rolling window of ``BLOCK`` words in it equals a
block of the other copy. All rolling windows therefore probe an index of all blocks. Hits are
extended: the runs of ``WINDOW`` words around them are looked up whole, by a 64-bit hash, and
neighbouring repeated runs together make up the maximal repeats.

Index and probes are split by hash. Each task packs what it sends to one part of the index into
one row, and sends a window that it holds several times only once, so a passage that many
documents share stays small. The number of parts grows with the input.

A null text has no words. Rows that repeat an id lose what is repeated in any of them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.hashing import covered, part_hashes, run_hashes, word_bounds
from tillroll.llm.text import read

WINDOW = 35
BLOCK = 18
# Bytes of text for each part of the index, and rows packed together.
PART_BYTES = 1 << 24
ROWS = 2000


def _planes(values: np.ndarray) -> bytes:
    """Ascending places as differences, high bytes apart, which compresses well."""
    return np.diff(values, prepend=0).astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _places(data: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(data, np.uint8).reshape(4, -1).T.copy().view("<u4").ravel().astype(np.int64))


def _word_hashes(text: bytes | None) -> np.ndarray:
    data = np.frombuffer(text or b"", np.uint8)
    return part_hashes(data)(*word_bounds(data))


def _packed(docs: list, runs: list[np.ndarray], places: list[np.ndarray], every: int, bits: int) -> Iterator[tuple]:
    """Rows (part, docs, starts, at, hashes) for the runs at the given places of each document.

    Part -1 lists the places of runs that occur twice here, which need no answer. Of equal runs
    one is sent, at a multiple of ``every`` if there is one.
    """
    starts = np.cumsum([0] + [int(p[-1]) + 1 if len(p) else 0 for p in places])
    at = np.concatenate([p + s for p, s in zip(places, starts)])
    if not len(at):
        return
    hashes, block = np.concatenate(runs), np.concatenate(places) % every == 0
    order = np.argsort(hashes & ~np.uint64(1) | (~block).astype(np.uint64))
    ranked = hashes[order] >> np.uint64(1)
    new = np.concatenate([[True], ranked[1:] != ranked[:-1]])
    again = ~new | ~np.append(new[1:], True)
    head = starts[:-1].astype("<u4").tobytes()
    if again.any():
        yield -1, docs, head, _planes(np.sort(at[order[again]])), b""
    sent = np.sort(order[new])
    part = (hashes[sent] >> np.uint64(64 - bits)).astype(np.uint16 if bits <= 16 else np.int64)
    sent = sent[np.argsort(part, kind="stable")]
    ends = np.cumsum(np.bincount(part, minlength=1 << bits))
    for k in np.flatnonzero(np.diff(ends, prepend=0)):
        own = sent[ends[k - 1] if k else 0:ends[k]]
        yield int(k), docs, head, _planes(at[own]), hashes[own].astype("<u8").tobytes()


def _answers(messages: DataFrame, kind: str, every: int, whole: bool) -> DataFrame:
    """(doc, at) places of the sent runs that occur again, where one copy is at a multiple of ``every``."""
    def found(rows: list[tuple]) -> Iterator[tuple]:
        at = [_places(r[3]) for r in rows]
        starts = [np.frombuffer(r[2], "<u4").astype(np.int64) for r in rows]
        owner = [np.searchsorted(s, a, "right") - 1 for s, a in zip(starts, at)]
        local = [a - s[o] for a, s, o in zip(at, starts, owner)]
        hit = [np.ones(len(a), bool) for a in at]
        if rows[0][0] >= 0:
            size = np.cumsum([len(a) for a in at])[:-1]
            hashes = np.concatenate([np.frombuffer(r[4], "<u8" if whole else "<u4") for r in rows])
            order = np.argsort(hashes)
            ranked, block = hashes[order], (np.concatenate(local) % every == 0)[order]
            first = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]]))
            count = np.diff(np.append(first, len(ranked)))
            again = np.zeros(len(order), bool)
            again[order] = np.repeat((count > 1) & np.logical_or.reduceat(block, first), count)
            hit = np.split(again, size)
        for (_, docs, *_), o, a, h in zip(rows, owner, local, hit):
            o, a = o[h], a[h]
            cut = np.flatnonzero(np.concatenate([[True], o[1:] != o[:-1]])) if len(o) else []
            for i, j in zip(cut, [*cut[1:], len(o)]):
                yield docs[o[i]], a[i:j].astype("<u4").tobytes()

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []

        def answer():
            out = list(found(held))
            return pa.RecordBatch.from_arrays([pa.array([o[0] for o in out], doc_type), pa.array([o[1] for o in out], pa.binary())],
                                              ["doc", "at"])

        for batch in source:
            doc_type = batch.schema.field(1).type.value_type
            for row in zip(*[c.to_pylist() for c in batch.columns]):
                if held and (row[0] != held[0][0] or row[0] < 0):
                    yield answer()
                    held = []
                held.append(row)
        if held:
            yield answer()

    return (messages.repartition("part", F.when(F.col("part") < 0, F.xxhash64("at"))).sortWithinPartitions("part")
            .mapInArrow(batches, f"doc {kind}, at binary"))


def _messages(docs: DataFrame, kind: str, choose, every: int, bits: int, whole: bool) -> DataFrame:
    """Packed rows for the runs that ``choose(row values)`` returns as (hashes, places)."""
    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            for low in range(0, len(batch), ROWS):
                part = batch.slice(low, ROWS)
                chosen = [choose(*values) for values in zip(*[c.to_pylist() for c in part.columns[1:]])]
                rows = list(_packed(part.column(0).to_pylist(), [c[0] for c in chosen], [c[1] for c in chosen], every, bits))
                hashes = [r[4] if whole else np.frombuffer(r[4], "<u8").astype("<u4").tobytes() for r in rows]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r[0] for r in rows], pa.int32()), pa.array([r[1] for r in rows], pa.list_(part.schema.field(0).type)),
                     pa.array([r[2] for r in rows], pa.binary()), pa.array([r[3] for r in rows], pa.binary()),
                     pa.array(hashes, pa.binary())], ["part", "docs", "starts", "at", "hashes"])

    return docs.mapInArrow(batches, f"part int, docs array<{kind}>, starts binary, at binary, hashes binary")


def repeated_runs(docs: DataFrame, window: int = WINDOW, block: int = BLOCK) -> DataFrame:
    """(doc, at): places of the runs of ``window`` words that also start elsewhere.

    ``docs`` has doc and text as binary. ``block`` may be at most half of ``window`` plus one. The
    hits are joined to all documents, so that the texts a caller joins to the result by the same
    key move only once.
    """
    kind = docs.schema["doc"].dataType.simpleString()
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    bits = max(6, math.ceil(math.log2(size / PART_BYTES)) if size > PART_BYTES else 0)

    def rolling(text):
        hashes = run_hashes(_word_hashes(text), block)
        return hashes, np.arange(len(hashes))

    def around(text, hits):
        words = _word_hashes(text if hits else None)
        n = len(words) - window + 1
        if n <= 0:
            return np.empty(0, np.uint64), np.empty(0, np.int64)
        marked = np.zeros(len(words), bool)
        for h in hits or []:
            marked[np.frombuffer(h, "<u4")] = True
        near = np.flatnonzero(covered(np.flatnonzero(marked[::-1]), window - block + 1, len(words))[::-1][:n])
        return run_hashes(words, window)[near], near

    hits = _answers(_messages(docs, kind, rolling, block, bits, False), kind, block, False)
    hits = hits.groupBy("doc").agg(F.collect_list("at").alias("hits"))
    near = docs.join(hits, "doc", "left").select("doc", "text", "hits")
    return _answers(_messages(near, kind, around, 1, bits, True), kind, 1, True)


def without_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", window: int = WINDOW) -> DataFrame:
    """(doc, n_words, n_removed, kept) of every row; kept holds the words that stay, joined by spaces."""
    docs = docs.select(F.col(doc_id).alias("doc"), F.col(text).cast("binary").alias("text"))
    kind = docs.schema["doc"].dataType.simpleString()
    found = repeated_runs(docs, window).groupBy("doc").agg(F.collect_list("at").alias("runs"))

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            out = []
            for text, runs in zip(batch.column(1).cast(pa.large_binary()), batch.column(2)):
                words = (text.as_py() or b"").split()
                runs = [np.frombuffer(r, "<u4").astype(np.int64) for r in runs.as_py() or []]
                gone = covered(np.unique(np.concatenate(runs)), window, len(words)) if runs else np.zeros(len(words), bool)
                kept = [w for w, g in zip(words, gone.tolist()) if not g] if runs else words
                out.append((len(words), len(words) - len(kept), b" ".join(kept)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([o[0] for o in out], pa.int64()), pa.array([o[1] for o in out], pa.int64()),
                 pa.array([o[2] for o in out], pa.binary())], ["doc", "n_words", "n_removed", "kept"])

    return docs.join(found, "doc", "left").select("doc", "text", "runs").mapInArrow(
        batches, f"doc {kind}, n_words long, n_removed long, kept binary")


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the words that long repeats cover, and the digest of the words that stay."""
    done = without_repeats(read(spark, folder, "documents"))
    return done.select(F.col("doc").alias("doc_id"), "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
