"""Language-model scores from a word-pair trie in compact, memory-mapped levels.

The first level lists the words of the training texts, sorted by hash; the second the words that
follow each of them. Where the followers of a word begin is a monotone list, kept in Elias-Fano
form, and a follower is searched between the pointers of its context only. Both levels keep
smoothed probabilities as 16-bit codes.

Counts cover all training texts. Words and pairs that occur once are not stored: all words that
occur once have one probability, and the share of pairs seen once goes to the shorter context.
Every task first counts what it has and sends each word or pair once, so a frequent one stays
small. The finished levels go to each executor as files, which are mapped, not loaded; they hold
about a tenth of the text's size.

A null text is empty and consists of the end token. Rows that repeat an id are scored together, and so
are rows without one.
"""

from __future__ import annotations

import math
import os
import tempfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.hashing import part_hashes, word_bounds
from tillroll.llm.text import read, saved

END = np.array([0x5851F42D4C957F2D], np.uint64)
ROWS = 2000
PART_BYTES = 1 << 26
# Weight of the shorter context beside the counts of a context.
PRIOR = 1.0
CODES = 5000  # codes for each power of ten


class Monotone:
    """An ascending list in Elias-Fano form: low bytes as they are, the rest as gaps in unary."""

    def __init__(self, low: np.ndarray, words: np.ndarray):
        self.low, self.words = low, words
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])

    @staticmethod
    def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        high = values >> 8
        bits = np.zeros((int(high[-1]) + len(values)) // 64 * 64 + 64, np.uint8)
        bits[high + np.arange(len(values))] = 1
        return (values & 255).astype(np.uint8), np.packbits(bits, bitorder="little").view("<u8")

    def __getitem__(self, at: np.ndarray) -> np.ndarray:
        """Values at the given places: the place of the n-th set bit, less n, is the high part."""
        word = np.searchsorted(self.before, at, "right") - 1
        rest, left, shift = self.words[word], at - self.before[word], np.zeros(len(at), np.uint64)
        for width in (32, 16, 8, 4, 2, 1):
            count = np.bitwise_count((rest >> shift) & np.uint64((1 << width) - 1)).astype(np.int64)
            skip = left >= count
            left, shift = left - count * skip, shift + np.uint64(width) * skip
        return ((word * 64 + shift.astype(np.int64) - at) << 8) + self.low[at]


def coded(p: np.ndarray) -> np.ndarray:
    return np.clip(np.rint(-np.log10(p) * CODES), 0, 65535).astype("<u2")


def log10_of(codes: np.ndarray) -> np.ndarray:
    return codes / -CODES


def _column(files: tuple[str, ...], name: str, kind: str = "u1") -> np.ndarray:
    """A column of a shipped table as one memory-mapped array, in a file that an executor's workers share.

    The rows are copied into that file one by one, so the table is never in memory as a whole.
    """
    if not files:
        return np.empty(0, kind)
    path = SparkFiles.get(f"{files[0]}-{name}")
    if not os.path.exists(path):
        with tempfile.NamedTemporaryFile(dir=os.path.dirname(path), delete=False) as own:
            for file in files:
                for row in pq.ParquetFile(SparkFiles.get(file)).iter_batches(1, columns=[name]):
                    own.write(row.column(0)[0].as_py())
        os.replace(own.name, path)
    return np.memmap(path, kind, "r") if os.path.getsize(path) else np.empty(0, kind)


_loaded: dict[tuple[str, ...], object] = {}


def _once(name: tuple[str, ...], load):
    """``load(name)``, kept for the worker's next task."""
    if name not in _loaded:
        while len(_loaded) > 1:
            _loaded.pop(next(iter(_loaded)))
        _loaded[name] = load(name)
    return _loaded[name]


class Words:
    """First level: hash, count and probability code of each stored word; a word's id is its place.

    ``singles`` are the words that occur once and also stand in texts that are not learned from.
    """

    def __init__(self, files: tuple[str, ...]):
        self.hashes, self.counts, self.codes, self.singles = (_column(files, name, kind) for name, kind in (
            ("words", "<u8"), ("counts", "<u4"), ("codes", "<u2"), ("singles", "<u8")))

    def ids(self, hashes: np.ndarray) -> np.ndarray:
        """Ids of words, -1 for those that are not stored."""
        if not len(self.hashes):
            return np.full(len(hashes), -1)
        different, back = np.unique(hashes, return_inverse=True)
        at = np.searchsorted(self.hashes, different).clip(max=len(self.hashes) - 1)
        return np.where(self.hashes[at] == different, at, -1)[back]

    def times(self, hashes: np.ndarray, ids: np.ndarray, train: np.ndarray) -> np.ndarray:
        """How often the training texts hold each word; ``train`` tells which words stand in one of them."""
        counts = train.astype(np.int64)
        counts[ids >= 0] = self.counts[ids[ids >= 0]]
        asked = np.flatnonzero((ids < 0) & ~train)
        if len(asked) and len(self.singles):
            at = np.searchsorted(self.singles, hashes[asked]).clip(max=len(self.singles) - 1)
            counts[asked] = self.singles[at] == hashes[asked]
        return counts


class Pairs:
    """Second level, in parts by ranges of contexts."""

    def __init__(self, files: tuple[str, ...]):
        kinds = {"low": "u1", "high": "<u8", "next": "<u4", "codes": "<u2", "rest": "<u2"}
        columns, ends = {name: _column(files, name) for name in kinds}, dict.fromkeys(kinds, 0)
        self.parts = []
        for first, *sizes in _column(files, "sizes", "<i8").reshape(-1, 1 + len(kinds)).tolist():
            own = {}
            for (name, kind), size in zip(kinds.items(), sizes):
                own[name] = columns[name][ends[name]:ends[name] + size].view(kind)
                ends[name] += size
            self.parts.append((first, Monotone(own["low"], own["high"]), own["next"], own["codes"], own["rest"]))

    def find(self, context: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """log10 probability of each word after its context, nan if not stored, and of the context's rest."""
        p, rest = np.full(len(context), np.nan), np.zeros(len(context))
        for first, pointers, following, codes, left in self.parts:
            own = np.flatnonzero((context >= first) & (context < first + len(left)))
            if not len(own):
                continue
            at, wanted = context[own] - first, word[own]
            rest[own] = log10_of(left[at])
            low, end = pointers[at], pointers[at + 1]
            high = end
            while (open_ := low < high).any():
                middle = (low + high) // 2
                less = open_ & (following[np.minimum(middle, len(following) - 1)] < wanted)
                low, high = np.where(less, middle + 1, low), np.where(open_ & ~less, middle, high)
            hit = low < end
            hit[hit] = following[low[hit]] == wanted[hit]
            p[own[hit]] = log10_of(codes[low[hit]])
        return p, rest


def _tokens(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words and end tokens of some texts, and the number of the text each is from."""
    found = []
    for text in texts:
        data = np.frombuffer((text or b"").lower(), np.uint8)
        found += [part_hashes(data)(*word_bounds(data)), END]
    sizes = [len(a) + 1 for a in found[::2]]
    return np.concatenate(found), np.repeat(np.arange(len(texts)), sizes)


def _slices(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.slice(low, ROWS) for batch in rows for low in range(0, len(batch), ROWS))


def _bytes(values: np.ndarray, kind: str) -> bytes:
    """The values with their first bytes together, then the second, and so on; compresses better."""
    return values.astype(kind).view(np.uint8).reshape(-1, np.dtype(kind).itemsize).T.tobytes()


def _values(data: bytes, kind: str) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).ravel()


def _by_part(rows: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
    """The rows of each part; they arrive sorted by part."""
    held: list[dict] = []
    for batch in rows:
        for row in batch.to_pylist():
            if held and held[0]["part"] != row["part"]:
                yield held
                held = []
            held.append(row)
    if held:
        yield held


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    keys, first = keys[order], np.flatnonzero(np.concatenate([[True], np.diff(keys[order]) != 0])) if len(keys) else []
    return (keys[first], np.add.reduceat(counts[order], first)) if len(keys) else (keys, counts)


def _count_words(docs: DataFrame, bits: int) -> DataFrame:
    """A row for each of 2^bits parts of the words, with its sorted words and counts.

    Texts send their different words only, so what a part receives and keeps depends on its words,
    not on the number of documents.
    """
    def send(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(rows):
            train = np.array(batch.column(2).to_pylist(), bool)
            tokens, owner = _tokens(batch.column(1).to_pylist())
            words, place = np.unique(tokens, return_inverse=True)
            learned = np.bincount(place, train[owner], len(words)).astype(np.int64)
            asked = np.bincount(place, ~train[owner], len(words)) > 0
            cut = np.searchsorted(words >> np.uint64(64 - bits), np.arange((1 << bits) + 1).astype(np.uint64))
            out = [(k, _bytes(words[a:b], "<u8"), _bytes(learned[a:b], "<u4"), _bytes(asked[a:b], "u1"))
                   for k, (a, b) in enumerate(zip(cut, cut[1:])) if a < b]
            yield pa.RecordBatch.from_arrays([pa.array([o[k] for o in out], pa.binary() if k else pa.int32()) for k in range(4)],
                                             ["part", "words", "learned", "asked"])

    def count(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _by_part(rows):
            found = np.concatenate([_values(r["words"], "<u8") for r in part])
            asked = found[np.concatenate([_values(r["asked"], "u1") for r in part]) > 0]
            words, counts = _summed(found, np.concatenate([_values(r["learned"], "<u4") for r in part]).astype(np.int64))
            more, singles = counts > 1, np.intersect1d(words[counts == 1], asked)
            stats = [int(counts.sum()), int((counts > 0).sum()), int((counts == 1).sum()), int((counts == 2).sum())]
            out = [part[0]["part"], words[more].astype("<u8").tobytes(), counts[more].astype("<u4").tobytes(),
                   singles.astype("<u8").tobytes(), stats]
            yield pa.RecordBatch.from_arrays([pa.array([o], t) for o, t in zip(out, types)],
                                             ["part", "words", "counts", "singles", "stats"])

    types = [pa.int32(), pa.binary(), pa.binary(), pa.binary(), pa.list_(pa.int64())]
    sent = docs.mapInArrow(send, "part int, words binary, learned binary, asked binary")
    return saved(sent.repartition("part").sortWithinPartitions("part").mapInArrow(
        count, "part int, words binary, counts binary, singles binary, stats array<bigint>"), "lm-words")


def _shipped(df: DataFrame, parts: int, label: str) -> tuple[str, ...]:
    """Write a table, a file for each part, and have them sent to all executors; returns their names there, by part."""
    files = saved(df.repartitionById(parts, "part"), label).inputFiles()
    for file in files:
        df.sparkSession.sparkContext.addFile(file)
    return tuple(sorted(file.rpartition("/")[2] for file in files))


def _count_pairs(docs: DataFrame, words: tuple[str, ...], parts: int) -> DataFrame:
    """Second level: the followers of each word that occur after it twice or more."""
    def send(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _once(words, Words)
        for batch in _slices(rows):
            tokens, owner = _tokens(batch.column(1).to_pylist())
            ids = known.ids(tokens)
            real = (owner[1:] == owner[:-1]) & (ids[1:] >= 0) & (ids[:-1] >= 0)
            pairs, times = np.unique((ids[:-1][real] << 32) | ids[1:][real], return_counts=True)
            part = (pairs >> 32) * parts // max(len(known.hashes), 1)
            cut = np.searchsorted(part, np.arange(parts + 1))
            out = [(k, _bytes(np.diff(pairs[a:b], prepend=0), "<u8"), _bytes(times[a:b], "<u4"))
                   for k, (a, b) in enumerate(zip(cut, cut[1:])) if a < b]
            yield pa.RecordBatch.from_arrays([pa.array([o[k] for o in out], t) for k, t in enumerate(
                [pa.int32(), pa.binary(), pa.binary()])], ["part", "pairs", "times"])

    def build(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _once(words, Words)
        for part in _by_part(rows):
            pairs, times = _summed(np.concatenate([np.cumsum(_values(r["pairs"], "<u8").astype(np.int64)) for r in part]),
                                   np.concatenate([_values(r["times"], "<u4") for r in part]).astype(np.int64))
            pairs, times = pairs[times > 1], times[times > 1]
            if not len(pairs):
                continue
            context, word = pairs >> 32, pairs & 0xFFFFFFFF
            first, n = int(context[0]), int(context[-1] - context[0]) + 1
            total = known.counts[first:first + n] + PRIOR
            rest = 1 - np.bincount(context - first, times, n) / total
            p = times / total[context - first] + rest[context - first] * 10 ** log10_of(known.codes[word])
            low, high = Monotone.encode(np.searchsorted(context, np.arange(first, first + n + 1)))
            arrays = [low, high, word.astype("<u4"), coded(p), coded(rest)]
            sizes = np.array([first, *[a.nbytes for a in arrays]], "<i8")
            yield pa.RecordBatch.from_arrays(
                [pa.array([part[0]["part"]], pa.int32()), *[pa.array([a.tobytes()], pa.binary()) for a in (sizes, *arrays)]],
                ["part", "sizes", "low", "high", "next", "codes", "rest"])

    sent = docs.where("train").mapInArrow(send, "part int, pairs binary, times binary")
    return sent.repartition("part").sortWithinPartitions("part").mapInArrow(
        build, "part int, sizes binary, low binary, high binary, next binary, codes binary, rest binary")


def scores(docs: DataFrame, train: Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc, n_tokens, n_known, train_tokens, base_score, score) of every row, learning from ``train`` rows.

    ``base_score`` is that of single words with a tenth added to each count; unseen words are one class.
    """
    docs = docs.select(F.col(doc_id).alias("doc"), F.col(text).cast("binary").alias("text"), train.alias("train"))
    kind = docs.schema["doc"].dataType.simpleString()
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    bits = max(4, math.ceil(math.log2(max(1, size / PART_BYTES))))
    counted = _count_words(docs, bits)
    total, different, once, twice = (x or 0 for x in counted.agg(*[F.sum(F.col("stats")[k]) for k in range(4)]).first())
    less = once / (once + 2 * twice) if once else 0.5  # taken from every count for words not seen
    seen, unseen = (1 - less) / max(total, 1), max(less * different, 1) / max(total, 1)

    def code(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            codes = [coded((np.frombuffer(c, "<u4") - less) / total).tobytes() for c in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(codes, pa.binary())], ["part", "words", "counts", "singles", "codes"])

    words = _shipped(counted.select("part", "words", "counts", "singles").mapInArrow(
        code, "part int, words binary, counts binary, singles binary, codes binary"), 1 << bits, "lm-level-1")
    pairs = _shipped(_count_pairs(docs, words, 1 << bits), 1 << bits, "lm-level-2")
    names = ["n_tokens", "n_known", "n_single", "base", "stored"]

    def score(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, trie = _once(words, Words), _once(pairs, Pairs)
        for batch in _slices(rows):
            tokens, owner = _tokens(batch.column(1).to_pylist())
            ids = known.ids(tokens)
            context = np.where(np.concatenate([[False], owner[1:] == owner[:-1]]), np.concatenate([[-1], ids[:-1]]), -1)
            both, back = np.unique(((context + 1) << 32) | (ids + 1), return_inverse=True)
            c, w = (both >> 32) - 1, (both & 0xFFFFFFFF) - 1
            p, rest = trie.find(c, w)
            alone = np.zeros(len(w))
            alone[w >= 0] = log10_of(known.codes[w[w >= 0]])
            value = np.where(np.isnan(p), rest + alone, p)[back]
            times = known.times(tokens, ids, np.array(batch.column(2).to_pylist(), bool)[owner])
            sums = [np.bincount(owner, w, len(batch)) for w in (np.ones(len(owner)), times > 0, times == 1, np.log10(times + 0.1), value)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, sums)], ["doc", *names])

    fields = ", ".join(f"{name} double" for name in names)
    sums = docs.mapInArrow(score, f"doc {kind}, {fields}").groupBy("doc").agg(*[F.sum(name).alias(name) for name in names])
    n, k, s = F.col("n_tokens"), F.col("n_known"), F.col("n_single")
    return sums.select(
        "doc", n.cast("long").alias("n_tokens"), k.cast("long").alias("n_known"), F.lit(int(total)).alias("train_tokens"),
        (F.col("base") - n * math.log10(total + 0.1 * (different + 1))).alias("base_score"),
        (F.col("stored") + s * math.log10(seen) + (n - k) * math.log10(unseen)).alias("score"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its log10 probability; a tenth of the documents is held out of training."""
    docs = read(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    done = scores(docs, ~held_out)
    return done.withColumnRenamed("doc", "doc_id").withColumn("held_out", held_out).select(
        "doc_id", "held_out", "n_tokens", "n_known", F.col("train_tokens").cast("long"), "base_score", "score")
