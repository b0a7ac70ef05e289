"""Byte-level BPE by dynamic programming over prefixes.

Every prefix of a piece of text has one BPE encoding, and that encoding is the encoding of a
shorter prefix plus one last token. So it is enough to store each prefix's last token: it is the
one token that ends the prefix and that BPE leaves standing next to the last token before it.
Appending bytes only adds entries, and after an edit only the entries from there on are redone.

Ids are stored as little-endian unsigned 32-bit integers. Null text has no ids.
"""

from __future__ import annotations

import base64
import os
import re
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from tillroll.llm.text import free_name, read

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS = "byte_bpe_multi_50k.tiktoken"
# Entries that a task remembers at most; then it starts anew, which changes no result.
REMEMBERED = 700_000
# Token pairs are cheaper to judge anew.
REMEMBERED_PAIRS = 200_000
# Rows encoded together.
ROWS = 2000


_ODD_SPACE = re.compile(r"\s | \s|^ | $")


def _shared(a: bytes, b: bytes) -> int:
    """Length of the common start of two byte strings."""
    return next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


class Encoder:
    """The tokens of one vocabulary: ``ranks`` gives the id, and merge priority, of each byte string."""

    def __init__(self, ranks: dict[bytes, int], split: str = SPLIT):
        self.ranks, self.tokens = ranks, {i: t for t, i in ranks.items()}
        self.split = regex.compile(split)
        self.longest = max(map(len, ranks))
        # The two tokens that merge last into each token that BPE can make; none for single bytes.
        self.halves: dict[int, tuple[int, int] | None] = {}
        # Ids of these tokens, and -1 for what only begins one.
        self.begins: dict[bytes, int] = {}
        for token, i in ranks.items():
            parts = self._merged(token)
            if len(parts) < 3:
                self.halves[i] = (ranks[parts[0]], ranks[parts[1]]) if len(parts) == 2 else None
                self.begins[token] = i
                for end in range(1, len(token)):
                    self.begins.setdefault(token[:end], -1)
        self.pairs: dict[tuple[int, int], bool] = {}
        self.pieces: dict[str, bytes] = {}
        self.words: dict[str, bytes] = {}

    def _merged(self, data: bytes) -> list[bytes]:
        """What merging the best-ranked neighbours leaves of a byte string, without the merge that makes it whole."""
        parts = [data[i:i + 1] for i in range(len(data))]
        while len(parts) > 2:
            best = min((self.ranks.get(a + b, len(self.ranks)), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if best[0] == len(self.ranks):
                break
            i = best[1]
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def _stand(self, left: int, right: int) -> bool:
        """Whether BPE leaves the two tokens as they are when they are neighbours.

        Their merges are undone, latest first, down to single bytes. If the parts that meet at the
        border could merge before the next merge that was undone, BPE would have done that instead.
        """
        known = self.pairs.get((left, right))
        if known is None:
            if len(self.pairs) >= REMEMBERED_PAIRS:
                self.pairs.clear()
            a, b, limit, known = left, right, len(self.ranks), True
            while known:
                known = self.ranks.get(self.tokens[a] + self.tokens[b], limit) >= limit
                inner, outer = self.halves[a], self.halves[b]
                if inner is None and outer is None:
                    break
                # Of equal merges the one further left comes first.
                if outer is None or inner is not None and a > b:
                    limit, a = a, inner[1]
                else:
                    limit, b = b + 1, outer[0]
            self.pairs[left, right] = known
        return known

    def prefixes(self, data: bytes, last: list[int] | None = None, changed: int | None = None) -> list[int]:
        """The last token of every prefix of ``data``; entry 0, of the empty prefix, is -1.

        ``last`` may hold the entries of an earlier text that equals ``data`` in its first
        ``changed`` bytes (by default: in all its bytes); they are kept.
        """
        last = [-1] if last is None else last[:None if changed is None else changed + 1]
        token_at, stand, done = self.begins.get, self._stand, len(last) - 1
        starts = [s for s in range(max(0, done - self.longest), done) if data[s:done] in self.begins]
        for end in range(len(last), len(data) + 1):
            starts.append(end - 1)
            going, found = [], None  # a start from which no token goes on is done with
            for start in starts:
                token = token_at(data[start:end])
                if token is not None:
                    going.append(start)
                    if found is None and token >= 0 and (not start or stand(last[start], token)):
                        found = token
            last.append(found)
            starts = going
        return last

    def read_back(self, last: list[int]) -> list[int]:
        """The ids that the last tokens of all prefixes stand for."""
        ids, end = [], len(last) - 1
        while end:
            ids.append(last[end])
            end -= len(self.tokens[last[end]])
        return ids[::-1]

    def _learn(self, pieces: set[str]) -> None:
        """Remember the ids of new pieces, in order, so that each reuses the start it shares with the last."""
        before, last = b"", [-1]
        for data in sorted(p.encode() for p in pieces):
            token = self.ranks.get(data)
            if token is None:
                last, before = self.prefixes(data, last, _shared(before, data)), data
            ids = [token] if token is not None else self.read_back(last)
            self.pieces[data.decode()] = struct.pack(f"<{len(ids)}I", *ids)

    def encode_all(self, texts: list[str | None]) -> list[bytes | None]:
        """Ids of each text, each match of the split pattern encoded for itself.

        A single space between other characters always starts a match, so the words after such
        spaces can be remembered whole; texts with other runs of white space are split as one.
        """
        for known in (self.pieces, self.words):
            if len(known) >= REMEMBERED:
                known.clear()
        cut = [None if t is None else [t] if _ODD_SPACE.search(t) else t.split(" ") for t in texts]
        starts = [self.split.findall(c[0]) if c else [] for c in cut]
        new = {w: self.split.findall(" " + w) for w in set().union(*[c[1:] for c in cut if c]) - self.words.keys()}
        self._learn(set().union(*starts, *new.values()) - self.pieces.keys())
        ids = self.pieces.__getitem__
        self.words.update((w, b"".join(map(ids, found))) for w, found in new.items())
        return [None if c is None else b"".join([*map(ids, s), *map(self.words.__getitem__, c[1:])])
                for c, s in zip(cut, starts)]

    def encode(self, text: str) -> bytes:
        return self.encode_all([text])[0]

    def decode_all(self, ids: list[bytes | None]) -> list[bytes | None]:
        return [None if i is None else self.decode(i) for i in ids]

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def load_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file: base64 of a token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


_encoders: dict[int, Encoder] = {}


def _mapped(df: DataFrame, column: str, name: str, ranks: dict[bytes, int], method: str) -> DataFrame:
    """``df`` with a binary column ``name`` made from ``column`` by a method of the encoder."""
    shared = df.sparkSession.sparkContext.broadcast(ranks)

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = hash(frozenset(shared.value.items()))
        if key not in _encoders:  # a worker keeps what it has learned for its next task
            _encoders.clear()
            _encoders[key] = Encoder(shared.value)
        change = getattr(_encoders[key], method)
        for batch in rows:
            at = batch.schema.get_field_index(column)
            for start in range(0, len(batch), ROWS):
                part = batch.slice(start, ROWS)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(change(part.column(at).to_pylist()), pa.binary())],
                    [*batch.schema.names, name])

    return df.mapInArrow(batches, StructType([*df.schema.fields, StructField(name, BinaryType())]))


def encode(df: DataFrame, ranks: dict[bytes, int], text: str = "text", ids: str = "token_ids") -> DataFrame:
    """``df`` with the token ids of its texts as a binary column named ``ids`` or a free variant."""
    return _mapped(df, text, free_name(df, ids), ranks, "encode_all")


def decode(df: DataFrame, ranks: dict[bytes, int], ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """``df`` with the bytes that its token ids stand for, named ``text`` or a free variant."""
    return _mapped(df, ids, free_name(df, text), ranks, "decode_all")


def tokenizer_ranks(folder: str | None = None) -> dict[bytes, int]:
    """Ranks of the multilingual vocabulary in ``folder``, by default the one TOKENIZER_DIR names."""
    return load_ranks(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the number and digest of its token ids, and the digest of their text."""
    ranks = tokenizer_ranks()
    encoded = encode(read(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text")), ranks)
    decoded = decode(encoded.drop("text"), ranks)
    return decoded.select("doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
