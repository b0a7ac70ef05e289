"""License scan: every passage that holds most of a license notice, by an exact set-similarity join.

A notice is a short text with a label. A passage is a run of words, longer than the notice by
``1 / SHARE``, or a whole shorter document. It matches if it holds at least ``SHARE`` of the
notice's different words, in any order. All passages are judged, wherever they start. Three filters
leave out those that can't match, so that nearly all documents are done after looking up their
words once:

- prefix: the words of all notices are ordered by how many documents of the corpus hold them. A
  matching passage lacks few words, so it holds one of the notice's rarest ones, and only
  passages around those are counted;
- position: if the rarest word shared comes late in that order, too few words may be left to match;
- length: a document with fewer different words of the notice than needed holds no match.

A phrase is a notice whose passages are as long as itself, need all its words and then have to read
word for word.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z in lower case. Null and
empty texts hold nothing. Rows that repeat an id are scanned each for itself.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.decontaminate import plain_words
from tillroll.llm.text import read

SHARE = 0.8

# (label, phrase): short marks that count only word for word.
PHRASES = [("cc-by", "cc by"), ("gpl", "general public license"), ("reserved", "all rights reserved")]

# (label, notice): the sentences by which common licenses are declared in texts and source files.
NOTICES = [
    ("apache", "under the Apache License"),
    ("mit", "under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
            "General Public License as published by the Free Software Foundation"),
    ("lgpl", "under the terms of the GNU Lesser General Public License"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License"),
    ("cc-by", "is licensed under a Creative Commons Attribution International License"),
    ("cc-by-nc", "cc by nc"),
    ("cc-by-sa", "cc by sa"),
    ("cc0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights"),
]


class Notice:
    """A notice as ranks of its words, rarest first."""

    def __init__(self, label: str, words: list[int], share: float, phrase: bool):
        self.label, self.phrase = label, np.array(words) if phrase else None
        self.n_words = int(len(words) / share + 1e-9)
        self.order = sorted(set(words))
        self.needed = math.ceil(share * len(self.order) - 1e-9)
        self.prefix = self.order[:len(self.order) - self.needed + 1]


class Notices:
    """All notices, with the words that start a search for each."""

    def __init__(self, notices: list[tuple[str, str]], phrases: list[tuple[str, str]], share: float,
                 held: dict[bytes, int]):
        every = [(label, plain_words(text.encode()), phrase) for phrase, given in ((False, notices), (True, phrases))
                 for label, text in given]
        known = {w for _, words, _ in every for w in words}
        self.rank = {w: i for i, w in enumerate(sorted(known, key=lambda w: (held.get(w, 0), w)))}
        self.notices = [Notice(label, [self.rank[w] for w in words], 1.0 if phrase else share, phrase)
                        for label, words, phrase in every if words]
        self.starts = defaultdict(list)
        for notice in self.notices:
            for word in notice.prefix:
                self.starts[word].append(notice)

    def passages(self, words: list[bytes]) -> Iterator[tuple[str, bool, int, int, float]]:
        """(label, phrase, first word, places, share) of each run of neighbouring passages that match."""
        known = self.rank.get
        found = [(i, r) for i, w in enumerate(words) if (r := known(w)) is not None]
        here = {r for _, r in found}
        wanted = dict.fromkeys(n for r in here if r in self.starts for n in self.starts[r])
        if not wanted:
            return
        at, rank = np.array(found).T
        for notice in wanted:
            shared = [r for r in notice.order if r in here]
            if len(shared) < notice.needed:
                continue
            n_starts = max(1, len(words) - notice.n_words + 1)
            rare = at[np.isin(rank, [r for i, r in enumerate(shared) if r in notice.prefix and len(shared) - i >= notice.needed])]
            near = _covered(rare - notice.n_words + 1, rare, n_starts)
            count = np.zeros(n_starts, np.int64)
            for own in (at[rank == r] for r in shared):
                count += _covered(own - notice.n_words + 1, own, n_starts)
            match = near & (count >= notice.needed)
            if notice.phrase is not None:
                ids = np.full(len(words), -1)
                ids[at] = rank
                match[match] = [np.array_equal(ids[i:i + notice.n_words], notice.phrase) for i in np.flatnonzero(match)]
            edges = np.flatnonzero(np.diff(match, prepend=False, append=False))
            for start, end in zip(edges[::2].tolist(), edges[1::2].tolist()):
                yield notice.label, notice.phrase is not None, start, end - start, float(count[start:end].max()) / len(notice.order)


def _covered(first: np.ndarray, last: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` places lie between one of ``first`` and its ``last``, both included."""
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, first.clip(0, size), 1)
    np.add.at(change, (last + 1).clip(0, size), -1)
    return np.cumsum(change[:-1]) > 0


def word_documents(docs: DataFrame, text: str, words: set[bytes]) -> dict[bytes, int]:
    """How many documents hold each of the given words."""
    shared = docs.sparkSession.sparkContext.broadcast(words)

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = dict.fromkeys(shared.value, 0)
        for batch in rows:
            for value in batch.column(0).cast(pa.large_binary()):
                for word in shared.value.intersection(plain_words(value.as_py())):
                    total[word] += 1
        yield pa.RecordBatch.from_arrays([pa.array(total.keys(), pa.binary()), pa.array(total.values(), pa.int64())],
                                         ["word", "n"])

    counts = docs.select(text).mapInArrow(batches, "word binary, n long").groupBy("word").agg(F.sum("n"))
    return {bytes(word): n for word, n in counts.collect()}


def scan(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", notices=NOTICES, phrases=PHRASES,
         share: float = SHARE) -> DataFrame:
    """(doc, n_words, passages) of every row; each passage has label, phrase, first_word, places and share.

    Neighbouring passages that match one notice are one entry; ``places`` is their number.
    """
    words = {w for _, text_ in [*notices, *phrases] for w in plain_words(text_.encode())}
    ready = Notices(notices, phrases, share, word_documents(docs, text, words))
    shared = docs.sparkSession.sparkContext.broadcast(ready)
    kind = docs.schema[doc_id].dataType.simpleString()
    names = ["label", "phrase", "first_word", "places", "share"]
    entry = pa.struct(list(zip(names, [pa.string(), pa.bool_(), pa.int64(), pa.int64(), pa.float64()])))

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            sizes, found = [], []
            for value in batch.column(1).cast(pa.large_binary()):
                own = plain_words(value.as_py())
                sizes.append(len(own))
                found.append([dict(zip(names, p)) for p in shared.value.passages(own)])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(found, pa.list_(entry))],
                                             ["doc", "n_words", "passages"])

    return docs.select(doc_id, text).mapInArrow(
        batches, f"doc {kind}, n_words long, passages array<struct<label:string,phrase:boolean,first_word:long,"
                 "places:long,share:double>>")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its license phrases, all license labels, and the best share of a notice found."""
    found = scan(read(spark, folder, "documents"))
    phrases = F.filter("passages", lambda p: p["phrase"])
    labels = lambda passages: F.array_join(F.array_sort(F.array_distinct(passages["label"])), ",")
    return found.select(
        F.col("doc").alias("doc_id"), "n_words",
        F.aggregate(phrases, F.lit(0).cast("long"), lambda n, p: n + p["places"]).alias("n_base"),
        F.array_min(phrases["first_word"]).alias("first_word"),
        F.array_max(F.transform(phrases, lambda p: p["first_word"] + p["places"] - 1)).alias("last_word"),
        labels(phrases).alias("base_labels"), labels(F.col("passages")).alias("labels"),
        F.coalesce(F.array_max(F.col("passages")["share"]), F.lit(0.0)).alias("score"))
