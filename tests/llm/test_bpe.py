"""Token ids against the tiktoken library, exact round trips, appends and edits."""

import random

import numpy as np
import pytest
import tiktoken

from tillroll.llm import bpe

# Made up for the test: many scripts, odd white space, control strings, no spaces, empty.
TEXTS = ["", " ", "Hello, world! it's 2024\n\n  x", "Über die Straße — naïve café 東京タワー 😀👍🏽", "a" * 3000,
         "\x00\x01\t\x0b   ​﻿ end  \n", "<|endoftext|> is text", "ñandú'll we'VE", "\x1c\x1d \x85x",
         "thandinghe " * 50, "x=1;y+=2\r\n\r\n\t\tif(z){}"]


@pytest.fixture(scope="module")
def ranks():
    return bpe.tokenizer_ranks()


@pytest.fixture(scope="module")
def encoder(ranks):
    return bpe.Encoder(ranks)


def test_ids_equal_tiktoken(ranks, encoder):
    other = tiktoken.Encoding("test", pat_str=bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(2)
    parts = ["the", "ing", "é", " ", "ß", "0", "\n", "'s", "zz", "ion", "東", "!"]
    made = ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(3000)]
    for text in TEXTS + made:
        ids = encoder.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == other.encode_ordinary(text), text
        assert encoder.decode(ids) == text.encode()


def test_appends_and_edits_equal_encoding_anew(encoder):
    rng = random.Random(4)
    for _ in range(200):
        old = bytes(rng.choices(b"theinorands", k=rng.randrange(1, 40)))
        more = bytes(rng.choices(b"theinorands", k=8))
        last = encoder.prefixes(old)
        assert encoder.prefixes(old + more, last) == encoder.prefixes(old + more)
        at = rng.randrange(len(old))
        new = old[:at] + more + old[at + 1:]
        assert encoder.prefixes(new, last, at) == encoder.prefixes(new)


def test_columns_and_nulls(spark, ranks):
    docs = spark.createDataFrame([(1, None, b"x"), (2, "", b"y"), (2, "ab cd", None)],
                                 "doc_id long, text string, token_ids binary")
    done = bpe.decode(bpe.encode(docs, ranks), ranks, "token_ids_")
    assert done.columns == ["doc_id", "text", "token_ids", "token_ids_", "decoded"]
    assert [r.decoded for r in done.collect()] == [None, b"", b"ab cd"]
    assert bpe.encode(docs.limit(0), ranks).count() == 0
