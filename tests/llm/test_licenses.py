"""License passages against a count of every run of words."""

import math
import random
import re

from tillroll.llm import licenses

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text):
    return re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def slow(text, notices, phrases, share):
    """{(label, phrase): {start: share of the notice}} from all passages."""
    own, found = words(text), []
    for phrase, given in ((False, notices), (True, phrases)):
        for label, notice in given:
            asked = words(notice)
            need = math.ceil((1 if phrase else share) * len(set(asked)) - 1e-9)
            size = len(asked) if phrase else int(len(asked) / share + 1e-9)
            for i in range(max(1, len(own) - size + 1)):
                part = own[i:i + size]
                if len(set(part) & set(asked)) >= need and (not phrase or part == asked):
                    found.append((label, phrase, i))
    return sorted(found)


def test_passages_equal_brute_force(spark):
    rng = random.Random(4)
    notices = [("x", "a b c d e f g h i j"), ("y", "the a under license"), ("x", "k l k l m")]
    phrases = [("p", "a b"), ("q", "a a"), ("r", "the the a"), ("p", "z")]
    letters = [*"abcdefghijklmnop", "the", "under", "license", "É"]
    texts = [None, "", "--", "a", "A B", "a a a a", "the THE a; the the a", notices[0][1], "É" + notices[0][1], "z"]
    for _ in range(120):
        part = rng.choice([*notices, *phrases])[1].split()
        if rng.random() < 0.5:
            rng.shuffle(part)
        part[rng.randrange(len(part))] = rng.choice(letters)
        texts.append("\n".join(rng.choices(letters, k=rng.randrange(25)) + part + rng.choices(letters, k=rng.randrange(9))))
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)],
                                 "doc_id long, text string, doc string, n_words int").repartition(3)
    for share in (0.8, 0.5):
        found = {r.doc: r for r in licenses.scan(docs, notices=notices, phrases=phrases, share=share).collect()}
        assert len(found) == len(texts)
        for i, text in enumerate(texts):
            got = sorted((p.label, p.phrase, p.first_word + k) for p in found[i].passages for k in range(p.places))
            assert found[i].n_words == len(words(text))
            assert got == slow(text, notices, phrases, share), text
    assert licenses.scan(docs.limit(0)).count() == 0


def test_common_notices_are_labelled(spark, tmp_path):
    # Made up for the test.
    said = ["Licensed under the Apache License, Version 2.0.", "Released under the\nMIT License", "All rights reserved. CC BY 4.0",
            "This work is licensed under a Creative Commons Attribution 4.0 International License.",
            "Permission is hereby granted, free of charge, to any person who obtains a copy of the software and "
            "associated documentation files", "we all have rights under the law", "word " * 200000 + "cc by"]
    folder = f"file://{tmp_path}"
    spark.createDataFrame(list(enumerate(said)), "doc_id long, text string").write.parquet(f"{folder}/documents.parquet")
    found = {r.doc_id: r for r in licenses.document_licenses(spark, folder).collect()}
    assert [found[i].labels for i in range(7)] == ["apache", "mit", "cc-by,reserved", "cc-by", "mit", "", "cc-by"]
    assert [found[i].base_labels for i in range(7)] == ["", "", "cc-by,reserved", "", "", "", "cc-by"]
    assert (found[2].n_base, found[2].first_word, found[2].last_word, found[2].score) == (2, 0, 3, 1.0)
    assert (found[5].n_base, found[5].first_word, found[5].last_word, found[5].score) == (0, None, None, 0.0)
    assert found[6].first_word == 200000 and 0.8 <= found[4].score < 1
