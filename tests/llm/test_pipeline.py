"""The corpus pipeline keeps clean documents and acts on each kind of bad one."""

import random

import corpus_pipeline


def test_every_stage_takes_effect(spark, tmp_path):
    rng = random.Random(9)
    common = ["the", "of", "and", "to", "in"]
    words = common * 40 + [f"word{i}" for i in range(2000)]
    text = lambda n: " ".join(rng.choices(words, k=n))
    clean = [text(80) for _ in range(4)]
    item, near = text(40), clean[1].split()
    near[5] = "changed"
    rows = [(1, clean[0]), (2, clean[1]), (3, clean[2] + "\n" + clean[0]), (4, clean[0]), (5, "too short"), (6, None),
            (7, text(50) + " " + item + " " + text(50)), (8, clean[3])]
    docs = spark.createDataFrame([(i, t, "en", "made up", len(t or "")) for i, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    folder = f"file://{tmp_path}"
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    found = {r.doc_id: r.text for r in corpus_pipeline.run(spark, folder).collect()}
    assert found == {1: clean[0], 2: clean[1], 3: clean[2], 8: clean[3]}
    assert [name for name, _ in corpus_pipeline.STAGES] == [
        "quality_rules", "line_dedup", "near_dedup", "decontamination", "tokens"]
