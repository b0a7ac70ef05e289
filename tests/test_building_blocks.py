"""Dense ids, exact percentiles and exact ratios against brute force."""

import random
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.golden import golden_lines
from tillroll.functions.ids import dense_ids
from tillroll.functions.money import ratio_half_up
from tillroll.functions.quantiles import exact_percentiles
from tillroll.operators import cleaning, facts


def test_dense_ids_match_a_global_row_number(spark):
    rng = random.Random(7)
    ids = rng.sample(range(-10**12, 2**62), 3000) + [0, 1, 2**62 + 5]
    rows = [(i, rng.randint(0, 2)) for i in ids for _ in range(1 + (i % 3 == 0))]
    df = spark.createDataFrame(rows, "k long, sub int").distinct().repartition(5)
    got = dense_ids(df, ["k", "sub"], "id", start=11, buckets=7)
    want = df.withColumn("id", (F.row_number().over(Window.orderBy("k", "sub")) + 10).cast("long"))
    assert sorted(got.collect()) == sorted(want.select("k", "sub", "id").collect())


def test_dense_ids_do_not_depend_on_partitioning(spark):
    df = spark.range(0, 5000, 3).withColumnRenamed("id", "k")
    a = dense_ids(df.repartition(1), ["k"], "id", buckets=1).collect()
    b = dense_ids(df.repartition(13), ["k"], "id", buckets=9).collect()
    assert sorted(a) == sorted(b)


def test_dense_ids_on_empty_input(spark):
    df = spark.createDataFrame([], "k long")
    assert dense_ids(df, ["k"], "id").count() == 0


def test_exact_percentiles_match_numpy(spark):
    rng = random.Random(3)
    values = [rng.choice([1, 2, 2, 3, 5, 8, 13]) * rng.choice([1, 1, 10]) for _ in range(997)]
    values += [float(x) / 7 for x in range(50)]
    df = spark.createDataFrame([(float(v),) for v in values] + [(None,)] * 5, "v double")
    probs = [0.0, 0.25, 0.5, 0.75, 1.0]
    got = exact_percentiles(df, "v", probs)
    want = np.percentile(np.array(values, dtype=float), [p * 100 for p in probs])
    assert np.allclose(got, want, rtol=0, atol=1e-9)


def test_exact_percentiles_of_nothing(spark):
    df = spark.createDataFrame([(None,)], "v double")
    assert exact_percentiles(df, "v", [0.5]) == [None]


def test_ratio_half_up_is_exact(spark):
    rng = random.Random(11)
    cases = [(Decimal(rng.randint(-10**9, 10**9)) / 100, rng.randint(1, 10**6)) for _ in range(500)]
    cases += [(Decimal("0.05"), 10), (Decimal("1.005"), 1), (Decimal("-0.005"), 1), (Decimal("7"), 0)]
    df = spark.createDataFrame(cases, "n decimal(20,4), d long")
    got = df.select("n", "d", ratio_half_up(F.col("n"), F.col("d")).alias("r")).collect()
    for row in got:
        if row.d == 0:
            assert row.r is None
            continue
        exact = (row.n / Decimal(row.d))
        want = abs(exact).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        want = -want if exact < 0 else want
        assert row.r == want, (row.n, row.d, row.r, want)


def test_key_ids_match_one_ordered_window(spark):
    from tillroll.functions.ids import key_ids
    rng = random.Random(5)
    words = {"".join(rng.choice("abcAB xyzé") for _ in range(rng.randint(0, 6))) for _ in range(3000)}
    rows = [(w, rng.choice(["p", "q", None])) for w in words]
    df = spark.createDataFrame(rows, "code string, variant string").distinct().repartition(6)
    order = Window.orderBy(F.col("code").asc_nulls_first(), F.col("variant").asc_nulls_first())
    small = df.withColumn("id", F.row_number().over(order).cast("long"))
    large = key_ids(df, ["code", "variant"], "id")
    assert sorted(small.collect()) == sorted(large.select(*small.columns).collect())
    assert sorted(r.id for r in large.collect()) == list(range(1, df.count() + 1))


def test_dense_ids_put_null_keys_first_like_spark_ordering(spark):
    rows = [(None, 1), (None, 2)] + [(i, 0) for i in range(0, 400, 7)]
    df = spark.createDataFrame(rows, "k long, sub int")
    got = dense_ids(df, ["k", "sub"], "id", buckets=5)
    want = df.withColumn("id", F.row_number().over(Window.orderBy("k", "sub")).cast("long"))
    assert sorted(got.collect(), key=repr) == sorted(want.select("k", "sub", "id").collect(), key=repr)


def test_only_resent_lines_are_moved_to_drop_copies(spark):
    rows = [(i, 1.0, i % 4) for i in range(40)] + [(7, 1.0, 3), (7, 1.0, 3), (None, 1.0, 0), (None, 1.0, 0), (50, 0.0, 1)]
    lines = spark.createDataFrame(rows, "line_id long, unit_price double, place int").repartitionById(4, "place")
    kept = cleaning.filter_positive_price(lines)
    found = [tuple(r) for r in kept.collect()]
    assert len(found) == 41 and set(found) == {r for r in rows if r[1] > 0}
    once = kept.where("line_id <> 7").withColumn("now", F.spark_partition_id())
    assert {r.place - r.now for r in once.collect()} == {0}


def test_numbering_the_fact_saves_no_texts_that_it_does_not_hold(spark):
    fact = facts.fact_orders(cleaning.clean_transactions(golden_lines(spark)))
    saved = [spark.read.parquet(f).columns for f in fact.inputFiles()]
    assert any("quantity" in columns for columns in saved)
    assert not any("quantity" in columns and "description" in columns for columns in saved)
