"""Recommendations and churn probabilities: their rules on made-up lines, their quality on held-out months."""

import datetime as dt
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tillroll import jobs
from tillroll.operators import churn, cleaning, recommend
from tillroll.sources import lake

AT = dt.datetime(2011, 9, 1)
SCHEMA = "line_id long, stock_code string, quantity long, unit_price double, customer_id long, invoice_datetime timestamp_ntz"


def _lines(spark, rows):
    """Made-up lines from (customer, code, days before AT)."""
    return spark.createDataFrame([(i, code, 1, 2.0, who, None if days is None else AT - dt.timedelta(days=days))
                                  for i, (who, code, days) in enumerate(rows)], SCHEMA)


@pytest.fixture(scope="module")
def bought(spark):
    """Distinct (customer, product, whether before AT) of a lake."""
    raw = lake.invoice_lines(spark, f"{data_dir()}/sf0.01")
    code = F.upper(F.trim("stock_code"))
    old = F.col("invoice_datetime") < F.lit(str(AT)).cast("timestamp_ntz")
    rows = raw.where(cleaning.is_clean(raw) & code.rlike("^[0-9]{5}")).select("customer_id", code, old).distinct().collect()
    before, after = defaultdict(set), defaultdict(set)
    for who, product, early in rows:
        if early is not None:
            (before if early else after)[who].add(product)
    return before, after


def test_recommendations_are_new_and_hit_about_as_often_as_best_sellers(spark, bought):
    before, after = bought
    found = defaultdict(list)
    for r in jobs.recommend_products(spark, f"{data_dir()}/sf0.01").orderBy("customer_id", "rank").collect():
        found[r.customer_id].append(r)
    best = [p for p, _ in Counter(p for s in before.values() for p in s).most_common()]
    hits = usual = 0
    for who, own in before.items():
        rows = found[who]
        codes = {r.stock_code for r in rows}
        assert [r.rank for r in rows] == list(range(1, min(10, len(best) - len(own)) + 1)) and len(codes) == len(rows)
        assert not codes & own and codes <= set(best)
        assert all(a.score >= b.score for a, b in zip(rows, rows[1:]))
        hits += len(codes & after[who])
        usual += len({p for p in best if p not in own} & after[who] & set([p for p in best if p not in own][:10]))
    assert usual >= 500 and hits >= 0.9 * usual


def test_recommendations_of_small_catalogues(spark):
    everything = [(1, f"1000{i}", 5) for i in range(6)]
    rows = everything + [(2, " 10001 ", 9), (2, "10002", 9), (3, "POST", 3), (4, "10003a", -1), (5, "10004", None), (None, "10009", 4)]
    found = recommend.recommend_products(_lines(spark, rows), AT, length=3).collect()
    lists = defaultdict(list)
    for r in sorted(found):
        lists[r.customer_id].append(r.stock_code)
    assert set(lists) == {2, 3}  # the first knows every product, the others bought nothing in time
    assert len(lists[2]) == 3 and not set(lists[2]) & {"10001", "10002"}
    assert lists[3] == ["10001", "10002", "10000"]  # best sellers
    only_fees = recommend.recommend_products(_lines(spark, [(3, "POST", 3)]), AT)
    assert only_fees.count() == 0 and recommend.recommend_products(_lines(spark, rows).limit(0), AT).count() == 0


def test_churn_beats_the_true_share(spark):
    rows = jobs.predict_customer_churn(spark, f"{data_dir()}/sf0.01").collect()
    assert len(rows) >= 500 and all(0 <= r.churn_probability <= 1 for r in rows)
    share = sum(r.churned for r in rows) / len(rows)
    error = sum((r.churn_probability - r.churned) ** 2 for r in rows) / len(rows)
    assert error < 0.9 * share * (1 - share)


def test_churn_looks_no_further_than_the_reference_time(spark):
    past = [(who, "10001", days) for who in range(1, 30) for days in range(who, 400, 11 * who)]
    ends = [(1, "10001", 0), (2, "10001", -89.99), (3, "10001", -90), (4, "10001", None), (99, "10001", -1)]
    alone, with_later = (
        {r.customer_id: r for r in churn.predict_customer_churn(_lines(spark, rows), AT).collect()} for rows in (past, past + ends))
    assert set(alone) == set(with_later) == set(range(1, 30))
    assert {who for who, r in with_later.items() if not r.churned} == {1, 2} and all(r.churned for r in alone.values())
    assert all(abs(alone[who].churn_probability - r.churn_probability) < 1e-9 for who, r in with_later.items())


def test_churn_without_a_past_gives_everybody_the_same(spark):
    found = churn.predict_customer_churn(_lines(spark, [(1, "10001", 5), (2, "10001", 8)]), AT).collect()
    assert [r.churn_probability for r in found] == [0.5, 0.5]
    assert churn.predict_customer_churn(_lines(spark, []), AT).count() == 0


def test_churn_probabilities_need_no_model_in_the_tasks(spark, capsys):
    past = [(who, "10001", days) for who in range(1, 30) for days in range(who, 400, 11 * who)]
    churn.predict_customer_churn(_lines(spark, past), AT).explain()
    plan = capsys.readouterr().out
    assert "EXP(" in plan.upper() and "UDF" not in plan
