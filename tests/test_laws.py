"""Laws that hold for any input, checked on random small tables with odd rows
(all rows are made up by the generator)."""

import datetime as dt
from decimal import Decimal as D

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tillroll.operators import cleaning, facts, reports
from tillroll.schemas import RAW_LINES

LOADED = dt.datetime(2011, 1, 1, tzinfo=dt.timezone.utc)

line = st.tuples(
    st.sampled_from(["1001", "1002", "C1003", "A1004", None]),
    st.sampled_from(["A1", "a1", "B2", "B2 ", None]),
    st.sampled_from(["MUG", "mug", "MUG ", None]),
    st.one_of(st.none(), st.integers(-5, 50)),
    st.one_of(st.none(), st.datetimes(dt.datetime(2009, 11, 25), dt.datetime(2012, 1, 5))),
    st.one_of(st.none(), st.just(float("nan")), st.sampled_from([0.0, -1.0, 0.001, 0.005, 1.005, 1.375, 2.5, 10.0])),
    st.one_of(st.none(), st.integers(1, 4)),
    st.sampled_from(["France", "France ", "Germany", None]),
)


def _raw(spark, values, resend):
    rows = [(i + 1, *v[:4], v[4].replace(second=0, microsecond=0) if v[4] else None, *v[5:],
             "f.xlsx", LOADED) for i, v in enumerate(values)]
    rows += [r for r in rows if r[0] % 5 == resend]
    return spark.createDataFrame(rows, RAW_LINES)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(line, min_size=0, max_size=40), resend=st.integers(0, 4))
def test_laws(spark, values, resend):
    raw = _raw(spark, values, resend)
    clean = cleaning.clean_transactions(raw)
    n = clean.count()
    assert sorted(cleaning.clean_transactions(clean).collect()) == sorted(clean.collect())

    fact = facts.fact_orders(clean)
    ids = sorted(r.order_line_id for r in fact.select("order_line_id").collect())
    assert ids == list(range(1, n + 1))

    total = reports.kpi_total_revenue(raw).first().revenue
    fact_total = fact.agg(F.sum("total_amount")).first()[0]
    assert (total or D(0)) == (fact_total or D(0))
    by_country = sum((r.revenue for r in reports.sales_by_country(raw).collect()), D(0))
    null_country = clean.where(F.col("country").isNull()).agg(
        F.sum(F.round("total_amount", 2))).first()[0] or D(0)
    assert by_country + null_country == (total or D(0))
    monthly = {(r.year, r.month): r.revenue for r in reports.monthly_sales(raw).collect()}
    split = {}
    for r in reports.monthly_sales_by_country(raw).collect():
        split[(r.year, r.month)] = split.get((r.year, r.month), D(0)) + r.revenue
    for key, revenue in split.items():
        assert revenue <= monthly[key]

    spread = raw.repartition(7)
    assert sorted(reports.kpi_summary(spread).collect()) == sorted(reports.kpi_summary(raw).collect())
    assert sorted(facts.fact_orders(cleaning.clean_transactions(spread)).collect()) == sorted(fact.collect())
