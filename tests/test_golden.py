"""Cleaning, dimensions, fact and reports on the hand-made table, with hand-checked answers."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from tests.golden import golden_lines
from tillroll.operators import cleaning, dimensions, facts, profiling, reports
from tillroll.plans import staging


@pytest.fixture(scope="module")
def raw(spark):
    return golden_lines(spark)


@pytest.fixture(scope="module")
def clean(raw):
    return cleaning.clean_transactions(raw)


def test_cleaning_keeps_eight_lines(clean, raw):
    assert sorted(r.line_id for r in clean.collect()) == [1, 2, 3, 4, 5, 9, 10, 13]
    summary = profiling.cleaning_summary(raw).first()
    assert (summary.rows_before, summary.rows_after, summary.revenue) == (13, 8, D("52.0210"))


def test_cleaning_is_idempotent(clean):
    again = cleaning.clean_transactions(clean)
    assert sorted(again.collect()) == sorted(clean.collect())


def test_resent_copies_count_once(spark, raw):
    doubled = golden_lines(spark, resend=[1, 2, 9])
    assert reports.kpi_summary(doubled).first() == reports.kpi_summary(raw).first()
    assert profiling.cleaning_summary(doubled).first().rows_before == 16


def test_dim_country(clean):
    got = [tuple(r) for r in dimensions.dim_country(clean).orderBy("country_id").collect()]
    assert got == [(1, "France", 3, D("18.02")), (2, "Germany", 1, D("8.00")),
                   (3, "United Kingdom", 4, D("26.01"))]


def test_dim_customer_uses_first_country_in_file_order(clean):
    got = [tuple(r) for r in dimensions.dim_customer(clean).orderBy("customer_id").collect()]
    assert got == [
        (1, "United Kingdom", dt.date(2009, 12, 1), dt.date(2010, 3, 31), 4, D("26.01")),
        (2, "Germany", dt.date(2009, 12, 3), dt.date(2009, 12, 5), 2, D("23.00")),
        (3, "France", dt.date(2010, 1, 10), dt.date(2010, 1, 10), 2, D("3.02")),
    ]


def test_dim_product_unweighted_mean(clean):
    got = [tuple(r) for r in dimensions.dim_product(clean).orderBy("product_id").collect()]
    assert got == [(1, "A1", "MUG RED", D("2.00"), 4), (2, "A1", "RED MUG", D("2.00"), 12),
                   (3, "B2", 'FRAME 7", OAK ', D("10.00"), 2), (4, "C3", "PAD", D("0.00"), 1),
                   (5, "D4", "CANDLE", D("1.01"), 4)]


def test_fact_orders_one_row_per_line(clean):
    rows = facts.fact_orders(clean).orderBy("order_line_id").collect()
    assert [r.order_line_id for r in rows] == list(range(1, 9))
    assert [r.product_id for r in rows] == [2, 3, 3, 2, 2, 4, 5, 5]
    assert [r.total_amount for r in rows] == [D(x) for x in
                                              ["5.00", "10.00", "10.00", "8.00", "15.00", "0.00", "3.02", "1.01"]]
    assert rows[0].date_id == 20091201


def test_staging_loader_fans_out(clean):
    products, countries = dimensions.dim_product(clean), dimensions.dim_country(clean)
    rows = staging.staged_fact_rows(staging.to_staging(clean), products, countries).collect()
    assert len(rows) == 11
    assert sum(r.total_amount for r in rows) == D("80.03")
    audit = staging.loader_fanout_audit(clean, products, countries).collect()
    assert sorted((r.line_id, r.staging_rows) for r in audit) == [(1, 2), (4, 2), (5, 2)]


def test_kpis(raw):
    row = reports.kpi_summary(raw).first()
    assert tuple(row) == (D("52.03"), 3, 5, D("10.41"))
    top = reports.kpi_top_country(raw).first()
    assert tuple(top) == ("United Kingdom", D("26.01"), D("49.99"))


def test_top_products(raw):
    by_units = [(r.stock_code, r.units) for r in reports.top_products(raw).orderBy("rank").collect()]
    assert by_units == [("A1", 16), ("D4", 4), ("B2", 2), ("C3", 1)]
    by_revenue = [(r.stock_code, r.revenue) for r in
                  reports.top_products_by_revenue(raw).orderBy("rank").collect()]
    assert by_revenue == [("A1", D("28.00")), ("B2", D("20.00")), ("D4", D("4.03")), ("C3", D("0.00"))]


def test_monthly_sales_skips_empty_months(raw):
    got = sorted(tuple(r) for r in reports.monthly_sales(raw).collect())
    assert got == [(2009, 12, D("48.00")), (2010, 1, D("3.02")), (2010, 3, D("1.01"))]


def test_profiles(raw):
    quantity = [r for r in profiling.profile_numeric(raw).collect() if r.column_name == "quantity"][0]
    assert quantity["count"] == 13 and quantity["min"] == -2 and quantity["max"] == 10
    assert round(quantity["mean"], 6) == 2.153846 and round(quantity["stddev"], 6) == 3.050851
    assert (quantity.p25, quantity.p50, quantity.p75) == (1.0, 1.0, 3.0)
    assert tuple(profiling.profile_anomalies(raw).first()) == (2, 1, 2)
    nulls = {r.column_name: r.missing for r in profiling.profile_nulls(raw).collect()}
    assert nulls["description"] == 1 and nulls["customer_id"] == 2 and nulls["country"] == 0


def test_calendar(spark):
    days = dimensions.dim_date(spark).collect()
    assert len(days) == 761 and sum(d.is_weekend for d in days) == 217
    saturday = [d for d in days if d.full_date == dt.date(2009, 12, 5)][0]
    assert (saturday.day_of_week, saturday.day_name, saturday.month_name) == (5, "Saturday", "December")


def test_calendar_takes_missing_bounds_from_the_lines(spark, raw):
    ends = lambda *bounds: dimensions.dim_date_of(raw, *bounds).agg(F.min("date_id"), F.max("date_id"), F.count("*")).first()
    assert tuple(ends()) == (20091201, 20100331, 121)
    assert tuple(ends("2010-03-01")) == (20100301, 20100331, 31)
    assert tuple(ends(None, "2009-12-31")) == (20091201, 20091231, 31)
    assert ends("2011-01-01")[2] == dimensions.dim_date_of(golden_lines(spark, rows=[])).count() == 0


def test_no_rows(spark):
    empty = golden_lines(spark, rows=[])
    row = reports.kpi_summary(empty).first()
    assert tuple(row) == (None, 0, 0, None)
    assert facts.fact_orders(cleaning.clean_transactions(empty)).count() == 0


def test_sales_calendar_keeps_days_without_sales(raw):
    days = reports.sales_calendar(raw).orderBy("full_date").collect()
    assert days[0].full_date == dt.date(2009, 12, 1) and days[-1].full_date == dt.date(2010, 3, 31)
    assert len(days) == 121
    assert sum(d.revenue for d in days) == D("52.03") and sum(d.lines for d in days) == 8
    quiet = [d for d in days if d.full_date == dt.date(2009, 12, 2)][0]
    assert (quiet.lines, quiet.revenue) == (0, D("0.00"))


def test_customer_segments_match_nearest_rank_quintiles(raw):
    import math
    rows = reports.customer_segments(raw).collect()
    rfm = {r.customer_id: r for r in reports.customer_rfm(raw).collect()}

    def cuts(values):
        ordered = sorted(values)
        return [ordered[math.ceil(p * len(ordered)) - 1] for p in (0.2, 0.4, 0.6, 0.8)]

    r_cuts = cuts([r.recency_days for r in rfm.values()])
    f_cuts = cuts([r.frequency for r in rfm.values()])
    m_cuts = cuts([r.monetary for r in rfm.values()])
    for row in rows:
        base = rfm[row.customer_id]
        assert row.r_score == 1 + sum(base.recency_days < c for c in r_cuts)
        assert row.f_score == 1 + sum(base.frequency > c for c in f_cuts)
        assert row.m_score == 1 + sum(base.monetary > c for c in m_cuts)
        assert row.rfm_cell == f"{row.r_score}{row.f_score}{row.m_score}"


def test_customer_segments_on_the_lake_match_brute_force(spark):
    import math

    from tests.conftest import data_dir
    from tillroll import jobs
    folder = f"{data_dir()}/sf0.001"
    rfm = {r.customer_id: r for r in jobs.customer_rfm(spark, folder).collect()}

    def cuts(values):
        ordered = sorted(values)
        return [ordered[math.ceil(p * len(ordered)) - 1] for p in (0.2, 0.4, 0.6, 0.8)]

    r_cuts = cuts([r.recency_days for r in rfm.values()])
    m_cuts = cuts([r.monetary for r in rfm.values()])
    rows = jobs.customer_segments(spark, folder).collect()
    assert len(rows) == len(rfm)
    for row in rows:
        assert row.r_score == 1 + sum(rfm[row.customer_id].recency_days < c for c in r_cuts)
        assert row.m_score == 1 + sum(rfm[row.customer_id].monetary > c for c in m_cuts)


def test_fact_increment_recovers_from_a_lost_log_write(spark, raw, clean, scratch_dir):
    from tillroll.plans import increments
    countries = dimensions.dim_country(clean)
    key_map = dimensions.product_key_map(dimensions.dim_product(clean))
    fact_path = f"{scratch_dir}/fact"
    first = increments.append_fact_increment(raw, fact_path, f"{scratch_dir}/log", countries, key_map)
    assert sorted(r.order_line_id for r in first.collect()) == list(range(1, 9))
    again = increments.append_fact_increment(raw, fact_path, f"{scratch_dir}/log", countries, key_map)
    assert again.count() == 0
    # A run whose log write was lost gives the same lines the same ids again.
    lost = increments.append_fact_increment(raw, fact_path, f"{scratch_dir}/other_log", countries, key_map)
    assert sorted(lost.collect()) == sorted(first.collect())
    assert increments.read_fact(spark, fact_path, f"{scratch_dir}/log").count() == 8
    assert increments.read_fact(spark, fact_path, f"{scratch_dir}/other_log").count() == 8
