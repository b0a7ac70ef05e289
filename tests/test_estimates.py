"""Queries whose answers are estimates, checked against brute force on the lakes."""

import math

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tillroll import jobs
from tillroll.operators import cleaning, forecast, profiling, reports
from tillroll.sources import lake


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return f"{data_dir()}/{request.param}"


def _clean(spark, folder):
    return cleaning.clean_transactions(lake.invoice_lines(spark, folder))


def test_active_customers_within_five_percent(spark, folder):
    exact = _clean(spark, folder).select("customer_id").distinct().count()
    estimate = jobs.approx_active_customers(spark, folder).first().customers
    assert abs(estimate - exact) <= 0.05 * exact


def test_monthly_customers_within_five_percent(spark, folder):
    clean = _clean(spark, folder).where(F.col("invoice_datetime").isNotNull())
    exact = {(r.y, r.m): r.n for r in clean.groupBy(F.year("invoice_datetime").alias("y"),
                                                    F.month("invoice_datetime").alias("m"))
             .agg(F.count_distinct("customer_id").alias("n")).collect()}
    got = {(r.year, r.month): r.customers for r in jobs.approx_monthly_customers(spark, folder).collect()}
    assert set(got) == set(exact)
    for key, n in exact.items():
        assert abs(got[key] - n) <= 0.05 * n, key


def test_quantity_quartiles_within_one_percent_of_rank(spark, folder):
    values = sorted(r.quantity for r in _clean(spark, folder).select("quantity").collect())
    n = len(values)
    row = jobs.approx_quantity_quartiles(spark, folder).first()
    for p, q in ((0.25, row.q25), (0.5, row.q50), (0.75, row.q75)):
        first = values.index(q)
        last = n - 1 - values[::-1].index(q)
        assert first <= (p + 0.01) * n and last >= (p - 0.01) * n - 1, (p, q)


def test_top_products_meet_the_count_bounds(spark, folder):
    clean = _clean(spark, folder)
    n = clean.count()
    exact = {r.stock_code: r.c for r in clean.groupBy("stock_code").agg(F.count(F.lit(1)).alias("c")).collect()}
    got = jobs.approx_top_products(spark, folder).orderBy("rank").collect()
    assert [r.rank for r in got] == list(range(1, min(10, len(exact)) + 1))
    for r in got:
        assert abs(r.lines - exact[r.stock_code]) <= 0.001 * n
    tenth = sorted(exact.values(), reverse=True)[min(10, len(exact)) - 1]
    returned = {r.stock_code for r in got}
    for code, c in exact.items():
        if c > tenth + 0.002 * n:
            assert code in returned


def test_forecast_beats_the_mean_on_held_out_months(spark):
    monthly = reports.monthly_sales(lake.invoice_lines(spark, f"{data_dir()}/sf0.01"))
    series = sorted((r.year * 12 + r.month - 1, r.year, r.month, float(r.revenue)) for r in monthly.collect())
    train_rows, held_out = series[:-4], series[-4:]
    train = spark.createDataFrame([(y, m, r) for _, y, m, r in train_rows], "year int, month int, revenue double")
    predicted = {(r.year, r.month): float(r.forecast_revenue)
                 for r in forecast.monthly_sales_forecast(train, horizon=4).collect()}
    assert sorted(predicted) == [(y, m) for _, y, m, _ in held_out]
    mean = sum(r for *_, r in train_rows) / len(train_rows)
    model_error = sum(abs(predicted[(y, m)] - r) for _, y, m, r in held_out)
    mean_error = sum(abs(mean - r) for *_, r in held_out)
    assert model_error < mean_error


def test_profile_report_agrees_with_its_parts(spark):
    raw = lake.invoice_lines(spark, f"{data_dir()}/sf0.001")
    report = {(r.section, r.item, r.metric): r.value for r in profiling.profile_raw_lines(raw).collect()}
    assert report[("shape", "invoice_lines", "row_count")] == str(raw.count())
    for r in profiling.profile_nulls(raw).collect():
        assert report[("missing", r.column_name, "missing")] == str(r.missing)
    anomalies = profiling.profile_anomalies(raw).first()
    assert report[("anomalies", "invoice_lines", "returns")] == str(anomalies.returns)
    previews = [k for k in report if k[0] == "preview"]
    assert len(previews) == 5
    assert not math.isnan(float(report[("numeric", "quantity", "p50")]))
