"""Physical plans: pushdown and pruning reach the scan, no Cartesian products, no Python
evaluation, and no unpartitioned window over lines."""

import re

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tillroll import jobs
from tillroll.plans import layout
from tillroll.session import run_dir


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


LINE_JOBS = ["clean_transactions", "kpi_summary", "sales_by_country", "dim_customer", "dim_product",
             "fact_orders", "fact_line_ids", "top_products", "customer_cohorts", "star_join",
             "returns_by_product", "repeated_lines_report", "late_lines_report", "validate_raw_lines"]


@pytest.mark.parametrize("name", LINE_JOBS)
def test_no_cartesian_product_or_python(spark, name):
    text = plan_text(getattr(jobs, name)(spark, f"{data_dir()}/sf0.001"))
    for banned in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert banned not in text, f"{name} plans {banned}"


def test_the_fact_reads_numbered_lines_without_a_shuffle(spark):
    text = plan_text(jobs.fact_orders(spark, f"{data_dir()}/sf0.001"))
    assert "Window" not in text and "BroadcastHashJoin" in text
    # The only exchange left is over one row per stock code.
    exchanged = [line for line in text.splitlines() if "Exchange hashpartitioning" in line]
    assert all("stock_code" in line for line in exchanged)


def test_each_table_is_saved_once(spark, monkeypatch):
    saved = []
    from tillroll.functions import joins
    monkeypatch.setattr(joins, "run_dir", lambda session, label: saved.append(label) or run_dir(session, label))
    jobs.fact_orders(spark, f"{data_dir()}/sf0.001").collect()
    # Cleaned lines and their numbered form, and for two dimensions the keys and their numbered form.
    assert len(saved) == 6


@pytest.mark.parametrize("name", ["customer_rfm", "customer_segments", "sales_calendar", "monthly_sales_forecast"])
def test_reports_that_need_a_total_first_do_not_read_lines_again(spark, name):
    files = getattr(jobs, name)(spark, f"{data_dir()}/sf0.001").inputFiles()
    assert files and not any("invoice_lines" in file for file in files)


def test_filters_and_columns_reach_the_scan(spark):
    text = plan_text(jobs.sales_by_country(spark, f"{data_dir()}/sf0.001"))
    assert "PushedFilters: [IsNotNull(customer_id), IsNotNull(quantity), GreaterThan(quantity,0)" in text
    schema = re.search(r"ReadSchema: struct<([^>]*)>", text).group(1)
    assert "description" not in schema and "source_file" not in schema


def test_laid_out_fact_prunes_months(spark, scratch_dir):
    fact = jobs.fact_orders(spark, f"{data_dir()}/sf0.001")
    laid = layout.write_fact_layout(fact, f"{scratch_dir}/fact")
    one_month = laid.where(F.col("year_month") == 201012)
    text = plan_text(one_month)
    assert "PartitionFilters: [isnotnull(year_month" in text
    assert one_month.count() == fact.where(F.year("invoice_datetime") * 100 + F.month("invoice_datetime") == 201012).count()


def test_a_range_of_months_skips_the_other_folders(spark, scratch_dir):
    fact = jobs.fact_orders(spark, f"{data_dir()}/sf0.001")
    layout.write_fact_layout(fact, f"{scratch_dir}/fact")
    part = layout.read_months(spark, f"{scratch_dir}/fact", "2010-12", "2011-02")
    assert re.search(r"PartitionFilters: \[isnotnull\(year_month\S*, \(year_month\S* >= 201012\), \(year_month\S* <= 201102\)",
                     plan_text(part))
    ranges = [("2000-01", "2010-11"), ("2010-12", "2011-02"), ("2011-03", "2099-12")]
    ids = [r.order_line_id for span in ranges for r in layout.read_months(spark, f"{scratch_dir}/fact", *span).collect()]
    assert sorted(ids) == sorted(r.order_line_id for r in fact.where("invoice_datetime is not null").collect())


def test_lookups_skip_most_files(spark, scratch_dir):
    fact = jobs.fact_orders(spark, f"{data_dir()}/sf0.01")
    path = f"{scratch_dir}/fact"
    rows = layout.write_for_lookups(fact, path, 128).collect()
    rare = min(rows, key=lambda r: r.order_line_id)
    for column in layout.LOOKUPS:
        value = rare[column]
        assert len(layout.lookup_files(spark, path, column, value)) <= 128 * 0.4, column
        assert sorted(layout.lookup(spark, path, column, value).collect()) == sorted(r for r in rows if r[column] == value)
        assert layout.lookup(spark, path, column, None).count() == 0
    assert layout.lookup(spark, path, "invoice_no", "no such invoice").count() == 0


def test_places_for_lookups_convert_each_text_once(spark):
    fact = jobs.fact_orders(spark, f"{data_dir()}/sf0.001")
    assert plan_text(layout.with_z_value(fact, layout.LOOKUPS)).count("conv(") == 1


REPORTS_OVER_LINES = ["kpi_summary", "sales_by_country", "monthly_sales", "monthly_sales_by_country",
                      "sales_by_weekday", "top_products", "customer_rfm", "dataset_overview",
                      "customer_cohorts", "sales_calendar"]


def test_reports_over_bronze_equal_reports_over_raw_without_the_dedup_shuffle(spark):
    from tillroll.operators import cleaning, reports
    from tillroll.sources import lake
    raw = lake.invoice_lines(spark, f"{data_dir()}/odd")
    bronze = spark.createDataFrame(cleaning.clean_transactions(raw).collect(),
                                   cleaning.clean_transactions(raw).schema)
    for name in REPORTS_OVER_LINES:
        fn = getattr(reports, name)
        assert sorted(fn(bronze).collect()) == sorted(fn(raw).collect()), name
    text = plan_text(reports.sales_by_country(bronze))
    assert text.count("Exchange hashpartitioning") == 1
