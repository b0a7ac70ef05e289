"""Ready-to-run jobs: each takes a session and the folder holding the lake tables
(``invoice_lines``, ``sheet_rows``, ``country_regions`` as Parquet) and returns
its result as a DataFrame. Jobs that write tables do so below a fresh folder
inside the shared folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.joins import materialize
from tillroll.operators import (active, audits, baskets, checks, cleaning, cube, dimensions, facts, history, net,
                                profiling, reports)
from tillroll.plans import lake as lake_plan
from tillroll.plans import layout, quarantine, staging, warehouse
from tillroll.session import run_dir
from tillroll.sources import lake


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    return lake.invoice_lines(spark, folder)


def _clean(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.clean_transactions(_raw(spark, folder))


def _narrow(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """Cleaned lines with only the named workbook columns (plus id, quantity, price, amount)."""
    return cleaning.clean_transactions(_raw(spark, folder), columns=columns)


def _bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned lines saved once, for jobs that read them several times."""
    return materialize(_clean(spark, folder))


# Cleaning -------------------------------------------------------------------

def filter_known_customer(spark, folder):
    return cleaning.filter_known_customer(_raw(spark, folder))


def filter_positive_quantity(spark, folder):
    return cleaning.filter_positive_quantity(_raw(spark, folder))


def filter_positive_price(spark, folder):
    return cleaning.filter_positive_price(_raw(spark, folder))


def derive_line_amount(spark, folder):
    return cleaning.derive_line_amount(_raw(spark, folder))


def clean_transactions(spark, folder):
    return _clean(spark, folder)


def validate_raw_lines(spark, folder):
    return cleaning.validate_raw_lines(_raw(spark, folder))


# Dimensions, ids and the fact ----------------------------------------------

def dim_country(spark, folder):
    return dimensions.dim_country(_narrow(spark, folder, "country"))


def dim_customer(spark, folder):
    return dimensions.dim_customer(_narrow(spark, folder, "customer_id", "country", "invoice_datetime"))


def dim_product(spark, folder):
    return dimensions.dim_product(_narrow(spark, folder, "stock_code", "description"))


def product_key_map(spark, folder):
    return dimensions.product_key_map(dimensions.dim_product(_narrow(spark, folder, "stock_code", "description")))


def customer_first_country(spark, folder):
    return dimensions.customer_first_country(_narrow(spark, folder, "customer_id", "country"))


def surrogate_keys(spark, folder):
    return dimensions.surrogate_keys(_raw(spark, folder))


def fact_line_ids(spark, folder):
    return facts.fact_line_ids(_bronze(spark, folder))


def fact_orders(spark, folder):
    return facts.fact_orders(_bronze(spark, folder))


def lookup_product(spark, folder):
    clean = _narrow(spark, folder, "stock_code", "description")
    key_map = dimensions.product_key_map(dimensions.dim_product(clean))
    return facts.lookup_product(clean.select("line_id", "stock_code"), key_map).select("line_id", "product_id")


def lookup_country(spark, folder):
    clean = _narrow(spark, folder, "country")
    countries = dimensions.dim_country(clean)
    return facts.lookup_country(clean.select("line_id", "country"), countries).select("line_id", "country_id")


def join_product(spark, folder):
    clean = _narrow(spark, folder, "stock_code", "description")
    products = dimensions.dim_product(clean)
    return facts.join_product(clean.select("line_id", "stock_code"), products).select("line_id", "product_id")


def _warehouse(spark, folder) -> dict[str, DataFrame]:
    """The five tables for the checks."""
    return warehouse.build_warehouse(_bronze(spark, folder))


def star_join(spark, folder):
    from tillroll.operators.star import star_view
    return star_view(warehouse.build_warehouse(_bronze(spark, folder)))


# Checks ---------------------------------------------------------------------

def check_primary_keys(spark, folder):
    return checks.check_primary_keys(_warehouse(spark, folder))


def check_unique(spark, folder):
    return checks.check_unique({"dim_country": dim_country(spark, folder)})


def check_not_null(spark, folder):
    return checks.check_not_null(_warehouse(spark, folder))


def check_foreign_keys(spark, folder):
    return checks.check_foreign_keys(_warehouse(spark, folder))


def check_type_bounds(spark, folder):
    return checks.check_type_bounds(_warehouse(spark, folder))


def check_money_range(spark, folder):
    return checks.check_money_range(_raw(spark, folder))


def data_quality_report(spark, folder):
    return checks.data_quality_report(_warehouse(spark, folder))


def table_row_counts(spark, folder):
    return checks.table_row_counts(_warehouse(spark, folder))


# Profiles -------------------------------------------------------------------

def profile_shape(spark, folder):
    return profiling.profile_shape(_raw(spark, folder))


def profile_nulls(spark, folder):
    return profiling.profile_nulls(_raw(spark, folder))


def profile_numeric(spark, folder):
    return profiling.profile_numeric(_raw(spark, folder))


def profile_timestamps(spark, folder):
    return profiling.profile_timestamps(_raw(spark, folder))


def profile_anomalies(spark, folder):
    return profiling.profile_anomalies(_raw(spark, folder))


def profile_raw_lines(spark, folder):
    return profiling.profile_raw_lines(_raw(spark, folder))


def preview_head(spark, folder):
    return profiling.preview_head(_raw(spark, folder))


def cleaning_summary(spark, folder):
    return profiling.cleaning_summary(_raw(spark, folder))


# Reports and KPIs -----------------------------------------------------------

def kpi_total_revenue(spark, folder):
    return reports.kpi_total_revenue(_raw(spark, folder))


def kpi_active_customers(spark, folder):
    return reports.kpi_active_customers(_raw(spark, folder))


def kpi_order_count(spark, folder):
    return reports.kpi_order_count(_raw(spark, folder))


def kpi_average_basket(spark, folder):
    return reports.kpi_average_basket(_raw(spark, folder))


def kpi_summary(spark, folder):
    return reports.kpi_summary(_raw(spark, folder))


def kpi_top_country(spark, folder):
    return reports.kpi_top_country(_raw(spark, folder))


def sales_by_country(spark, folder):
    return reports.sales_by_country(_raw(spark, folder))


def top_products(spark, folder):
    return reports.top_products(_raw(spark, folder))


def top_products_by_revenue(spark, folder):
    return reports.top_products_by_revenue(_raw(spark, folder))


def monthly_sales(spark, folder):
    return reports.monthly_sales(_raw(spark, folder))


def monthly_sales_by_country(spark, folder):
    return reports.monthly_sales_by_country(_raw(spark, folder))


def sales_by_weekday(spark, folder):
    return reports.sales_by_weekday(_raw(spark, folder))


def revenue_by_region(spark, folder):
    return reports.revenue_by_region(_raw(spark, folder), lake.country_regions(spark, folder))


def dataset_overview(spark, folder):
    return reports.dataset_overview(_raw(spark, folder))


def returns_by_product(spark, folder):
    return reports.returns_by_product(_raw(spark, folder))


def customer_rfm(spark, folder):
    return reports.customer_rfm(_raw(spark, folder))


def customer_cohorts(spark, folder):
    return reports.customer_cohorts(_raw(spark, folder))


def match_returns_to_sales(spark, folder):
    return baskets.match_returns_to_sales(_raw(spark, folder))


def products_bought_together(spark, folder):
    return baskets.products_bought_together(_raw(spark, folder))


def net_sales(spark, folder):
    return net.net_sales(_raw(spark, folder))


def sales_cube(spark, folder):
    """Write the drill-down table and read it back."""
    return materialize(cube.sales_cube(_raw(spark, folder)))


def customer_history(spark, folder):
    """Write the history table and read it back."""
    return materialize(history.customer_history(_raw(spark, folder)))


def rolling_active_customers(spark, folder, months=12):
    """Store monthly summaries, then answer every window from them."""
    return active.rolling_active(materialize(active.monthly_summaries(_raw(spark, folder))), months)


# Audits ---------------------------------------------------------------------

def resent_rows_report(spark, folder):
    return audits.resent_rows_report(_raw(spark, folder))


def repeated_lines_report(spark, folder):
    return audits.repeated_lines_report(_raw(spark, folder))


def product_description_variants(spark, folder):
    return audits.product_description_variants(_raw(spark, folder))


def customers_in_several_countries(spark, folder):
    return audits.customers_in_several_countries(_raw(spark, folder))


def late_lines_report(spark, folder):
    return audits.late_lines_report(_raw(spark, folder))


def monitor_file_loads(spark, folder):
    return audits.monitor_file_loads(_raw(spark, folder))


def loader_fanout_audit(spark, folder):
    clean = materialize(_narrow(spark, folder, "stock_code", "description", "country"))
    return staging.loader_fanout_audit(clean, dimensions.dim_product(clean), dimensions.dim_country(clean))


# Lake zones, staging and warehouse loads -------------------------------------

def clean_to_bronze(spark, folder):
    bronze, _ = lake_plan.clean_to_bronze(_raw(spark, folder), f"{run_dir(spark, 'lake')}/bronze")
    return bronze


def bronze_to_silver(spark, folder):
    return lake_plan.bronze_to_silver(_clean(spark, folder), f"{run_dir(spark, 'lake')}/silver")


def stage_bronze_to_sql(spark, folder):
    root = run_dir(spark, "lake")
    bronze, _ = lake_plan.clean_to_bronze(_raw(spark, folder), f"{root}/bronze")
    return staging.stage_bronze(bronze, f"{root}/staging_orders")


def load_fact_from_staging(spark, folder):
    root = run_dir(spark, "lake")
    bronze, _ = lake_plan.clean_to_bronze(_raw(spark, folder), f"{root}/bronze")
    staged = staging.stage_bronze(bronze, f"{root}/staging_orders")
    products = dimensions.dim_product(bronze)
    countries = dimensions.dim_country(bronze)
    appended, _ = staging.load_fact_from_staging(staged, products, countries, f"{root}/fact_orders")
    return appended


def reconcile_revenue(spark, folder):
    """Revenue totals of cleaning, fact, dimensions and the staging loader, side by side.

    One plan: each total is a one-row aggregate, the five are stacked and then
    spread into one row, so no total passes through the driver.
    """
    clean = _bronze(spark, folder)
    products = dimensions.dim_product(clean)
    countries = dimensions.dim_country(clean)
    staged = staging.staged_fact_rows(staging.to_staging(clean), products, countries)
    exact = "decimal(38,4)"
    totals = {
        "cleaned_revenue": clean.agg(F.sum("total_amount").cast(exact).alias("v")),
        "fact_revenue": facts.fact_orders(clean, countries).agg(F.sum("total_amount").cast(exact).alias("v")),
        "country_revenue": countries.agg(F.sum("total_revenue").cast(exact).alias("v")),
        "customer_revenue": dimensions.dim_customer(clean).agg(F.sum("total_revenue").cast(exact).alias("v")),
        "staging_revenue": staged.agg(F.sum("total_amount").cast(exact).alias("v")),
    }
    stacked = None
    for name, frame in totals.items():
        part = frame.select(F.lit(name).alias("k"), "v")
        stacked = part if stacked is None else stacked.unionByName(part)
    types = {"cleaned_revenue": exact}
    return stacked.agg(*[
        F.max(F.when(F.col("k") == name, F.col("v"))).cast(types.get(name, "decimal(28,2)")).alias(name)
        for name in totals])


def fact_layout(spark, folder):
    laid = layout.write_fact_layout(facts.fact_orders(_bronze(spark, folder)),
                                    f"{run_dir(spark, 'warehouse')}/fact_orders")
    return layout.partition_counts(laid)


def fact_by_month_read(spark, folder, first="2010-12", last="2011-11"):
    """Lay the fact out by month, then read the months from ``first`` to ``last``."""
    path = f"{run_dir(spark, 'warehouse')}/fact_orders"
    layout.write_fact_layout(facts.fact_orders(_bronze(spark, folder)), path)
    return layout.read_months(spark, path, first, last)


def fact_lookup(spark, folder):
    """Lay the fact out for lookups, then find all rows that share a value with its first row."""
    path = f"{run_dir(spark, 'warehouse')}/fact_orders"
    fact = layout.write_for_lookups(facts.fact_orders(_bronze(spark, folder)), path)
    first = fact.where("order_line_id = 1").first()
    found = [layout.lookup(spark, path, column, first and first[column]).select(F.lit(column).alias("lookup"), "*")
             for column in layout.LOOKUPS]
    return reduce(DataFrame.union, found)


def load_warehouse_full_refresh(spark, folder):
    root = run_dir(spark, "warehouse")
    bronze, _ = lake_plan.clean_to_bronze(_raw(spark, folder), f"{root}/lake/bronze")
    report, _ = warehouse.full_refresh(bronze, f"{root}/tables", files=_raw(spark, folder))
    return report


def load_warehouse_with_quarantine(spark, folder):
    lines, _ = quarantine.load_warehouse_with_quarantine(_raw(spark, folder), run_dir(spark, "warehouse"))
    return lines


def monthly_sales_forecast(spark, folder):
    from tillroll.operators.forecast import monthly_sales_forecast as forecast
    daily = materialize(reports.daily_sales(_raw(spark, folder)))
    monthly = daily.groupBy(F.year("full_date").alias("year"), F.month("full_date").alias("month")).agg(
        F.sum("revenue").alias("revenue"))
    return forecast(monthly, 6, *daily.agg(F.min("full_date"), F.max("full_date")).first())


def recommend_products(spark, folder, cutoff=dt.datetime(2011, 9, 1), length=10):
    from tillroll.operators import recommend
    return recommend.recommend_products(_raw(spark, folder), cutoff, length)


def predict_customer_churn(spark, folder, at=dt.datetime(2011, 9, 1), horizon=dt.timedelta(days=90)):
    from tillroll.operators import churn
    return churn.predict_customer_churn(_raw(spark, folder), at, horizon)


def dim_date(spark, folder, first=None, last=None):
    """Calendar of all days, by default from the first to the last with sales."""
    return dimensions.dim_date_of(_raw(spark, folder), first, last)


def warehouse_reset(spark, folder):
    """Fill a warehouse, then drop its tables and create them again, empty."""
    root = run_dir(spark, "warehouse")
    warehouse.write_warehouse(warehouse.build_warehouse(_bronze(spark, folder)), root)
    return warehouse.reset_report(spark, root)


# Approximate answers ----------------------------------------------------------

def approx_active_customers(spark, folder):
    from tillroll.operators import approx
    return approx.approx_active_customers(_raw(spark, folder))


def approx_monthly_customers(spark, folder):
    from tillroll.operators import approx
    return approx.approx_monthly_customers(_raw(spark, folder))


def approx_quantity_quartiles(spark, folder):
    from tillroll.operators import approx
    return approx.approx_quantity_quartiles(_raw(spark, folder))


def approx_top_products(spark, folder):
    from tillroll.operators import approx
    return approx.approx_top_products(_raw(spark, folder))


# Workbooks and CSV files ------------------------------------------------------

def _workbooks(spark, folder):
    from tillroll.sources import workbooks
    root = run_dir(spark, "lake")
    return workbooks.ingest_workbooks(lake.sheet_rows(spark, folder), f"{root}/raw/workbook_lines",
                                      f"{root}/quarantine/workbook_rows")


def ingest_workbooks(spark, folder):
    lines, _ = _workbooks(spark, folder)
    return lines


def workbook_quarantine(spark, folder):
    _, bad = _workbooks(spark, folder)
    return bad


def export_clean_csv(spark, folder):
    """Write cleaned lines as CSV and read them back."""
    from tillroll.sources import csv_files
    target = f"{run_dir(spark, 'export')}/clean_csv"
    csv_files.write_clean_csv(_clean(spark, folder), target)
    return csv_files.read_clean_csv(spark, target)


def sales_calendar(spark, folder):
    return reports.sales_calendar(_raw(spark, folder))


def customer_segments(spark, folder):
    return reports.customer_segments(_raw(spark, folder))
