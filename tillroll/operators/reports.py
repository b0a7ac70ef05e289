"""Sales reports and headline KPIs over cleaned lines.

Revenue is the sum of fact amounts: each line's exact amount rounded half-up
to cents, then summed, so every report reconciles with the fact table. Text
groups compare exactly. Each report reads only the columns it needs; counts
of distinct customers or invoices do not depend on re-sent copies and skip
the line de-duplication.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tillroll.functions.dates import day_name, day_of_week
from tillroll.functions.joins import materialize
from tillroll.functions.money import ratio_half_up, to_money
from tillroll.operators.cleaning import clean_lines, distinct_lines, is_clean

REVENUE = DecimalType(28, 2)


def _revenue(amount: str = "amount"):
    """Sum of per-line cent amounts as DECIMAL(28,2)."""
    return F.sum(to_money(F.col(amount))).cast(REVENUE)


def _share(part, total):
    return ratio_half_up(part * F.lit(100), total, 2, 5)


def kpi_total_revenue(raw: DataFrame) -> DataFrame:
    lines = clean_lines(raw, ["amount"])
    return lines.agg(_revenue().alias("revenue"))


def kpi_active_customers(raw: DataFrame) -> DataFrame:
    return raw.where(is_clean(raw)).agg(F.count_distinct("customer_id").alias("customers"))


def kpi_order_count(raw: DataFrame) -> DataFrame:
    return raw.where(is_clean(raw)).agg(F.count_distinct("invoice_no").alias("orders"))


def kpi_summary(raw: DataFrame) -> DataFrame:
    """Revenue, active customers, orders and average basket in one row."""
    lines = clean_lines(raw, ["customer_id", "invoice_no", "amount"])
    totals = lines.agg(_revenue().alias("revenue"),
                       F.count_distinct("customer_id").alias("customers"),
                       F.count_distinct("invoice_no").alias("orders"))
    return totals.select("revenue", "customers", "orders",
                         ratio_half_up(F.col("revenue"), F.col("orders")).alias("average_basket"))


def kpi_average_basket(raw: DataFrame) -> DataFrame:
    return kpi_summary(raw).select("average_basket")


def sales_by_country(raw: DataFrame) -> DataFrame:
    """Revenue per delivery country of the line (not the customer's first country)."""
    lines = clean_lines(raw, ["country", "amount"])
    return (lines.where(F.col("country").isNotNull())
            .groupBy(F.col("country").alias("country_name")).agg(_revenue().alias("revenue")))


def kpi_top_country(raw: DataFrame) -> DataFrame:
    """The country with the most revenue (ties: smallest name) and its share.

    The share's total is a window sum over the per-country table, whose size is
    the number of countries.
    """
    by_country = sales_by_country(raw)
    shares = by_country.select(
        "country_name", "revenue",
        _share(F.col("revenue"), F.sum("revenue").over(Window.partitionBy())).alias("share_pct"))
    return shares.orderBy(F.desc("revenue"), F.asc("country_name")).limit(1)


def top_products(raw: DataFrame, n: int = 10, by: str = "units") -> DataFrame:
    """The ``n`` best-selling stock codes by ``units`` or ``revenue``; ties by code."""
    lines = clean_lines(raw, ["stock_code", "description", "quantity", "amount"])
    # Per (code, description) first: a hash aggregate over lines. The text max then
    # runs over a few rows per code instead of sorting every line.
    pairs = lines.groupBy("stock_code", "description").agg(
        F.sum("quantity").cast("long").alias("units"), _revenue().alias("revenue"))
    per_code = pairs.groupBy("stock_code").agg(
        F.max("description").alias("description"),
        F.sum("units").cast("long").alias("units"),
        F.sum("revenue").cast(REVENUE).alias("revenue"))
    ordering = [F.desc(by), F.asc_nulls_first("stock_code")]
    top = per_code.orderBy(*ordering).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*ordering)).cast("int").alias("rank"),
                      "stock_code", "description", "units", "revenue")


def top_products_by_revenue(raw: DataFrame, n: int = 10) -> DataFrame:
    return top_products(raw, n, "revenue")


def monthly_sales(raw: DataFrame) -> DataFrame:
    """Revenue per calendar month of invoice time that has sales."""
    lines = clean_lines(raw, ["invoice_datetime", "amount"])
    return (lines.where(F.col("invoice_datetime").isNotNull())
            .groupBy(F.year("invoice_datetime").cast("int").alias("year"),
                     F.month("invoice_datetime").cast("int").alias("month"))
            .agg(_revenue().alias("revenue")))


def monthly_sales_by_country(raw: DataFrame) -> DataFrame:
    lines = clean_lines(raw, ["invoice_datetime", "country", "amount"])
    return (lines.where(F.col("invoice_datetime").isNotNull() & F.col("country").isNotNull())
            .groupBy(F.year("invoice_datetime").cast("int").alias("year"),
                     F.month("invoice_datetime").cast("int").alias("month"),
                     F.col("country").alias("country_name"))
            .agg(_revenue().alias("revenue"), F.count(F.lit(1)).alias("lines")))


def sales_by_weekday(raw: DataFrame) -> DataFrame:
    """Revenue and lines per weekday, Monday = 0."""
    lines = clean_lines(raw, ["invoice_datetime", "amount"])
    d = F.to_date("invoice_datetime")
    return (lines.where(F.col("invoice_datetime").isNotNull())
            .groupBy(day_of_week(d).alias("day_of_week"), day_name(d).alias("day_name"))
            .agg(_revenue().alias("revenue"), F.count(F.lit(1)).alias("lines")))


def revenue_by_region(raw: DataFrame, regions: DataFrame) -> DataFrame:
    """Revenue and share per sales region; unmapped countries fall in 'Unknown'."""
    by_country = sales_by_country(raw)
    mapped = by_country.join(regions.select("country_name", "region"),
                            "country_name", "left")
    per_region = (mapped.groupBy(F.coalesce(F.col("region"), F.lit("Unknown")).alias("region"))
                  .agg(F.sum("revenue").cast(REVENUE).alias("revenue")))
    total = F.sum("revenue").over(Window.partitionBy())
    return per_region.select("region", "revenue", _share(F.col("revenue"), total).alias("share_pct"))


def dataset_overview(raw: DataFrame) -> DataFrame:
    lines = clean_lines(raw, ["customer_id", "stock_code", "country", "invoice_datetime"])
    return lines.agg(F.count(F.lit(1)).alias("lines"),
                     F.count_distinct("customer_id").alias("customers"),
                     F.count_distinct("stock_code").alias("products"),
                     F.count_distinct("country").alias("countries"),
                     F.min("invoice_datetime").alias("first_invoice"),
                     F.max("invoice_datetime").alias("last_invoice"))


def returns_by_product(raw: DataFrame) -> DataFrame:
    """Returned against sold units per stock code, from cancellation invoices."""
    lines = distinct_lines(raw, ["line_id", "invoice_no", "stock_code", "quantity"])
    cancel = F.coalesce(F.col("invoice_no").startswith("C"), F.lit(False))
    is_return = cancel & (F.col("quantity") < 0)
    is_sale = ~cancel & (F.col("quantity") > 0)
    per_code = (lines.groupBy("stock_code")
                .agg((-F.sum(F.when(is_return, F.col("quantity")))).cast("long").alias("returned_units"),
                     F.count(F.when(is_return, F.lit(1))).alias("return_lines"),
                     F.coalesce(F.sum(F.when(is_sale, F.col("quantity"))), F.lit(0))
                     .cast("long").alias("sold_units"))
                .where(F.col("return_lines") > 0))
    return per_code.withColumn(
        "return_rate", F.when(F.col("sold_units") != 0,
                              F.col("returned_units").cast("double") / F.col("sold_units")))


def customer_rfm(raw: DataFrame) -> DataFrame:
    """Recency (days before the latest sale date), frequency (invoices) and monetary value.

    The totals per customer are saved, as the latest date has to be known first.
    """
    lines = clean_lines(raw, ["customer_id", "invoice_no", "invoice_datetime", "amount"])
    per_customer = materialize(lines.groupBy("customer_id").agg(
        F.max(F.to_date("invoice_datetime")).alias("_last"),
        F.count_distinct("invoice_no").alias("frequency"),
        _revenue().alias("monetary")))
    reference = per_customer.agg(F.max("_last")).first()[0]
    recency = F.datediff(F.lit(reference).cast("date"), F.col("_last")) if reference else F.lit(None)
    return per_customer.select("customer_id", recency.cast("int").alias("recency_days"),
                               "frequency", "monetary")


def customer_cohorts(raw: DataFrame) -> DataFrame:
    """Active customers per first-purchase month cohort and months since.

    Each customer's active months are gathered as a set (at most one entry per
    month of the sales period, built map-side, so a busy customer costs no
    more than a quiet one); the smallest is the cohort. Two shuffles: by
    customer, then by (cohort, offset).
    """
    month = F.trunc(F.to_date("invoice_datetime"), "MM")
    per_customer = (raw.where(is_clean(raw) & F.col("invoice_datetime").isNotNull())
                    .groupBy("customer_id").agg(F.collect_set(month).alias("months")))
    active = per_customer.select(F.array_min("months").alias("cohort_month"),
                                 F.explode("months").alias("active_month"))
    offset = F.months_between("active_month", "cohort_month").cast("int")
    return (active.groupBy("cohort_month", offset.alias("month_offset"))
            .agg(F.count(F.lit(1)).alias("customers")))


def daily_sales(raw: DataFrame) -> DataFrame:
    """Lines and revenue of each day with sales."""
    lines = clean_lines(raw, ["invoice_datetime", "amount"])
    return (lines.where(F.col("invoice_datetime").isNotNull())
            .groupBy(F.to_date("invoice_datetime").alias("full_date"))
            .agg(F.count(F.lit(1)).alias("lines"), _revenue().alias("revenue")))


def sales_calendar(raw: DataFrame) -> DataFrame:
    """Daily revenue and lines on the calendar from the first to the last day with sales.

    Days without sales keep their row with zero lines and zero revenue, so the
    series can be charted or differenced directly. The calendar spine is built
    from the two end dates and joined to the saved daily totals (both one row per day).
    """
    from tillroll.functions.dates import calendar
    daily = materialize(daily_sales(raw))
    bounds = daily.agg(F.min("full_date").alias("first"), F.max("full_date").alias("last")).first()
    spark = raw.sparkSession
    if bounds["first"] is None:
        return spark.createDataFrame([], "full_date date, date_id int, year int, month int, day_name string, "
                                         "is_weekend boolean, lines bigint, revenue decimal(28,2)")
    days = calendar(spark, bounds["first"].isoformat(), bounds["last"].isoformat())
    return (days.join(daily, "full_date", "left")
            .select("full_date", "date_id", "year", "month", "day_name", "is_weekend",
                    F.coalesce(F.col("lines"), F.lit(0)).cast("long").alias("lines"),
                    F.coalesce(F.col("revenue"), F.lit(0)).cast(REVENUE).alias("revenue")))


# Quintile cut points of the RFM scores.
SEGMENT_CUTS = [0.2, 0.4, 0.6, 0.8]


def customer_segments(raw: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """RFM scores 1-5 per customer: recency (recent is high), frequency and monetary value.

    Cut points are the 20/40/60/80% quantiles of each measure, taken with
    ``percentile_approx`` in one aggregate (a mergeable sketch, rank error at
    most 1/accuracy), so no window ranks all customers in one task. A score is
    1 plus the number of cut points the value exceeds (for recency, falls below).
    """
    rfm = customer_rfm(raw)
    cuts = rfm.agg(*[F.percentile_approx(c, SEGMENT_CUTS, accuracy).alias(c)
                     for c in ("recency_days", "frequency", "monetary")]).first()

    def score(column: str, points, higher_is_better: bool = True):
        if points is None:
            return F.lit(None).cast("int")
        if higher_is_better:
            passed = [F.when(F.col(column) > F.lit(p), 1).otherwise(0) for p in points]
        else:
            passed = [F.when(F.col(column) < F.lit(p), 1).otherwise(0) for p in points]
        return F.when(F.col(column).isNotNull(), F.lit(1) + sum(passed[1:], passed[0])).cast("int")

    return rfm.select(
        "customer_id", "recency_days", "frequency", "monetary",
        score("recency_days", cuts["recency_days"], higher_is_better=False).alias("r_score"),
        score("frequency", cuts["frequency"]).alias("f_score"),
        score("monetary", cuts["monetary"]).alias("m_score"),
    ).withColumn("rfm_cell", F.concat_ws("", "r_score", "f_score", "m_score"))
