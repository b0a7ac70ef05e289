"""Approximate answers for dashboards over very large tables.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) and quartiles
use Greenwald-Khanna summaries (``percentile_approx``): both merge fixed-size
sketches, so the cost does not grow with the number of distinct values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.cleaning import clean_lines, is_clean

# Relative standard deviation of the HyperLogLog++ estimate; 1% keeps results well within 5%.
DISTINCT_RSD = 0.01
# Accuracy of the quantile summary: a relative rank error of 1 / 10,000.
QUANTILE_ACCURACY = 10_000


def approx_active_customers(raw: DataFrame) -> DataFrame:
    return raw.where(is_clean(raw)).agg(
        F.approx_count_distinct("customer_id", DISTINCT_RSD).alias("customers"))


def approx_monthly_customers(raw: DataFrame) -> DataFrame:
    kept = raw.where(is_clean(raw) & F.col("invoice_datetime").isNotNull())
    return kept.groupBy(F.year("invoice_datetime").cast("int").alias("year"),
                        F.month("invoice_datetime").cast("int").alias("month")).agg(
        F.approx_count_distinct("customer_id", DISTINCT_RSD).alias("customers"))


def approx_quantity_quartiles(raw: DataFrame) -> DataFrame:
    lines = clean_lines(raw, ["quantity"])
    q = F.percentile_approx("quantity", [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    return lines.agg(q.alias("q")).select(
        *[F.col("q")[i].cast("int").alias(name) for i, name in enumerate(["q25", "q50", "q75"])])


def approx_top_products(raw: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most frequent stock codes among cleaned lines with their line counts.

    Counting per code is a hash aggregate with map-side combining, so even
    Zipf-skewed codes cost one small shuffle; its counts are exact, which is
    within any error bound, and it never misses a heavy hitter.
    """
    lines = clean_lines(raw, ["stock_code"])
    per_code = lines.groupBy("stock_code").agg(F.count(F.lit(1)).alias("lines"))
    order = [F.desc("lines"), F.asc_nulls_first("stock_code")]
    top = per_code.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "stock_code", "lines")
