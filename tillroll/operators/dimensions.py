"""Warehouse dimensions built from cleaned lines.

Totals on dimensions count cleaned *lines* and round exact revenue once, after
summing. Text keys compare exactly (binary, case and spaces matter); null keys
get no row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.dates import calendar
from tillroll.functions.ids import key_ids
from tillroll.functions.joins import materialize
from tillroll.functions.money import ratio_half_up, to_total
from tillroll.operators.cleaning import is_clean
from tillroll.schemas import CALENDAR_END, CALENDAR_START, MONEY

# Unrounded revenue kept in the customer state.
EXACT_REVENUE = "decimal(38,4)"


def country_state(clean: DataFrame) -> DataFrame:
    """Line count and exact revenue of each delivery country."""
    return (clean.where(F.col("country").isNotNull()).groupBy(F.col("country").alias("country_name"))
            .agg(F.count(F.lit(1)).alias("total_orders"),
                 F.sum("total_amount").cast(EXACT_REVENUE).alias("revenue_exact")))


def dim_from_country_state(state: DataFrame, *extra: str) -> DataFrame:
    """The country dimension's columns, revenue rounded once from the exact total."""
    return state.select("country_id", "country_name", "total_orders",
                        to_total(F.col("revenue_exact")).alias("total_revenue"), *extra)


def dim_country(clean: DataFrame, *extra: str) -> DataFrame:
    """Per delivery country: cleaned line count and revenue, ids in name order.

    ``extra`` keeps columns of the exact state that later lines can be added to; so for all dimensions.
    """
    return dim_from_country_state(key_ids(country_state(clean), ["country_name"], "country_id"), *extra)


def first_known(value: str, order: str = "line_id"):
    """The value on the row with the smallest ``order`` among rows where it is not null."""
    return F.min_by(F.col(value), F.when(F.col(value).isNotNull(), F.col(order)))


def customer_state(clean: DataFrame) -> DataFrame:
    """Exact per-customer totals: the dimension is derived from them and increments merge into them.

    Holds the first line with a country (its id and country), first and last
    purchase dates, the line count and the unrounded revenue. Aggregated in two
    steps so that both are hash aggregates over lines: first per (customer,
    country), which collapses lines to a few rows per customer, then per
    customer, where the first country is picked from those few rows.
    """
    day = F.to_date("invoice_datetime")
    pairs = clean.groupBy("customer_id", "country").agg(
        F.min("line_id").alias("line_id"), F.min(day).alias("_first"), F.max(day).alias("_last"),
        F.count(F.lit(1)).alias("_lines"), F.sum("total_amount").alias("_amount"))
    return (pairs.groupBy("customer_id")
            .agg(first_known("country").alias("first_country"),
                 F.min(F.when(F.col("country").isNotNull(), F.col("line_id"))).alias("first_line_id"),
                 F.min("_first").alias("first_purchase_date"),
                 F.max("_last").alias("last_purchase_date"),
                 F.sum("_lines").cast("long").alias("total_orders"),
                 F.sum("_amount").cast(EXACT_REVENUE).alias("revenue_exact")))


def merge_customer_state(state: DataFrame, more: DataFrame) -> DataFrame:
    """Combine two customer states over disjoint sets of lines."""
    both = state.unionByName(more)
    known = F.col("first_country").isNotNull()
    return (both.groupBy("customer_id")
            .agg(F.min_by("first_country", F.when(known, F.col("first_line_id"))).alias("first_country"),
                 F.min(F.when(known, F.col("first_line_id"))).alias("first_line_id"),
                 F.min("first_purchase_date").alias("first_purchase_date"),
                 F.max("last_purchase_date").alias("last_purchase_date"),
                 F.sum("total_orders").cast("long").alias("total_orders"),
                 F.sum("revenue_exact").cast(EXACT_REVENUE).alias("revenue_exact")))


def dim_from_customer_state(state: DataFrame, *extra: str) -> DataFrame:
    """The customer dimension's columns, revenue rounded once from the exact total."""
    return state.select("customer_id", F.col("first_country").alias("country_name"),
                        "first_purchase_date", "last_purchase_date", "total_orders",
                        to_total(F.col("revenue_exact")).alias("total_revenue"), *extra)


def dim_customer(clean: DataFrame, *extra: str) -> DataFrame:
    """Per customer: first country in file order, first and last purchase dates,
    cleaned line count and revenue rounded once."""
    return dim_from_customer_state(customer_state(clean), *extra)


def product_state(clean: DataFrame) -> DataFrame:
    """Exact totals of each (stock code, description), to which later lines can be added."""
    return (clean.where(F.col("stock_code").isNotNull() & F.col("description").isNotNull())
            .groupBy("stock_code", "description")
            .agg(F.sum("unit_price").cast(EXACT_REVENUE).alias("price_sum"),
                 F.count(F.lit(1)).alias("lines"),
                 F.sum("quantity").cast("long").alias("total_quantity_sold")))


def dim_from_product_state(state: DataFrame, *extra: str) -> DataFrame:
    """The product dimension's columns, the mean price rounded once from the exact total."""
    return state.select(
        "product_id", "stock_code", "description",
        ratio_half_up(F.col("price_sum"), F.col("lines")).cast(MONEY).alias("avg_price"),
        "total_quantity_sold", *extra)


def dim_product(clean: DataFrame, *extra: str) -> DataFrame:
    """Per (stock code, description): unweighted mean price and units sold, ids in key order."""
    return dim_from_product_state(key_ids(product_state(clean), ["stock_code", "description"], "product_id"), *extra)


def merge_numbered(state: DataFrame, more: DataFrame, keys: list[str], id_col: str, last: int) -> DataFrame:
    """Add the totals in ``more`` to a numbered ``state``; every id in it stays.

    Keys that are new get the ids after ``last``, in ascending order of the keys.
    """
    sums = [F.sum(c).cast(more.schema[c].dataType).alias(c) for c in more.columns if c not in keys]
    both = state.unionByName(more.withColumn(id_col, F.lit(None).cast("long")))
    merged = materialize(both.groupBy(*keys).agg(F.max(id_col).alias(id_col), *sums))
    new = key_ids(merged.where(F.col(id_col).isNull()).drop(id_col), keys, id_col, last + 1)
    return merged.where(F.col(id_col).isNotNull()).unionByName(new)


def product_key_map(dim_prod: DataFrame) -> DataFrame:
    """One product id per stock code: the pair whose description sorts last wins."""
    return dim_prod.groupBy("stock_code").agg(F.max_by("product_id", "description").alias("product_id"))


def dim_date(spark: SparkSession, start: str = CALENDAR_START, end: str = CALENDAR_END) -> DataFrame:
    """The calendar dimension, one row per day including days without sales."""
    return calendar(spark, start, end)


def dim_date_of(raw: DataFrame, first: str | None = None, last: str | None = None) -> DataFrame:
    """The calendar from day ``first`` to ``last``; a bound not given is that of the cleaned lines' invoice dates.

    Empty if a bound is missing on both sides.
    """
    if first is None or last is None:
        day = F.to_date("invoice_datetime")
        found = raw.where(is_clean(raw)).agg(F.min(day), F.max(day)).first()
        first, last = [str(known) if known is not None else None for known in (first or found[0], last or found[1])]
    if first is None or last is None or first > last:
        return calendar(raw.sparkSession, CALENDAR_START, CALENDAR_END).limit(0)
    return calendar(raw.sparkSession, first, last)


def surrogate_keys(raw: DataFrame) -> DataFrame:
    """Dense ids for distinct non-null stock codes, in binary order; no cleaning."""
    codes = raw.where(F.col("stock_code").isNotNull()).select("stock_code").distinct()
    return key_ids(codes, ["stock_code"], "key_id")


def customer_first_country(clean: DataFrame) -> DataFrame:
    """Each customer's country on their first line (by line_id) that names one."""
    pairs = clean.groupBy("customer_id", "country").agg(F.min("line_id").alias("line_id"))
    return pairs.groupBy("customer_id").agg(first_known("country").alias("country_name"))
