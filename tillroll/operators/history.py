"""Customers' delivery countries over time, and the version that was valid at a sale."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.money import round_half_up
from tillroll.operators.cleaning import clean_lines
from tillroll.operators.dimensions import first_known


def customer_history(raw: DataFrame) -> DataFrame:
    """One row per customer and unbroken period in one country, with its lines and revenue.

    Lines are added up per customer and minute before they are put in order, so a busy customer's
    window holds no more rows than there are minutes with sales. Lines without a country belong to
    the period they fall in; at the start, to the first one.
    """
    lines = clean_lines(raw, ["customer_id", "country", "invoice_datetime", "amount"]).where("invoice_datetime is not null")
    at = ["customer_id", "invoice_datetime"]
    named = lines.groupBy(*at, F.btrim("country", F.lit(" ")).alias("country")).agg(
        F.min("line_id").alias("line_id"), F.count(F.lit(1)).alias("lines"), F.sum(round_half_up(F.col("amount"))).alias("revenue"))
    moments = named.groupBy(*at).agg(first_known("country").alias("country"), F.sum("lines").alias("lines"),
                                     F.sum("revenue").alias("revenue"))
    by_time = Window.partitionBy("customer_id").orderBy("invoice_datetime")
    before = F.last("country", True).over(by_time.rowsBetween(Window.unboundedPreceding, -1))
    moved = F.coalesce(F.col("country") != before, F.lit(False)).cast("int")
    periods = (moments.withColumn("moved", moved).withColumn("period", F.sum("moved").over(by_time))
               .groupBy("customer_id", "period").agg(
                   F.max("country").alias("country_name"), F.min("invoice_datetime").alias("valid_from"),
                   F.sum("lines").cast("long").alias("lines"), F.sum("revenue").cast("decimal(28,2)").alias("revenue")))
    until = F.lead("valid_from").over(Window.partitionBy("customer_id").orderBy("valid_from"))
    return periods.select("customer_id", "country_name", "valid_from", until.alias("valid_to"), "lines", "revenue")


def with_version(fact: DataFrame, history: DataFrame) -> DataFrame:
    """``fact`` with ``valid_from`` and ``country_name`` of the customer's version at invoice time.

    Every dated row finds exactly one version; rows without a time keep both null.
    """
    known = history.select(F.col("customer_id").alias("_customer"), "country_name", "valid_from", "valid_to")
    time = F.col("invoice_datetime")
    valid = ((F.col("customer_id") == F.col("_customer")) & (time >= F.col("valid_from"))
             & (F.col("valid_to").isNull() | (time < F.col("valid_to"))))
    return fact.join(known, valid, "left").drop("_customer", "valid_to")
