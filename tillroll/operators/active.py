"""Active customers and orders of any period, from stored monthly summaries.

A summary holds HyperLogLog sketches of the customers and invoices of one month and country. Sketches
of several months or countries merge into one that counts everybody once, so any period is answered
without reading lines again. Summaries of later lines are appended; those of one month add up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.cleaning import clean_lines

# Sketches of 2 ** SKETCH_BITS registers err by 0.6% (standard deviation).
SKETCH_BITS = 15


def monthly_summaries(raw: DataFrame) -> DataFrame:
    """(month, country_name, customers, orders) with sketches; ``month`` counts months from year 0."""
    lines = clean_lines(raw, ["invoice_no", "invoice_datetime", "customer_id", "country"]).where("invoice_datetime is not null")
    month = F.year("invoice_datetime") * 12 + F.month("invoice_datetime") - 1
    return lines.groupBy(month.alias("month"), F.col("country").alias("country_name")).agg(
        F.hll_sketch_agg("customer_id", F.lit(SKETCH_BITS)).alias("customers"),
        F.hll_sketch_agg("invoice_no", F.lit(SKETCH_BITS)).alias("orders"))


def rolling_active(summaries: DataFrame, months: int = 12) -> DataFrame:
    """Estimated customers and orders of the ``months`` up to each month, per country and for all together."""
    span = summaries.agg(F.max("month").alias("latest"))
    ends = F.sequence(F.col("month"), F.least(F.col("month") + months - 1, F.col("latest")))
    held = summaries.join(F.broadcast(span)).withColumn("month", F.explode(ends))
    counts = [F.hll_sketch_estimate(F.hll_union_agg(c)).alias(c) for c in ("customers", "orders")]
    countries = held.where("country_name is not null").groupBy("month", "country_name").agg(*counts)
    everywhere = held.groupBy("month").agg(*counts).withColumn("country_name", F.lit(None).cast("string"))
    return countries.unionByName(everywhere).select(
        F.floor(F.col("month") / 12).cast("int").alias("year"), (F.col("month") % 12 + 1).cast("int").alias("month"),
        "country_name", "customers", "orders")
