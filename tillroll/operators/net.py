"""Sales after returns: each returned unit is charged to the purchase that it reverses."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.money import line_amount, price_decimal, to_money
from tillroll.operators.cleaning import distinct_lines, is_clean


def net_sales(raw: DataFrame) -> DataFrame:
    """(line_id, returned_units, net_amount) of every cleaned line.

    Returns take units from the latest purchases of the same customer and product first, so
    purchases form a stack: a sale puts its units on top, and a return takes units from the top
    until the stack is empty. A unit is still there at the end if the stack never became lower than
    its place. The height and its later minimum are running sums and minima, so no row waits for
    another's result.
    """
    returned = F.coalesce(F.col("invoice_no").startswith("C") & (F.col("quantity") < 0), F.lit(False))
    keys = ["customer_id", "stock_code", "invoice_datetime"]
    lines = distinct_lines(raw.where(is_clean(raw) | returned), ["line_id", "invoice_no", "quantity", "unit_price", *keys])
    lines = lines.select("line_id", *keys, F.col("quantity").cast("long").alias("quantity"),
                         returned.alias("returned"), price_decimal(lines).alias("price"))
    complete = F.col(keys[0]).isNotNull() & F.col(keys[1]).isNotNull() & F.col(keys[2]).isNotNull()
    in_order = Window.partitionBy("customer_id", "stock_code").orderBy("invoice_datetime", "returned", "line_id")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    # In reverse order, as Spark computes a frame that ends with the last row anew for every row.
    later = Window.partitionBy("customer_id", "stock_code").orderBy(
        F.desc("invoice_datetime"), F.desc("returned"), F.desc("line_id")).rowsBetween(Window.unboundedPreceding, 0)
    matched = (lines.where(complete).withColumn("balance", F.sum("quantity").over(so_far))
               .withColumn("height", F.col("balance") - F.least(F.lit(0), F.min("balance").over(so_far)))
               .withColumn("left", F.greatest(F.lit(0), F.min("height").over(later) - F.col("height") + F.col("quantity"))))
    alone = lines.where(~complete).withColumn("left", F.col("quantity"))
    sold = matched.select("line_id", "quantity", "price", "left", "returned").union(
        alone.select("line_id", "quantity", "price", "left", "returned")).where("not returned")
    return sold.select("line_id", (F.col("quantity") - F.col("left")).alias("returned_units"),
                       to_money(line_amount(F.col("left"), F.col("price"))).alias("net_amount"))
