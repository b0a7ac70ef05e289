"""Reports that relate lines to each other: returns to sales, products to products."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.joins import materialize
from tillroll.operators.cleaning import clean_transactions, distinct_lines, is_clean


def match_returns_to_sales(raw: DataFrame) -> DataFrame:
    """Each returned line with the customer's latest earlier purchase of the same product.

    Returns and sales of a customer and product are sorted together, so that each return sees the
    last sale before it without a join of all pairs. Returns that lack a customer, code or time
    match nothing and skip the sort.
    """
    keys = ["customer_id", "stock_code", "invoice_datetime"]
    returned = F.col("invoice_no").startswith("C") & (F.col("quantity") < 0)
    sold = is_clean(raw) & ~F.coalesce(returned, F.lit(False))
    lines = distinct_lines(raw.where(returned | sold), ["line_id", "invoice_no", "quantity", *keys]).withColumn(
        "returned", F.coalesce(returned, F.lit(False)))
    complete = F.col(keys[0]).isNotNull() & F.col(keys[1]).isNotNull() & F.col(keys[2]).isNotNull()
    sale = F.struct("line_id", "quantity", F.to_date("invoice_datetime").alias("day"))
    earlier = (Window.partitionBy("customer_id", "stock_code").orderBy("invoice_datetime", "returned", "line_id")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    matched = lines.where(complete).withColumn("sale", F.last(F.when(~F.col("returned"), sale), True).over(earlier))
    alone = lines.where(~complete).withColumn("sale", F.lit(None).cast(matched.schema["sale"].dataType))
    return matched.unionByName(alone).where("returned").select(
        "line_id", (-F.col("quantity").cast("long")).alias("returned_units"),
        F.col("sale.line_id").alias("sale_line_id"), F.col("sale.quantity").alias("sold_units"),
        F.date_diff(F.to_date("invoice_datetime"), F.col("sale.day")).alias("days_since_sale"))


def products_bought_together(raw: DataFrame, support: float = 0.01) -> DataFrame:
    """Ordered pairs of products that share at least ``support`` of all invoices.

    Both products of such a pair are that frequent themselves, so the others leave first. An
    invoice then holds few codes: at most the mean basket size divided by ``support``.
    """
    items = clean_transactions(raw, columns=("invoice_no", "stock_code")).where("invoice_no is not null")
    items = materialize(items.select("invoice_no", "stock_code").distinct())
    total = items.select(F.count_distinct("invoice_no").alias("all_baskets"))
    least = F.col("baskets") >= F.lit(Decimal(str(support))) * F.col("all_baskets")
    common = materialize(items.where("stock_code is not null").groupBy("stock_code").agg(F.count("*").alias("baskets"))
                         .join(F.broadcast(total)).where(least))
    kept = materialize(items.join(common.select("stock_code"), "stock_code"))
    pairs = (kept.join(kept.withColumnRenamed("stock_code", "other_code"), "invoice_no")
             .where("stock_code <> other_code").groupBy("stock_code", "other_code").agg(F.count("*").alias("baskets")))
    own = common.select("stock_code", F.col("baskets").alias("own"), "all_baskets")
    other = common.select(F.col("stock_code").alias("other_code"), F.col("baskets").alias("other"))
    confidence = F.col("baskets") / F.col("own")
    return pairs.join(own, "stock_code").join(other, "other_code").where(least).select(
        "stock_code", "other_code", "baskets", confidence.alias("confidence"),
        (F.col("baskets") * F.col("all_baskets") / (F.col("own") * F.col("other"))).alias("lift"))
