"""Drill-down figures at every level of month, country and product."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import year_month
from tillroll.functions.joins import materialize
from tillroll.functions.money import round_half_up
from tillroll.operators.cleaning import clean_lines

DIMENSIONS = ["month", "country_name", "stock_code"]
MEASURES = {"lines": "bigint", "orders": "bigint", "customers": "bigint", "units": "bigint", "revenue": "decimal(28,2)"}

# The columns of each level; a level's number has a bit for each column that it leaves out.
LEVELS = {level: [name for name, bit in zip(DIMENSIONS, (4, 2, 1)) if not level & bit] for level in range(8)}


def _firsts(lines: DataFrame, key: str, name: str) -> DataFrame:
    """Per finest cell and level: how many values of ``key`` have their first row of the level's cell there."""
    rows = lines.where(F.col(key).isNotNull()).select(key, *DIMENSIONS).repartition(key).distinct()
    month, country, product = DIMENSIONS
    # Three sort orders serve all levels: each level's columns begin one of them.
    for order in ([month, country, product], [country, product, month], [product, month, country]):
        for level, columns in LEVELS.items():
            if f"{name}{level}" not in rows.columns and set(order[:len(columns)]) == set(columns):
                own = Window.partitionBy(key, *order[:len(columns)]).orderBy(*order[len(columns):] or [key])
                rows = rows.withColumn(f"{name}{level}", (F.row_number().over(own) == 1).cast("int"))
    return rows.groupBy(*DIMENSIONS).agg(*[F.sum(f"{name}{level}").alias(f"{name}{level}") for level in LEVELS])


def sales_cube(raw: DataFrame) -> DataFrame:
    """Lines, orders, customers, units and revenue for all eight combinations of ``DIMENSIONS``.

    ``by_month``, ``by_country`` and ``by_product`` tell a level's columns from missing values. Lines
    are reduced to one row per finest cell, and only cells are repeated for every level. An order or
    customer counts once per level and cell, in the first finest cell where it stands.
    """
    lines = clean_lines(raw, ["invoice_no", "stock_code", "quantity", "invoice_datetime", "customer_id", "country", "amount"])
    lines = materialize(lines.select(
        year_month(F.col("invoice_datetime")).alias("month"), F.col("country").alias("country_name"), "stock_code",
        "invoice_no", "customer_id", "quantity", round_half_up(F.col("amount")).alias("amount")))
    sums = lines.groupBy(*DIMENSIONS).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units"), F.sum("amount").cast("decimal(28,2)").alias("revenue"))
    parts = [sums, _firsts(lines, "invoice_no", "orders"), _firsts(lines, "customer_id", "customers")]
    cells = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    cells = cells.groupBy(*DIMENSIONS).agg(*[F.sum(c).alias(c) for c in cells.columns if c not in DIMENSIONS])

    def at(level: int) -> Column:
        own = [F.when(F.lit(name in LEVELS[level]), F.col(name)).alias(name) for name in DIMENSIONS]
        counts = [F.col(f"{name}{level}").alias(name) for name in ("orders", "customers")]
        return F.struct(F.lit(level).alias("level"), *own, "lines", "units", "revenue", *counts)

    whole = cells.select(F.inline(F.array(*map(at, LEVELS)))).groupBy("level", *DIMENSIONS).agg(
        *[F.coalesce(F.sum(name), F.lit(0)).cast(kind).alias(name) for name, kind in MEASURES.items()])
    shown = [(F.col("level").bitwiseAND(F.lit(bit)) == 0).alias(name)
             for name, bit in (("by_month", 4), ("by_country", 2), ("by_product", 1))]
    return whole.where("lines > 0").select(*shown, *DIMENSIONS, *MEASURES)
