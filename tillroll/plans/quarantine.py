"""A full warehouse load that finishes on dirty data: lines that cannot be loaded are set aside."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.joins import materialize
from tillroll.functions.money import line_amount
from tillroll.operators.checks import MONEY_LIMIT
from tillroll.operators.cleaning import CLEAN_COLUMNS, WORKBOOK_COLUMNS, is_clean, without_copies
from tillroll.plans.warehouse import KEYS, build_warehouse, write_warehouse
from tillroll.schemas import CALENDAR_END, CALENDAR_START, PRICE

log = logging.getLogger(__name__)

REQUIRED = ["invoice_no", "stock_code", "country", "invoice_datetime"]
LONGEST = {"invoice_no": 50, "stock_code": 50, "description": 500, "country": 100}


def judged_lines(raw: DataFrame) -> DataFrame:
    """Every cleaned line with ``reasons``, which is empty if the warehouse can take the line."""
    lines = without_copies(raw.where(is_clean(raw)), WORKBOOK_COLUMNS).withColumn(
        "unit_price", F.col("unit_price").try_cast(PRICE))
    lines = lines.withColumn("total_amount", line_amount(F.col("quantity"), F.col("unit_price")))
    any_of = lambda tests: F.coalesce(F.greatest(*tests), F.lit(False))
    day = F.to_date("invoice_datetime")
    reasons = {
        "missing": any_of([F.col(c).isNull() for c in REQUIRED]),
        "calendar": ~day.between(F.lit(CALENDAR_START).cast("date"), F.lit(CALENDAR_END).cast("date")),
        "length": any_of([F.char_length(c) > n for c, n in LONGEST.items()]),
        "money": F.col("unit_price").isNull() | (F.round("total_amount", 2) >= F.lit(MONEY_LIMIT)),
    }
    found = F.array_compact(F.array(*[F.when(test, name) for name, test in reasons.items()]))
    judged = materialize(lines.withColumn("reasons", found))
    fits = F.size("reasons") == 0
    # Saved, so that Spark knows how few codes there are and need not move the lines to join them.
    described = materialize(judged.where(fits & F.col("description").isNotNull()).select("stock_code").distinct()
                            .withColumn("described", F.lit(True)))
    known = judged.join(described, "stock_code", "left")
    return known.withColumn("reasons", F.when(fits & F.col("described").isNull(), F.array(F.lit("product")))
                            .otherwise(F.col("reasons"))).select(*CLEAN_COLUMNS, "reasons")


def load_warehouse_with_quarantine(raw: DataFrame, root: str) -> tuple[DataFrame, dict[str, int]]:
    """Write the loadable lines to the warehouse below ``root`` and the others to its quarantine.

    Revenue totals that the warehouse's money type cannot hold are written as null and logged.
    Returns each cleaned line's reasons and its ids in the written fact, and the row counts of the
    written tables.
    """
    judged = judged_lines(raw)
    judged.where(F.size("reasons") > 0).write.mode("overwrite").parquet(f"{root}/quarantine")
    tables = build_warehouse(judged.where(F.size("reasons") == 0).drop("reasons"), extra=("line_id",))
    fact = tables["fact_orders"]
    counts = write_warehouse({**tables, "fact_orders": fact.drop("line_id")}, root, files=raw)
    large = [(name, r[0]) for name in ("dim_customer", "dim_country")
             for r in tables[name].where("total_revenue is null").select(KEYS[name]).collect()]
    if large:
        log.warning("totals too large for the warehouse, written as null: %s", large)
    none = F.lit(None).cast("long")
    aside = judged.where(F.size("reasons") > 0).select(
        "line_id", "reasons", *[none.alias(c) for c in ("order_line_id", "product_id", "country_id")])
    loaded = fact.select("line_id", F.array().cast("array<string>").alias("reasons"), "order_line_id", "product_id", "country_id")
    return loaded.union(aside), counts
