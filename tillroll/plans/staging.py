"""The staging copy and the staging loader.

The loader matches products by stock code only, so a code with several
descriptions repeats its lines, and lines without a product or country match
are dropped. It is kept as an explicit alternative to ``fact_orders``, with an
audit of exactly which lines it drops or repeats.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tillroll.functions.ids import dense_ids
from tillroll.functions.money import to_money
from tillroll.session import read_if_there
from tillroll.operators.facts import FACT_COLUMNS, shape_fact

log = logging.getLogger(__name__)

# Bronze column -> staging (workbook) column name.
STAGING_NAMES = {
    "invoice_no": "Invoice", "stock_code": "StockCode", "description": "Description",
    "quantity": "Quantity", "invoice_datetime": "InvoiceDate", "unit_price": "Price",
    "customer_id": "CustomerID", "country": "Country", "total_amount": "TotalAmount",
}


def to_staging(bronze: DataFrame) -> DataFrame:
    """Bronze lines with workbook column names (``CustomerID`` for the customer)."""
    return bronze.select("line_id", *[F.col(k).alias(v) for k, v in STAGING_NAMES.items()])


def stage_bronze(bronze: DataFrame, staging_path: str) -> DataFrame:
    """Replace the staging table's content with the bronze lines; return it read back."""
    to_staging(bronze).write.mode("overwrite").parquet(staging_path)
    return bronze.sparkSession.read.parquet(staging_path)


def staged_fact_rows(staging: DataFrame, products: DataFrame, countries: DataFrame,
                     start: int = 1) -> DataFrame:
    """Inner-join staged lines to every product row of their code and to their country.

    Ids number the output by (line_id, product_id) from ``start``.
    """
    prod = products.select(F.col("stock_code").alias("StockCode"), "product_id")
    ctry = countries.select(F.col("country_name").alias("Country"), "country_id")
    joined = staging.join(prod, "StockCode").join(ctry, "Country")
    lines = joined.select(
        "line_id", F.col("Invoice").alias("invoice_no"),
        F.col("Quantity").alias("quantity"), F.col("InvoiceDate").alias("invoice_datetime"),
        to_money(F.col("Price")).alias("unit_price"), F.col("CustomerID").alias("customer_id"),
        to_money(F.col("TotalAmount")).alias("total_amount"), "product_id", "country_id")
    numbered = dense_ids(lines, ["line_id", "product_id"], "order_line_id", start,
                         sample_from=staging.select("line_id"))
    return shape_fact(numbered)


def load_fact_from_staging(staging: DataFrame, products: DataFrame, countries: DataFrame,
                           fact_path: str) -> tuple[DataFrame, dict]:
    """Append the staging loader's rows to the fact at ``fact_path``, continuing its ids.

    Returns the rows appended (read back) and the row counts before and after
    the joins, observed during the write.
    """
    spark = staging.sparkSession
    existing = _existing_max(spark, fact_path)
    before, after = Observation("staged"), Observation("joined")
    rows = staged_fact_rows(staging.observe(before, F.count(F.lit(1)).alias("rows_before")),
                            products, countries, existing + 1)
    rows.observe(after, F.count(F.lit(1)).alias("rows_after")).write.mode("append").parquet(fact_path)
    counts = {**before.get, **after.get}
    log.info("staging loader: %s", counts)
    appended = (spark.read.parquet(fact_path).where(F.col("order_line_id") > existing)
                .select(*FACT_COLUMNS))
    return appended, counts


def _existing_max(spark, fact_path: str) -> int:
    current = read_if_there(spark, fact_path)
    if current is None:
        return 0
    top = current.agg(F.max("order_line_id")).first()[0]
    return int(top or 0)


def loader_fanout_audit(clean: DataFrame, products: DataFrame, countries: DataFrame) -> DataFrame:
    """Cleaned lines that the staging loader drops (0 rows) or repeats (k > 1 rows).

    A line yields one loader row per product row of its code when its country
    matches, so the count comes from per-code product counts and a country
    lookup, without materialising the repeated rows.
    """
    per_code = products.groupBy("stock_code").agg(F.count(F.lit(1)).alias("_k"))
    known = countries.select(F.col("country_name").alias("country"), F.lit(1).alias("_c"))
    lines = clean.select("line_id", "stock_code", "country")
    matched = lines.join(per_code, "stock_code", "left").join(known, "country", "left")
    rows = (F.coalesce(F.col("_k"), F.lit(0)) * F.coalesce(F.col("_c"), F.lit(0))).cast("long")
    return (matched.select("line_id", "stock_code", "country", rows.alias("staging_rows"))
            .where(F.col("staging_rows") != 1))
