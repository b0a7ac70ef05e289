"""The order-line fact and the key lookups that build it.

``fact_orders`` keeps exactly one row per cleaned line: keys are looked up
with left joins to one-row-per-key maps, so no line is dropped or repeated.
``join_product`` is the plain inner join to every product row of a code,
which repeats a line once per description; the staging loader uses it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import date_key
from tillroll.functions.ids import dense_ids
from tillroll.functions.money import to_money
from tillroll.operators.dimensions import dim_country, dim_product, product_key_map

FACT_COLUMNS = ["order_line_id", "invoice_no", "date_id", "customer_id", "product_id",
                "country_id", "quantity", "unit_price", "total_amount", "invoice_datetime"]


def fact_line_ids(clean: DataFrame, start: int = 1) -> DataFrame:
    """Dense ids ``start..`` for cleaned lines in ascending line_id order."""
    return dense_ids(clean.select("line_id"), ["line_id"], "order_line_id", start)


def lookup_product(clean: DataFrame, key_map: DataFrame) -> DataFrame:
    """One product id per cleaned line by exact stock code; null when unmatched."""
    return clean.join(key_map, "stock_code", "left")


def lookup_country(clean: DataFrame, countries: DataFrame) -> DataFrame:
    """One country id per cleaned line by exact name; null for an unknown or null country."""
    keys = countries.select(F.col("country_name").alias("country"), "country_id")
    return clean.join(keys, "country", "left")


def join_product(clean: DataFrame, products: DataFrame) -> DataFrame:
    """Cleaned lines inner-joined to every product row of their stock code."""
    keys = products.select("stock_code", "product_id")
    return clean.join(keys, "stock_code", "inner")


def shape_fact(lines: DataFrame, extra=()) -> DataFrame:
    """Fact columns from lines carrying product_id, country_id and order_line_id.

    ``extra`` keeps further columns, e.g. ``line_id`` for incremental loads.
    """
    return lines.select(*extra,
        "order_line_id", "invoice_no", date_key(F.col("invoice_datetime")).alias("date_id"),
        "customer_id", "product_id", "country_id", "quantity",
        to_money(F.col("unit_price")).alias("unit_price"),
        to_money(F.col("total_amount")).alias("total_amount"), "invoice_datetime")


def fact_orders(clean: DataFrame, countries: DataFrame | None = None,
                key_map: DataFrame | None = None, start: int = 1, extra=()) -> DataFrame:
    """One fact row per cleaned line with dimension keys, cent amounts and dense ids.

    Only what the fact needs is moved and saved to number the lines. Reading the result again costs
    a scan of that table and lookups in the small key tables.
    """
    if countries is None:
        countries = dim_country(clean)
    if key_map is None:
        key_map = product_key_map(dim_product(clean))
    cents = [to_money(F.col(c)).alias(c) for c in ("unit_price", "total_amount")]
    columns = dict.fromkeys(["line_id", *extra, "invoice_no", "stock_code", "country", "customer_id", "quantity",
                             "invoice_datetime"])
    numbered = dense_ids(clean.select(*columns, *cents), ["line_id"], "order_line_id", start)
    return shape_fact(lookup_country(lookup_product(numbered, key_map), countries), extra)
