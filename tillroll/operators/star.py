"""The reporting view: fact rows with their date, customer, product and country attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F



def star_view(tables: dict[str, DataFrame]) -> DataFrame:
    """Inner-join the fact to its four dimensions; rows missing any key are left out.

    Spark broadcasts small dimensions, and adaptive execution splits the partition of a busy customer.
    """
    fact = tables["fact_orders"]
    dates = tables["dim_date"].select("date_id", "full_date")
    customers = tables["dim_customer"].select("customer_id", F.col("country_name").alias("customer_country"))
    products = tables["dim_product"].select("product_id", "stock_code", "description")
    countries = tables["dim_country"].select("country_id", "country_name")
    joined = fact.join(dates, "date_id", "inner")
    joined = joined.join(products, "product_id", "inner")
    joined = joined.join(countries, "country_id", "inner")
    joined = joined.join(customers, "customer_id", "inner")
    return joined.select("order_line_id", "invoice_no", "full_date", "customer_id", "customer_country",
                         "stock_code", "description", "country_name", "quantity", "total_amount")
