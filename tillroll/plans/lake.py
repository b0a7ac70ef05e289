"""Raw to bronze: cleaned lines written to a second zone; the raw zone is only read."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tillroll.operators.cleaning import clean_transactions
from tillroll.schemas import CLEAN_LINES

log = logging.getLogger(__name__)


def clean_to_bronze(raw: DataFrame, bronze_path: str) -> tuple[DataFrame, dict]:
    """Clean ``raw`` and overwrite the bronze Parquet table at ``bronze_path``.

    Returns the bronze table read back and the run's figures (rows before,
    rows after, exact revenue), observed while the data is written rather than
    by extra passes. Running it twice gives the same table.
    """
    before = Observation("raw_rows")
    after = Observation("bronze_rows")
    observed_raw = raw.observe(before, F.count(F.lit(1)).alias("rows_before"))
    cleaned = clean_transactions(observed_raw).observe(
        after, F.count(F.lit(1)).alias("rows_after"), F.sum("total_amount").alias("revenue"))
    cleaned.write.mode("overwrite").parquet(bronze_path)
    figures = {**before.get, **after.get}
    log.info("bronze written to %s: %s", bronze_path, figures)
    spark = raw.sparkSession
    return spark.read.schema(CLEAN_LINES).parquet(bronze_path), figures


def bronze_to_silver(bronze: DataFrame, path: str) -> DataFrame:
    """Write daily sales per product and country to ``path``, replacing earlier content, and read them back.

    Codes that differ in case or outer spaces, and countries that differ in outer spaces, are one.
    """
    keys = [F.to_date("invoice_datetime").alias("sale_date"), F.upper(F.trim("stock_code")).alias("stock_code"),
            F.trim("country").alias("country")]
    # One row per invoice first, so that counting invoices needs no distinct.
    invoices = bronze.groupBy(*keys, "invoice_no").agg(
        F.count("*").alias("lines"), F.sum(F.col("quantity").cast("long")).alias("units"),
        F.sum(F.round("total_amount", 2)).alias("revenue"))
    (invoices.groupBy("sale_date", "stock_code", "country")
     .agg(F.sum("lines").alias("lines"), F.count("invoice_no").alias("orders"), F.sum("units").alias("units"),
          F.sum("revenue").cast("decimal(28,2)").alias("revenue"))
     .write.mode("overwrite").parquet(path))
    return bronze.sparkSession.read.parquet(path)
