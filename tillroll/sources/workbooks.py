"""Workbook rows to typed invoice lines.

Input is one row per spreadsheet row with its cell texts (``sheet_rows``).
Row 1 of a sheet is its header; fields are located by exact header name, so
column order may differ between workbooks. Parsing is strict and never
guesses types: a row whose cell count differs from the header's, or whose
non-empty numeric or date cell does not parse, is set aside with the first
failing reason. All of it is column expressions, run on the executors; the
header table (one row per workbook) is joined to the data rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.schemas import PRICE

# Header names of the eight workbook fields, as exported.
HEADER_FIELDS = {
    "invoice_no": "Invoice", "stock_code": "StockCode", "description": "Description",
    "quantity": "Quantity", "invoice_datetime": "InvoiceDate", "unit_price": "Price",
    "customer_id": "Customer ID", "country": "Country",
}
# Reasons, in the order they are tested.
REASONS = ["cells", "quantity", "invoice_date", "price", "customer_id"]

_WHOLE = r"^[+-]?[0-9]+(\.0*)?$"
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
_DATETIME = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-5][0-9])$"
_SERIAL = r"^([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# Day zero of spreadsheet serial dates.
_SERIAL_EPOCH = "1899-12-30 00:00:00"
# The day after 9999-12-31, the last one that a time can name.
_SERIAL_END = 2_958_466


def whole_number(text: Column, dtype: str) -> Column:
    """Trimmed integer text, or a decimal with zero fraction (``12345.0``); null if it does not parse."""
    t = F.trim(text)
    digits = F.regexp_extract(t, r"^([+-]?[0-9]+)", 1)
    return F.when(t.rlike(_WHOLE), digits.try_cast(dtype))


def decimal_number(text: Column) -> Column:
    """Trimmed decimal text as DECIMAL(18,4); null if it does not parse."""
    t = F.trim(text)
    return F.when(t.rlike(_DECIMAL), t.try_cast(PRICE))


def text_datetime(text: Column) -> Column:
    """Trimmed ``YYYY-MM-DD HH:MM:SS`` naming a real time, as TIMESTAMP_NTZ; null otherwise
    (``2010-02-30 ...`` included)."""
    t = F.trim(text)
    return F.when(t.rlike(_DATETIME), t.try_cast("timestamp_ntz"))


def workbook_datetime(text: Column) -> Column:
    """``YYYY-MM-DD HH:MM:SS`` naming a real time, or a serial day number counted from
    1899-12-30 and rounded to the nearest second; null if neither."""
    t = F.trim(text)
    stamped = text_datetime(t)
    days = t.try_cast("decimal(30,12)")
    seconds = F.round(F.when(days < _SERIAL_END, days) * F.lit(86400), 0).try_cast("long")
    serial = F.timestamp_add("SECOND", seconds, F.lit(_SERIAL_EPOCH).cast("timestamp_ntz"))
    return (F.when(t.rlike(_DATETIME), stamped)
            .when(t.rlike(_SERIAL), serial))


def parse_sheet_rows(rows: DataFrame, sheet_index: int = 0) -> DataFrame:
    """Every non-empty data row of the chosen sheet, typed, with ``reason`` null when it parses."""
    sheet = rows.where(F.col("sheet_index") == sheet_index)
    headers = sheet.where(F.col("row_no") == 1).select("source_file", F.col("cells").alias("_header"))
    data = sheet.where((F.col("row_no") > 1)
                       & ~F.forall("cells", lambda c: F.coalesce(c, F.lit("")) == ""))
    joined = data.join(headers, "source_file", "left")

    def cell(field: str) -> Column:
        pos = F.array_position("_header", HEADER_FIELDS[field])
        return F.nullif(F.try_element_at("cells", F.nullif(pos.cast("int"), F.lit(0))), F.lit(""))

    typed = joined.select(
        "source_file", "row_no", "cells",
        (F.size("cells") == F.size("_header")).alias("_cells_ok"),
        cell("invoice_no").alias("invoice_no"), cell("stock_code").alias("stock_code"),
        cell("description").alias("description"),
        cell("quantity").alias("_quantity"), cell("invoice_datetime").alias("_date"),
        cell("unit_price").alias("_price"), cell("customer_id").alias("_customer"),
        cell("country").alias("country"))
    parsed = typed.select(
        "*",
        whole_number(F.col("_quantity"), "int").alias("quantity"),
        workbook_datetime(F.col("_date")).alias("invoice_datetime"),
        decimal_number(F.col("_price")).alias("unit_price"),
        whole_number(F.col("_customer"), "long").alias("customer_id"))

    def failed(raw: str, value: str) -> Column:
        return F.col(raw).isNotNull() & F.col(value).isNull()

    reason = (F.when(~F.coalesce(F.col("_cells_ok"), F.lit(False)), F.lit("cells"))
              .when(failed("_quantity", "quantity"), F.lit("quantity"))
              .when(failed("_date", "invoice_datetime"), F.lit("invoice_date"))
              .when(failed("_price", "unit_price"), F.lit("price"))
              .when(failed("_customer", "customer_id"), F.lit("customer_id")))
    return parsed.withColumn("reason", reason)


LINE_COLUMNS = ["source_file", "row_no", "invoice_no", "stock_code", "description", "quantity",
                "invoice_datetime", "unit_price", "customer_id", "country"]


def parsed_lines(parsed: DataFrame) -> DataFrame:
    """Rows that parse, as typed invoice lines."""
    return parsed.where(F.col("reason").isNull()).select(*LINE_COLUMNS)


def quarantine(parsed: DataFrame) -> DataFrame:
    """Rows that fail, with the first failing reason and their original cells."""
    return parsed.where(F.col("reason").isNotNull()).select("source_file", "row_no", "reason", "cells")


def ingest_workbooks(rows: DataFrame, raw_path: str, quarantine_path: str,
                     sheet_index: int = 0) -> tuple[DataFrame, DataFrame]:
    """Parse workbook rows, write good lines to the raw zone and bad rows to quarantine.

    The parse is checkpointed once so both writes read the same result.
    Returns both tables read back.
    """
    from tillroll.functions.joins import materialize
    parsed = materialize(parse_sheet_rows(rows, sheet_index))
    parsed_lines(parsed).write.mode("overwrite").parquet(raw_path)
    quarantine(parsed).write.mode("overwrite").parquet(quarantine_path)
    spark = rows.sparkSession
    return spark.read.parquet(raw_path), spark.read.parquet(quarantine_path)
