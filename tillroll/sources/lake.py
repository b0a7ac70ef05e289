"""The Parquet lake: raw invoice lines, workbook rows and reference mappings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.schemas import COUNTRY_REGIONS, RAW_LINES, SHEET_ROWS


def read_table(spark: SparkSession, folder: str, name: str, schema=None) -> DataFrame:
    """Read ``{folder}/{name}.parquet`` with a declared schema when one is given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def invoice_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw invoice lines as delivered, re-sent copies included."""
    return read_table(spark, folder, "invoice_lines", RAW_LINES)


def sheet_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Raw workbook rows: cell texts before parsing."""
    return read_table(spark, folder, "sheet_rows", SHEET_ROWS)


def country_regions(spark: SparkSession, folder: str) -> DataFrame:
    """The country-to-sales-region mapping supplied with the reports."""
    return read_table(spark, folder, "country_regions", COUNTRY_REGIONS)
