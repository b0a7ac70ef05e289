"""Cleaned lines as CSV files: written so that reading back loses nothing.

Fields holding quotes, commas or surrounding spaces are quoted, quotes are
doubled inside them, leading and trailing spaces and line breaks are kept, and
an empty text (``""``) stays apart from a missing one. Reading uses
a declared all-text schema and casts each column explicitly: ids may be
written as ``12345`` or ``12345.0``; a value that does not fit its type stops
the job instead of silently becoming null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tillroll.schemas import AMOUNT, CLEAN_LINES, PRICE
from tillroll.sources.workbooks import text_datetime

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
_CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "encoding": "UTF-8"}
# Texts may hold line breaks, so a file is read by one task; this keeps each file small.
ROWS_PER_FILE = 1_000_000
# What a missing field is read as before it becomes null; an empty text is written as "" and stays.
_MISSING = "\0missing\0"


def write_clean_csv(clean: DataFrame, path: str) -> None:
    """Overwrite the folder ``path`` with headed CSV files of ``clean``."""
    (clean.write.mode("overwrite").options(**_CSV_OPTIONS)
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .option("timestampNTZFormat", TIME_FORMAT).option("maxRecordsPerFile", ROWS_PER_FILE)
     .csv(path))


def _checked(text: Column, value: Column, name: str) -> Column:
    """``value``, or a job failure when non-empty ``text`` did not convert."""
    return F.when(text.isNotNull() & value.isNull(),
                  F.raise_error(F.concat(F.lit(f"{name} does not fit its type: "), text))
                  ).otherwise(value)


def _whole(text: Column, dtype: str) -> Column:
    t = F.trim(text)
    return F.when(t.rlike(r"^[+-]?[0-9]+(\.0*)?$"),
                  F.substring_index(t, ".", 1).try_cast(dtype))


def read_clean_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read headed CSV files of cleaned lines with declared types."""
    text_schema = StructType([StructField(f.name, StringType(), True) for f in CLEAN_LINES.fields])
    raw = (spark.read.options(**_CSV_OPTIONS).option("mode", "FAILFAST")
           .option("multiLine", "true").option("nullValue", _MISSING).option("emptyValue", "")
           .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
           .schema(text_schema).csv(path))
    c = F.col
    converted = {
        "line_id": _whole(c("line_id"), "long"),
        "invoice_no": c("invoice_no"),
        "stock_code": c("stock_code"),
        "description": c("description"),
        "quantity": _whole(c("quantity"), "int"),
        "invoice_datetime": text_datetime(c("invoice_datetime")),
        "unit_price": F.trim(c("unit_price")).try_cast(PRICE),
        "customer_id": _whole(c("customer_id"), "long"),
        "country": c("country"),
        "total_amount": F.trim(c("total_amount")).try_cast(AMOUNT),
    }
    # Converted in a step of its own, so that checking a value does not convert it again.
    both = raw.select(*[F.struct(c(name).alias("text"), value.alias("value")).alias(name) for name, value in converted.items()])
    return both.select(*[_checked(c(f"{name}.text"), c(f"{name}.value"), name).alias(name) for name in converted])
