"""Data audits of the raw lines: re-sent rows, repeated scans, text variants,
multi-country customers and late arrivals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import month_close, utc_wall_clock
from tillroll.functions.money import line_amount, price_decimal, round_half_up
from tillroll.operators.cleaning import WORKBOOK_COLUMNS, distinct_lines, is_clean
from tillroll.operators.dimensions import first_known

WORKBOOK_VALUES = [c for c in WORKBOOK_COLUMNS if c != "line_id"]


def resent_rows_report(raw: DataFrame) -> DataFrame:
    """line_ids delivered in more than one row, with the number of copies and their file."""
    # Copies agree in every column, so grouping by (line_id, source_file) keeps one group per line
    # while staying a hash aggregate.
    return (raw.groupBy("line_id", "source_file").agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1).select("line_id", "copies", "source_file"))


def repeated_lines_report(raw: DataFrame) -> DataFrame:
    """Groups of distinct lines equal in all eight workbook values (null = null, NaN = NaN)."""
    lines = distinct_lines(raw, WORKBOOK_COLUMNS)
    return (lines.groupBy(*WORKBOOK_VALUES)
            .agg(F.count(F.lit(1)).alias("copies"), F.min("line_id").alias("first_line_id"))
            .where(F.col("copies") > 1)
            .select("first_line_id", *WORKBOOK_VALUES, "copies"))


def product_description_variants(raw: DataFrame) -> DataFrame:
    """Stock codes with two or more distinct description texts, listed in binary order."""
    pairs = (raw.where(F.col("stock_code").isNotNull() & F.col("description").isNotNull())
             .select("stock_code", "description").distinct())
    return (pairs.groupBy("stock_code")
            .agg(F.count(F.lit(1)).alias("variants"),
                 F.sort_array(F.collect_list("description")).alias("descriptions"))
            .where(F.col("variants") > 1))


def customers_in_several_countries(raw: DataFrame) -> DataFrame:
    """Customers whose cleaned lines name two or more countries, and their first country."""
    kept = raw.where(is_clean(raw)).select("customer_id", "country", "line_id")
    pairs = kept.groupBy("customer_id", "country").agg(F.min("line_id").alias("line_id"))
    return (pairs.groupBy("customer_id")
            .agg(F.sort_array(F.collect_list("country")).alias("countries"),
                 first_known("country").alias("first_country"))
            .where(F.size("countries") > 1))


def is_late(loaded_at, invoice_datetime, grace_days: int = 7):
    """Loaded (UTC wall clock) on or after the first day of the next month plus the grace days."""
    return utc_wall_clock(loaded_at) >= month_close(invoice_datetime, grace_days)


def late_lines_report(raw: DataFrame, grace_days: int = 7) -> DataFrame:
    """Late lines per file and invoice month, with the longest delay in whole days."""
    lines = distinct_lines(raw.where(F.col("invoice_datetime").isNotNull()),
                           ["line_id", "source_file", "invoice_datetime", "loaded_at"])
    late = lines.where(is_late(F.col("loaded_at"), F.col("invoice_datetime"), grace_days))
    delay = F.timestamp_diff("DAY", F.col("invoice_datetime"), utc_wall_clock(F.col("loaded_at")))
    return (late.groupBy("source_file", F.year("invoice_datetime").cast("int").alias("year"),
                         F.month("invoice_datetime").cast("int").alias("month"))
            .agg(F.count(F.lit(1)).alias("late_lines"), F.max(delay).cast("int").alias("max_delay_days")))


def monitor_file_loads(raw: DataFrame) -> DataFrame:
    """Size, losses and revenue of every landed file; ``unusual`` names figures far from earlier ones.

    A figure is unusual if it differs from its mean over the three files before by more than half of
    that mean. Only whole numbers and exact amounts are compared, and later files change nothing.
    """
    columns = ["line_id", "source_file", "loaded_at", "customer_id", "quantity", "unit_price"]
    lines = raw.select(*columns).groupBy(*columns).agg(F.count(F.lit(1)).alias("copies"))
    kept = is_clean(lines)
    amount = F.when(kept, round_half_up(line_amount(F.col("quantity"), price_decimal(lines))))
    files = lines.groupBy("source_file").agg(
        F.max("loaded_at").alias("loaded_at"), F.count(F.lit(1)).alias("lines"),
        (F.sum("copies") - F.count(F.lit(1))).alias("resent_rows"), F.count_if(~kept).alias("removed_lines"),
        F.coalesce(F.sum(amount), F.lit(0)).cast("decimal(28,2)").alias("revenue"))
    # One row per file from here on.
    order = Window.orderBy("loaded_at", "source_file")
    before = order.rowsBetween(-3, -1)

    def differs(name: str):
        earlier = F.sum(name).over(before)
        return F.when(2 * F.abs(3 * F.col(name) - earlier) > earlier, F.lit(name))

    unusual = F.array_compact(F.array(*[differs(name) for name in ("lines", "removed_lines", "revenue")]))
    return files.withColumn("unusual", F.when(F.count(F.lit(1)).over(before) == 3, unusual)
                            .otherwise(F.array().cast("array<string>")))
