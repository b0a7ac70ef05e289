"""Cleaning invoice lines.

A line is identified by ``line_id``; a re-sent copy repeats every column, so
one line is one distinct row. Cleaning keeps lines with a known customer, a
positive quantity and a positive price (null and NaN prices fail), reads the
price as DECIMAL(18,4) and adds the exact amount. Duplicated scans stay and a
return does not cancel its sale.

Filters run before the de-duplication shuffle, so only surviving lines and
the columns asked for cross the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import line_amount, price_decimal, valid_positive
from tillroll.schemas import CALENDAR_END, CALENDAR_START

RAW_COLUMNS = ["line_id", "invoice_no", "stock_code", "description", "quantity",
               "invoice_datetime", "unit_price", "customer_id", "country", "source_file",
               "loaded_at"]
WORKBOOK_COLUMNS = ["line_id", "invoice_no", "stock_code", "description", "quantity",
                    "invoice_datetime", "unit_price", "customer_id", "country"]
CLEAN_COLUMNS = WORKBOOK_COLUMNS + ["total_amount"]
# Ids of re-sent lines that may be sent to every executor, about 100 MB in all; with more, all lines are compared.
MAX_BROADCAST = 4_000_000


def distinct_lines(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per line: drop re-sent copies, keeping ``columns`` (default all).

    Copies agree in every column, so a distinct over the projection is a
    distinct over ``line_id``; unlike ``dropDuplicates`` it plans as a hash
    aggregate with no per-column ``first`` buffers.
    """
    cols = list(columns) if columns is not None else df.columns
    if "line_id" not in cols:
        cols = ["line_id"] + cols
    return df.select(*cols).distinct()


def without_copies(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """``distinct_lines`` for many columns over a large table: only re-sent lines are compared.

    The ids that occur in several rows are found from ``line_id`` alone. If they are few, all other
    rows stay where they are and need no memory.
    """
    cols = list(columns) if columns is not None else df.columns
    if "line_id" not in cols:
        cols = ["line_id"] + cols
    resent = (df.where("line_id is not null").groupBy("line_id").count().where("count > 1")
              .select("line_id", F.lit(True).alias("_resent")))
    if resent.count() > MAX_BROADCAST:
        return distinct_lines(df, cols)
    marked = df.select(*cols).join(F.broadcast(resent), "line_id", "left").select(*cols, "_resent")
    several = F.col("line_id").isNull() | F.col("_resent").isNotNull()
    return marked.where(~several).drop("_resent").union(marked.where(several).drop("_resent").distinct())


def known_customer(df: DataFrame) -> Column:
    return F.col("customer_id").isNotNull()


def positive_quantity(df: DataFrame) -> Column:
    return F.col("quantity").isNotNull() & (F.col("quantity") > 0)


def positive_price(df: DataFrame) -> Column:
    return valid_positive(df, "unit_price")


def is_clean(df: DataFrame) -> Column:
    """The cleaning rule as one predicate."""
    return known_customer(df) & positive_quantity(df) & positive_price(df)


def filter_known_customer(raw: DataFrame) -> DataFrame:
    """Lines that name a customer; guest lines are dropped."""
    return without_copies(raw.where(known_customer(raw)))


def filter_positive_quantity(raw: DataFrame) -> DataFrame:
    """Lines with quantity > 0: returns, zeros and nulls are dropped."""
    return without_copies(raw.where(positive_quantity(raw)))


def filter_positive_price(raw: DataFrame) -> DataFrame:
    """Lines with a positive price: zero, negative, null and NaN are dropped."""
    return without_copies(raw.where(positive_price(raw)))


def derive_line_amount(raw: DataFrame) -> DataFrame:
    """Every line with its exact amount quantity x price; null if a factor is missing."""
    lines = distinct_lines(raw, ["line_id", "quantity", "unit_price"])
    return lines.select(
        "line_id", line_amount(F.col("quantity"), price_decimal(lines)).alias("total_amount"))


def clean_transactions(raw: DataFrame, extra: Sequence[str] = (),
                       columns: Sequence[str] | None = None) -> DataFrame:
    """Cleaned lines: the workbook columns, price as DECIMAL(18,4), exact total_amount.

    Accepts raw lines or already cleaned lines (cleaning is idempotent).
    ``columns`` narrows the workbook columns kept (line_id, quantity and
    unit_price always stay). ``extra`` keeps further raw columns, e.g. ``source_file``.
    """
    kept = raw.where(is_clean(raw))
    wanted = WORKBOOK_COLUMNS if columns is None else [
        c for c in WORKBOOK_COLUMNS if c in set(columns) | {"line_id", "quantity", "unit_price"}]
    cols = list(wanted) + [c for c in extra if c not in wanted]
    lines = without_copies(kept, cols)
    price = price_decimal(lines).alias("unit_price")
    out = [price if c == "unit_price" else F.col(c) for c in cols]
    return lines.select(*out).withColumn(
        "total_amount", line_amount(F.col("quantity"), F.col("unit_price")))


def is_cleaned(df: DataFrame) -> bool:
    """Whether ``df`` already holds cleaned lines (bronze, or ``clean_transactions`` output).

    Cleaned lines carry the exact ``total_amount`` and hold one row per line,
    so readers can skip the filter and the de-duplication shuffle.
    """
    return "total_amount" in df.columns


def clean_lines(raw: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cleaned lines restricted to ``columns``, plus ``amount`` when asked for.

    The narrow form used by reports: only the needed columns are scanned and
    shuffled. ``line_id`` is always carried for de-duplication. Given cleaned
    lines (e.g. the bronze table), it only projects: no filter, no shuffle.
    """
    want = list(columns)
    base = [c for c in want if c not in ("amount",)]
    if is_cleaned(raw):
        cols = [F.col("line_id")] + [F.col(c) for c in base if c != "line_id"]
        if "amount" in want:
            cols.append(F.col("total_amount").alias("amount"))
        return raw.select(*cols)
    need = set(base) | {"quantity", "unit_price"} if "amount" in want else set(base)
    order = [c for c in WORKBOOK_COLUMNS if c in need or c == "line_id"]
    order += [c for c in base if c not in order]
    kept = raw.where(is_clean(raw))
    lines = distinct_lines(kept, order)
    if "amount" in want:
        lines = lines.withColumn("amount", line_amount(F.col("quantity"), price_decimal(lines)))
    return lines


RULES = ["missing_customer", "bad_quantity", "bad_price", "missing_description",
         "missing_country", "missing_datetime", "outside_calendar"]


def validate_raw_lines(raw: DataFrame, start: str = CALENDAR_START,
                       end: str = CALENDAR_END) -> DataFrame:
    """Each line breaking a cleaning or loading rule, with every rule it breaks, in rule order."""
    lines = distinct_lines(raw, ["line_id", "customer_id", "quantity", "unit_price",
                                 "description", "country", "invoice_datetime"])
    day = F.to_date("invoice_datetime")
    checks = [
        F.col("customer_id").isNull(),
        ~positive_quantity(lines),
        ~positive_price(lines),
        F.col("description").isNull(),
        F.col("country").isNull(),
        F.col("invoice_datetime").isNull(),
        (day < F.lit(start).cast("date")) | (day > F.lit(end).cast("date")),
    ]
    flags = [F.when(cond, F.lit(name)) for name, cond in zip(RULES, checks)]
    return (lines.select("line_id", F.array_compact(F.array(*flags)).alias("reasons"))
            .where(F.size("reasons") > 0))
