"""Calendar functions: date keys, parts, English names and the weekday convention.

The warehouse numbers weekdays Monday = 0 to Sunday = 6 and spells month and
day names in full. Spark's ``dayofweek`` starts at Sunday = 1 and its
``monthname``/``dayname`` abbreviate, so these wrap ``weekday`` and
``date_format`` instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_key(ts: Column) -> Column:
    """Integer key YYYYMMDD of a date or timestamp; null stays null."""
    d = F.to_date(ts)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def year_month(ts: Column) -> Column:
    """Integer YYYYMM of a date or timestamp."""
    return (F.year(ts) * 100 + F.month(ts)).cast("int")


def day_of_week(d: Column) -> Column:
    """Monday = 0 ... Sunday = 6."""
    return F.weekday(d).cast("int")


def month_name(d: Column) -> Column:
    """Full English month name, e.g. December."""
    return F.date_format(d, "MMMM")


def day_name(d: Column) -> Column:
    """Full English day name, e.g. Saturday."""
    return F.date_format(d, "EEEE")


def is_weekend(d: Column) -> Column:
    return F.weekday(d).isin(5, 6)


def utc_wall_clock(ts: Column) -> Column:
    """A TIMESTAMP (an instant) as the TIMESTAMP_NTZ wall-clock time in UTC.

    Independent of the session time zone: it counts microseconds from the epoch.
    """
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts),
                          F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def month_close(ts: Column, grace_days: int = 7) -> Column:
    """The first day of the month after ``ts``'s month, plus ``grace_days``, as TIMESTAMP_NTZ."""
    first_next = F.add_months(F.trunc(F.to_date(ts), "MM"), 1)
    return F.date_add(first_next, grace_days).cast("timestamp_ntz")


def calendar(spark, start: str, end: str):
    """One row per day from ``start`` to ``end``, both included: the date dimension.

    Built from a sequence, independent of the sales, so that days without sales
    have rows too.
    """
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"))).alias("full_date"))
    d = F.col("full_date")
    return days.select(
        date_key(d).alias("date_id"), d,
        F.year(d).cast("int").alias("year"), F.quarter(d).cast("int").alias("quarter"),
        F.month(d).cast("int").alias("month"), month_name(d).alias("month_name"),
        F.dayofmonth(d).cast("int").alias("day"), day_of_week(d).alias("day_of_week"),
        day_name(d).alias("day_name"), is_weekend(d).alias("is_weekend"))
