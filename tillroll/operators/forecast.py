"""Monthly revenue forecast: trend times month-of-year seasonality.

The model is fitted with Spark aggregates over the monthly revenue series:
a least-squares line over the month index (``regr_slope``/``regr_intercept``)
and, per calendar month, the mean ratio of actual revenue to that line.
Every month counts; the first and the last are scaled up by the days they
cover, where those are given. The forecast covers the ``horizon``
months after the last month with sales.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.joins import materialize


def _whole_month(first_day: dt.date | None, last_day: dt.date | None) -> Column:
    """Factor that scales a month's revenue from the days between the two dates to all its days."""
    month = F.make_date("year", "month", F.lit(1))
    end = F.last_day(month)
    start = F.greatest(month, F.lit(first_day).cast("date"))
    days = F.date_diff(F.least(end, F.lit(last_day).cast("date")), start) + 1
    return F.dayofmonth(end) / F.greatest(days, F.lit(1))


def monthly_sales_forecast(monthly: DataFrame, horizon: int = 6, first_day: dt.date | None = None,
                           last_day: dt.date | None = None) -> DataFrame:
    """Forecast revenue for the ``horizon`` months after ``monthly`` (year, month, revenue).

    ``first_day`` and ``last_day`` bound the days whose sales ``monthly`` holds.
    """
    spark = monthly.sparkSession
    full = materialize(monthly.select(
        (F.col("year") * 12 + F.col("month") - 1).alias("t"), "month",
        (F.col("revenue").cast("double") * _whole_month(first_day, last_day)).alias("revenue")))
    bounds = full.agg(F.max("t").alias("last"), F.avg("revenue").alias("mean")).first()
    if bounds["last"] is None:
        return spark.createDataFrame([], "year int, month int, forecast_revenue decimal(28,2), "
                                         "trend double, seasonal_factor double")
    fit = full.agg(F.regr_slope("revenue", "t").alias("slope"),
                   F.regr_intercept("revenue", "t").alias("intercept")).first()
    slope = fit["slope"] or 0.0
    intercept = fit["intercept"] if fit["intercept"] is not None else bounds["mean"]
    trend = F.lit(intercept) + F.lit(slope) * F.col("t")
    seasonal = (full.withColumn("ratio", F.col("revenue") / trend)
                .groupBy("month").agg(F.avg("ratio").alias("seasonal_factor")))
    ahead = spark.range(1, horizon + 1).select((F.lit(bounds["last"]) + F.col("id")).alias("t"))
    ahead = ahead.select("t", ((F.col("t") % 12) + 1).cast("int").alias("month"),
                         (F.col("t") / 12).cast("int").alias("year"))
    out = ahead.join(F.broadcast(seasonal), "month", "left").select(
        "year", "month", trend.alias("trend"),
        F.coalesce(F.col("seasonal_factor"), F.lit(1.0)).alias("seasonal_factor"))
    return out.select("year", "month",
                      F.greatest(F.col("trend") * F.col("seasonal_factor"), F.lit(0.0))
                      .cast("decimal(28,2)").alias("forecast_revenue"),
                      "trend", "seasonal_factor").orderBy("year", "month")
