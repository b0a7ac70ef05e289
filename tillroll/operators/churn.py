"""How likely each customer is to stop buying, learned from the customers' own past.

Time is cut into periods of the horizon's length, counted from the reference time. Each customer is
looked at as of the start of several past periods, where it is known whether they bought in the
period that followed; a logistic regression learns from these looks and is applied to the last one,
as of the reference time. Lines are first reduced to a row per customer and period, which every
look shares, so lines are shuffled once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.joins import materialize
from tillroll.operators.cleaning import is_clean

FEATURES = ["recency", "days", "tenure", "rhythm", "recent_days"]


def _looks(raw: DataFrame, at: dt.datetime, horizon: dt.timedelta, past: int) -> DataFrame:
    """A row per customer and look, ``look`` periods before ``at``, with features and the outcome."""
    span = int(horizon.total_seconds() * 1_000_000)
    since = F.timestamp_diff("MICROSECOND", F.lit(at.isoformat(" ")).cast("timestamp_ntz"), F.col("invoice_datetime"))
    lines = raw.where(is_clean(raw) & F.col("invoice_datetime").isNotNull()).select(
        "customer_id", since.alias("t"), ((since - F.pmod(since, F.lit(span))) / span).cast("long").alias("period"),
        F.to_date("invoice_datetime").alias("day")).where("period <= 0")
    periods = lines.groupBy("customer_id", "period", "day").agg(F.min("t").alias("first"), F.max("t").alias("last")).groupBy(
        "customer_id", "period").agg(F.count("*").alias("days"), F.min("first").alias("first"), F.max("last").alias("last"))
    look = F.explode(F.sequence(F.lit(0), F.lit(past))).alias("look")
    before, after = F.col("period") < -F.col("look"), F.col("period") == -F.col("look")
    return periods.select("*", look).where(before | after).groupBy("customer_id", "look").agg(
        (-F.col("look") * span - F.max(F.when(before, F.col("last")))).alias("_recency"),
        (-F.col("look") * span - F.min(F.when(before, F.col("first")))).alias("_tenure"),
        F.sum(F.when(before, F.col("days"))).alias("_days"),
        F.coalesce(F.sum(F.when(F.col("period") == -F.col("look") - 1, F.col("days"))), F.lit(0)).alias("_recent"),
        (F.count(F.when(after, 1)) == 0).alias("churned"),
    ).where("_days > 0").select("customer_id", "look", "churned", *_features(span))


def _features(span: int) -> list[Column]:
    """Logarithms, as a week more matters less after a year than after a day."""
    recency, tenure = F.col("_recency") / span, F.col("_tenure") / span
    gap = (tenure - recency + 0.5) / F.col("_days")  # usual time between two buying days
    return [F.log(recency + 0.05).alias("recency"), F.log("_days").alias("days"), F.log(tenure + 0.05).alias("tenure"),
            F.log((recency + 0.05) / gap).alias("rhythm"), F.log1p("_recent").alias("recent_days")]


def predict_customer_churn(raw: DataFrame, at: dt.datetime, horizon: dt.timedelta = dt.timedelta(days=90),
                           past: int = 4) -> DataFrame:
    """(customer_id, churn_probability, churned) for customers with a cleaned line before ``at``.

    ``churned`` tells whether they buy nothing from ``at`` until ``horizon`` later. The probability
    is learned from ``past`` earlier periods only. Where these hold no customer, or all or none of
    them stopped, there is nothing to tell customers apart by: all get the share that stopped,
    counted with one customer more on each side.
    """
    looks = materialize(_looks(raw, at, horizon, past))
    known, now = looks.where("look > 0"), looks.where("look = 0")
    seen, stopped = known.agg(F.count("*"), F.count_if("churned")).first()
    if stopped in (0, seen):
        return now.select("customer_id", F.lit((stopped + 1) / (seen + 2)).alias("churn_probability"), "churned")
    vector = VectorAssembler(inputCols=FEATURES, outputCol="features")
    model = LogisticRegression(labelCol="label", regParam=0.001).fit(
        vector.transform(known.withColumn("label", F.col("churned").cast("double"))))
    # The few weights are plain numbers in the plan, so tasks need no copy of the model and its training summary.
    score = sum((F.col(c) * float(w) for c, w in zip(FEATURES, model.coefficients)), F.lit(float(model.intercept)))
    return now.select("customer_id", (1 / (1 + F.exp(-score))).alias("churn_probability"), "churned")
