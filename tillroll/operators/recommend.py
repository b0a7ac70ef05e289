"""Products to recommend to each customer, learned from what all customers bought.

A matrix factorisation (alternating least squares over bought or not) places customers and products
in a common space, in which a customer's score for a product is a product of two short vectors.
Customers are scored in groups by the number of products they know, so that each gets as many
candidates as it needs to fill its list, and no more: a wholesaler who bought most of the catalogue
still gets a full list, while everybody else stays cheap.

Stock codes are compared in upper case without outer spaces; codes that don't start with five digits
(postage, fees, vouchers) are no products. Customers who never bought a product get the best sellers.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.ids import key_ids
from tillroll.functions.joins import materialize
from tillroll.operators.cleaning import is_clean

GROWTH = 4  # candidates per customer grow by this factor from group to group


def recommend_products(raw: DataFrame, cutoff: dt.datetime, length: int = 10, rank: int = 4, rounds: int = 8,
                       regularisation: float = 0.1, confidence: float = 1.0) -> DataFrame:
    """(customer_id, rank, stock_code, score): the ``length`` best products a customer hasn't bought yet.

    Only lines dated before ``cutoff`` count. Lists are shorter only where products run out.
    ``rank``, ``rounds``, ``regularisation`` and ``confidence`` are those of the factorisation.
    """
    code = F.upper(F.trim("stock_code"))
    lines = raw.where(is_clean(raw) & (F.col("invoice_datetime") < F.lit(cutoff.isoformat(" ")).cast("timestamp_ntz")))
    pairs = materialize(lines.select("customer_id", F.when(code.rlike("^[0-9]{5}"), code).alias("stock_code")).distinct())
    products = key_ids(pairs.where("stock_code is not null").groupBy("stock_code").agg(F.count("*").alias("buyers")),
                       ["stock_code"], "item", start=0)
    customers = key_ids(pairs.groupBy("customer_id").agg(F.count("stock_code").alias("known")), ["customer_id"], "user", start=0)
    catalogue = products.count()
    most = customers.agg(F.max("known")).first()[0]
    best = products.orderBy(F.desc("buyers"), "item").limit(length).select(
        "item", F.col("buyers").cast("double").alias("score"))
    new = customers.where("known = 0").select("user").join(F.broadcast(best))
    if not most:
        return _lists(new, customers, products, length)

    bought = materialize(pairs.join(products, "stock_code").join(customers, "customer_id").select(
        F.col("user").cast("int"), F.col("item").cast("int"), F.lit(1.0).alias("bought")))
    model = ALS(rank=rank, maxIter=rounds, regParam=regularisation, alpha=confidence, implicitPrefs=True, seed=1,
                userCol="user", itemCol="item", ratingCol="bought").fit(bought)
    groups, low, size = [], 0, GROWTH * length
    while low < most:
        group = customers.where(F.col("known").between(low + 1, size - length)).select(F.col("user").cast("int"))
        groups.append(model.recommendForUserSubset(group, min(size, catalogue)))
        low, size = size - length, size * GROWTH
    scored = reduce(DataFrame.unionAll, groups).select("user", F.inline("recommendations")).select(
        "user", "item", F.col("rating").cast("double").alias("score"))
    return _lists(scored.join(bought, ["user", "item"], "left_anti").unionByName(new), customers, products, length)


def _lists(scored: DataFrame, customers: DataFrame, products: DataFrame, length: int) -> DataFrame:
    place = F.row_number().over(Window.partitionBy("user").orderBy(F.desc("score"), "item"))
    return (scored.withColumn("rank", place).where(F.col("rank") <= length)
            .join(customers, "user").join(products, "item").select("customer_id", "rank", "stock_code", "score"))
