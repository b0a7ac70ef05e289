"""Exact, distributed percentiles with linear interpolation.

Percentile p of n ascending values is the value at position (n-1)·p,
interpolated between its two neighbours. Spark's exact ``percentile`` merges
a value-count map in a single task, which does not hold for a column with
billions of distinct values. Here values are counted per distinct value
(partial aggregation absorbs skew), cumulative counts are computed per value
range, and only the few values at the wanted positions reach the driver.
Several columns are handled in one pass by stacking them as (group, value).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.ids import running_totals
from tillroll.functions.joins import materialize


def _positions(n: int, probs: Sequence[float]) -> list[int]:
    return sorted({int(math.floor((n - 1) * p)) for p in probs}
                  | {int(math.ceil((n - 1) * p)) for p in probs})


def grouped_percentiles(df: DataFrame, group: str, value: str,
                        probs: Sequence[float]) -> dict[object, list[float | None]]:
    """Interpolated percentiles of non-null ``value`` for each ``group``."""
    spark = df.sparkSession
    freq = materialize(df.where(F.col(value).isNotNull())
                       .groupBy(F.col(group).alias("_g"), F.col(value).alias("_v"))
                       .agg(F.count(F.lit(1)).alias("_c")))
    sizes = {r["_g"]: r["_n"] for r in freq.groupBy("_g").agg(F.sum("_c").alias("_n")).collect()}
    wanted = [(g, pos) for g, n in sizes.items() for pos in _positions(n, probs)]
    out: dict[object, list[float | None]] = {g: [None for _ in probs] for g in sizes}
    if not wanted:
        return out
    targets = spark.createDataFrame(wanted, f"_g {freq.schema['_g'].dataType.simpleString()}, _pos long")
    cumulative = running_totals(freq, "_v", "_c", "_end", within=["_g"])
    hits = (cumulative.join(F.broadcast(targets), "_g")
            .where((F.col("_end") - F.col("_c") <= F.col("_pos")) & (F.col("_end") > F.col("_pos")))
            .select("_g", "_pos", "_v").collect())
    at = {(r["_g"], r["_pos"]): float(r["_v"]) for r in hits}
    for g, n in sizes.items():
        values = []
        for p in probs:
            exact = (n - 1) * p
            lo, hi = int(math.floor(exact)), int(math.ceil(exact))
            values.append(at[(g, lo)] + (exact - lo) * (at[(g, hi)] - at[(g, lo)]))
        out[g] = values
    return out


def exact_percentiles(df: DataFrame, value: str, probs: Sequence[float]) -> list[float | None]:
    """Interpolated percentiles of the non-null numeric column ``value``."""
    result = grouped_percentiles(df.withColumn("_one", F.lit(1)), "_one", value, probs)
    return result.get(1, [None for _ in probs])
