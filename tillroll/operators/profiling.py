"""Profiles of the raw invoice lines, every delivered row included.

Each statistic set is one aggregate over the scan; exact percentiles use the
distributed cumulative-count method of ``tillroll.functions.quantiles``.
"""

from __future__ import annotations

import math
from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType, FloatType

from tillroll.functions.money import line_amount, price_decimal
from tillroll.functions.quantiles import exact_percentiles, grouped_percentiles
from tillroll.operators.cleaning import distinct_lines, is_clean

NUMERIC_COLUMNS = ["quantity", "unit_price", "customer_id"]
QUARTILES = [0.25, 0.5, 0.75]


def _present(df: DataFrame, name: str):
    """Not null, and not NaN for floating-point columns: NaN counts as missing."""
    c = F.col(name)
    if isinstance(df.schema[name].dataType, (DoubleType, FloatType)):
        return c.isNotNull() & ~F.isnan(c)
    return c.isNotNull()


def profile_shape(raw: DataFrame) -> DataFrame:
    """Row count, column count and column names in table order."""
    return raw.agg(F.count(F.lit(1)).alias("row_count")).select(
        "row_count", F.lit(len(raw.columns)).cast("int").alias("column_count"),
        F.array(*[F.lit(c) for c in raw.columns]).alias("column_names"))


def profile_nulls(raw: DataFrame) -> DataFrame:
    """Missing values per column (NaN counts as missing), one scan."""
    counts = raw.agg(*[F.count_if(~_present(raw, c)).alias(c) for c in raw.columns])
    stacked = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(i + 1).alias("position"), F.col(c).alias("missing"))
        for i, c in enumerate(raw.columns)]))
    return counts.select(stacked.alias("s")).select("s.column_name", "s.position", "s.missing")


def profile_numeric(raw: DataFrame, columns=NUMERIC_COLUMNS) -> DataFrame:
    """count, mean, sample deviation, min, interpolated quartiles and max per numeric column."""
    spark = raw.sparkSession
    aggs = []
    for c in columns:
        v = F.when(_present(raw, c), F.col(c).cast("double"))
        aggs += [F.count(v).alias(f"{c}__count"), F.avg(v).alias(f"{c}__mean"),
                 F.stddev_samp(v).alias(f"{c}__stddev"), F.min(v).alias(f"{c}__min"),
                 F.max(v).alias(f"{c}__max")]
    stats = raw.agg(*aggs).first()
    stacked = raw.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"),
                 F.when(_present(raw, c), F.col(c).cast("double")).alias("v")) for c in columns])).alias("s"))
    quartiles = grouped_percentiles(stacked.select("s.column_name", "s.v"), "column_name", "v", QUARTILES)
    rows = []
    for c in columns:
        q = quartiles.get(c, [None, None, None])
        rows.append((c, stats[f"{c}__count"], stats[f"{c}__mean"], stats[f"{c}__stddev"],
                     stats[f"{c}__min"], q[0], q[1], q[2], stats[f"{c}__max"]))
    schema = ("column_name string, count bigint, mean double, stddev double, min double, "
              "p25 double, p50 double, p75 double, max double")
    return spark.createDataFrame(rows, schema)


def profile_timestamps(raw: DataFrame, column: str = "invoice_datetime") -> DataFrame:
    """count, mean, min, quartiles and max of a TIMESTAMP_NTZ column.

    Mean and percentiles are taken on epoch microseconds and truncated to whole
    seconds; min and max are exact.
    """
    spark = raw.sparkSession
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    micros = F.timestamp_diff("MICROSECOND", epoch, F.col(column))
    # Summed as exact decimals: a double sum of epoch microseconds drifts by seconds.
    stats = raw.agg(F.count(column).alias("count"),
                    F.avg(micros.cast("decimal(38,0)")).alias("mean"),
                    F.min(column).alias("min"), F.max(column).alias("max")).first()
    q = exact_percentiles(raw.select(micros.alias("v")), "v", QUARTILES)

    def seconds(x):
        return None if x is None else math.floor(Decimal(x) / 1_000_000)

    row = (column, stats["count"], seconds(stats["mean"]), stats["min"],
           seconds(q[0]), seconds(q[1]), seconds(q[2]), stats["max"])
    base = spark.createDataFrame(
        [row], "column_name string, count bigint, mean_s bigint, min timestamp_ntz, "
               "p25_s bigint, p50_s bigint, p75_s bigint, max timestamp_ntz")

    def ts(name):
        return F.timestamp_add("SECOND", F.col(name), epoch)

    return base.select("column_name", "count", ts("mean_s").alias("mean"), "min",
                       ts("p25_s").alias("p25"), ts("p50_s").alias("p50"), ts("p75_s").alias("p75"), "max")


def profile_anomalies(raw: DataFrame) -> DataFrame:
    """Independent counts of returns, zero prices and missing customers."""
    return raw.agg(F.count_if(F.col("quantity") < 0).alias("returns"),
                   F.count_if(F.col("unit_price") == 0).alias("zero_price"),
                   F.count_if(F.col("customer_id").isNull()).alias("missing_customer"))


def preview_head(raw: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` lines in file order (smallest line_id); a re-sent line once.

    The ``n`` smallest ids are found first; only their rows are read in full.
    """
    ids = raw.select("line_id").distinct().orderBy("line_id").limit(n)
    return distinct_lines(raw.join(F.broadcast(ids), "line_id", "left_semi")).orderBy("line_id")


def cleaning_summary(raw: DataFrame) -> DataFrame:
    """Rows delivered, cleaned lines, and their exact revenue, unrounded.

    One job: a per-line aggregate (copies, and the amount when the line is
    clean) followed by a global sum, with only line_id and the amount shuffled.
    """
    clean = is_clean(raw)
    amount = line_amount(F.col("quantity"), price_decimal(raw))
    per_line = raw.groupBy("line_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.max(clean.cast("int")).alias("kept"),
        F.max(F.when(clean, amount)).alias("amount"))
    return per_line.agg(F.sum("copies").cast("long").alias("rows_before"),
                        F.coalesce(F.sum("kept"), F.lit(0)).cast("long").alias("rows_after"),
                        F.sum("amount").cast(DecimalType(38, 4)).alias("revenue"))


def _stack(df: DataFrame, section: str, item, metrics: list[str]) -> DataFrame:
    """Long form (section, item, metric, value) of the given metric columns."""
    pairs = F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("string").alias("value")) for m in metrics]))
    return df.select(F.lit(section).alias("section"), item.cast("string").alias("item"),
                     pairs.alias("x")).select("section", "item", "x.metric", "x.value")


def profile_raw_lines(raw: DataFrame) -> DataFrame:
    """The whole raw-line profile as one long report: (section, item, metric, value).

    Sections: shape, preview (the first five lines as JSON), missing values,
    numeric statistics, invoice-time statistics and anomaly counts.
    """
    shape = profile_shape(raw).withColumn("column_names", F.concat_ws(",", "column_names"))
    head = preview_head(raw).select(
        "line_id", F.to_json(F.struct(*[F.col(c) for c in raw.columns])).alias("row"))
    parts = [
        _stack(shape, "shape", F.lit("invoice_lines"), ["row_count", "column_count", "column_names"]),
        _stack(head, "preview", F.col("line_id"), ["row"]),
        _stack(profile_nulls(raw), "missing", F.col("column_name"), ["missing"]),
        _stack(profile_numeric(raw), "numeric", F.col("column_name"),
               ["count", "mean", "stddev", "min", "p25", "p50", "p75", "max"]),
        _stack(profile_timestamps(raw), "timestamps", F.col("column_name"),
               ["count", "mean", "min", "p25", "p50", "p75", "max"]),
        _stack(profile_anomalies(raw), "anomalies", F.lit("invoice_lines"),
               ["returns", "zero_price", "missing_customer"]),
    ]
    return reduce(DataFrame.unionByName, parts)
