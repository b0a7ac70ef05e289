"""Running headline figures over arriving files: revenue, customers, orders, basket.

The stream turns every cleaned line into three keys: the line, its customer and its invoice. The
state store lets each key through once, over all batches, so what a batch delivers is exactly what
it adds to the figures: amounts of new lines, new customers and new orders. Those sums are one row
per batch, overwritten if the batch is replayed, so a restart never counts twice and no batch reads
earlier lines or keys again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.money import line_amount, price_decimal, ratio_half_up, to_money
from tillroll.operators.cleaning import is_clean
from tillroll.streaming.sources import landed_lines, stream_session

BATCH = "revenue decimal(28,2), customers bigint, orders bigint, batch_id bigint"


def new_keys(lines: DataFrame) -> DataFrame:
    """(kind, key, amount) of every line, customer and order that the stream has not delivered before."""
    kept = lines.where(is_clean(lines))
    amount = to_money(line_amount(F.col("quantity"), price_decimal(kept)))
    none = F.lit(None).cast(amount_type := "decimal(18,2)")
    keys = [F.struct(F.lit(kind).alias("kind"), F.col(key).cast("string").alias("key"), value.cast(amount_type).alias("amount"))
            for kind, key, value in (("line", "line_id", amount), ("customer", "customer_id", none), ("order", "invoice_no", none))]
    return kept.select(F.inline(F.array(*keys))).where("key is not null").dropDuplicates(["kind", "key"])


def record_batch(keys: DataFrame, batch_id: int, root: str) -> None:
    """Write what one batch of new keys adds, then the figures so far; safe to repeat for the same id."""
    added = keys.agg(F.sum("amount").cast("decimal(28,2)").alias("revenue"), F.count_if(F.col("kind") == "customer").alias("customers"),
                     F.count_if(F.col("kind") == "order").alias("orders"))
    added.write.mode("overwrite").parquet(f"{root}/added/batch_id={batch_id}")
    kpi_figures(keys.sparkSession, root).write.mode("overwrite").parquet(f"{root}/figures")


def kpi_figures(spark: SparkSession, root: str) -> DataFrame:
    """Current figures: the sums over one row per batch."""
    total = spark.read.schema(BATCH).parquet(f"{root}/added").agg(
        F.sum("revenue").cast("decimal(28,2)").alias("revenue"), F.sum("customers").alias("customers"), F.sum("orders").alias("orders"))
    return total.withColumn("average_basket", ratio_half_up(F.col("revenue"), F.col("orders")))


def start_kpi_totals(spark: SparkSession, landing: str, root: str, checkpoint: str,
                     files_per_batch: int = 1, state_partitions: int | None = None) -> StreamingQuery:
    session = stream_session(spark, state_partitions)
    keys = new_keys(landed_lines(session, landing, files_per_batch))
    return (keys.writeStream.foreachBatch(lambda df, batch_id: record_batch(df, batch_id, root))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
