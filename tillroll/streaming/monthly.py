"""Monthly revenue over arriving files, with late lines set aside.

A month closes seven days after it ends: a line loaded (UTC wall clock) on
or after the first day of the next month plus seven days is late. Late lines
are counted per month but add nothing to its revenue. Each batch writes the
complete per-month table, overwriting the previous one, so a replayed batch
after a restart writes the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.money import to_money
from tillroll.operators.audits import is_late
from tillroll.streaming.sources import landed_lines, new_clean_lines, stream_session


def monthly_state(lines: DataFrame, grace_days: int = 7) -> DataFrame:
    """Per (year, month, late): revenue and line count, over lines with an invoice time."""
    timed = lines.where(F.col("invoice_datetime").isNotNull())
    late = is_late(F.col("loaded_at"), F.col("invoice_datetime"), grace_days)
    return (timed.groupBy(F.year("invoice_datetime").cast("int").alias("year"),
                          F.month("invoice_datetime").cast("int").alias("month"),
                          late.alias("late"))
            .agg(F.sum(to_money(F.col("total_amount"))).cast("decimal(28,2)").alias("revenue"),
                 F.count(F.lit(1)).alias("lines")))


def start_monthly_revenue(spark: SparkSession, landing: str, result: str, checkpoint: str,
                          files_per_batch: int = 1, grace_days: int = 7,
                          state_partitions: int | None = None) -> StreamingQuery:
    session = stream_session(spark, state_partitions)
    state = monthly_state(new_clean_lines(landed_lines(session, landing, files_per_batch)), grace_days)

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(result)

    return (state.writeStream.outputMode("complete").foreachBatch(publish)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def closed_months(spark: SparkSession, result: str) -> DataFrame:
    """Revenue and lines per month over on-time lines."""
    return (spark.read.parquet(result).where(~F.col("late"))
            .select("year", "month", "revenue", "lines"))


def late_lines_per_month(spark: SparkSession, result: str) -> DataFrame:
    """Late lines set aside, per invoice month."""
    return (spark.read.parquet(result).where(F.col("late"))
            .select("year", "month", F.col("lines").alias("late_lines")))
