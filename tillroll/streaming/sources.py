"""The stream of raw invoice lines: Parquet export files read as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.money import line_amount, price_decimal
from tillroll.operators.cleaning import WORKBOOK_COLUMNS, is_clean
from tillroll.schemas import RAW_LINES


def stream_session(spark: SparkSession, state_partitions: int | None = None) -> SparkSession:
    """The session to start a stream in.

    A stream's state is split into ``spark.sql.shuffle.partitions`` parts when
    its checkpoint is first created and keeps that split for life; adaptive
    execution does not coalesce it. Given ``state_partitions``, the stream runs
    in a sibling session (same context, its own SQL settings) with that value.
    That session keeps state on disk, as every line_id seen would fill the executors' memory. A batch
    saves only its changes to it, and counts no rows, which would cost a second lookup for every key.
    """
    if state_partitions is None:
        return spark
    sibling = spark.newSession()
    sibling.conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    sibling.conf.set("spark.sql.streaming.stateStore.providerClass",
                     "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    sibling.conf.set("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")
    sibling.conf.set("spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows", "false")
    return sibling


def landed_lines(spark: SparkSession, landing: str, files_per_batch: int = 1) -> DataFrame:
    """A stream of raw lines from Parquet files in ``landing``, oldest file first."""
    return (spark.readStream.schema(RAW_LINES)
            .option("maxFilesPerTrigger", files_per_batch)
            .parquet(landing))


def new_clean_lines(stream: DataFrame) -> DataFrame:
    """Cleaned lines of the stream, each line_id once across all batches.

    De-duplication keeps every line_id seen in the state store, so a copy
    re-sent in a later file is dropped; the state is restored from the
    checkpoint after a restart.
    """
    kept = stream.where(is_clean(stream)).select(*WORKBOOK_COLUMNS, "loaded_at")
    unique = kept.dropDuplicates(["line_id"])
    return unique.select(
        *[price_decimal(unique).alias(c) if c == "unit_price" else F.col(c) for c in WORKBOOK_COLUMNS],
        "loaded_at").withColumn("total_amount", line_amount(F.col("quantity"), F.col("unit_price")))
