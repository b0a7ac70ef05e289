"""Continuous cleaning into the bronze zone, exactly once across restarts.

The Parquet file sink records each committed batch in its metadata log and
the checkpoint records the source offsets and de-duplication state, so a
stopped job resumes from its last committed batch without losing or
repeating a line. Read the bronze folder with ``spark.read.parquet``, which
honours the sink's log.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillroll.operators.cleaning import CLEAN_COLUMNS
from tillroll.streaming.sources import landed_lines, new_clean_lines, stream_session


def start_clean_to_bronze(spark: SparkSession, landing: str, bronze: str, checkpoint: str,
                          files_per_batch: int = 1, available_now: bool = True,
                          state_partitions: int | None = None) -> StreamingQuery:
    """Start the bronze stream; with ``available_now`` it stops after the files present."""
    session = stream_session(spark, state_partitions)
    lines = new_clean_lines(landed_lines(session, landing, files_per_batch)).select(*CLEAN_COLUMNS)
    writer = (lines.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(bronze)
