"""Tables kept between steps.

Dimensions are saved once, when they are built. Joins to them need no hint: Spark knows the size of
a saved table and broadcasts a small one, and adaptive execution splits the partition of a busy key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillroll.session import run_dir


def materialize(df: DataFrame) -> DataFrame:
    """Save a table that several steps read, and read it back.

    It lies in the shared folder named by ``spark.checkpoint.dir``, so it survives the loss of an
    executor, and later steps read only the columns and rows they need.
    """
    path = run_dir(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
