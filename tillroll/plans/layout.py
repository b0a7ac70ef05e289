"""Fact table layout for date-bounded reads.

The fact is written partitioned by invoice year-month, so a filter on
``year_month`` prunes whole folders. Rows are range-partitioned on
(year_month, date_id, customer_id, order_line_id) first: a busy month, or
the busiest customer's day, is split across many tasks instead of landing in
one, and each file is sorted so that Parquet min/max statistics skip row
groups on date and customer. Bloom filters on
customer and product ids let point lookups skip row groups too.

For lookups of single dates, customers, products and invoices there is a second
layout. It orders rows along a Z-curve through equally filled ranges of all four
columns, so that each file spans only a few ranges of each, and lists the least
and greatest values of every file. A lookup opens only files that can hold its value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from tillroll.functions.dates import year_month
from tillroll.schemas import FACT_ORDERS

LAYOUT_ORDER = ["year_month", "date_id", "customer_id"]
# The fact id breaks ties, so one customer's busy day can still span several tasks.
RANGE_KEYS = LAYOUT_ORDER + ["order_line_id"]
LOOKUPS = ["date_id", "customer_id", "product_id", "invoice_no"]
# Each lookup column is cut into 2 ** RANGE_BITS ranges.
RANGE_BITS = 4


def write_fact_layout(fact: DataFrame, path: str, partitions: int | None = None,
                      max_records_per_file: int = 5_000_000) -> DataFrame:
    """Write ``fact`` below ``path`` partitioned by year_month; return it read back."""
    spark = fact.sparkSession
    if partitions is None:
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    laid = (fact.withColumn("year_month", year_month(F.col("invoice_datetime")))
            .repartitionByRange(partitions, *RANGE_KEYS)
            .sortWithinPartitions(*LAYOUT_ORDER))
    (laid.write.mode("overwrite")
     .option("maxRecordsPerFile", max_records_per_file)
     .option("parquet.bloom.filter.enabled#customer_id", "true")
     .option("parquet.bloom.filter.enabled#product_id", "true")
     .partitionBy("year_month")
     .parquet(path))
    return spark.read.parquet(path)


def partition_counts(laid_out: DataFrame) -> DataFrame:
    """Rows per year_month partition of a laid-out fact."""
    return laid_out.groupBy("year_month").agg(F.count(F.lit(1)).alias("rows"))


def read_months(spark: SparkSession, path: str, first: str, last: str) -> DataFrame:
    """The rows of a fact laid out by month from month ``first`` to ``last`` (YYYY-MM), both included.

    Only the folders of these months are read. Rows without an invoice time belong to no month.
    """
    schema = StructType([*FACT_ORDERS.fields, StructField("year_month", IntegerType())])
    months = [int(m.replace("-", "")) for m in (first, last)]
    return (spark.read.schema(schema).parquet(path).where(F.col("year_month").between(*months))
            .select(*FACT_ORDERS.names))


def _number(fact: DataFrame, column: str) -> Column:
    """A number that orders like ``column``; texts go by their first seven bytes."""
    if fact.schema[column].dataType.typeName() != "string":
        return F.col(column).cast("double")
    return F.conv(F.rpad(F.substring(F.hex(column), 1, 14), 14, "0"), 16, 10).cast("double")


def with_z_value(fact: DataFrame, columns: list[str]) -> DataFrame:
    """``fact`` with ``_z``, each row's place on a Z-curve through equally filled ranges of ``columns``."""
    numbers = [f"_{c}" for c in columns]
    # A step of its own, so that a number compared with many bounds is computed once.
    numbered = fact.select("*", *[_number(fact, c).alias(n) for c, n in zip(columns, numbers)])
    shares = [i / 2 ** RANGE_BITS for i in range(1, 2 ** RANGE_BITS)]
    bounds = numbered.approxQuantile(numbers, shares, 1 / 2 ** (RANGE_BITS + 2))
    z = F.lit(0)
    for place, (number, starts) in enumerate(zip(numbers, bounds)):
        def spread(i: int) -> int:
            return sum((i >> bit & 1) << (bit * len(columns) + place) for bit in range(RANGE_BITS))
        part = F.when(F.col(number).isNull(), spread(0))
        for i, start in enumerate(starts):
            part = part.when(F.col(number) < start, spread(i))
        z += part.otherwise(spread(len(starts)))
    return numbered.withColumn("_z", z).drop(*numbers)


def write_for_lookups(fact: DataFrame, path: str, files: int | None = None) -> DataFrame:
    """Write ``fact`` below ``path`` in about ``files`` files for ``lookup``; return it read back.

    The fact's id breaks ties, so a frequent value can span several files.
    """
    spark = fact.sparkSession
    files = files or int(spark.conf.get("spark.sql.shuffle.partitions"))
    laid = (with_z_value(fact.select(*FACT_ORDERS.names), LOOKUPS)
            .repartitionByRange(files, "_z", "order_line_id").sortWithinPartitions("_z").drop("_z"))
    writer = laid.write.mode("overwrite")
    for column in LOOKUPS:
        writer = writer.option(f"parquet.bloom.filter.enabled#{column}", "true")
    writer.parquet(f"{path}/rows")
    written = spark.read.schema(FACT_ORDERS).parquet(f"{path}/rows")
    ends = [end(c).alias(f"{name}_{c}") for c in LOOKUPS for name, end in (("least", F.min), ("most", F.max))]
    (written.groupBy(F.col("_metadata.file_name").alias("file")).agg(*ends)
     .write.mode("overwrite").parquet(f"{path}/files"))
    return written


def lookup_files(spark: SparkSession, path: str, column: str, value) -> list[str]:
    """The files written by ``write_for_lookups`` that can hold ``value`` in ``column``."""
    held = F.lit(value).between(F.col(f"least_{column}"), F.col(f"most_{column}"))
    return [f"{path}/rows/{r.file}" for r in spark.read.parquet(f"{path}/files").where(held).select("file").collect()]


def lookup(spark: SparkSession, path: str, column: str, value) -> DataFrame:
    """The fact rows that hold exactly ``value`` in one of the ``LOOKUPS``; none for null."""
    files = lookup_files(spark, path, column, value)
    if not files:
        return spark.createDataFrame([], FACT_ORDERS)
    return spark.read.schema(FACT_ORDERS).parquet(*files).where(F.col(column) == value)
