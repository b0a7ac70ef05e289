"""Warehouse integrity checks, returned as violation rows instead of enforced on insert.

Parquet tables carry no primary, unique or foreign keys, so each constraint
of the warehouse is a query that lists what breaks it. An empty result means
the tables may be written.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.joins import materialize
from tillroll.operators.cleaning import distinct_lines, is_clean
from tillroll.schemas import INT32_COLUMNS, LENGTH_LIMITS, PRIMARY_KEYS, REQUIRED_COLUMNS

INT32_MIN, INT32_MAX = -(2 ** 31), 2 ** 31 - 1
# The first amount that DECIMAL(18,2) cannot hold.
MONEY_LIMIT = 10 ** 16

# Fact key columns and the dimension (and its key column) they must exist in.
FOREIGN_KEYS = [
    ("date_id", "dim_date", "date_id"),
    ("customer_id", "dim_customer", "customer_id"),
    ("product_id", "dim_product", "product_id"),
    ("country_id", "dim_country", "country_id"),
]


def _union(frames: list[DataFrame], empty: DataFrame) -> DataFrame:
    return reduce(DataFrame.unionByName, frames, empty)


def check_primary_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Key values that are null or occur more than once, per table."""
    spark = next(iter(tables.values())).sparkSession
    frames = []
    for table, key in PRIMARY_KEYS.items():
        counted = (tables[table].groupBy(F.col(key).alias("_k")).agg(F.count(F.lit(1)).alias("occurrences"))
                   .where(F.col("_k").isNull() | (F.col("occurrences") > 1)))
        frames.append(counted.select(F.lit(table).alias("table_name"),
                                     F.col("_k").cast("string").alias("key_value"), "occurrences"))
    empty = spark.createDataFrame([], "table_name string, key_value string, occurrences bigint")
    return _union(frames, empty)


def check_unique(tables: dict[str, DataFrame]) -> DataFrame:
    """Country names that occur in more than one country row."""
    return (tables["dim_country"].groupBy("country_name").agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1))


def check_not_null(tables: dict[str, DataFrame]) -> DataFrame:
    """Required columns holding nulls, with the null count; one scan per table."""
    spark = next(iter(tables.values())).sparkSession
    frames = []
    for table, columns in REQUIRED_COLUMNS.items():
        counts = tables[table].agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
        stacked = counts.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).alias("nulls")) for c in columns])).alias("s"))
        frames.append(stacked.select(F.lit(table).alias("table_name"), "s.column_name", "s.nulls")
                      .where(F.col("nulls") > 0))
    empty = spark.createDataFrame([], "table_name string, column_name string, nulls bigint")
    return _union(frames, empty)


def check_foreign_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Non-null fact keys missing from their dimension, with the fact rows holding each.

    All key columns are counted in one scan; the join then sees one row per key, not per line.
    """
    pair = lambda name, key: F.struct(F.lit(name).alias("column_name"), F.col(key).cast("long").alias("key_value"))
    held = (tables["fact_orders"].select(F.explode(F.array(*[pair(c, c) for c, _, _ in FOREIGN_KEYS])).alias("k"))
            .where("k.key_value is not null").groupBy("k.column_name", "k.key_value").agg(F.count(F.lit(1)).alias("rows")))
    known = reduce(DataFrame.union, [tables[dim].select(pair(c, key).alias("k")).select("k.*") for c, dim, key in FOREIGN_KEYS])
    return held.join(known, ["column_name", "key_value"], "left_anti")


def check_type_bounds(tables: dict[str, DataFrame]) -> DataFrame:
    """Values longer than their declared length or outside a 32-bit integer; one scan per table."""
    bad: dict[str, list] = {}
    for table, column, limit in LENGTH_LIMITS:
        bad.setdefault(table, []).append((column, F.char_length(column) > limit))
    for table, column in INT32_COLUMNS:
        bad.setdefault(table, []).append((column, ~F.col(column).between(INT32_MIN, INT32_MAX)))
    found = []
    for table, tests in bad.items():
        values = F.array(*[F.when(test, F.struct(F.lit(column).alias("column_name"), F.col(column).cast("string").alias("value")))
                           for column, test in tests])
        found.append(tables[table].where(reduce(Column.__or__, [test for _, test in tests]))
                     .select(F.lit(table).alias("table_name"), F.explode(F.array_compact(values)).alias("v"))
                     .groupBy("table_name", "v.column_name", "v.value").agg(F.count(F.lit(1)).alias("rows")))
    return reduce(DataFrame.union, found)


def check_money_range(raw: DataFrame) -> DataFrame:
    """Prices, amounts and revenue totals of cleaned lines that DECIMAL(18,2) cannot hold.

    Works on the raw doubles, infinite prices included, so it can run before anything is cast.
    Amounts never count for more than the limit, which they exceed already; so no sum overflows.
    """
    lines = distinct_lines(raw.where(is_clean(raw)), ["line_id", "customer_id", "country", "quantity", "unit_price"])
    limit = F.lit(MONEY_LIMIT).cast("decimal(22,4)")
    price = F.when(F.col("unit_price") >= MONEY_LIMIT, limit).otherwise(F.col("unit_price").try_cast("decimal(22,4)"))
    amount = F.least((F.col("quantity").cast("decimal(10,0)") * price).cast("decimal(33,4)"), limit)
    lines = materialize(lines.select("line_id", "customer_id", "country", price.alias("price"),
                                     amount.cast("decimal(22,4)").alias("amount")))

    def found(table: str, column: str, key: str, values: DataFrame, value: str) -> DataFrame:
        return values.where(F.round(value, 2) >= MONEY_LIMIT).select(
            F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), F.col(key).cast("string").alias("key_value"))

    totals = {c: lines.where(F.col(c).isNotNull()).groupBy(c).agg(F.sum("amount").alias("amount"))
              for c in ("customer_id", "country")}
    return reduce(DataFrame.union, [
        found("fact_orders", "unit_price", "line_id", lines, "price"),
        found("fact_orders", "total_amount", "line_id", lines, "amount"),
        found("dim_customer", "total_revenue", "customer_id", totals["customer_id"], "amount"),
        found("dim_country", "total_revenue", "country", totals["country"], "amount")])


def data_quality_report(tables: dict[str, DataFrame]) -> DataFrame:
    """All integrity checks as (check, table_name, column_name, detail, violations)."""
    pk = check_primary_keys(tables).select(
        F.lit("primary_key").alias("check"), "table_name",
        F.col("table_name").alias("_t"), F.col("key_value").alias("detail"),
        F.col("occurrences").alias("violations"))
    pk = pk.withColumn("column_name", F.element_at(
        F.create_map(*[x for t, k in PRIMARY_KEYS.items() for x in (F.lit(t), F.lit(k))]),
        F.col("_t"))).drop("_t")
    uq = check_unique(tables).select(
        F.lit("unique").alias("check"), F.lit("dim_country").alias("table_name"),
        F.lit("country_name").alias("column_name"), F.col("country_name").alias("detail"),
        F.col("occurrences").alias("violations"))
    nn = check_not_null(tables).select(
        F.lit("not_null").alias("check"), "table_name", "column_name",
        F.lit(None).cast("string").alias("detail"), F.col("nulls").alias("violations"))
    fk = check_foreign_keys(tables).select(
        F.lit("foreign_key").alias("check"), F.lit("fact_orders").alias("table_name"), "column_name",
        F.col("key_value").cast("string").alias("detail"), F.col("rows").alias("violations"))
    tb = check_type_bounds(tables).select(
        F.lit("type_bound").alias("check"), "table_name", "column_name",
        F.col("value").alias("detail"), F.col("rows").alias("violations"))
    cols = ["check", "table_name", "column_name", "detail", "violations"]
    return reduce(DataFrame.unionByName, [d.select(*cols) for d in (pk, uq, nn, fk, tb)])


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count of each warehouse table."""
    frames = [df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias("table_name"), "row_count") for name, df in tables.items()]
    return reduce(DataFrame.unionByName, frames)
