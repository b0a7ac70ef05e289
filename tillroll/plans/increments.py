"""Incremental loads: merge newly landed files into the dimensions, append them to the fact.

All are safe to re-run: a log of loaded files records what each run covered, and a run stopped
midway is repaired by simply running it again. Dimensions keep exact totals beside the rounded
ones, so increments merge without rereading earlier lines.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.functions.ids import key_ids
from tillroll.functions.joins import materialize
from tillroll.operators.cleaning import clean_transactions, is_clean
from tillroll.operators.dimensions import (country_state, customer_state, dim_from_country_state,
                                           dim_from_customer_state, dim_from_product_state, merge_customer_state,
                                           merge_numbered, product_key_map, product_state)
from tillroll.operators.facts import fact_orders
from tillroll.plans.store import Load, new_lines, next_load, published
from tillroll.plans.warehouse import KEYS, SCHEMAS, reset_warehouse, write_fact
from tillroll.schemas import EXACT, FACT_ORDERS
from tillroll.session import read_if_there
from tillroll.sources.workbooks import parse_sheet_rows, parsed_lines, quarantine

# Id, exact totals and columns of the dimensions that number their keys.
NUMBERED = {"dim_product": ("product_id", product_state, dim_from_product_state),
            "dim_country": ("country_id", country_state, dim_from_country_state)}

log = logging.getLogger(__name__)


def read_fact(spark: SparkSession, fact_path: str, log_path: str) -> DataFrame:
    """The fact rows of all finished loads; what a stopped load left behind is not read."""
    loads = spark.read.parquet(log_path).select("load").distinct()
    return spark.read.parquet(fact_path).join(loads, "load", "left_semi").drop("load")


def append_fact_increment(raw: DataFrame, fact_path: str, log_path: str,
                          countries: DataFrame, key_map: DataFrame, load: str | None = None) -> DataFrame:
    """Append cleaned lines of files not yet in the load log to the fact at ``fact_path``.

    Each load writes a folder of its own, numbered from the largest order_line_id in the log, and
    counts once the log names it. If a run stops before that, the next one loads the same lines
    under the same ids into a new folder. Copies of a line agree in every column, source file
    included, so a logged file never needs checking again. ``load`` names this run, by default at
    random. Returns the (line_id, order_line_id) pairs appended by this run.
    """
    spark = raw.sparkSession
    logged = read_if_there(spark, log_path)
    pending, start = raw, 1
    if logged is not None:
        pending = raw.join(logged.select("source_file").distinct(), "source_file", "left_anti")
        start += int(logged.agg(F.max("max_order_line_id")).first()[0] or 0)
    load = load or f"load-{uuid.uuid4().hex}"
    folder = f"{fact_path}/load={load}"
    fact_orders(clean_transactions(pending), countries, key_map, start, extra=("line_id",)).write.parquet(folder)
    written = spark.read.parquet(folder)
    top = int(written.agg(F.max("order_line_id")).first()[0] or (start - 1))
    (pending.select("source_file").distinct()
     .select("source_file", F.lit(top).cast("long").alias("max_order_line_id"), F.lit(load).alias("load"))
     .write.mode("append").parquet(log_path))
    log.info("appended fact rows %d to %d", start, top)
    return written.select("line_id", "order_line_id")


def _add_customers(old: DataFrame, more: DataFrame) -> DataFrame:
    both = merge_customer_state(old.withColumnRenamed("country_name", "first_country").select(*more.columns), more)
    return dim_from_customer_state(both, *EXACT["dim_customer"].names)


def merge_dimension(load: Load, name: str, clean: DataFrame, stamp: Column) -> None:
    """Add cleaned lines that were never loaded before to a dimension of the warehouse.

    Only parts of the table that hold one of their keys are rewritten. In them, rows without new
    lines keep all values, ``created_at`` included. Known products and countries keep their ids,
    and new ones are numbered after the largest id, in ascending order of their keys.
    """
    keys = KEYS[name]
    if name == "dim_customer":
        more, add = customer_state(clean), _add_customers
    else:
        id_col, state, derive = NUMBERED[name]
        last = load.read(name).agg(F.max(id_col)).first()[0] or 0
        more = state(clean)

        def add(old: DataFrame, more: DataFrame) -> DataFrame:
            both = merge_numbered(old.select(id_col, *more.columns), more, keys, id_col, last)
            return derive(both, *EXACT[name].names)

    more = materialize(more)

    def merged(old: DataFrame, more: DataFrame) -> DataFrame:
        touched = more.select(*keys).withColumn("touched", F.lit(True))
        before = old.select(*keys, F.col("created_at").alias("before"))
        known = add(old, more).join(touched, keys, "left").join(before, keys, "left")
        return known.withColumn("created_at", F.when(F.col("touched"), stamp).otherwise(F.col("before"))).select(*old.columns)

    load.merge(name, more, keys, merged)


def update_dimension(raw: DataFrame, root: str, name: str) -> DataFrame:
    """Merge the lines of newly landed files into one dimension below ``root``; return it as published."""
    load = next_load(raw.sparkSession, root)
    merge_dimension(load, name, clean_transactions(raw), F.current_timestamp())
    load.publish()
    return load.read(name).select(*SCHEMAS[name].names)


def append_lines(load: Load, clean: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Merge new cleaned lines into the dimensions, append them to the fact, and publish the load.

    Returns the new fact rows, with the columns of ``clean`` that ``extra`` names.
    """
    clean = materialize(clean)
    stamp = F.lit(dt.datetime.now(dt.timezone.utc)).cast("timestamp")
    for name in ("dim_product", "dim_country", "dim_customer"):
        merge_dimension(load, name, clean, stamp)
    key_map = product_key_map(load.read("dim_product"))
    fact = fact_orders(clean, load.read("dim_country"), key_map, load.last_id + 1, extra)
    write_fact(load, fact.drop(*extra).withColumn("created_at", stamp))
    load.publish()
    return fact


def load_workbooks(rows: DataFrame, root: str) -> DataFrame:
    """Take uploaded workbooks that the warehouse below ``root`` does not hold yet all the way into it.

    Rows that do not parse go to ``root``/quarantine_workbooks with their reasons, in a folder per
    load. The others are cleaned and loaded after all earlier lines, by file and row; rows that
    repeat each other all count. Returns (source_file, row_no) and the fact row of each loaded row.
    """
    spark = rows.sparkSession
    load = next_load(spark, root)
    parsed = materialize(parse_sheet_rows(new_lines(rows, load)))
    load.files = [r[0] for r in parsed.select("source_file").distinct().collect()]
    place = ["source_file", "row_no"]
    if not load.files:
        return spark.createDataFrame([], StructType([*parsed.select(*place).schema.fields, *FACT_ORDERS.fields]))
    quarantine(parsed).write.parquet(f"{root}/quarantine_workbooks/load={load.number:08d}-{load.name}")
    lines = parsed_lines(parsed)
    # A customer's first country is that of the smallest line id, so new ids follow the known ones.
    last = load.read("dim_customer").agg(F.max("first_line_id")).first()[0] or 0
    numbered = key_ids(lines.where(is_clean(lines)), place, "line_id", last + 1)
    return append_lines(load, clean_transactions(numbered, extra=place), tuple(place))


def load_warehouse_increment(raw: DataFrame, root: str) -> DataFrame:
    """Load the files in ``raw`` that the warehouse below ``root`` does not hold yet.

    The warehouse may come from a full refresh or from earlier increments. Dimensions are merged
    first and keep all their ids, so the fact rows of earlier loads stay right; then the fact rows
    are appended. Readers see all of it at once, or nothing if the load stops; it is then simply
    run again. Returns the appended fact rows.
    """
    spark = raw.sparkSession
    if published(spark, root) is None:
        reset_warehouse(spark, root)
    load = next_load(spark, root)
    pending = new_lines(raw, load)
    load.files = [r[0] for r in pending.select("source_file").distinct().collect()]
    if not load.files:
        return spark.createDataFrame([], FACT_ORDERS)
    append_lines(load, clean_transactions(pending))
    return load.read("fact_orders", [load.number]).select(*FACT_ORDERS.names)
