"""The star schema: build, check, and write only when every check passes."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampType

from tillroll.functions.joins import materialize
from tillroll.operators.checks import data_quality_report
from tillroll.operators.dimensions import (dim_country, dim_customer, dim_date, dim_product,
                                           product_key_map)
from tillroll.operators.facts import fact_orders
from tillroll.plans.layout import write_fact_layout
from tillroll.plans.store import Load, next_load, published
from tillroll.schemas import (CALENDAR_END, CALENDAR_START, DIM_COUNTRY, DIM_CUSTOMER, DIM_DATE,
                              DIM_PRODUCT, EXACT, FACT_ORDERS)

log = logging.getLogger(__name__)

DIMENSIONS = ["dim_country", "dim_customer", "dim_product", "dim_date"]
TABLES = DIMENSIONS + ["fact_orders"]
SCHEMAS = {"dim_country": DIM_COUNTRY, "dim_customer": DIM_CUSTOMER, "dim_product": DIM_PRODUCT,
           "dim_date": DIM_DATE, "fact_orders": FACT_ORDERS}
# What identifies a row of a dimension across loads.
KEYS = {"dim_country": ["country_name"], "dim_customer": ["customer_id"],
        "dim_product": ["stock_code", "description"], "dim_date": ["date_id"]}


def reset_warehouse(spark: SparkSession, root: str) -> None:
    """Replace the five tables below ``root`` with empty ones of the declared schemas.

    Each table also carries ``created_at``. After a reset every reader sees the
    full schema with no rows.
    """
    load = next_load(spark, root, fresh=True)
    for name, schema in SCHEMAS.items():
        stored = StructType([*schema.fields, *EXACT.get(name, StructType()).fields, StructField("created_at", TimestampType())])
        load.parts[name], load.schemas[name] = {}, stored.json()
    load.publish()


def reset_report(spark: SparkSession, root: str) -> DataFrame:
    """Reset the warehouse below ``root``: each table's rows before and after, and its declared columns."""
    def rows(name: str) -> int:
        return read_warehouse(spark, root)[name].count() if published(spark, root) else 0

    before = {name: rows(name) for name in TABLES}
    reset_warehouse(spark, root)
    tables = read_warehouse(spark, root)
    made = [(name, before[name], tables[name].count(), [f"{c} {kind.upper()}" for c, kind in tables[name].dtypes])
            for name in TABLES]
    return spark.createDataFrame(made, "table_name string, rows_before long, rows_after long, declared_columns array<string>")


def build_warehouse(clean: DataFrame, start: str = CALENDAR_START,
                    end: str = CALENDAR_END, extra=()) -> dict[str, DataFrame]:
    """The four dimensions and the fact from cleaned lines; ``extra`` names further fact columns.

    All are saved here, once; reading the fact only adds ids to its saved rows.
    """
    spark = clean.sparkSession
    countries = dim_country(clean, *EXACT["dim_country"].names)
    products = dim_product(clean, *EXACT["dim_product"].names)
    return {
        "dim_country": countries,
        "dim_customer": materialize(dim_customer(clean, *EXACT["dim_customer"].names)),
        "dim_product": products,
        "dim_date": dim_date(spark, start, end),
        "fact_orders": fact_orders(clean, countries, product_key_map(products), extra=extra),
    }


def write_fact(load: Load, fact: DataFrame) -> None:
    """Add ``fact`` to the load's fact table, laid out by month."""
    folder = load.folder("fact_orders")
    written = write_fact_layout(fact, folder).select(*fact.columns)
    load.parts["fact_orders"] = {**load.parts.get("fact_orders", {}), load.number: folder}
    load.schemas["fact_orders"] = fact.schema.json()
    load.last_id = written.agg(F.max("order_line_id")).first()[0] or load.last_id


def write_warehouse(tables: dict[str, DataFrame], root: str, load_ts: dt.datetime | None = None,
                    files: DataFrame | None = None) -> dict[str, int]:
    """Replace the five tables below ``root``, dimensions first, with one created_at for all.

    Readers see the old tables until all new ones are written. ``files`` lists the ``source_file``
    names that the tables cover, so that later increments leave them out.
    """
    spark = tables["fact_orders"].sparkSession
    stamp = F.lit(load_ts or dt.datetime.now(dt.timezone.utc)).cast("timestamp")
    load = next_load(spark, root, fresh=True)
    for name in DIMENSIONS:
        load.replace(name, tables[name].withColumn("created_at", stamp), KEYS[name])
    write_fact(load, tables["fact_orders"].withColumn("created_at", stamp))
    load.files = [r.source_file for r in files.select("source_file").distinct().collect()] if files is not None else []
    load.publish()
    counts = {name: load.read(name).count() for name in TABLES}
    log.info("warehouse rows written: %s", counts)
    return counts


def full_refresh(clean: DataFrame, root: str, load_ts: dt.datetime | None = None,
                 start: str = CALENDAR_START, end: str = CALENDAR_END,
                 files: DataFrame | None = None) -> tuple[DataFrame, dict]:
    """Build the tables, run every check, and write only when the report is empty.

    Returns the check report and the written row counts (empty when nothing
    was written).
    """
    tables = build_warehouse(clean, start, end)
    report = materialize(data_quality_report(tables))
    if report.limit(1).count() > 0:
        log.warning("warehouse left unchanged: %d check violations", report.count())
        return report, {}
    return report, write_warehouse(tables, root, load_ts, files)


def read_warehouse(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The five tables as last published, in their declared column order plus created_at."""
    load = published(spark, root)
    return {name: load.read(name).select(*SCHEMAS[name].fieldNames(), "created_at") for name in TABLES}
