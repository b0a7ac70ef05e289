"""Every integrity check reports its planted fault and nothing on sound tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.golden import golden_lines
from tillroll.operators import checks, cleaning
from tillroll.plans import warehouse


def _tables(spark, rows=None):
    raw = golden_lines(spark) if rows is None else golden_lines(spark, rows=rows)
    return warehouse.build_warehouse(cleaning.clean_transactions(raw))


def test_sound_tables_pass(spark):
    assert checks.data_quality_report(_tables(spark)).count() == 0


def test_planted_faults_are_reported(spark):
    tables = _tables(spark)
    tables["dim_country"] = tables["dim_country"].unionByName(tables["dim_country"].where("country_id = 1"))
    long_code = "X" * 51
    tables["dim_product"] = tables["dim_product"].withColumn(
        "stock_code", F.when(F.col("product_id") == 4, F.lit(long_code)).otherwise(F.col("stock_code")))
    tables["fact_orders"] = tables["fact_orders"].withColumn(
        "date_id", F.when(F.col("order_line_id") == 8, F.lit(20120101)).otherwise(F.col("date_id"))
    ).withColumn("product_id", F.when(F.col("order_line_id") == 1, F.lit(None)).otherwise(F.col("product_id")))
    report = {(r.check, r.table_name, r.column_name, r.detail): r.violations
              for r in checks.data_quality_report(tables).collect()}
    assert report == {
        ("primary_key", "dim_country", "country_id", "1"): 2,
        ("unique", "dim_country", "country_name", "France"): 2,
        ("type_bound", "dim_product", "stock_code", long_code): 1,
        ("foreign_key", "fact_orders", "date_id", "20120101"): 1,
        ("not_null", "fact_orders", "product_id", None): 1,
    }


def test_null_country_reaches_the_not_null_check(spark):
    from tests.golden import ROWS
    rows = [r if r[0] != 4 else r[:8] + (None,) for r in ROWS]
    tables = _tables(spark, rows)
    customers = {r.customer_id: r.country_name for r in tables["dim_customer"].collect()}
    assert customers[2] == "France"
    nulls = {(r.table_name, r.column_name): r.nulls for r in checks.check_not_null(tables).collect()}
    assert nulls == {("fact_orders", "country_id"): 1}


def test_values_too_large_for_money_are_reported(spark):
    # Planted for the test: an infinite price, a large amount, and two lines that are too large only together.
    rows = [(1, "1", "A", "a", 1, "2010-01-02 10:00:00", float("inf"), 1, "France"),
            (2, "1", "A", "a", 2, "2010-01-02 10:00:00", 5e15, 2, "Spain"),
            (3, "1", "A", "a", 1, "2010-01-02 10:00:00", 5e15, 3, None),
            (4, "1", "A", "a", 1, "2010-01-02 10:00:00", 5e15, 3, "Malta"),
            (5, "1", "A", "a", 2 ** 31 - 1, "2010-01-02 10:00:00", 1e300, 4, "France"),
            (6, "1", "A", "a", 1, "2010-01-02 10:00:00", float("nan"), 5, "Italy"),
            (7, "1", "A", "a", 1, "2010-01-02 10:00:00", 9999999999999998.0, 6, "Italy")]
    found = {tuple(r) for r in checks.check_money_range(golden_lines(spark, rows, resend=[4, 7])).collect()}
    assert found == {("fact_orders", "unit_price", "1"), ("fact_orders", "unit_price", "5"),
                     *[("fact_orders", "total_amount", str(i)) for i in (1, 2, 5)],
                     *[("dim_customer", "total_revenue", str(i)) for i in (1, 2, 3, 4)],
                     ("dim_country", "total_revenue", "France"), ("dim_country", "total_revenue", "Spain")}


def test_full_refresh_writes_only_when_clean(spark, scratch_dir):
    clean = cleaning.clean_transactions(golden_lines(spark))
    stamp = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    report, counts = warehouse.full_refresh(clean, f"{scratch_dir}/wh", stamp)
    assert report.count() == 0
    assert counts == {"dim_country": 3, "dim_customer": 3, "dim_product": 5, "dim_date": 761, "fact_orders": 8}
    fact = warehouse.read_warehouse(spark, f"{scratch_dir}/wh")["fact_orders"]
    assert fact.select("created_at").distinct().count() == 1
    late = cleaning.clean_transactions(golden_lines(spark, rows=[
        (1, "1", "A", "a", 1, "2012-01-02 10:00:00", 1.0, 1, "France")]))
    report, counts = warehouse.full_refresh(late, f"{scratch_dir}/wh2", stamp)
    assert counts == {} and report.where("check = 'foreign_key'").count() == 1


def test_reset_leaves_empty_tables_with_full_schemas(spark, scratch_dir):
    root = f"{scratch_dir}/wh"
    warehouse.reset_warehouse(spark, root)
    tables = warehouse.read_warehouse(spark, root)
    assert all(df.count() == 0 for df in tables.values())
    assert tables["fact_orders"].columns[-1] == "created_at"


def test_written_fact_reads_back_unchanged(spark, scratch_dir):
    clean = cleaning.clean_transactions(golden_lines(spark))
    built = warehouse.build_warehouse(clean)
    warehouse.write_warehouse(built, f"{scratch_dir}/wh", dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc))
    back = warehouse.read_warehouse(spark, f"{scratch_dir}/wh")["fact_orders"].drop("created_at")
    assert sorted(back.collect()) == sorted(built["fact_orders"].collect())


def test_readers_keep_the_old_tables_until_a_load_is_published(spark, scratch_dir, monkeypatch):
    root = f"{scratch_dir}/wh"
    built = warehouse.build_warehouse(cleaning.clean_transactions(golden_lines(spark)))
    warehouse.write_warehouse(built, root)
    with monkeypatch.context() as broken:
        broken.setattr(warehouse, "write_fact", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            warehouse.write_warehouse({k: v.limit(0) for k, v in built.items()}, root)
    assert {k: v.count() for k, v in warehouse.read_warehouse(spark, root).items()} == {
        "dim_country": 3, "dim_customer": 3, "dim_product": 5, "dim_date": 761, "fact_orders": 8}
