"""Warehouse loads in steps and over dirty lines, on small tables made up for the tests."""

import pytest
from pyspark.sql import functions as F

from tests.golden import ROWS, golden_lines
from tillroll.operators import cleaning, dimensions
from tillroll.plans import increments, quarantine, store, warehouse
from tillroll.schemas import SHEET_ROWS


@pytest.fixture
def files(spark):
    """Two export files; the second brings a product and a country that sort before all others."""
    rows = ROWS + [(14, "1010", "0A", "APPLE", 2, "2010-03-31 10:00:00", 1.0, 4, "Austria"),
                   (15, "1010", "A1", "AMBER MUG", 2, "2010-03-31 10:00:00", 3.0, 4, "Austria")]
    lines = golden_lines(spark, rows, resend=[1, 14])
    late = F.col("line_id") > 9
    return (lines.where(~late).withColumn("source_file", F.lit("early.xlsx")),
            lines.where(late).withColumn("source_file", F.lit("late.xlsx")))


def _refresh(lines, root):
    """A full refresh, as which the tests' warehouses start."""
    _, counts = warehouse.full_refresh(cleaning.clean_transactions(lines), root, files=lines)
    assert counts["fact_orders"]


def test_an_increment_extends_a_full_refresh_and_keeps_all_ids(spark, files, scratch_dir):
    early, late = files
    root = f"{scratch_dir}/warehouse"
    _refresh(early, root)
    before = {name: df.collect() for name, df in warehouse.read_warehouse(spark, root).items()}
    added = increments.load_warehouse_increment(early.union(late), root).collect()
    after = {name: df.drop("created_at") for name, df in warehouse.read_warehouse(spark, root).items()}
    ids = lambda rows: {(r.stock_code, r.description): r.product_id for r in rows}
    old, new = ids(before["dim_product"]), ids(after["dim_product"].collect())
    assert old.items() <= new.items() and new["0A", "APPLE"] == len(old) + 1
    assert sorted(new.values()) == list(range(1, len(new) + 1))
    countries = {r.country_name: r.country_id for r in after["dim_country"].collect()}
    assert countries["Austria"] == len(countries)
    facts = after["fact_orders"].collect()
    assert sorted(r.order_line_id for r in facts) == list(range(1, len(before["fact_orders"]) + len(added) + 1))
    assert set(added) < set(facts) and {tuple(r)[:-1] for r in before["fact_orders"]} < set(map(tuple, facts))
    # Of a code's descriptions the one that sorts last counts, not the newest id.
    assert {r.product_id for r in added if r.invoice_no == "1010"} == {new["0A", "APPLE"], new["A1", "RED MUG"]}
    whole = warehouse.build_warehouse(cleaning.clean_transactions(early.union(late)))
    for name, key in (("dim_product", "product_id"), ("dim_country", "country_id"), ("dim_customer", "")):
        columns = [c for c in after[name].columns if c != key]
        assert sorted(after[name].select(columns).collect()) == sorted(whole[name].select(columns).collect()), name
    assert increments.load_warehouse_increment(early.union(late), root).count() == 0


@pytest.mark.parametrize("name,build", [("dim_customer", dimensions.dim_customer), ("dim_product", dimensions.dim_product)])
def test_an_update_rewrites_only_affected_parts(spark, files, scratch_dir, name, build):
    early, late = files
    root = f"{scratch_dir}/warehouse"
    _refresh(early, root)
    before = store.published(spark, root).parts[name]
    merged = increments.update_dimension(late, root, name)
    after = store.published(spark, root).parts[name]
    kept = {part for part in before if after[part] == before[part]}
    assert kept and kept < set(after)
    numbered = [c for c in merged.columns if c != "product_id"]
    whole = build(cleaning.clean_transactions(early.union(late)))
    assert sorted(merged.select(numbered).collect()) == sorted(whole.select(numbered).collect())
    assert warehouse.read_warehouse(spark, root)[name].drop("created_at").collect() == merged.collect()


def test_a_stopped_load_is_run_again_with_the_same_result(spark, files, scratch_dir, monkeypatch):
    early, late = files
    root = f"{scratch_dir}/warehouse"
    increments.load_warehouse_increment(early, root)
    with monkeypatch.context() as broken:
        broken.setattr(increments, "write_fact", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            increments.load_warehouse_increment(late, root)
    again = increments.load_warehouse_increment(late, root)
    clean = increments.load_warehouse_increment(early, f"{scratch_dir}/other")
    clean = increments.load_warehouse_increment(late, f"{scratch_dir}/other")
    assert sorted(again.collect()) == sorted(clean.collect())


def test_workbooks_are_loaded_once(spark, files, scratch_dir):
    root = f"{scratch_dir}/warehouse"
    _refresh(files[0], root)
    before = warehouse.read_warehouse(spark, root)["fact_orders"].count()
    header = ["Invoice", "StockCode", "Description", "Quantity", "InvoiceDate", "Price", "Customer ID", "Country"]
    # Made up for the test: two equal rows, a new product and country, a guest sale, and a row that doesn't parse.
    good = ["77", "A1", "RED MUG", "2", "2010-02-03 10:00:00", "2.5", "1.0", "Malta"]
    cells = {"b.xlsx": [header, good, good, [*good[:6], "", "Malta"]],
             "a.xlsx": [header, ["78", "0B", "NEW", "1", "2010-02-04 10:00:00", "1.005", "9", "France"], [*good[:3], "6 pcs", *good[4:]]]}
    rows = spark.createDataFrame([(f, 0, "Sales", i, c) for f, own in cells.items() for i, c in enumerate(own, 1)], SHEET_ROWS)
    found = increments.load_workbooks(rows, root).orderBy("order_line_id").collect()
    assert [(r.source_file, r.row_no, r.order_line_id - before) for r in found] == [
        ("a.xlsx", 2, 1), ("b.xlsx", 2, 2), ("b.xlsx", 3, 3)]
    tables = warehouse.read_warehouse(spark, root)
    products = {(r.stock_code, r.description): r.product_id for r in tables["dim_product"].collect()}
    assert found[0].product_id == products["0B", "NEW"] == len(products)
    assert tables["fact_orders"].count() == before + 3
    assert tables["dim_customer"].where("customer_id = 1").first().country_name == "United Kingdom"
    assert [r.reason for r in spark.read.parquet(f"{root}/quarantine_workbooks").collect()] == ["quantity"]
    assert increments.load_workbooks(rows, root).count() == 0
    assert warehouse.read_warehouse(spark, root)["fact_orders"].count() == before + 3


def test_totals_too_large_for_money_do_not_stop_a_load(spark, scratch_dir):
    # Made up for the test: each line fits, the customer's and the country's totals don't.
    rows = [*ROWS, (30, "1", "A1", "RED MUG", 1000, "2010-01-03 10:00:00", 9e12, 7, "Malta"),
            (31, "1", "A1", "RED MUG", 1000, "2010-01-03 10:00:00", 9e12, 7, "Malta")]
    root = f"{scratch_dir}/warehouse"
    lines, counts = quarantine.load_warehouse_with_quarantine(golden_lines(spark, rows), root)
    assert lines.where("size(reasons) > 0").count() == 0 and counts["fact_orders"] == lines.count()
    tables = warehouse.read_warehouse(spark, root)
    assert [r.customer_id for r in tables["dim_customer"].where("total_revenue is null").collect()] == [7]
    assert [r.country_name for r in tables["dim_country"].where("total_revenue is null").collect()] == ["Malta"]


def test_dirty_lines_are_set_aside_and_the_rest_is_written(spark, scratch_dir):
    rows = ROWS + [(20, "1", "A1", "RED MUG", 1, "2012-01-03 10:00:00", 1.0, 1, "x" * 101),
                   (21, "1", "A1", "RED MUG", 1, "2010-01-03 10:00:00", float("inf"), 1, "France"),
                   (22, None, "A1", "RED MUG", 80000, "2010-01-03 10:00:00", 9e13, 1, "France"),
                   (23, "1", "Z9", None, 1, "2010-01-03 10:00:00", 1.0, 1, "France")]
    root = f"{scratch_dir}/warehouse"
    lines, counts = quarantine.load_warehouse_with_quarantine(golden_lines(spark, rows, resend=[1, 22]), root)
    found = {r.line_id: r for r in lines.collect()}
    assert {k: r.reasons for k, r in found.items() if r.reasons} == {
        20: ["calendar", "length"], 21: ["money"], 22: ["missing", "money"], 23: ["product"]}
    loaded = [r for r in found.values() if not r.reasons]
    assert counts["fact_orders"] == len(loaded) == lines.count() - 4
    assert all(r.order_line_id and r.product_id and r.country_id for r in loaded)
    assert spark.read.parquet(f"{root}/quarantine").count() == 4
    assert warehouse.read_warehouse(spark, root)["fact_orders"].count() == len(loaded)
