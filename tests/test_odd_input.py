"""Workbook cells and monthly series that are easy to get wrong."""

import datetime as dt

from tillroll import jobs
from tillroll.operators.forecast import monthly_sales_forecast
from tillroll.sources.workbooks import parse_sheet_rows
from tests.conftest import data_dir

FIELDS = ["Invoice", "StockCode", "Description", "Quantity", "InvoiceDate", "Price", "Customer ID"]


def test_one_odd_cell_spoils_only_its_row(spark):
    # Made up for the test; the sheet has no Country column.
    row = lambda date: ["9001", "123a", "MUG", "6", date, "1.5", "12345"]
    dates = ["999999999999", "2010-03-01 10:00:60", "2958466", "2958465", "2010-03-01 10:00:59"]
    rows = [("a", 0, "Sales", 1, FIELDS)] + [("a", 0, "Sales", i + 2, row(d)) for i, d in enumerate(dates)]
    sheet = spark.createDataFrame(rows, "source_file string, sheet_index int, sheet_name string, row_no int, cells array<string>")
    found = {r.row_no: r for r in parse_sheet_rows(sheet).collect()}
    assert [found[i + 2].invoice_datetime is not None for i in range(5)] == [False, False, False, True, True]
    assert [r.country for r in found.values()] == [None] * 5


def test_forecast_keeps_low_months_and_scales_part_months(spark):
    june_low = [(y, m, 20.0 if m == 6 else 100.0) for y in (2009, 2010, 2011) for m in range(1, 13)]
    df = spark.createDataFrame(june_low, "year int, month int, revenue double")
    ahead = {r.month: float(r.forecast_revenue) for r in monthly_sales_forecast(df, 12).collect()}
    assert ahead[6] < 30 and ahead[7] > 80
    part = spark.createDataFrame([(2010, 1, 100.0), (2010, 2, 100.0), (2010, 3, 10.0)], df.schema)
    found = monthly_sales_forecast(part, 1, dt.date(2010, 1, 1), dt.date(2010, 3, 3)).first()
    assert float(found.forecast_revenue) > 90


def test_calendar_and_reset(spark):
    lake = f"{data_dir()}/sf0.001"
    days = jobs.dim_date(spark, lake)
    assert days.count() == days.select("date_id").distinct().count() > 0
    reset = {r.table_name: r for r in jobs.warehouse_reset(spark, lake).collect()}
    assert len(reset) == 5 and all(r.rows_after == 0 < r.rows_before for r in reset.values())
    assert reset["dim_country"].declared_columns[-1] == "created_at TIMESTAMP"
    assert reset["dim_date"].declared_columns[0] == "date_id INT"
