"""Workbook parsing, CSV round trips and JDBC range reads."""

import datetime as dt
import uuid
from decimal import Decimal as D

from tests.golden import golden_lines
from tillroll.operators import cleaning
from tillroll.schemas import SHEET_ROWS
from tillroll.sources import csv_files, workbooks

HEADER_A = ["Invoice", "StockCode", "Description", "Quantity", "InvoiceDate", "Price", "Customer ID", "Country"]
HEADER_B = ["InvoiceDate", "Invoice", "Customer ID", "Country", "StockCode", "Description", "Quantity", "Price"]


def _sheet_rows(spark):
    # Workbook rows made up for the test: every kind of bad cell, two field orders,
    # a second sheet that must be ignored, and an all-empty row.
    rows = [
        ("a.xlsx", 0, "Sales", 1, HEADER_A),
        ("a.xlsx", 0, "Sales", 2, ["9001", "123a", "MUG, RED ", " 6 ", "2010-03-01 10:00:00", "1.375", "12345.0", "France"]),
        ("a.xlsx", 0, "Sales", 3, ["9001", "X", "", "2", "40238.5", ".5", "12345", "France"]),
        ("a.xlsx", 0, "Sales", 4, ["9002", "X", "d", "6 pcs", "2010-03-01 10:00:00", "1", "1", "France"]),
        ("a.xlsx", 0, "Sales", 5, ["9002", "X", "d", "1", "2010-02-30 10:00:00", "1", "1", "France"]),
        ("a.xlsx", 0, "Sales", 6, ["9002", "X", "d", "1", "n/a", "abc", "1", "France"]),
        ("a.xlsx", 0, "Sales", 7, ["9002", "X", "d", "1", "2010-03-01 10:00:00", "1", "1.5", "France"]),
        ("a.xlsx", 0, "Sales", 8, ["9002", "X", "d"]),
        ("a.xlsx", 0, "Sales", 9, ["", "", "", "", "", "", "", ""]),
        ("a.xlsx", 0, "Sales", 10, ["C9003", "Y", "e", "-3", "", "", "", ""]),
        ("a.xlsx", 1, "Archive", 1, HEADER_A),
        ("a.xlsx", 1, "Archive", 2, ["1", "Z", "z", "1", "2010-03-01 10:00:00", "1", "1", "UK"]),
        ("b.xlsx", 0, "Sales", 1, HEADER_B),
        ("b.xlsx", 0, "Sales", 2, ["2011-12-31 23:59:59", "9100", "777", "Spain ", "55", "CUP", "12", "0.004"]),
    ]
    return spark.createDataFrame(rows, SHEET_ROWS)


def test_workbook_rows_parse_by_header_name(spark):
    parsed = workbooks.parse_sheet_rows(_sheet_rows(spark))
    good = {(r.source_file, r.row_no): r for r in workbooks.parsed_lines(parsed).collect()}
    bad = {(r.source_file, r.row_no): r.reason for r in workbooks.quarantine(parsed).collect()}
    assert bad == {("a.xlsx", 4): "quantity", ("a.xlsx", 5): "invoice_date", ("a.xlsx", 6): "invoice_date",
                   ("a.xlsx", 7): "customer_id", ("a.xlsx", 8): "cells"}
    assert set(good) == {("a.xlsx", 2), ("a.xlsx", 3), ("a.xlsx", 10), ("b.xlsx", 2)}
    first = good[("a.xlsx", 2)]
    assert (first.stock_code, first.description, first.quantity, first.unit_price, first.customer_id) == \
        ("123a", "MUG, RED ", 6, D("1.3750"), 12345)
    serial = good[("a.xlsx", 3)]
    assert serial.invoice_datetime == dt.datetime(2010, 3, 1, 12, 0) and serial.description is None
    assert serial.unit_price == D("0.5000")
    moved = good[("b.xlsx", 2)]
    assert (moved.invoice_no, moved.customer_id, moved.country, moved.unit_price) == \
        ("9100", 777, "Spain ", D("0.0040"))
    empty_cells = good[("a.xlsx", 10)]
    assert empty_cells.invoice_datetime is None and empty_cells.quantity == -3


def test_clean_csv_round_trip_keeps_every_value(spark, scratch_dir):
    odd = [
        (1, "1", "A", ' quote " and, comma ', 1, "2010-01-01 00:00:00", 1.5, 1, "France"),
        (2, "2", "B", "  doubled  spaces  ", 2, "2010-01-01 00:01:00", 0.004, 2, "Spain "),
        (3, "3", "C", "CAFÉ NOËL ÜBER", 3, "2010-01-01 00:02:00", 1.375, 3, "Österreich"),
        (4, "4", "D", None, 4, "2010-01-01 00:03:00", 2.0, 4, None),
        (5, "5", "E", "", 5, "2010-01-01 00:04:00", 2.0, 5, "two\nlines\r\nand \"more\""),
    ]
    clean = cleaning.clean_transactions(golden_lines(spark, rows=odd))
    path = f"{scratch_dir}/csv"
    csv_files.write_clean_csv(clean, path)
    csv_files.write_clean_csv(clean, path)
    back = csv_files.read_clean_csv(spark, path)
    assert back.schema == clean.schema
    assert sorted(back.collect()) == sorted(clean.collect())


def test_csv_read_fails_on_values_that_do_not_fit(spark, scratch_dir):
    path = f"{scratch_dir}/bad.csv"
    with open(path, "w") as fh:
        fh.write("line_id,invoice_no,stock_code,description,quantity,invoice_datetime,unit_price,"
                 "customer_id,country,total_amount\n1,1,A,x,2,2010-01-01 00:00:00,1.5,12.5,France,3.0\n")
    try:
        csv_files.read_clean_csv(spark, path).collect()
    except Exception as err:
        assert "customer_id" in str(err)
    else:
        raise AssertionError("a fractional customer id must fail the read")
