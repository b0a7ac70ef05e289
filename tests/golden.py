"""A small hand-made invoice table (made up for the tests) with one of each oddity:
a code with two descriptions, duplicated scans, a quote, comma and trailing
space, a return, a guest sale, zero and sub-cent prices, a half-cent tie, a
zero quantity and a bad-debt adjustment."""

import datetime as dt

from tillroll.schemas import RAW_LINES

LOADED = dt.datetime(2010, 4, 1, 3, 0, tzinfo=dt.timezone.utc)


def _t(text):
    return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")


ROWS = [
    (1, "1001", "A1", "RED MUG", 2, "2009-12-01 08:00:00", 2.5, 1, "United Kingdom"),
    (2, "1001", "B2", 'FRAME 7", OAK ', 1, "2009-12-01 08:00:00", 10.0, 1, "United Kingdom"),
    (3, "1001", "B2", 'FRAME 7", OAK ', 1, "2009-12-01 08:00:00", 10.0, 1, "United Kingdom"),
    (4, "1002", "A1", "MUG RED", 4, "2009-12-05 10:30:00", 2.0, 2, "Germany"),
    (5, "1003", "A1", "RED MUG", 10, "2009-12-03 09:00:00", 1.5, 2, "France"),
    (6, "C1004", "A1", "RED MUG", -1, "2009-12-06 11:00:00", 2.5, 1, "United Kingdom"),
    (7, "1005", "A1", "RED MUG", 3, "2010-01-04 12:00:00", 2.5, None, "United Kingdom"),
    (8, "1006", "C3", "PAD", 5, "2010-01-10 13:00:00", 0.0, 3, "France"),
    (9, "1006", "C3", "PAD", 1, "2010-01-10 13:00:00", 0.001, 3, "France"),
    (10, "1006", "D4", "CANDLE", 3, "2010-01-10 13:00:00", 1.005, 3, "France"),
    (11, "1007", "D4", "CANDLE", 0, "2010-02-01 09:00:00", 1.0, 3, "France"),
    (12, "A1008", "E5", None, -2, "2010-02-02 09:00:00", -5.0, None, "United Kingdom"),
    (13, "1009", "D4", "CANDLE", 1, "2010-03-31 23:59:00", 1.005, 1, "United Kingdom"),
]


def raw_rows(rows=ROWS):
    return [(i, inv, code, desc, q, _t(ts), p, c, ctry, "export_2010-03.xlsx", LOADED)
            for i, inv, code, desc, q, ts, p, c, ctry in rows]


def golden_lines(spark, rows=ROWS, resend=()):
    """The table as raw lake lines; ``resend`` lists line_ids delivered twice."""
    data = raw_rows(rows)
    data += [r for r in data if r[0] in set(resend)]
    return spark.createDataFrame(data, RAW_LINES)
