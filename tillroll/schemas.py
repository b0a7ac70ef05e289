"""Declared schemas of every table the library reads or writes."""

from pyspark.sql.types import (ArrayType, BooleanType, DateType, DecimalType, DoubleType,
                               IntegerType, LongType, StringType, StructField, StructType,
                               TimestampNTZType, TimestampType)

PRICE = DecimalType(18, 4)
AMOUNT = DecimalType(29, 4)
MONEY = DecimalType(18, 2)


def _struct(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Invoice lines as they land in the lake, one row per exported line.
RAW_LINES = _struct(
    ("line_id", LongType()), ("invoice_no", StringType()), ("stock_code", StringType()),
    ("description", StringType()), ("quantity", IntegerType()),
    ("invoice_datetime", TimestampNTZType()), ("unit_price", DoubleType()),
    ("customer_id", LongType()), ("country", StringType()), ("source_file", StringType()),
    ("loaded_at", TimestampType()))

# Cleaned lines, the bronze zone.
CLEAN_LINES = _struct(
    ("line_id", LongType()), ("invoice_no", StringType()), ("stock_code", StringType()),
    ("description", StringType()), ("quantity", IntegerType()),
    ("invoice_datetime", TimestampNTZType()), ("unit_price", PRICE),
    ("customer_id", LongType()), ("country", StringType()), ("total_amount", AMOUNT))

# Raw workbook cells, one row per spreadsheet row.
SHEET_ROWS = _struct(
    ("source_file", StringType()), ("sheet_index", IntegerType()), ("sheet_name", StringType()),
    ("row_no", IntegerType()), ("cells", ArrayType(StringType())))

COUNTRY_REGIONS = _struct(("country_name", StringType()), ("region", StringType()))

DIM_COUNTRY = _struct(
    ("country_id", LongType()), ("country_name", StringType()),
    ("total_orders", LongType()), ("total_revenue", MONEY))

DIM_CUSTOMER = _struct(
    ("customer_id", LongType()), ("country_name", StringType()),
    ("first_purchase_date", DateType()), ("last_purchase_date", DateType()),
    ("total_orders", LongType()), ("total_revenue", MONEY))

DIM_PRODUCT = _struct(
    ("product_id", LongType()), ("stock_code", StringType()), ("description", StringType()),
    ("avg_price", MONEY), ("total_quantity_sold", LongType()))

DIM_DATE = _struct(
    ("date_id", IntegerType()), ("full_date", DateType()), ("year", IntegerType()),
    ("quarter", IntegerType()), ("month", IntegerType()), ("month_name", StringType()),
    ("day", IntegerType()), ("day_of_week", IntegerType()), ("day_name", StringType()),
    ("is_weekend", BooleanType()))

FACT_ORDERS = _struct(
    ("order_line_id", LongType()), ("invoice_no", StringType()), ("date_id", IntegerType()),
    ("customer_id", LongType()), ("product_id", LongType()), ("country_id", LongType()),
    ("quantity", IntegerType()), ("unit_price", MONEY), ("total_amount", MONEY),
    ("invoice_datetime", TimestampNTZType()))

# Exact totals stored beside the rounded ones, so that later lines can be added to them.
TOTAL = DecimalType(38, 4)
EXACT = {
    "dim_country": _struct(("revenue_exact", TOTAL)),
    "dim_customer": _struct(("first_line_id", LongType()), ("revenue_exact", TOTAL)),
    "dim_product": _struct(("price_sum", TOTAL), ("lines", LongType())),
}

# Warehouse rules: primary keys, required columns and declared bounds.
PRIMARY_KEYS = {
    "dim_country": "country_id",
    "dim_customer": "customer_id",
    "dim_product": "product_id",
    "dim_date": "date_id",
    "fact_orders": "order_line_id",
}

REQUIRED_COLUMNS = {
    "dim_product": ["stock_code"],
    "dim_date": ["full_date"],
    "dim_country": ["country_name"],
    "fact_orders": [f.name for f in FACT_ORDERS.fields],
}

# Maximum text lengths, in characters, of the warehouse's NVARCHAR columns.
LENGTH_LIMITS = [
    ("dim_customer", "country_name", 100),
    ("dim_country", "country_name", 100),
    ("dim_product", "stock_code", 50),
    ("dim_product", "description", 500),
    ("dim_date", "month_name", 20),
    ("dim_date", "day_name", 20),
    ("fact_orders", "invoice_no", 50),
]

# Columns stored as signed 32-bit INT in the warehouse.
INT32_COLUMNS = [
    ("fact_orders", "quantity"),
    ("dim_country", "total_orders"),
    ("dim_customer", "total_orders"),
    ("dim_product", "total_quantity_sold"),
]

# The default calendar: the two trading years the warehouse covers.
CALENDAR_START = "2009-12-01"
CALENDAR_END = "2011-12-31"
