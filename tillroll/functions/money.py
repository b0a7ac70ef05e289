"""Exact money arithmetic.

Prices arrive as doubles. They are read once as DECIMAL(18,4) and every
amount, sum and ratio after that is exact decimal arithmetic with half-up
rounding at the points where the warehouse rounds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType, FloatType

from tillroll.schemas import AMOUNT, MONEY, PRICE


def price_decimal(df: DataFrame, name: str = "unit_price") -> Column:
    """The price column as DECIMAL(18,4); NaN becomes null."""
    dtype = df.schema[name].dataType
    c = F.col(name)
    if isinstance(dtype, (DoubleType, FloatType)):
        return F.when(~F.isnan(c), c).cast(PRICE)
    return c.cast(PRICE)


def valid_positive(df: DataFrame, name: str = "unit_price") -> Column:
    """``name > 0`` where NaN and null fail (Spark orders NaN above every number)."""
    dtype = df.schema[name].dataType
    c = F.col(name)
    if isinstance(dtype, (DoubleType, FloatType)):
        return c.isNotNull() & ~F.isnan(c) & (c > 0)
    return c.isNotNull() & (c > 0)


def line_amount(quantity: Column, price: Column) -> Column:
    """quantity x price, exact: DECIMAL(29,4)."""
    return (quantity.cast(DecimalType(10, 0)) * price.cast(PRICE)).cast(AMOUNT)


def to_money(amount: Column) -> Column:
    """Round half-up to cents as DECIMAL(18,2)."""
    return F.round(amount, 2).cast(MONEY)


def to_total(amount: Column) -> Column:
    """A sum rounded half-up to cents; null if DECIMAL(18,2) cannot hold it (see ``check_money_range``)."""
    return F.round(amount, 2).try_cast(MONEY)


def round_half_up(amount: Column, scale: int = 2, precision: int = 28) -> Column:
    """Round an exact decimal half-up to ``scale`` digits, keeping a wide type."""
    return F.round(amount, scale).cast(DecimalType(precision, scale))


def ratio_half_up(numerator: Column, denominator: Column, scale: int = 2,
                  precision: int = 28) -> Column:
    """numerator / denominator rounded half-up (away from zero) to ``scale`` digits.

    Decimal division in Spark first rounds the quotient to a fixed scale, which
    can move a value lying just below a tie onto the tie. Here both operands are
    scaled to whole numbers (they may carry up to four decimals) and the quotient
    is taken in units of 10^-scale with integral division,
    ``(2·|n|·10^scale + d) div (2·d)``, so the result is exact. Null when the
    denominator is 0 or null; the denominator must not be negative.
    """
    unit = 10 ** scale
    num = (numerator.cast(DecimalType(30, 4)) * F.lit(10000)).cast(DecimalType(38, 0))
    den = (denominator.cast(DecimalType(30, 4)) * F.lit(10000)).cast(DecimalType(38, 0))
    whole = F.call_function("div", F.abs(num) * F.lit(2 * unit) + den, den * F.lit(2))
    signed = F.when(num < 0, -whole).otherwise(whole)
    result = (signed.cast(DecimalType(38, 0)) / F.lit(unit)).cast(DecimalType(precision, scale))
    return F.when(den > 0, result)
