"""Exact decimal arithmetic for money, plus formatting and parsing in the Brazilian format."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from haulbook.functions.text import ColumnOrName, as_column

MONEY_TYPE = "decimal(15,2)"
TOTAL_TYPE = "decimal(25,2)"
SHARE_TYPE = "decimal(38,9)"


def coalesce_to_zero(amount: ColumnOrName) -> Column:
    """Replace null with 0 and cast to ``TOTAL_TYPE``."""
    return F.coalesce(amount, F.lit(0)).cast(TOTAL_TYPE)


def total(amount: ColumnOrName) -> Column:
    """Aggregate to the exact sum, or 0 if there are no non-null values."""
    return coalesce_to_zero(F.sum(amount))


def prorate(amount: ColumnOrName, part: ColumnOrName, whole: ColumnOrName) -> Column:
    """Compute ``amount * part / whole`` for money values, rounded half away from zero to 9 places.

    Returns 0 if any input is null or ``whole`` is zero. Remainders are not redistributed.
    """
    share = F.try_divide(as_column(amount) * as_column(part), whole)
    return F.coalesce(share, F.lit(0)).cast(SHARE_TYPE)


def prorate_to_cents(
    amount: ColumnOrName, part: ColumnOrName, whole: ColumnOrName
) -> Column:
    """Prorate totals like :func:`prorate`, but round only once, to cents.

    Spark rounds a quotient of wide decimals to six places, and double rounding would be off by a
    cent in about 1 in 20,000 rows. To avoid this, any upward rounding is undone first.
    """
    product = as_column(amount) * as_column(part)
    quotient = F.try_divide(product, whole)
    was_rounded_up = (F.abs(quotient * as_column(whole)) > F.abs(product)).cast("int")
    correction = (
        F.signum(quotient).cast("int") * was_rounded_up * F.lit(Decimal("0.000001"))
    )
    return coalesce_to_zero(F.round(quotient - correction, 2))


def format_money(value: ColumnOrName) -> Column:
    """Format a number as ``1.234,56``. Null, non-numeric and non-finite values become ``0,00``.

    The nearest double is rounded half to even, to match spreadsheets built from floats:
    2.675 is formatted as ``2,67`` and -0.001 as ``-0,00``.
    """
    number = as_column(value).try_cast("double")
    is_large = F.abs(number).between(2.0**46, 2.0**112)
    digits = F.when(is_large, _to_exact_decimal(number)).otherwise(
        F.format_number(number, 2)
    )
    formatted = F.translate(digits, ",.", ".,")
    return F.when((number != 0) & (F.abs(number) < float("inf")), formatted).otherwise(
        "0,00"
    )


def parse_money(text: ColumnOrName) -> Column:
    """Parse a string like ``-1.234,56`` as ``MONEY_TYPE``; null for anything else."""
    is_well_formed = as_column(text).rlike(r"\A-?[0-9]{1,3}(?:\.[0-9]{3})*+,[0-9]{2}\z")
    return F.when(is_well_formed, F.translate(text, ",.", ".").try_cast(MONEY_TYPE))


def _to_exact_decimal(number: Column) -> Column:
    """Format the exact digits of a double too large for cent precision.

    Java would print only the shortest representation of such a value.
    """
    base = 1 << 50
    high = (number / base).cast("bigint")
    low = (number % base).cast("bigint")
    integer_part = high.cast("decimal(19,0)") * F.lit(Decimal(base)) + low
    cents = F.right(F.format_number(F.abs(number % 1), 2), F.lit(3))
    return F.concat(F.format_number(integer_part, 0), cents)
