"""Exact decimal arithmetic for monetary amounts."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
_INTEGER_DIGITS = 16


def money_or_zero(amount: Column | str) -> Column:
    """Cast the amount to ``MONEY``, replacing null with 0."""
    return F.coalesce(amount, F.lit(0)).cast(MONEY)


def money_sum(amount: Column | str) -> Column:
    """Sum a group's amounts as ``MONEY``, returning null if there are no non-null values."""
    return F.sum(amount).cast(MONEY)


def money_sum_or_zero(amount: Column | str) -> Column:
    """Sum a group's amounts as ``MONEY``, returning 0 if there are no non-null values."""
    return money_or_zero(F.sum(amount))


def ratio(numerator: Column, denominator: Column, scale: int = 2) -> Column:
    """Divide decimals or integers exactly, rounding once, half away from zero.

    Spark's ``/`` and ``avg`` keep as few as six decimal places for high-precision decimals, so
    rounding their result causes double rounding. This truncates the quotient to ``scale + 1``
    places instead, which keeps the final rounding exact. Returns null if the denominator is zero.
    """
    working_scale = scale + 1
    scaled = numerator * F.lit(Decimal(10**working_scale))
    truncated = F.try_divide(scaled - F.try_mod(scaled, denominator), denominator)
    quotient = truncated.cast(f"decimal({37 - working_scale},0)") * F.lit(
        Decimal(1).scaleb(-working_scale)
    )
    return quotient.cast(f"decimal({_INTEGER_DIGITS + scale},{scale})")


def percentage(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded to two decimal places."""
    return ratio(part * 100, total)


def integer_divide(numerator: Column, denominator: Column | int) -> Column:
    """Perform integer division without the precision loss of converting to double."""
    return F.call_function("div", numerator, F.lit(denominator))
