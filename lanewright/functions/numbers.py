"""Exact integer arithmetic that avoids floating-point rounding errors."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, col, lit, nullifzero, pmod


def floor_div(value: Column, divisor: int) -> Column:
    """Divide ``value`` by a positive ``divisor``, rounding toward negative infinity."""
    divisor_col = lit(divisor)
    return call_function("div", value - pmod(value, divisor_col), divisor_col)


def ceil_div(value: Column, divisor: int) -> Column:
    """Divide ``value`` by a positive ``divisor``, rounding up."""
    return floor_div(value + (divisor - 1), divisor)


def truncated_percent(part: str, total: str) -> Column:
    """Return ``part`` as a percentage of ``total``, truncated toward zero; null if ``total`` is 0.

    Uses decimals because floating-point arithmetic would truncate 29 out of 100 to 28.
    """
    scaled_part = col(part).cast("decimal(20,0)") * 100
    return call_function("div", scaled_part, nullifzero(total))
