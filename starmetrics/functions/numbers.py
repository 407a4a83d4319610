"""Arithmetic helpers for amounts."""

from pyspark.sql import Column
from pyspark.sql.functions import try_divide


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return the unrounded quotient as a double, or null if the denominator is zero or either operand is null."""
    return try_divide(numerator.cast("double"), denominator)


def round_to_cents(amount: Column, precision: int) -> Column:
    """Cast an exact amount to ``decimal(precision, 2)``, rounding half away from zero."""
    return amount.cast(f"decimal({precision}, 2)")
