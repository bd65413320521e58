"""Monetary arithmetic accurate to the cent. Overflow produces null rather than an incorrect result."""

from __future__ import annotations

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F


def to_exact_decimal(amount: Column) -> Column:
    """Cast an amount to a decimal with sub-cent precision, returning null on overflow."""
    return amount.try_cast("decimal(28,9)")


def exact_sum(amount_col: str) -> Column:
    """Sum doubles as decimals so that summation order cannot affect half-cent rounding.

    Null amounts count as zero, so the sum is null only on decimal overflow.
    """
    return null_propagating_sum(to_exact_decimal(F.coalesce(amount_col, F.lit(0))))


def null_propagating_sum(value: Column, window: WindowSpec | None = None) -> Column:
    """Sum over a group or window, returning null if any input is null."""
    total = F.try_sum(value)
    has_null = F.bool_or(value.isNull())
    return (
        F.when(~has_null.over(window), total.over(window))
        if window
        else F.when(~has_null, total)
    )


def round_to_cents(amount: Column, precision: int = 18) -> Column:
    """Round to cents, half away from zero. Return null if the result exceeds ``precision`` digits."""
    return amount.try_cast(f"decimal({precision},2)")


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as a double, or null if the denominator is null or zero."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
