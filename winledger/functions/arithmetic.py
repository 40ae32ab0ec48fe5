"""Exact rounding, safe division and null-safe sums.

Published metrics are rounded half away from zero using decimal arithmetic. As a double, the midpoint
of 45.3 and 45.4 can evaluate to 45.349999..., which shifts a threshold and can change a rep's status.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def rounded_decimal(numerator: Column, denominator: Column, scale: int) -> Column:
    """Divide an amount (up to two decimals) by an integer and round to `scale` places; null for a zero divisor."""
    amount = numerator.cast("decimal(33,2)")
    divisor = denominator.cast("decimal(19,0)")
    # At this precision the quotient keeps six decimals. Divide the remainder separately to avoid double rounding.
    remainder = F.try_mod(amount, divisor)
    integer_part = F.try_divide(amount - remainder, divisor).cast("decimal(31,0)")
    return integer_part + F.round(F.try_divide(remainder, divisor), scale)


def rounded_ratio(numerator: Column, denominator: Column, scale: int) -> Column:
    """Return `rounded_decimal` as a double, the type used in published tables."""
    return rounded_decimal(numerator, denominator, scale).cast("double")


def rounded_percent(numerator: Column, denominator: Column) -> Column:
    """Return `numerator` as a percentage of `denominator`, rounded to one decimal place."""
    return rounded_ratio(numerator * 100, denominator, 1)


def rounded_mean(value: Column, scale: int) -> Column:
    """Compute the rounded mean of integer or decimal values, ignoring nulls. Their sum may exceed the bigint range."""
    return rounded_ratio(F.sum(value.cast("decimal(21,2)")), F.count(value), scale)


def to_decimal_tenths(rounded_value: Column) -> Column:
    """Cast a double already rounded to one decimal place to an exact decimal."""
    return rounded_value.cast("decimal(18,1)")


def rounded_percentile(rounded_value: Column, percent: int) -> Column:
    """Compute the interpolated percentile of one-decimal values, rounded exactly to one decimal place.

    Spark keeps one counter per distinct value and merges the counters, so memory scales with
    cardinality (at most 1,001 values for a rate) rather than row count. The exact result has at most
    three decimals, so the cast removes only the floating-point error from interpolation.
    """
    return F.round(
        F.percentile(rounded_value, percent / 100).cast("decimal(20,3)"), 1
    ).cast("double")


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the unrounded quotient, or null for a zero divisor."""
    return F.try_divide(numerator, denominator)


def percent_change(value: Column, base: Column) -> Column:
    """Return the signed, unrounded percent change from `base` to `value`, or null if `base` is 0."""
    return F.try_divide((value - base) * 100.0, base)


def total(value: Column | str, where: Column | None = None) -> Column:
    """Sum `value` over the rows matching `where`, returning 0 if there are no non-null values."""
    if where is not None:
        value = F.when(where, F.col(value) if isinstance(value, str) else value)
    return F.coalesce(F.sum(value), F.lit(0))


def totals(*names: str) -> list[Column]:
    """Return a `total` aggregate for each column, aliased to the column's name."""
    return [total(name).alias(name) for name in names]
