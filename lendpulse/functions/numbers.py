"""Helpers for capping values, computing percentages and summing monetary amounts exactly."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, lit, try_divide, when

MONEY_TOTAL_TYPE = "decimal(38,2)"


def capped(value: Column, cap: float) -> Column:
    """Limit `value` to at most `cap`. Preserves nulls, which `least` would replace with the cap."""
    return when(value > cap, lit(cap)).otherwise(value)


def percent(numerator: Column, denominator: Column) -> Column:
    """Return `numerator` as a percentage of `denominator`; null if `denominator` is zero."""
    return try_divide(numerator * 100, denominator)


def truncated_percent(numerator: Column, denominator: Column) -> Column:
    """Return the ratio of two counts as a truncated integer percentage; null if `denominator` is zero."""
    return when(denominator != 0, call_function("div", numerator * 100, denominator))


def money_sum(amount: Column | str) -> Column:
    """Return the exact sum of the non-null amounts, or null if there are none."""
    return F.sum(amount).cast(MONEY_TOTAL_TYPE)


def money_total(amount: Column | str) -> Column:
    """Return the exact sum of the non-null amounts, or zero if there are none."""
    return sum_or_zero(amount).cast(MONEY_TOTAL_TYPE)


def sum_or_zero(value: Column | str) -> Column:
    """Return the sum of the non-null values, or zero if there are none."""
    return coalesce(F.sum(value), lit(0))
