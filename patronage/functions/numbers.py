"""Sums, ratios and scaling that handle nulls and zero denominators safely."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def total(value: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return F.coalesce(F.sum(value), F.lit(0))


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def integer_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as integers, avoiding the precision loss of floating-point division."""
    return F.call_function("div", numerator, denominator)


def percent(part: Column, whole: Column) -> Column:
    """Return ``part`` as a percentage of ``whole``, or null if ``whole`` is 0."""
    return F.try_divide(part * 100, whole)


def rounded_ratio(numerator: Column, denominator: Column, decimals: int = 0) -> Column:
    """Return the ratio of two non-negative integers, rounded half-even, or null if the denominator is 0.

    Ties are resolved with integer arithmetic, because a double cannot represent a tie such as 1.005 exactly.
    """
    scale = 10**decimals
    scaled = numerator.cast("long") * scale
    divisor = F.nullif(denominator, F.lit(0))
    quotient = integer_divide(scaled, divisor)
    # Adding 1 for an odd quotient rounds an exact tie up to even and affects no other case.
    return (quotient + flag(scaled % divisor * 2 + quotient % 2 > divisor)) / scale


def rescaled(value: Column, low: Column, high: Column) -> Column:
    """Min-max scale ``value`` from [low, high] to [0, 1]. A constant column maps to 0 and nulls are preserved."""
    return (value - low) / F.when(high > low, high - low).otherwise(1)


def precision(tp: Column, fp: Column) -> Column:
    """Return the precision of the churn class, or 0 if there are no predicted churners."""
    return F.coalesce(F.try_divide(tp, tp + fp), F.lit(0.0))


def f1(tp: Column, fp: Column, fn: Column) -> Column:
    """Return the F1 score of the churn class, or 0 if there are neither actual nor predicted churners."""
    return F.coalesce(F.try_divide(tp * 2, tp * 2 + fp + fn), F.lit(0.0))
