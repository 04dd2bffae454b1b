"""Rounding, division and cast helpers with engine-independent results."""

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, lit, rint, signum, try_divide, when

MEDIAN = Fraction(1, 2)
P90 = Fraction(9, 10)
P95 = Fraction(19, 20)
P99 = Fraction(99, 100)

# Multiplying by 2^27 + 1 splits a double into high and low parts whose products are exact (Dekker, 1971).
_VELTKAMP_SPLITTER = 134217729.0


def round_half_even(value: Column, decimals: int) -> Column:
    """Round a double's exact binary value, ties to even, matching Python's `round`.

    Spark's `round` and `bround` use the shortest decimal representation instead, so they treat 1/160 and
    3/160 as ties even though one is above the midpoint and the other below. Rounded metrics are compared
    with thresholds, so the last digit can determine whether an incident is raised. `decimals` must be 0 to 11.
    """
    scale = 10.0**decimals
    scaled = value * scale
    split_product = value * _VELTKAMP_SPLITTER
    high = split_product - (split_product - value)
    rounding_error = (high * scale - scaled) + (value - high) * scale
    is_apparent_tie = F.abs(scaled - rint(scaled)) == 0.5
    return (
        rint(scaled + when(is_apparent_tie, signum(rounding_error) / 2).otherwise(0.0))
        / scale
    )


def overflows(value: Column, decimal_type: str) -> Column:
    """Check whether the value overflows a decimal type such as `decimal(9,4)`."""
    return value.isNotNull() & value.try_cast(decimal_type).isNull()


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return the quotient as a double, or null if the denominator is 0."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def quantile_rank(count: Column, quantile: Fraction) -> Column:
    """Return a quantile's 1-based rank among `count` sorted values: ceil(quantile * count) in integer arithmetic."""
    ceil_numerator = count * quantile.numerator + (quantile.denominator - 1)
    return call_function("div", ceil_numerator, lit(quantile.denominator))
