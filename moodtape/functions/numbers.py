"""Numeric expressions that return null for undefined results, instead of errors or floating-point noise."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    covar_pop,
    greatest,
    isnotnull,
    least,
    lit,
    log2,
    rint,
    stddev_pop,
    try_divide,
    when,
)

from moodtape.functions.columns import ColumnOrName, as_column
from moodtape.settings import DECIMALS


def round_for_comparison(value: ColumnOrName) -> Column:
    """Round ``value`` so that floating-point noise doesn't break ties in comparisons."""
    return F.round(value, DECIMALS)


def clamp(value: ColumnOrName, low: float, high: float) -> Column:
    """Clamp ``value`` to the bounds. Unlike ``least`` and ``greatest``, this propagates nulls."""
    return when(isnotnull(value), greatest(lit(low), least(lit(high), value)))


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide, returning null if the denominator is zero within floating-point tolerance."""
    return when(
        F.abs(denominator) > 10.0**-DECIMALS, try_divide(numerator, denominator)
    )


def percent_change(previous: ColumnOrName, current: ColumnOrName) -> Column:
    """Return the percent change, or null if either value is null or ``previous`` is zero."""
    return (try_divide(current, previous) - 1) * 100


def correlation(x: ColumnOrName, y: ColumnOrName) -> Column:
    """Aggregate function: return the Pearson correlation of non-null pairs, or null if either side is constant."""
    x, y = as_column(x), as_column(y)
    x, y = when(y.isNotNull(), x), when(x.isNotNull(), y)
    both_vary = (round_for_comparison(F.min(x)) < round_for_comparison(F.max(x))) & (
        round_for_comparison(F.min(y)) < round_for_comparison(F.max(y))
    )
    return when(both_vary, try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y)))


def double_bits(value: ColumnOrName) -> Column:
    """Return the IEEE 754 bits of a positive, finite double as an integer. The encoding preserves sort order."""
    number = as_column(value)
    nearest_exponent = greatest(rint(log2(number)), lit(-1021.0))
    exponent = nearest_exponent - (number < F.pow(2.0, nearest_exponent)).cast("double")
    return (exponent + 1022).cast("long") * 2**52 + (
        number / F.pow(2.0, exponent) * 2.0**52
    ).cast("long")


def parse_price(text: ColumnOrName) -> Column:
    """Parse a plain positive decimal. Returns null if it has a sign, exponent, separators or padding."""
    text = as_column(text)
    price = text.try_cast("double")
    return when(
        (price > 0) & (price < math.inf) & text.rlike(r"\A\d+(?:\.\d+)?\z"), price
    )


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(value) < math.inf, value)
