"""Numeric expressions that safely handle NaN, infinity and overflow."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(value: Column) -> Column:
    """Check whether ``value`` is neither NaN nor infinite.

    Spark orders NaN above infinity, so two comparisons exclude it, and both push down to Parquet.
    """
    return (value > -math.inf) & (value < math.inf)


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), value)


def truncate(value: Column) -> Column:
    """Truncate ``value`` toward zero; null if the result does not fit a bigint."""
    return value.try_cast("bigint")


def bin_start(value: Column, width: int) -> Column:
    """Round ``value`` down to a multiple of ``width``."""
    return F.try_multiply(F.floor(value / width), F.lit(width))
