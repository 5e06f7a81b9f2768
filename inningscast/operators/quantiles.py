"""Approximate quantiles from sketches and exact quantiles from integer frequency tables.

Pre-aggregating to value counts shrinks each group before the shuffle, so no task has to buffer a
whole group, as it would with Spark's exact ``percentile``.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inningscast.operators.sequences import add_window_sums
from inningscast.workspace import truncate_lineage

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def approx_quantiles(column: str, probabilities: Mapping[str, float]) -> list[Column]:
    """Build a named quantile aggregate per probability, all sharing one bounded-size sketch."""
    estimates = F.percentile_approx(
        column, list(probabilities.values()), QUANTILE_ACCURACY
    )
    return [estimates[index].alias(name) for index, name in enumerate(probabilities)]


def add_cumulative_frequencies(
    frequencies: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    """Prepare a ``(*group_keys, value, frequency)`` table for the exact quantile aggregates.

    Adds ``at_or_below``, each value's cumulative frequency within its group, and ``group_size``.
    """
    return add_window_sums(
        truncate_lineage(frequencies),
        group_keys,
        "value",
        running={"at_or_below": "frequency"},
        final={"group_size": "frequency"},
    )


def interpolated_quantile(probability: float) -> Column:
    """Aggregate to the linearly interpolated value at position ``probability * (n - 1)``."""
    position = (F.col("group_size") - 1) * probability
    lower = _min_value_where(F.col("at_or_below") > F.floor(position)).cast("double")
    upper = _min_value_where(F.col("at_or_below") > F.ceil(position)).cast("double")
    return lower + (upper - lower) * F.max(position - F.floor(position))


def discrete_quantile(probability: Fraction) -> Column:
    """Aggregate to the smallest value whose cumulative proportion is at least ``probability``."""
    return _min_value_where(_reaches_quantile(F.col("at_or_below"), probability))


def between_quantiles(low: Fraction, high: Fraction) -> Column:
    """Check whether a row's value lies between two discrete quantiles, inclusive."""
    cumulative_count = F.col("at_or_below")
    return _reaches_quantile(cumulative_count, low) & ~_reaches_quantile(
        cumulative_count - F.col("frequency"), high
    )


def _reaches_quantile(row_count: Column, probability: Fraction) -> Column:
    """Check the quantile threshold using integers, as ``0.07 * 100`` is not 7 in floating point."""
    threshold = F.col("group_size") * probability.numerator
    return (row_count > 0) & (row_count * probability.denominator >= threshold)


def _min_value_where(condition: Column) -> Column:
    return F.min(F.when(condition, F.col("value")))
