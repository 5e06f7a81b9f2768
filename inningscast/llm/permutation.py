"""A keyed pseudo-random permutation of ``0 .. size - 1``, as a Spark SQL expression.

Uses a Feistel network with cycle walking (Black and Rogaway, "Ciphers with arbitrary finite
domains", 2002). Each row's position is computed arithmetically, with no sort or lookup table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from inningscast.llm.columns import integer_divide

FEISTEL_ROUNDS = 8


def permute(index: Column, size: Column, key: Column) -> Column:
    """Return the position of ``index`` in the permutation selected by ``key``."""
    radix = _feistel_radix(size)

    def apply_round(value: Column, round_index: Column) -> Column:
        left = integer_divide(value, radix)
        right = value % radix
        return right * radix + F.pmod(
            left + F.xxhash64(key, round_index, right) % radix, radix
        )

    return _cycle_walk(index, size, apply_round, range(FEISTEL_ROUNDS))


def unpermute(position: Column, size: Column, key: Column) -> Column:
    """Return the index that :func:`permute` maps to ``position``."""
    radix = _feistel_radix(size)

    def invert_round(value: Column, round_index: Column) -> Column:
        left = integer_divide(value, radix)
        right = value % radix
        return (
            F.pmod(right - F.xxhash64(key, round_index, left) % radix, radix) * radix
            + left
        )

    return _cycle_walk(position, size, invert_round, reversed(range(FEISTEL_ROUNDS)))


def _feistel_radix(size: Column) -> Column:
    """Return the smallest radix whose two digits (the Feistel halves) cover ``size`` values."""
    return F.greatest(F.ceil(F.sqrt(size)), F.lit(1))


def _cycle_walk(
    start: Column, size: Column, round_fn: Callable[..., Column], rounds: Iterable[int]
) -> Column:
    """Apply the Feistel network until the value is below ``size`` again.

    A walk visits each out-of-range value at most once. There are fewer than ``2 * sqrt(size) + 1``
    such values, which bounds both the walk length and the number of rows that need cycle walking.
    """
    round_indices = F.lit(list(rounds))

    def apply_network(value: Column) -> Column:
        return F.aggregate(round_indices, value, round_fn)

    def step(value: Column, _: Column) -> Column:
        return F.when(value < size, value).otherwise(apply_network(value))

    def walk_until_in_range(value: Column) -> Column:
        out_of_range_values = F.sequence(
            size.cast("long"), _feistel_radix(size) * _feistel_radix(size) - 1
        )
        return F.when(
            value >= size, F.aggregate(out_of_range_values, value, step)
        ).otherwise(value)

    return F.aggregate(round_indices, start.cast("long"), round_fn, walk_until_in_range)
