"""Least squares from a Gram matrix: the sums of pairwise products of ``(1, features..., label)``.

In floating point, one extreme outlier would wipe out the contribution of every other row, so only
values of moderate magnitude are summed as floats. Large offsets are applied as exact fractions, and
the small linear system is solved at a precision chosen from the magnitude of its entries. The first
coefficient is the intercept.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal, localcontext
from fractions import Fraction

import numpy as np
from numpy.typing import ArrayLike

# Each value is split into an offset (the nearest multiple of this) and a small remainder.
MAGNITUDE_THRESHOLD = 1024

# A centred sum of squares below this fraction of the floating-point sum of squares is treated as
# rounding noise.
NOISE_TOLERANCE = Fraction(1, 10**11)
_EPSILON = Fraction(np.finfo(float).eps)
_GUARD_DIGITS = 30


@dataclass(frozen=True, eq=False)
class GramMatrix:
    """A Gram matrix, stored as exact fractions in ``products``.

    ``rounded`` holds the part of each column's sum of squares that is subject to rounding error.
    """

    products: np.ndarray
    rounded: np.ndarray

    @classmethod
    def of_sums(cls, sums: ArrayLike, offsets: Sequence[float] = ()) -> GramMatrix:
        """Build from floating-point product sums computed after subtracting ``offsets``."""
        products = _to_fractions(sums)
        rounded = products.diagonal().copy()
        if any(offsets):
            shift = _to_fractions([0, *offsets])
            products = products + np.outer(shift, products[0])
            products = products + np.outer(products[:, 0], shift)
        return cls(products, rounded)

    @classmethod
    def of_rows(cls, rows: np.ndarray) -> GramMatrix:
        """Build from a few rows of any magnitude, allowing for last-digit error in each value."""
        products = np.zeros((rows.shape[1],) * 2, object)
        for row in rows:
            nonzero = np.flatnonzero(row)
            products[np.ix_(nonzero, nonzero)] += np.outer(
                *[_to_fractions(row[nonzero])] * 2
            )
        return cls(products, products.diagonal() * _EPSILON)

    @classmethod
    def of_cells(
        cls, cells: Iterable[Mapping], blocks: int, levels: int, numbers: int
    ) -> GramMatrix:
        """Build from sums per combination of category ``codes``, expanded to one-hot columns."""
        width = blocks * levels + numbers + 2
        cell_width = numbers + 2
        total = cls(np.zeros((width, width), object), np.zeros(width, object))
        for cell in (cell for cell in cells if cell["sums"][0] is not None):
            codes = [
                (block, code)
                for block, code in enumerate(cell["codes"])
                if code is not None
            ]
            indicator_indices = [
                0,
                *(1 + block * levels + code for block, code in codes),
            ]
            indices = [*indicator_indices, *range(width - cell_width + 1, width)]
            cell_gram = cls.of_sums(
                np.reshape(cell["sums"], (cell_width, cell_width)), cell["offsets"]
            )
            expanded = cell_gram.take(
                [0] * len(indicator_indices) + list(range(1, cell_width))
            )
            total.products[np.ix_(indices, indices)] += expanded.products
            total.rounded[indices] += expanded.rounded
        return total

    def __add__(self, other: GramMatrix) -> GramMatrix:
        return GramMatrix(self.products + other.products, self.rounded + other.rounded)

    def take(self, indices: Sequence[int]) -> GramMatrix:
        """Return the Gram matrix of the columns at ``indices``."""
        return GramMatrix(
            self.products[np.ix_(indices, indices)], self.rounded[indices]
        )

    @property
    def weight(self) -> Fraction:
        """The number of rows, or the sum of their weights."""
        return self.products[0, 0]

    def centred(self) -> np.ndarray:
        """Return the scatter matrix (mean-centred product sums) of the features and label.

        Entries for a constant column are exactly 0.
        """
        sums = self.products[0, 1:]
        scatter = self.products[1:, 1:] - np.outer(sums, sums / self.weight)
        is_constant = scatter.diagonal() <= NOISE_TOLERANCE * self.rounded[1:]
        scatter[is_constant], scatter[:, is_constant] = 0, 0
        return scatter

    def solve(self) -> np.ndarray:
        """Return the least-squares fit with minimum-norm slopes and an unconstrained intercept."""
        scatter = self.centred()
        with localcontext() as context:
            digits = _GUARD_DIGITS + len(str(int(max(scatter.diagonal()))))
            context.prec = 2 * digits
            tolerances = NOISE_TOLERANCE * self.rounded[1:-1] + scatter.diagonal()[
                :-1
            ] * Fraction(1, 10**digits)
            reduced, is_pivot = _gauss_jordan_eliminate(
                _to_decimals(scatter[:-1]), _to_decimals(tolerances)
            )
            slopes = reduced[:, -1] * is_pivot
            # Each linearly dependent column adds a null-space direction, which is projected out.
            pivot_rows = reduced[:, :-1] * is_pivot[:, None]
            null_basis = (pivot_rows - np.eye(len(is_pivot), dtype=int))[:, ~is_pivot]
            system = null_basis.T @ np.column_stack([null_basis, slopes])
            slopes -= (
                null_basis
                @ _gauss_jordan_eliminate(system, [Decimal("0.5")] * len(system))[0][
                    :, -1
                ]
            )
            means = _to_decimals(self.products[0, 1:] / self.weight)
            return np.array([means[-1] - means[:-1] @ slopes, *slopes], float)

    def rmse(self, coefficients: ArrayLike) -> float:
        """Return the root mean squared error of ``coefficients`` on the aggregated rows."""
        residual_coefs = _to_fractions([*np.negative(coefficients), 1.0])
        bias = self.products[0] @ residual_coefs / self.weight
        centred_sse = residual_coefs[1:] @ self.centred() @ residual_coefs[1:]
        # For an exact fit the terms cancel, and the square root would amplify the rounding error.
        if centred_sse <= 64 * _EPSILON * (residual_coefs[1:] ** 2 @ self.rounded[1:]):
            centred_sse = 0
        return float(_to_decimals(centred_sse / self.weight + bias**2).sqrt())


def _to_fractions(values: ArrayLike) -> np.ndarray:
    return np.frompyfunc(Fraction, 1, 1)(values)


def _to_decimals(fractions: ArrayLike) -> np.ndarray:
    return np.frompyfunc(lambda x: Decimal(x.numerator) / x.denominator, 1, 1)(
        fractions
    )


def _gauss_jordan_eliminate(
    system: np.ndarray, tolerances: Sequence[Decimal]
) -> tuple[np.ndarray, np.ndarray]:
    """Run Gauss-Jordan elimination and return the reduced system and a mask of its pivots.

    Each step pivots on the diagonal entry that exceeds its tolerance by the largest factor.
    """
    is_pivot = np.zeros(len(system), bool)
    while candidates := [
        k for k in np.flatnonzero(~is_pivot) if system[k, k] > tolerances[k]
    ]:
        pivot = max(candidates, key=lambda k: system[k, k] / tolerances[k])
        row = system[pivot] / system[pivot, pivot]
        system = system - np.outer(system[:, pivot], row)
        system[pivot], is_pivot[pivot] = row, True
    return system, is_pivot
