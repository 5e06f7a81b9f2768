"""Sufficient statistics for linear regression.

They need one aggregation with map-side combining, stay small at any row count, and are additive.
One scan therefore serves any number of fits: on feature subsets, folds, seasons or a stream.
"""

from __future__ import annotations

import math
import pickle
from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inningscast.models.features import FeatureSpace
from inningscast.models.kernels.gram import MAGNITUDE_THRESHOLD, GramMatrix
from inningscast.rules import LABEL

# Above this limit, cells are aggregated on the executors instead of being collected to the driver.
# Reaching it takes thousands of distinct extreme values.
MAX_COLLECTED_CELLS = 5000


def product_sums(
    rows: DataFrame,
    space: FeatureSpace,
    group_cols: Sequence[str] = (),
    label: str = LABEL,
    weight: str = "1D",
) -> DataFrame:
    """Sum the pairwise products of ``(1, numbers..., label)`` for each combination of teams.

    One-hot columns are constant within each group (a cell), so their products can be derived from
    these sums: a row costs 28 additions instead of 276 for the full feature vector. Large values
    are grouped into separate cells by their ``offsets`` and only the remainders are summed, so an
    outlier cannot cause precision loss for other rows. The result has ``group_cols``, ``codes``,
    ``offsets`` and ``sums``, a flattened square matrix. Supports batch and streaming DataFrames.
    """
    value_cols = (*space.numbers, label)
    factors = ["1D", *(f"({name} - {name}_offset)" for name in value_cols)]
    products = (
        f"sum({weight} * {factors[min(i, j)]} * {factors[max(i, j)]})"
        for i in range(len(factors))
        for j in range(len(factors))
    )
    codes = {
        f"{name}_code": code
        for name, code in zip(space.team_columns, space.team_codes())
    }
    offsets = {
        f"{name}_offset": F.rint(F.col(name) / MAGNITUDE_THRESHOLD)
        * MAGNITUDE_THRESHOLD
        for name in value_cols
    }
    return (
        rows.withColumns(codes | offsets)
        .groupBy(*group_cols, *codes, *offsets)
        .agg(F.expr(f"array({', '.join(products)}) AS sums"))
        .select(
            *group_cols,
            F.array(*codes).cast("array<int>").alias("codes"),
            F.array(*offsets).alias("offsets"),
            "sums",
        )
    )


@dataclass(frozen=True, eq=False)
class Moments:
    """The Gram matrix of ``(1, features..., label)`` over a set of rows."""

    space: FeatureSpace
    gram: GramMatrix

    @classmethod
    def of(cls, rows: DataFrame, space: FeatureSpace) -> Moments:
        """Compute the moments of ``rows`` in one scan."""
        return cls.from_cells(product_sums(rows, space), space)

    @classmethod
    def by(
        cls, key: str, rows: DataFrame, space: FeatureSpace
    ) -> dict[Hashable, Moments]:
        """Compute moments per value of a low-cardinality ``key``, such as season, in one scan."""
        partials = defaultdict(list)
        for value, gram in _partial_grams(product_sums(rows, space, [key]), space, key):
            partials[value].append(cls(space, gram))
        return {value: cls.pooled(partials[value], space) for value in sorted(partials)}

    @classmethod
    def from_cells(cls, cells_df: DataFrame, space: FeatureSpace) -> Moments:
        """Build moments by aggregating all output rows of :func:`product_sums`."""
        return cls.pooled(
            (cls(space, gram) for _, gram in _partial_grams(cells_df, space)), space
        )

    @classmethod
    def pooled(cls, partials: Iterable[Moments], space: FeatureSpace) -> Moments:
        """Merge ``partials`` into the moments of their combined rows."""
        return cls(
            space,
            sum((part.gram for part in partials), make_gram_aggregator(space)([])),
        )

    @property
    def row_count(self) -> int:
        """The number of rows aggregated."""
        return round(self.gram.weight)

    def restricted(self, space: FeatureSpace) -> Moments:
        """Return the moments of the same rows for a subset of the features."""
        indices = [0, *(1 + self.space.names.index(name) for name in space.names), -1]
        return Moments(space, self.gram.take(indices))

    def label_correlations(self) -> dict[str, float | None]:
        """Return each feature's Pearson correlation with the label.

        The value is ``None`` if the feature or the label is constant.
        """
        if self.row_count < 2:
            return dict.fromkeys(self.space.names)
        scatter = self.gram.centred()
        var_products = scatter.diagonal() * scatter[-1, -1]
        return {
            name: (
                (-1) ** (cov < 0) * math.sqrt(min(cov**2 / var_product, 1))
                if var_product
                else None
            )
            for name, cov, var_product in zip(
                self.space.names, scatter[-1], var_products
            )
        }


def make_gram_aggregator(
    space: FeatureSpace,
) -> Callable[[Iterable[Mapping]], GramMatrix]:
    """Return a picklable function that aggregates :func:`product_sums` rows into a Gram matrix."""
    shape = {"blocks": len(space.team_columns), "levels": len(space.teams)}
    return partial(GramMatrix.of_cells, **shape, numbers=len(space.numbers))


def _partial_grams(
    cells_df: DataFrame, space: FeatureSpace, key: str | None = None
) -> Iterable[tuple[Hashable, GramMatrix]]:
    """Return partial Gram matrices: one per ``key`` value, or per value and task on large input."""
    aggregate_cells = make_gram_aggregator(space)

    def aggregate_by_key(
        chunks: Iterable[Iterable[Mapping]],
    ) -> list[tuple[Hashable, GramMatrix]]:
        totals = defaultdict(partial(aggregate_cells, []))
        for chunk in chunks:
            groups = defaultdict(list)
            for cell in chunk:
                groups[key and cell[key]].append(cell)
            for value, group in groups.items():
                totals[value] += aggregate_cells(group)
        return list(totals.items())

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = aggregate_by_key(batch.to_pylist() for batch in batches)
        yield pa.record_batch({"totals": [cloudpickle.dumps(totals)]})

    collected_cells = cells_df.take(MAX_COLLECTED_CELLS + 1)
    if len(collected_cells) <= MAX_COLLECTED_CELLS:
        return aggregate_by_key([collected_cells])
    partition_results = cells_df.mapInArrow(
        aggregate_partition, "totals binary"
    ).collect()
    return (entry for row in partition_results for entry in pickle.loads(row.totals))
