"""Partitioning of each group's probe-to-member comparisons into tiles of bounded size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inningscast.operators.joins import join_lookup, materialize_with_size


def assign_tiles(
    df: DataFrame,
    keys: Sequence[str],
    id_cols: Sequence[str],
    member_limit: int | None,
    probe_limit: int,
    weight: Column | None = None,
) -> DataFrame:
    """Add ``tile`` so that each probe-member pair with the same ``keys`` shares exactly one tile.

    The ``is_probe`` column distinguishes the two sides. If either side of a group exceeds its
    weight limit, each side is split by a hash of ``id_cols`` and replicated once per slice of the
    other side. Even for hot keys, a tile stays roughly within the two limits. ``weight`` defaults
    to 1 per row. ``df`` is evaluated twice, the first time to compute the group weights.
    """
    is_probe, weight = F.col("is_probe"), F.lit(1) if weight is None else weight

    def count_slices(condition: Column, limit: int | None) -> Column:
        num_slices = (
            F.ceil(F.sum(F.when(condition, weight)) / limit) if limit else F.lit(1)
        )
        return F.greatest(num_slices, F.lit(1)).cast("long")

    slice_counts_df = df.groupBy(*keys).agg(
        count_slices(~is_probe, member_limit).alias("member_slices"),
        count_slices(is_probe, probe_limit).alias("probe_slices"),
    )
    oversized_groups = materialize_with_size(
        slice_counts_df.filter("member_slices > 1 OR probe_slices > 1")
    )
    if not oversized_groups.row_count:
        return df.withColumn("tile", F.lit(0).cast("long"))

    member_slices, probe_slices = (
        F.coalesce(name, F.lit(1)) for name in ("member_slices", "probe_slices")
    )
    slice_index = F.pmod(
        F.xxhash64(*id_cols), F.when(is_probe, probe_slices).otherwise(member_slices)
    )
    grid_row = F.sequence(
        slice_index * member_slices, (slice_index + 1) * member_slices - 1
    )
    grid_column = F.sequence(
        slice_index, probe_slices * member_slices - 1, member_slices
    )
    tile = F.explode(F.when(is_probe, grid_row).otherwise(grid_column))
    return join_lookup(df, oversized_groups, keys).select(
        *df.columns, tile.alias("tile")
    )
