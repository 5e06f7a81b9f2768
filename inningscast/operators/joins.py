"""Lookup joins that check table size before broadcasting, since lookups grow with the data."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from inningscast.functions.logic import all_of, any_of
from inningscast.functions.names import named
from inningscast.workspace import truncate_lineage

BROADCAST_CONFIG_KEY = "spark.inningscast.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 * 2**20
_FIELD_BYTES = 8

# Key filters push down at most this many ranges, each spanning at most 2**_RANGE_BITS keys.
_MAX_RANGES = 64
_RANGE_BITS = 12


@dataclass(frozen=True)
class MaterializedTable:
    """A materialized DataFrame with its row count and estimated in-memory size."""

    rows: DataFrame
    row_count: int
    byte_count: int

    @property
    def is_small(self) -> bool:
        """Whether the table fits within the broadcast threshold."""
        threshold = self.rows.sparkSession.conf.get(
            BROADCAST_CONFIG_KEY, str(DEFAULT_BROADCAST_BYTES)
        )
        return self.byte_count <= int(threshold)

    def select(self, *columns: str) -> MaterializedTable:
        """Select ``columns``, keeping the full table's size as an upper bound."""
        return replace(self, rows=self.rows.select(*columns))

    def for_join(self) -> DataFrame:
        """Return the DataFrame with a broadcast hint if small, otherwise a sort-merge hint.

        Materialized rows enter a sort-merge join through a plain shuffle, the plan shape that
        adaptive query execution needs to split a skewed key on the other side across tasks.
        """
        return self.rows.hint("broadcast" if self.is_small else "merge")


def materialize_with_size(df: DataFrame) -> MaterializedTable:
    """Materialize ``df`` once and compute its row count and estimated size."""
    materialized_df = truncate_lineage(df)
    return MaterializedTable(
        materialized_df, *materialized_df.agg(*size_aggregates(materialized_df)).first()
    )


def size_aggregates(df: DataFrame) -> list[Column]:
    """Build the ``row_count`` and ``byte_count`` aggregate expressions."""
    row_bytes = sum(
        _estimate_bytes(named(field.name), field.dataType) for field in df.schema
    )
    return [
        F.count("*").alias("row_count"),
        F.coalesce(F.sum(F.lit(row_bytes)), F.lit(0)).alias("byte_count"),
    ]


def join_lookup(
    df: DataFrame,
    lookup: MaterializedTable,
    join_keys: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join ``df`` to a lookup table that is unique on ``join_keys``."""
    return df.join(lookup.for_join(), list(join_keys), how)


def filter_by_keys(df: DataFrame, key_table: MaterializedTable) -> DataFrame:
    """Semi-join a large table to ``key_table``, whose columns are the integer join keys.

    Range predicates covering the keys are also pushed down to the scan, which can then skip most
    of the data if the table is stored in key order.
    """
    join_keys = key_table.rows.columns
    bounds = [F.array(F.min(key), F.max(key)).alias(key) for key in join_keys]
    key_buckets = key_table.rows.groupBy(F.shiftright(join_keys[0], _RANGE_BITS))
    key_ranges = key_buckets.agg(*bounds).take(_MAX_RANGES + 1)
    if len(key_ranges) > _MAX_RANGES:
        key_ranges = key_table.rows.agg(*bounds).collect()
    range_filter = any_of(
        all_of(F.col(key).between(*row[key]) for key in join_keys) for row in key_ranges
    )
    return join_lookup(
        df.filter(range_filter), key_table, join_keys, "left_semi"
    ).select(*df.columns)


def _estimate_bytes(value: Column, data_type: DataType) -> Column | int:
    """Estimate the byte size of a scalar, array or struct, assuming equal-sized array elements."""
    if isinstance(data_type, StringType):
        return _FIELD_BYTES + F.coalesce(F.octet_length(value), F.lit(0))
    if isinstance(data_type, ArrayType):
        item_bytes = _estimate_bytes(F.get(value, 0), data_type.elementType)
        return (
            _FIELD_BYTES
            + F.coalesce(F.array_size(value).cast("bigint"), F.lit(0)) * item_bytes
        )
    if isinstance(data_type, StructType):
        return _FIELD_BYTES + sum(
            _estimate_bytes(value[field.name], field.dataType) for field in data_type
        )
    return _FIELD_BYTES
