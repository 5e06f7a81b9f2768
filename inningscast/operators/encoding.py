"""Categorical encoding: integer codes, one-hot columns and sparse vector indices."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inningscast.functions.names import named
from inningscast.operators.columns import select_columns
from inningscast.operators.joins import MaterializedTable, join_lookup, size_aggregates
from inningscast.operators.sequences import add_row_numbers
from inningscast.workspace import truncate_lineage

MAX_INDICATOR_COLUMNS = 1024


def indicators(column: str, levels: Sequence[str]) -> dict[str, Column]:
    """Build a 0/1 column ``<column>_<level>`` per level. Other values encode as all zeros."""
    return {
        f"{column}_{level}": named(column).eqNullSafe(level).cast("int")
        for level in levels
    }


@dataclass(frozen=True)
class Vocabulary:
    """Distinct non-null values of categorical columns, indexed from 0 in code-point order.

    Player name cardinality grows with the data, so each column's levels are stored in a
    ``(<column>, <column>_code)`` lookup table and applied with a join.
    """

    levels: Mapping[str, MaterializedTable]

    @classmethod
    def learn(cls, df: DataFrame, columns: Sequence[str]) -> Vocabulary:
        """Fit a vocabulary for all ``columns`` in a single scan."""
        values_df = select_columns(df, columns).unpivot([], None, "column", "value")
        codes_df = truncate_lineage(
            add_row_numbers(values_df.dropna().distinct(), "column", ["value"], "code")
        )
        sizes_df = codes_df.groupBy("column").agg(
            *size_aggregates(codes_df.drop("column"))
        )
        sizes = {column: size for column, *size in sizes_df.collect()}

        def build_lookup(name: str) -> MaterializedTable:
            lookup_df = (
                codes_df.filter(F.col("column") == name)
                .drop("column")
                .toDF(name, f"{name}_code")
            )
            return MaterializedTable(lookup_df, *sizes.get(name, (0, 0)))

        return cls({name: build_lookup(name) for name in columns})

    @property
    def width(self) -> int:
        """Total number of levels across all columns."""
        return sum(levels.row_count for levels in self.levels.values())

    def indicator_names(self) -> DataFrame:
        """Return each indicator's name, ``<column>_<value>``, and ``position`` in its column."""
        name_dfs = [
            levels.rows.select(
                F.lit(name).alias("column_name"),
                named(f"{name}_code").alias("position"),
                F.concat(F.lit(f"{name}_"), named(name)).alias("indicator"),
            )
            for name, levels in self.levels.items()
        ]
        return reduce(DataFrame.union, name_dfs)

    def with_codes(self, df: DataFrame) -> DataFrame:
        """Add ``<column>_code`` for each column; null and unseen values get a null code."""
        encoded_df = df
        for name, levels in self.levels.items():
            encoded_df = join_lookup(encoded_df, levels, [name])
        return select_columns(encoded_df, [*df.columns, *self._code_names()])

    def with_slots(self, df: DataFrame) -> DataFrame:
        """Add ``<column>_slot``, each column's active index in a sparse vector of size ``width``.

        The vector concatenates the one-hot encodings of all columns.
        """
        slot_columns, offset = {}, 0
        for name, levels in self.levels.items():
            slot_columns[f"{name}_slot"] = named(f"{name}_code") + offset
            offset += levels.row_count
        return self.with_codes(df).withColumns(slot_columns).drop(*self._code_names())

    def with_bits(self, df: DataFrame) -> DataFrame:
        """Add ``<column>_bits``, each column's one-hot encoding as a string of 0s and 1s."""

        def to_bit_string(name: str) -> Column:
            zeros = F.repeat(F.lit("0"), self.levels[name].row_count)
            position = named(f"{name}_code").cast("int") + 1
            return F.coalesce(F.overlay(zeros, F.lit("1"), position), zeros)

        bit_columns = {f"{name}_bits": to_bit_string(name) for name in self.levels}
        return self.with_codes(df).withColumns(bit_columns).drop(*self._code_names())

    def with_indicators(self, df: DataFrame) -> DataFrame:
        """Replace each column with one 0/1 column per level. For small vocabularies only."""
        if self.width > MAX_INDICATOR_COLUMNS:
            raise ValueError(
                f"{self.width} levels are too many for a column each; use with_slots"
            )
        indicator_columns = {}
        for name, levels in self.levels.items():
            indicator_columns |= indicators(
                name, sorted(value for value, _ in levels.rows.collect())
            )
        return df.withColumns(indicator_columns).drop(*self.levels)

    def _code_names(self) -> list[str]:
        return [f"{name}_code" for name in self.levels]
