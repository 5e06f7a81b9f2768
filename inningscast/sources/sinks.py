"""Write-once Parquet sinks. Nothing is overwritten or deleted; an existing path is an error."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inningscast.session import default_settings

OUTCOME = "outcome"
ACCEPTED = "accepted"
QUARANTINED = "quarantined"

# Each open file buffers at most one row group. Above this limit, a task sorts its remaining rows.
MAX_CONCURRENT_WRITERS = 4


def unsorted_writes(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily let each task write to several output partitions concurrently.

    By default, a task buffers and sorts all its rows first, even for just two partitions.
    """
    return default_settings(
        spark, {"spark.sql.maxConcurrentOutputFileWriters": MAX_CONCURRENT_WRITERS}
    )


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` as a new Parquet table and read it back."""
    with unsorted_writes(df.sparkSession):
        df.write.partitionBy(*partition_by).parquet(path, mode="errorifexists")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_accepted(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table, excluding any quarantined rows."""
    df = spark.read.parquet(path)
    if OUTCOME not in df.columns:
        return df
    return df.filter(F.col(OUTCOME) == ACCEPTED).drop(OUTCOME)


class ValidationResult(NamedTuple):
    """The rows that passed validation and the rows that were quarantined."""

    accepted: DataFrame
    quarantined: DataFrame


@dataclass(frozen=True)
class ValidationSink:
    """A sink for accepted and quarantined rows, each with its own list of columns.

    Rows are partitioned into ``outcome=accepted`` and ``outcome=quarantined``, so both outputs are
    written in a single pass over the input and published in a single commit.
    """

    accepted: Sequence[str]
    quarantined: Sequence[str]

    def route(self, df: DataFrame, is_valid: Column) -> DataFrame:
        """Add each row's ``outcome`` and null out the columns used only by the other outcome."""
        output_cols = [
            F.when(is_valid, F.col(name) if name in self.accepted else None)
            .otherwise(F.col(name) if name in self.quarantined else None)
            .alias(name)
            for name in dict.fromkeys([*self.accepted, *self.quarantined])
        ]
        return df.select(
            *output_cols,
            F.when(is_valid, ACCEPTED).otherwise(QUARANTINED).alias(OUTCOME),
        )

    def split(self, routed_df: DataFrame) -> ValidationResult:
        """Split routed rows into accepted and quarantined DataFrames."""
        return ValidationResult(
            routed_df.filter(F.col(OUTCOME) == ACCEPTED).select(*self.accepted),
            routed_df.filter(F.col(OUTCOME) == QUARANTINED).select(*self.quarantined),
        )

    def write(self, df: DataFrame, is_valid: Column, path: str) -> ValidationResult:
        """Write accepted and quarantined rows under ``path`` and read them back."""
        return self.split(write_table(self.route(df, is_valid), path, [OUTCOME]))
