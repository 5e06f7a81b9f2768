"""Batch and streaming readers for a directory of Parquet tables."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from inningscast.rules import MAX_TEAMS, Rules
from inningscast.schemas import TABLE_SCHEMAS

# Input bytes per core in each micro-batch when a stream is processing a backlog.
BATCH_BYTES_PER_CORE = 256 * 2**20


@dataclass(frozen=True)
class Tables:
    """Reads the tables in ``folder``, each a file or directory named ``<name>.parquet``."""

    spark: SparkSession
    folder: str

    def read(self, name: str) -> DataFrame:
        """Read a table with its stored schema, so that using a missing column raises an error."""
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")

    def stream(self, name: str) -> DataFrame:
        """Stream a table's existing and new files using its declared schema."""
        # The file source rejects a path to a single file, but accepts a glob that matches it.
        pattern = f"{self.folder}/{{{name}.parquet}}"
        return file_stream(self.spark).schema(TABLE_SCHEMAS[name]).parquet(pattern)

    @cached_property
    def rules(self) -> Rules:
        """The default rules for the allowed teams in the ``teams`` table."""
        return Rules(allowed_teams(self.read("teams")))


def file_stream(spark: SparkSession) -> DataStreamReader:
    """Return a stream reader that limits micro-batch size and accepts files of any age.

    By default, Spark skips newly arrived files with a modification time more than a week old.
    """
    return spark.readStream.options(
        maxBytesPerTrigger=BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism,
        maxFileAge="36500d",
    )


def allowed_teams(teams: DataFrame) -> tuple[str, ...]:
    """Return the team names marked ``allowed``. Raise if there are more than ``MAX_TEAMS``."""
    rows = teams.filter("allowed").select("team").take(MAX_TEAMS + 1)
    if len(rows) > MAX_TEAMS:
        raise ValueError(f"The register allows more than {MAX_TEAMS} teams")
    return tuple(row.team for row in rows)
