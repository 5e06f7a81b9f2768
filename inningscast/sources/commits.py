"""Atomic, numbered Parquet commits."""

from __future__ import annotations

import re
import uuid
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from inningscast.frames import create_local_df
from inningscast.sources.sinks import unsorted_writes

_ATTEMPT_PATH_PATTERN = re.compile(
    r"(?P<path>.*/commit=(?P<number>[0-9]+)_[0-9a-f]+)(/_SUCCESS)?"
)
_WILDCARD = re.compile(r"[*?{}\[\]\\]")
_SUCCESS_MARKER_SETTING = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


@dataclass(frozen=True)
class CommitStore:
    """A directory of commits, one per micro-batch or table version.

    Each write attempt uses its own subdirectory, which is committed once Spark writes the
    ``_SUCCESS`` marker. Readers never see partial writes, so a failed job is safe to retry without
    renaming or deleting files. Only one writer per directory is supported at a time.
    """

    spark: SparkSession
    folder: str

    def __post_init__(self) -> None:
        if _WILDCARD.search(self.folder):
            raise ValueError(
                f"Spark would read {self.folder} as a pattern and not find its files"
            )

    def paths(self, numbers: Collection[int] | None = None) -> dict[int, str]:
        """Return the paths of completed commits by number, optionally limited to ``numbers``."""
        number_glob = (
            "*" if numbers is None else "{" + ",".join(map(str, numbers)) + "}"
        )
        return self._attempts(f"commit={number_glob}_*/_SUCCESS")

    def latest(self) -> int | None:
        """Return the latest completed commit number, if any, without checking older commits."""
        attempted_numbers = sorted(self._attempts("commit=*"), reverse=True)
        return next(
            (number for number in attempted_numbers if self.paths([number])), None
        )

    def next_number(self) -> int:
        """Return the latest completed commit number plus one, or 0 if there is none."""
        latest = self.latest()
        return 0 if latest is None else latest + 1

    def write(
        self, number: int, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> bool:
        """Write ``df`` as commit ``number``. Skip and return False if it is already committed."""
        if self.paths([number]):
            return False
        writer = df.write.option(_SUCCESS_MARKER_SETTING, "true").partitionBy(
            *partition_by
        )
        with unsorted_writes(df.sparkSession):
            writer.parquet(f"{self.folder}/commit={number}_{uuid.uuid4().hex}")
        return True

    def read(self, schema: str, numbers: Collection[int] | None = None) -> DataFrame:
        """Read the given commits, which must be complete, or all completed commits by default."""
        paths = self.paths(numbers)
        missing = sorted(set(numbers or ()) - set(paths))
        if missing:
            raise FileNotFoundError(f"{self.folder} lacks the commits {missing}")
        if not paths:
            return create_local_df(self.spark, [], schema)
        reader = self.spark.read.schema(schema).option("basePath", self.folder)
        return reader.parquet(*paths.values()).drop("commit")

    def read_latest(self, schema: str) -> DataFrame:
        """Read the latest completed commit, or return an empty DataFrame if there is none."""
        latest = self.latest()
        return self.read(schema, [] if latest is None else [latest])

    def _attempts(self, pattern: str) -> dict[int, str]:
        matches = map(
            _ATTEMPT_PATH_PATTERN.fullmatch,
            _glob(self.spark, f"{self.folder}/{pattern}"),
        )
        return {int(match["number"]): match["path"] for match in matches if match}


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or directory exists at ``path``, on any Hadoop-compatible filesystem."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def _glob(spark: SparkSession, pattern: str) -> list[str]:
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def _get_filesystem_and_path(spark: SparkSession, path: str) -> tuple:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
