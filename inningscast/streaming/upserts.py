"""Micro-batch upserts and compaction on plain Parquet."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from inningscast.operators.joins import MaterializedTable, filter_by_keys
from inningscast.operators.versions import get_latest_versions
from inningscast.sources.commits import CommitStore

BATCH = "batch_id"

# Every 8th commit compacts the previous 7, every 64th the previous 63, and so on.
MERGE_FACTOR = 8


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table that returns the row with the highest ``version`` for each key.

    Each batch writes only its own changes, and versions are resolved at read time. With tiered
    compaction, both the number of directories read and the number of times a row is rewritten
    grow logarithmically with the number of batches.

    Attributes:
        commits: The underlying commit store.
        schema: The table schema, as a DDL string.
        keys: The primary key columns. The first is an integer that the files are sorted by.
        version: The column that orders rows with the same key. Defaults to the batch ID.
    """

    commits: CommitStore
    schema: str
    keys: Sequence[str]
    version: str = BATCH

    def upsert(self, rows: DataFrame, batch_id: int) -> None:
        """Upsert one batch. Batch IDs must be consecutive from 0; replaying a batch is a no-op."""
        columns = StructType.fromDDL(self.schema).names
        changes = rows.select(*columns, F.lit(batch_id).cast("bigint").alias(BATCH))
        if commit_numbers := commits_to_compact(batch_id):
            changes = changes.unionByName(self._stored(commit_numbers))
        latest_df = get_latest_versions(changes, self.keys, self.version)
        self.commits.write(batch_id, latest_df.sortWithinPartitions(*self.keys))

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._current(self.commits.next_number() - 1)

    def lookup(self, wanted: MaterializedTable, batch_id: int) -> DataFrame:
        """Return rows as of ``batch_id`` whose leading key columns match a row in ``wanted``."""
        return self._current(batch_id, wanted)

    def superseded(self) -> list[str]:
        """Return the directories superseded by compaction, for a retention job to delete."""
        return superseded_commits(self.commits)

    def _current(
        self, batch_id: int, wanted: MaterializedTable | None = None
    ) -> DataFrame:
        live_numbers = live_commits(batch_id)
        rows = self._stored(live_numbers)
        if wanted is not None:
            rows = filter_by_keys(rows, wanted)
        if len(live_numbers) > 1:
            rows = get_latest_versions(rows, self.keys, self.version)
        return rows.drop(BATCH)

    def _stored(self, numbers: Collection[int]) -> DataFrame:
        return self.commits.read(f"{self.schema}, {BATCH} bigint", numbers)


def live_commits(batch_id: int) -> list[int]:
    """Return the commit numbers that cover batches 0 through ``batch_id``, newest first."""
    live_numbers = []
    remaining = batch_id + 1
    span = 1
    while remaining > 0:
        while remaining % (span * MERGE_FACTOR) == 0:
            span *= MERGE_FACTOR
        live_numbers.append(remaining - 1)
        remaining -= span
    return live_numbers


def commits_to_compact(batch_id: int) -> set[int]:
    """Return the numbers of the earlier commits to compact into the commit for ``batch_id``."""
    return set(live_commits(batch_id - 1)) - set(live_commits(batch_id))


def superseded_commits(commits: CommitStore) -> list[str]:
    """Return the paths of all commits that have been compacted into a later commit."""
    paths = commits.paths()
    live_numbers = live_commits(max(paths, default=-1))
    return [
        path for number, path in sorted(paths.items()) if number not in live_numbers
    ]
