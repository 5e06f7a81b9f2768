"""Ingest CSV exports and upsert them into the archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inningscast.operators.archive import merge_report, upsert_innings
from inningscast.operators.columns import select_columns
from inningscast.operators.csv_records import (
    QUARANTINE_COLUMNS,
    parse_records,
    with_header_layouts,
)
from inningscast.rules import OK
from inningscast.schemas import DELIVERY_COLUMNS, DELIVERY_SCHEMA
from inningscast.sources.commits import CommitStore
from inningscast.sources.csv_files import (
    add_line_numbers,
    read_text,
    stable_file_splits,
)
from inningscast.sources.sinks import OUTCOME, ValidationSink, ValidationResult

_RECORD_SINK = ValidationSink(
    ("file_id", "line_no", *DELIVERY_COLUMNS), QUARANTINE_COLUMNS
)

_INTAKE_SINK = ValidationSink(
    (*DELIVERY_COLUMNS, "merge_no", "file_id"), ("merge_no", *QUARANTINE_COLUMNS)
)
_ARCHIVE_SCHEMA = f"{DELIVERY_SCHEMA}, merge_no int, file_id bigint"
_INTAKE_SCHEMA = (
    f"{_ARCHIVE_SCHEMA}, file string, line_no int, line_text string, status string, "
    f"{OUTCOME} string"
)


def ingest_csv(
    spark: SparkSession, csv_folder: str, output: str, line_ending: str | None = None
) -> ValidationResult:
    """Load all files under ``csv_folder`` into one typed table, using each file's own header.

    Each non-empty data line is either written to that table or quarantined with its file, line
    number, raw text and rejection reason.
    """
    with stable_file_splits(spark):
        records_df = parse_records(
            add_line_numbers(read_text(spark, csv_folder, line_ending))
        )
        return _RECORD_SINK.write(records_df, F.col("status") == OK, output)


class Archive:
    """A deliveries table that supports upserting innings from CSV exports.

    A merge takes effect when its parsed lines are committed under ``intake``. Readers apply those
    commits to the latest snapshot under ``snapshots`` (merge-on-read). Merges are therefore atomic
    and idempotent, so an interrupted merge is safe to retry.
    """

    def __init__(
        self, folder: str, initial: DataFrame, snapshot_every: int = 10
    ) -> None:
        """Open the archive in ``folder``, using ``initial`` as its contents until the first merge.

        A full snapshot is written on the first merge and every ``snapshot_every`` merges after it.
        Other merges write only the incoming records.
        """
        self._spark = initial.sparkSession
        self._initial = select_columns(initial, DELIVERY_COLUMNS)
        self._snapshot_every = snapshot_every
        self._snapshots = CommitStore(self._spark, f"{folder}/snapshots")
        self._intake = CommitStore(self._spark, f"{folder}/intake")

    def deliveries(self) -> DataFrame:
        """Return the deliveries with all committed merges applied."""
        return self._current().select(*DELIVERY_COLUMNS)

    def quarantine(self, merge_no: int | None = None) -> DataFrame:
        """Return the quarantined lines (malformed or missing ``mid``) for one or all merges."""
        merge_numbers = None if merge_no is None else [merge_no]
        return _INTAKE_SINK.split(
            self._intake.read(_INTAKE_SCHEMA, merge_numbers)
        ).quarantined

    def merge_folder(
        self, csv_folder: str, line_ending: str | None = None
    ) -> DataFrame:
        """Merge the exports under ``csv_folder`` and report the outcome for each innings."""
        with stable_file_splits(self._spark):
            text_df = read_text(self._spark, csv_folder, line_ending)
            return self._merge(add_line_numbers(text_df, must_be_ordered=True))

    def merge_lines(self, lines_df: DataFrame) -> DataFrame:
        """Like :meth:`merge_folder`, but for a DataFrame of ``(file_id, line_no, line_text)``."""
        return self._merge(
            with_header_layouts(lines_df).withColumn("file", F.lit(None).cast("string"))
        )

    def _merge(self, lines_df: DataFrame) -> DataFrame:
        before_df = self._current()
        merge_no = self._intake.next_number()
        is_ok = F.col("status") == OK
        status = F.when(is_ok & F.col("mid").isNull(), "no_mid").otherwise(
            F.col("status")
        )
        records_df = parse_records(lines_df).withColumns(
            {"status": status, "merge_no": F.lit(merge_no)}
        )
        self._intake.write(merge_no, _INTAKE_SINK.route(records_df, is_ok), [OUTCOME])

        last_snapshot = self._snapshots.latest()
        if last_snapshot is None or merge_no - last_snapshot >= self._snapshot_every:
            self._snapshots.write(merge_no, self._current())
        return merge_report(before_df, self._current(), merge_no)

    def _current(self) -> DataFrame:
        pending_merges = range(
            self._snapshots.next_number(), self._intake.next_number()
        )
        base_df = (
            self._snapshots.read_latest(_ARCHIVE_SCHEMA)
            if pending_merges.start
            else self._initial
        )
        if not pending_merges:
            return base_df
        updates_df = _INTAKE_SINK.split(
            self._intake.read(_INTAKE_SCHEMA, pending_merges)
        ).accepted
        return upsert_innings(base_df, updates_df)
