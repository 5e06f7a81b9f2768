"""Incrementally ingest CSV exports from a directory."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from inningscast.operators.cleaning import RETAINED_COLUMNS, in_scope
from inningscast.operators.csv_records import (
    QUARANTINE_COLUMNS,
    validate_dates,
    parse_records,
)
from inningscast.rules import OK, Rules
from inningscast.sources.commits import CommitStore
from inningscast.sources.csv_files import add_line_numbers, stream_text
from inningscast.sources.sinks import OUTCOME, ValidationSink, ValidationResult
from inningscast.streaming.runtime import StreamJob
from inningscast.streaming.upserts import (
    commits_to_compact,
    live_commits,
    superseded_commits,
)

_EXPORT_SINK = ValidationSink(
    ("file_id", "line_no", "season", *RETAINED_COLUMNS), QUARANTINE_COLUMNS
)
_SCHEMA = (
    "file_id bigint, line_no int, match_date date, bat_team string, bowl_team string, runs int, "
    "wickets int, overs double, runs_last_5 int, wickets_last_5 int, total int, file string, "
    f"line_text string, status string, {OUTCOME} string, season int"
)


class ExportLoader(StreamJob):
    """Appends the cleaned rows of each new export to a table partitioned by season.

    Tiered compaction keeps the number of commits to read small, even for long-running jobs.
    """

    def start(
        self, csv_folder: str, rules: Rules, line_ending: str | None = None
    ) -> StreamingQuery:
        """Start or resume ingesting ``csv_folder``. Each file is loaded only once."""

        def process_batch(raw_lines: DataFrame, batch_id: int) -> None:
            records = validate_dates(parse_records(add_line_numbers(raw_lines)), rules)
            is_valid = F.col("status") == OK
            filtered_df = records.filter(in_scope(rules) | ~is_valid)
            routed_df = _EXPORT_SINK.route(
                filtered_df.withColumn("season", F.year("match_date")), is_valid
            )
            if commit_numbers := commits_to_compact(batch_id):
                routed_df = routed_df.unionByName(
                    self._table.read(_SCHEMA, commit_numbers)
                )
            self._table.write(batch_id, routed_df, [OUTCOME, "season"])

        line_stream = stream_text(self.spark, csv_folder, line_ending)
        return self._launch(line_stream.writeStream.foreachBatch(process_batch))

    def deliveries(self) -> ValidationResult:
        """Return the cleaned rows and the lines quarantined as malformed or for an invalid date."""
        live_numbers = live_commits(self._table.next_number() - 1)
        return _EXPORT_SINK.split(self._table.read(_SCHEMA, live_numbers))

    def superseded(self) -> list[str]:
        """Return the directories superseded by compaction, for a retention job to delete."""
        return superseded_commits(self._table)

    @property
    def _table(self) -> CommitStore:
        return self._commits("deliveries")
