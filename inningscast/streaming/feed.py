"""Streaming jobs that maintain balls, innings states and forecasts from the live ball feed."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from inningscast.models.linear import LinearModel
from inningscast.models.scoring import with_forecast
from inningscast.operators.cleaning import is_past_warmup
from inningscast.operators.feed import (
    BALL_COLUMNS,
    BALL_KEY,
    aggregate_block_states,
    aggregate_innings_states,
)
from inningscast.operators.joins import (
    MaterializedTable,
    materialize_with_size,
    filter_by_keys,
)
from inningscast.operators.sequences import BLOCK, get_block_id
from inningscast.rules import TEAM_COLUMNS, Rules
from inningscast.streaming.runtime import StreamJob
from inningscast.streaming.upserts import UpsertTable

_BALL_SCHEMA = (
    "mid bigint, seq int, event_id bigint, overs double, batsman string, bowler string, "
    f"ball_runs int, ball_wicket int, {BLOCK} bigint"
)
_BLOCK_SCHEMA = (
    f"mid bigint, {BLOCK} bigint, ball_count bigint, overs double, runs bigint, wickets bigint, "
    "recent array<struct<seq: int, ball_runs: int, ball_wicket: int>>"
)
_STATE_SCHEMA = (
    "mid bigint, ball_count bigint, last_seq int, overs double, runs bigint, wickets bigint, "
    "runs_last_5 bigint, wickets_last_5 bigint"
)
_FORECAST_SCHEMA = (
    f"{_STATE_SCHEMA}, bat_team string, bowl_team string, score bigint, low bigint, high bigint, "
    "has_forecast boolean"
)
_FORECAST_COLUMNS = ("mid", "overs", "runs", "wickets", "score", "low", "high")


class _FeedJob(StreamJob):
    """Base class with the micro-batch processing shared by the ball feed jobs."""

    def _follow(
        self, events: DataFrame, process_batch: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        return self._launch(
            events.select(*BALL_COLUMNS).writeStream.foreachBatch(process_batch)
        )

    def _store_balls(self, events: DataFrame, batch_id: int) -> None:
        """Upsert new and corrected balls."""
        self._balls.upsert(events.withColumn(BLOCK, get_block_id("seq")), batch_id)

    def _advance(
        self, events: DataFrame, batch_id: int
    ) -> tuple[MaterializedTable, DataFrame]:
        """Upsert a batch and return the ``mid`` keys and updated states of the affected innings.

        Corrections replace existing balls, so innings totals cannot simply be incremented. Only
        the affected blocks are reaggregated, regardless of the length of the feed or the innings.
        """
        self._store_balls(events, batch_id)
        affected_blocks = materialize_with_size(
            events.select("mid", get_block_id("seq").alias(BLOCK)).distinct()
        )
        blocks_table = UpsertTable(
            self._commits("blocks"), _BLOCK_SCHEMA, ["mid", BLOCK]
        )
        blocks_table.upsert(
            aggregate_block_states(self._balls.lookup(affected_blocks, batch_id)),
            batch_id,
        )
        innings_keys = affected_blocks.select("mid")
        return innings_keys, aggregate_innings_states(
            blocks_table.lookup(innings_keys, batch_id)
        )

    @property
    def _balls(self) -> UpsertTable:
        return UpsertTable(
            self._commits("balls"), _BALL_SCHEMA, BALL_KEY, version="event_id"
        )


class BallTable(_FeedJob):
    """Maintains the latest version of each ball, even when events arrive out of order."""

    def start(self, events: DataFrame) -> StreamingQuery:
        """Start or resume processing the ``events`` stream."""
        return self._follow(events, self._store_balls)

    def balls(self) -> DataFrame:
        """Return the latest version of each ball."""
        return self._balls.read().select(*BALL_COLUMNS)


class Scoreboard(_FeedJob):
    """Updates the state of each innings as its events arrive."""

    def start(self, events: DataFrame) -> StreamingQuery:
        """Start or resume processing the ``events`` stream."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            _, states = self._advance(batch_df, batch_id)
            self._states.upsert(states, batch_id)

        return self._follow(events, process_batch)

    def states(self) -> DataFrame:
        """Return the current state of each innings."""
        return self._states.read()

    @property
    def _states(self) -> UpsertTable:
        return UpsertTable(self._commits("states"), _STATE_SCHEMA, ["mid"])


class LiveForecaster(_FeedJob):
    """Updates the forecast for an innings when it receives new events or its fixture changes."""

    def start(
        self,
        events: DataFrame,
        read_fixtures: Callable[[], DataFrame],
        model: LinearModel,
        rules: Rules,
    ) -> StreamingQuery:
        """Start or resume processing the ``events`` stream.

        ``read_fixtures`` is called at startup and for every batch to pick up late-arriving
        fixtures. Innings with a new or changed fixture are rescored, even without new events.
        """
        previous_checksum = None

        def refresh_fixtures() -> DataFrame:
            nonlocal previous_checksum
            fixtures = read_fixtures().select("mid", *TEAM_COLUMNS)
            if self._forecasts.commits.latest() is not None:
                checksum = fixtures.agg(
                    F.bit_xor(F.xxhash64(*fixtures.columns))
                ).first()
                if checksum != previous_checksum:
                    self._rescore(fixtures, model, rules)
                previous_checksum = checksum
            return fixtures

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            innings_keys, states = self._advance(batch_df, batch_id)
            teams = filter_by_keys(refresh_fixtures(), innings_keys)
            self._publish(states.join(teams, "mid", "left"), model, rules)

        refresh_fixtures()
        return self._follow(events, process_batch)

    def forecasts(self) -> DataFrame:
        """Return the forecast for each innings between allowed teams that is past the warm-up."""
        return self._forecasts.read().filter("has_forecast").select(*_FORECAST_COLUMNS)

    def _rescore(self, fixtures: DataFrame, model: LinearModel, rules: Rules) -> None:
        """Rescore innings whose stored teams no longer match ``fixtures``."""
        teams = F.struct(*TEAM_COLUMNS)
        stored_forecasts = (
            self._forecasts.read().withColumn("scored_with", teams).drop(*TEAM_COLUMNS)
        )
        stale_forecasts = materialize_with_size(
            stored_forecasts.join(fixtures, "mid", "left").filter(
                F.col("scored_with") != teams
            )
        )
        if stale_forecasts.row_count:
            self._publish(stale_forecasts.rows, model, rules)

    def _publish(self, states: DataFrame, model: LinearModel, rules: Rules) -> None:
        """Score ``states`` and upsert the forecasts as the next commit. Safe to retry."""
        # A correction can move an innings back into the warm-up. Upserting it with has_forecast
        # set to false retracts the previous forecast.
        has_forecast = F.col("valid") & is_past_warmup(rules.warmup_overs)
        forecasts = with_forecast(states, model, rules).withColumn(
            "has_forecast", has_forecast
        )
        self._forecasts.upsert(forecasts, self._forecasts.commits.next_number())

    @property
    def _forecasts(self) -> UpsertTable:
        return UpsertTable(self._commits("forecasts"), _FORECAST_SCHEMA, ["mid"])
