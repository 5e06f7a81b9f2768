"""Streaming jobs that process all available data in their input tables.

Rerunning a job with the same ``output`` resumes from its checkpoint and processes only new files.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from inningscast.queries.inputs import Inputs
from inningscast.streaming.backtest import DailyBacktest
from inningscast.streaming.feed import BallTable, LiveForecaster, Scoreboard
from inningscast.streaming.refresh import ModelRefresher
from inningscast.streaming.scoring import MessageScorer, RequestScorer
from inningscast.workspace import new_temp_path


def stream_score_requests(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score each forecast request once, as it arrives."""
    inputs = Inputs(spark, data_dir)
    job = RequestScorer(spark, output or new_temp_path(spark, "request-scorer"))
    requests = inputs.stream("forecast_requests")
    job.start(requests, inputs.linear_model, inputs.rules).awaitTermination()
    return job.forecasts()


def stream_score_messages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply defaults to raw JSON requests, quarantine invalid ones and score the rest."""
    inputs = Inputs(spark, data_dir)
    job = MessageScorer(spark, output or new_temp_path(spark, "message-scorer"))
    messages = inputs.stream("request_messages")
    job.start(messages, inputs.linear_model, inputs.rules).awaitTermination()
    return job.answers().accepted


def stream_ball_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the latest version of each ball, handling corrections, duplicates and late events."""
    job = BallTable(spark, output or new_temp_path(spark, "ball-table"))
    job.start(Inputs(spark, data_dir).stream("ball_events")).awaitTermination()
    return job.balls()


def stream_live_scoreboard(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain the current state of every innings in the feed."""
    job = Scoreboard(spark, output or new_temp_path(spark, "scoreboard"))
    job.start(Inputs(spark, data_dir).stream("ball_events")).awaitTermination()
    return job.states()


def stream_live_forecast(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain the current forecast range for every innings in the feed."""
    inputs = Inputs(spark, data_dir)
    job = LiveForecaster(spark, output or new_temp_path(spark, "live-forecaster"))
    events = inputs.stream("ball_events")
    read_fixtures = partial(inputs.read, "fixtures")
    job.start(
        events, read_fixtures, inputs.linear_model, inputs.rules
    ).awaitTermination()
    return job.forecasts()


def stream_backtest_daily(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Join forecasts to the results that arrive later and track daily accuracy."""
    inputs = Inputs(spark, data_dir)
    job = DailyBacktest(spark, output or new_temp_path(spark, "daily-backtest"))
    requests = inputs.stream("forecast_requests")
    results = inputs.stream("innings_results")
    job.start(requests, results, inputs.linear_model, inputs.rules).awaitTermination()
    return job.accuracy()


def stream_model_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally refit the linear model on all deliveries so far, without rereading any."""
    inputs = Inputs(spark, data_dir)
    job = ModelRefresher(spark, output or new_temp_path(spark, "model-refresher"))
    job.start(inputs.stream("deliveries"), inputs.rules).awaitTermination()
    return job.coefficients()
