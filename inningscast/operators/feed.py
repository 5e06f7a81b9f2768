"""Derive innings state from the ball-by-ball scoring feed."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from inningscast.functions.numbers import finite_or_null
from inningscast.functions.overs import balls_bowled, balls_left, progress, run_rate
from inningscast.operators.joins import join_lookup, materialize_with_size
from inningscast.operators.sequences import (
    BLOCK,
    array_sum,
    get_block_id,
    collect_latest_rows,
    add_window_sums,
)
from inningscast.operators.versions import get_latest_versions
from inningscast.rules import OVERS_PER_INNINGS, RECENT_BALLS

BALL_KEY = ("mid", "seq")
BALL_COLUMNS = (
    *BALL_KEY,
    "event_id",
    "overs",
    "batsman",
    "bowler",
    "ball_runs",
    "ball_wicket",
)
FIXTURE_COLUMNS = ("match_date", "venue", "bat_team", "bowl_team")
_SCORING_COLUMNS = ["ball_runs", "ball_wicket"]


def get_latest_balls(events: DataFrame) -> DataFrame:
    """Deduplicate events, keeping the latest version of each ball."""
    return get_latest_versions(events.select(*BALL_COLUMNS), BALL_KEY, "event_id")


def compute_ball_totals(events: DataFrame) -> DataFrame:
    """Return each ball with its running, last-five-overs and final innings totals.

    The five-over window covers the current ball and up to 29 preceding rows; ``span_balls`` is its
    actual size. Totals that the caller does not select are not computed.
    """
    balls = (
        get_latest_balls(events)
        .fillna(0, _SCORING_COLUMNS)
        .withColumn("ball", F.lit(1))
    )
    totals = add_window_sums(
        balls,
        ["mid"],
        "seq",
        running={"runs": "ball_runs", "wickets": "ball_wicket"},
        trailing={
            "runs_last_5": "ball_runs",
            "wickets_last_5": "ball_wicket",
            "span_balls": "ball",
        },
        final={"total": "ball_runs"},
        span=RECENT_BALLS,
    )
    return totals.withColumn("span_balls", F.col("span_balls").cast("int")).drop("ball")


def with_fixtures(balls: DataFrame, fixtures: DataFrame) -> DataFrame:
    """Left join each ball to its match date, venue and teams, and add a ``has_fixture`` flag."""
    lookup_df = fixtures.select(
        "mid", *FIXTURE_COLUMNS, F.lit(True).alias("has_fixture")
    )
    return join_lookup(balls, materialize_with_size(lookup_df), ["mid"]).fillna(
        {"has_fixture": False}
    )


def with_pace(deliveries: DataFrame) -> DataFrame:
    """Add ``balls``, ``run_rate``, ``progress`` and ``balls_left``; null for out-of-range overs."""
    overs, balls = F.col("overs"), F.col("balls")
    ball_count = F.when(
        overs.between(0, OVERS_PER_INNINGS), balls_bowled(overs).cast("int")
    )
    return deliveries.withColumn("balls", ball_count).withColumns(
        {
            "run_rate": run_rate(F.col("runs"), balls),
            "progress": progress(balls),
            "balls_left": balls_left(balls),
        }
    )


def aggregate_block_states(balls: DataFrame) -> DataFrame:
    """Pre-aggregate deduplicated balls by ``seq`` block for :func:`aggregate_innings_states`.

    A normal innings fits in one block. A heavily skewed one is split across many.
    """
    blocks = balls.fillna(0, _SCORING_COLUMNS).groupBy(
        "mid", get_block_id("seq").alias(BLOCK)
    )
    return blocks.agg(
        F.count("*").alias("ball_count"),
        F.max(finite_or_null(F.col("overs"))).alias("overs"),
        F.sum("ball_runs").alias("runs"),
        F.sum("ball_wicket").alias("wickets"),
        collect_latest_rows("seq", _SCORING_COLUMNS, RECENT_BALLS).alias("recent"),
    )


def aggregate_innings_states(block_states: DataFrame) -> DataFrame:
    """Merge block-level aggregates into the current state of each innings."""
    recency_rank = F.row_number().over(Window.partitionBy("mid").orderBy(F.desc(BLOCK)))
    # Blocks are never empty, so the latest N balls are always within the latest N blocks.
    recent_ball_arrays = F.collect_list(
        F.when(F.col("age") <= RECENT_BALLS, F.col("recent"))
    )
    aggregated_df = (
        block_states.withColumn("age", recency_rank)
        .groupBy("mid")
        .agg(
            F.sum("ball_count").alias("ball_count"),
            F.max("overs").alias("overs"),
            F.sum("runs").alias("runs"),
            F.sum("wickets").alias("wickets"),
            F.slice(
                F.sort_array(F.flatten(recent_ball_arrays), asc=False), 1, RECENT_BALLS
            ).alias("recent"),
        )
    )
    return aggregated_df.select(
        "mid",
        "ball_count",
        F.array_max("recent.seq").alias("last_seq"),
        "overs",
        "runs",
        "wickets",
        array_sum(F.col("recent.ball_runs")).alias("runs_last_5"),
        array_sum(F.col("recent.ball_wicket")).alias("wickets_last_5"),
    )
