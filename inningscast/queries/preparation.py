"""Jobs that clean, impute and encode the archive, and derive features from it and the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inningscast.functions.dates import is_up_to_season
from inningscast.operators import feed, imputation
from inningscast.operators.cleaning import RETAINED_COLUMNS, has_real_date
from inningscast.operators.columns import select_columns
from inningscast.operators.encoding import Vocabulary
from inningscast.operators.form import prior_form
from inningscast.plans.preparation import (
    build_deliveries,
    clean_archive,
    write_model_table,
)
from inningscast.queries.inputs import Inputs
from inningscast.rules import (
    CONTEXT_COLUMNS,
    COUNT_COLUMNS,
    LABEL,
    STATE_COLUMNS,
    TEAM_COLUMNS,
    Rules,
)
from inningscast.schemas import DELIVERY_TYPES
from inningscast.sources.sinks import write_table
from inningscast.workspace import new_temp_path

# Minimum number of one-hot columns per role in the model table, even if fewer teams are allowed.
LEAGUE_SIZE = 8


def clean_deliveries(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Write the archive without unused columns, disallowed teams, warm-up overs or bad dates."""
    inputs = Inputs(spark, data_dir)
    output = output or new_temp_path(spark, "cleaned")
    return clean_archive(inputs.deliveries, inputs.rules, output, strict).accepted


def prepare_model_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the encoded training and test sets and return them with one column per feature."""
    inputs = Inputs(spark, data_dir)
    output = output or new_temp_path(spark, "model-table")
    model_table = write_model_table(inputs.deliveries, inputs.rules, output)
    team_count = len(inputs.rules.teams)
    columns = {
        name: F.col("features")[i]
        for i, name in enumerate(_short_feature_names(team_count))
    }
    features = [
        columns.get(name, F.lit(0)).cast(DELIVERY_TYPES.get(name, "int")).alias(name)
        for name in _short_feature_names(max(team_count, LEAGUE_SIZE))
    ]
    return model_table.select("row_id", "side", "match_date", *features, LABEL)


def missing_values_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop deliveries with a missing value in any column the models require."""
    df = select_columns(
        Inputs(spark, data_dir).deliveries, ["row_id", *RETAINED_COLUMNS]
    )
    return imputation.drop_incomplete(df, RETAINED_COLUMNS)


def missing_values_fill_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing innings state values with training-season means and count them per row."""
    deliveries = Inputs(spark, data_dir).deliveries
    means = imputation.compute_means(
        _filter_training_seasons(deliveries), STATE_COLUMNS
    )
    missing_count = imputation.count_missing(STATE_COLUMNS).alias("missing_count")
    return imputation.fill_missing(
        deliveries.select("row_id", *STATE_COLUMNS, LABEL, missing_count), means
    )


def missing_values_fill_typical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values with training-season medians (numeric) and modes (categorical)."""
    deliveries = Inputs(spark, data_dir).deliveries
    categoricals = ["venue", *TEAM_COLUMNS]
    fill_values = imputation.compute_medians_and_modes(
        _filter_training_seasons(deliveries), COUNT_COLUMNS, categoricals
    )
    return imputation.fill_missing(
        deliveries.select("row_id", *categoricals, *COUNT_COLUMNS), fill_values
    )


def one_hot_learned(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """One-hot encode both team columns using all observed values and write the indicator names."""
    deliveries = Inputs(spark, data_dir).deliveries
    vocabulary = Vocabulary.learn(deliveries, TEAM_COLUMNS)
    write_table(
        vocabulary.indicator_names(), output or new_temp_path(spark, "indicator-names")
    )
    return vocabulary.with_bits(deliveries).selectExpr(
        "row_id", "bat_team_bits AS bat_bits", "bowl_team_bits AS bowl_bits"
    )


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode venues, teams and players in alphabetical order."""
    deliveries = Inputs(spark, data_dir).deliveries
    columns = ["venue", *TEAM_COLUMNS, "batsman", "bowler"]
    encoded = Vocabulary.learn(deliveries, columns).with_codes(deliveries)
    return encoded.select(
        "row_id", *(F.col(f"{name}_code").cast("int") for name in columns)
    )


def sparse_context_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map venues and players to indices in one sparse vector, using the training vocabulary."""
    inputs = Inputs(spark, data_dir)
    vocabulary = Vocabulary.learn(inputs.split.train, CONTEXT_COLUMNS)
    slots = [F.col(f"{name}_slot").cast("int") for name in CONTEXT_COLUMNS]
    width = F.lit(vocabulary.width).cast("int").alias("width")
    return vocabulary.with_slots(inputs.usable).select("row_id", "side", *slots, width)


def prior_form_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each ball's venue, batter and bowler form features, using only earlier match dates."""
    features = prior_form(Inputs(spark, data_dir).deliveries)
    return write_table(features, output or new_temp_path(spark, "prior-form"))


def run_rate_and_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute balls bowled, run rate and innings progress for every delivery."""
    features = feed.with_pace(Inputs(spark, data_dir).deliveries)
    return features.select("row_id", "balls", "run_rate", "progress", "balls_left")


def running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative runs and wickets for every ball in the feed."""
    return _ball_totals(spark, data_dir).select("mid", "seq", "runs", "wickets")


def trailing_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum runs and wickets over a trailing five-over window for every ball in the feed."""
    totals = _ball_totals(spark, data_dir)
    return totals.select("mid", "seq", "runs_last_5", "wickets_last_5", "span_balls")


def final_total_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every ball in the feed with its final innings total and the remaining runs."""
    totals = _ball_totals(spark, data_dir)
    return totals.selectExpr("mid", "seq", "total", "total - runs AS runs_to_come")


def build_deliveries_from_feed(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Join the feed to the fixtures and write a deliveries table that the models can read."""
    inputs = Inputs(spark, data_dir)
    output = output or new_temp_path(spark, "feed-deliveries")
    return build_deliveries(
        inputs.read("ball_events"), inputs.read("fixtures"), output
    ).accepted


def _short_feature_names(team_count: int) -> list[str]:
    """Return the feature names in order, identifying teams by index instead of name."""
    indicators = [f"{role}_{i}" for role in ("bat", "bowl") for i in range(team_count)]
    return [*indicators, *STATE_COLUMNS]


def _filter_training_seasons(deliveries: DataFrame) -> DataFrame:
    """Return rows with a valid date up to the training cutoff, regardless of teams or overs."""
    in_training_seasons = is_up_to_season(
        F.col("match_date"), Rules.last_training_season
    )
    return deliveries.filter(in_training_seasons & has_real_date())


def _ball_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.compute_ball_totals(Inputs(spark, data_dir).read("ball_events"))
