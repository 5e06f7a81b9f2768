"""Retrain the linear model with an additional season and promote it only if it performs better."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inningscast.models.features import FeatureSpace, Regressor
from inningscast.models.linear import LinearModel
from inningscast.models.moments import Moments
from inningscast.models.scoring import with_predictions
from inningscast.models.store import save_models
from inningscast.operators.cleaning import temporal_split
from inningscast.operators.joins import join_lookup, materialize_with_size
from inningscast.operators.requests import normalize_requests
from inningscast.rules import Rules
from inningscast.sources.sinks import write_table

# To be promoted, a candidate must reduce the MAE by more than both thresholds.
STANDARD_ERRORS = 2
MIN_IMPROVEMENT = 1e-6


def retrain_and_promote(
    deliveries: DataFrame,
    requests: DataFrame,
    results: DataFrame,
    rules: Rules,
    output: str,
) -> DataFrame:
    """Train a candidate on one more season than ``rules`` specifies and select the model to serve.

    Both models are fitted in a single scan. Under ``output``, this writes both to ``models``, then
    the ``decision`` table (also returned), and finally the winner as the ``published`` linear model.
    """
    spark = deliveries.sparkSession
    feature_space = FeatureSpace(rules.teams)
    last_season = rules.last_training_season
    train_df = temporal_split(
        deliveries, replace(rules, last_training_season=last_season + 1)
    ).train
    moments_by_season = Moments.by("season", train_df, feature_space)

    def fit_through_season(cutoff: int) -> LinearModel:
        train_moments = (
            moments for season, moments in moments_by_season.items() if season <= cutoff
        )
        return LinearModel.from_moments(Moments.pooled(train_moments, feature_space))

    models = {
        "current": fit_through_season(last_season),
        "candidate": fit_through_season(last_season + 1),
    }
    save_models(spark, models, f"{output}/models")
    decision_df = write_table(
        compare_on_results(requests, results, **models), f"{output}/decision"
    )
    best_model = models["candidate" if decision_df.first().promoted else "current"]
    save_models(spark, {"linear": best_model}, f"{output}/published")
    return decision_df


def compare_on_results(
    requests: DataFrame, results: DataFrame, current: Regressor, candidate: Regressor
) -> DataFrame:
    """Return one row with each model's MAE on completed matches and the promotion decision.

    Requests for the same match share an outcome, so errors are averaged per match first and each
    match is weighted equally.
    """
    models = {"current": current, "candidate": candidate}
    valid_df = normalize_requests(requests).filter(
        current.space.accepts() & candidate.space.accepts()
    )
    predictions_df = (
        with_predictions(valid_df, models)
        .select("request_id", "mid", *models)
        .distinct()
    )
    final_scores = materialize_with_size(
        results.select("mid", "final_runs").dropna().distinct()
    )
    match_errors_df = (
        join_lookup(predictions_df, final_scores, ["mid"], "inner")
        .groupBy("mid")
        .agg(
            *(
                F.avg(F.abs(F.col(name) - F.col("final_runs"))).alias(name)
                for name in models
            )
        )
    )
    summary_df = match_errors_df.agg(
        F.count("*").alias("matches"),
        *(F.avg(name).alias(f"{name}_mae") for name in models),
        F.expr(
            "try_divide(stddev_samp(current - candidate), sqrt(count(*))) AS standard_error"
        ),
    )
    improvement = F.col("current_mae") - F.col("candidate_mae")
    is_better = (improvement > MIN_IMPROVEMENT) & (
        improvement > STANDARD_ERRORS * F.col("standard_error")
    )
    return summary_df.withColumn(
        "promoted", F.coalesce(is_better & ~F.isnan(improvement), F.lit(False))
    )
