"""Evaluation metrics and error analysis for the linear model."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inningscast.functions.overs import over_number
from inningscast.models import validation
from inningscast.operators import diagnostics
from inningscast.operators.cleaning import temporal_split
from inningscast.operators.metrics import regression_metrics
from inningscast.queries.inputs import Inputs
from inningscast.rules import TEAM_COLUMNS


def linear_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the linear model on the training and test seasons."""
    inputs = Inputs(spark, data_dir)
    return regression_metrics(inputs.linear_model.transform(inputs.usable), ["side"])


def run_rate_baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the naive run-rate baselines by season."""
    return diagnostics.run_rate_baselines(Inputs(spark, data_dir).usable, ["season"])


def predicted_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare test predictions, in ten-run buckets, with actual totals to show bias."""
    return diagnostics.calibration(Inputs(spark, data_dir).test_predictions)


def error_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the test error by over, wickets lost, batting team, bowling team and venue."""
    predictions_df = Inputs(spark, data_dir).test_predictions
    with_over_df = predictions_df.withColumn("over_no", over_number(F.col("overs")))
    return diagnostics.errors_by_dimension(
        with_over_df, ["over_no", "wickets", *TEAM_COLUMNS, "venue"]
    )


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate p50, p90 and p99 errors for each season."""
    inputs = Inputs(spark, data_dir)
    predictions_df = inputs.linear_model.transform(inputs.usable)
    return diagnostics.error_quantiles(
        predictions_df, ["season"], {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    )


def band_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute, per over, how often the fixed prediction interval contains the actual total."""
    inputs = Inputs(spark, data_dir)
    return diagnostics.band_coverage(inputs.test_predictions, inputs.rules)


def band_recalibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an 80% prediction interval per over on the training set and evaluate on the test set."""
    inputs = Inputs(spark, data_dir)
    return diagnostics.fit_prediction_bands(
        inputs.linear_model.transform(inputs.usable)
    )


def worst_forecast_innings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twenty test innings with the highest MAE."""
    return diagnostics.worst_innings(Inputs(spark, data_dir).test_predictions)


def forecast_swings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure forecast changes within each test innings to find matches with momentum shifts."""
    return diagnostics.forecast_swings(Inputs(spark, data_dir).test_predictions)


def walk_forward_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each season with a model trained on all preceding seasons."""
    inputs = Inputs(spark, data_dir)
    return validation.walk_forward(inputs.usable, inputs.space)


def match_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run five-fold cross-validation on the training seasons, keeping each match in one fold."""
    inputs = Inputs(spark, data_dir)
    return validation.cross_validate(inputs.split.train, inputs.space)


def per_venue_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a small model per venue and compare it with a single global model."""
    return validation.compare_local_models(Inputs(spark, data_dir).usable, "venue")


def per_over_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a small model per over and compare it with a single model for the whole innings.

    An early wicket costs more runs than a late one, which one set of coefficients cannot capture.
    """
    df = Inputs(spark, data_dir).usable.withColumn(
        "over_no", over_number(F.col("overs"))
    )
    return validation.compare_local_models(df, "over_no")


def warmup_forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the linear model on the warm-up overs of test innings.

    Warm-up overs are excluded from training, but requests from them are still scored, so this
    measures how reliable those forecasts are.
    """
    inputs = Inputs(spark, data_dir)
    overs = F.col("overs")
    test_df = temporal_split(
        inputs.deliveries, replace(inputs.rules, warmup_overs=0.0)
    ).test
    warmup_df = test_df.filter(overs < inputs.rules.warmup_overs)
    predictions_df = inputs.linear_model.transform(warmup_df).withColumn(
        "over_no", over_number(overs)
    )
    return regression_metrics(predictions_df, ["over_no"])
