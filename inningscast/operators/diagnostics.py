"""Forecast error diagnostics for deliveries with a ``prediction`` column from any model."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inningscast.functions.bands import score_band
from inningscast.functions.numbers import bin_start, truncate
from inningscast.functions.overs import balls_bowled, balls_left, over_number
from inningscast.operators.metrics import error, metrics_by_model, regression_metrics
from inningscast.operators.profiling import explode_dimensions
from inningscast.operators.quantiles import (
    between_quantiles,
    discrete_quantile,
    add_cumulative_frequencies,
    approx_quantiles,
)
from inningscast.operators.sequences import summarise_series
from inningscast.rules import LABEL, RECENT_BALLS, TEST, TRAIN, Rules


def run_rate_baselines(usable_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Evaluate baselines that extrapolate the run rate of the innings or its last five overs."""
    balls = balls_bowled(F.col("overs"))
    remaining_balls = F.greatest(balls_left(balls), F.lit(0))
    runs = F.col("runs")
    projections = {
        "current_rate": runs + F.try_divide(remaining_balls * runs, balls),
        "recent_rate": runs + remaining_balls * F.col("runs_last_5") / RECENT_BALLS,
    }
    return metrics_by_model(usable_df, projections, group_cols).withColumnRenamed(
        "model", "baseline"
    )


def calibration(predictions_df: DataFrame, bucket_width: int = 10) -> DataFrame:
    """Summarise the actual totals for each prediction bucket."""
    return predictions_df.groupBy(
        bin_start(F.col("prediction"), bucket_width).alias("bucket_start")
    ).agg(
        F.count("*").alias("row_count"),
        F.avg("prediction").alias("mean_prediction"),
        F.avg(LABEL).alias("mean_actual"),
        F.min(LABEL).alias("min_actual"),
        F.max(LABEL).alias("max_actual"),
    )


def errors_by_dimension(
    predictions_df: DataFrame, dimensions: Sequence[str]
) -> DataFrame:
    """Compute MAE and RMSE for each value of each dimension."""
    keys = ["dimension", "group_value"]
    exploded_df = explode_dimensions(predictions_df, dimensions, [LABEL, "prediction"])
    return regression_metrics(exploded_df, keys).select(
        *keys, "row_count", "mae", "rmse"
    )


def error_quantiles(
    predictions_df: DataFrame,
    group_cols: Sequence[str],
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Compute approximate absolute-error quantiles, one column per entry of ``probabilities``."""
    return (
        predictions_df.select(*group_cols, F.abs(error()).alias("miss"))
        .groupBy(*group_cols)
        .agg(F.count("*").alias("row_count"), *approx_quantiles("miss", probabilities))
    )


def band_coverage(predictions_df: DataFrame, rules: Rules) -> DataFrame:
    """Count the actual totals below, inside and above the prediction band for each over."""
    below = F.count_if(F.col(LABEL) < F.col("low"))
    above = F.count_if(F.col(LABEL) > F.col("high"))
    inside = F.count_if(F.col(LABEL).between(F.col("low"), F.col("high")))
    return (
        predictions_df.withColumns(score_band(F.col("prediction"), rules))
        .groupBy(over_number(F.col("overs")).alias("over_no"))
        .agg(
            below.alias("below"),
            inside.alias("inside"),
            above.alias("above"),
            (inside / F.count("*")).alias("coverage"),
        )
    )


def fit_prediction_bands(
    predictions_df: DataFrame, coverage: Fraction = Fraction(4, 5)
) -> DataFrame:
    """Fit per-over score offsets that span the central ``coverage`` of the training residuals.

    ``test_coverage`` is the coverage achieved on the test set. Both splits are read from one
    frequency table of residuals, so the deliveries are scanned once.
    """
    residual = F.try_subtract(F.col(LABEL), truncate(F.col("prediction")))
    frequencies_df = predictions_df.groupBy(
        over_number(F.col("overs")).alias("over_no"), residual.alias("value")
    ).agg(
        F.count_if(F.col("side") == TRAIN).alias("frequency"),
        F.count_if(F.col("side") == TEST).alias("tested"),
    )
    tail = (1 - coverage) / 2
    covered_count = F.when(
        between_quantiles(tail, 1 - tail), F.col("tested")
    ).otherwise(0)
    return (
        add_cumulative_frequencies(frequencies_df, ["over_no"])
        .groupBy("over_no")
        .agg(
            discrete_quantile(tail).alias("low_offset"),
            discrete_quantile(1 - tail).alias("high_offset"),
            F.sum("frequency").alias("train_rows"),
            F.sum("tested").alias("test_rows"),
            F.try_divide(F.sum(covered_count), F.sum("tested")).alias("test_coverage"),
        )
        .filter(F.col("train_rows") > 0)
    )


def worst_innings(predictions_df: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the ``top_n`` innings with the highest MAE, with their rank in ``place``."""
    abs_error = F.abs(error())
    # Round so that floating-point summation order does not break ties between innings.
    sort_key = -F.round("mae", 10)
    worst_df = (
        predictions_df.filter(F.col("mid").isNotNull())
        .groupBy("mid")
        .agg(
            F.count("*").alias("row_count"),
            F.avg(abs_error).alias("mae"),
            F.max(abs_error).alias("max_error"),
        )
        .orderBy(sort_key, "mid")
        .limit(top_n)
    )
    ranked = F.sort_array(
        F.collect_list(F.struct(sort_key.alias("key"), *worst_df.columns))
    )
    return (
        worst_df.agg(ranked.alias("ranked"))
        .select(F.posexplode("ranked").alias("index", "innings"))
        .select("innings.*", (F.col("index") + 1).alias("place"))
        .select("mid", "place", "row_count", "mae", "max_error")
    )


def forecast_swings(predictions_df: DataFrame) -> DataFrame:
    """Return each innings' first, last, min and max forecast, and largest ball-to-ball change."""
    summary_df = summarise_series(
        predictions_df.filter(F.col("mid").isNotNull()),
        keys=["mid"],
        order=["overs", "row_id"],
        values=["prediction"],
        step=lambda previous, current: F.abs(
            current["prediction"] - previous["prediction"]
        ),
        combine=F.max,
    )
    return summary_df.withColumnRenamed("steps", "largest_step")
