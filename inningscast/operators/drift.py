"""Measure feature drift between training data and prediction requests."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inningscast.operators.joins import (
    MaterializedTable,
    join_lookup,
    materialize_with_size,
)
from inningscast.operators.sequences import add_running_sums


def distribution_drift(
    train_df: DataFrame,
    requests_df: DataFrame,
    period_col: str,
    categorical_cols: Sequence[str],
    numbers: Sequence[str],
) -> DataFrame:
    """Compute a drift ``distance`` from 0 to 1 for each request period and feature.

    Columns in ``numbers`` use the Kolmogorov-Smirnov statistic (the largest difference between the
    CDFs). ``categorical_cols`` use total variation distance (half the summed absolute differences
    in proportions). The distance is null without training rows. All features must be numeric and
    non-null.

    Both metrics need only the values observed in a period, which avoids cross joining periods with
    training values. All work after the two scans is on frequency tables.
    """
    features = [*categorical_cols, *numbers]
    join_keys = ["feature", "value"]
    request_counts = materialize_with_size(
        _count_frequencies(requests_df, [period_col], features, "asked")
    )
    zero_counts_df = request_counts.rows.select(*join_keys, F.lit(0).alias("trained"))
    padded_df = _count_frequencies(train_df, [], features, "trained").union(
        zero_counts_df
    )
    train_counts = materialize_with_size(
        padded_df.groupBy(*join_keys).agg(F.sum("trained").alias("trained"))
    )
    joined_df = join_lookup(
        _with_proportions(request_counts, [period_col, "feature"], "asked"),
        materialize_with_size(_with_proportions(train_counts, ["feature"], "trained")),
        join_keys,
    )
    pmf_diff, cdf_diff = (
        F.col(f"asked_{suffix}") - F.col(f"trained_{suffix}")
        for suffix in ("at", "up_to")
    )
    ks_statistic = F.max(F.greatest(F.abs(cdf_diff), F.abs(cdf_diff - pmf_diff)))
    total_variation = F.sum((F.abs(pmf_diff) + pmf_diff) / 2)
    return joined_df.groupBy(period_col, "feature").agg(
        F.max("trained_total").alias("train_rows"),
        F.sum("asked").alias("request_count"),
        F.when(F.col("feature").isin(*categorical_cols), total_variation)
        .otherwise(ks_statistic)
        .alias("distance"),
    )


def _count_frequencies(
    df: DataFrame, group_cols: Sequence[str], features: Sequence[str], count_col: str
) -> DataFrame:
    numeric_df = df.withColumns({name: F.col(name).cast("double") for name in features})
    unpivoted_df = numeric_df.unpivot(
        list(group_cols), list(features), "feature", "value"
    )
    return unpivoted_df.groupBy(*group_cols, "feature", "value").agg(
        F.count("*").alias(count_col)
    )


def _with_proportions(
    frequencies: MaterializedTable, keys: Sequence[str], count_col: str
) -> DataFrame:
    """Add each value's proportion (``*_at``) and inclusive cumulative proportion (``*_up_to``)."""
    total_col = f"{count_col}_total"
    return add_running_sums(frequencies, keys, "value", [count_col]).withColumns(
        {
            f"{count_col}_at": F.try_divide(count_col, total_col),
            f"{count_col}_up_to": F.try_divide(f"{count_col}_so_far", total_col),
        }
    )
