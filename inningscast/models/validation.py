"""Evaluate how well the linear model generalises to other matches, seasons and venues.

Each report fits many models but aggregates the rows only once: the moments of folds, seasons or
venues are merged as needed for each fit.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inningscast.frames import create_local_df
from inningscast.models.features import FeatureSpace
from inningscast.models.linear import LinearModel, predict_by_key
from inningscast.models.moments import Moments, make_gram_aggregator, product_sums
from inningscast.operators.metrics import regression_metrics
from inningscast.rules import TEST, TRAIN
from inningscast.workspace import truncate_lineage

FOLDS = 5

_COMPARISON_TYPES = {
    "train_rows": "bigint",
    "test_rows": "bigint",
    "own_rmse": "double",
    "shared_rmse": "double",
}


def cross_validate(
    train_df: DataFrame, space: FeatureSpace, num_folds: int = FOLDS
) -> DataFrame:
    """Run k-fold cross-validation, keeping all rows of a match in the same fold."""
    fold = F.pmod("mid", F.lit(num_folds)).cast("int")
    folds_df = train_df.filter(F.col("mid").isNotNull()).withColumn("fold", fold)
    report_df = _evaluate_holdout(
        folds_df, space, "fold", learns_from=lambda other, holdout: other != holdout
    )
    return report_df.withColumnRenamed("row_count", "validation_rows")


def walk_forward(usable_df: DataFrame, space: FeatureSpace) -> DataFrame:
    """Evaluate each season after the first with a model trained on all earlier seasons."""
    report_df = _evaluate_holdout(
        usable_df, space, "season", learns_from=lambda other, holdout: other < holdout
    )
    return report_df.filter(F.col("fit_rows") > 0).withColumnsRenamed(
        {"fit_rows": "train_rows", "row_count": "test_rows"}
    )


def _evaluate_holdout(
    df: DataFrame,
    space: FeatureSpace,
    key: str,
    learns_from: Callable[[int, int], bool],
) -> DataFrame:
    """Evaluate each ``key`` group with a model fitted on the groups selected by ``learns_from``."""
    moments_by_key = Moments.by(key, df, space)
    train_moments = {
        holdout: Moments.pooled(
            (
                moments_by_key[other]
                for other in moments_by_key
                if learns_from(other, holdout)
            ),
            space,
        )
        for holdout in moments_by_key
    }
    train_counts = {
        holdout: moments.row_count for holdout, moments in train_moments.items()
    }
    models = {
        holdout: LinearModel.from_moments(train_moments[holdout])
        for holdout in moments_by_key
        if train_counts[holdout]
    }
    return (
        regression_metrics(predict_by_key(df, key, models), [key])
        .join(
            create_local_df(
                df.sparkSession, train_counts.items(), f"{key} int, fit_rows bigint"
            ),
            key,
        )
        .select(key, "fit_rows", "row_count", "mae", "rmse")
    )


def compare_local_models(usable_df: DataFrame, group_col: str) -> DataFrame:
    """Fit a model per group, without team features, and compare its test RMSE to a global model's.

    Rows are pre-aggregated by group and train/test split, so a skewed group with a third of all
    rows costs no more than any other. The small linear systems are then solved on the executors.
    """
    space = FeatureSpace(teams=(), team_columns=())
    cells_df = truncate_lineage(product_sums(usable_df, space, [group_col, "side"]))
    global_moments = Moments.from_cells(cells_df.filter(F.col("side") == TRAIN), space)
    global_coefs = global_moments.gram.solve() if global_moments.row_count else None
    aggregate_cells = make_gram_aggregator(space)

    def evaluate_group(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        train_gram = test_gram = aggregate_cells([])
        for cells in map(pa.RecordBatch.to_pylist, batches):
            train_gram += aggregate_cells(
                cell for cell in cells if cell["side"] == TRAIN
            )
            test_gram += aggregate_cells(cell for cell in cells if cell["side"] == TEST)
        if train_gram.weight:
            errors = (
                map(test_gram.rmse, (train_gram.solve(), global_coefs))
                if test_gram.weight
                else (None, None)
            )
            counts = [[round(gram.weight)] for gram in (train_gram, test_gram)]
            columns = [
                pa.array(key),
                *counts,
                *(pa.array([error], "double") for error in errors),
            ]
            yield pa.record_batch(columns, [group_col, *_COMPARISON_TYPES])

    fields = {group_col: dict(usable_df.dtypes)[group_col], **_COMPARISON_TYPES}
    schema = ", ".join(f"{name} {sql_type}" for name, sql_type in fields.items())
    return (
        cells_df.filter(F.col(group_col).isNotNull())
        .groupBy(group_col)
        .applyInArrow(evaluate_group, schema)
    )
