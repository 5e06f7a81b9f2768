"""Least-squares regression of the final total on the teams and the state of the innings.

Each block of one-hot team columns sums to 1, so the system is rank-deficient. MLlib then falls
back to an iterative solver and stops near an arbitrary solution. Solving from the moments instead
gives the minimum-norm slopes, with enough precision for truncated scores to be reproducible.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inningscast.frames import create_local_df
from inningscast.models.features import FeatureSpace, NoTrainingRowsError
from inningscast.models.moments import Moments

INTERCEPT = "intercept"


@dataclass(frozen=True)
class LinearModel:
    """A fitted linear model. ``coefficients`` has the intercept, then one slope per feature."""

    space: FeatureSpace
    coefficients: tuple[float, ...]

    @classmethod
    def from_moments(cls, moments: Moments) -> LinearModel:
        """Fit a model from the ``moments`` of the training data."""
        if not moments.row_count:
            raise NoTrainingRowsError
        return cls(moments.space, tuple(moments.gram.solve().tolist()))

    @property
    def terms(self) -> dict[str, float]:
        """The coefficients by name."""
        return dict(zip([INTERCEPT, *self.space.names], self.coefficients, strict=True))

    def prediction(self) -> Column:
        """Return the prediction expression; null for an unknown team or a null numeric feature."""
        return _linear_predictor(self.space, F.lit(list(self.coefficients)))

    def transform(self, df: DataFrame, output_col: str = "prediction") -> DataFrame:
        """Add the prediction column to a batch or streaming DataFrame, without a shuffle."""
        return df.withColumn(output_col, self.prediction())

    def rmse(self, moments: Moments) -> float | None:
        """Return the RMSE on the rows aggregated in ``moments``, or ``None`` if there are none."""
        return moments.gram.rmse(self.coefficients) if moments.row_count else None


def fit_linear(train_df: DataFrame, space: FeatureSpace) -> LinearModel:
    """Fit the linear model in one scan."""
    return LinearModel.from_moments(Moments.of(train_df, space))


def predict_by_key(
    df: DataFrame, key: str, models: Mapping[int, LinearModel]
) -> DataFrame:
    """Add a ``prediction`` from the model for each row's ``key``; null if there is no such model.

    ``models`` holds a few models over the same features, such as one per fold or season.
    """
    if not models:
        return df.withColumn("prediction", F.lit(None).cast("double"))
    entries = [(value, model.coefficients) for value, model in models.items()]
    lookup_df = create_local_df(
        df.sparkSession, entries, f"{key} int, coefficients array<double>"
    )
    prediction = _linear_predictor(
        next(iter(models.values())).space, F.col("coefficients")
    )
    joined_df = df.join(F.broadcast(lookup_df), key, "left")
    return joined_df.withColumn("prediction", prediction).drop("coefficients")


def _linear_predictor(space: FeatureSpace, coefficients: Column) -> Column:
    """Build the linear predictor, looking up team coefficients instead of one-hot encoding."""
    total, start_index = coefficients[0], 1
    for code in space.team_codes():
        total += F.get(coefficients, code + start_index)
        start_index += len(space.teams)
    for offset, name in enumerate(space.numbers):
        total += coefficients[start_index + offset] * F.col(name)
    return total
