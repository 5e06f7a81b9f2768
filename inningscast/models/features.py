"""Feature encoding shared by model training and scoring."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inningscast.functions.logic import all_of
from inningscast.functions.numbers import is_finite
from inningscast.operators.cleaning import has_allowed_teams
from inningscast.operators.encoding import indicators
from inningscast.rules import STATE_COLUMNS, TEAM_COLUMNS


class NoTrainingRowsError(ValueError):
    """Raised when there are no usable rows to train a model on."""

    def __init__(self) -> None:
        super().__init__(
            "No usable training rows. Check the allow-list, the dates and the last training "
            "season; the stage audit shows where rows are lost."
        )


@dataclass(frozen=True)
class FeatureSpace:
    """An ordered feature set: one-hot encoded team columns followed by numeric columns."""

    teams: tuple[str, ...]
    team_columns: tuple[str, ...] = TEAM_COLUMNS
    numbers: tuple[str, ...] = STATE_COLUMNS

    @property
    def names(self) -> list[str]:
        """The feature names, in order."""
        indicator_names = [
            f"{column}_{team}" for column in self.team_columns for team in self.teams
        ]
        return [*indicator_names, *self.numbers]

    @property
    def input_columns(self) -> list[str]:
        """The source columns that the features are derived from."""
        return [*self.team_columns, *self.numbers]

    def accepts(self) -> Column:
        """Return a predicate for encodable rows: those with known teams and finite numeric values."""
        has_known_teams = has_allowed_teams(self.teams, self.team_columns)
        all_finite = all_of(is_finite(F.col(name)) for name in self.numbers)
        return F.coalesce(has_known_teams & all_finite, F.lit(False))

    def team_codes(self) -> list[Column]:
        """Encode each team column as an index into ``teams``, or null for an unknown team."""
        teams = F.lit(list(self.teams)).cast("array<string>")
        team_to_index = F.map_from_arrays(
            teams, F.lit(list(range(len(self.teams)))).cast("array<int>")
        )
        return [team_to_index[F.col(column)] for column in self.team_columns]

    def columns(self) -> dict[str, Column]:
        """Return a mapping of feature names to column expressions."""
        features = {}
        for column in self.team_columns:
            features |= indicators(column, self.teams)
        return features | {name: F.col(name) for name in self.numbers}

    def vector(self) -> Column:
        """Assemble all features into a single array of doubles."""
        return F.array(*self.columns().values()).cast("array<double>")

    def compact(self) -> list[Column]:
        """Return a compact encoding as doubles: team indices followed by the numeric features."""
        return [
            value.cast("double")
            for value in (*self.team_codes(), *map(F.col, self.numbers))
        ]


class Regressor(Protocol):
    """A fitted model that predicts the final innings total."""

    space: FeatureSpace

    def transform(self, df: DataFrame, output: str = "prediction") -> DataFrame:
        """Add the raw prediction to rows that ``space`` accepts."""
