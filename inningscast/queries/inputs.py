"""Input DataFrames and models shared across queries."""

from functools import cached_property

from pyspark.sql import DataFrame

from inningscast.models.features import FeatureSpace
from inningscast.models.linear import LinearModel, fit_linear
from inningscast.operators.cleaning import (
    RETAINED_COLUMNS,
    TrainTestSplit,
    clean_deliveries,
    temporal_split,
    get_usable_rows,
)
from inningscast.sources.tables import Tables


class Inputs(Tables):
    """A directory of tables, with lazily built standard views of the delivery archive."""

    @cached_property
    def deliveries(self) -> DataFrame:
        """The raw delivery archive."""
        return self.read("deliveries")

    @cached_property
    def cleaned(self) -> DataFrame:
        """The cleaned deliveries, projected to ``RETAINED_COLUMNS``."""
        return clean_deliveries(self.deliveries, self.rules).select(*RETAINED_COLUMNS)

    @cached_property
    def usable(self) -> DataFrame:
        """The rows usable for model training or testing."""
        return get_usable_rows(self.deliveries, self.rules)

    @cached_property
    def split(self) -> TrainTestSplit:
        """The usable rows, split into training seasons and later test seasons."""
        return temporal_split(self.deliveries, self.rules)

    @cached_property
    def space(self) -> FeatureSpace:
        """The default feature space for the allowed teams."""
        return FeatureSpace(self.rules.teams)

    @cached_property
    def linear_model(self) -> LinearModel:
        """The linear model fitted on the training seasons."""
        return fit_linear(self.split.train, self.space)

    @cached_property
    def test_predictions(self) -> DataFrame:
        """The test rows with the linear model's ``prediction`` column."""
        return self.linear_model.transform(self.split.test)
