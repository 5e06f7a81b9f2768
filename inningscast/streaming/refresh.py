"""Incrementally refit the linear model as deliveries arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from inningscast.frames import create_local_df
from inningscast.models.features import FeatureSpace, NoTrainingRowsError
from inningscast.models.linear import INTERCEPT, LinearModel
from inningscast.models.moments import Moments, product_sums
from inningscast.operators.cleaning import get_usable_rows
from inningscast.rules import Rules
from inningscast.streaming.runtime import StreamJob
from inningscast.workspace import truncate_lineage

_TERM_SCHEMA = "term string, coefficient double, rows_seen bigint"


class ModelRefresher(StreamJob):
    """Publishes a least-squares fit over all usable deliveries after each micro-batch.

    Streaming state holds one row of sums per team pair, plus one per extreme outlier value.
    Each delivery is read only once.
    """

    def start(self, deliveries: DataFrame, rules: Rules) -> StreamingQuery:
        """Start or resume training on the ``deliveries`` stream."""
        feature_space = FeatureSpace(rules.teams)

        def process_batch(sums_df: DataFrame, batch_id: int) -> None:
            moments = Moments.from_cells(truncate_lineage(sums_df), feature_space)
            if moments.row_count:
                terms = LinearModel.from_moments(moments).terms
                rows = [(*term, moments.row_count) for term in terms.items()]
                coefficients_df = create_local_df(self.spark, rows, _TERM_SCHEMA)
                self._commits("models").write(batch_id, coefficients_df.coalesce(1))

        sums_df = product_sums(get_usable_rows(deliveries, rules), feature_space)
        return self._launch(
            sums_df.writeStream.outputMode("complete").foreachBatch(process_batch)
        )

    def coefficients(self) -> DataFrame:
        """Return the latest model's coefficients; empty until the first usable delivery."""
        return self._commits("models").read_latest(_TERM_SCHEMA)

    def model(self, rules: Rules) -> LinearModel:
        """Load the latest model for scoring. ``rules`` must match those used to start the job."""
        terms = {row.term: row.coefficient for row in self.coefficients().collect()}
        if not terms:
            raise NoTrainingRowsError
        feature_space = FeatureSpace(rules.teams)
        return LinearModel(
            feature_space,
            tuple(terms[name] for name in (INTERCEPT, *feature_space.names)),
        )
