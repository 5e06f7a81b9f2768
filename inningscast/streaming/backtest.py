"""Track forecast accuracy as match results arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from inningscast.models.linear import LinearModel
from inningscast.models.scoring import with_forecast
from inningscast.operators.joins import join_lookup, materialize_with_size
from inningscast.operators.requests import normalize_requests
from inningscast.rules import Rules
from inningscast.streaming.runtime import StreamJob, deduplicate_stream
from inningscast.streaming.upserts import UpsertTable
from inningscast.workspace import truncate_lineage

_SUMS = ("pairs", "error_sum", "in_band")
_DAY_SCHEMA = "request_day date, pairs bigint, error_sum double, in_band bigint"
_RESULT_SCHEMA = "mid bigint, final_runs int"
_FORECAST_SCHEMA = "mid bigint, request_id bigint, request_day date, prediction double, low bigint, high bigint"


class DailyBacktest(StreamJob):
    """Joins valid requests to match results, in either arrival order, and aggregates by day.

    Streaming state is used only to deduplicate requests and results. Results, and forecasts that
    arrive before their result, are stored once in tables that each batch looks up by match ID.
    """

    def start(
        self, requests: DataFrame, results: DataFrame, model: LinearModel, rules: Rules
    ) -> StreamingQuery:
        """Start or resume processing the ``requests`` and ``results`` streams."""
        non_null_requests = requests.dropna(subset=["mid", "requested_at"])
        scored_df = with_forecast(
            normalize_requests(non_null_requests), model, rules
        ).filter("valid")
        request_day = F.to_date("requested_at").alias("request_day")
        forecasts = scored_df.select(
            "mid", "request_id", request_day, "prediction", "low", "high"
        )
        final_scores = results.select("mid", "final_runs").dropna()
        events = forecasts.unionByName(
            final_scores, allowMissingColumns=True
        ).withColumn(
            "key",
            F.coalesce(
                F.col("request_id").cast("string"), F.format_string("mid %d", "mid")
            ),
        )
        deduplicated_df = deduplicate_stream(events, "key").drop("key")
        return self._launch(deduplicated_df.writeStream.foreachBatch(self._add))

    def accuracy(self) -> DataFrame:
        """Return the matched forecast count, MAE and in-band count for each request day."""
        daily_totals = self._commits("days").read_latest(_DAY_SCHEMA)
        return daily_totals.selectExpr(
            "request_day", "pairs", "error_sum / pairs AS mae", "in_band"
        )

    def _add(self, events: DataFrame, batch_id: int) -> None:
        """Add this batch's metrics to the previous daily totals and commit a new version."""
        batch_metrics = self._settle(truncate_lineage(events), batch_id).selectExpr(
            "request_day",
            "1L AS pairs",
            "abs(final_runs - prediction) AS error_sum",
            "if(final_runs BETWEEN low AND high, 1L, 0L) AS in_band",
        )
        commits = self._commits("days")
        previous_totals = commits.read(_DAY_SCHEMA, [batch_id - 1] if batch_id else [])
        sum_exprs = [F.sum(name).alias(name) for name in _SUMS]
        commits.write(
            batch_id,
            batch_metrics.unionByName(previous_totals)
            .groupBy("request_day")
            .agg(*sum_exprs),
        )

    def _settle(self, events: DataFrame, batch_id: int) -> DataFrame:
        """Return newly matched forecast-result pairs and store unmatched forecasts for later."""
        results_table = UpsertTable(self._commits("results"), _RESULT_SCHEMA, ["mid"])
        pending_table = UpsertTable(
            self._commits("early"), _FORECAST_SCHEMA, ["mid", "request_id"]
        )
        new_results = events.filter("request_id IS NULL")
        results_table.upsert(new_results, batch_id)
        known_results = materialize_with_size(
            results_table.lookup(
                materialize_with_size(events.select("mid").distinct()), batch_id
            )
        )

        new_forecasts = events.filter("request_id IS NOT NULL").drop("final_runs")
        pending_forecasts = pending_table.lookup(
            materialize_with_size(new_results.select("mid")), batch_id - 1
        )
        joined_df = join_lookup(
            new_forecasts.unionByName(pending_forecasts), known_results, ["mid"]
        )
        pending_table.upsert(joined_df.filter("final_runs IS NULL"), batch_id)
        return joined_df.filter("final_runs IS NOT NULL")
