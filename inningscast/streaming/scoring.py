"""Score streaming forecast requests with a pretrained model."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from inningscast.models.linear import LinearModel
from inningscast.models.scoring import with_forecast
from inningscast.operators.requests import normalize_requests, parse_request_payloads
from inningscast.rules import OK, Rules
from inningscast.sources.sinks import OUTCOME, ValidationSink, ValidationResult
from inningscast.streaming.runtime import StreamJob, deduplicate_stream

_FORECAST_SCHEMA = "request_id bigint, score bigint, low bigint, high bigint"
_RESPONSE_SCHEMA = (
    "message_id bigint, score bigint, low bigint, high bigint, payload string, reason string, "
    f"{OUTCOME} string"
)
_MESSAGE_SINK = ValidationSink(
    accepted=("message_id", "score", "low", "high"),
    quarantined=("message_id", "payload", "reason"),
)


class RequestScorer(StreamJob):
    """Appends one forecast for each typed request; its range is null if the request is invalid."""

    def start(
        self, requests: DataFrame, model: LinearModel, rules: Rules
    ) -> StreamingQuery:
        """Start or resume scoring the ``requests`` stream."""
        scored_df = with_forecast(normalize_requests(requests), model, rules)
        deduplicated_df = deduplicate_stream(
            scored_df.select("request_id", "score", "low", "high"), "request_id"
        )
        return self._launch(
            deduplicated_df.writeStream.format("parquet").option("path", self._path)
        )

    def forecasts(self) -> DataFrame:
        """Return all forecasts written so far."""
        return self.spark.read.schema(_FORECAST_SCHEMA).parquet(self._path)

    @property
    def _path(self) -> str:
        return f"{self.folder}/forecasts"


class MessageScorer(StreamJob):
    """Deduplicates and scores raw JSON requests, quarantining invalid ones with a reason."""

    def start(
        self, messages: DataFrame, model: LinearModel, rules: Rules
    ) -> StreamingQuery:
        """Start or resume scoring the ``messages`` stream."""
        requests = parse_request_payloads(
            deduplicate_stream(messages.select("message_id", "payload"), "message_id")
        )
        reason = F.when(F.col("status") != OK, F.col("status")).otherwise(
            "unknown_team"
        )
        responses = with_forecast(
            normalize_requests(requests), model, rules
        ).withColumn("reason", reason)
        writer = _MESSAGE_SINK.route(responses, F.col("valid")).writeStream.partitionBy(
            OUTCOME
        )
        return self._launch(writer.format("parquet").option("path", self._path))

    def answers(self) -> ValidationResult:
        """Return all forecasts and quarantined messages written so far."""
        return _MESSAGE_SINK.split(
            self.spark.read.schema(_RESPONSE_SCHEMA).parquet(self._path)
        )

    @property
    def _path(self) -> str:
        return f"{self.folder}/answers"
