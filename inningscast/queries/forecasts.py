"""Batch forecasting jobs for held-out seasons and request tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inningscast.models import scoring
from inningscast.models.store import save_models
from inningscast.models.tree import fit_tree
from inningscast.operators import requests
from inningscast.operators.drift import distribution_drift
from inningscast.plans import promotion
from inningscast.plans.forecasting import (
    answer_requests,
    forecast_held_out,
    predict_from_saved,
)
from inningscast.queries.inputs import Inputs
from inningscast.rules import STATE_COLUMNS
from inningscast.sources.sinks import write_table
from inningscast.workspace import new_temp_path

# Limit the depth of the serving tree, because a fully grown tree overfits the training innings.
SERVING_TREE_DEPTH = 10


def forecast_test_seasons(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the linear model's forecast and the actual total for every ball of the test seasons."""
    inputs = Inputs(spark, data_dir)
    output = output or new_temp_path(spark, "test-forecasts")
    return forecast_held_out(inputs.deliveries, inputs.rules, output)


def score_requests(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Score the requests for in-progress innings and write a forecast range for each."""
    inputs = Inputs(spark, data_dir)
    output = output or new_temp_path(spark, "forecasts")
    raw_requests = inputs.read("forecast_requests")
    return answer_requests(
        raw_requests, inputs.linear_model, inputs.rules, output, strict
    )


def scenario_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each valid request's forecast range with the actual total of its match."""
    inputs = Inputs(spark, data_dir)
    states = requests.normalize_requests(inputs.read("forecast_requests"))
    columns = ["request_id", "mid", "score", "low", "high"]
    forecasts = scoring.with_forecast(states, inputs.linear_model, inputs.rules).filter(
        "valid"
    )
    deduplicated = forecasts.select(*columns).dropDuplicates(["request_id"])
    with_actuals = requests.with_results(deduplicated, inputs.read("innings_results"))
    return with_actuals.select(*columns, "actual", "in_band")


def score_with_saved_models(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save a linear model and a tree, then score the requests using only the saved models."""
    inputs = Inputs(spark, data_dir)
    output = output or new_temp_path(spark, "models")
    tree = fit_tree(inputs.split.train, inputs.space, SERVING_TREE_DEPTH)
    save_models(spark, {"linear": inputs.linear_model, "tree": tree}, output)
    return predict_from_saved(output, inputs.read("forecast_requests"))


def encode_requests(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each request's feature vector and quarantine requests that cannot be encoded."""
    inputs = Inputs(spark, data_dir)
    encoded = scoring.encode_requests(inputs.read("forecast_requests"), inputs.space)
    write_table(
        encoded.quarantined, output or new_temp_path(spark, "unencodable-requests")
    )
    return encoded.accepted


def bind_request_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each JSON payload into a typed request with defaults, or report why it was rejected."""
    messages = (
        Inputs(spark, data_dir).read("request_messages").select("message_id", "payload")
    )
    return requests.parse_request_payloads(messages).drop("payload").distinct()


def request_range_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find request values outside the training data's range, where forecasts extrapolate."""
    inputs = Inputs(spark, data_dir)
    raw_requests = inputs.read("forecast_requests")
    return requests.find_out_of_range_values(
        raw_requests, inputs.split.train, STATE_COLUMNS
    )


def request_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the monthly drift of each request feature from its training distribution."""
    inputs = Inputs(spark, data_dir)
    space = inputs.space
    codes = dict(zip(space.team_columns, space.team_codes()))
    month = F.trunc(F.to_date("requested_at"), "month").alias("request_month")
    valid = requests.normalize_requests(inputs.read("forecast_requests")).filter(
        space.accepts()
    )
    serving = (
        valid.withColumns(codes)
        .select("request_id", month, *space.input_columns)
        .distinct()
    )
    training = inputs.split.train.withColumns(codes)
    return distribution_drift(
        training, serving, "request_month", space.team_columns, space.numbers
    )


def retrain_and_promote(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Retrain with one more season and promote the model if it does better on actual results."""
    inputs = Inputs(spark, data_dir)
    output = output or new_temp_path(spark, "promotion")
    raw_requests = inputs.read("forecast_requests")
    results = inputs.read("innings_results")
    return promotion.retrain_and_promote(
        inputs.deliveries, raw_requests, results, inputs.rules, output
    )
