"""Tests for decision trees, random forests, model persistence and model comparison."""

import os
import subprocess
import sys
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from inningscast.queries import forecasts
from inningscast.queries.inputs import Inputs
from tests import brute_force
from tests.brute_force import (
    build_design_matrix,
    least_squares,
    predict,
    fit_regression_tree,
    rmse,
)
from tests.support import assert_same_rows, read_records


@pytest.fixture(scope="module")
def inputs(spark, awkward_dir):
    return Inputs(spark, awkward_dir)


@pytest.fixture(scope="module")
def tree_predictions(awkward_dir):
    """Return the reference regression tree's prediction for every train and test row."""
    teams, train, test = brute_force.split(awkward_dir)
    tree = fit_regression_tree(
        build_design_matrix(train, teams), train.total.to_numpy()
    )
    combined_pdf = pd.concat([train, test])
    return list(
        zip(combined_pdf.row_id, map(tree, build_design_matrix(combined_pdf, teams)))
    )


def test_requests_are_scored_with_saved_models(spark, awkward_dir):
    teams, train, _ = brute_force.split(awkward_dir)
    x = build_design_matrix(train, teams)
    y = train.total.to_numpy()
    valid = brute_force.valid_requests(
        read_records(awkward_dir, "forecast_requests"), teams
    )
    expected_linear = predict(
        least_squares(x, y), build_design_matrix(valid, teams)
    ).tolist()
    expected_tree = map(
        fit_regression_tree(x, y, forecasts.SERVING_TREE_DEPTH),
        build_design_matrix(valid, teams),
    )
    predictions_df = forecasts.score_with_saved_models(spark, awkward_dir)
    assert_same_rows(
        predictions_df, zip(valid.request_id, expected_linear, expected_tree)
    )
