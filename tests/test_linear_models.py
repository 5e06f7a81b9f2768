"""Tests for the linear model and derived models against dense NumPy reference implementations."""

import math

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.sql import functions as F
from inningscast.models.features import FeatureSpace
from inningscast.models.kernels.gram import GramMatrix
from inningscast.models.linear import fit_linear
from inningscast.models.validation import cross_validate
from inningscast.queries import evaluation
from inningscast.queries.inputs import Inputs
from tests import brute_force
from tests.brute_force import build_design_matrix, least_squares, predict, rmse
from tests.support import assert_same_rows

RUNS_ONLY = FeatureSpace(teams=(), team_columns=(), numbers=("runs",))


def make_runs_and_totals_df(spark, pairs):
    return spark.createDataFrame(pairs, "runs int, total int")


@settings(deadline=None, max_examples=300, derandomize=True)
@given(
    arrays(int, st.tuples(st.integers(1, 8), st.just(5)), elements=st.integers(0, 6))
)
def test_solver_returns_minimum_norm_slopes_when_underdetermined(values):
    x = values[:, :-1] * [0.1, 1, 1, 7] + [15, 100, 0, 30]
    y = values[:, -1] + 150.0
    matrix = np.column_stack([np.ones(len(x)), x, y])
    coefficients = GramMatrix.of_sums(matrix.T @ matrix).solve()
    expected = least_squares(x, y)
    assert coefficients == pytest.approx(expected, rel=1e-6, abs=1e-6)
    error = rmse(y, predict(expected, x))
    assert GramMatrix.of_sums(matrix.T @ matrix).rmse(coefficients) == pytest.approx(
        error, abs=1e-4
    )


def test_extreme_outlier_does_not_mask_other_features():
    rng = np.random.default_rng(1)
    x = np.column_stack(
        [np.eye(3)[rng.integers(3, size=500)], rng.integers(200, size=(500, 2))]
    )
    y = x @ [5, -5, 0, 1, 0.5] + rng.normal(size=500)
    x[0, -1] = 2**31 - 1
    matrix = np.column_stack([np.ones(len(x)), x, y])
    drop_first_coefficients = least_squares(x[:, 1:] / [1, 1, 1, 1e7], y) / [
        1,
        1,
        1,
        1,
        1e7,
    ]
    coefficients = GramMatrix.of_sums(matrix.T @ matrix).solve()
    assert predict(coefficients, x) == pytest.approx(
        predict(drop_first_coefficients, x[:, 1:])
    )
    assert coefficients[1:4].sum() == pytest.approx(0, abs=1e-9)


def test_unseen_batting_team_has_zero_coefficient(spark, awkward_dir):
    inputs = Inputs(spark, awkward_dir)
    teams, train, _ = brute_force.split(awkward_dir)
    train = train[train.bat_team != teams[2]]
    train_df = inputs.split.train
    model = fit_linear(train_df.where(train_df.bat_team != teams[2]), inputs.space)
    assert model.coefficients == pytest.approx(
        least_squares(build_design_matrix(train, teams), train.total)
    )
    assert model.terms[f"bat_team_{teams[2]}"] == pytest.approx(0, abs=1e-9)


def test_cross_validation_returns_null_metrics_for_single_fold(spark, awkward_dir):
    inputs = Inputs(spark, awkward_dir)
    single_match_df = inputs.split.train.where("mid = -7")
    folds_df = cross_validate(single_match_df, inputs.space)
    assert_same_rows(folds_df, [(3, 0, single_match_df.count(), None, None)])


@pytest.mark.parametrize(
    ("query", "group"),
    [(evaluation.per_venue_models, "venue"), (evaluation.per_over_models, "over_no")],
)
def test_fits_one_model_per_group(spark, data_dir, query, group):
    _, *splits = brute_force.split(data_dir)
    train, test = (pdf.assign(over_no=pdf.overs.astype(int)) for pdf in splits)
    global_model = least_squares(build_design_matrix(train, []), train.total)
    expected = []
    for key, group_train in train.groupby(group):
        group_test, group_model = test[test[group] == key], least_squares(
            build_design_matrix(group_train, []), group_train.total
        )
        errors = [
            rmse(group_test.total, predict(model, build_design_matrix(group_test, [])))
            for model in (group_model, global_model)
        ]
        expected.append((key, len(group_train), len(group_test), *errors))
    assert_same_rows(query(spark, data_dir), expected)


def test_constant_target_yields_intercept_only_model(spark, awkward_dir):
    inputs = Inputs(spark, awkward_dir)
    model = fit_linear(inputs.split.train.withColumn("total", F.lit(150)), inputs.space)
    assert model.coefficients == (150, *[0] * 21)


def test_fit_handles_values_that_overflow_when_squared(spark):
    df = spark.createDataFrame([(1e300, 1), (1.0, 2)], "runs double, total int")
    assert fit_linear(df, RUNS_ONLY).coefficients == pytest.approx(
        (2, -1e-300), abs=0, rel=1e-12
    )
