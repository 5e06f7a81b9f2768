"""Tests that model fits and correlations stay numerically accurate with extreme outliers."""

import math
from fractions import Fraction

import numpy as np
import pytest

from inningscast.models import moments
from inningscast.models.features import FeatureSpace
from inningscast.models.linear import fit_linear
from inningscast.operators.correlation import correlation_pairs
from inningscast.queries import evaluation
from tests import brute_force
from tests.brute_force import build_design_matrix, exact_least_squares, predict, rmse
from tests.support import assert_same_rows, read_records, write_tables

# Deliberate data entry errors, each applied to a copy of a training row.
OUTLIER_CASES = {
    "wickets": [{"wickets": 99_999_999, "wickets_last_5": 99_999_999}],
    "runs": [{"runs": 2**31 - 1, "runs_last_5": 2**31 - 1}],
    "many": [
        {"overs": 1e200},
        *({"runs": 10**8 + n, "runs_last_5": 10**8} for n in range(30)),
    ],
}


@pytest.fixture(scope="module", params=OUTLIER_CASES)
def dirty_dir(request, tiny_dir, tmp_path_factory):
    records = read_records(tiny_dir, "deliveries")
    first_train_id = brute_force.split(tiny_dir)[1].row_id.iloc[0]
    [valid_row] = (row for row in records if row["row_id"] == first_train_id)
    outliers = [
        valid_row | overrides | {"row_id": -n}
        for n, overrides in enumerate(OUTLIER_CASES[request.param], 1)
    ]
    tables = {
        "deliveries": records + outliers,
        "teams": read_records(tiny_dir, "teams"),
    }
    return write_tables(tmp_path_factory.mktemp("dirty"), **tables)


def test_per_venue_models_match_exact_least_squares(spark, dirty_dir):
    _, train, test = brute_force.split(dirty_dir)
    global_model = exact_least_squares(train, [])
    expected = []
    for venue, venue_train in train.groupby("venue"):
        venue_test, venue_model = test[test.venue == venue], exact_least_squares(
            venue_train, []
        )
        errors = [
            rmse(venue_test.total, predict(model, build_design_matrix(venue_test, [])))
            for model in (venue_model, global_model)
        ]
        expected.append((venue, len(venue_train), len(venue_test), *errors))
    assert_same_rows(evaluation.per_venue_models(spark, dirty_dir), expected)


def test_cells_are_aggregated_on_executors_when_most_values_are_large(
    spark, monkeypatch
):
    monkeypatch.setattr(moments, "MAX_COLLECTED_CELLS", 10)
    df = spark.range(300).selectExpr(
        "id * 5000 AS runs", "runs * 2 + 7 AS total", "id % 2 AS k"
    )
    feature_space = FeatureSpace((), (), ("runs",))
    assert fit_linear(df, feature_space).coefficients == (7, 2)
    assert [
        group.row_count for group in moments.Moments.by("k", df, feature_space).values()
    ] == [150, 150]


def exact_correlation(pairs):
    complete_pairs = [tuple(map(Fraction, pair)) for pair in pairs if None not in pair]
    x, y = (
        np.array(column) - sum(column) / len(complete_pairs)
        for column in zip(*complete_pairs)
    )
    return math.copysign(
        math.sqrt((x @ y) ** 2 / (x @ x) / (y @ y)), 1 if x @ y > 0 else -1
    )


@pytest.mark.parametrize(
    ("shift", "scale", "added"),
    [
        (0, 1, [(1e100, 3.0)]),
        (0, 1, [(1e200, 3.0)]),
        (0, 1, [(1e200, None)]),
        (0, 1, [(1.7e308, 3.0), (-1.7e308, 1e140), (1e129, 1e131)]),
        (1e9, 1, []),
        (0, 1e-200, []),
    ],
)
def test_correlations_are_accurate_at_extreme_magnitudes(spark, shift, scale, added):
    pairs = [
        (float(shift + n % 17 * scale), float(n % 17 + n % 5)) for n in range(500)
    ] + added
    actual_df = correlation_pairs(
        spark.createDataFrame(pairs, "a double, b double")
    ).drop("pair_count")
    r = exact_correlation(pairs)
    assert_same_rows(
        actual_df, [("a", "a", 1.0), ("b", "b", 1.0), ("a", "b", r), ("b", "a", r)]
    )
