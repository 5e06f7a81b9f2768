"""Tests that sketch-based reports stay within their error bounds."""

import numpy as np
import pandas as pd

from inningscast.queries import evaluation, exploration
from tests import brute_force
from tests.support import read_records


def is_near_quantile(values, estimate, probability, rank_tolerance):
    fraction_below = np.mean(values < estimate - 1e-6)
    fraction_at_or_below = np.mean(values <= estimate + 1e-6)
    return (
        fraction_below <= probability + rank_tolerance
        and fraction_at_or_below >= probability - rank_tolerance
    )


def test_approx_runs_quartiles_are_within_tolerance(spark, data_dir):
    pdf = pd.DataFrame(read_records(data_dir, "deliveries")).dropna(
        subset=["venue", "runs"]
    )
    pdf = pdf[(pdf.overs >= 0) & (pdf.overs < 20)]
    grouped = pdf.runs.groupby([pdf.venue, pdf.overs // 1])
    runs_by_group = {key: runs.to_numpy() for key, runs in grouped}
    estimates = exploration.approx_runs_quartiles(spark, data_dir).collect()
    assert len(estimates) == len(runs_by_group)
    for venue, over_no, row_count, *quartiles in estimates:
        runs = runs_by_group[venue, over_no]
        assert row_count == len(runs)
        for estimate, probability in zip(quartiles, (0.25, 0.5, 0.75)):
            assert estimate in runs and is_near_quantile(
                runs, estimate, probability, 0.01
            )


def test_approx_error_quantiles_are_within_tolerance(spark, data_dir):
    teams, train, test = brute_force.split(data_dir)
    coefficients = brute_force.least_squares(
        brute_force.build_design_matrix(train, teams), train.total
    )
    pdf = pd.concat([train, test])
    errors = np.abs(
        pdf.total
        - brute_force.predict(coefficients, brute_force.build_design_matrix(pdf, teams))
    )
    estimates = evaluation.approx_error_quantiles(spark, data_dir).collect()
    assert {
        row.season: row.row_count for row in estimates
    } == pdf.season.value_counts().to_dict()
    for season, _, *quantiles in estimates:
        for estimate, probability in zip(quantiles, (0.5, 0.9, 0.99)):
            assert is_near_quantile(
                errors[pdf.season == season], estimate, probability, 0.005
            )


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    pdf = pd.DataFrame(
        row | {"season": match_date.year}
        for row in read_records(data_dir, "deliveries")
        if (match_date := brute_force.parse_date(row["match_date"]))
    )
    estimates = exploration.approx_distinct_levels(spark, data_dir).collect()
    assert len(estimates) == 5 * pdf.season.nunique()
    for season, column, value_count, season_estimate, cumulative_estimate in estimates:
        season_values = pdf[pdf.season == season][column]
        cumulative_values = pdf[pdf.season <= season][column]
        assert value_count == season_values.count()
        for estimate, exact in (
            (season_estimate, season_values.nunique()),
            (cumulative_estimate, cumulative_values.nunique()),
        ):
            assert abs(estimate - exact) <= max(2, 0.05 * exact)
