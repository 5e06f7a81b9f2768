"""Edge-case tests for individual operators, with hand-computed expected results."""

import math
from datetime import date
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from inningscast import Rules
from inningscast.functions.dates import parse_date, is_up_to_season
from inningscast.operators import imputation
from inningscast.operators.cleaning import has_allowed_teams, is_past_warmup
from inningscast.operators.columns import (
    MissingColumnsError,
    drop_columns,
    numeric_columns,
    select_columns,
)
from inningscast.operators.correlation import correlation_pairs
from inningscast.operators.encoding import MAX_INDICATOR_COLUMNS, Vocabulary
from inningscast.operators.feed import compute_ball_totals, with_pace
from inningscast.operators.profiling import histogram, table_profile
from inningscast.operators.quality import team_continuity
from inningscast.operators.quantiles import (
    discrete_quantile,
    add_cumulative_frequencies,
    interpolated_quantile,
)
from inningscast.rules import MAX_TEAMS
from tests.support import assert_same_rows, make_df


def make_single_column_df(spark, schema, values):
    return spark.createDataFrame([(value,) for value in values], schema)


def test_team_allowlist_is_sorted_deduplicated_and_bounded():
    assert Rules(("b", "B", "a", "b")).teams == ("B", "a", "b")
    with pytest.raises(ValueError, match="at most"):
        Rules(tuple(map(str, range(MAX_TEAMS + 1))))


def test_columns_are_resolved_by_exact_name(spark):
    df = spark.createDataFrame([(1, "x", 2.0)], ["non-striker", "St. Dot", "a`b"])
    assert_same_rows(select_columns(df, ["a`b", "St. Dot"]), [(2.0, "x")])
    assert drop_columns(df, ["St. Dot"]).columns == numeric_columns(df)
    for operator in (select_columns, drop_columns):
        with pytest.raises(MissingColumnsError, match="non_striker"):
            operator(df, ["non_striker"])


def test_parse_date_accepts_only_valid_dates(spark):
    valid = {
        "2008-04-18": date(2008, 4, 18),
        "2016-2-29": date(2016, 2, 29),
        "0001-1-1": date.min,
    }
    invalid = [
        "2017-02-30",
        "18/04/2008",
        "2008-04",
        " 2008-4-8",
        "2008-4-8\n",
        "2008-4-8T",
        "",
        None,
    ]
    df = make_single_column_df(spark, "text string", [*valid, *invalid])
    parsed_df = df.select("text", parse_date(F.col("text")))
    assert dict(parsed_df.collect()) == valid | dict.fromkeys(invalid)


@pytest.mark.parametrize("sql_type", ["string", "date"])
def test_season_cutoff_is_end_of_year(spark, sql_type):
    df = make_single_column_df(
        spark, "day string", ["2016-12-31", "2016-9-9", "2017-01-01", "2019-5-10", None]
    )
    within_cutoff = is_up_to_season(F.col("day").cast(sql_type), 2016)
    assert [row[0] for row in df.select(within_cutoff).collect()] == [
        True,
        True,
        False,
        False,
        None,
    ]


def test_max_season_cutoff_includes_all_dates(spark):
    df = make_single_column_df(spark, "day string", ["2016-4-9", "9999-12-31"])
    assert df.filter(is_up_to_season(F.col("day"), 9999)).count() == 2


def test_both_teams_must_be_allowed(spark):
    pairs = [("A", "B"), ("A", "A"), ("A", "C"), ("a", "B"), (None, "B")]
    df = spark.createDataFrame(pairs, "bat_team string, bowl_team string")
    assert_same_rows(df.filter(has_allowed_teams(["A", "B"])), pairs[:2])
    assert_same_rows(df.filter(has_allowed_teams([])), [])


def test_warmup_ends_at_exactly_five_overs(spark):
    df = make_single_column_df(
        spark, "overs double", [4.6, 5.0, 5.1, None, math.nan, math.inf]
    )
    assert_same_rows(df.filter(is_past_warmup(5.0)), [(5.0,), (5.1,)])


def test_correlation_uses_pairwise_complete_rows(spark):
    values = [(1, 1.0), (2, 3.0), (4, 4.0), (None, 9.0), (7, math.nan)]
    df = spark.createDataFrame(values, "a int, b double").withColumn(
        "constant", F.lit(5.1)
    )
    pairs_df = correlation_pairs(df).filter("x = 'a'").drop("x")
    assert_same_rows(
        pairs_df, [("a", 4, 1.0), ("b", 3, 13 / 14), ("constant", 4, None)]
    )


def test_profile_and_correlation_handle_empty_input(spark):
    df = make_single_column_df(spark, "a int", [])
    assert_same_rows(table_profile(df), [("a", 0, "int", 0, 1, 0, 0)])
    assert_same_rows(correlation_pairs(df), [("a", "a", 0, None)])


def test_negative_values_fall_in_negative_bins(spark):
    df = make_single_column_df(
        spark, "runs double", [-1.0, 0.0, 9.9, 10.0, math.nan, None]
    )
    expected = [("runs", -10, 1, 0.25), ("runs", 0, 2, 0.5), ("runs", 10, 1, 0.25)]
    assert_same_rows(histogram(df, {"runs": 10}), expected)


def test_quantiles_are_exact_over_wide_value_range(spark):
    counts = [(None, -(10**9), 7), (None, 5, 43), (None, 9000, 49), (None, 10**9, 1)]
    frequencies_df = spark.createDataFrame(
        counts, "key string, value int, frequency bigint"
    )
    quantiles_df = add_cumulative_frequencies(frequencies_df, ["key"]).agg(
        interpolated_quantile(0.5),
        discrete_quantile(Fraction(7, 100)),
        discrete_quantile(Fraction(8, 100)),
    )
    assert_same_rows(quantiles_df, [(4502.5, -(10**9), 5)])


def test_imputation_avoids_truncation_and_breaks_mode_ties_alphabetically(spark):
    values = [(1, "b", None), (2, "a", None), (None, None, None)]
    df = spark.createDataFrame(values, "n int, name string, unknown int")
    fill_values = imputation.compute_medians_and_modes(df, ["n", "unknown"], ["name"])
    assert fill_values == {"n": 1.5, "unknown": None, "name": "a"}
    assert imputation.compute_means(df, ["n", "unknown"]) == {"n": 1.5, "unknown": None}
    expected = [(1.0, "b", None), (2.0, "a", None), (1.5, "a", None)]
    assert_same_rows(imputation.fill_missing(df, fill_values), expected)


def test_one_hot_encoding_keeps_all_categories_in_sorted_order(spark):
    df = make_single_column_df(spark, "c string", ["b", "St. a", "b", None])
    vocabulary = Vocabulary.learn(df, ["c"])
    encoded_df = vocabulary.with_indicators(df)
    assert encoded_df.columns == ["c_St. a", "c_b"]
    assert_same_rows(encoded_df, [(0, 1), (1, 0), (0, 1), (0, 0)])
    assert_same_rows(
        vocabulary.indicator_names(), [("c", 0, "c_St. a"), ("c", 1, "c_b")]
    )


def test_one_hot_encoding_rejects_high_cardinality(spark):
    df = spark.range(MAX_INDICATOR_COLUMNS + 1).selectExpr("string(id) AS name")
    with pytest.raises(ValueError, match="too many"):
        Vocabulary.learn(df, ["name"]).with_indicators(df)


def test_with_pace_converts_overs_to_balls(spark):
    states = [(79, 9.2), (30, 4.6), (30, 5.0), (1, 0.0), (1, 20.1)]
    pace_df = with_pace(spark.createDataFrame(states, "runs int, overs double")).drop(
        "runs", "overs"
    )
    five_overs_row = (30, 6.0, 0.25, 90)
    expected = [
        (56, 474 / 56, 56 / 120, 64),
        five_overs_row,
        five_overs_row,
        (0, None, 0.0, 120),
    ]
    assert_same_rows(pace_df, [*expected, (None, None, None, None)])


def test_five_over_window_spans_thirty_rows_despite_sequence_gaps(spark):
    balls = [
        {"event_id": n, "mid": 1, "seq": 2 * n, "ball_runs": 1} for n in range(1, 32)
    ]
    last_ball_df = compute_ball_totals(make_df(spark, "ball_events", balls)).filter(
        "seq = 62"
    )
    assert_same_rows(
        last_ball_df.select("runs", "runs_last_5", "wickets", "total"),
        [(31, 30, 0, 31)],
    )


def test_team_continuity_counts_seasons_with_only_null_teams(spark):
    rows = [
        {"mid": 1, "match_date": "2010-1-1", "bat_team": "A"},
        {"match_date": "2011-1-1"},
    ]
    report_df = team_continuity(
        make_df(spark, "deliveries", rows), make_df(spark, "teams", [])
    )
    assert_same_rows(report_df, [("A", 2010, 2010, 1, 1, 0, False, None)])
