"""Tests that every query with a SQL equivalent matches the DuckDB reference result."""

import re

import pytest

from inningscast.queries import (
    evaluation_sql,
    exploration_sql,
    forecasts_sql,
    preparation_sql,
    streams_sql,
    training_sql,
)
from inningscast.queries.catalog import all_queries
from tests.support import assert_matches_sql, plans_since

QUERIES = all_queries()
SQL = {
    name: getattr(module, name.upper())
    for module in (
        evaluation_sql,
        exploration_sql,
        forecasts_sql,
        preparation_sql,
        streams_sql,
        training_sql,
    )
    for name in QUERIES
    if hasattr(module, name.upper())
}


@pytest.mark.parametrize("name", SQL)
def test_query_matches_sql_without_cross_joins_or_row_udfs(spark, data_dir, name):
    plan_offset, _ = plans_since(spark)
    assert_matches_sql(QUERIES[name](spark, data_dir), data_dir, SQL[name])
    _, plans = plans_since(spark, plan_offset)
    assert plans and not re.search(
        "Cartesian|NestedLoop|BatchEvalPython", "".join(plans)
    )


@pytest.mark.usefixtures("nothing_is_small")
@pytest.mark.parametrize(
    "name",
    [
        "label_encode",
        "build_deliveries_from_feed",
        "scenario_backtest",
        "stream_live_forecast",
    ],
)
def test_query_matches_sql_without_broadcast_joins(spark, awkward_dir, name):
    assert_matches_sql(QUERIES[name](spark, awkward_dir), awkward_dir, SQL[name])
