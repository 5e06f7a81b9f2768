"""Scalability tests for skew handling, scan pruning and avoiding redundant work."""

import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from inningscast.operators.csv_records import parse_records, with_header_layouts
from inningscast.operators.joins import (
    BROADCAST_CONFIG_KEY,
    join_lookup,
    materialize_with_size,
)
from inningscast.operators.requests import parse_request_payloads
from inningscast.operators.sequences import (
    add_row_numbers,
    add_running_sums,
    add_window_sums,
    summarise_series,
    with_slices,
)
from inningscast.queries import evaluation
from inningscast.queries.inputs import Inputs
from inningscast.session import override_settings
from tests.support import assert_same_rows, executed_plan


@pytest.fixture
def all_partitions(spark):
    """Disable AQE partition coalescing so small test tables keep multiple partitions."""
    with override_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


def max_partition_fraction(df, among="true"):
    """Return the largest fraction of the rows matching ``among`` held by any one partition."""
    partition_ids_df = df.selectExpr(
        "*", f"if({among}, spark_partition_id(), NULL) AS part"
    )
    sizes = partition_ids_df.toPandas().part.value_counts()
    return sizes.max() / sizes.sum()


@pytest.mark.usefixtures("all_partitions")
@pytest.mark.parametrize("stride", [1, 7, 1000, 5000])
def test_window_sums_on_skewed_group_match_single_window(spark, stride):
    df = spark.range(30_000).selectExpr(
        "if(id < 29000, NULL, id % 10) AS key",
        f"(id - 9000) * {stride} AS place",
        "hash(id) AS n",
    )
    totals_df = add_window_sums(
        df,
        ["key"],
        "place",
        running={"a": "n"},
        trailing={"b": "n"},
        final={"c": "n"},
        span=30,
    )
    window = Window.partitionBy("key")
    frames = (
        window.orderBy("place"),
        window.orderBy("place").rowsBetween(-29, 0),
        window,
    )
    assert_same_rows(
        totals_df, df.select("*", *(F.sum("n").over(w) for w in frames)).collect()
    )
    assert max_partition_fraction(totals_df) < 0.5


@pytest.mark.usefixtures("all_partitions")
def test_series_summary_includes_deltas_across_slice_boundaries(spark):
    df = spark.range(9000).selectExpr(
        "if(id < 8990, -1, id) AS key", "id", "hash(id) % 99 AS n"
    )
    summary_df = summarise_series(
        df,
        ["key"],
        ["id"],
        ["n"],
        lambda prev, curr: F.abs(curr["n"] - prev["n"]),
        F.sum,
        100,
    )
    delta = F.abs(F.col("n") - F.lag("n").over(Window.partitionBy("key").orderBy("id")))
    aggs = F.min_by("n", "id"), F.max_by("n", "id"), F.min("n"), F.max("n")
    expected_df = (
        df.withColumn("step", delta)
        .groupBy("key")
        .agg(F.count("*"), *aggs, F.sum("step"))
    )
    assert_same_rows(summary_df, expected_df.collect())
    assert with_slices(df, ["key"], ["id"], 100).select("slice").distinct().count() > 50
    shuffles = re.findall(
        r"Exchange \w+partitioning\((.*), \d+\)", executed_plan(summary_df)
    )
    assert [re.sub(r"#\w+", "", keys) for keys in shuffles] == ["key", "key, slice"]


def test_sliced_running_sums_match_single_window(spark):
    columns = "nullif(id % 3, 0) AS key", "sqrt(id) AS x", "hash(id) AS n"
    table = materialize_with_size(spark.range(5000).selectExpr(*columns))
    sliced_df, unsliced_df = (
        add_running_sums(table, ["key"], "x", ["n"], size) for size in (70, 5000)
    )
    assert_same_rows(sliced_df, unsliced_df.collect())


@pytest.mark.usefixtures("all_partitions")
def test_row_numbering_distributes_large_groups_across_partitions(spark):
    df = spark.range(9000).selectExpr("string(id % 2) AS parity", "id").repartition(5)
    numbered_df = add_row_numbers(df, "parity", ["id"], "number")
    assert_same_rows(numbered_df, [(str(n % 2), n, n // 2) for n in range(9000)])
    assert max_partition_fraction(numbered_df) < 0.25


def test_lookup_is_broadcast_only_when_measured_size_is_within_threshold(spark):
    df = spark.range(100)
    lookup = materialize_with_size(df.withColumn("text", F.repeat(F.lit("x"), 1000)))
    for threshold, join_strategy in (
        (200_000, "BroadcastHashJoin"),
        (100_000, "SortMergeJoin"),
    ):
        with override_settings(spark, {BROADCAST_CONFIG_KEY: threshold}):
            assert join_strategy in executed_plan(join_lookup(df, lookup, ["id"]))


@pytest.mark.usefixtures("nothing_is_small")
def test_large_lookup_join_splits_skewed_key(spark):
    df = spark.range(0, 300_000, 1, 20).selectExpr(
        "if(id % 2 = 0, 0, id % 5000) AS key", "id"
    )
    lookup = materialize_with_size(df.groupBy("key").count())
    skew_settings = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    with override_settings(spark, skew_settings):
        assert (
            max_partition_fraction(join_lookup(df, lookup, ["key"]), among="key = 0")
            < 0.2
        )


def test_split_and_cleaning_filters_are_pushed_down_and_columns_pruned(spark, tiny_dir):
    with override_settings(spark, {"spark.sql.maxMetadataStringLength": 10_000}):
        plan = executed_plan(evaluation.band_coverage(spark, tiny_dir))
    pushed_filters, read_schema = plan.split("PushedFilters:")[1].split("ReadSchema:")
    for predicate in (
        "In(bat_team",
        "GreaterThanOrEqual(overs,5.0)",
        "(match_date,2017)",
    ):
        assert predicate in pushed_filters
    assert not any(
        name in read_schema for name in ("venue", "batsman", "row_id", "striker")
    )


def test_linear_scoring_avoids_shuffles_and_python_udfs(spark, tiny_dir):
    plan = executed_plan(Inputs(spark, tiny_dir).test_predictions)
    assert "Exchange" not in plan and "Python" not in plan


def test_text_is_parsed_once_when_filtered(spark, tiny_dir):
    inputs = Inputs(spark, tiny_dir)
    parsed_dfs = {
        "from_json": parse_request_payloads(inputs.read("request_messages")),
        "regexp_extract_all": parse_records(
            with_header_layouts(inputs.read("delivery_lines"))
        ),
    }
    for function_name, df in parsed_dfs.items():
        assert executed_plan(df.where("status = 'ok'")).count(function_name) == 1
