"""Build model input tables from raw deliveries or the ball feed."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inningscast.frames import create_local_df
from inningscast.models.features import FeatureSpace
from inningscast.operators.cleaning import (
    RETAINED_COLUMNS,
    in_scope,
    parse_dates,
    get_usable_rows,
)
from inningscast.operators.columns import drop_columns, require_columns
from inningscast.operators.feed import (
    BALL_COLUMNS,
    BALL_KEY,
    FIXTURE_COLUMNS,
    compute_ball_totals,
    with_fixtures,
)
from inningscast.rules import LABEL, TEST, TRAIN, UNUSED_COLUMNS, Rules
from inningscast.sources.sinks import ValidationSink, ValidationResult, write_table

logger = logging.getLogger(__name__)

_FEED_DELIVERY_SINK = ValidationSink(
    accepted=(
        *BALL_KEY,
        *FIXTURE_COLUMNS,
        "batsman",
        "bowler",
        "runs",
        "wickets",
        "overs",
        "runs_last_5",
        "wickets_last_5",
        LABEL,
    ),
    quarantined=BALL_COLUMNS,
)


def clean_archive(
    deliveries: DataFrame, rules: Rules, output: str, strict: bool = False
) -> ValidationResult:
    """Write the in-scope deliveries with unused columns dropped and dates parsed.

    In-scope rows with a missing or invalid date are quarantined with their ``date_text``, or fail
    the job if ``strict`` is set. Dates of out-of-scope rows are never validated.
    """
    require_columns(deliveries, RETAINED_COLUMNS)
    in_scope_df = drop_columns(deliveries, UNUSED_COLUMNS).filter(in_scope(rules))
    quarantine_cols = [
        "date_text" if name == "match_date" else name for name in in_scope_df.columns
    ]
    sink = ValidationSink(accepted=in_scope_df.columns, quarantined=quarantine_cols)
    return sink.write(
        parse_dates(in_scope_df, strict), F.col("match_date").isNotNull(), output
    )


def write_model_table(deliveries: DataFrame, rules: Rules, output: str) -> DataFrame:
    """Write the encoded training and test sets, and return them as one DataFrame.

    ``sets/side=train`` and ``sets/side=test`` contain ``row_id``, ``match_date``, the ``features``
    array and the label. ``feature_names`` maps array indices to names, and ``shapes`` contains the
    row and feature counts of each set.
    """
    require_columns(deliveries, ["row_id", *RETAINED_COLUMNS])
    spark = deliveries.sparkSession
    feature_space = FeatureSpace(rules.teams)
    encoded_df = get_usable_rows(deliveries, rules).select(
        "row_id", "match_date", feature_space.vector().alias("features"), LABEL, "side"
    )
    splits_df = write_table(encoded_df, f"{output}/sets", partition_by=["side"])
    names_df = create_local_df(
        spark, enumerate(feature_space.names), "slot int, feature string"
    )
    write_table(names_df, f"{output}/feature_names")

    row_counts = dict(splits_df.groupBy("side").count().collect())
    shapes = [
        (split, row_counts.get(split, 0), len(feature_space.names))
        for split in (TRAIN, TEST)
    ]
    shape_schema = "side string, row_count bigint, feature_count int"
    write_table(create_local_df(spark, shapes, shape_schema), f"{output}/shapes")
    for shape in shapes:
        logger.info("The %s set has %d rows of %d features", *shape)
    return splits_df


def build_deliveries(
    events: DataFrame, fixtures: DataFrame, output: str
) -> ValidationResult:
    """Write ball feed events as deliveries, enriched with totals and fixture details.

    Balls whose match is missing from ``fixtures`` are quarantined.
    """
    balls_df = with_fixtures(compute_ball_totals(events), fixtures)
    return _FEED_DELIVERY_SINK.write(balls_df, F.col("has_fixture"), output)
