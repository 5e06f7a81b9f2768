"""Filter deliveries for modelling and split them into training and test sets."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inningscast.functions.dates import parse_date, is_up_to_season
from inningscast.functions.logic import all_of
from inningscast.functions.numbers import is_finite
from inningscast.operators.columns import require_columns
from inningscast.rules import (
    COUNT_COLUMNS,
    LABEL,
    STATE_COLUMNS,
    TEAM_COLUMNS,
    TEST,
    TRAIN,
    UNUSED_COLUMNS,
    Rules,
)
from inningscast.schemas import DELIVERY_COLUMNS

RETAINED_COLUMNS = tuple(
    name for name in DELIVERY_COLUMNS if name not in UNUSED_COLUMNS
)


class TrainTestSplit(NamedTuple):
    """A training set and a test set from later seasons."""

    train: DataFrame
    test: DataFrame


def has_allowed_teams(
    teams: Sequence[str], columns: Sequence[str] = TEAM_COLUMNS
) -> Column:
    """Return whether both teams exactly match an entry in the allow-list."""
    return all_of(F.col(name).isin(*teams) for name in columns)


def is_past_warmup(warmup_overs: float) -> Column:
    """Return whether at least ``warmup_overs`` have been bowled; false for NaN and infinity."""
    return (F.col("overs") >= warmup_overs) & is_finite(F.col("overs"))


def in_scope(rules: Rules) -> Column:
    """Return whether a delivery passes both the team filter and the warm-up filter."""
    return has_allowed_teams(rules.teams) & is_past_warmup(rules.warmup_overs)


def has_real_date() -> Column:
    """Return whether ``match_date`` is a valid calendar date."""
    return parse_date(F.col("match_date")).isNotNull()


def is_complete() -> Column:
    """Return whether the count columns and the label are all non-null."""
    return all_of(F.col(name).isNotNull() for name in (*COUNT_COLUMNS, LABEL))


def assign_split(season: Column, rules: Rules) -> Column:
    """Map ``season`` to ``train`` or ``test``; null if the season is null."""
    cutoff = rules.last_training_season
    return F.when(season <= cutoff, TRAIN).when(season > cutoff, TEST)


def parse_dates(deliveries_df: DataFrame, strict: bool = False) -> DataFrame:
    """Parse ``match_date`` as a date, keeping the raw value in ``date_text``.

    A missing or invalid date becomes null or, if ``strict``, fails the job.
    """
    raw_date = F.col("match_date")
    parsed_date = parse_date(raw_date)
    if strict:
        parsed_date = F.coalesce(
            parsed_date,
            F.raise_error(F.format_string("Unusable match date: %s", raw_date)),
        )
    return deliveries_df.withColumns(
        {"date_text": raw_date.cast("string"), "match_date": parsed_date}
    )


def clean_deliveries(deliveries_df: DataFrame, rules: Rules) -> DataFrame:
    """Filter to in-scope deliveries with a valid date, and cast ``match_date`` to a date."""
    require_columns(deliveries_df, RETAINED_COLUMNS)
    valid_df = deliveries_df.filter(in_scope(rules) & has_real_date())
    return valid_df.withColumn("match_date", F.col("match_date").try_cast("date"))


def get_usable_rows(deliveries_df: DataFrame, rules: Rules) -> DataFrame:
    """Return cleaned deliveries with no null features or label, adding ``season`` and ``side``."""
    season = F.year("match_date")
    complete_df = clean_deliveries(deliveries_df, rules).filter(is_complete())
    return complete_df.withColumns(
        {"season": season, "side": assign_split(season, rules)}
    )


def temporal_split(deliveries_df: DataFrame, rules: Rules) -> TrainTestSplit:
    """Split the usable deliveries by season, so that future data cannot leak into training.

    The cutoff is applied before dates are parsed, which lets each split skip the other's files.
    """
    require_columns(deliveries_df, RETAINED_COLUMNS)
    is_train = is_up_to_season(F.col("match_date"), rules.last_training_season)
    return TrainTestSplit(
        *(
            get_usable_rows(deliveries_df.filter(condition), rules)
            for condition in (is_train, ~is_train)
        )
    )


def stage_audit(deliveries_df: DataFrame, rules: Rules) -> DataFrame:
    """Return the row and column counts after each preparation stage, computed in one scan."""
    require_columns(deliveries_df, DELIVERY_COLUMNS)
    is_train = is_up_to_season(F.col("match_date"), rules.last_training_season)
    flagged_df = (
        deliveries_df.withColumns({"loaded": F.lit(True), "pruned": F.lit(True)})
        .withColumn("teams", has_allowed_teams(rules.teams))
        .withColumn("warmup", F.col("teams") & is_past_warmup(rules.warmup_overs))
        .withColumn("dated", F.col("warmup") & has_real_date())
        .withColumn("complete", F.col("dated") & is_complete())
        .withColumn("encoded", F.col("complete"))
        .withColumns(
            {TRAIN: F.col("encoded") & is_train, TEST: F.col("encoded") & ~is_train}
        )
    )
    num_features = len(TEAM_COLUMNS) * len(rules.teams) + len(STATE_COLUMNS)
    column_counts = {
        "loaded": len(DELIVERY_COLUMNS),
        **dict.fromkeys(
            ["pruned", "teams", "warmup", "dated", "complete"], len(RETAINED_COLUMNS)
        ),
        "encoded": num_features + len(["match_date", LABEL]),
        TRAIN: num_features,
        TEST: num_features,
    }
    shapes = [
        F.struct(
            F.lit(stage).alias("stage"),
            F.lit(stage_no).alias("stage_no"),
            F.count_if(stage).alias("row_count"),
            F.lit(column_count).alias("column_count"),
        )
        for stage_no, (stage, column_count) in enumerate(column_counts.items(), start=1)
    ]
    return flagged_df.agg(F.array(*shapes).alias("shapes")).select(F.inline("shapes"))
