"""Data quality checks that validate the archive against the models' assumptions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inningscast.functions.dates import parse_date, extract_season
from inningscast.functions.numbers import is_finite
from inningscast.operators.cleaning import in_scope, is_complete, assign_split
from inningscast.operators.sequences import Values, summarise_series
from inningscast.rules import TEAM_COLUMNS, Rules
from inningscast.workspace import truncate_lineage


def date_report(deliveries: DataFrame, rules: Rules) -> DataFrame:
    """Report each distinct date string, its parsed value and whether it would fail a strict run."""
    date_counts = deliveries.groupBy(F.col("match_date").alias("date_text")).agg(
        F.count("*").alias("row_count"), F.count_if(in_scope(rules)).alias("kept_rows")
    )
    parsed_date = parse_date(F.col("date_text"))
    return date_counts.select(
        "date_text",
        parsed_date.alias("parsed"),
        "row_count",
        "kept_rows",
        (parsed_date.isNull() & (F.col("kept_rows") > 0)).alias("blocks_strict"),
    )


def season_report(deliveries: DataFrame, rules: Rules) -> DataFrame:
    """Report each season's split assignment, size and number of rows usable by the models."""
    # Aggregate first so that dates are parsed once per innings instead of once per ball.
    innings = deliveries.groupBy("match_date", "mid").agg(
        F.count("*").alias("row_count"),
        F.count_if(in_scope(rules) & is_complete()).alias("usable_rows"),
    )
    season = F.col("season")
    return (
        innings.withColumn("day", parse_date(F.col("match_date")))
        .withColumn("season", F.year("day"))
        .groupBy(
            "season",
            F.coalesce(assign_split(season, rules), F.lit("neither")).alias("side"),
        )
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum(F.expr("if(day IS NULL, 0, usable_rows)")).alias("usable_rows"),
            F.count_distinct("mid").alias("innings"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
        )
    )


def team_continuity(deliveries: DataFrame, team_registry: DataFrame) -> DataFrame:
    """Report each team's seasons, innings counts and ``allowed`` flag from ``team_registry``."""
    appearances = (
        deliveries.select("mid", "match_date", *TEAM_COLUMNS)
        .distinct()
        .withColumn("season", extract_season(F.col("match_date")))
        .unpivot(["mid", "season"], list(TEAM_COLUMNS), "role", "team")
        .dropna(subset=["season"])
    )

    def count_innings(role: str) -> Column:
        return F.count_distinct(F.when(F.col("role") == role, F.col("mid")))

    # Seasons are four-digit years, so the collected set is bounded.
    teams = truncate_lineage(
        appearances.groupBy("team").agg(
            F.collect_set("season").alias("played"),
            count_innings("bat_team").alias("innings_batted"),
            count_innings("bowl_team").alias("innings_bowled"),
        )
    )
    season_count_df = teams.select(F.explode("played").alias("season")).agg(
        F.count_distinct("season")
    )
    non_null_teams = teams.filter(F.col("team").isNotNull())
    return non_null_teams.join(team_registry, "team", "left").select(
        "team",
        F.array_min("played").alias("first_season"),
        F.array_max("played").alias("last_season"),
        F.size("played").alias("seasons"),
        "innings_batted",
        "innings_bowled",
        (F.size("played") == season_count_df.scalar()).alias("every_season"),
        "allowed",
    )


def innings_consistency(deliveries: DataFrame) -> DataFrame:
    """Check each innings for one team pair, one correct total and non-decreasing runs and wickets."""
    keyed_df = deliveries.filter(F.col("mid").isNotNull())
    innings_stats = (
        keyed_df.groupBy("mid", *TEAM_COLUMNS, "total")
        .agg(F.count("*").alias("row_count"), F.max("runs").alias("max_runs"))
        .groupBy("mid")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.count_distinct(*TEAM_COLUMNS).alias("team_pairs"),
            F.count_distinct("total").alias("totals"),
            F.max("max_runs").alias("max_runs"),
            F.max("total").alias("total"),
        )
    )
    is_consistent = F.expr(
        "team_pairs = 1 AND totals = 1 AND total <=> max_runs AND falls = 0"
    )
    joined_df = innings_stats.join(_count_decreases(keyed_df), "mid", "left").fillna(
        {"falls": 0}
    )
    return joined_df.withColumn("consistent", is_consistent).drop("total")


def _count_decreases(df: DataFrame) -> DataFrame:
    """Count how often runs or wickets decrease between consecutive balls in each innings."""

    def flag_decrease(previous: Values, current: Values) -> Column:
        return (
            (current["runs"] < previous["runs"])
            | (current["wickets"] < previous["wickets"])
        ).cast("int")

    summary_df = summarise_series(
        df.filter(is_finite(F.col("overs"))).dropna(subset=["runs", "wickets"]),
        keys=["mid"],
        order=["overs", "runs", "wickets", "row_id"],
        values=["runs", "wickets"],
        step=flag_decrease,
        combine=F.sum,
    )
    return summary_df.select("mid", F.col("steps").alias("falls"))
