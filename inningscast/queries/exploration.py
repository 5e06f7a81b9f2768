"""Exploratory reports on the archive: profiling, data quality, correlations and scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inningscast.functions.dates import extract_season
from inningscast.functions.overs import over_number, within_innings
from inningscast.models.moments import Moments
from inningscast.models.selection import rank_features
from inningscast.operators import cleaning, correlation, profiling, quality, scores
from inningscast.queries.inputs import Inputs
from inningscast.rules import CONTEXT_COLUMNS, COUNT_COLUMNS, LABEL, TEAM_COLUMNS


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the type, completeness and cardinality of each archive column."""
    return profiling.table_profile(Inputs(spark, data_dir).deliveries)


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows of the archive."""
    return profiling.preview(Inputs(spark, data_dir).deliveries, ["row_id"])


def distinct_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the batting teams in first-seen order, before and after the allow-list filter."""
    inputs = Inputs(spark, data_dir)
    stage_filters = {
        "raw": F.lit(True),
        "filtered": cleaning.has_allowed_teams(inputs.rules.teams),
    }
    teams_df = profiling.first_seen_values(
        inputs.deliveries, "bat_team", "row_id", stage_filters
    )
    return teams_df.selectExpr(
        "stage",
        "int(ordinal) AS ordinal",
        "bat_team",
        "first_seen AS first_row_id",
        "row_count",
    )


def stage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and columns after each preparation stage to show where rows are dropped."""
    inputs = Inputs(spark, data_dir)
    return cleaning.stage_audit(inputs.deliveries, inputs.rules)


def date_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each distinct date string and flag those that would fail in strict mode."""
    inputs = Inputs(spark, data_dir)
    return quality.date_report(inputs.deliveries, inputs.rules)


def season_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each season's train/test assignment and how much of its data is usable."""
    inputs = Inputs(spark, data_dir)
    return quality.season_report(inputs.deliveries, inputs.rules)


def team_continuity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which team names persist across seasons, to inform the allow-list."""
    inputs = Inputs(spark, data_dir)
    return quality.team_continuity(inputs.deliveries, inputs.read("teams"))


def innings_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each innings for inconsistent teams, conflicting totals and decreasing counts."""
    return quality.innings_consistency(Inputs(spark, data_dir).deliveries)


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the distribution of each numeric column of the cleaned rows."""
    return profiling.numeric_summary(Inputs(spark, data_dir).cleaned)


def value_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of runs (bin width 10) and overs (bin width 1) for all deliveries."""
    return profiling.histogram(
        Inputs(spark, data_dir).deliveries, {"runs": 10, "overs": 1}
    )


def approx_distinct_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-season and cumulative venue, team and player cardinality to size an encoding."""
    df = Inputs(spark, data_dir).deliveries.withColumn(
        "season", extract_season(F.col("match_date"))
    )
    valid_df = df.filter(F.col("season").isNotNull())
    return profiling.estimate_cardinality_growth(
        valid_df, "season", [*TEAM_COLUMNS, *CONTEXT_COLUMNS]
    )


def correlation_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between the numeric columns of the cleaned rows."""
    return correlation.correlation_pairs(Inputs(spark, data_dir).cleaned)


def correlation_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlation matrix of the cleaned rows, suitable for a heatmap."""
    return correlation.correlation_grid(Inputs(spark, data_dir).cleaned)


def correlation_by_over(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each count column with the final total per over, including warm-up overs."""
    inputs = Inputs(spark, data_dir)
    overs = F.col("overs")
    df = inputs.deliveries.filter(
        cleaning.has_allowed_teams(inputs.rules.teams) & within_innings(overs)
    ).withColumn("over_no", over_number(overs).cast("int"))
    corr_df = correlation.correlations(
        df, [(name, LABEL) for name in COUNT_COLUMNS], ["over_no"]
    )
    return corr_df.withColumnRenamed("x", "feature").drop("y")


def correlated_feature_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the encoded features by their correlation with the total in the training seasons."""
    inputs = Inputs(spark, data_dir)
    moments = Moments.of(inputs.split.train, inputs.space)
    return rank_features(spark, moments.label_correlations(), "r")


def score_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise final totals by batting team, bowling team and venue, counting each innings once."""
    return scores.totals_by_group(
        Inputs(spark, data_dir).deliveries, [*TEAM_COLUMNS, "venue"]
    )


def par_score_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the par score and remaining runs by over and wickets lost."""
    return scores.par_scores(Inputs(spark, data_dir).usable)


def venue_season_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each venue's mean total with the mean across all venues, by season."""
    return scores.venue_trend(Inputs(spark, data_dir).deliveries)


def approx_runs_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate score quartiles by venue and over."""
    return scores.approx_run_quartiles(Inputs(spark, data_dir).deliveries)
