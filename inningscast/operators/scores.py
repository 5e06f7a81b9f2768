"""Score distributions by team, venue, season and innings stage."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from inningscast.functions.dates import extract_season
from inningscast.functions.overs import over_number, within_innings
from inningscast.operators.profiling import explode_dimensions
from inningscast.operators.quantiles import (
    add_cumulative_frequencies,
    approx_quantiles,
    interpolated_quantile,
)
from inningscast.operators.versions import get_latest_versions

QUARTILES = {"q1": 0.25, "q2": 0.5, "q3": 0.75}


def innings_outcomes(deliveries: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``total`` and ``columns`` from each innings' last row with a non-null total.

    Aggregates over the result weight every innings equally, regardless of its length.
    """
    labelled_df = deliveries.filter(
        F.col("mid").isNotNull() & F.col("total").isNotNull()
    )
    # Hash-aggregate to a few rows per innings to avoid sorting every ball to pick string values.
    deduplicated_df = labelled_df.groupBy("mid", "total", *columns).agg(
        F.max("row_id").alias("row_id")
    )
    return get_latest_versions(deduplicated_df, ["mid"], "row_id").drop("row_id")


def totals_by_group(deliveries: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Compute the count, mean, min, max and exact quartiles of final totals by each dimension."""
    group_keys = ["dimension", "group_value"]
    frequencies = (
        explode_dimensions(
            innings_outcomes(deliveries, dimensions), dimensions, ["total"]
        )
        .groupBy(*group_keys, F.col("total").alias("value"))
        .agg(F.count("*").alias("frequency"))
    )
    return (
        add_cumulative_frequencies(frequencies, group_keys)
        .groupBy(*group_keys)
        .agg(
            F.sum("frequency").alias("innings"),
            F.expr("sum(double(value) * frequency) / sum(frequency)").alias(
                "mean_total"
            ),
            F.min("value").alias("min_total"),
            *(
                interpolated_quantile(probability).alias(name)
                for name, probability in QUARTILES.items()
            ),
            F.max("value").alias("max_total"),
        )
    )


def venue_trend(deliveries: DataFrame) -> DataFrame:
    """Compare each venue's mean total per season with the season mean and its own previous mean."""
    venue_totals = (
        innings_outcomes(deliveries, ["venue", "match_date"])
        .select("venue", extract_season(F.col("match_date")).alias("season"), "total")
        .filter(F.col("venue").isNotNull() & F.col("season").isNotNull())
        .groupBy("venue", "season")
        .agg(F.count("*").alias("innings"), F.sum("total").alias("runs"))
    )
    # Seasons are four-digit years, so this table is always small enough to broadcast.
    season_means = venue_totals.groupBy("season").agg(
        F.expr("sum(runs) / sum(innings) AS season_mean")
    )
    venue_window = Window.partitionBy("venue").orderBy("season")
    mean_total = F.col("runs") / F.col("innings")
    return venue_totals.join(F.broadcast(season_means), "season").select(
        "venue",
        "season",
        "innings",
        mean_total.alias("mean_total"),
        "season_mean",
        F.lag("season").over(venue_window).alias("previous_season"),
        F.lag(mean_total).over(venue_window).alias("previous_mean"),
    )


def par_scores(usable_df: DataFrame) -> DataFrame:
    """Compute mean score, mean final total and median remaining runs by over and wickets lost."""
    group_keys = ["over_no", "wickets"]
    deliveries = usable_df.filter(within_innings(F.col("overs"))).withColumns(
        {
            "over_no": over_number(F.col("overs")).cast("int"),
            "to_come": F.col("total").cast("bigint") - F.col("runs"),
        }
    )
    # Grouping sets count rows by remaining runs and find distinct innings in one scan. ``to_come``
    # is null only in the per-innings set, whose rows contribute 0 to the frequency table.
    grouped_df = deliveries.groupingSets(
        [[*group_keys, "to_come"], [*group_keys, "mid"]], *group_keys, "to_come", "mid"
    ).agg(
        F.count("*").alias("frequency"),
        F.sum("runs").alias("runs"),
        F.sum("total").alias("total"),
    )
    frequencies = grouped_df.groupBy(
        *group_keys, F.coalesce("to_come", F.lit(0)).alias("value")
    ).agg(
        F.count("mid").alias("innings"),
        *(
            F.expr(f"sum(if(to_come IS NULL, 0, {name})) AS {name}")
            for name in ("frequency", "runs", "total")
        ),
    )
    return (
        add_cumulative_frequencies(frequencies, group_keys)
        .groupBy(*group_keys)
        .agg(
            F.sum("frequency").alias("row_count"),
            F.sum("innings").alias("innings"),
            (F.sum("runs") / F.sum("frequency")).alias("mean_runs"),
            (F.sum("total") / F.sum("frequency")).alias("mean_total"),
            interpolated_quantile(0.5).alias("median_to_come"),
        )
    )


def approx_run_quartiles(deliveries: DataFrame) -> DataFrame:
    """Estimate score quartiles by venue and over using bounded-size sketches."""
    has_venue_and_runs = F.col("venue").isNotNull() & F.col("runs").isNotNull()
    return (
        deliveries.filter(has_venue_and_runs & within_innings(F.col("overs")))
        .groupBy("venue", over_number(F.col("overs")).cast("int").alias("over_no"))
        .agg(F.count("*").alias("row_count"), *approx_quantiles("runs", QUARTILES))
    )
