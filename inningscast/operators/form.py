"""Point-in-time form features for venues and players, computed from earlier match days only."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from inningscast.functions.dates import parse_date
from inningscast.operators.columns import select_columns
from inningscast.operators.joins import join_lookup, materialize_with_size
from inningscast.rules import CONTEXT_COLUMNS, LABEL
from inningscast.workspace import truncate_lineage


def prior_form(
    deliveries: DataFrame, roles: Sequence[str] = CONTEXT_COLUMNS
) -> DataFrame:
    """Compute ``<role>_innings`` and ``<role>_mean`` per ``row_id`` from prior innings totals.

    Each innings takes its date and total from its last row that has both, and is dropped if there
    is no such row. It counts once for each name in its rows, starting the next day to prevent
    target leakage. Null names get an innings count of 0.

    Rows are aggregated by name and day before the window is applied, so even the busiest venue's
    window partition has at most one row per match day.
    """
    dated_df = deliveries.withColumn("day", parse_date(F.col("match_date")))
    innings_lookup = materialize_with_size(
        dated_df.dropna(subset=["mid", "day", LABEL])
        .groupBy("mid")
        .agg(*(F.max_by(name, "row_id").alias(name) for name in ("day", LABEL)))
    )
    balls = select_columns(deliveries, ["row_id", "mid", *roles])
    enriched_df = join_lookup(balls, innings_lookup, ["mid"], "inner")
    prior_days_window = (
        Window.partitionBy("role", "name")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_count = F.sum("innings").over(prior_days_window)
    form_df = truncate_lineage(
        enriched_df.unpivot(["mid", "day", LABEL], list(roles), "role", "name")
        .dropna()
        .distinct()
        .groupBy("role", "name", "day")
        .agg(F.count("*").alias("innings"), F.sum(LABEL).alias("runs"))
        .withColumns(
            {
                "innings": prior_count,
                "mean": F.sum("runs").over(prior_days_window) / prior_count,
            }
        )
    )
    features = []
    for role in roles:
        renames = {"name": role, "innings": f"{role}_innings", "mean": f"{role}_mean"}
        role_df = form_df.filter(F.col("role") == role).select("day", *renames)
        enriched_df = join_lookup(
            enriched_df,
            materialize_with_size(role_df.withColumnsRenamed(renames)),
            [role, "day"],
        )
        features += [
            F.zeroifnull(renames["innings"]).alias(renames["innings"]),
            renames["mean"],
        ]
    return enriched_df.select("row_id", *features)
