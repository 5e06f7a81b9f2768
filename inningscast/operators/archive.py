"""Upsert whole innings into the archive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inningscast.operators.joins import join_lookup, materialize_with_size


def upsert_innings(archive_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Upsert each incoming innings into the archive, replacing all of its existing rows.

    For each innings, the version with the highest ``merge_no``, then ``file_id``, is used. The
    archive is filtered without a shuffle unless the incoming keys are too large to broadcast.
    """
    latest_version = F.max(F.struct("merge_no", "file_id")).alias("issue")
    versions_df = incoming_df.select("mid", "merge_no", "file_id").distinct()
    latest_keys = materialize_with_size(
        versions_df.groupBy("mid").agg(latest_version).select("mid", "issue.*")
    )
    unchanged_df = join_lookup(
        archive_df, latest_keys.select("mid"), ["mid"], "left_anti"
    )
    upserts_df = join_lookup(
        incoming_df, latest_keys, latest_keys.rows.columns, "left_semi"
    )
    return unchanged_df.unionByName(upserts_df, allowMissingColumns=True)


def merge_report(before_df: DataFrame, after_df: DataFrame, merge_no: int) -> DataFrame:
    """Report whether a merge kept, replaced or inserted each innings, with control totals."""
    innings_df = after_df.groupBy("mid").agg(
        F.max(F.when(F.col("merge_no") == merge_no, F.col("file_id"))).alias("file_id"),
        F.count("*").alias("row_count"),
        F.sum("runs").alias("runs_sum"),
        F.max("total").alias("max_total"),
    )
    existing_df = before_df.select("mid").distinct().withColumn("known", F.lit(True))
    action = (
        F.when(F.col("file_id").isNull(), "kept")
        .when(F.col("known"), "replaced")
        .otherwise("inserted")
    )
    return innings_df.join(existing_df, "mid", "left").select(
        "mid", action.alias("action"), "file_id", "row_count", "runs_sum", "max_total"
    )
