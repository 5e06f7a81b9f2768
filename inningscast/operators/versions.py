"""Deduplication of versioned rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def get_latest_versions(
    df: DataFrame, keys: Sequence[str], version_col: str
) -> DataFrame:
    """Return the row with the highest ``version_col`` per key. Ties must be exact duplicates.

    Using an aggregation drops duplicates and outdated versions map-side, before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in keys]
    latest_df = df.groupBy(*keys).agg(
        *(F.max_by(name, version_col).alias(name) for name in value_cols)
    )
    return latest_df.select(*df.columns)
