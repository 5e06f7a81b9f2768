"""Data profiling for any table: shape, types, cardinality and distributions."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType, IntegralType

from inningscast.frames import create_local_df
from inningscast.functions.names import named
from inningscast.functions.numbers import bin_start, finite_or_null
from inningscast.operators.columns import numeric_columns
from inningscast.operators.sequences import add_row_numbers

# 2**14 buckets give a standard error below 1% for 16 KiB per sketch.
SKETCH_BITS = 14
_MERGE_BUCKETS = 256

_VALUE_SLOTS = {"whole": "bigint", "real": "double", "text": "string"}


def preview(df: DataFrame, order_by: Sequence[str], num_rows: int = 5) -> DataFrame:
    """Return the first rows by ``order_by``, using a per-partition top-N instead of a full sort."""
    return df.orderBy(*order_by).limit(num_rows)


def describe_columns(df: DataFrame) -> DataFrame:
    """Return the name, ordinal position and data type of each column."""
    columns = [
        (name, ordinal, sql_type) for ordinal, (name, sql_type) in enumerate(df.dtypes)
    ]
    schema = "column_name string, ordinal int, data_type string"
    return create_local_df(df.sparkSession, columns, schema)


def value_counts(df: DataFrame) -> DataFrame:
    """Compute the ``frequency`` of every value in every column in a single scan.

    ``ordinal`` is the column's position. Each value is stored in ``whole``, ``real`` or ``text``
    by type, which avoids casting numbers to strings. All three are null for null and NaN.
    """
    cells = F.array(
        *(_to_typed_struct(named(field.name), field.dataType) for field in df.schema)
    )
    return (
        df.select(F.posexplode(cells).alias("ordinal", "cell"))
        .groupBy("ordinal", *(F.col("cell")[slot].alias(slot) for slot in _VALUE_SLOTS))
        .agg(F.count("*").alias("frequency"))
    )


def _to_typed_struct(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, IntegralType):
        slot_values = {"whole": value}
    elif isinstance(data_type, (FloatType, DoubleType)):
        slot_values = {"real": F.when(~F.isnan(value), value)}
    else:
        slot_values = {"text": value}
    return F.struct(
        *(
            F.lit(slot_values.get(slot)).cast(sql_type).alias(slot)
            for slot, sql_type in _VALUE_SLOTS.items()
        )
    )


def table_profile(df: DataFrame) -> DataFrame:
    """Report each column's position, type, missing and distinct counts, plus the table's shape.

    Distinct counts are exact. Null and NaN count as missing; empty strings do not.
    """
    is_missing = F.expr(" AND ".join(f"{slot} IS NULL" for slot in _VALUE_SLOTS))
    counts = (
        value_counts(df)
        .groupBy("ordinal")
        .agg(
            F.sum("frequency").alias("row_count"),
            F.sum(F.when(is_missing, F.col("frequency"))).alias("missing_count"),
            F.count_if(~is_missing).alias("distinct_count"),
        )
    )
    profile = describe_columns(df).join(counts, "ordinal", "left").fillna(0)
    return profile.select(
        "column_name",
        "ordinal",
        "data_type",
        "row_count",
        F.lit(len(df.columns)).alias("column_count"),
        "missing_count",
        "distinct_count",
    )


def numeric_summary(df: DataFrame) -> DataFrame:
    """Compute counts, mean, sample standard deviation, min and max for each numeric column."""

    def build_summary(name: str) -> Column:
        value = named(name).cast("double")
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count(value).alias("value_count"),
            (F.count("*") - F.count(value)).alias("missing_count"),
            F.avg(value).alias("mean_value"),
            F.stddev_samp(value).alias("std_dev"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
        )

    summaries = F.array(*map(build_summary, numeric_columns(df)))
    return df.agg(summaries.alias("summaries")).select(F.inline("summaries"))


def first_seen_values(
    df: DataFrame, column: str, order_by: str, stage_filters: Mapping[str, Column]
) -> DataFrame:
    """Return the distinct values of ``column`` per stage, ranked by first occurrence.

    ``stage_filters`` maps each stage name to its row predicate. ``ordinal`` numbers a stage's
    values from 0 by ``first_seen``, their minimum ``order_by`` value.
    """
    matched_stages = F.array(
        *(F.when(condition, name) for name, condition in stage_filters.items())
    )
    values_df = (
        df.select(F.explode(matched_stages).alias("stage"), column, order_by)
        .filter(F.col("stage").isNotNull())
        .groupBy("stage", column)
        .agg(F.min(order_by).alias("first_seen"), F.count("*").alias("row_count"))
    )
    return add_row_numbers(values_df, "stage", ["first_seen"], "ordinal")


def histogram(df: DataFrame, bin_widths: Mapping[str, int]) -> DataFrame:
    """Compute a fixed-width histogram of the finite values of each column in ``bin_widths``."""
    bins = [
        bin_start(finite_or_null(named(name)), width).alias(name)
        for name, width in bin_widths.items()
    ]
    counts = (
        df.select(*bins)
        .unpivot([], None, "column_name", "bin_start")
        .filter(F.col("bin_start").isNotNull())
        .groupBy("column_name", "bin_start")
        .agg(F.count("*").alias("row_count"))
    )
    column_totals = counts.groupBy("column_name").agg(
        F.sum("row_count").alias("value_count")
    )
    return counts.join(F.broadcast(column_totals), "column_name").select(
        *counts.columns, (F.col("row_count") / F.col("value_count")).alias("share")
    )


def estimate_cardinality_growth(
    df: DataFrame, period: str, columns: Sequence[str]
) -> DataFrame:
    """Estimate per-period and cumulative distinct counts of ``columns``, assuming few periods.

    A single scan builds a HyperLogLog sketch per period and column. Cumulative counts merge those
    sketches without rescanning the input.
    """
    # Hash the values first, because HLL sketches ignore empty strings.
    hashed_df = df.withColumns(
        {
            name: F.when(named(name).isNotNull(), F.xxhash64(named(name)))
            for name in columns
        }
    )

    def build_sketch(name: str) -> Column:
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count(named(name)).alias("value_count"),
            F.hll_sketch_agg(named(name), SKETCH_BITS).alias("sketch"),
        )

    # Every task emits partial sketches. Salt the first merge so no single task merges them all.
    salt = F.spark_partition_id() % _MERGE_BUCKETS
    sketches = (
        hashed_df.withColumn("_lane", salt)
        .groupBy(period, "_lane")
        .agg(F.array(*map(build_sketch, columns)).alias("sketches"))
        .select(period, F.inline("sketches"))
        .groupBy(period, "column_name")
        .agg(
            F.sum("value_count").alias("value_count"),
            F.hll_union_agg("sketch").alias("sketch"),
        )
    )
    cumulative_sketch = F.hll_union_agg("sketch").over(
        Window.partitionBy("column_name").orderBy(period)
    )
    return sketches.select(
        period,
        "column_name",
        "value_count",
        F.hll_sketch_estimate("sketch").alias(f"{period}_levels"),
        F.hll_sketch_estimate(cumulative_sketch).alias("levels_so_far"),
    )


def explode_dimensions(
    df: DataFrame, dimensions: Sequence[str], id_columns: Sequence[str]
) -> DataFrame:
    """Unpivot ``dimensions`` to ``dimension`` and a string ``group_value``, keeping ``id_columns``.

    Grouping by ``dimension`` and ``group_value`` then aggregates every dimension in one pass.
    """
    stringified_df = df.select(
        *id_columns, *(named(name).cast("string") for name in dimensions)
    )
    return stringified_df.unpivot(list(id_columns), None, "dimension", "group_value")
