"""Handle missing values by dropping rows or imputing statistics computed from other rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inningscast.functions.names import named, quote_identifier
from inningscast.functions.numbers import finite_or_null
from inningscast.operators.columns import (
    numeric_columns,
    require_columns,
    select_columns,
)
from inningscast.operators.profiling import value_counts
from inningscast.operators.quantiles import (
    add_cumulative_frequencies,
    interpolated_quantile,
)
from inningscast.workspace import truncate_lineage

FillValues = Mapping[str, float | str | None]


def drop_incomplete(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with null or NaN in any of ``columns``."""
    require_columns(df, columns)
    return df.dropna(subset=[quote_identifier(name) for name in columns])


def compute_means(df: DataFrame, columns: Sequence[str]) -> FillValues:
    """Return the mean of each column's finite values, or ``None`` if it has none."""
    means = df.agg(*(F.avg(finite_or_null(named(name))) for name in columns)).first()
    return dict(zip(columns, means, strict=True))


def compute_medians_and_modes(
    df: DataFrame, integer_columns: Sequence[str], categorical_columns: Sequence[str]
) -> FillValues:
    """Return the exact median of each integer column and the mode of each categorical column.

    Tied modes resolve to the first value in code-point order. Columns with no values get ``None``.
    """
    columns = [*integer_columns, *categorical_columns]
    frequencies = truncate_lineage(value_counts(select_columns(df, columns)))
    integer_frequencies = frequencies.select(
        "ordinal", F.col("whole").alias("value"), "frequency"
    ).dropna()
    medians = (
        add_cumulative_frequencies(integer_frequencies, ["ordinal"])
        .groupBy("ordinal")
        .agg(interpolated_quantile(0.5))
    )
    modes = (
        frequencies.filter(F.col("text").isNotNull())
        .groupBy("ordinal")
        .agg(F.min_by("text", F.struct(-F.col("frequency"), "text")))
    )
    values_by_ordinal = dict(medians.collect() + modes.collect())
    return {
        name: values_by_ordinal.get(ordinal) for ordinal, name in enumerate(columns)
    }


def fill_missing(df: DataFrame, fill_values: FillValues) -> DataFrame:
    """Replace null, NaN and infinite values with ``fill_values``.

    Numeric columns are cast to double so that a mean of 1.5 is not truncated to 1.
    """
    numeric_names = numeric_columns(df)

    def valid_or_null(name: str) -> Column:
        return (
            finite_or_null(named(name).cast("double"))
            if name in numeric_names
            else named(name)
        )

    return df.withColumns(
        {
            name: F.coalesce(valid_or_null(name), F.lit(value))
            for name, value in fill_values.items()
        }
    )


def count_missing(columns: Sequence[str]) -> Column:
    """Count the null, NaN and infinite values across each row's numeric ``columns``."""
    return sum(finite_or_null(named(name)).isNull().cast("int") for name in columns)
