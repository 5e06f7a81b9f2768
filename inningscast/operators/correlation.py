"""Pearson correlations over pairwise-complete observations."""

from collections import defaultdict
from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from inningscast.functions.names import named
from inningscast.functions.numbers import finite_or_null
from inningscast.operators.columns import numeric_columns

# Values are bucketed into three magnitude classes and scaled by a power of this factor, so their
# squares neither overflow nor underflow. Normal-range values use power 0 and are unchanged.
_SCALE = 2.0**-560
_TINY, _HUGE = 1e-130, 1e130


def correlations(
    df: DataFrame, pairs: Sequence[tuple[str, str]], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return ``(*group_cols, x, y, pair_count, r)`` per pair; ``r`` is null for a constant column.

    Aggregating each pair separately would recompute every column's sums. Instead, a single scan
    groups rows by which columns are null or of extreme magnitude, and computes centred moments per
    group. For each pair, the few groups in which both columns are non-null are then merged.
    """
    columns = list(dict.fromkeys(name for pair in pairs for name in pair))
    index_pairs = [tuple(sorted(map(columns.index, pair))) for pair in pairs]
    unique_pairs = sorted(set(index_pairs))
    lookups = ", ".join(
        f"array({x}, {y}, {unique_pairs.index((x, y))})" for x, y in index_pairs
    )
    partials_df = (
        _group_moments(df, columns, unique_pairs, group_cols)
        .selectExpr("*", f"posexplode(array({lookups})) AS (pair, at)")
        .selectExpr(
            *group_cols,
            "pair",
            "struct(n, each[at[0]] x, each[at[1]] y, covs[at[2]] cov) AS part",
        )
        .withColumn("part", F.when(F.col("part.cov").isNotNull(), F.col("part")))
        .select(*group_cols, "pair", "part.*")
    )
    x, y = (F.get(F.lit(list(names)), "pair") for names in zip(*pairs))
    # All terms are finite, so clamping only corrects rounding error.
    clamped = F.expr("greatest(-1D, least(1D, xy / sqrt(xx) / sqrt(yy)))")
    ratio = F.when(x == y, 1.0).otherwise(clamped)
    r = F.when(F.expr("x_varies AND y_varies AND xx > 0 AND yy > 0"), ratio)
    merged_df = _merge(partials_df, [*group_cols, "pair"])
    return merged_df.select(
        *group_cols, x.alias("x"), y.alias("y"), "pair_count", r.alias("r")
    )


def _group_moments(
    df: DataFrame,
    columns: Sequence[str],
    index_pairs: Sequence[tuple[int, int]],
    group_cols: Sequence[str],
) -> DataFrame:
    """Compute the row count, column moments and covariances per magnitude-class combination."""
    values = {
        f"v{i}": finite_or_null(named(name).cast("double"))
        for i, name in enumerate(columns)
    }
    bit_fields = defaultdict(list)
    scaled = []
    column_stats = []
    for index, v in enumerate(values):
        # Bit-pack the magnitude classes into a few integers so the aggregation still uses codegen.
        key, shift = f"sizes_{index // 31}", 2 * (index % 31)
        magnitude_class = (
            f"if(abs({v}) > {_HUGE}, 3L, if(abs({v}) < {_TINY}, 1L, nvl2({v}, 2L, 0L)))"
        )
        bit_fields[key].append(f"shiftleft({magnitude_class}, {shift})")
        unpacked_class = f"(shiftright({key}, {shift}) & 3)"
        scaled.append(
            f"{v} * if({unpacked_class} = 3, {_SCALE}, if({unpacked_class} = 1, {1 / _SCALE}, 1D)) AS {v}"
        )
        column_stats.append(
            f"struct({unpacked_class} AS size, sum({v}) / count(*) AS mean, var_pop({v}) AS var, "
            f"min({v}) AS low, max({v}) AS high)"
        )
    covs = [
        f"var_pop(v{x})" if x == y else f"covar_pop(v{x}, v{y})" for x, y in index_pairs
    ]
    moments = (
        "count(*) AS n",
        f"array({', '.join(column_stats)}) AS each",
        f"array({', '.join(covs)}) covs",
    )
    return (
        df.select(*group_cols, *(value.alias(v) for v, value in values.items()))
        .selectExpr(
            "*", *(f"{' + '.join(terms)} AS {key}" for key, terms in bit_fields.items())
        )
        .selectExpr(*group_cols, *bit_fields, *scaled)
        .groupBy(*group_cols, *bit_fields)
        .agg(*map(F.expr, moments))
    )


def _merge(partials_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Combine within-group and between-group variation, rescaled to the largest magnitude class."""
    window, n = Window.partitionBy(*keys), F.col("n")
    scales, deviations = {}, {}
    agg_exprs = [F.expr("sum(n * (cov * x_scale * y_scale + x_gap * y_gap)) AS xy")]
    for axis in ("x", "y"):
        stats = F.col(axis)
        scale = F.col(f"{axis}_scale")
        deviation = F.col(f"{axis}_gap")
        mean = stats["mean"] * scale
        scales[f"{axis}_scale"] = F.pow(
            _SCALE, F.max(stats["size"]).over(window) - stats["size"]
        )
        deviations[f"{axis}_gap"] = mean - F.sum(n * mean).over(window) / F.sum(n).over(
            window
        )
        agg_exprs += [
            F.sum(n * (stats["var"] * scale * scale + deviation * deviation)).alias(
                axis * 2
            ),
            (F.min(stats["low"] * scale) < F.max(stats["high"] * scale)).alias(
                f"{axis}_varies"
            ),
        ]
    centred_df = partials_df.withColumns(scales).withColumns(deviations)
    return centred_df.groupBy(*keys).agg(
        F.zeroifnull(F.sum(n)).alias("pair_count"), *agg_exprs
    )


def correlation_pairs(df: DataFrame) -> DataFrame:
    """Return the correlation of every ordered pair of numeric columns, even for empty input."""
    columns = numeric_columns(df)
    numeric_df = df.select(*map(named, columns))
    # An all-null row affects no correlation, but ensures empty input still yields every pair.
    null_row_df = df.sparkSession.range(0, 1, numPartitions=1).select()
    padded_df = numeric_df.unionByName(null_row_df, allowMissingColumns=True)
    return correlations(padded_df, list(product(columns, columns)))


def correlation_grid(df: DataFrame) -> DataFrame:
    """Return the correlation matrix of the numeric columns, with the row labels in ``x``."""
    pivot_exprs = [
        F.max(F.when(F.col("y") == name, F.col("r"))).alias(name)
        for name in numeric_columns(df)
    ]
    return correlation_pairs(df).groupBy("x").agg(*pivot_exprs)
