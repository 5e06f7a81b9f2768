"""Skew-resistant window sums, lead/lag comparisons and row numbers over ordered groups.

A window partitioned by a key sends all rows of that key to one task. These operators split each
group into chunks, process the chunks in parallel, and merge only one partial aggregate per chunk
across the group. The results are identical to those of a standard window.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from inningscast.operators.joins import MaterializedTable, materialize_with_size
from inningscast.workspace import truncate_lineage

BLOCK = "block"
BLOCK_SIZE = 4096
SLICE_ROWS = 2**20

Values = Mapping[str, Column]


def get_block_id(position_col: str) -> Column:
    """Return the block ID for a position. Positions are unique per group, which bounds block size.

    Block 0 is centred on zero, so a typical group fits entirely within it.
    """
    return F.floor(F.col(position_col) / BLOCK_SIZE + 0.5)


def collect_latest_rows(
    position_col: str, columns: Sequence[str], limit: int
) -> Column:
    """Aggregate a block into an array of its last ``limit`` rows, in descending position order."""
    rows = F.collect_list(F.struct(position_col, *columns))
    return F.slice(F.sort_array(rows, asc=False), 1, limit)


def array_sum(values: Column) -> Column:
    """Return the sum of an integer array as a bigint."""
    return F.aggregate(values, F.lit(0).cast("bigint"), lambda acc, x: acc + x)


def add_window_sums(
    df: DataFrame,
    keys: Sequence[str],
    position_col: str,
    *,
    running: Mapping[str, str] | None = None,
    trailing: Mapping[str, str] | None = None,
    final: Mapping[str, str] | None = None,
    span: int = 1,
) -> DataFrame:
    """Add cumulative, rolling and total sums of non-null integer columns within each group.

    Each mapping is from an output column name to the source column to sum.

    Args:
        df: Input DataFrame. It is scanned for large groups first, so it should be cheap to read.
        keys: Grouping columns. Null is treated as a regular key value.
        position_col: Integer ordering column, unique within a group. It may have gaps.
        running: Cumulative sums up to and including the current row.
        trailing: Rolling sums over the current row and the ``span - 1`` preceding rows.
        final: Sums over the whole group.
        span: Window size of the trailing sums, in rows.
    """
    running, trailing, final = running or {}, trailing or {}, final or {}
    block_window = Window.partitionBy(*keys, BLOCK).orderBy(position_col)
    running_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    blocked_df = df.withColumn(BLOCK, get_block_id(position_col))
    sums_df = blocked_df.withColumns(
        {
            name: F.sum(source).over(running_window)
            for name, source in {**running, **trailing}.items()
        }
        | {name: F.sum(source).over(full_window) for name, source in final.items()}
        | {"_place": F.row_number().over(block_window)}
    )
    # Subtracting running sums is O(1) per row, whereas a sliding frame is O(span).
    sums_df = sums_df.withColumns(
        {
            name: F.col(name) - F.lag(name, span, 0).over(block_window)
            for name in trailing
        }
    )

    # Filter on position rather than block ID so predicate pushdown can skip files of typical groups.
    outside_block_zero = ~F.col(position_col).between(
        -BLOCK_SIZE // 2, BLOCK_SIZE // 2 - 1
    )
    large_group_keys = materialize_with_size(
        df.filter(outside_block_zero).select(*keys).distinct()
    )
    if large_group_keys.row_count:
        large_groups_df = _join_null_safe(
            blocked_df, large_group_keys, keys, "left_semi"
        )
        block_offsets = materialize_with_size(
            _compute_block_offsets(
                large_groups_df, keys, position_col, running, trailing, final, span
            )
        )
        offset_struct = F.col("_carry")
        offsets = {name: offset_struct[name] for name in {**running, **final}}
        offsets |= {
            name: F.try_element_at(offset_struct[name], F.col("_place"))
            for name in trailing
        }
        sums_df = _join_null_safe(
            sums_df, block_offsets, [*keys, BLOCK], "left"
        ).withColumns(
            {
                name: F.col(name) + F.coalesce(offset, F.lit(0))
                for name, offset in offsets.items()
            }
        )
    return sums_df.drop(BLOCK, "_place", "_carry")


def _compute_block_offsets(
    blocked_df: DataFrame,
    keys: Sequence[str],
    position_col: str,
    running: Mapping[str, str],
    trailing: Mapping[str, str],
    final: Mapping[str, str],
    span: int,
) -> DataFrame:
    """Compute, per block, the offset that the group's other blocks contribute to each sum.

    Trailing-sum offsets vary by row, so they are arrays indexed by row number within the block.
    """
    sum_cols = dict.fromkeys([*running.values(), *final.values()])
    block_stats_df = blocked_df.groupBy(*keys, BLOCK).agg(
        *(F.sum(source).alias(source) for source in sum_cols),
        collect_latest_rows(
            position_col, list(dict.fromkeys(trailing.values())), span
        ).alias("_tail"),
    )
    group_window = Window.partitionBy(*keys).orderBy(BLOCK)
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    tails = F.collect_list("_tail").over(group_window.rowsBetween(-span, -1))
    block_stats_df = block_stats_df.withColumn(
        "_before", F.sort_array(F.flatten(tails), asc=False)
    )

    def get_trailing_offsets(source: str) -> Column:
        return F.transform(
            F.sequence(F.lit(1), F.lit(span)),
            lambda row_number: array_sum(
                F.slice("_before", 1, span - row_number)[source]
            ),
        )

    offsets = (
        {name: F.sum(source).over(preceding_window) for name, source in running.items()}
        | {
            name: F.sum(source).over(full_window) - F.col(source)
            for name, source in final.items()
        }
        | {name: get_trailing_offsets(source) for name, source in trailing.items()}
    )
    offset_struct = F.struct(*(offset.alias(name) for name, offset in offsets.items()))
    return block_stats_df.select(*keys, BLOCK, offset_struct.alias("_carry"))


def _join_null_safe(
    df: DataFrame, lookup: MaterializedTable, keys: Sequence[str], how: str
) -> DataFrame:
    aliases = {key: f"_other_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
    lookup_df = lookup.for_join().withColumnsRenamed(aliases)
    return df.join(lookup_df, join_conditions, how).drop(*aliases.values())


def with_slices(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Add a ``slice`` ID that splits large groups by ``order`` into about ``slice_rows`` rows each.

    An initial scan hash-samples one in ``slice_rows`` rows as range boundaries. Each row is then
    assigned an ascending slice ID by binary search over its group's boundaries, avoiding a shuffle.
    """
    sort_key = F.struct(*order)
    sampled_df = df.filter(F.xxhash64(*keys, *order) % slice_rows == 0)
    bounds_df = sampled_df.groupBy(*keys).agg(
        F.sort_array(F.collect_list(sort_key)).alias("_borders")
    )
    bounds = materialize_with_size(bounds_df.filter(F.size("_borders") > 1))
    sliced_df = df.withColumn("slice", F.lit(0))
    if not bounds.row_count:
        return sliced_df
    sliced_df = _join_null_safe(sliced_df, bounds, keys, "left")
    max_bound_count = bounds.rows.agg(F.max(F.size("_borders"))).first()[0]
    for bit in reversed(range(max_bound_count.bit_length())):
        reaches_bound = F.get("_borders", F.col("slice") + (2**bit - 1)) <= sort_key
        sliced_df = sliced_df.withColumn(
            "slice", F.col("slice") + F.when(reaches_bound, 2**bit).otherwise(0)
        )
    return sliced_df.drop("_borders")


def add_running_sums(
    table: MaterializedTable,
    keys: Sequence[str],
    position_col: str,
    columns: Sequence[str],
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Add ``<column>_so_far``, ``<column>_total`` and ``next_<position_col>`` within each group.

    Unlike in :func:`add_window_sums`, positions may be of any type and arbitrarily sparse.
    They must be unique within a group, and the summed columns must be non-null.
    """
    is_large = table.row_count > slice_rows
    next_col = f"next_{position_col}"
    df = (
        with_slices(table.rows, keys, [position_col], slice_rows)
        if is_large
        else table.rows
    )

    def build_window_exprs(window: WindowSpec) -> dict[str, Column]:
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        sums = {f"{name}_so_far": F.sum(name).over(window) for name in columns}
        sums |= {f"{name}_total": F.sum(name).over(full_window) for name in columns}
        return sums | {next_col: F.lead(position_col).over(window)}

    if not is_large:
        return df.withColumns(
            build_window_exprs(Window.partitionBy(*keys).orderBy(position_col))
        )
    totals = [F.sum(name).alias(name) for name in columns]
    slice_stats_df = df.groupBy(*keys, "slice").agg(
        F.min(position_col).alias(position_col), *totals
    )
    slice_stats_df = slice_stats_df.withColumns(
        build_window_exprs(Window.partitionBy(*keys).orderBy("slice"))
    )
    slice_offsets = materialize_with_size(
        slice_stats_df.select(*keys, "slice", F.struct("*").alias("_carry"))
    )
    partial_sums_df = df.withColumns(
        build_window_exprs(Window.partitionBy(*keys, "slice").orderBy(position_col))
    )
    offset_struct = F.col("_carry")
    updates = {next_col: F.coalesce(next_col, f"_carry.{next_col}")}
    for name in columns:
        for sum_col in (f"{name}_so_far", f"{name}_total"):
            updates[sum_col] = F.col(sum_col) + (
                offset_struct[sum_col] - offset_struct[name]
            )
    joined_df = _join_null_safe(
        partial_sums_df, slice_offsets, [*keys, "slice"], "inner"
    )
    return joined_df.withColumns(updates).drop("slice", "_carry")


def summarise_series(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    values: Sequence[str],
    step: Callable[[Values, Values], Column],
    combine: Callable[[Column], Column],
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Compute summary statistics of the non-null ``values`` columns per group, sorted by ``order``.

    The result has ``row_count``, ``first_<value>``, ``last_<value>``, ``min_<value>``,
    ``max_<value>`` and ``steps``, which aggregates ``step(previous, current)`` over consecutive
    rows with ``combine`` (e.g. ``sum`` or ``max``). ``step`` must be null if ``previous`` is null.

    ``order`` must be unique within a group. Rows are shuffled once, by slice, and only the steps
    across slice boundaries are computed in the final merge.
    """
    projected_df = df.select(*dict.fromkeys([*keys, *order, *values]))
    sliced_df = with_slices(projected_df, keys, order, slice_rows)
    slice_window = Window.partitionBy(*keys, "slice").orderBy(*order)
    within_slice_step = step(
        {name: F.lag(name).over(slice_window) for name in values},
        {name: F.col(name) for name in values},
    )
    slice_stats_df = (
        sliced_df.withColumns(
            {"step": within_slice_step, "place": F.row_number().over(slice_window)}
        )
        .groupBy(*keys, "slice")
        .agg(
            F.count("*").alias("row_count"),
            *(F.min_by(name, "place").alias(f"first_{name}") for name in values),
            *(F.max_by(name, "place").alias(f"last_{name}") for name in values),
            *(F.min(name).alias(f"min_{name}") for name in values),
            *(F.max(name).alias(f"max_{name}") for name in values),
            combine(F.col("step")).alias("inside"),
        )
    )
    group_window = Window.partitionBy(*keys).orderBy("slice")
    cross_slice_step = step(
        {name: F.lag(f"last_{name}").over(group_window) for name in values},
        {name: F.col(f"first_{name}") for name in values},
    )
    return (
        slice_stats_df.withColumn("across", cross_slice_step)
        .select("*", F.posexplode(F.array("inside", "across")).alias("copy", "step"))
        .groupBy(*keys)
        .agg(
            F.sum(F.when(F.col("copy") == 0, F.col("row_count"))).alias("row_count"),
            *(
                F.min_by(f"first_{name}", "slice").alias(f"first_{name}")
                for name in values
            ),
            *(
                F.max_by(f"last_{name}", "slice").alias(f"last_{name}")
                for name in values
            ),
            *(F.min(f"min_{name}").alias(f"min_{name}") for name in values),
            *(F.max(f"max_{name}").alias(f"max_{name}") for name in values),
            combine(F.col("step")).alias("steps"),
        )
    )


def add_row_numbers(
    df: DataFrame, group_col: str, order: Sequence[str], output_col: str
) -> DataFrame:
    """Add zero-based row numbers per group, sorted by ``order``. Intended for a few large groups.

    The rows are globally sorted and materialized. Each partition then numbers its rows locally,
    offset by the group's row count in the preceding partitions.
    """
    sorted_df = truncate_lineage(
        df.orderBy(group_col, *order).withColumns(
            {"_id": F.monotonically_increasing_id(), "_slice": F.spark_partition_id()}
        )
    )
    partition_stats_df = sorted_df.groupBy(group_col, "_slice").agg(
        F.min("_id").alias("first_id"), F.count("*").alias("size")
    )
    preceding_count = F.sum("size").over(
        Window.partitionBy(group_col).orderBy("_slice")
    ) - F.col("size")
    offsets_df = partition_stats_df.select(
        group_col, "_slice", (preceding_count - F.col("first_id")).alias("_shift")
    )
    # Safe to broadcast: ``offsets_df`` has at most (partitions + groups) rows.
    joined_df = sorted_df.join(F.broadcast(offsets_df), [group_col, "_slice"])
    return joined_df.select(
        *df.columns, (F.col("_id") + F.col("_shift")).alias(output_col)
    )
