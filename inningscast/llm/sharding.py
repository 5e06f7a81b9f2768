"""Deterministic shuffling of a corpus into equal-sized shards, using only Spark SQL."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inningscast.functions.names import named
from inningscast.llm.columns import pack_columns, integer_divide, unpack_columns
from inningscast.llm.permutation import permute, unpermute
from inningscast.operators.joins import join_lookup, materialize_with_size
from inningscast.workspace import truncate_lineage

# Low bits of monotonically_increasing_id() that hold the row index; the rest are the partition id.
_ROW_BITS = 33


def assign_shards(
    df: DataFrame, num_shards: int, order_by: Sequence[str] = ("doc_id",), seed: int = 0
) -> DataFrame:
    """Add ``row_number``, ordered by ``order_by``, and each row's shuffled ``shard`` and ``slot``.

    Row numbers are shuffled with a Feistel permutation and assigned to shards round-robin, so shard
    sizes differ by at most one and slots are contiguous from 0. The result depends on the sort keys
    and ``seed``, not on partitioning.

    Every row gets a unique position. Null keys sort first. Rows with equal keys fill a fixed set of
    positions in arbitrary order, so ``order_by`` should uniquely identify distinct rows. Text only
    affects the result if it is a sort key. Empty input produces empty output.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    numbered_df, row_count = _add_row_numbers(
        pack_columns(df, key=F.struct(*map(named, order_by)))
    )
    permuted_df = numbered_df.withColumn(
        "place", permute(F.col("number"), F.lit(row_count), _permutation_key(seed))
    )
    return unpack_columns(
        permuted_df,
        {
            "row_number": F.col("number"),
            "shard": (F.col("place") % num_shards).cast("int"),
            "slot": integer_divide(F.col("place"), num_shards),
        },
    )


def row_number_at(
    shard: Column, slot: Column, row_count: int, num_shards: int, seed: int = 0
) -> Column:
    """Return the row number that :func:`assign_shards` maps to a slot, without reading the data."""
    return unpermute(
        slot.cast("long") * num_shards + shard, F.lit(row_count), _permutation_key(seed)
    )


def write_shards(sharded_df: DataFrame, folder: str) -> None:
    """Write Parquet ``shard=N`` partitions to a new ``folder``, with file names in slot order.

    Rows are range-partitioned by shard and slot, so a shard can far exceed what one task can write.
    """
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(folder)


def _permutation_key(seed: int) -> Column:
    return F.lit(seed).cast("long")


def _add_row_numbers(packed_df: DataFrame) -> tuple[DataFrame, int]:
    """Add 0-based row numbers ordered by ``key``, and return the result with the row count.

    Each range partition is numbered locally, then offset by the number of preceding rows. Including
    a unique id in the range key splits hot keys. The global window sees only one row per partition.
    """
    sorted_df = truncate_lineage(
        packed_df.withColumn("serial", F.monotonically_increasing_id())
        .repartitionByRange("key", "serial")
        .sortWithinPartitions("key", "serial")
        .select("row", F.monotonically_increasing_id().alias("serial"))
    ).withColumn("part", F.shiftright("serial", _ROW_BITS))
    partition_offset = F.sum("count").over(Window.orderBy("part")) - F.col("count")
    offsets = materialize_with_size(
        sorted_df.groupBy("part").count().withColumn("offset", partition_offset)
    )
    row_number = F.col("offset") + F.col("serial") % 2**_ROW_BITS
    numbered_df = join_lookup(sorted_df, offsets, ["part"]).select(
        "row", row_number.alias("number")
    )
    return numbered_df, offsets.rows.agg(F.sum("count")).first()[0] or 0
