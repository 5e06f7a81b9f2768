"""Cluster duplicates into connected components and select a representative (leader) for each."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inningscast.llm.kernels.arrays import union_sets
from inningscast.operators.joins import (
    MaterializedTable,
    join_lookup,
    materialize_with_size,
)

EDGE_SCHEMA = "node long, parent long"
EDGES_PER_TASK = 2**20


def connected_components(
    edges: DataFrame, task_links: int = EDGES_PER_TASK
) -> MaterializedTable:
    """Map each node in ``edges(node, parent)`` to its component's smallest node, as ``parent``.

    Each iteration splits the edges into partitions of about ``task_links``, reduces each partition
    to star graphs with union-find, then applies one step of pointer jumping. Path lengths halve
    each iteration. A large component is never held in one task: edges are partitioned by their
    larger endpoint, which is never a star's centre. Callers should likewise pass the star edges
    found by each task rather than all pairs.
    """
    active_edges = materialize_with_size(
        edges.filter("node != parent").select(
            F.greatest("node", "parent").alias("node"),
            F.least("node", "parent").alias("parent"),
        )
    )
    while active_edges.row_count > task_links:
        num_partitions = math.ceil(active_edges.row_count / task_links)
        star_edges = materialize_with_size(
            active_edges.rows.repartition(num_partitions, "node").mapInArrow(
                _build_star_edges, EDGE_SCHEMA
            )
        )
        min_parents = materialize_with_size(
            star_edges.rows.groupBy("node").agg(
                F.min("parent").alias("parent"),
                (F.min("parent") < F.max("parent")).alias("torn"),
            )
        )
        if min_parents.rows.filter("torn").isEmpty():
            return min_parents.select("node", "parent")
        grandparents = min_parents.for_join().select(
            F.col("node").alias("parent"), F.col("parent").alias("to")
        )
        shortcut_edges = star_edges.rows.join(grandparents, "parent").select(
            "node", F.col("to").alias("parent")
        )
        active_edges = materialize_with_size(shortcut_edges.filter("node != parent"))
    return materialize_with_size(
        active_edges.rows.coalesce(1).mapInArrow(_build_star_edges, EDGE_SCHEMA)
    )


def min_row_by_id() -> Column:
    """Aggregate to the row with the smallest ``id`` (nulls last), breaking ties by ``serial``."""
    return F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "serial"))


def assign_group_leaders(nodes: DataFrame, edges: DataFrame) -> MaterializedTable:
    """Set each node's ``leader`` to the representative row of its connected component.

    An input node represents ``copies`` rows with identical content, with its ``leader`` chosen by
    :func:`min_row_by_id`. Singleton rows with no edges, the common case, are omitted.
    """
    clustered_nodes = (
        join_lookup(nodes, connected_components(edges), ["node"])
        .filter("parent IS NOT NULL OR copies > 1")
        .withColumn("parent", F.coalesce("parent", "node"))
    )
    leaders = materialize_with_size(
        clustered_nodes.groupBy("parent").agg(F.min("leader").alias("leader"))
    )
    return materialize_with_size(
        join_lookup(clustered_nodes.drop("leader"), leaders, ["parent"]).drop("parent")
    )


def group_columns() -> dict[str, Column]:
    """Build ``component_id`` and ``kept`` for rows joined with :func:`assign_group_leaders`."""
    is_singleton = F.col("leader").isNull()
    return {
        "component_id": F.when(is_singleton, F.col("id")).otherwise(F.col("leader.id")),
        "kept": is_singleton | (F.col("serial") == F.col("leader.serial")),
    }


def _build_star_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each node, including roots, to the smallest node in its partition-local component."""
    endpoints = [
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    ]
    if endpoints:
        nodes, node_indices = np.unique(np.hstack(endpoints), return_inverse=True)
        roots = union_sets(np.arange(len(nodes)), *node_indices.reshape(2, -1))
        yield pa.record_batch({"node": nodes, "parent": nodes[roots]})
