"""Near-duplicate detection by cosine similarity of embeddings."""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inningscast.functions.names import named
from inningscast.llm.columns import is_finite_vector, pack_columns, unpack_columns
from inningscast.llm.components import (
    min_row_by_id,
    group_columns,
    assign_group_leaders,
)
from inningscast.llm.kernels.binary_codes import (
    CodeIndex,
    fit_centroids,
    normalize_vectors,
)
from inningscast.llm.tasks import broadcast_with_code
from inningscast.llm.tiles import assign_tiles
from inningscast.operators.joins import join_lookup, materialize_with_size
from inningscast.workspace import truncate_lineage

TILE_ROWS = 2**13
_SAMPLES_PER_CELL = 16
_INDEX_BATCH_ROWS = 512
_ENTRY_FIELDS = "code binary, factor float, home long, visits array<long>"


def group_embeddings(
    df: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    threshold: float = 0.95,
    code_sigmas: float = 5.0,
    cell_rows: int = 1024,
    sample_rows: int = 2**16,
    tile_rows: int = TILE_ROWS,
    seed: int = 0,
) -> DataFrame:
    """Cluster rows by matching vectors with a cosine similarity of at least ``threshold``.

    Adds ``n_links`` (the number of other rows matched directly), ``component_id`` (the smallest id
    in the connected component) and ``kept`` (true for one row per component).

    Identical vectors are deduplicated first. Each distinct vector is quantised to a binary code and
    assigned to a cell of about ``cell_rows`` vectors, with centroids fitted on at most
    ``sample_rows`` samples. It is then compared with vectors in its own and nearby cells, in tiles
    of ``tile_rows``. Cell pruning only excludes pairs that cannot match, whatever the distribution.
    The codes filter out most other pairs, and the remaining candidates are verified in double
    precision, so there are no false positives. A false negative occurs only if a similarity is
    underestimated by more than ``code_sigmas`` standard deviations.

    Each input row is returned exactly once. Vectors that are null, empty or zero, or that contain
    a null or non-finite element, never match; nor do vectors of different dimensions. Ids need not
    be unique: equal ids do not imply a match, null ids sort last, and only one of any tied rows is
    marked ``kept``. Empty input produces empty output.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold is a cosine above 0")
    vector = named(vector_col)
    if df.select(vector).dtypes[0][1] != "array<float>":
        vector = vector.cast("array<double>")
    is_valid = is_finite_vector(vector) & F.exists(vector, lambda x: x != 0)
    content_hash = F.struct(
        *(F.xxhash64(F.lit(salt), vector).alias(salt) for salt in ("high", "low"))
    )
    packed_df = truncate_lineage(
        pack_columns(
            df,
            id=named(id_col),
            vector=vector,
            content=F.when(is_valid, content_hash),
            serial=F.monotonically_increasing_id(),
        )
    )
    nodes = truncate_lineage(
        packed_df.filter("content IS NOT NULL")
        .groupBy("content")
        .agg(
            F.min("serial").alias("node"),
            F.count("*").alias("copies"),
            F.first("vector").alias("vector"),
            min_row_by_id().alias("leader"),
        )
    )
    centroids = _fit_cell_centroids(nodes, cell_rows, sample_rows, threshold)
    index = CodeIndex(threshold, code_sigmas, seed, centroids)
    star_edges = truncate_lineage(
        _find_similarity_edges(
            nodes.select("node", "copies", "vector"), index, tile_rows
        )
    )

    link_counts = materialize_with_size(
        star_edges.groupBy("node").agg(F.sum("links").alias("links"))
    )
    leaders = assign_group_leaders(
        join_lookup(nodes.drop("vector"), link_counts, ["node"]), star_edges
    )
    n_links = F.coalesce("links", F.lit(0)) + F.coalesce(F.col("copies") - 1, F.lit(0))
    clustered_df = join_lookup(packed_df, leaders, ["content"])
    return unpack_columns(clustered_df, {"n_links": n_links, **group_columns()})


def _fit_cell_centroids(
    nodes: DataFrame, cell_rows: int, sample_rows: int, threshold: float
) -> dict:
    """Fit centroids per vector dimension on a sample. Unsampled dimensions use a single cell."""
    num_nodes = nodes.count()
    if num_nodes <= cell_rows:
        return {}
    sample_size = min(math.ceil(num_nodes / cell_rows) * _SAMPLES_PER_CELL, sample_rows)
    sampled_nodes = nodes.filter(F.pmod("content.high", F.lit(num_nodes)) < sample_size)
    sample = (
        sampled_nodes.orderBy("content").limit(sample_size).select("vector").toArrow()
    )
    return {
        dimension: fit_centroids(
            normalize_vectors(group["vector"]),
            math.ceil(len(group) / _SAMPLES_PER_CELL),
            threshold,
        )
        for dimension, group in _group_by_dimension(sample)
    }


def _find_similarity_edges(
    nodes: DataFrame, index: CodeIndex, tile_rows: int
) -> DataFrame:
    """Index all nodes, then find similarity edges by probing each node's candidate cells."""
    broadcast_index = broadcast_with_code(nodes.sparkSession, index)

    def build_index_entries(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, len(batch), _INDEX_BATCH_ROWS):
                for _, group in _group_by_dimension(
                    batch.slice(offset, _INDEX_BATCH_ROWS)
                ):
                    yield broadcast_index.value.entries(group)

    node_schema = ", ".join(f"{name} {dtype}" for name, dtype in nodes.dtypes)
    indexed_nodes = truncate_lineage(
        nodes.mapInArrow(build_index_entries, f"{node_schema}, {_ENTRY_FIELDS}")
    )
    members = indexed_nodes.withColumns(
        {"cell": F.col("home"), "is_probe": F.lit(False)}
    )
    probes = indexed_nodes.select(
        *nodes.columns,
        "home",
        F.explode("visits").alias("cell"),
        F.lit(True).alias("is_probe"),
    )
    cell_entries = members.unionByName(probes, allowMissingColumns=True)
    keys = ["dimension", "cell"]
    tiles = assign_tiles(
        cell_entries.withColumn("dimension", F.array_size("vector")),
        keys,
        ["node"],
        tile_rows,
        tile_rows,
    )
    return tiles.groupBy(*keys, "tile").applyInArrow(
        lambda tile: broadcast_index.value.link_tile(tile),
        "node long, parent long, links long",
    )


def _group_by_dimension(table: pa.Table | pa.RecordBatch) -> Iterator[tuple]:
    lengths = pc.list_value_length(table["vector"])
    for dimension in pc.unique(lengths).to_pylist():
        yield dimension, table.filter(pc.equal(lengths, dimension))
