"""Near-duplicate detection by Hamming distance between SimHash fingerprints."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inningscast.functions.names import named
from inningscast.llm.columns import pack_columns, unpack_columns
from inningscast.llm.components import (
    EDGE_SCHEMA,
    min_row_by_id,
    group_columns,
    assign_group_leaders,
)
from inningscast.llm.kernels.pigeonhole import (
    BITS,
    ProbePlan,
    bit_matrix,
    partition_bits,
    link_tile,
    segment_bin_indices,
)
from inningscast.llm.tasks import map_texts, broadcast_with_code
from inningscast.llm.tiles import assign_tiles
from inningscast.operators.joins import join_lookup
from inningscast.workspace import truncate_lineage

SHINGLE_SEED = 42
TILE_ROWS = 2**16
_SHINGLE_BATCH_SIZE = 2**16 - 1


def add_fingerprints(
    docs: DataFrame, text_col: str = "text", shingle_words: int = 3
) -> DataFrame:
    """Add a ``fingerprint`` column with the 64-bit SimHash of the full text, as a long.

    ASCII letters are lowercased, and each shingle of ``shingle_words`` words is joined with spaces
    and hashed with XXH64. A bit is set if it is set in more than half of the hashes. A shorter text
    forms a single shingle, and a null text or one with no words has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("A shingle has at least one word")

    def compute_fingerprints(texts: list[bytes]) -> pa.Array:
        packed = b"".join(_compute_simhash(text, shingle_words) for text in texts)
        return pa.array(np.frombuffer(packed, np.int64))

    return docs.withColumn(
        "fingerprint", map_texts(named(text_col), compute_fingerprints, "long")
    )


def group_fingerprints(
    df: DataFrame,
    id_col: str = "doc_id",
    fingerprint_col: str = "fingerprint",
    max_distance: int = 3,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Add ``component_id`` (the component's minimum id) and flag one row per component as ``kept``.

    Connected components are formed from rows whose fingerprints are within Hamming distance
    ``max_distance``, with no false negatives. Fingerprints are deduplicated first, and oversized
    buckets are split into tiles of ``tile_rows``, which emit star graphs instead of all pairs.

    Every input row is returned once. A null fingerprint is treated as 0. Ids are only labels: equal
    ids do not create an edge, null ids sort last, and only one row is kept in a tie. Empty input
    produces empty output.
    """
    if not 0 <= max_distance < BITS:
        raise ValueError(f"The distance must be from 0 to {BITS - 1} bits")
    node = F.coalesce(named(fingerprint_col).cast("long"), F.lit(0))
    packed_df = truncate_lineage(
        pack_columns(
            df, id=named(id_col), node=node, serial=F.monotonically_increasing_id()
        )
    )
    nodes_df = truncate_lineage(
        packed_df.groupBy("node").agg(
            F.count("*").alias("copies"), min_row_by_id().alias("leader")
        )
    )
    leaders = assign_group_leaders(
        nodes_df,
        _find_similarity_edges(nodes_df.select("node"), max_distance, tile_rows),
    )
    return unpack_columns(join_lookup(packed_df, leaders, ["node"]), group_columns())


def drop_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 3,
    max_distance: int = 3,
) -> DataFrame:
    """Return one unmodified document per group, as selected by :func:`group_fingerprints`."""
    fingerprinted_df = add_fingerprints(
        pack_columns(docs, doc_id=named(id_col), text=named(text_col)),
        shingle_words=shingle_words,
    )
    grouped_df = group_fingerprints(
        fingerprinted_df.drop("text"), max_distance=max_distance
    )
    return grouped_df.filter("kept").select("row.*")


def _compute_simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shifted_words = [
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    ]
    hashes = map(
        xxhash.xxh64_intdigest,
        map(b" ".join, zip(*shifted_words)),
        repeat(SHINGLE_SEED),
    )
    bit_counts = np.zeros(BITS, np.int64)
    shingle_count = 0
    while len(chunk := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), np.uint64)):
        bit_counts += bit_matrix(chunk).sum(axis=0, dtype=np.uint16)
        shingle_count += len(chunk)
    return np.packbits(2 * bit_counts > shingle_count, bitorder="little").tobytes()


def _find_similarity_edges(
    nodes_df: DataFrame, max_distance: int, tile_rows: int
) -> DataFrame:
    """Return enough edges to connect all distinct fingerprints within ``max_distance`` bits."""
    node_count = nodes_df.count()
    nodes_df = nodes_df.coalesce(math.ceil(max(node_count, 1) / TILE_ROWS))
    plan = _plan_probes(nodes_df, node_count, max_distance)
    broadcast_plan = broadcast_with_code(nodes_df.sparkSession, plan)

    def generate_bucket_entries(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from broadcast_plan.value.entries(batch["node"].to_numpy())

    # Most buckets are tiny, so combine them into groups (the shelf column) of about half a tile.
    num_groups = math.ceil(2 * len(plan.parts) * max(node_count, 1) / tile_rows)
    entries_df = nodes_df.mapInArrow(
        generate_bucket_entries, "bucket long, node long, is_probe boolean"
    ).withColumn("shelf", F.pmod("bucket", F.lit(num_groups)))
    tiles_df = assign_tiles(entries_df, ["shelf"], ["node"], tile_rows, tile_rows)
    return tiles_df.groupBy("shelf", "tile").applyInArrow(
        lambda tile: link_tile(tile, max_distance), EDGE_SCHEMA
    )


def _plan_probes(nodes_df: DataFrame, node_count: int, max_distance: int) -> ProbePlan:
    """Build a probe plan (at most 4 MB) from all fingerprints' bit correlations and histograms."""

    def count_bit_pairs(fingerprints: np.ndarray) -> np.ndarray:
        bits = bit_matrix(fingerprints).astype(np.float64)
        return (bits.T @ bits).ravel()

    cooccurrence = np.bincount(
        *_aggregate_counts(nodes_df, count_bit_pairs), BITS * BITS
    ).reshape(BITS, BITS)
    segments = partition_bits(cooccurrence, node_count, max_distance)
    histogram = _aggregate_counts(
        nodes_df,
        lambda fingerprints: np.bincount(segment_bin_indices(segments, fingerprints)),
    )
    return ProbePlan.from_histogram(max_distance, node_count, segments, *histogram)


def _aggregate_counts(
    nodes_df: DataFrame, count_fn: Callable[[np.ndarray], np.ndarray]
) -> list[np.ndarray]:
    """Sum bounded-size count arrays across batches, and return the non-zero indices and totals."""

    def sum_partition_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(0)
        for batch in batches:
            counts = count_fn(batch["node"].to_numpy())
            totals = np.pad(totals, (0, max(len(counts) - len(totals), 0)))
            totals[: len(counts)] += counts
        yield pa.record_batch(
            {"cell": np.flatnonzero(totals), "total": totals[totals != 0]}
        )

    totals_df = (
        nodes_df.mapInArrow(sum_partition_counts, "cell long, total double")
        .groupBy("cell")
        .sum("total")
    )
    return [column.to_numpy() for column in totals_df.toArrow().columns]
