"""Find vector pairs with high cosine similarity using binary quantization.

See Gao and Long, "RaBitQ: quantizing high-dimensional vectors with a theoretical error bound",
2024. A unit vector x is encoded as the signs of its randomly rotated components. If c is the unit
vector of those signs, <c, y> / <c, x> is an unbiased estimator of <x, y>. <c, x> is stored as the
correction factor, and also determines the width of the estimate's confidence interval.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from inningscast.llm.kernels.arrays import as_lists, as_matrix, union_sets, split_tile

_ROTATION_ROUNDS = 3
_KMEANS_ITERATIONS = 8
_PAIR_BATCH_SIZE = 2**20
_ROUNDING_TOLERANCE = 1e-6
# Above this fraction of pairs, a full matrix product is cheaper than individual dot products.
_DENSITY_THRESHOLD = 1 / 32


@dataclass(frozen=True)
class CodeIndex:
    """Quantizes, partitions and compares vectors. ``centroids`` is keyed by vector dimension."""

    threshold: float
    code_sigmas: float
    seed: int
    centroids: dict[int, np.ndarray]

    def rotate(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Pad to a power of two, then apply rounds of random sign flips and Hadamard transforms."""
        width = max(64, 1 << (unit_vectors.shape[1] - 1).bit_length())
        columns = np.zeros((width, len(unit_vectors)), np.float32)
        columns[: unit_vectors.shape[1]] = unit_vectors.T
        for signs in np.random.default_rng(self.seed).choice(
            [-1, 1], (_ROTATION_ROUNDS, width, 1)
        ):
            columns *= (signs / np.sqrt(width)).astype(np.float32)
            for level in range(width.bit_length() - 1):
                upper, lower = columns.reshape(2**level, 2, -1).swapaxes(0, 1)
                upper[:], lower[:] = upper + lower, upper - lower
        return columns.T

    def encode(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the packed binary code and correction factor for each unit vector."""
        rotated = self.rotate(unit_vectors)
        factors = np.abs(rotated).sum(axis=1) / np.sqrt(rotated.shape[1])
        return np.packbits(rotated > 0, axis=1), factors.astype(np.float32)

    def estimators(
        self, codes: np.ndarray, factors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return an estimator vector and error margin for each code.

        The dot product of an estimator and a rotated vector estimates their cosine similarity. A
        pair at or above the threshold has an estimate of at least ``threshold - margin``, unless
        the error exceeds ``code_sigmas`` standard deviations.
        """
        signs = np.unpackbits(codes, axis=1).astype(np.float32) * 2 - 1
        width = signs.shape[1]
        variances = (
            (1 - self.threshold**2) * np.maximum(factors**-2 - 1, 0) / (width - 1)
        )
        margins = self.code_sigmas * np.sqrt(variances) + 1e-4
        return signs / (factors[:, None] * np.float32(np.sqrt(width))), margins

    def place(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's home cell (nearest centroid) and a mask of the cells to probe.

        Matching vectors are at most sqrt(2 - 2 * threshold) apart. If their home cells differ, at
        least one is within half that distance of the boundary between them. Each vector probes
        every cell whose boundary is within this radius, so every matching pair shares a cell.
        """
        centroids = self.centroids.get(unit_vectors.shape[1])
        if centroids is None:
            return np.zeros(len(unit_vectors), np.int64), np.ones(
                (len(unit_vectors), 1), bool
            )
        similarities = unit_vectors @ centroids.T
        home_cells = similarities.argmax(axis=1)
        centroid_distances = np.sqrt(
            np.maximum(2 - 2 * centroids[home_cells] @ centroids.T, 0)
        )
        radius = np.sqrt(2 - 2 * self.threshold) / 2
        similarity_gaps = similarities.max(axis=1, keepdims=True) - similarities
        return (
            home_cells,
            similarity_gaps <= radius * centroid_distances + _ROUNDING_TOLERANCE,
        )

    def entries(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Add index columns to a batch of ``node`` and ``vector`` rows of the same dimension."""
        vectors = normalize_vectors(batch["vector"])
        (codes, factors), (home_cells, probe_mask) = self.encode(vectors), self.place(
            vectors
        )
        index_columns = {
            "code": pa.array([code.tobytes() for code in codes], pa.binary()),
            "factor": factors,
            "home": home_cells,
            "visits": as_lists(
                np.nonzero(probe_mask)[1].copy(), probe_mask.sum(axis=1)
            ),
        }
        return pa.record_batch(
            {**dict(zip(batch.schema.names, batch.columns)), **index_columns}
        )

    def link_tile(self, tile: pa.Table) -> pa.Table:
        """Return each matched node's component root (``parent``) and matching row count."""
        members, probes = split_tile(tile)
        nodes, first_idx = np.unique(tile["node"].to_numpy(), return_index=True)
        copies = tile["copies"].to_numpy()[first_idx]
        member_idx, probe_idx = (
            nodes.searchsorted(side["node"].to_numpy()) for side in (members, probes)
        )
        roots = np.arange(len(nodes))
        links = np.zeros(len(nodes), np.int64)
        for rows, columns in self._close_pairs(members, probes):
            left, right = probe_idx[rows], member_idx[columns]
            np.add.at(links, left, copies[right])
            np.add.at(links, right, copies[left])
            roots = union_sets(roots, left, right)
        return pa.table({"node": nodes, "parent": nodes[roots], "links": links}).filter(
            links > 0
        )

    def _close_pairs(self, members: pa.Table, probes: pa.Table) -> Iterator[tuple]:
        """Yield batches of probe and member indices for pairs that meet the threshold.

        Exact similarity is computed only for pairs that pass the binary code prefilter.
        """
        if not len(members) or not len(probes):
            return
        member_vecs = normalize_vectors(members["vector"])
        probe_vecs = normalize_vectors(probes["vector"])
        codes = np.frombuffer(b"".join(members["code"].to_pylist()), np.uint8)
        factors = members["factor"].to_numpy()
        estimators, margins = self.estimators(
            codes.reshape(len(member_vecs), -1), factors
        )
        rotated = self.rotate(probe_vecs)
        dedup_filter = _build_pair_dedup_filter(members, probes)
        chunk_size = max(_PAIR_BATCH_SIZE // len(member_vecs), 1)
        for start in range(0, len(probe_vecs), chunk_size):
            chunk = slice(start, start + chunk_size)
            is_candidate = rotated[chunk] @ estimators.T >= self.threshold - margins
            rows, columns = np.divmod(np.flatnonzero(is_candidate), len(member_vecs))
            keep = dedup_filter(rows + start, columns)
            rows, columns = rows[keep], columns[keep]
            is_match = (
                _dot_products(probe_vecs[chunk], member_vecs, rows, columns)
                >= self.threshold
            )
            yield rows[is_match] + start, columns[is_match]


def normalize_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """L2-normalize finite, non-zero vectors of the same dimension in double precision."""
    matrix = as_matrix(vectors).astype(np.float64)
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def fit_centroids(
    unit_vectors: np.ndarray, num_cells: int, threshold: float
) -> np.ndarray:
    """Fit spherical k-means, dropping near-identical centroids that would split duplicates."""
    centroids = unit_vectors[:num_cells]
    chunks = np.array_split(
        unit_vectors, len(unit_vectors) * num_cells // _PAIR_BATCH_SIZE + 1
    )
    for _ in range(_KMEANS_ITERATIONS):
        sums = np.zeros_like(centroids)
        np.add.at(
            sums,
            np.concatenate([(c @ centroids.T).argmax(axis=1) for c in chunks]),
            unit_vectors,
        )
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.divide(sums, norms, out=centroids.copy(), where=norms > 0)
    return centroids[
        [(centroids[:i] @ c < threshold).all() for i, c in enumerate(centroids)]
    ]


def _build_pair_dedup_filter(
    members: pa.Table, probes: pa.Table
) -> Callable[..., np.ndarray]:
    """Build a predicate that deduplicates pairs across tiles.

    A pair occurs twice if each vector probes the other's home cell. In that case, keep the
    occurrence where the probe has the larger node id.
    """
    cell_lists = members["visits"].combine_chunks()
    home_cells = probes["home"].to_numpy()
    probed_cells = cell_lists.flatten().to_numpy()
    num_cells = max(home_cells.max(), probed_cells.max()) + 1
    is_probed = np.zeros((len(members), num_cells), bool)
    is_probed[cell_lists.value_parent_indices().to_numpy(), probed_cells] = True
    member_ids = members["node"].to_numpy()
    probe_ids = probes["node"].to_numpy()
    return (
        lambda rows, columns: (probe_ids[rows] > member_ids[columns])
        | ~is_probed[columns, home_cells[rows]]
    )


def _dot_products(
    left: np.ndarray, right: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    if len(rows) > min(
        _DENSITY_THRESHOLD * len(left) * len(right), _PAIR_BATCH_SIZE / left.shape[1]
    ):
        return (left @ right.T)[rows, columns]
    return np.einsum("ij,ij->i", left[rows], right[columns])
