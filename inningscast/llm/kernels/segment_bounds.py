"""Top-k inner product search over a tile of integer vectors, with coarse-to-fine pruning.

See Hwang, Han and Ahn, "A fast nearest neighbor search algorithm by nonlinear embedding", 2012.
Over a segment of n components, the squared distance between two vectors is at least
n * ((difference of means) ** 2 + (difference of standard deviations) ** 2). The statistics preserve
norms, so the inner product of the statistics is an upper bound on that of the vectors.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from inningscast.llm.kernels.arrays import as_matrix, find_run_starts, split_tile

_LONG = np.iinfo(np.int64)
_REFINEMENT_FACTOR = 4
_ROUNDING_TOLERANCE = 1e-9
_QUERY_ROWS, _CANDIDATE_ROWS = 256, 1024
_GATHER_BATCH_COMPONENTS = 2**16
# No partial sum of a score exceeds the product of the norms. Below this, single precision is exact.
_FLOAT32_EXACT_LIMIT = 2**23


def segment_statistics(vectors: np.ndarray) -> list[np.ndarray]:
    """Return segment means and standard deviations scaled by sqrt(length), coarsest level first."""
    levels, length = [], 2
    while not levels or length < vectors.shape[1]:
        padded = np.pad(
            vectors.astype(np.float64), ((0, 0), (0, -vectors.shape[1] % length))
        )
        segments = padded.reshape(len(vectors), -1, length)
        levels.insert(
            0,
            np.sqrt(length) * np.hstack([segments.mean(axis=2), segments.std(axis=2)]),
        )
        length *= _REFINEMENT_FACTOR
    return levels


def search_tile(tile: pa.Table, k: int, exclude_own: bool) -> pa.Table:
    """Return the top ``k`` candidates for each query by score, breaking ties by smaller id."""
    candidates, queries = split_tile(tile)
    candidates = candidates.sort_by("id")
    query_ids = queries["id"].to_numpy()
    results = np.zeros((3, 0), np.int64)
    if len(candidates) and len(queries):
        block = _CandidateBlock(
            candidates["id"].to_numpy(), as_matrix(candidates["vector"])
        )
        vectors = as_matrix(queries["vector"])
        for start in range(0, len(queries), _QUERY_ROWS):
            chunk = slice(start, start + _QUERY_ROWS)
            top_k = block.search(
                vectors[chunk], query_ids[chunk] if exclude_own else None, k
            )
            top_k[0] += start
            results = np.hstack([results, top_k])
    rows, ids, scores = results
    query_columns = {
        "query_id": query_ids[rows],
        "content": queries["content"].to_numpy()[rows],
    }
    return pa.table({**query_columns, "id": ids, "score": scores})


class _CandidateBlock:
    """Candidate vectors sorted by id, with precomputed segment statistics."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self.ids = ids
        self.vectors = vectors
        self.levels = segment_statistics(vectors)
        self.norms = np.linalg.norm(self.levels[0], axis=1)
        self.singles = vectors.astype(np.float32)

    def search(
        self, queries: np.ndarray, excluded_ids: np.ndarray | None, k: int
    ) -> np.ndarray:
        """Return each query's top ``k`` matches as stacked query indices, ids and scores.

        Candidates are scanned in chunks of increasing size. A candidate is pruned unless its upper
        bound at every level exceeds the query's current k-th best exact score. Ties go to the
        smaller ids already scanned, so further duplicates of a query are pruned at the coarsest
        level.
        """
        levels = segment_statistics(queries)
        norms = np.linalg.norm(levels[0], axis=1)
        top_k = np.zeros((3, 0), np.int64)
        kth_scores = np.full(len(queries), _LONG.min)
        chunk = slice(0, 4 * k)
        while chunk.start < len(self.ids):
            tolerance = _ROUNDING_TOLERANCE * norms * self.norms[chunk].max()
            thresholds = np.where(
                kth_scores > _LONG.min, kth_scores + 0.5 - tolerance, -np.inf
            )
            rows, columns = self._survivors(levels, thresholds, chunk)
            if excluded_ids is not None:
                keep = self.ids[columns] != excluded_ids[rows]
                rows, columns = rows[keep], columns[keep]
            scores = self._scores(queries, norms, rows, columns)
            matches = np.stack([rows, self.ids[columns], scores])[
                :, scores >= kth_scores[rows]
            ]

            top_k = np.hstack([top_k, matches])
            top_k = top_k[:, np.lexsort((top_k[1], ~top_k[2], top_k[0]))]
            starts = find_run_starts(top_k[0])
            ranks = np.arange(top_k.shape[1]) - starts.repeat(
                np.diff(starts, append=top_k.shape[1])
            )
            kth_scores[top_k[0, ranks == k - 1]] = top_k[2, ranks == k - 1]
            top_k = top_k[:, ranks < k]
            chunk = slice(chunk.stop, chunk.stop + min(chunk.stop, _CANDIDATE_ROWS))
        return top_k

    def _survivors(
        self, levels: list[np.ndarray], thresholds: np.ndarray, chunk: slice
    ) -> tuple:
        """Return the query and candidate indices of pairs that are not pruned at any level.

        Each level evaluates only the queries and candidates that still have an unpruned pair.
        """
        rows = np.arange(len(thresholds))
        columns = np.arange(*chunk.indices(len(self.ids)))
        active = np.ones((len(rows), len(columns)), bool)
        for query_stats, candidate_stats in zip(levels, self.levels):
            active &= (
                query_stats[rows] @ candidate_stats[columns].T >= thresholds[rows, None]
            )
            active_rows = active.any(axis=1)
            active_columns = active.any(axis=0)
            rows = rows[active_rows]
            columns = columns[active_columns]
            active = active[active_rows].compress(active_columns, axis=1)
        row_idx, column_idx = np.divmod(np.flatnonzero(active), len(columns))
        return rows[row_idx], columns[column_idx]

    def _scores(
        self,
        queries: np.ndarray,
        norms: np.ndarray,
        rows: np.ndarray,
        columns: np.ndarray,
    ) -> np.ndarray:
        """Compute exact inner products for the given pairs.

        Scores that could overflow are recomputed with Python integers and clamped to int64.
        """
        scores = np.empty(len(rows), np.int64)
        upper_bounds = norms[rows] * self.norms[columns]
        query_vecs, candidate_vecs = queries, self.vectors
        if upper_bounds.max(initial=0) < _FLOAT32_EXACT_LIMIT:
            query_vecs = queries.astype(np.float32)
            candidate_vecs = self.singles
        chunk_size = max(_GATHER_BATCH_COMPONENTS // queries.shape[1], 1)
        for start in range(0, len(rows), chunk_size):
            chunk = slice(start, start + chunk_size)
            pairs = query_vecs.take(rows[chunk], axis=0), candidate_vecs.take(
                columns[chunk], axis=0
            )
            scores[chunk] = np.einsum("ij,ij->i", *pairs)
        for pair in np.flatnonzero(upper_bounds >= _LONG.max / 2):
            exact = queries[rows[pair]].astype(object) @ self.vectors[
                columns[pair]
            ].astype(object)
            scores[pair] = min(max(exact, _LONG.min), _LONG.max)
        return scores
