"""Hamming distance search over 64-bit fingerprints using the generalised pigeonhole principle.

See Qin, Wang, Xiao, Wang, Lin and Ishikawa, "GPH: similarity search in Hamming space", 2018. Split
the bits into parts and give part i a threshold t[i] >= -1, with sum(t[i] + 1) = distance + 1. A
fingerprint within the distance then differs by at most t[i] bits in some part i. Any such
allocation finds every neighbour, so each fingerprint uses the one with the lowest estimated cost.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, combinations
from math import comb

import numpy as np
import pyarrow as pa

from inningscast.llm.kernels.arrays import (
    union_sets,
    mix_hash,
    concat_ranges,
    slices_by_weight,
    split_tile,
)

BITS = 64
SEGMENT_BITS = 16
# Shuffling one probe costs about as much as verifying this many candidates.
PROBE_COST = 100
_PAIR_BATCH_SIZE = 2**20
_PROBE_BATCH_SIZE = 2**18


def bit_matrix(fingerprints: np.ndarray) -> np.ndarray:
    """Unpack each fingerprint into a row of 64 bits, least significant bit first."""
    return np.unpackbits(fingerprints.view(np.uint8), bitorder="little").reshape(
        -1, BITS
    )


def partition_bits(
    cooccurrence: np.ndarray, count: int, distance: int
) -> list[list[int]]:
    """Partition the bit positions, grouping correlated bits together.

    ``cooccurrence[i, j]`` is how many of the ``count`` fingerprints have both bits i and j set.
    Grouping concentrates skew in a few parts, which threshold allocation can then avoid. Larger
    datasets use fewer, wider parts.
    """
    means = np.diag(cooccurrence) / max(count, 1)
    covariance = cooccurrence / max(count, 1) - np.outer(means, means)
    scale = np.sqrt(np.outer(np.diag(covariance), np.diag(covariance)))
    abs_corr = np.divide(
        np.abs(covariance), scale, out=np.ones_like(scale), where=scale > 0
    )

    def estimate_even_split_cost(num_parts: int) -> float:
        splits = zip(_even_split(BITS, num_parts), _even_split(distance + 1, num_parts))
        return sum(
            _hamming_ball_size(bits, n - 1) * (PROBE_COST + count / 2**bits)
            for bits, n in splits
        )

    unused, parts = list(range(BITS)), []
    for width in _even_split(
        BITS, min(range(1, distance + 2), key=estimate_even_split_cost)
    ):
        part: list[int] = []
        while len(part) < width:
            part.append(
                unused.pop(
                    abs_corr[np.ix_(unused, part or unused)].sum(axis=1).argmax()
                )
            )
        parts.append(part)
    return parts


def segment_bin_indices(parts: list[list[int]], fingerprints: np.ndarray) -> np.ndarray:
    """Return the fingerprints' bin indices in the concatenated histograms of all segments."""
    bits = bit_matrix(fingerprints)
    bins = []
    offset = 0
    for segment in chain.from_iterable(map(_split_segments, parts)):
        bins.append(offset + _pack_selected_bits(bits, segment).astype(np.int64))
        offset += 2 ** len(segment)
    return np.concatenate(bins)


@dataclass(frozen=True)
class ProbePlan:
    """A bit partitioning and the statistics used to estimate probe costs.

    ``shells`` holds, per segment, the fingerprint count at each Hamming distance from each value.
    """

    distance: int
    count: int
    parts: list[list[int]]
    shells: list[list[np.ndarray]]

    @classmethod
    def from_histogram(
        cls,
        distance: int,
        count: int,
        parts: list[list[int]],
        bins: np.ndarray,
        bin_counts: np.ndarray,
    ) -> ProbePlan:
        """Build a plan from the fingerprint counts for the bins of :func:`segment_bin_indices`."""
        histogram = np.bincount(
            bins, bin_counts, BITS // SEGMENT_BITS * 2**SEGMENT_BITS
        )
        shells = []
        for part in parts:
            shells.append([])
            for segment in _split_segments(part):
                values = np.arange(2 ** len(segment))
                shell = np.zeros((distance + 1, len(values)), np.float32)
                shell[0], histogram = histogram[: len(values)], histogram[len(values) :]
                for bit in range(len(segment)):
                    shell[1:] += shell[:-1, values ^ (1 << bit)]
                shells[-1].append(shell)
        return cls(distance, count, parts, shells)

    def costs(self, bits: np.ndarray, part: int) -> np.ndarray:
        """Estimate the cost at thresholds -1 to ``distance``, assuming independent segments."""
        probs = np.zeros((self.distance + 1, len(bits)))
        probs[0] = 1
        for segment, shell in zip(_split_segments(self.parts[part]), self.shells[part]):
            seg_probs = shell[:, _pack_selected_bits(bits, segment)] / max(
                self.count, 1
            )
            probs = np.stack(
                [
                    (probs[: d + 1] * seg_probs[d::-1]).sum(axis=0)
                    for d in range(len(seg_probs))
                ]
            )
        num_probes = np.array(
            [
                float(_hamming_ball_size(len(self.parts[part]), d))
                for d in range(len(probs))
            ]
        )
        costs = self.count * probs.cumsum(axis=0) + PROBE_COST * num_probes[:, None]
        return np.vstack([np.zeros(len(bits)), costs])

    def thresholds(self, bits: np.ndarray) -> np.ndarray:
        """Find each fingerprint's cheapest valid thresholds by dynamic programming over parts."""
        min_costs, choices = self.costs(bits, 0), []
        for part in range(1, len(self.parts)):
            costs = self.costs(bits, part)
            options = [
                costs[: budget + 1] + min_costs[budget::-1]
                for budget in range(len(costs))
            ]
            choices.append(np.stack([option.argmin(axis=0) for option in options]))
            min_costs = np.stack([option.min(axis=0) for option in options])
        remaining = np.full(len(bits), self.distance + 1)
        allocations = []
        for choice in reversed(choices):
            allocations.insert(0, choice[remaining, np.arange(len(bits))])
            remaining = remaining - allocations[0]
        return np.stack([remaining, *allocations]) - 1

    def entries(self, fingerprints: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Yield one member row per fingerprint and part, plus probe rows for nearby buckets."""
        bits = bit_matrix(fingerprints)
        for part_idx, (part, thresholds) in enumerate(
            zip(self.parts, self.thresholds(bits))
        ):
            values = _pack_selected_bits(bits, part)
            yield _build_bucket_entries(part_idx, values, fingerprints, is_probe=False)
            for radius in range(thresholds.max() + 1):
                bit_sets = combinations(range(len(part)), radius)
                masks = np.array(
                    [sum(1 << bit for bit in bit_set) for bit_set in bit_sets],
                    np.uint64,
                )
                probe_rows = np.flatnonzero(thresholds >= radius)
                num_chunks = len(probe_rows) * len(masks) // _PROBE_BATCH_SIZE + 1
                for rows in np.array_split(probe_rows, num_chunks):
                    probe_values = (values[rows, None] ^ masks).ravel()
                    probe_nodes = fingerprints[rows].repeat(len(masks))
                    yield _build_bucket_entries(
                        part_idx, probe_values, probe_nodes, is_probe=True
                    )


def link_tile(tile: pa.Table, distance: int) -> pa.Table:
    """Verify each probe against its bucket's members and return node-to-component-root edges."""
    members, probes = split_tile(tile.sort_by("bucket"))
    nodes = np.unique(tile["node"].to_numpy())
    member_idx, probe_idx = (
        np.searchsorted(nodes, side["node"].to_numpy()) for side in (members, probes)
    )
    member_buckets = members["bucket"].to_numpy()
    probe_buckets = probes["bucket"].to_numpy()
    starts = np.searchsorted(member_buckets, probe_buckets)
    counts = np.searchsorted(member_buckets, probe_buckets, "right") - starts

    roots = np.arange(len(nodes))
    fingerprints = nodes.view(np.uint64)
    for chunk in slices_by_weight(counts, _PAIR_BATCH_SIZE):
        left = probe_idx[chunk].repeat(counts[chunk])
        right = member_idx[concat_ranges(starts[chunk], counts[chunk])]
        is_match = (
            np.bitwise_count(fingerprints[left] ^ fingerprints[right]) <= distance
        )
        roots = union_sets(roots, left[is_match], right[is_match])
    has_parent = roots != np.arange(len(nodes))
    return pa.table({"node": nodes[has_parent], "parent": nodes[roots[has_parent]]})


def _build_bucket_entries(
    part: int, values: np.ndarray, nodes: np.ndarray, is_probe: bool
) -> pa.RecordBatch:
    buckets = mix_hash(mix_hash(values) + np.uint64(part)).view(np.int64)
    probe_flags = np.full(len(nodes), is_probe)
    return pa.record_batch({"bucket": buckets, "node": nodes, "is_probe": probe_flags})


def _pack_selected_bits(bits: np.ndarray, positions: list[int]) -> np.ndarray:
    return bits[:, positions] @ (
        np.uint64(1) << np.arange(len(positions), dtype=np.uint64)
    )


def _split_segments(part: list[int]) -> list[list[int]]:
    return [
        part[start : start + SEGMENT_BITS]
        for start in range(0, len(part), SEGMENT_BITS)
    ]


def _even_split(total: int, num_parts: int) -> list[int]:
    return [
        total // num_parts + (part < total % num_parts) for part in range(num_parts)
    ]


def _hamming_ball_size(width: int, radius: int) -> int:
    return sum(comb(width, distance) for distance in range(radius + 1))
