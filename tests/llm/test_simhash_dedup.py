"""Tests for SimHash grouping against brute force, threshold selection and connected components."""

import random
from itertools import product

import numpy as np
import pytest

from inningscast.llm import queries
from inningscast.llm.components import connected_components
from inningscast.llm.kernels.pigeonhole import (
    ProbePlan,
    bit_matrix,
    partition_bits,
    segment_bin_indices,
)
from inningscast.llm.simhash_dedup import drop_near_duplicates, group_fingerprints
from inningscast.llm.tiles import assign_tiles
from tests.llm import corpora
from tests.llm.corpora import hamming_components, simhash, make_df
from tests.support import assert_same_rows, read_records


def to_signed_int64(fingerprints):
    return np.array(list(fingerprints), np.uint64).view(np.int64)


def skewed_fingerprints(count):
    """Generate near-duplicate chains from seeds split evenly among 12, 32 and 64 random bits."""
    rng = random.Random(0)
    fingerprints = [rng.getrandbits((12, 32, 64)[i % 3]) for i in range(count // 2)]
    while len(fingerprints) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randrange(8)))
        fingerprints.append(rng.choice(fingerprints) ^ flip_mask)
    rng.shuffle(fingerprints)
    return fingerprints


def make_probe_plan(fingerprints, segments):
    bin_indices, counts = np.unique(
        segment_bin_indices(segments, fingerprints), return_counts=True
    )
    return ProbePlan.from_histogram(
        3, 10**5 * len(fingerprints), segments, bin_indices, 1e5 * counts
    )


def test_simhash_groups_match_brute_force(spark, corpus_dir):
    fingerprints = {
        row["doc_id"]: simhash(row["text"])
        for row in read_records(corpus_dir, "documents")
    }
    components = hamming_components(fingerprints, 3)
    expected = [(i, f"{fingerprints[i]:016x}", components[i]) for i in fingerprints]
    assert_same_rows(queries.simhash_groups(spark, corpus_dir), expected)


@pytest.mark.parametrize("distance", [0, 3, 6])
def test_grouping_loses_no_edges_in_skewed_buckets(spark, nothing_is_small, distance):
    fingerprints = skewed_fingerprints(1200)
    df = make_df(
        spark, enumerate(to_signed_int64(fingerprints)), "doc_id long, fingerprint long"
    )
    grouped_df = group_fingerprints(df, max_distance=distance, tile_rows=100)
    expected = hamming_components(dict(enumerate(fingerprints)), distance)
    assert_same_rows(grouped_df.select("doc_id", "component_id"), expected.items())


@pytest.mark.parametrize("part_count", [2, 3, 4])
def test_thresholds_minimize_cost_and_cover_all_neighbours(part_count):
    fingerprints = np.unique(to_signed_int64(skewed_fingerprints(600)))
    plan = make_probe_plan(
        fingerprints,
        [segment.tolist() for segment in np.array_split(range(64), part_count)],
    )
    bits = bit_matrix(fingerprints)
    row_indices = np.arange(len(fingerprints))
    costs = [plan.costs(bits, segment) for segment in range(part_count)]
    chosen_allocations = plan.thresholds(bits) + 1
    valid_allocations = [
        units for units in product(range(5), repeat=part_count) if sum(units) == 4
    ]
    min_costs = np.min(
        [sum(cost[u] for cost, u in zip(costs, units)) for units in valid_allocations],
        axis=0,
    )
    assert (chosen_allocations.sum(axis=0) == 4).all() and len(
        np.unique(chosen_allocations, axis=1).T
    ) > 1
    assert sum(
        cost[units, row_indices] for cost, units in zip(costs, chosen_allocations)
    ) == pytest.approx(min_costs)

    buckets = {
        (node, is_probe): set()
        for node in fingerprints.tolist()
        for is_probe in (False, True)
    }
    for entry in (
        entry for batch in plan.entries(fingerprints) for entry in batch.to_pylist()
    ):
        buckets[entry["node"], entry["is_probe"]].add(entry["bucket"])
    is_neighbour = (
        np.bitwise_count((fingerprints[:, None] ^ fingerprints).view(np.uint64)) <= 3
    )
    assert all(
        buckets[a, True] & buckets[b, False]
        for a, b in fingerprints[np.argwhere(is_neighbour)].tolist()
    )


def test_correlated_bits_share_a_segment_and_segments_widen_with_corpus_size():
    bits = np.random.default_rng(0).integers(0, 2, (4000, 64)).astype(float)
    bits[:, ::8] = bits[:, :1]
    segments = partition_bits(bits.T @ bits, 4000, 3)
    assert sorted(sum(segments, [])) == list(range(64)) and set(range(0, 64, 8)) <= set(
        segments[0]
    )
    segments_per_scale = [
        partition_bits(bits.T @ bits * scale, 4000 * scale, 3)
        for scale in (1, 2 * 10**4, 10**7)
    ]
    assert list(map(len, segments_per_scale)) == [4, 3, 2]


def test_dedup_keeps_one_row_per_group_with_duplicate_rows_and_null_ids(spark):
    rows = [(2, "a b c d"), (2, "a b c d"), (None, "A b\nc D"), (2, "other words here")]
    rows += [(None, "no name"), (None, "no name"), (8, None), (7, " ")]
    docs_df = make_df(spark, rows, "doc_id long, text string")
    docs_df = corpora.with_conflicting_columns(docs_df, "fingerprint", "kept")
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    expected = [(2, "a b c d"), (2, "other words here"), (None, "no name"), (7, " ")]
    assert_same_rows(deduplicated_df.select("doc_id", "text"), expected)
    corpora.assert_conflicting_columns_preserved(deduplicated_df.collect())


def test_connected_components_span_multiple_tasks(spark):
    path = random.Random(0).sample(range(150), 150)
    edges = [*zip(path, path[1:]), *((200 + i, 201 + i) for i in range(60))]
    edges += [(300, leaf) for leaf in range(301, 400)]
    components = connected_components(
        make_df(spark, edges, "node long, parent long"), task_links=100
    )
    expected = corpora.connected_component_labels(
        {node for edge in edges for node in edge}, edges
    )
    assert_same_rows(components.rows, expected.items())


def test_hot_key_tiling_joins_each_pair_exactly_once(spark):
    items = [
        (key, i, i % 3 == 0) for key, size in ((0, 300), (1, 9)) for i in range(size)
    ]
    df = spark.createDataFrame(items, "key long, item long, is_probe boolean")
    tiled_df = assign_tiles(df, ["key"], ["item"], 50, 40)
    pairs_df = tiled_df.filter("is_probe").join(
        tiled_df.filter("NOT is_probe"), ["key", "tile"]
    )
    pairs = pairs_df.drop("tile").collect()
    assert len(pairs) == len(set(pairs)) == 100 * 200 + 3 * 6
    assert (
        max(row["count"] for row in tiled_df.groupBy("key", "tile").count().collect())
        < 120
    )
