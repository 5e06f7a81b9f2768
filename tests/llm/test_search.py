"""Tests for exact top-k search against a brute-force reference that uses Python integers."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from inningscast.llm import queries, queries_sql
from inningscast.llm.kernels import segment_bounds
from inningscast.llm.kernels.segment_bounds import search_tile, segment_statistics
from inningscast.llm.search import top_inner_products
from tests.llm.corpora import make_df, with_conflicting_columns
from tests.support import assert_matches_sql, assert_same_rows

SCHEMA = "vec_id long, embedding array<long>"


def brute_force_top_k(probes, candidates, k):
    for query_id, query in probes:
        scores = [
            (-sum(map(int.__mul__, query, v)), i)
            for i, v in candidates
            if i != query_id
        ]
        for rank, (negated_score, vec_id) in enumerate(sorted(scores)[:k], 1):
            yield query_id, rank, vec_id, -negated_score


def make_tile(probes, candidates):
    ids, vectors = zip(*probes, *candidates)
    is_probe = [True] * len(probes) + [False] * len(candidates)
    return pa.table(
        {"id": ids, "vector": vectors, "is_probe": is_probe, "content": [0] * len(ids)}
    )


def test_query_matches_reference_sql(spark, corpus_dir):
    result_df = queries.nearest_vectors(spark, corpus_dir)
    assert_matches_sql(result_df, corpus_dir, queries_sql.NEAREST_VECTORS)


@pytest.mark.parametrize(
    ("dimension", "size"), [(1, 3), (3, 2), (37, 100), (64, 2**27)]
)
def test_multi_tile_search_is_exact_and_breaks_ties_by_smallest_id(
    spark, dimension, size
):
    rng = np.random.default_rng(0)
    vectors = rng.integers(-size, size, (1500, dimension))
    vectors[::3] = vectors[0] + rng.integers(0, 2, (500, 1))
    candidates = list(zip(rng.permutation(1500).tolist(), vectors.tolist()))
    df = make_df(spark, candidates, SCHEMA)
    result_df = top_inner_products(
        df.filter("vec_id < 250"), df, 4, tile_components=64 * 200
    )
    assert_same_rows(
        result_df,
        brute_force_top_k([row for row in candidates if row[0] < 250], candidates, 4),
    )


def test_handles_duplicates_nulls_dimension_mismatches_and_score_overflow(spark):
    probes = [
        (0, [1, 2]),
        (0, [1, 2]),
        (1, [2**40]),
        (2, None),
        (3, [1, 1, 1]),
        (None, [1, 2]),
    ]
    candidates = [
        (0, [9, 9]),
        (5, [0, -1]),
        (5, [0, -1]),
        (None, [9, 9]),
        (6, [9, None]),
        (7, []),
    ]
    candidates += [(8, [2**40]), (9, [2**22 + 1]), (10, [-(2**40)])]
    probes, candidates = (
        with_conflicting_columns(make_df(spark, rows, SCHEMA), "rank")
        for rows in (probes, candidates)
    )
    expected = [(0, 1, 5, -2), (0, 2, 5, -2)]
    expected += [(1, 1, 8, 2**63 - 1), (1, 2, 9, 2**62 + 2**40), (1, 3, 10, -(2**63))]
    assert_same_rows(top_inner_products(probes, candidates, 5), expected)
    with_self_matches_df = top_inner_products(probes, candidates, 1, exclude_own=False)
    assert_same_rows(with_self_matches_df, [(0, 1, 0, 27), (1, 1, 8, 2**63 - 1)])


@settings(max_examples=300, deadline=None)
@given(st.integers(0, 29), st.integers(1, 9), st.integers(1, 4), st.integers(0, 2**32))
def test_search_tile_is_exact_for_ties_and_near_ties(bits, dimension, k, seed):
    rng = np.random.default_rng(seed)
    centroids = rng.integers(-(2**bits), 2**bits, (3, dimension)) * rng.integers(
        0, 2, dimension
    )
    vectors = centroids[rng.integers(0, 3, 80)] + rng.integers(-1, 2, (80, dimension))
    candidates = list(zip(rng.integers(0, 60, 80).tolist(), vectors.tolist()))
    result_rows = search_tile(
        make_tile(candidates[:9], candidates), k, exclude_own=True
    ).to_pylist()
    assert [(row["query_id"], row["id"], row["score"]) for row in result_rows] == [
        (query_id, *id_and_score)
        for query_id, _, *id_and_score in brute_force_top_k(
            candidates[:9], candidates, k
        )
    ]


def test_search_tile_prunes_duplicates_of_query_vector(monkeypatch):
    scored_counts = []
    original_scores = segment_bounds._CandidateBlock._scores

    def scores_spy(block, vectors, norms, rows, columns):
        scored_counts.append(len(rows))
        return original_scores(block, vectors, norms, rows, columns)

    monkeypatch.setattr(segment_bounds._CandidateBlock, "_scores", scores_spy)
    duplicates = [(vec_id, [3, -1, 4, 1, -5]) for vec_id in reversed(range(5000))]
    result = search_tile(make_tile(duplicates[-2:-1], duplicates), 3, exclude_own=True)
    assert result["id"].to_pylist() == [0, 2, 3] and sum(scored_counts) < 20


def test_inner_product_upper_bound_tightens_at_each_level():
    vectors = np.random.default_rng(0).integers(-50, 50, (200, 100))
    bounds = [level @ level.T for level in segment_statistics(vectors)] + [
        vectors @ vectors.T
    ]
    assert len(bounds) == 4
    assert all(
        (coarse >= fine - 1e-6).all() for coarse, fine in zip(bounds, bounds[1:])
    )


def test_rejects_float_vectors(spark):
    df = make_df(spark, [(0, [0.5])], "vec_id long, embedding array<float>")
    with pytest.raises(TypeError, match="quantise"):
        top_inner_products(df, df, 1)
