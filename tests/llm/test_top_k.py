"""Tests for exact top-k search against a brute-force reference."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EMBEDDINGS_SCHEMA,
    assert_query_matches_sql,
    to_multiset,
    write_data_dir,
    table,
    with_clashing_columns,
)
from tillproof.llm import queries
from tillproof.llm.ball_tree import INT64_MAX, NO_SCORE, TopKSearch, build_tree
from tillproof.llm.top_k import top_k

VECTORS_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(query_rows: list, candidates: list, k: int) -> list[tuple]:
    def score(left: list, right: list) -> int:
        return max(-INT64_MAX, min(INT64_MAX, math.sumprod(left, right)))

    hits = []
    for query_id, query in query_rows:
        scored = sorted((-score(query, v), n) for n, v in candidates if n != query_id)
        hits += [
            (query_id, rank, n, -neg_score)
            for rank, (neg_score, n) in enumerate(scored[:k], start=1)
        ]
    return hits


def run_search(
    vectors: np.ndarray, k: int, leaf_rows: int, floor: int = NO_SCORE
) -> TopKSearch:
    ids = np.arange(len(vectors))
    search = TopKSearch(ids, vectors, np.tile([floor, INT64_MAX], (len(ids), 1)), k)
    search.explore(build_tree(vectors, leaf_rows), ids, vectors)
    return search


@settings(deadline=None)
@given(st.data(), st.sampled_from([2, 300, 2**31, 2**62]), st.integers(1, 6))
def test_ball_tree_matches_brute_force_with_ties_and_large_values(
    data, max_magnitude, k
):
    vector_strategy = st.lists(
        st.integers(-max_magnitude, max_magnitude), min_size=3, max_size=3
    )
    rows = list(
        enumerate(data.draw(st.lists(vector_strategy, min_size=1, max_size=30)))
    )
    actual = run_search(np.array([v for _, v in rows]), k, leaf_rows=2).results()
    assert to_multiset(zip(*actual)) == to_multiset(
        (q, score, n) for q, _, n, score in brute_force_top_k(rows, rows, k)
    )


def test_bounds_prune_and_shared_score_threshold_prunes_more():
    rng = np.random.default_rng(0)
    vectors = np.repeat(rng.integers(-999, 999, (20, 8)), 100, axis=0)
    vectors += rng.integers(0, 9, vectors.shape)
    baseline_products = run_search(vectors, k=5, leaf_rows=16).products_computed
    assert baseline_products < 0.25 * len(vectors) ** 2
    assert (
        run_search(vectors, k=5, leaf_rows=16, floor=4_000_000).products_computed
        < baseline_products / 2
    )


def test_matches_brute_force_across_shards_blocks_and_rounds(spark, scattered):
    rows = list(enumerate(np.random.default_rng(1).integers(-2, 3, (600, 4)).tolist()))
    rows += [(n, [2, 2, 2, 2]) for n in range(600, 900)]
    queries_df = table(spark, VECTORS_SCHEMA, rows[::20])
    candidates_df = table(spark, VECTORS_SCHEMA, rows)
    actual = top_k(
        queries_df, candidates_df, 7, shard_rows=40, block_rows=20, leaf_rows=4
    )
    assert to_multiset(actual) == to_multiset(brute_force_top_k(rows[::20], rows, 7))


def test_edge_case_vectors(spark, tmp_path):
    invalid_vectors = [None, [1.0, None], [1.0, math.nan], [-math.inf, 1.0]]
    rows = [(50 * n, vector) for n, vector in enumerate(invalid_vectors, start=3)]
    rows += [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (2, [-0.001, 5.0]),
        (3, [0.5, 0.0]),
        (3, [0.5, 0.0]),
    ]
    rows += [
        (1, [0.0, 0.0]),
        (None, [9.0, 9.0]),
        (50, []),
        (51, []),
        (100, [1.0] * 5000),
    ]
    data_dir = write_data_dir(
        tmp_path,
        embeddings=with_clashing_columns(table(spark, EMBEDDINGS_SCHEMA, rows)),
    )
    assert to_multiset(queries.highest_inner_products(spark, data_dir)) == to_multiset(
        [
            (0, 1, 3, 32768),
            (0, 2, 3, 32768),
            (0, 3, 1, 0),
            (0, 4, 2, -256),
            (50, 1, 51, 0),
        ]
    )


def test_empty_queries_or_candidates_return_no_rows(spark):
    single_row_df = with_clashing_columns(table(spark, VECTORS_SCHEMA, [(1, [1])]))
    empty_df = table(spark, VECTORS_SCHEMA, [])
    for input_dfs in [
        (single_row_df, empty_df),
        (empty_df, single_row_df),
        (single_row_df, single_row_df),
    ]:
        assert top_k(*input_dfs, k=3).collect() == []
    with pytest.raises(ValueError, match="at least 1"):
        top_k(single_row_df, single_row_df, k=0)


def test_sample_vectors_match_sql_reference(spark, medium_data):
    assert_query_matches_sql(spark, "highest_inner_products", medium_data, "embeddings")
