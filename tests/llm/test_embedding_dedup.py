"""Test near-duplicate vector detection against a brute-force all-pairs comparison."""

import math

import numpy as np
import pytest

from tests.llm.corpus import (
    EMBEDDINGS_SCHEMA,
    to_multiset,
    min_reachable_ids,
    table,
    with_clashing_columns,
)
from tillproof.llm import queries
from tillproof.llm.embedding_dedup import find_near_duplicate_vectors
from tillproof.llm.projection_passes import find_neighbour_edges, passes_needed
from tillproof.operators.graphs import find_component_roots


def brute_force_duplicates(df, min_cosine: float = 0.93) -> list[tuple]:
    ids, vectors, labels = zip(*df.select("vec_id", "embedding", "label").collect())
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= min_cosine) & np.equal.outer(
        labels, labels
    )
    component_ids = min_reachable_ids(ids, list(map(np.flatnonzero, adjacency)))
    return list(
        zip(ids, adjacency.sum(axis=1) - 1, component_ids, np.equal(ids, component_ids))
    )


def test_sample_vectors_match_brute_force(spark, medium_data):
    expected = brute_force_duplicates(
        spark.read.parquet(f"{medium_data}/embeddings.parquet")
    )
    assert to_multiset(
        queries.near_duplicate_embeddings(spark, medium_data)
    ) == to_multiset(expected)


def test_counts_neighbours_outside_window(spark, scattered):
    rng = np.random.default_rng(0)
    centre = rng.normal(size=16)
    cluster = centre + rng.normal(size=(400, 16)) * rng.uniform(0.02, 0.22, (400, 1))
    arc = np.pad(
        [(math.cos(0.2 * n), math.sin(0.2 * n)) for n in range(20)], [(0, 0), (0, 14)]
    )
    vectors = np.vstack([cluster, cluster[:50], arc, rng.normal(size=(200, 16))])
    rows = [(n, vector, int(n % 9 == 0)) for n, vector in enumerate(vectors.tolist())]
    df = table(spark, EMBEDDINGS_SCHEMA, rows)
    result = find_near_duplicate_vectors(
        df, 0.93, label="label", window=8, slice_rows=64
    )
    assert to_multiset(result) == to_multiset(brute_force_duplicates(df))


def test_meets_recall_target_with_large_cluster_in_one_label(spark, scattered):
    rng = np.random.default_rng(2)
    cluster = rng.choice([-1, 1], 64) + 0.4 * rng.normal(size=(1500, 64))
    vectors = np.vstack([cluster, rng.normal(size=(3000, 64)), cluster[:300]])
    rows = [(n, vector, n // 4500) for n, vector in enumerate(vectors.tolist())]
    df = table(spark, EMBEDDINGS_SCHEMA, rows)
    result = find_near_duplicate_vectors(
        df, 0.93, label="label", window=8, slice_rows=64
    )
    _, degrees, components, _ = np.array(sorted(result.collect())).T
    _, true_degrees, true_components, _ = np.array(sorted(brute_force_duplicates(df))).T
    assert (degrees <= true_degrees).all()
    assert (true_components[components] == true_components).all()
    assert degrees.sum() >= 0.999 * true_degrees.sum() > 200


def test_matches_outlier_to_its_only_neighbour_in_connected_cluster(spark):
    rng = np.random.default_rng(3)
    centre = np.eye(64)[0]
    orthogonal = np.pad(rng.normal(size=(900, 63)), [(0, 0), (1, 0)])
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    # Offset each outlier radially from one member, alternately just inside and outside the cutoff.
    angles = 0.15 + math.acos(0.93) + np.tile([[-1e-5], [1e-5]], (20, 1))
    cluster = math.cos(0.15) * centre + math.sin(0.15) * orthogonal
    outliers = np.cos(angles) * centre + np.sin(angles) * orthogonal[:40]
    vectors = np.vstack([cluster, outliers]).tolist()
    df = table(
        spark, EMBEDDINGS_SCHEMA, [(n, vector, 0) for n, vector in enumerate(vectors)]
    )
    expected = brute_force_duplicates(df)
    assert [degree for _, degree, _, _ in sorted(expected)[900:]] == [1, 0] * 20
    assert to_multiset(
        find_near_duplicate_vectors(df, 0.93, window=4, slice_rows=128)
    ) == to_multiset(expected)


def test_matches_pairs_just_above_threshold_but_not_below(spark):
    rng, rows = np.random.default_rng(1), []
    for pair in range(2000):
        first, orthogonal = np.linalg.qr(rng.normal(size=(48, 2))).Q.T
        cosine = 0.9301 if pair % 2 else 0.9299
        second = cosine * first + math.sqrt(1 - cosine**2) * orthogonal
        rows += [(2 * pair, first.tolist()), (2 * pair + 1, second.tolist())]
    df = table(spark, EMBEDDINGS_SCHEMA, rows)
    result = find_near_duplicate_vectors(
        df, 0.93, window=32, recall=0.99, count_links=False
    )
    assert result.columns == ["vec_id", "component_id", "kept"]
    matched_pairs = [row.vec_id // 2 for row in result.filter("NOT kept").collect()]
    assert all(pair % 2 for pair in matched_pairs) and len(matched_pairs) >= 980


@pytest.mark.parametrize("length", [2, 300])
def test_falls_back_to_double_precision_when_sketches_are_inconclusive(spark, length):
    rng, rows = np.random.default_rng(length), []
    for pair in range(400):
        first, orthogonal = np.linalg.qr(rng.normal(size=(length, 2))).Q.T
        cosine = 0.93 + (1 if pair % 2 else -1) * 10 ** rng.uniform(-12, -1.5)
        second = cosine * first + math.sqrt(1 - cosine**2) * orthogonal
        rows += [
            (2 * pair, first.tolist(), pair),
            (2 * pair + 1, second.tolist(), pair),
        ]
    df = table(spark, "vec_id bigint, embedding array<double>, label int", rows)
    result = find_near_duplicate_vectors(df, 0.93, label="label", count_links=False)
    assert to_multiset(result.filter("NOT kept").select("vec_id")) == to_multiset(
        zip(range(3, 800, 4))
    )


def test_windows_span_block_and_partition_boundaries(spark, scattered):
    points = spark.range(300).selectExpr(
        "id AS node", "0L AS group", "array(id + 1.0D) AS vector"
    )
    roots = find_component_roots(
        find_neighbour_edges(points, 0.9, window=1, passes=1, seed=0)
    )
    assert to_multiset(roots) == to_multiset((node, 0) for node in range(1, 300))


def test_pass_count_increases_with_group_size():
    passes = [
        passes_needed(size, 256, 0.93, 0.999) for size in (0, 257, 10**4, 10**6, 10**9)
    ]
    assert passes[:2] == [1, 1] and passes[1:] == sorted(set(passes))


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors * 2, start=100)]
    rows += [(1, [1.0, 0.0], 1), (1, [1.0, -0.0], 1)]
    rows += [(2, [1e300, 1e299], 1), (None, [1e-300, 0.0], 1)]
    rows += [
        (3, [1.0, 0.0], 2),
        (4, [1.0, 0.0], None),
        (5, [1.0, 0.0], None),
        (6, [1.0] * 5000, 1),
    ]
    df = table(spark, "vec_id bigint, embedding array<double>, label int", rows)
    result = find_near_duplicate_vectors(with_clashing_columns(df), 0.93, label="label")
    singletons = [(n, 0, n, True) for n in (3, 4, 5, 6, *range(100, 112))]
    duplicates = [
        (1, 3, 1, True),
        (1, 3, 1, True),
        (2, 3, 1, False),
        (None, 3, 1, False),
    ]
    assert to_multiset(result) == to_multiset(singletons + duplicates)


def test_empty_input_returns_no_rows_and_validates_min_cosine(spark):
    empty_df = table(spark, EMBEDDINGS_SCHEMA, [])
    assert find_near_duplicate_vectors(empty_df, 0.93).collect() == []
    with pytest.raises(ValueError, match="min_cosine"):
        find_near_duplicate_vectors(empty_df, 1.5)
