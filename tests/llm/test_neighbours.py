import math

import numpy as np
import pytest

from chartfold.llm import sql
from chartfold.llm.kd_tree import KdTree
from chartfold.llm.neighbours import (
    ProjectedIndex,
    SearchConfig,
    chi_square_quantile,
    find_nearest_neighbours,
)
from tests.llm import corpus

VECTORS_SCHEMA = "vec_id BIGINT, embedding ARRAY<FLOAT>"


@pytest.mark.parametrize("dimensions", [1, 3, 16])
def test_kd_tree_returns_all_points_sorted_by_distance(dimensions):
    points = np.random.default_rng(0).standard_normal((500, dimensions)).round(1)
    indices, distances = map(
        np.concatenate, zip(*KdTree(points, 8).nearest_first(points[0]))
    )
    assert sorted(indices) == list(range(500)) and (np.diff(distances) >= -1e-12).all()
    assert distances == pytest.approx(((points[indices] - points[0]) ** 2).sum(axis=1))


def test_chi_square_quantiles_match_reference_values():
    assert chi_square_quantile(2, 0.95) == pytest.approx(5.991, abs=1e-3)
    assert chi_square_quantile(16, 0.99) == pytest.approx(32.0, abs=1e-3)


def test_search_stops_early_on_clustered_vectors():
    rng = np.random.default_rng(0)
    vectors = np.repeat(rng.standard_normal((100, 64)), 50, axis=0) + rng.normal(
        0, 0.2, (5000, 64)
    )
    index = ProjectedIndex(np.arange(5000), vectors, SearchConfig())
    hits = 0
    for query_id in range(0, 5000, 100):
        ids, _, num_verified = index.nearest(query_id, vectors[query_id])
        hits += len(
            set(ids)
            & set(np.linalg.norm(vectors - vectors[query_id], axis=1).argsort()[1:11])
        )
        assert num_verified < 500
    assert hits >= 0.95 * 500


def test_skips_invalid_vectors_and_breaks_ties_by_smallest_id(cluster):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors),
        (None, [1.0, 1.0]),
        (10, [3.0]),
        (11, [7.0]),
        (11, [8.0]),
        (12, [1.0] * 3),
    ]
    rows += [(n, [0.3, 0.7]) for n in range(100, 700)] * 2 + [(20, [3.3, 4.7])]
    vectors_df = corpus.with_conflicting_columns(
        corpus.create_df(cluster, rows, VECTORS_SCHEMA), "score", "shard"
    )
    queries_df = vectors_df.filter("vec_id IS NULL OR vec_id < 100 OR vec_id = 101")
    neighbours_df = find_nearest_neighbours(
        queries_df, vectors_df, SearchConfig(k=3, shard_rows=300, block_queries=2)
    )
    assert [
        (*row[:3], round(row.score, 5)) for row in sorted(neighbours_df.collect())
    ] == [
        *[(10, 1, 11, 4.0), (11, 1, 10, 4.0)],
        *[(20, 1, 100, 5.0), (20, 2, 101, 5.0), (20, 3, 102, 5.0)],
        *[(101, 1, 100, 0.0), (101, 2, 102, 0.0), (101, 3, 103, 0.0)],
    ]
    assert (
        find_nearest_neighbours(vectors_df.limit(0), vectors_df.limit(0)).collect()
        == []
    )
