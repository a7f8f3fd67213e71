"""Tests that LSH nearest-neighbour search has high recall with exact distances and tie-breaking."""

import numpy as np
import pytest

from starforge.llm.cross_polytope import CrossPolytopeHash, hadamard_transform
from starforge.llm.neighbours import (
    SearchConfig,
    find_exact_neighbours,
    find_nearest_neighbours,
)


def table(spark, rows):
    vectors = spark.createDataFrame(list(rows), "vec_id long, embedding array<float>")
    return vectors.selectExpr(
        "*", *(f"0 AS {name}" for name in ("vector", "score", "bucket"))
    )


def exact_neighbour_ranks(
    points: np.ndarray, query_ids, k: int = 10
) -> list[tuple[int, int, int]]:
    ranks = []
    for query_id in query_ids:
        distances = np.linalg.norm(points.astype(float) - points[query_id], axis=1)
        nearest = [
            int(i) for i in np.argsort(distances, kind="stable") if i != query_id
        ]
        ranks += [
            (query_id, rank, vec_id) for rank, vec_id in enumerate(nearest[:k], start=1)
        ]
    return ranks


def test_fast_transform_matches_hadamard_matrix():
    signs = [
        [(-1) ** (row & column).bit_count() for column in range(16)]
        for row in range(16)
    ]
    assert np.allclose(hadamard_transform(np.eye(16)), np.array(signs) / 4)


def test_probes_start_at_primary_bucket_and_cover_all_buckets():
    points = np.random.default_rng(0).standard_normal((20, 6))
    hasher = CrossPolytopeHash(points, buckets=500, tables=2)
    all_probes = hasher.probes(points, 10**6)
    assert hasher.buckets >= 500
    assert (all_probes[:, :, :1] == hasher.probes(points)).all()
    assert (np.sort(all_probes).reshape(20, -1) == np.arange(2 * hasher.buckets)).all()


@pytest.mark.parametrize(
    "search",
    [SearchConfig(), SearchConfig(bucket_rows=2, tile_rows=16, broadcast_bytes=0)],
)
def test_recall_holds_for_unnormalized_uncentred_vectors(spark, search):
    rng = np.random.default_rng(1)
    points = np.float32(
        rng.standard_normal((3000, 24)) * rng.uniform(0.3, 3, (3000, 1)) + 9
    )
    vectors = table(spark, enumerate(points.tolist()))
    queries = vectors.filter("vec_id % 10 = 0")
    expected = exact_neighbour_ranks(points, range(0, 3000, 10))
    assert (
        sorted(row[:3] for row in find_exact_neighbours(queries, vectors).collect())
        == expected
    )

    actual = find_nearest_neighbours(queries, vectors, search=search).collect()
    assert sorted(row[:2] for row in actual) == [entry[:2] for entry in expected]
    hits = {(row.query_id, row.vec_id) for row in actual} & {
        entry[::2] for entry in expected
    }
    assert len(hits) >= 0.93 * len(expected)
    for row in actual:
        difference = points[row.query_id].astype(float) - points[row.vec_id]
        assert row.score == pytest.approx(np.linalg.norm(difference), rel=1e-14)


def test_broadcast_and_shuffled_queries_find_the_same_neighbours(spark):
    # Lattice points produce many distance ties; a third are clustered around a single point.
    rng = np.random.default_rng(3)
    points = np.float32(rng.integers(-2, 3, (2400, 16)))
    points[::3] = points[0] + rng.integers(-1, 2, (800, 16)) / 1024
    vectors = table(spark, enumerate(points.tolist()))
    queries = vectors.filter("vec_id % 8 = 0")
    broadcast_rows, shuffle_rows = (
        sorted(find_nearest_neighbours(queries, vectors, search=search).collect())
        for search in (
            SearchConfig(recall=0.9),
            SearchConfig(recall=0.9, tile_rows=200, broadcast_bytes=0),
        )
    )
    assert len(broadcast_rows) == 3000
    assert broadcast_rows == shuffle_rows


def test_breaks_ties_between_duplicate_vectors_by_id(spark):
    points = np.float32(np.random.default_rng(2).standard_normal((600, 8)))
    points[::3] = points[0]
    vectors = table(spark, enumerate(points.tolist()))
    actual = find_nearest_neighbours(
        vectors.filter("vec_id IN (0, 15, 300)"), vectors
    ).collect()
    assert sorted(row[:3] for row in actual) == exact_neighbour_ranks(
        points, [0, 15, 300]
    )


def test_skips_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    rows = [
        (1, [1.0, 0.0]),
        (2, [-1.0, 0.0]),
        (2, [-1.0, 0.0]),
        (3, [1.0, 2.0]),
        (4, None),
    ]
    rows += [
        (5, [0.0, -0.0]),
        (6, [1.0, None]),
        (7, [1.0, np.nan]),
        (8, [-np.inf, 1.0]),
        (9, []),
    ]
    vectors = table(spark, [*rows, (10, [1.0, 0.0, 0.0]), (None, [1.0, 0.0])])
    actual = find_nearest_neighbours(
        vectors.filter("vec_id NOT IN (2, 3)"), vectors
    ).collect()
    assert sorted(row[:4] for row in actual) == [(1, 1, 2, 2.0), (1, 2, 3, 2.0)]


@pytest.mark.parametrize("rows", [[], [(1, [1.0])]])
def test_returns_no_rows_without_candidates(spark, rows):
    assert find_nearest_neighbours(table(spark, rows), table(spark, rows)).isEmpty()
