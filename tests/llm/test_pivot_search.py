from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from moodtide.llm import jobs
from moodtide.llm.pivot_search import PivotIndex
from tests.llm.corpora import read_rows, with_conflicting_columns


def brute_force_knn(vectors, query_ids, k):
    rows = []
    for query_id in query_ids:
        scores = [
            (-sum(x * y for x, y in zip(vectors[query_id], vector)), neighbor_id)
            for neighbor_id, vector in vectors.items()
            if neighbor_id != query_id
        ]
        ranked = enumerate(sorted(scores)[:k], 1)
        rows += [
            (query_id, rank, neighbor_id, -score)
            for rank, (score, neighbor_id) in ranked
        ]
    return sorted(rows)


def create_vectors_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(list(rows), "id long, vector array<long>")
    )


def test_exact_top_k_matches_brute_force(spark, any_corpus):
    vectors = {
        row["vec_id"]: [math.floor(256 * x) for x in row["embedding"]]
        for row in read_rows(any_corpus, "embeddings")
        if row["embedding"]
        and all(x is not None and math.isfinite(x) for x in row["embedding"])
    }
    expected = brute_force_knn(
        vectors, [query_id for query_id in vectors if query_id % 50 == 0], 5
    )
    assert sorted(map(tuple, jobs.exact_top_k(spark, any_corpus).collect())) == expected


def test_search_remains_exact_with_cluster_pruning_and_skew_splitting(spark):
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(12, 6))
    centroids = (
        1000 * centroids / np.linalg.norm(centroids, axis=1, keepdims=True)
    ).astype(int)
    matrix = centroids[rng.integers(12, size=3000)] + rng.integers(-40, 40, (3000, 6))
    matrix[::3] = matrix[0]
    vectors = dict(enumerate(matrix.tolist()))
    vectors_df = create_vectors_df(spark, vectors.items())
    index = PivotIndex.build(vectors_df, n_pivots=24, sample_size=500)
    neighbors_df = index.search(
        vectors_df.filter(F.col("id") % 25 == 0), 3, skip_own_id=True, block_rows=400
    )
    expected = brute_force_knn(vectors, range(0, 3000, 25), 3)
    assert sorted(map(tuple, neighbors_df.collect())) == expected

    kth_scores = np.array([score for _, rank, _, score in expected if rank == 3])
    assert (index.regions.score_bounds(matrix[::25]) < kth_scores[:, None]).mean() > 0.6


def test_search_handles_duplicate_ragged_and_large_magnitude_vectors(spark):
    valid_vectors = {1: [2**30 + 1, 3], 2: [2**30 + 3, -7, 1], 3: [], 4: [-1]}
    ignored_rows = [
        (None, [1]),
        (5, None),
        (6, [1, None]),
        (7, [2**40]),
        (4, [-1]),
        (4, [-2]),
    ]
    vectors_df = create_vectors_df(spark, [*valid_vectors.items(), *ignored_rows])
    neighbors_df = PivotIndex.build(vectors_df).search(
        vectors_df, 5, skip_own_id=True, block_rows=1
    )
    assert sorted(map(tuple, neighbors_df.collect())) == brute_force_knn(
        valid_vectors, valid_vectors, 5
    )
