"""Exact top-k inner product search over vectors indexed by nearest pivot and distance.

The vectors assigned to a pivot, sorted by their distance from it, form concentric annuli. The
triangle inequality gives a lower bound on the distance from a query to any vector in an annulus,
and hence an upper bound on their inner product. A search first scans the annuli of the query's
nearest pivot. The k-th best score found there is used to prune entire pivots and, within the
remaining ones, every annulus whose bound is below that score.

The layout follows Jagadish et al., "iDistance" (TODS 2005). Pruning efficiency depends on how
clustered the vectors are; the results are always exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodtide.functions.columns import ColumnOrName
from moodtide.llm.texts import slice_batches
from moodtide.operators.relational import top_per_group
from moodtide.session import materialize, ship_library

_ANNULUS_ROWS = 256
_LLOYD_STEPS = 5
_NO_SCORE = -(2**63) + 1
# Below this squared norm, every inner product fits in a long.
_MAX_SQUARED_NORM = 9.2e18
# Bounds are computed in floating point, and widened by this fraction of the squared norms involved.
_ROUNDING_MARGIN = 1e-6


def quantize(vector: ColumnOrName, scale: int) -> Column:
    """Convert each component `x` to `floor(scale * x)`, or null if not representable as a long."""

    def quantize_component(value: Column) -> Column:
        scaled = value.cast("double") * scale
        return F.when(F.abs(scaled) < 2.0**63, F.floor(scaled))

    return F.transform(vector, quantize_component)


@dataclass(frozen=True)
class Annuli:
    """Sets of vectors, each between an `inner` and an `outer` radius from its centre."""

    centres: np.ndarray
    inner: np.ndarray
    outer: np.ndarray
    longest: np.ndarray

    def score_bounds(self, queries: np.ndarray) -> np.ndarray:
        """Return an upper bound on the inner product for each query and annulus."""
        distances = _distances(queries, self.centres)
        min_distances = np.maximum(
            np.maximum(distances - self.outer, self.inner - distances), 0
        )
        norms = _norms(queries)[:, None]
        squared_norm_sums = norms**2 + self.longest**2
        bounds = np.minimum(
            (squared_norm_sums - min_distances**2) / 2, norms * self.longest
        )
        return bounds + _ROUNDING_MARGIN * (
            squared_norm_sums + _norms(self.centres) ** 2
        )


@dataclass(frozen=True)
class PivotIndex:
    """An index of integer vectors, each with its nearest `pivot` and its `distance` to that pivot.

    Rows are excluded, as candidates and as queries, if their id or vector is null, a component is
    null, or the norm is so large that scores could overflow. Rows are deduplicated by id, keeping
    the lexicographically greatest vector. Short or empty vectors are zero-padded.
    """

    rows: DataFrame
    regions: Annuli
    sizes: np.ndarray

    @classmethod
    def build(
        cls, vectors: DataFrame, n_pivots: int = 64, sample_size: int = 8192
    ) -> PivotIndex:
        """Index all rows of `id` and `vector`, fitting the pivots on `sample_size` rows."""
        ship_library(vectors.sparkSession)
        vectors = materialize(_clean_vectors(vectors), "vectors")
        (dimension,) = vectors.agg(F.max(F.size("vector"))).first()
        sample = vectors.orderBy(F.xxhash64("id"), "id").limit(sample_size).toArrow()
        pivots = _fit_pivots(_to_matrix(sample["vector"], dimension or 1), n_pivots)

        def assign_pivots(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in slice_batches(batches):
                matrix = _to_matrix(batch["vector"], pivots.shape[1])
                distances = _distances(matrix, pivots)
                index_columns = (
                    distances.argmin(axis=1),
                    distances.min(axis=1),
                    _norms(matrix),
                )
                yield pa.record_batch(
                    [*batch.columns, *index_columns],
                    ["id", "vector", "pivot", "distance", "norm"],
                )

        schema = "id long, vector array<long>, pivot long, distance double, norm double"
        rows = materialize(vectors.mapInArrow(assign_pivots, schema), "pivot-index")
        pivot_stats = np.zeros((len(pivots), 4))
        aggregates = F.count("*"), F.min("distance"), F.max("distance"), F.max("norm")
        for pivot, *stats in rows.groupBy("pivot").agg(*aggregates).collect():
            pivot_stats[pivot] = stats
        return cls(rows, Annuli(pivots, *pivot_stats.T[1:]), pivot_stats[:, 0])

    def search(
        self,
        queries: DataFrame,
        k: int,
        skip_own_id: bool = False,
        block_rows: int = 2048,
    ) -> DataFrame:
        """Return the top `k` matches per `query_id`, with their `id`, `score` and 1-based `rank`.

        `queries` has an `id` and a `vector`. Ties are broken by the smaller id. With fewer than `k`
        candidates all are returned, and with none the query produces no rows. A task holds about
        `block_rows` queries and as many vectors at a time, regardless of pivot skew.
        """
        queries = materialize(_clean_vectors(queries), "queries")
        unbounded = queries.withColumn("floor", F.lit(_NO_SCORE))
        initial_matches = self._expand(
            self._route(unbounded, at_home=True), k, skip_own_id, block_rows
        )
        initial_matches = materialize(
            _top_k_per_query(initial_matches, k), "neighbours"
        )
        thresholds = initial_matches.filter(F.col("rank") == k).select(
            F.col("query_id").alias("id"), "score"
        )
        bounded = queries.join(thresholds, "id", "left").select(
            "id", "vector", F.coalesce("score", F.lit(_NO_SCORE)).alias("floor")
        )
        other_matches = self._expand(
            self._route(bounded, at_home=False), k, skip_own_id, block_rows
        )
        top_k = _top_k_per_query(
            initial_matches.drop("rank").unionByName(other_matches), k
        )
        return top_k.select("query_id", "rank", "id", "score")

    def _route(self, queries: DataFrame, at_home: bool) -> DataFrame:
        """Route each query to the pivots it needs to search.

        If `at_home` is true, this is its nearest pivot. Otherwise it is every other pivot whose
        upper bound reaches the query's score threshold, `floor`.
        """
        regions = self.regions
        is_nonempty = self.sizes > 0

        def route_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in slice_batches(batches):
                matrix = _to_matrix(batch["vector"], regions.centres.shape[1])
                # Compute per row so that batching cannot affect rounding or the nearest pivot.
                nearest_pivots = [
                    _norms(regions.centres - query).argmin() for query in matrix
                ]
                is_nearest = np.equal.outer(nearest_pivots, np.arange(len(is_nonempty)))
                is_candidate = (
                    regions.score_bounds(matrix) >= batch["floor"].to_numpy()[:, None]
                )
                should_probe = is_nonempty & is_candidate & (is_nearest == at_home)
                pivots = pa.array(
                    [np.flatnonzero(row) for row in should_probe], pa.list_(pa.int64())
                )
                yield batch.append_column("pivots", pivots)

        schema = "id long, vector array<long>, floor long, pivots array<long>"
        probes = queries.mapInArrow(route_batches, schema)
        return probes.select(
            "id", "vector", "floor", F.explode("pivots").alias("pivot")
        )

    def _expand(
        self, probes: DataFrame, k: int, skip_own_id: bool, block_rows: int
    ) -> DataFrame:
        """Search each block of a pivot's vectors with each block of the queries routed to it."""
        query_counts = np.zeros(len(self.sizes))
        for pivot, count in probes.groupBy("pivot").count().collect():
            query_counts[pivot] = count
        n_vector_blocks, n_query_blocks = (
            F.get(
                F.lit(np.ceil(counts / block_rows).astype(int).tolist()), F.col("pivot")
            )
            for counts in (self.sizes, query_counts)
        )
        centres = self.regions.centres

        def search_block(key: tuple, queries: pa.Table, vectors: pa.Table) -> pa.Table:
            return _search_annuli(
                centres[key[0].as_py()], queries, vectors, k, skip_own_id
            )

        group_keys = "pivot", "query_block", "vector_block"
        query_blocks = _replicate_across_blocks(
            probes, "query_block", n_query_blocks, "vector_block", n_vector_blocks
        )
        vector_blocks = _replicate_across_blocks(
            self.rows, "vector_block", n_vector_blocks, "query_block", n_query_blocks
        )
        cogrouped = query_blocks.groupBy(*group_keys).cogroup(
            vector_blocks.groupBy(*group_keys)
        )
        return cogrouped.applyInArrow(
            search_block, "query_id long, id long, score long"
        )


def _search_annuli(
    centre: np.ndarray, queries: pa.Table, vectors: pa.Table, k: int, skip_own_id: bool
) -> pa.Table:
    """Scan the annuli by descending total bound, skipping queries an annulus cannot improve."""
    vectors = vectors.sort_by("distance")
    query_matrix, vector_matrix = (
        _to_matrix(table["vector"], len(centre)) for table in (queries, vectors)
    )
    query_ids = queries["id"].to_numpy()
    thresholds = queries["floor"].to_numpy().copy()
    ids, distances, norms = (
        vectors[name].to_numpy() for name in ("id", "distance", "norm")
    )
    starts = np.arange(0, len(ids), _ANNULUS_ROWS)
    maxima = (np.maximum.reduceat(values, starts) for values in (distances, norms))
    bounds = Annuli(centre[None], distances[starts], *maxima).score_bounds(query_matrix)

    best_scores = np.full((len(query_matrix), k), _NO_SCORE)
    best_ids = np.zeros_like(best_scores)
    for annulus in np.argsort(-bounds.sum(axis=0)):
        active = np.flatnonzero(bounds[:, annulus] >= thresholds)
        members = slice(starts[annulus], starts[annulus] + _ANNULUS_ROWS)
        scores = _inner_products(query_matrix[active], vector_matrix[members])
        if skip_own_id:
            scores[np.equal.outer(query_ids[active], ids[members])] = _NO_SCORE
        can_improve = scores.max(axis=1) >= thresholds[active]
        active = active[can_improve]
        scores = scores[can_improve]
        candidate_ids = np.hstack(
            [best_ids[active], np.broadcast_to(ids[members], scores.shape)]
        )
        scores = np.hstack([best_scores[active], scores])
        order = np.lexsort((candidate_ids, -scores))[:, :k]
        best_ids[active] = np.take_along_axis(candidate_ids, order, axis=1)
        best_scores[active] = np.take_along_axis(scores, order, axis=1)
        thresholds = np.maximum(thresholds, best_scores[:, -1])

    match_indices = np.nonzero(best_scores > _NO_SCORE)
    return pa.table(
        {
            "query_id": query_ids[match_indices[0]],
            "id": best_ids[match_indices],
            "score": best_scores[match_indices],
        }
    )


def _replicate_across_blocks(
    df: DataFrame,
    block_col: str,
    n_blocks: Column,
    other_block_col: str,
    n_other_blocks: Column,
) -> DataFrame:
    """Hash each row into a block on its own side and replicate it per block of the other side."""
    return (
        df.filter(n_other_blocks > 0)
        .withColumn(block_col, F.pmod(F.hash("id"), n_blocks))
        .withColumn(
            other_block_col, F.explode(F.sequence(F.lit(0), n_other_blocks - 1))
        )
    )


def _top_k_per_query(scores: DataFrame, k: int) -> DataFrame:
    return top_per_group(scores, ["query_id"], [F.desc("score"), "id"], k)


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    rows = vectors.select(F.col("id").cast("long"), F.col("vector").cast("array<long>"))
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    valid_rows = rows.filter(F.isnotnull("id") & (squared_norm < _MAX_SQUARED_NORM))
    return valid_rows.groupBy("id").agg(F.max("vector").alias("vector"))


def _fit_pivots(sample: np.ndarray, n_pivots: int) -> np.ndarray:
    """Return the centroids after a few k-means iterations."""
    if not len(sample):
        return np.zeros((1, sample.shape[1]))
    _, unique_indices = np.unique(sample, axis=0, return_index=True)
    pivots = sample[np.sort(unique_indices)[:n_pivots]].astype(float)
    for _ in range(_LLOYD_STEPS):
        nearest = _distances(sample, pivots).argmin(axis=1)
        pivots = np.array(
            [sample[nearest == pivot].mean(axis=0) for pivot in np.unique(nearest)]
        )
    return pivots


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    if not len(vectors):
        return np.zeros((0, dimension), np.int64)
    padded = pc.list_slice(vectors, 0, dimension, return_fixed_size_list=True)
    return pc.list_flatten(padded).fill_null(0).to_numpy().reshape(-1, dimension)


def _inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    # Floating point is many times faster, and exact while every partial sum stays below 2**53.
    if _norms(left).max(initial=0) * _norms(right).max(initial=0) < 2.0**52:
        return (left.astype(float) @ right.astype(float).T).astype(np.int64)
    return left @ right.T


def _norms(matrix: np.ndarray) -> np.ndarray:
    return np.linalg.norm(matrix, axis=1)


def _distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    squared_distances = np.add.outer(_norms(left) ** 2, _norms(right) ** 2) - 2 * (
        left @ right.T
    )
    return np.sqrt(np.maximum(squared_distances, 0))
