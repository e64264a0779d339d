"""Nearest neighbours by inner product, with query-aware collision counting (Huang et al., "QALSH", 2015).

An index is a set of arrays, each sorting the vectors by their projection onto a random direction. A query
defines a window around its own projection in every array, and vectors that fall into enough
windows are scored exactly. If the nearest neighbours are not yet determined, the windows are
widened. This *virtual rehashing* supports any search radius with the same arrays.

Vectors are partitioned into blocks of bounded size, each with its own index, and every query group is
run against every block. Blocks are hash-partitioned by id, so duplicate vectors do not cause skew.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lullwatch.llm.frames import shuffle_partitions

# Approximate maximum number of components per vector block and per query group.
BLOCK_VALUES = 1 << 20
GROUP_VALUES = 1 << 20
_MIN_WIDTH = 64
_QUERIES_PER_PASS = 256
_QUERY_BATCH_SIZE = 8
# Window half-width as a multiple of the radius. Values around this best separate near and far vectors.
_HALF_WIDTH = 1.5

# A search takes vectors, queries and k, and yields the indices and scores of each query's top-k vectors.
Search = Callable[
    [np.ndarray, np.ndarray, int], Iterator[tuple[np.ndarray, np.ndarray]]
]


@dataclass(frozen=True)
class CollisionCounting:
    """Approximate search that misses a true neighbour with probability at most about ``miss_rate``, on any data.

    Increasing ``projections`` does not change that bound, but reduces the false positives to verify.
    """

    projections: int = 240
    miss_rate: float = 0.05
    growth: float = 2.0
    seed: int = 0

    def __call__(
        self, vectors: np.ndarray, queries: np.ndarray, k: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        # An extra dimension maps all vectors onto the unit sphere, where the nearest has the largest inner product.
        max_norm = np.linalg.norm(vectors, axis=1).max()
        query_norms = np.linalg.norm(queries, axis=1)
        extra_dim = np.sqrt(np.maximum(1 - ((vectors / max_norm) ** 2).sum(axis=1), 0))
        points = np.column_stack([vectors / max_norm, extra_dim])
        query_points = np.pad(queries / query_norms[:, None], [(0, 0), (0, 1)])
        index = _SortedProjections(points, self.projections, self.seed)
        rms_distance = np.sqrt(
            np.maximum(2 - 2 * query_points @ points.mean(axis=0), 0)
        )

        for start in range(0, len(queries), _QUERIES_PER_PASS):
            batch = slice(start, start + _QUERIES_PER_PASS)
            radii = np.maximum(rms_distance[batch] / self.growth, 1e-6)
            yield from self._widen(
                index,
                vectors,
                queries[batch],
                query_points[batch],
                max_norm * query_norms[batch],
                radii,
                k,
            )

    def _widen(
        self,
        index: _SortedProjections,
        vectors: np.ndarray,
        queries: np.ndarray,
        query_points: np.ndarray,
        scales: np.ndarray,
        radii: np.ndarray,
        k: int,
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Expand each query's search radius until it covers the ``k``-th nearest vector verified so far."""
        k = min(k, len(vectors))
        threshold = self._threshold()
        results = [(np.zeros(0, int), np.zeros(0))] * len(queries)
        pending = np.arange(len(queries))
        while len(pending):
            next_pending = []
            for query_idx, counts in zip(
                pending,
                index.collisions(query_points[pending], _HALF_WIDTH * radii[pending]),
            ):
                # Verify the top few candidates even if they are below the threshold, since they bound the next radius.
                has_enough_candidates = np.cumsum(np.bincount(counts)[::-1])[
                    ::-1
                ] >= min(4 * k, len(vectors))
                is_candidate = counts >= min(
                    threshold, np.flatnonzero(has_enough_candidates)[-1]
                )
                is_candidate[results[query_idx][0]] = True
                results[query_idx] = _best(
                    vectors, queries[query_idx], np.flatnonzero(is_candidate), k
                )
                kth_distance = math.sqrt(
                    max(2 - 2 * results[query_idx][1][-1] / scales[query_idx], 0)
                )
                if kth_distance > radii[query_idx]:
                    radii[query_idx] = min(radii[query_idx] * self.growth, kth_distance)
                    next_pending.append(query_idx)
            pending = np.array(next_pending, int)
        return results

    def _threshold(self) -> int:
        """Return the collision count that a vector at the search radius reaches with probability ``1 - miss_rate``."""
        normal = NormalDist()
        collision_prob = 2 * normal.cdf(_HALF_WIDTH) - 1
        std_dev = math.sqrt(self.projections * collision_prob * (1 - collision_prob))
        return max(
            math.floor(
                self.projections * collision_prob
                + normal.inv_cdf(self.miss_rate) * std_dev
            ),
            0,
        )


def exhaustive(
    vectors: np.ndarray, queries: np.ndarray, k: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Run a brute-force search over all vectors. This provides the ground truth for ``recall``."""
    return (_best(vectors, query, np.arange(len(vectors)), k) for query in queries)


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int, search: Search = CollisionCounting()
) -> DataFrame:
    """Return ``query_id``, one-based ``rank``, ``vec_id`` and ``score`` for the top ``k`` inner products found per query.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. A query only matches vectors
    of the same dimension, and never its own id. Scores are exact in double precision, and ties go
    to the smaller id. Vectors that are null, all zero, or contain a null or non-finite component are
    excluded. Rows are deduplicated by id.
    """
    if k < 1:
        raise ValueError("k must be positive")
    vectors, num_blocks = _partition_vectors(vectors, "block", BLOCK_VALUES)
    # Every block is replicated to every group, so make groups no smaller than needed to keep all cores busy.
    num_cores = vectors.sparkSession.sparkContext.defaultParallelism
    queries, num_groups = _partition_vectors(
        queries, "group", GROUP_VALUES, least_parts=math.ceil(num_cores / num_blocks)
    )
    tile_keys = ("width", "block", "group")

    def search_tile(block: pa.Table, group: pa.Table) -> pa.Table:
        rows = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if len(block) and len(group):
            (ids, matrix), (query_ids, query_matrix) = _to_ids_and_matrix(
                block
            ), _to_ids_and_matrix(group)
            for query_id, (indices, scores) in zip(
                query_ids, search(matrix, query_matrix, k + 1)
            ):
                non_self_idx = np.flatnonzero(ids[indices] != query_id)[:k]
                rows.append(
                    (
                        np.full(len(non_self_idx), query_id),
                        ids[indices[non_self_idx]],
                        scores[non_self_idx],
                    )
                )
        return pa.table(
            [np.concatenate(column) for column in zip(*rows)],
            ["query_id", "vec_id", "score"],
        )

    # An explicit partition count stops Spark from coalescing tiles, which cost far more than their size suggests.
    num_partitions = max(
        shuffle_partitions(vectors), min(2 * num_blocks * num_groups, 100_000)
    )
    vectors = vectors.withColumn(
        "group", F.explode(F.sequence(F.lit(0), F.lit(num_groups - 1)))
    )
    queries = queries.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
    )
    left, right = (
        df.repartition(num_partitions, *tile_keys).groupBy(*tile_keys)
        for df in (vectors, queries)
    )
    candidates = left.cogroup(right).applyInArrow(
        search_tile, "query_id long, vec_id long, score double"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def recall(retrieved: DataFrame, ground_truth: DataFrame) -> float:
    """Return the fraction of ``ground_truth`` neighbours in ``retrieved``, or 1 if ``ground_truth`` is empty."""
    join_keys = ["query_id", "vec_id"]
    hits = ground_truth.select(*join_keys).join(
        retrieved.select(*join_keys, F.lit(1).alias("hit")), join_keys, "left"
    )
    return hits.agg(
        F.coalesce(F.try_divide(F.count("hit"), F.count("*")), F.lit(1.0))
    ).first()[0]


class _SortedProjections:
    """Index holding, for each random direction, the projections in ascending order and each point's rank."""

    def __init__(self, points: np.ndarray, count: int, seed: int) -> None:
        self.directions = np.random.default_rng(seed).standard_normal(
            (count, points.shape[1])
        )
        self.values = self.directions @ points.T
        self.places = np.empty(self.values.shape, np.min_scalar_type(len(points)))
        for values, ranks in zip(self.values, self.places):
            order = np.argsort(values)
            values[:], ranks[order] = values[order], np.arange(len(points))

    def collisions(
        self, query_points: np.ndarray, half_widths: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield collision counts per query: the number of its windows that contain each indexed point."""
        projections = list(zip(self.values, self.directions @ query_points.T))
        starts = np.array(
            [
                np.searchsorted(values, centres - half_widths, "left")
                for values, centres in projections
            ]
        )
        stops = np.array(
            [
                np.searchsorted(values, centres + half_widths, "right")
                for values, centres in projections
            ]
        )
        starts, sizes = (
            bounds.astype(self.places.dtype)[:, :, None]
            for bounds in (starts, stops - starts)
        )
        for batch_start in range(0, len(query_points), _QUERY_BATCH_SIZE):
            batch = slice(batch_start, batch_start + _QUERY_BATCH_SIZE)
            counts = np.zeros(
                (len(query_points[batch]), self.places.shape[1]),
                np.min_scalar_type(len(projections)),
            )
            for ranks, window_start, window_size in zip(
                self.places, starts[:, batch], sizes[:, batch]
            ):
                # Unsigned subtraction wraps around for ranks before the window, so one comparison checks both bounds.
                counts += (ranks - window_start < window_size).view(np.uint8)
            yield from counts


def _best(
    vectors: np.ndarray, query: np.ndarray, places: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and scores of the top ``k`` vectors among the candidate indices ``places``.

    Row-wise summation gives identical vectors identical scores, which a matrix product does not guarantee.
    """
    scores = np.einsum("ij,j->i", vectors[places], query) + 0.0
    top_k_with_ties = np.flatnonzero(
        scores >= np.partition(scores, -min(k, len(scores)))[-min(k, len(scores))]
    )
    top_k = top_k_with_ties[np.argsort(-scores[top_k_with_ties], kind="stable")[:k]]
    return places[top_k], scores[top_k]


def _partition_vectors(
    rows: DataFrame, name: str, values_per_partition: int, least_parts: int = 1
) -> tuple[DataFrame, int]:
    """Return the valid vectors with their ``width`` and a partition id in column ``name``, and the partition count."""
    vector = F.col("embedding")
    is_finite = F.forall(
        vector, lambda value: F.coalesce(F.abs(value) < math.inf, F.lit(False))
    )
    rows = rows.filter(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists(vector, lambda value: value != 0)
    )
    rows = rows.select(
        F.col("vec_id").cast("long"), vector, F.size(vector).alias("width")
    )
    total_values = (
        rows.agg(F.sum(F.greatest("width", F.lit(_MIN_WIDTH)))).first()[0] or 1
    )
    num_partitions = max(math.ceil(total_values / values_per_partition), least_parts)
    return (
        rows.withColumn(
            name, F.pmod(F.xxhash64("vec_id"), F.lit(num_partitions)).cast("int")
        ),
        num_partitions,
    )


def _to_ids_and_matrix(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct ids in ascending order and the matrix of their vectors."""
    ids, indices = np.unique(rows["vec_id"].to_numpy(), return_index=True)
    return ids, pc.list_flatten(rows["embedding"]).to_numpy().reshape(len(rows), -1)[
        indices
    ].astype(np.float64)
