"""Approximate maximum inner product search using collision-counting LSH.

Each hash function is a random projection stored as a sorted array. A vector collides with a query
when its projection falls in a window centred on the query's projection. Vectors that reach the
collision threshold are verified exactly. Widening the windows is equivalent to rehashing with a
larger radius, and a query terminates once its k-th best vector is within the radius (Huang et al.,
"Query-aware locality-sensitive hashing for approximate nearest neighbor search", 2015).

Vectors are partitioned into shells of similar norm. An extra coordinate maps each shell onto a
sphere, where the largest inner product corresponds to the smallest distance. Shells are searched in
descending norm order for as long as they can improve the top k (Huang et al., "Accurate and fast
asymmetric locality-sensitive hashing scheme for maximum inner product search", 2018).
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundwright.llm.block_search import (
    SearchHits,
    VectorBatch,
    is_valid_vector,
    search_in_blocks,
)

PILOT_VECTORS = 16
MIN_RADIUS = 1e-3
# Lower bound on the ratio of the smallest norm to the largest norm within a shell.
SHELL_RATIO = 0.8
# Start searches slightly below the typical distance to the k-th neighbour.
INITIAL_RADIUS = 0.9


@dataclass(frozen=True)
class LshConfig:
    """Configuration for the LSH index.

    Attributes:
        projections: Number of random projections. More projections mean fewer candidates to verify.
        half_width: Window half-width, as a multiple of the search radius.
        growth: Maximum factor by which the radius grows per step.
        miss_rate: Maximum probability that a vector within the radius misses the collision
            threshold.
    """

    projections: int = 128
    half_width: float = 1.5
    growth: float = 1.25
    miss_rate: float = 0.05
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.projections, self.half_width, self.growth - 1) <= 0:
            raise ValueError(
                "projections and half_width must be positive, and growth above 1"
            )
        if not 0 < self.miss_rate < 1:
            raise ValueError("miss_rate must lie between 0 and 1")

    def collision_threshold(self) -> int:
        """Return the highest collision threshold that stays within `miss_rate`."""
        trials = self.projections
        p = math.erf(self.half_width / math.sqrt(2))
        pmf = (
            math.comb(trials, n) * p**n * (1 - p) ** (trials - n) for n in range(trials)
        )
        return sum(miss_prob <= self.miss_rate for miss_prob in accumulate(pmf))

    def directions(self, dimension: int) -> np.ndarray:
        """Return random directions as rows, in orthogonal sets to reduce collision variance."""
        shape = (
            math.ceil(self.projections / dimension),
            dimension,
            min(dimension, self.projections),
        )
        bases = np.linalg.qr(np.random.default_rng(self.seed).standard_normal(shape)).Q
        return math.sqrt(dimension) * np.hstack(list(bases)).T[: self.projections]


def nearest_by_inner_product(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    config: LshConfig = LshConfig(),
    shard_rows: int = 16_384,
    block_queries: int = 16_384,
) -> DataFrame:
    """Return each query's approximate top `k` as `query_id`, `rank`, `vec_id` and `score`.

    Both inputs need `vec_id` and `embedding`; other columns are ignored. Every vector is indexed.
    `score` is the exact double-precision inner product, with ties broken by ascending `vec_id`. A
    query is compared only with vectors of the same dimension and never matches its own id. If there
    are at most `k` such vectors, all are returned.

    Rows with a null id are excluded, as are vectors that are null, zero or contain non-finite
    values. Exact duplicate rows count once. Distinct rows that share an id are matched and ranked
    separately. Empty input produces an empty result.
    """

    def select_valid(df: DataFrame) -> DataFrame:
        cast_df = df.select(
            "vec_id", F.col("embedding").cast("array<double>").alias("vector")
        )
        return cast_df.filter(is_valid_vector("vector"))

    def search(shard: VectorBatch, block: VectorBatch) -> SearchHits:
        return CollisionIndex(shard, config).search(block, k)

    hits = search_in_blocks(
        select_valid(vectors),
        select_valid(queries),
        search,
        k,
        shard_rows,
        block_queries,
    )
    return hits.selectExpr("query_id", "rank", "vec_id", "0 - cost AS score")


class CollisionIndex:
    """LSH index over one shard, partitioned into shells of vectors with similar norms.

    Across searches, `counted` tracks index entries scanned and `verified` tracks exact inner
    products computed.
    """

    def __init__(self, shard: VectorBatch, config: LshConfig) -> None:
        self.shard = shard
        self.hashing = config
        self.counted = 0
        self.verified = 0
        directions = config.directions(shard.values.shape[1] + 1)
        log_norms = np.log(_norms(shard.values))
        levels = (log_norms - log_norms.max()) // math.log(SHELL_RATIO)
        self._shells = [
            _NormShell(np.flatnonzero(levels == level), shard.values, directions)
            for level in np.unique(levels)
        ]

    def search(self, queries: VectorBatch, k: int) -> SearchHits:
        """Return the approximate top `k` for each query. Cost is the negated inner product."""
        top_k = [(np.empty(0, np.int64), np.empty(0))] * len(queries.ids)
        unit_queries = queries.values / _norms(queries.values)[:, None]
        # Inner product of each normalised query with its current k-th best vector.
        kth_scores = np.full(len(unit_queries), -np.inf)

        def search_shell(shell: _NormShell, query_idx: int, radius: float) -> None:
            unverified = self.shard.ids[shell.rows] != queries.ids[query_idx]
            windows = _QueryWindows(shell, unit_queries[query_idx])
            radius = min(radius, shell.distance(kth_scores[query_idx]))
            while unverified.any():
                self.counted += windows.widen(self.hashing.half_width * radius)
                candidates = np.flatnonzero(
                    (windows.collisions >= threshold) & unverified
                )
                unverified[candidates] = False
                top_k[query_idx] = self._verify(
                    queries.values[query_idx],
                    shell.rows[candidates],
                    top_k[query_idx],
                    k,
                )
                if len(top_k[query_idx][0]) == k:
                    kth_scores[query_idx] = (
                        self.shard.values[top_k[query_idx][0][-1]]
                        @ unit_queries[query_idx]
                    )
                kth_distance = shell.distance(kth_scores[query_idx])
                if kth_distance <= radius:
                    break
                radius = min(radius * self.hashing.growth, kth_distance)

        threshold = self.hashing.collision_threshold()
        for shell in self._shells:
            radius = shell.first_radius(k)
            # A vector's norm bounds its inner product with a unit query, up to rounding error.
            for query_idx in np.flatnonzero(kth_scores <= shell.scale * (1 + 1e-9)):
                search_shell(shell, query_idx, radius)
        rows, costs = zip(*top_k)
        query_indices = np.repeat(np.arange(len(rows)), list(map(len, rows)))
        return SearchHits(query_indices, np.concatenate(rows), np.concatenate(costs))

    def _verify(
        self,
        query: np.ndarray,
        candidates: np.ndarray,
        top_k: tuple[np.ndarray, np.ndarray],
        k: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        self.verified += len(candidates)
        rows = np.concatenate((top_k[0], candidates))
        # Unlike a matrix product, this rounds identically for equal vectors, preserving ties.
        costs = np.concatenate(
            (top_k[1], -(self.shard.values[candidates] * query).sum(axis=1))
        )
        top_indices = np.lexsort((rows, costs))[:k]
        return rows[top_indices], costs[top_indices]


class _NormShell:
    """Sorted projections of the given `rows` of a shard, mapped onto the unit sphere."""

    def __init__(
        self, rows: np.ndarray, vectors: np.ndarray, directions: np.ndarray
    ) -> None:
        norms = _norms(vectors[rows])
        self.rows = rows
        self.scale = norms.max()
        self.directions = directions
        self._scaled = vectors[rows] / self.scale
        extra_coords = np.sqrt(1 - (norms / self.scale) ** 2)
        projected = directions @ np.column_stack((self._scaled, extra_coords)).T
        order = np.argsort(projected, axis=1)
        # Offset the arrays into disjoint ranges and concatenate them so one search covers them all.
        self.shifts = (np.ptp(projected) + 1) * np.arange(len(directions))
        self.sorted = (
            np.take_along_axis(projected, order, axis=1) + self.shifts[:, None]
        ).ravel()
        self.entries = order.astype(np.min_scalar_type(len(rows))).ravel()

    def distance(self, products: np.ndarray) -> np.ndarray:
        """Convert inner products with a unit query to Euclidean distances in the mapped space."""
        return np.sqrt(np.maximum(2 - 2 * products / self.scale, MIN_RADIUS**2))

    def first_radius(self, k: int) -> float:
        """Estimate the initial radius from the k-th neighbour distances of a few shell vectors."""
        sample = self._scaled[:PILOT_VECTORS]
        products = (sample / _norms(sample)[:, None]) @ self._scaled.T * self.scale
        kth_products = np.sort(products, axis=1)[:, -min(k + 1, len(self.rows))]
        return INITIAL_RADIUS * self.distance(np.median(kth_products))


class _QueryWindows:
    """A query's window bounds in each sorted projection, and running `collisions` per vector."""

    def __init__(self, shell: _NormShell, unit_query: np.ndarray) -> None:
        self.collisions = np.zeros(len(shell.rows), np.intp)
        self._shell = shell
        self._centres = shell.directions[:, :-1] @ unit_query + shell.shifts
        self._firsts = len(shell.rows) * np.arange(len(self._centres))
        self._ends = self._firsts + len(shell.rows)
        self._low = self._high = self._cursors(0, "left")

    def widen(self, half_width: float) -> int:
        """Widen to `half_width`, update collision counts and return the number of entries scanned.

        Scans either the newly covered entries or those outside the windows, whichever are fewer.
        """
        low = self._cursors(-half_width, "left")
        high = self._cursors(half_width, "right")
        added = np.r_[low, self._high], np.r_[self._low, high]
        outside = np.r_[self._firsts, high], np.r_[low, self._ends]
        self._low, self._high = low, high
        sizes = [int((ends - starts).sum()) for starts, ends in (added, outside)]
        if sizes[0] <= sizes[1]:
            self.collisions += self._tally(*added)
        else:
            self.collisions = len(self._centres) - self._tally(*outside)
        return min(sizes)

    def _cursors(self, offset: float, side: str) -> np.ndarray:
        positions = self._shell.sorted.searchsorted(self._centres + offset, side)
        return positions.clip(self._firsts, self._ends)

    def _tally(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        slices = [
            self._shell.entries[a:b] for a, b in zip(starts.tolist(), ends.tolist())
        ]
        return np.bincount(np.concatenate(slices), minlength=len(self.collisions))


def _norms(vectors: np.ndarray) -> np.ndarray:
    """Compute L2 norms, rescaling first to avoid overflow or underflow when squaring."""
    max_abs = np.abs(vectors).max(axis=1)
    return max_abs * np.linalg.norm(vectors / max_abs[:, None], axis=1)
