"""Exact nearest neighbour search over binary codes using incremental multi-index hashing.

Each code is split into m segments, with one hash table per segment. The search probes each table in
turn at radius 0, then at radius 1, and so on. By the pigeonhole principle, a code not found after
step s (0-based) differs in more than s bits. A query is therefore complete, including ties, once
its k-th verified distance is at most s (Norouzi, Punjani and Fleet, "Fast exact search in Hamming
space with multi-index hashing", 2014).
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundwright.llm.arrays import lengths_to_offsets, concat_ranges
from fundwright.llm.block_search import (
    SearchHits,
    VectorBatch,
    is_valid_vector,
    search_in_blocks,
)

# Maximum (query, code) pairs held in memory per step, regardless of how similar the codes are.
PAIRS_PER_BATCH = 2**21

_NOT_FOUND = np.iinfo(np.int64).max


def binary_quantize(vectors: DataFrame) -> DataFrame:
    """Quantise `embedding` to one bit per component, set when the component is positive.

    Returns `vec_id` and `code`, an array of 64-bit words with the first component in the least
    significant bit. Vectors that are null, zero or contain non-finite values are dropped.
    """
    code = """transform(sequence(0, (size(embedding) - 1) DIV 64), word -> aggregate(
        transform(slice(embedding, INT(word * 64 + 1), 64), (x, n) -> shiftleft(BIGINT(x > 0), n)),
        0L, (bits, bit) -> bits | bit))"""
    return vectors.filter(is_valid_vector("embedding")).select(
        "vec_id", F.expr(code).alias("code")
    )


def nearest_codes(
    codes: DataFrame,
    queries: DataFrame,
    k: int,
    skip_own_id: bool = False,
    shard_rows: int = 32_768,
    block_queries: int = 32_768,
) -> DataFrame:
    """Return each query's `k` nearest codes as `query_id`, `rank`, `vec_id` and `distance`.

    Both inputs need `vec_id` and `code`, an array of 64-bit words; other columns are ignored. Ties
    are broken by ascending `vec_id`. A query is compared only with codes of the same length. If
    there are at most `k` such codes, all are returned.

    Rows with a null id are excluded, as are codes that are null, empty or contain a null. Exact
    duplicate rows count once. Distinct rows that share an id are matched and ranked separately.
    """

    def select_valid(df: DataFrame) -> DataFrame:
        cast_df = df.select("vec_id", F.col("code").cast("array<long>"))
        return cast_df.filter(
            "size(code) > 0 AND forall(code, word -> word IS NOT NULL)"
        )

    def search(shard: VectorBatch, block: VectorBatch) -> SearchHits:
        return MultiIndex(shard, k).search(block, skip_own_id)

    hits = search_in_blocks(
        select_valid(codes), select_valid(queries), search, k, shard_rows, block_queries
    )
    return hits.selectExpr("query_id", "rank", "vec_id", "INT(cost) AS distance")


class MultiIndex:
    """Per-segment hash tables for one shard. `verified` counts full distance computations."""

    def __init__(self, shard: VectorBatch, k: int) -> None:
        self.shard, self.k, self.verified = shard, k, 0
        # Only the first k duplicates of a code can be returned, or k + 1 if a query skips itself.
        rows = _first_occurrence_indices(shard.values, k + 1)
        self._bits = 64 * shard.values.shape[1]
        num_segments = math.ceil(self._bits / max(len(rows).bit_length(), 4))
        self._segments = np.array_split(np.arange(self._bits), num_segments)
        self._tables = [
            (
                rows[np.argsort(keys)],
                lengths_to_offsets(np.bincount(keys, minlength=2 ** len(segment))),
            )
            for keys, segment in zip(self._keys(shard.values[rows]), self._segments)
        ]
        masks = np.arange(2 ** len(self._segments[0]))
        popcounts = np.bitwise_count(masks)
        self._flips = [
            masks[popcounts == radius] for radius in range(popcounts[-1] + 1)
        ]

    def search(self, queries: VectorBatch, skip_own_id: bool) -> SearchHits:
        """Return the k nearest codes for each query. Cost is the Hamming distance."""
        shard_size = len(self.shard.ids)
        num_batches = math.ceil(
            len(queries.ids) / max(PAIRS_PER_BATCH // shard_size, 1)
        )
        batches = zip(
            np.array_split(queries.ids, num_batches),
            np.array_split(queries.values, num_batches),
        )
        top_k = np.vstack(
            [self._grow_radii(VectorBatch(*batch), skip_own_id) for batch in batches]
        )
        distances, rows = np.divmod(top_k[top_k != _NOT_FOUND], shard_size)
        return SearchHits(np.nonzero(top_k != _NOT_FOUND)[0], rows, distances)

    def _grow_radii(self, queries: VectorBatch, skip_own_id: bool) -> np.ndarray:
        """Return each query's top k, encoded as `distance * shard_size + row`, ascending."""
        shard_size = len(self.shard.ids)
        keys = self._keys(queries.values)
        top_k = np.full((len(queries.ids), self.k), _NOT_FOUND)
        active = np.arange(len(queries.ids))
        for step in range(self._bits + 1):
            radius, segment = divmod(step, len(self._segments))
            counts, rows = self._probe(segment, keys[segment][active], radius)
            query_indices = np.repeat(active, counts)
            diff_bits = (queries.values[query_indices] ^ self.shard.values[rows]).view(
                np.uint64
            )
            candidates = (
                np.bitwise_count(diff_bits).sum(axis=1, dtype=np.int64) * shard_size
                + rows
            )
            self.verified += len(candidates)
            is_better = candidates < top_k[query_indices, -1]
            if skip_own_id:
                is_better &= queries.ids[query_indices] != self.shard.ids[rows]
            _merge_top_k(top_k, query_indices[is_better], candidates[is_better])
            active = active[top_k[active, -1] // shard_size > step]
            if not len(active):
                break
        return top_k

    def _probe(
        self, segment: int, keys: np.ndarray, radius: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return per-key counts and indices of rows whose segment is exactly `radius` bits away."""
        rows, offsets = self._tables[segment]
        masks = self._flips[radius]
        buckets = keys[:, None] ^ masks[masks < len(offsets) - 1]
        sizes = offsets[buckets + 1] - offsets[buckets]
        return (
            sizes.sum(axis=1),
            rows[concat_ranges(offsets[buckets].ravel(), sizes.ravel())],
        )

    def _keys(self, codes: np.ndarray) -> list[np.ndarray]:
        bits = np.unpackbits(np.ascontiguousarray(codes).view(np.uint8), axis=1)
        return [
            bits[:, segment] @ (1 << np.arange(len(segment)))
            for segment in self._segments
        ]


def _first_occurrence_indices(codes: np.ndarray, limit: int) -> np.ndarray:
    """Return the row indices of the first `limit` occurrences of each distinct code."""
    _, group_ids, counts = np.unique(
        codes, axis=0, return_inverse=True, return_counts=True
    )
    order = np.argsort(group_ids.ravel(), kind="stable")
    return order[
        concat_ranges(lengths_to_offsets(counts)[:-1], np.minimum(counts, limit))
    ]


def _merge_top_k(
    top_k: np.ndarray, query_indices: np.ndarray, candidates: np.ndarray
) -> None:
    """Merge `candidates` into `top_k` in place, keeping each query's k smallest distinct values."""
    affected = np.unique(query_indices)
    k = top_k.shape[1]
    query_indices = np.concatenate((np.repeat(affected, k), query_indices))
    values = np.concatenate((top_k[affected].ravel(), candidates))
    order = np.lexsort((values, query_indices))
    query_indices = query_indices[order]
    values = values[order]
    is_distinct = (np.diff(query_indices, prepend=-1) != 0) | (
        np.diff(values, prepend=-1) != 0
    )
    query_indices = query_indices[is_distinct]
    values = values[is_distinct]
    ranks = np.arange(len(query_indices)) - np.searchsorted(
        query_indices, query_indices
    )
    top_k[query_indices[ranks < k], ranks[ranks < k]] = values[ranks < k]
