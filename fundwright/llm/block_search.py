"""Distributed top-k vector search that compares every corpus shard with every query block.

Both sides are hash-partitioned on ID and vector together, so rows sharing either cause no skew.
Each task processes one shard and one block and emits only the top candidates per query.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundwright.session import distribute_library


class VectorBatch(NamedTuple):
    """A batch of vectors: `ids` in ascending order and a `values` matrix with one row per ID."""

    ids: np.ndarray
    values: np.ndarray


class SearchHits(NamedTuple):
    """Matched pairs as row indices into the query block and the shard, with each pair's cost."""

    queries: np.ndarray
    rows: np.ndarray
    costs: np.ndarray


def is_valid_vector(vector_col: str) -> Column:
    """Check that a vector is non-null, non-zero and finite in every component."""
    is_finite = F.forall(
        vector_col, lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    return is_finite & F.exists(vector_col, lambda x: x != 0)


def search_in_blocks(
    corpus_df: DataFrame,
    queries_df: DataFrame,
    search_fn: Callable[[VectorBatch, VectorBatch], SearchHits],
    k: int,
    shard_size: int,
    block_size: int,
) -> DataFrame:
    """Return `query_id`, `rank`, `vec_id` and `cost` for the `k` lowest-cost hits of each query.

    Both inputs have an integer ID column followed by an array column. `search_fn` receives a shard
    and a block of the same vector dimension. Rows with a null ID are dropped, identical rows are
    deduplicated, and ties are broken by the smaller ID. Different vectors that share an ID are
    matched and ranked separately.
    """
    if min(k, shard_size, block_size) < 1:
        raise ValueError("k and the sizes of shards and blocks must be positive")
    distribute_library(corpus_df.sparkSession)
    corpus_df, queries_df = (
        df.toDF("id", "values").selectExpr("BIGINT(id) AS id", "values").dropna()
        for df in (corpus_df, queries_df)
    )
    num_shards = max(math.ceil(corpus_df.count() / shard_size), 1)
    num_blocks = max(math.ceil(queries_df.count() / block_size), 1)
    shards_df = corpus_df.distinct().selectExpr(
        "*",
        f"pmod(xxhash64(id, values), {num_shards}) AS shard",
        f"explode(sequence(0, {num_blocks - 1})) AS block",
    )
    blocks_df = queries_df.distinct().selectExpr(
        "*",
        f"explode(sequence(0, {num_shards - 1})) AS shard",
        f"pmod(xxhash64(id, values), {num_blocks}) AS block",
        "xxhash64(values) AS query_hash",
    )
    partitioned_df = (
        shards_df.unionByName(blocks_df, allowMissingColumns=True)
        .selectExpr(
            "id", "values", "query_hash", f"INT(shard * {num_blocks} + block) AS cell"
        )
        .withColumn("width", F.size("values"))
        .repartitionById(num_shards * num_blocks, "cell")
    )

    def search_group(group: pa.Table) -> pa.Table:
        dim = group["width"][0].as_py()
        group = group.sort_by("id")
        shard = _to_vector_batch(group.filter(group["query_hash"].is_null()), dim)
        block = _to_vector_batch(group.filter(group["query_hash"].is_valid()), dim)
        empty_hits = SearchHits(*np.empty((3, 0), np.int64))
        hits = (
            search_fn(shard, block) if len(shard.ids) and len(block.ids) else empty_hits
        )
        columns = {
            "query_id": block.ids[hits.queries],
            "query_hash": group["query_hash"].drop_null().take(hits.queries),
            "vec_id": shard.ids[hits.rows],
            "cost": hits.costs.astype(np.float64),
        }
        return pa.table(columns)

    hits_df = partitioned_df.groupBy("cell", "width").applyInArrow(
        search_group, "query_id long, query_hash long, vec_id long, cost double"
    )
    rank_window = Window.partitionBy("query_id", "query_hash").orderBy("cost", "vec_id")
    rank = F.row_number().over(rank_window)
    return hits_df.select("query_id", rank.alias("rank"), "vec_id", "cost").filter(
        F.col("rank") <= k
    )


def _to_vector_batch(table: pa.Table, dim: int) -> VectorBatch:
    values = pc.list_flatten(table["values"]).to_numpy()
    return VectorBatch(table["id"].to_numpy(), values.reshape(len(table), dim))
