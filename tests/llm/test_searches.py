import math

import numpy as np
import pytest

from fundwright.llm import queries
from fundwright.llm.block_search import SearchHits, VectorBatch, search_in_blocks
from fundwright.llm.collision_search import (
    CollisionIndex,
    LshConfig,
    nearest_by_inner_product,
)
from fundwright.llm.expected import load_statement
from fundwright.llm.hamming_search import MultiIndex, nearest_codes, binary_quantize
from tests.llm.corpus import run_sql
from tests.support import assert_tables_equal, make_df, rows

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>, cell int, score int, id int"
CODES_SCHEMA = "vec_id bigint, code array<bigint>, cell int, distance int, id int"
INVALID_VECTORS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [math.nan, 1.0],
    [1.0, -math.inf],
]


def find_exact_neighbours(vectors, query_ids, k):
    products = vectors[query_ids] @ vectors.T
    products[np.arange(len(query_ids)), query_ids] = -np.inf
    return {
        (q, n) for q, row in zip(query_ids, np.argsort(-products)[:, :k]) for n in row
    }


@pytest.mark.parametrize("shape", ["sphere", "clusters", "uneven lengths", "one giant"])
def test_recall_is_high_while_most_candidates_are_pruned(shape):
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((6000, 48))
    if shape == "clusters":
        vectors += 2 * rng.standard_normal((30, 48))[rng.integers(30, size=6000)]
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    if shape == "uneven lengths":
        vectors *= rng.lognormal(0, 0.5, (6000, 1))
    if shape == "one giant":
        vectors[1] *= 1000
    query_ids = np.arange(0, 6000, 60)
    index = CollisionIndex(VectorBatch(np.arange(6000), vectors), LshConfig())
    hits = index.search(VectorBatch(query_ids, vectors[query_ids]), 20)
    actual = set(zip(query_ids[hits.queries], hits.rows))
    assert len(
        actual & find_exact_neighbours(vectors, query_ids, 20)
    ) >= 0.95 * 20 * len(query_ids)
    assert index.verified < 0.3 * len(query_ids) * len(vectors)


def test_search_on_tight_clusters_scans_a_small_fraction_of_the_index():
    rng = np.random.default_rng(5)
    vectors = np.repeat(rng.standard_normal((200, 48)), 40, axis=0)
    vectors += 0.02 * rng.standard_normal(vectors.shape)
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    query_ids = np.arange(0, 8000, 80)
    index = CollisionIndex(VectorBatch(np.arange(8000), vectors), LshConfig())
    hits = index.search(VectorBatch(query_ids, vectors[query_ids]), 20)
    actual = set(zip(query_ids[hits.queries], hits.rows))
    assert len(
        actual & find_exact_neighbours(vectors, query_ids, 20)
    ) >= 0.95 * 20 * len(query_ids)
    assert (
        index.counted < 0.04 * len(query_ids) * len(vectors) * LshConfig().projections
    )


def test_search_handles_ties_invalid_vectors_and_fewer_than_k_results():
    valid = [
        (1, [1.0, 0.0]),
        (2, [2.0, 0.0]),
        (3, [2.0, 0.0]),
        (3, [2.0, 0.0]),
        (4, [-1.0, 5.0]),
    ]
    invalid = [
        *enumerate(INVALID_VECTORS, 10),
        (None, [9.0, 9.0]),
        (20, [1.0, 1.0, 1.0]),
    ]
    df = make_df(VECTORS_SCHEMA, valid + invalid)
    result_df = nearest_by_inner_product(
        df, df.filter("vec_id NOT IN (2, 3)"), 20, shard_rows=2
    )
    assert rows(result_df) == [
        *[(1, 1, 2, 2.0), (1, 2, 3, 2.0), (1, 3, 4, -1.0)],
        *[(4, 1, 1, -1.0), (4, 2, 2, -2.0), (4, 3, 3, -2.0)],
    ]
    assert rows(nearest_by_inner_product(make_df(VECTORS_SCHEMA), df, 3)) == []
    assert rows(nearest_by_inner_product(df, make_df(VECTORS_SCHEMA), 3)) == []


def test_queries_with_duplicate_ids_are_ranked_independently():
    df = make_df(
        VECTORS_SCHEMA,
        [(1, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [5.0, 0.0]), (3, [4.0, 2.0])],
    )
    result_df = nearest_by_inner_product(df, df.filter("vec_id = 1"), 1)
    assert rows(result_df) == [(1, 1, 2, 5.0), (1, 1, 3, 2.0)]


def test_hot_key_is_distributed_across_shards():
    def rank_by_shard_size(shard, _):
        return SearchHits(np.array([0]), np.array([0]), np.array([-len(shard.ids)]))

    df = make_df("id bigint, code array<bigint>", [(7, [n]) for n in range(800)])
    result_df = search_in_blocks(
        df, df.filter("code[0] = 0"), rank_by_shard_size, 1, 200, 1
    )
    assert -result_df.first().cost < 300


def test_ties_among_duplicate_vectors_are_broken_by_smallest_id():
    vectors = np.random.default_rng(2).standard_normal((900, 16))
    vectors[::3] = 10 * vectors[0]
    df = make_df(VECTORS_SCHEMA, enumerate(vectors.tolist()))
    queries_df = df.filter("vec_id IN (3, 600)")
    result_df = nearest_by_inner_product(
        df, queries_df, 3, shard_rows=200, block_queries=1
    )
    assert [n for *_, n in rows(result_df, "query_id", "rank", "vec_id")] == [
        0,
        6,
        9,
        0,
        3,
        6,
    ]


def test_inner_product_query_has_exact_scores_and_high_recall(spark, data_folder):
    ids, vectors = zip(
        *rows(run_sql(data_folder, "SELECT vec_id, embedding FROM embeddings"))
    )
    vectors, query_ids = np.array(vectors), np.arange(0, len(ids), 20)
    actual = rows(queries.inner_product_neighbours(spark, data_folder))
    assert [row[:2] for row in actual] == [
        (q, rank) for q in query_ids for rank in range(1, 21)
    ]
    assert all(
        score == pytest.approx(vectors[q] @ vectors[n]) for q, _, n, score in actual
    )
    matches = {(q, n) for q, _, n, _ in actual} & find_exact_neighbours(
        vectors, query_ids, 20
    )
    assert len(matches) >= 0.95 * len(actual)


@pytest.mark.parametrize(("width", "skip_own_id"), [(1, False), (2, True)])
def test_hamming_search_matches_brute_force(width, skip_own_id):
    rng = np.random.default_rng(3)
    codes = rng.integers(-(2**63), 2**63, (1200, width))
    codes[::3] = codes[0]
    codes[1::6] = codes[1] ^ (1 << rng.integers(63, size=(200, width)))
    codes[2] = ~codes[0]
    expected = []
    for query in range(0, 1200, 25):
        distances = np.bitwise_count((codes ^ codes[query]).view(np.uint64)).sum(axis=1)
        nearest = [
            n
            for n in np.argsort(distances, kind="stable")
            if n != query or not skip_own_id
        ]
        expected += [
            (query, rank, n, distances[n]) for rank, n in enumerate(nearest[:7], 1)
        ]
    df = make_df(CODES_SCHEMA, enumerate(codes.tolist()))
    result_df = nearest_codes(df, df.filter("vec_id % 25 = 0"), 7, skip_own_id, 500, 20)
    assert rows(result_df) == expected


def test_multi_index_finds_nearby_codes_without_full_scan():
    rng = np.random.default_rng(4)
    centroids = np.repeat(rng.integers(-(2**63), 2**63, (2000, 1)), 10, axis=0)
    shard = VectorBatch(
        np.arange(20_000), centroids ^ (1 << rng.integers(63, size=(20_000, 1)))
    )
    index = MultiIndex(shard, k=5)
    hits = index.search(
        VectorBatch(shard.ids[::200], shard.values[::200]), skip_own_id=True
    )
    assert hits.costs.max() <= 2 and index.verified < 100 * 50


def test_hamming_search_skips_invalid_codes_and_reaches_max_distance():
    invalid = [(3, None), (4, []), (5, [None]), (None, [0])]
    df = make_df(CODES_SCHEMA, [(1, [0]), (1, [0]), (2, [-1]), *invalid])
    assert rows(nearest_codes(df, df, 5, skip_own_id=True)) == [
        (1, 1, 2, 64),
        (2, 1, 1, 64),
    ]
    assert rows(nearest_codes(make_df(CODES_SCHEMA), make_df(CODES_SCHEMA), 5)) == []


def test_binary_quantize_sets_bits_for_positive_components():
    df = make_df(
        VECTORS_SCHEMA,
        [(1, [0.5, 0.0, -1.0, 2.0]), (2, [1.0] * 65), *enumerate(INVALID_VECTORS, 10)],
    )
    assert rows(binary_quantize(df)) == [(1, [0b1001]), (2, [-1, 1])]


def test_hamming_query_matches_reference_sql(spark, data_folder):
    expected = run_sql(data_folder, load_statement("hamming_neighbours"))
    assert_tables_equal(queries.hamming_neighbours(spark, data_folder), expected)
