import random
from collections import defaultdict

import pytest

from fundwright.llm import queries
from fundwright.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, run_sql
from tests.support import assert_tables_equal, rows


@pytest.fixture(scope="module")
def uneven():
    rng = random.Random(1)
    sizes = [int(rng.paretovariate(1.1) * 10) for _ in range(3000)] + [
        1999,
        2000,
        2001,
        9000,
    ]
    return documents((n, "x" * size) for n, size in enumerate(sizes))


def split_shards_reference(hashed_rows, max_bytes, prefix=""):
    if sum(size for _, _, size in hashed_rows) <= max_bytes or len(hashed_rows) == 1:
        return [(doc_id, f"s{prefix}") for doc_id, _, _ in hashed_rows]
    buckets = {
        bit: [row for row in hashed_rows if row[1][len(prefix)] == bit] for bit in "01"
    }
    return [
        row
        for bit, bucket in buckets.items()
        for row in split_shards_reference(bucket, max_bytes, prefix + bit)
    ]


@pytest.mark.parametrize("broadcast_rows", [10**6, 0])
def test_only_oversized_buckets_are_split(uneven, monkeypatch, broadcast_rows):
    monkeypatch.setattr("fundwright.llm.frames.BROADCAST_ROWS", broadcast_rows)
    hash_expr = "lpad(bin(xxhash64(doc_id, text)), 64, '0') AS bits"
    expected = split_shards_reference(
        rows(uneven.selectExpr("doc_id", hash_expr, "length(text) AS n")), 2000
    )
    assert rows(assign_shards(uneven, 2000), "doc_id", "shard") == sorted(expected)
    assert len({len(shard) for _, shard in expected}) > 4


def test_adding_documents_only_splits_overflowing_shards(uneven):
    before = rows(
        assign_shards(uneven.filter("doc_id < 2800"), 5000), "doc_id", "shard"
    )
    after = dict(rows(assign_shards(uneven, 5000), "doc_id", "shard"))
    assert all(after[doc_id].startswith(shard) for doc_id, shard in before)
    assert sum(after[doc_id] == shard for doc_id, shard in before) > len(before) / 2


def test_edge_case_and_duplicate_rows_are_written_within_size_limit(tmp_path):
    df = documents(
        [
            *enumerate(EDGE_CASE_TEXTS),
            *[(9, "é" * 15)] * 40,
            (None, "no id"),
            (None, None),
        ]
    )
    written_df = write_shards(df, str(tmp_path / "shards"), 100)
    assert_tables_equal(written_df.drop("shard"), df)
    sizes_by_shard = defaultdict(list)
    for shard, text in rows(written_df, "shard", "text"):
        sizes_by_shard[shard].append(len((text or "").encode()))
    assert all(
        sum(sizes) <= 100 or len(sizes) == 1 for sizes in sizes_by_shard.values()
    )
    assert len(list(tmp_path.glob("shards/shard=*/*.parquet"))) == len(sizes_by_shard)


def test_empty_input_produces_no_shards(tmp_path):
    assert write_shards(documents([]), str(tmp_path / "shards"), 100).collect() == []


def test_document_shards_query_lists_every_document_once(spark, data_folder):
    sizes_sql = "SELECT doc_id, coalesce(strlen(text), 0) AS n_bytes FROM documents"
    result_df = queries.document_shards(spark, data_folder)
    assert_tables_equal(result_df.drop("shard"), run_sql(data_folder, sizes_sql))
