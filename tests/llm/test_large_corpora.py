"""Tests for the query plans used when a corpus's ID tables are too large to broadcast."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fundwright.llm import queries
from fundwright.llm.frames import broadcast_or_salted_join
from fundwright.llm.jaccard_join import drop_near_duplicates
from fundwright.llm.sharding import assign_shards
from fundwright.llm.token_counts import count_tokens
from fundwright.operators.intermediate import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_edge_case_columns,
)
from tests.support import rows


@pytest.fixture(autouse=True)
def nothing_is_broadcast(as_if_large, monkeypatch):
    monkeypatch.setattr("fundwright.llm.frames.BROADCAST_ROWS", 0)


@pytest.mark.parametrize("busy", ["7", "NULL"])
def test_salted_join_spreads_hot_key_across_partitions(spark, busy):
    skewed_df = spark.range(0, 6000, 1, 16).selectExpr(
        f"IF(id % 3 = 0, {busy}, id) AS doc_id", "id"
    )
    lookup_df = materialize(
        spark.range(6000).selectExpr("id AS doc_id", "-id AS found")
    )
    joined_df = broadcast_or_salted_join(
        materialize(skewed_df), lookup_df, ["doc_id"], "left"
    )
    result = joined_df.select("*", F.spark_partition_id().alias("task")).collect()
    assert len(result) == 6000
    assert all(row.found == (row.doc_id and -row.doc_id) for row in result)
    assert max(Counter(row.task for row in result if row.id % 3 == 0).values()) < 1500


def test_drops_near_duplicates_with_skewed_input():
    rng = random.Random(1)
    texts = [generate_prose(rng, 20) for _ in range(30)]
    expected = [*enumerate(texts + EDGE_CASE_TEXTS), (None, texts[0])]
    duplicates = [(100 + n, f"{text} again") for n, text in enumerate(texts)] + [
        expected[3]
    ] * 40
    df = with_edge_case_columns(documents(expected + duplicates))
    result = drop_near_duplicates(df)
    assert result.dtypes == df.dtypes
    assert rows(result, "doc_id", "text") == rows(documents(expected), "doc_id", "text")


def test_shards_respect_size_limit_with_skewed_input():
    records = [(n, "x" * (n % 90)) for n in range(200)] + [(5, "y" * 60)] * 100
    sharded_df = materialize(
        assign_shards(with_edge_case_columns(documents(records)), 400)
    )
    assert rows(sharded_df, "doc_id", "text") == sorted(records)
    sizes = sharded_df.groupBy("shard").agg(F.sum(F.octet_length("text")))
    assert all(shard and size <= 400 for shard, size in rows(sizes))


def test_count_tokens_widens_overlaps_with_skewed_input():
    vocabulary_path = queries.get_vocabulary_path(queries.COUNTING_VOCABULARY)
    long_word_text = "some words " + "ab" * 150 + " and more"
    records = [(1, long_word_text)] * 20 + [
        (None, long_word_text),
        (2, generate_prose(random.Random(2), 20)),
    ]
    counts_df = count_tokens(
        with_edge_case_columns(documents(records)), vocabulary_path, 100, 60
    )
    encode = Tokenizer.from_file(vocabulary_path).encode
    expected = [
        (doc_id, len(encode(text, add_special_tokens=False)))
        for doc_id, text in records
    ]
    assert Counter(rows(counts_df, "doc_id", "n_tokens")) == Counter(expected)
