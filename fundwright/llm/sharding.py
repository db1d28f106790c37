"""Partition a corpus into size-bounded shards using extendible hashing.

A bucket holds the documents whose hashes start with its prefix. Only buckets over the size limit
are split, on the next hash bit (Fagin et al., "Extendible hashing", 1979). As a corpus grows, only
documents in overflowing shards are therefore reassigned.

Splits are computed from aggregated sizes, and the directory is itself a DataFrame. Text is shuffled
once, when the shards are written.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundwright.llm.frames import broadcast_or_salted_join
from fundwright.operators.grouping import aggregate
from fundwright.operators.intermediate import materialize

HASH_BITS = 62
# Bits the first pass examines beyond the depth needed for uniform sizes, and bits per later pass.
SPARE_BITS, BITS_PER_PASS = 2, 8


@dataclass(frozen=True)
class ShardDirectory:
    """Extendible hashing directory that maps hash prefixes to shards.

    Attributes:
        buckets: The `depth`, `prefix`, `bytes` and `rows` of each non-empty bucket.
        index_bits: Number of leading hash bits that index the directory. A shallower bucket spans
            several entries, and the few deeper ones share an entry, so a single huge document
            never forces the directory to double.
    """

    buckets: DataFrame
    index_bits: int
    max_bytes: int

    def entries(self) -> DataFrame:
        """Return the candidate `buckets` for each `slot` (the value of the leading hash bits)."""
        free_bits = f"greatest({self.index_bits} - depth, 0)"
        start = f"shiftleft(shiftright(prefix, greatest(depth - {self.index_bits}, 0)), {free_bits})"
        slots = self.buckets.selectExpr(
            f"explode(sequence({start}, {start} + shiftleft(1L, {free_bits}) - 1)) AS slot",
            f"struct(depth, prefix, bytes > {self.max_bytes} AND rows > 1 AS overflows) AS bucket",
        )
        return aggregate(slots, ["slot"], buckets="collect_list(bucket)")


def build_shard_directory(documents: DataFrame, max_bytes: int) -> ShardDirectory:
    """Split buckets until each holds at most `max_bytes` of UTF-8 text, or only a single hash."""
    if max_bytes < 1:
        raise ValueError("max_bytes must be positive")
    sizes = materialize(
        documents.select(_hash().alias("hash"), _text_byte_length().alias("bytes"))
    )
    total_bytes = sizes.selectExpr("coalesce(sum(bytes), 0)").first()[0]
    index_bits = (total_bytes // max_bytes).bit_length()
    pending = sizes
    min_depth = 0
    max_depth = index_bits + SPARE_BITS
    leaf_buckets = []
    while True:
        buckets = materialize(_split_buckets(pending, min_depth, max_depth, max_bytes))
        leaf_buckets.append(
            buckets.filter("NOT splits").select("depth", "prefix", "bytes", "rows")
        )
        oversized = buckets.filter(f"splits AND depth = {max_depth}").select("prefix")
        if oversized.isEmpty():
            return ShardDirectory(
                reduce(DataFrame.union, leaf_buckets), index_bits, max_bytes
            )
        with_prefix = sizes.withColumn(
            "prefix", F.shiftright("hash", HASH_BITS - max_depth)
        )
        pending = broadcast_or_salted_join(
            with_prefix, oversized, ["prefix"], "left_semi"
        )
        min_depth = max_depth + 1
        max_depth = min(max_depth + BITS_PER_PASS, HASH_BITS)


def assign_shards(documents: DataFrame, max_bytes: int) -> DataFrame:
    """Add or replace column `shard`, formatted as `s` followed by the bucket prefix in binary.

    Rows are hashed by `doc_id` and `text`, including nulls, and null text counts as 0 bytes. A shard
    exceeds `max_bytes` only if it holds a single document. Duplicate rows share a hash, so if they
    alone exceed the limit they go to overflow shards named `<shard>-<partition>-<page>`.
    Other columns are preserved, and empty input gives empty output.
    """
    documents = documents.drop("shard")
    directory = build_shard_directory(documents, max_bytes)
    hashed = documents.select(
        F.struct("*").alias("row"),
        _hash().alias("hash"),
        _text_byte_length().alias("bytes"),
    )
    with_slot = hashed.withColumn(
        "slot", F.shiftright("hash", HASH_BITS - directory.index_bits)
    )
    bucket_expr = (
        f"filter(buckets, b -> b.prefix = shiftright(hash, {HASH_BITS} - b.depth))[0]"
    )
    shard_expr = "'s' || substring(bin(shiftleft(1L, bucket.depth) + bucket.prefix), 2)"
    assigned = (
        broadcast_or_salted_join(
            with_slot, materialize(directory.entries()), ["slot"], "left"
        )
        .withColumn("bucket", F.expr(bucket_expr))
        .withColumn("shard", F.expr(shard_expr))
    )
    if directory.buckets.filter(f"bytes > {max_bytes} AND rows > 1").isEmpty():
        return assigned.select("row.*", "shard")

    # Number duplicates within each input partition to avoid sending them all to a single task.
    duplicates = assigned.filter("bucket.overflows").withColumn(
        "origin", F.spark_partition_id()
    )
    row_index = (
        F.row_number().over(Window.partitionBy("hash", "origin").orderBy("hash")) - 1
    )
    page = F.floor(
        row_index / F.expr(f"greatest({max_bytes} DIV greatest(bytes, 1), 1)")
    )
    overflow = duplicates.select(
        "row.*", F.concat_ws("-", "shard", "origin", page).alias("shard")
    )
    return (
        assigned.filter("NOT bucket.overflows").select("row.*", "shard").union(overflow)
    )


def write_shards(documents: DataFrame, folder: str, max_bytes: int) -> DataFrame:
    """Write one Parquet file per shard, in `<folder>/shard=<name>`, and return the rows written.

    `folder` must not exist yet. See `assign_shards` for null, duplicate and oversized rows.
    """
    assigned = assign_shards(documents, max_bytes)
    assigned.repartition("shard").write.partitionBy("shard").parquet(
        folder, compression="zstd"
    )
    return documents.sparkSession.read.schema(assigned.schema).parquet(folder)


def _split_buckets(
    sizes: DataFrame, min_depth: int, max_depth: int, max_bytes: int
) -> DataFrame:
    """Return the buckets at `min_depth` and all buckets split from them, down to `max_depth`."""
    deepest = aggregate(
        sizes,
        [f"shiftright(hash, {HASH_BITS - max_depth}) AS cell"],
        bytes="sum(bytes)",
        rows="count(*)",
        low="min(hash)",
        high="max(hash)",
    )
    levels = aggregate(
        deepest.selectExpr(
            "*", f"explode(sequence({min_depth}, {max_depth})) AS depth"
        ),
        ["depth", f"shiftright(cell, {max_depth} - depth) AS prefix"],
        bytes="sum(bytes)",
        rows="sum(rows)",
        low="min(low)",
        high="max(high)",
    )
    siblings = "OVER (PARTITION BY depth, shiftright(prefix, 1))"
    return levels.selectExpr(
        "*",
        f"bytes > {max_bytes} AND low < high AS splits",
        f"sum(bytes) {siblings} > {max_bytes} AND min(low) {siblings} < max(high) {siblings} AS made",
    ).filter(f"made OR depth = {min_depth}")


def _hash() -> Column:
    return F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 64 - HASH_BITS)


def _text_byte_length() -> Column:
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
