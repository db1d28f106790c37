"""Exact token counts for texts of any length, using overlap resynchronisation.

Long texts are split into overlapping chunks, which are distributed across the cluster and encoded
with offsets. Tokens near a split point may be wrong, so adjacent chunks are aligned at a token
boundary in their overlap that is guaranteed to exist in the full text too:

- The tokenizer first splits text into pre-tokens, scanning left to right with a lookahead of only
  a few characters. No token crosses a pre-token boundary.
- The left chunk is therefore correct from its own alignment point up to a margin before its end.
- If the right chunk starts a pre-token at the same character, both scans are in the same state
  there, and the right chunk is correct from that point on.

If an overlap has no such boundary, e.g. inside a very long word, the left chunk is merged with its
neighbour and aligned with the following chunk. Each retry widens it by more chunks, up to the end
of the text. Only widened chunks are re-encoded; all other alignments remain valid.
"""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundwright.llm.chunk_encoder import chunk_encoder
from fundwright.llm.frames import broadcast_or_salted_join
from fundwright.llm.workers import map_texts
from fundwright.operators.intermediate import materialize

WIDENING_FACTOR = 4

# A chunk of text `text_key` runs from split point `start` to split point `end`. Split points (the
# `seam` column) are numbered from 0, the start of the text.
_CHUNK_KEYS = ["text_key", "start", "end"]
_OVERLAPS_SCHEMA = "total long, head map<long, long>, tail map<long, long>"


def count_tokens(
    documents: DataFrame,
    tokenizer_file: str,
    chunk_chars: int = 32_768,
    overlap_chars: int = 256,
) -> DataFrame:
    """Return `doc_id`, `n_bytes`, `n_tokens` and `n_chunks` for every row of `documents`.

    The count matches encoding `text` in one pass: no special tokens are added, those already in the
    text count as one token each, and nothing is truncated or padded. Null text is treated as empty.
    Duplicate rows and null ids are preserved, and other columns are ignored. Empty input produces
    no rows. Very long texts are encoded by multiple tasks; only a segment with no stable boundary
    has to be encoded in one piece.

    Args:
        tokenizer_file: Path to a `tokenizers` JSON file readable from the driver.
        chunk_chars: Stride between the starts of consecutive chunks, in characters.
        overlap_chars: Initial overlap between consecutive chunks, in characters.
    """
    if not 0 < overlap_chars <= chunk_chars:
        raise ValueError("overlap_chars must be from 1 to chunk_chars")
    sc = documents.sparkSession.sparkContext
    tokenizer_json = sc.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    texts = documents.select(
        "doc_id",
        F.xxhash64(text).alias("text_hash"),
        F.octet_length(text).cast("long").alias("n_bytes"),
        F.make_valid_utf8(text).alias("text"),
    )

    def count_batch_tokens(batch: pa.Array) -> pa.Array:
        return pa.array(chunk_encoder(tokenizer_json.value).counts(batch))

    # Single-chunk texts have nothing to align, so they need neither offsets nor a shuffle.
    is_long = F.col("n_bytes") > chunk_chars + overlap_chars
    n_tokens = map_texts("text", count_batch_tokens, "long").alias("n_tokens")
    short_counts = texts.filter(~is_long).select(
        "doc_id", "n_bytes", n_tokens, F.lit(1).alias("n_chunks")
    )

    text_key = F.struct("doc_id", "text_hash", "n_bytes").alias("text_key")
    long_texts = texts.filter(is_long).select(text_key, "text")
    chunks = _build_aligned_chunks(
        long_texts, tokenizer_json, chunk_chars, overlap_chars
    )
    return short_counts.union(_sum_chunk_tokens(chunks))


def _build_aligned_chunks(
    texts: DataFrame, tokenizer_json: Broadcast, chunk_chars: int, overlap_chars: int
) -> DataFrame:
    """Split and encode the texts, widening chunks until every overlap has a stable boundary."""
    encoded = _encode_chunks(
        _split_into_chunks(texts, chunk_chars, overlap_chars),
        tokenizer_json,
        overlap_chars,
    )
    dedup_aggs = F.first("sides").alias("sides"), F.sum("copies").alias("copies")
    chunks = materialize(encoded.groupBy(*_CHUNK_KEYS).agg(*dedup_aggs))
    base_chunks, n_to_merge = None, 1
    while not (
        unaligned := materialize(_align_overlaps(chunks).filter("tokens IS NULL"))
    ).isEmpty():
        if base_chunks is None:
            retry_texts = broadcast_or_salted_join(
                texts, unaligned.select("text_key"), ["text_key"], "left_semi"
            )
            base_chunks = materialize(
                _split_into_chunks(
                    retry_texts, chunk_chars, overlap_chars
                ).dropDuplicates(_CHUNK_KEYS)
            )
        spans = _widen_chunks(_align_overlaps(chunks), unaligned, n_to_merge)
        spans = materialize(spans.join(chunks.drop("copies"), _CHUNK_KEYS, "left"))
        widened = _assemble_chunks(
            spans.filter("sides IS NULL"), base_chunks, chunk_chars
        )
        encoded = _encode_chunks(widened, tokenizer_json, overlap_chars)
        chunks = materialize(spans.filter("sides IS NOT NULL").unionByName(encoded))
        n_to_merge *= WIDENING_FACTOR
    return chunks


def _split_into_chunks(
    texts: DataFrame, chunk_chars: int, overlap_chars: int
) -> DataFrame:
    """Return one row per `chunk`. Adjacent chunks overlap by exactly `overlap_chars`."""

    def iter_chunks(text: str) -> Iterator[str]:
        for start in range(0, max(len(text) - overlap_chars, 1), chunk_chars):
            yield text[start : start + chunk_chars + overlap_chars]

    def split_batch(batch: pa.Array) -> pa.Array:
        chunked = [list(iter_chunks(text)) for text in batch.to_pylist()]
        return pa.array(chunked, pa.list_(pa.string()))

    chunks = F.posexplode(map_texts("text", split_batch, "array<string>")).alias(
        "start", "chunk"
    )
    return texts.select("text_key", chunks).selectExpr(
        "*", "start + 1 AS end", "1L AS copies"
    )


def _encode_chunks(
    chunks: DataFrame, tokenizer_json: Broadcast, overlap_chars: int
) -> DataFrame:
    """Replace each chunk with `sides`: its `total` token count and its overlaps' stable boundaries.

    `head` and `tail` map a character offset in the overlap to the number of preceding tokens in
    the chunk.
    """

    def encode_batch(batch: pa.Array) -> pa.Array:
        encoder = chunk_encoder(tokenizer_json.value)
        records = []
        for chunk in batch.to_pylist():
            char_offsets, token_offsets, total = encoder.pre_token_starts(chunk)
            record = {"total": total}
            for name, overlap_start in ("head", 0), (
                "tail",
                len(chunk) - overlap_chars,
            ):
                rel_offsets = char_offsets - overlap_start
                stable = (rel_offsets >= encoder.margin) & (
                    rel_offsets <= overlap_chars - encoder.margin
                )
                record[name] = list(
                    zip(rel_offsets[stable].tolist(), token_offsets[stable].tolist())
                )
            records.append(record)
        boundary_map_type = pa.map_(pa.int64(), pa.int64())
        fields = {
            "total": pa.int64(),
            "head": boundary_map_type,
            "tail": boundary_map_type,
        }
        return pa.array(records, pa.struct(fields))

    # Fix the partition count, since AQE would coalesce these small but CPU-heavy partitions.
    n_partitions = int(chunks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    repartitioned = chunks.withColumn("origin", F.spark_partition_id()).repartition(
        n_partitions, "text_key", "start", "origin"
    )
    return repartitioned.select(
        *_CHUNK_KEYS,
        "copies",
        map_texts("chunk", encode_batch, _OVERLAPS_SCHEMA).alias("sides"),
    )


def _align_overlaps(chunks: DataFrame) -> DataFrame:
    """Return the `tokens` each split point adds to its text's count, or null if alignment fails."""
    # Emit two rows per chunk, one for the split point at each end.
    endpoints = chunks.selectExpr(
        "text_key",
        "copies",
        """stack(2, start, NULL, NULL, sides.head, end, sides.total, sides.tail, NULL)
            AS (seam, total, tail, head)""",
    )
    value_cols = ("copies", "total", "tail", "head")
    split_points = endpoints.groupBy("text_key", "seam").agg(
        *(F.first(name, ignorenulls=True).alias(name) for name in value_cols)
    )
    common_offset = "array_min(array_intersect(map_keys(tail), map_keys(head)))"
    return split_points.selectExpr(
        "text_key",
        "seam",
        "copies",
        "head IS NULL AS is_last",
        f"""CASE WHEN seam = 0 THEN 0 WHEN head IS NULL THEN total
                 ELSE tail[{common_offset}] - head[{common_offset}] END AS tokens""",
    )


def _widen_chunks(
    split_points: DataFrame, unaligned: DataFrame, n_to_merge: int
) -> DataFrame:
    """Return chunk spans after dropping `n_to_merge` split points, starting at each failure."""
    to_drop = unaligned.selectExpr(
        "text_key",
        f"explode(sequence(seam, seam + {n_to_merge - 1})) AS seam",
        "false AS is_last",
    )
    remaining = split_points.join(to_drop, to_drop.columns, "left_anti")
    end = F.lead("seam").over(Window.partitionBy("text_key").orderBy("seam"))
    spans = remaining.select(
        "text_key", F.col("seam").alias("start"), end.alias("end"), "copies"
    )
    return spans.filter("end IS NOT NULL")


def _assemble_chunks(
    spans: DataFrame, base_chunks: DataFrame, chunk_chars: int
) -> DataFrame:
    """Build each span's `chunk` by concatenating the `base_chunks` it covers, minus overlaps."""
    covered = spans.selectExpr(
        *_CHUNK_KEYS, "copies", "explode(sequence(start, end - 1)) AS place"
    )
    texts = base_chunks.selectExpr("text_key", "start AS place", "chunk")
    trim_expr = f"IF(place = end - 1, chunk, left(chunk, {chunk_chars}))"
    concat_expr = f"array_join(sort_array(collect_list(struct(place, {trim_expr} AS part))).part, '')"
    parts = covered.join(texts, ["text_key", "place"])
    return parts.groupBy(*_CHUNK_KEYS, "copies").agg(F.expr(concat_expr).alias("chunk"))


def _sum_chunk_tokens(chunks: DataFrame) -> DataFrame:
    """Sum each text's chunk token counts without double-counting the overlaps."""
    grouped = _align_overlaps(chunks).groupBy("text_key", "copies")
    return (
        grouped.agg(F.sum("tokens").alias("n_tokens"), F.count("*").alias("n_seams"))
        .withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
        .selectExpr(
            "text_key.doc_id",
            "text_key.n_bytes",
            "n_tokens",
            "INT(n_seams - 1) n_chunks",
        )
    )
