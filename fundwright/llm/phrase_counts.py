"""Exact counts of all frequent phrases, using dynamic itemset counting (Brin et al., 1997).

Texts are hash-partitioned into shards, which are scanned round-robin, one per step. Single words
are counted from the first step. A longer phrase is counted from the step after both of its
subphrases reach the threshold, without waiting for their cycle to end, so each scan counts phrases
of every length. A counter is final once it has covered every shard.

Scans look up frequent phrases in a fixed-size hash table. A collision can only start a counter
early or unnecessarily, so a saturated table adds work but never affects the counts. Counters are
keyed by their words and shuffled in packed rows, each holding many counters from one hash bucket.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundwright.llm.arrays import to_list_array, text_bytes
from fundwright.llm.terms import TextChunk, Terms, stretches
from fundwright.llm.words import Words, mix64
from fundwright.llm.workers import prepare_workers
from fundwright.operators.grouping import aggregate
from fundwright.operators.intermediate import materialize, materialize_partitions
from fundwright.session import session_setting

# Phrases never span these delimiters.
PHRASE_DELIMITERS = b".,;:!?\n\x0b\x0c\r"
SEPARATORS = b" \t" + PHRASE_DELIMITERS
# Bytes of input text per counter bucket. A task aggregates one bucket at a time.
TEXT_BYTES_PER_BUCKET = 2 * 2**20
# Once a task has buffered this many bytes of counters, it merges them before reading more.
MAX_PENDING_BYTES = 32 * 2**20

_NEVER = 255
_BITS_PER_BITMAP = 32_768
_PACKED_SCHEMA = "bucket long, keys string, since array<short>, counts array<long>"
_TOTALS_SCHEMA = f"{_PACKED_SCHEMA}, state string, slots array<long>"


def find_frequent_phrases(
    documents: DataFrame,
    group: Column,
    min_count: int,
    max_words: int,
    num_shards: int = 3,
    max_slots: int = 2**27,
) -> DataFrame:
    """Return `group`, `phrase` and `count` for phrases seen at least `min_count` times in a group.

    Phrases have up to `max_words` words, are ASCII-lowercased, and may overlap. The empty phrase
    holds the group's total word count. Null texts are treated as empty; `group` must not be null.

    Args:
        num_shards: Number of steps per cycle. With more shards, longer phrases start being counted
            sooner, but every step materializes and shuffles the running counters. Neither this nor
            `max_slots` affects the result.
        max_slots: Maximum size, in bytes, of the hash table broadcast to the scans.
    """
    if (
        min(min_count, max_words, num_shards, max_slots) < 1
        or (max_words + 1) * num_shards >= _NEVER
    ):
        raise ValueError(
            f"Settings must be positive, and allow for under {_NEVER} steps"
        )
    spark = documents.sparkSession
    prepare_workers(spark)
    # Encode the group as an extra word that prefixes each of its phrases.
    tag = F.concat(F.lit("@"), F.url_encode(group.cast("string"))).alias("tag")
    texts_df = documents.filter("text != ''").select(
        tag, F.make_valid_utf8("text").alias("text")
    )
    sharded_df = texts_df.selectExpr(
        "*",
        "octet_length(text) AS bytes",
        f"STRING(pmod(xxhash64(text), {num_shards})) AS shard",
    )
    with session_setting(spark, "spark.sql.parquet.compression.codec", "zstd"):
        shards = list(
            materialize_partitions(
                sharded_df, "shard", [str(n) for n in range(num_shards)]
            ).values()
        )
        total_bytes = sum(
            shard_df.selectExpr("sum(bytes)").first()[0] or 0 for shard_df in shards
        )
        frequent_since = np.full(
            min(total_bytes // min_count // 4 + 1, max_slots), _NEVER, np.uint8
        )
        running_df = finished_df = spark.read.schema(_PACKED_SCHEMA).parquet()
        step, end_step = 0, num_shards
        while step < end_step:
            broadcast_table = spark.sparkContext.broadcast(frequent_since)
            num_buckets = total_bytes // TEXT_BYTES_PER_BUCKET + 1
            scan = _ShardScan(
                step, num_shards, min_count, max_words, num_buckets, len(frequent_since)
            )
            totals = scan.run(shards[step % num_shards], running_df, broadcast_table)
            broadcast_table.destroy()
            step += 1
            newly_frequent = _decode_slot_bitmaps(totals, len(frequent_since)) & (
                frequent_since == _NEVER
            )
            if newly_frequent.any():
                frequent_since[newly_frequent], end_step = step, step + num_shards
            running_df = totals["running"].drop("slots")
            finished_df = finished_df.union(totals["finished"].drop("slots"))
    counters_df = finished_df.selectExpr(
        r"inline(arrays_zip(split(keys, '\n'), counts)) AS (key, count)"
    )
    phrases_df = counters_df.selectExpr(
        "split(key, ' ', 2) AS key", "count"
    ).selectExpr(
        "url_decode(substring(key[0], 2)) AS group",
        "coalesce(get(key, 1), '') AS phrase",
        "count",
    )
    return materialize(phrases_df)


def _decode_slot_bitmaps(totals: dict[str, DataFrame], num_slots: int) -> np.ndarray:
    """Return a mask of the slots listed in `totals`, collected as bitmaps with one bit per slot."""
    slots_df = (
        totals["running"].union(totals["finished"]).selectExpr("explode(slots) AS slot")
    )
    bitmap_expr = f"bitmap_construct_agg(slot % {_BITS_PER_BITMAP})"
    pages = np.zeros(
        (num_slots // _BITS_PER_BITMAP + 1, _BITS_PER_BITMAP // 8), np.uint8
    )
    for page, bitmap in aggregate(
        slots_df, [f"slot DIV {_BITS_PER_BITMAP}"], bits=bitmap_expr
    ).collect():
        pages[page] = np.frombuffer(bitmap, np.uint8)
    return np.unpackbits(pages, bitorder="little")[:num_slots].view(bool)


@dataclass(frozen=True)
class _ShardScan:
    """A single scan of one shard. Counters are tables of `key`, `since` (start step) and `count`."""

    number: int
    shards: int
    min_count: int
    max_words: int
    buckets: int
    slots: int

    def run(
        self, shard_df: DataFrame, running_df: DataFrame, broadcast_table: Broadcast
    ) -> dict[str, DataFrame]:
        """Scan the shard and materialize the `running` counters and the frequent `finished` ones."""

        def count_phrases(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for words in _iter_word_chunks(batch, self.max_words - 1):
                    counters = _merge_counters(
                        self.active_phrases(words, broadcast_table.value)
                    )
                    yield from _pack_counters(counters.sort_by("bucket")).to_batches()

        def aggregate_bucket(
            rows: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            yield from self.settle(
                _merge_counters(map(_unpack_counters, rows))
            ).to_batches()

        counts_df = shard_df.select("tag", "text").mapInArrow(
            count_phrases, _PACKED_SCHEMA
        )
        totals_df = (
            counts_df.union(running_df)
            .groupBy("bucket")
            .applyInArrow(aggregate_bucket, _TOTALS_SCHEMA)
        )
        return materialize_partitions(totals_df, "state", ["running", "finished"])

    def active_phrases(
        self, words: pa.Table, frequent_since: np.ndarray
    ) -> Iterator[pa.Table]:
        """Yield a count of 1 for each occurrence of a phrase that is being counted in this step."""
        hashes, segment_ids, is_new = (
            words[name].to_numpy() for name in ("hash", "piece", "is_new")
        )
        hash_sums = words["tag_hash"].to_numpy()
        start_steps = np.zeros(len(words), np.uint8)
        for length in range(self.max_words + 1):
            last_offset = max(length - 1, 0)
            if length > 1:
                subphrase_steps = frequent_since[mix64(hash_sums) % self.slots]
                same_segment = segment_ids[last_offset:] == segment_ids[:-last_offset]
                start_steps = np.where(
                    same_segment,
                    np.maximum(subphrase_steps[:-1], subphrase_steps[1:]),
                    _NEVER,
                )
            if length:
                hash_sums = hash_sums[: len(start_steps)] + hashes[
                    last_offset:
                ] * _hash_multiplier(length)
            is_active = (start_steps <= self.number) & (
                start_steps > self.number - self.shards
            )
            starts = np.flatnonzero(is_active & is_new[last_offset:])
            phrase_words = (
                words["word"].take(starts + offset) for offset in range(length)
            )
            yield pa.table(
                {
                    "bucket": (mix64(hash_sums[starts]) >> 24).astype(np.int64)
                    % self.buckets,
                    "key": pc.binary_join_element_wise(
                        words["tag"].take(starts), *phrase_words, " "
                    ),
                    "since": start_steps[starts].astype(np.int16),
                    "count": np.ones(len(starts), np.int64),
                }
            )

    def settle(self, counters: pa.Table) -> pa.Table:
        """Pack one bucket's totals by `state`, with the `slots` of extendable frequent phrases."""
        is_final = pc.field("since") <= self.number + 1 - self.shards
        is_frequent = pc.field("count") >= self.min_count
        is_extendable = pc.count_substring(pc.field("key"), " ") < self.max_words
        rows = []
        for state, condition in (
            ("running", ~is_final),
            ("finished", is_final & is_frequent),
        ):
            state_counters = counters.filter(condition)
            slots = (
                _hash_keys(
                    state_counters.filter(is_frequent).filter(is_extendable)["key"]
                )
                % self.slots
            )
            packed = _pack_counters(state_counters)
            slot_lists = pa.array(
                [slots.astype(np.int64)] * len(packed), pa.list_(pa.int64())
            )
            states = pa.repeat(state, len(packed))
            rows.append(
                packed.append_column("state", states).append_column("slots", slot_lists)
            )
        return pa.concat_tables(rows)


def _iter_word_chunks(batch: pa.RecordBatch, overlap: int) -> Iterator[pa.Table]:
    """Yield a batch's words in chunks. Only words in the same segment (`piece`) can form a phrase.

    Each chunk starts with the last `overlap` words of the previous one, with `is_new` set to false.
    """
    tags = batch["tag"].cast(pa.string())
    carryover = []
    delimiter_count = 0
    tag_hashes = Words.split(tags).hashes()
    for chunk in stretches(batch["text"], SEPARATORS):
        terms = Terms.split(chunk.lower(), SEPARATORS)
        text_indices = terms.texts() + chunk.first
        delimiters = np.flatnonzero(chunk.is_among(PHRASE_DELIMITERS))
        delimiters_per_gap = np.bincount(
            np.searchsorted(terms.starts, delimiters), minlength=len(text_indices) + 1
        )
        new_words = {
            "tag": tags.take(text_indices),
            "tag_hash": tag_hashes[text_indices],
            "word": terms.vocabulary.cast(pa.string()).take(terms.codes),
            "hash": Words.split(terms.vocabulary).hashes()[terms.codes],
            "piece": delimiter_count
            + np.cumsum(delimiters_per_gap[:-1])
            + text_indices,
        }
        words = pa.concat_tables([*carryover, pa.table(new_words)]).combine_chunks()
        yield words.append_column(
            "is_new", [np.arange(len(words)) >= len(words) - len(text_indices)]
        )
        carryover = [words.slice(max(len(words) - overlap, 0))]
        delimiter_count += len(delimiters)


def _hash_multiplier(position: int | np.ndarray) -> np.ndarray:
    """Return the hash multiplier for the word at `position` in a key. The tag's multiplier is 1."""
    return mix64(np.atleast_1d(position).astype(np.uint64)) | 1


def _hash_keys(keys: pa.ChunkedArray) -> np.ndarray:
    """Hash counter keys to the same values that a scan computes for them."""
    terms = Terms.split(TextChunk(*text_bytes(keys.combine_chunks())), b" ")
    positions = np.arange(len(terms.codes)) - terms.bounds[terms.texts()]
    weighted_hashes = Words.split(terms.vocabulary).hashes()[
        terms.codes
    ] * _hash_multiplier(positions)
    return mix64(np.add.reduceat(weighted_hashes, terms.bounds[:-1]))


def _merge_counters(parts: Iterable[pa.Table]) -> pa.Table:
    """Sum counters by key. Memory usage scales with distinct keys rather than input rows."""

    def sum_by_key(tables: list[pa.Table]) -> pa.Table:
        grouped = pa.concat_tables(tables).group_by(
            ["bucket", "key", "since"], use_threads=False
        )
        return grouped.aggregate([("count", "sum")]).rename_columns(
            {"count_sum": "count"}
        )

    buffer, pending_bytes = [], 0
    for part in parts:
        buffer.append(part)
        pending_bytes += part.nbytes
        if pending_bytes > MAX_PENDING_BYTES:
            buffer, pending_bytes = [sum_by_key(buffer)], 0
    return sum_by_key(buffer)


def _pack_counters(counters: pa.Table) -> pa.Table:
    """Pack counters into one row per bucket. The input must be sorted by bucket."""
    buckets, keys, start_steps, counts = (
        column.combine_chunks() for column in counters.columns
    )
    offsets = np.flatnonzero(np.diff(buckets.to_numpy(), prepend=-1, append=-2))
    return pa.table(
        {
            "bucket": buckets.take(offsets[:-1]),
            "keys": pc.binary_join(to_list_array(keys, offsets), "\n"),
            "since": to_list_array(start_steps, offsets),
            "counts": to_list_array(counts, offsets),
        }
    )


def _unpack_counters(rows: pa.RecordBatch) -> pa.Table:
    return pa.table(
        {
            "bucket": rows["bucket"].take(rows["counts"].value_parent_indices()),
            "key": pc.split_pattern(rows["keys"].cast(pa.string()), "\n").flatten(),
            "since": rows["since"].flatten(),
            "count": rows["counts"].flatten(),
        }
    )
