"""An inverted index partitioned into document blocks, so that every posting list fits in a task.

Each task indexes its own input partition, one block at a time. No text is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundwright.llm.arrays import to_list_array, text_bytes
from fundwright.llm.terms import TextChunk, Terms, stretches
from fundwright.llm.workers import map_texts, prepare_workers
from fundwright.operators.intermediate import materialize

# A term is a sequence of digits, letters and non-ASCII characters.
SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
# Sentinel term whose postings list every document in a block, along with its length.
ANY_TERM = b""
# A block is flushed after the batch that reaches either limit.
BLOCK_BYTES, BLOCK_DOCUMENTS = 32 * 2**20, 2**15
# If the query terms fit in this many bytes, they are sent to the workers, which index only those.
WANTED_BYTES = 2**20

_INDEX_SCHEMA = (
    "block long, term binary, places array<int>, counts array<int>, doc_ids array<long>"
)
_POSITION_BITS = 32


def extract_terms(text: Column | str) -> Column:
    """Tokenize `text` into an array of ASCII-lowercased binary terms. Null text has no terms."""

    def tokenize(texts: pa.Array) -> pa.Array:
        terms = Terms.split(TextChunk(*text_bytes(texts)).lower(), SEPARATORS)
        return to_list_array(
            terms.vocabulary.cast(pa.binary()).take(terms.codes), terms.bounds
        )

    return map_texts(text, tokenize, "array<binary>")


def build_index(documents: DataFrame, query_terms_df: DataFrame) -> DataFrame:
    """Build and materialize an inverted index with one row per `block` and `term`.

    `places` holds the documents' positions within the block, and `counts` their term frequencies.
    The index covers at least the terms in `query_terms_df.term`, which should already be
    materialized. Each block's `ANY_TERM` row also holds the `doc_ids` for all of its positions.
    """
    spark = documents.sparkSession
    prepare_workers(spark)
    distinct_terms_df = query_terms_df.select("term").distinct()
    within_limit = (
        distinct_terms_df.selectExpr("sum(length(term))").first()[0] or 0
    ) <= WANTED_BYTES
    term_filter = (
        distinct_terms_df.toArrow()["term"].combine_chunks() if within_limit else None
    )

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block_ids = count(TaskContext.get().partitionId() << _POSITION_BITS)
        block = _PostingsBlock(term_filter)
        for batch in batches:
            block.add(batch)
            if block.is_full():
                yield from block.rows(next(block_ids))
                block = _PostingsBlock(term_filter)
        yield from block.rows(next(block_ids))

    text = F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text")
    texts_df = documents.select(F.col("doc_id").cast("long"), text)
    return materialize(texts_df.mapInArrow(index_partition, _INDEX_SCHEMA))


class _PostingsBlock:
    """Buffers the postings for one block of documents."""

    def __init__(self, term_filter: pa.Array | None) -> None:
        self._wanted = term_filter
        self._doc_ids = []
        self._lengths = []
        self._parts = []
        self._documents = self._bytes = 0

    def is_full(self) -> bool:
        return self._bytes >= BLOCK_BYTES or self._documents >= BLOCK_DOCUMENTS

    def add(self, batch: pa.RecordBatch) -> None:
        lengths = np.zeros(len(batch), np.int32)
        for chunk in stretches(batch["text"], SEPARATORS):
            terms = Terms.split(chunk.lower(), SEPARATORS)
            lengths[chunk.texts] += np.diff(terms.bounds)
            self._parts.append(self._postings(terms, self._documents + chunk.first))
        self._doc_ids.append(batch["doc_id"].to_numpy().copy())
        self._lengths.append(lengths)
        self._documents += len(batch)
        self._bytes += batch["text"].nbytes

    def rows(self, block_id: int) -> Iterator[pa.RecordBatch]:
        if not self._parts:
            return
        postings = pa.Table.from_batches(self._parts).unify_dictionaries()
        terms = postings["term"].combine_chunks()
        codes = terms.indices.to_numpy()
        order = np.argsort(codes, kind="stable")
        codes = codes[order]
        positions = postings["place"].to_numpy()[order]
        # A long text can have one posting per chunk for the same term, so merge them.
        group_starts = np.flatnonzero(
            np.diff(codes, prepend=-1) | np.diff(positions, prepend=-1)
        )
        counts = np.add.reduceat(
            postings["count"].to_numpy()[order], group_starts, dtype=np.int32
        )
        offsets = np.searchsorted(
            codes[group_starts], np.arange(len(terms.dictionary) + 1)
        )
        null_ids = pa.nulls(len(terms.dictionary), pa.list_(pa.int64()))
        yield _build_index_batch(
            block_id,
            terms.dictionary,
            positions[group_starts],
            counts,
            offsets,
            null_ids,
        )

        all_positions = np.arange(self._documents, dtype=np.int32)
        block_offsets = np.array([0, self._documents])
        lengths = np.concatenate(self._lengths)
        doc_ids = to_list_array(np.concatenate(self._doc_ids), block_offsets)
        yield _build_index_batch(
            block_id,
            pa.array([ANY_TERM]),
            all_positions,
            lengths,
            block_offsets,
            doc_ids,
        )

    def _postings(self, terms: Terms, first_position: int) -> pa.RecordBatch:
        vocabulary = terms.vocabulary
        codes = terms.codes
        positions = terms.texts() + first_position
        if self._wanted is not None:
            is_query_term = pc.is_in(vocabulary, self._wanted).to_numpy(False)
            mask = is_query_term[codes]
            new_codes = np.cumsum(is_query_term) - 1
            vocabulary = vocabulary.filter(is_query_term)
            codes = new_codes[codes[mask]]
            positions = positions[mask]
        keys, counts = np.unique(
            codes.astype(np.int64) << _POSITION_BITS | positions, return_counts=True
        )
        codes, positions = (
            part.astype(np.int32) for part in np.divmod(keys, 2**_POSITION_BITS)
        )
        term = pa.DictionaryArray.from_arrays(codes, vocabulary)
        return pa.record_batch(
            {"term": term, "place": positions, "count": counts.astype(np.int32)}
        )


def _build_index_batch(
    block: int,
    terms: pa.Array,
    places: np.ndarray,
    counts: np.ndarray,
    offsets: np.ndarray,
    doc_ids: pa.Array,
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "block": np.full(len(terms), block),
            "term": terms.cast(pa.binary()),
            "places": to_list_array(places, offsets),
            "counts": to_list_array(counts, offsets),
            "doc_ids": doc_ids,
        }
    )
