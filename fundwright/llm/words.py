"""Vectorized 64-bit hashing of words and word shingles for batches of texts."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from fundwright.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    concat_ranges,
    text_bytes,
)
from fundwright.llm.terms import stretches
from fundwright.llm.workers import SLICE_BYTES

WHITE_SPACE = b" \t\n\x0b\x0c\r"

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _MIX_1, _MIX_2 = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast(
        "long"
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection where each input bit affects every output bit."""
    values = (values ^ (values >> 30)) * _MIX_1
    values = (values ^ (values >> 27)) * _MIX_2
    return values ^ (values >> 31)


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, stored as byte ranges of `data` with A-Z lowercased.

    Text i starts at byte `origins[i]` and contains words `bounds[i]` up to `bounds[i + 1]`.
    """

    data: np.ndarray
    origins: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, separators: bytes = WHITE_SPACE) -> Words:
        """Split `texts` into words on any of the ASCII characters in `separators`."""
        raw, offsets = text_bytes(texts)
        delimiter = separators[:1]
        # Pad the buffer so that an eight-byte read from the start of any word stays in bounds.
        padded = np.insert(raw, offsets[:-1], delimiter[0]).tobytes() + delimiter * 8
        data = np.frombuffer(
            padded.translate(_build_normalization_table(separators)), np.uint8
        )
        in_word = data != delimiter[0]
        edges = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        starts = edges[::2].copy()
        offsets = offsets + np.arange(1, len(offsets) + 1)
        return cls(
            data,
            offsets,
            starts,
            edges[1::2] - starts,
            np.searchsorted(starts, offsets),
        )

    def heads(self, num_bytes: int) -> np.ndarray:
        """Return the first `num_bytes` bytes (at most eight) of each word as an integer."""
        return self._read(self.starts, np.minimum(self.lengths, num_bytes))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        sums = mix64(self.heads(8))
        long_words = np.flatnonzero(self.lengths > 8)
        if len(long_words):
            counts = (self.lengths[long_words] - 1) // 8
            idx = np.repeat(long_words, counts)
            pos = 8 * concat_ranges(np.ones_like(counts), counts)
            block_sizes = np.minimum(self.lengths[idx] - pos, 8)
            blocks = self._read(self.starts[idx] + pos, block_sizes)
            block_hashes = mix64(mix64(blocks) + pos.astype(np.uint64) * _GOLDEN)
            sums[long_words] += np.add.reduceat(
                block_hashes, lengths_to_offsets(counts)[:-1]
            )
        return mix64(sums + self.lengths.astype(np.uint64) * _GOLDEN)

    def _read(self, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        return uint64_view[starts] & _LOW_BYTE_MASKS[sizes]


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the word hashes and their per-text offsets. Long texts are processed in chunks."""
    hashes = [np.empty(0, np.uint64)]
    counts = np.zeros(len(texts), np.int64)
    for chunk in stretches(texts, WHITE_SPACE):
        words = Words.split(to_binary_array(chunk.data, chunk.bounds))
        hashes.append(words.hashes())
        counts[chunk.texts] += np.diff(words.bounds)
    return np.concatenate(hashes), lengths_to_offsets(counts)


def shingle_sets(
    hashes: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, ...]:
    """Return the sorted, distinct hashes of each text's `width`-word shingles, and their offsets.

    `hashes` and `offsets` come from `hash_words`. A text with fewer than `width` words produces
    one shingle containing all of them, and a text with no words produces none.
    """
    counts = np.diff(offsets)
    shingle_counts = np.maximum(counts - width + 1, np.minimum(counts, 1))

    def build_prefix_mask(lengths: np.ndarray) -> np.ndarray:
        run_lengths = np.column_stack((lengths, counts + width - lengths)).ravel()
        return np.repeat(np.tile([True, False], len(counts)), run_lengths)

    # Zero-pad each text to complete short shingles and prevent shingles from spanning texts.
    padded = np.zeros(offsets[-1] + (len(counts) + 1) * width, np.uint64)
    padded[:-width][build_prefix_mask(counts)] = hashes
    shingles = np.zeros(len(padded) - width, np.uint64)
    for pos in range(width):
        shingles ^= shingles >> 29
        shingles *= _GOLDEN
        shingles += padded[pos : pos + len(shingles)]
    del padded
    shingles = shingles[build_prefix_mask(shingle_counts)]
    for start in range(0, len(shingles), SLICE_BYTES):
        shingles[start : start + SLICE_BYTES] = mix64(
            shingles[start : start + SLICE_BYTES]
        )
    return distinct_per_row(shingles.view(np.int64), lengths_to_offsets(shingle_counts))


def distinct_per_row(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate the values within each row, returning the values and new offsets."""
    values = values.copy()
    boundaries = offsets.tolist()
    for start, end in zip(boundaries, boundaries[1:]):
        values[start:end].sort()
    is_new = np.ones(len(values) + 1, bool)
    is_new[1:-1] = values[1:] != values[:-1]
    is_new[offsets] = True
    return values[is_new[:-1]], offsets - np.searchsorted(
        np.flatnonzero(~is_new), offsets
    )


@cache
def _build_normalization_table(separators: bytes) -> bytes:
    """Build a translation table that lowercases A-Z and maps every separator to the first one."""
    return bytes.maketrans(separators, separators[:1] * len(separators)).lower()
