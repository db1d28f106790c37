"""Vectorised tokenisation with dictionary-encoded terms, for exact counts without hash collisions.

Texts are processed as bytes and split only on ASCII characters, so they need not be valid UTF-8.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from fundwright.llm import workers
from fundwright.llm.arrays import to_binary_array, offsets_to_row_indices, text_bytes


class TextChunk(NamedTuple):
    """A contiguous slice of a text batch. Text `first + i` has `data[bounds[i]:bounds[i + 1]]`."""

    data: np.ndarray
    bounds: np.ndarray
    first: int = 0

    @property
    def texts(self) -> slice:
        """The row range covered by this chunk. The first and last texts may be partial."""
        return slice(self.first, self.first + len(self.bounds) - 1)

    def lower(self) -> TextChunk:
        """Return a copy with ASCII letters lowercased."""
        return self._replace(data=np.frombuffer(self.data.tobytes().lower(), np.uint8))

    def is_among(self, characters: bytes) -> np.ndarray:
        """Return a mask of the bytes that are in `characters`."""
        return np.frombuffer(
            self.data.tobytes().translate(_build_membership_table(characters)), bool
        )

    def opens_run(self, mask: np.ndarray) -> np.ndarray:
        """Flag the start of each run of true values in `mask`. Runs restart at text boundaries."""
        follows_gap = np.append(True, ~mask)
        follows_gap[self.bounds] = True
        return mask & follows_gap[:-1]


class Terms(NamedTuple):
    """Dictionary-encoded terms of a batch of texts.

    Term i is `vocabulary[codes[i]]` and starts at byte `starts[i]`. `bounds` holds each text's
    offsets into `codes`.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    starts: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(cls, chunk: TextChunk, separators: bytes) -> Terms:
        """Split `chunk` on `separators` and dictionary-encode the non-empty terms."""
        in_term = ~chunk.is_among(separators)
        is_start = chunk.opens_run(in_term)
        term_offsets = np.flatnonzero(np.append(is_start[in_term], True))
        encoded = to_binary_array(chunk.data[in_term], term_offsets).dictionary_encode()
        starts = np.flatnonzero(is_start)
        text_offsets = np.searchsorted(starts, chunk.bounds)
        return cls(encoded.dictionary, encoded.indices.to_numpy(), starts, text_offsets)

    def texts(self) -> np.ndarray:
        """Return each term's text index, relative to the first text in the chunk."""
        return offsets_to_row_indices(self.bounds)


def stretches(texts: pa.Array, separators: bytes) -> Iterator[TextChunk]:
    """Split non-null texts into chunks of about `SLICE_BYTES` without breaking a term.

    Processed chunk by chunk, a very long text needs no more memory than many short ones.
    """
    data, offsets = text_bytes(texts)
    separator_pattern = re.compile(b"[%s]" % re.escape(separators))
    start = 0
    while start < len(data):
        target_end = min(start + workers.SLICE_BYTES, len(data))
        start_row = np.searchsorted(offsets, start, "right") - 1
        end_row = np.searchsorted(offsets, target_end)
        match = separator_pattern.search(data, target_end, offsets[end_row])
        end = match.start() if match else offsets[end_row]
        yield TextChunk(
            data[start:end],
            offsets[start_row : end_row + 1].clip(start, end) - start,
            start_row,
        )
        start = end


@cache
def _build_membership_table(characters: bytes) -> bytes:
    return bytes(byte in characters for byte in range(256))
