"""Compute token counts and boundaries for text chunks with a `tokenizers` vocabulary."""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from fundwright.llm.arrays import to_binary_array, row_sums, text_bytes

# Pre-tokenizer lookahead past a pre-token, in addition to the length of an added token.
LOOK_AHEAD = 4
# Per-worker token count cache limits: number of words, and word length in characters.
REMEMBERED_WORDS = 1_000_000
REMEMBERED_LENGTH = 32


class ChunkEncoder:
    """A tokenizer without truncation or padding. Tokens within `margin` of a split may be wrong."""

    def __init__(self, definition: str) -> None:
        # Each task has one core, so tokenizer threads would only compete with other tasks.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(definition)
        added_tokens = [token["content"] for token in config["added_tokens"]]
        self.margin = LOOK_AHEAD + max(map(len, added_tokens), default=0)
        self._words_stand_alone = _words_stand_alone(config)
        self._is_plain = np.zeros(256, bool)
        self._is_plain[ord("!") : ord("~") + 1] = True
        self._is_plain[[content.encode()[0] for content in added_tokens]] = False
        self._remembered: dict[str, int] = {}

    def pre_token_starts(self, chunk: str) -> tuple[np.ndarray, np.ndarray, int]:
        """Return character and token offsets of pre-tokens after the first, and the token count."""
        encoding = self._tokenizer.encode(chunk, add_special_tokens=False)
        spans = np.array(encoding.offsets, np.int64).reshape(-1, 2)
        word_ids = np.array(encoding.word_ids, np.float64)
        # Normalization can expand one character into several pre-tokens, which cannot be split.
        is_disjoint = (spans[1:, 0] >= spans[:-1, 1]) & (spans[1:, 0] > spans[:-1, 0])
        token_indices = (
            np.flatnonzero((word_ids[1:] != word_ids[:-1]) & is_disjoint) + 1
        )
        return spans[token_indices, 0], token_indices, len(encoding)

    def counts(self, chunks: pa.Array) -> np.ndarray:
        """Count tokens per chunk. If words tokenize independently, encode each distinct word once."""
        if not self._words_stand_alone:
            return self._encode(chunks.to_pylist())
        data, offsets = text_bytes(chunks)
        spaces = np.flatnonzero(data[1:-1] == ord(" ")) + 1
        safe_splits = spaces[
            self._is_plain[data[spaces - 1]] | self._is_plain[data[spaces + 1]]
        ]
        word_offsets = np.sort(np.concatenate((safe_splits, offsets)))
        dict_encoded = to_binary_array(data, word_offsets).dictionary_encode()
        words = dict_encoded.dictionary.cast(pa.large_string()).to_numpy(
            zero_copy_only=False
        )
        get_cached_count = self._remembered.get
        counts = np.array([get_cached_count(word, -1) for word in words], np.int64)
        cache_misses = np.flatnonzero(counts < 0)
        counts[cache_misses] = self._encode(words[cache_misses].tolist())
        if len(self._remembered) > REMEMBERED_WORDS:
            self._remembered.clear()
        new_entries = zip(words[cache_misses], counts[cache_misses].tolist())
        self._remembered.update(
            entry for entry in new_entries if len(entry[0]) <= REMEMBERED_LENGTH
        )
        return row_sums(
            counts[dict_encoded.indices.to_numpy()],
            np.searchsorted(word_offsets, offsets),
        )

    def _encode(self, texts: list[str]) -> np.ndarray:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return np.fromiter(map(len, encodings), np.int64)


@lru_cache(maxsize=1)
def chunk_encoder(definition: str) -> ChunkEncoder:
    """Return this worker's cached encoder for the given vocabulary file contents."""
    return ChunkEncoder(definition)


def _words_stand_alone(config: dict) -> bool:
    """Return whether a space next to a plain character starts a pre-token regardless of context.

    This holds for the byte-level split pattern, unless a normalizer or an added token interferes.
    """
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            " " in token["content"] or token["lstrip"] or token["rstrip"]
            for token in config["added_tokens"]
        )
    )
