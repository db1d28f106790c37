"""Per-text statistics that separate prose from low-quality text in any space-delimited language."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from fundwright.llm.arrays import (
    to_binary_array,
    row_sums,
    offsets_to_row_indices,
    text_bytes,
)
from fundwright.llm.terms import TextChunk, Terms, stretches
from fundwright.llm.words import (
    WHITE_SPACE,
    Words,
    distinct_per_row,
    hash_words,
    shingle_sets,
)

STATISTICS = (
    "words",
    "word_length",
    "line_length",
    "capitals",
    "digits",
    "stops",
    "symbols",
    "short_words",
    "wordless_words",
    "echoed_words",
    "repeated_words",
    "repeated_phrases",
    "repeated_lines",
)
SHORT_WORD_BYTES, PHRASE_WORDS = 3, 3

_SYMBOL, _LETTER, _CAPITAL, _DIGIT, _STOP, _SPACE, _CONTINUATION = _KINDS = range(7)
_BYTE_CLASSES = np.full(256, _SYMBOL, np.uint8)
_BYTE_CLASSES[list(string.ascii_lowercase.encode())] = _LETTER
_BYTE_CLASSES[list(string.ascii_uppercase.encode())] = _CAPITAL
_BYTE_CLASSES[list(string.digits.encode())] = _DIGIT
_BYTE_CLASSES[list(b".,")] = _STOP
_BYTE_CLASSES[list(WHITE_SPACE)] = _SPACE
_BYTE_CLASSES[0x80:0xC0], _BYTE_CLASSES[0xC0:] = _CONTINUATION, _LETTER


def transformed_statistics(texts: pa.Array) -> np.ndarray:
    """Return one row of `STATISTICS` per text, transformed to be approximately Gaussian.

    Counts and lengths are log-transformed. Proportions use the arcsine square root transform, which
    stabilises their variance and stays finite at 0 and 1. An empty text produces all zeros.
    """
    *class_counts, n_short, n_non_alpha = _count_text_features(texts)
    n_visible = sum(class_counts[:_SPACE])
    n_lines, n_distinct_lines = _count_lines(texts)
    hashes, offsets = hash_words(texts)
    n_words = np.diff(offsets)
    n_phrases = np.maximum(n_words - PHRASE_WORDS + 1, np.minimum(n_words, 1))
    equals_previous = np.append(hashes == np.roll(hashes, 1), False)
    equals_previous[offsets] = False
    return np.column_stack(
        (
            np.log1p(n_words),
            np.log1p(n_visible / np.maximum(n_words, 1)),
            np.log1p(n_words / np.maximum(n_lines, 1)),
            *(
                _arcsine_proportion(class_counts[byte_class], n_visible)
                for byte_class in (_CAPITAL, _DIGIT, _STOP, _SYMBOL)
            ),
            _arcsine_proportion(n_short, n_words),
            _arcsine_proportion(n_non_alpha, n_words),
            _arcsine_proportion(row_sums(equals_previous, offsets), n_words),
            _arcsine_proportion(
                n_words - _count_distinct_per_row(hashes, offsets), n_words
            ),
            _arcsine_proportion(
                n_phrases - np.diff(shingle_sets(hashes, offsets, PHRASE_WORDS)[1]),
                n_phrases,
            ),
            _arcsine_proportion(n_lines - n_distinct_lines, n_lines),
        )
    )


def _count_text_features(texts: pa.Array) -> np.ndarray:
    """Count each text's bytes per class, short words and non-alphabetic words, chunk by chunk."""
    totals = np.zeros((len(texts), len(_KINDS) + 2), np.int64)
    for chunk in stretches(texts, WHITE_SPACE):
        counts = totals[chunk.texts]
        words = Words.split(to_binary_array(chunk.data, chunk.bounds))
        bin_indices = (
            offsets_to_row_indices(chunk.bounds) * len(_KINDS)
            + _BYTE_CLASSES[chunk.data]
        )
        counts[:, :-2] += np.bincount(
            bin_indices, minlength=len(counts) * len(_KINDS)
        ).reshape(len(counts), -1)
        is_alpha = _BYTE_CLASSES[words.data[words.starts]] == _LETTER
        counts[:, -2] += row_sums(
            is_alpha & (words.lengths <= SHORT_WORD_BYTES), words.bounds
        )
        counts[:, -1] += row_sums(~is_alpha, words.bounds)
    return totals.T


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    lines = Terms.split(TextChunk(*text_bytes(texts)).lower(), b"\n\r")
    return np.diff(lines.bounds), _count_distinct_per_row(lines.codes, lines.bounds)


def _arcsine_proportion(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    return np.arcsin(np.sqrt(part / np.maximum(whole, 1)))


def _count_distinct_per_row(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(distinct_per_row(values, offsets)[1])
