"""Exact per-text counts for quality rules, computed lazily and cached."""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fundwright.llm.arrays import is_utf8_char_start, text_bytes
from fundwright.llm.terms import TextChunk, Terms, stretches
from fundwright.llm.words import WHITE_SPACE

SYMBOLS = b"#*$%&|<>"
WINDOW_WORDS = 3

# Every non-ASCII character counts as a letter.
_LETTERS = bytes(byte for byte in range(256) if byte > 127 or chr(byte).isalpha())
_ANY_WORD = r"[^\x20\x09-\x0D]"
# These patterns match bytes. The multi-byte escapes are a bullet and an ellipsis in UTF-8.
_BULLET_LINE = r"(?m)^[ \t]*(?:[-*]|\xE2\x80\xA2)[^\n]*"
_TRAILING_ELLIPSIS = r"(?m)(?:\.\.\.|\xE2\x80\xA6)[ \t\r]*$"


class TextMeasures:
    """Quality metrics with one value per text. A word is a run of non-whitespace bytes."""

    def __init__(self, texts: pa.Array) -> None:
        self.texts = texts.cast(pa.large_binary())

    def only(self, mask: np.ndarray) -> TextMeasures:
        """Return the metrics for the texts selected by `mask`, reusing cached values."""
        subset = TextMeasures(self.texts.filter(mask))
        for name in vars(self).keys() - {"texts"}:
            setattr(subset, name, getattr(self, name)[mask])
        return subset

    @cached_property
    def n_words(self) -> np.ndarray:
        """Number of words."""
        return self._count(lambda chunk: chunk.opens_run(~chunk.is_among(WHITE_SPACE)))

    @cached_property
    def word_chars(self) -> np.ndarray:
        """Number of non-whitespace code points."""
        return self._count(
            lambda chunk: is_utf8_char_start(chunk.data) & ~chunk.is_among(WHITE_SPACE)
        )

    @cached_property
    def n_symbols(self) -> np.ndarray:
        """Number of characters that belong to `SYMBOLS`."""
        return self._count(lambda chunk: chunk.is_among(SYMBOLS))

    @cached_property
    def n_lettered_words(self) -> np.ndarray:
        """Number of words containing at least one letter."""

        def flag_first_letters(chunk: TextChunk) -> np.ndarray:
            # Keep only letters and whitespace so that each word's letters form a single run.
            keep_mask = chunk.is_among(_LETTERS + WHITE_SPACE)
            n_dropped = np.searchsorted(np.flatnonzero(~keep_mask), chunk.bounds)
            filtered = TextChunk(chunk.data[keep_mask], chunk.bounds - n_dropped)
            is_first_letter = np.zeros(len(keep_mask), bool)
            is_first_letter[keep_mask] = filtered.opens_run(filtered.is_among(_LETTERS))
            return is_first_letter

        return self._count(flag_first_letters)

    @cached_property
    def n_lines(self) -> np.ndarray:
        """Number of non-blank lines. Only a line feed ends a line."""
        return self._matches(rf"{_ANY_WORD}[^\n]*")

    @cached_property
    def n_bullet_lines(self) -> np.ndarray:
        """Number of lines that start with a bullet, a hyphen or an asterisk."""
        return self._matches(_BULLET_LINE)

    @cached_property
    def n_ellipsis_lines(self) -> np.ndarray:
        """Number of lines that end with an ellipsis."""
        return self._matches(_TRAILING_ELLIPSIS)

    @cached_property
    def n_dup_lines(self) -> np.ndarray:
        """Number of non-blank lines that duplicate an earlier line in the same text."""
        lines = Terms.split(TextChunk(*text_bytes(self.texts)), b"\n")
        has_word = pc.match_substring_regex(lines.vocabulary, _ANY_WORD).to_numpy(False)
        line_indices, group_ids = _find_repeated_ngrams(lines, 1)
        duplicates = line_indices[1:][group_ids[1:] == group_ids[:-1]]
        return _count_per_text(
            np.sort(duplicates[has_word[lines.codes[duplicates]]]), lines.bounds
        )

    @cached_property
    def n_repeat_words(self) -> np.ndarray:
        """Number of words covered by an n-gram of `WINDOW_WORDS` words that repeats in the text."""
        words = Terms.split(TextChunk(*text_bytes(self.texts)), WHITE_SPACE)
        starts, _ = _find_repeated_ngrams(words, WINDOW_WORDS)
        covered = np.zeros(len(words.codes), bool)
        for offset in range(WINDOW_WORDS):
            covered[starts + offset] = True
        return _count_per_text(np.flatnonzero(covered), words.bounds)

    def _count(self, mask_fn: Callable[[TextChunk], np.ndarray]) -> np.ndarray:
        totals = np.zeros(len(self.texts), np.int64)
        for chunk in stretches(self.texts, WHITE_SPACE):
            totals[chunk.texts] += _count_per_text(
                np.flatnonzero(mask_fn(chunk)), chunk.bounds
            )
        return totals

    def _matches(self, pattern: str) -> np.ndarray:
        return pc.count_substring_regex(self.texts, pattern).to_numpy()


def _count_per_text(sorted_indices: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.searchsorted(sorted_indices, offsets))


def _find_repeated_ngrams(
    terms: Terms, ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start indices and group ids of n-grams that repeat within a text.

    Identical n-grams in the same text share a group id. Groups are refined one term at a time, and
    singleton groups are pruned after each step.
    """
    group_ids = terms.texts().astype(np.int32)
    end_group_ids = group_ids[ngram_size - 1 :]
    starts = np.flatnonzero(group_ids[: len(end_group_ids)] == end_group_ids).astype(
        np.int32
    )
    group_ids = group_ids[starts]
    for offset in range(ngram_size):
        keys = group_ids.astype(np.int64)
        keys *= len(terms.vocabulary)
        keys += terms.codes[starts + offset]
        starts = starts[np.argsort(keys)]
        keys.sort()
        is_new_group = np.ones(len(keys) + 1, bool)
        is_new_group[1:-1] = keys[1:] != keys[:-1]
        is_repeated = ~(is_new_group[:-1] & is_new_group[1:])
        starts = starts[is_repeated]
        group_ids = np.cumsum(is_new_group[:-1][is_repeated], dtype=np.int32)
    return starts, group_ids
