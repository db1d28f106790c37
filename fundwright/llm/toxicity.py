"""Toxic span tagging and document scoring with a linear-chain conditional random field (CRF).

The tagger is trained on token-level labels: texts annotated with toxic character spans. If only
document-level labels are available, run `span_labels.infer_spans` first to infer the spans.

A token is a lowercased run of letters and digits. Its features are the word and its byte prefixes,
which generalise to word forms not seen in training.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundwright.llm.arrays import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    is_utf8_char_start,
    text_bytes,
)
from fundwright.llm.chain_crf import MAX_EVIDENCE, ChainCrf, fit_chain_crf
from fundwright.llm.terms import stretches
from fundwright.llm.words import Words, mix64
from fundwright.llm.workers import SLICE_BYTES, map_texts
from fundwright.operators.grouping import aggregate

SPANS_SCHEMA = "array<struct<start: int, end: int, score: double>>"
PREFIX_BYTES = (4, 5, 6, 7)
# A span is a run of tokens whose marginal probabilities are at or above this threshold.
SPAN_MARGINAL_THRESHOLD = 0.25
# L2 penalty and assumed label noise rate for document-level calibration.
CALIBRATION_PENALTY, WRONG_LABELS = 0.5, 0.01
# Training sequences are split only where this many clean, featureless tokens lie on either side, so
# the tag there is unambiguous. Most resulting subsequences are identical and get deduplicated.
NEUTRAL_CONTEXT_TOKENS = 4

_ASCII_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
# Latin-1 symbols, general punctuation and symbols, CJK punctuation, and emoji.
_OTHER_SEPARATORS = (
    r"[\x{80}-\x{BF}\x{2000}-\x{2BFF}\x{3000}-\x{303F}\x{1F000}-\x{1FAFF}]"
)


class TaggingResult(NamedTuple):
    """The `highest` marginal per text, plus all flagged tokens in order, with character offsets."""

    highest: np.ndarray
    texts: np.ndarray
    places: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    words: np.ndarray
    marginals: np.ndarray

    def spans(self) -> pa.ListArray:
        """Merge adjacent flagged tokens into [`start`, `end`) character spans with max `score`."""
        run_starts = np.flatnonzero(np.diff(self.places + self.texts, prepend=-2) > 1)
        fields = {
            "start": self.starts[run_starts].astype(np.int32),
            "end": np.maximum.reduceat(self.ends, run_starts).astype(np.int32),
            "score": np.maximum.reduceat(self.marginals, run_starts),
        }
        offsets = np.searchsorted(
            self.texts[run_starts], np.arange(len(self.highest) + 1)
        )
        return to_list_array(pa.record_batch(fields).to_struct_array(), offsets)

    def chance_of_any(self) -> np.ndarray:
        """Return each text's probability that any flagged word is toxic, counting repeats once."""
        distinct = self._likeliest_uses()
        p_clean = np.ones(len(self.highest))
        np.multiply.at(p_clean, self.texts[distinct], 1 - self.marginals[distinct])
        return np.maximum(1 - p_clean, self.highest)

    def distinct_words(self) -> np.ndarray:
        """Count the distinct flagged words in each text."""
        return np.bincount(
            self.texts[self._likeliest_uses()], minlength=len(self.highest)
        )

    def _likeliest_uses(self) -> np.ndarray:
        order = np.argsort(-self.marginals)
        return order[np.unique((self.words + self.texts)[order], return_index=True)[1]]


@dataclass(frozen=True)
class TokenFeatures:
    """A tokenised batch of texts. `features` has one column per token; row 0 is the word hash."""

    words: Words
    features: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenFeatures:
        """Tokenise `texts`. Separator replacement and lowercasing preserve character offsets."""
        normalised = pc.utf8_lower(
            pc.replace_substring_regex(texts, _OTHER_SEPARATORS, " ")
        )
        words = Words.split(normalised, _ASCII_SEPARATORS)
        leading_bytes = words.heads(max(PREFIX_BYTES))
        prefixes = [
            mix64(leading_bytes << (64 - 8 * size) | size) for size in PREFIX_BYTES
        ]
        return cls(words, np.stack((words.hashes(), *prefixes)).view(np.int64))

    def numbered(self, vocabulary: np.ndarray) -> np.ndarray:
        """Return each feature's index in `vocabulary`, or -1 if it is out of vocabulary."""
        indices = pc.index_in(self.features.ravel(), pa.array(vocabulary)).fill_null(-1)
        return indices.to_numpy().reshape(self.features.shape)

    def is_first(self) -> np.ndarray:
        """Return a mask of the first token in each text."""
        return np.diff(offsets_to_row_indices(self.words.bounds), prepend=-1) > 0

    def findings(self, marginals: np.ndarray) -> TaggingResult:
        """Flag the tokens whose marginal is at least `SPAN_MARGINAL_THRESHOLD`."""
        words = self.words
        flagged = np.flatnonzero(marginals >= SPAN_MARGINAL_THRESHOLD)
        text_ids = offsets_to_row_indices(words.bounds)
        max_marginals = np.zeros(len(words.bounds) - 1)
        np.maximum.at(max_marginals, text_ids, marginals)
        byte_starts = words.starts[flagged]
        text_start, start, end = self._characters(
            words.origins[text_ids[flagged]],
            byte_starts,
            byte_starts + words.lengths[flagged],
        )
        positions = (text_ids[flagged], flagged, start - text_start, end - text_start)
        return TaggingResult(
            max_marginals, *positions, self.features[0, flagged], marginals[flagged]
        )

    def inside(self, spans: pa.ListArray) -> np.ndarray:
        """Return a mask of the tokens that overlap one of their text's `spans`."""
        words, flat_spans = self.words, spans.flatten()
        text_offsets, token_starts, token_ends = self._characters(
            words.origins, words.starts, words.starts + words.lengths
        )
        text_ids = offsets_to_row_indices(
            lengths_to_offsets(pc.list_value_length(spans).fill_null(0).to_numpy())
        )
        start, end = (
            (
                pc.struct_field(flat_spans, name).fill_null(0).to_numpy()
                + text_offsets[text_ids]
            ).clip(text_offsets[text_ids], text_offsets[text_ids + 1])
            for name in ("start", "end")
        )
        lo = np.searchsorted(token_ends, start, "right")
        hi = np.searchsorted(token_starts, end)
        in_span = np.zeros(len(token_starts), bool)
        in_span[concat_ranges(lo, (hi - lo) * (start < end))] = True
        return in_span

    def _characters(self, *byte_offsets: np.ndarray) -> list[np.ndarray]:
        """Convert byte offsets to character offsets."""
        continuation_indices = np.flatnonzero(~is_utf8_char_start(self.words.data))
        return [
            offset - np.searchsorted(continuation_indices, offset)
            for offset in byte_offsets
        ]


@dataclass(frozen=True)
class ToxicityTagger:
    """A fitted CRF and its vocabulary of feature hashes.

    Calibration shifts a text's log odds by `offset` plus `length_weight` times its log byte length.
    """

    vocabulary: np.ndarray
    field: ChainCrf
    offset: float = 0.0
    length_weight: float = 0.0

    def tag(self, text: Column | str = "text") -> Column:
        """Return a struct column with each text's toxicity `score` and toxic `spans`.

        Spans use zero-based character offsets with an exclusive `end`. The score is the calibrated
        probability that at least one distinct word in the spans is toxic. With no spans it falls
        back to the highest marginal, so length alone cannot make a text toxic. Null texts and texts
        with no tokens score 0. A long text is treated as one sequence but processed in chunks.
        """

        def tag_texts(texts: pa.Array) -> pa.Array:
            results = list(self.find(texts))
            probs = np.concatenate([result.chance_of_any() for result in results])
            log_lengths = np.log1p(pc.binary_length(texts).to_numpy())
            fields = {
                "score": _shift_log_odds(
                    probs, self.offset + self.length_weight * log_lengths
                ),
                "spans": pa.concat_arrays([result.spans() for result in results]),
            }
            return pa.record_batch(fields).to_struct_array()

        return map_texts(
            F.make_valid_utf8(text), tag_texts, f"score double, spans {SPANS_SCHEMA}"
        )

    def find(self, texts: pa.Array) -> Iterator[TaggingResult]:
        """Yield one tagging result per run of consecutive short texts and one per long text."""
        start = 0
        for long_index in (
            *np.flatnonzero(np.diff(text_bytes(texts)[1]) > SLICE_BYTES),
            len(texts),
        ):
            tokens = TokenFeatures.of(texts[start:long_index])
            feature_ids = tokens.numbered(self.vocabulary)
            yield tokens.findings(self.field.marginals(feature_ids, tokens.is_first()))
            if long_index < len(texts):
                yield self._find_in_long(texts[long_index : long_index + 1])
            start = long_index + 1

    def _find_in_long(self, text: pa.Array) -> TaggingResult:
        chunks = stretches(text, _ASCII_SEPARATORS)
        parts = [
            to_binary_array(chunk.data, chunk.bounds).cast(pa.large_string())
            for chunk in chunks
        ]
        evidence = [
            self.field.evidence(TokenFeatures.of(part).numbered(self.vocabulary))
            for part in parts
        ]
        results, token_offset, char_offset = [], 0, 0
        for part, marginals in zip(parts, self.field.marginals_in_parts(evidence)):
            result = TokenFeatures.of(part).findings(marginals)
            starts = result.starts + char_offset
            ends = result.ends + char_offset
            results.append(
                result._replace(
                    places=result.places + token_offset, starts=starts, ends=ends
                )
            )
            token_offset += len(marginals)
            char_offset += pc.utf8_length(part)[0].as_py()
        merged = TaggingResult(*map(np.concatenate, zip(*results)))
        return merged._replace(highest=merged.highest.max(keepdims=True))


def fit_tagger(examples: DataFrame, penalty: float = 0.1) -> ToxicityTagger:
    """Fit a tagger on `examples` with `text` and toxic `spans` (`start`, `end`) columns.

    The input is scanned three times and its distinct subsequences are collected to the driver, so
    pass a bounded sample such as the output of `infer_spans`. Tokens outside the spans are labelled
    clean. Null texts and spans are treated as empty, every duplicate row counts, and other columns
    are ignored. If no feature occurs on at least two toxic tokens, e.g. on empty input, this warns
    and returns a tagger that flags nothing.

    Args:
        penalty: L2 regularisation strength for the feature weights.
    """
    text = F.make_valid_utf8("text")

    def extract_toxic_features(texts: pa.Array, spans: pa.Array) -> pa.Array:
        tokens = TokenFeatures.of(texts)
        is_toxic = tokens.inside(spans)
        offsets = lengths_to_offsets(is_toxic)[tokens.words.bounds] * len(
            tokens.features
        )
        return to_list_array(tokens.features.T[is_toxic].ravel(), offsets)

    toxic_features = examples.filter("size(spans) > 0").select(
        F.explode(
            map_texts(text, extract_toxic_features, "array<long>", "spans")
        ).alias("value")
    )
    vocabulary = (
        _collect_value_counts(toxic_features)
        .filter(pc.field("count") > 1)["value"]
        .to_numpy()
    )
    if not len(vocabulary):
        warnings.warn(
            "No toxic word is seen twice, so no text will be found toxic", stacklevel=2
        )
        return ToxicityTagger(
            vocabulary, ChainCrf(np.empty(0), np.full(2, -MAX_EVIDENCE))
        )

    def encode_sequences(texts: pa.Array, spans: pa.Array) -> pa.Array:
        tokens = TokenFeatures.of(texts)
        rows = np.vstack(
            (tokens.inside(spans), tokens.numbered(vocabulary)), dtype=np.int32
        ).T
        offsets = tokens.words.bounds
        splits = _find_sequence_boundaries(
            (rows[:, 0] > 0) | (rows[:, 1:] >= 0).any(axis=1), offsets
        )
        packed = to_binary_array(
            rows.ravel().view(np.uint8), splits * rows.shape[1] * rows.itemsize
        )
        return to_list_array(packed.cast(pa.binary()), np.searchsorted(splits, offsets))

    sequence_col = F.explode(
        map_texts(text, encode_sequences, "array<binary>", "spans")
    ).alias("value")
    sequence_counts = _collect_value_counts(examples.select(sequence_col))
    data, offsets = text_bytes(sequence_counts["value"].combine_chunks())
    rows = data.view(np.int32).reshape(-1, 2 + len(PREFIX_BYTES))
    sequence_ids = offsets_to_row_indices(offsets // rows[0].nbytes)
    is_first = np.diff(sequence_ids, prepend=-1) > 0
    counts = sequence_counts["count"].to_numpy()[sequence_ids]
    features = np.ascontiguousarray(rows[:, 1:].T, np.int64)
    crf = fit_chain_crf(
        features, len(vocabulary), is_first, rows[:, 0], counts, penalty
    )
    return _calibrate(ToxicityTagger(vocabulary, crf), examples)


def _find_sequence_boundaries(
    is_informative: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return sequence split points: text boundaries and positions far from informative tokens."""
    positions = np.arange(len(is_informative))
    text_ids = offsets_to_row_indices(offsets)
    cum_counts = lengths_to_offsets(is_informative)
    window_starts = np.maximum(positions - NEUTRAL_CONTEXT_TOKENS, offsets[text_ids])
    in_context = (
        cum_counts[
            np.minimum(positions + NEUTRAL_CONTEXT_TOKENS + 1, offsets[text_ids + 1])
        ]
        > cum_counts[window_starts]
    )
    is_periodic_split = ~in_context & (
        (positions - offsets[text_ids]) % (2 * NEUTRAL_CONTEXT_TOKENS) == 0
    )
    return np.union1d(
        np.flatnonzero(is_periodic_split | (in_context != np.roll(in_context, 1))),
        offsets,
    )


def _calibrate(tagger: ToxicityTagger, examples: DataFrame) -> ToxicityTagger:
    """Return a copy of the tagger with its offset and length weight fitted by grid search.

    Toxic words tend to co-occur, so a single borderline word is weak evidence, and long texts
    contain some by chance.
    """
    scored = examples.select("spans", "text", tagger.tag("text").score.alias("chance"))
    histogram = aggregate(
        scored,
        [
            "round(ln(greatest(chance, 1e-15) / greatest(1 - chance, 1e-15)), 1)",
            "round(log1p(coalesce(octet_length(text), 0)), 1)",
            "IF(size(spans) > 0, 1, -1)",
        ],
        count="count(*)",
    )
    log_odds, log_lengths, labels, counts = np.array(histogram.collect()).T
    mean_log_length = np.average(log_lengths, weights=counts)
    grid = np.linspace(-10, 10, 101)
    # With few examples, regularisation keeps the offset near the prior log odds of toxicity.
    prior = np.log((counts[labels > 0].sum() + 1) / (counts[labels < 0].sum() + 1))

    def compute_losses(weight: float) -> np.ndarray:
        margins = labels * (
            log_odds + weight * (log_lengths - mean_log_length) + grid[:, None]
        )
        likelihoods = WRONG_LABELS + (1 - 2 * WRONG_LABELS) * np.exp(
            -np.logaddexp(0, -margins)
        )
        penalties = CALIBRATION_PENALTY * ((grid - prior) ** 2 + weight**2) / 2
        return penalties - np.log(likelihoods) @ counts

    # Search only non-positive weights, so length can lower a score but never raise it.
    weights = grid[grid <= 0]
    weight_index, offset_index = divmod(
        np.argmin(list(map(compute_losses, weights))), len(grid)
    )
    offset = grid[offset_index] - weights[weight_index] * mean_log_length
    return replace(
        tagger, offset=float(offset), length_weight=float(weights[weight_index])
    )


def _shift_log_odds(probs: np.ndarray, offset: float | np.ndarray) -> np.ndarray:
    """Return the probabilities after adding `offset` to their log odds."""
    weighted = probs * np.exp(offset)
    return weighted / (weighted + (1 - probs))


def _collect_value_counts(df: DataFrame) -> pa.Table:
    return df.groupBy("value").count().toArrow().sort_by("value")
