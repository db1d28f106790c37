"""Join two blocks of shingle sets by similarity: multi-match prefix filtering, then verification.

A set's `tokens` are the shingles it shares with at least one other set, ordered rarest first. Its
`size` is its total shingle count. See `jaccard_join` for how the prefixes are defined.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fundwright.llm.arrays import lengths_to_offsets, concat_ranges, row_sums

LINK_SCHEMA = "a long, b long, intersection long, union long"


def find_links_in_cell(cell: pa.Table, percent: int, all_pairs: bool) -> pa.Table:
    """Link probe rows in `cell` to smaller indexed rows with Jaccard similarity >= `percent`%.

    Unless `all_pairs` is set, pairs already in the same connected component are skipped. Components
    are initialized from `label` and merged as links are found.
    """
    index = PrefixIndex(cell, percent)
    ids, sizes = index.ids, index.sizes
    labels = cell["label"].to_numpy().copy()
    links = [np.empty((4, 0), np.int64)]

    def verify_candidates(probe: int, candidates: np.ndarray) -> np.ndarray:
        intersection = index.intersections(probe, candidates)
        union = sizes[probe] + sizes[candidates] - intersection
        is_similar = 100 * intersection >= percent * union
        pairs = np.stack(
            (ids[candidates], np.full_like(union, ids[probe]), intersection, union)
        )
        matches = np.flatnonzero(is_similar)
        if not all_pairs:
            matches = matches[
                np.unique(labels[candidates[matches]], return_index=True)[1]
            ]
            labels[np.isin(labels, labels[candidates[matches]])] = labels[probe]
        return pairs[:, matches]

    for probe in np.flatnonzero(index.is_probe):
        candidates = index.candidates(probe)
        if not all_pairs:
            # One link merges a whole component, so verify each component's best candidate first.
            candidates = candidates[labels[candidates] != labels[probe]]
            best_indices = np.unique(labels[candidates], return_index=True)[1]
            links.append(verify_candidates(probe, candidates[best_indices]))
            candidates = np.delete(candidates, best_indices)
            candidates = candidates[labels[candidates] != labels[probe]]
        if len(candidates):
            links.append(verify_candidates(probe, candidates))
    return pa.table(list(np.hstack(links)), ["a", "b", "intersection", "union"])


class PrefixIndex:
    """An inverted index over the prefixes of a cell's non-probe rows."""

    def __init__(self, cell: pa.Table, percent: int) -> None:
        self.percent = percent
        self.ids, self.sizes, self.is_probe, self._matches, self._probe_lengths = (
            cell[name].to_numpy()
            for name in ("id", "size", "is_probe", "matches", "probe_length")
        )
        self._bounds = lengths_to_offsets(
            pc.list_value_length(cell["tokens"]).to_numpy()
        )
        encoded = pc.list_flatten(cell["tokens"]).combine_chunks().dictionary_encode()
        self._tokens = encoded.indices.to_numpy()
        self._is_marked = np.zeros(len(encoded.dictionary), bool)

        indexed_rows = np.flatnonzero(~self.is_probe)
        lengths = cell["index_length"].to_numpy()[indexed_rows]
        prefix_tokens = self._tokens[concat_ranges(self._bounds[indexed_rows], lengths)]
        order = np.argsort(prefix_tokens, kind="stable")
        self._lists = lengths_to_offsets(
            np.bincount(prefix_tokens, minlength=len(self._is_marked))
        )
        self._holders = np.repeat(indexed_rows, lengths)[order]
        # A level-n entry is part of the prefix only for probes that require at least n matches.
        self._levels = concat_ranges(
            1 - cell["index_slack"].to_numpy()[indexed_rows], lengths
        )[order]

    def candidates(self, probe: int) -> np.ndarray:
        """Return the smaller rows that pass the prefix and size filters, most matches first."""
        probe_size = self.sizes[probe]
        min_matches = self._matches[probe]
        prefix = self._tokens_of(probe)[: self._probe_lengths[probe]]
        entries = concat_ranges(
            self._lists[prefix], self._lists[prefix + 1] - self._lists[prefix]
        )
        match_counts = np.bincount(
            self._holders[entries[self._levels[entries] <= min_matches]]
        )
        rows = np.flatnonzero(match_counts >= min_matches)
        sizes = self.sizes[rows]
        is_smaller = (sizes < probe_size) | (
            (sizes == probe_size) & (self.ids[rows] < self.ids[probe])
        )
        rows = rows[is_smaller & (100 * sizes >= self.percent * probe_size)]
        return rows[np.argsort(-match_counts[rows], kind="stable")]

    def intersections(self, probe: int, rows: np.ndarray) -> np.ndarray:
        """Return the number of shingles that each of `rows` shares with the probe."""
        lengths = self._bounds[rows + 1] - self._bounds[rows]
        self._is_marked[self._tokens_of(probe)] = True
        is_shared = self._is_marked[
            self._tokens[concat_ranges(self._bounds[rows], lengths)]
        ]
        self._is_marked[self._tokens_of(probe)] = False
        return row_sums(is_shared, lengths_to_offsets(lengths))

    def _tokens_of(self, row: int) -> np.ndarray:
        return self._tokens[self._bounds[row] : self._bounds[row + 1]]
