"""Streaming Viterbi segmentation of text into the pieces of a SentencePiece vocabulary.

For a unigram vocabulary, the best path maximizes the sum of piece scores. A BPE vocabulary has
merge ranks instead, which cannot meaningfully be summed. A sequence is a valid BPE tokenization if
and only if re-encoding each adjacent pair on its own gives the same pair (Berglund and van der
Merwe, "Formalizing BPE tokenization", 2023). Allowing only these transitions leaves one path to
each boundary, so the same lattice yields the ids the vocabulary's language model was trained on.
"""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Iterable, Iterator, Mapping
from sys import intern

MAX_CACHED_PAIRS = 1_000_000


class Lattice:
    """Vocabulary pieces and their scores, indexed for left-to-right segmentation."""

    def __init__(self, scores: Mapping[str, float], is_bpe: bool) -> None:
        self.scores, self.is_bpe = scores, is_bpe
        self.longest = max(map(len, scores))
        # Match SentencePiece's penalty for unknown characters, relative to the rarest piece.
        self.unknown_score = min(scores.values()) - 10
        prefixes = {piece[:end] for piece in scores for end in range(len(piece) + 1)}
        # Cache of BPE pair checks: piece -> previous piece -> whether the pair is valid.
        self._follows: dict[str, dict[str, bool]] = {
            intern(piece): {} for piece in scores
        }
        self._pairs_tried = 0
        self._pieces_ending = {
            text: tuple(
                intern(text[i:]) for i in range(len(text)) if text[i:] in scores
            )
            for text in prefixes
        }

    def segment(self, characters: Iterable[str]) -> Iterator[str]:
        """Yield the pieces of the best path incrementally, once later input cannot change them.

        The window is the longest suffix of the input so far that is a prefix of some piece. Only
        paths ending at a boundary in the window survive. Every `longest` characters they are
        backtracked, and the pieces before their convergence point are emitted and dropped from
        the buffer. An out-of-vocabulary character is yielded by itself.
        """
        get_pieces = self._pieces_ending.get
        pair_cache = self._follows
        max_len = self.longest
        window, path_scores = "", deque([0.0], max_len)
        # The last piece on the best path to each boundary since the last emitted piece.
        backpointers = [""]
        for pos, char in enumerate(characters, 1):
            window += char
            while (pieces := get_pieces(window)) is None:
                window = window[1:]
            if self.is_bpe:
                for piece in pieces:
                    prev_piece = backpointers[-len(piece)]
                    is_valid = pair_cache[piece].get(prev_piece)
                    if (
                        is_valid
                        or is_valid is None
                        and self._try_pair(prev_piece, piece)
                    ):
                        break
                else:
                    piece = char
            else:
                piece = self._likeliest(pieces, char, path_scores)
            backpointers.append(piece)
            if pos % max_len == 0 and (
                end := _find_convergence_point(backpointers, len(window))
            ):
                yield from _backtrack_path(backpointers, end)
                del backpointers[:end]
        yield from _backtrack_path(backpointers, len(backpointers) - 1)

    def _likeliest(
        self, pieces: Iterable[str], char: str, path_scores: deque[float]
    ) -> str:
        """Return the last piece of the best path to a new boundary and append that path's score."""
        best_piece, best_score = char, -math.inf
        for piece in pieces if char in self.scores else [*pieces, char]:
            score = path_scores[-len(piece)] + self.scores.get(
                piece, self.unknown_score
            )
            if score > best_score:
                best_piece, best_score = piece, score
        path_scores.append(best_score)
        return best_piece

    def _try_pair(self, left: str, right: str) -> bool:
        self._pairs_tried += 1
        if self._pairs_tried % MAX_CACHED_PAIRS == 0:
            for cached_pairs in self._follows.values():
                cached_pairs.clear()
        is_valid = self._follows[right][left] = self._survive_merging(left, right)
        return is_valid

    def _survive_merging(self, left: str, right: str) -> bool:
        """Check whether BPE (best merge first, leftmost on ties) yields exactly these pieces."""
        symbols = list(left + right)
        get_score = self.scores.get
        while merge_scores := [
            get_score(a + b, -math.inf) for a, b in zip(symbols, symbols[1:])
        ]:
            if (best_score := max(merge_scores)) == -math.inf:
                break
            i = merge_scores.index(best_score)
            symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
        return symbols == ([left, right] if left else [right])


def _find_convergence_point(backpointers: list[str], window_size: int) -> int:
    """Return the last boundary shared by all paths that end in the window."""
    surviving = set(range(len(backpointers) - 1 - window_size, len(backpointers)))
    while len(surviving) > 1:
        last = max(surviving)
        surviving.remove(last)
        surviving.add(last - len(backpointers[last]))
    return surviving.pop()


def _backtrack_path(backpointers: list[str], boundary: int) -> list[str]:
    path = []
    while boundary:
        path.append(backpointers[boundary])
        boundary -= len(path[-1])
    return path[::-1]
