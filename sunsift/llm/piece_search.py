"""Vectorized Viterbi search that segments words into vocabulary pieces.

For a unigram model, the best path has the highest total score. A BPE model's scores only define
merge priority. Its segmentation is the unique path on which no adjacent pieces would have been
merged across their boundary (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023),
so for BPE the search scores all other transitions as negative infinity.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from itertools import pairwise

import numpy as np

from sunsift.llm.characters import HASH_BASE, mix_hashes

NO_PIECE = -1
_PAIR_CACHE_SIZE = 1 << 18


class PieceSearch:
    """Viterbi segmenter. ``ids`` maps each normal piece's text to its index in ``scores``."""

    def __init__(
        self, ids: Mapping[str, int], scores: np.ndarray, unknown_id: int, is_bpe: bool
    ) -> None:
        self.unknown_id = unknown_id
        self.longest = max(map(len, ids))
        piece_ids = np.fromiter(ids.values(), np.int32)
        # Each lookup table has a trailing sentinel entry for NO_PIECE.
        self.scores = np.append(scores, -np.inf)
        self._lengths = np.ones(len(self.scores), np.int64)
        self._lengths[piece_ids] = list(map(len, ids))
        self._hashes = np.zeros(len(self.scores), np.uint64)
        self._hashes[piece_ids] = np.fromiter(map(_hash_piece, ids), np.uint64)
        self._powers = HASH_BASE ** self._lengths.astype(np.uint64)
        self._sorted_ids = piece_ids[np.argsort(self._hashes[piece_ids])]
        self._sorted_keys = self._hashes[self._sorted_ids]
        self._merges = _MergeOrder(self, ids) if is_bpe else None

    def cut(self, code_points: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Segment concatenated words, returning the piece ending at each code point, if any."""
        pieces = np.full(len(code_points), NO_PIECE, np.int32)
        lengths = np.diff(offsets)
        for length in np.unique(lengths):
            indices = np.arange(length)[:, None] + offsets[:-1][lengths == length]
            pieces[indices] = self._trace_back(self._last_pieces(code_points[indices]))
        return pieces

    def joined(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the piece id of each pair's concatenation, or ``NO_PIECE`` if there is none."""
        return self._find(
            self._hashes[left] * self._powers[right] + self._hashes[right]
        )

    def _find(self, hashes: np.ndarray) -> np.ndarray:
        indices = self._sorted_keys[:-1].searchsorted(hashes)
        return np.where(
            self._sorted_keys[indices] == hashes, self._sorted_ids[indices], NO_PIECE
        )

    def _last_pieces(self, words: np.ndarray) -> np.ndarray:
        """Return backpointers: the last piece on each prefix's best path, one column per word."""
        length, num_words = words.shape
        chars = words.astype(np.uint64) + 1
        columns = np.arange(num_words)
        hashes = np.zeros((length, num_words), np.uint64)
        best_scores = np.zeros((length + 1, num_words))
        backpointers = np.full((length + 1, num_words), self.unknown_id, np.int32)
        for end in range(1, length + 1):
            starts = slice(max(end - self.longest, 0), end)
            hashes[starts] = hashes[starts] * HASH_BASE + chars[end - 1]
            pieces = self._find(hashes[starts])
            pieces[-1, pieces[-1] == NO_PIECE] = self.unknown_id
            totals = best_scores[starts] + self.scores[pieces]
            if self._merges:
                valid = totals > -np.inf
                totals[valid] += self._merges.penalties(
                    backpointers[starts][valid], pieces[valid]
                )
            best = totals.argmax(axis=0)
            best_scores[end], backpointers[end] = (
                totals[best, columns],
                pieces[best, columns],
            )
        return backpointers[1:]

    def _trace_back(self, backpointers: np.ndarray) -> np.ndarray:
        path = np.full_like(backpointers, NO_PIECE)
        columns = np.arange(backpointers.shape[1])
        ends = np.full(len(columns), len(backpointers) - 1)
        while len(columns):
            pieces = path[ends, columns] = backpointers[ends, columns]
            ends = ends - self._lengths[pieces]
            ends, columns = ends[ends >= 0], columns[ends >= 0]
        return path


class _MergeOrder:
    """BPE merge history per piece: each merge's score and the first and last parts before it."""

    def __init__(self, search: PieceSearch, ids: Mapping[str, int]) -> None:
        self._search = search
        shape = (len(search.scores), search.longest)
        self._next_score = np.full(shape, -np.inf)
        self._first_part = np.full(shape, NO_PIECE, np.int32)
        self._last_part = np.full(shape, NO_PIECE, np.int32)
        scores = {
            piece: float(search.scores[piece_id]) for piece, piece_id in ids.items()
        }
        for piece, piece_id in ids.items():
            parts = list(piece)
            for step in range(len(piece)):
                self._first_part[piece_id, step] = ids.get(parts[0], NO_PIECE)
                self._last_part[piece_id, step] = ids.get(parts[-1], NO_PIECE)
                pair_scores = [
                    scores.get(left + right, -np.inf) for left, right in pairwise(parts)
                ]
                if max(pair_scores, default=-np.inf) == -np.inf:
                    break
                best_idx = pair_scores.index(max(pair_scores))
                self._next_score[piece_id, step] = pair_scores[best_idx]
                parts[best_idx : best_idx + 2] = [parts[best_idx] + parts[best_idx + 1]]
            if len(parts) > 1:
                search.scores[piece_id] = -np.inf
        self._pairs = np.full(_PAIR_CACHE_SIZE, -1)
        self._penalties = np.zeros(_PAIR_CACHE_SIZE)

    def penalties(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return 0 for pairs that can be adjacent in BPE output, otherwise negative infinity."""
        pairs = left.astype(np.int64) << 32 | right
        slots = mix_hashes(pairs.view(np.uint64)) % _PAIR_CACHE_SIZE
        penalties = self._penalties[slots]
        misses = self._pairs[slots] != pairs
        if misses.any():
            penalties[misses] = np.where(
                self._merge_across(left[misses], right[misses]), -np.inf, 0
            )
            self._pairs[slots[misses]], self._penalties[slots[misses]] = (
                pairs[misses],
                penalties[misses],
            )
        return penalties

    def _merge_across(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check whether BPE would merge across each pair's boundary.

        Replays both pieces' merges in descending score order, leftmost first on ties.
        """
        search = self._search
        merged = np.zeros(len(left), bool)
        left_step, right_step = np.zeros((2, len(left)), np.int64)
        active = np.flatnonzero(
            (left != search.unknown_id) & (right != search.unknown_id)
        )
        while len(active):
            left_idx = (left[active], left_step[active])
            right_idx = (right[active], right_step[active])
            left_score = self._next_score[left_idx]
            right_score = self._next_score[right_idx]
            boundary_piece = search.joined(
                self._last_part[left_idx], self._first_part[right_idx]
            )
            boundary_score = search.scores[boundary_piece]
            merged[active] = (boundary_score > left_score) & (
                boundary_score >= right_score
            )
            left_step[active] += left_score >= right_score
            right_step[active] += left_score < right_score
            active = active[
                ~merged[active] & (np.maximum(left_score, right_score) > -np.inf)
            ]
        return merged


def _hash_piece(piece: str) -> int:
    return reduce(
        lambda acc, char: (acc * int(HASH_BASE) + ord(char) + 1) % (1 << 64), piece, 0
    )
