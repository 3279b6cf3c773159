"""A greedy upper bound on edit distance that confirms near-duplicates without a DP table.

Two lines are scanned together. At a mismatch, a short span is replaced, up to where they match
again. The scan runs on UTF-8 bytes, which is safe as a span never has fewer bytes than characters.
"""

from collections.abc import Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from placetally.llm.arrays import lengths_to_offsets

PAIRS_PER_BATCH = 16_384
_STRIDE = 64
# Bytes skipped in one line at a mismatch, and the skips to try in the other, most likely first.
_MAX_SKIP = 12
_SKIP_SEARCH_ORDER = np.array(
    sorted(range(2 * _MAX_SKIP + 1), key=lambda skip: abs(skip - _MAX_SKIP))
)


class LinePairBuffer:
    """Lines packed into a contiguous byte buffer for vectorized pairwise comparison."""

    def __init__(self, lines: Sequence[str]) -> None:
        encoded = [line.encode() for line in lines]
        self._starts = lengths_to_offsets(
            np.fromiter(map(len, encoded), np.int64, len(lines))
        )
        buffer = np.frombuffer(b"".join([*encoded, bytes(2 * _STRIDE)]), np.uint8)
        self._stretches = sliding_window_view(buffer, _STRIDE)
        words = sliding_window_view(buffer, 8).view(np.uint64)[:, 0]
        self._octets = sliding_window_view(words, len(_SKIP_SEARCH_ORDER))

    def surely_within(self, pairs: np.ndarray, edit_budget: np.ndarray) -> np.ndarray:
        """Flag the pairs confirmed to be within ``edit_budget``. False negatives are possible."""
        confirmed, active = np.zeros(len(edit_budget), bool), np.arange(
            len(edit_budget)
        )
        cursors, ends = self._starts[pairs], self._starts[pairs + 1]
        while len(active):
            mismatches = self._stretches[cursors[0]] != self._stretches[cursors[1]]
            mismatches[:, -1] = True
            match_lengths = np.minimum(
                mismatches.argmax(axis=1), (ends - cursors).min(axis=0)
            )
            cursors += match_lengths
            remaining = ends - cursors
            within_budget = remaining.max(axis=0) <= edit_budget
            confirmed[active[within_budget]] = True

            diverged = np.flatnonzero(match_lengths < _STRIDE - 1)
            skip = np.minimum(remaining[0, diverged], _MAX_SKIP)
            is_realigned = (
                self._octets[cursors[1, diverged]]
                == self._octets[cursors[0, diverged], skip, None]
            )
            other_skip = _SKIP_SEARCH_ORDER[
                is_realigned.take(_SKIP_SEARCH_ORDER, axis=1).argmax(axis=1)
            ]
            skips = np.stack([skip, np.minimum(other_skip, remaining[1, diverged])])
            cursors[:, diverged] += skips
            edit_budget = edit_budget.copy()
            edit_budget[diverged] -= skips.max(axis=0)
            undecided = np.flatnonzero(
                ~within_budget & (abs(np.subtract(*(ends - cursors))) <= edit_budget)
            )
            active, edit_budget, cursors, ends = (
                arr.take(undecided, -1) for arr in (active, edit_budget, cursors, ends)
            )
        return confirmed
