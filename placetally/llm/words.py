"""Word representations for text batches, so expensive operations run once per distinct word."""

import sys
import unicodedata
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from placetally.llm.arrays import (
    from_bytes,
    list_lengths,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    runs,
)

MEMO_BYTES = 32_000_000
# Each cache call copies all cached words, so use much larger slices to amortize the cost.
MEMO_SLICE_BYTES = 3_000_000
# First code point of the Chinese, Japanese and Korean (CJK) scripts.
FIRST_UNSPACED = 0x2E80
SPACE = ord(" ")
HASH_BASE = 0x9E3779B97F4A7C15
# Characters processed per batch, sized to fit in the CPU cache.
FOLD_BATCH_SIZE = 16_384
# Covers all but extremely long words, so powers of the hash base are computed only once.
NUM_CACHED_POWERS = 350_000
_POSITION_MASK = 2**29 - 1


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words: ``codes`` indexes ``vocabulary``; ``counts`` is words per text."""

    vocabulary: pa.Array
    codes: np.ndarray
    counts: np.ndarray

    @classmethod
    def from_lists(cls, word_lists: pa.ListArray) -> "Words":
        """Encode one word list per text, dropping empty words and treating null lists as empty."""
        words = word_lists.flatten()
        is_nonempty = pc.binary_length(words).to_numpy() > 0
        encoded = words.dictionary_encode()
        codes = encoded.indices.to_numpy()[is_nonempty]
        return cls(
            encoded.dictionary, codes, row_sums(is_nonempty, list_lengths(word_lists))
        )

    @classmethod
    def split(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace without normalizing the words."""
        return cls.from_lists(pc.ascii_split_whitespace(texts))

    def substitute(self, replacements: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """Map words to their ``replacements``; return the flattened values and counts per text."""
        replaced = replacements.take(self.codes)
        return replaced.flatten().to_numpy(), row_sums(
            list_lengths(replaced), self.counts
        )


@dataclass(frozen=True)
class FoldedWords:
    """Words normalized to ignore case, punctuation, spacing and digit values.

    A word is a run of letters and digits, or a single character of a script written without
    spaces. ``letters`` holds the code points and ``starts`` holds each word's offset into them.
    """

    letters: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    counts: np.ndarray

    @classmethod
    def split(cls, texts: Sequence[str]) -> "FoldedWords":
        code_points = np.frombuffer(
            " ".join([*texts, ""]).encode("utf-32-le"), np.uint32
        )
        table = _folding_table(int(code_points.max(initial=0)).bit_length())
        letters = np.empty_like(code_points)
        for start in range(0, len(code_points), FOLD_BATCH_SIZE):
            batch = slice(start, start + FOLD_BATCH_SIZE)
            table.take(code_points[batch], out=letters[batch], mode="wrap")
        is_letter = letters > 0
        can_join = is_letter & (letters < FIRST_UNSPACED)
        continues_word = np.zeros(len(letters) + 1, bool)
        continues_word[1:-1] = can_join[:-1] & can_join[1:]
        starts = np.flatnonzero(is_letter & ~continues_word[:-1])
        lengths = np.flatnonzero(is_letter & ~continues_word[1:]) + 1 - starts
        text_starts = lengths_to_offsets(
            np.fromiter(map(len, texts), np.int64, len(texts)) + 1
        )
        return cls(
            letters, starts, lengths, np.diff(np.searchsorted(starts, text_starts))
        )

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit polynomial hash of each word using prefix sums over the code points."""
        sums = np.empty(len(self.starts), np.uint64)
        for first_word, count in zip(*runs(self.starts // FOLD_BATCH_SIZE)):
            batch = slice(first_word, first_word + count)
            start = self.starts[first_word]
            starts = self.starts[batch] - start
            last_indices = starts + self.lengths[batch] - 1
            size = last_indices[-1] + 1
            powers, inverse_powers = (
                _get_cached_hash_powers()
                if size <= NUM_CACHED_POWERS
                else _compute_hash_powers(size)
            )
            terms = self.letters[start : start + size].astype(np.uint64)
            terms *= powers[:size]
            # Separators are zero, so they do not contribute to the prefix sum.
            shifted_hashes = terms.cumsum().take(last_indices)
            shifted_hashes[1:] = shifted_hashes[1:] - shifted_hashes[:-1]
            sums[batch] = shifted_hashes * inverse_powers.take(starts)
        return mix64(sums)

    def spaced(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the code points with a space after each word, and their count per text."""
        ends = self.starts + self.lengths
        keep_mask = self.letters > 0
        word_starts = lengths_to_offsets(self.lengths + 1)
        # If every word is followed by a separator, its position can be reused for the space.
        if (ends[:-1] == self.starts[1:]).any():
            code_points = self.letters[concat_ranges(self.starts, self.lengths + 1)]
        else:
            keep_mask[1:] = keep_mask[1:] | keep_mask[:-1]
            code_points = self.letters[keep_mask]
        code_points[word_starts[1:] - 1] = SPACE
        return code_points, np.diff(word_starts[lengths_to_offsets(self.counts)])

    def texts(self) -> list[str]:
        """Return each text's words joined by single spaces."""
        code_points, lengths = self.spaced()
        decoded = str(code_points, "utf-32-le")
        return [
            decoded[start : end - 1] if end else ""
            for start, end in pairwise(lengths_to_offsets(lengths).tolist())
        ]


def to_strings(texts: pa.Array) -> list[str]:
    """Convert to Python strings, mapping nulls to empty strings and replacing invalid UTF-8."""
    raw = texts.cast(pa.large_binary()).fill_null(b"").to_numpy(zero_copy_only=False)
    return [text.decode(errors="replace") for text in raw]


def _compute_hash_powers(count: int) -> list[np.ndarray]:
    """Compute the first ``count`` powers of the hash base and of its modular inverse."""
    bases = (HASH_BASE, pow(HASH_BASE, -1, 2**64))
    return [np.cumprod(np.full(count, base, np.uint64)) for base in bases]


@cache
def _get_cached_hash_powers() -> list[np.ndarray]:
    return _compute_hash_powers(NUM_CACHED_POWERS)


@cache
def _folding_table(bits: int) -> np.ndarray:
    """Build a normalization table for code points below ``2**bits``. Separators map to 0."""

    def fold(character: str) -> int:
        category = unicodedata.category(character)
        if category == "Nd":
            return ord("0")
        return ord(character.lower()[0]) if category[0] in "LMN" else 0

    return np.array(
        [fold(chr(i)) for i in range(min(2**bits, sys.maxunicode + 1))], np.uint32
    )


class WordCache:
    """A size-bounded cache of the per-word results of a vectorized function.

    When full, it evicts the most recently added half, since common words tend to appear first.
    """

    def __init__(
        self, function: Callable[[pa.Array], pa.Array], max_bytes: int = MEMO_BYTES
    ) -> None:
        self._function = function
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.string())
        self._results = function(self._words)
        # Sorted keys that pack each word's hash (high bits) and cache position (low bits).
        self._keys = np.empty(0, np.int64)

    def __call__(self, distinct_words: pa.Array) -> pa.Array:
        words = distinct_words.cast(pa.string())
        while (
            len(self._words)
            and self._words.nbytes + self._results.nbytes > self._max_bytes
        ):
            half = len(self._words) // 2
            self._words, self._results = self._words[:half], self._results[:half]
            self._keys = self._keys[self._keys & _POSITION_MASK < half]
        hashes = _byte_hashes(words) & ~_POSITION_MASK
        positions = self._places_of(words, hashes)
        is_new = positions < 0
        new_words = words.filter(is_new)
        positions[is_new] = len(self._words) + np.arange(len(new_words))
        self._results = pa.concat_arrays([self._results, self._function(new_words)])
        self._words = pa.concat_arrays([self._words, new_words])
        new_keys = np.sort((hashes | positions)[is_new])
        self._keys = np.insert(self._keys, self._keys.searchsorted(new_keys), new_keys)
        return self._results.take(positions)

    def _places_of(self, words: pa.Array, hashes: np.ndarray) -> np.ndarray:
        """Return cache positions, with -1 for a miss or a hash collision with an earlier word."""
        positions = np.full(len(words), -1)
        if len(self._keys):
            lookup_keys = np.sort(hashes | np.arange(len(words)))
            candidate_keys = self._keys.take(
                self._keys.searchsorted(lookup_keys & ~_POSITION_MASK), mode="clip"
            )
            positions[lookup_keys & _POSITION_MASK] = candidate_keys & _POSITION_MASK
            is_mismatch = pc.not_equal(self._words.take(positions), words)
            positions[is_mismatch.to_numpy(zero_copy_only=False)] = -1
        return positions


def _byte_hashes(words: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each word, reading it in 8-byte chunks."""
    content, lengths = from_bytes(words, np.uint8)
    windows = sliding_window_view(np.append(content, np.zeros(8, np.uint8)), 8).view(
        "<u8"
    )[:, 0]
    chunk_counts = (lengths + 7) // 8
    offsets = 8 * concat_ranges(0, chunk_counts)
    excess_bits = 8 * (offsets + 8 - np.repeat(lengths, chunk_counts)).clip(0)
    chunks = windows[
        np.repeat(lengths_to_offsets(lengths)[:-1], chunk_counts) + offsets
    ] << excess_bits.view(np.uint64)
    return row_sums(
        mix64(chunks + offsets.view(np.uint64) * HASH_BASE), chunk_counts
    ).view(np.int64)
