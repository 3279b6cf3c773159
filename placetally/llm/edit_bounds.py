"""A q-gram lower bound on edit distance, computed for one line against 64 at once.

With two lines centre-aligned, k edits shift no character by more than k / 2. A q-gram with no match
in the other line within that band must contain an edit, and non-overlapping ones need an edit each.
This prunes most lines that merely quote the same passage, with no false negatives.
"""

from collections.abc import Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from placetally.llm.arrays import lengths_to_offsets

LINES_PER_BATCH = 64
CHARS_PER_BATCH = 1_000_000
# In longer lines, most trigrams match within the band by chance.
LONG_LINE_CHARS = 1_500
_HASH_BITS = 12
_NO_QGRAM = 2**_HASH_BITS
_ZONES_PER_BAND = 3
_MAX_ZONES = 32
_MAX_ROUNDS = 64


def edit_distance_lower_bounds(
    longer: Sequence[str], shorter: Sequence[str], max_edits: int
) -> np.ndarray:
    """Return a lower bound on each pair's distance, valid if that is at most ``max_edits``.

    The result has one row per longer line. ``shorter`` may hold at most ``LINES_PER_BATCH`` lines.
    """
    max_length = max(map(len, [*longer, *shorter]))
    qgram_size = 3 if max_length <= LONG_LINE_CHARS else 4
    width = (max_length // qgram_size + 1) * qgram_size
    zone_width = max((max_edits // 2 + 1) // _ZONES_PER_BAND, width // _MAX_ZONES) + 1
    zones = np.arange(width) // zone_width
    zone_offsets = zones * (_NO_QGRAM + 1)

    # One bitset per zone and hash, with a bit for each of the shorter lines.
    present = np.zeros((zones[-1] + 1, _NO_QGRAM + 1), np.uint64)
    for bit, slots in enumerate(
        _centred_qgram_hashes(shorter, qgram_size, width) + zone_offsets
    ):
        present.ravel()[slots] |= np.uint64(1 << bit)
    in_band = present.copy()
    for step in range(1, _ZONES_PER_BAND + 1):
        in_band[step:] |= present[:-step]
        in_band[:-step] |= present[step:]
    missing = np.invert(in_band, out=in_band)
    missing[:, _NO_QGRAM] = 0

    bounds = []
    batch_size = CHARS_PER_BATCH // width + 1
    for start in range(0, len(longer), batch_size):
        hashes = _centred_qgram_hashes(
            longer[start : start + batch_size], qgram_size, width
        )
        bounds.append(
            _count_non_overlapping(
                missing.take(hashes.T.copy() + zone_offsets[:, None]), qgram_size
            )
        )
    return np.concatenate(bounds)[:, : len(shorter)]


def _centred_qgram_hashes(
    lines: Sequence[str], qgram_size: int, width: int
) -> np.ndarray:
    """Hash the q-grams at ``width`` positions centred on the middle of each line."""
    lengths = np.fromiter(map(len, lines), np.int64, len(lines))
    padding = " " * (width + qgram_size)
    code_points = np.frombuffer(
        "".join([padding, *lines, padding]).encode("utf-32-le"), np.uint32
    )
    hashes = np.zeros(len(code_points) - qgram_size, np.uint32)
    for i in range(qgram_size):
        hashes += code_points[i : i - qgram_size]
        hashes *= np.uint32(0x9E3779B1)
    hashes = (hashes >> 32 - _HASH_BITS).astype(np.uint16)
    left_pad = (width - lengths) // 2
    centred = sliding_window_view(hashes, width)[
        lengths_to_offsets(lengths)[:-1] + len(padding) - left_pad
    ]
    positions = np.arange(width, dtype=np.uint32) - left_pad.astype(np.uint32)[:, None]
    centred[
        positions >= (lengths - qgram_size + 1).clip(0).astype(np.uint32)[:, None]
    ] = _NO_QGRAM
    return centred


def _count_non_overlapping(mismatches: np.ndarray, qgram_size: int) -> np.ndarray:
    """Count mismatches that are at least ``qgram_size`` rows apart, per column and bit.

    Long columns are split into chunks that are counted together. Each split loses at most one.
    """
    width, n_columns = mismatches.shape
    n_chunks = -(-width // (qgram_size * _MAX_ROUNDS))
    padding = np.zeros((-width % (qgram_size * n_chunks), n_columns), np.uint64)
    rounds = np.concatenate([mismatches, padding]).reshape(
        n_chunks, -1, qgram_size, n_columns
    )
    rounds[:-1, -1, 1:] = 0
    rounds = rounds.transpose(1, 2, 0, 3).reshape(-1, qgram_size, n_chunks * n_columns)
    # A round counts at most one mismatch: the first at or after the previous round's offset.
    eligible = ~np.zeros(rounds.shape[1:], np.uint64)
    counted = np.empty((len(rounds), n_chunks * n_columns), np.uint64)
    for rows, selected in zip(rounds, counted):
        eligible &= rows
        for i in range(1, qgram_size):
            eligible[i] |= eligible[i - 1]
        selected[:] = eligible[-1]
        eligible |= ~selected
    bits = np.unpackbits(counted.view(np.uint8), axis=1, bitorder="little")
    totals = bits.sum(axis=0, dtype=np.uint8).reshape(
        n_chunks, n_columns, LINES_PER_BATCH
    )
    return totals.sum(axis=0, dtype=np.int32)
