"""Levenshtein similarity of strings, measured in Unicode code points."""

from collections.abc import Iterator, Sequence
from itertools import groupby

import numpy as np

from placetally.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    runs,
)
from placetally.llm.edit_bounds import LINES_PER_BATCH, edit_distance_lower_bounds
from placetally.llm.edit_scripts import PAIRS_PER_BATCH, LinePairBuffer
from placetally.llm.hamming import merge_groups

CHARS_PER_BATCH = 2_000_000
# Below this many pairs, comparing them one at a time is faster.
MIN_PAIRS_PER_BATCH = 8
# Below this many characters in total, comparing pairs is faster than pruning them by lower bound.
MIN_CHARS_FOR_BOUNDS = 50_000
MAX_PENDING_PAIRS = 200_000
# Smaller batches do not justify their own DP table, and are deferred to join similar-length pairs.
MIN_LOOKAHEAD_PAIRS = 256
# In larger tiles, an edge saves enough comparisons to be worth recomputing.
SMALL_TILE_ROWS = 8
MAX_ALL_PAIRS_TILE_ROWS = 24
_WORD_BITS = 64
_ALPHABET_SIZE = 256
# Number of DP columns to process before dropping resolved pairs from the batch.
_STEPS_PER_ROUND = 32
_SINGLE_PAIR_STEPS_PER_ROUND = 128


def cluster_similar_lines(
    tiles: np.ndarray,
    lines: Sequence[str],
    min_similarity: float,
    coverage_masks: np.ndarray | None = None,
) -> np.ndarray:
    """Label each line with the first index in its tile's connected component of similar lines.

    A tile's lines must be contiguous. Pairs already connected are skipped. Pairs that share a bit
    in ``coverage_masks`` may be skipped too, as the caller guarantees they are compared elsewhere.
    """
    lengths = np.fromiter(map(len, lines), np.int64, len(lines))
    keys = parent_indices(runs(tiles)[1]) << 32 | lengths
    order = np.argsort(keys)
    lines, lengths, keys = (
        [lines[i] for i in order.tolist()],
        lengths[order],
        keys[order],
    )
    coverage_masks = (
        np.zeros(len(lines), np.uint64)
        if coverage_masks is None
        else coverage_masks[order]
    )
    allowed = ((1 - min_similarity) * lengths + 1e-9).astype(np.int64)
    # Length filter: each line's candidates range from this index up to the line itself.
    window_starts = np.searchsorted(keys, keys - allowed)
    rows = np.arange(len(lines))
    roots = np.arange(len(lines))
    pair_buffer = LinePairBuffer(lines)

    def drop_connected(pairs: np.ndarray) -> np.ndarray:
        return pairs[:, roots[pairs[0]] != roots[pairs[1]]]

    def merge_near_duplicates(pairs: np.ndarray) -> None:
        for start in range(0, pairs.shape[1], PAIRS_PER_BATCH):
            batch = drop_connected(pairs[:, start : start + PAIRS_PER_BATCH])
            confirmed = pair_buffer.surely_within(batch, allowed[batch[0]])
            roots[:] = merge_groups(roots, *batch[:, confirmed])

    def verify_and_merge(pairs: np.ndarray, min_pairs: int = 0) -> list[np.ndarray]:
        deferred = []
        for batch in map(
            drop_connected, _batches_by_length(drop_connected(pairs), lengths)
        ):
            if batch.shape[1] < min_pairs:
                deferred.append(batch)
            else:
                roots[:] = _union_similar_pairs(
                    roots, lines, batch, allowed, min_similarity
                )
        return deferred

    def merge_similar(pairs: np.ndarray) -> None:
        # For short lines, the DP table is faster than the greedy upper bound.
        merge_near_duplicates(pairs[:, lengths[pairs[0]] >= 2 * _WORD_BITS])
        verify_and_merge(pairs)

    def drop_covered(pairs: np.ndarray) -> np.ndarray:
        return pairs[:, coverage_masks[pairs[0]] & coverage_masks[pairs[1]] == 0]

    def find_candidate_pairs(shorter: np.ndarray) -> np.ndarray:
        longer = rows[
            shorter[0] + 2 : np.searchsorted(window_starts, shorter[-1], "right")
        ]
        if (roots[shorter] == roots[shorter[0]]).all():
            longer = longer[roots[longer] != roots[shorter[0]]]
        longer_2d = longer[:, None]
        is_candidate = (window_starts[longer_2d] <= shorter) & (shorter < longer_2d - 1)
        is_candidate &= (roots[longer_2d] != roots[shorter]) & (
            coverage_masks[longer_2d] & coverage_masks[shorter] == 0
        )
        row_mask = is_candidate.any(axis=1)
        longer = longer[row_mask]
        is_candidate = is_candidate[row_mask]
        # The longest line determines how loose the bound is, so compute it per length bucket.
        for first, count in zip(
            *runs((2 * np.log2(lengths[longer] + 1)).astype(np.int64))
        ):
            bucket, bucket_mask = (
                longer[first : first + count],
                is_candidate[first : first + count],
            )
            if (
                np.count_nonzero(bucket_mask) * lengths[bucket[-1]]
                >= MIN_CHARS_FOR_BOUNDS
            ):
                column_mask = bucket_mask.any(axis=0)
                sides = (
                    [lines[i] for i in side.tolist()]
                    for side in (bucket, shorter[column_mask])
                )
                bounds = edit_distance_lower_bounds(*sides, allowed[bucket[-1]])
                bucket_mask[:, column_mask] &= bounds <= allowed[bucket, None]
        left, right = np.nonzero(is_candidate)
        return np.stack([longer[left], shorter[right]])

    # Compare neighbours by length first, so near-duplicates connect and skip their other pairs.
    starts, sizes = runs(tiles)
    in_large_tile = np.repeat(sizes > SMALL_TILE_ROWS, sizes)
    successors = rows[in_large_tile & (window_starts < rows)]
    adjacent_pairs = np.stack([successors, successors - 1])
    merge_near_duplicates(adjacent_pairs)
    pending = verify_and_merge(drop_covered(adjacent_pairs), MIN_LOOKAHEAD_PAIRS)

    # Enumerate all pairs at once for tiles too small to benefit from lower-bound pruning.
    use_all_pairs = sizes <= MAX_ALL_PAIRS_TILE_ROWS
    n_candidates = (rows - in_large_tile - window_starts).clip(0) * np.repeat(
        use_all_pairs, sizes
    )
    pending.append(
        drop_covered(
            drop_connected(
                np.stack(
                    [
                        parent_indices(n_candidates),
                        concat_ranges(window_starts, n_candidates),
                    ]
                )
            )
        )
    )
    n_pending = sum(pairs.shape[1] for pairs in pending)
    for start, size in zip(starts[~use_all_pairs], sizes[~use_all_pairs]):
        if (roots[start : start + size] == start).all():
            continue
        for low in range(start, start + size - 2, LINES_PER_BATCH):
            pending.append(
                find_candidate_pairs(
                    rows[low : min(low + LINES_PER_BATCH, start + size)]
                )
            )
            n_pending += pending[-1].shape[1]
            if n_pending > MAX_PENDING_PAIRS:
                merge_similar(np.hstack(pending))
                pending, n_pending = [], 0
    if pending:
        merge_similar(np.hstack(pending))
    return merge_groups(rows, order, order[roots])


def _batches_by_length(pairs: np.ndarray, lengths: np.ndarray) -> Iterator[np.ndarray]:
    """Yield (longer, shorter) pairs in size-limited batches of similar line length."""
    pairs = pairs[:, np.argsort(lengths[pairs[0]], kind="stable")]
    n_words = lengths[pairs[0]] // _WORD_BITS + 1
    for first, count in zip(*runs(np.log2(n_words).astype(np.int64))):
        batch_ids = (
            lengths_to_offsets(n_words[first : first + count] * _WORD_BITS)[:-1]
            // CHARS_PER_BATCH
        )
        for start, size in zip(*runs(batch_ids)):
            yield pairs[:, first + start : first + start + size]


def _union_similar_pairs(
    roots: np.ndarray,
    lines: Sequence[str],
    pairs: np.ndarray,
    allowed: np.ndarray,
    min_similarity: float,
) -> np.ndarray:
    """Merge the components of each similar pair and return the updated ``roots``."""
    if pairs.shape[1] >= MIN_PAIRS_PER_BATCH:
        candidates, is_exact = _maybe_within(lines, pairs, allowed[pairs[0]])
        pairs = pairs[:, candidates]
        if is_exact:
            return merge_groups(roots, *pairs)
    for a, b in pairs.T.tolist():
        if roots[a] != roots[b] and is_similar(lines[a], lines[b], min_similarity):
            low, high = sorted((roots[a], roots[b]))
            roots[roots == high] = low
    return roots


def is_similar(a: str, b: str, min_similarity: float) -> bool:
    """Return whether 1 - (Levenshtein distance / longer length) is at least ``min_similarity``."""
    allowed = int((1 - min_similarity) * max(len(a), len(b)) + 1e-9)
    if abs(len(a) - len(b)) > allowed:
        return False
    return (
        _word_alignment_upper_bound(a, b) <= allowed
        or edit_distance(a, b, allowed) <= allowed
    )


def edit_distance(a: str, b: str, limit: int | None = None) -> int:
    """Return the Levenshtein distance, or some value above ``limit`` if it exceeds the limit.

    Uses Myers's bit-vector algorithm on arbitrary-precision integers. It computes only the band
    reachable within ``limit`` edits, and exits early once the limit is exceeded.
    """
    a, b = (a, b) if len(a) >= len(b) else (b, a)
    limit = len(a) if limit is None else limit
    distance = length_diff = len(a) - len(b)
    match_masks: dict[str, int] = {}
    # vp and vn hold the current DP column's +1 and -1 vertical deltas, from row low to row high.
    low = high = low_score = vp = vn = 0
    for start in range(0, len(b), _SINGLE_PAIR_STEPS_PER_ROUND):
        if distance > limit:
            break
        end = min(start + _SINGLE_PAIR_STEPS_PER_ROUND, len(b))
        shift = max(start - (limit - length_diff) // 2, 0) - low
        low_score += _prefix_delta(vp, vn, shift) + end - start
        low = low + shift
        vp = vp >> shift
        vn = vn >> shift
        new_chars = a[high : end + (limit + length_diff) // 2]
        match_masks = {
            char: shifted
            for char, mask in match_masks.items()
            if (shifted := mask >> shift)
        }
        for bit, char in enumerate(new_chars, high - low):
            match_masks[char] = match_masks.get(char, 0) | 1 << bit
        vp |= ((1 << len(new_chars)) - 1) << (high - low)
        high += len(new_chars)
        band_mask = (1 << (high - low)) - 1
        for char in b[start:end]:
            matches = match_masks.get(char, 0) | vn
            diagonal_zero = (((matches & vp) + vp) ^ vp) | matches
            hp_shifted = (vn | (band_mask ^ (diagonal_zero | vp))) << 1 | 1
            hn_shifted = (vp & diagonal_zero) << 1
            vp = (hn_shifted | (band_mask ^ (diagonal_zero | hp_shifted))) & band_mask
            vn = hp_shifted & diagonal_zero & band_mask
        # Distances never decrease along the diagonal that ends in the final cell.
        distance = low_score + _prefix_delta(vp, vn, end + length_diff - low)
    return distance


def _prefix_delta(vp: int, vn: int, n_rows: int) -> int:
    prefix_mask = (1 << n_rows) - 1
    return (vp & prefix_mask).bit_count() - (vn & prefix_mask).bit_count()


def _maybe_within(
    lines: Sequence[str], pairs: np.ndarray, allowed: np.ndarray
) -> tuple[np.ndarray, bool]:
    """Return the indices of (longer, shorter) pairs that may be at most ``allowed`` edits apart.

    Runs a banded Myers's algorithm, vectorized over all pairs. Each block of 64 rows lags the block
    above by one column, so all blocks advance as a wavefront. The second return value says whether
    the result is exact. In a very large alphabet some characters collide, which can only lower a
    distance, so there are no false negatives.
    """
    line_ids, inverse = np.unique(pairs, return_inverse=True)
    longer, shorter = inverse.reshape(2, -1)
    lines = [lines[i] for i in line_ids.tolist()]
    lengths = np.fromiter(map(len, lines), np.int64, len(lines))
    blocks = np.arange((lengths.max() + _STEPS_PER_ROUND) // _WORD_BITS + 1)
    width = len(blocks) * _WORD_BITS
    symbols, alphabet, is_exact = _encode_padded_lines(lines, width)
    match_masks, mask_offsets = _build_match_bitmasks(symbols, longer, alphabet)
    length_diff = lengths[longer] - lengths[shorter]
    left_width = (allowed + length_diff).max() // 2 + 1
    right_width = (allowed - length_diff).max() // 2 + 1
    # At each step, the blocks from low to high lie within the band.
    steps = np.arange(width + len(blocks))
    entry_steps = (blocks * _WORD_BITS - left_width).clip(0) + blocks
    exit_steps = (blocks * _WORD_BITS + _WORD_BITS + right_width).clip(
        0, width
    ) + blocks
    lows, highs = (
        bounds.searchsorted(steps, "right").tolist()
        for bounds in (exit_steps, entry_steps)
    )
    bands = list(zip(lows, highs))

    one = np.array(1, np.uint64)
    top_bit = np.array(_WORD_BITS - 1, np.uint64)
    active, accepted = np.arange(len(allowed)), []
    # Per block: the +1/-1 vertical deltas (vp, vn) and horizontal carries from above (hp_in, hn_in).
    state = np.zeros((4, len(blocks) + 1, len(active)), np.uint64)
    state[0], state[2] = ~np.uint64(0), one
    for round_end in range(_STEPS_PER_ROUND, len(steps) + 1, _STEPS_PER_ROUND):
        columns = symbols[
            max(round_end - _STEPS_PER_ROUND - highs[round_end - 1], 0) : round_end
        ]
        columns = columns.take(shorter[active], axis=1)[::-1]
        end = min(round_end, width) - 1
        for (low, high), band_steps in groupby(
            range(round_end - _STEPS_PER_ROUND, round_end), bands.__getitem__
        ):
            vp, vn, hp_in, hn_in = state[:, low:high]
            hp_out, hn_out = state[2:, low + 1 : high + 1]
            band_offsets = mask_offsets[low:high]
            for iteration, step in enumerate(band_steps):
                column = columns[end - step + low : end - step + high]
                matches = match_masks.take(band_offsets + column, mode="wrap")
                matches |= hn_in
                diagonal_zero = matches & vp
                diagonal_zero += vp
                diagonal_zero ^= vp
                diagonal_zero |= matches
                diagonal_zero |= vn
                hp, hn = ~(diagonal_zero | vp), vp & diagonal_zero
                hp |= vn
                hp_shifted = hp + hp
                hp_shifted |= hp_in
                np.bitwise_or(hn + hn, hn_in, out=vp)
                vp |= ~(diagonal_zero | hp_shifted)
                np.bitwise_and(hp_shifted, diagonal_zero, out=vn)
                np.right_shift(hp, top_bit, out=hp_out)
                np.right_shift(hn, top_bit, out=hn_out)
                if not iteration:
                    hp_in[0], hn_in[0] = one, 0

        # Distances never decrease along the diagonal that ends in the final cell.
        depths = (
            round_end + length_diff[active] - (_WORD_BITS + 1) * blocks[:high, None]
        )
        prefix_masks = (one << depths.clip(0, _WORD_BITS).astype(np.uint64)) - one
        vp, vn = np.bitwise_count(state[:2, :high] & prefix_masks).sum(
            axis=1, dtype=np.int64
        )
        hp_sum, hn_sum = (state[2:, 1:high] * (depths[1:] >= 0)).sum(
            axis=1, dtype=np.int64
        )
        within_limit = round_end + vp - vn - hp_sum + hn_sum <= allowed[active]
        at_end = (
            round_end - (round_end + length_diff[active]) // (_WORD_BITS + 1)
            >= lengths[shorter[active]]
        )
        accepted.append(active[within_limit & at_end])
        undecided = np.flatnonzero(within_limit & ~at_end)
        active, state, mask_offsets = (
            arr.take(undecided, -1) for arr in (active, state, mask_offsets)
        )
        # Recompute the last few pairs individually, unless the DP table is nearly complete.
        if len(active) * width <= MIN_PAIRS_PER_BATCH * max(width - round_end, 0):
            break
    distances = [
        edit_distance(lines[longer[i]], lines[shorter[i]], int(allowed[i]))
        for i in active
    ]
    return np.concatenate([*accepted, active[allowed[active] >= distances]]), is_exact


def _encode_padded_lines(
    lines: Sequence[str], width: int
) -> tuple[np.ndarray, int, bool]:
    """Return a column of symbols per line, the alphabet size, and whether it is collision-free."""
    # A common suffix does not change the distance, so all lines can be padded to the same width.
    padded = "".join([line.ljust(width, "\0") for line in lines]).encode("utf-32-le")
    code_points = np.frombuffer(padded, np.uint32).astype(np.intp)
    ranks = np.cumsum(np.bincount(code_points) > 0)
    alphabet = min(ranks[-1], _ALPHABET_SIZE)
    symbols = (
        (ranks % alphabet)
        .astype(np.uint8)
        .take(code_points)
        .reshape(len(lines), -1)
        .T.copy()
    )
    return symbols, alphabet, alphabet == ranks[-1]


def _build_match_bitmasks(
    symbols: np.ndarray, line_ids: np.ndarray, alphabet: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return bitmasks of each symbol's positions, and their offsets per block and selected line."""
    patterns, inverse = np.unique(line_ids, return_inverse=True)
    symbols = symbols.take(patterns, axis=1).reshape(-1, _WORD_BITS, len(patterns))
    offsets = (
        np.arange(len(symbols) * len(patterns)).reshape(len(symbols), -1) * alphabet
    )
    match_masks = np.zeros(offsets.size * alphabet, np.uint64)
    bits = np.repeat(
        np.uint64(1) << np.arange(_WORD_BITS, dtype=np.uint64), len(patterns)
    )
    for block, block_offsets in zip(symbols, offsets):
        np.add.at(match_masks, (block_offsets + block).ravel(), bits)
    return match_masks, offsets.take(inverse, axis=1)


def _word_alignment_upper_bound(a: str, b: str) -> int:
    """Return a cheap upper bound on the distance by aligning words and replacing mismatches."""
    left, right = a.split(" "), b.split(" ")
    cost = 0
    while left and right:
        if left[-1] == right[-1]:
            del left[-1], right[-1]
        elif left[-3:-1] == right[-2:]:
            cost += len(left.pop()) + 1
        elif right[-3:-1] == left[-2:]:
            cost += len(right.pop()) + 1
        else:
            cost += max(len(left.pop()), len(right.pop()))
    return cost + sum(len(word) + 1 for word in left + right)
