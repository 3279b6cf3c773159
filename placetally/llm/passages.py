"""Find candidate near-duplicate lines by their shared character n-grams.

The n-grams between edits stay intact, however much the edits change a line's SimHash. Each line is
bucketed by its anchors, the n-grams with the smallest hashes. Within a bucket, MinHash sketches
estimate the overall similarity of lines to filter out false positives.
"""

import math
from collections.abc import Sequence
from itertools import pairwise

import numpy as np

from placetally.llm import arrays
from placetally.llm.hamming import LONG_RUN_ROWS, flood_fill_components, merge_groups
from placetally.llm.words import HASH_BASE, SPACE

MAX_ANCHORS = 16
SKETCH_BYTES = 32
MIN_EQUAL_BYTES = 7
# Each tier is (max line length, anchor n-gram width, sketch n-gram width), in characters.
LENGTH_TIERS = [
    (9, 3, 2),
    (20, 4, 2),
    (40, 7, 4),
    (80, 11, 5),
    (160, 14, 6),
    (math.inf, 16, 8),
]
# Characters hashed per batch, chosen so that the working set fits in the CPU cache.
HASH_BATCH_SIZE = 16_384
SKETCH_BATCH_SIZE = 65_536
_MINHASH_MULTIPLIERS = (
    arrays.mix64(np.arange(SKETCH_BYTES)).astype(np.uint32) | 1
).tolist()
# Ratios of consecutive multipliers (mod 2**32), so one array can be updated in place for all of them.
_MULTIPLIER_RATIOS = [
    np.uint32(b * pow(a, -1, 2**32) % 2**32)
    for a, b in pairwise([1, *_MINHASH_MULTIPLIERS])
]
_HASH_BASE_POWERS = [
    np.uint64(pow(HASH_BASE, exponent, 2**64))
    for exponent in range(LENGTH_TIERS[-1][1])
]


def compute_signatures(
    code_points: np.ndarray, sizes: np.ndarray, min_similarity: float
) -> Sequence[np.ndarray]:
    """Return each signature's line index, sketch and anchor count, plus the flattened anchors.

    ``code_points`` holds the concatenated lines, each with a trailing space included in its size.
    Lines must be non-empty. Each line gets a signature in its own length tier and in the tiers of
    all longer lines that it could match.
    """
    starts = arrays.lengths_to_offsets(sizes)[:-1]
    lengths = sizes - 1
    code_points = np.insert(code_points, 0, SPACE)
    signatures, prev_max_length = [], 0
    for max_length, anchor_width, sketch_width in LENGTH_TIERS:
        rows = np.flatnonzero(
            (lengths > min_similarity * prev_max_length) & (lengths <= max_length)
        )
        if len(rows) or not signatures:
            padded, counts = _pad_spans(
                code_points, starts[rows], lengths[rows] + 2, anchor_width
            )
            sketch_hashes, anchor_hashes = _window_hashes(
                padded, counts, (sketch_width, anchor_width)
            )
            signatures.append(
                (
                    rows,
                    _minhash_sketches(sketch_hashes, counts),
                    *_select_anchors(anchor_hashes, counts),
                )
            )
        prev_max_length = max_length
    return tuple(map(np.concatenate, zip(*signatures)))


def cluster_similar_sketches(keys: np.ndarray, sketches: np.ndarray) -> np.ndarray:
    """Cluster rows with equal 32-bit keys by sketch matches; return each row's first connected row."""
    order = arrays.stable_argsort(keys)
    lengths = arrays.runs(keys[order])[1]
    order, lengths = order[np.repeat(lengths > 1, lengths)], lengths[lengths > 1]
    sketches = sketches.take(order, axis=0)
    starts = arrays.lengths_to_offsets(lengths)[:-1]
    roots = np.arange(len(keys))

    def merge_edges(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return merge_groups(roots, order[left], order[right])

    is_long = lengths > LONG_RUN_ROWS
    for start, length in zip(starts[is_long], lengths[is_long]):
        rows = np.arange(start, start + length)
        roots = merge_edges(rows, rows[_sketch_components(sketches[rows])])

    # Process all short runs together. Adjacent matches form chains that need no internal comparisons.
    starts = starts[~is_long]
    lengths = lengths[~is_long]
    rows = arrays.concat_ranges(starts, lengths - 1)
    is_chain_end = np.ones(len(order), bool)
    is_chain_end[rows] = ~_sketches_match(
        sketches.take(rows, axis=0), sketches.take(rows + 1, axis=0)
    )
    chain_ends = np.flatnonzero(is_chain_end)[np.cumsum(is_chain_end) - is_chain_end][
        rows
    ]
    roots = merge_edges(rows, chain_ends)

    # Compare each row with the rows 1, 2, ... positions past the end of its chain.
    candidate_counts = np.repeat(starts + lengths - 1, lengths - 1) - chain_ends
    count_order = arrays.stable_argsort(candidate_counts)
    queries = sketches.take(rows[count_order], axis=0)
    chain_ends = chain_ends[count_order]
    edges, num_edges = [(rows[:0], rows[:0])], 0
    for gap, skip in enumerate(np.cumsum(np.bincount(candidate_counts))[:-1], start=1):
        matches = chain_ends[skip:][
            _sketches_match(
                queries[skip:], sketches[gap:].take(chain_ends[skip:], axis=0)
            )
        ]
        edges.append((matches, matches + gap))
        num_edges += len(matches)
        if num_edges > len(keys):
            roots, edges, num_edges = (
                merge_edges(*map(np.concatenate, zip(*edges))),
                edges[:1],
                0,
            )
    return merge_edges(*map(np.concatenate, zip(*edges)))


def _sketch_components(sketches: np.ndarray) -> np.ndarray:
    candidates, transposed = np.arange(len(sketches)), sketches.T.copy()

    def find_matches(row: int, unvisited: np.ndarray) -> np.ndarray:
        nonlocal candidates, transposed
        # Gathering sketches costs more than comparing them, so compact only once many are visited.
        if len(unvisited) < 0.9 * len(candidates):
            candidates, transposed = unvisited, sketches[unvisited].T.copy()
        equal_counts = (
            (transposed == sketches[row, :, None])
            .view(np.uint8)
            .sum(axis=0, dtype=np.uint8)
        )
        matches = candidates[equal_counts >= MIN_EQUAL_BYTES]
        positions = unvisited.searchsorted(matches)
        return positions[unvisited.take(positions, mode="clip") == matches]

    return flood_fill_components(len(sketches), find_matches)


def _sketches_match(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    # The multiplication sums the popcounts of a sketch's four 64-bit words into the top byte.
    popcounts = np.bitwise_count((left == right).view(np.uint64)).view(np.uint32)[:, 0]
    return popcounts * np.uint32(0x01010101) >= MIN_EQUAL_BYTES << 24


def _pad_spans(
    code_points: np.ndarray, starts: np.ndarray, lengths: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the spans, space-padded to ``width`` and joined with a trailing margin, and their sizes."""
    buffer = memoryview(code_points)
    spaces = memoryview(np.full(width, SPACE, np.uint32))
    spans = [
        buffer[start:end]
        for start, end in zip(starts.tolist(), (starts + lengths).tolist())
    ]
    for row in np.flatnonzero(lengths < width):
        spans[row] = b"".join([spans[row], spaces[lengths[row] :]])
    return np.frombuffer(b"".join([*spans, spaces]), np.uint32), np.maximum(
        lengths, width
    )


def _window_hashes(
    code_points: np.ndarray, counts: np.ndarray, widths: Sequence[int]
) -> np.ndarray:
    """Compute a 32-bit n-gram hash at every position for each of ``widths``, which must be ascending.

    Positions whose n-gram would cross the end of a line repeat that line's last full n-gram hash.
    """
    num_chars, margin = counts.sum(), max(widths)
    result = np.empty((len(widths), num_chars), np.uint32)
    for start in range(0, num_chars, HASH_BATCH_SIZE):
        partial_hashes = code_points[start : start + HASH_BATCH_SIZE + margin].astype(
            np.uint64
        )
        span = 1
        for width, out in zip(widths, result[:, start : start + HASH_BATCH_SIZE]):
            while 2 * span <= width:
                partial_hashes = _extend_hashes(partial_hashes, span, span)
                span = 2 * span
            full_hashes = (
                _extend_hashes(partial_hashes, span, width - span)
                if span < width
                else partial_hashes
            )
            hashes = full_hashes >> 29
            hashes ^= full_hashes
            hashes *= _HASH_BASE_POWERS[1]
            out[:] = hashes[: len(out)].astype("<u8", copy=False).view("<u4")[1::2]
    line_ends = np.cumsum(counts)
    for width, ngram_hashes in zip(widths, result):
        ngram_hashes[line_ends[:, None] - np.arange(1, width)] = ngram_hashes[
            line_ends - width, None
        ]
    return result


def _extend_hashes(hashes: np.ndarray, width: int, step: int) -> np.ndarray:
    """Extend hashes of ``width``-character windows to windows of ``width + step`` characters."""
    extended = hashes[:-step] * _HASH_BASE_POWERS[width]
    return np.add(extended, hashes[step:], out=extended)


def _select_anchors(
    hashes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Select each line's smallest distinct hashes, prefiltering by a threshold to reduce sorting."""
    line_keys = np.arange(len(counts) + 1) << 32
    max_hash = 2**32 - 1
    thresholds = np.minimum(max_hash * 2 * MAX_ANCHORS // counts, max_hash).astype(
        np.uint32
    )
    offsets = arrays.lengths_to_offsets(counts)

    def select_bottom_k(positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        pairs = np.repeat(line_keys[:-1], np.diff(positions.searchsorted(offsets)))
        pairs |= hashes.take(positions, mode="wrap")
        pairs = arrays.sorted_distinct(pairs)
        starts = pairs.searchsorted(line_keys)
        sizes = np.minimum(np.diff(starts), MAX_ANCHORS)
        return sizes, pairs.take(
            arrays.concat_ranges(starts[:-1], sizes), mode="wrap"
        ).astype(np.int32)

    anchor_counts, anchors = select_bottom_k(
        np.flatnonzero(hashes <= np.repeat(thresholds, counts))
    )
    retry_rows = np.flatnonzero((anchor_counts < MAX_ANCHORS) & (thresholds < max_hash))
    if len(retry_rows):
        full_counts, full_anchors = select_bottom_k(
            arrays.concat_ranges(offsets[retry_rows], counts[retry_rows])
        )
        missing = full_counts[retry_rows] - anchor_counts[retry_rows]
        extra_anchors = full_anchors[
            arrays.concat_ranges(np.cumsum(full_counts[retry_rows]) - missing, missing)
        ]
        anchors = np.insert(
            anchors,
            np.repeat(np.cumsum(anchor_counts)[retry_rows], missing),
            extra_anchors,
        )
        anchor_counts[retry_rows] = full_counts[retry_rows]
    return anchor_counts, anchors


def _minhash_sketches(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Build sketches of one byte per MinHash. The fraction of equal bytes estimates Jaccard similarity."""
    offsets = arrays.lengths_to_offsets(counts)
    minhashes = np.empty((SKETCH_BYTES, len(counts)), np.uint32)
    for first_line, num_lines in zip(*arrays.runs(offsets[:-1] // SKETCH_BATCH_SIZE)):
        permuted = hashes[offsets[first_line] : offsets[first_line + num_lines]].copy()
        starts = offsets[first_line : first_line + num_lines] - offsets[first_line]
        for ratio, row in zip(
            _MULTIPLIER_RATIOS, minhashes[:, first_line : first_line + num_lines]
        ):
            permuted *= ratio
            np.minimum.reduceat(permuted, starts, out=row)
    return arrays.mix64(minhashes).T.astype(np.uint8, order="C")
