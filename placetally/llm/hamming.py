"""SimHash fingerprints and clustering by Hamming distance.

The operators assign fingerprints to cells, and ``cells`` splits those into tiles. This module finds
the connected components of each tile without enumerating all pairs in a component.
"""

from collections.abc import Callable, Iterable, Sequence
from itertools import chain, combinations, pairwise

import numpy as np
from pyspark.sql import DataFrame

from placetally.llm.arrays import lengths_to_offsets, concat_ranges, row_sums, runs

FINGERPRINT_BITS = 64
COPIES_PER_TASK = 2_000_000
# Longer runs of candidates use flood fill, which skips rows that are already connected.
LONG_RUN_ROWS = 512
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def simhash(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the bits set in over half of each row's 64-bit hashes, or 0 for an empty row."""
    # One addition counts eight bit positions at once, a byte each, for up to 255 hashes.
    n_chunks = -(-counts // 255)
    starts = np.repeat(lengths_to_offsets(counts)[:-1], n_chunks) + 255 * concat_ranges(
        0, n_chunks
    )
    lanes = np.empty((8, len(starts)), np.uint64)
    bits = np.empty_like(hashes)
    for bit, lane in enumerate(lanes):
        np.right_shift(hashes, bit, out=bits)
        bits &= np.uint64(0x0101010101010101)
        np.add.reduceat(bits, starts, out=lane)
    chunk_sums = (
        lanes.view(np.uint8)
        .reshape(8, len(starts), 8)
        .transpose(1, 2, 0)
        .reshape(-1, FINGERPRINT_BITS)
    )
    bit_counts = np.zeros((len(counts), FINGERPRINT_BITS), np.uint32)
    is_long = n_chunks > 1
    in_long_row = np.repeat(is_long, n_chunks)
    bit_counts[n_chunks == 1] = chunk_sums[~in_long_row]
    bit_counts[is_long] = row_sums(chunk_sums[in_long_row], n_chunks[is_long])
    is_majority = bit_counts > (counts // 2).astype(np.uint32)[:, None]
    return np.packbits(is_majority, bitorder="little").view(np.int64)


def as_signed(bits: int) -> int:
    """Reinterpret a 64-bit pattern as a signed Spark long."""
    return bits - 2**FINGERPRINT_BITS if bits >= 2 ** (FINGERPRINT_BITS - 1) else bits


def to_bitmask(bits: Iterable[int]) -> int:
    return as_signed(sum(1 << bit for bit in bits))


def pigeonhole_masks(bits: Sequence[int], max_bits: int, cells: float) -> list[int]:
    """Return masks over ``bits`` such that fingerprints within ``max_bits`` match on at least one.

    Of ``max_bits + k`` blocks, at least k are identical. A larger k means more fan-out but finer
    cells, so the smallest k that gives enough ``cells`` is used. It never changes the pairs found.
    """
    if cells <= 1:
        return [0]
    k = 1
    while k <= max_bits and cells > 2 ** (len(bits) * k / (max_bits + k)):
        k += 1
    boundaries = [len(bits) * i // (max_bits + k) for i in range(max_bits + k + 1)]
    blocks = [bits[start:end] for start, end in pairwise(boundaries)]
    return [to_bitmask(chain(*key_blocks)) for key_blocks in combinations(blocks, k)]


def repartition_for_fanout(df: DataFrame, n_copies: int) -> DataFrame:
    """Repartition fingerprints by row count after fan-out (``n_copies``), not by input size."""
    return df.repartition(n_copies // COPIES_PER_TASK + 1, "fingerprint")


def cluster_by_hamming_distance(
    tiles: np.ndarray, fingerprints: np.ndarray, max_bits: int
) -> np.ndarray:
    """Label each row with the first index in its connected component within its tile.

    Edges link fingerprints at most ``max_bits`` apart. These must match on one of ``max_bits + 1``
    interleaved bitmasks, so only matching rows are compared.
    """
    fingerprints = fingerprints.view(np.uint64)
    rows = np.arange(len(tiles), dtype=np.uint64)
    roots = np.arange(len(tiles))
    # Pack the tile index, a hash of the masked bits and the row index into one word to sort fast.
    index_bits = max(len(tiles).bit_length(), 1)
    base_keys = (
        np.unique_inverse(tiles)[1].astype(np.uint64) << FINGERPRINT_BITS - index_bits
        | rows
    )
    for first_bit in range(max_bits + 1):
        mask = np.uint64(
            sum(1 << bit for bit in range(first_bit, FINGERPRINT_BITS, max_bits + 1))
        )
        keys = (
            fingerprints & mask
        ) * _HASH_MULTIPLIER >> 2 * index_bits << index_bits | base_keys
        keys.sort()
        order = (keys & np.uint64(2**index_bits - 1)).view(np.int64)
        left, right = _edges_within_runs(
            fingerprints[order], *runs(keys >> index_bits), max_bits
        )
        roots = merge_groups(roots, order[left], order[right])
    return roots


def hamming_components(fingerprints: np.ndarray, max_bits: int) -> np.ndarray:
    """Label each row with its component's first index, linking rows at most ``max_bits`` apart."""
    fingerprints = fingerprints.view(np.uint64)

    def find_neighbours(row: int, candidates: np.ndarray) -> np.ndarray:
        distances = np.bitwise_count(
            fingerprints.take(candidates, mode="wrap") ^ fingerprints[row]
        )
        return np.flatnonzero(distances <= max_bits)

    return flood_fill_components(len(fingerprints), find_neighbours)


def flood_fill_components(
    size: int, find_neighbours: Callable[[int, np.ndarray], Sequence[int]]
) -> np.ndarray:
    """Label each row with the first index in its connected component.

    ``find_neighbours`` returns the positions of a row's neighbours among the given candidates.
    A row is compared only with unvisited rows, so a dense component takes just a few passes.
    """
    roots = np.arange(size)
    unvisited, frontier = roots.copy(), []
    while len(unvisited):
        if frontier:
            row = frontier.pop()
        else:
            row, unvisited = unvisited[0], unvisited[1:]
        neighbours = find_neighbours(row, unvisited)
        if len(neighbours):
            roots[unvisited[neighbours]] = roots[row]
            frontier.extend(unvisited[neighbours])
            unvisited = np.delete(unvisited, neighbours)
    return roots


def _edges_within_runs(
    fingerprints: np.ndarray, starts: np.ndarray, lengths: np.ndarray, max_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    edges = [(starts[:0], starts[:0])]
    is_long = lengths > LONG_RUN_ROWS
    for start, length in zip(starts[is_long], lengths[is_long]):
        rows = np.arange(start, start + length)
        edges.append((rows, rows[hamming_components(fingerprints[rows], max_bits)]))

    # Vectorize over all short runs: compare each row with the row 1, 2, ... positions ahead.
    starts = starts[~is_long]
    lengths = lengths[~is_long]
    rows = concat_ranges(starts, lengths - 1)
    n_successors = (np.repeat(starts + lengths - 1, lengths - 1) - rows).astype(
        np.uint16
    )
    rows = rows[np.argsort(n_successors, kind="stable")]
    # XOR-folding to 32 bits speeds up comparison and never increases the Hamming distance.
    folded = (fingerprints ^ fingerprints >> 32).astype(np.uint32)
    left_folded, candidates = folded[rows], edges[:1]
    for gap, n_done in enumerate(
        np.cumsum(np.bincount(n_successors))[:-1].tolist(), start=1
    ):
        diff_bits = folded[gap:].take(rows[n_done:], mode="wrap")
        diff_bits ^= left_folded[n_done:]
        if len(matches := (np.bitwise_count(diff_bits) <= max_bits).nonzero()[0]):
            matches = rows[n_done:][matches]
            candidates.append((matches, matches + gap))
    left, right = map(np.concatenate, zip(*candidates))
    is_match = np.bitwise_count(fingerprints[left] ^ fingerprints[right]) <= max_bits
    return tuple(map(np.concatenate, zip(*edges, (left[is_match], right[is_match]))))


def merge_groups(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Run vectorized union-find on the edges, pointing each row at its component's first index."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
