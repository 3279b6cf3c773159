"""NumPy helpers for ragged arrays, stored as a flat array of values plus row lengths."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def row_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the sum of each row's values, or 0 for an empty row."""
    is_nonempty = lengths > 0
    nonempty_sums = np.add.reduceat(
        values, lengths_to_offsets(lengths)[:-1][is_nonempty], axis=0
    )
    sums = np.zeros((len(lengths), *values.shape[1:]), nonempty_sums.dtype)
    sums[is_nonempty] = nonempty_sums
    return sums


def runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal keys."""
    is_boundary = np.ones(len(keys) + 1, bool)
    is_boundary[1:-1] = keys[1:] != keys[:-1]
    boundaries = np.flatnonzero(is_boundary)
    return boundaries[:-1], boundaries[1:] - boundaries[:-1]


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. The input array is sorted in place."""
    values.sort()
    is_first = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_first[1:])
    return values[is_first]


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable argsort of 32-bit keys. Sorting packed (key, index) pairs is much faster."""
    return np.sort(keys.astype(np.int64) << 31 | np.arange(len(keys))) & (2**31 - 1)


def rechunk(chunks: Iterable[np.ndarray], chunk_size: int) -> Iterator[np.ndarray]:
    """Yield the input values in chunks of ``chunk_size``. The last chunk may be shorter."""
    buffer, count = [], 0
    for chunk in chunks:
        while count + len(chunk) >= chunk_size:
            yield np.concatenate([*buffer, chunk[: chunk_size - count]])
            buffer, count, chunk = [], 0, chunk[chunk_size - count :]
        buffer.append(chunk)
        count += len(chunk)
    if count:
        yield np.concatenate(buffer)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finaliser."""
    values = values.astype(np.uint64)
    values += np.uint64(0x9E3779B97F4A7C15)
    values ^= values >> 30
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def list_lengths(lists: pa.ListArray) -> np.ndarray:
    """Return the length of each list, or 0 for a null."""
    return lists.value_lengths().fill_null(0).to_numpy().astype(np.int64)


def to_binary_array(values: np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
    """Pack each row into one binary value, which Spark transfers faster than an array."""
    offsets = pa.array(lengths_to_offsets(lengths) * values.itemsize, pa.int32())
    buffers = [None, offsets.buffers()[1], pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)


def from_bytes(
    column: pa.Array, dtype: np.dtype | type
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary or string column without nulls into flat values and row lengths."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset :][: len(column) + 1]
    values = np.frombuffer(data[offsets[0] : offsets[-1]] if data else b"", dtype)
    return values, np.diff(offsets) // values.itemsize
