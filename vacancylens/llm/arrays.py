"""Ragged arrays for use inside tasks: flat values, cut into segments by offsets that start at zero."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one, with the finaliser of SplitMix64."""
    values = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    return values ^ (values >> np.uint64(31))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """The offsets of consecutive segments of the given lengths."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """The segment of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The integer ranges with these starts and lengths, one after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """The sum of each segment; zero for an empty one."""
    sums = np.zeros(len(offsets) - 1, dtype)
    filled = np.flatnonzero(np.diff(offsets))
    sums[filled] = np.add.reduceat(values, offsets[filled], dtype=dtype)
    return sums


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """The offsets of the runs of consecutive values that are equal in every key."""
    is_edge = np.ones(len(keys[0]) + 1, bool)
    is_edge[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_edge)


def dense_ids(keys: np.ndarray | pa.Array) -> np.ndarray:
    """Number the distinct keys from zero, in order of first appearance."""
    keys = keys if isinstance(keys, pa.Array) else pa.array(keys)
    return keys.dictionary_encode().indices.to_numpy().astype(np.int64)


def is_first_occurrence(ids: np.ndarray) -> np.ndarray:
    """Where each of the ``dense_ids`` first appears, which is where their running maximum rises."""
    return np.diff(np.maximum.accumulate(ids), prepend=-1) > 0


def slices_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices whose weights add up to at most ``limit``. A heavier item gets a slice of its own."""
    totals, start = lengths_to_offsets(weights), 0
    while start < len(weights):
        stop = max(
            start + 1, int(np.searchsorted(totals, totals[start] + limit, "right")) - 1
        )
        yield slice(start, stop)
        start = stop


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Byte segments as an Arrow array."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def unpack_binary_array(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and offsets of an Arrow array of strings or binaries. Null is empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    if len(values) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Segments as an Arrow array of lists."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def unpack_list_array(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The values and offsets of an Arrow array of lists of numbers. Null is empty."""
    return lists.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def eight_byte_view(data: np.ndarray, dtype: str) -> np.ndarray:
    """The 64-bit integer that starts at each byte position, and at the end. Zeros stand in beyond the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, dtype, padded, strides=1)
