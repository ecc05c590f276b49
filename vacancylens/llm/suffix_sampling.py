"""Minimizer sampling of a sparse set of suffixes that covers all windows of a text.

Each window of ``length`` bytes is anchored at its minimizer: the leftmost position whose next bytes have the lowest
hash. The minimizer depends only on the window's content, so identical windows have their anchors at the same offset,
and adjacent windows usually share one. An anchor's *seed* is the bytes at that position that all its windows contain.
"""

import numpy as np
import pyarrow as pa

from vacancylens.llm.arrays import eight_byte_view, list_array, mix64, run_offsets
from vacancylens.llm.tasks import Columns
from vacancylens.llm.words import Texts

SAMPLE_SCHEMA = "anchors array<struct<seed_hash long, position int, start int, stop int>>, spans array<struct<start int, stop int>>"

_BLOCK_BYTES = 1 << 15


def seed_length(length: int) -> int:
    """Return about a quarter of ``length``: long enough to distinguish most phrases, short enough for sparse anchors."""
    if length < 32:
        raise ValueError("repeats must be at least 32 bytes long")
    return length // 32 * 8


def sample_suffixes(texts: Texts, length: int) -> Columns:
    """Return each text's anchors, with the byte range from ``start`` to ``stop`` covered by their windows.

    In a region with a short period, consecutive anchors have identical surrounding bytes. Only the first is returned,
    and the region is reported in ``spans`` as a known duplicate.
    """
    seed_len = seed_length(length)
    uint64_view = eight_byte_view(texts.data, "<u8")
    minimizers = _minimizers(
        uint64_view, max(len(texts.data) - length + 1, 0), length - seed_len + 1
    )
    run_bounds = run_offsets(minimizers)
    position = minimizers[run_bounds[:-1]].astype(np.int64)
    text_index = np.searchsorted(texts.offsets, position, "right") - 1
    start = np.maximum(run_bounds[:-1], texts.offsets[text_index])
    stop = np.minimum(run_bounds[1:] - 1 + length, texts.offsets[text_index + 1])
    text_index, position, start, stop = np.array([text_index, position, start, stop])[
        :, stop - start >= length
    ]

    seed_hash = np.zeros(len(position), np.uint64)
    for offset in range(0, seed_len, 8):
        seed_hash = mix64(seed_hash + uint64_view[position + offset])

    is_duplicate = _flag_duplicate_anchors(
        texts.data,
        start,
        stop,
        run_offsets(text_index, seed_hash, position - start, stop - position),
    )
    first_anchors, last_anchors = (
        np.flatnonzero(np.diff(is_duplicate, append=False)).reshape(-1, 2).T
    )
    text_start = texts.offsets[text_index]
    keep_mask = ~is_duplicate
    position = position - text_start
    start = start - text_start
    stop = stop - text_start

    def group_by_text(rows, **fields):
        values = pa.StructArray.from_arrays(list(fields.values()), list(fields))
        return list_array(
            values, np.searchsorted(text_index[rows], np.arange(len(texts.offsets)))
        )

    anchor_hashes = seed_hash[keep_mask].view(np.int64)
    return {
        "anchors": group_by_text(
            keep_mask,
            seed_hash=anchor_hashes,
            position=position[keep_mask],
            start=start[keep_mask],
            stop=stop[keep_mask],
        ),
        "spans": group_by_text(
            last_anchors, start=start[first_anchors], stop=stop[last_anchors]
        ),
    }


def _minimizers(uint64_view: np.ndarray, n_windows: int, width: int) -> np.ndarray:
    """Return the lowest-hash position among each window's first ``width``, computing the sliding minimum by doubling."""
    positions = np.empty(n_windows, np.uint32)
    for start in range(0, n_windows, _BLOCK_BYTES):
        stop = min(start + _BLOCK_BYTES, n_windows) + width - 1
        minima = mix64(uint64_view[start:stop]) << np.uint64(32) | np.arange(
            start, stop, dtype=np.uint64
        )
        current_width = 1
        while current_width < width:
            step = min(current_width, width - current_width)
            minima = np.minimum(minima[:-step], minima[step:])
            current_width = current_width + step
        positions[start : start + _BLOCK_BYTES] = minima.astype(np.uint32)
    return positions


def _flag_duplicate_anchors(
    data: np.ndarray, start: np.ndarray, stop: np.ndarray, run_bounds: np.ndarray
) -> np.ndarray:
    """Flag anchors whose bytes equal the previous anchor's. Anchors in a run share a seed hash and are evenly spaced."""
    is_duplicate = np.zeros(len(start), bool)
    for run in np.flatnonzero(np.diff(run_bounds) > 1):
        first, end = run_bounds[run], run_bounds[run + 1]
        region = data[start[first] : stop[end - 1]]
        period = start[first + 1] - start[first]
        mismatches = start[first] + np.flatnonzero(region[:-period] != region[period:])
        previous = slice(first, end - 1)
        is_duplicate[first + 1 : end] = mismatches.searchsorted(
            start[previous]
        ) == mismatches.searchsorted(stop[previous])
    return is_duplicate
