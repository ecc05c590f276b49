"""Suffix sorting and duplicate window detection within a single bucket."""

import numpy as np
import pyarrow as pa

from vacancylens.llm.arrays import (
    dense_ids,
    eight_byte_view,
    is_first_occurrence,
    list_array,
    offsets_to_segment_ids,
    run_offsets,
)
from vacancylens.llm.tasks import Columns
from vacancylens.llm.words import Texts

# A sort key packs up to seven bytes of a string, with the number of valid bytes in its lowest byte.
_KEY_BYTES = 7
_KEY_MASKS = np.array(
    [(1 << 64) - (1 << 64 - 8 * count) for count in range(_KEY_BYTES + 1)], np.uint64
)


class SortedStrings:
    """The sort ``order`` of byte strings and their longest common prefix (LCP) array, ``common``.

    Uses multikey quicksort (Bentley and Sedgewick, SODA 1997): partition a range three ways around a pivot key, and
    advance to the next key only in the equal partition. Each iteration is vectorised across all unsorted ranges.
    """

    def __init__(self, strings: Texts):
        self._words = eight_byte_view(strings.data, ">u8")
        self._starts = strings.offsets[:-1]
        self.lengths = np.diff(strings.offsets)
        self.order, split_depths = self._sort()
        self.common = self._common_prefixes(split_depths)
        self._ranks = np.argsort(self.order)

    def classes(self, length: int, string_ids: np.ndarray) -> np.ndarray:
        """Return equivalence class ids for the given strings, grouped by their first ``length`` bytes."""
        return np.cumsum(self.common < length)[self._ranks[string_ids]]

    def longest_shared(self) -> np.ndarray:
        """Return each string's maximum LCP length with any other string."""
        return np.maximum(self.common, np.append(self.common[1:], 0))[self._ranks]

    def shared_with_ends(self) -> np.ndarray:
        """Return each string's maximum LCP length with the first or last string in sort order."""
        first_len, last_len = self.lengths[self.order[[0, -1]]]
        lcp_with_first = np.minimum.accumulate(np.append(first_len, self.common[1:]))
        lcp_with_last = np.minimum.accumulate(np.append(last_len, self.common[:0:-1]))[
            ::-1
        ]
        return np.maximum(lcp_with_first, lcp_with_last)[self._ranks]

    def _keys(self, string_ids: np.ndarray, depths: np.ndarray) -> np.ndarray:
        n_bytes = np.minimum(self.lengths[string_ids] - depths, _KEY_BYTES)
        return self._words[self._starts[string_ids] + depths] & _KEY_MASKS[
            n_bytes
        ] | n_bytes.astype(np.uint64)

    def _sort(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the sort order and the depth at which each sorted position was split from its predecessor."""
        size = len(self.lengths)
        rng = np.random.default_rng(0)
        order = np.arange(size)
        split_depths = np.zeros(size, np.int64)
        positions = np.arange(size)
        depths = np.zeros(size, np.int64)
        range_offsets = np.array([0, size])
        while len(positions):
            string_ids = order[positions]
            range_ids = offsets_to_segment_ids(range_offsets)
            keys = self._keys(string_ids, depths)
            pivot = keys[rng.integers(range_offsets[:-1], range_offsets[1:])][range_ids]
            is_inner = np.diff(range_ids, prepend=-1) == 0
            split_depths[positions[is_inner]] = depths[is_inner]

            partition_ids = 3 * range_ids + (keys >= pivot) + (keys > pivot)
            permutation = np.argsort(partition_ids, kind="stable")
            order[positions], partition_ids, is_equal = (
                string_ids[permutation],
                partition_ids[permutation],
                (keys == pivot)[permutation],
            )
            is_exhausted = is_equal & (pivot & np.uint64(0xFF) < _KEY_BYTES)
            is_unsorted = (
                np.bincount(partition_ids)[partition_ids] > 1
            ) & ~is_exhausted
            positions = positions[is_unsorted]
            depths = (depths + _KEY_BYTES * is_equal)[is_unsorted]
            range_offsets = run_offsets(partition_ids[is_unsorted])
        return order, split_depths

    def _common_prefixes(self, split_depths: np.ndarray) -> np.ndarray:
        previous = self.order[:-1]
        current = self.order[1:]
        depths = split_depths[1:]
        key_diff = self._keys(previous, depths) ^ self._keys(current, depths)
        equal_bytes = (key_diff[:, None] & _KEY_MASKS[1:] == 0).sum(axis=1)
        lcp = np.zeros(len(self.order), np.int64)
        lcp[1:] = np.minimum.reduce(
            [depths + equal_bytes, self.lengths[previous], self.lengths[current]]
        )
        return lcp


def match_bucket(bucket: pa.RecordBatch, length: int, seed_len: int) -> Columns:
    """Find duplicate windows within a bucket, and emit candidates for cross-bucket matching.

    Each suffix has ``leading`` bytes, which start with the seed, and ``trailing`` bytes from the other side of the seed,
    nearest first. A window consists of a prefix of each, so two windows are equal if both prefixes match.
    ``n_leading`` and ``n_trailing`` give how far a suffix's duplicate windows extend from the seed, or -1 if it has none.

    Buckets are range-partitioned on ``leading``, so a window can only match in another bucket if its leading part is a
    prefix of this bucket's first or last suffix. One representative suffix is returned for each such window, with its
    sides swapped and trimmed to the bytes that can match elsewhere. ``open_lengths`` holds the lengths of these
    unresolved windows on the new leading side.
    """
    leading, trailing = (
        SortedStrings(Texts.of(bucket[side])) for side in ("leading", "trailing")
    )
    leading_lcp = leading.longest_shared()
    trailing_lcp = trailing.longest_shared()
    boundary_lcp = leading.shared_with_ends()
    n_leading, n_trailing = np.full((2, len(bucket)), -1)
    boundary_candidates = []
    for trailing_len in range(length - seed_len + 1):
        leading_len = length - trailing_len
        on_boundary = (boundary_lcp >= leading_len) & (trailing.lengths >= trailing_len)
        rows = np.flatnonzero(
            on_boundary | (leading_lcp >= leading_len) & (trailing_lcp >= trailing_len)
        )
        window_ids = dense_ids(
            leading.classes(leading_len, rows) * (len(bucket) + 1)
            + trailing.classes(trailing_len, rows)
        )
        duplicate_rows = rows[np.bincount(window_ids)[window_ids] > 1]
        n_leading[duplicate_rows], n_trailing[duplicate_rows] = (
            np.maximum(n_leading[duplicate_rows], leading_len - seed_len),
            trailing_len,
        )
        boundary_candidates.append(
            rows[is_first_occurrence(window_ids) & on_boundary[rows]] * (length + 1)
            + seed_len
            + trailing_len
        )

    open_rows, open_lengths = np.divmod(
        np.sort(np.concatenate(boundary_candidates)), length + 1
    )
    rows = np.union1d(open_rows, np.flatnonzero(n_leading >= 0))
    swapped = np.full((2, len(bucket)), None)
    for row in np.unique(open_rows):
        leading_bytes = bucket["leading"][row].as_py()
        trailing_bytes = bucket["trailing"][row].as_py()
        swapped[0, row], swapped[1, row] = (
            leading_bytes[:seed_len] + trailing_bytes,
            leading_bytes[seed_len : boundary_lcp[row]],
        )
    return {
        "key": bucket["key"].take(rows),
        "position": bucket["position"].take(rows),
        "n_leading": n_leading[rows],
        "n_trailing": n_trailing[rows],
        "leading": swapped[0, rows],
        "trailing": swapped[1, rows],
        "open_lengths": list_array(
            open_lengths, np.append(np.searchsorted(open_rows, rows), len(open_rows))
        ),
    }
