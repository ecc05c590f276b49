"""Shingle sets, MinHash signatures, and text comparison by signature agreement or exact Jaccard similarity."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from vacancylens.llm.arrays import (
    slices_by_weight,
    dense_ids,
    mix64,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    run_offsets,
    segment_sums,
)
from vacancylens.llm.words import NON_SPACE, Texts, Words

# Probability that a pair exactly at the threshold has too few matching MinHash values to reach the exact comparison.
_PREFILTER_FALSE_NEGATIVE_RATE = 1e-6


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH parameters for near-duplicate detection.

    Two texts are near-duplicates if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at least
    ``threshold_pct`` percent. A pair with similarity s shares no band with probability
    ``(1 - s ** band_size) ** bands``. With the defaults that is 3 in a million at 0.8, and 2 in a billion at 0.85.
    A lower threshold needs a smaller ``band_size``.
    """

    shingle_words: int = 5
    threshold_pct: int = 80
    bands: int = 42
    band_size: int = 6

    def min_agreement(self) -> int:
        """Return the prefilter cutoff: the number of matching MinHash values that near-duplicates almost always reach."""
        n_hashes = self.bands * self.band_size
        threshold = self.threshold_pct / 100
        cdf = 0.0
        for n_equal in range(n_hashes):
            cdf += (
                math.comb(n_hashes, n_equal)
                * threshold**n_equal
                * (1 - threshold) ** (n_hashes - n_equal)
            )
            if cdf > _PREFILTER_FALSE_NEGATIVE_RATE:
                return n_equal
        return n_hashes


class ShingleSets:
    """The distinct shingles of each text in a batch, stored as sorted ids that are collision-free within the batch.

    Texts are split on ASCII whitespace and ASCII-lowercased. A text shorter than the shingle width has a single shingle
    containing all its words, and a text with no words has none.
    """

    def __init__(self, texts: Texts, width: int):
        self._words = words = texts.lower().words(NON_SPACE)
        n_words = np.diff(words.offsets)
        n_shingles = np.where(n_words > 0, np.maximum(n_words - width + 1, 1), 0)
        starts = concat_ranges(words.offsets[:-1], n_shingles)
        text_ids = offsets_to_segment_ids(lengths_to_offsets(n_shingles))

        ids = np.zeros(len(starts), np.int64)
        for position, word_ids in enumerate(
            _shingle_words(words, words.ids + 1, starts, width)
        ):
            ids = (
                dense_ids(ids * (len(words.vocabulary) + 1) + word_ids)
                if position
                else word_ids
            )
        self._example = np.zeros(ids.max(initial=0) + 1, np.int64)
        self._example[ids] = starts
        self._width = width

        packed_keys = np.sort(text_ids << 32 | ids)
        packed_keys = packed_keys[run_offsets(packed_keys)[:-1]]
        self.ids = packed_keys & 0xFFFFFFFF
        self.sizes = np.bincount(packed_keys >> 32, minlength=len(n_words))
        self.offsets = lengths_to_offsets(self.sizes)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash for each shingle in ``ids``, stable across batches."""
        hashes = np.zeros(len(self.ids), np.uint64)
        for word_hashes in _shingle_words(
            self._words, self._words.hashes(), self._example[self.ids], self._width
        ):
            hashes = mix64(hashes + word_hashes)
        return hashes

    def are_similar(
        self, text_id: int, candidates: np.ndarray, threshold_pct: int
    ) -> np.ndarray:
        """Return a mask of the candidates whose exact Jaccard similarity to the given text meets the threshold."""
        shingles = self.ids[self.offsets[text_id] : self.offsets[text_id + 1]]
        if not len(shingles):
            return np.zeros(len(candidates), bool)
        candidate_shingles = self.ids[
            concat_ranges(self.offsets[candidates], self.sizes[candidates])
        ]
        n_shared = segment_sums(
            shingles.take(shingles.searchsorted(candidate_shingles), mode="clip")
            == candidate_shingles,
            lengths_to_offsets(self.sizes[candidates]),
        )
        return 100 * n_shared >= threshold_pct * (
            len(shingles) + self.sizes[candidates] - n_shared
        )


def signatures(hashes: np.ndarray, offsets: np.ndarray, n_hashes: int) -> np.ndarray:
    """Compute each set's MinHash signature using ``n_hashes`` multiply-add hash functions. Empty sets get zeros."""
    multipliers, increments = (
        mix64(np.arange(2 * n_hashes)).astype(np.uint32).reshape(2, n_hashes, 1)
    )
    multipliers |= np.uint32(1)
    keys = (hashes >> np.uint64(32)).astype(np.uint32)
    set_ids = offsets_to_segment_ids(offsets)
    minhashes = np.where(np.diff(offsets) > 0, np.uint32(0xFFFFFFFF), np.uint32(0))[
        :, None
    ].repeat(n_hashes, axis=1)
    # Process keys in blocks so the intermediate products fit in the CPU cache regardless of text length.
    block_size = max(1, (1 << 18) // n_hashes)
    for start in range(0, len(keys), block_size):
        values = multipliers * keys[start : start + block_size]
        values += increments
        run_starts = run_offsets(set_ids[start : start + block_size])[:-1]
        block_sets = set_ids[start + run_starts]
        minhashes[block_sets] = np.minimum(
            minhashes[block_sets], np.minimum.reduceat(values, run_starts, axis=1).T
        )
    return minhashes


def band_buckets(minhashes: np.ndarray, n_bands: int) -> np.ndarray:
    """Return the LSH bucket for each signature and band: a 64-bit hash of the band's index and MinHash values."""
    buckets = np.arange(n_bands, dtype=np.uint64) << np.uint64(32)
    for row in np.moveaxis(minhashes.reshape(len(minhashes), n_bands, -1), 2, 0):
        buckets = mix64(buckets + row)
    return buckets.view(np.int64)


def count_equal(matrix: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the matching columns for each pair of rows."""
    counts = np.zeros(len(left), np.int64)
    for pairs in slices_by_weight(np.full(len(left), matrix.shape[1]), 1 << 20):
        counts[pairs] = (matrix[left[pairs]] == matrix[right[pairs]]).sum(
            axis=1, dtype=np.uint16
        )
    return counts


def _shingle_words(
    words: Words, values: np.ndarray, starts: np.ndarray, width: int
) -> Iterator[np.ndarray]:
    """Yield the values of all shingles at each word position in turn, zero-padded past the end of the text."""
    remaining = words.remaining()[starts]
    for position in range(width):
        yield values.take(starts + position, mode="clip") * (position < remaining)
