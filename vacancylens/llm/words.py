"""Vectorized word tokenization for text batches, without allocating a Python object per word."""

import re
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from vacancylens.llm.arrays import (
    binary_array,
    unpack_binary_array,
    slices_by_weight,
    dense_ids,
    mix64,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    segment_sums,
)

# Process uncached words in chunks small enough for their arrays to fit in the CPU cache.
_COMPUTED_BYTES = 1 << 15


def byte_class(pattern: bytes) -> bytes:
    """Build a translation table that maps bytes matching the pattern to 1 and all others to 0."""
    return bytes(bool(re.fullmatch(pattern, bytes([value]))) for value in range(256))


# Byte classes that define a word: anything but ASCII whitespace, or ASCII letters, digits and non-ASCII characters.
NON_SPACE = byte_class(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = byte_class(rb"[0-9A-Za-z\x80-\xFF]")


class Words(NamedTuple):
    """Dictionary-encoded words of a batch: ``ids`` index into ``vocabulary``, and ``offsets`` mark text boundaries."""

    ids: np.ndarray
    offsets: np.ndarray
    vocabulary: pa.Array

    @classmethod
    def of(cls, words: pa.Array, offsets: np.ndarray) -> "Words":
        """Dictionary-encode the words."""
        encoded = words.dictionary_encode()
        return cls(
            encoded.indices.to_numpy().astype(np.int64), offsets, encoded.dictionary
        )

    def total(self, vocab_values: np.ndarray, dtype: type = np.int64) -> np.ndarray:
        """Sum the word values of each text, given one value per vocabulary entry."""
        return segment_sums(vocab_values[self.ids], self.offsets, dtype)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across batches."""
        data, offsets = unpack_binary_array(self.vocabulary)
        indexed_bytes = concat_ranges(0, np.diff(offsets)) << 8 | data
        return segment_sums(mix64(indexed_bytes), offsets, np.uint64)[self.ids]

    def remaining(self) -> np.ndarray:
        """Return the number of words remaining in the text at each position, including the current word."""
        return np.repeat(self.offsets[1:], np.diff(self.offsets)) - np.arange(
            len(self.ids)
        )

    def ids_within_texts(self) -> np.ndarray:
        """Return a dense id for each word, keyed by (text, word)."""
        return dense_ids(
            offsets_to_segment_ids(self.offsets) * len(self.vocabulary) + self.ids
        )


class Texts(NamedTuple):
    """A batch of texts stored as a contiguous UTF-8 buffer with boundary offsets."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, values: pa.Array) -> "Texts":
        """Build a batch from an Arrow array, treating nulls as empty texts."""
        return cls(*unpack_binary_array(values))

    def strings(self) -> list[str]:
        """Decode the texts to Python strings."""
        return [
            text.decode(errors="replace") for text in binary_array(*self).to_pylist()
        ]

    def lower(self) -> "Texts":
        """Return the texts with ASCII letters lowercased."""
        return Texts(np.frombuffer(self.data.tobytes().lower(), np.uint8), self.offsets)

    def mask(self, class_table: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes that belong to a ``byte_class``."""
        return np.frombuffer(self.data.tobytes().translate(class_table), bool)

    def count_bytes(self, class_table: bytes) -> np.ndarray:
        """Count the bytes in each text that belong to a ``byte_class``."""
        return segment_sums(self.mask(class_table), self.offsets)

    def words(self, class_table: bytes) -> Words:
        """Tokenize the texts into maximal runs of bytes that belong to a ``byte_class``."""
        in_word = self.mask(class_table)
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[:-1] & in_word[1:]
        continues_word[self.offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:])
        delimiters = bytes(value for value in range(256) if not class_table[value])
        word_bytes = np.frombuffer(
            self.data.tobytes().translate(None, delimiters), np.uint8
        )
        return Words.of(
            binary_array(word_bytes, lengths_to_offsets(ends - starts + 1)),
            np.searchsorted(starts, self.offsets),
        )

    def cut(self, positions: np.ndarray) -> Words:
        """Split the texts before the given byte positions, preserving every byte."""
        is_boundary = np.zeros(len(self.data) + 1, bool)
        is_boundary[positions] = is_boundary[self.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return Words.of(
            binary_array(self.data, boundaries),
            np.searchsorted(boundaries, self.offsets),
        )


class WordCache:
    """Task-local cache for the results of an expensive per-word function, limited by ``max_bytes``."""

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], max_bytes: int = 16 << 20
    ):
        self._compute = compute
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.large_binary())
        self._results = compute(self._words)

    def lookup(self, vocabulary: pa.Array) -> pa.Array:
        """Return the result for each distinct word. If the cache overflows, evict all entries except these words."""
        vocab_indices = pc.index_in(self._words, vocabulary).fill_null(-1).to_numpy()
        slots = np.full(len(vocabulary), -1)
        slots[vocab_indices[vocab_indices >= 0]] = np.flatnonzero(vocab_indices >= 0)
        new_words = vocabulary.filter(slots < 0)
        slots[slots < 0] = len(self._words) + np.arange(len(new_words))
        self._words = pa.concat_arrays([self._words, new_words])
        chunks = slices_by_weight(
            pc.binary_length(new_words).to_numpy(), _COMPUTED_BYTES
        )
        self._results = pa.concat_arrays(
            [self._results, *(self._compute(new_words[chunk]) for chunk in chunks)]
        )
        results = self._results.take(slots)
        if self._words.nbytes + self._results.nbytes > self._max_bytes:
            self._words, self._results = vocabulary, results
        return results
