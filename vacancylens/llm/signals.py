"""Text statistics (counts and derived ratios) used by the quality rules and the quality classifier."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vacancylens.llm.arrays import dense_ids, is_first_occurrence, segment_sums
from vacancylens.llm.tasks import Columns, map_texts
from vacancylens.llm.words import NON_SPACE, Texts, Words, byte_class

REPEAT_WINDOW = 8

# Byte classes to count. Code points are counted by excluding UTF-8 continuation bytes.
_BYTE_CLASSES = {
    "word_chars": byte_class(rb"[^\x20\x09-\x0D\x80-\xBF]"),
    "n_symbols": byte_class(rb"[#*$%&|<>]"),
    "n_capitals": byte_class(rb"[A-Z]"),
    "n_digits": byte_class(rb"[0-9]"),
    "n_punctuation": byte_class(rb"[.,;:!?]"),
}
_LETTERS = byte_class(rb"[A-Za-z\x80-\xFF]")
_NON_NEWLINE = byte_class(rb"[^\n]")

COUNT_COLUMNS = (
    "n_words",
    *_BYTE_CLASSES,
    "n_short_words",
    "n_letterless_words",
    "n_lines",
    "n_dup_lines",
    "n_single_words",
    "n_stutters",
    "n_repeat_words",
)

# Maps each ratio to its (numerator, denominator) count columns. All ratios are between 0 and 1.
RATIO_COLUMNS = {
    "symbols": ("n_symbols", "word_chars"),
    "capitals": ("n_capitals", "word_chars"),
    "digits": ("n_digits", "word_chars"),
    "punctuation": ("n_punctuation", "word_chars"),
    "word_starts": ("n_words", "word_chars"),
    "short_words": ("n_short_words", "n_words"),
    "letterless_words": ("n_letterless_words", "n_words"),
    "line_starts": ("n_lines", "n_words"),
    "dup_lines": ("n_dup_lines", "n_lines"),
    "single_words": ("n_single_words", "n_words"),
    "stutters": ("n_stutters", "n_words"),
    "repeat_words": ("n_repeat_words", "n_words"),
}


def compute_text_stats(
    docs: DataFrame, carry: Sequence[str | Column] = ("doc_id",)
) -> DataFrame:
    """Compute the ``COUNT_COLUMNS`` for each text. Words are split on ASCII whitespace, and blank lines are ignored.

    ``n_short_words`` counts words of up to three code points, ``n_single_words`` words that occur once in their text,
    and ``n_stutters`` words equal to the previous word. ``n_dup_lines`` counts lines that duplicate an earlier line.
    ``n_repeat_words`` counts words covered by an 8-gram that occurs more than once in the text.
    """
    return map_texts(
        docs,
        lambda: _compute_batch_stats,
        ", ".join(f"{name} long" for name in COUNT_COLUMNS),
        carry,
    )


def share(name: str) -> Column:
    """Compute the named ratio in ``RATIO_COLUMNS`` from the count columns, or 0 if the text has no words."""
    return F.coalesce(F.try_divide(*RATIO_COLUMNS[name]), F.lit(0.0))


def quality_labels(labels: DataFrame) -> DataFrame:
    """Convert ``(doc_id, quality)`` to ``(doc_id, good)``, using the lowest valid label (0 or 1) per document."""
    valid_labels = labels.filter(
        F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1)
    )
    return valid_labels.groupBy("doc_id").agg((F.min("quality") == 1).alias("good"))


def _compute_batch_stats(texts: Texts) -> Columns:
    words = texts.words(NON_SPACE)
    lines = texts.words(_NON_NEWLINE)
    vocabulary = Texts.of(words.vocabulary)
    has_word = (Texts.of(lines.vocabulary).count_bytes(NON_SPACE) > 0)[lines.ids]
    word_ids = words.ids_within_texts()
    return {
        "n_words": np.diff(words.offsets),
        **{
            name: texts.count_bytes(byte_mask)
            for name, byte_mask in _BYTE_CLASSES.items()
        },
        "n_short_words": words.total(
            vocabulary.count_bytes(_BYTE_CLASSES["word_chars"]) <= 3
        ),
        "n_letterless_words": words.total(vocabulary.count_bytes(_LETTERS) == 0),
        "n_lines": segment_sums(has_word, lines.offsets),
        "n_dup_lines": segment_sums(
            has_word & ~is_first_occurrence(lines.ids_within_texts()), lines.offsets
        ),
        "n_single_words": segment_sums(
            np.bincount(word_ids)[word_ids] == 1, words.offsets
        ),
        "n_stutters": segment_sums(np.diff(word_ids, prepend=-1) == 0, words.offsets),
        "n_repeat_words": segment_sums(
            _in_repeated_window(words, word_ids), words.offsets
        ),
    }


def _in_repeated_window(words: Words, ngram_ids: np.ndarray) -> np.ndarray:
    """Flag the words covered by a duplicate n-gram.

    N-grams get collision-free ids by prefix doubling: an n-gram can only repeat if both of its halves do.
    """
    remaining = words.remaining()
    starts, width = np.arange(len(ngram_ids)), 1
    while True:
        is_duplicate = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_duplicate]
        ngram_ids = ngram_ids[is_duplicate]
        if width == REPEAT_WINDOW:
            break
        id_by_start = np.full(len(remaining) + width, -1)
        id_by_start[starts] = ngram_ids
        starts = starts[
            (remaining[starts] >= 2 * width) & (id_by_start[starts + width] >= 0)
        ]
        ngram_ids = dense_ids(
            id_by_start[starts] * len(id_by_start) + id_by_start[starts + width]
        )
        width *= 2
    is_covered = np.zeros(len(remaining), bool)
    for offset in range(REPEAT_WINDOW):
        is_covered[starts + offset] = True
    return is_covered
