"""Fuzzy matching of typos and compound words against a dictionary, without a cross join."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vacancylens.operators.materialize import broadcast_if_small


def find_spelling_candidates(
    words: DataFrame, dictionary: DataFrame, min_length: int = 7
) -> DataFrame:
    """Return distinct ``(word, meant)`` pairs of an input ``word`` and a matching dictionary ``word``.

    A word matches if it is within one insertion, deletion, substitution or adjacent transposition of the dictionary
    word, or has it as a suffix, as in German and Dutch compound nouns. Dictionary words shorter than ``min_length``
    are excluded to avoid false positives. Nulls never match.

    Two words that are one edit apart are equal after deleting at most one character from each, so the join keys are
    these deletion variants and the input word's suffixes.
    """
    terms = (
        dictionary.select(F.col("word").alias("meant"))
        .filter(F.length("meant") >= min_length)
        .distinct()
    )
    transpositions = _map_char_positions(
        "meant",
        lambda word, pos: F.overlay(word, F.reverse(F.substring(word, pos, 2)), pos),
    )
    index = broadcast_if_small(
        terms.select(
            "meant",
            transpositions.alias("swaps"),
            F.explode(_deletion_variants("meant")).alias("key"),
        )
    )

    # No match needs a longer suffix than this, so truncating bounds the cost of very long words.
    max_suffix_length = (terms.agg(F.max(F.length("meant"))).first()[0] or 0) + 1
    suffixes = words.select(
        "word", F.right("word", F.lit(max_suffix_length)).alias("tail")
    )
    join_keys = F.array_union(
        _deletion_variants("tail"), _map_char_positions("tail", F.right)
    )
    is_within_one_edit = (F.levenshtein("word", "meant", 1) >= 0) | F.array_contains(
        "swaps", F.col("word")
    )
    candidates = suffixes.select("word", F.explode(join_keys).alias("key")).join(
        index, "key"
    )
    return (
        candidates.filter(is_within_one_edit | F.endswith("word", "meant"))
        .select("word", "meant")
        .distinct()
    )


def _deletion_variants(column: str) -> Column:
    """Return an array of the word's single-character deletions, plus the word itself."""
    return F.array_append(
        _map_char_positions(
            column, lambda word, pos: F.overlay(word, F.lit(""), pos, 1)
        ),
        F.col(column),
    )


def _map_char_positions(
    column: str, func: Callable[[Column, Column], Column]
) -> Column:
    return F.transform(
        F.sequence(F.lit(1), F.length(column)), lambda pos: func(F.col(column), pos)
    )
