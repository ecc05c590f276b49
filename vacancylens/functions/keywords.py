"""Whole-word keyword matching in a single pass over each text, regardless of the number of keywords."""

import re
from collections.abc import Collection, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from vacancylens.functions.text import SEPARATOR, WHITE_SPACE, WORD_END, null_to_empty

_DELIMITER = "~"
_PREFILTER_LENGTH = 3


def advert_text(
    title: Column | str = "title", description: Column | str = "description"
) -> Column:
    """Join the title and description with a space to form the text searched for keywords."""
    return F.concat(null_to_empty(title), F.lit(" "), null_to_empty(description))


def mentions_any(text: Column | str, keywords: Collection[str]) -> Column:
    """Return whether the text contains any keyword as a whole word, ignoring case. The result is never null."""
    return _prepend_separator(text).rlike(_build_keyword_pattern(keywords))


def keyword_digest(text: Column | str, keywords: Collection[str]) -> Column:
    """Extract the keyword matches from the text and join them into a digest string.

    For any of these keywords, ``mentions_any`` returns the same result on the digest as on the full text, so a long
    advert only needs to be scanned once for all labels.
    """
    return F.array_join(
        F.regexp_extract_all(
            _prepend_separator(text), F.lit(_build_keyword_pattern(keywords)), 1
        ),
        "\n\n",
    )


def labels_where(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the labels whose condition is true, in ascending order."""
    return F.array_compact(
        F.array(*[F.when(conditions[label], label) for label in sorted(conditions)])
    )


def contains_term(text: Column, term: Column) -> Column:
    """Return whether the text contains the ``term`` column's value as a whole word (literal, case-sensitive match)."""
    escaped = F.regexp_replace(term, r"\p{Punct}", r"\\$0")
    return F.contains(text, term) & F.regexp_like(
        _prepend_separator(text), F.concat(F.lit(SEPARATOR), escaped, F.lit(WORD_END))
    )


def _prepend_separator(text: Column | str) -> Column:
    """Add a separator before the first word. This avoids Java's lookbehind, which mishandles letters above U+FFFF."""
    return F.concat(F.lit(" "), null_to_empty(text))


def _build_keyword_pattern(keywords: Collection[str]) -> str:
    """Build a regex that captures the longest keyword at each word start, using a lookahead so matches can overlap."""
    if not keywords:
        return "(?!)()"
    optional_separator = f"[-{WHITE_SPACE}]?"
    longest_first = sorted(keywords, key=len, reverse=True)
    alternation = "|".join(
        optional_separator.join(map(re.escape, keyword.split(_DELIMITER)))
        for keyword in longest_first
    )
    return f"(?iu){SEPARATOR}(?={_build_prefilter_pattern(keywords)})(?=({alternation}){WORD_END})"


def _build_prefilter_pattern(keywords: Collection[str]) -> str:
    """Build one character class per prefix position, to reject most words before any keyword is tried."""
    prefixes = [
        keyword.split(_DELIMITER)[0][:_PREFILTER_LENGTH] for keyword in keywords
    ]
    return "".join(
        f"[{re.escape(''.join(sorted(set(characters))))}]"
        for characters in zip(*prefixes)
    )
