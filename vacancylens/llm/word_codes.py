"""Encode words as fixed-width codes, so a word sequence maps to a byte sequence of known length.

Words are case-sensitive and split on ASCII whitespace. Each code is a 32-bit hash, so the collision probability for
a given pair of words is about one in four billion.
"""

import re
from collections.abc import Sequence

import numpy as np

from vacancylens.llm.words import NON_SPACE, Texts

CODE_BYTES = 4

_WORD = re.compile(rb"\S+")


def word_codes(texts: Texts) -> Texts:
    """Encode each text as its concatenated word codes."""
    words = texts.words(NON_SPACE)
    return Texts(
        words.hashes().astype("<u4").view(np.uint8), CODE_BYTES * words.offsets
    )


def to_text_spans(
    text: bytes, code_spans: Sequence[tuple[int, int]]
) -> list[tuple[int, int]]:
    """Map each code span to a byte span of the original text, covering the words whose codes it fully contains."""
    word_spans = [match.span() for match in _WORD.finditer(text)] if code_spans else []
    return [
        (word_spans[-(-start // CODE_BYTES)][0], word_spans[stop // CODE_BYTES - 1][1])
        for start, stop in code_spans
    ]
