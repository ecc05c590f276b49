"""Detect licence notices using a positional inverted index of each template's rarest words.

A template matches at the position of its first key phrase if its other key phrases and enough of its words occur within
``slack`` words of their expected positions. A match that may miss m words must contain at least two of any m + 2, so
only the m + 2 words with the highest IDF are indexed. A candidate is verified only when two postings agree on the
template's start position.
"""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacancylens.llm.arrays import (
    list_array,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)
from vacancylens.llm.license_templates import TEMPLATES, Template
from vacancylens.llm.tasks import Columns, map_texts
from vacancylens.llm.words import ALPHANUMERIC, Texts

_SCAN_SCHEMA = "n_words long, matches array<struct<template int, label string, word long, coverage double>>"


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES, slack: int = 2
) -> DataFrame:
    """Return ``(doc_id, n_words, matches, labels, score)`` for every text, in a single pass with no shuffle.

    Words are ASCII-lowercased runs of letters and digits. Each match holds the ``template`` index, its ``label``, the
    zero-based ``word`` position of the first key phrase, and the ``coverage``: the fraction of the template's words
    that were found. Matches may overlap and are ordered by word, then template. ``labels`` is deduplicated and sorted.
    ``score`` is the highest coverage, or 0 if there is no match (including for empty texts).
    """
    index = LicenseIndex(templates, slack)
    return map_texts(docs, lambda: index.scan, _SCAN_SCHEMA).withColumns(
        {
            "labels": F.sort_array(F.array_distinct("matches.label")),
            "score": F.coalesce(F.array_max("matches.coverage"), F.lit(0.0)),
        }
    )


class _ParsedTemplate(NamedTuple):
    terms: list[int]
    key_phrases: list[range]
    min_found: int


class LicenseIndex:
    """Inverted index from terms to ``(template, position)`` postings, covering only each template's rarest words."""

    def __init__(self, templates: Sequence[Template], slack: int):
        self._slack = slack
        self._labels = pa.array([template.label for template in templates], pa.string())
        term_to_id = defaultdict(lambda: len(term_to_id))
        self._wordings = [
            _parse_template(template, term_to_id) for template in templates
        ]
        vocabulary = list(term_to_id)
        self._terms = pa.array(vocabulary, pa.large_binary())
        doc_freq = Counter(
            term for template in self._wordings for term in set(template.terms)
        )

        postings = []
        for template_id, (terms, _, min_found) in enumerate(self._wordings):
            # Highest IDF means lowest document frequency across templates. Ties favour longer words (rarer in prose).
            rarest = sorted(
                enumerate(terms),
                key=lambda entry: (doc_freq[entry[1]], -len(vocabulary[entry[1]])),
            )
            postings += [
                (term, template_id, position)
                for position, term in rarest[: len(terms) - min_found + 2]
            ]
        posting_terms, self._templates, self._positions = (
            np.array(sorted(postings), np.int64).reshape(-1, 3).T
        )
        # The last term id is reserved for out-of-vocabulary (OOV) words, which appear in no template.
        self._posting_offsets = lengths_to_offsets(
            np.bincount(posting_terms, minlength=len(term_to_id) + 1)
        )

    def scan(self, texts: Texts) -> Columns:
        """Return the word count and template matches for each text."""
        words = texts.lower().words(ALPHANUMERIC)
        oov_id = len(self._terms)
        # Pad between texts so that a match cannot cross a text boundary.
        padding = (
            max((len(template.terms) for template in self._wordings), default=0)
            + 2 * self._slack
        )
        text_starts = words.offsets + padding * np.arange(1, len(words.offsets) + 1)
        stream = np.full(text_starts[-1], oov_id)
        word_to_term = (
            pc.index_in(words.vocabulary, self._terms).fill_null(oov_id).to_numpy()
        )
        stream[concat_ranges(text_starts[:-1], np.diff(words.offsets))] = word_to_term[
            words.ids
        ]

        hit_templates, hit_starts = self._look_up(stream)
        results = [(np.zeros(0, int), np.zeros(0, int), np.zeros(0))]
        for template_id in np.unique(hit_templates):
            template = self._wordings[template_id]
            positions, coverage = self._verify(
                template,
                stream,
                self._agreed(template, hit_starts[hit_templates == template_id]),
            )
            results.append((np.full(len(positions), template_id), positions, coverage))
        template_ids, positions, coverage = map(np.concatenate, zip(*results))
        order = np.lexsort((template_ids, positions))
        template_ids = template_ids[order]
        positions = positions[order]
        coverage = coverage[order]

        offsets = np.searchsorted(positions, text_starts)
        fields = [
            template_ids,
            self._labels.take(template_ids),
            positions - text_starts[offsets_to_segment_ids(offsets)],
            coverage,
        ]
        matches = pa.StructArray.from_arrays(
            fields, ["template", "label", "word", "coverage"]
        )
        return {
            "n_words": np.diff(words.offsets),
            "matches": list_array(matches, offsets),
        }

    def _look_up(self, stream: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the template id and implied start position for each posting of each word in the stream."""
        n_postings = np.diff(self._posting_offsets)[stream]
        positions = np.flatnonzero(n_postings)
        postings = concat_ranges(
            self._posting_offsets[stream[positions]], n_postings[positions]
        )
        return (
            self._templates[postings],
            np.repeat(positions, n_postings[positions]) - self._positions[postings],
        )

    def _agreed(self, template: _ParsedTemplate, starts: np.ndarray) -> np.ndarray:
        """Return candidate starts supported by two nearby postings, or by one if a single word is enough to match."""
        starts = np.sort(starts)
        if template.min_found > 1:
            starts = starts[:-1][np.diff(starts) <= 2 * self._slack]
        return np.unique(starts[:, None] + np.arange(-self._slack, self._slack + 1))

    def _verify(
        self, template: _ParsedTemplate, stream: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Verify candidate starts and return the first key phrase's position and the coverage for each match."""

        def terms_match(positions, slack):
            return np.any(
                [
                    np.all(
                        [
                            stream[starts + shift + position]
                            == template.terms[position]
                            for position in positions
                        ],
                        axis=0,
                    )
                    for shift in range(-slack, slack + 1)
                ],
                axis=0,
            )

        first_phrase, *other_phrases = template.key_phrases
        starts = starts[terms_match(first_phrase, 0)]
        for phrase in other_phrases:
            starts = starts[terms_match(phrase, self._slack)]
        n_found = np.sum(
            [
                terms_match([position], self._slack)
                for position in range(len(template.terms))
            ],
            axis=0,
        )
        is_match = n_found >= template.min_found
        return starts[is_match] + first_phrase.start, n_found[is_match] / len(
            template.terms
        )


def _parse_template(
    template: Template, term_to_id: dict[bytes, int]
) -> _ParsedTemplate:
    parts = (
        Texts.of(pa.array(re.split("[{}]", template.wording)))
        .lower()
        .words(ALPHANUMERIC)
    )
    key_phrases = [
        range(start, stop)
        for start, stop in zip(parts.offsets[1::2], parts.offsets[2::2])
    ]
    if not key_phrases or not all(key_phrases):
        raise ValueError(
            f"a template needs key phrases in braces, each with a word: {template.wording!r}"
        )
    terms = [term_to_id[word] for word in parts.vocabulary.take(parts.ids).to_pylist()]
    min_found = max(
        math.ceil(template.min_coverage * len(terms) - 1e-9), sum(map(len, key_phrases))
    )
    return _ParsedTemplate(terms, key_phrases, min_found)
