"""Test license scanning against a brute-force reference that tries every template at every word offset."""

import random
import re

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    as_tuples,
    index_by_doc_id,
    documents,
    split_normalized_words,
)
from vacancylens.llm import queries
from vacancylens.llm.license_scan import scan_licenses
from vacancylens.llm.license_templates import TEMPLATES, Template

SHIFTS = range(-2, 3)


def reference_matches(text):
    words, matches = split_normalized_words(text), []

    def matches_at(phrase, start, shifts):
        return any(
            start + shift >= 0
            and words[start + shift : start + shift + len(phrase)] == phrase
            for shift in shifts
        )

    for template_id, (label, wording, min_coverage) in enumerate(TEMPLATES):
        template_words = split_normalized_words(wording)
        (anchor_offset, anchor_phrase), *other_phrases = [
            (
                len(split_normalized_words(wording[: phrase_match.start()])),
                split_normalized_words(phrase_match[0]),
            )
            for phrase_match in re.finditer("{.*?}", wording)
        ]
        for start in range(-anchor_offset, len(words)):
            if matches_at(anchor_phrase, start + anchor_offset, [0]) and all(
                matches_at(phrase, start + offset, SHIFTS)
                for offset, phrase in other_phrases
            ):
                coverage = sum(
                    matches_at([word], start + offset, SHIFTS)
                    for offset, word in enumerate(template_words)
                ) / len(template_words)
                if coverage >= min_coverage:
                    matches.append(
                        {
                            "template": template_id,
                            "label": label,
                            "word": start + anchor_offset,
                            "coverage": coverage,
                        }
                    )
    return sorted(matches, key=lambda match: (match["word"], match["template"]))


def test_indexed_scan_matches_brute_force_reference(spark):
    rng = random.Random(3)

    def perturb_template(template):
        words = re.sub("[{}]", "", template.wording).split()
        return " ".join(
            rng.choices([word, "", f"{word} extra", "other"], [30, 1, 1, 1])[0]
            for word in words
        )

    texts = EDGE_CASE_TEXTS + [
        " ".join(map(perturb_template, rng.choices(TEMPLATES, k=3))) for _ in range(300)
    ]
    results = index_by_doc_id(scan_licenses(documents(spark, texts)))
    for doc_id, text in enumerate(texts):
        assert (results[doc_id]["n_words"], results[doc_id]["matches"]) == (
            len(split_normalized_words(text)),
            reference_matches(text),
        )
    assert (
        sum(
            match["coverage"] < 1
            for row in results.values()
            for match in row["matches"]
        )
        > 50
    )


def test_key_phrases_are_required_and_do_not_span_documents(spark):
    rows = [
        (1, "This is free and unencumbered software released into the public domain."),
        (2, "This is free and unencumbered software released into the private domain."),
        (3, "under the MIT"),
        (3, "License"),
        (None, "(c) ALL RIGHTS, reserved"),
    ]
    result_df = scan_licenses(documents(spark, rows, partitions=1))
    assert as_tuples(result_df, "doc_id", "labels", "score") == [
        (None, ["all-rights-reserved"], 1),
        (1, ["unlicense"], 1),
        (2, [], 0),
        (3, [], 0),
        (3, [], 0),
    ]


def test_query_summarizes_license_name_mentions(spark, tmp_path):
    texts = [
        "An MIT-license; the GNU Lesser General Public License, mit license",
        "permit license",
        None,
    ]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    assert as_tuples(queries.license_labels(spark, str(tmp_path)), "*") == [
        (0, 11, 3, 1, 9, "gpl,mit", "gpl,lgpl,mit", 1),
        (1, 2, 0, None, None, "", "", 0),
        (2, 0, 0, None, None, "", "", 0),
    ]


def test_empty_table_and_custom_templates(spark):
    assert scan_licenses(documents(spark, [])).isEmpty()
    assert scan_licenses(
        documents(spark, ["under WTFPL"]), [Template("free", "{wtfpl}")]
    ).first().labels == ["free"]
    with pytest.raises(ValueError, match="key phrases"):
        scan_licenses(documents(spark, []), [Template("vague", "some licence")])
