"""Tests for repeated passage removal against a brute-force sliding-window reference."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    as_tuples,
    index_by_doc_id,
    documents,
    generate_text,
)
from vacancylens.llm import queries
from vacancylens.llm.repeated_passages import remove_repeated_passages
from vacancylens.llm.suffix_sampling import sample_suffixes
from vacancylens.llm.suffix_sort import SortedStrings
from vacancylens.llm.words import Texts
from vacancylens.llm.workspace import Workspace


def word_ngrams(text, n_words):
    matches = list(re.finditer(rb"[^\x20\x09-\x0D]+", text)) if n_words else []
    words = [match[0] for match in matches]
    for first, last in zip(
        range(len(matches)), range((n_words or 1) - 1, len(matches))
    ):
        yield b" ".join(words[first : last + 1]), slice(
            matches[first].start(), matches[last].end()
        )


def reference_passage_removal(texts, min_bytes, n_words=None):
    encoded = [(text or "").encode() for text in texts]
    window_counts = Counter(
        text[start : start + min_bytes]
        for text in encoded
        for start in range(len(text) - min_bytes + 1)
    )
    ngram_counts = Counter(
        ngram for text in encoded for ngram, _ in word_ngrams(text, n_words)
    )
    for text in encoded:
        removal_mask = np.zeros(len(text), bool)
        for ngram, span in word_ngrams(text, n_words):
            if ngram_counts[ngram] > 1:
                removal_mask[span] = True
        for start in range(len(text) - min_bytes + 1):
            if window_counts[text[start : start + min_bytes]] > 1:
                removal_mask[start : start + min_bytes] = True
        spans = (
            np.flatnonzero(np.diff(removal_mask, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist()
        )
        yield {
            "n_bytes": len(text),
            "spans": [{"start": start, "stop": stop} for start, stop in spans],
            "kept": np.frombuffer(text, np.uint8)[~removal_mask].tobytes(),
        }


def assert_matches_reference(spark, texts, min_bytes, **options):
    results = index_by_doc_id(
        remove_repeated_passages(documents(spark, texts), min_bytes, **options)
    )
    for doc_id, expected in enumerate(
        reference_passage_removal(texts, min_bytes, options.get("n_words"))
    ):
        assert results[doc_id] == {"doc_id": doc_id, **expected}


def test_multikey_quicksort_sorts_strings_and_computes_lcp_array():
    rng = random.Random(6)
    strings = [
        bytes(rng.choices([0, 1, 255], [12, 1, 1], k=rng.randrange(40)))
        for _ in range(3000)
    ]
    result = SortedStrings(Texts.of(pa.array(strings)))
    ordered = [strings[i] for i in result.order]
    assert ordered == sorted(strings)
    assert result.common.tolist() == [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *ordered], ordered)
    ]


@pytest.mark.parametrize("bucket_size", [30_000, 60])
def test_frequent_passages_in_varied_contexts_across_buckets(spark, bucket_size):
    rng = random.Random(7)

    def generate_noise(length_limit):
        return "".join(rng.choices("ab", k=rng.randrange(length_limit)))

    passages = ["".join(rng.choices("cdefgh", k=size)) for size in (28, 33, 39, 40, 70)]
    texts = [
        generate_noise(20) + rng.choice(passages) + generate_noise(20)
        for _ in range(500)
    ]
    texts += [
        generate_noise(9)
        + (generate_noise(6) + str(i)) * rng.randrange(30)
        + generate_noise(9)
        for i in range(150)
    ]
    assert_matches_reference(spark, texts, 40, bucket_size=bucket_size)


def test_edge_case_texts_and_passages_at_length_threshold(spark):
    at_threshold, below_threshold = (
        generate_text(seed, 200).encode("ascii", "ignore").decode()[:size]
        for seed, size in ((1, 400), (2, 399))
    )
    long_text = EDGE_CASE_TEXTS[-1]
    texts = [
        *EDGE_CASE_TEXTS,
        f"<{at_threshold}>",
        f"[{at_threshold}]",
        f"<{below_threshold}>",
        f"[{below_threshold}]",
        "q" * 400,
        "w" * 401,
        long_text[-500:],
    ]
    assert_matches_reference(
        spark, [*texts, long_text[1000:1300], long_text[1300:1600]], 400
    )


def test_ngrams_of_short_words_at_word_count_threshold(spark):
    at_threshold, below_threshold = (
        [f"{letter}{i}" for i in range(size)] for letter, size in (("é", 51), ("b", 50))
    )
    texts = [
        f"{generate_text(seed, seed)} {separator.join(words)} {generate_text(-seed - 0.5, 9)}"
        for seed, (words, separator) in enumerate(
            [
                (at_threshold, " "),
                (at_threshold, "\n "),
                (below_threshold, " "),
                (below_threshold, " "),
            ]
        )
    ]
    assert [
        bool(row["spans"]) for row in reference_passage_removal(texts, 400, 51)
    ] == [True, True, False, False]
    assert not any(row["spans"] for row in reference_passage_removal(texts, 400))
    assert_matches_reference(
        spark, [*texts, *EDGE_CASE_TEXTS, "o " * 51, "u " * 52], 400, n_words=51
    )


def test_periodic_text_samples_few_suffixes():
    sample = sample_suffixes(Texts.of(pa.array(["a" * 100_000, "ab c" * 25_000])), 400)
    assert len(sample["anchors"].flatten()) <= 8


def test_whole_characters_option_preserves_valid_utf8(spark):
    passage = generate_text(3, 100)
    docs_df = documents(spark, [f"1é{passage}é1", f"2©{passage}è2"])
    assert as_tuples(remove_repeated_passages(docs_df), "kept") == [
        (b"1\xc3\xa91",),
        (b"2\xc2\xa82",),
    ]
    assert as_tuples(
        remove_repeated_passages(docs_df, whole_characters=True), "kept"
    ) == [(b"11",), (b"22",)]


def test_null_and_duplicate_ids(spark):
    duplicate_text, unique_text, null_id_text = (
        generate_text(seed, 100) for seed in range(3)
    )
    result_df = remove_repeated_passages(
        documents(
            spark,
            [
                (1, duplicate_text),
                (1, duplicate_text),
                (1, unique_text),
                (None, null_id_text),
                (None, null_id_text + "!"),
            ],
        )
    )
    assert as_tuples(result_df, "doc_id", "kept") == [
        (None, b""),
        (None, b"!"),
        (1, b""),
        (1, b""),
        (1, unique_text.encode()),
    ]


def test_empty_table(spark):
    assert remove_repeated_passages(documents(spark, [])).isEmpty()


def test_word_ngram_removal_uses_one_python_worker_per_task(spark, monkeypatch, capsys):
    original_store = Workspace.store
    map_in_arrow_counts = []

    def explain_and_store(workspace, df):
        df.explain()
        map_in_arrow_counts.append(capsys.readouterr().out.count("MapInArrow"))
        return original_store(workspace, df)

    monkeypatch.setattr(Workspace, "store", explain_and_store)
    assert_matches_reference(
        spark,
        [generate_text(1, 60), generate_text(1, 60), generate_text(2, 60)],
        400,
        n_words=51,
    )
    assert max(map_in_arrow_counts) == 1


def test_repeat_search_limits_batch_size(spark, large_batches):
    texts = [random.Random(seed // 2).randbytes(25_000).hex() for seed in range(100)]
    result_df = remove_repeated_passages(documents(spark, texts, partitions=1))
    assert large_batches.value == 0
    assert as_tuples(result_df, "n_bytes", "kept") == [(50_000, b"")] * 100


def test_query_counts_and_hashes_match_reference_on_sample_corpus(spark, data_root):
    dataset_dir = str(data_root / "sf0.001")
    docs = index_by_doc_id(queries.read_corpus_table(spark, dataset_dir, "documents"))
    texts = [doc["text"] for doc in docs.values()]
    expected = [
        (
            doc_id,
            row["n_bytes"],
            row["n_bytes"] - len(row["kept"]),
            len(row["spans"]),
            hashlib.sha256(row["kept"]).hexdigest(),
            ngram_row["n_bytes"] - len(ngram_row["kept"]),
        )
        for doc_id, row, ngram_row in zip(
            docs,
            reference_passage_removal(texts, 400),
            reference_passage_removal(texts, 2**31, 51),
        )
    ]
    assert as_tuples(
        queries.repeated_passage_removals(spark, dataset_dir), "*"
    ) == sorted(expected)


def test_query_reports_repeats_over_50_words_below_removal_threshold(spark, tmp_path):
    ngram_51, ngram_50 = (
        " ".join(f"{letter}{i}" for i in range(size))
        for letter, size in (("w", 51), ("v", 50))
    )
    texts = [
        f"{generate_text(seed, 30)} {ngram}"
        for seed, ngram in enumerate([ngram_51, ngram_51])
    ] + [ngram_50, f"again {ngram_50}", None]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    result_df = queries.repeated_passage_removals(spark, str(tmp_path))
    assert as_tuples(result_df, "doc_id", "n_removed", "n_word_run_bytes") == [
        (0, 0, len(ngram_51)),
        (1, 0, len(ngram_51)),
        (2, 0, 0),
        (3, 0, 0),
        (4, 0, 0),
    ]
