"""Tests for the certified quality rules, the quality classifier and the text statistics both use."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    as_tuples,
    index_by_doc_id,
    documents,
    generate_text,
    split_on_whitespace,
)
from vacancylens.llm import queries
from vacancylens.llm.quality_classifier import (
    BoostingConfig,
    fit_boosted_model,
    classify_quality,
)
from vacancylens.llm.quality_rules import (
    RiskPolicy,
    apply_quality_rules,
    binomial_upper_bound,
)
from vacancylens.llm.signals import compute_text_stats
from vacancylens.operators.materialize import local_table


def labels(spark, rows):
    return local_table(spark, rows, "doc_id long, quality int")


def add_noise(text):
    """Insert symbols to produce synthetic low-quality text."""
    return text.replace(" ", "### ")


def reference_counts(text):
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "n_stutters": sum(a == b for a, b in zip(words, words[1:])),
        "n_single_words": list(Counter(words).values()).count(1),
    }


def test_text_stats_match_reference_counts(spark):
    rng = random.Random(1)
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(["a ", "#\n", "a "], k=rng.randrange(60)))
        for _ in range(300)
    ]
    stats = index_by_doc_id(compute_text_stats(documents(spark, texts)))
    for doc_id, text in enumerate(texts):
        assert reference_counts(text).items() <= stats[doc_id].items()


@pytest.mark.parametrize(
    "events, trials, error", [(0, 100, 0.05), (3, 50, 0.01), (400, 1000, 0.0125)]
)
def test_binomial_tail_probability_at_upper_bound_equals_significance_level(
    events, trials, error
):
    rate = binomial_upper_bound(events, trials, error)
    tail_probability = sum(
        math.comb(trials, k) * rate**k * (1 - rate) ** (trials - k)
        for k in range(events + 1)
    )
    assert tail_probability == pytest.approx(error, rel=1e-6)


def test_binomial_upper_bound_is_one_with_no_trials_or_all_events():
    assert binomial_upper_bound(0, 0, 0.05) == binomial_upper_bound(7, 7, 0.05) == 1


def test_thresholds_apply_only_in_strata_validated_on_holdout(spark):
    # IDs below 600 are in the null stratum. In 'code', a quarter of the good texts are noisy; 'rare' has few labels.
    stratum = F.when(F.col("doc_id") >= 640, "rare").when(
        F.col("doc_id") >= 600, "code"
    )
    texts = [
        (
            add_noise(generate_text(doc_id, 80))
            if doc_id % 4 == 0
            else generate_text(doc_id, 80)
        )
        for doc_id in range(660)
    ]
    labels_df = labels(
        spark,
        [(doc_id, int(doc_id % 4 > 0 or 600 <= doc_id < 640)) for doc_id in range(660)],
    )
    results = index_by_doc_id(
        apply_quality_rules(
            documents(spark, texts).withColumn("lang", stratum), labels_df
        )
    )

    assert all(
        "symbols" in results[doc_id]["failed_rules"] for doc_id in range(0, 600, 4)
    )
    assert not any(results[doc_id]["kept"] for doc_id in range(0, 600, 4))
    assert sum(not results[doc_id]["kept"] for doc_id in range(600) if doc_id % 4) <= 5
    assert 0 < results[0]["false_rejection_bound"] <= RiskPolicy().max_false_rejection
    assert all(
        results[doc_id]["kept"] and results[doc_id]["false_rejection_bound"] == 0
        for doc_id in range(600, 660)
    )


def test_false_rejection_bound_increases_with_stratum_count(spark):
    texts = [
        add_noise(generate_text(0, 80)) if doc_id % 4 == 0 else generate_text(0, 80)
        for doc_id in range(900)
    ]
    labels_df = labels(spark, [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(900)])

    def get_result(n_other_strata):
        stratum = F.when(F.col("doc_id") >= 600, F.col("doc_id") % n_other_strata)
        return index_by_doc_id(
            apply_quality_rules(
                documents(spark, texts).withColumn("lang", stratum), labels_df
            )
        )[1]

    assert (
        0
        < get_result(1)["false_rejection_bound"]
        < get_result(25)["false_rejection_bound"]
    )


def test_base_rule_threshold_boundaries_without_labels(spark):
    def build_text_with_repeat(n_filler_words):
        return " ".join([*"abcdefghi", *map(str, range(n_filler_words)), *"abcdefghi"])

    rows = [
        (1, generate_text(1, 19)),
        (2, generate_text(1, 20)),
        (2, generate_text(1, 20)),
        (3, build_text_with_repeat(42)),
        (4, build_text_with_repeat(41)),
        (None, None),
    ]
    result_df = apply_quality_rules(
        documents(spark, rows), labels(spark, [(None, 1), (1, None)])
    )
    assert as_tuples(result_df, "doc_id", "base_failed", "kept") == [
        (None, True, False),
        (1, True, False),
        (2, False, True),
        (2, False, True),
        (3, False, True),
        (4, True, False),
    ]


def test_pairwise_interactions_learn_xor():
    features = np.random.default_rng(0).random((4000, 4))
    targets = (features[:, 1] > 0.5) ^ (features[:, 3] > 0.5)

    def accuracy(model):
        return np.mean(
            (model.log_odds(model.bins(features[3000:])) > 0) == targets[3000:]
        )

    additive_model, pairwise_model = (
        fit_boosted_model(
            features[:3000], targets[:3000].astype(float), BoostingConfig(pairs=n_pairs)
        )
        for n_pairs in (0, 1)
    )
    assert (1, 3) in pairwise_model.tables
    assert accuracy(additive_model) < 0.6 and accuracy(pairwise_model) > 0.95


def test_classifier_is_accurate_on_held_out_documents(spark, data_dir):
    labels_df = queries.read_corpus_table(spark, data_dir, "labels")
    scored_df = queries.quality_scores(spark, data_dir).join(labels_df, "doc_id")
    rows = scored_df.collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    for quality in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == quality
                    for row in rows
                    if row.held_out and row.quality == quality
                ]
            )
            >= 0.85
        )


def test_scores_depend_only_on_text_and_are_partition_invariant(spark):
    texts = [
        (
            add_noise(generate_text(doc_id, 40))
            if doc_id % 2
            else generate_text(doc_id, 40)
        )
        for doc_id in range(80)
    ]
    rows = [*enumerate(texts + EDGE_CASE_TEXTS), (None, texts[1]), (0, texts[0])]
    labels_df = labels(
        spark,
        [(doc_id, 1 - doc_id % 2) for doc_id in range(80)]
        + [(0, 1), (None, 0), (5, None), (999, 0)],
    )
    single_partition, multi_partition = (
        as_tuples(
            classify_quality(
                documents(spark, rows, n_partitions),
                labels_df,
                BoostingConfig(max_training_rows=50),
            ),
            "doc_id",
            "score",
        )
        for n_partitions in (1, 5)
    )
    scores = dict(single_partition)
    assert (
        single_partition == multi_partition
        and len(single_partition) == len(rows)
        and all(0 <= score <= 1 for score in scores.values())
    )
    assert scores[None] == scores[1] < 0.2 < 0.8 < scores[0]


def test_empty_labels_or_documents(spark):
    empty_labels_df = labels(spark, [])
    assert as_tuples(
        classify_quality(documents(spark, ["some text", None]), empty_labels_df),
        "score",
    ) == [(0.5,), (0.5,)]
    assert classify_quality(documents(spark, []), empty_labels_df).isEmpty()
    assert apply_quality_rules(documents(spark, []), empty_labels_df).isEmpty()
