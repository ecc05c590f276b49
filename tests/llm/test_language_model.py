"""Test the language model's token counts, probability normalization and learning from context."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    as_tuples,
    index_by_doc_id,
    documents,
    lower,
    generate_text,
    split_on_whitespace,
)
from vacancylens.llm import language_model, queries
from vacancylens.llm.language_model import (
    TrainingConfig,
    score_texts,
    train_language_model,
)
from vacancylens.llm.maxent import BRANCHES, AdaGrad, WordClasses, log_gains


def tokens(text):
    return [*split_on_whitespace(lower(text)), None]


@pytest.mark.parametrize("max_outcomes", [0, 50, 1 << 18])
def test_base_scores_are_exact_for_any_max_outcomes(spark, max_outcomes):
    train_texts = [*EDGE_CASE_TEXTS, "THE The Ü"]
    rows = [
        *enumerate([*train_texts, generate_text("new", 300), "unseen ü"]),
        (None, "the"),
        (3, "x"),
    ]
    counts = Counter(token for text in train_texts for token in tokens(text))
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)

    model = train_language_model(
        documents(spark, train_texts),
        TrainingConfig(max_outcomes=max_outcomes, hash_bits=10),
    )
    scores = score_texts(documents(spark, rows), model).collect()
    assert (
        model.n_tokens == counts.total()
        and len(model.frequent) <= max_outcomes
        and len(scores) == len(rows)
    )
    for row in scores:
        token_counts = [counts[token] for token in tokens(dict(rows)[row.doc_id])]
        assert (row.n_tokens, row.n_known) == (
            len(token_counts),
            np.count_nonzero(token_counts),
        )
        assert row.base_score == pytest.approx(
            sum(math.log10((count + 0.5) / smoothed_total) for count in token_counts),
            rel=1e-10,
        )
        assert -math.inf < row.score < 0


@pytest.mark.parametrize("n_outcomes", [1, 2, 16, 17, 700])
def test_outcome_probabilities_sum_to_one(n_outcomes):
    masses = 1 / np.arange(1, n_outcomes + 1)
    outcomes = np.arange(n_outcomes)
    weights = np.random.default_rng(0).normal(size=(64, BRANCHES)).astype(np.float32)
    context = np.array([[11], [2**63]], np.uint64).repeat(n_outcomes, axis=1)
    gains = log_gains(WordClasses.of(masses), weights, outcomes, context)
    assert (masses / masses.sum() * np.exp(gains)).sum() == pytest.approx(1, abs=1e-5)


def test_adagrad_updates_follow_gradient_in_expectation():
    rng = np.random.default_rng(1)
    classes = WordClasses.of(np.arange(1.0, 41))
    weights = rng.normal(size=(32, BRANCHES)).astype(np.float32)
    outcomes = rng.integers(40, size=200)
    features = rng.integers(2**60, size=(2, 200)).astype(np.uint64)
    repeats, step_size = 1000, 1e-5
    optimizer = AdaGrad(classes, weights, np.full(32, step_size**-2), learning_rate=1)
    optimizer.step(np.tile(outcomes, repeats), np.tile(features, repeats))
    delta = optimizer.weights - weights
    before, after = (
        log_gains(classes, table, outcomes, features).sum()
        for table in (weights, optimizer.weights)
    )
    assert after - before == pytest.approx(
        (delta**2).sum() / (repeats * step_size), rel=0.05
    )


def test_skip_gram_features_learn_non_adjacent_dependencies(spark):
    rng = random.Random(12)

    def generate_bracketed_text():
        return " ".join(
            f"open{pair_id} filler{rng.randrange(5)} close{pair_id}"
            for pair_id in rng.choices(range(8), k=60)
        )

    train_df, held_out_df = (
        documents(spark, [generate_bracketed_text() for _ in range(size)], partitions=2)
        for size in (200, 20)
    )

    def compute_mean_gain(patterns):
        model = train_language_model(
            train_df, TrainingConfig(patterns, hash_bits=12, minibatch=256)
        )
        return np.mean(
            [
                (row.score - row.base_score) / row.n_tokens
                for row in score_texts(held_out_df, model).collect()
            ]
        )

    bigram_gain = compute_mean_gain(((1,),))
    assert bigram_gain > 0.3 and compute_mean_gain(((1,), (2,))) > bigram_gain + 0.2


def test_tail_words_are_used_as_context_and_targets(spark):
    pairs = [f"open{pair_id} close{pair_id}" for pair_id in range(8)]
    mismatched_pairs = [f"open{pair_id} close{pair_id ^ 1}" for pair_id in range(8)]
    config = TrainingConfig(max_outcomes=1, hash_bits=12, minibatch=64)
    model = train_language_model(documents(spark, pairs * 100, partitions=2), config)
    rows = index_by_doc_id(
        score_texts(documents(spark, pairs + mismatched_pairs), model)
    )
    for pair_id in range(8):
        assert rows[pair_id]["base_score"] == pytest.approx(
            rows[pair_id + 8]["base_score"]
        )
        assert rows[pair_id]["score"] > rows[pair_id + 8]["score"] + 1


@pytest.mark.parametrize("tail_classes", [3, 1 << 18])
def test_frequent_tail_and_unknown_word_probabilities_sum_to_one(spark, tail_classes):
    rng = random.Random(3)
    words = [f"word{index}" for index in range(40)]
    texts = [
        " ".join(rng.choices(words, [1 / rank for rank in range(1, 41)], k=30))
        for _ in range(100)
    ]
    config = TrainingConfig(
        ((2,),), max_outcomes=10, hash_bits=10, minibatch=256, tail_classes=tail_classes
    )
    model = train_language_model(documents(spark, texts), config)
    rows = index_by_doc_id(score_texts(documents(spark, ["", "unseen", *words]), model))
    # The only feature skips a word, so the end-of-sequence token is as likely after one word as in an empty text.
    eos_prob, *text_probs = (10 ** rows[doc_id]["score"] for doc_id in range(len(rows)))
    assert eos_prob + sum(text_probs) / eos_prob == pytest.approx(1, abs=1e-6)


def test_weight_table_grows_with_corpus_size_up_to_limit(spark):
    model = train_language_model(
        documents(spark, ["one two " * 1000] * 70, partitions=2)
    )
    assert len(model.weights) == 1 << 18
    assert [
        TrainingConfig().n_rows(n_tokens) for n_tokens in (0, 1 << 19, 10**12)
    ] == [1 << 17, 1 << 19, 1 << 20]
    assert (
        TrainingConfig(max_hash_bits=24).n_rows(10**7) == 1 << 24
        and TrainingConfig(hash_bits=8).n_rows(10**7) == 1 << 8
    )


def test_arrow_batch_size_is_bounded_and_does_not_affect_weights(
    spark, configure, large_batches
):
    docs = documents(
        spark, [generate_text(seed, 2000) for seed in range(20)] * 30, partitions=1
    )
    model = train_language_model(docs, TrainingConfig(hash_bits=12))
    assert score_texts(docs, model).count() == 600
    assert large_batches.value == 0

    configure({"spark.sql.execution.arrow.maxBytesPerBatch": "64m"})
    assert np.array_equal(
        train_language_model(docs, TrainingConfig(hash_bits=12)).weights, model.weights
    )
    assert large_batches.value > 0


def train_single_task(model, texts):
    """Run one training task on the texts, starting from zero weights, and return its serialized delta blocks."""
    state = np.zeros((len(model.weights), BRANCHES + 1), np.float32)
    state[:, -1] = model.training.damping
    batch = pa.record_batch(
        {"text": pa.array([(text or "").encode() for text in texts], pa.binary())}
    )
    deltas = language_model._compute_task_deltas(
        [batch], model.frequent, model.tail, model.classes, state, model.training
    )
    return [block for delta in deltas for block in delta["change"]]


def test_shuffled_deltas_compress_smaller_than_nonzero_weights_with_lz4(spark):
    texts = [generate_text(seed, 300) for seed in range(30)]
    model = train_language_model(
        documents(spark, texts, partitions=1),
        TrainingConfig(hash_bits=12, synchronisations=1),
    )
    shuffle_payload = b"".join(train_single_task(model, texts))
    nonzero_weights = model.weights[model.weights != 0]
    assert len(pa.compress(shuffle_payload, "lz4")) < len(
        pa.compress(nonzero_weights, "lz4")
    )


@pytest.mark.parametrize(
    "texts", [EDGE_CASE_TEXTS, [None], [""]], ids=["odd", "null", "empty"]
)
@pytest.mark.parametrize("hash_bits", [4, 12])
def test_single_task_weights_match_model_weights_exactly(
    spark, monkeypatch, texts, hash_bits
):
    rows = [(doc_id, text) for doc_id in (None, 7, 7) for text in texts]
    docs = documents(spark, rows, partitions=1)
    model = train_language_model(
        docs, TrainingConfig(hash_bits=hash_bits, synchronisations=1)
    )

    optimizer = AdaGrad(
        model.classes,
        np.zeros_like(model.weights),
        np.full(len(model.weights), 8.0),
        learning_rate=0.5,
    )
    monkeypatch.setattr(language_model, "AdaGrad", lambda *_: optimizer)
    train_single_task(model, [row.text for row in docs.collect()])
    assert np.array_equal(model.weights, optimizer.weights)
    assert score_texts(docs, model).count() == len(rows)


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, data_dir):
    rows = index_by_doc_id(queries.language_model_scores(spark, data_dir)).values()
    assert {row["train_tokens"] for row in rows} == {
        sum(row["n_tokens"] for row in rows if not row["held_out"])
    }
    assert (
        np.mean([row["score"] > row["base_score"] for row in rows if row["held_out"]])
        > 0.85
    )


def test_empty_tables(spark):
    model = train_language_model(documents(spark, []), TrainingConfig(hash_bits=8))
    assert score_texts(documents(spark, []), model).isEmpty()
    assert as_tuples(score_texts(documents(spark, ["two words"]), model), "*") == [
        (0, 3, 0, 0, 0)
    ]
