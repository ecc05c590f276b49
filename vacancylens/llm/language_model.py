"""Train a maximum-entropy language model on a corpus and score texts with it.

Texts are split on ASCII whitespace, ASCII-lowercased and terminated with an end-of-sequence (EOS) token. Every token in
the corpus is counted, and every word is hashed for use as a context feature. The most frequent words each get their own
model outcome and are shipped to the tasks. All other words are hashed into tail classes. Each tail class is a single
outcome, whose probability is split among its words by joining on their exact counts. One more outcome represents
unknown words. With zero weights the model reduces to a smoothed unigram model; training learns context-dependent
adjustments to that baseline.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacancylens.llm.arrays import list_array, lengths_to_offsets, segment_sums
from vacancylens.llm.maxent import (
    BRANCHES,
    AdaGrad,
    WordClasses,
    context_features,
    log_gains,
)
from vacancylens.llm.tasks import (
    SMALL_BATCH_CONF,
    Columns,
    map_batches,
    map_texts,
    text_batches,
    text_bytes,
)
from vacancylens.llm.words import NON_SPACE, Texts, Words
from vacancylens.llm.workspace import scratch_tables, store_result
from vacancylens.session import default_settings

# Additive smoothing pseudocount, applied to every word and to the single unknown token.
SMOOTHING = 0.5

_MIN_HASH_BITS = 17
_ROWS_PER_BLOCK = 512
_BLOCKS_PER_BATCH = 64
_MAX_WAITING_TEXTS = 10_000
_SCORES = "n_tokens long, n_frequent long, frequent_log double, gain double, rare array<binary>, shift array<float>"

# Step sizes repeat, but Spark's LZ4 shuffle compression does little for floats. Higher zstd levels cost much more
# for little gain.
_ZSTD_LEVEL = 4


@dataclass(frozen=True)
class TrainingConfig:
    """Model size and training hyperparameters.

    The driver collects only ``max_outcomes`` words, the masses of the ``tail_classes`` and ``2 ** hash_bits`` weight
    rows. If ``hash_bits`` is unset, the row count is the number of training tokens, rounded up to a power of two and
    clamped between ``2 ** 17`` and ``2 ** max_hash_bits``. A row takes 68 bytes, so 20 bits need 71 MB, and each
    training task holds two copies.

    Each pattern defines one feature by the distances of its context words before the token: ``(1, 2)`` is a trigram and
    ``(2,)`` is a skip-gram. The first pattern is also used to predict words within classes. Training runs for one
    epoch, with each text assigned to one of the ``synchronisations`` rounds.
    """

    patterns: tuple[tuple[int, ...], ...] = ((1,), (1, 2), (2,), (3,))
    max_outcomes: int = 1 << 18
    hash_bits: int | None = None
    synchronisations: int = 2
    minibatch: int = 4096
    learning_rate: float = 0.5
    damping: float = 8.0
    tail_classes: int = 1 << 18
    max_hash_bits: int = 20

    def n_rows(self, n_tokens: int) -> int:
        """Return the number of weight rows for a corpus of ``n_tokens`` tokens."""
        auto_bits = min(
            max((n_tokens - 1).bit_length(), _MIN_HASH_BITS), self.max_hash_bits
        )
        return 1 << (auto_bits if self.hash_bits is None else self.hash_bits)


class LanguageModel(NamedTuple):
    """A trained model: ``counts (word, count)`` over ``n_tokens`` tokens, the ``frequent`` words and the weights.

    Outcome ids cover the frequent words first, then the unknown word, then the non-empty tail classes. ``tail`` maps
    each tail class to its outcome id; a word that hashes to an empty class is unknown.
    """

    counts: DataFrame
    n_tokens: int
    total_mass: float
    frequent: pa.Table
    tail: np.ndarray
    classes: WordClasses
    weights: np.ndarray
    training: TrainingConfig


def train_language_model(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train on all texts, including duplicates. With an empty corpus, every token is unknown and has probability 1.

    In each synchronisation round, every task takes gradient steps on its own partition, and Spark then averages the
    tasks' deltas. The weights therefore depend slightly on the partitioning; the counts do not.
    """
    texts = docs.select(text_bytes())
    batch_counts = map_batches(texts, _count_tokens, "word binary, count long")
    with default_settings(docs.sparkSession, SMALL_BATCH_CONF):
        counts = store_result(
            batch_counts.groupBy("word").agg(F.sum("count").alias("count")),
            "token-counts",
        )

    # Select frequent words by whole log2 count buckets, which avoids both a sort and tie-breaking.
    count_bucket = F.floor(F.log2("count"))
    histogram = sorted(
        counts.groupBy(count_bucket).agg(F.count("*"), F.sum("count")).collect(),
        reverse=True,
    )
    buckets, n_words, n_tokens = np.array(histogram, np.int64).reshape(-1, 3).T
    min_bucket = buckets[
        (np.cumsum(n_words) <= config.max_outcomes) & (buckets > 0)
    ].min(initial=64)
    frequent = (
        counts.filter(count_bucket >= int(min_bucket))
        .toArrow()
        .sort_by([("count", "descending"), ("word", "ascending")])
    )

    total_mass = float(n_tokens.sum() + SMOOTHING * (n_words.sum() + 1))
    masses = frequent["count"].to_numpy() + SMOOTHING
    tail_masses = _tail_masses(
        counts.filter(count_bucket < int(min_bucket)), config.tail_classes
    )
    has_words = tail_masses > 0
    tail = len(frequent) + np.cumsum(has_words) * has_words
    classes = WordClasses.of(
        np.concatenate([masses, [SMOOTHING], tail_masses[has_words]])
    )

    # The last column holds each row's step count. Initialising it above zero damps the first updates.
    state = np.zeros((config.n_rows(int(n_tokens.sum())), BRANCHES + 1), np.float32)
    state[:, -1] = config.damping
    sync_round = F.pmod(F.xxhash64("text"), F.lit(config.synchronisations))
    for round_id in range(config.synchronisations):
        _apply_averaged_deltas(
            texts.filter(sync_round == round_id), frequent, tail, classes, state, config
        )
    weights = np.ascontiguousarray(state[:, :-1])
    return LanguageModel(
        counts,
        int(n_tokens.sum()),
        total_mass,
        frequent,
        tail,
        classes,
        weights,
        config,
    )


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``(doc_id, n_tokens, n_known, base_score, score)``, where ``n_known`` counts tokens seen in training.

    ``score`` is the text's log10 probability under the model, and ``base_score`` is the same under the unigram
    baseline. An empty text is scored as a single EOS token.
    """
    _, _, _, frequent, tail, classes, weights, config = model
    log_masses = np.append(np.log10(frequent["count"].to_numpy() + SMOOTHING), 0)
    unknown_id = len(frequent)
    model_broadcast = docs.sparkSession.sparkContext.broadcast((classes, weights))

    def compute_gains(outcomes, features):
        gains = np.empty(len(outcomes))
        for minibatch in _minibatches(len(outcomes), config):
            gains[minibatch] = log_gains(
                *model_broadcast.value, outcomes[minibatch], features[:, minibatch]
            )
        return gains / math.log(10)

    def score_batch(texts):
        tokens = _tokenize(texts)
        outcomes, features = _build_examples(tokens, frequent, tail, config)
        gains = compute_gains(outcomes, features)
        is_rare = outcomes >= unknown_id
        n_tokens = np.diff(tokens.offsets)
        n_rare = segment_sums(is_rare, tokens.offsets)
        # Out-of-vocabulary words are only identified by the join, so precompute the shift to the unknown word's gain.
        shifts = (
            compute_gains(np.full(n_rare.sum(), unknown_id), features[:, is_rare])
            - gains[is_rare]
        )
        return {
            "n_tokens": n_tokens,
            "n_frequent": n_tokens - n_rare,
            "frequent_log": segment_sums(
                log_masses[np.minimum(outcomes, unknown_id)], tokens.offsets, float
            ),
            "gain": segment_sums(gains, tokens.offsets, float),
            "rare": list_array(
                tokens.vocabulary.take(tokens.ids[is_rare]), lengths_to_offsets(n_rare)
            ),
            "shift": list_array(shifts.astype(np.float32), lengths_to_offsets(n_rare)),
        }

    scored = map_texts(docs, lambda: score_batch, _SCORES).withColumn(
        "serial", F.monotonically_increasing_id()
    )
    with default_settings(docs.sparkSession, SMALL_BATCH_CONF):
        try:
            scored = store_result(scored, "text-scores")
        finally:
            model_broadcast.destroy()
    rare_tokens = scored.select(
        "serial", F.inline(F.arrays_zip("rare", "shift")).alias("word", "shift")
    )
    log_mass = F.log10(F.coalesce("count", F.lit(0)) + SMOOTHING)
    rare_stats = (
        rare_tokens.join(model.counts, "word", "left")
        .groupBy("serial")
        .agg(
            F.count("count").alias("n_rare_known"),
            F.sum(log_mass).alias("rare_log"),
            F.sum(F.when(F.col("count").isNull(), F.col("shift"))).alias(
                "unknown_shift"
            ),
        )
    )
    base_score = (
        F.col("frequent_log")
        + F.col("rare_log")
        - F.col("n_tokens") * math.log10(model.total_mass)
    )
    return (
        scored.join(rare_stats, "serial", "left")
        .fillna(0, ["n_rare_known", "rare_log", "unknown_shift"])
        .select(
            "doc_id",
            "n_tokens",
            (F.col("n_frequent") + F.col("n_rare_known")).alias("n_known"),
            base_score.alias("base_score"),
            (base_score + F.col("gain") + F.col("unknown_shift")).alias("score"),
        )
    )


def _tokenize(texts: Texts) -> Words:
    """Tokenize each text and append EOS, encoded as the empty string so it cannot collide with a real word."""
    ids, offsets, vocabulary = texts.lower().words(NON_SPACE)
    vocab_with_eos = pa.concat_arrays([vocabulary, pa.array([b""], vocabulary.type)])
    return Words(
        np.insert(ids, offsets[1:], len(vocabulary)),
        offsets + np.arange(len(offsets)),
        vocab_with_eos,
    )


def _hash_words(words: pa.Array) -> np.ndarray:
    return Words(np.arange(len(words)), np.array([0, len(words)]), words).hashes()


def _tail_masses(counts: DataFrame, n_classes: int) -> np.ndarray:
    """Return the sum of smoothed word counts for each tail class."""

    def assign_classes(batches):
        for batch in batches:
            yield {
                "tail_class": _hash_words(batch["word"]) % np.uint64(n_classes),
                "count": batch["count"],
            }

    by_class = map_batches(
        counts, assign_classes, "tail_class long, count long"
    ).groupBy("tail_class")
    sums = by_class.agg(F.sum(F.col("count") + SMOOTHING).alias("mass")).toArrow()
    return np.bincount(
        sums["tail_class"].to_numpy(), sums["mass"].to_numpy(), n_classes
    )


def _build_examples(
    tokens: Words, frequent: pa.Table, tail: np.ndarray, config: TrainingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's outcome id (its own or its tail class's) and its context features."""
    hashes = _hash_words(tokens.vocabulary)
    outcomes = np.append(tail[hashes % np.uint64(len(tail))], 0)
    vocab_indices = pc.index_in(
        frequent["word"].cast(tokens.vocabulary.type), tokens.vocabulary
    ).fill_null(-1)
    outcomes[vocab_indices.to_numpy()] = np.arange(len(frequent))
    return outcomes[tokens.ids], context_features(
        hashes[tokens.ids], tokens.offsets, config.patterns
    )


def _minibatches(n_tokens: int, config: TrainingConfig) -> Iterator[slice]:
    return (
        slice(start, start + config.minibatch)
        for start in range(0, n_tokens, config.minibatch)
    )


def _shuffle_buffers(batches: Iterable[pa.RecordBatch]) -> Iterator[Texts]:
    """Yield groups of texts whose tokens are shuffled together. A short last slice carries over to the next batch."""
    pending = []
    for batch in batches:
        slices = list(
            text_batches([pa.concat_batches([*(rows for rows, _ in pending), batch])])
        )
        pending = (
            [slices.pop()] if slices and len(slices[-1][0]) < _MAX_WAITING_TEXTS else []
        )
        yield from (texts for _, texts in slices)
    yield from (texts for _, texts in pending)


def _count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
    for _, texts in text_batches(batches):
        tokens = _tokenize(texts)
        yield {"word": tokens.vocabulary, "count": np.bincount(tokens.ids)}


def _apply_averaged_deltas(
    texts: DataFrame,
    frequent: pa.Table,
    tail: np.ndarray,
    classes: WordClasses,
    state: np.ndarray,
    config: TrainingConfig,
) -> None:
    """Update ``state`` in place with the average of the tasks' deltas, weighted by each task's step count per row.

    Tasks emit deltas in blocks of rows so that the aggregation is distributed across the cluster. The averages are
    streamed one partition at a time so that the driver never holds a second full table alongside ``state``.
    """
    model_broadcast = texts.sparkSession.sparkContext.broadcast(
        (frequent, tail, classes, state)
    )
    block_shape = state[:_ROWS_PER_BLOCK].shape

    def train_partition(batches):
        return _compute_task_deltas(batches, *model_broadcast.value, config)

    def average_deltas(batches):
        sums, steps = {}, {}
        for batch in batches:
            for first_row, block in zip(
                batch["first_row"].to_pylist(), batch["change"]
            ):
                delta = _decompress_block(block.as_py(), block_shape).astype(float)
                sums[first_row] = sums.get(first_row, 0) + delta * delta[:, -1:]
                steps[first_row] = steps.get(first_row, 0) + delta[:, -1:]
        yield {
            "first_row": list(sums),
            "change": [
                _compress_block(sums[row] / np.maximum(steps[row], 1)) for row in sums
            ],
        }

    schema = "first_row long, change binary"
    mean_deltas = map_batches(
        map_batches(texts, train_partition, schema).repartition("first_row"),
        average_deltas,
        schema,
    )
    with default_settings(texts.sparkSession, SMALL_BATCH_CONF), scratch_tables(
        texts.sparkSession
    ) as scratch:
        try:
            mean_deltas = scratch.store(mean_deltas)
        finally:
            model_broadcast.destroy()
        for first_row, block in mean_deltas.toLocalIterator():
            state[first_row : first_row + _ROWS_PER_BLOCK] += _decompress_block(
                block, block_shape
            )


def _compute_task_deltas(
    batches: Iterable[pa.RecordBatch],
    frequent: pa.Table,
    tail: np.ndarray,
    classes: WordClasses,
    state: np.ndarray,
    config: TrainingConfig,
) -> Iterator[Columns]:
    """Train on one task's texts and yield the compressed delta of every updated block of rows."""
    optimizer = AdaGrad(classes, state[:, :-1], state[:, -1], config.learning_rate)
    rng = np.random.default_rng(0)
    for texts in _shuffle_buffers(batches):
        outcomes, features = _build_examples(_tokenize(texts), frequent, tail, config)
        pa.default_memory_pool().release_unused()
        order = rng.permutation(len(outcomes))
        for minibatch in _minibatches(len(order), config):
            optimizer.step(
                outcomes[order[minibatch]], features.take(order[minibatch], axis=1)
            )
        del outcomes, features, order

    def encode_block_delta(first_row):
        rows = slice(first_row, first_row + _ROWS_PER_BLOCK)
        return _compress_block(
            np.column_stack([optimizer.weights[rows], optimizer.n_steps[rows]])
            - state[rows]
        )

    block_starts = np.arange(0, len(state), _ROWS_PER_BLOCK)
    updated_starts = block_starts[
        np.logical_or.reduceat(optimizer.n_steps > state[:, -1], block_starts)
    ]
    for start in range(0, len(updated_starts), _BLOCKS_PER_BATCH):
        first_rows = updated_starts[start : start + _BLOCKS_PER_BATCH]
        yield {
            "first_row": first_rows,
            "change": [encode_block_delta(row) for row in first_rows],
        }


def _compress_block(block: np.ndarray) -> bytes:
    """Encode a block as a bitmask followed by its nonzero values, and compress it losslessly.

    Deltas are sparse, since a task updates few weights of a large table. Even so, these blocks make up most of the
    shuffle volume during training.
    """
    values = block.astype(np.float32).ravel()
    is_nonzero = values != 0
    packed = np.packbits(is_nonzero).tobytes() + values.compress(is_nonzero).tobytes()
    return pa.Codec("zstd", _ZSTD_LEVEL).compress(packed, asbytes=True)


def _decompress_block(compressed: bytes, shape: tuple[int, int]) -> np.ndarray:
    packed = pa.input_stream(pa.py_buffer(compressed), compression="zstd").read()
    values = np.zeros(math.prod(shape), np.float32)
    bitmask = np.frombuffer(packed, np.uint8, math.ceil(len(values) / 8))
    values[np.flatnonzero(np.unpackbits(bitmask).view(bool))] = np.frombuffer(
        packed[len(bitmask) :], np.float32
    )
    return values.reshape(shape)
