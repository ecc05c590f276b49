"""Numerical routines for a hashed maximum-entropy language model (Mikolov, Deoras, Povey, Burget and Cernocky, 2011).

The model uses a hierarchical softmax over nested word classes: P(word) = P(class) * P(subclass | class) * ... Each
factor is a softmax over at most ``BRANCHES`` children. Its logits are the children's log frequencies plus one weight
row per context feature, looked up by hashing the feature with the class. All features are used to predict the top-level
class. Training data is sparser within a class, so the lower levels use only the first feature.
"""

import heapq
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from vacancylens.llm.arrays import mix64, concat_ranges

BRANCHES = 16

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class WordClasses(NamedTuple):
    """A Huffman tree over the outcomes, in which frequent words have short paths.

    Node ids cover the outcomes (leaves) first, then the classes (internal nodes). ``seats`` holds each node's incoming
    edge, encoded as ``parent_class * BRANCHES + branch``, or -1 for the root. ``log_priors`` holds the log prior
    probabilities of each class's branches.
    """

    seats: np.ndarray
    log_priors: np.ndarray

    @classmethod
    def of(cls, masses: np.ndarray) -> "WordClasses":
        """Build the tree from the outcomes' masses, which must be positive."""
        heap = sorted(zip(masses.tolist(), range(len(masses))))
        n_classes = max(1, -(-(len(masses) - 1) // (BRANCHES - 1)))
        edges = np.full(len(masses) + n_classes, -1)
        log_priors = np.full((n_classes, BRANCHES), -np.inf, np.float32)
        for class_id in range(n_classes):
            n_children = len(heap) - (BRANCHES - 1) * (n_classes - class_id - 1)
            weights, children = zip(*[heapq.heappop(heap) for _ in range(n_children)])
            edges[list(children)] = class_id * BRANCHES + np.arange(n_children)
            log_priors[class_id, :n_children] = np.log(np.divide(weights, sum(weights)))
            heapq.heappush(heap, (sum(weights), len(masses) + class_id))
        return cls(edges, log_priors)

    def choices(
        self, outcomes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the outcomes' paths as top-level edges, inner edges, and each inner edge's index into ``outcomes``."""
        edges = self.seats[outcomes]
        indices = np.arange(len(outcomes))
        steps = []
        while len(indices):
            parent_edges = self.seats[edges[indices] // BRANCHES - len(self.log_priors)]
            inner = np.flatnonzero(parent_edges >= 0)
            indices = indices[inner]
            steps.append((edges[indices], indices))
            edges[indices] = parent_edges[inner]
        return edges, *map(np.concatenate, zip(*steps))


def context_features(
    hashes: np.ndarray, offsets: np.ndarray, patterns: Sequence[Sequence[int]]
) -> np.ndarray:
    """For each pattern and token, hash the preceding tokens at the pattern's distances within the same text."""
    position = concat_ranges(0, np.diff(offsets))
    tokens = hashes + np.uint64(1)
    features = np.empty((len(patterns), len(tokens)), np.uint64)
    for pattern_id, distances in enumerate(patterns):
        features[pattern_id] = pattern_id << 48
        for distance in distances:
            features[pattern_id] = mix64(
                features[pattern_id]
                + np.roll(tokens, distance) * (position >= distance)
            )
    return features


class SoftmaxBatch:
    """Per-class softmaxes for the target ``edges``, given features. ``len(weights)`` must be a power of two."""

    def __init__(
        self,
        classes: WordClasses,
        weights: np.ndarray,
        edges: np.ndarray,
        features: np.ndarray,
    ):
        class_ids = edges // BRANCHES
        self.taken = edges - class_ids * BRANCHES
        hashes = (features + class_ids.view(np.uint64)) * _HASH_MULTIPLIER
        self.rows = (hashes >> np.uint64(65 - len(weights).bit_length())).view(np.int64)

        logits = weights.take(self.rows[0], axis=0)
        for rows in self.rows[1:]:
            logits += weights.take(rows, axis=0)
        np.clip(logits, -30, 30, out=logits)
        self._lift = logits.take(np.arange(0, logits.size, BRANCHES) + self.taken)
        logits += classes.log_priors.take(class_ids, axis=0)
        self._odds = np.exp(logits, out=logits)

    def log_gains(self) -> np.ndarray:
        """Return the natural log of each target branch's predicted probability divided by its prior."""
        return self._lift - np.log(self._odds @ np.ones(BRANCHES, np.float32))

    def draw(self, rng: np.random.Generator) -> np.ndarray:
        """Sample one branch from each softmax distribution."""
        cumulative = np.tri(BRANCHES, dtype=np.float32) @ self._odds.T
        return (
            cumulative < cumulative[-1] * rng.random(len(self._odds), np.float32)
        ).sum(axis=0, dtype=np.uint8)


def factorise(
    classes: WordClasses,
    weights: np.ndarray,
    outcomes: np.ndarray,
    features: np.ndarray,
) -> Iterator[tuple[np.ndarray, SoftmaxBatch]]:
    """Yield ``(token_indices, softmaxes)`` for the top level of the tree, then for all lower levels together."""
    top_edges, inner_edges, token_indices = classes.choices(outcomes)
    yield np.arange(len(outcomes)), SoftmaxBatch(classes, weights, top_edges, features)
    yield token_indices, SoftmaxBatch(
        classes, weights, inner_edges, features[:1].take(token_indices, axis=1)
    )


def log_gains(
    classes: WordClasses,
    weights: np.ndarray,
    outcomes: np.ndarray,
    features: np.ndarray,
) -> np.ndarray:
    """Return the natural log of each token's probability in context divided by its unigram probability."""
    factors = factorise(classes, weights, outcomes, features)
    return sum(
        np.bincount(token_indices, softmaxes.log_gains(), len(outcomes))
        for token_indices, softmaxes in factors
    )


class AdaGrad:
    """Stochastic gradient ascent on a copy of the weights. Each row's step size decays with its step count.

    The softmax gradient is the one-hot target branch minus the predicted distribution. One branch sampled from the
    model is an unbiased estimate of that distribution, so each step updates two weights instead of the whole row.
    """

    def __init__(
        self,
        classes: WordClasses,
        weights: np.ndarray,
        n_steps: np.ndarray,
        learning_rate: float,
    ):
        # A plain copy of an unpickled array would keep a dtype object that triggers the slow path in ``np.add.at``.
        self.weights = weights.astype(np.float32, order="C")
        self.n_steps = n_steps.astype(float)
        self._classes = classes
        self._rate = learning_rate
        self._random = np.random.default_rng(0)

    def step(self, outcomes: np.ndarray, features: np.ndarray) -> None:
        """Update the weights from one minibatch of tokens."""
        for _, softmaxes in factorise(self._classes, self.weights, outcomes, features):
            sampled_branches = softmaxes.draw(self._random)
            for rows in softmaxes.rows:
                np.add.at(self.n_steps, rows, 1.0)
                step_sizes = self._rate / np.sqrt(self.n_steps[rows], dtype=np.float32)
                np.add.at(
                    self.weights.ravel(), rows * BRANCHES + softmaxes.taken, step_sizes
                )
                np.add.at(
                    self.weights.ravel(),
                    rows * BRANCHES + sampled_branches,
                    -step_sizes,
                )
