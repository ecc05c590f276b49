"""Interpretable quality classifier: a generalised additive model with pairwise interactions.

The log-odds that a text is good are a sum of lookup table entries, one per feature and one per selected feature
pair. The tables are fitted by cyclic boosting of shallow trees (Lou, Caruana, Gehrke and Hooker, KDD 2013).
"""

import math
from dataclasses import dataclass
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacancylens.llm.arrays import unpack_list_array
from vacancylens.llm.signals import (
    RATIO_COLUMNS,
    compute_text_stats,
    quality_labels,
    share,
)
from vacancylens.llm.tasks import map_batches
from vacancylens.llm.workspace import store_result
from vacancylens.operators.materialize import checkpoint

FEATURES = ("log_words", *RATIO_COLUMNS)


@dataclass(frozen=True)
class BoostingConfig:
    """Boosting hyperparameters. At most ``max_training_rows`` labelled feature vectors are collected to the driver."""

    max_training_rows: int = 100_000
    bins: int = 32
    pairs: int = 6
    cycles: int = 60
    tree_depth: int = 2
    learning_rate: float = 0.1
    l2_penalty: float = 3.0


@dataclass
class AdditiveModel:
    """A fitted model: bin ``edges`` per feature and a log-odds table per term (a tuple of one or two features)."""

    edges: list[np.ndarray]
    intercept: float
    tables: dict[tuple[int, ...], np.ndarray]

    def bins(self, features: np.ndarray) -> list[np.ndarray]:
        """Return each row's bin index, as one array per feature."""
        return [
            np.searchsorted(edges, values)
            for edges, values in zip(self.edges, features.T)
        ]

    def log_odds(self, bins: list[np.ndarray]) -> np.ndarray:
        """Return each row's log-odds: the intercept plus the sum of its table entries."""
        total = np.full(len(bins[0]), self.intercept)
        for term, table in self.tables.items():
            total += table[tuple(bins[feature] for feature in term)]
        return total


def classify_quality(
    docs: DataFrame, labels: DataFrame, config: BoostingConfig = BoostingConfig()
) -> DataFrame:
    """Train on ``(doc_id, quality)`` labels and return ``(doc_id, score)``, the probability that each text is good.

    Scores depend only on the text, and empty texts are scored too. Labels that are null or match no document are
    ignored. With no labels, every score is 0.5.
    """
    features = store_result(text_features(docs), "quality-features")
    return score_features(features, fit_model(features, labels, config))


def text_features(docs: DataFrame) -> DataFrame:
    """Return ``(doc_id, features)``, with the values of ``FEATURES`` as an array."""
    feature_cols = [F.log1p("n_words"), *map(share, RATIO_COLUMNS)]
    return compute_text_stats(docs).select(
        "doc_id", F.array(*feature_cols).alias("features")
    )


def fit_model(
    features: DataFrame, labels: DataFrame, config: BoostingConfig = BoostingConfig()
) -> AdditiveModel:
    """Fit the model on the labelled rows with the lowest id hashes, so the sample is independent of partitioning."""
    labelled = checkpoint(
        features.select("doc_id", "features").join(
            checkpoint(quality_labels(labels)), "doc_id"
        )
    )
    # Downsample first so that the number of rows sent to the global limit stays close to the sample size.
    sample_fraction = (1.1 * config.max_training_rows + 1000) / max(labelled.count(), 1)
    sample_key = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 52)) / (1 << 52)
    sample = (
        labelled.filter(sample_key < sample_fraction)
        .orderBy(sample_key, "features")
        .limit(config.max_training_rows)
        .toArrow()
    )
    vectors = _feature_matrix(sample["features"].combine_chunks())
    return fit_boosted_model(vectors, sample["good"].to_numpy().astype(float), config)


def score_features(features: DataFrame, model: AdditiveModel) -> DataFrame:
    """Score the output of ``text_features`` and return ``(doc_id, score)``."""

    def score_batches(batches):
        for batch in batches:
            log_odds = model.log_odds(model.bins(_feature_matrix(batch["features"])))
            yield {"doc_id": batch["doc_id"], "score": _sigmoid(log_odds)}

    return map_batches(
        features.select("doc_id", "features"),
        score_batches,
        "doc_id long, score double",
    )


def fit_boosted_model(
    features: np.ndarray, labels: np.ndarray, config: BoostingConfig = BoostingConfig()
) -> AdditiveModel:
    """Fit the main effects, then the pairwise interactions with the highest gain on the residuals."""
    prior = math.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
    model = AdditiveModel(
        [_bin_edges(values, config.bins) for values in features.T], prior, {}
    )
    bins = model.bins(features)
    log_odds = model.log_odds(bins)

    def fit_tree(term):
        shape = tuple(len(model.edges[feature]) + 1 for feature in term)
        cell_indices = np.ravel_multi_index([bins[feature] for feature in term], shape)
        probs = _sigmoid(log_odds)
        residuals, hessians = (
            np.bincount(cell_indices, weights, math.prod(shape)).reshape(shape)
            for weights in (labels - probs, probs * (1 - probs))
        )
        return cell_indices, *_grow_tree(
            residuals, hessians, config.tree_depth, config.l2_penalty
        )

    def boost_terms(terms):
        for term in terms * config.cycles:
            cell_indices, leaf_values, _ = fit_tree(term)
            step = config.learning_rate * leaf_values
            model.tables[term] = model.tables.get(term, 0) + step
            np.add(log_odds, step.ravel()[cell_indices], out=log_odds)

    boost_terms([(feature,) for feature in range(len(bins))])
    pairs = sorted(
        combinations(range(len(bins)), 2), key=lambda pair: -fit_tree(pair)[2]
    )
    boost_terms(pairs[: config.pairs])
    return model


def _grow_tree(
    residuals: np.ndarray, hessians: np.ndarray, depth: int, l2_penalty: float
) -> tuple[np.ndarray, float]:
    """Fit a tree to a histogram and return each cell's leaf value (a Newton step) and the total gain.

    A two-feature histogram is split on both axes at once, since an interaction may not be visible on either alone.
    """
    if depth < residuals.ndim or residuals.size == 1:
        step = residuals.sum() / (hessians.sum() + l2_penalty)
        return np.full(residuals.shape, step), step * residuals.sum()
    gains = sum(
        r * r / (h + l2_penalty)
        for r, h in zip(_split_sums(residuals), _split_sums(hessians))
    )
    best_split = np.unravel_index(np.argmax(gains), gains.shape)
    leaf_values, gain = np.zeros(residuals.shape), 0.0
    for sides in np.ndindex(*[2] * residuals.ndim):
        child = tuple(
            slice(index + 1, None) if side else slice(index + 1)
            for index, side in zip(best_split, sides)
        )
        if residuals[child].size:
            leaf_values[child], child_gain = _grow_tree(
                residuals[child], hessians[child], depth - residuals.ndim, l2_penalty
            )
            gain += child_gain
    return leaf_values, gain


def _split_sums(histogram: np.ndarray) -> list[np.ndarray]:
    """Return the sums of the two halves (or four quadrants) produced by splitting after each cell."""
    parts = [histogram]
    for axis in range(histogram.ndim):
        prefix_sums = [part.cumsum(axis) for part in parts]
        parts = prefix_sums + [part.take([-1], axis) - part for part in prefix_sums]
    return parts


def _bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Return bin edges: half are quantiles, half are evenly spaced to resolve the sparse, low-quality tails."""
    if not len(values):
        return values
    fractions = np.linspace(0, 1, n_bins // 2 + 1)[1:-1]
    return np.unique(
        [np.quantile(values, fractions), values.min() + fractions * np.ptp(values)]
    )


def _feature_matrix(features) -> np.ndarray:
    return unpack_list_array(features)[0].reshape(-1, len(FEATURES))


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
