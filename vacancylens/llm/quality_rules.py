"""Quality rules with cutoffs calibrated to bound the false rejection rate (the fraction of good texts rejected).

Implements Learn then Test (Angelopoulos, Bates, Candès, Jordan and Lei, 2021). The training split of the labels yields
a sequence of increasingly strict candidate cutoff sets. In each stratum, the candidates are tested on the holdout split
from least to most strict, stopping at the first whose exact binomial bound is too high. Fixed-sequence testing needs
no correction for the number of candidates, and a Bonferroni correction is applied across strata.
"""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vacancylens.llm.signals import (
    COUNT_COLUMNS,
    compute_text_stats,
    quality_labels,
    share,
)
from vacancylens.llm.tasks import map_batches, row_key
from vacancylens.llm.workspace import store_result
from vacancylens.operators.materialize import broadcast_if_small, checkpoint

# Ratios that indicate low quality when too high (upper bound) or too low (lower bound).
UPPER_BOUND_RULES = (
    "symbols",
    "capitals",
    "digits",
    "punctuation",
    "letterless_words",
    "dup_lines",
    "stutters",
)
LOWER_BOUND_RULES = ("short_words",)
RULES = (*UPPER_BOUND_RULES, *LOWER_BOUND_RULES)

# Ratios are quantised to this many levels, rounding up, so the cutoff search can use a fixed-size histogram.
N_SEVERITY_LEVELS = 500


@dataclass(frozen=True)
class RiskPolicy:
    """Calibration settings: with probability ``confidence``, no stratum's cutoffs exceed ``max_false_rejection``.

    The two base rules, ``min_words`` and ``max_repeat_pct``, are fixed, and the guarantee applies to texts that pass
    them. Each value in ``costs`` yields one candidate cutoff set: it is the number of bad texts a cutoff must reject
    per good text rejected.
    """

    max_false_rejection: float = 0.05
    confidence: float = 0.95
    holdout_pct: int = 67
    costs: tuple[float, ...] = (1000, 300, 100, 30, 10, 3)
    min_words: int = 20
    max_repeat_pct: int = 30


def apply_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    stratum_col: str = "lang",
    policy: RiskPolicy = RiskPolicy(),
) -> DataFrame:
    """Return each document's ``key``, ``doc_id`` and counts, with ``base_failed``, ``failed_rules`` and ``kept``.

    ``false_rejection_bound`` is the upper confidence bound, from the holdout, for the cutoffs of the document's stratum.
    Null is treated as a separate stratum. A stratum with too few labels to certify any cutoffs gets only the base rules
    and a bound of 0. Values equal to a cutoff pass. Empty texts fail the base rules. Duplicate rows count as one
    observation.
    """
    text_stats = compute_text_stats(
        docs, [row_key(), F.struct(F.col(stratum_col).alias("value")).alias("stratum")]
    )
    too_repetitive = 100 * F.col("n_repeat_words") > policy.max_repeat_pct * F.col(
        "n_words"
    )
    text_stats = store_result(text_stats, "text-counts").withColumns(
        {
            "doc_id": F.col("key.doc_id"),
            "base_failed": (F.col("n_words") < policy.min_words) | too_repetitive,
            "levels": F.array(*map(_severity_level, RULES)),
        }
    )
    eligible = (
        text_stats.filter(~F.col("base_failed"))
        .select("key", "doc_id", "stratum", "levels")
        .distinct()
    )
    cutoffs = calibrate(eligible.join(quality_labels(labels), "doc_id"), policy)

    failed_rules = F.array_compact(
        F.array(
            *[
                F.when(F.col("levels")[index] > F.col("cutoffs")[index], rule)
                for index, rule in enumerate(RULES)
            ]
        )
    )
    return text_stats.join(broadcast_if_small(cutoffs), "stratum", "left").select(
        "key",
        "doc_id",
        *COUNT_COLUMNS,
        "base_failed",
        (~F.col("base_failed") & (F.size(failed_rules) == 0)).alias("kept"),
        failed_rules.alias("failed_rules"),
        F.coalesce("false_rejection_bound", F.lit(0.0)).alias("false_rejection_bound"),
    )


def calibrate(labelled: DataFrame, policy: RiskPolicy) -> DataFrame:
    """Compute ``(stratum, cutoffs, false_rejection_bound)`` from labelled rows ``(doc_id, stratum, levels, good)``."""
    labelled = checkpoint(labelled.select("doc_id", "stratum", "levels", "good"))
    in_holdout = F.pmod(F.xxhash64("doc_id"), F.lit(100)) < policy.holdout_pct
    candidates = _propose_cutoffs(labelled.filter(~in_holdout), policy.costs).tolist()

    def is_rejected(cutoffs):
        return F.greatest(
            *[F.col("levels")[index] > cutoff for index, cutoff in enumerate(cutoffs)]
        )

    holdout_counts = checkpoint(
        labelled.filter(in_holdout & F.col("good"))
        .groupBy("stratum")
        .agg(
            F.count("*").alias("n_good"),
            F.array(
                *[F.count_if(is_rejected(cutoffs)) for cutoffs in candidates]
            ).alias("n_rejected"),
        )
    )
    alpha = (1 - policy.confidence) / max(holdout_counts.count(), 1)

    def select_cutoffs(n_good, rejection_counts):
        selected = None, None
        for cutoffs, n_rejected in zip(candidates, rejection_counts):
            bound = binomial_upper_bound(n_rejected, n_good, alpha)
            if bound > policy.max_false_rejection:
                break
            selected = cutoffs, bound
        return selected

    def calibrate_strata(batches):
        for batch in batches:
            cutoffs, bounds = zip(
                *map(
                    select_cutoffs,
                    batch["n_good"].to_pylist(),
                    batch["n_rejected"].to_pylist(),
                )
            )
            yield {
                "stratum": batch["stratum"],
                "cutoffs": cutoffs,
                "false_rejection_bound": bounds,
            }

    cutoff_schema = StructType.fromDDL(
        "cutoffs array<int>, false_rejection_bound double"
    )
    return map_batches(
        holdout_counts,
        calibrate_strata,
        StructType([holdout_counts.schema["stratum"], *cutoff_schema]),
    )


def binomial_upper_bound(events: int, trials: int, alpha: float) -> float:
    """Return the Clopper-Pearson upper bound: the rate at which seeing at most ``events`` has probability ``alpha``."""
    # Truncate the sum: above the observed rate, terms further below ``events`` are negligible in double precision.
    counts = np.arange(max(0, events - 40 - 12 * math.isqrt(events)), events + 1)
    log_binom_coeffs = np.array(
        [
            math.lgamma(trials + 1) - math.lgamma(k + 1) - math.lgamma(trials - k + 1)
            for k in counts
        ]
    )
    low, high = events / max(trials, 1), 1.0
    while high - low > 1e-12:
        rate = (low + high) / 2
        tail_prob = np.exp(
            log_binom_coeffs
            + counts * math.log(rate)
            + (trials - counts) * math.log1p(-rate)
        ).sum()
        low, high = (rate, high) if tail_prob > alpha else (low, rate)
    return high


def _severity_level(rule: str) -> Column:
    severity = share(rule) if rule in UPPER_BOUND_RULES else 1 - share(rule)
    return F.ceil(N_SEVERITY_LEVELS * severity).cast("int")


def _propose_cutoffs(labelled: DataFrame, costs: tuple[float, ...]) -> np.ndarray:
    """Return one candidate cutoff set per cost, from least to most strict, maximising each rule's net gain.

    A cutoff of ``N_SEVERITY_LEVELS`` rejects nothing.
    """
    counts = np.zeros((2, len(RULES), N_SEVERITY_LEVELS + 1))
    histogram = (
        labelled.select("good", F.posexplode("levels"))
        .groupBy("good", "pos", "col")
        .count()
    )
    for is_good, rule, level, count in histogram.collect():
        counts[int(is_good), rule, level] = count
    bad_rejected, good_rejected = counts.sum(2, keepdims=True) - counts.cumsum(2)

    candidates = np.full((len(costs), len(RULES)), N_SEVERITY_LEVELS)
    for index, cost in enumerate(sorted(costs, reverse=True)):
        # Add a pseudocount of one false rejection so that a few chance hits on bad texts don't enable a rule.
        for rule, net_gain in enumerate(bad_rejected - cost * (good_rejected + 1)):
            if net_gain.max() > 0:
                best_levels = np.flatnonzero(net_gain == net_gain.max())
                candidates[index, rule] = best_levels[len(best_levels) // 2]
    return np.minimum.accumulate(candidates)
