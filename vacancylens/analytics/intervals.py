"""Bootstrap confidence intervals for the skill premium, computed without resampling postings.

The median of n draws with replacement is the sample's value at a random rank. That rank follows from an order
statistic of n uniform variables, which has a beta distribution. The ranks are therefore sampled first, and only the
values at those ranks are looked up, regardless of n.
"""

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacancylens.analytics.premium import build_skill_comparison_groups
from vacancylens.functions.numbers import round_to_euros
from vacancylens.operators.materialize import checkpoint
from vacancylens.operators.medians import pooled_values_at
from vacancylens.settings import MIN_SKILL_POSTINGS

_SIDE_KEY = ["skill", "side"]


def skill_premium_intervals(
    jobs: DataFrame,
    job_skills: DataFrame,
    confidence: float = 0.95,
    resamples: int = 10_000,
    min_postings: int = MIN_SKILL_POSTINGS,
) -> DataFrame:
    """Return each frequent skill's salary premium with a deterministic percentile bootstrap confidence interval."""
    counts, membership = build_skill_comparison_groups(jobs, job_skills, min_postings)
    cell_sizes = (
        counts.dropna(subset="value").groupBy("cell").agg(F.sum("n").alias("n"))
    )
    sizes = (
        cell_sizes.join(membership, "cell")
        .groupBy(*_SIDE_KEY)
        .agg(F.sum(F.col("n") * F.col("sign")).alias("n_values"))
    )

    @F.pandas_udf("array<bigint>")
    def distinct_ranks(
        skills: pd.Series, sides: pd.Series, n_values: pd.Series
    ) -> pd.Series:
        return pd.Series(
            [
                np.unique(_bootstrap_median_ranks(*group, resamples))
                for group in zip(skills, sides, n_values)
            ]
        )

    ranks = sizes.where(F.col("n_values") > 0).withColumn(
        "rank", F.explode(distinct_ranks(*_SIDE_KEY, "n_values"))
    )
    values = pooled_values_at(counts, membership, _SIDE_KEY, checkpoint(ranks))

    def compute_ci(skill_pdf: pd.DataFrame) -> pd.DataFrame:
        return _premium_interval(skill_pdf, confidence, resamples)

    schema = "skill string, n_with bigint, n_without bigint, diff_eur double, ci_low double, ci_high double"
    return (
        values.groupBy("skill")
        .applyInPandas(compute_ci, schema)
        .withColumn("diff_eur", round_to_euros("diff_eur"))
    )


def _premium_interval(
    skill_pdf: pd.DataFrame, confidence: float, resamples: int
) -> pd.DataFrame:
    with_skill, without_skill = (
        skill_pdf[skill_pdf["side"] == side] for side in ("with", "without")
    )
    if with_skill.empty or without_skill.empty:
        return pd.DataFrame()
    observed, *resampled = _bootstrap_medians(
        with_skill, resamples
    ) - _bootstrap_medians(without_skill, resamples)
    low, high = np.quantile(
        resampled, [(1 - confidence) / 2, (1 + confidence) / 2], method="inverted_cdf"
    )
    return pd.DataFrame(
        [
            {
                "skill": skill_pdf["skill"].iloc[0],
                "n_with": with_skill["n_values"].iloc[0],
                "n_without": without_skill["n_values"].iloc[0],
                "diff_eur": observed,
                "ci_low": low,
                "ci_high": high,
            }
        ]
    )


def _bootstrap_medians(group_pdf: pd.DataFrame, resamples: int) -> np.ndarray:
    """Return a comparison group's observed median, followed by its bootstrap medians."""
    values = group_pdf.set_index("rank")["value"]
    lower_ranks, upper_ranks = _bootstrap_median_ranks(
        *group_pdf[[*_SIDE_KEY, "n_values"]].iloc[0], resamples
    )
    return (values.loc[lower_ranks].to_numpy() + values.loc[upper_ranks].to_numpy()) / 2


def _bootstrap_median_ranks(
    skill: str, side: str, n: int, resamples: int
) -> np.ndarray:
    """Return the lower and upper ranks of the observed median and of each bootstrap median.

    The generator is seeded from ``side`` and ``skill``, so repeated calls return the same ranks.
    """
    rng = np.random.default_rng(zlib.crc32(f"{side} {skill}".encode()))
    median_rank = (n + 1) // 2
    lower = rng.beta(median_rank, n - median_rank + 1, resamples)
    upper = (
        lower
        if n % 2
        else lower + (1 - lower) * rng.beta(1, n - median_rank, resamples)
    )
    sampled_ranks = np.maximum(np.ceil(n * np.array([lower, upper])), 1).astype(
        np.int64
    )
    return np.column_stack([[median_rank, n // 2 + 1], sampled_ranks])
