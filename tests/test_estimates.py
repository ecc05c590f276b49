"""Test that estimates stay within their error bounds, on data large enough for the sketches to be approximate."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.builders import (
    NOON,
    index_by_key,
    build_jobs_and_skills_dfs,
    build_postings_df,
    values,
)
from vacancylens.analytics import sketches
from vacancylens.analytics.intervals import skill_premium_intervals
from vacancylens.operators.medians import pooled_values_at, value_counts


@pytest.fixture(scope="module")
def market(spark):
    """60,000 postings whose skills range from rare to nearly universal, some tied to the best or worst pay."""
    salary = F.exp(F.randn(seed=1) / 2 + 11)
    created_date = F.date_add(F.lit(NOON.date()), (F.rand(seed=4) * 50).cast("int"))
    jobs_pdf = (
        spark.range(0, 60_000, numPartitions=7)
        .select(
            F.col("id").cast("string"),
            F.when(F.rand(seed=2) < 0.7, "gb").otherwise("fr").alias("country"),
            F.when(F.rand(seed=3) < 0.9, created_date).alias("created"),
            F.when(F.rand(seed=5) < 0.3, F.round(salary, -4))
            .when(F.rand(seed=6) < 0.9, salary)
            .alias("salary_eur"),
            F.rand(seed=7).alias("luck"),
        )
        .toPandas()
    )
    salaries = jobs_pdf["salary_eur"]
    random_values = jobs_pdf["luck"]
    skill_masks = {
        "rare": random_values < 0.002,
        "common": random_values < 0.4,
        "upper half": salaries > salaries.median(),
        "low paid": salaries < salaries.quantile(0.3),
        "nearly universal": (random_values < 0.99)
        | (salaries > salaries.quantile(0.2)),
    }
    pairs = [
        (job_id, skill)
        for skill, mask in skill_masks.items()
        for job_id in jobs_pdf["id"][mask]
    ]
    return (
        jobs_pdf,
        skill_masks,
        spark.createDataFrame(jobs_pdf),
        spark.createDataFrame(pairs, "job_id string, skill string"),
    )


def assert_rank_within_one_percent(estimate, salaries, quantile):
    assert salaries.min() <= estimate <= salaries.max()
    assert (salaries < estimate).sum() <= (quantile + 0.01) * len(salaries) + 1
    assert (salaries <= estimate).sum() >= (quantile - 0.01) * len(salaries) - 1


def test_salary_quantiles(market):
    jobs_pdf, _, jobs_df, _ = market
    salaried_pdf = jobs_pdf.dropna(subset="salary_eur")
    month = salaried_pdf["created"].map(
        lambda day: f"{day:%Y-%m}" if day else "unknown"
    )
    quantile_rows = sketches.approx_salary_quantiles(jobs_df).collect()
    assert len(quantile_rows) == 2 * (month.nunique() + 1) * len(sketches.PERCENTILES)
    for row in quantile_rows:
        in_period = (month == row.period) | (row.period == "all")
        salaries = salaried_pdf["salary_eur"][
            (salaried_pdf["country"] == row.country) & in_period
        ]
        assert row.n_with_salary == len(salaries)
        assert_rank_within_one_percent(row.salary_eur, salaries, row.pct / 100)


def test_skill_premium_medians_are_accurate_for_any_group_size(market):
    jobs_pdf, skill_masks, jobs_df, job_skills_df = market
    premiums = index_by_key(
        sketches.approx_skill_premium(jobs_df, job_skills_df), "skill"
    )
    assert premiums.keys() == skill_masks.keys()
    for skill, row in premiums.items():
        with_skill, without_skill = (
            jobs_pdf["salary_eur"][mask].dropna()
            for mask in (skill_masks[skill], ~skill_masks[skill])
        )
        assert (row.n_with, row.n_without) == (len(with_skill), len(without_skill))
        assert_rank_within_one_percent(row.approx_median_with, with_skill, 0.5)
        assert_rank_within_one_percent(row.approx_median_without, without_skill, 0.5)


def test_distinct_reach_deduplicates_postings_across_periods(spark):
    postings_df = spark.range(200_000).select(
        F.lit("gb").alias("country"),
        F.timestamp_seconds(
            NOON.timestamp() + F.floor(F.col("id") / 100_000) * 7 * 86_400
        ).alias("fetched_at"),
        F.struct((F.col("id") % 700).cast("string").alias("display_name")).alias(
            "company"
        ),
        (F.col("id") % 120_000).cast("string").alias("id"),
    )
    reach = index_by_key(
        sketches.approx_distinct_reach(sketches.reach_summaries(postings_df)), "period"
    )
    estimates = {period: row.approx_postings for period, row in reach.items()}
    assert estimates == pytest.approx(
        {"2026-05-04": 100_000, "2026-05-11": 100_000, "all": 120_000}, rel=0.05
    )
    assert (reach["all"].n_rows, reach["all"].approx_companies) == (
        200_000,
        pytest.approx(700, rel=0.05),
    )


def test_distinct_reach_counts_empty_strings_but_not_nulls(spark):
    reach_df = sketches.approx_distinct_reach(
        sketches.reach_summaries(build_postings_df(spark, [{"id": ""}, {"id": None}]))
    )
    assert (
        values(reach_df, "n_rows", "approx_postings", "approx_companies")
        == [(2, 1, 0)] * 2
    )


def test_top_companies_finds_heavy_hitters_among_many_rare_names(spark):
    row_id = F.col("id")
    name = (
        F.when(row_id < 3_000, "")
        .when(row_id < 5_399, "just too small")
        .when(row_id >= 200_000, "agency")
    )
    postings_df = spark.range(0, 300_000, numPartitions=3).select(
        F.lit("gb").alias("country"),
        F.struct(name.otherwise(row_id.cast("string")).alias("display_name")).alias(
            "company"
        ),
    )
    top_companies = dict(
        values(sketches.approx_top_companies(postings_df), "company", "approx_rows")
    )
    assert top_companies == pytest.approx(
        {"": 3_000, "agency": 100_000}, abs=0.002 * 300_000
    )


@pytest.mark.parametrize(("n_with", "n_without"), [(2, 5), (51, 300), (400, 1_001)])
def test_intervals_match_bootstrap_resampling(spark, n_with, n_without):
    rng = np.random.default_rng(12)
    with_skill = rng.lognormal(11, 0.4, n_with).round(-3)
    without_skill = rng.lognormal(10.8, 0.5, n_without)
    rows = [
        *[{"salary_eur": x, "skills": ["sql"]} for x in with_skill],
        *[{"salary_eur": x} for x in without_skill],
    ]
    jobs_df, job_skills_df = build_jobs_and_skills_dfs(
        spark, [*rows, {"skills": ["sql", "unsalaried"]}]
    )

    (row,) = skill_premium_intervals(jobs_df, job_skills_df, min_postings=1).collect()
    assert (row.n_with, row.n_without) == (n_with, n_without)
    assert row.diff_eur == round(np.median(with_skill) - np.median(without_skill))
    bootstrap_diffs = np.subtract(
        *[
            np.median(rng.choice(group, (5_000, len(group))), axis=1)
            for group in (with_skill, without_skill)
        ]
    )
    assert (
        np.percentile(bootstrap_diffs, 1.5) - 1
        <= row.ci_low
        <= np.percentile(bootstrap_diffs, 3.5) + 1
    )
    assert (
        np.percentile(bootstrap_diffs, 96.5) - 1
        <= row.ci_high
        <= np.percentile(bootstrap_diffs, 98.5) + 1
    )
    assert skill_premium_intervals(
        jobs_df.repartition(3), job_skills_df, min_postings=1
    ).collect() == [row]


def test_rank_lookup_is_exact_for_any_rank(spark):
    counts_df = value_counts(
        spark.range(20_000).select(
            F.lit("all").alias("cell"), F.floor(F.col("id") / 2).alias("x")
        ),
        ["cell"],
        "x",
    )
    members_df = spark.createDataFrame(
        [("all", "group", 1)], "cell string, name string, sign int"
    )
    ranks_df = spark.createDataFrame(
        [("group", rank) for rank in (1, 2, 3, 9_999, 20_000)],
        "name string, rank bigint",
    )
    actual = dict(
        values(
            pooled_values_at(counts_df, members_df, ["name"], ranks_df), "rank", "value"
        )
    )
    assert actual == {1: 0, 2: 0, 3: 1, 9_999: 4_999, 20_000: 9_999}


def test_intervals_match_normal_approximation_for_large_group(spark):
    size = 1_000_000
    jobs_df = spark.range(-1, size).selectExpr(
        "string(id) AS id", "double(id) AS salary_eur"
    )
    job_skills_df = spark.createDataFrame(
        [("-1", "sql")], "job_id string, skill string"
    )
    (row,) = skill_premium_intervals(jobs_df, job_skills_df, min_postings=1).collect()
    half_width = 1.96 * size**0.5 / 2
    assert row.diff_eur == -500_001
    assert (row.diff_eur - row.ci_low, row.ci_high - row.diff_eur) == pytest.approx(
        (half_width, half_width), rel=0.05
    )
