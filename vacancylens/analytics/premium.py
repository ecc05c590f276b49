"""Skill salary premiums: the median salary of postings with a skill compared with those without it.

The differences are associations, not causal effects. Country and seniority are confounders, which
``skill_premium_by_stratum`` and ``vacancylens.models.pay`` control for.

The "without" side is never materialized, since that would duplicate every posting once per skill. Its salary counts
are derived by subtracting the counts for postings with the skill from the overall counts.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vacancylens.functions.numbers import round_to_euros
from vacancylens.functions.vocabulary import LANGUAGE_LABELS
from vacancylens.operators.bridge import skill_baskets
from vacancylens.operators.materialize import checkpoint
from vacancylens.operators.medians import pooled_medians, value_counts
from vacancylens.operators.ordering import with_sort_position
from vacancylens.settings import MIN_SKILL_POSTINGS


def build_skill_comparison_groups(
    jobs: DataFrame,
    job_skills: DataFrame,
    min_postings: int,
    strata: Sequence[str] = (),
    count_orphans: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Build the value counts and ``(strata, skill, side)`` group memberships for the pooled median operators.

    ``side`` is 'with' or 'without'. Membership rows include the skill's ``n_postings`` across all strata, and skills
    below ``min_postings`` are excluded. With ``count_orphans``, that count includes ids found only in the bridge table.
    """

    def cell_key(skill: Column) -> Column:
        return F.struct(*strata, "is_posting", skill.alias("skill")).alias("cell")

    overall_key = F.lit(None).cast("string")
    postings = jobs.withColumn("is_posting", F.lit(True))
    df = postings.join(
        skill_baskets(job_skills), "id", "full" if count_orphans else "left"
    )
    df = df.withColumn(
        "skill", F.explode(F.array_append(F.coalesce("skills", F.array()), overall_key))
    )
    counts = checkpoint(value_counts(df, [cell_key(F.col("skill"))], "salary_eur"))

    totals = (
        counts.groupBy("cell")
        .agg(F.sum("n").alias("n"))
        .select("cell.*", "n")
        .filter(F.col("skill").isNotNull())
    )
    totals = totals.withColumn(
        "n_postings", F.sum("n").over(Window.partitionBy("skill"))
    )
    frequent_skills = totals.filter(
        F.col("is_posting") & (F.col("n_postings") >= min_postings)
    )
    terms = [
        ("with", F.col("skill"), 1),
        ("without", overall_key, 1),
        ("without", F.col("skill"), -1),
    ]
    members = [
        F.struct(F.lit(side).alias("side"), cell_key(key), F.lit(sign).alias("sign"))
        for side, key, sign in terms
    ]
    return counts, frequent_skills.select(
        *strata, "skill", "n_postings", F.inline(F.array(*members))
    )


def compare_skill_medians(
    jobs: DataFrame,
    job_skills: DataFrame,
    min_postings: int = 1,
    strata: Sequence[str] = (),
    count_orphans: bool = False,
) -> DataFrame:
    """Return ``n_with``, ``n_without`` and unrounded medians for each skill and stratum with postings on both sides."""
    keys = [*strata, "skill", "n_postings"]
    side_medians = pooled_medians(
        *build_skill_comparison_groups(
            jobs, job_skills, min_postings, strata, count_orphans
        ),
        [*keys, "side"],
    )
    agg_exprs = [
        F.max(F.when(F.col("side") == side, F.col(metric))).alias(f"{prefix}_{side}")
        for prefix, metric in (("n", "n_values"), ("median", "median"))
        for side in ("with", "without")
    ]
    return (
        side_medians.groupBy(*keys)
        .agg(*agg_exprs)
        .filter(F.col("n_without").isNotNull())
    )


def join_premium_sides(
    frequent_skills: DataFrame, skill_medians: DataFrame
) -> DataFrame:
    """Return each frequent skill's premium in whole euros, taking ``n_postings`` from ``frequent_skills``."""
    return _format_premiums(
        frequent_skills.join(skill_medians.drop("n_postings"), "skill")
    )


def skill_premium(
    jobs: DataFrame, job_skills: DataFrame, min_postings: int = MIN_SKILL_POSTINGS
) -> DataFrame:
    """Return the median salary with and without each skill, highest premium first.

    Only skills with at least ``min_postings`` distinct job-skill pairs in the bridge table are included.
    """
    premiums = _format_premiums(
        compare_skill_medians(jobs, job_skills, min_postings, count_orphans=True)
    )
    return with_sort_position(premiums, F.desc_nulls_last("diff_eur"), "skill")


def skill_premium_by_stratum(
    jobs: DataFrame,
    job_skills: DataFrame,
    strata: Sequence[str] = ("country", "is_junior"),
    min_postings: int = MIN_SKILL_POSTINGS,
) -> DataFrame:
    """Compute the premium within each stratum that has salaries on both sides, to control for market mix."""
    skill_medians = compare_skill_medians(jobs, job_skills, min_postings, strata)
    return skill_medians.filter(
        (F.col("n_with") > 0) & (F.col("n_without") > 0)
    ).select(
        "skill",
        *strata,
        "n_with",
        "n_without",
        round_to_euros("median_with").alias("median_with"),
        round_to_euros("median_without").alias("median_without"),
        _diff_eur(),
    )


def skill_recommendation(
    premiums: DataFrame, excluded_skills: Collection[str] = LANGUAGE_LABELS
) -> DataFrame:
    """Rank the tools in a ``skill_premium`` report by demand and by premium.

    A tool is recommended if its premium is positive and it is Pareto-optimal: no other tool is better on one metric
    and at least as good on the other.
    """
    demand = F.col("n_postings_with_skill")
    premium = F.col("diff_eur")
    tools = premiums.filter(
        ~F.col("skill").isin(*excluded_skills) & premium.isNotNull()
    )
    demand_window = Window.orderBy(demand.desc())
    ranked = tools.select(
        "skill",
        demand,
        "n_with_salary",
        premium,
        F.rank().over(demand_window).alias("demand_rank"),
        F.rank().over(Window.orderBy(premium.desc())).alias("premium_rank"),
        F.collect_list(F.struct(premium, demand))
        .over(demand_window)
        .alias("in_no_less_demand"),
    )
    n_dominating = F.array_size(
        F.filter("in_no_less_demand", lambda other: other > F.struct(premium, demand))
    )
    scored = ranked.withColumn("beaten_by", n_dominating).drop("in_no_less_demand")
    return scored.withColumn("recommended", (premium > 0) & (F.col("beaten_by") == 0))


def _format_premiums(skill_medians: DataFrame) -> DataFrame:
    return skill_medians.select(
        "skill",
        F.col("n_postings").alias("n_postings_with_skill"),
        F.col("n_with").alias("n_with_salary"),
        round_to_euros("median_with").alias("median_salary_eur_with_skill"),
        round_to_euros("median_without").alias("median_salary_eur_without_skill"),
        _diff_eur(),
    )


def _diff_eur() -> Column:
    """Subtract the unrounded medians, then round the difference to whole euros."""
    return round_to_euros(F.col("median_with") - F.col("median_without")).alias(
        "diff_eur"
    )
