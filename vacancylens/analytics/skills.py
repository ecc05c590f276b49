"""Demand for individual skills: coverage, rankings, comparisons and trends."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vacancylens.functions.numbers import percent, percentage_point_diff
from vacancylens.operators.bridge import flag_tagged, skill_postings
from vacancylens.operators.joins import with_totals
from vacancylens.operators.ordering import top_per_group, top_rows
from vacancylens.settings import FOCUS_COUNTRY


def top_skills(mentions: DataFrame, k: int = 5) -> DataFrame:
    """Return ``(skill, mentions, sort_pos)`` for the top ``k`` skills by row count, breaking ties by label."""
    return top_rows(
        mentions.groupBy("skill").agg(F.count("*").alias("mentions")),
        k,
        F.desc("mentions"),
        "skill",
    )


def leading_skills(
    jobs: DataFrame, job_skills: DataFrame, keys: Sequence[str], k: int
) -> DataFrame:
    """Return ``(keys, leading_skills)`` with up to ``k`` top skills per group, by descending posting count."""
    counts = skill_postings(jobs, job_skills).groupBy(*keys, "skill").count()
    top_k = top_per_group(counts, keys, k, F.desc("count"), "skill")
    sorted_skills = F.sort_array(F.collect_list(F.struct("place", "skill")))["skill"]
    return top_k.groupBy(*keys).agg(sorted_skills.alias("leading_skills"))


def skill_coverage(jobs: DataFrame, job_skills: DataFrame) -> DataFrame:
    """Return one row with the count and percentage of postings tagged with at least one skill."""
    counts = flag_tagged(jobs, job_skills).agg(
        F.count("*").alias("total_jobs"), F.count_if("has_skill").alias("n_with_skill")
    )
    return counts.withColumn("pct_with_skill", percent("n_with_skill", "total_jobs"))


def segment_vs_rest_skills(
    jobs: DataFrame, job_skills: DataFrame, country: str = FOCUS_COUNTRY
) -> DataFrame:
    """Compare each skill's share of postings in one country with its share in all other countries."""
    cohorts = {
        "segment": F.col("country") == country,
        "rest": F.col("country") != country,
    }
    totals = jobs.agg(
        *[
            F.count_if(condition).alias(f"total_{cohort}")
            for cohort, condition in cohorts.items()
        ]
    )
    counts = (
        skill_postings(jobs, job_skills)
        .groupBy("skill")
        .agg(
            *[
                F.count_if(condition).alias(f"n_{cohort}")
                for cohort, condition in cohorts.items()
            ]
        )
    )
    shares = [
        percent(f"n_{cohort}", f"total_{cohort}").alias(f"pct_{cohort}")
        for cohort in cohorts
    ]
    comparison = with_totals(counts, totals).select(*counts.columns, *shares)
    return comparison.withColumn(
        "gap_points", percentage_point_diff("pct_segment", "pct_rest")
    )


def monthly_skill_trend(jobs: DataFrame, job_skills: DataFrame) -> DataFrame:
    """Compute each skill's monthly share of a country's new postings and its month-over-month change.

    Every skill seen in a country gets a row for each month in which that country has postings. The change is null if
    the previous calendar month has no postings.
    """
    dated_jobs = jobs.filter(F.col("created").isNotNull()).withColumn(
        "month_start", F.trunc("created", "month")
    )
    monthly_totals = dated_jobs.groupBy("country", "month_start").agg(
        F.count("*").alias("month_jobs")
    )
    counts = (
        skill_postings(dated_jobs, job_skills)
        .groupBy("country", "skill", "month_start")
        .count()
    )
    series = counts.groupBy("country", "skill").agg(
        F.map_from_entries(F.collect_list(F.struct("month_start", "count"))).alias(
            "by_month"
        )
    )
    n_postings = F.coalesce(F.try_element_at("by_month", "month_start"), F.lit(0))
    shares = series.join(monthly_totals, "country").select(
        "country",
        "month_start",
        "skill",
        n_postings.alias("n_postings"),
        "month_jobs",
        percent(n_postings, "month_jobs").alias("pct"),
    )
    window = Window.partitionBy("country", "skill").orderBy("month_start")
    is_consecutive = F.lag("month_start").over(window) == F.add_months(
        "month_start", -1
    )
    return shares.withColumn(
        "change_points",
        F.when(is_consecutive, percentage_point_diff("pct", F.lag("pct").over(window))),
    )
