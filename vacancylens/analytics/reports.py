"""Standard market reports: posting counts by country, skill, city, company and contract type.

Each report includes a ``sort_pos`` column with the row order. Ties are broken by the group label.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vacancylens.functions.numbers import finite_or_null, percent
from vacancylens.operators.bridge import join_skills_jobs
from vacancylens.operators.joins import with_totals
from vacancylens.operators.ordering import (
    with_sort_position_distributed,
    with_sort_position,
    top_rows,
)
from vacancylens.settings import COUNTRY_NAMES, FOCUS_COUNTRY


def posting_counts() -> list[Column]:
    """Return aggregate expressions counting total, junior and remote postings, and those with a salary."""
    return [
        F.count("*").alias("total_jobs"),
        F.count_if("is_junior").alias("n_junior"),
        F.count_if("is_remote").alias("n_remote"),
        F.count(finite_or_null("salary_mid")).alias("n_with_salary"),
    ]


def overview_shares(counts: DataFrame) -> DataFrame:
    """Convert per-country ``posting_counts`` to percentages for the overview report."""
    shares = [
        percent(f"n_{kind}", "total_jobs").alias(f"pct_{kind}")
        for kind in ("junior", "remote", "with_salary")
    ]
    return counts.select("country", "total_jobs", *shares)


def country_overview(jobs: DataFrame) -> DataFrame:
    """Postings per country with their junior, remote and salaried shares, largest market first."""
    overview = overview_shares(jobs.groupBy("country").agg(*posting_counts()))
    return with_sort_position(overview, F.desc("total_jobs"), "country")


def join_group_totals(counts: DataFrame, jobs: DataFrame) -> DataFrame:
    """Add ``country_job_count``, the total number of postings in each row's country."""
    return counts.join(
        jobs.groupBy("country").agg(F.count("*").alias("country_job_count")), "country"
    )


def skill_counts_by_country(jobs: DataFrame, job_skills: DataFrame) -> DataFrame:
    """Return ``(country, skill, skill_job_count)``, counting bridge table rows without deduplication."""
    return (
        join_skills_jobs(job_skills, jobs)
        .groupBy("country", "skill")
        .agg(F.count("*").alias("skill_job_count"))
    )


def skill_demand_by_country(jobs: DataFrame, job_skills: DataFrame) -> DataFrame:
    """Return skill mentions as a share of each country's postings, including postings with no skills."""
    counts = join_group_totals(skill_counts_by_country(jobs, job_skills), jobs)
    demand = counts.withColumn(
        "pct_of_country_postings", percent("skill_job_count", "country_job_count")
    )
    return with_sort_position(
        demand, "country", F.desc("pct_of_country_postings"), "skill"
    )


def filter_segment(
    jobs: DataFrame, country: str = FOCUS_COUNTRY, not_null_columns: Sequence[str] = ()
) -> DataFrame:
    """Filter postings to one country, dropping rows with a null in any of ``not_null_columns``."""
    segment = jobs.filter(F.col("country") == country)
    for column in not_null_columns:
        segment = segment.filter(F.col(column).isNotNull())
    return segment


def add_segment_total(
    df: DataFrame, jobs: DataFrame, country: str = FOCUS_COUNTRY
) -> DataFrame:
    """Add ``segment_total``, the country's posting count, to every row."""
    return with_totals(
        df, filter_segment(jobs, country).agg(F.count("*").alias("segment_total"))
    )


def city_breakdown(jobs: DataFrame, country: str = FOCUS_COUNTRY) -> DataFrame:
    """Return the posting count and remote share per city in one country. Null cities form their own group."""
    counts = filter_segment(jobs, country).groupBy("city").agg(*posting_counts())
    cities = counts.select(
        "city", "total_jobs", percent("n_remote", "total_jobs").alias("pct_remote")
    )
    return with_sort_position_distributed(
        cities, F.desc("total_jobs"), F.asc_nulls_last("city")
    )


def segment_skill_demand(
    jobs: DataFrame, job_skills: DataFrame, country: str = FOCUS_COUNTRY
) -> DataFrame:
    """Return each skill's mentions in one country as a share of all postings in that country."""
    mentions = join_skills_jobs(job_skills, filter_segment(jobs, country), columns=())
    counts = add_segment_total(
        mentions.groupBy("skill").agg(F.count("*").alias("n_postings")), jobs, country
    )
    share = percent("n_postings", "segment_total").alias(f"pct_of_{country}_postings")
    return with_sort_position(
        counts.select("skill", "n_postings", share), F.desc("n_postings"), "skill"
    )


def top_companies(
    jobs: DataFrame, country: str = FOCUS_COUNTRY, k: int = 20
) -> DataFrame:
    """Return the top ``k`` companies by posting count in one country. Company names are not normalized."""
    counts = (
        filter_segment(jobs, country, ["company"])
        .groupBy("company")
        .agg(F.count("*").alias("n_postings"))
    )
    return top_rows(counts, k, F.desc("n_postings"), "company")


def segment_remote_share(jobs: DataFrame, country: str = FOCUS_COUNTRY) -> DataFrame:
    """Return one row with the country's remote share, which is null if the country has no postings."""
    output_col = f"pct_remote_{COUNTRY_NAMES.get(country, country)}"
    return filter_segment(jobs, country).agg(
        percent(F.count_if("is_remote"), F.count("*")).alias(output_col)
    )


def contract_share(jobs: DataFrame) -> DataFrame:
    """Return each contract type's share of postings per country, excluding postings with no contract type."""
    jobs_with_contract = jobs.filter(F.col("contract_time").isNotNull())
    counts = jobs_with_contract.groupBy("country", "contract_time").agg(
        F.count("*").alias("n_postings")
    )
    country_total = F.sum("n_postings").over(Window.partitionBy("country"))
    shares = counts.withColumn(
        "pct_within_country", percent("n_postings", country_total)
    )
    return with_sort_position(
        shares, "country", F.desc("pct_within_country"), "contract_time"
    )
