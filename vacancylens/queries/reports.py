"""The nine standard reports."""

from pyspark.sql import DataFrame, SparkSession

from vacancylens.analytics import premium, reports, salaries
from vacancylens.queries.sql_parts import (
    MEDIAN_EUR,
    SALARY,
    round_to_euros,
    finite_or_null,
    pct,
    position,
)
from vacancylens.sources.dataset import read_jobs_and_skills, read_table

COUNTRY_OVERVIEW_SQL = f"""
SELECT country, count(*) AS total_jobs,
    {pct("count(*) FILTER (is_junior)", "count(*)")} AS pct_junior,
    {pct("count(*) FILTER (is_remote)", "count(*)")} AS pct_remote,
    {pct(f"count({finite_or_null('salary_mid')})", "count(*)")} AS pct_with_salary,
    {position("total_jobs DESC, country")}
FROM jobs GROUP BY country
"""


def country_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings per country with their junior, remote and salaried shares."""
    return reports.country_overview(read_table(spark, data_dir, "jobs"))


SKILL_DEMAND_BY_COUNTRY_SQL = f"""
SELECT *, {position("country, pct_of_country_postings DESC, skill")}
FROM (
    SELECT country, skill, count(*) AS skill_job_count, country_job_count,
        {pct("count(*)", "country_job_count")} AS pct_of_country_postings
    FROM job_skills JOIN (SELECT *, count(*) OVER (PARTITION BY country) AS country_job_count FROM jobs) ON id = job_id
    GROUP BY country, skill, country_job_count)
"""


def skill_demand_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each country's postings that mention each skill."""
    return reports.skill_demand_by_country(*read_jobs_and_skills(spark, data_dir))


SALARY_MEDIANS_SQL = f"""
SELECT country,
    {MEDIAN_EUR} AS median_salary_eur_all,
    {round_to_euros(f"median({SALARY}) FILTER (is_junior)")} AS median_salary_eur_junior,
    {round_to_euros(f"median({SALARY}) FILTER (NOT salary_is_predicted)")} AS median_salary_eur_non_predicted,
    count({SALARY}) AS n_with_salary,
    count({SALARY}) FILTER (NOT salary_is_predicted) AS n_non_predicted,
    {position("median_salary_eur_all DESC NULLS LAST, country")}
FROM jobs GROUP BY country
"""


def salary_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact medians of all, junior and employer-stated salaries per country."""
    return salaries.salary_medians(read_table(spark, data_dir, "jobs"))


SKILL_PREMIUM_SQL = f"""
WITH frequent AS (SELECT skill, count(*) AS n FROM (SELECT DISTINCT * FROM job_skills) GROUP BY skill HAVING n >= 50),
sides AS (
    SELECT f.skill, n, {SALARY} AS salary, EXISTS (FROM job_skills s WHERE job_id = id AND s.skill = f.skill) AS has
    FROM frequent f, jobs)
SELECT skill, n AS n_postings_with_skill, count(salary) FILTER (has) AS n_with_salary,
    {round_to_euros("median(salary) FILTER (has)")} AS median_salary_eur_with_skill,
    {round_to_euros("median(salary) FILTER (NOT has)")} AS median_salary_eur_without_skill,
    {round_to_euros("median(salary) FILTER (has) - median(salary) FILTER (NOT has)")} AS diff_eur,
    {position("diff_eur DESC NULLS LAST, skill")}
FROM sides GROUP BY skill, n HAVING bool_or(has) AND NOT bool_and(has)
"""


def skill_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median salary with and without each frequent skill."""
    return premium.skill_premium(*read_jobs_and_skills(spark, data_dir))


CITY_BREAKDOWN_SQL = f"""
SELECT city, count(*) AS total_jobs, {pct("count(*) FILTER (is_remote)", "count(*)")} AS pct_remote,
    {position("total_jobs DESC, city NULLS LAST")}
FROM jobs WHERE country = 'it' GROUP BY city
"""


def city_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the posting count and remote share per city in the focus country."""
    return reports.city_breakdown(read_table(spark, data_dir, "jobs"))


SEGMENT_SKILL_DEMAND_SQL = f"""
SELECT skill, count(*) AS n_postings,
    {pct("count(*)", "SELECT count(*) FROM jobs WHERE country = 'it'")} AS pct_of_it_postings,
    {position("n_postings DESC, skill")}
FROM job_skills JOIN jobs ON id = job_id WHERE country = 'it' GROUP BY skill
"""


def segment_skill_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and share of postings that mention each skill in the focus country."""
    return reports.segment_skill_demand(*read_jobs_and_skills(spark, data_dir))


TOP_COMPANIES_SQL = f"""
SELECT company, count(*) AS n_postings, {position("n_postings DESC, company")}
FROM jobs WHERE country = 'it' AND company IS NOT NULL GROUP BY company QUALIFY sort_pos <= 20
"""


def top_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 companies with the most postings in the focus country."""
    return reports.top_companies(read_table(spark, data_dir, "jobs"))


SEGMENT_REMOTE_SHARE_SQL = f"""
SELECT {pct("count(*) FILTER (is_remote)", "count(*)")} AS pct_remote_italy FROM jobs WHERE country = 'it'
"""


def segment_remote_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of remote postings in the focus country as a single row."""
    return reports.segment_remote_share(read_table(spark, data_dir, "jobs"))


CONTRACT_SHARE_SQL = f"""
SELECT *, {position("country, pct_within_country DESC, contract_time")}
FROM (
    SELECT *, {pct("n_postings", "sum(n_postings) OVER (PARTITION BY country)")} AS pct_within_country
    FROM (SELECT country, contract_time, count(*) AS n_postings FROM jobs WHERE contract_time IS NOT NULL GROUP BY ALL))
"""


def contract_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full-time and part-time shares within each country."""
    return reports.contract_share(read_table(spark, data_dir, "jobs"))
