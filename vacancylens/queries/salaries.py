"""Salary analyses beyond the standard reports."""

from pyspark.sql import DataFrame, SparkSession

from vacancylens.analytics import intervals, premium, salaries
from vacancylens.queries.reports import SKILL_PREMIUM_SQL
from vacancylens.queries.sql_parts import (
    MEDIAN_EUR,
    SALARY,
    JOB_SKILL_PAIRS,
    round_to_euros,
    pct,
)
from vacancylens.sources.dataset import read_jobs_and_skills, read_table

JUNIOR_DISCOUNT_SQL = f"""
SELECT country, {round_to_euros("overall")} AS median_all, {round_to_euros("junior")} AS median_junior, n_junior,
    round((100 * (1 - junior / nullif(overall, 0)))::DECIMAL(38, 6), 1)::DOUBLE AS discount_pct
FROM (
    SELECT country, median({SALARY}) AS overall, median({SALARY}) FILTER (is_junior) AS junior,
        count(*) FILTER (is_junior) AS n_junior
    FROM jobs GROUP BY country)
"""


def junior_discount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage by which the junior median salary is below the overall median, per country."""
    return salaries.junior_discount(read_table(spark, data_dir, "jobs"))


SALARY_ESTIMATE_GAP_SQL = f"""
SELECT country, n_estimated, n_stated, {round_to_euros("estimated")} AS median_estimated, {round_to_euros("stated")} AS median_stated,
    round((100 * (estimated / nullif(stated, 0) - 1))::DECIMAL(38, 6), 1)::DOUBLE AS gap_pct
FROM (
    SELECT country,
        count({SALARY}) FILTER (salary_is_predicted) AS n_estimated,
        count({SALARY}) FILTER (NOT salary_is_predicted) AS n_stated,
        median({SALARY}) FILTER (salary_is_predicted) AS estimated,
        median({SALARY}) FILTER (NOT salary_is_predicted) AS stated
    FROM jobs GROUP BY country)
"""


def salary_estimate_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the medians of API-estimated and employer-stated salaries per country."""
    return salaries.salary_estimate_gap(read_table(spark, data_dir, "jobs"))


SALARY_MEDIAN_RELIABILITY_SQL = f"""
SELECT country, n AS n_with_salary, {pct("n", "n_jobs")} AS pct_with_salary, median_salary_eur,
    {round_to_euros("if(low > 0, sorted[low], NULL)")} AS ci_low_eur, {round_to_euros("if(low > 0, sorted[-low], NULL)")} AS ci_high_eur
FROM (
    SELECT country, count(*) AS n_jobs, count({SALARY}) AS n, {MEDIAN_EUR} AS median_salary_eur,
        list(salary_eur ORDER BY salary_eur) FILTER (isfinite(salary_eur)) AS sorted,
        floor((n + 1) / 2 - 0.98 * sqrt(n))::BIGINT AS low
    FROM jobs GROUP BY country)
"""


def salary_median_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's median salary with its coverage and a 95% confidence interval."""
    return salaries.salary_median_reliability(read_table(spark, data_dir, "jobs"))


SALARY_OUTLIERS_SQL = """
SELECT *, if(salary_eur < country_median, 'low', 'high') AS side
FROM (
    SELECT id, country, salary_eur, median(salary_eur) OVER (PARTITION BY country) AS country_median
    FROM jobs WHERE isfinite(salary_eur))
WHERE country_median > 0 AND salary_eur NOT BETWEEN country_median / 4 AND country_median * 4
"""


def salary_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return salaries below a quarter of their country's median or above four times that median."""
    return salaries.salary_outliers(read_table(spark, data_dir, "jobs"))


SALARY_PERCENTILE_RANK_SQL = """
SELECT id, country, is_junior, salary_eur, count(*) OVER (PARTITION BY country, is_junior) AS n_peers,
    rank() OVER peers - 1 AS n_below, cume_dist() OVER peers AS share_at_or_below
FROM jobs WHERE isfinite(salary_eur) WINDOW peers AS (PARTITION BY country, is_junior ORDER BY salary_eur)
"""


def salary_percentile_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each salary's percentile rank within its country and seniority level."""
    return salaries.salary_percentile_rank(read_table(spark, data_dir, "jobs"))


ROLLING_SALARY_MEDIAN_SQL = f"""
SELECT d.country, d.created, d.n_postings, count(*) AS n_postings_28d, count({SALARY}) AS n_with_salary_28d,
    {MEDIAN_EUR} AS median_salary_eur_28d
FROM (SELECT country, created, count(*) AS n_postings FROM jobs GROUP BY ALL) d
JOIN jobs j ON j.country = d.country AND j.created BETWEEN d.created - 27 AND d.created
GROUP BY ALL
"""


def rolling_salary_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily posting counts per country with a 28-day rolling count and median salary."""
    return salaries.rolling_salary_median(read_table(spark, data_dir, "jobs"))


REPRICE_AT_DATED_RATES_SQL = """
SELECT * EXCLUDE (salary_mid), salary_mid * eur_rate AS salary_eur_dated
FROM (
    SELECT id, j.country, rate_date, coalesce(eur_rate, if(j.country = 'gb', 1.17, 1)) AS eur_rate, salary_mid
    FROM jobs j
    LEFT JOIN (FROM fx_rates WHERE isfinite(eur_rate) AND eur_rate > 0) r
        ON r.country = j.country AND rate_date <= created
    WHERE isfinite(salary_mid)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY rate_date DESC, rate_id DESC) = 1)
"""


def reprice_at_dated_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert salaries to euros using the exchange rate as of each posting's date."""
    return salaries.reprice_at_dated_rates(
        read_table(spark, data_dir, "jobs"), read_table(spark, data_dir, "fx_rates")
    )


SKILL_PREMIUM_BY_STRATUM_SQL = f"""
WITH frequent AS (SELECT skill FROM {JOB_SKILL_PAIRS} GROUP BY skill HAVING count(*) >= 50),
sides AS (
    SELECT f.skill, jobs.*, EXISTS (FROM job_skills s WHERE job_id = id AND s.skill = f.skill) AS has
    FROM frequent f, jobs WHERE isfinite(salary_eur))
SELECT skill, country, is_junior, count(*) FILTER (has) AS n_with, count(*) FILTER (NOT has) AS n_without,
    {round_to_euros("median(salary_eur) FILTER (has)")} AS median_with,
    {round_to_euros("median(salary_eur) FILTER (NOT has)")} AS median_without,
    {round_to_euros("median(salary_eur) FILTER (has) - median(salary_eur) FILTER (NOT has)")} AS diff_eur
FROM sides GROUP BY ALL HAVING n_with > 0 AND n_without > 0
"""


def skill_premium_by_stratum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare median salaries with and without each skill, stratified by country and seniority."""
    return premium.skill_premium_by_stratum(*read_jobs_and_skills(spark, data_dir))


SKILL_RECOMMENDATION_SQL = f"""
WITH tools AS (FROM ({SKILL_PREMIUM_SQL}) WHERE skill NOT IN ('english', 'italian') AND diff_eur IS NOT NULL)
SELECT t.skill, t.n_postings_with_skill, t.n_with_salary, t.diff_eur,
    (1 + count(*) FILTER (o.n_postings_with_skill > t.n_postings_with_skill))::INTEGER AS demand_rank,
    (1 + count(*) FILTER (o.diff_eur > t.diff_eur))::INTEGER AS premium_rank,
    (count(*) FILTER (
        o.n_postings_with_skill >= t.n_postings_with_skill AND o.diff_eur >= t.diff_eur
        AND (o.n_postings_with_skill > t.n_postings_with_skill OR o.diff_eur > t.diff_eur)))::INTEGER AS beaten_by,
    t.diff_eur > 0 AND beaten_by = 0 AS recommended
FROM tools t, tools o GROUP BY t.skill, t.n_postings_with_skill, t.n_with_salary, t.diff_eur
"""


def skill_recommendation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank tools by demand and salary premium, recommending the Pareto-optimal ones with a positive premium."""
    return premium.skill_recommendation(
        premium.skill_premium(*read_jobs_and_skills(spark, data_dir))
    )


def skill_premium_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for each skill's salary premium."""
    return intervals.skill_premium_intervals(*read_jobs_and_skills(spark, data_dir))
