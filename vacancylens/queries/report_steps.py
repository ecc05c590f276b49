"""Intermediate tables for the reports and summary, used to trace a metric back to its source rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vacancylens.analytics import premium, reports, summary
from vacancylens.operators import bridge, ordering
from vacancylens.queries.reports import SKILL_DEMAND_BY_COUNTRY_SQL, SKILL_PREMIUM_SQL
from vacancylens.queries.sql_parts import MEDIAN_EUR, SALARY, round_to_euros, position
from vacancylens.sources.dataset import read_jobs_and_skills, read_table

FILTER_SEGMENT_SQL = "SELECT * FROM jobs WHERE country = 'it'"


def filter_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the postings used in the single-country reports."""
    return reports.filter_segment(read_table(spark, data_dir, "jobs"))


JOIN_SKILLS_JOBS_SQL = (
    "SELECT job_id, skill, country FROM job_skills JOIN jobs ON id = job_id"
)


def join_skills_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner-join the bridge table to jobs to add each posting's country."""
    jobs, job_skills = read_jobs_and_skills(spark, data_dir)
    return bridge.join_skills_jobs(job_skills, jobs)


JOIN_GROUP_TOTALS_SQL = f"""
SELECT country, skill, skill_job_count, country_job_count FROM ({SKILL_DEMAND_BY_COUNTRY_SQL})
"""


def join_group_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join skill mention counts per country to each country's total posting count."""
    jobs, job_skills = read_jobs_and_skills(spark, data_dir)
    return reports.join_group_totals(
        reports.skill_counts_by_country(jobs, job_skills), jobs
    )


SCALAR_SEGMENT_TOTAL_SQL = f"""
SELECT country, skill, skill_job_count, country_job_count AS segment_total
FROM ({SKILL_DEMAND_BY_COUNTRY_SQL}) WHERE country = 'it'
"""


def scalar_segment_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return skill mention counts for the focus country, with its total posting count."""
    jobs, job_skills = read_jobs_and_skills(spark, data_dir)
    return reports.add_segment_total(
        reports.skill_counts_by_country(reports.filter_segment(jobs), job_skills), jobs
    )


DISTINCT_SKILL_PAIRS_SQL = "SELECT DISTINCT skill, job_id FROM job_skills"


def distinct_skill_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the job-skill pairs in the bridge table."""
    return bridge.distinct_skill_pairs(read_table(spark, data_dir, "job_skills"))


FREQUENT_SKILLS_SQL = f"""
SELECT skill, count(*) AS n_postings FROM ({DISTINCT_SKILL_PAIRS_SQL}) GROUP BY skill HAVING n_postings >= 50
"""


def frequent_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the skills with enough postings for a salary comparison."""
    return bridge.frequent_skills(distinct_skill_pairs(spark, data_dir))


SEMI_JOIN_FREQUENT_SKILLS_SQL = f"""
SELECT * FROM ({DISTINCT_SKILL_PAIRS_SQL}) SEMI JOIN ({FREQUENT_SKILLS_SQL}) USING (skill)
"""


def semi_join_frequent_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct job-skill pairs for frequent skills (the skill premium's "with" group)."""
    pairs = distinct_skill_pairs(spark, data_dir)
    return bridge.semi_join_frequent_skills(pairs, bridge.frequent_skills(pairs))


ANTI_JOIN_WITHOUT_SKILL_SQL = """
SELECT id, salary_eur FROM jobs WHERE NOT EXISTS (FROM job_skills WHERE job_id = id AND skill = 'sql')
"""


def anti_join_without_skill(
    spark: SparkSession, data_dir: str, skill: str = "sql"
) -> DataFrame:
    """Return the postings not tagged with the given skill (the skill premium's "without" group)."""
    return bridge.anti_join_without_skill(
        *read_jobs_and_skills(spark, data_dir), skill
    ).select("id", "salary_eur")


JOIN_PREMIUM_SIDES_SQL = f"SELECT * EXCLUDE (sort_pos) FROM ({SKILL_PREMIUM_SQL})"


def join_premium_sides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each frequent skill to the median salaries with and without it, before the report is sorted."""
    medians = premium.compare_skill_medians(*read_jobs_and_skills(spark, data_dir))
    return premium.join_premium_sides(frequent_skills(spark, data_dir), medians)


REPORT_ORDERING_SQL = f"""
SELECT country, company, count(*) AS n_postings, {position("country, n_postings DESC, company NULLS LAST")}
FROM jobs GROUP BY country, company
"""


def report_ordering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every country's full company ranking, using distributed row numbering to scale with company count."""
    counts = (
        read_table(spark, data_dir, "jobs")
        .groupBy("country", "company")
        .agg(F.count("*").alias("n_postings"))
    )
    return ordering.with_sort_position_distributed(
        counts, "country", F.desc("n_postings"), F.asc_nulls_last("company")
    )


REPORT_BASE_SQL = """
SELECT id, title, company, country, city, created, salary_eur, contract_time, is_junior, is_remote FROM jobs
"""


def report_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the posting-level rows used in the management summary."""
    return summary.report_base(read_table(spark, data_dir, "jobs"))


PIVOT_COUNTRY_SQL = f"""
SELECT country, count(*) AS postings, count({SALARY}) AS n_with_salary, {MEDIAN_EUR} AS median_salary_eur,
    {position("country")}
FROM (SELECT upper(country) AS country, salary_eur FROM jobs) GROUP BY country
"""


def pivot_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the summary table of posting counts and median salary per country."""
    return summary.pivot_country(report_base(spark, data_dir))


POSTINGS_BY_COUNTRY_SQL = (
    f"SELECT country, postings, sort_pos FROM ({PIVOT_COUNTRY_SQL})"
)


def postings_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count postings per country for the summary's bar chart."""
    return summary.postings_by_country(report_base(spark, data_dir))


PIVOT_SKILLS_SQL = f"""
SELECT skill, count(*) AS mentions, {position("mentions DESC, skill")}
FROM ({JOIN_SKILLS_JOBS_SQL}) GROUP BY skill QUALIFY sort_pos <= 15
"""


def pivot_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the summary table of the 15 most mentioned skills."""
    return summary.pivot_skills(join_skills_jobs(spark, data_dir))


KPI_TOTALS_SQL = f"SELECT count(*) AS total_postings, count({SALARY}) / nullif(count(*), 0) AS salary_share FROM jobs"


def kpi_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total posting count and the fraction of postings with a salary."""
    return summary.kpi_totals(report_base(spark, data_dir))


KPI_COUNTRY_MEDIANS_SQL = f"""
SELECT {round_to_euros(f"median({SALARY}) FILTER (lower(country) = 'gb')")} AS median_gb,
    {round_to_euros(f"median({SALARY}) FILTER (lower(country) = 'fr')")} AS median_fr
FROM jobs
"""


def kpi_country_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median salaries of the two KPI countries in a single row."""
    return summary.kpi_country_medians(report_base(spark, data_dir))


KPI_TOP_SKILL_SQL = (
    f"SELECT (SELECT skill FROM ({PIVOT_SKILLS_SQL}) WHERE sort_pos = 1) AS top_skill"
)


def kpi_top_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most mentioned skill."""
    return summary.kpi_top_skill(pivot_skills(spark, data_dir))
