"""CSV extracts for BI tools. Each export overwrites its own subfolder of ``folder``."""

from pyspark.sql import DataFrame, SparkSession

from vacancylens.operators.bridge import join_skills_jobs
from vacancylens.schemas import JOB_SKILLS, JOBS, select_fields
from vacancylens.sources.csv_files import (
    read_csv,
    read_report_csv,
    write_csv,
    write_report_csv,
)
from vacancylens.sources.files import join_path

JOBS_FLAT = select_fields(
    JOBS,
    (
        "id",
        "title",
        "company",
        "country",
        "city",
        "created",
        "salary_min",
        "salary_max",
        "salary_is_predicted",
        "salary_mid",
        "salary_eur",
        "contract_time",
        "is_junior",
        "is_remote",
        "search_query",
    ),
)
SKILLS_LONG = {**JOB_SKILLS, "country": "string"}
SKILL_PREMIUM = {
    "skill": "string",
    "n_postings_with_skill": "bigint",
    "n_with_salary": "bigint",
    "median_salary_eur_with_skill": "bigint",
    "median_salary_eur_without_skill": "bigint",
    "diff_eur": "bigint",
}

_OPTIONAL_TEXT = ("company", "city", "contract_time", "url")


def export_jobs_flat(jobs: DataFrame, folder: str) -> None:
    """Write one row per posting, excluding the description and URL."""
    write_csv(jobs.select(*JOBS_FLAT), join_path(folder, "jobs_flat"))


def read_jobs_flat(spark: SparkSession, folder: str) -> DataFrame:
    """Read the postings extract with the ``JOBS_FLAT`` schema."""
    return read_csv(spark, join_path(folder, "jobs_flat"), JOBS_FLAT, _OPTIONAL_TEXT)


def export_skills_long(jobs: DataFrame, job_skills: DataFrame, folder: str) -> None:
    """Write each bridge row that matches a posting, with that posting's country."""
    write_csv(join_skills_jobs(job_skills, jobs), join_path(folder, "skills_long"))


def read_skills_long(spark: SparkSession, folder: str) -> DataFrame:
    """Read the skills extract."""
    return read_csv(spark, join_path(folder, "skills_long"), SKILLS_LONG)


def export_skill_premium(premiums: DataFrame, folder: str) -> None:
    """Write a ``skill_premium`` report to a single file, preserving its sort order."""
    report = premiums.select(*SKILL_PREMIUM, "sort_pos")
    write_report_csv(report, join_path(folder, "skill_premium"), "skill_premium.csv")


def read_skill_premium(spark: SparkSession, folder: str) -> DataFrame:
    """Read the skill premium extract, with each row's position in the file as ``sort_pos``."""
    return read_report_csv(spark, join_path(folder, "skill_premium"), SKILL_PREMIUM)


def sink_clean_csv(jobs: DataFrame, job_skills: DataFrame, folder: str) -> None:
    """Write full copies of both tables as ``jobs_clean`` and ``job_skills``."""
    write_csv(jobs.select(*JOBS), join_path(folder, "jobs_clean"))
    write_csv(job_skills.select(*JOB_SKILLS), join_path(folder, "job_skills"))


def read_clean_csv(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Read the CSV copies of ``jobs`` and ``job_skills`` with their schemas. A null job_id stays distinct from ''."""
    jobs = read_csv(spark, join_path(folder, "jobs_clean"), JOBS, _OPTIONAL_TEXT)
    return jobs, read_csv(
        spark, join_path(folder, "job_skills"), JOB_SKILLS, exact_text=["job_id"]
    )
