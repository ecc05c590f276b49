"""Queries that write tables, reports or extracts and read the results back."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from vacancylens.analytics import premium, profiles
from vacancylens.plans import exports, maintenance, reporting
from vacancylens.plans.parallel import run_concurrently
from vacancylens.queries import reports
from vacancylens.queries.sql_parts import (
    JOB_COLUMNS,
    MEDIAN_EUR,
    SALARY,
    finite_or_null,
    position,
)
from vacancylens.schemas import JOB_SKILLS, JOBS
from vacancylens.sources.dataset import read_jobs_and_skills, read_table
from vacancylens.sources.files import create_work_folder
from vacancylens.sources.warehouse import Warehouse

DECLARE_AND_REPLACE_TABLES_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{name}' AS column_name, {ordinal} AS ordinal, count(*) AS n_rows,
        count(*) - count({name}) AS n_null, count(DISTINCT {name}) AS n_distinct
    FROM {table}"""
    for table, columns in (("jobs", JOBS), ("job_skills", JOB_SKILLS))
    for ordinal, name in enumerate(columns, start=1)
)


def declare_and_replace_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load jobs and job_skills into a warehouse twice, then profile their columns to show the load is idempotent."""
    warehouse = _load_warehouse(spark, data_dir)
    warehouse.replace_tables(*read_jobs_and_skills(spark, data_dir))
    jobs, job_skills = warehouse.tables()
    return profiles.column_profile(jobs, "jobs").union(
        profiles.column_profile(job_skills, "job_skills")
    )


STORE_PARTITIONED_TABLES_SQL = """
SELECT 'jobs' AS table_name, country AS filter_value, count(*) AS n_rows, count(DISTINCT id) AS n_ids
FROM jobs GROUP BY ALL
UNION ALL SELECT 'job_skills', skill, count(*), count(DISTINCT job_id) FROM job_skills GROUP BY ALL
"""


def store_partitioned_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write jobs partitioned by country and job_skills by skill, then count rows and distinct ids per partition."""
    folder = create_work_folder(spark, "partitioned")
    maintenance.write_partitioned(*read_jobs_and_skills(spark, data_dir), folder)
    jobs = maintenance.jobs_by_country(spark, folder).read()
    job_skills = maintenance.bridge_by_skill(spark, folder).read()
    jobs_profile = profiles.partition_profile(jobs, "jobs", "country", "id")
    return jobs_profile.union(
        profiles.partition_profile(job_skills, "job_skills", "skill", "job_id")
    )


_LABELLED_REMOTE_SHARE = (
    f"SELECT *, 1 AS sort_pos, NULL AS label FROM ({reports.SEGMENT_REMOTE_SHARE_SQL})"
)
_REPORT_LABELS = {
    "country_overview": (reports.COUNTRY_OVERVIEW_SQL, "country"),
    "skill_demand_by_country": (reports.SKILL_DEMAND_BY_COUNTRY_SQL, "country, skill"),
    "salary_medians": (reports.SALARY_MEDIANS_SQL, "country"),
    "skill_premium": (reports.SKILL_PREMIUM_SQL, "skill"),
    "city_breakdown": (reports.CITY_BREAKDOWN_SQL, "city"),
    "segment_skill_demand": (reports.SEGMENT_SKILL_DEMAND_SQL, "skill"),
    "top_companies": (reports.TOP_COMPANIES_SQL, "company"),
    "segment_remote_share": (_LABELLED_REMOTE_SHARE, "label"),
    "contract_share": (reports.CONTRACT_SHARE_SQL, "country, contract_time"),
}

RUN_ANALYSIS_REPORTS_SQL = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS report, sort_pos, measure, labels[1] AS label_1, labels[2] AS label_2, value
    FROM (
        SELECT sort_pos, [{labels}]::VARCHAR[] AS labels, COLUMNS(* EXCLUDE (sort_pos, {labels}))::DOUBLE
        FROM ({sql}))
    UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(* EXCLUDE (sort_pos, labels))))"""
    for name, (sql, labels) in _REPORT_LABELS.items()
)


def run_analysis_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run and store the nine standard reports, then return all stored metrics in long format."""
    return reporting.combine_report_metrics(
        reporting.run_analysis_reports(_load_warehouse(spark, data_dir))
    )


EXPORT_JOBS_FLAT_SQL = f"""
SELECT id, title, nullif(company, '') AS company, country, nullif(city, '') AS city, created,
    {finite_or_null("salary_min")} AS salary_min, {finite_or_null("salary_max")} AS salary_max, salary_is_predicted,
    {finite_or_null("salary_mid")} AS salary_mid, {SALARY} AS salary_eur, nullif(contract_time, '') AS contract_time,
    is_junior, is_remote, search_query
FROM jobs
"""


def export_jobs_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the posting-level CSV extract and read it back with its schema."""
    folder = create_work_folder(spark, "extracts")
    exports.export_jobs_flat(read_table(spark, data_dir, "jobs"), folder)
    return exports.read_jobs_flat(spark, folder)


EXPORT_SKILLS_LONG_SQL = (
    "SELECT job_id, skill, country FROM job_skills JOIN jobs ON id = job_id"
)


def export_skills_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the posting-to-skill CSV extract and read it back."""
    folder = create_work_folder(spark, "extracts")
    exports.export_skills_long(*read_jobs_and_skills(spark, data_dir), folder)
    return exports.read_skills_long(spark, folder)


SINK_CLEAN_CSV_SQL = f"""
SELECT {JOB_COLUMNS}, (SELECT count(*) FROM job_skills WHERE job_id = id) AS n_skill_rows
FROM ({EXPORT_JOBS_FLAT_SQL}) JOIN (SELECT id, description, nullif(url, '') AS url FROM jobs) USING (id)
"""


def export_clean_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export jobs and job_skills to CSV in full, then read back each posting with its job_skills row count."""
    folder = create_work_folder(spark, "copies")
    exports.sink_clean_csv(*read_jobs_and_skills(spark, data_dir), folder)
    jobs, job_skills = exports.read_clean_csv(spark, folder)
    skill_row_counts = job_skills.groupBy("job_id").count().toDF("id", "n_skill_rows")
    return jobs.join(skill_row_counts, "id", "left").fillna(0, "n_skill_rows")


EXPORT_SKILL_PREMIUM_SQL = reports.SKILL_PREMIUM_SQL


def export_skill_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the skill premium report as a single sorted CSV file and read it back."""
    folder = create_work_folder(spark, "extracts")
    exports.export_skill_premium(
        premium.skill_premium(*read_jobs_and_skills(spark, data_dir)), folder
    )
    return exports.read_skill_premium(spark, folder)


SUMMARY_FROM_EXTRACTS_SQL = f"""
WITH skills AS (
    SELECT 'skill' AS section, skill AS label, {position("count(*) DESC, skill")}, count(*) AS n
    FROM ({EXPORT_SKILLS_LONG_SQL}) GROUP BY skill)
FROM skills WHERE sort_pos <= 15
UNION ALL BY NAME SELECT 'kpi' AS section, 'total_postings' AS label, 1 AS sort_pos, count(*) AS n FROM jobs
UNION ALL BY NAME
    SELECT 'kpi' AS section, 'salary_share' AS label, 2 AS sort_pos,
        count({SALARY}) / nullif(count(*), 0) AS salary_share
    FROM jobs
UNION ALL BY NAME
    SELECT 'kpi' AS section, 'median_' || code AS label, sort_pos, {MEDIAN_EUR} AS median_salary_eur
    FROM (VALUES ('gb', 3), ('fr', 4)) headline(code, sort_pos) LEFT JOIN jobs ON lower(country) = code GROUP BY ALL
UNION ALL BY NAME
    SELECT 'kpi' AS section, 'top_skill' AS label, 5 AS sort_pos, min_by(s.label, s.sort_pos) AS top_skill FROM skills s
UNION ALL BY NAME
    SELECT 'country' AS section, upper(country) AS label, {position("upper(country)")}, count(*) AS n,
        {MEDIAN_EUR} AS median_salary_eur
    FROM jobs GROUP BY upper(country)
"""


def build_summary_from_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the two row-level extracts, then compute and store the management summary from them."""
    warehouse = Warehouse.in_work_folder(spark, "summary")
    jobs, job_skills = read_jobs_and_skills(spark, data_dir)
    run_concurrently(
        spark,
        [
            partial(exports.export_jobs_flat, jobs, warehouse.path("extracts")),
            partial(
                exports.export_skills_long, jobs, job_skills, warehouse.path("extracts")
            ),
        ],
    )
    return reporting.summarise_extracts(warehouse)


def _load_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.in_work_folder(spark, "warehouse")
    warehouse.replace_tables(*read_jobs_and_skills(spark, data_dir))
    return warehouse
