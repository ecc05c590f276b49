"""Data-quality checks on raw postings and stored tables."""

from pyspark.sql import DataFrame, SparkSession

from vacancylens.analytics import quality
from vacancylens.operators.materialize import repartition_small_scan
from vacancylens.plans import load, validation
from vacancylens.queries.skills import TOP_SKILLS_SQL
from vacancylens.queries.sql_parts import (
    DISTINCT_RAW_POSTINGS,
    JOB_SKILL_PAIRS,
    clean_postings,
    finite_or_null,
    labelled,
    pct,
)
from vacancylens.sources.dataset import read_jobs_and_skills, read_table
from vacancylens.sources.warehouse import Warehouse

SANITY_REPORT_SQL = f"""
WITH bridge AS (SELECT count(*) AS n_skill_rows FROM job_skills),
counts AS (
    SELECT count(*) AS total_jobs, count({finite_or_null("salary_mid")}) AS n_with_salary,
        count(*) FILTER (is_junior) AS n_junior, count(*) FILTER (is_remote) AS n_remote,
        count(*) - count(DISTINCT id) AS n_duplicate_ids
    FROM jobs)
SELECT total_jobs, n_with_salary,
    coalesce({pct("n_with_salary", "total_jobs")}, 0) AS pct_salary,
    coalesce({pct("n_junior", "total_jobs")}, 0) AS pct_junior,
    coalesce({pct("n_remote", "total_jobs")}, 0) AS pct_remote,
    n_skill_rows, coalesce((200 * n_skill_rows + total_jobs) // nullif(2 * total_jobs, 0) / 100, 0) AS skills_per_job,
    (SELECT coalesce(string_agg(skill || ':' || mentions, ',' ORDER BY sort_pos), '') FROM ({TOP_SKILLS_SQL}))
        AS top_skills,
    n_duplicate_ids, total_jobs > 0 AND 5 * n_with_salary >= total_jobs AS passed
FROM counts, bridge
"""


def sanity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored tables in one row, with a warning if too few postings have a salary."""
    return load.emit_sanity_report(*read_jobs_and_skills(spark, data_dir))


KEY_INTEGRITY_CHECK_SQL = """
SELECT *, n_violations = 0 AS passed
FROM (
    SELECT 'raw_null_id' AS rule, count(*) - count(id) AS n_violations FROM raw_postings
    UNION ALL SELECT 'raw_repeated_id', count(id) - count(DISTINCT id) FROM raw_postings
    UNION ALL SELECT 'jobs_null_id', count(*) - count(id) FROM jobs
    UNION ALL SELECT 'jobs_repeated_id', count(id) - count(DISTINCT id) FROM jobs
    UNION ALL SELECT 'skills_null_job_id', count(*) - count(job_id) FROM job_skills
    UNION ALL SELECT 'skills_orphan', count(job_id) FROM job_skills ANTI JOIN jobs ON id = job_id
    UNION ALL SELECT 'skills_repeated_pair', count(*) - count(DISTINCT (job_id, skill))
        FROM job_skills WHERE job_id IS NOT NULL)
"""


def key_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count primary and foreign key violations before and after loading."""
    postings = read_table(spark, data_dir, "raw_postings")
    return quality.key_integrity_check(postings, *read_jobs_and_skills(spark, data_dir))


_CONFLICTING_FIELDS_SQL = ", ".join(
    f"if(count(DISTINCT [{name}]) > 1, '{name}', NULL)"
    for name in quality.CONFLICT_FIELDS
)

DUPLICATE_ID_CONFLICTS_SQL = f"""
SELECT id, count(*) AS n_sightings, count(DISTINCT (country, search_query)) AS n_searches,
    concat_ws(',', {_CONFLICTING_FIELDS_SQL}) AS conflicts
FROM (
    SELECT * REPLACE (
        company.display_name AS company, {finite_or_null("salary_min")} AS salary_min, {finite_or_null("salary_max")} AS salary_max)
    FROM {DISTINCT_RAW_POSTINGS} WHERE id IS NOT NULL)
GROUP BY id HAVING n_sightings > 1
"""


def duplicate_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate posting ids and the fields with conflicting values across their records."""
    return quality.duplicate_id_conflicts(read_table(spark, data_dir, "raw_postings"))


VALIDATE_POSTINGS_SQL = f"""
SELECT file_name, pos, raw.id, concat_ws(',',
    if(coalesce(raw.id, '') = '', 'missing_id', NULL),
    if(raw.created IS NOT NULL AND typed.created IS NULL, 'bad_created', NULL),
    if(typed.created > make_timestamp(epoch_us(fetched_at))::DATE, 'future_created', NULL),
    if(raw.salary_is_predicted IS NOT NULL AND typed.salary_is_predicted IS NULL, 'bad_flag', NULL),
    if(least(typed.salary_min, typed.salary_max) <= 0, 'bad_salary', NULL),
    if(typed.salary_min > typed.salary_max, 'swapped_salary', NULL)) AS reasons
FROM {DISTINCT_RAW_POSTINGS} raw JOIN {clean_postings(DISTINCT_RAW_POSTINGS)} typed USING (file_name, pos) WHERE reasons <> ''
"""


def validate_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split raw records into accepted and quarantined sets, and return the latter with rejection reasons."""
    postings = read_table(spark, data_dir, "raw_postings")
    _, quarantine = validation.validate_postings(
        postings, Warehouse.in_work_folder(spark, "validation")
    )
    return quarantine.select("file_name", "pos", "id", "reasons")


TRUNCATION_AUDIT_SQL = f"""
SELECT country,
    CASE WHEN size = 0 THEN 'empty' WHEN size < 500 THEN 'short' WHEN size = 500 THEN 'cut' ELSE 'long' END AS band,
    count(*) AS n_postings, {pct("count(*)", "any_value(n_country)")} AS pct_of_country,
    sum(n_skills)::BIGINT AS n_skill_pairs, {pct("count(*) FILTER (n_skills > 0)", "count(*)")} AS pct_with_skill,
    max(size)::INTEGER AS max_length
FROM (
    SELECT country, length(description) AS size, count(*) OVER (PARTITION BY country) AS n_country,
        (SELECT count(DISTINCT skill) FROM job_skills WHERE job_id = id) AS n_skills
    FROM jobs)
GROUP BY ALL
"""


def truncation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count truncated descriptions and report skill detection rates by description length."""
    return quality.truncation_audit(*read_jobs_and_skills(spark, data_dir))


SKILL_LABEL_DRIFT_SQL = f"""
SELECT skill, count(stored.id = found.id) AS n_agreed, count(*) - count(found.id) AS n_only_stored,
    count(*) - count(stored.id) AS n_only_in_text, {pct("n_agreed", "count(*)")} AS pct_agreed
FROM {JOB_SKILL_PAIRS} stored FULL JOIN {labelled("jobs")} found USING (id, skill) GROUP BY skill
"""


def skill_label_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare stored skill labels with those extracted from the stored text to show when retagging is needed."""
    jobs, job_skills = read_jobs_and_skills(spark, data_dir)
    return quality.skill_label_drift(repartition_small_scan(jobs), job_skills)
