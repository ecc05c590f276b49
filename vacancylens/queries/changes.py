"""Change-tracking queries: snapshot comparisons, incremental merges and posting history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vacancylens.analytics import drift, history
from vacancylens.operators.cleaning import clean_jobs
from vacancylens.operators.materialize import checkpoint
from vacancylens.operators.tagging import job_skills_long
from vacancylens.plans import maintenance
from vacancylens.plans.archive import PostingArchive
from vacancylens.plans.star_schema import StarSchema
from vacancylens.queries.postings import CLEAN_JOBS_SQL, EXTRACT_SKILLS_SQL
from vacancylens.queries.sql_parts import (
    DISTINCT_RAW_POSTINGS,
    JOB_SKILL_PAIRS,
    finite_or_null,
)
from vacancylens.settings import FOCUS_COUNTRY
from vacancylens.sources.dataset import read_jobs_and_skills, read_table
from vacancylens.sources.files import create_work_folder
from vacancylens.sources.warehouse import Warehouse

UPSERT_JOBS_SQL = f"""
WITH incoming AS ({CLEAN_JOBS_SQL})
SELECT *, if(id IN (SELECT id FROM jobs), 'updated', 'inserted') AS action FROM incoming
UNION ALL SELECT *, 'kept' FROM jobs ANTI JOIN incoming USING (id)
"""


def upsert_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw postings and upsert them by id into a stored copy of the jobs table."""
    target = maintenance.versioned_jobs(spark, create_work_folder(spark, "upsert"))
    target.replace(read_table(spark, data_dir, "jobs"))
    return maintenance.upsert_jobs(target, _read_incoming_jobs(spark, data_dir))


MERGE_JOB_SKILLS_SQL = f"""
WITH stored AS (SELECT DISTINCT *, true AS was FROM job_skills WHERE job_id IS NOT NULL),
merged AS (
    SELECT *, true AS stays FROM ({EXTRACT_SKILLS_SQL})
    UNION FROM stored SEMI JOIN jobs ON jobs.id = job_id ANTI JOIN raw_postings ON raw_postings.id = job_id)
SELECT job_id, skill, CASE WHEN was AND stays THEN 'kept' WHEN was THEN 'deleted' ELSE 'inserted' END AS action
FROM stored FULL JOIN merged USING (job_id, skill)
"""


def merge_job_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync a stored copy of the skill bridge table with the raw postings."""
    jobs, job_skills = read_jobs_and_skills(spark, data_dir)
    target = maintenance.versioned_bridge(spark, create_work_folder(spark, "merge"))
    target.replace(job_skills)
    return maintenance.merge_job_skills(
        target, jobs, read_table(spark, data_dir, "raw_postings")
    )


RELOAD_COUNTRY_SQL = f"""
WITH others AS (FROM jobs WHERE country <> 'it')
SELECT id, country, title, city, created, salary_eur, country = 'it' AS reloaded
FROM (FROM others UNION ALL FROM ({CLEAN_JOBS_SQL}) ANTI JOIN others USING (id) WHERE country = 'it')
"""


def reload_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the focus country's partition from the raw postings, in a stored copy of the jobs table."""
    target = maintenance.jobs_by_country(spark, create_work_folder(spark, "reload"))
    target.replace(read_table(spark, data_dir, "jobs"))
    maintenance.reload_country(
        target, _read_incoming_jobs(spark, data_dir), FOCUS_COUNTRY
    )
    is_reloaded = (F.col("country") == FOCUS_COUNTRY).alias("reloaded")
    return target.read().select(
        "id", "country", "title", "city", "created", "salary_eur", is_reloaded
    )


ARCHIVE_OLD_POSTINGS_SQL = """
WITH dated AS (
    SELECT id,
        CASE WHEN created < '2025-10-01' THEN DATE '2025-10-01' WHEN created < '2026-01-01' THEN DATE '2026-01-01' END
            AS cut_off
    FROM jobs),
entries AS (SELECT id, true AS is_posting FROM jobs UNION ALL SELECT job_id, false FROM job_skills)
SELECT id, count(*) FILTER (is_posting AND cut_off IS NULL) AS n_live, count(cut_off) FILTER (is_posting) AS n_archived,
    count(*) FILTER (NOT is_posting AND cut_off IS NULL) AS n_live_skills,
    count(cut_off) FILTER (NOT is_posting) AS n_archived_skills, cut_off
FROM entries LEFT JOIN dated USING (id) GROUP BY id, cut_off
"""


def archive_old_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive copies of both tables at two quarterly cut-offs, and return live and archived row counts per id."""
    jobs, job_skills = read_jobs_and_skills(spark, data_dir)
    archive = PostingArchive(spark, create_work_folder(spark, "archive"))
    archive.live_jobs.replace(jobs)
    archive.live_skills.replace(job_skills)
    for cut_off in (date(2025, 10, 1), date(2026, 1, 1)):
        archive.run(cut_off)
    return archive.whereabouts()


LOAD_DASHBOARD_MODEL_SQL = f"""
WITH incoming AS ({CLEAN_JOBS_SQL}),
postings AS (SELECT 1 AS load, * FROM jobs UNION ALL SELECT 2, * FROM incoming),
uses AS (
    SELECT load, id, 'company' AS dimension, NULL AS country, company AS name FROM postings
    UNION ALL SELECT load, id, 'place', country, city FROM postings
    UNION ALL SELECT 1, id, 'skill', NULL, skill FROM {JOB_SKILL_PAIRS}
    UNION ALL SELECT 2, job_id, 'skill', NULL, skill FROM ({EXTRACT_SKILLS_SQL})),
members AS (
    SELECT dimension, country, name, min(load) AS first_load,
        count(*) FILTER (load = 2 OR id NOT IN (SELECT id FROM incoming)) AS n_postings
    FROM uses GROUP BY dimension, country, name)
SELECT dimension, country, name,
    row_number() OVER (PARTITION BY dimension ORDER BY first_load, country, name NULLS FIRST) AS member_key,
    if(first_load = 1, member_key, NULL) AS earlier_key, first_load, n_postings
FROM members
"""


def load_dashboard_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the existing tables, then the raw postings, into a star schema and return member keys after each load."""
    model = StarSchema(spark, create_work_folder(spark, "star-schema"))
    model.load(*read_jobs_and_skills(spark, data_dir), number=1)
    natural_key = F.struct("dimension", "country", "name").alias("member")
    initial_keys = model.members().select(
        natural_key, F.col("member_key").alias("earlier_key")
    )

    incoming = checkpoint(_read_incoming_jobs(spark, data_dir))
    model.load(incoming, job_skills_long(incoming), number=2)
    members = (
        model.members()
        .join(model.key_usage(), ["dimension", "member_key"], "left")
        .fillna(0, "n_postings")
    )
    comparison = members.select("*", natural_key).join(initial_keys, "member", "left")
    return comparison.select(
        "dimension",
        "country",
        "name",
        "member_key",
        "earlier_key",
        "first_load",
        "n_postings",
    )


COLLECTION_DRIFT_CHECK_SQL = f"""
WITH sides AS (SELECT false AS is_new, * FROM jobs UNION ALL SELECT true, * FROM ({CLEAN_JOBS_SQL})),
numbers AS (
    SELECT country, is_new, unnest(['salary_mid', 'description_length']) AS measure,
        unnest([{finite_or_null("salary_mid")}, length(description)]) AS value
    FROM sides),
categories AS (
    SELECT country, is_new,
        unnest(['contract_time', 'salary_is_predicted', 'is_junior', 'is_remote', 'has_salary']) AS measure,
        unnest([contract_time] || [salary_is_predicted, is_junior, is_remote, isfinite(salary_mid) IS TRUE]::VARCHAR[])
            AS value
    FROM sides),
points AS (
    SELECT country, measure, true AS is_numeric,
        count(value) FILTER (NOT is_new) OVER (whole ORDER BY value)::HUGEINT AS a,
        count(value) FILTER (is_new) OVER (whole ORDER BY value)::HUGEINT AS b,
        count(value) FILTER (NOT is_new) OVER whole AS n_a, count(value) FILTER (is_new) OVER whole AS n_b
    FROM numbers WINDOW whole AS (PARTITION BY country, measure)
    UNION ALL
    SELECT country, measure, false, count(*) FILTER (NOT is_new) AS a, count(*) FILTER (is_new) AS b,
        sum(a) OVER (PARTITION BY country, measure), sum(b) OVER (PARTITION BY country, measure)
    FROM categories GROUP BY country, measure, value)
SELECT country, measure, n_a::BIGINT AS n_old, n_b::BIGINT AS n_new,
    (1000000 * if(is_numeric, 2 * max(abs(a * n_b - b * n_a)), sum(abs(a * n_b - b * n_a))) + n_a * n_b)
        // nullif(2 * n_a * n_b, 0) / 1e6 AS distance
FROM points GROUP BY country, measure, is_numeric, n_a, n_b
"""


def collection_drift_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-country drift in salary, description length and flags between the jobs table and the raw postings."""
    return drift.collection_drift(
        read_table(spark, data_dir, "jobs"), _read_incoming_jobs(spark, data_dir)
    )


_CHANGED_COLUMNS_SQL = ", ".join(
    f"if(a.{name} IS DISTINCT FROM b.{name}, '{name}', NULL)"
    for name in history.COMPARED_COLUMNS
)
_FINITE_BOUNDS_SQL = f"{finite_or_null('salary_min')} AS salary_min, {finite_or_null('salary_max')} AS salary_max"

SNAPSHOT_DIFF_SQL = f"""
SELECT id, coalesce(absence, if(changed_columns = '', 'same', 'changed')) AS status, * EXCLUDE (id, absence)
FROM (
    SELECT id, CASE WHEN a.id IS NULL THEN 'new' WHEN b.id IS NULL THEN 'gone' END AS absence,
        if(absence IS NULL, concat_ws(',', {_CHANGED_COLUMNS_SQL}), '') AS changed_columns,
        {finite_or_null("a.salary_eur")} AS old_salary_eur, b.salary_eur AS new_salary_eur
    FROM (SELECT * REPLACE ({_FINITE_BOUNDS_SQL}) FROM jobs) a FULL JOIN ({CLEAN_JOBS_SQL}) b USING (id))
"""


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify postings that were added, removed or changed between the jobs table and the raw postings."""
    return history.snapshot_diff(
        read_table(spark, data_dir, "jobs"), _read_incoming_jobs(spark, data_dir)
    )


POSTING_HISTORY_SQL = f"""
WITH changes AS (
    SELECT *, row(title, salary_min, salary_max, contract_time) AS state,
        state IS DISTINCT FROM lag(state) OVER (PARTITION BY id ORDER BY fetched_at, file_name, pos) AS changed
    FROM (SELECT * REPLACE ({_FINITE_BOUNDS_SQL}) FROM {DISTINCT_RAW_POSTINGS} WHERE id IS NOT NULL)),
numbered AS (
    SELECT *, (count_if(changed) OVER (PARTITION BY id ORDER BY fetched_at, file_name, pos))::INTEGER AS version_no
    FROM changes)
SELECT id, version_no, title, salary_min, salary_max, contract_time, min(fetched_at) AS valid_from,
    lead(min(fetched_at)) OVER (PARTITION BY id ORDER BY version_no) AS valid_to, count(*) AS n_sightings
FROM numbered GROUP BY id, version_no, title, salary_min, salary_max, contract_time
"""


def posting_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return the SCD Type 2 history of each posting's title, salary and contract."""
    versions = history.posting_history(read_table(spark, data_dir, "raw_postings"))
    return Warehouse.in_work_folder(spark, "history").save(versions, "posting_history")


REPOST_CHAINS_SQL = """
WITH starts AS (
    SELECT id, created,
        [country, company, city, title, description, if(company IS NULL OR created IS NULL, id, NULL)] AS advert,
        coalesce(created - lag(created) OVER (PARTITION BY advert ORDER BY created, id) > 30, true) AS is_start
    FROM jobs),
chains AS (SELECT *, count_if(is_start) OVER (PARTITION BY advert ORDER BY created, id) AS chain_no FROM starts)
SELECT id, first(id) OVER links AS chain_id, (row_number() OVER links - 1)::INTEGER AS repost_no,
    (count(*) OVER (PARTITION BY advert, chain_no))::INTEGER AS chain_size,
    (created - first(created) OVER links)::INTEGER AS days_since_first
FROM chains WINDOW links AS (PARTITION BY advert, chain_no ORDER BY created, id)
"""


def repost_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group postings that were republished under new ids into repost chains."""
    return history.repost_chains(read_table(spark, data_dir, "jobs"))


def _read_incoming_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_jobs(read_table(spark, data_dir, "raw_postings"))
