"""Queries that clean and tag raw postings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vacancylens.operators import cleaning, tagging, term_table
from vacancylens.operators.materialize import repartition_small_scan
from vacancylens.queries.sql_parts import (
    JOB_COLUMNS,
    CLEANED_JOBS,
    NON_WORD_PATTERN,
    DISTINCT_RAW_POSTINGS,
    clean_postings,
    deduplicate_postings,
    labelled,
)
from vacancylens.sources.dataset import read_table

FLATTEN_POSTINGS_SQL = f"SELECT * EXCLUDE (salary_mid, salary_eur, is_junior, is_remote) FROM {clean_postings(DISTINCT_RAW_POSTINGS)}"


def flatten_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten raw records to 13 typed columns, with defaults, city, predicted-salary flag and publication date."""
    return cleaning.flatten_postings(
        read_table(spark, data_dir, "raw_postings")
    ).distinct()


DEDUP_KEEP_FIRST_SQL = f"""
SELECT id, file_name, pos, country, search_query, fetched_at, title, redirect_url, n_sightings
FROM {deduplicate_postings()} JOIN (SELECT id, count(*) AS n_sightings FROM {DISTINCT_RAW_POSTINGS} GROUP BY id) USING (id)
"""


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate by posting id, keeping the first record and counting each id's occurrences."""
    columns = ("id", "country", "search_query", "fetched_at", "title", "redirect_url")
    raw_records = cleaning.dedup_sightings(
        read_table(spark, data_dir, "raw_postings"), *columns
    )
    return cleaning.dedup_keep_first(raw_records, n_sightings=F.count("*"))


FLAG_JUNIOR_REMOTE_SQL = f"SELECT file_name, pos, id, is_junior, is_remote FROM {clean_postings(DISTINCT_RAW_POSTINGS)}"


def flag_junior_remote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the junior and remote flags for each raw record."""
    flagged = cleaning.flag_remote(
        cleaning.flag_junior(
            repartition_small_scan(read_table(spark, data_dir, "raw_postings"))
        )
    )
    return cleaning.dedup_sightings(flagged, "id", "is_junior", "is_remote")


CLEAN_JOBS_SQL = f"SELECT {JOB_COLUMNS} FROM {CLEANED_JOBS}"


def clean_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cleaned jobs table from raw postings: one row per id, with salary in euros and flags."""
    return cleaning.clean_jobs(read_table(spark, data_dir, "raw_postings"))


EXTRACT_SKILLS_SQL = f"SELECT id AS job_id, skill FROM {labelled(CLEANED_JOBS)}"


def extract_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per deduplicated posting and built-in skill label matched in its text."""
    return tagging.job_skills_long(_read_deduplicated_texts(spark, data_dir))


TAG_WITH_TERM_TABLE_SQL = f"""
WITH terms AS (
    SELECT term_id, skill, match_case IS TRUE AS exact, if(exact, trim(term, ' '), lower(trim(term, ' '))) AS sought
    FROM skill_terms WHERE sought <> ''),
texts AS (
    SELECT id, exact, if(exact, title || ' ' || description, lower(title || ' ' || description)) AS text
    FROM {CLEANED_JOBS}, (VALUES (true), (false)) cases(exact)),
places AS (
    SELECT *, unnest(range(1, length(text) + 1)) AS place
    FROM texts JOIN terms USING (exact) WHERE contains(text, sought))
SELECT id AS job_id, skill, count(DISTINCT term_id) AS n_terms
FROM places
WHERE substr(text, place, length(sought)) = sought
    AND regexp_full_match((' ' || text)[place] || text[place + length(sought)], '{NON_WORD_PATTERN}*')
GROUP BY ALL
"""


def tag_with_term_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag deduplicated postings using the skill_terms lookup table instead of the built-in labels."""
    return term_table.tag_with_term_table(
        _read_deduplicated_texts(spark, data_dir),
        read_table(spark, data_dir, "skill_terms"),
    )


def _read_deduplicated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.dedup_keep_first(
        read_table(spark, data_dir, "raw_postings"), ["title", "description"]
    )
