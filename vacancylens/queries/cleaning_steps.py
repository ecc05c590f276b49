"""Individual load steps, each run on a full table to inspect the effect of a single rule."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vacancylens.analytics import quality
from vacancylens.operators import cleaning, pages, tagging
from vacancylens.operators.materialize import repartition_small_scan
from vacancylens.queries.pages import PARSED_PAGES
from vacancylens.queries.sql_parts import (
    DISTINCT_RAW_POSTINGS,
    clean_postings,
    finite_or_null,
    labelled,
    pct,
)
from vacancylens.sources.dataset import read_table

_CLEANED_SIGHTINGS = clean_postings(DISTINCT_RAW_POSTINGS)

FILE_LINEAGE_SQL = f"SELECT file_name, country, search_query, page FROM {PARSED_PAGES}"


def file_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the country, search query and page number from each file name, without reading the body."""
    return pages.with_file_lineage(
        read_table(spark, data_dir, "raw_pages").select("file_name")
    )


SKIP_CORRUPT_PAGES_SQL = (
    f"SELECT file_name, status AS reason FROM {PARSED_PAGES} WHERE status <> 'ok'"
)


def skip_corrupt_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the files that the load skips, with the reason for each."""
    _, skipped = pages.split_corrupt_pages(
        pages.parse_pages(
            repartition_small_scan(read_table(spark, data_dir, "raw_pages"))
        )
    )
    return skipped


DROP_NULL_IDS_SQL = (
    f"SELECT file_name, pos, id FROM {DISTINCT_RAW_POSTINGS} WHERE id IS NOT NULL"
)


def drop_null_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw records with a non-null id."""
    return cleaning.dedup_sightings(
        cleaning.drop_null_ids(_postings(spark, data_dir)), "id"
    )


EXTRACT_CITY_SQL = f"SELECT file_name, pos, city FROM {_CLEANED_SIGHTINGS}"


def extract_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the city from each raw record."""
    return cleaning.dedup_sightings(
        cleaning.extract_city(_postings(spark, data_dir)), "city"
    )


PARSE_PREDICTED_FLAG_SQL = f"""
SELECT file_name, pos, raw.salary_is_predicted AS delivered, typed.salary_is_predicted
FROM {DISTINCT_RAW_POSTINGS} raw JOIN {_CLEANED_SIGHTINGS} typed USING (file_name, pos)
"""


def parse_predicted_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the original and parsed predicted-salary flag for each raw record."""
    postings = _postings(spark, data_dir).withColumn(
        "delivered", F.col("salary_is_predicted")
    )
    return cleaning.dedup_sightings(
        cleaning.parse_predicted_flag(postings), "delivered", "salary_is_predicted"
    )


PARSE_CREATED_DATE_SQL = f"""
SELECT file_name, pos, raw.created AS delivered, typed.created
FROM {DISTINCT_RAW_POSTINGS} raw JOIN {_CLEANED_SIGHTINGS} typed USING (file_name, pos)
"""


def parse_created_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the original publication timestamp and the parsed date for each raw record."""
    postings = _postings(spark, data_dir).withColumn("delivered", F.col("created"))
    return cleaning.dedup_sightings(
        cleaning.parse_created_date(postings), "delivered", "created"
    )


SALARY_MIDPOINT_SQL = f"SELECT file_name, pos, salary_min, salary_max, salary_mid FROM {_CLEANED_SIGHTINGS}"


def salary_midpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the finite salary bounds and their midpoint for each raw record."""
    postings = cleaning.salary_midpoint(
        cleaning.drop_non_finite_bounds(_postings(spark, data_dir))
    )
    return cleaning.dedup_sightings(postings, "salary_min", "salary_max", "salary_mid")


SALARY_TO_EUR_SQL = (
    f"SELECT file_name, pos, country, salary_mid, salary_eur FROM {_CLEANED_SIGHTINGS}"
)


def salary_to_eur(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the salary in local currency and in euros for each raw record."""
    postings = cleaning.salary_to_eur(
        cleaning.salary_midpoint(_postings(spark, data_dir))
    )
    return cleaning.dedup_sightings(postings, "country", "salary_mid", "salary_eur")


FLAG_JUNIOR_SQL = f"SELECT file_name, pos, title, is_junior FROM {_CLEANED_SIGHTINGS}"


def flag_junior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag raw records whose title indicates an entry-level role."""
    postings = cleaning.flag_junior(
        cleaning.flatten_postings(_postings(spark, data_dir))
    )
    return cleaning.dedup_sightings(postings, "title", "is_junior")


FLAG_REMOTE_SQL = f"SELECT file_name, pos, is_remote FROM {_CLEANED_SIGHTINGS}"


def flag_remote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag raw records whose text mentions remote or hybrid work."""
    return cleaning.dedup_sightings(
        cleaning.flag_remote(repartition_small_scan(_postings(spark, data_dir))),
        "is_remote",
    )


JOB_SKILLS_LONG_SQL = f"SELECT id AS job_id, skill FROM {labelled('jobs')}"


def job_skills_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the job-skill bridge table from the stored job text, e.g. after a skill dictionary change."""
    return tagging.job_skills_long(
        repartition_small_scan(read_table(spark, data_dir, "jobs"))
    )


_N_SALARIED = f"count({finite_or_null('salary_mid')})"

SALARY_COVERAGE_GATE_SQL = f"""
SELECT {pct(_N_SALARIED, "count(*)")} AS pct_salary, count(*) > 0 AND 5 * {_N_SALARIED} >= count(*) AS passed FROM jobs
"""


def salary_coverage_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of jobs with a salary and whether it meets the 20% threshold for salary analysis."""
    return quality.check_salary_coverage(read_table(spark, data_dir, "jobs")).select(
        "pct_salary", "passed"
    )


DUPLICATE_ID_CHECK_SQL = """
SELECT count(*) - count(id) AS n_null_ids, count(id) - count(DISTINCT id) AS n_duplicate_ids FROM raw_postings
"""


def duplicate_id_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw records that deduplication will drop, separately for null and duplicate ids."""
    return quality.duplicate_id_check(_postings(spark, data_dir))


def _postings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_postings")
