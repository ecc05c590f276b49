"""Load a folder of page files into the ``jobs`` and ``job_skills`` tables."""

import logging
from functools import partial

from pyspark.sql import DataFrame

from vacancylens.analytics.quality import sanity_report
from vacancylens.operators.cleaning import clean_jobs
from vacancylens.operators.materialize import local_table
from vacancylens.operators.pages import (
    page_records,
    parse_pages,
    split_corrupt_pages,
    triage_pages,
)
from vacancylens.operators.tagging import job_skills_long
from vacancylens.plans.exports import sink_clean_csv
from vacancylens.plans.parallel import run_concurrently
from vacancylens.settings import MIN_SALARY_COVERAGE_PCT
from vacancylens.sources import files
from vacancylens.sources.landing import scan_raw_pages
from vacancylens.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

_MAX_LOGGED_FILE_NAMES = 20


class NoPostingsError(RuntimeError):
    """Raised when the landing folder is missing or contains no postings. The warehouse is left unchanged."""


def transform_pages_to_tables(page_folder: str, warehouse: Warehouse) -> DataFrame:
    """Clean, deduplicate and tag the postings, overwrite both tables and their CSV copies, and run sanity checks.

    Invalid files are skipped and recorded in ``skipped_files``. The sanity report is saved and returned.
    The JSON is parsed only once; all downstream steps read Parquet.
    """
    spark = warehouse.spark
    if not files.exists(spark, page_folder):
        raise NoPostingsError(f"there is no folder {page_folder}")

    records = page_records(parse_pages(scan_raw_pages(spark, page_folder)))
    with files.temporary_work_folder(spark) as staging_folder:
        postings, skipped = split_corrupt_pages(
            Warehouse(spark, staging_folder).save(records, "records")
        )
        if postings.isEmpty():
            raise NoPostingsError(f"no usable page in {page_folder} holds a posting")
        run_concurrently(
            spark,
            [
                partial(
                    warehouse.replace_tables, clean_jobs(postings), job_skills_long
                ),
                partial(store_skipped_files, skipped, warehouse),
            ],
        )

    jobs = warehouse.table("jobs")
    job_skills = warehouse.table("job_skills")
    report, _ = run_concurrently(
        spark,
        [
            partial(emit_sanity_report, jobs, job_skills),
            partial(sink_clean_csv, jobs, job_skills, warehouse.path("processed")),
        ],
    )
    return warehouse.save(report, "sanity_report")


def triage_folder(page_folder: str, warehouse: Warehouse) -> DataFrame:
    """Save and return the status of every file in the folder, and record invalid files in ``skipped_files``."""
    statuses = warehouse.save(
        triage_pages(parse_pages(scan_raw_pages(warehouse.spark, page_folder))),
        "triage",
    )
    store_skipped_files(split_corrupt_pages(statuses)[1], warehouse)
    return statuses


def store_skipped_files(skipped: DataFrame, warehouse: Warehouse) -> None:
    """Save the full list of skipped files with their reasons, and log the first few."""
    skipped = warehouse.save(skipped, "skipped_files")
    examples = [
        f"{name} ({reason})"
        for name, reason in skipped.orderBy("file_name").take(_MAX_LOGGED_FILE_NAMES)
    ]
    if examples:
        logger.warning("files were skipped, among them %s", ", ".join(examples))


def emit_sanity_report(
    jobs: DataFrame, job_skills: DataFrame, min_pct: float = MIN_SALARY_COVERAGE_PCT
) -> DataFrame:
    """Compute and log the single-row sanity report. Low salary coverage logs a warning instead of raising."""
    report = sanity_report(jobs, job_skills, min_pct)
    (row,) = report.collect()
    logger.info("sanity report: %s", row.asDict())
    if not row.passed:
        logger.warning(
            "%s%% of postings have a salary; salary findings need at least %s%%",
            row.pct_salary,
            min_pct,
        )
    return local_table(jobs.sparkSession, [row], report.schema)
