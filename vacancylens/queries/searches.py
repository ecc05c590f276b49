"""Queries that measure search yield relative to the number of API calls."""

from pyspark.sql import DataFrame, SparkSession

from vacancylens.analytics import searches
from vacancylens.queries.sql_parts import DISTINCT_RAW_POSTINGS, pct
from vacancylens.sources.dataset import read_table

SEARCH_YIELD_SQL = f"""
SELECT country, search_query, count(DISTINCT file_name) AS n_pages, count(*) AS n_sightings,
    count(DISTINCT id) AS n_ids, count(DISTINCT id) FILTER (n_searches = 1) AS n_exclusive,
    count(id) FILTER (place = 1) AS n_kept
FROM (
    SELECT *, count(DISTINCT (country, search_query)) OVER (PARTITION BY id) AS n_searches,
        row_number() OVER (PARTITION BY id ORDER BY file_name, pos) AS place
    FROM {DISTINCT_RAW_POSTINGS})
GROUP BY ALL
"""


def search_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the postings each search returned, returned exclusively, and contributed to the jobs table."""
    return searches.search_yield(read_table(spark, data_dir, "raw_postings"))


PAGE_DEPTH_YIELD_SQL = rf"""
WITH paged AS (
    SELECT *, try_cast(regexp_extract(file_name, '^[a-z]+_.+_p([0-9]+)\.json$', 1) AS INTEGER) AS page
    FROM raw_postings WHERE page IS NOT NULL),
counts AS (
    SELECT country, page, count(DISTINCT file_name) AS n_pages, count(DISTINCT id) FILTER (page = first_page) AS n_new
    FROM (SELECT *, min(page) OVER (PARTITION BY country, id) AS first_page FROM paged) GROUP BY ALL)
SELECT *, {pct("sum(n_new) OVER (market ORDER BY page)", "sum(n_new) OVER market")} AS pct_found
FROM counts WINDOW market AS (PARTITION BY country)
"""


def page_depth_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new postings per page number to show how many pages are worth fetching."""
    return searches.page_depth_yield(read_table(spark, data_dir, "raw_postings"))


SEARCH_OVERLAP_SQL = """
WITH finds AS (
    SELECT *, count(*) OVER (PARTITION BY country, search_query) AS n
    FROM (SELECT DISTINCT country, search_query, id FROM raw_postings WHERE id IS NOT NULL))
SELECT country, a.search_query AS query_a, b.search_query AS query_b, a.n AS n_a, b.n AS n_b, count(*) AS n_shared,
    n_shared / (n_a + n_b - n_shared) AS jaccard
FROM finds a JOIN finds b USING (country, id) WHERE a.search_query < b.search_query
GROUP BY country, query_a, query_b, n_a, n_b HAVING n_shared >= 5
"""


def search_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of search phrases with overlapping results and their Jaccard similarity."""
    return searches.search_overlap(read_table(spark, data_dir, "raw_postings"))


def search_cover_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select twelve searches that together cover the most distinct postings."""
    return searches.search_cover_plan(read_table(spark, data_dir, "raw_postings"))
