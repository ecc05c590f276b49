"""Queries on page files and collection progress, read from the table that archives the landing folder."""

from pyspark.sql import DataFrame, SparkSession

from vacancylens.analytics import collection, quality
from vacancylens.operators import pages
from vacancylens.operators.materialize import repartition_small_scan
from vacancylens.sources.dataset import read_table

PARSED_PAGES = r"""(
    SELECT file_name, landed_at,
        CASE
            WHEN NOT ends_with(file_name, '.json') THEN 'ignored'
            WHEN name.country = '' THEN 'bad_name'
            WHEN json_type(document) = 'OBJECT' THEN 'ok'
            ELSE 'corrupt'
        END AS status,
        nullif(name.country, '') AS country,
        nullif(replace(name.slug, '_', ' '), '') AS search_query,
        try_cast(name.page AS INTEGER) AS page,
        if(status = 'ok', json_extract(document, '$.results[*]'), NULL) AS results,
        len(results)::INTEGER AS n_results,
        if(status = 'ok' AND json_type(document, '$.count') LIKE '%BIGINT', (document ->> 'count')::BIGINT, NULL)
            AS source_total
    FROM (
        SELECT *, if(json_valid(body), body, NULL) AS document,
            regexp_extract(file_name, '^([a-z]+)_(.+)_p([0-9]+)\.json$', ['country', 'slug', 'page']) AS name
        FROM raw_pages))"""

PAGE_POSTINGS = f"""(
    SELECT file_name, pos::INTEGER AS pos, country, search_query, p ->> 'id' AS id, p ->> 'title' AS title,
        struct_pack(display_name := p ->> '$.company.display_name') AS company,
        struct_pack(area := p ->> '$.location.area[*]', display_name := p ->> '$.location.display_name') AS location,
        p ->> 'created' AS created, p ->> 'description' AS description,
        try_cast(json_extract(p, 'salary_min')::VARCHAR AS DOUBLE) AS salary_min,
        try_cast(json_extract(p, 'salary_max')::VARCHAR AS DOUBLE) AS salary_max,
        p ->> 'salary_is_predicted' AS salary_is_predicted, p ->> 'contract_time' AS contract_time,
        p ->> 'redirect_url' AS redirect_url
    FROM (
        SELECT file_name, country, search_query, unnest(range(n_results)) AS pos, unnest(results) AS p
        FROM {PARSED_PAGES}))"""

EXPLODE_PAGE_RESULTS_SQL = f"""
SELECT file_name, pos, country, search_query, id, title, company.display_name AS company_name,
    location.area[-1] AS area_last, location.display_name AS location_name, created, description,
    salary_min, salary_max, salary_is_predicted, contract_time, redirect_url
FROM {PAGE_POSTINGS}
"""


def explode_page_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode valid pages into one typed row per posting, with its source file, position, country and search query."""
    return pages.unnest_postings(
        pages.explode_results(_read_parsed_pages(spark, data_dir))
    )


INGEST_FUNNEL_SQL = f"""
SELECT *, n_raw_records > 0 AS can_load
FROM (
    SELECT count(*) AS n_files, count(*) FILTER (status = 'bad_name') AS n_bad_name,
        count(*) FILTER (status = 'corrupt') AS n_corrupt, count(*) FILTER (status = 'ok') AS n_ok
    FROM {PARSED_PAGES} WHERE status <> 'ignored'
), (
    SELECT count(*) AS n_raw_records, count(*) - count(id) AS n_null_ids,
        count(id) - count(DISTINCT id) AS n_duplicates, n_null_ids + n_duplicates AS n_removed,
        count(DISTINCT id) AS n_jobs
    FROM {PAGE_POSTINGS})
"""


def ingest_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile file and record counts from the landing folder to the jobs table."""
    return quality.ingest_funnel(_read_parsed_pages(spark, data_dir))


PAGE_SCHEMA_DRIFT_SQL = f"""
WITH postings AS (SELECT file_name, landed_at, unnest(results) AS posting FROM {PARSED_PAGES}),
own AS (
    SELECT file_name, landed_at, member.key AS field, member.value AS value, member.type AS kind
    FROM postings, json_each(posting) member WHERE json_type(posting) = 'OBJECT'),
fields AS (
    FROM own UNION ALL
    SELECT file_name, landed_at, field || '.' || member.key, member.value, member.type
    FROM own, json_each(own.value) member WHERE kind = 'OBJECT')
SELECT field,
    CASE
        WHEN kind = 'VARCHAR' THEN 'string'
        WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(kind)
    END AS json_type,
    count(*) AS n_postings, count(DISTINCT file_name) AS n_files, min(landed_at) AS first_landed_at
FROM fields GROUP BY ALL
"""


def page_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON types observed in postings to detect schema drift."""
    return quality.page_schema_drift(_read_parsed_pages(spark, data_dir))


PAGE_MANIFEST_SQL = """
SELECT format('{}_{}_p{}.json', country, slug, page) AS file_name, country, replace(slug, '_', ' ') AS search_query,
    page::INTEGER AS page, phrase_id
FROM (
    SELECT trim(regexp_replace(lower(phrase), '[^a-z0-9]+', '_', 'g'), '_') AS slug, min(phrase_id) AS phrase_id
    FROM search_phrases WHERE slug <> '' GROUP BY slug
), unnest(['it', 'de', 'nl', 'fr', 'es', 'gb']) countries(country), range(1, 21) pages(page)
"""


def page_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every page the collector is expected to fetch."""
    return collection.page_manifest(read_table(spark, data_dir, "search_phrases"))


PENDING_PAGES_SQL = f"""
SELECT file_name, country, search_query, page
FROM ({PAGE_MANIFEST_SQL}) m ANTI JOIN raw_pages USING (file_name)
WHERE NOT EXISTS (
    FROM {PARSED_PAGES} p
    WHERE p.country = m.country AND p.search_query = m.search_query AND n_results < 50 AND p.page < m.page)
"""


def pending_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the pages left to fetch when collection resumes."""
    return collection.pending_pages(
        page_manifest(spark, data_dir),
        repartition_small_scan(read_table(spark, data_dir, "raw_pages")),
    )


PAGE_AUDIT_SQL = f"""
SELECT country, search_query,
    count(*) FILTER (status = 'ok') AS n_pages, count(*) FILTER (status = 'corrupt') AS n_corrupt,
    coalesce(sum(p.n_results), 0)::BIGINT AS n_results, max(source_total) AS source_total,
    min(page) FILTER (p.n_results < 50) AS first_short_page
FROM {PARSED_PAGES} p WHERE status IN ('ok', 'corrupt') GROUP BY ALL
"""


def page_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report landed page and result counts, the API-reported total and the first partial page per search."""
    return collection.page_audit(_read_parsed_pages(spark, data_dir))


def _read_parsed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return pages.parse_pages(
        repartition_small_scan(read_table(spark, data_dir, "raw_pages"))
    )
