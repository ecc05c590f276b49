"""Job market comparisons by country, location, employer and role."""

from pyspark.sql import DataFrame, SparkSession

from vacancylens.analytics import employers, markets, titles
from vacancylens.queries.sql_parts import (
    MEDIAN_EUR,
    SALARY,
    JOB_SKILL_PAIRS,
    HAS_SKILL,
    deduplicate_postings,
    pct,
    strip_whitespace,
)
from vacancylens.sources.dataset import read_jobs_and_skills, read_table

COUNTRY_VS_OVERALL_SQL = f"""
WITH overall AS (
    SELECT count(*) AS n, count(*) FILTER (is_junior) AS junior, count(*) FILTER (is_remote) AS remote FROM jobs)
SELECT country, count(*) AS total_jobs, {pct("count(*)", "n")} AS pct_of_all,
    {pct("count(*) FILTER (is_junior)", "count(*)")} AS pct_junior, {pct("junior", "n")} AS pct_junior_overall,
    {pct("count(*) FILTER (is_remote)", "count(*)")} AS pct_remote, {pct("remote", "n")} AS pct_remote_overall
FROM jobs, overall GROUP BY country, n, junior, remote
"""


def country_vs_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's share of postings and its junior and remote rates alongside the overall rates."""
    return markets.country_vs_overall(read_table(spark, data_dir, "jobs"))


PREDICTED_SALARY_SHARE_SQL = f"""
SELECT country, count(*) AS total_jobs, count(*) FILTER (salary_is_predicted) AS n_predicted,
    {pct("n_predicted", "total_jobs")} AS pct_predicted
FROM jobs GROUP BY country
"""


def predicted_salary_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of postings with a predicted salary per country."""
    return markets.predicted_salary_share(read_table(spark, data_dir, "jobs"))


DASHBOARD_CUBE_SQL = f"""
SELECT coalesce(nullif(concat_ws(',',
        if(grouping(country) = 0, 'country', NULL), if(grouping(contract_time) = 0, 'contract_time', NULL),
        if(grouping(is_junior) = 0, 'is_junior', NULL), if(grouping(is_remote) = 0, 'is_remote', NULL)
    ), ''), 'all') AS grouped_by,
    country, contract_time, is_junior, is_remote, count(*) AS total_jobs, count(DISTINCT company) AS n_companies,
    count(*) FILTER (tagged) AS n_with_skill, count({SALARY}) AS n_with_salary, {MEDIAN_EUR} AS median_salary_eur
FROM (SELECT *, {HAS_SKILL} AS tagged FROM jobs)
GROUP BY CUBE (country, contract_time, is_junior, is_remote) HAVING total_jobs > 0
"""


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the dashboard metrics over every combination of its four filter dimensions."""
    return markets.dashboard_cube(*read_jobs_and_skills(spark, data_dir))


JUNIOR_CITY_RANKING_SQL = f"""
SELECT *, (
    SELECT skill FROM {JOB_SKILL_PAIRS} p WHERE is_junior AND p.country = c.country AND p.city = c.city
    GROUP BY skill ORDER BY count(*) DESC, skill LIMIT 1) AS top_skill
FROM (
    SELECT country, city, (row_number() OVER (PARTITION BY country ORDER BY count(*) DESC, city))::INTEGER AS city_rank,
        count(*) AS n_junior, count({SALARY}) AS n_with_salary, {MEDIAN_EUR} AS median_salary_eur
    FROM jobs WHERE is_junior AND city IS NOT NULL GROUP BY country, city QUALIFY city_rank <= 10) c
"""


def junior_city_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 cities per country by number of entry-level postings."""
    return markets.junior_city_ranking(*read_jobs_and_skills(spark, data_dir))


_PLACES_CTE = f"""
WITH names AS (
    SELECT country, list_append([{strip_whitespace("coalesce(name, '')")} FOR name IN location.area], '') AS names
    FROM {deduplicate_postings()}),
levels AS (
    SELECT *, list_position(names, '') - 1 AS length, unnest(range(list_position(names, ''))) AS depth FROM names),
places AS (
    SELECT country, depth, names[:depth] AS place, count(*) AS n, count(*) FILTER (depth = length) AS n_ending_here
    FROM levels GROUP BY ALL)"""

AREA_ROLLUP_SQL = f"""{_PLACES_CTE}
SELECT p.country, p.depth::INTEGER AS depth, coalesce(array_to_string(p.place, ' > '), '') AS area_path,
    p.n AS n_postings, p.n_ending_here, {pct("p.n", "up.n")} AS pct_of_parent
FROM places p LEFT JOIN places up
    ON up.country = p.country AND up.depth = p.depth - 1 AND up.place = p.place[:p.depth - 1]
"""


def area_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count postings at every level of the location hierarchy."""
    return markets.area_rollup(read_table(spark, data_dir, "raw_postings"))


RESOLVE_POSTING_PLACES_SQL = f"""{_PLACES_CTE}
SELECT id, jobs.country, city,
    ['unknown', 'country', 'region', 'town', 'district'][least(coalesce(depth, 0), 4) + 1] AS place_level,
    place[2] AS region, place[3] AS town, count(place) OVER (PARTITION BY id) AS n_candidates
FROM jobs LEFT JOIN places ON places.country = jobs.country AND place[-1] = {strip_whitespace("city")}
QUALIFY row_number() OVER (PARTITION BY id ORDER BY n DESC, depth, array_to_string(place, ' > '), place) = 1
"""


def resolve_posting_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each stored posting's town and region using the location hierarchy in the raw postings."""
    return markets.resolve_posting_places(
        *[read_table(spark, data_dir, name) for name in ("jobs", "raw_postings")]
    )


COMPANY_PROFILES_SQL = f"""
WITH leaders AS (
    SELECT company, array_to_string(list(skill ORDER BY n DESC, skill)[:3], ',') AS labels
    FROM (SELECT company, skill, count(*) AS n FROM {JOB_SKILL_PAIRS} GROUP BY ALL) GROUP BY company)
SELECT company, count(*) AS n_postings, count(DISTINCT country) AS n_countries,
    count(DISTINCT (country, city)) FILTER (city IS NOT NULL) AS n_cities,
    min(created) AS first_created, max(created) AS last_created,
    {pct("count(*) FILTER (is_junior)", "count(*)")} AS pct_junior,
    {pct("count(*) FILTER (is_remote)", "count(*)")} AS pct_remote,
    {MEDIAN_EUR} AS median_salary_eur, coalesce(any_value(labels), '') AS top_skills
FROM jobs LEFT JOIN leaders USING (company) WHERE company IS NOT NULL GROUP BY company
"""


def company_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each employer's posting count, geographic coverage, date range, median salary and top skills."""
    return employers.company_profiles(*read_jobs_and_skills(spark, data_dir))


def company_name_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each employer name variant to its canonical name."""
    return employers.company_name_clusters(read_table(spark, data_dir, "jobs"))


def top_employers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 employers per country, after merging name variants and deduplicating reposts."""
    return employers.top_employers(read_table(spark, data_dir, "jobs"))


def canonical_job_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each distinct title to its canonical role and seniority."""
    return titles.canonical_job_titles(read_table(spark, data_dir, "jobs"))


def demand_and_pay_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the posting count and median salary per canonical role and seniority."""
    return titles.demand_and_pay_by_role(read_table(spark, data_dir, "jobs"))


def _tokenize_sql(text: str) -> str:
    return rf"list_distinct(regexp_extract_all(strip_accents(lower(coalesce({text}, ''))), '[\pL\p{{Nd}}]+'))"


LOCAL_TITLE_ROLES_SQL = f"""
WITH terms AS (SELECT *, {_tokenize_sql("term")} AS needed, (priority, len(needed), -term_id) AS rank FROM title_terms),
listed AS (SELECT DISTINCT kind, unnest(needed) AS meant FROM terms),
written AS (
    SELECT title, count(*) AS n_postings, unnest(list_append({_tokenize_sql("title")}, '')) AS word
    FROM local_jobs GROUP BY title),
readings AS (
    SELECT word, meant FROM (SELECT word FROM written EXCEPT SELECT meant FROM listed), listed
    WHERE kind = 'role' AND length(meant) >= 7 AND (damerau_levenshtein(word, meant) = 1 OR ends_with(word, meant))),
titles AS (
    SELECT title, n_postings, list(coalesce(meant, word)) AS words
    FROM written LEFT JOIN readings USING (word) GROUP BY ALL)
SELECT title, coalesce(arg_max(label, rank) FILTER (kind = 'role'), 'other') AS role,
    coalesce(arg_max(label, rank) FILTER (kind = 'seniority'), 'unspecified') AS seniority, n_postings
FROM titles LEFT JOIN terms ON len(needed) > 0 AND list_has_all(words, needed) GROUP BY title, n_postings
"""


def local_title_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each distinct local-language title by role and seniority using the curated term table."""
    jobs, title_terms = (
        read_table(spark, data_dir, name) for name in ("local_jobs", "title_terms")
    )
    return titles.classify_titles_by_terms(jobs, title_terms, mend_spelling=True)


LOCAL_PAY_BY_ROLE_SQL = f"""
SELECT role, seniority, count(*) AS n_postings, {pct("count(*)", "SELECT count(*) FROM local_jobs")} AS pct_of_postings,
    count({SALARY}) AS n_with_salary, {MEDIAN_EUR} AS median_salary_eur
FROM local_jobs JOIN ({LOCAL_TITLE_ROLES_SQL}) roles ON roles.title IS NOT DISTINCT FROM local_jobs.title
GROUP BY role, seniority
"""


def local_pay_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the posting count and median salary per curated role and seniority for local-language titles."""
    return titles.demand_and_pay_by_role(
        *[read_table(spark, data_dir, name) for name in ("local_jobs", "title_terms")]
    )
