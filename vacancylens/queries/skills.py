"""Queries on skill demand, skill co-occurrence and the skill dictionary."""

from pyspark.sql import DataFrame, SparkSession

from vacancylens.analytics import bundles, skills, vocabulary_gaps
from vacancylens.queries.sql_parts import (
    JOB_SKILL_PAIRS,
    HAS_SKILL,
    round_to_euros,
    finite_or_null,
    pct,
    position,
)
from vacancylens.sources.dataset import read_jobs_and_skills, read_table

TOP_SKILLS_SQL = f"""
SELECT skill, count(*) AS mentions, {position("mentions DESC, skill")}
FROM job_skills GROUP BY skill QUALIFY sort_pos <= 5
"""


def top_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five skills with the most rows in the bridge table."""
    return skills.top_skills(read_table(spark, data_dir, "job_skills"))


SKILL_COVERAGE_SQL = f"""
SELECT count(*) AS total_jobs, count(*) FILTER ({HAS_SKILL}) AS n_with_skill,
    {pct(f"count(*) FILTER ({HAS_SKILL})", "total_jobs")} AS pct_with_skill
FROM jobs
"""


def skill_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of postings tagged with at least one skill."""
    return skills.skill_coverage(*read_jobs_and_skills(spark, data_dir))


SEGMENT_VS_REST_SKILLS_SQL = f"""
SELECT *, round(pct_segment - pct_rest, 1) AS gap_points
FROM (
    SELECT skill, count(*) FILTER (country = 'it') AS n_segment, count(*) FILTER (country <> 'it') AS n_rest,
        {pct("n_segment", "SELECT count(*) FROM jobs WHERE country = 'it'")} AS pct_segment,
        {pct("n_rest", "SELECT count(*) FROM jobs WHERE country <> 'it'")} AS pct_rest
    FROM {JOB_SKILL_PAIRS} GROUP BY skill)
"""


def segment_vs_rest_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare skill demand in the focus country with all other markets."""
    return skills.segment_vs_rest_skills(*read_jobs_and_skills(spark, data_dir))


MONTHLY_SKILL_TREND_SQL = f"""
WITH months AS (
    SELECT country, date_trunc('month', created)::DATE AS month_start, count(*) AS month_jobs
    FROM jobs WHERE created IS NOT NULL GROUP BY ALL),
shares AS (
    SELECT country, month_start, skill, count(*) FILTER (date_trunc('month', created) = month_start) AS n_postings,
        month_jobs, {pct("n_postings", "month_jobs")} AS pct
    FROM months JOIN {JOB_SKILL_PAIRS} USING (country) WHERE created IS NOT NULL
    GROUP BY country, month_start, skill, month_jobs)
SELECT s.*, round(s.pct - earlier.pct, 1) AS change_points
FROM shares s LEFT JOIN shares earlier
    ON earlier.country = s.country AND earlier.skill = s.skill
    AND earlier.month_start = s.month_start - INTERVAL 1 MONTH
"""


def monthly_skill_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each skill's monthly share of new postings per country and its month-over-month change."""
    return skills.monthly_skill_trend(*read_jobs_and_skills(spark, data_dir))


SKILL_COOCCURRENCE_SQL = f"""
WITH pairs AS (SELECT *, count(*) OVER (PARTITION BY skill) AS n FROM {JOB_SKILL_PAIRS})
SELECT a.skill AS skill_a, b.skill AS skill_b, a.n AS n_a, b.n AS n_b, count(*) AS n_both,
    count(*) * (SELECT count(*) FROM jobs) / (a.n * b.n) AS lift,
    {round_to_euros(f"median({finite_or_null('a.salary_eur')})")} AS median_salary_eur
FROM pairs a JOIN pairs b ON a.id = b.id AND a.skill < b.skill GROUP BY a.skill, b.skill, a.n, b.n
"""


def skill_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return co-occurring skill pairs with their posting counts, lift and median salary."""
    return bundles.skill_cooccurrence(*read_jobs_and_skills(spark, data_dir))


FREQUENT_SKILL_SETS_SQL = f"""
WITH RECURSIVE subsets(id, labels) AS (
    SELECT id, [skill] FROM {JOB_SKILL_PAIRS}
    UNION ALL
    SELECT id, list_append(labels, skill) FROM subsets JOIN {JOB_SKILL_PAIRS} USING (id) WHERE skill > labels[-1]),
frequent AS (SELECT labels, count(*) AS n_postings FROM subsets GROUP BY labels HAVING n_postings >= 50)
SELECT array_to_string(labels, ',') AS skills, len(labels)::INTEGER AS n_skills, n_postings,
    NOT EXISTS (FROM frequent o WHERE len(o.labels) > len(f.labels) AND list_has_all(o.labels, f.labels)) AS is_maximal
FROM frequent f
"""


def frequent_skill_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent skill itemsets of any size with a minimum support of 50 postings."""
    return bundles.frequent_skill_sets(*read_jobs_and_skills(spark, data_dir))


def build_skill_learning_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the five tools that cover the most junior postings per country, in recommended learning order."""
    return bundles.skill_learning_path(*read_jobs_and_skills(spark, data_dir))


DICTIONARY_GAP_TERMS_SQL = rf"""
WITH postings AS (SELECT id, description, {HAS_SKILL} AS tagged FROM jobs),
overall AS (SELECT count(*) AS n_all, count(*) FILTER (tagged) AS n_all_tagged FROM postings),
known AS (SELECT unnest(regexp_extract_all(lower(term), '[\pL\p{{Nd}}]+')) AS word FROM skill_terms),
used AS (
    SELECT DISTINCT id, tagged, unnest(regexp_extract_all(lower(description), '[\pL\p{{Nd}}]+')) AS word
    FROM postings)
SELECT word, count(*) AS n_postings, count(*) FILTER (tagged) AS n_tagged,
    n_tagged * n_all / (n_postings * n_all_tagged) AS lift
FROM used ANTI JOIN known USING (word), overall GROUP BY word, n_all, n_all_tagged
HAVING n_postings >= 5 AND n_tagged > 0 AND 2 * n_tagged * n_all >= 3 * n_postings * n_all_tagged
"""


def dictionary_gap_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find words missing from the skill dictionary that are overrepresented in skill-tagged postings."""
    terms = read_table(spark, data_dir, "skill_terms")
    return vocabulary_gaps.dictionary_gap_terms(
        *read_jobs_and_skills(spark, data_dir), terms
    )
